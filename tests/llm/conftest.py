"""Fixtures for the corpus operator tests."""

import pytest

from probelake.llm import tables
from tests.llm.corpus import physical_plan


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the physical plans of the intermediate tables that operators write."""
    plans, original_stored = [], tables.stored

    def capture_and_store(df, purpose):
        plans.append(physical_plan(df))
        return original_stored(df, purpose)

    monkeypatch.setattr(tables, "stored", capture_and_store)
    return plans
