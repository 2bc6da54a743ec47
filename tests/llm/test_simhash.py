"""Tests for SimHash near-duplicate grouping against a brute-force reference."""

import random
import re
import string
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from probelake.llm import simhash
from probelake.runtime import literal_frame, overriding
from tests.comparing import to_multiset, collect_rows
from tests.llm.corpus import (
    COLLIDING_ROWS,
    EDGE_CASE_ROWS,
    documents,
    documents_table,
    physical_plan,
    generate_text,
    write_corpus,
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(components[a] | components[b], components[a] | components[b])
        )
    return components


def find_near_duplicate_pairs(fingerprints, max_distance: int) -> list[tuple]:
    pairs = combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


@pytest.fixture(scope="module")
def rows():
    original = generate_text(5, 400)
    near_duplicates = [
        (200 + n, f"{original} {generate_text(n, n % 7 + 1)}") for n in range(30)
    ]
    duplicates = [
        (1000 + n, generate_text(6).upper() if n % 2 else generate_text(6))
        for n in range(60)
    ]
    return [*EDGE_CASE_ROWS, *near_duplicates, *duplicates]


@pytest.fixture(scope="module")
def expected(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = find_connected_components(
        fingerprints, find_near_duplicate_pairs(set(fingerprints), 2)
    )
    assert any(len(group) > 3 for group in groups.values())
    rows_with_ids = [
        (doc_id, fingerprint)
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            fingerprint,
            min(
                (n for n, other in rows_with_ids if other in groups[fingerprint]),
                default=None,
            ),
            groups[fingerprint],
        )
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]


def test_fingerprints_and_groups_match_brute_force(spark, tmp_path, rows, expected):
    actual_df = simhash.near_duplicates(
        spark, write_corpus(tmp_path, documents=documents_table(rows))
    )
    assert to_multiset(actual_df) == to_multiset(
        (doc_id, f"{fingerprint:016x}", min_id)
        for doc_id, fingerprint, min_id, _ in expected
    )


def test_deduplication_keeps_one_row_per_group(spark, rows, expected):
    docs_df = documents(spark, rows, "key row fingerprint head")
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        deduped_df = simhash.drop_near_duplicates(docs_df)
        assert "Exchange" not in physical_plan(deduped_df).partition("Join")[0]
    assert deduped_df.columns == docs_df.columns
    min_id_by_group = {group: min_id for *_, min_id, group in expected}
    assert to_multiset(deduped_df.select("doc_id", "key")) == to_multiset(
        (min_id, "clash") for min_id in min_id_by_group.values()
    )


def test_hash_collisions_do_not_merge_documents_with_null_ids(spark):
    docs_df = documents(spark, COLLIDING_ROWS)
    assert len(to_multiset(docs_df.selectExpr("hash(text)"))) == 1
    assert to_multiset(simhash.drop_near_duplicates(docs_df)) == to_multiset(docs_df)


@pytest.mark.parametrize("distance", range(5))
def test_connected_components_match_all_pairs_comparison(spark, distance):
    rng = random.Random(distance)
    fingerprints = {0}
    while len(fingerprints) < 60:
        flip_mask = sum(
            1 << bit for bit in rng.sample([*range(20), 62, 63], rng.randint(1, 6))
        )
        fingerprints.add(rng.choice(sorted(fingerprints)) ^ flip_mask)
    signed = [fingerprint - (fingerprint >> 63 << 64) for fingerprint in fingerprints]
    fingerprints_df = literal_frame(spark, list(zip(signed)), {"fingerprint": "long"})
    edges = collect_rows(simhash.find_near_duplicate_edges(fingerprints_df, distance))
    assert find_connected_components(signed, edges) == find_connected_components(
        signed, find_near_duplicate_pairs(signed, distance)
    )


def test_batching_shingles_preserves_fingerprint(monkeypatch):
    monkeypatch.setattr(simhash, "_SHINGLES_AT_ONCE", 7)
    assert simhash.simhash(
        generate_text(1).encode()
    ) % 2**64 == reference_fingerprint(generate_text(1))


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).isEmpty()
