"""Validated ingestion: quarantine invalid lines and merge the rest into the lake exactly once."""

from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from probelake.operators.documents import to_documents
from probelake.operators.normalize import (
    validate_lines,
    distinct_measurements,
    prepare_for_merge,
    is_valid,
    parse_delivery,
)
from probelake.runtime import cached, new_scratch_path
from probelake.schema import LAKE_COLUMNS
from probelake.sources.datasets import app_lines, read_table, uploaded_lines
from probelake.sources.index import IndexTarget
from probelake.sources.lake import BY_MONTH, Lake
from probelake.sources.quarantine import Quarantine
from probelake.sources.register import CopyRegister
from probelake.sources.specs import APPS, WEB_CONNECTIVITY, SourceSpec, extra_columns


def merge_parsed(
    parsed: DataFrame,
    lake: Lake,
    quarantine: Quarantine,
    sources: Sequence[SourceSpec] = APPS,
    index: IndexTarget | None = None,
    register: CopyRegister | None = None,
) -> None:
    """Merge parsed lines into the lake and optionally write the same rows to an index.

    Late-arriving lines are stored under their measurement date and duplicates are ignored, so
    batches may overlap and an interrupted merge is safe to rerun. The raw text is read once for
    all targets. Lines previously loaded as delivered already have rows and documents. If given,
    ``register`` tracks the source files of each line so that files can be withdrawn later.
    """
    with cached(parsed if register else prepare_for_merge(parsed)) as lines:
        quarantine.add(lines)
        if register is not None:
            register.add(lines.filter(is_valid()))
        deduped = distinct_measurements(
            lines.filter(is_valid()), extra_columns(sources)
        )
        is_first_load = not lake.table.exists()
        with nullcontext() if is_first_load and index is None else cached(deduped):
            lake.merge(deduped)
            if index is not None:
                merged = (
                    deduped if is_first_load else lake.not_loaded_as_delivered(deduped)
                )
                index.add(to_documents(merged, distinct=True))


def merge_delivery(
    lines: DataFrame,
    lake: Lake,
    quarantine: Quarantine,
    sources: Sequence[SourceSpec] = APPS,
    index: IndexTarget | None = None,
    register: CopyRegister | None = None,
) -> None:
    """Parse numbered lines and merge them with ``merge_parsed``."""
    merge_parsed(
        parse_delivery(lines, sources), lake, quarantine, sources, index, register
    )


def quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return a dataset's app lines that do not parse as dated measurements."""
    quarantine = Quarantine(spark, new_scratch_path(spark, "quarantine"))
    quarantine.add(validate_lines(app_lines(spark, data_dir)))
    return quarantine.read()


def ingest_custom_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a dataset's web-connectivity files using only their source spec."""
    root = new_scratch_path(spark, "declared-source")
    sources = [WEB_CONNECTIVITY]
    lake = Lake(spark, f"{root}/lake", BY_MONTH, extra_columns(sources))
    lines = uploaded_lines(read_table(spark, data_dir, "raw_lines"), sources)
    merge_delivery(lines, lake, Quarantine(spark, f"{root}/quarantine"), sources)
    return lake.read().select("doc_id", *LAKE_COLUMNS, *extra_columns(sources))
