"""Apply a revised field mapping to an existing lake and index."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, struct, unhex, when

from probelake.operators.documents import to_documents
from probelake.operators.joins import never_broadcast
from probelake.operators.normalize import valid_measurements
from probelake.plans.merging import merge_delivery
from probelake.runtime import materialize, new_scratch_path
from probelake.schema import LAKE_COLUMNS, LINE_KEY
from probelake.sources.datasets import app_lines
from probelake.sources.index import IndexFolder, IndexTarget
from probelake.sources.lake import BY_MONTH_AND_APP, Lake
from probelake.sources.partitioned import distinct_values
from probelake.sources.quarantine import Quarantine
from probelake.sources.specs import APPS, TELEGRAM, WHATSAPP, SourceSpec, extra_columns

# Move Telegram's HTTP flag out of the DNS column and add WhatsApp's registration server status.
V2_SOURCES = (
    TELEGRAM.revised(
        dns_blocking=None, http_blocking="test_keys.telegram_http_blocking"
    ),
    WHATSAPP.revised(registration_status="test_keys.registration_server_status"),
)


def mapping_version() -> Column:
    """Return the mapping version that a lake row was last parsed with, defaulting to 1."""
    return coalesce("mapping_version", lit(1))


def _build_documents(df: DataFrame, extra_cols: Sequence[str]) -> DataFrame:
    """Build documents. Merged rows are unique, so they skip the shuffle that counts duplicates."""
    is_merged = col("first_upload_day").isNotNull()
    merged_docs = to_documents(df.filter(is_merged), distinct=True, extra=extra_cols)
    return merged_docs.union(to_documents(df.filter(~is_merged), extra=extra_cols))


def upgrade_mapping(
    lines: DataFrame, lake: Lake, index: IndexTarget, new_specs: Sequence[SourceSpec]
) -> None:
    """Update lake rows by reparsing their raw lines with the mappings in ``new_specs``.

    Only those sources' lines are parsed, and only partitions with their rows are rewritten. No rows
    are inserted or deleted. Rows with no match in ``lines`` keep their version, so an archive can
    be upgraded one date range at a time. Changed documents are replaced by ID before the lake is
    rewritten, so rerunning an interrupted upgrade completes it.
    """
    extra_cols = extra_columns(new_specs)
    if undeclared := sorted(set(extra_cols) - set(lake.columns)):
        raise ValueError(f"the lake does not declare the columns {undeclared}")
    folder = col("test_folder")
    value_cols = [*LAKE_COLUMNS, *extra_cols]
    target_version = coalesce(
        *[when(folder == spec.folder, spec.version) for spec in new_specs]
    )
    is_outdated = folder.isin([spec.folder for spec in new_specs]) & (
        mapping_version() < target_version
    )

    lake.open_for_writing()
    # Convert hex hashes to binary to halve their size in the shuffle.
    id_as_bytes = {"doc_id": unhex("doc_id")}
    reparsed = valid_measurements(lines, new_specs).select(
        *LINE_KEY, struct(*value_cols).alias("new")
    )
    reparsed = materialize(
        reparsed.withColumns(id_as_bytes), "reread-lines", compression="zstd"
    )
    days = distinct_values(reparsed, "new.date")
    is_matched = col("new").isNotNull()
    updates = {
        "mapping_version": when(is_matched, target_version),
        "changed_in_version": when(col("new") != struct(*value_cols), target_version),
        **{name: when(is_matched, col(f"new.{name}")) for name in value_cols},
    }
    upgraded = (
        lake.read_days(days)
        .filter(is_outdated)
        .withColumns(id_as_bytes)
        .join(
            never_broadcast(reparsed.dropDuplicates(list(LINE_KEY))),
            list(LINE_KEY),
            "left",
        )
        .withColumn("doc_id", lower(F.hex("doc_id")))
        .withColumns(
            {name: update.otherwise(col(name)) for name, update in updates.items()}
        )
    )
    upgraded = materialize(upgraded.drop("new"), "upgraded-rows", compression="zstd")
    if not upgraded.isEmpty():
        changed = upgraded.filter(col("changed_in_version") == target_version)
        index.replace(_build_documents(changed, extra_cols))
        lake.rewrite(is_outdated, days, upgraded)


def mapping_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a dataset's app lines with the base mappings, upgrade them and return the lake rows."""
    root = new_scratch_path(spark, "upgrade")
    extra_cols = extra_columns(V2_SOURCES)
    lines = app_lines(spark, data_dir)
    index = IndexFolder(spark, f"{root}/index")
    base_specs = [spec.without_extra_columns() for spec in APPS]
    lake = Lake(spark, f"{root}/lake", BY_MONTH_AND_APP, extra_cols)
    merge_delivery(
        lines, lake, Quarantine(spark, f"{root}/quarantine"), base_specs, index
    )

    upgrade_mapping(lines, lake, index, V2_SOURCES)
    return lake.read().select(
        *LINE_KEY,
        *LAKE_COLUMNS,
        *extra_cols,
        mapping_version().alias("mapping_version"),
        col("changed_in_version").isNotNull().alias("changed"),
    )
