"""Purge the measurements of withdrawn raw files from the lake, index and dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from probelake.functions.common import sum_columns
from probelake.operators.documents import to_documents, with_fields
from probelake.plans.dashboard import DailyDashboard
from probelake.plans.merging import merge_delivery
from probelake.runtime import materialize, new_scratch_path
from probelake.schema import DAY_PARTITION, LINE_KEY
from probelake.sources.datasets import app_lines, read_table
from probelake.sources.index import IndexFolder
from probelake.sources.lake import BY_DATE, Lake
from probelake.sources.partitioned import distinct_values, prefilter_by_keys
from probelake.sources.quarantine import Quarantine
from probelake.sources.register import CopyRegister


def purge(
    withdrawn_keys: DataFrame,
    register: CopyRegister,
    lake: Lake,
    index: IndexFolder,
    dashboard: DailyDashboard,
) -> DataFrame:
    """Delete measurements that appear only in withdrawn files, identified by ``object_key``.

    Only partitions with deleted rows are rewritten. Returns counts of ``removed`` and ``spared``
    lake rows per date, country and application. Withdrawals may be repeated or split across
    requests. Index documents are deleted first, while their IDs can still be derived from the lake,
    and the dashboard is recomputed last, so rerunning an interrupted purge completes it.
    """
    lake.open_for_writing()
    line_status = register.withdraw(withdrawn_keys)
    should_delete = ~col("spared")
    candidates = prefilter_by_keys(
        lake.read_days(distinct_values(line_status, "date")), line_status, LINE_KEY
    )
    affected = materialize(
        candidates.join(line_status.drop("date"), list(LINE_KEY)), "withdrawn-rows"
    )
    index.remove(
        materialize(to_documents(affected.filter(should_delete)), "withdrawn-documents")
    )
    lake.remove_lines(affected.filter(should_delete))
    dashboard.forget(line_status.filter(should_delete), lake)
    return affected.groupBy(*DAY_PARTITION).agg(
        count_if(should_delete).alias("removed"), count_if("spared").alias("spared")
    )


def _count_by_partition(df: DataFrame, count_col: str) -> DataFrame:
    return df.groupBy(*DAY_PARTITION).agg(count("*").alias(count_col))


def purge_audit_report(
    before: DataFrame,
    changes: DataFrame,
    lake: Lake,
    index: IndexFolder,
    dashboard: DailyDashboard,
) -> DataFrame:
    """Report pre-purge counts, changes and each store's post-purge counts per partition."""
    dashboard_counts = dashboard.read().select(
        *DAY_PARTITION,
        col("measurements").alias("dashboard_after"),
        col("blocked").alias("blocked_after"),
    )
    documents = with_fields(index.read(), DAY_PARTITION)
    combined = before
    for df in (
        changes,
        _count_by_partition(lake.read(), "lake_after"),
        _count_by_partition(documents, "index_after"),
        dashboard_counts,
    ):
        combined = combined.unionByName(df, allowMissingColumns=True)
    count_cols = combined.drop(*DAY_PARTITION).columns
    return (
        combined.fillna(0, count_cols)
        .groupBy(*DAY_PARTITION)
        .agg(*sum_columns(*count_cols))
    )


def withdrawn_files_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a dataset's app lines, purge files not in its listing and return an audit report."""
    root = new_scratch_path(spark, "purge")
    lake = Lake(spark, f"{root}/lake", BY_DATE)
    index = IndexFolder(spark, f"{root}/index")
    register = CopyRegister(spark, root)
    dashboard = DailyDashboard(spark, f"{root}/dashboard")
    lines = app_lines(spark, data_dir)
    quarantine = Quarantine(spark, f"{root}/quarantine")
    merge_delivery(lines, lake, quarantine, index=index, register=register)
    dashboard.start_from(lake.read())
    counts = dashboard.read().withColumnRenamed("measurements", "measurements_before")
    before = materialize(
        counts.select(*DAY_PARTITION, "measurements_before"), "counts-before"
    )

    listing = read_table(spark, data_dir, "object_listing")
    withdrawn_keys = lines.select("object_key").subtract(listing.select("object_key"))
    changes = purge(withdrawn_keys, register, lake, index, dashboard)
    return purge_audit_report(before, changes, lake, index, dashboard)
