"""Materialized aggregate tables for the dashboard."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, year

from probelake.functions.blocking import (
    accessibility,
    blocking_counts,
    mechanism_counts,
)
from probelake.functions.common import empty_to_null, sum_columns
from probelake.functions.times import month_start
from probelake.operators.documents import index_name_for_date, to_documents
from probelake.operators.normalize import line_hash
from probelake.plans.backfill import backfill_days
from probelake.plans.cataloging import build_catalog
from probelake.runtime import cached, new_scratch_path
from probelake.schema import DAY_PARTITION
from probelake.sources.archive import ArchiveReader, GzipFileReader, LineTableReader
from probelake.sources.catalog import BUCKET_URI, CATALOG_YEARS, Catalog
from probelake.sources.datasets import app_lines, read_table
from probelake.sources.index import IndexFolder
from probelake.sources.lake import BY_MONTH, Lake
from probelake.sources.ledger import LEDGER_KEY, Ledger, ledger_entries
from probelake.sources.partitioned import (
    PartitionedTable,
    distinct_values,
    isin_null_safe,
)
from probelake.sources.quarantine import Quarantine

_COUNT_COLUMNS = (
    "base_measurements",
    "base_blocked",
    "new_measurements",
    "new_blocked",
)


def _base_counts(df: DataFrame) -> DataFrame:
    dimension_cols = [
        empty_to_null(name).alias(name) for name in ("country", "application")
    ]
    return (
        df.groupBy(year("date").alias("year"), "date", *dimension_cols)
        .agg(*blocking_counts())
        .withColumnsRenamed(
            {"measurements": "base_measurements", "blocked": "base_blocked"}
        )
    )


def _new_counts(entries: DataFrame) -> DataFrame:
    return entries.groupBy(year("date").alias("year"), *DAY_PARTITION).agg(
        count("*").alias("new_measurements"), count_if("blocked").alias("new_blocked")
    )


class DailyDashboard:
    """Measurement and blocking counts by date, country and app, updated without a lake rescan.

    Each row has two pairs of counts: baseline counts from the initial lake, and counts of lines
    ingested since. The latter are recomputed from a ledger, never incremented.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = {
            "year": "int",
            "date": "date",
            "country": "string",
            "application": "string",
            **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
        }
        self.table = PartitionedTable(spark, f"{path}/days", schema, ["year"], ["date"])
        self.ledger = Ledger(spark, f"{path}/ledger")

    def start_from(self, df: DataFrame) -> None:
        """Initialize an empty dashboard with baseline counts from a lake's dated rows."""
        if self.ledger.table.exists():
            raise RuntimeError(
                "this dashboard has taken deliveries; start one in a new folder"
            )
        self.table.overwrite_partitions(
            _base_counts(df.filter(col("date").isNotNull()))
        )

    def fold_in(self, lines: DataFrame) -> None:
        """Update the counts with new and late-arriving lines, rewriting only the affected years."""
        updated_counts = _new_counts(self.ledger.enter(ledger_entries(lines)))
        self.table.recover()
        with cached(updated_counts):
            combined = self.table.read_near(updated_counts).unionByName(
                updated_counts, allowMissingColumns=True
            )
            # Batches only add lines, so the larger of the stored and recomputed counts is correct.
            max_counts = [F.max(name).alias(name) for name in _COUNT_COLUMNS]
            self.table.replace_partitions(
                self.table.partitions_of(updated_counts),
                combined.groupBy("year", *DAY_PARTITION).agg(*max_counts),
            )

    def forget(self, deleted_rows: DataFrame, lake: Lake) -> None:
        """Recompute counts for dates with rows deleted from the lake, dropping empty groups."""
        days = distinct_values(deleted_rows, "date")
        if not days:
            return
        self.ledger.remove(deleted_rows)
        ledger_rows = self.ledger.read_days(days)
        base_rows = (
            lake.read_days(days)
            .select("*", line_hash())
            .join(ledger_rows, LEDGER_KEY, "anti")
        )
        combined = _base_counts(base_rows).unionByName(
            _new_counts(ledger_rows), allowMissingColumns=True
        )
        updated_counts = combined.groupBy("year", *DAY_PARTITION).agg(
            *sum_columns(*_COUNT_COLUMNS)
        )

        self.table.recover()
        years = deleted_rows.select(year("date").alias("year")).distinct()
        unaffected_counts = self.table.read_partitions(years).filter(
            ~isin_null_safe("date", days)
        )
        self.table.replace_partitions(
            years, unaffected_counts.unionByName(updated_counts)
        )

    def read(self) -> DataFrame:
        """Return the dashboard view with total counts and accessibility."""
        return (
            self.table.read()
            .fillna(0, _COUNT_COLUMNS)
            .select(
                *DAY_PARTITION,
                (col("base_measurements") + col("new_measurements")).alias(
                    "measurements"
                ),
                (col("base_blocked") + col("new_blocked")).alias("blocked"),
                "new_measurements",
            )
            .withColumn("accessibility", accessibility())
        )


class LayerMismatchError(RuntimeError):
    """Raised when the lake, index and dashboard have different measurement counts."""


def monthly_summary(df: DataFrame) -> DataFrame:
    """Aggregate blocking metrics by month, country and app, with the corresponding index name."""
    return (
        df.withColumn("month", month_start())
        .groupBy("month", "country", "application")
        .agg(
            index_name_for_date("month").alias("index_name"),
            *blocking_counts(),
            *mechanism_counts(),
        )
        .withColumn("accessibility", accessibility())
    )


def run_all_layers(
    listing: DataFrame,
    output_dir: str,
    years: range = CATALOG_YEARS,
    bucket_uri: str = BUCKET_URI,
    archive: ArchiveReader = GzipFileReader(),
) -> DataFrame:
    """Build the catalog, lake, yearly indexes and monthly dashboard from a bucket listing.

    Each layer is built from the persisted upstream layer and written to its own directory under
    ``output_dir``. Returns the stored dashboard after checking that the layers' totals match.
    """
    spark = listing.sparkSession
    catalog = Catalog(spark, f"{output_dir}/catalog")
    lake = Lake(spark, f"{output_dir}/lake", BY_MONTH)
    quarantine = Quarantine(spark, f"{output_dir}/quarantine")
    index = IndexFolder(spark, f"{output_dir}/index")

    build_catalog(listing, catalog.path, years, bucket_uri=bucket_uri)
    first_day = date(years[0], 1, 1)
    last_day = date(years[-1], 12, 31)
    backfill_days(catalog, lake, quarantine, first_day, last_day, archive=archive)
    df = lake.read()
    index.add(to_documents(df, distinct=True))
    summary = monthly_summary(df)
    table = PartitionedTable(
        spark, f"{output_dir}/dashboard", dict(summary.dtypes), ["index_name"]
    )
    table.overwrite_partitions(summary)

    dashboard = table.read()
    totals = {
        "lake": df.count(),
        "index": index.read().count(),
        "dashboard": dashboard.agg(F.sum("measurements")).first()[0] or 0,
    }
    if len(set(totals.values())) > 1:
        raise LayerMismatchError(f"the layers disagree: {totals}")
    return dashboard


def raw_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers from a dataset's listing and lines, and return the monthly dashboard."""
    return run_all_layers(
        read_table(spark, data_dir, "object_listing"),
        new_scratch_path(spark, "layers"),
        archive=LineTableReader(app_lines(spark, data_dir)),
    )
