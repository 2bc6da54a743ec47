"""Incrementally update the catalog and its daily totals from a stream of listing entries."""

from collections.abc import Collection, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct
from pyspark.sql.streaming import StreamingQuery

from probelake.runtime import cached, materialize, new_scratch_path
from probelake.sources.catalog import (
    BUCKET_URI,
    CATALOG_TESTS,
    CATALOG_YEARS,
    ENTRY_SCHEMA,
    ENTRY_KEY,
    Catalog,
    catalog_entries,
    entry_day,
    in_catalog_partitions,
    collect_catalog_partitions,
)
from probelake.sources.datasets import stream_table
from probelake.sources.partitioned import PartitionedTable
from probelake.sources.paths import read_text_file, write_text_file
from probelake.streaming.runner import start_stream

_DAILY_TOTAL_SCHEMA = {
    "upload_day": "date",
    "test_folder": "string",
    "objects": "bigint",
    "bytes": "bigint",
    "newest_modified": "timestamp",
}
_KEY = ["upload_day", *ENTRY_KEY]
_VERSION_COLUMNS = ("last_modified", "size")

# Values of the state marker file, which reads as empty before the first batch.
_WRITING, _IN_STEP = "writing", "in step"


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    latest_version = F.max(struct(*_VERSION_COLUMNS)).alias("version")
    return entries.groupBy(*_KEY).agg(latest_version).select(*_KEY, "version.*")


def _daily_totals(entries: DataFrame) -> DataFrame:
    return entries.groupBy("upload_day", "test_folder").agg(
        count("*").alias("objects"),
        F.sum("size").alias("bytes"),
        F.max("last_modified").alias("newest_modified"),
    )


class LiveCatalog:
    """Maintains a catalog of each object's latest version, plus totals per day and test.

    Entries are also stored as Parquet partitioned by upload day, so a batch reads and aggregates
    only the affected days and avoids parsing CSV. The first batch bootstraps that table from the
    existing catalog; from then on the stream must be the catalog's only writer.
    """

    def __init__(self, catalog: Catalog, state_dir: str) -> None:
        self.catalog = catalog
        self.checkpoint_dir = f"{state_dir}/checkpoint"
        self._state_note = f"{state_dir}/_state"
        spark = catalog.spark
        partition_columns = ["upload_day"]
        self.keys = PartitionedTable(
            spark,
            f"{state_dir}/keys",
            {**ENTRY_SCHEMA, "upload_day": "date"},
            partition_columns,
        )
        self.totals = PartitionedTable(
            spark, f"{state_dir}/totals", _DAILY_TOTAL_SCHEMA, partition_columns
        )

    def take(self, entries: DataFrame) -> None:
        """Upsert a micro-batch of entries. New objects are appended to the CSV files.

        A catalog partition is rewritten only if one of its objects was overwritten, or if the batch
        is replayed after an interruption that may have left the CSV files behind the keys table.
        """
        spark = self.catalog.spark
        state = read_text_file(spark, self._state_note)
        if not state and self.catalog.exists():
            initial_entries = self.catalog.read().withColumn("upload_day", entry_day())
            self.keys.overwrite_partitions(initial_entries)
            self.totals.overwrite_partitions(_daily_totals(initial_entries))

        write_text_file(spark, self._state_note, _WRITING)
        with cached(
            _get_latest_entries(entries.withColumn("upload_day", entry_day()))
        ) as batch:
            stored = _get_latest_entries(self.keys.read_near(batch))
            stored_versions = stored.select(
                *_KEY, struct(*_VERSION_COLUMNS).alias("earlier")
            )
            is_new_or_updated = coalesce(
                struct(*_VERSION_COLUMNS) > col("earlier"), lit(True)
            )
            upserts = materialize(
                batch.join(stored_versions, _KEY, "left").filter(is_new_or_updated),
                "catalog-news",
            )
            stale_partitions = collect_catalog_partitions(
                batch if state == _WRITING else upserts.dropna(subset="earlier")
            )
            self.totals.overwrite_partitions(
                _daily_totals(_get_latest_entries(stored.unionByName(batch)))
            )
        self.keys.append(upserts)
        self.catalog.append(upserts.filter(~in_catalog_partitions(stale_partitions)))
        if stale_partitions:
            year_entries = self.keys.read(
                {f"{year:04}-*" for year, _ in stale_partitions}
            )
            self.catalog.overwrite(
                _get_latest_entries(
                    year_entries.filter(in_catalog_partitions(stale_partitions))
                )
            )
        write_text_file(spark, self._state_note, _IN_STEP)

    def follow(
        self,
        listing: DataFrame,
        years: Collection[int] = CATALOG_YEARS,
        tests: Sequence[str] = CATALOG_TESTS,
        bucket_uri: str = BUCKET_URI,
        trigger_interval: timedelta | None = None,
    ) -> StreamingQuery:
        """Start a query that updates the catalog from a stream of listing entries."""
        entries = catalog_entries(listing, years, tests, bucket_uri)
        return start_stream(entries, self.take, self.checkpoint_dir, trigger_interval)

    def daily_totals(self) -> DataFrame:
        """Return object count, total bytes and latest modification time per upload day and test."""
        return self.totals.read().select(*_DAILY_TOTAL_SCHEMA)


def stream_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a dataset's listing into a catalog and return its daily totals."""
    root = new_scratch_path(spark, "stream-catalog")
    live_catalog = LiveCatalog(Catalog(spark, f"{root}/catalog"), root)
    live_catalog.follow(
        stream_table(spark, data_dir, "object_listing")
    ).awaitTermination()
    return live_catalog.daily_totals()
