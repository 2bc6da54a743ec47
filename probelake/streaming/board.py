"""Streaming status table that tracks whether each app is reachable on each network."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from probelake.functions.blocking import is_blocked
from probelake.functions.common import bucket_of
from probelake.operators.normalize import valid_measurements
from probelake.runtime import new_scratch_path
from probelake.schema import NETWORK_COLUMN
from probelake.sources.datasets import app_line_stream
from probelake.sources.partitioned import PartitionedTable
from probelake.streaming.runner import start_stream

_KEY = ("country", NETWORK_COLUMN, "application")
_TIME_COLUMNS = ("last_seen", "last_blocked", "last_accessible")


def latest_times(measurements: DataFrame) -> DataFrame:
    """Return the last seen, blocked and accessible timestamps per country, network and app.

    Duplicate lines do not affect a maximum, so the stream needs no deduplication state.
    The aggregation state is one small row per key.
    """
    start_time = col("start_time")
    blocked = col("blocked")
    return (
        measurements.withColumn("blocked", is_blocked())
        .groupBy(*_KEY)
        .agg(
            F.max(start_time).alias("last_seen"),
            F.max(when(blocked, start_time)).alias("last_blocked"),
            F.max(when(~blocked, start_time)).alias("last_accessible"),
        )
    )


class NetworkStatusTable:
    """Merge-on-read status table: batches append updates and reads take the latest times per key.

    The table is compacted to drop superseded rows once it has ``buckets + max_files`` files.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int = 8, max_files: int = 1000
    ) -> None:
        self.checkpoint_dir = f"{path}/checkpoint"
        self._bucket = bucket_of(_KEY, buckets)
        self._max_files = buckets + max_files
        schema = {
            **dict.fromkeys(_KEY, "string"),
            **dict.fromkeys(_TIME_COLUMNS, "timestamp"),
        }
        self.table = PartitionedTable(
            spark, f"{path}/cells", {**schema, "bucket": "int"}, ["bucket"]
        )

    def _current(self) -> DataFrame:
        return (
            self.table.read()
            .groupBy(*_KEY)
            .agg(*[F.max(name).alias(name) for name in _TIME_COLUMNS])
        )

    def take(self, updates: DataFrame) -> None:
        """Append the rows updated by a micro-batch and compact the table if needed."""
        self.table.append(updates.withColumn("bucket", self._bucket))
        stored = self.table.read()
        if len(stored.inputFiles()) >= self._max_files:
            compacted = self._current().withColumn("bucket", self._bucket)
            self.table.replace_partitions(self.table.partitions_of(stored), compacted)

    def follow(
        self, lines: DataFrame, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start a query that updates the status table from a stream of lines."""
        updates = latest_times(valid_measurements(lines))
        return start_stream(
            updates, self.take, self.checkpoint_dir, trigger_interval, "update"
        )

    def read(self) -> DataFrame:
        """Return the current ``state`` and timestamps for each key. Ties resolve to blocked."""
        latest_is_blocked = col("last_blocked") == col("last_seen")
        state = when(latest_is_blocked, "blocked").otherwise("accessible")
        return self._current().select(*_KEY, state.alias("state"), *_TIME_COLUMNS)


def stream_network_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a dataset's app lines and return the final network status table."""
    status_table = NetworkStatusTable(spark, new_scratch_path(spark, "board"))
    status_table.follow(app_line_stream(spark, data_dir)).awaitTermination()
    return status_table.read()
