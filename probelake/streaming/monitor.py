"""Streaming blocking metrics per country and app: hourly counts, alerts and sessions.

Only the hourly table is aggregated from measurements. Alerts and sessions are derived from it, and
it has at most one row per hour, country and app regardless of data skew. All three tables are
partitioned by day, so the cost of a batch depends on the affected days, not on the full history.
"""

import math
from collections.abc import Sequence
from datetime import timedelta
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    explode,
    lag,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from probelake.functions.blocking import is_mostly_blocked
from probelake.functions.common import merge_min_max, sum_columns
from probelake.functions.times import utc_day, utc_hour
from probelake.operators.runs import assign_run_ids
from probelake.reports.series import SERIES_KEY
from probelake.runtime import cached, new_scratch_path
from probelake.sources.datasets import app_line_stream
from probelake.sources.ledger import Ledger, ledger_entries
from probelake.sources.partitioned import (
    PartitionedTable,
    distinct_values,
    folder_pattern,
    isin_null_safe,
)
from probelake.streaming.runner import start_stream

_SERIES_SCHEMA = dict.fromkeys(SERIES_KEY, "string")
_FLAGS = ("blocked", "dns_blocked", "tcp_blocked")
_HOURLY_SCHEMA = {
    "window_start": "timestamp",
    **_SERIES_SCHEMA,
    **dict.fromkeys(("measurements", *_FLAGS), "bigint"),
}
_BLOCKED_SPAN_SCHEMA = {"first_blocked": "timestamp", "last_blocked": "timestamp"}


class HourlyView(Protocol):
    """A materialized view derived from the hourly counts."""

    def refresh(
        self, hourly_table: PartitionedTable, updated_counts: DataFrame
    ) -> None:
        """Refresh from ``updated_counts``, all current ``hourly_table`` rows of the affected days."""


class Alerts:
    """Alerts for sliding windows in which most measurements of an app in a country were blocked."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window_hours: int = 24,
        slide_hours: int = 6,
        min_measurements: int = 5,
    ) -> None:
        self._window = F.window("hour", f"{window_hours} hours", f"{slide_hours} hours")
        self._min_measurements = min_measurements
        self._columns = {
            "window_start": "timestamp",
            "window_end": "timestamp",
            **_SERIES_SCHEMA,
            "measurements": "bigint",
            "blocked": "bigint",
        }
        self._days_reached = range(math.ceil(window_hours / 24) + 1)
        self.table = PartitionedTable(
            spark, str(path), {**self._columns, "date": "date"}, ["date"]
        )

    def _in_windows(self, hourly_counts: DataFrame) -> DataFrame:
        return (
            hourly_counts.dropna(subset=SERIES_KEY)
            .withColumnRenamed("window_start", "hour")
            .select(self._window, *SERIES_KEY, "measurements", "blocked")
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
            .withColumn("date", utc_day("window_start"))
        )

    def refresh(
        self, hourly_table: PartitionedTable, updated_counts: DataFrame
    ) -> None:
        """Recompute windows overlapping the affected days and drop alerts that no longer apply."""
        start_dates = self._in_windows(updated_counts).select("date").distinct()
        covered_date = explode(
            array(*[date_add("date", offset) for offset in self._days_reached])
        )
        refresh_days = distinct_values(start_dates, "date")
        alerts = (
            self._in_windows(
                hourly_table.read_near(start_dates.select(covered_date.alias("date")))
            )
            .filter(isin_null_safe("date", refresh_days))
            .groupBy("date", "window_start", "window_end", *SERIES_KEY)
            .agg(*sum_columns("measurements", "blocked"))
            .filter(
                (col("measurements") >= self._min_measurements) & is_mostly_blocked()
            )
        )
        existing_alerts = self.table.read(set(map(folder_pattern, refresh_days)))
        self.table.replace_partitions(self.table.partitions_of(existing_alerts), alerts)

    def read(self) -> DataFrame:
        """Return the current set of alerts."""
        return self.table.read().select(*self._columns)


class Sessions:
    """Groups blocked measurements into sessions that end after a gap of more than ``gap_hours``.

    A session can last for years, so it is stored as daily segments. A batch rewrites only the
    affected day partitions, and segments that continue across midnight are merged on read.
    """

    def __init__(self, spark: SparkSession, path: str, gap_hours: int = 6) -> None:
        if gap_hours < 1:
            raise ValueError(
                "sessions are built from whole hours; the gap must be at least one"
            )
        self._gap = timedelta(hours=gap_hours)
        self._columns = {**_SERIES_SCHEMA, **_BLOCKED_SPAN_SCHEMA, "blocked": "bigint"}
        schema = {**self._columns, "date": "date"}
        self.table = PartitionedTable(spark, str(path), schema, ["date"], SERIES_KEY)

    def _chained(self, spans: DataFrame, *group_columns: str) -> DataFrame:
        window = Window.partitionBy(*group_columns).orderBy("first_blocked")
        previous_end = lag(unix_seconds("last_blocked")).over(window)
        is_same_session = (
            unix_seconds("first_blocked") - previous_end <= self._gap.total_seconds()
        )
        runs = assign_run_ids(spans, window, is_same_session).groupBy(
            *group_columns, "run"
        )
        return runs.agg(*merge_min_max("blocked"), *sum_columns("blocked"))

    def refresh(
        self, hourly_table: PartitionedTable, updated_counts: DataFrame
    ) -> None:
        """Recompute sessions for the affected days; late data can merge existing sessions."""
        blocked_hours = updated_counts.dropna(subset=SERIES_KEY).filter(
            col("blocked") > 0
        )
        self.table.overwrite_partitions(
            self._chained(blocked_hours, "date", *SERIES_KEY)
        )

    def read(self) -> DataFrame:
        """Return all sessions, including those that may still be extended."""
        return self._chained(self.table.read(), *SERIES_KEY).select(*self._columns)


class BlockingMonitor:
    """Aggregates deduplicated lines into hourly counts and refreshes the derived views."""

    def __init__(
        self, spark: SparkSession, path: str, views: Sequence[HourlyView] = ()
    ) -> None:
        self.views = views
        self.checkpoint_dir = f"{path}/checkpoint"
        self.ledger = Ledger(spark, f"{path}/ledger")
        schema = {**_HOURLY_SCHEMA, **_BLOCKED_SPAN_SCHEMA, "date": "date"}
        self.hourly = PartitionedTable(
            spark, f"{path}/hourly", schema, ["date"], ["window_start"]
        )

    def take(self, entries: DataFrame) -> None:
        """Merge a micro-batch into the ledger and recompute hourly counts for the affected days."""
        blocked_at = when(col("blocked"), col("start_time"))
        updated_counts = (
            self.ledger.enter(entries)
            .groupBy("date", utc_hour("start_time").alias("window_start"), *SERIES_KEY)
            .agg(
                count("*").alias("measurements"),
                *[count_if(flag).alias(flag) for flag in _FLAGS],
                F.min(blocked_at).alias("first_blocked"),
                F.max(blocked_at).alias("last_blocked"),
            )
        )
        with cached(updated_counts):
            self.hourly.overwrite_partitions(updated_counts)
            for view in self.views:
                view.refresh(self.hourly, updated_counts)

    def follow(
        self, lines: DataFrame, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start a query that updates the hourly counts and views from a stream of lines."""
        return start_stream(
            ledger_entries(lines), self.take, self.checkpoint_dir, trigger_interval
        )

    def read(self) -> DataFrame:
        """Return measurement and blocking counts per UTC hour, country and app."""
        return self.hourly.read().select(*_HOURLY_SCHEMA)


def _monitor_dataset(
    spark: SparkSession, data_dir: str, *views: HourlyView
) -> BlockingMonitor:
    monitor = BlockingMonitor(spark, new_scratch_path(spark, "monitor"), views)
    monitor.follow(app_line_stream(spark, data_dir)).awaitTermination()
    return monitor


def stream_hourly_blocking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a dataset's app lines and return the hourly counts."""
    return _monitor_dataset(spark, data_dir).read()


def stream_blocking_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a dataset's app lines and return the final set of alerts."""
    alerts = Alerts(spark, new_scratch_path(spark, "alerts"))
    _monitor_dataset(spark, data_dir, alerts)
    return alerts.read()


def stream_blocking_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a dataset's app lines and return the blocking sessions."""
    sessions = Sessions(spark, new_scratch_path(spark, "sessions"))
    _monitor_dataset(spark, data_dir, sessions)
    return sessions.read()
