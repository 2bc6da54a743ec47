"""The ledger: a narrow table of deduplicated measurements from which summaries are aggregated.

Incrementing a summary with each batch's counts would double-count duplicate lines and replayed
batches. Instead, each line is inserted here once and the affected dates are re-aggregated. The
result is independent of ordering, batching and replays, and late-arriving data is never dropped.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from probelake.functions.blocking import is_flag_set, is_blocked
from probelake.functions.times import month_start
from probelake.operators.normalize import line_hash, valid_measurements
from probelake.runtime import cached
from probelake.sources.partitioned import (
    PartitionedTable,
    folder_pattern,
    isin_null_safe,
)

_ENTRY_SCHEMA = {
    "test_folder": "string",
    "line_hash": "binary",
    "month": "date",
    "date": "date",
    "start_time": "timestamp",
    "country": "string",
    "application": "string",
    "blocked": "boolean",
    "dns_blocked": "boolean",
    "tcp_blocked": "boolean",
}
LEDGER_KEY = ["test_folder", "line_hash"]


def ledger_entries(lines: DataFrame) -> DataFrame:
    """Build a ledger entry for each valid app measurement. Supports batch and streaming input."""
    derived_cols = {
        "line_hash": line_hash(),
        "month": month_start(),
        "blocked": is_blocked(),
        "dns_blocked": is_flag_set("dns"),
        "tcp_blocked": is_flag_set("tcp"),
    }
    return valid_measurements(lines).withColumns(derived_cols).select(*_ENTRY_SCHEMA)


class Ledger:
    """An append-only table, partitioned by month and sorted by date within each file."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = PartitionedTable(
            spark, str(path), _ENTRY_SCHEMA, ["month"], ["date"]
        )

    def enter(self, entries: DataFrame) -> DataFrame:
        """Insert new entries and return all stored entries for the batch's dates."""
        with cached(entries.distinct()) as batch_df:
            self.table.insert_missing(batch_df, LEDGER_KEY, "date")
            return self.table.read_near(batch_df, "date")

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the entries for the given dates."""
        months = {folder_pattern(day.replace(day=1)) for day in days}
        return self.table.read(months).filter(isin_null_safe("date", days))

    def remove(self, lines: DataFrame) -> None:
        """Delete the entries for lines identified by ``test_folder``, ``doc_id`` and ``date``."""
        keys = lines.select("test_folder", line_hash(), month_start().alias("month"))
        self.table.remove(keys, LEDGER_KEY)
