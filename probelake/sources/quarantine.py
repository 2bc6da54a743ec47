"""Quarantine for raw lines that cannot be parsed as dated measurements, with source and reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from probelake.sources.partitioned import PartitionedTable

REJECTED_LINE_SCHEMA = {
    "object_key": "string",
    "line_no": "bigint",
    "test_folder": "string",
    "reason": "string",
    "line": "string",
}
_POSITION_KEY = ("object_key", "line_no")


class Quarantine:
    """Stores rejected lines keyed by file and line number, so reloading a file is idempotent."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = {**REJECTED_LINE_SCHEMA, "upload_day": "date", "upload_year": "int"}
        self.table = PartitionedTable(
            spark, str(path), schema, ["upload_year"], _POSITION_KEY
        )

    @staticmethod
    def _as_stored(lines: DataFrame) -> DataFrame:
        return lines.withColumn("upload_year", year("upload_day"))

    def add(self, checked_lines: DataFrame) -> None:
        """Insert the lines that have a rejection reason, skipping any already quarantined."""
        rejected = checked_lines.filter(col("reason").isNotNull())
        self.table.insert_missing(
            self._as_stored(rejected), _POSITION_KEY, "upload_day"
        )

    def release(self, lines: DataFrame) -> None:
        """Delete lines from the quarantine, rewriting only the affected year partitions."""
        self.table.remove(self._as_stored(lines), _POSITION_KEY)

    def read(self) -> DataFrame:
        """Return all rejected lines, untruncated."""
        return self.table.read().select(*REJECTED_LINE_SCHEMA)

    def lines_with_reason(self, reason: str) -> DataFrame:
        """Return the lines rejected for ``reason`` in the numbered-line schema that loads expect."""
        return (
            self.table.read()
            .filter(col("reason") == reason)
            .drop("reason", "upload_year")
        )
