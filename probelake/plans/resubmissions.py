"""Keep the latest version of each measurement when probes resubmit corrected results."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from probelake.operators.versions import (
    MEASUREMENT_KEY,
    POSITION_COLUMNS,
    latest_versions,
)
from probelake.runtime import cached, materialize, new_scratch_path
from probelake.schema import LAKE_COLUMNS, MEASUREMENT_SCHEMA
from probelake.sources.datasets import app_lines
from probelake.sources.partitioned import PartitionedTable, prefilter_by_keys
from probelake.sources.specs import APPS, SourceSpec

_KEY = list(MEASUREMENT_KEY)


class LatestMeasurements:
    """A table with one row per measurement, partitioned by upload day.

    A correction can change any value, including the date, so earlier versions are found with a
    column-pruned scan of IDs. For small batches, the scan is prefiltered before the shuffle. Only
    partitions containing a superseded version are rewritten.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = {**MEASUREMENT_KEY, **POSITION_COLUMNS, **MEASUREMENT_SCHEMA}
        self.table = PartitionedTable(spark, str(path), schema, ["upload_day"])

    def upsert(self, lines: DataFrame, sources: Sequence[SourceSpec] = APPS) -> None:
        """Upsert a batch of lines. The operation is idempotent and independent of batch order.

        New versions are written before old ones are deleted, so an interruption loses no data
        and a rerun completes the deletion.
        """
        incoming = latest_versions(lines, sources)
        self.table.recover()
        if not self.table.exists():
            self.table.append(incoming)
            return
        position = struct(*POSITION_COLUMNS)
        with cached(incoming):
            matched = (
                prefilter_by_keys(self.table.read(), incoming, _KEY)
                .join(incoming.select(*_KEY, position.alias("offered")), _KEY)
                .withColumn("superseded", position < col("offered"))
                .select(*_KEY, *POSITION_COLUMNS, "superseded")
            )
            matched = materialize(matched, "known-measurements")
            self.table.append(
                incoming.join(matched.filter(~col("superseded")), _KEY, "anti")
            )
        self.table.remove(matched.filter("superseded"), [*_KEY, *POSITION_COLUMNS])

    def read(self) -> DataFrame:
        """Return the current version of each measurement."""
        return self.table.read().select(*_KEY, "upload_day", *LAKE_COLUMNS)


def resubmission_upsert(
    spark: SparkSession, data_dir: str, recent_from: date = date(2025, 4, 10)
) -> DataFrame:
    """Upsert a dataset's recent uploads and then its history; return the latest versions."""
    table = LatestMeasurements(spark, new_scratch_path(spark, "latest-measurements"))
    lines = app_lines(spark, data_dir)
    is_recent = col("upload_day") >= recent_from
    table.upsert(lines.filter(is_recent))
    table.upsert(lines.filter(~is_recent))
    return table.read()
