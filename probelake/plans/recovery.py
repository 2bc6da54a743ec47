"""Reprocess quarantined lines that were rejected only for their start time format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from probelake.functions.times import parse_utc_day_lenient
from probelake.operators.normalize import (
    validate_lines,
    distinct_measurements,
    normalize,
)
from probelake.runtime import materialize, new_scratch_path
from probelake.schema import LAKE_COLUMNS, LINE_KEY
from probelake.sources.datasets import app_lines
from probelake.sources.lake import BY_MONTH, Lake
from probelake.sources.quarantine import Quarantine
from probelake.sources.specs import APPS, START_TIME_FIELD, SourceSpec, extra_columns


def recover(
    quarantine: Quarantine, lake: Lake, sources: Sequence[SourceSpec] = APPS
) -> DataFrame:
    """Move quarantined lines with an unambiguous date into the lake and return them.

    Loads parse strictly so that a change in a probe's timestamp format is detected. This job then
    recovers the affected measurements. They are merged before being released from quarantine, so
    an interruption causes no data loss or duplicates.
    """
    quarantine.table.recover()
    sources_with_time = [
        source.with_columns(written_time=START_TIME_FIELD) for source in sources
    ]
    recovered = (
        normalize(quarantine.lines_with_reason("bad_time"), sources_with_time)
        .withColumn("date", parse_utc_day_lenient(col("written_time")))
        .filter(col("date").isNotNull())
    )
    recovered = materialize(recovered.drop("line"), "recovered-lines")
    lake.merge(distinct_measurements(recovered, extra_columns(sources)))
    quarantine.release(recovered)
    return recovered.select("object_key", "line_no", "written_time", "date")


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine a dataset's invalid lines, then recover and return those with a parseable date."""
    root = new_scratch_path(spark, "recovery")
    quarantine = Quarantine(spark, f"{root}/rejected")
    lake = Lake(spark, f"{root}/lake", BY_MONTH)
    quarantine.add(validate_lines(app_lines(spark, data_dir)))
    recover(quarantine, lake)
    return lake.read().select(*LINE_KEY, "first_upload_day", *LAKE_COLUMNS)
