"""Measurement versioning: a probe corrects a result by resending it under the same id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, get, row_number, split

from probelake.functions.common import empty_to_null
from probelake.operators.normalize import valid_measurements
from probelake.schema import LAKE_COLUMNS
from probelake.sources.specs import APPS, SourceSpec

UID_FIELD = "measurement_uid"

MEASUREMENT_KEY = {"test_folder": "string", "measurement_id": "string"}

# A line's position in the archive. The version with the greatest position is the latest.
POSITION_COLUMNS = {
    "upload_day": "date",
    "hour_folder": "string",
    "country_folder": "string",
    "file_name": "string",
    "line_no": "bigint",
}


def extract_versions(
    lines: DataFrame, sources: Sequence[SourceSpec] = APPS
) -> DataFrame:
    """Return valid lines with their archive position and ``measurement_id`` (uid, else hash)."""
    sources_with_uid = [source.with_columns(uid=UID_FIELD) for source in sources]
    key_parts = split("object_key", "/", 6)
    return valid_measurements(lines, sources_with_uid).withColumns(
        {
            "measurement_id": coalesce(empty_to_null("uid"), "doc_id"),
            "hour_folder": get(key_parts, 2),
            "country_folder": get(key_parts, 3),
            "file_name": get(key_parts, 5),
        }
    )


def latest_versions(
    lines: DataFrame, sources: Sequence[SourceSpec] = APPS
) -> DataFrame:
    """Return the latest valid line for each test folder and measurement id.

    Spark keeps only the top row per id in each task before the shuffle, so an id with many
    versions does not cause skew.
    """
    # Put the id before the folder so most sort comparisons are resolved by the key prefix.
    id_window = Window.partitionBy("measurement_id", "test_folder")
    return (
        extract_versions(lines, sources)
        .select(*MEASUREMENT_KEY, *POSITION_COLUMNS, *LAKE_COLUMNS)
        .withColumn(
            "age", row_number().over(id_window.orderBy(*map(desc, POSITION_COLUMNS)))
        )
        .filter(col("age") == 1)
        .drop("age")
    )
