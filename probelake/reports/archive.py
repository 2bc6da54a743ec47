"""Reports on bucket contents, computed from the object listing only."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    lit,
    map_from_arrays,
    when,
    year,
)

from probelake.functions.common import sum_if
from probelake.functions.keys import (
    has_expected_depth,
    is_measurement_file,
    key_day,
    parent_folder,
    tests_named,
)
from probelake.operators.joins import join_null_safe
from probelake.operators.order_statistics import exact_median
from probelake.sources.archive import build_calendar
from probelake.sources.catalog import CATALOG_TESTS, CATALOG_YEARS
from probelake.sources.datasets import read_table

SMALL_OBJECT_BYTES = 1 << 20
LARGE_OBJECT_BYTES = 128 << 20


def day_coverage(
    listing: DataFrame,
    years: range = CATALOG_YEARS,
    tests: Sequence[str] = CATALOG_TESTS,
) -> DataFrame:
    """Return total and catalogued object counts and bytes for each day prefix in ``years``."""
    key = col("object_key")
    is_catalogued = (
        is_measurement_file(key) & array_max(tests_named(key, tests)).isNotNull()
    )
    totals = (
        listing.select(
            key_day(key).alias("day"), is_catalogued.alias("catalogued"), "size"
        )
        .groupBy("day")
        .agg(
            count("*").alias("objects"),
            F.sum("size").alias("bytes"),
            count_if("catalogued").alias("catalogued_objects"),
            sum_if(col("catalogued"), "size").alias("catalogued_bytes"),
        )
    )
    days = build_calendar(
        listing.sparkSession, date(years[0], 1, 1), date(years[-1], 12, 31)
    )
    return days.join(totals, "day", "left").fillna(0)


def upload_gaps(
    listing: DataFrame,
    years: range = CATALOG_YEARS,
    tests: Sequence[str] = CATALOG_TESTS,
) -> DataFrame:
    """Return the date ranges with no files for each test, up to the last day with any upload."""
    key = col("object_key")
    day = col("day")
    is_present = col("present")
    days = (
        listing.filter(is_measurement_file(key))
        .groupBy(key_day(key).alias("day"))
        .agg(
            array(*[bool_or(key.contains(f"/{test}/")) for test in tests]).alias(
                "has_files"
            )
        )
        .filter(array_contains("has_files", True) & year(day).isin(list(years)))
    )
    has_files_by_test = map_from_arrays(lit(list(tests)), "has_files")
    window = Window.partitionBy("test_folder").orderBy("day")
    day_before_start = lit(date(years[0], 1, 1) - timedelta(days=1))
    # A gap ends the day before the next day with files, or on the last expected day.
    return (
        days.select("day", explode(has_files_by_test).alias("test_folder", "present"))
        .withColumn("is_last", lead(day).over(window).isNull())
        .filter(is_present | col("is_last"))
        .select(
            "test_folder",
            date_add(coalesce(lag(day).over(window), day_before_start), 1).alias(
                "gap_start"
            ),
            when(is_present, date_sub(day, 1)).otherwise(day).alias("gap_end"),
        )
        .withColumn("missing_days", datediff("gap_end", "gap_start") + 1)
        .filter(col("missing_days") > 0)
    )


def storage_report(listing: DataFrame) -> DataFrame:
    """Return object counts and sizes per year, test and file type for backfill planning.

    Keys that do not match the bucket layout are grouped under a null year and test.
    """
    key = col("object_key")
    size = col("size")
    group_cols = ["year", "test_folder", "file_type"]
    file_type = (
        when(is_measurement_file(key), "jsonl.gz")
        .when(key.endswith(".tar.gz"), "tar.gz")
        .otherwise("other")
    )
    size_counts = (
        listing.withColumn("year", when(has_expected_depth(key), year(key_day(key))))
        .withColumn("test_folder", when(col("year").isNotNull(), parent_folder(key)))
        .withColumn("file_type", file_type)
        .groupBy(*group_cols, "size")
        .agg(count("*").alias("weight"))
    )
    totals = size_counts.groupBy(*group_cols).agg(
        F.sum("weight").alias("objects"),
        F.sum(size * col("weight")).alias("bytes"),
        F.max(size).alias("largest_size"),
        sum_if(size < SMALL_OBJECT_BYTES, "weight").alias("small_objects"),
        sum_if(size > LARGE_OBJECT_BYTES, "weight").alias("large_objects"),
    )
    return join_null_safe(
        totals, exact_median(size_counts, group_cols, "size"), group_cols
    ).select(
        *group_cols,
        "objects",
        "bytes",
        "largest_size",
        col("median").alias("median_size"),
        "small_objects",
        "large_objects",
    )


def catalog_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily object counts and bytes for a dataset's bucket, including empty days."""
    return day_coverage(read_table(spark, data_dir, "object_listing"))


def catalog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a dataset's bucket has no files for a test."""
    return upload_gaps(read_table(spark, data_dir, "object_listing"))


def archive_storage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a dataset's bucket storage by year, test and file type before a backfill."""
    return storage_report(read_table(spark, data_dir, "object_listing"))
