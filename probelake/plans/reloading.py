"""Overwrite lake partitions and report their row counts before and after."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from probelake.functions.common import empty_to_null, sum_columns
from probelake.operators.normalize import select_load_columns, valid_measurements
from probelake.runtime import cached, materialize, new_scratch_path
from probelake.schema import DAY_PARTITION
from probelake.sources.datasets import app_lines, lake_rows
from probelake.sources.lake import BY_DATE, Lake
from probelake.sources.specs import APPS


def _partition_keys(df: DataFrame, *metric_cols: Column) -> DataFrame:
    string_keys = [
        empty_to_null(name).alias(name) for name in ("country", "application")
    ]
    return df.select("date", *string_keys, *metric_cols)


def overwrite_partitions(lake: Lake, batch: DataFrame) -> DataFrame:
    """Overwrite each (date, country, application) partition present in the batch.

    Returns one row per lake partition, with its ``action`` ('kept', 'replaced' or 'created')
    and its row counts read from storage before and after the write.
    """
    lake.open_for_writing()
    with cached(batch):
        before = (
            _partition_keys(
                lake.read(), lit(1).alias("rows_before"), lit(0).alias("incoming")
            )
            .union(_partition_keys(batch, lit(0), lit(1)))
            .groupBy(*DAY_PARTITION)
            .agg(*sum_columns("rows_before", "incoming"))
        )
        before = materialize(before, "partitions-before")
        lake.overwrite_days(batch)

    after = _partition_keys(
        lake.read(),
        lit(True).alias("stored"),
        col("failure").isNotNull().alias("failed"),
    )
    rows_before = coalesce(F.sum("rows_before"), lit(0))
    action = (
        when(rows_before == 0, "created")
        .when(F.sum("incoming") > 0, "replaced")
        .otherwise("kept")
    )
    return (
        after.unionByName(before, allowMissingColumns=True)
        .groupBy(*DAY_PARTITION)
        .agg(
            action.alias("action"),
            rows_before.alias("rows_before"),
            count("stored").alias("rows_after"),
            count_if("failed").alias("failed_after"),
        )
    )


def lake_partition_overwrite(
    spark: SparkSession, data_dir: str, upload_day: date = date(2025, 4, 10)
) -> DataFrame:
    """Reload one upload day into a scratch copy of a dataset's lake and report the changes."""
    lake = Lake(spark, new_scratch_path(spark, "lake"), BY_DATE)
    lake.append(lake_rows(spark, data_dir))
    lines = app_lines(spark, data_dir).filter(col("upload_day") == upload_day)
    return overwrite_partitions(
        lake, select_load_columns(valid_measurements(lines), APPS)
    )
