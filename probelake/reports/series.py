"""Time series of measurement counts, used as input to reports and models."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from probelake.functions.blocking import blocking_counts
from probelake.functions.times import month_start

# Each time series covers one app in one country.
SERIES_KEY = ("country", "application")


def filter_dated_rows(rows: DataFrame) -> DataFrame:
    """Keep rows with a non-null date and add a ``month`` column."""
    return rows.filter(col("date").isNotNull()).withColumn("month", month_start())


def placed(rows: DataFrame) -> DataFrame:
    """Keep rows with a non-null date, country and app, and add a ``month`` column."""
    return filter_dated_rows(rows).filter(
        col("country").isNotNull() & col("application").isNotNull()
    )


def daily_series(rows: DataFrame) -> DataFrame:
    """Count total and blocked measurements per country, app and date."""
    return placed(rows).groupBy(*SERIES_KEY, "date").agg(*blocking_counts())


def monthly_series(rows: DataFrame) -> DataFrame:
    """Count total and blocked measurements per country, app and month."""
    return placed(rows).groupBy(*SERIES_KEY, "month").agg(*blocking_counts())


def baseline_rate(*stratum_columns: str) -> Column:
    """Compute the blocking rate of each row's stratum from pre-aggregated counts."""
    window = Window.partitionBy(*stratum_columns)
    return F.sum("blocked").over(window) / F.sum("measurements").over(window)
