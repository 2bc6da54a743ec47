"""App accessibility reports: over time, before and after a date, by platform and by network."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    sqrt,
    try_divide,
    year,
)

from probelake.functions.blocking import (
    accessibility,
    blocking_counts,
    has_network,
    is_blocked,
)
from probelake.functions.common import clean_name, sum_columns
from probelake.reports.series import (
    SERIES_KEY,
    filter_dated_rows,
    placed,
    baseline_rate,
)
from probelake.schema import NETWORK_COLUMN
from probelake.sources.datasets import lake_rows

SHARP_DROP_THRESHOLD = Fraction(1, 10)


def monthly_accessibility(rows: DataFrame) -> DataFrame:
    """Compute the fraction of accessible measurements per app and month."""
    return (
        filter_dated_rows(rows)
        .groupBy("application", "month")
        .agg(
            count("*").alias("measurements"),
            count_if(~is_blocked()).alias("accessible"),
        )
        .withColumn("accessibility", col("accessible") / col("measurements"))
    )


def monthly_changes(
    rows: DataFrame, sharp_drop: Fraction = SHARP_DROP_THRESHOLD
) -> DataFrame:
    """Compare each app's accessibility with its previous measured month and flag sharp drops."""
    app_window = Window.partitionBy("application").orderBy("month")
    lag_columns = ("month", "accessibility", "accessible", "measurements")
    # Cross-multiply as decimals to avoid rounding errors when a drop equals the threshold.
    accessible, total, prev_accessible, prev_total = (
        col(name).cast("decimal(16)")
        for name in (
            "accessible",
            "measurements",
            "previous_accessible",
            "previous_measurements",
        )
    )
    scaled_drop = prev_accessible * total - accessible * prev_total
    is_sharp = (
        scaled_drop * sharp_drop.denominator
        >= total * prev_total * sharp_drop.numerator
    )
    return (
        monthly_accessibility(rows)
        .withColumns(
            {f"previous_{name}": lag(name).over(app_window) for name in lag_columns}
        )
        .select(
            "application",
            "month",
            "measurements",
            "accessibility",
            "previous_month",
            "previous_accessibility",
            (col("accessibility") - col("previous_accessibility")).alias("change"),
            coalesce(is_sharp, lit(False)).alias("sharp_drop"),
        )
    )


def before_and_after(rows: DataFrame, last_day_before: date) -> DataFrame:
    """Run a two-proportion z-test on accessibility before and after a date, per country and app."""
    is_before = col("before")
    is_accessible = col("reached")
    count_before = count_if(is_before)
    count_after = count_if(~is_before)
    rate_before = try_divide(count_if(is_before & is_accessible), count_before)
    rate_after = try_divide(count_if(~is_before & is_accessible), count_after)
    pooled = count_if(is_accessible) / count("*")
    size_factor = try_divide(lit(1), count_before) + try_divide(lit(1), count_after)
    change = rate_after - rate_before
    return (
        filter_dated_rows(rows)
        .withColumns(
            {"before": col("date") <= last_day_before, "reached": ~is_blocked()}
        )
        .groupBy(*SERIES_KEY)
        .agg(
            count_before.alias("measurements_before"),
            count_after.alias("measurements_after"),
            rate_before.alias("accessibility_before"),
            rate_after.alias("accessibility_after"),
            change.alias("change"),
            try_divide(change, sqrt(pooled * (1 - pooled) * size_factor)).alias(
                "z_score"
            ),
        )
    )


def platform_comparison(rows: DataFrame) -> DataFrame:
    """Compare observed and expected blocking per app and platform, adjusted by country and year."""
    platform = coalesce(clean_name("platform"), lit("unknown"))
    return (
        filter_dated_rows(rows)
        .groupBy(*SERIES_KEY, year("date").alias("year"), "platform")
        .agg(*blocking_counts())
        .withColumn(
            "expected_blocked", col("measurements") * baseline_rate(*SERIES_KEY, "year")
        )
        .groupBy("application", platform.alias("platform"))
        .agg(*sum_columns("measurements", "blocked", "expected_blocked"))
        .select(
            "application",
            "platform",
            "measurements",
            "blocked",
            accessibility().alias("accessibility"),
            "expected_blocked",
            try_divide("blocked", "expected_blocked").alias("blocked_ratio"),
        )
    )


def balanced_by_network(rows: DataFrame) -> DataFrame:
    """Compute monthly accessibility per country and app, raw and with networks weighted equally.

    A few high-volume probes can dominate a country's measurements. ``effective_networks`` is the
    equivalent number of equally sampled networks; a value near 1 means one operator dominates.
    """
    count_col = col("measurements")
    return (
        placed(rows)
        .filter(has_network())
        .groupBy(*SERIES_KEY, "month", NETWORK_COLUMN)
        .agg(*blocking_counts())
        .groupBy(*SERIES_KEY, "month")
        .agg(
            *sum_columns("measurements"),
            count("*").alias("networks"),
            (F.pow(F.sum(count_col), 2) / F.sum(F.pow(count_col, 2))).alias(
                "effective_networks"
            ),
            (1 - F.sum("blocked") / F.sum(count_col)).alias("accessibility"),
            avg(accessibility()).alias("balanced_accessibility"),
        )
    )


def accessibility_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly accessibility for each app in a dataset's lake."""
    return monthly_accessibility(lake_rows(spark, data_dir))


def accessibility_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sharp monthly drops in app accessibility in a dataset's lake."""
    return monthly_changes(lake_rows(spark, data_dir))


def accessibility_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test a dataset's lake for accessibility changes after 2023, per country and app."""
    return before_and_after(lake_rows(spark, data_dir), date(2023, 12, 31))


def platform_accessibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare blocking across device platforms in a dataset's lake."""
    return platform_comparison(lake_rows(spark, data_dir))


def network_balanced_accessibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a dataset's accessibility, adjusted for oversampled networks."""
    return balanced_by_network(lake_rows(spark, data_dir))
