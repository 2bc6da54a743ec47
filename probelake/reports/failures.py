"""Reports that classify measurement failures by type of network interference."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    lag,
    regexp_replace,
    try_divide,
    when,
    year,
)

from probelake.functions.blocking import (
    failure_class,
    flagged_class,
    has_network,
    is_blocked,
)
from probelake.functions.common import (
    merge_min_max,
    most_frequent,
    share_at_least,
    min_max,
    sum_columns,
)
from probelake.reports.series import SERIES_KEY, filter_dated_rows, placed
from probelake.sources.datasets import lake_rows

# Failure classes below this share of a month's measurements are treated as noise.
TECHNIQUE_SHARE = Fraction(1, 10)


def classify(rows: DataFrame) -> DataFrame:
    """Label each measurement with its failure class and whether the app was blocked."""
    return rows.select(
        "date",
        "country",
        "application",
        "autonomous_system_number",
        "failure",
        failure_class().alias("failure_class"),
        is_blocked().alias("blocked"),
    )


def class_shares(rows: DataFrame) -> DataFrame:
    """Compute each failure class's share of measurements per app and year."""
    app_year_window = Window.partitionBy("application", "year")
    return (
        rows.groupBy(
            "application",
            year("date").alias("year"),
            failure_class().alias("failure_class"),
        )
        .agg(
            count("*").alias("measurements"),
            count_distinct("country").alias("countries"),
        )
        .withColumn(
            "share", col("measurements") / F.sum("measurements").over(app_year_window)
        )
    )


def signatures(rows: DataFrame) -> DataFrame:
    """Group failure messages that differ only in their numbers to find unclassified patterns."""
    return (
        rows.filter(col("failure").isNotNull())
        .groupBy("failure", "country")
        .agg(count("*").alias("measurements"), *min_max("date"))
        .groupBy(regexp_replace("failure", "[0-9]+", "#").alias("signature"))
        .agg(
            *sum_columns("measurements"),
            count_distinct("failure").alias("variants"),
            count_distinct("country").alias("countries"),
            F.min("failure").alias("example"),
            *merge_min_max("date"),
        )
    )


def intercepting_networks(rows: DataFrame) -> DataFrame:
    """Find TLS interception per network and month, with the rate for the rest of the country."""
    group_keys = ["country", "autonomous_system_number", "month"]
    month_window = Window.partitionBy("country", "month")
    intercepted_by_others, measured_by_others = (
        F.sum(name).over(month_window) - col(name)
        for name in ("intercepted", "measurements")
    )
    is_mitm = failure_class() == "tls_mitm"
    return (
        filter_dated_rows(rows)
        .filter(has_network() & col("country").isNotNull())
        .withColumns(
            {name: when(is_mitm, col(name)) for name in ("application", "date")}
        )
        .groupBy(*group_keys)
        .agg(
            count("*").alias("measurements"),
            count("date").alias("intercepted"),
            (count("date") / count("*")).alias("intercepted_rate"),
            count_distinct("application").alias("affected_apps"),
            *min_max("date"),
        )
        .withColumn(
            "others_rate", try_divide(intercepted_by_others, measured_by_others)
        )
        .filter(col("intercepted") > 0)
    )


def technique_changes(rows: DataFrame, min_failures: int = 5) -> DataFrame:
    """Return the months in which the dominant blocking technique changes, per country and app.

    A measurement's technique is its known failure class, falling back to the class implied by its
    blocking flags. A month's dominant technique is the most frequent one, provided it accounts for
    at least ``min_failures`` measurements and 10% of the total. Months without one are skipped.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("month")
    class_col = failure_class()
    count_col = col("count")
    technique = when(class_col.isin("none", "other"), flagged_class()).otherwise(
        class_col
    )
    return (
        placed(rows)
        .groupBy(*SERIES_KEY, "month", technique.alias("technique"))
        .count()
        .groupBy(*SERIES_KEY, "month")
        .agg(
            most_frequent("technique", "count").alias("technique"),
            F.max(when(isnotnull("technique"), count_col)).alias("failures"),
            F.sum(count_col).alias("measurements"),
        )
        .filter(col("failures") >= min_failures)
        .filter(share_at_least("failures", "measurements", TECHNIQUE_SHARE))
        .withColumn("previous_month", lag("month").over(series_window))
        .withColumn("previous_technique", lag("technique").over(series_window))
        .filter(col("technique") != col("previous_technique"))
    )


def failure_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every measurement in a dataset's lake with its failure class and blocked status."""
    return classify(lake_rows(spark, data_dir))


def failure_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of failure classes per app and year in a dataset's lake."""
    return class_shares(lake_rows(spark, data_dir))


def failure_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group a dataset's free-text failures by signature to identify candidate failure classes."""
    return signatures(lake_rows(spark, data_dir))


def tls_interception_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the networks in a dataset's lake that present forged certificates."""
    return intercepting_networks(lake_rows(spark, data_dir))


def technique_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when the blocking technique changed per country and app in a dataset's lake."""
    return technique_changes(lake_rows(spark, data_dir))
