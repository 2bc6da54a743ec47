"""Compare DNS and TCP blocking: trends, peaks, persistence and breakdown by resolver."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lag,
    lit,
    min_by,
    struct,
    try_divide,
    when,
    year,
)

from probelake.functions.blocking import MECHANISMS, is_flag_set, is_flag_tested
from probelake.functions.common import clean_name, share_at_least, sum_columns
from probelake.functions.times import month_number
from probelake.operators.runs import assign_run_ids
from probelake.reports.series import filter_dated_rows
from probelake.sources.datasets import lake_rows

# A mechanism is active in a month if at least this share of its tests detected blocking.
ACTIVE_SHARE = Fraction(1, 10)


def _flag_counts() -> list[Column]:
    return [
        count_expr
        for mechanism in MECHANISMS
        for count_expr in (
            count_if(is_flag_tested(mechanism)).alias(f"{mechanism}_tested"),
            count_if(is_flag_set(mechanism)).alias(f"{mechanism}_blocked"),
        )
    ]


def _monthly_by_mechanism(rows: DataFrame, group_column: str) -> DataFrame:
    """Return ``tested`` and ``hits`` counts per ``group_column``, month and mechanism."""
    mechanism_structs = [
        struct(
            lit(mechanism).alias("mechanism"),
            col(f"{mechanism}_tested").alias("tested"),
            col(f"{mechanism}_blocked").alias("hits"),
        )
        for mechanism in MECHANISMS
    ]
    counts_df = (
        filter_dated_rows(rows).groupBy(group_column, "month").agg(*_flag_counts())
    )
    return counts_df.select(group_column, "month", inline(array(*mechanism_structs)))


def monthly_mechanisms(rows: DataFrame) -> DataFrame:
    """Return monthly counts and blocking rates per mechanism, plus the count blocked by both."""
    both_blocked = count_if(is_flag_set("dns") & is_flag_set("tcp"))
    rates = {
        f"{mechanism}_rate": try_divide(f"{mechanism}_blocked", f"{mechanism}_tested")
        for mechanism in MECHANISMS
    }
    return (
        filter_dated_rows(rows)
        .groupBy("month")
        .agg(
            count("*").alias("measurements"),
            *_flag_counts(),
            both_blocked.alias("both_blocked"),
        )
        .withColumns(rates)
    )


def peaks(rows: DataFrame) -> DataFrame:
    """Return the peak year and peak month by hits per app and mechanism; ties go to the earliest."""
    group_columns = ["application", "mechanism"]
    return (
        _monthly_by_mechanism(rows, "application")
        .filter(col("hits") > 0)
        .withColumn("year", year("month"))
        .withColumn(
            "year_hits", F.sum("hits").over(Window.partitionBy(*group_columns, "year"))
        )
        .groupBy(*group_columns)
        .agg(
            F.sum("hits").alias("total_hits"),
            min_by("year", struct(-col("year_hits"), "year")).alias("peak_year"),
            F.max("year_hits").alias("peak_year_hits"),
            min_by("month", struct(-col("hits"), "month")).alias("peak_month"),
            F.max("hits").alias("peak_month_hits"),
        )
    )


def persistence(rows: DataFrame, active_share: Fraction = ACTIVE_SHARE) -> DataFrame:
    """Return the share of active months and the longest active streak per country and mechanism."""
    group_columns = ["country", "mechanism"]
    is_active = col("active")
    streak_length = col("active_months")
    month_window = Window.partitionBy(*group_columns).orderBy("month")
    monthly_df = (
        _monthly_by_mechanism(rows, "country")
        .filter(col("tested") > 0)
        .withColumn("active", share_at_least("hits", "tested", active_share))
    )
    is_consecutive = (
        month_number("month") - lag(month_number("month")).over(month_window) == 1
    )
    longest_streak_start = min_by("start", struct(-streak_length, "start"))
    return (
        assign_run_ids(
            monthly_df,
            month_window,
            is_active & lag(is_active).over(month_window) & is_consecutive,
        )
        .groupBy(*group_columns, "run")
        .agg(
            count("*").alias("tested_months"),
            count_if(is_active).alias("active_months"),
            F.min("month").alias("start"),
        )
        .groupBy(*group_columns)
        .agg(
            *sum_columns("tested_months", "active_months"),
            (F.sum(streak_length) / F.sum("tested_months")).alias("persistence"),
            F.max(streak_length).alias("longest_streak"),
            when(F.max(streak_length) > 0, longest_streak_start).alias("streak_start"),
        )
    )


def dns_by_resolver(rows: DataFrame) -> DataFrame:
    """Aggregate DNS blocking by country and resolver kind: the operator's own, other or unknown.

    Telegram is excluded because its flag indicates HTTP blocking.
    """
    is_own_resolver = col("resolver") == clean_name("telecommunication_company")
    resolver_kind = (
        when(is_own_resolver, "own")
        .when(~is_own_resolver, "other")
        .otherwise("unknown")
    )
    return (
        rows.filter(is_flag_tested("dns") & ~col("application").eqNullSafe("telegram"))
        .groupBy("country", "telecommunication_company", "resolver_network")
        .agg(
            count("*").alias("tested"),
            count_if(is_flag_set("dns")).alias("dns_blocked"),
        )
        .withColumn("resolver", clean_name("resolver_network"))
        .groupBy("country", resolver_kind.alias("resolver_kind"))
        .agg(
            *sum_columns("tested", "dns_blocked"),
            (F.sum("dns_blocked") / F.sum("tested")).alias("dns_rate"),
            count_distinct("resolver").alias("resolvers"),
        )
    )


def blocking_mechanism_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly DNS and TCP blocking trends in a dataset's lake."""
    return monthly_mechanisms(lake_rows(spark, data_dir))


def blocking_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak blocking periods per app and mechanism in a dataset's lake."""
    return peaks(lake_rows(spark, data_dir))


def blocking_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how persistent blocking is for each country in a dataset's lake."""
    return persistence(lake_rows(spark, data_dir))


def resolver_dns_blocking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where third-party resolvers bypass DNS blocking in a dataset's lake."""
    return dns_by_resolver(lake_rows(spark, data_dir))
