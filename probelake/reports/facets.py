"""Blocking aggregates by country, app and date for the dashboard's heatmaps and filters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    grouping_id,
    inline,
    try_divide,
    when,
)

from probelake.functions.blocking import (
    blocked_rate,
    blocking_counts,
    is_blocked,
    mechanism_counts,
)
from probelake.functions.common import sum_if, sum_columns
from probelake.reports.series import SERIES_KEY, filter_dated_rows
from probelake.sources.datasets import lake_rows, read_table
from probelake.sources.specs import APPS_BY_NAME

APPLICATIONS = tuple(APPS_BY_NAME)
FILTERS = ("country", "application", "date")
TEXT_FACETS = ("telecommunication_company", "resolver_network", "failure")

# A sketch of this size has a count error below 0.05% of its input rows. With a threshold of 0.75%,
# values with a frequency of at least 1% are always reported and those below 0.5% never are.
TRACKED_VALUES = 10_000
MIN_FREQUENT_SHARE = 0.0075


def world_map(rows: DataFrame, countries: DataFrame) -> DataFrame:
    """Aggregate blocking per country, including unmeasured countries and unmatched codes."""
    country_counts_df = (
        rows.groupBy(*SERIES_KEY)
        .agg(*blocking_counts())
        .groupBy("country")
        .agg(
            *sum_columns("measurements", "blocked"),
            count(when(col("blocked") > 0, col("application"))).alias("blocked_apps"),
        )
    )
    return (
        countries.join(country_counts_df, "country", "full")
        .fillna(0)
        .select(
            *countries.columns,
            "measurements",
            "blocked",
            blocked_rate().alias("blocked_rate"),
            "blocked_apps",
        )
    )


def country_months(
    rows: DataFrame, applications: Sequence[str] = APPLICATIONS
) -> DataFrame:
    """Compute the blocked rate per country and month, both overall and pivoted by app."""
    app_rates = [
        try_divide(
            sum_if(col("application") == name, "blocked"),
            sum_if(col("application") == name, "measurements"),
        ).alias(f"{name}_rate")
        for name in applications
    ]
    return (
        filter_dated_rows(rows)
        .groupBy(*SERIES_KEY, "month")
        .agg(*blocking_counts())
        .groupBy("country", "month")
        .agg(
            *sum_columns("measurements"),
            (F.sum("blocked") / F.sum("measurements")).alias("blocked_rate"),
            *app_rates,
        )
    )


def filter_counts(rows: DataFrame) -> DataFrame:
    """Count total, blocked and failed measurements per country, app and date."""
    return rows.groupBy(*FILTERS).agg(
        *blocking_counts(), *mechanism_counts(), count("failure").alias("failed")
    )


def filter_totals(rows: DataFrame) -> DataFrame:
    """Compute totals for every combination of the three filter dimensions.

    ``grouping_level`` is a bitmask of the rolled-up dimensions, which distinguishes subtotals from
    null values in the data. The cube expands pre-aggregated groups rather than raw measurements.
    """
    return (
        rows.groupBy(*FILTERS)
        .agg(*blocking_counts())
        .cube(*FILTERS)
        .agg(
            grouping_id().cast("int").alias("grouping_level"),
            *sum_columns("measurements", "blocked"),
        )
        .select("grouping_level", *FILTERS, "measurements", "blocked")
        .withColumn("blocked_rate", blocked_rate())
    )


def frequent_values(rows: DataFrame, facets: Sequence[str] = TEXT_FACETS) -> DataFrame:
    """Estimate the most frequent facet values in each app's blocked measurements.

    Only fixed-size frequent-item sketches are shuffled, regardless of facet cardinality.
    """
    top_k = int(1 / MIN_FREQUENT_SHARE) + 1
    return (
        rows.filter(is_blocked() & col("application").isNotNull())
        .unpivot("application", list(facets), "facet", "value")
        .filter(col("value").isNotNull())
        .groupBy("application", "facet")
        .agg(
            expr(f"approx_top_k(value, {top_k}, {TRACKED_VALUES})").alias("leaders"),
            count("*").alias("total"),
        )
        .select(
            "application",
            "facet",
            inline("leaders").alias("facet_value", "estimated_count"),
            "total",
        )
        .filter(col("estimated_count") >= col("total") * MIN_FREQUENT_SHARE)
    )


def country_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data for the dashboard's world map from a dataset's lake."""
    return world_map(
        lake_rows(spark, data_dir), read_table(spark, data_dir, "countries")
    )


def country_month_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data for the dashboard's country-by-month heatmap from a dataset's lake."""
    return country_months(lake_rows(spark, data_dir))


def facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a dataset's lake at the finest grain that the dashboard can filter on."""
    return filter_counts(lake_rows(spark, data_dir))


def facet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute a dataset's totals so that any filter combination is a single lookup."""
    return filter_totals(lake_rows(spark, data_dir))


def approx_top_facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top operators, resolvers and failures among a dataset's blocked measurements."""
    return frequent_values(lake_rows(spark, data_dir))
