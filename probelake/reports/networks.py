"""Network-level reports: rankings, blocking scope, app co-occurrence, name history and coverage."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    trim,
    try_divide,
    when,
    xxhash64,
    year,
)

from probelake.functions.blocking import (
    blocked_rate,
    blocking_counts,
    has_network,
    is_blocked,
    is_mostly_blocked,
)
from probelake.functions.common import (
    empty_to_null,
    most_frequent,
    share_at_least,
    sum_if,
    sum_columns,
)
from probelake.operators.runs import assign_run_ids
from probelake.reports.series import SERIES_KEY, filter_dated_rows, placed
from probelake.runtime import new_scratch_path
from probelake.schema import NETWORK_COLUMN
from probelake.sources.datasets import lake_rows
from probelake.sources.partitioned import PartitionedTable

NATIONWIDE_SHARE = Fraction(4, 5)

# 2^14 registers give distinct counts a standard error of 0.8%.
SKETCH_PRECISION = 14
_SKETCH_COLUMNS = ("networks", "blocked_networks")


def worst_networks(rows: DataFrame, top: int = 5) -> DataFrame:
    """Return each country's top networks by blocked count, with their most frequent operator name."""
    company_column = "telecommunication_company"
    rank_window = Window.partitionBy("country").orderBy(
        desc("blocked"), "measurements", NETWORK_COLUMN
    )
    return (
        rows.filter(has_network() & col("country").isNotNull())
        .groupBy("country", NETWORK_COLUMN, empty_to_null(company_column).alias("name"))
        .agg(*blocking_counts())
        .groupBy("country", NETWORK_COLUMN)
        .agg(
            most_frequent("name", "measurements").alias(company_column),
            *sum_columns("measurements", "blocked"),
        )
        .filter(col("blocked") > 0)
        .withColumn("network_rank", row_number().over(rank_window))
        .filter(col("network_rank") <= top)
        .select(
            "country",
            NETWORK_COLUMN,
            "network_rank",
            company_column,
            "measurements",
            "blocked",
        )
        .withColumn("blocked_rate", blocked_rate())
    )


def scopes(rows: DataFrame) -> DataFrame:
    """Classify blocking scope, from single-network to nationwide, per country, app and month."""
    scope = (
        when(col("networks") == 1, "undetermined")
        .when(
            share_at_least("blocking_networks", "networks", NATIONWIDE_SHARE),
            "nationwide",
        )
        .when(col("blocking_networks") == 1, "single_network")
        .otherwise("several_networks")
    )
    return (
        placed(rows)
        .filter(has_network())
        .groupBy(*SERIES_KEY, "month", NETWORK_COLUMN)
        .agg(*blocking_counts())
        .groupBy(*SERIES_KEY, "month")
        .agg(
            count("*").alias("networks"),
            count_if(is_mostly_blocked()).alias("blocking_networks"),
        )
        .filter(col("blocking_networks") > 0)
        .withColumn("scope", scope)
    )


def apps_down_together(rows: DataFrame) -> DataFrame:
    """Count how often each pair of apps was blocked on the same network and day, per country.

    Each network-day is reduced to a pattern of app statuses, and identical patterns are counted.
    Pairs are generated from a country's few distinct patterns to avoid exploding every network-day.
    """
    patterns_df = (
        placed(rows)
        .filter(has_network())
        .groupBy("country", NETWORK_COLUMN, "date", "application")
        .agg(bool_or(is_blocked()).alias("down"))
        .groupBy("country", NETWORK_COLUMN, "date")
        .agg(sort_array(collect_list(struct("application", "down"))).alias("apps"))
        .filter(size("apps") > 1)
        .groupBy("country", "apps")
        .agg(count("*").alias("network_days"))
    )
    a_down, b_down = col("a.down"), col("b.down")
    union_count = col("both_down") + col("only_a") + col("only_b")
    return (
        patterns_df.select("*", posexplode("apps").alias("place", "a"))
        .withColumn("b", explode(F.slice("apps", col("place") + 2, size("apps"))))
        .groupBy(
            "country",
            col("a.application").alias("application_a"),
            col("b.application").alias("application_b"),
        )
        .agg(
            *sum_columns("network_days"),
            sum_if(a_down & b_down, "network_days").alias("both_down"),
            sum_if(a_down & ~b_down, "network_days").alias("only_a"),
            sum_if(~a_down & b_down, "network_days").alias("only_b"),
        )
        .withColumn("jaccard", try_divide("both_down", union_count))
    )


def name_history(rows: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each network's operator name so reports can track renames."""
    date_window = Window.partitionBy(NETWORK_COLUMN).orderBy("date")
    daily_names_df = (
        filter_dated_rows(rows)
        .withColumn("name", trim("telecommunication_company"))
        .filter(has_network() & (col("name") != ""))
        .groupBy(NETWORK_COLUMN, "date", "name")
        .count()
        .groupBy(NETWORK_COLUMN, "date")
        .agg(most_frequent("name", "count").alias("operator_name"))
    )
    is_unchanged = col("operator_name") == lag("operator_name").over(date_window)
    valid_to = lead("valid_from").over(
        Window.partitionBy(NETWORK_COLUMN).orderBy("version")
    )
    return (
        assign_run_ids(daily_names_df, date_window, is_unchanged)
        .groupBy(
            NETWORK_COLUMN, col("run").cast("int").alias("version"), "operator_name"
        )
        .agg(F.min("date").alias("valid_from"), count("*").alias("measured_days"))
        .withColumn("valid_to", valid_to)
        .select(
            NETWORK_COLUMN,
            "version",
            "operator_name",
            "valid_from",
            "valid_to",
            "measured_days",
        )
    )


class CoverageSketches:
    """HyperLogLog sketches of measured and blocking networks, per country and year.

    Sketches merge without double counting, so totals do not require rescanning the lake and each
    year can be refreshed independently.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        column_types = {
            "year": "int",
            "country": "string",
            **dict.fromkeys(_SKETCH_COLUMNS, "binary"),
        }
        self.table = PartitionedTable(spark, str(path), column_types, ["year"])

    def refresh(self, rows: DataFrame) -> None:
        """Overwrite the sketch partitions for the years in ``rows``, which must cover them in full."""
        # HLL sketches skip empty strings, so hash the value first.
        network_hash = xxhash64(NETWORK_COLUMN)
        self.table.overwrite_partitions(
            filter_dated_rows(rows)
            .filter(has_network() & col("country").isNotNull())
            .groupBy(year("date").alias("year"), "country", NETWORK_COLUMN)
            .agg(bool_or(is_blocked()).alias("blocked"))
            .groupBy("year", "country")
            .agg(
                hll_sketch_agg(network_hash, SKETCH_PRECISION).alias("networks"),
                hll_sketch_agg(
                    when(col("blocked"), network_hash), SKETCH_PRECISION
                ).alias("blocked_networks"),
            )
        )

    def estimates(self) -> DataFrame:
        """Estimate distinct network counts per country and year, per country, per year and overall."""
        level = lit(["country_year", "country", "year", "all"])[
            grouping_id().cast("int")
        ]
        counts = [
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in _SKETCH_COLUMNS
        ]
        return (
            self.table.read()
            .cube("country", "year")
            .agg(level.alias("level"), *counts)
            .select("level", "country", "year", *_SKETCH_COLUMNS)
        )


def coverage(rows: DataFrame, sketch_dir: str) -> DataFrame:
    """Refresh the sketches for the years in ``rows`` and return estimates from all stored sketches."""
    sketches = CoverageSketches(rows.sparkSession, sketch_dir)
    sketches.refresh(rows)
    return sketches.estimates()


def top_blocking_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five blocking networks per country in a dataset's lake."""
    return worst_networks(lake_rows(spark, data_dir))


def blocking_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each month's blocking in a dataset's lake as nationwide or network-specific."""
    return scopes(lake_rows(spark, data_dir))


def cross_app_blocking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which apps are blocked together in each country in a dataset's lake."""
    return apps_down_together(lake_rows(spark, data_dir))


def network_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operator name history of each network in a dataset's lake."""
    return name_history(lake_rows(spark, data_dir))


def approx_network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct counts of measured and blocking networks in a dataset's lake."""
    return coverage(
        lake_rows(spark, data_dir), new_scratch_path(spark, "coverage-sketches")
    )
