"""Association rule mining for conditions under which measurements are mostly blocked."""

import math
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    grouping_id,
    isnull,
    lit,
    try_divide,
    year,
)

from probelake.functions.blocking import blocked_rate, blocking_counts
from probelake.functions.common import share_at_least, sum_columns
from probelake.reports.series import filter_dated_rows
from probelake.runtime import materialize
from probelake.schema import NETWORK_COLUMN
from probelake.sources.datasets import lake_rows

ATTRIBUTES = ("country", "application", NETWORK_COLUMN, "resolver_network", "year")

# Attributes with far more distinct values than could ever appear in rules.
_HIGH_CARDINALITY_ATTRIBUTES = (NETWORK_COLUMN, "resolver_network")


def _collapse_rare_values(counts: DataFrame, min_support_count: int) -> DataFrame:
    """Null out high-cardinality values below the support threshold and re-aggregate the counts."""
    pruned = counts
    for name in _HIGH_CARDINALITY_ATTRIBUTES:
        totals = counts.groupBy(col(name).alias("frequent")).agg(
            *sum_columns("blocked")
        )
        frequent = totals.filter(col("blocked") >= min_support_count).select("frequent")
        pruned = pruned.join(frequent, col(name) == col("frequent"), "left")
        pruned = pruned.drop(name).withColumnRenamed("frequent", name)
    return pruned.groupBy(*ATTRIBUTES).agg(*sum_columns("measurements", "blocked"))


def mine_rules(
    rows: DataFrame,
    max_conditions: int = 3,
    min_confidence: Fraction = Fraction(1, 2),
    min_blocked: int = 5,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Mine dated rows for all blocking rules that meet the size, support and confidence limits.

    A null attribute in the result is a wildcard. ``min_support`` is a fraction of all dated rows.
    Rows are pre-aggregated by all attributes, and only those counts are rolled up.
    """
    groups = (
        filter_dated_rows(rows).withColumn("year", year("date")).groupBy(*ATTRIBUTES)
    )
    groups = materialize(groups.agg(*blocking_counts()), "rule-cells")
    total, overall_rate = groups.agg(
        F.sum("measurements"), F.sum("blocked") / F.sum("measurements")
    ).first()
    min_support_count = max(min_blocked, math.ceil((total or 0) * min_support))

    grouping_sets = [
        list(subset)
        for size in range(1, max_conditions + 1)
        for subset in combinations(ATTRIBUTES, size)
    ]
    # A group is a rule only if all of its nulls are wildcards introduced by the grouping set.
    null_count = sum(isnull(name).cast("int") for name in ATTRIBUTES)
    return (
        _collapse_rare_values(groups, min_support_count)
        .groupingSets(grouping_sets, *ATTRIBUTES)
        .agg(
            *sum_columns("measurements", "blocked"),
            bit_count(grouping_id()).alias("left_open")
        )
        .filter(null_count == col("left_open"))
        .filter(col("blocked") >= min_support_count)
        .filter(share_at_least("blocked", "measurements", min_confidence))
        .withColumn("confidence", blocked_rate())
        .withColumn("lift", try_divide("confidence", lit(overall_rate)))
        .drop("left_open")
    )


def blocking_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine blocking rules from a dataset's lake using the default thresholds."""
    return mine_rules(lake_rows(spark, data_dir))
