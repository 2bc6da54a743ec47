"""Exact ranks and medians within groups that may be too large for one task."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, shiftright

from probelake.operators.joins import join_null_safe, never_broadcast
from probelake.runtime import parallelism

# Integers are bucketed by their high bits, so a bucket (band) has at most 65,536 distinct values.
_BAND_BITS = 16


def _preceding_weight(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("weight").over(window) - col("weight")


def _band_offsets(bucketed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each bucket's weight, the weight of preceding buckets and the group's total weight."""
    return (
        bucketed.groupBy(*keys, "band")
        .agg(F.sum("weight").alias("weight"))
        .select(
            *keys,
            "band",
            col("weight").alias("band_weight"),
            _preceding_weight(keys, ["band"]).alias("below_band"),
            F.sum("weight").over(Window.partitionBy(*keys)).alias("group_weight"),
        )
    )


def exact_median(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact ``median`` of an integer column for each group.

    ``histogram`` has one row per group and value, with the number of occurrences in ``weight``.
    Bucket totals locate the median, so only the one or two buckets containing it are sorted.
    For an even count, the two middle values are averaged.
    """

    def contains_median(offset: Column, weight: Column) -> Column:
        return (offset * 2 <= col("group_weight")) & (
            (offset + weight) * 2 >= col("group_weight")
        )

    bucketed = histogram.select(
        *keys, value_col, "weight", shiftright(value_col, _BAND_BITS).alias("band")
    )
    median_buckets = _band_offsets(bucketed, keys).filter(
        contains_median(col("below_band"), col("band_weight"))
    )
    return (
        join_null_safe(bucketed, median_buckets, [*keys, "band"])
        .withColumn(
            "before",
            col("below_band") + _preceding_weight([*keys, "band"], [value_col]),
        )
        .filter(contains_median(col("before"), col("weight")))
        .groupBy(*keys)
        .agg(avg(value_col).alias("median"))
    )


def rank_within(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``rank``, the row's 1-based position within its group.

    The first ``order_by`` column must be numeric with few ties. Its quantiles split each group into
    buckets that are sorted independently. A row's rank is its position in its bucket plus the row
    count of preceding buckets. The quantiles only balance the work; ranks are exact. ``df`` is
    scanned three times, so it should be materialized or cached.
    """
    num_buckets = parallelism(df.sparkSession)
    quantiles = df.approxQuantile(
        order_by[0],
        [i / num_buckets for i in range(1, num_buckets)],
        0.25 / num_buckets,
    )
    splits = [-math.inf, *sorted(set(quantiles) or {0.0}), math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol=order_by[0], outputCol="band")
    bucketed = bucketizer.transform(df).withColumn("weight", lit(1))
    rank = col("below_band") + _preceding_weight([*keys, "band"], order_by) + 1
    ranked = join_null_safe(
        bucketed, never_broadcast(_band_offsets(bucketed, keys)), [*keys, "band"]
    )
    return ranked.select(*df.columns, rank.alias("rank"))
