"""Detect change points in blocking rates by binary segmentation, to date policy changes."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    collect_list,
    inline,
    sort_array,
    struct,
)

from probelake.functions.blocking import accessibility
from probelake.functions.common import min_max, sum_columns
from probelake.reports.series import SERIES_KEY, monthly_series
from probelake.sources.datasets import lake_rows

# A split must increase the binomial log-likelihood by more than this.
MIN_GAIN = 10.0
# Splits with gains within this tolerance are tied, and the earliest is chosen.
TIE_TOLERANCE = 1e-6


def _make_segmenter(min_gain: float):
    """Build an Arrow UDF that maps each series' monthly counts to a segment id per month."""

    def log_lik(totals: np.ndarray, blocked: np.ndarray) -> np.ndarray:
        counts = np.stack([blocked, totals - blocked])
        return (counts * np.log(np.where(counts > 0, counts / totals, 1.0))).sum(axis=0)

    def segment(measurements: np.ndarray, blocked: np.ndarray) -> np.ndarray:
        is_change_point = np.zeros(len(measurements), dtype=np.int32)
        pending_ranges = [(0, len(measurements))]
        while pending_ranges:
            start, end = pending_ranges.pop()
            n = measurements[start:end].cumsum()
            b = blocked[start:end].cumsum()
            split_log_lik = log_lik(n[:-1], b[:-1]) + log_lik(
                n[-1] - n[:-1], b[-1] - b[:-1]
            )
            gains = split_log_lik - log_lik(n[-1:], b[-1:])
            if len(gains) and gains.max() > min_gain:
                split_index = (
                    start + 1 + int(np.argmax(gains >= gains.max() - TIE_TOLERANCE))
                )
                is_change_point[split_index] = 1
                pending_ranges += [(start, split_index), (split_index, end)]
        return is_change_point.cumsum(dtype=np.int32)

    def segment_batch(measurements: pa.Array, blocked: pa.Array) -> pa.Array:
        segment_ids = [
            segment(n.values.to_numpy(), b.values.to_numpy())
            for n, b in zip(measurements, blocked)
        ]
        return pa.array(segment_ids, pa.list_(pa.int32()))

    return arrow_udf(segment_batch, "array<int>")


def steady_periods(rows: DataFrame, min_gain: float = MIN_GAIN) -> DataFrame:
    """Split the monthly series of each country and app at change points in its blocking rate.

    Monthly counts are aggregated in Spark, so only short per-series arrays are sent to Python.
    """
    months = sort_array(collect_list(struct("month", "measurements", "blocked")))
    return (
        monthly_series(rows)
        .groupBy(*SERIES_KEY)
        .agg(months.alias("months"))
        .withColumn(
            "segment",
            _make_segmenter(min_gain)("months.measurements", "months.blocked"),
        )
        .select(*SERIES_KEY, inline(arrays_zip("months", "segment")))
        .select(*SERIES_KEY, "segment", "months.*")
        .groupBy(*SERIES_KEY, "segment")
        .agg(*min_max("month"), *sum_columns("measurements", "blocked"))
        .withColumn("accessibility", accessibility())
        .drop("segment")
    )


def accessibility_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when blocking policy changed for each country and app in a dataset's lake."""
    return steady_periods(lake_rows(spark, data_dir))
