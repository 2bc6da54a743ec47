"""Group consecutive rows of a time series into runs (gaps and islands)."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import coalesce, count_if, lit


def assign_run_ids(
    df: DataFrame, window: WindowSpec, continues_run: Column
) -> DataFrame:
    """Add a ``run`` id that starts at 1 and increments wherever ``continues_run`` is false or null.

    Each window partition is sorted in one task, so aggregate to one row per hour, day or month
    first. Partition size is then bounded by the time range, regardless of the measurement count.
    """
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        df.withColumn("opens_run", ~coalesce(continues_run, lit(False)))
        .withColumn("run", count_if("opens_run").over(cumulative_window))
        .drop("opens_run")
    )
