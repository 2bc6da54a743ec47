"""Column expression helpers shared across jobs."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    lower,
    nullif,
    pmod,
    struct,
    trim,
    when,
    xxhash64,
)


def sum_columns(*names: str) -> list[Column]:
    """Return aggregates that sum partial counts, preserving the column names."""
    return [F.sum(name).alias(name) for name in names]


def sum_if(condition: Column, count_col: str) -> Column:
    """Sum a count column over the rows that match a condition; 0 if none match."""
    return F.sum(when(condition, col(count_col)).otherwise(0))


def min_max(name: str) -> list[Column]:
    """Return min and max aggregates, aliased ``first_<name>`` and ``last_<name>``."""
    return [F.min(name).alias(f"first_{name}"), F.max(name).alias(f"last_{name}")]


def merge_min_max(name: str) -> list[Column]:
    """Return aggregates that roll up ``min_max`` results from finer-grained groups."""
    min_col, max_col = f"first_{name}", f"last_{name}"
    return [F.min(min_col).alias(min_col), F.max(max_col).alias(max_col)]


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return the non-null value with the highest count, breaking ties by the smallest value."""
    return F.min(when(isnotnull(value_col), struct(-col(count_col), value_col)))[
        value_col
    ]


def share_at_least(count_col: str, total_col: str, threshold: Fraction) -> Column:
    """Check whether count / total is at least the threshold, without rounding error."""
    return (
        col(count_col) * threshold.denominator >= col(total_col) * threshold.numerator
    )


def bucket_of(keys: Sequence[str], num_buckets: int) -> Column:
    """Hash the key columns to a deterministic bucket id in ``[0, num_buckets)``."""
    return pmod(xxhash64(*keys), lit(num_buckets)).cast("int")


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def clean_name(text: Column | str) -> Column:
    """Trim and lowercase a name, returning null if the result is empty."""
    return lower(empty_to_null(trim(text)))
