"""Order-independent checksums for comparing large DataFrames without shuffling their rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, xxhash64

CONTENT_COLUMNS = ("rows", "checksum")


def content(columns: Sequence[str]) -> list[Column]:
    """Return the ``rows`` and ``checksum`` aggregates. Both are additive across groups."""
    # xxhash64 skips nulls, so add null flags to distinguish rows like (x, null) and (null, x).
    row_hash = xxhash64(*columns, *[isnull(name) for name in columns])
    return [
        count("*").alias("rows"),
        F.sum(row_hash.cast("decimal(28)")).alias("checksum"),
    ]


def find_first_mismatch(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> Row | None:
    """Return the keys of a group whose row count or checksum differs, or None if all match."""
    combined = left.select(*keys, *CONTENT_COLUMNS).union(
        right.select(*keys, *CONTENT_COLUMNS)
    )
    return (
        combined.groupBy(combined.columns)
        .count()
        .filter(col("count") != 2)
        .select(*keys)
        .first()
    )
