"""Join helpers for nullable and skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, floor, lit, pmod, xxhash64

NUM_SALTS = 4096
_LINES_PER_CHUNK = 10_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping the left side's key columns."""
    right_keys = {key: f"right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join, for joins where both sides grow with the data.

    Spark estimates size from Parquet files, which can be 100x smaller than the decoded rows.
    """
    return rows.hint("merge")


def salted_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[Column | str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table of any size, salting the join keys to handle skew.

    Hashing ``salt_columns`` distributes each key's rows over ``NUM_SALTS`` salts. A lookup row is
    replicated only to the salts its key uses, so rare keys are cheap and hot keys need not be known.
    Finding those salts requires a second scan of ``rows``, or a scan of ``keys_from``, a cheaper
    upstream DataFrame. Null keys never match. ``how`` is inner, left, semi or anti.
    """
    salt = pmod(xxhash64(*salt_columns), lit(NUM_SALTS))
    key_source = rows if keys_from is None else keys_from
    salted_keys = key_source.select(*keys, salt.alias("_salt")).distinct()
    replicated = never_broadcast(salted_keys.join(never_broadcast(lookup), list(keys)))
    return (
        rows.withColumn("_salt", salt)
        .join(replicated, [*keys, "_salt"], how)
        .drop("_salt")
    )


def join_file_metadata(
    lines: DataFrame,
    files: DataFrame,
    keys: Sequence[str],
    unparsed: DataFrame | None = None,
) -> DataFrame:
    """Join numbered lines to their file metadata, salting by line chunk to split up large files.

    If ``lines`` is already parsed, also pass the ``unparsed`` lines to avoid parsing twice.
    """
    chunk_id = floor(col("line_no") / _LINES_PER_CHUNK)
    return salted_lookup(lines, files, keys, [chunk_id], keys_from=unparsed)
