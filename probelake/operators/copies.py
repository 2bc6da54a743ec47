"""Operators for expanding aggregated row counts back into individual rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence

from probelake.runtime import parallelism


def expand_copies(row_counts: DataFrame, chunk_size: int = 100_000) -> DataFrame:
    """Repeat each row ``copies`` times (at least 1), adding a 1-based ``copy`` index.

    Counting duplicates and expanding them assigns row numbers without sorting a group in one task.
    Rows with more than ``chunk_size`` copies are split into chunks and repartitioned across tasks;
    all other rows are expanded without a shuffle.
    """
    copies = col("copies")
    first_copy = col("first_copy")
    small_groups = row_counts.filter(copies <= chunk_size).withColumn(
        "first_copy", lit(1).cast("long")
    )
    chunks = (
        row_counts.filter(copies > chunk_size)
        .withColumn("first_copy", explode(sequence(lit(1), copies, lit(chunk_size))))
        .repartition(
            parallelism(row_counts.sparkSession), *row_counts.columns, "first_copy"
        )
    )
    indices = sequence(first_copy, least(copies, first_copy + (chunk_size - 1)))
    return (
        small_groups.unionByName(chunks)
        .withColumn("copy", explode(indices))
        .drop("copies", "first_copy")
    )


def subtract_copies(rows: DataFrame, to_remove: DataFrame) -> DataFrame:
    """Remove one occurrence per matching row in ``to_remove``, which needs all columns of ``rows``."""
    signed_counts = rows.withColumn("copies", lit(1)).union(
        to_remove.select(*rows.columns, lit(-1))
    )
    net_counts = signed_counts.groupBy(*rows.columns).agg(
        F.sum("copies").alias("copies")
    )
    return expand_copies(net_counts.filter(col("copies") > 0)).drop("copy")
