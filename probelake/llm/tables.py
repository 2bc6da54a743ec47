"""Read tables from a corpus directory and materialize intermediate operator results."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    input_file_block_start,
    input_file_name,
    length,
    monotonically_increasing_id,
    struct,
)

from probelake.runtime import materialize, overriding
from probelake.sources.paths import escape_glob

_LEAN_ON_DISK = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{escape_glob(data_dir)}/{name}.parquet")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return _read_table(spark, data_dir, "documents")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read crawled pages: ``page_id``, ``url`` and ``html``."""
    return _read_table(spark, data_dir, "pages")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labels for a subset of documents: ``doc_id`` and ``quality`` (1 = good, 0 = bad)."""
    return _read_table(spark, data_dir, "labels")


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize rows to shared scratch storage and eagerly clean up upstream shuffle files."""
    with overriding(rows.sparkSession, _LEAN_ON_DISK):
        return materialize(rows, purpose)


def row_order(rows: DataFrame) -> Column:
    """Return a sort key for a table's write order, falling back to the current row order.

    A scan alone does not preserve write order, because Spark assigns files to tasks by size.
    """
    row_id = monotonically_increasing_id()
    file_name = input_file_name()
    write_order = struct(length(file_name), file_name, input_file_block_start(), row_id)
    try:
        rows.select(write_order)
    except AnalysisException:
        # Rows joined from multiple tables have no single input file.
        return row_id
    return write_order
