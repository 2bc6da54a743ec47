"""Compact a lake's small files into evenly sized files partitioned by month and app."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from probelake.functions.common import min_max, sum_columns
from probelake.functions.times import month_start
from probelake.operators.checksums import CONTENT_COLUMNS, content, find_first_mismatch
from probelake.operators.joins import join_null_safe
from probelake.runtime import materialize, overriding, new_scratch_path
from probelake.schema import LAKE_COLUMNS, MEASUREMENT_SCHEMA, LINEAGE_SCHEMA
from probelake.sources.datasets import lake_rows
from probelake.sources.lake import BY_MONTH_AND_APP, Lake
from probelake.sources.paths import glob_exists, escape_glob

TARGET_FILE_BYTES = 128 << 20

# Written under the new lake after verification. Readers switch over when it appears.
MANIFEST_FOLDER = "_manifest"

# Partitions that fit in one file even at this row size are not sampled. For each larger partition,
# a sample of about _TRIAL_ROWS rows is written to measure the compressed row size.
_GUESSED_ROW_BYTES = 24
_TRIAL_ROWS = 500_000
_MAX_RESIZE_PASSES = 4

_FOLDER = list(BY_MONTH_AND_APP)

# The rebalance hint requires AQE. Allowing more concurrent writers than a task needs avoids a sort.
_WRITE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.maxConcurrentOutputFileWriters": "2",
}


class CompactionError(RuntimeError):
    """Raised when compaction cannot produce a valid replacement for the source lake."""


def _with_salt(stored: DataFrame) -> DataFrame:
    """Add the salt ``lot``, a repeatable hash of scan position that spreads even identical rows."""
    return stored.withColumn("lot", xxhash64(monotonically_increasing_id()))


def _write(lake: Lake, stored: DataFrame, sizes: DataFrame, target_bytes: int) -> None:
    """Write the partitions in ``sizes``, deriving each one's file count from its ``bytes``.

    One file's rows can take gigabytes of memory, so they are first sorted in evenly sized tasks
    covering a few days each. The task that writes the file only concatenates the sorted runs.
    """
    num_files = greatest(F.round(col("bytes") / target_bytes).cast("long"), lit(1))
    window = Window.orderBy(*_FOLDER).rowsBetween(Window.unboundedPreceding, 0)
    file_counts = sizes.select(*_FOLDER, num_files.alias("files"))
    num_tasks = file_counts.agg(F.sum("files")).first()[0] or 1
    task_offsets = file_counts.withColumn(
        "first_task", F.sum("files").over(window) - col("files")
    )
    task_id = (col("first_task") + pmod("lot", "files")).cast("int")
    with overriding(stored.sparkSession, _WRITE_SETTINGS):
        (
            join_null_safe(_with_salt(stored), task_offsets, _FOLDER)
            .select(*stored.columns, task_id.alias("_task"))
            .hint("rebalance", "_task", "date")
            .sortWithinPartitions("_task", *lake.table.sort_by)
            .repartitionById(num_tasks, "_task")
            .drop("_task")
            .write.partitionBy(*_FOLDER)
            .mode("overwrite" if lake.table.exists() else "append")
            .options(partitionOverwriteMode="dynamic", compression="snappy")
            .parquet(lake.table.path)
        )


def _compute_partition_stats(lake: Lake, columns: Sequence[str]) -> DataFrame:
    file_stats = (
        lake.table.read(with_files=True)
        .groupBy(*_FOLDER, "file_path", "file_size")
        .agg(*content(columns))
    )
    partition_stats = file_stats.groupBy(*_FOLDER).agg(
        *sum_columns(*CONTENT_COLUMNS),
        count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
        F.max("file_size").alias("largest_file"),
    )
    return materialize(partition_stats, "compacted-folders")


def _estimate_sizes(
    stored: DataFrame, partition_stats: DataFrame, sample_lake: Lake, target_bytes: int
) -> DataFrame:
    """Add estimated ``bytes`` to the partition stats to avoid rewriting large partitions."""
    large_partitions = partition_stats.filter(
        col("rows") * _GUESSED_ROW_BYTES > target_bytes
    )
    if large_partitions.isEmpty():
        return partition_stats.withColumn("bytes", col("rows") * _GUESSED_ROW_BYTES)
    candidates = join_null_safe(_with_salt(stored), large_partitions, _FOLDER)
    sample_lake.table.append(candidates.filter(pmod("lot", "rows") < _TRIAL_ROWS))
    row_sizes = _compute_partition_stats(sample_lake, _FOLDER).select(
        *_FOLDER, (col("bytes") / col("rows")).alias("row_bytes")
    )
    estimated_bytes = col("rows") * coalesce("row_bytes", lit(_GUESSED_ROW_BYTES))
    return join_null_safe(partition_stats, row_sizes, _FOLDER, "left").withColumn(
        "bytes", estimated_bytes
    )


def compact(
    df: DataFrame, target_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a stored lake into a new directory and return its manifest.

    The source lake is not modified. Partitions whose files are under half or over twice the target
    size are rewritten using their measured size. The manifest, one row per partition, is written
    last, after row counts and checksums confirm that no row changed.
    """
    spark = df.sparkSession
    if glob_exists(spark, f"{escape_glob(target_dir)}/*"):
        raise CompactionError(f"{target_dir} is not empty; compact into a new folder")
    extra_cols = [
        name
        for name in df.columns
        if name not in (*MEASUREMENT_SCHEMA, *LINEAGE_SCHEMA)
    ]
    lake = Lake(spark, target_dir, BY_MONTH_AND_APP, extra_cols)
    stored = lake.to_stored(df)
    source_stats = materialize(
        stored.groupBy(*_FOLDER).agg(*content(stored.columns)), "lake-folders"
    )
    sample_lake = Lake(
        spark, new_scratch_path(spark, "compaction-trial"), BY_MONTH_AND_APP, extra_cols
    )
    _write(
        lake,
        stored,
        _estimate_sizes(stored, source_stats, sample_lake, target_bytes),
        target_bytes,
    )

    needs_resize = (col("files") > ceil(col("bytes") * 2 / target_bytes)) | (
        col("largest_file") > 2 * target_bytes
    )
    output_stats = _compute_partition_stats(lake, stored.columns)
    for resize_pass in range(_MAX_RESIZE_PASSES + 1):
        partitions_to_resize = output_stats.filter(needs_resize)
        if partitions_to_resize.isEmpty():
            break
        if resize_pass == _MAX_RESIZE_PASSES:
            raise CompactionError(
                f"cannot reach files of {target_bytes} bytes: {partitions_to_resize.first()}"
            )
        _write(lake, stored, partitions_to_resize, target_bytes)
        output_stats = _compute_partition_stats(lake, stored.columns)

    if mismatch := find_first_mismatch(source_stats, output_stats, _FOLDER):
        raise CompactionError(
            f"rows changed in {mismatch.month}, {mismatch.application}"
        )
    lake.open_for_writing()
    lake.record_load(lake.read())
    output_stats.write.parquet(f"{target_dir}/{MANIFEST_FOLDER}")
    return output_stats


def compaction_report(lake: Lake, manifest: DataFrame) -> DataFrame:
    """Report total and distinct rows, date range, file count and bytes per compacted partition."""
    row_stats = (
        lake.read()
        # Rebalance because one file's distinct rows may not fit in a task's memory.
        .hint("rebalance", *LAKE_COLUMNS)
        .groupBy(*LAKE_COLUMNS)
        .agg(count("*").alias("measurements"))
        .groupBy("application", month_start().alias("month"))
        .agg(
            *sum_columns("measurements"),
            count("*").alias("distinct_rows"),
            *min_max("date"),
        )
        .withColumn("folder", lake.folder_name(col("application")))
    )
    sizes = manifest.select(
        "month", col("application").alias("folder"), "files", "bytes"
    )
    return join_null_safe(row_stats, sizes, ["month", "folder"]).drop("folder")


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a dataset's lake and return a report of the written partitions."""
    target_dir = new_scratch_path(spark, "compact-lake")
    manifest = compact(lake_rows(spark, data_dir), target_dir)
    return compaction_report(Lake(spark, target_dir, BY_MONTH_AND_APP), manifest)
