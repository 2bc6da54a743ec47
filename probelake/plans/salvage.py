"""Best-effort loading from a bucket with truncated or missing files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull

from probelake.functions.common import min_max
from probelake.functions.keys import (
    MEASUREMENT_SUFFIX,
    has_expected_depth,
    key_day,
    parent_folder,
)
from probelake.operators.normalize import select_load_columns, is_valid
from probelake.runtime import cached, materialize
from probelake.sources.archive import Bucket, GzipFileReader
from probelake.sources.lake import Lake, UploadRange
from probelake.sources.quarantine import Quarantine
from probelake.sources.specs import APPS, SourceSpec

# Extra column required in the target lake to record each row's source file.
FILE_COLUMN = "object_key"


def is_upload(sources: Sequence[SourceSpec] = APPS) -> Column:
    """Return whether ``object_key`` is a complete or partial upload in a source's folder."""
    key = col("object_key")
    has_suffix = key.endswith(MEASUREMENT_SUFFIX) | key.endswith(
        f"{MEASUREMENT_SUFFIX}.tmp"
    )
    in_folder = parent_folder(key).isin([source.folder for source in sources])
    return key.startswith("raw/") & has_expected_depth(key) & in_folder & has_suffix


def salvage_uploads(
    listings: DataFrame,
    bucket: Bucket,
    lake: Lake,
    quarantine: Quarantine,
    sources: Sequence[SourceSpec] = APPS,
) -> DataFrame:
    """Load the complete, valid lines from every listed upload without deduplicating.

    Returns one row per upload. ``outcome`` is the read status: 'complete', 'truncated', 'corrupt'
    or 'missing'. ``whole_lines`` is broken down into ``blank``, ``quarantined`` and ``loaded``
    (counted in the lake after the write). The load replaces earlier loads of the same upload days,
    so the listings must cover those days in full.
    """
    if FILE_COLUMN not in lake.columns:
        raise ValueError(f"the lake does not declare the column {FILE_COLUMN}")
    spark = bucket.spark
    uploads = listings.filter(is_upload(sources)).groupBy("object_key")
    files = materialize(
        bucket.entries(uploads.agg(F.max("size").alias("size"))), "salvaged-files"
    )
    dated = files.withColumn("day", key_day(col("object_key"))).dropna(subset="day")
    upload_ranges = [
        UploadRange(*row)
        for row in dated.groupBy("test_folder").agg(*min_max("day")).collect()
    ]

    reader = GzipFileReader().salvaging(lake.fault_dir)
    with cached(reader.parsed_lines_of(files, sources)) as parsed:
        line_counts = parsed.groupBy("object_key").agg(
            count("*").alias("whole_lines"),
            count_if(~is_valid() & isnull("reason")).alias("blank"),
            count("reason").alias("quarantined"),
        )
        line_counts = materialize(line_counts, "salvaged-counts")
        quarantine.add(parsed)
        lake.replace_load(
            select_load_columns(parsed.filter(is_valid()), sources, FILE_COLUMN),
            upload_ranges,
        )
    reader.report_faults(spark)

    faults = reader.faults(spark).groupBy("path").agg(F.min("fault").alias("outcome"))
    loaded_counts = (
        lake.read_load(upload_ranges)
        .groupBy(FILE_COLUMN)
        .agg(count("*").alias("loaded"))
    )
    count_cols = ["whole_lines", "blank", "quarantined", "loaded"]
    return (
        files.join(faults, "path", "left")
        .join(line_counts, "object_key", "left")
        .join(loaded_counts, "object_key", "left")
        .fillna({"outcome": "complete", **dict.fromkeys(count_cols, 0)})
        .select("object_key", "test_folder", "outcome", *count_cols)
    )
