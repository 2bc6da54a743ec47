"""Readers for datasets: folders of Parquet exports of the bucket, lake and index.

Each table is the file or folder ``<data_dir>/<name>.parquet`` and is read with an explicit schema.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws

from probelake.functions.keys import day_prefix, is_measurement_file
from probelake.runtime import parallelism
from probelake.schema import LISTING_SCHEMA, MEASUREMENT_SCHEMA, to_ddl
from probelake.sources.paths import ANY_FILE_AGE, escape_glob
from probelake.sources.specs import APPS, SourceSpec

TABLE_SCHEMAS = {
    "raw_lines": {
        "upload_day": "date",
        "hour_folder": "string",
        "country_folder": "string",
        "test_folder": "string",
        "file_name": "string",
        "line_no": "bigint",
        "line": "string",
    },
    "object_listing": LISTING_SCHEMA,
    "earlier_listing": LISTING_SCHEMA,
    "lake_rows": MEASUREMENT_SCHEMA,
    "index_docs": {"entry_id": "bigint", "index_name": "string", "body": "string"},
    "countries": {
        "country": "string",
        "country_name": "string",
        "map_region": "string",
    },
    "probe_signups": {
        "signup_id": "bigint",
        "signup_day": "date",
        "autonomous_system_number": "string",
        "country": "string",
        "telecommunication_company": "string",
        "resolver_network": "string",
    },
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        f"{escape_glob(data_dir)}/{name}.parquet"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int = 256 << 30
) -> DataFrame:
    """Read a dataset table as a file stream, splitting a large backlog into micro-batches."""
    # A file stream requires a directory or glob; the braces turn a single file path into a glob.
    pattern = f"{escape_glob(data_dir)}/{{{name}.parquet}}"
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
    return reader.options(maxBytesPerTrigger=max_batch_bytes, **ANY_FILE_AGE).parquet(
        pattern
    )


def with_object_key(raw_lines: DataFrame) -> DataFrame:
    """Add the object key of each exported line's source file."""
    suffix = concat_ws("/", "hour_folder", "country_folder", "test_folder", "file_name")
    return raw_lines.withColumn(
        "object_key", concat(day_prefix(col("upload_day")), suffix)
    )


def uploaded_lines(
    raw_lines: DataFrame, sources: Sequence[SourceSpec] = APPS
) -> DataFrame:
    """Keep lines from completed uploads in the sources' folders and add their object keys."""
    in_folders = col("test_folder").isin([source.folder for source in sources])
    return with_object_key(
        raw_lines.filter(in_folders & is_measurement_file(col("file_name")))
    )


def _repartition_if_few_splits(lines: DataFrame, table: DataFrame) -> DataFrame:
    """Repartition lines if the table has too few input splits to use most cores for parsing."""
    cores = parallelism(lines.sparkSession)
    if table.rdd.getNumPartitions() * 2 >= cores:
        return lines
    return lines.repartition(cores, "file_name", "line_no")


def app_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of a dataset's completed messaging app uploads."""
    table = read_table(spark, data_dir, "raw_lines")
    return _repartition_if_few_splits(uploaded_lines(table), table)


def app_line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming equivalent of ``app_lines``."""
    lines = uploaded_lines(stream_table(spark, data_dir, "raw_lines"))
    return _repartition_if_few_splits(lines, read_table(spark, data_dir, "raw_lines"))


def lake_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the measurements in a dataset's lake."""
    return read_table(spark, data_dir, "lake_rows")
