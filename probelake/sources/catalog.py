"""CSV catalog of the bucket's measurement files, partitioned by year and test."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, expr, lit

from probelake.functions.keys import (
    is_measurement_file,
    key_day,
    key_from_path,
    tests_named,
)
from probelake.runtime import empty_frame, literal_frame
from probelake.schema import to_ddl
from probelake.sources.partitioned import write_partitions
from probelake.sources.paths import glob_exists, escape_glob

# Default catalog scope, which jobs can override.
BUCKET_URI = "s3a://measurement-archive"
CATALOG_YEARS = range(2020, 2026)
CATALOG_TESTS = (
    "whatsapp",
    "telegram",
    "facebookmessenger",
    "webconnectivity",
    "signal",
)

PARTITION_SCHEMA = {"year": "int", "test_folder": "string"}
CSV_SCHEMA = {"path": "string", "size": "bigint", "last_modified": "timestamp"}
ENTRY_SCHEMA = {**PARTITION_SCHEMA, **CSV_SCHEMA}
ENTRY_KEY = ("year", "test_folder", "path")

# RFC 4180 quoting preserves commas, quotes and line breaks in paths. Timestamps use ISO 8601.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
}

CatalogPartition = tuple[int, str]


def catalog_entries(
    listing: DataFrame,
    years: Collection[int] = CATALOG_YEARS,
    tests: Sequence[str] = CATALOG_TESTS,
    bucket_uri: str = BUCKET_URI,
) -> DataFrame:
    """Build entries for completed uploads in the given years, one per test named in the key."""
    key = col("object_key")
    return (
        listing.filter(is_measurement_file(key))
        .select(
            F.year(key_day(key)).alias("year"),
            explode(tests_named(key, tests)).alias("test_folder"),
            concat(lit(f"{bucket_uri.rstrip('/')}/"), key).alias("path"),
            "size",
            "last_modified",
        )
        .filter(col("test_folder").isNotNull() & col("year").isin(list(years)))
    )


def entry_day() -> Column:
    """Extract the upload day from a catalog entry's path."""
    return key_day(key_from_path(col("path")))


def collect_catalog_partitions(entries: DataFrame) -> set[CatalogPartition]:
    """Collect the distinct (year, test) partitions. Their number is bounded by years * tests."""
    return {
        tuple(row) for row in entries.select(*PARTITION_SCHEMA).distinct().collect()
    }


def in_catalog_partitions(partitions: Collection[CatalogPartition]) -> Column:
    """Build a filter matching the given (year, test) partitions."""
    filters = [
        f"(year = {year} AND test_folder = {test!r})"
        for year, test in sorted(partitions)
    ]
    return expr(" OR ".join(filters) or "false")


class Catalog:
    """Files with the header path,size,last_modified under year=<year>/test_folder=<test>/."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)

    def _has(self, year: int | str = "*", test: str = "*") -> bool:
        return glob_exists(
            self.spark, f"{escape_glob(self.path)}/year={year}/test_folder={test}"
        )

    def exists(self) -> bool:
        """Return whether the catalog has any partitions."""
        return self._has()

    def read(self, partitions: Collection[CatalogPartition] | None = None) -> DataFrame:
        """Read entries from the given partitions, or from all partitions by default."""
        if not self._has():
            return empty_frame(self.spark, ENTRY_SCHEMA)
        reader = self.spark.read.schema(to_ddl(ENTRY_SCHEMA)).options(
            mode="FAILFAST", **_CSV_OPTIONS
        )
        entries = reader.csv(escape_glob(self.path))
        if partitions is not None:
            entries = entries.filter(in_catalog_partitions(partitions))
        return entries.select(*ENTRY_SCHEMA)

    def _write(self, entries: DataFrame, *, overwrite: bool, **options: str) -> None:
        write_partitions(
            entries.select(*ENTRY_SCHEMA),
            self.path,
            tuple(PARTITION_SCHEMA),
            overwrite=overwrite,
            sort_by=["path"],
            file_format="csv",
            options={**_CSV_OPTIONS, **options},
        )

    def append(self, entries: DataFrame) -> None:
        """Append entries without deduplication. The caller must ensure they are new."""
        self._write(entries, overwrite=False)

    def overwrite(self, entries: DataFrame) -> None:
        """Overwrite only the partitions present in ``entries``."""
        self._write(entries, overwrite=self._has())

    def vacate(self, partitions: Collection[CatalogPartition]) -> None:
        """Truncate each given partition, if it exists, to a header-only file."""
        if header_rows := [
            (*key, *CSV_SCHEMA) for key in partitions if self._has(*key)
        ]:
            schema = {**PARTITION_SCHEMA, **dict.fromkeys(CSV_SCHEMA, "string")}
            self._write(
                literal_frame(self.spark, header_rows, schema),
                overwrite=True,
                header="false",
            )
