"""Readers for the raw archive: gzipped JSON Lines files in a bucket, or a table of their lines."""

import logging
import math
import uuid
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    date_add,
    explode,
    lit,
    rtrim,
)

from probelake.functions.common import min_max
from probelake.functions.keys import (
    day_prefix,
    has_expected_depth,
    is_measurement_file,
    key_day,
    key_from_path,
    parent_folder,
)
from probelake.operators.joins import join_file_metadata
from probelake.operators.normalize import parse_delivery
from probelake.runtime import empty_frame, parallelism
from probelake.schema import LISTING_SCHEMA, to_ddl
from probelake.sources.object_store import SETTING_PREFIXES, ObjectStore
from probelake.sources.paths import (
    glob_exists,
    escape_glob,
    hadoop_settings,
    limit_listing_parallelism,
    qualify_path,
)
from probelake.sources.specs import SourceSpec

log = logging.getLogger(__name__)

_FILE_KEY = ["object_key", "test_folder"]
_FILE_LINEAGE_SCHEMA = {
    "object_key": "string",
    "upload_day": "date",
    "test_folder": "string",
}
_NUMBERED_LINE_SCHEMA = {**_FILE_LINEAGE_SCHEMA, "line_no": "bigint", "line": "string"}
_FAULT_SCHEMA = dict.fromkeys(("path", "test_folder", "fault", "reason"), "string")

# Target compressed bytes per task, and the estimated cost in bytes of opening a file.
_TASK_BYTES = 64 << 20
_OPEN_COST_BYTES = 64 << 10

# Above this limit, each task reads more files. Extra tasks would not improve load balancing and
# would add scheduling overhead to every later pass over the lines.
_MAX_TASKS_PER_CORE = 16

# Gzip is not splittable, so one task decompresses a whole file. Parsing costs far more than
# decompression, so lines from files above this size are repartitioned before parsing.
LARGE_FILE_BYTES = 64 << 20


def object_store(spark: SparkSession) -> ObjectStore:
    """Create an object store client for tasks from the session's storage settings."""
    return ObjectStore(hadoop_settings(spark, SETTING_PREFIXES))


def _select_files(entries: DataFrame) -> DataFrame:
    if "object_key" not in entries.columns:
        entries = entries.withColumn("object_key", key_from_path(col("path")))
    dated_entries = entries.withColumn("upload_day", key_day(col("object_key")))
    return dated_entries.select("path", *_FILE_LINEAGE_SCHEMA)


class ArchiveReader(ABC):
    """Base class for reading lines from cataloged files."""

    @abstractmethod
    def lines_of(self, entries: DataFrame) -> DataFrame:
        """Read numbered lines from the files listed in the catalog entries."""

    def parsed_lines_of(
        self, entries: DataFrame, sources: Sequence[SourceSpec]
    ) -> DataFrame:
        """Read the entries' lines and parse them with ``parse_delivery``."""
        return parse_delivery(self.lines_of(entries), sources)

    def salvaging(self, folder: str) -> Self:
        """Return a reader for one load that tolerates bad files, recording them in ``folder``."""
        return self

    def faults(self, spark: SparkSession) -> DataFrame:
        """Return the file read failures recorded so far: path, test_folder, fault and reason."""
        return empty_frame(spark, _FAULT_SCHEMA)

    def report_faults(self, spark: SparkSession) -> Counter[str]:
        """Log and return the counts of 'missing', 'truncated' and 'corrupt' files."""
        return Counter()


@dataclass(frozen=True)
class GzipFileReader(ArchiveReader):
    """Reads files directly by path, without listing the bucket.

    Paths stay in a DataFrame, and each task streams the files in its partition. If ``fault_dir`` is
    set, missing or damaged files are recorded there and any complete lines are recovered. Otherwise
    they fail the job, to prevent silent data loss.
    """

    fault_dir: str | None = None
    large_file_bytes: int = LARGE_FILE_BYTES

    def lines_of(self, entries: DataFrame) -> DataFrame:
        """Read numbered lines from the files listed in the catalog entries."""
        is_large = col("size") > self.large_file_bytes
        stats = entries.groupBy(is_large).agg(
            count("*"), F.sum(col("size") + _OPEN_COST_BYTES)
        )
        lines = empty_frame(entries.sparkSession, _NUMBERED_LINE_SCHEMA)
        cores = parallelism(entries.sparkSession)
        for is_large_group, num_files, cost in stats.collect():
            num_tasks = min(
                max(cores, math.ceil(cost / _TASK_BYTES)), cores * _MAX_TASKS_PER_CORE
            )
            group_entries = entries.filter(is_large == is_large_group)
            group_lines = self.read(
                group_entries.repartition(min(num_tasks, num_files), "path")
            )
            if is_large_group:
                num_tasks = min(num_tasks, num_files * cores)
                group_lines = group_lines.repartition(
                    num_tasks, "object_key", "line_no"
                )
            lines = lines.unionByName(group_lines)
        return lines

    def stream_lines(self, entries: DataFrame) -> DataFrame:
        """Read numbered lines from a stream of entries, reading each object version once."""

        def read_deduplicated(group_entries: DataFrame) -> DataFrame:
            return self.read(
                group_entries.dropDuplicates(["path", "size", "last_modified"])
            )

        is_large = col("size") > self.large_file_bytes
        small, large = (
            read_deduplicated(entries.filter(cond)) for cond in (~is_large, is_large)
        )
        num_tasks = parallelism(entries.sparkSession)
        return small.union(large.repartition(num_tasks, "object_key", "line_no"))

    def read(self, entries: DataFrame) -> DataFrame:
        """Read lines like ``lines_of``, using the entries' existing partitioning."""
        spark = entries.sparkSession
        fault_dir = self.fault_dir and qualify_path(spark, self.fault_dir)
        lines = _select_files(entries).mapInArrow(
            partial(object_store(spark).read_lines, fault_dir=fault_dir),
            to_ddl({**_NUMBERED_LINE_SCHEMA, "line": "binary"}),
        )
        return lines.withColumn("line", col("line").cast("string"))

    def salvaging(self, folder: str) -> Self:
        """Return a reader that records faults in a new subfolder of ``fault_dir`` or ``folder``."""
        run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        return replace(self, fault_dir=f"{self.fault_dir or folder}/{run_id}")

    def faults(self, spark: SparkSession) -> DataFrame:
        """Read the distinct fault records in ``fault_dir`` and its subfolders."""
        if not self.fault_dir or not glob_exists(spark, escape_glob(self.fault_dir)):
            return super().faults(spark)
        reader = spark.read.schema(to_ddl(_FAULT_SCHEMA)).option(
            "recursiveFileLookup", "true"
        )
        with limit_listing_parallelism(spark):
            return reader.json(f"{escape_glob(self.fault_dir)}/[^_]*").distinct()

    def report_faults(self, spark: SparkSession) -> Counter[str]:
        """Log and return the counts of 'missing', 'truncated' and 'corrupt' files."""
        counts = Counter(dict(self.faults(spark).groupBy("fault").count().collect()))
        for fault, num_files in counts.items():
            log.warning(
                "%d files are %s; they are listed in %s",
                num_files,
                fault,
                self.fault_dir,
            )
        return counts


@dataclass(frozen=True)
class LineTableReader(ArchiveReader):
    """Reads file contents from a table with one row per archive line."""

    lines: DataFrame

    def _of_days(self, files: DataFrame) -> DataFrame:
        first_day, last_day = files.agg(*min_max("upload_day")).first()
        return self.lines.filter(col("upload_day").between(first_day, last_day))

    def lines_of(self, entries: DataFrame) -> DataFrame:
        """Read numbered lines from the files listed in the catalog entries."""
        files = _select_files(entries)
        return join_file_metadata(
            self._of_days(files), files.select(*_FILE_KEY), _FILE_KEY
        )

    def parsed_lines_of(
        self, entries: DataFrame, sources: Sequence[SourceSpec]
    ) -> DataFrame:
        """Parse lines in the entries' date range before the join to avoid shuffling raw text."""
        files = _select_files(entries)
        lines = self._of_days(files)
        # Entries are unique. A semi join would work, but the optimizer pushes it below the parse.
        parsed = parse_delivery(lines, sources)
        return join_file_metadata(
            parsed, files.select(*_FILE_KEY), _FILE_KEY, unparsed=lines
        )


def build_calendar(spark: SparkSession, first_day: date, last_day: date) -> DataFrame:
    """Return one row per ``day`` in an inclusive date range, with its object key ``prefix``."""
    day = date_add(lit(first_day), col("id").cast("int"))
    days = spark.range((last_day - first_day).days + 1)
    return days.select(day.alias("day"), day_prefix(day).alias("prefix"))


class Bucket:
    """A bucket or folder that holds uploads under raw/<yyyyMMdd>/<hour>/<country>/<test>/."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.spark = spark
        self.uri = qualify_path(spark, uri)

    def _opened(
        self, listing: DataFrame, num_tasks: int, recursive: bool = False
    ) -> DataFrame:
        """Expand each folder in a listing into its contents."""
        list_folders = object_store(self.spark).list_folders
        return listing.repartition(num_tasks, "object_key").mapInArrow(
            partial(list_folders, bucket_uri=self.uri, recursive=recursive),
            to_ddl(LISTING_SCHEMA),
        )

    def _down_to_countries(self, first_day: date, last_day: date) -> DataFrame:
        prefixes = build_calendar(self.spark, first_day, last_day).select(
            rtrim(col("prefix"), lit("/")).alias("object_key")
        )
        days = empty_frame(self.spark, LISTING_SCHEMA).unionByName(
            prefixes, allowMissingColumns=True
        )
        cores = parallelism(self.spark)
        hours = self._opened(days, 1 if first_day == last_day else cores)
        return self._opened(hours, cores)

    def list_objects(self, first_day: date, last_day: date) -> DataFrame:
        """List the key, size and modification time of objects in a date range without opening them.

        Tasks list day folders, then hour folders, then country folders recursively, so even the
        listing of a single high-volume day is distributed across the cluster.
        """
        countries = self._down_to_countries(first_day, last_day)
        return self._opened(countries, parallelism(self.spark), recursive=True)

    def entries(self, listing: DataFrame) -> DataFrame:
        """Add ``path`` and ``test_folder`` columns to a listing of this bucket."""
        key = col("object_key")
        path = concat(lit(f"{self.uri}/"), key)
        return listing.withColumns({"path": path, "test_folder": parent_folder(key)})

    def uploads_in(self, listing: DataFrame, folders: Sequence[str]) -> DataFrame:
        """Return ``entries`` for completed uploads in the given folders. Supports streaming."""
        key = col("object_key")
        is_upload = (
            is_measurement_file(key)
            & has_expected_depth(key)
            & key_day(key).isNotNull()
        )
        return self.entries(
            listing.filter(is_upload & parent_folder(key).isin(list(folders)))
        )

    def uploads_of_day(self, day: date, folders: Sequence[str]) -> DataFrame:
        """Return ``entries`` for a day's completed uploads, listing only the given test folders."""
        countries = self._down_to_countries(day, day).filter(col("size").isNull())
        prefixes = array(
            *[concat("object_key", lit(f"/{folder}")) for folder in folders]
        )
        test_folders = countries.withColumn("object_key", explode(prefixes))
        return self.uploads_in(
            self._opened(test_folders, parallelism(self.spark)), folders
        )
