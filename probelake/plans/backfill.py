"""Bulk loads of the files listed in the catalog."""

import logging
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from datetime import date
from itertools import batched, product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, count_distinct, lit, xxhash64

from probelake.functions.common import min_max
from probelake.functions.keys import innermost_test
from probelake.operators.normalize import select_load_columns, is_valid, normalize
from probelake.plans.merging import merge_parsed
from probelake.runtime import cached, literal_frame
from probelake.sources.archive import ArchiveReader, GzipFileReader
from probelake.sources.catalog import (
    PARTITION_SCHEMA,
    Catalog,
    CatalogPartition,
    entry_day,
)
from probelake.sources.lake import Lake, UploadRange
from probelake.sources.partitioned import PartitionedTable, isin_null_safe
from probelake.sources.quarantine import Quarantine
from probelake.sources.register import CopyRegister
from probelake.sources.specs import APPS, SourceSpec, extra_columns

log = logging.getLogger(__name__)

# Maximum compressed bytes per merge batch. A day that exceeds this gets its own batch.
STEP_BYTES = 256 << 30


def _uploads_for_sections(partitions: Sequence[CatalogPartition]) -> list[UploadRange]:
    return [
        UploadRange(test, date(year, 1, 1), date(year, 12, 31))
        for year, test in partitions
    ]


def _is_archive_unreachable(lines: DataFrame, archive: ArchiveReader) -> bool:
    """Check for a read that produced only errors (e.g. a bad URI), which must not wipe the lake."""
    return lines.isEmpty() and not archive.faults(lines.sparkSession).isEmpty()


def _load_without_dedup(
    files: DataFrame,
    year: int,
    lake: Lake,
    sources: Sequence[SourceSpec],
    archive: ArchiveReader,
) -> Counter[str]:
    archive = archive.salvaging(lake.fault_dir)
    with cached(
        select_load_columns(normalize(archive.lines_of(files), sources), sources)
    ) as df:
        if not (lake.table.exists() and _is_archive_unreachable(df, archive)):
            lake.replace_load(
                df, _uploads_for_sections([(year, source.folder) for source in sources])
            )
    return archive.report_faults(files.sparkSession)


def backfill_year(
    spark: SparkSession,
    source: SourceSpec,
    year: int,
    catalog_dir: str,
    lake_dir: str,
    archive: ArchiveReader = GzipFileReader(),
    partition_by: Sequence[str] | None = None,
) -> Counter[str]:
    """Load one year of a test's cataloged uploads without deduplication.

    Every non-blank line becomes a row, including duplicates and undated lines. The rows replace
    earlier output of this load and any legacy rows in the written partitions; other years and apps
    are preserved. A new lake is partitioned by date, country and application by default.
    Returns file counts by fault type. Faulty files are listed in the lake's ``fault_dir``, and
    their complete lines are still loaded.
    """
    files = Catalog(spark, catalog_dir).read([(year, source.folder)])
    lake = Lake(spark, lake_dir, partition_by, extra_columns([source]))
    return _load_without_dedup(files, year, lake, [source], archive)


def backfill_sources(
    catalog: Catalog,
    lake: Lake,
    year: int,
    sources: Sequence[SourceSpec] = APPS,
    archive: ArchiveReader = GzipFileReader(),
) -> Counter[str]:
    """Like ``backfill_year``, but load multiple sources in one scan and one write."""
    files = _files_to_load(catalog, [(year, source.folder) for source in sources])
    return _load_without_dedup(files, year, lake, sources, archive)


def deduplicate_file_entries(entries: DataFrame, tests: Iterable[str]) -> DataFrame:
    """Keep one entry per file, choosing the innermost test or app if its path contains several."""
    known_tests = sorted({*tests, *(source.folder for source in APPS)})
    return entries.filter(
        innermost_test(col("path"), known_tests) == col("test_folder")
    )


def _files_to_load(
    catalog: Catalog, partitions: Sequence[CatalogPartition]
) -> DataFrame:
    return deduplicate_file_entries(
        catalog.read(partitions), (test for _, test in partitions)
    )


def get_files_in_date_range(
    catalog: Catalog,
    first_day: date,
    last_day: date,
    sources: Sequence[SourceSpec] = APPS,
) -> DataFrame:
    """Return the catalog entries for the sources' uploads in an inclusive date range."""
    years = range(first_day.year, last_day.year + 1)
    entries = _files_to_load(
        catalog, list(product(years, [source.folder for source in sources]))
    )
    return entries.filter(entry_day().between(first_day, last_day))


class CatalogDaySummary(NamedTuple):
    """Summary of an upload day's files. Adding, removing or modifying one changes the checksum."""

    upload_day: date
    size: int
    checksum: int


class MergeCheckpoint:
    """Persistent checkpoint of the upload days whose cataloged files are fully merged."""

    _COLUMNS = {"upload_day": "date", "size": "bigint", "checksum": "bigint"}

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = PartitionedTable(
            spark, str(path), {**self._COLUMNS, "year": "int"}, ["year"]
        )

    def finished(self) -> set[CatalogDaySummary]:
        """Return each completed day's summary as of the time it was merged."""
        return {
            CatalogDaySummary(*row)
            for row in self.table.read().select(*self._COLUMNS).collect()
        }

    def record(self, days: Sequence[CatalogDaySummary]) -> None:
        """Mark days as merged."""
        records = literal_frame(self.table.spark, days, self._COLUMNS)
        self.table.append(records.withColumn("year", F.year("upload_day")))


def _summarize_catalog_days(files: DataFrame) -> set[CatalogDaySummary]:
    checksum = bit_xor(xxhash64("path", "size", "last_modified"))
    days = files.groupBy(entry_day()).agg(F.sum("size"), checksum)
    return {CatalogDaySummary(*row) for row in days.collect()}


def _batch_days_by_size(
    days: Iterable[CatalogDaySummary], step_bytes: int
) -> Iterator[list[CatalogDaySummary]]:
    batch, batch_bytes = [], 0
    for day in sorted(days):
        if batch and batch_bytes + day.size > step_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(day)
        batch_bytes += day.size
    if batch:
        yield batch


def backfill_days(
    catalog: Catalog,
    lake: Lake,
    quarantine: Quarantine,
    first_day: date,
    last_day: date,
    sources: Sequence[SourceSpec] = APPS,
    archive: ArchiveReader = GzipFileReader(),
    *,
    progress: MergeCheckpoint | None = None,
    register: CopyRegister | None = None,
    step_bytes: int = STEP_BYTES,
) -> Counter[str]:
    """Merge the cataloged uploads in a date range into the lake and return faulty file counts.

    Days are processed in order, in batches of about ``step_bytes``. Each batch scans all sources
    once and commits independently; batch size does not affect the result. With ``progress``,
    reruns skip days from batches that completed without faults, unless their files have changed.
    """
    files = get_files_in_date_range(catalog, first_day, last_day, sources)
    pending = _summarize_catalog_days(files) - (
        progress.finished() if progress else set()
    )
    all_faults = Counter()
    for batch in _batch_days_by_size(pending, step_bytes):
        reader = archive.salvaging(lake.fault_dir)
        day_filter = isin_null_safe("upload_day", [day.upload_day for day in batch])
        batch_files = files.withColumn("upload_day", entry_day()).filter(day_filter)
        parsed = reader.parsed_lines_of(batch_files, sources)
        merge_parsed(parsed, lake, quarantine, sources, register=register)
        all_faults += (faults := reader.report_faults(catalog.spark))
        if progress and not faults:
            progress.record(batch)
        log.info(
            "merged the uploads from %s to %s",
            batch[0].upload_day,
            batch[-1].upload_day,
        )
    return all_faults


class BackfillProgress:
    """Persistent checkpoint of completed (year, test) partitions and the run that loaded each."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = {**PARTITION_SCHEMA, "finished_in_run": "int", "files": "bigint"}
        self.table = PartitionedTable(spark, str(path), schema, ["finished_in_run"])

    def finished(self) -> dict[CatalogPartition, int]:
        """Return the run number for each completed partition."""
        records = self.table.read().collect()
        return {(row.year, row.test_folder): row.finished_in_run for row in records}

    def record(
        self, partitions: Sequence[CatalogPartition], run_number: int, lines: DataFrame
    ) -> None:
        """Mark partitions as completed, recording how many files their lines came from."""
        file_counts = lines.groupBy(
            F.year("upload_day").alias("year"), "test_folder"
        ).agg(count_distinct("object_key").alias("files"))
        records = literal_frame(self.table.spark, partitions, PARTITION_SCHEMA).join(
            file_counts, list(PARTITION_SCHEMA), "left"
        )
        self.table.append(
            records.fillna({"files": 0}).withColumn("finished_in_run", lit(run_number))
        )


def resume_backfill(
    catalog: Catalog,
    lake: Lake,
    progress: BackfillProgress,
    partitions: Sequence[CatalogPartition],
    sources: Sequence[SourceSpec] = APPS,
    archive: ArchiveReader = GzipFileReader(),
    batch_size: int = 4,
) -> Counter[str]:
    """Load the valid lines of every catalog partition not yet checkpointed, keeping duplicates.

    Partitions in a batch share one scan and are checkpointed after their rows are committed. If the
    job stops in between, the next run replaces those rows. Larger batches use the cluster better;
    smaller ones lose less work on failure. Returns file counts by fault type.
    """
    if unknown_tests := sorted(
        {test for _, test in partitions} - {source.folder for source in sources}
    ):
        raise ValueError(f"no source is declared for {unknown_tests}")
    finished = progress.finished()
    all_faults = Counter()
    run_number = max(finished.values(), default=0) + 1
    pending = [
        partition
        for partition in dict.fromkeys(partitions)
        if partition not in finished
    ]
    for batch in batched(pending, batch_size):
        reader = archive.salvaging(lake.fault_dir)
        lines = reader.parsed_lines_of(_files_to_load(catalog, batch), sources)
        with cached(lines.drop("line_no", "line", "reason")) as parsed:
            if not _is_archive_unreachable(parsed, reader):
                valid_rows = select_load_columns(parsed.filter(is_valid()), sources)
                lake.replace_load(valid_rows, _uploads_for_sections(batch))
                progress.record(batch, run_number, parsed)
                log.info("run %d finished %s", run_number, batch)
        all_faults += reader.report_faults(catalog.spark)
    return all_faults


def backfill_status(lake: Lake, progress: BackfillProgress) -> DataFrame:
    """Return the run, file count, lake row count and date range of each completed partition."""
    lake_stats = (
        lake.read()
        .groupBy(F.year("upload_day").alias("year"), "test_folder")
        .agg(count("*").alias("rows_in_lake"), *min_max("date"))
    )
    return (
        progress.table.read()
        .join(lake_stats, list(PARTITION_SCHEMA), "left")
        .fillna({"rows_in_lake": 0})
    )
