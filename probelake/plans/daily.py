"""Daily load of the previous day's uploads into the lake and then the search index."""

import logging
import time
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, count_if, isnull, lit

from probelake.operators.documents import index_name_for_date, to_documents
from probelake.operators.normalize import select_load_columns, normalize
from probelake.runtime import cached, literal_frame
from probelake.sources.archive import Bucket, GzipFileReader
from probelake.sources.index import IndexFolder, IndexTarget
from probelake.sources.lake import Lake, UploadRange
from probelake.sources.partitioned import PartitionedTable, folder_pattern
from probelake.sources.specs import APPS, SourceSpec

log = logging.getLogger(__name__)

RETRY_DELAY = timedelta(minutes=5)


@dataclass(frozen=True)
class LoadResult:
    """Result of one app's daily load. ``outcome`` is 'loaded', 'no_input' or 'failed'."""

    outcome: str
    files: int = 0
    rows_loaded: int = 0
    undated_rows: int = 0
    faulty_files: int = 0
    error: str | None = None
    attempts: int = 1


def _collect_load_results(
    files: DataFrame, df: DataFrame, archive: GzipFileReader
) -> dict[str, LoadResult]:
    """Trigger the read and return a result for each test folder that has files.

    A folder is marked 'failed' if all of its files are faulty and no rows were read.
    """
    row_stats = df.groupBy("test_folder").agg(count("*"), count_if(isnull("date")))
    row_counts = {folder: counts for folder, *counts in row_stats.collect()}
    fault_counts = dict(
        archive.faults(files.sparkSession).groupBy("test_folder").count().collect()
    )
    results = {}
    for folder, num_files in files.groupBy("test_folder").count().collect():
        result = LoadResult("loaded", num_files, *row_counts.get(folder, ()))
        if num_faulty := fault_counts.get(folder):
            result = replace(
                result,
                outcome=(
                    "loaded"
                    if result.rows_loaded or num_faulty < num_files
                    else "failed"
                ),
                faulty_files=num_faulty,
                error=f"{num_faulty} files could not be read whole; see {archive.fault_dir}",
            )
        results[folder] = result
    return results


def load_day(
    bucket: Bucket,
    lake: Lake,
    index: IndexTarget,
    sources: Sequence[SourceSpec],
    run_date: date,
) -> dict[str, LoadResult]:
    """Load the sources' uploads from the day before ``run_date`` in one scan.

    Every non-blank line becomes one lake row and one document; the files are parsed once for both.
    Late-arriving lines are stored under their measurement date, replacing only legacy rows, and
    retries are idempotent. Undated documents go to the index for their upload year. Corrupt files
    are listed in the lake's ``fault_dir``, and their complete lines are still loaded.
    """
    day = run_date - timedelta(days=1)
    folders = [source.folder for source in sources]
    archive = GzipFileReader().salvaging(lake.fault_dir)
    with (
        cached(bucket.uploads_of_day(day, folders)) as files,
        cached(
            select_load_columns(normalize(archive.lines_of(files), sources), sources)
        ) as df,
    ):
        results = _collect_load_results(files, df, archive)
        if readable_folders := [
            folder for folder in results if results[folder].outcome == "loaded"
        ]:
            stored = lake.replace_load(
                df, [UploadRange(folder, day, day) for folder in readable_folders]
            )
            index_name = coalesce("index_name", index_name_for_date(lit(day)))
            index.add(to_documents(stored).withColumn("index_name", index_name))
    for folder in folders:
        if folder in results:
            level = logging.WARNING if results[folder].error else logging.INFO
            log.log(level, "%s uploads of %s: %s", folder, day, results[folder])
        else:
            log.warning("no %s files were uploaded on %s", folder, day)
    return {folder: results.get(folder, LoadResult("no_input")) for folder in folders}


class RunLog:
    """Log of task outcomes for each daily run. Rerunning a task overwrites its record."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = {
            "run_date": "date",
            "test_folder": "string",
            "task_order": "int",
            "outcome": "string",
            "files": "bigint",
            "rows_loaded": "bigint",
            "undated_rows": "bigint",
            "faulty_files": "bigint",
            "error": "string",
            "attempts": "int",
        }
        self.table = PartitionedTable(
            spark, str(path), schema, ["run_date", "test_folder"]
        )

    def record(self, run_date: date, results: Mapping[str, LoadResult]) -> None:
        """Store a run's task outcomes, numbering the tasks in the order given."""
        records = [
            (run_date, folder, task_order, *astuple(result))
            for task_order, (folder, result) in enumerate(results.items(), start=1)
        ]
        tasks = literal_frame(self.table.spark, records, self.table.columns)
        self.table.overwrite_partitions(tasks)

    def read(self, run_date: date) -> DataFrame:
        """Return the task records for one run."""
        return self.table.read([folder_pattern(run_date)])


def run_daily(
    bucket: Bucket,
    lake: Lake,
    index: IndexTarget,
    run_log: RunLog,
    run_date: date,
    sources: Sequence[SourceSpec] = APPS,
    max_retries: int = 1,
    retry_delay: timedelta = RETRY_DELAY,
) -> dict[str, LoadResult]:
    """Run each app's daily load and record the results. This is the scheduler entry point.

    The apps share one scan and one write. If that fails, they are loaded individually to isolate
    failures, and any that still fail are retried after ``retry_delay``.
    """

    def load_with_fallback(batch: Sequence[SourceSpec]) -> dict[str, LoadResult]:
        try:
            return load_day(bucket, lake, index, batch, run_date)
        except Exception as error:
            log.exception(
                "loading %s failed", ", ".join(source.folder for source in batch)
            )
            if len(batch) == 1:
                return {batch[0].folder: LoadResult("failed", error=str(error))}
        return {
            source.folder: load_with_fallback([source])[source.folder]
            for source in batch
        }

    results = load_with_fallback(sources)
    run_log.record(run_date, results)
    for attempt_number in range(2, max_retries + 2):
        failed_sources = [
            source for source in sources if results[source.folder].outcome == "failed"
        ]
        if not failed_sources:
            break
        time.sleep(retry_delay.total_seconds())
        for folder, result in load_with_fallback(failed_sources).items():
            results[folder] = replace(result, attempts=attempt_number)
        run_log.record(run_date, results)
    return results


def run_summary(
    run_log: RunLog, lake: Lake, index: IndexFolder, run_date: date
) -> DataFrame:
    """Return a run's task records with the current lake row count and index document count."""
    return run_log.read(run_date).select(
        "test_folder",
        "task_order",
        "outcome",
        "files",
        "rows_loaded",
        "undated_rows",
        lit(lake.read().count()).cast("long").alias("lake_total"),
        lit(index.read().count()).cast("long").alias("index_total"),
    )
