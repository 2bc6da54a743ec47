"""CLI commands for batch loads, maintenance and streaming jobs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from probelake.cli.options import EXIT_INVALID_INPUT, Context, command
from probelake.operators.normalize import select_load_columns, valid_measurements
from probelake.plans import backfill as backfills
from probelake.plans import (
    cataloging,
    compaction,
    index_upkeep,
    indexing,
    recovery,
    takeover,
)
from probelake.plans import catch_up as catching_up
from probelake.plans import purge as purging
from probelake.plans import salvage as salvaging
from probelake.plans.daily import RunLog, run_daily
from probelake.plans.dashboard import DailyDashboard, run_all_layers
from probelake.plans.reloading import overwrite_partitions
from probelake.plans.resubmissions import LatestMeasurements
from probelake.plans.upgrade import upgrade_mapping
from probelake.reports import index as index_reports
from probelake.schema import MEASUREMENT_SCHEMA, to_ddl
from probelake.sources.index import IndexFolder
from probelake.streaming.board import NetworkStatusTable
from probelake.streaming.catalog import LiveCatalog
from probelake.streaming.ingest import IngestJob
from probelake.streaming.monitor import Alerts, BlockingMonitor, Sessions

_DAYS = "catalog first-day last-day"
_READING = "sources ignore-missing-files"


def _read_cataloged_lines(context: Context) -> DataFrame:
    options = context.options
    files = backfills.get_files_in_date_range(
        context.catalog(), options.first_day, options.last_day, options.sources
    )
    return context.archive.lines_of(files)


@command("bucket listing first-day last-day")
def list_objects(context: Context) -> None:
    """Append the object listing for an upload date range to the directory that streams read."""
    options = context.options
    listing = context.bucket().list_objects(options.first_day, options.last_day)
    listing.write.mode("append").parquet(options.listing)


@command("bucket catalog", "listing years tests")
def catalog(context: Context) -> None:
    """Catalog the bucket's measurement files by year and test."""
    options = context.options
    cataloging.build_catalog(
        context.listing(),
        options.catalog,
        options.years,
        options.tests,
        context.bucket().uri,
    )


@command("bucket catalog", "listing years tests output")
def refresh_catalog(context: Context) -> None:
    """Refresh the catalog and list the files that were added, changed or removed."""
    options = context.options
    changes = cataloging.refresh_catalog(
        context.listing(),
        options.catalog,
        options.years,
        options.tests,
        context.bucket().uri,
    )
    context.deliver(changes.filter("change != 'unchanged'"))


@command("catalog lake years", f"layout {_READING}")
def backfill(context: Context) -> None:
    """Backfill cataloged years as is, including duplicate and undated lines."""
    options = context.options
    for year in options.years:
        backfills.backfill_sources(
            context.catalog(), context.lake(), year, options.sources, context.archive
        )


@command("catalog lake state", f"years layout output {_READING}")
def resume_backfill(context: Context) -> None:
    """Backfill valid lines for multiple years, skipping work completed by earlier runs."""
    options, lake = context.options, context.lake()
    progress = backfills.BackfillProgress(context.spark, options.state)
    units = [
        (year, source.folder) for year in options.years for source in options.sources
    ]
    backfills.resume_backfill(
        context.catalog(), lake, progress, units, options.sources, context.archive
    )
    context.deliver(backfills.backfill_status(lake, progress))


@command("bucket lake index state", "run-date sources layout index-option retry-delay")
def daily(context: Context) -> int:
    """Load yesterday's uploads into the lake and index. Exit with 1 if an app fails twice."""
    options = context.options
    results = run_daily(
        context.bucket(),
        context.lake(),
        context.index(),
        RunLog(context.spark, options.state),
        options.run_date or datetime.now(UTC).date(),
        options.sources,
        retry_delay=options.retry_delay,
    )
    if any(result.outcome == "failed" for result in results.values()):
        return 1
    return (
        EXIT_INVALID_INPUT
        if any(result.faulty_files for result in results.values())
        else 0
    )


@command(f"{_DAYS} lake quarantine", f"layout state register {_READING}")
def merge(context: Context) -> None:
    """Validate, deduplicate and merge cataloged uploads for a date range into the lake."""
    options = context.options
    backfills.backfill_days(
        context.catalog(),
        context.lake(),
        context.quarantine(),
        options.first_day,
        options.last_day,
        options.sources,
        context.archive,
        progress=(
            backfills.MergeCheckpoint(context.spark, options.state)
            if options.state
            else None
        ),
        register=context.register(),
    )


@command(
    "bucket catalog lake quarantine", f"listing years layout register output {_READING}"
)
def catch_up(context: Context) -> None:
    """Merge and catalog the files added or modified since the last catalog update."""
    options = context.options
    changed_files = catching_up.catch_up(
        context.listing(),
        context.catalog(),
        context.lake(),
        context.quarantine(),
        options.sources,
        options.years,
        context.bucket().uri,
        context.archive,
        context.register(),
    )
    context.deliver(changed_files)


@command("bucket lake quarantine", "listing years layout sources output")
def salvage(context: Context) -> None:
    """Load all readable data from listed uploads, including partial ones, and report per file."""
    lake = context.lake(salvaging.FILE_COLUMN)
    sources = context.options.sources
    context.deliver(
        salvaging.salvage_uploads(
            context.listing(), context.bucket(), lake, context.quarantine(), sources
        )
    )


@command("legacy lake", "layout")
def adopt(context: Context) -> None:
    """Copy a legacy lake without date partitions into a lake that the load jobs can write to."""
    legacy_rows = context.spark.read.schema(to_ddl(MEASUREMENT_SCHEMA)).parquet(
        context.options.legacy
    )
    takeover.import_legacy_rows(legacy_rows, context.lake())


@command("withdrawn register lake index state", "layout output")
def purge(context: Context) -> None:
    """Delete the measurements of withdrawn files from the lake, index and daily dashboard."""
    keys = context.spark.read.parquet(context.options.withdrawn)
    dashboard = DailyDashboard(context.spark, context.options.state)
    context.deliver(
        purging.purge(
            keys, context.register(), context.lake(), context.index_folder(), dashboard
        )
    )


@command(f"{_DAYS} lake index sources", "layout index-option ignore-missing-files")
def upgrade(context: Context) -> None:
    """Reprocess an upload date range with newer source specs, and update the lake and index."""
    lines = _read_cataloged_lines(context)
    upgrade_mapping(lines, context.lake(), context.index(), context.options.sources)


@command("quarantine lake", "layout sources output")
def recover(context: Context) -> None:
    """Move lines quarantined only for a nonstandard timestamp format into the lake."""
    context.deliver(
        recovery.recover(context.quarantine(), context.lake(), context.options.sources)
    )


@command(f"{_DAYS} lake", f"layout output {_READING}")
def overwrite(context: Context) -> None:
    """Overwrite partitions affected by an upload date range; report rows added or lost in each."""
    sources = context.options.sources
    batch = select_load_columns(
        valid_measurements(_read_cataloged_lines(context), sources), sources
    )
    context.deliver(
        overwrite_partitions(context.lake(), batch).filter("action != 'kept'")
    )


@command(f"{_DAYS} state", _READING)
def upsert_latest(context: Context) -> None:
    """Upsert measurements, keeping only the latest version of each."""
    table = LatestMeasurements(context.spark, context.options.state)
    table.upsert(_read_cataloged_lines(context), context.options.sources)


@command("lake state", "layout")
def start_dashboard(context: Context) -> None:
    """Initialize the daily dashboard table by aggregating the lake."""
    DailyDashboard(context.spark, context.options.state).start_from(
        context.lake().read()
    )


@command(f"{_DAYS} state", f"output {_READING}")
def refresh_dashboard(context: Context) -> None:
    """Merge cataloged uploads for a date range into the daily dashboard table."""
    dashboard = DailyDashboard(context.spark, context.options.state)
    dashboard.fold_in(_read_cataloged_lines(context))
    context.deliver(dashboard.read())


@command("bucket state", "listing years ignore-missing-files")
def all_layers(context: Context) -> None:
    """Build the catalog, lake, indexes and monthly dashboard in a single run."""
    options = context.options
    run_all_layers(
        context.listing(),
        options.state,
        options.years,
        context.bucket().uri,
        context.archive,
    )


@command("lake output", "layout sources target-bytes")
def compact(context: Context) -> None:
    """Compact the lake into large files using the month-app partition layout."""
    compaction.compact(
        context.lake().read(), context.options.output, context.options.target_bytes
    )


@command("lake index years application", "layout index-option")
def index(context: Context) -> None:
    """Index one app's lake data for the given years."""
    for year in context.options.years:
        indexing.load_index_year(
            context.lake(), context.index(), year, context.options.application
        )


@command("lake index quarantine", "layout index-option")
def index_all(context: Context) -> None:
    """Load the entire lake into the yearly indexes."""
    quarantine = IndexFolder(context.spark, context.options.quarantine)
    indexing.load_all_indexes(context.lake().read(), context.index(), quarantine)


@command("index quarantine", "output")
def reroute_index(context: Context) -> None:
    """Reroute documents stored in the wrong yearly index."""
    quarantine = IndexFolder(context.spark, context.options.quarantine)
    context.deliver(index_upkeep.reroute_documents(context.index_folder(), quarantine))


@command("lake index", "layout output")
def repair_index(context: Context) -> None:
    """Reconcile the index with the lake using the fewest inserts and deletes."""
    context.deliver(index_upkeep.repair(context.lake().read(), context.index_folder()))


@command("index word application first-day last-day", "size output")
def search(context: Context) -> None:
    """Find an app's most recent documents that contain a word."""
    options = context.options
    context.deliver(
        index_reports.search(
            context.index_folder().read(),
            options.word,
            options.application,
            options.first_day,
            options.last_day,
            options.size,
        )
    )


@command(
    "bucket listing lake index quarantine state",
    f"layout index-option every {_READING}",
)
def stream_ingest(context: Context) -> None:
    """Stream uploads into the lake and index as they appear in object listings."""
    options = context.options
    ingest = IngestJob(
        context.lake(),
        context.index(),
        context.quarantine(),
        options.state,
        options.sources,
    )
    ingest.follow(context.arriving_lines(), options.every).awaitTermination()


@command("bucket listing catalog state", "years tests every")
def stream_catalog(context: Context) -> None:
    """Update the catalog and its daily totals from a stream of listing files."""
    options = context.options
    live_catalog = LiveCatalog(context.catalog(), options.state)
    bucket_uri = context.bucket().uri
    live_catalog.follow(
        context.arriving_listing(),
        options.years,
        options.tests,
        bucket_uri,
        options.every,
    ).awaitTermination()


@command("bucket listing state", f"every {_READING}")
def stream_blocking(context: Context) -> None:
    """Update hourly blocking counts, alerts and sessions from the upload stream."""
    spark = context.spark
    state = context.options.state
    views = [Alerts(spark, f"{state}/alerts"), Sessions(spark, f"{state}/sessions")]
    monitor = BlockingMonitor(spark, state, views)
    monitor.follow(context.arriving_lines(), context.options.every).awaitTermination()


@command("bucket listing state", f"every {_READING}")
def stream_board(context: Context) -> None:
    """Update the status of each app on each network from the upload stream."""
    status_table = NetworkStatusTable(context.spark, context.options.state)
    status_table.follow(
        context.arriving_lines(), context.options.every
    ).awaitTermination()


COMMANDS = (
    list_objects,
    catalog,
    refresh_catalog,
    backfill,
    resume_backfill,
    daily,
    merge,
    catch_up,
    salvage,
    adopt,
    purge,
    upgrade,
    recover,
    overwrite,
    upsert_latest,
    start_dashboard,
    refresh_dashboard,
    all_layers,
    compact,
    index,
    index_all,
    reroute_index,
    repair_index,
    search,
    stream_ingest,
    stream_catalog,
    stream_blocking,
    stream_board,
)
