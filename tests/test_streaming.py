"""Tests for streaming jobs with restarts, replays, duplicates and late-arriving data."""

import random
import uuid
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from probelake.operators.documents import index_name_for_date, with_fields
from probelake.operators.normalize import valid_measurements
from probelake.plans import results_sql as plans_sql
from probelake.schema import LAKE_COLUMNS, LINE_KEY
from probelake.sources.archive import Bucket, GzipFileReader
from probelake.sources.catalog import Catalog, catalog_entries
from probelake.sources.datasets import stream_table, uploaded_lines
from probelake.sources.index import IndexFolder
from probelake.sources.lake import BY_MONTH, Lake
from probelake.sources.ledger import ledger_entries
from probelake.sources.quarantine import Quarantine
from probelake.streaming import results_sql
from probelake.streaming.board import NetworkStatusTable, latest_times
from probelake.streaming.catalog import LiveCatalog
from probelake.streaming.ingest import IngestJob
from probelake.streaming.monitor import Alerts, BlockingMonitor, Sessions
from tests.awkward import build_edge_case_tables
from tests.comparing import (
    assert_matches_sql,
    to_multiset,
    list_data_files,
    collect_rows,
)
from tests.samples import (
    arrow_table,
    failed_line,
    make_dataframe,
    key_of,
    line,
    lines_frame,
    listed,
    make_upload,
    write_files,
)


def deliver(spark, input_dir: Path, job, records, table="raw_lines") -> None:
    """Add a file to a table and run the job from its checkpoint until it has caught up."""
    table_dir = input_dir / f"{table}.parquet"
    table_dir.mkdir(exist_ok=True)
    if records:
        pq.write_table(
            arrow_table(table, records), table_dir / f"{uuid.uuid4().hex}.parquet"
        )
    stream = stream_table(spark, str(input_dir), table)
    job.follow(
        uploaded_lines(stream) if table == "raw_lines" else stream
    ).awaitTermination()


def deliver_with_faults(
    spark, input_dir: Path, job, monkeypatch, table="raw_lines"
) -> None:
    """Stream edge-case records out of order in overlapping batches, with a crash and a replay."""
    records = build_edge_case_tables()[table]
    random.Random(3).shuffle(records)
    chunk_size = len(records) // 3
    process_batch = job.take

    def process_batch_and_crash(batch_df):
        process_batch(batch_df)
        raise RuntimeError("stopped before the batch was marked as done")

    deliver(spark, input_dir, job, records[:chunk_size], table)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(type(job), "take", staticmethod(process_batch_and_crash))
        deliver(spark, input_dir, job, records[chunk_size // 2 : 2 * chunk_size], table)
    deliver(spark, input_dir, job, records[2 * chunk_size :], table)
    files_before = list_data_files(input_dir)
    deliver(spark, input_dir, job, [], table)
    assert list_data_files(input_dir) == files_before


@pytest.fixture
def ingest(spark, tmp_path):
    return IngestJob(
        Lake(spark, tmp_path / "lake", BY_MONTH),
        IndexFolder(spark, tmp_path / "index"),
        Quarantine(spark, tmp_path / "quarantine"),
        str(tmp_path / "checkpoint"),
    )


@pytest.fixture
def monitor(spark, tmp_path):
    views = Alerts(spark, tmp_path / "alerts"), Sessions(spark, tmp_path / "sessions")
    return BlockingMonitor(spark, str(tmp_path), views)


def test_ingest_writes_records_exactly_once(
    spark, tmp_path, awkward_dir, monkeypatch, ingest
):
    deliver_with_faults(spark, tmp_path, ingest, monkeypatch)
    lake_df = ingest.lake.read().select(
        *LINE_KEY, index_name_for_date().alias("index_name"), *LAKE_COLUMNS
    )
    assert_matches_sql(lake_df, results_sql.STREAM_INGEST, awkward_dir)
    assert_matches_sql(
        ingest.quarantine.read(), plans_sql.QUARANTINE_LINES, awkward_dir
    )
    documents = with_fields(ingest.index.read()).select("index_name", *LAKE_COLUMNS)
    assert to_multiset(documents) == to_multiset(lake_df.drop(*LINE_KEY))


def test_monitor_counts_records_exactly_once(
    spark, tmp_path, awkward_dir, monkeypatch, monitor
):
    deliver_with_faults(spark, tmp_path, monitor, monkeypatch)
    alerts, sessions = monitor.views
    assert_matches_sql(monitor.read(), results_sql.STREAM_HOURLY_BLOCKING, awkward_dir)
    assert_matches_sql(alerts.read(), results_sql.STREAM_BLOCKING_ALERTS, awkward_dir)
    assert_matches_sql(
        sessions.read(), results_sql.STREAM_BLOCKING_SESSIONS, awkward_dir
    )
    assert not alerts.read().isEmpty()


def test_status_table_converges_to_latest_states(
    spark, tmp_path, awkward_dir, monkeypatch
):
    status_table = NetworkStatusTable(spark, str(tmp_path))
    deliver_with_faults(spark, tmp_path, status_table, monkeypatch)
    assert_matches_sql(
        status_table.read(), results_sql.STREAM_NETWORK_STATE, awkward_dir
    )


def test_live_catalog_matches_batch_build(spark, tmp_path, awkward_dir, monkeypatch):
    live_catalog = LiveCatalog(Catalog(spark, tmp_path / "catalog"), str(tmp_path))
    deliver_with_faults(spark, tmp_path, live_catalog, monkeypatch, "object_listing")
    assert_matches_sql(
        live_catalog.daily_totals(), results_sql.STREAM_CATALOG, awkward_dir
    )
    assert_matches_sql(
        live_catalog.catalog.read(), plans_sql.CATALOG_BUILD, awkward_dir
    )


def test_live_catalog_upserts_newer_object_versions_and_ignores_stale_ones(
    spark, tmp_path
):
    live_catalog = LiveCatalog(Catalog(spark, tmp_path / "catalog"), str(tmp_path))
    make_key = "raw/20240301/00/XA/signal/{}.jsonl.gz".format
    old = listed(make_key("a"), 1, "2024-03-01T00:00:00")
    new = listed(make_key("a"), 20)
    for records in (
        [old, listed(make_key("b"), 300)],
        [new, listed(make_key("c"), 4000)],
        [old],
    ):
        deliver(spark, tmp_path, live_catalog, records, "object_listing")
    assert collect_rows(live_catalog.daily_totals()) == [
        (date(2024, 3, 1), "signal", 3, 4320, datetime(2025, 1, 1))
    ]


def test_late_records_retract_alerts_across_year_boundary(spark, tmp_path, monitor):
    alerts = monitor.views[0]
    timestamps = [f"2025-01-01 01:00:0{second}" for second in range(5)]
    deliver(
        spark,
        tmp_path,
        monitor,
        make_upload("2025-01-01", list(map(failed_line, timestamps))),
    )
    assert sorted(collect_rows(alerts.read().select("window_start"))) == [
        *[(datetime(2024, 12, 31, hour),) for hour in (6, 12, 18)],
        (datetime(2025, 1, 1),),
    ]
    deliver(
        spark, tmp_path, monitor, make_upload("2025-12-01", list(map(line, timestamps)))
    )
    assert alerts.read().isEmpty()


def test_late_record_merges_sessions_after_future_dated_event(spark, tmp_path, monitor):
    sessions = monitor.views[1]
    timestamps = ["2024-12-31 20:00:00", "2025-01-01 08:00:00", "2025-01-01 14:00:01"]
    raw_lines = [*map(failed_line, timestamps), line("2036-01-01 00:00:00")]
    deliver(spark, tmp_path, monitor, make_upload("2025-01-01", raw_lines))
    assert sessions.read().count() == 3
    deliver(
        spark,
        tmp_path,
        monitor,
        make_upload("2025-06-01", [failed_line("2025-01-01 02:00:00")]),
    )
    first, second, third = map(datetime.fromisoformat, timestamps)
    assert to_multiset(sessions.read().drop("country", "application")) == to_multiset(
        [(first, second, 3), (third, third, 1)]
    )


def test_ingest_reads_each_listed_file_once_regardless_of_age_or_name(
    spark, tmp_path, ingest
):
    bucket_dir = tmp_path / "bucket"
    listing_dir = tmp_path / "object_listing.parquet"
    first_batch = make_upload("2024-03-01", [line(), "null"])
    second_batch = make_upload("2020-01-01", [line()], "telegram", "_a b%20.jsonl.gz")
    second_batch += make_upload(
        "2024-03-02", [line(probe_asn="AS2")], name="a.jsonl.gz.tmp"
    )
    bucket = Bucket(spark, write_files(bucket_dir, first_batch + second_batch))

    def run_ingest(rows):
        listing = make_dataframe(
            spark, "object_listing", list(map(listed, set(map(key_of, rows))))
        )
        listing.write.mode("append").parquet(str(listing_dir))
        uploads = bucket.uploads_in(
            stream_table(spark, tmp_path, "object_listing"), ["signal", "telegram"]
        )
        ingest.follow(GzipFileReader().stream_lines(uploads)).awaitTermination()

    run_ingest(first_batch)
    (bucket_dir / key_of(first_batch[0])).write_bytes(
        b"made-up damage that fails a second read"
    )
    run_ingest(first_batch + second_batch)

    assert to_multiset(ingest.lake.read().select("test_folder")) == to_multiset(
        [("signal",), ("telegram",)]
    )
    assert collect_rows(ingest.quarantine.read().select("line_no", "reason")) == [
        (2, "malformed")
    ]


HISTORY_DATES = [
    f"{year}-{month:02}-15" for year in (2023, 2024) for month in range(1, 13)
]


def test_late_record_rewrites_only_affected_monitor_partitions(
    spark, tmp_path, monitor
):
    raw_lines = [
        failed_line(f"{day} 10:00:0{second}")
        for day in HISTORY_DATES
        for second in range(5)
    ]
    monitor.take(
        ledger_entries(lines_frame(spark, make_upload("2025-01-01", raw_lines)))
    )
    files_before = list_data_files(tmp_path)
    late_rows = make_upload("2025-01-02", [failed_line("2024-03-15 11:00:00")])
    monitor.take(ledger_entries(lines_frame(spark, late_rows)))
    rewritten_partitions = {
        file.parent.name for file in files_before - list_data_files(tmp_path)
    }
    assert rewritten_partitions == {"date=2024-03-14", "date=2024-03-15"}
    assert [view.read().filter("blocked = 6").count() for view in monitor.views] == [
        4,
        1,
    ]


def test_new_object_rewrites_only_its_totals_partition_without_reading_csv(
    spark, tmp_path
):
    live_catalog = LiveCatalog(Catalog(spark, tmp_path / "catalog"), str(tmp_path))

    def add_objects(name: str, days: list[str]) -> None:
        keys = [
            f"raw/{day.replace('-', '')}/00/XA/signal/{name}.jsonl.gz" for day in days
        ]
        live_catalog.take(
            catalog_entries(
                make_dataframe(spark, "object_listing", list(map(listed, keys)))
            )
        )

    add_objects("a", HISTORY_DATES)
    files_before = list_data_files(tmp_path)
    for file in list_data_files(tmp_path / "catalog"):
        file.write_bytes(b"made-up damage that fails any read of this file")
    add_objects("b", ["2024-03-15"])
    rewritten_partitions = {
        file.parent for file in files_before - list_data_files(tmp_path)
    }
    assert rewritten_partitions == {tmp_path / "totals" / "upload_day=2024-03-15"}
    assert live_catalog.daily_totals().filter("objects = 2").count() == 1


def test_live_catalog_recovers_from_failed_append_on_retry(
    spark, tmp_path, monkeypatch
):
    live_catalog = LiveCatalog(Catalog(spark, tmp_path / "catalog"), str(tmp_path))
    listing = make_dataframe(
        spark, "object_listing", [listed("raw/20240301/00/XA/signal/a.jsonl.gz")]
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Catalog, "append", lambda *_: 1 / 0)
        live_catalog.take(catalog_entries(listing))
    live_catalog.take(catalog_entries(listing))
    assert to_multiset(live_catalog.catalog.read()) == to_multiset(
        catalog_entries(listing)
    )


def test_status_table_appends_until_file_limit_triggers_compaction(spark, tmp_path):
    status_table = NetworkStatusTable(spark, str(tmp_path), buckets=1, max_files=2)
    file_snapshots = []
    for hour, make_line in [(11, line), (12, failed_line), (10, line)]:
        lines_df = lines_frame(
            spark, make_upload("2024-03-01", [make_line(f"2024-03-01 {hour}:00:00")])
        )
        status_table.take(latest_times(valid_measurements(lines_df)))
        file_snapshots.append(list_data_files(tmp_path))
    assert file_snapshots[0] < file_snapshots[1] and len(file_snapshots[2]) == 1
    assert collect_rows(status_table.read().select("state", "last_accessible")) == [
        ("blocked", datetime(2024, 3, 1, 11))
    ]
