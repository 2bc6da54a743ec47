"""Tests for job sequences, legacy or corrupt data and crash recovery. Corruption is synthetic."""

import gzip
from datetime import date

import pytest

from probelake.operators.documents import to_documents
from probelake.plans import backfill, daily
from probelake.plans.dashboard import DailyDashboard
from probelake.plans.merging import merge_delivery
from probelake.plans.purge import purge
from probelake.plans.salvage import FILE_COLUMN, salvage_uploads
from probelake.plans.takeover import import_legacy_rows
from probelake.plans.upgrade import V2_SOURCES, upgrade_mapping
from probelake.schema import LAKE_COLUMNS
from probelake.sources.archive import Bucket, GzipFileReader
from probelake.sources.index import IndexFolder
from probelake.sources.lake import BY_DATE, BY_DAY, BY_MONTH, Lake
from probelake.sources.partitioned import PartitionedTable
from probelake.sources.quarantine import Quarantine
from probelake.sources.register import CopyRegister
from probelake.sources.specs import APPS, SIGNAL, TELEGRAM, extra_columns
from tests.comparing import to_multiset, list_data_files, collect_rows
from tests.loading import (
    SimulatedCrash,
    assert_index_equals_lake,
    write_and_catalog,
    collect_networks,
    stop,
)
from tests.samples import (
    make_dataframe,
    key_of,
    line,
    lines_frame,
    listed,
    measurement,
    make_upload,
    write_files,
)

RUN_DATE = date(2024, 3, 2)


@pytest.fixture
def index(spark, tmp_path):
    return IndexFolder(spark, tmp_path / "index")


@pytest.fixture
def quarantine(spark, tmp_path):
    return Quarantine(spark, tmp_path / "quarantine")


@pytest.fixture
def bucket(spark, tmp_path):
    return Bucket(spark, str(tmp_path / "bucket"))


def truncate_last_line(path) -> None:
    """Truncate a gzip file partway through its last line."""
    path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes()), compresslevel=0)[:-20]
    )


@pytest.mark.parametrize("layout", [BY_DAY, BY_MONTH])
def test_loads_replace_legacy_rows_only_in_affected_partitions(
    spark, tmp_path, bucket, index, layout
):
    def make_row(asn: str, **overrides) -> dict:
        return measurement(autonomous_system_number=asn, **overrides)

    legacy_df = make_dataframe(
        spark,
        "lake_rows",
        [make_row("a"), make_row("b", country=""), make_row("stays", country="QF")],
    )
    if layout == BY_DAY:
        legacy_df.write.partitionBy(*layout).parquet(f"{tmp_path}/lake")
    else:
        import_legacy_rows(legacy_df, Lake(spark, tmp_path / "lake", layout))
    catalog = write_and_catalog(
        spark, tmp_path, make_upload("2025-01-01", [line(probe_asn="backfilled")])
    )
    raw_lines = [line(probe_asn="daily"), line(probe_asn="daily", probe_cc=None)]
    write_files(tmp_path / "bucket", make_upload("2024-03-01", raw_lines))

    lake = Lake(spark, tmp_path / "lake")
    backfill.backfill_year(spark, SIGNAL, 2025, catalog.path, lake.table.path)
    assert collect_networks(lake) == ["b", "backfilled", "stays"]
    daily.load_day(bucket, lake, index, [SIGNAL], RUN_DATE)
    assert collect_networks(lake) == ["backfilled", "daily", "daily", "stays"]


@pytest.mark.parametrize(
    "order", [("daily", "merge"), ("merge", "daily", "daily", "merge")]
)
def test_daily_load_and_merge_of_same_files_add_no_duplicates(
    spark, tmp_path, bucket, index, quarantine, order
):
    rows = make_upload(
        "2024-03-01", [line(probe_asn="twice")] * 2 + [line(probe_asn="once")]
    )
    write_files(tmp_path / "bucket", rows)
    lake = Lake(spark, tmp_path / "lake")
    for job in order:
        if job == "daily":
            daily.load_day(bucket, lake, index, [SIGNAL], RUN_DATE)
        else:
            merge_delivery(lines_frame(spark, rows), lake, quarantine, index=index)
    index.add(to_documents(lake.read()))
    assert collect_networks(lake) == ["once", "twice", "twice"]
    assert_index_equals_lake(index, lake)


def test_rerun_after_overwrite_crash_preserves_rows_from_other_loads(
    spark, tmp_path, monkeypatch
):
    rows = make_upload("2024-03-01", [line(probe_asn="own")])
    rows += make_upload("2024-03-01", [line(probe_asn="other")], "telegram")
    catalog = write_and_catalog(spark, tmp_path, rows)
    lake = Lake(spark, tmp_path / "lake")
    backfill.backfill_sources(catalog, lake, 2024, [SIGNAL, TELEGRAM])
    original_write = PartitionedTable._write

    def clear_partition_and_crash(table, df, *, overwrite):
        if not overwrite:
            return original_write(table, df, overwrite=False)
        for file in list_data_files(tmp_path / "lake" / "date=2024-03-01"):
            file.unlink()
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(PartitionedTable, "_write", clear_partition_and_crash)
        backfill.backfill_year(spark, SIGNAL, 2024, catalog.path, lake.table.path)
    backfill.backfill_year(spark, SIGNAL, 2024, catalog.path, lake.table.path)
    assert collect_networks(lake) == ["other", "own"]


def test_backfill_prunes_unaffected_date_partitions(spark, tmp_path):
    lake = Lake(spark, tmp_path / "lake")
    lake.append(make_dataframe(spark, "lake_rows", [measurement("2024-03-02")]))
    for file in list_data_files(tmp_path / "lake"):
        file.write_bytes(b"damage that fails any read of this file")
    catalog = write_and_catalog(spark, tmp_path, make_upload("2024-03-01", [line()]))
    backfill.backfill_year(spark, SIGNAL, 2024, catalog.path, lake.table.path)
    assert lake.read_days([date(2024, 3, 1)]).count() == 1


def test_loads_read_hidden_files_and_complete_lines_of_truncated_files(
    spark, tmp_path, bucket, index
):
    names = ["_b.jsonl.gz", ".c.jsonl.gz", "cut.jsonl.gz", "gone.jsonl.gz"]
    uploads = [
        make_upload("2024-03-01", [line(probe_asn=name[:2])] * 2, name=name)
        for name in names
    ]
    catalog = write_and_catalog(
        spark, tmp_path, [row for rows in uploads for row in rows]
    )
    truncate_last_line(tmp_path / "bucket" / key_of(uploads[2][0]))
    (tmp_path / "bucket" / key_of(uploads[3][0])).unlink()
    backfill_lake = Lake(spark, tmp_path / "backfilled")
    daily_lake = Lake(spark, tmp_path / "daily")

    fault_counts = backfill.backfill_year(
        spark, SIGNAL, 2024, catalog.path, backfill_lake.table.path
    )
    result = daily.load_day(bucket, daily_lake, index, [SIGNAL], RUN_DATE)["signal"]

    assert (
        collect_networks(backfill_lake)
        == collect_networks(daily_lake)
        == [".c", ".c", "_b", "_b", "cu"]
    )
    assert fault_counts == {"truncated": 1, "missing": 1}
    assert (result.outcome, result.files, result.faulty_files) == ("loaded", 3, 1)
    faults_df = (
        GzipFileReader(daily_lake.fault_dir).faults(spark).select("path", "fault")
    )
    assert collect_rows(faults_df) == [
        (f"{bucket.uri}/{key_of(uploads[2][0])}", "truncated")
    ]


def test_backfill_leaves_lake_unchanged_when_all_files_are_missing(spark, tmp_path):
    rows = make_upload("2024-03-01", [line()])
    catalog = write_and_catalog(spark, tmp_path, rows)
    lake = Lake(spark, tmp_path / "lake")
    backfill.backfill_sources(catalog, lake, 2024)
    (tmp_path / "bucket" / key_of(rows[0])).unlink()
    progress = backfill.BackfillProgress(spark, tmp_path / "progress")
    assert backfill.backfill_sources(catalog, lake, 2024) == {"missing": 1}
    assert backfill.resume_backfill(catalog, lake, progress, [(2024, "signal")]) == {
        "missing": 1
    }
    assert collect_networks(lake) == ["AS1"] and not progress.finished()


def test_date_range_merges_in_batches_and_resumes_from_checkpoint(
    spark, tmp_path, quarantine, monkeypatch
):
    uploads = [
        make_upload(f"2024-03-0{day}", [line(), line(probe_asn=f"day {day}")])
        for day in (1, 2, 3)
    ]
    catalog = write_and_catalog(
        spark, tmp_path, [row for rows in uploads for row in rows]
    )
    lake = Lake(spark, tmp_path / "lake")
    checkpoint = backfill.MergeCheckpoint(spark, tmp_path / "steps")

    def run_backfill() -> dict:
        date_range = date(2024, 3, 1), date(2024, 3, 3)
        return backfill.backfill_days(
            catalog, lake, quarantine, *date_range, progress=checkpoint, step_bytes=20
        )

    original_record = checkpoint.record
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(checkpoint, "record", lambda step: stop(original_record(step)))
        run_backfill()
    assert collect_networks(lake) == ["AS1", "day 1", "day 2"]
    (tmp_path / "bucket" / key_of(uploads[0][0])).unlink()
    assert not run_backfill()
    assert collect_networks(lake) == ["AS1", "day 1", "day 2", "day 3"]
    assert lake.read().filter("first_upload_day = '2024-03-01'").count() == 2


def test_salvage_classifies_files_by_content_and_is_idempotent(
    spark, tmp_path, bucket, quarantine
):
    raw_lines = [line(), "", "null", line()]
    complete_upload, truncated_upload = (
        make_upload("2024-03-01", raw_lines, name=name)
        for name in ("a.jsonl.gz.tmp", "b.jsonl.gz")
    )
    write_files(tmp_path / "bucket", complete_upload + truncated_upload)
    truncate_last_line(tmp_path / "bucket" / key_of(truncated_upload[0]))
    keys = [
        key_of(complete_upload[0]),
        key_of(truncated_upload[0]),
        "raw/no day/00/XA/signal/c.jsonl.gz",
    ]
    listing_df = make_dataframe(
        spark, "object_listing", list(map(listed, [*keys, *keys, "raw/x.jsonl.gz"]))
    )
    lake = Lake(spark, tmp_path / "lake", extra=[FILE_COLUMN])
    expected_stats = [
        ("complete", 4, 1, 1, 2),
        ("truncated", 3, 1, 1, 1),
        ("missing", 0, 0, 0, 0),
    ]
    for _ in range(2):
        assert to_multiset(
            salvage_uploads(listing_df, bucket, lake, quarantine)
        ) == to_multiset(
            (key, "signal", *stats) for key, stats in zip(keys, expected_stats)
        )
    assert (lake.read().count(), quarantine.read().count()) == (3, 2)


def test_purge_deletes_row_once_all_source_files_are_withdrawn_across_runs_and_crashes(
    spark, tmp_path, index, quarantine, monkeypatch
):
    shared_line = line(probe_asn="shared")
    unrelated_line = line("2023-01-01 00:00:00", probe_asn="elsewhere")
    first_upload = make_upload(
        "2024-03-01", [shared_line, line("2024-02-01 00:00:00", probe_asn="only here")]
    )
    second_upload = make_upload("2024-03-02", [shared_line])
    third_upload = make_upload("2024-03-03", [unrelated_line])
    lake = Lake(spark, tmp_path / "lake", BY_DATE)
    register = CopyRegister(spark, tmp_path)
    dashboard = DailyDashboard(spark, str(tmp_path / "dashboard"))
    merge_delivery(
        lines_frame(spark, first_upload + second_upload + third_upload),
        lake,
        quarantine,
        APPS,
        index,
        register,
    )
    dashboard.start_from(lake.read().filter("date < '2024-03-01'"))
    dashboard.fold_in(lines_frame(spark, second_upload))

    def purge_upload(rows) -> None:
        withdrawn_df = make_dataframe(
            spark, "object_listing", [listed(key_of(row)) for row in rows]
        )
        purge(withdrawn_df, register, lake, index, dashboard)

    files_before = list_data_files(tmp_path / "lake")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(dashboard, "forget", stop)
        purge_upload(first_upload)
    assert collect_networks(lake) == ["elsewhere", "shared"]
    assert {file.parent.name for file in files_before - list_data_files(tmp_path)} == {
        "date=2024-02-01"
    }
    purge_upload(second_upload)
    purge_upload(first_upload)
    assert collect_networks(lake) == ["elsewhere"]
    assert_index_equals_lake(index, lake)
    assert collect_rows(dashboard.read().select("date", "measurements")) == [
        (date(2023, 1, 1), 1)
    ]


def test_upgrade_preserves_ids_and_other_app_files_and_recovers_from_crash(
    spark, tmp_path, index, quarantine, monkeypatch
):
    test_keys = {"telegram_http_blocking": True, "registration_server_status": "ok"}
    rows = make_upload("2024-03-01", [line(test_keys=test_keys)])
    for app in ("telegram", "whatsapp"):
        rows += make_upload(
            "2024-03-01",
            [line(test_name=app, test_keys=test_keys), line(test_name=app)],
            app,
        )
    lines_df = lines_frame(spark, rows)
    extra_cols = extra_columns(V2_SOURCES)
    merge_delivery(lines_df, Lake(spark, tmp_path / "lake"), quarantine, index=index)
    original_ids = to_multiset(index.read().select("doc_id"))
    signal_files = {
        file
        for file in list_data_files(tmp_path)
        if file.parent.name == "application=signal"
    }

    lake = Lake(spark, tmp_path / "lake", extra=extra_cols)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(lake, "rewrite", stop)
        upgrade_mapping(lines_df, lake, index, V2_SOURCES)
    upgrade_mapping(lines_df, lake, index, V2_SOURCES)
    files_after_upgrade = list_data_files(tmp_path)
    upgrade_mapping(lines_df, lake, index, V2_SOURCES)

    assert signal_files < files_after_upgrade == list_data_files(tmp_path)
    assert to_multiset(index.read().select("doc_id")) == original_ids
    reopened_lake = Lake(spark, tmp_path / "lake")
    assert_index_equals_lake(index, reopened_lake, [*LAKE_COLUMNS, *extra_cols])
    selected_cols = [
        "dns_blocking",
        *extra_cols,
        "mapping_version",
        "changed_in_version",
    ]
    assert to_multiset(reopened_lake.read().select(selected_cols)) == {
        (None, "true", None, 2, 2): 1,
        (None, None, "ok", 2, 2): 1,
        (None, None, None, 2, None): 2,
        (None, None, None, None, None): 1,
    }


def test_upgrade_preserves_duplicates_and_does_not_rebalance_index(
    spark, tmp_path, bucket, index, quarantine, written_plans
):
    daily_rows, merge_rows = (
        make_upload(
            day,
            [line(probe_asn=day, test_keys={"telegram_http_blocking": 1})] * 2,
            "telegram",
        )
        for day in ("2024-03-01", "2024-03-05")
    )
    write_files(tmp_path / "bucket", daily_rows)
    extra_cols = extra_columns(V2_SOURCES)
    lake = Lake(spark, tmp_path / "lake", extra=extra_cols)
    daily.load_day(bucket, lake, index, [TELEGRAM], RUN_DATE)
    merge_delivery(lines_frame(spark, merge_rows), lake, quarantine, index=index)
    original_ids = to_multiset(index.read().select("doc_id"))
    written_plans.clear()

    upgrade_mapping(
        lines_frame(spark, daily_rows + merge_rows), lake, index, V2_SOURCES
    )

    assert to_multiset(lake.read().select("dns_blocking", "http_blocking")) == {
        (None, "1"): 3
    }
    assert to_multiset(index.read().select("doc_id")) == original_ids
    assert_index_equals_lake(index, lake, [*LAKE_COLUMNS, *extra_cols])
    index_plans = [plan for plan in written_plans if "index_name" in plan]
    assert index_plans and not any("REBALANCE" in plan for plan in index_plans)
