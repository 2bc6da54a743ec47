"""Tests for backfills, daily loads, merges and upserts with reruns, late data and failures."""

from datetime import date, timedelta
from itertools import permutations

import pytest

from probelake.plans import backfill, catch_up, daily
from probelake.plans.dashboard import DailyDashboard, LayerMismatchError, run_all_layers
from probelake.plans.indexing import load_index_year
from probelake.plans.merging import merge_delivery
from probelake.plans.recovery import recover
from probelake.plans.resubmissions import LatestMeasurements
from probelake.sources.archive import Bucket
from probelake.sources.index import IndexFolder
from probelake.sources.lake import BY_DAY, BY_MONTH, Lake
from probelake.sources.partitioned import PartitionedTable
from probelake.sources.quarantine import Quarantine
from probelake.sources.specs import SIGNAL, TELEGRAM, WEB_CONNECTIVITY
from tests.comparing import to_multiset, list_data_files, collect_rows
from tests.loading import (
    SimulatedCrash,
    assert_index_equals_lake,
    write_and_catalog,
    collect_networks,
    stop,
)
from tests.samples import (
    blocked,
    make_document,
    failed_line,
    make_dataframe,
    key_of,
    line,
    lines_frame,
    listed,
    measurement,
    make_upload,
    write_files,
)


def test_backfill_keeps_duplicates_and_overwrites_only_its_source_and_year(
    spark, tmp_path
):
    target_rows = make_upload(
        "2024-03-01", [line(probe_asn="own")] * 2 + ["{cut off", ""]
    )
    removed_rows = make_upload(
        "2024-06-01", [line("2024-06-01 00:00:00", probe_asn="withdrawn")]
    )
    other_rows = make_upload("2025-01-01", [line(probe_asn="next year")])
    other_rows += make_upload(
        "2024-03-01", [line(probe_asn="other folder")], "telegram"
    )
    catalog = write_and_catalog(
        spark, tmp_path, target_rows + removed_rows + other_rows
    )
    write_files(
        tmp_path / "bucket", make_upload("2024-03-02", [line(probe_asn="unlisted")])
    )
    lake = Lake(spark, tmp_path / "lake")

    for source, year in [
        (SIGNAL, 2024),
        (SIGNAL, 2025),
        (TELEGRAM, 2024),
        (SIGNAL, 2024),
    ]:
        backfill.backfill_year(spark, source, year, catalog.path, lake.table.path)
    assert collect_networks(lake) == [
        "",
        "next year",
        "other folder",
        "own",
        "own",
        "withdrawn",
    ]

    write_and_catalog(spark, tmp_path, target_rows + other_rows)
    backfill.backfill_year(spark, SIGNAL, 2024, catalog.path, lake.table.path)
    assert collect_networks(lake) == ["", "next year", "other folder", "own", "own"]


def test_range_backfill_loads_file_matching_two_test_folders_once(spark, tmp_path):
    rows = make_upload(
        "2024-03-01", [line(), "{cut off"], "telegram", country_folder="signal"
    )
    rows += make_upload("2024-03-02", [line(probe_asn="out of range")])
    lake = Lake(spark, tmp_path / "lake")
    quarantine = Quarantine(spark, tmp_path / "quarantine")
    catalog = write_and_catalog(spark, tmp_path, rows)
    day = date(2024, 3, 1)
    for _ in range(2):
        backfill.backfill_days(catalog, lake, quarantine, day, day)
        assert collect_rows(lake.read().select("test_folder")) == [("telegram",)]
        assert collect_rows(quarantine.read()) == [
            (key_of(rows[0]), 2, "telegram", "malformed", "{cut off")
        ]


def test_resumed_backfill_skips_completed_units_without_duplicates(
    spark, tmp_path, monkeypatch
):
    rows_2024 = make_upload("2024-03-01", [line(probe_asn="first")] * 2)
    rows_2025 = make_upload("2025-01-01", [line(probe_asn="second"), line(None)])
    catalog = write_and_catalog(spark, tmp_path, rows_2024 + rows_2025)
    lake = Lake(spark, tmp_path / "lake")
    progress = backfill.BackfillProgress(spark, tmp_path / "progress")
    units = [(2024, "signal"), (2025, "signal"), (2025, "telegram")]

    backfill.resume_backfill(catalog, lake, progress, units[:1])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(progress, "record", stop)
        backfill.resume_backfill(catalog, lake, progress, units)
    write_files(
        tmp_path / "bucket", make_upload("2024-03-01", [line(probe_asn="never read")])
    )
    backfill.resume_backfill(catalog, lake, progress, units)

    assert collect_networks(lake) == ["first", "first", "second"]
    day = date(2024, 3, 1)
    assert to_multiset(backfill.backfill_status(lake, progress)) == to_multiset(
        [
            (2024, "signal", 1, 1, 2, day, day),
            (2025, "signal", 2, 1, 1, day, day),
            (2025, "telegram", 2, 0, 0, None, None),
        ]
    )


def test_catch_up_loads_only_new_and_modified_files_and_recovers_from_crash(
    spark, tmp_path, monkeypatch
):
    unchanged_rows = make_upload("2024-03-01", [line(probe_asn="never read")])
    modified_rows = make_upload("2020-01-01", [line(probe_asn="rewritten")])
    new_rows = make_upload("2021-01-01", [line(probe_asn="added")], "telegram")
    catalog = write_and_catalog(spark, tmp_path, unchanged_rows + modified_rows)
    bucket = Bucket(spark, write_files(tmp_path / "bucket", new_rows))
    objects = [listed(key_of(rows[0])) for rows in (unchanged_rows, new_rows)]
    objects.append(listed(key_of(modified_rows[0]), size=11))
    lake = Lake(spark, tmp_path / "lake")
    quarantine = Quarantine(spark, tmp_path / "quarantine")

    def run_catch_up() -> int:
        listing_df = make_dataframe(spark, "object_listing", objects)
        return catch_up.catch_up(
            listing_df, catalog, lake, quarantine, bucket_uri=bucket.uri
        ).count()

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(catch_up, "apply_changes", stop)
        run_catch_up()
    assert [run_catch_up(), run_catch_up()] == [2, 0]
    assert collect_networks(lake) == ["added", "rewritten"]


@pytest.fixture
def targets(spark, tmp_path):
    return Lake(spark, tmp_path / "lake"), IndexFolder(spark, tmp_path / "index")


def test_daily_load_adds_late_arriving_rows_and_is_idempotent(spark, tmp_path, targets):
    lake, index = targets
    rows = make_upload("2024-03-01", [line(), line(), "{cut off"])
    rows += make_upload("2024-03-02", [line(), line(probe_asn="late")])
    bucket = Bucket(spark, write_files(tmp_path / "bucket", rows))

    for run_day in (2, 3, 3, 2):
        results = daily.load_day(bucket, lake, index, [SIGNAL], date(2024, 3, run_day))
    load_index_year(lake, index, 2024, "signal")

    assert results == {
        "signal": daily.LoadResult("loaded", files=1, rows_loaded=3, undated_rows=1)
    }
    assert collect_networks(lake) == ["", "AS1", "AS1", "AS1", "late"]
    assert_index_equals_lake(index, lake)
    assert collect_rows(index.read().select("index_name").distinct()) == [
        ("measurements-2024",)
    ]


def run_daily(spark, tmp_path, lake, index):
    run_log = daily.RunLog(spark, tmp_path / "runs")
    run_date = date(2024, 3, 2)
    bucket = Bucket(spark, str(tmp_path / "bucket"))
    daily.run_daily(bucket, lake, index, run_log, run_date, retry_delay=timedelta(0))
    tasks_df = run_log.read(run_date).orderBy("task_order")
    return collect_rows(
        tasks_df.select("test_folder", "outcome", "attempts", "rows_loaded")
    )


def test_daily_run_continues_when_an_app_fails_or_has_no_input(
    spark, tmp_path, targets
):
    corrupt_rows = make_upload("2024-03-01", [line()], "telegram")
    valid_rows = make_upload("2024-03-01", [line()]) + make_upload(
        "2024-03-01", [line()], "facebookmessenger"
    )
    write_files(tmp_path / "bucket", corrupt_rows + valid_rows)
    (tmp_path / "bucket" / key_of(corrupt_rows[0])).write_bytes(
        b"made-up bytes that are not gzip"
    )

    assert run_daily(spark, tmp_path, *targets) == [
        ("telegram", "failed", 2, 0),
        ("whatsapp", "no_input", 1, 0),
        ("signal", "loaded", 1, 1),
        ("facebookmessenger", "loaded", 1, 1),
    ]
    lake, index = targets
    assert lake.read().count() == 2
    assert_index_equals_lake(index, lake)


@pytest.mark.parametrize(("times_failing", "attempts"), [(1, 1), (2, 2)])
def test_task_failing_after_write_is_retried_without_duplicates(
    spark, tmp_path, targets, times_failing, attempts
):
    """The first failure occurs in the load shared by all apps, the second in the per-app task."""
    lake, index = targets
    write_files(tmp_path / "bucket", make_upload("2024-03-01", [line(), line()]))
    failures = [SimulatedCrash()] * times_failing

    class FlakyIndex:
        def add(self, documents):
            index.add(documents)
            if failures:
                raise failures.pop()

    assert ("signal", "loaded", attempts, 2) in run_daily(
        spark, tmp_path, lake, FlakyIndex()
    )
    assert lake.read().count() == 2
    assert_index_equals_lake(index, lake)


@pytest.mark.parametrize("layout", [BY_DAY, BY_MONTH])
def test_merge_is_append_only_and_writes_only_partitions_with_new_rows(
    spark, tmp_path, layout
):
    lake = Lake(spark, tmp_path / "lake", layout)
    quarantine = Quarantine(spark, tmp_path / "quarantine")
    null_key_line = line(probe_cc=None, test_name="")
    initial_rows = make_upload(
        "2024-03-01", [null_key_line, line("2024-01-01 00:00:00"), "null"]
    )
    late_rows = make_upload(
        "2025-03-01", [null_key_line, line(probe_cc=None, probe_asn="late"), "null"]
    )

    merge_delivery(lines_frame(spark, initial_rows), lake, quarantine)
    initial_files = list_data_files(tmp_path / "lake")
    merge_delivery(lines_frame(spark, late_rows), lake, quarantine)
    all_files = list_data_files(tmp_path)
    merge_delivery(lines_frame(spark, initial_rows + late_rows), lake, quarantine)

    assert len(list_data_files(tmp_path / "lake") - initial_files) == 1
    assert initial_files < list_data_files(tmp_path) == all_files
    assert to_multiset(
        lake.read().select("autonomous_system_number", "first_upload_day")
    ) == to_multiset([("AS1", date(2024, 3, 1))] * 2 + [("late", date(2025, 3, 1))])
    assert quarantine.read().count() == 2


def test_merge_does_not_publish_uncommitted_output_of_killed_job(spark, tmp_path):
    lines_df = lines_frame(spark, make_upload("2024-03-01", [line()]))
    quarantine = Quarantine(spark, tmp_path / "quarantine")
    # Completed tasks stage their output here until job commit; a killed job cannot clean it up.
    staging_dir = (
        tmp_path / "lake" / "_temporary" / "0" / "task_202403010000_0001_m_000000"
    )
    merge_delivery(lines_df, Lake(spark, staging_dir), quarantine)

    lake = Lake(spark, tmp_path / "lake")
    merge_delivery(lines_df, lake, quarantine)
    assert lake.read().count() == 1


def test_merge_rejects_source_with_extra_columns(spark, tmp_path):
    lake = Lake(spark, tmp_path / "lake")
    quarantine = Quarantine(spark, tmp_path / "quarantine")
    with pytest.raises(ValueError, match="url"):
        merge_delivery(lines_frame(spark, []), lake, quarantine, [WEB_CONNECTIVITY])


def test_recovery_loads_only_unambiguous_timestamps_and_resumes_after_crash(
    spark, tmp_path, monkeypatch
):
    recoverable = [
        "2024-3-1 9:00:00",
        "2024-03-01T23:59:59Z",
        "2024-03-01 00:00:00.25",
        "2024-03-01",
    ]
    recoverable += [1709287200]
    unrecoverable = [
        "2024-03-01T23:00:00-05:00",
        "01/03/2024",
        "2024-02-30",
        20240301,
        10**18,
        "",
        None,
    ]
    lake = Lake(spark, tmp_path / "lake")
    quarantine = Quarantine(spark, tmp_path / "quarantine")
    lines = list(map(line, [*recoverable, *recoverable, *unrecoverable]))
    merge_delivery(
        lines_frame(spark, make_upload("2024-03-02", lines)), lake, quarantine
    )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(quarantine, "release", stop)
        recover(quarantine, lake)
    assert [recover(quarantine, lake).count() for _ in range(2)] == [
        2 * len(recoverable),
        0,
    ]

    assert collect_rows(lake.read().select("date")) == [(date(2024, 3, 1),)] * len(
        recoverable
    )
    assert to_multiset(quarantine.read().select("line")) == to_multiset(
        (line(time),) for time in unrecoverable
    )


VERSIONS = [
    make_upload(
        "2024-03-01",
        [line(measurement_uid="m", probe_asn="draft"), line(probe_asn="no uid")],
    ),
    make_upload(
        "2024-04-01", [line(measurement_uid="m", probe_asn="edited")], hour_folder="1"
    ),
    make_upload(
        "2024-04-01",
        [
            line(measurement_uid="m"),
            line("2023-01-01 00:00:00", measurement_uid="m", probe_asn=None),
        ],
        hour_folder="1-b",
    ),
]
LATEST = to_multiset([(date(2023, 1, 1), None), (date(2024, 3, 1), "no uid")])


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2])
def test_upsert_keeps_latest_version_regardless_of_arrival_order(
    spark, tmp_path, order
):
    table = LatestMeasurements(spark, tmp_path)
    for version_index in (*order, order[0]):
        table.upsert(lines_frame(spark, VERSIONS[version_index]))
    assert (
        to_multiset(table.read().select("date", "autonomous_system_number")) == LATEST
    )


def test_upsert_rewrites_only_partition_of_superseded_row(spark, tmp_path):
    table = LatestMeasurements(spark, tmp_path)
    table.upsert(lines_frame(spark, VERSIONS[0] + make_upload("2024-03-02", [line()])))
    initial_files = list_data_files(tmp_path)
    table.upsert(lines_frame(spark, VERSIONS[1]))
    assert {file.parent.name for file in initial_files - list_data_files(tmp_path)} == {
        "upload_day=2024-03-01"
    }


def test_interrupted_upsert_completes_on_retry(spark, tmp_path, monkeypatch):
    table = LatestMeasurements(spark, tmp_path)
    table.upsert(lines_frame(spark, VERSIONS[0]))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(PartitionedTable, "remove", stop)
        table.upsert(lines_frame(spark, VERSIONS[2]))
    table.upsert(lines_frame(spark, VERSIONS[2]))
    assert (
        to_multiset(table.read().select("date", "autonomous_system_number")) == LATEST
    )


def test_incremental_dashboard_update_is_idempotent_after_crash(
    spark, tmp_path, monkeypatch
):
    dashboard = DailyDashboard(spark, str(tmp_path))
    history = [blocked(country=""), measurement("2020-01-01"), measurement(None)]
    dashboard.start_from(make_dataframe(spark, "lake_rows", history))
    files_2020 = list_data_files(tmp_path / "days" / "year=2020")
    lines = [line(probe_cc=None)] * 2 + [failed_line("2024-03-02 00:00:00")]
    delivery_df = lines_frame(spark, make_upload("2024-03-05", lines))

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(PartitionedTable, "replace_partitions", stop)
        dashboard.fold_in(delivery_df)
    for _ in range(2):
        dashboard.fold_in(delivery_df)

    assert to_multiset(dashboard.read()) == to_multiset(
        [
            (date(2020, 1, 1), "XA", "signal", 1, 0, 0, 1.0),
            (date(2024, 3, 1), None, "signal", 2, 1, 1, 0.5),
            (date(2024, 3, 2), "XA", "signal", 1, 1, 1, 0.0),
        ]
    )
    assert list_data_files(tmp_path / "days" / "year=2020") == files_2020


def test_run_all_layers_is_idempotent_and_detects_orphan_document(spark, tmp_path):
    rows = make_upload(
        "2024-03-01", [line(), line(), failed_line("2024-03-02 00:00:00"), "null"]
    )
    bucket = Bucket(spark, write_files(tmp_path / "bucket", rows))
    listing_df = make_dataframe(spark, "object_listing", [listed(key_of(rows[0]))])
    for _ in range(2):
        dashboard_df = run_all_layers(listing_df, str(tmp_path), bucket_uri=bucket.uri)
        assert collect_rows(dashboard_df) == [
            (date(2024, 3, 1), "XA", "signal", "measurements-2024", 2, 1, 0, 0, 0.5)
        ]
    orphan_df = make_dataframe(spark, "index_docs", [make_document(1, measurement())])
    IndexFolder(spark, tmp_path / "index").import_export(orphan_df)
    with pytest.raises(LayerMismatchError):
        run_all_layers(listing_df, str(tmp_path), bucket_uri=bucket.uri)
