"""End-to-end tests that run CLI commands in sequence, as an operator would."""

import json
import shlex
from dataclasses import asdict

import pytest

from probelake.cli import main
from probelake.cli.options import EXIT_INVALID_INPUT, Context
from probelake.cli.reports import REPORTS
from probelake.sources.catalog import Catalog
from probelake.sources.index import IndexFolder
from probelake.sources.lake import BY_MONTH, BY_MONTH_AND_APP, Lake
from probelake.sources.specs import SIGNAL
from tests.comparing import to_multiset, collect_rows
from tests.samples import (
    failed_line,
    make_dataframe,
    line,
    listed,
    measurement,
    make_upload,
    write_files,
)

DATE_RANGE_ARGS = "--catalog @catalog --first-day 2024-03-01 --last-day 2024-03-02"


@pytest.fixture
def run(spark, tmp_path):
    """Seed a bucket and catalog, and return a CLI runner that expands @name to tmp_path/name."""

    def run_command(command: str) -> int:
        return main([arg.replace("@", f"{tmp_path}/") for arg in shlex.split(command)])

    write_files(
        tmp_path / "bucket", make_upload("2024-03-01", [line(), line(), "null"])
    )
    run_command("catalog --bucket @bucket --catalog @catalog --years 2024")
    write_files(
        tmp_path / "bucket",
        make_upload("2024-03-02", [failed_line("2024-03-02 00:00:00")]),
    )
    return run_command


def test_backfill_daily_index_and_report_end_to_end(spark, tmp_path, run):
    for command in [
        "backfill --catalog @catalog --lake @lake --years 2024 --sources signal",
        "daily --bucket @bucket --lake @lake --index @index --state @runs --run-date 2024-03-03",
        "index --lake @lake --index @index --years 2024 --application signal",
        "index-all --lake @lake --index @index --quarantine @undated",
        "reroute-index --index @index --quarantine @undated",
        "repair-index --lake @lake --index @index --output @repairs",
        "compact --lake @lake --output @compact",
        "report accessibility_trend --lake @compact --output @trend",
        "search --index @index --word reset --application signal --output @hits"
        " --first-day 2024-01-01 --last-day 2024-12-31",
    ]:
        assert run(command) == 0
    assert Lake(spark, tmp_path / "compact", BY_MONTH_AND_APP).read().count() == 4
    assert IndexFolder(spark, tmp_path / "index").read().count() == 3
    assert spark.read.parquet(f"{tmp_path}/repairs").isEmpty()
    assert spark.read.parquet(f"{tmp_path}/hits").count() == 1
    trend_df = spark.read.parquet(f"{tmp_path}/trend")
    assert collect_rows(trend_df.select("measurements", "accessible")) == [(3, 2)]


def test_load_commands_process_cataloged_date_range(spark, tmp_path, run):
    for command in [
        "refresh-catalog --bucket @bucket --catalog @catalog --years 2024 --output @changes",
        "start-dashboard --lake @lake --state @dashboard",
        f"merge {DATE_RANGE_ARGS} --lake @lake --quarantine @quarantine",
        "recover --quarantine @quarantine --lake @lake",
        "index-all --lake @lake --index bulk:@requests --quarantine @undated",
        f"overwrite {DATE_RANGE_ARGS} --lake @lake --output @effect",
        f"upsert-latest {DATE_RANGE_ARGS} --state @latest",
        f"refresh-dashboard {DATE_RANGE_ARGS} --state @dashboard --output @days",
        "report duplicate_lines --catalog @catalog --output @repeats",
        "all-layers --bucket @bucket --state @layers --years 2024",
    ]:
        assert run(command) == 0
    expected = {
        "changes": 1,
        "effect": 2,
        "latest": 2,
        "days": 2,
        "repeats": 1,
        "layers/dashboard": 1,
    }
    assert {
        name: spark.read.parquet(f"{tmp_path}/{name}").count() for name in expected
    } == expected
    assert spark.read.text(f"{tmp_path}/requests").count() == 4


def test_streams_process_available_files_and_terminate(spark, tmp_path, run):
    source_args = "--bucket @bucket --listing @listings"
    for command in [
        f"list-objects {source_args} --first-day 2024-03-01 --last-day 2024-03-02",
        f"stream-ingest {source_args} --lake @lake --index @index --quarantine @q --state @seen",
        f"stream-blocking {source_args} --state @live",
        f"stream-board {source_args} --state @board",
    ]:
        assert run(command) == 0
    expected = {"lake": 2, "live/hourly": 2, "live/sessions": 1, "board/cells": 1}
    assert {
        name: spark.read.parquet(f"{tmp_path}/{name}").count() for name in expected
    } == expected


def test_catch_up_loads_file_uploaded_after_cataloging(spark, tmp_path, run):
    target_args = "--catalog @catalog --lake @lake --quarantine @quarantine"
    assert run(f"catch-up --bucket @bucket {target_args} --years 2024") == 0
    lake = Lake(spark, tmp_path / "lake")
    assert collect_rows(lake.read().select("failure")) == [("connection_reset",)]


def test_listings_are_streamed_into_catalog(spark, tmp_path, run):
    listing_df = make_dataframe(
        spark, "object_listing", [listed("raw/20240302/00/XA/signal/a.jsonl.gz")]
    )
    listing_df.write.parquet(f"{tmp_path}/inbox")
    path_args = "--listing @inbox --catalog @catalog --state @seen"
    assert run(f"stream-catalog --bucket @bucket {path_args}") == 0
    assert Catalog(spark, tmp_path / "catalog").read().count() == 2


def test_loads_new_test_type_from_source_spec_file(spark, tmp_path, run):
    columns = ["dns_blocking", "tcp_blocking", "failure", "status", "tunnel"]
    source_spec = {
        "folder": "vpnreach",
        "schema": [f"result.{name}" for name in columns],
        "mapping": {name: f"result.{name}" for name in columns},
    }
    (tmp_path / "vpn.json").write_text(json.dumps(source_spec))
    raw_line = line(result={"status": "ok", "tunnel": "udp"})
    write_files(tmp_path / "bucket", make_upload("2024-03-01", [raw_line], "vpnreach"))
    run("catalog --bucket @bucket --catalog @catalog --years 2024 --tests vpnreach")
    run(
        f"merge {DATE_RANGE_ARGS} --lake @lake --layout month --quarantine @q --sources @vpn.json"
    )
    lake = Lake(spark, tmp_path / "lake", BY_MONTH, ["tunnel"])
    assert collect_rows(lake.read().select("status", "tunnel")) == [("ok", "udp")]


def test_daily_exits_with_error_when_app_exhausts_retries(tmp_path, run):
    (tmp_path / "bucket/raw/20240302/00/XA/signal/a.jsonl.gz").write_bytes(
        b"made-up damage"
    )
    path_args = "--bucket @bucket --lake @lake --index @index --state @runs"
    assert run(f"daily {path_args} --run-date 2024-03-03 --retry-delay 0") == 1


def test_backfill_fails_on_missing_files_unless_ignored(tmp_path, run):
    (tmp_path / "bucket/raw/20240301/00/XA/signal/a.jsonl.gz").unlink()
    command = "backfill --catalog @catalog --lake @lake --years 2024"
    assert [run(command), run(f"{command} --ignore-missing-files")] == [
        EXIT_INVALID_INPUT,
        0,
    ]


def test_upgrade_and_purge_after_merge(spark, tmp_path, run):
    revised_spec = SIGNAL.revised(network="probe_asn")
    (tmp_path / "signal.json").write_text(json.dumps(asdict(revised_spec)))
    withdrawn_df = make_dataframe(
        spark, "object_listing", [listed("raw/20240301/00/XA/signal/a.jsonl.gz")]
    )
    withdrawn_df.write.parquet(f"{tmp_path}/withdrawn")
    run(
        f"merge {DATE_RANGE_ARGS} --lake @lake --quarantine @q --register @register --state @steps"
    )
    run(f"upgrade {DATE_RANGE_ARGS} --lake @lake --index @index --sources @signal.json")
    lake = Lake(spark, tmp_path / "lake")
    index = IndexFolder(spark, tmp_path / "index")
    assert (
        collect_rows(lake.read().select("network")) == [("AS1",)]
        and index.read().count() == 1
    )
    run(
        "purge --withdrawn @withdrawn --register @register --lake @lake --index @index --state @d"
    )
    assert lake.read().isEmpty() and index.read().isEmpty()


def test_salvage_loads_into_adopted_legacy_lake(spark, tmp_path, run):
    make_dataframe(spark, "lake_rows", [measurement(), {}]).write.parquet(
        f"{tmp_path}/old"
    )
    assert run("adopt --legacy @old --lake @lake --layout date") == 0
    assert (
        run(
            "salvage --bucket @bucket --years 2024 --lake @lake --quarantine @q --output @files"
        )
        == 0
    )
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/files").select("loaded")
    ) == to_multiset([(2,), (1,)])
    assert Lake(spark, tmp_path / "lake").read().count() == 4


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_receives_its_arguments(
    spark, empty_dir, tmp_path, monkeypatch, name
):
    results = []
    monkeypatch.setattr(Context, "deliver", lambda _, result: results.append(result))
    date_args = ["--first-day", "2025-01-01", "--last-day", "2025-12-31"]
    main(
        [
            "report",
            name,
            "--data-dir",
            empty_dir,
            "--state",
            f"{tmp_path}/state",
            *date_args,
        ]
    )
    assert results[0].columns


def test_report_error_names_missing_input(spark):
    with pytest.raises(SystemExit, match="lake_rows"):
        main(["report", "facet_counts"])


def test_repair_index_rejects_write_only_target(spark, tmp_path):
    with pytest.raises(SystemExit, match="plain folder"):
        main(
            ["repair-index", "--lake", str(tmp_path), "--index", "es://search.example"]
        )
