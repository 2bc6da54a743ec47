"""Tests for physical query plans and data skew handling."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import (
    col,
    format_string,
    greatest,
    lit,
    md5,
    spark_partition_id,
    when,
)

from probelake.cli.reports import REPORTS
from probelake.operators.joins import salted_lookup
from probelake.operators.normalize import valid_measurements
from probelake.operators.versions import latest_versions
from probelake.plans import catch_up
from probelake.reports import deliveries, reachability
from probelake.runtime import (
    CHECKPOINT_SETTING,
    literal_frame,
    materialize,
    overriding,
    parallelism,
)
from probelake.sources.archive import GzipFileReader, LineTableReader
from probelake.sources.catalog import catalog_entries
from probelake.sources.datasets import TABLE_SCHEMAS, read_table, uploaded_lines
from probelake.sources.lake import Lake
from probelake.sources.partitioned import PartitionedTable
from probelake.sources.specs import APPS
from tests.comparing import to_multiset, list_data_files

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
TABLE_REPORTS = [
    name for name, (_, *inputs) in REPORTS.items() if set(inputs) <= set(TABLE_SCHEMAS)
]


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def table(spark, awkward_dir):
    def read(name: str):
        df = read_table(spark, awkward_dir, name)
        return uploaded_lines(df) if name == "raw_lines" else df

    return read


def shuffled_columns(formatted_plan: str) -> set[str]:
    inputs = re.findall(r"\) Exchange\nInput \[\d+]: (.*)", formatted_plan)
    return set(re.findall(r"\w+#\d+", " ".join(inputs)))


def find_raw_line_column(formatted_plan: str) -> str:
    return re.search(r"Scan parquet \nOutput .*(line#\d+)", formatted_plan)[1]


@pytest.mark.parametrize("name", TABLE_REPORTS)
def test_reports_avoid_cross_joins_python_udfs_and_single_partition_sorts(
    table, plan_of, name
):
    build_report, *inputs = REPORTS[name]
    plan = plan_of(build_report(*map(table, inputs)))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


def test_report_uses_column_pruning_and_predicate_pushdown(table, plan_of):
    plan = plan_of(reachability.monthly_accessibility(table("lake_rows")), "formatted")
    assert "PushedFilters: [IsNotNull(date)]" in plan
    assert not re.search("ReadSchema: .*(platform|country|company|network)", plan)


def test_filters_on_parsed_fields_do_not_reparse_json(table, plan_of):
    df = valid_measurements(table("raw_lines")).filter(
        "country = 'XA' AND failure IS NOT NULL"
    )
    assert sum("from_json" in node for node in plan_of(df).splitlines()) == 1


@pytest.mark.parametrize(
    "report", [deliveries.repeated_lines, deliveries.line_accounts, latest_versions]
)
def test_shuffle_excludes_raw_text_and_follows_partial_aggregation(
    table, plan_of, report
):
    plan = plan_of(report(table("raw_lines")), "formatted")
    assert shuffled_columns(plan) and find_raw_line_column(
        plan
    ) not in shuffled_columns(plan)
    assert re.search("partial_|Partial", plan.partition(") Exchange")[0])


def test_selecting_cataloged_files_from_table_does_not_shuffle_raw_text(
    spark, table, plan_of
):
    entries = catalog_entries(table("object_listing"))
    with overriding(spark, NO_BROADCAST_SETTINGS):
        plan = plan_of(
            LineTableReader(table("raw_lines")).parsed_lines_of(entries, APPS),
            "formatted",
        )
    assert shuffled_columns(plan) and find_raw_line_column(
        plan
    ) not in shuffled_columns(plan)


def test_catch_up_does_not_shuffle_raw_text(spark, awkward_dir, plan_of, monkeypatch):
    plans = []
    monkeypatch.setattr(
        catch_up,
        "merge_parsed",
        lambda df, *_, **__: plans.append(plan_of(df, "formatted")),
    )
    with overriding(spark, NO_BROADCAST_SETTINGS):
        catch_up.catalog_catch_up(spark, awkward_dir)
    assert shuffled_columns(plans[0]) and find_raw_line_column(
        plans[0]
    ) not in shuffled_columns(plans[0])


def test_read_task_count_is_capped_as_file_count_grows(spark, plan_of):
    def get_task_count(num_files: int) -> int:
        path = format_string("/raw/20240301/00/XA/signal/%d.jsonl.gz", "id")
        entries = spark.range(num_files).withColumns(
            {"path": path, "test_folder": lit("signal"), "size": lit(32 << 20)}
        )
        return int(
            re.search(
                r"\(path#\d+, (\d+)\)", plan_of(GzipFileReader().lines_of(entries))
            )[1]
        )

    cores = parallelism(spark)
    assert cores < get_task_count(100 * cores) == get_task_count(1000 * cores)


def test_salted_lookup_distributes_hot_key_across_tasks(spark):
    skewed_df = spark.range(3000).select(
        "id", greatest(col("id") - 2000, lit(0)).alias("key")
    )
    lookup_df = spark.range(500).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    with overriding(
        spark, {**NO_BROADCAST_SETTINGS, "spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = salted_lookup(skewed_df, lookup_df, ["key"], ["id"], "left")
        rows_per_task = to_multiset(joined_df.select(spark_partition_id()))
        assert to_multiset(joined_df) == to_multiset(
            skewed_df.join(lookup_df, "key", "left")
        )
    assert max(rows_per_task.values()) < 1.3 * 3000 / 8


def test_write_splits_only_skewed_partition_into_multiple_files(spark, tmp_path):
    skewed_df = spark.range(0, 60_000, numPartitions=8).select(
        lit("2024-03-01").cast("date").alias("date"),
        when(col("id") % 6000 == 0, "QF").otherwise("XA").alias("country"),
        lit("signal").alias("application"),
        md5(col("id").cast("string")).alias("failure"),
    )
    with overriding(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}):
        Lake(spark, tmp_path).append(skewed_df)
    partition_dir = tmp_path / "date=2024-03-01"
    assert len(list_data_files(partition_dir / "country=XA")) >= 4
    assert len(list_data_files(partition_dir / "country=QF")) == 1


@pytest.mark.parametrize(
    ("budget", "compared"),
    [(0, [*range(10, 30)]), (1, [10, *range(20, 30)]), (4, [10, 20, 21])],
)
def test_candidate_keys_are_unfiltered_only_for_days_over_broadcast_limit(
    spark, tmp_path, monkeypatch, budget, compared
):
    columns = {"year": "int", "day": "date", "id": "int"}
    days = [date(2024, 1, 1), None, date(2024, 3, 1)]

    def build_df(ids):
        dated_ids = [(row_id, days[min(row_id // 10, 2)]) for row_id in ids]
        return literal_frame(
            spark, [(day and day.year, day, n) for n, day in dated_ids], columns
        )

    table = PartitionedTable(spark, str(tmp_path), columns, ["year"], ["day"])
    table.append(build_df(range(30)))
    batch_df = build_df([10, 20, 21, 99])
    monkeypatch.setattr("probelake.sources.partitioned.MAX_BROADCAST_KEYS", budget)

    assert to_multiset(table.candidate_keys(batch_df, ["id"], "day")) == to_multiset(
        zip(compared)
    )
    table.insert_missing(batch_df, ["id"], "day")
    assert to_multiset(table.read()) == to_multiset(build_df([*range(30), 99]))


@pytest.mark.parametrize(("budget", "is_shuffled"), [(3, False), (2, True)])
def test_delete_shuffles_retained_rows_only_over_broadcast_limit(
    spark, tmp_path, monkeypatch, written_plans, budget, is_shuffled
):
    columns = {"year": "int", "left": "bigint", "right": "bigint"}
    # Hash functions skip nulls, so the keys (null, 1) and (1, null) collide.
    rows_to_delete = [(2024, None, 1), (2024, None, None), (2025, 2, 2)]
    retained_rows = [(2024, 1, None), (2024, 3, 3), (2024, 3, 3)]
    table = PartitionedTable(spark, str(tmp_path), columns, ["year"])
    table.append(literal_frame(spark, rows_to_delete * 2 + retained_rows, columns))
    monkeypatch.setattr("probelake.sources.partitioned.MAX_BROADCAST_KEYS", budget)

    table.remove(
        literal_frame(spark, rows_to_delete, dict.fromkeys(columns, "int")),
        ["left", "right"],
    )

    assert to_multiset(table.read()) == to_multiset(retained_rows)
    staging_plan, publish_plan = written_plans[-2:]
    assert ("BroadcastHashJoin [xxhash64" not in staging_plan) == is_shuffled
    assert ("REBALANCE" in publish_plan) == is_shuffled


def test_materialize_uses_configured_checkpoint_directory(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with overriding(spark, allow_core_confs), overriding(
        spark, {CHECKPOINT_SETTING: tmp_path}
    ):
        materialized_df = materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())
