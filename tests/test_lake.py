"""Tests for lake storage, partition pruning, overwrites and compaction."""

import math
import random
import re
from datetime import date
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, nullif

from probelake.plans import compaction
from probelake.plans.reloading import overwrite_partitions
from probelake.schema import LAKE_COLUMNS
from probelake.sources.lake import BY_MONTH, BY_MONTH_AND_APP, LAYOUTS, Lake
from tests.awkward import COUNTRIES
from tests.comparing import to_multiset, list_data_files, collect_rows
from tests.samples import blocked, make_dataframe, measurement

parametrize_layouts = pytest.mark.parametrize("layout", LAYOUTS.values(), ids=LAYOUTS)


def make_lake_df(spark, *records):
    return make_dataframe(spark, "lake_rows", records)


def collect_lake_rows(lake):
    return to_multiset(lake.read().select(*LAKE_COLUMNS))


@parametrize_layouts
def test_arbitrary_country_and_application_values_round_trip(spark, tmp_path, layout):
    values = [value for value in dict.fromkeys(COUNTRIES) if value != ""]
    input_df = make_lake_df(
        spark, {}, *[measurement(country=value, application=value) for value in values]
    )
    lake = Lake(spark, tmp_path / "the [lake]", layout)
    lake.append(input_df)
    assert collect_lake_rows(lake) == to_multiset(input_df)
    for value in ("007", "Ünï"):
        result_df = lake.read_range(date(2024, 1, 1), date(2024, 12, 31), value)
        assert collect_rows(result_df.select("country")) == [(value,)]


def test_partition_values_are_hashed_only_when_invalid_as_directory_names(
    spark, tmp_path
):
    within_limit = ["x" * 243, "/" * 81]
    too_long = ["x" * 244, "/" * 82]
    records = [measurement(application=value) for value in within_limit + too_long]
    Lake(spark, tmp_path).append(make_lake_df(spark, *records))
    unhashed_df = spark.read.parquet(str(tmp_path)).filter(
        ~col("application").startswith("__")
    )
    assert to_multiset(unhashed_df.select("application")) == to_multiset(
        zip(within_limit)
    )


def test_rejects_unpartitioned_lake(spark, tmp_path):
    make_lake_df(spark, measurement()).write.parquet(f"{tmp_path}/flat")
    with pytest.raises(ValueError, match="adopt"):
        Lake(spark, tmp_path / "flat")


def test_existing_lake_keeps_its_partition_layout(spark, tmp_path):
    Lake(spark, tmp_path, BY_MONTH_AND_APP).append(make_lake_df(spark, measurement()))
    assert Lake(spark, tmp_path).read().count() == 1
    with pytest.raises(ValueError, match="is partitioned by"):
        Lake(spark, tmp_path, BY_MONTH)


def test_externally_written_lake_supports_reads_and_overwrites(spark, tmp_path):
    existing_df = make_lake_df(
        spark, measurement(country="007"), measurement(country="NA"), {}
    )
    existing_df.write.partitionBy("date", "country", "application").parquet(
        f"{tmp_path}/lake"
    )
    lake = Lake(spark, tmp_path / "lake")
    lake.overwrite_days(make_lake_df(spark, blocked(country="NA")))
    assert collect_lake_rows(lake) == to_multiset(
        make_lake_df(spark, measurement(country="007"), blocked(country="NA"), {})
    )


def test_day_layout_writes_one_snappy_file_per_date_country_and_app(spark, tmp_path):
    Lake(spark, tmp_path).append(
        make_lake_df(spark, *[measurement()] * 50).repartition(7)
    )
    (file,) = list_data_files(tmp_path)
    assert (
        file.parent
        == tmp_path / "date=2024-03-01" / "country=XA" / "application=signal"
    )
    assert file.name.endswith(".snappy.parquet")


@pytest.mark.parametrize("name", ["day", "month-app", "year-app"])
def test_read_range_prunes_partitions_by_date_and_app(spark, tmp_path, name):
    lake = Lake(spark, tmp_path, LAYOUTS[name])
    excluded_records = (
        measurement("2023-12-31"),
        measurement(application="telegram"),
        measurement(None),
    )
    lake.append(make_lake_df(spark, *excluded_records))
    for file in list_data_files(tmp_path):
        file.write_bytes(b"made-up damage that fails any read of this file")
    lake.append(
        make_lake_df(spark, measurement("2024-03-01"), measurement("2024-03-02"))
    )
    result_df = lake.read_range(date(2024, 1, 1), date(2024, 3, 1), "signal")
    assert collect_rows(result_df.select("date", "failure")) == [
        (date(2024, 3, 1), None)
    ]


def test_read_range_can_ignore_files_deleted_after_listing(spark, tmp_path):
    lake = Lake(spark, tmp_path)
    lake.append(make_lake_df(spark, measurement(), measurement(country="QF")))
    stale_df = lake.read_range(
        date(2024, 1, 1), date(2024, 12, 31), ignore_missing_files=True
    )
    lake.overwrite_days(make_lake_df(spark, blocked(country="QF")))
    assert collect_rows(stale_df.select("country", "failure")) == [("XA", None)]


@parametrize_layouts
def test_overwrite_replaces_only_partitions_in_batch(spark, tmp_path, layout):
    lake = Lake(spark, tmp_path, layout)
    unaffected = [
        measurement(None),
        measurement("2024-03-02"),
        measurement(application="telegram"),
    ]
    replaced = [
        measurement(),
        measurement(),
        measurement(country=""),
        measurement(country=None),
    ]
    batch = [blocked(), blocked(country=None), blocked("2025-01-01")]
    lake.append(make_lake_df(spark, *unaffected, *replaced))

    report_df = overwrite_partitions(lake, make_lake_df(spark, *batch))

    assert to_multiset(
        report_df.select("action", "rows_before", "rows_after", "failed_after")
    ) == to_multiset(
        [("kept", 1, 1, 0)] * 3 + [("replaced", 2, 1, 1)] * 2 + [("created", 0, 1, 1)]
    )
    assert collect_lake_rows(lake) == to_multiset(
        make_lake_df(spark, *unaffected, *batch)
    )
    lake.overwrite_days(make_lake_df(spark, *batch))
    assert collect_lake_rows(lake) == to_multiset(
        make_lake_df(spark, *unaffected, *batch)
    )


@pytest.fixture
def uneven_lake(spark, tmp_path):
    """Return a lake whose partitions compress far worse or far better than initially estimated."""
    rng = random.Random(1)
    random_records = [
        measurement(failure=rng.randbytes(200).hex()) for _ in range(3000)
    ]
    identical_records = [measurement("2024-04-01")] * 30_000
    lake = Lake(spark, tmp_path / "old", BY_MONTH)
    lake.append(
        make_lake_df(
            spark,
            *random_records,
            *identical_records,
            {},
            measurement(country="", application="Сигнал"),
        )
    )
    return lake


def test_compaction_reaches_target_file_size_without_modifying_source(
    spark, tmp_path, uneven_lake
):
    target_bytes = 100_000
    source_files = list_data_files(tmp_path / "old")
    manifest_df = compaction.compact(
        uneven_lake.read(), str(tmp_path / "new"), target_bytes
    )

    assert collect_lake_rows(
        Lake(spark, tmp_path / "new", BY_MONTH_AND_APP)
    ) == collect_lake_rows(uneven_lake)
    assert list_data_files(tmp_path / "old") == source_files
    partition_file_sizes = [
        [file.stat().st_size for file in list_data_files(partition_dir)]
        for partition_dir in (tmp_path / "new").glob("month=*/application=*")
    ]
    assert max(map(len, partition_file_sizes)) > 5
    for sizes in partition_file_sizes:
        assert len(sizes) <= math.ceil(sum(sizes) / (target_bytes / 2))
        assert max(sizes) <= 2 * target_bytes
    assert to_multiset(manifest_df.select("files", "bytes")) == to_multiset(
        (len(s), sum(s)) for s in partition_file_sizes
    )
    assert list_data_files(tmp_path / "new" / compaction.MANIFEST_FOLDER)


def test_trial_write_avoids_second_compaction_pass(spark, tmp_path, monkeypatch):
    original_write = compaction._write
    write_calls = []
    monkeypatch.setattr(
        compaction, "_write", lambda *args: write_calls.append(original_write(*args))
    )
    compressible_df = make_lake_df(spark, *[measurement()] * 30_000)
    manifest_df = compaction.compact(
        compressible_df, str(tmp_path), target_bytes=100_000
    )
    assert (len(write_calls), manifest_df.first().files) == (1, 1)


def test_compaction_clusters_by_date_and_country_without_single_task_sort(
    spark, tmp_path, written_plans
):
    unsorted_records = [
        measurement(f"2024-03-{1 + n % 7:02}", country=f"X{n % 3}") for n in range(210)
    ]
    compaction.compact(make_lake_df(spark, *unsorted_records), str(tmp_path))

    (file,) = list_data_files(tmp_path / "month=2024-03-01")
    cluster_keys = pq.ParquetFile(file).read(["date", "country"]).to_pylist()
    assert [len(list(group)) for _, group in groupby(cluster_keys)] == [10] * 21
    (plan,) = [plan for plan in written_plans if "_task#" in plan]
    assert re.findall(r"\b(Exchange|Sort) ", plan)[:3] == [
        "Exchange",
        "Sort",
        "Exchange",
    ]


def test_compaction_does_not_publish_manifest_if_rows_changed(
    tmp_path, uneven_lake, monkeypatch
):
    original_write = compaction._write

    def write_corrupted_rows(lake, df, *args):
        original_write(
            lake, df.withColumn("country", nullif("country", lit(""))), *args
        )

    monkeypatch.setattr(compaction, "_write", write_corrupted_rows)
    with pytest.raises(compaction.CompactionError, match="rows changed"):
        compaction.compact(uneven_lake.read(), str(tmp_path / "new"))
    assert not (tmp_path / "new" / compaction.MANIFEST_FOLDER).exists()


@parametrize_layouts
def test_compaction_rejects_source_lake_as_output(spark, tmp_path, layout):
    lake = Lake(spark, tmp_path, layout)
    lake.append(make_lake_df(spark, measurement()))
    with pytest.raises(compaction.CompactionError, match="new folder"):
        compaction.compact(lake.read(), str(tmp_path))
