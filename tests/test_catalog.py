"""Tests for building and refreshing the stored catalog."""

import csv

from probelake.plans.cataloging import build_catalog, refresh_catalog
from probelake.runtime import overriding
from probelake.sources.catalog import Catalog, catalog_entries
from tests.comparing import to_multiset, list_data_files
from tests.samples import make_dataframe, listed

SPECIAL_CHARS_KEY = 'raw/20240229/00/XA/signal/copie "été", 1.jsonl.gz'
UNCHANGED_KEY = "raw/20230101/00/XA/signal/steady.jsonl.gz"
DELETED_KEY = "raw/20230101/00/XA/telegram/doomed.jsonl.gz"


def listing(spark, *objects):
    return make_dataframe(spark, "object_listing", objects)


def test_writes_standard_csv_with_iso_utc_timestamps(spark, tmp_path):
    with overriding(spark, {"spark.sql.session.timeZone": "Asia/Tehran"}):
        build_catalog(
            listing(spark, listed(SPECIAL_CHARS_KEY, 1 << 32, "2025-01-02T03:04:05")),
            str(tmp_path),
        )
    (file,) = list_data_files(tmp_path)
    assert file.parent == tmp_path / "year=2024" / "test_folder=signal"
    assert list(csv.reader(file.read_text("utf-8").splitlines())) == [
        ["path", "size", "last_modified"],
        [
            f"s3a://measurement-archive/{SPECIAL_CHARS_KEY}",
            "4294967296",
            "2025-01-02T03:04:05.000000Z",
        ],
    ]


def test_empty_partitions_are_reported_and_not_written(spark, tmp_path):
    listing_df = listing(spark, listed(SPECIAL_CHARS_KEY), listed(DELETED_KEY))
    empty_partitions = build_catalog(
        listing_df, str(tmp_path), [2024, 2025], ["signal", "telegram"]
    )
    assert empty_partitions == [
        (2024, "telegram"),
        (2025, "signal"),
        (2025, "telegram"),
    ]
    assert len(list_data_files(tmp_path)) == 1


def test_rebuild_overwrites_only_selected_years(spark, tmp_path):
    listing_df = listing(spark, listed(SPECIAL_CHARS_KEY), listed(UNCHANGED_KEY))
    build_catalog(listing_df.union(listing(spark, listed(DELETED_KEY))), str(tmp_path))
    for _ in range(2):
        build_catalog(listing_df, str(tmp_path), [2023])
        assert to_multiset(Catalog(spark, tmp_path).read()) == to_multiset(
            catalog_entries(listing_df)
        )


def test_refresh_rewrites_changed_partitions_and_truncates_removed_ones(
    spark, tmp_path
):
    build_catalog(
        listing(
            spark, listed(SPECIAL_CHARS_KEY), listed(UNCHANGED_KEY), listed(DELETED_KEY)
        ),
        str(tmp_path),
    )
    unchanged_files = list_data_files(tmp_path / "year=2023" / "test_folder=signal")
    new_object = listed("raw/20250101/00/XA/whatsapp/new.jsonl.gz")
    current_df = listing(
        spark,
        listed(SPECIAL_CHARS_KEY, modified="2020-01-01T00:00:00"),
        listed(UNCHANGED_KEY),
        new_object,
    )

    changes_df = refresh_catalog(current_df, str(tmp_path))

    assert to_multiset(
        changes_df.select("year", "test_folder", "change")
    ) == to_multiset(
        [
            (2023, "signal", "unchanged"),
            (2023, "telegram", "removed"),
            (2024, "signal", "changed"),
            (2025, "whatsapp", "added"),
        ]
    )
    assert to_multiset(Catalog(spark, tmp_path).read()) == to_multiset(
        catalog_entries(current_df)
    )
    assert (
        list_data_files(tmp_path / "year=2023" / "test_folder=signal")
        == unchanged_files
    )
    (header_only_file,) = list_data_files(
        tmp_path / "year=2023" / "test_folder=telegram"
    )
    assert header_only_file.read_text() == "path,size,last_modified\n"

    files_before = list_data_files(tmp_path)
    assert (
        refresh_catalog(current_df, str(tmp_path))
        .filter("change != 'unchanged'")
        .isEmpty()
    )
    assert list_data_files(tmp_path) == files_before
