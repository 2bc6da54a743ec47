"""Tests for loading, rerouting, repairing and searching the index."""

import gzip
import json
from datetime import date
from itertools import batched

import pytest
from pyspark.sql.functions import lit

from probelake.operators.documents import to_documents, with_fields
from probelake.plans import index_upkeep
from probelake.plans.indexing import load_all_indexes
from probelake.reports.index import search
from probelake.schema import LAKE_COLUMNS
from probelake.sources.index import (
    BulkFiles,
    IndexConnector,
    IndexFolder,
    elasticsearch,
)
from tests.comparing import to_multiset, list_data_files, collect_rows
from tests.samples import blocked, make_document, make_dataframe, measurement


def stored(spark, path, *documents) -> IndexFolder:
    index = IndexFolder(spark, path)
    index.import_export(make_dataframe(spark, "index_docs", documents))
    return index


def test_doc_ids_are_unique_and_independent_of_row_order(spark):
    records = [
        *[measurement()] * 5,
        measurement(failure=""),
        measurement(status=""),
        blocked(),
    ]
    original_docs = to_multiset(
        to_documents(make_dataframe(spark, "lake_rows", records))
    )
    reversed_docs = to_multiset(
        to_documents(make_dataframe(spark, "lake_rows", records[::-1]).repartition(3))
    )
    assert original_docs == reversed_docs
    assert len({doc_id for _, doc_id, _ in original_docs}) == len(records)


def test_restarted_load_adds_only_missing_documents(spark, tmp_path):
    index = IndexFolder(spark, tmp_path / "index")
    quarantine = IndexFolder(spark, tmp_path / "q")
    dated_records = [
        measurement(),
        measurement(),
        measurement("0987-01-01", country=""),
    ]
    load_all_indexes(
        make_dataframe(spark, "lake_rows", [dated_records[0], {}]), index, quarantine
    )
    for _ in range(2):
        load_all_indexes(
            make_dataframe(spark, "lake_rows", [*dated_records, {}, {}]),
            index,
            quarantine,
        )
    docs_df = with_fields(index.read())
    assert to_multiset(docs_df.select(*LAKE_COLUMNS)) == to_multiset(
        make_dataframe(spark, "lake_rows", dated_records)
    )
    assert ("measurements-0987",) in collect_rows(docs_df.select("index_name"))
    assert collect_rows(quarantine.read().select("body")) == [("{}",)] * 2


@pytest.mark.parametrize("name", ["", "a b", "measurements-2024"])
def test_idempotent_import_and_single_delete_with_any_index_name(spark, tmp_path, name):
    documents = [
        make_document(1, {}, name),
        make_document(2, {}, name),
        make_document(3, {}, "a-b"),
    ]
    stored(spark, tmp_path, *documents)
    index = stored(spark, tmp_path, *documents)
    index.remove(index.read().filter("entry_id = 1"))
    assert to_multiset(index.read().select("entry_id", "index_name")) == to_multiset(
        [(2, name), (3, "a-b")]
    )


def test_connector_writes_flattened_rows_with_index_and_id(spark, tmp_path):
    docs_df = to_documents(make_dataframe(spark, "lake_rows", [blocked(status="")]))
    IndexConnector("json", {"path": str(tmp_path)}).add(docs_df)
    (written_line,) = [
        line
        for file in list_data_files(tmp_path)
        for line in file.read_text().splitlines()
    ]
    index_name, doc_id, body = docs_df.first()
    assert json.loads(written_line) == {
        "index_name": index_name,
        "doc_id": doc_id,
        **json.loads(body),
    }


def test_bulk_files_respect_size_limit_without_splitting_requests(spark, tmp_path):
    records = [*[measurement()] * 4, blocked("2025-01-01", failure='two\nlines,\r"é"')]
    records += [blocked("2023-01-01", failure="é" * size) for size in (200, 200, 2000)]
    docs_df = to_documents(make_dataframe(spark, "lake_rows", records))
    sink = BulkFiles(tmp_path, max_file_bytes=800)
    sink.add(docs_df)

    written_docs = []
    for file in list_data_files(tmp_path):
        *lines, trailing_text = file.read_text("utf-8").split("\n")
        assert trailing_text == "" and (file.stat().st_size <= 800 or len(lines) == 2)
        for action, body in batched(lines, 2):
            metadata = json.loads(action)["index"]
            written_docs.append((metadata["_index"], metadata["_id"], body))
    assert to_multiset(written_docs) == to_multiset(docs_df)
    assert to_multiset(sink.manifest(spark).drop("bytes")) == to_multiset(
        [
            ("measurements-2023", 3, 3),
            ("measurements-2024", 2, 4),
            ("measurements-2025", 1, 1),
        ]
    )


def test_bulk_file_compression_preserves_requests_and_reduces_size(spark, tmp_path):
    docs_df = to_documents(
        make_dataframe(spark, "lake_rows", [blocked(failure="é\r\n")] * 200)
    )
    plain_sink = BulkFiles(tmp_path / "plain", max_file_bytes=20_000)
    gzip_sink = BulkFiles(tmp_path / "packed", max_file_bytes=20_000, compressed=True)
    for sink in plain_sink, gzip_sink:
        sink.add(docs_df)

    plain_payloads = [file.read_bytes() for file in list_data_files(plain_sink.path)]
    gzip_payloads = [file.read_bytes() for file in list_data_files(gzip_sink.path)]
    assert sorted(map(gzip.decompress, gzip_payloads)) == sorted(plain_payloads)
    assert 5 * sum(map(len, gzip_payloads)) < sum(map(len, plain_payloads))
    expected = [
        ("measurements-2024", len(plain_payloads), 200, sum(map(len, plain_payloads)))
    ]
    assert (
        collect_rows(gzip_sink.manifest(spark))
        == collect_rows(plain_sink.manifest(spark))
        == expected
    )


def test_elasticsearch_target_routes_by_index_and_writes_by_id():
    options = elasticsearch("search.example", {"es.port": "9243"}).options
    assert options["es.resource"] == "{index_name}"
    assert (options["es.mapping.id"], options["es.port"]) == ("doc_id", "9243")


def test_rerouting_preserves_ids_and_bodies_and_is_idempotent(spark, tmp_path):
    documents = [
        make_document(1, measurement()),
        make_document(2, measurement(), "measurements-2021"),
        make_document(3, measurement("2036-01-01"), "measurements-2024"),
        {"entry_id": 4, "index_name": "measurements-2021", "body": "{ made-up damage"},
        make_document(5, measurement("2019-01-01")),
    ]
    index = stored(spark, tmp_path / "index", *documents)
    quarantine = IndexFolder(spark, tmp_path / "quarantine")
    unaffected_files = list_data_files(
        tmp_path / "index" / "index_name=measurements-2019"
    )

    assert index_upkeep.reroute_documents(index, quarantine).count() == 3
    assert index_upkeep.reroute_documents(index, quarantine).isEmpty()

    expected_years = {1: 2024, 2: 2024, 3: 2036, 5: 2019}
    assert to_multiset(
        index.read().select("entry_id", "index_name", "body")
    ) == to_multiset(
        (entry_id, f"measurements-{year}", documents[entry_id - 1]["body"])
        for entry_id, year in expected_years.items()
    )
    assert collect_rows(quarantine.read().select("entry_id", "body")) == [
        (4, "{ made-up damage")
    ]
    assert (
        list_data_files(tmp_path / "index" / "index_name=measurements-2019")
        == unaffected_files
    )


def test_repair_keeps_earliest_duplicates_and_is_idempotent(spark, tmp_path):
    duplicates = [make_document(entry_id, measurement()) for entry_id in (30, 9, 100)]
    index = stored(
        spark, tmp_path, *duplicates, make_document(1, blocked(), "measurements-2020")
    )
    lake_df = make_dataframe(
        spark, "lake_rows", [measurement()] * 2 + [blocked()] * 2 + [{}]
    )
    with pytest.raises(index_upkeep.IndexMismatchError):
        index_upkeep.verify_index(lake_df, index)

    changes_df = index_upkeep.repair(lake_df, index)

    assert to_multiset(changes_df.select("action", "entry_id")) == to_multiset(
        [("delete", 100), ("delete", 1), ("insert", None), ("insert", None)]
    )
    assert index_upkeep.repair(lake_df, index).isEmpty()
    subset_df = make_dataframe(spark, "lake_rows", [measurement()] * 2 + [blocked()])
    assert collect_rows(index_upkeep.repair(subset_df, index).select("action")) == [
        ("delete",)
    ]


@pytest.mark.parametrize("imported", [[], [make_document(1, measurement())]])
def test_load_after_repair_adds_no_documents(spark, tmp_path, imported):
    index = stored(spark, tmp_path / "index", *imported)
    quarantine = IndexFolder(spark, tmp_path / "q")
    for num_copies in (2, 4, 3):
        lake_df = make_dataframe(
            spark, "lake_rows", [measurement()] * num_copies + [blocked()]
        )
        index_upkeep.repair(lake_df, index)
    load_all_indexes(lake_df, index, quarantine)
    assert to_multiset(with_fields(index.read()).select(*LAKE_COLUMNS)) == to_multiset(
        lake_df
    )


@pytest.mark.parametrize("origin", [{}, {"test_folder": "signal", "doc_id": "0f"}])
def test_repair_does_not_broadcast_documents_even_from_small_files(
    spark, tmp_path, written_plans, origin
):
    index = stored(
        spark, tmp_path, make_document(1, blocked()), make_document(2, blocked())
    )
    lake_df = make_dataframe(spark, "lake_rows", [measurement()] * 2 + [blocked()])
    lake_df = lake_df.select(
        "*", *[lit(value).alias(name) for name, value in origin.items()]
    )
    deletes_df, inserts_df = index_upkeep.plan_repair(lake_df, index)
    index.append(inserts_df)
    assert collect_rows(deletes_df.select("entry_id")) == [(2,)]
    assert to_multiset(inserts_df) == to_multiset(
        to_documents(lake_df.filter("failure IS NULL"))
    )
    assert not any("BroadcastExchange" in plan for plan in written_plans)


def test_search_matches_whole_words_and_counts_hits_beyond_page_size(spark):
    docs_df = make_dataframe(
        spark,
        "index_docs",
        [
            make_document(
                5, measurement("2024-05-01", failure="generic_TIMEOUT_error")
            ),
            make_document(
                4, measurement("2024-05-01", resolver_network="Timeout, Inc.")
            ),
            make_document(1, measurement("2024-01-01", failure="(timeout)")),
            make_document(
                2, measurement("2024-06-01", failure="timeouts étimeout timeout2")
            ),
            make_document(3, measurement("2024-06-01", status="timeout")),
            make_document(
                6, measurement("2024-06-01", failure="timeout", application="Signal")
            ),
            make_document(7, measurement("2023-12-31", failure="timeout")),
        ],
    )
    hits_df = search(
        docs_df, "Timeout", "signal", date(2024, 1, 1), date(2024, 12, 31), size=2
    )
    assert to_multiset(
        hits_df.select("entry_id", "hit_rank", "total_hits")
    ) == to_multiset([(4, 1, 3), (5, 2, 3)])
