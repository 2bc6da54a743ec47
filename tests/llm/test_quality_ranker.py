"""Tests for the quality ranker on held-out documents. Low-quality texts are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from probelake.llm import quality_ranker
from probelake.llm.quality_ranker import (
    extract_features,
    find_quantile_cutoff,
    rank_by_quality,
)
from probelake.llm.text_stats import TextStats
from probelake.runtime import literal_frame
from tests.comparing import to_multiset, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    documents_table,
    generate_text,
    read_rows,
    write_corpus,
)

TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", "### "),
    lambda text: text[:40] * 20,
)


def make_labels(spark, rows):
    return literal_frame(spark, rows, {"doc_id": "long", "quality": "int"})


def test_predicts_held_out_documents_without_label_leakage(spark, tmp_path):
    is_good = {doc_id: doc_id % 4 > 0 for doc_id in range(240)}
    rows = [
        (
            n,
            (
                generate_text(n, 30 + n)
                if is_good[n]
                else TEXT_CORRUPTIONS[n % 3](generate_text(n, 30 + n))
            ),
        )
        for n in is_good
    ]
    held_out = {n for n in is_good if zlib.crc32(str(n).encode()) % 3 == 1}
    poisoned_labels = pa.table(
        {
            "doc_id": list(is_good),
            "quality": [int(is_good[n] != (n in held_out)) for n in is_good],
        }
    )
    corpus_dir = write_corpus(
        tmp_path, documents=documents_table(rows), labels=poisoned_labels
    )
    scored_df = quality_ranker.quality_scores(spark, corpus_dir)
    assert to_multiset(
        scored_df.select("doc_id", "held_out", "predicted")
    ) == to_multiset((n, n in held_out, int(is_good[n])) for n in is_good)
    train_labels_df = make_labels(
        spark, [(n, int(is_good[n])) for n in is_good.keys() - held_out]
    )
    baseline_df = rank_by_quality(documents(spark, rows), train_labels_df).select(
        "doc_id", "score"
    )
    assert dict(collect_rows(baseline_df)) == pytest.approx(
        dict(collect_rows(scored_df.select("doc_id", "score")))
    )


def test_held_out_accuracy_on_sample_corpus(spark, typical_dir):
    labels = dict(read_rows(typical_dir, "labels", "doc_id", "quality"))
    scored_rows = (
        quality_ranker.quality_scores(spark, typical_dir).filter("held_out").collect()
    )
    correct = [
        row.predicted == labels[row.doc_id]
        for row in scored_rows
        if row.doc_id in labels
    ]
    assert sum(correct) >= 0.97 * len(correct)


def test_fitted_weights_minimize_pairwise_loss(spark):
    rng = random.Random(1)

    def random_text_stats(symbol_limit: int) -> dict:
        stats = {name: rng.randrange(1, 100) for name in TextStats._fields}
        return {**stats, "n_symbols": rng.randrange(symbol_limit)}

    table = pa.Table.from_pylist(
        [
            {"winner": random_text_stats(20), "loser": random_text_stats(60)}
            for _ in range(500)
        ]
    )
    pairs_df = spark.createDataFrame(table).coalesce(2)
    weights = np.array(quality_ranker.fit_weights(pairs_df, ridge=0.01))
    winner_features, loser_features = (
        np.array(collect_rows(pairs_df.select(extract_features(col(side)))))
        for side in pairs_df.columns
    )

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(winner_features - loser_features) @ candidate).mean()
            + 0.005 * candidate @ candidate
        )

    perturbations = 0.01 * np.vstack([np.eye(len(weights)), -np.eye(len(weights))])
    assert all(loss(weights) < loss(weights + delta) for delta in perturbations)


def test_quantile_cutoff_uses_all_rows_and_never_splits_ties(spark):
    rows = [(float(n), {2: 0.0, 7: 1.0}.get(n)) for n in range(8)] + [(8.0, None)] * 8
    ranked_df = literal_frame(spark, rows, {"strength": "double", "label": "double"})
    for drop_fraction, expected_dropped in [
        (0.0, 0),
        (0.25, 4),
        (0.9, 8),
        (1.0, 16),
        (None, 5),
    ]:
        threshold, quantile = find_quantile_cutoff(ranked_df, drop_fraction)
        assert (
            sum(strength < threshold for strength, _ in rows)
            == expected_dropped
            == 16 * quantile
        )


def test_edge_case_rows_and_labels_yield_one_score_per_row(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS, "label measures score strength quality")
    edge_case_labels = [
        (100, 1),
        (100, 1),
        (100, None),
        (2, 0),
        (0, 0),
        (0, 1),
        (None, 0),
        (999, 0),
    ]
    scored_rows = rank_by_quality(
        docs_df, make_labels(spark, edge_case_labels)
    ).collect()
    assert to_multiset((row.doc_id,) for row in scored_rows) == to_multiset(
        (doc_id,) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert len({row.score for row in scored_rows if row.doc_id in (-3, -2, -1)}) == 1


@pytest.mark.parametrize(
    ("given", "predicted"), [([], 1), ([(1, 1)], 1), ([(1, 0)], 0)]
)
def test_all_documents_tie_without_training_pairs(spark, given, predicted):
    scored_df = rank_by_quality(
        documents(spark, [(1, "a"), (2, None)]), make_labels(spark, given)
    )
    assert (
        collect_rows(scored_df.select("strength", "predicted"))
        == [(0.0, predicted)] * 2
    )


def test_empty_input_returns_no_scores(spark):
    assert rank_by_quality(documents(spark, []), make_labels(spark, [(1, 1)])).isEmpty()
