"""Test Pfair mixing against a slot-by-slot reference scheduler."""

import math
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from probelake.llm import mixing
from probelake.llm.mixing import (
    MixtureWeights,
    compute_balanced_weights,
    apply_schedule,
    schedule_sources,
)
from probelake.runtime import overriding
from tests.comparing import to_multiset, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents


def corpus(spark, sizes: dict):
    sources = Counter(sizes).elements()
    return documents(
        spark, [(doc_id, "text", source) for doc_id, source in enumerate(sources)]
    )


def earliest_deadline_first(shares: dict, block_counts: dict) -> list[tuple]:
    allocated, stream = Counter(), []
    while True:
        deadline, source, release = min(
            (
                math.ceil((allocated[source] + 1) / share),
                source,
                math.floor(allocated[source] / share),
            )
            for source, share in shares.items()
            if math.floor(allocated[source] / share) <= len(stream)
        )
        if allocated[source] == block_counts[source]:
            return stream
        stream.append((len(stream), source, allocated[source], release, deadline))
        allocated[source] += 1


@pytest.mark.parametrize(
    "weights",
    [
        {"hot": 7, "a": 1, "b": 1, "c": 1, "d": 1},
        {"hot": 31, "a": 17, "b": 5, "c": 29, "d": 2},
    ],
)
def test_schedule_matches_earliest_deadline_first_with_lag_under_one_block(
    spark, weights
):
    sizes = {"hot": 900, "a": 200, "b": 150, "c": 301, "d": 150}
    schedule_df = schedule_sources(
        corpus(spark, sizes), MixtureWeights(weights), block_size=3
    )
    selected_rows = collect_rows(
        schedule_df.where("selected").select(
            "slot", "source", "block", "release", "deadline"
        )
    )
    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
    }
    expected = earliest_deadline_first(
        shares, {s: math.ceil(n / 3) for s, n in sizes.items()}
    )
    assert sorted(set(selected_rows)) == expected
    assert schedule_df.select("slot", "place").distinct().count() == sum(sizes.values())

    allocated = Counter()
    for slot, source, _, release, deadline in expected:
        allocated[source] += 1
        assert release <= slot < deadline
        assert all(
            abs(share * (slot + 1) - allocated[name]) < 1
            for name, share in shares.items()
        )


def test_order_depends_on_seed_but_not_partitioning(spark, stored_plans):
    docs_df = corpus(spark, {"a": 90, "b": 40})
    weights = MixtureWeights({"a": 2, "b": 1})
    baseline = to_multiset(schedule_sources(docs_df, weights))
    with overriding(spark, {"spark.sql.shuffle.partitions": 1}):
        assert to_multiset(schedule_sources(docs_df, weights)) == baseline
        assert to_multiset(schedule_sources(docs_df, weights, seed=1)) != baseline
    assert not re.search("Python|Arrow|Pandas", "".join(stored_plans))


def test_balancing_caps_a_dominant_source(spark):
    weights_df = compute_balanced_weights(
        corpus(spark, {"hot": 70, "a": 15, None: 5}), block_size=1
    )
    assert dict(collect_rows(weights_df)) == {"hot": 30, "a": 15, "": 5}


@pytest.mark.parametrize(("n_ordinary", "n_hot"), [(20, 0), (3, 0), (20, 1), (20, 2)])
def test_downsamples_only_dominant_sources_in_long_tailed_corpus(
    spark, n_ordinary, n_hot
):
    uncapped_sizes = {f"s{i}": 12_000 // n_ordinary + 7 * i for i in range(n_ordinary)}
    uncapped_sizes |= {f"tiny{i}": 1 for i in range(300)}
    hot_sizes = {f"hot{i}": 6000 for i in range(n_hot)}
    docs_df = corpus(spark, uncapped_sizes | hot_sizes)
    schedule_df = schedule_sources(docs_df, compute_balanced_weights(docs_df))
    selected_counts = dict(
        collect_rows(apply_schedule(docs_df, schedule_df).groupBy("source").count())
    )
    n_blocks = sum(
        math.ceil(size / mixing.BLOCK_SIZE)
        for size in (uncapped_sizes | hot_sizes).values()
    )
    # A hot source gets one more block at the start of the second period, before the scheduler
    # reaches the first exhausted source.
    assert selected_counts == uncapped_sizes | dict.fromkeys(
        hot_sizes, (math.ceil(n_blocks / 10) + 1) * mixing.BLOCK_SIZE
    )


def test_computes_shares_and_deadlines_for_thousands_of_sources(spark):
    sizes = {"hot": 10_000, **{f"s{i}": 2 for i in range(10_000)}}
    docs_df = corpus(spark, sizes)
    weights_df = compute_balanced_weights(docs_df, block_size=1)
    weights = dict(collect_rows(weights_df))
    period = sum(weights.values())
    selected_rows = (
        schedule_sources(docs_df, weights_df, block_size=1).where("selected").collect()
    )
    selected_counts = Counter(row.source for row in selected_rows)
    assert 0 < selected_counts["hot"] < len(selected_rows) / 5 and selected_counts == {
        **sizes,
        "hot": selected_counts["hot"],
    }
    assert sorted(row.slot for row in selected_rows) == list(range(len(selected_rows)))
    for row in selected_rows:
        share = Fraction(weights[row.source], period)
        assert row.target_share == float(share)
        assert math.floor(row.block / share) == row.release <= row.slot
        assert math.ceil((row.block + 1) / share) == row.deadline > row.slot


@pytest.mark.parametrize(
    "sizes",
    [
        {**{f"s{i}": 500 for i in range(20)}, None: 1},
        {f"s{i}": 4 + i % 2 for i in range(2048)},
    ],
    ids=["rare", "nearly-equal"],
)
def test_weights_are_not_rounded_for_long_periods(spark, sizes):
    docs_df = corpus(spark, sizes)
    schedule_df = schedule_sources(
        docs_df, compute_balanced_weights(docs_df, block_size=1), block_size=1
    )
    selected_counts = dict(
        collect_rows(schedule_df.where("selected").groupBy("source").count())
    )
    avg_size = math.ceil(sum(sizes.values()) / len(sizes))
    assert all(
        selected_counts.get(source, 0) >= min(size, avg_size)
        for source, size in sizes.items()
    )


@pytest.mark.parametrize("scale", [1, 10**16])
def test_batching_and_large_weights_do_not_change_slot_assignment(
    spark, monkeypatch, scale
):
    monkeypatch.setattr(mixing, "_BATCH_BITS", 5)
    sizes = dict(zip("abcdefghijkl", [1, 97, 2, 41, 41, 1, 13, 7, 29, 3, 1, 5]))
    weights = {source: size * scale + (scale > 1) for source, size in sizes.items()}
    schedule_df = schedule_sources(
        corpus(spark, sizes), MixtureWeights(weights), block_size=1
    )
    selected_df = schedule_df.where("selected").select(
        "slot", "source", "block", "release", "deadline"
    )
    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
    }
    assert sorted(collect_rows(selected_df)) == earliest_deadline_first(shares, sizes)


def test_ignores_missing_sources_and_does_not_select_zero_weight_sources(spark):
    docs_df = corpus(spark, {"a": 4, "muted": 4, "x": 2, None: 2})
    schedule_df = schedule_sources(
        docs_df, MixtureWeights({"a": 1, "muted": 0, "absent": 5}, others=1), 2
    )
    assert set(
        collect_rows(schedule_df.select("source", "target_share", "selected"))
    ) == {
        ("muted", 0.0, False),
        *((source, 0.5, True) for source in ("a", "x", None)),
    }


def test_long_documents_span_multiple_blocks_when_weighted_by_size(spark):
    rows = [(n, "x" * 30, "long") for n in range(10)]
    rows += [(n, "x" * 5, "short") for n in range(10, 100)]
    weights = MixtureWeights({"long": 1, "short": 1})
    schedule_df = schedule_sources(documents(spark, rows), weights, 10, col("n_chars"))
    assert to_multiset(schedule_df.where("selected").select("source")) == {
        ("long",): 10,
        ("short",): 60,
    }


def test_returns_edge_case_rows_unchanged_in_schedule_order(spark):
    docs_df = documents(
        spark, EDGE_CASE_ROWS, "slot place entry row lane amount selected"
    )
    schedule_df = schedule_sources(docs_df, compute_balanced_weights(docs_df))
    mixed_df = apply_schedule(docs_df, schedule_df)
    assert to_multiset(mixed_df) == to_multiset(docs_df)
    expected_order = collect_rows(schedule_df.orderBy("slot", "place").select("doc_id"))
    assert (
        list(dict.fromkeys(collect_rows(mixed_df.select("doc_id")))) == expected_order
    )


def test_handles_empty_input_and_rejects_negative_weights(spark):
    docs_df = documents(spark, [])
    assert schedule_sources(docs_df, compute_balanced_weights(docs_df)).isEmpty()
    with pytest.raises(ValueError, match="weights"):
        schedule_sources(docs_df, MixtureWeights({"a": -1}))
