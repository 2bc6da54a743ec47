"""Tests for the generic operators against brute-force reference implementations."""

import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from probelake.operators import graphs
from probelake.operators.copies import expand_copies
from probelake.operators.kmeans import kmeans
from probelake.operators.order_statistics import exact_median, rank_within
from probelake.runtime import literal_frame, parallelism
from tests.comparing import to_multiset, collect_rows


def test_expand_copies_numbers_consecutively_and_spreads_skewed_row_across_partitions(
    spark,
):
    counts = {"single": 1, "full chunk": 10, "just over": 11, None: 1000}
    counts_df = literal_frame(
        spark, list(counts.items()), {"row": "string", "copies": "bigint"}
    )
    expanded_df = expand_copies(counts_df, chunk_size=10)
    assert to_multiset(expanded_df) == to_multiset(
        (row, copy) for row, copies in counts.items() for copy in range(1, copies + 1)
    )
    partitions_df = (
        expanded_df.select("row", spark_partition_id()).filter("row IS NULL").distinct()
    )
    assert partitions_df.count() >= min(4, parallelism(spark))


def test_medians_are_exact_within_and_across_buckets(spark):
    rng = random.Random(1)
    groups = {
        "one": [5],
        "far apart": [1, 1 << 40],
        "band edge": [65_535, 65_535, 65_536, 65_536],
        "negative": [-70_000, -1, 0, 3],
        "hot value": [7] * 999 + [1 << 33] * 1000,
        None: [rng.randrange(1 << 20) for _ in range(2000)],
    }
    for group_id in range(40):
        groups[str(group_id)] = [
            rng.randrange(6) << 15 for _ in range(rng.randrange(1, 9))
        ]
    histogram_df = literal_frame(
        spark,
        [
            (key, *value_count)
            for key, values in groups.items()
            for value_count in Counter(values).items()
        ],
        {"key": "string", "size": "bigint", "weight": "bigint"},
    )
    medians = dict(collect_rows(exact_median(histogram_df, ["key"], "size")))
    assert medians == {key: statistics.median(values) for key, values in groups.items()}


def test_ranks_are_exact_for_integers_beyond_double_precision(spark):
    rng = random.Random(2)
    numbers = [
        *rng.sample(range(-(10**6), 10**6), 2000),
        *range(1 << 62, (1 << 62) + 500),
    ]
    rng.shuffle(numbers)
    records = [
        (rng.choice(["hot", "hot", "hot", "cold", None]), number) for number in numbers
    ]
    counts_by_key, expected = Counter(), []
    for key, number in sorted(records, key=lambda record: record[1]):
        counts_by_key[key] += 1
        expected.append((key, number, counts_by_key[key]))
    df = literal_frame(spark, records, {"key": "string", "number": "bigint"})
    assert to_multiset(rank_within(df, ["key"], ["number"])) == to_multiset(expected)


def test_connected_components_converge_quickly_on_chain_star_and_random_graphs(
    spark, monkeypatch
):
    monkeypatch.setattr(graphs, "EDGES_PER_TASK", 500)
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(1000)]
    edges += [(2000, node) for node in range(2001, 2500)]
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(200)
    ]
    edges += [(9000, 9000), (9001, 9002), (9002, 9001)]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            component_by_node[a] |= component_by_node[b]
            component_by_node.update(
                dict.fromkeys(component_by_node[b], component_by_node[a])
            )
    materialized_names = []
    materialize = graphs.materialize
    monkeypatch.setattr(
        graphs,
        "materialize",
        lambda df, name: materialized_names.append(name) or materialize(df, name),
    )

    labels_df = graphs.connected_components(
        literal_frame(spark, edges, {"a": "int", "b": "int"})
    )

    actual_components = defaultdict(list)
    for node, component in collect_rows(labels_df):
        actual_components[component].append(node)
    expected = {
        tuple(sorted(nodes)) for nodes in component_by_node.values() if len(nodes) > 1
    }
    assert {tuple(sorted(nodes)) for nodes in actual_components.values()} == expected
    assert materialized_names.count("component-picks") < 25


def test_pagerank_matches_dense_power_iteration(spark):
    rng, num_nodes = random.Random(4), 30
    weights = np.zeros((num_nodes, num_nodes))
    for target in range(1, num_nodes):
        for source in rng.sample(range(20), 2):
            weights[source, target] = rng.randrange(1, 50)
    weights[0, 1] = 1
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.divide(
        weights,
        out_weights,
        out=np.full_like(weights, 1 / num_nodes),
        where=out_weights > 0,
    )
    expected = np.full(num_nodes, 1 / num_nodes)
    for _ in range(7):
        expected = 0.15 / num_nodes + 0.85 * expected @ transition_matrix

    edges_df = literal_frame(
        spark,
        [(int(a), int(b), int(weights[a, b])) for a, b in zip(*weights.nonzero())],
        {"source": "int", "target": "int", "weight": "bigint"},
    )
    scores = dict(collect_rows(graphs.pagerank(edges_df, iterations=7)))
    assert scores == pytest.approx(dict(enumerate(expected)), rel=1e-12)


def test_kmeans_recovers_from_poor_initialization_and_leaves_extra_centroids_unused(
    spark,
):
    corners = [(0.0, 0.0), (0.0, 9.0), (9.0, 0.0)]
    points_df = literal_frame(spark, corners * 4, {"x": "double", "y": "double"})
    clustered_df = kmeans(points_df, ["x", "y"], 5, col("x") < 100)
    assert clustered_df.select("cluster").distinct().count() == 3
    assert collect_rows(clustered_df.select("distance").distinct()) == [(0.0,)]
