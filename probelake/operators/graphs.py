"""Join-based connected components and PageRank, materialized to shared storage to truncate lineage."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from probelake.operators.joins import salted_lookup
from probelake.runtime import materialize

# Number of edges that fit comfortably in one task. Graphs up to this size need no skew handling.
EDGES_PER_TASK = 250_000


def build_star_edges(members: DataFrame, group: str, node: str) -> DataFrame:
    """Build edges ``(a, b)`` from every member of a group to the group's minimum node."""
    min_nodes = members.groupBy(group).agg(F.min(node).alias("b"))
    return salted_lookup(members, min_nodes, [group], [node]).select(
        col(node).alias("a"), "b"
    )


def _relabel_endpoint(
    pairs: DataFrame, endpoint: str, labels: DataFrame, num_tasks: int
) -> DataFrame:
    """Replace one endpoint of each pair with its label, leaving unlabeled nodes unchanged."""
    (other_endpoint,) = pairs.drop(endpoint).columns
    lookup = labels.toDF(endpoint, "label")
    if num_tasks > 1:
        joined = salted_lookup(pairs, lookup, [endpoint], [other_endpoint], "left")
    else:
        joined = pairs.join(lookup, endpoint, "left")
    return joined.withColumn(endpoint, coalesce("label", endpoint)).select(
        pairs.columns
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` in edges ``(a, b)`` with its ``component`` representative.

    In each iteration, every node selects the minimum-hash node among itself and its neighbours, and
    nodes with the same representative are contracted. The hash changes each iteration, so the graph
    shrinks by a constant factor on average and even a long chain needs only O(log n) iterations
    (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """

    def normalize_edges(graph: DataFrame) -> DataFrame:
        ordered = graph.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        return ordered.filter(col("a") != col("b")).distinct()

    steps = []
    graph = materialize(normalize_edges(edges), "component-edges")
    while num_tasks := math.ceil(graph.count() / EDGES_PER_TASK):
        hashed_nodes = [
            struct(
                xxhash64(endpoint, lit(len(steps))).alias("hash"),
                col(endpoint).alias("node"),
            )
            for endpoint in "ab"
        ]
        step_labels = (
            graph.select(
                explode(array("a", "b")).alias("node"),
                least(*hashed_nodes).alias("best"),
            )
            .groupBy("node")
            .agg(F.min("best")["node"].alias("component"))
        )
        step_labels = materialize(step_labels.coalesce(num_tasks), "component-picks")
        steps.append((step_labels, num_tasks))
        contracted = _relabel_endpoint(
            _relabel_endpoint(graph, "a", step_labels, num_tasks),
            "b",
            step_labels,
            num_tasks,
        )
        graph = materialize(
            normalize_edges(contracted).coalesce(num_tasks), "component-edges"
        )

    labels = steps.pop()[0] if steps else graph.toDF("node", "component")
    for step_labels, num_tasks in reversed(steps):
        labels = _relabel_endpoint(step_labels, "component", labels, num_tasks)
    return labels


def pagerank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute a weighted PageRank ``score`` per ``node`` from materialized (source, target, weight) edges.

    Rank not propagated along edges, including the full score of dangling nodes, is redistributed
    uniformly. That amount is a scalar, so each iteration needs only one join over the edges.
    """
    endpoints = edges.select(
        inline(
            array(
                struct(col("source").alias("node"), "weight"),
                struct(col("target").alias("node"), lit(None).alias("weight")),
            )
        )
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(F.sum("weight").alias("sent")), "rank-nodes"
    )
    out_edges = salted_lookup(
        edges.withColumnRenamed("source", "node"), nodes, ["node"], ["target"]
    )
    share = (damping * col("weight") / col("sent")).alias("share")
    links = materialize(out_edges.select("node", "target", share), "rank-links")

    num_nodes = nodes.count()
    contributions, base_score = nodes.select("node", lit(0.0).alias("amount")), 1 / max(
        num_nodes, 1
    )

    def with_scores(rows: DataFrame) -> DataFrame:
        score = coalesce("amount", lit(0.0)) + base_score
        return rows.join(contributions, "node", "left").withColumn("score", score)

    for _ in range(iterations if num_nodes else 0):
        links_by_target = with_scores(links).groupBy(col("target").alias("node"))
        amount = F.sum(col("score") * col("share")).alias("amount")
        contributions = materialize(links_by_target.agg(amount), "rank-amounts")
        base_score = (1 - contributions.agg(F.sum("amount")).first()[0]) / num_nodes
    return with_scores(nodes).select("node", "score")
