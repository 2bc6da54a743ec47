"""Graph models of network operators, linked by shared names and by DNS resolver usage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from probelake.functions.blocking import blocking_counts, has_network
from probelake.functions.common import clean_name, sum_columns
from probelake.operators.graphs import connected_components, build_star_edges, pagerank
from probelake.operators.joins import salted_lookup
from probelake.runtime import materialize
from probelake.schema import NETWORK_COLUMN
from probelake.sources.datasets import lake_rows


def families(rows: DataFrame) -> DataFrame:
    """Group networks transitively by shared operator name and add each family's totals."""
    name_counts = (
        rows.filter(has_network())
        .groupBy(NETWORK_COLUMN, "telecommunication_company")
        .agg(*blocking_counts())
        .withColumn("name", clean_name("telecommunication_company"))
    )
    name_counts = materialize(name_counts, "network-names")
    components = connected_components(
        build_star_edges(name_counts, "name", NETWORK_COLUMN)
    )
    networks = (
        name_counts.groupBy(NETWORK_COLUMN)
        .agg(*sum_columns("measurements", "blocked"))
        .join(
            components.withColumnRenamed("node", NETWORK_COLUMN), NETWORK_COLUMN, "left"
        )
        .withColumn("component", coalesce("component", NETWORK_COLUMN))
    )
    networks = materialize(networks, "network-families")
    totals = networks.groupBy("component").agg(
        F.min(NETWORK_COLUMN).alias("family_id"),
        count("*").alias("family_networks"),
        F.sum("measurements").alias("family_measurements"),
        F.sum("blocked").alias("family_blocked"),
    )
    members = networks.select(NETWORK_COLUMN, "component")
    return salted_lookup(members, totals, ["component"], [NETWORK_COLUMN]).drop(
        "component"
    )


def resolver_dependence(rows: DataFrame, iterations: int = 20) -> DataFrame:
    """Rank operators by direct and transitive dependence on their resolvers, using PageRank.

    Each measurement that used another company's resolver adds weight to the edge to that company.
    """
    edges = (
        rows.groupBy("telecommunication_company", "resolver_network")
        .agg(count("*").alias("weight"))
        .groupBy(
            clean_name("telecommunication_company").alias("source"),
            clean_name("resolver_network").alias("target"),
        )
        .agg(*sum_columns("weight"))
    )
    edges = materialize(edges, "resolver-edges").filter(col("source") != col("target"))
    in_degrees = edges.groupBy(col("target").alias("node")).agg(
        count("*").alias("dependants")
    )
    return (
        pagerank(edges, iterations)
        .join(in_degrees, "node", "left")
        .fillna({"dependants": 0})
        .select(col("node").alias("operator_name"), "dependants", "score")
    )


def operator_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute blocking totals for each operator's family of networks in a dataset's lake."""
    return families(lake_rows(spark, data_dir))


def resolver_dependence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the operators in a dataset's lake to identify choke points for DNS blocking."""
    return resolver_dependence(lake_rows(spark, data_dir))
