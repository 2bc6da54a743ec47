"""Cluster countries by their mix of blocking techniques."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, col, count, count_if, greatest

from probelake.functions.blocking import failure_class
from probelake.operators.kmeans import kmeans
from probelake.runtime import materialize
from probelake.sources.datasets import lake_rows

# A country's profile: the share of its measurements in each failure class.
PROFILE_FEATURES = {
    "dns_share": "dns",
    "reset_share": "tcp_reset",
    "tls_share": "tls_mitm",
    "throttle_share": "throttle_or_ip_filter",
}


def technique_clusters(rows: DataFrame, clusters: int = 5) -> DataFrame:
    """Return each country's profile and k-means cluster, initialized by dominant technique."""
    shares = [
        (count_if(col("failure_class") == category) / count("*")).alias(name)
        for name, category in PROFILE_FEATURES.items()
    ]
    profiles = (
        rows.filter(col("country").isNotNull())
        .withColumn("failure_class", failure_class())
        .groupBy("country")
        .agg(count("*").alias("measurements"), *shares)
    )
    dominant = array_position(array(*PROFILE_FEATURES), greatest(*PROFILE_FEATURES))
    return kmeans(
        materialize(profiles, "country-profiles"),
        list(PROFILE_FEATURES),
        clusters,
        dominant,
    )


def country_blocking_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the countries in a dataset's lake into five clusters by blocking technique."""
    return technique_clusters(lake_rows(spark, data_dir))
