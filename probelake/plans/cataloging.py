"""Build and refresh the catalog from a bucket listing."""

import logging
from collections.abc import Collection, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, when

from probelake.runtime import cached, materialize, new_scratch_path
from probelake.sources.catalog import (
    BUCKET_URI,
    CATALOG_TESTS,
    CATALOG_YEARS,
    ENTRY_KEY,
    Catalog,
    CatalogPartition,
    catalog_entries,
    in_catalog_partitions,
    collect_catalog_partitions,
)
from probelake.sources.datasets import read_table

log = logging.getLogger(__name__)


def build_catalog(
    listing: DataFrame,
    catalog_dir: str,
    years: Collection[int] = CATALOG_YEARS,
    tests: Sequence[str] = CATALOG_TESTS,
    bucket_uri: str = BUCKET_URI,
) -> list[CatalogPartition]:
    """Build the catalog for the given years and tests so that loads can skip listing the bucket.

    Returns the (year, test) pairs that have no objects; no partition is created for them.
    """
    catalog = Catalog(listing.sparkSession, catalog_dir)
    with cached(catalog_entries(listing, years, tests, bucket_uri)) as entries:
        empty_partitions = sorted(
            set(product(years, tests)) - collect_catalog_partitions(entries)
        )
        catalog.overwrite(entries)
    catalog.vacate(empty_partitions)
    for year, test in empty_partitions:
        log.info("the bucket has no %s files for %d", test, year)
    return empty_partitions


def compare_catalog(
    listing: DataFrame,
    catalog: Catalog,
    years: Collection[int] = CATALOG_YEARS,
    tests: Sequence[str] = CATALOG_TESTS,
    bucket_uri: str = BUCKET_URI,
) -> DataFrame:
    """Diff the catalog against a new listing, returning every entry in either with its ``change``.

    Files that are 'added' or 'changed' need loading; 'removed' files are no longer in the bucket.
    The result is materialized, so it stays valid after the catalog is updated.
    """
    existing_entries = catalog.read(set(product(years, tests))).withColumnsRenamed(
        {"size": "old_size", "last_modified": "old_last_modified"}
    )
    is_modified = (col("size") != col("old_size")) | (
        col("last_modified") != col("old_last_modified")
    )
    change_type = (
        when(col("old_size").isNull(), "added")
        .when(col("size").isNull(), "removed")
        .when(is_modified, "changed")
        .otherwise("unchanged")
    )
    changes = existing_entries.join(
        catalog_entries(listing, years, tests, bucket_uri), list(ENTRY_KEY), "full"
    ).select(
        *ENTRY_KEY,
        change_type.alias("change"),
        "old_size",
        "old_last_modified",
        "size",
        "last_modified"
    )
    return materialize(changes, "catalog-changes")


def apply_changes(catalog: Catalog, changes: DataFrame) -> None:
    """Apply the result of ``compare_catalog``, rewriting only the partitions that changed."""
    partition_stats = changes.groupBy("year", "test_folder").agg(
        bool_or(col("change") != "unchanged").alias("stale"),
        count("size").alias("entries"),
    )
    stale_partitions = {
        (row.year, row.test_folder): row.entries
        for row in partition_stats.filter("stale").collect()
    }
    if stale_partitions:
        catalog.overwrite(
            changes.filter(
                in_catalog_partitions(stale_partitions) & (col("change") != "removed")
            )
        )
        catalog.vacate(
            [
                partition
                for partition, num_entries in stale_partitions.items()
                if not num_entries
            ]
        )


def refresh_catalog(
    listing: DataFrame,
    catalog_dir: str,
    years: Collection[int] = CATALOG_YEARS,
    tests: Sequence[str] = CATALOG_TESTS,
    bucket_uri: str = BUCKET_URI,
) -> DataFrame:
    """Sync the stored catalog with a new listing and return each entry with its ``change``."""
    catalog = Catalog(listing.sparkSession, catalog_dir)
    changes = compare_catalog(listing, catalog, years, tests, bucket_uri)
    apply_changes(catalog, changes)
    return changes


def catalog_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalog from a dataset's bucket listing and read it back."""
    catalog_dir = new_scratch_path(spark, "catalog")
    build_catalog(read_table(spark, data_dir, "object_listing"), catalog_dir)
    return Catalog(spark, catalog_dir).read()


def catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog a dataset's earlier listing, refresh from the current one and return the changes."""
    catalog_dir = new_scratch_path(spark, "catalog")
    build_catalog(read_table(spark, data_dir, "earlier_listing"), catalog_dir)
    return refresh_catalog(read_table(spark, data_dir, "object_listing"), catalog_dir)
