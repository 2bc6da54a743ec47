"""Load lake rows into the search index."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from probelake.functions.common import empty_to_null
from probelake.operators.documents import to_documents, with_fields
from probelake.plans.index_upkeep import missing_documents
from probelake.runtime import new_scratch_path
from probelake.schema import LAKE_COLUMNS
from probelake.sources.datasets import lake_rows
from probelake.sources.index import BulkFiles, IndexFolder, IndexTarget
from probelake.sources.lake import BY_YEAR_AND_APP, Lake

# Placeholder index name for quarantined documents that were never indexed.
UNDATED_INDEX = "undated"


def _index_rows(df: DataFrame, index: IndexTarget) -> None:
    """Index dated rows. Imported documents have different IDs, so they are matched by value."""
    if isinstance(index, IndexFolder) and index.has_imports():
        index.add(missing_documents(df, index))
    else:
        index.add(to_documents(df))


def load_index_year(
    lake: Lake, index: IndexTarget, year: int, application: str
) -> None:
    """Index one year of one application, keeping duplicate rows as separate documents.

    Only the matching partitions are read, and files replaced by a concurrent load after listing
    are skipped. A rerun indexes any missing documents.
    """
    df = lake.read_range(
        date(year, 1, 1), date(year, 12, 31), application, ignore_missing_files=True
    )
    # Country partitions conflate empty and null; normalize so all layouts yield the same documents.
    _index_rows(df.withColumn("country", empty_to_null("country")), index)


def load_all_indexes(
    df: DataFrame, index: IndexTarget, quarantine: IndexTarget
) -> None:
    """Write dated lake rows to their yearly indexes and quarantine undated rows."""
    has_date = col("date").isNotNull()
    _index_rows(df.filter(has_date), index)
    quarantine.add(
        to_documents(df.filter(~has_date)).withColumn("index_name", lit(UNDATED_INDEX))
    )


def index_load(
    spark: SparkSession, data_dir: str, year: int = 2025, application: str = "whatsapp"
) -> DataFrame:
    """Write a dataset's lake in partitions, index one year of one app and return the documents."""
    root = new_scratch_path(spark, "index-load")
    lake = Lake(spark, f"{root}/lake", BY_YEAR_AND_APP)
    index = IndexFolder(spark, f"{root}/index")
    lake.append(lake_rows(spark, data_dir))
    load_index_year(lake, index, year, application)
    return with_fields(index.read()).select("index_name", *LAKE_COLUMNS)


def index_load_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index a dataset's entire lake and return the documents from all yearly indexes."""
    root = new_scratch_path(spark, "yearly-indexes")
    index = IndexFolder(spark, f"{root}/index")
    load_all_indexes(
        lake_rows(spark, data_dir), index, IndexFolder(spark, f"{root}/quarantine")
    )
    return with_fields(index.read()).select("index_name", "doc_id", *LAKE_COLUMNS)


def index_bulk_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a dataset's lake as gzipped bulk indexing requests and return the manifest."""
    root = new_scratch_path(spark, "bulk-export")
    bulk_files = BulkFiles(f"{root}/requests", compressed=True)
    load_all_indexes(
        lake_rows(spark, data_dir), bulk_files, IndexFolder(spark, f"{root}/quarantine")
    )
    return bulk_files.manifest(spark)
