"""Incrementally load files that arrived since the last catalog update, for any upload day."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from probelake.plans.backfill import deduplicate_file_entries
from probelake.plans.cataloging import apply_changes, build_catalog, compare_catalog
from probelake.plans.merging import merge_parsed
from probelake.runtime import new_scratch_path
from probelake.schema import LAKE_COLUMNS, LINE_KEY
from probelake.sources.archive import ArchiveReader, GzipFileReader, LineTableReader
from probelake.sources.catalog import BUCKET_URI, CATALOG_YEARS, Catalog
from probelake.sources.datasets import read_table, uploaded_lines
from probelake.sources.lake import BY_MONTH, Lake
from probelake.sources.quarantine import Quarantine
from probelake.sources.register import CopyRegister
from probelake.sources.specs import APPS, SourceSpec


def _exclude_failed_files(changes: DataFrame, faults: DataFrame) -> DataFrame:
    """Discard the changes for faulty files so that their catalog entries remain unchanged."""
    previous_values = {name: col(f"old_{name}") for name in ("size", "last_modified")}
    existing_failed = changes.join(faults, "path", "semi").filter(
        col("change") != "added"
    )
    return changes.join(faults, "path", "anti").unionByName(
        existing_failed.withColumns({**previous_values, "change": lit("unchanged")})
    )


def catch_up(
    listing: DataFrame,
    catalog: Catalog,
    lake: Lake,
    quarantine: Quarantine,
    sources: Sequence[SourceSpec] = APPS,
    years: Collection[int] = CATALOG_YEARS,
    bucket_uri: str = BUCKET_URI,
    archive: ArchiveReader = GzipFileReader(),
    register: CopyRegister | None = None,
) -> DataFrame:
    """Merge the files that a new listing shows as added or modified, and return their entries.

    Late-arriving files can land in day folders that are years old, which daily runs never scan. The
    catalog is updated last and acts as the checkpoint: files from an interrupted run and files that
    could not be fully read are picked up again, and merging them is idempotent. Rows from files
    deleted from the bucket remain in the lake.
    """
    folders = [source.folder for source in sources]
    changes = compare_catalog(listing, catalog, years, folders, bucket_uri)
    files_to_merge = deduplicate_file_entries(
        changes.filter(col("change").isin("added", "changed")), folders
    )
    archive = archive.salvaging(lake.fault_dir)
    parsed = archive.parsed_lines_of(files_to_merge, sources)
    merge_parsed(parsed, lake, quarantine, sources, register=register)
    if archive.report_faults(catalog.spark):
        changes = _exclude_failed_files(changes, archive.faults(catalog.spark))
    apply_changes(catalog, changes)
    return files_to_merge


def catalog_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files that arrived between a dataset's two listings into a new lake and read it back."""
    root = new_scratch_path(spark, "catch-up")
    catalog = Catalog(spark, f"{root}/catalog")
    lake = Lake(spark, f"{root}/lake", BY_MONTH)
    build_catalog(read_table(spark, data_dir, "earlier_listing"), catalog.path)
    catch_up(
        read_table(spark, data_dir, "object_listing"),
        catalog,
        lake,
        Quarantine(spark, f"{root}/quarantine"),
        archive=LineTableReader(
            uploaded_lines(read_table(spark, data_dir, "raw_lines"))
        ),
    )
    return lake.read().select(*LINE_KEY, "first_upload_day", *LAKE_COLUMNS)
