"""Migrate a lake and index written by legacy jobs.

A date-partitioned lake needs no preparation: the backfill and the daily load replace its rows
partition by partition as they write. A lake with any other layout must be imported first.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from probelake.functions.common import empty_to_null
from probelake.schema import LAKE_COLUMNS
from probelake.sources.index import IndexFolder
from probelake.sources.lake import Lake


def import_legacy_rows(legacy_rows: DataFrame, lake: Lake) -> None:
    """Copy rows from a legacy lake into a new one, keeping them as 11-column legacy rows."""
    if lake.table.exists():
        raise ValueError(
            f"{lake.table.path} holds rows already; adopt into a new folder"
        )
    normalized_cols = {name: empty_to_null(name) for name in ("country", "application")}
    lake.append(legacy_rows.select(*LAKE_COLUMNS).withColumns(normalized_cols))


def takeover_status(
    lake: Lake, index: IndexFolder, first_daily_upload: date
) -> DataFrame:
    """Return each lake row with the job that loaded it and the index's total document count."""
    loaded_by = (
        when(col("test_folder").isNull(), "legacy")
        .when(col("upload_day") >= first_daily_upload, "daily")
        .otherwise("backfill")
    )
    index_total = lit(index.read().count()).cast("long")
    return lake.read().select(
        *LAKE_COLUMNS, loaded_by.alias("loaded_by"), index_total.alias("index_total")
    )
