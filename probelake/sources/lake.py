"""The data lake: all measurements in a single partitioned Parquet table.

Metadata is stored next to the partitions, under underscore-prefixed names that other readers skip:
``_columns`` lists the extra columns, ``_loads`` records the dates each load wrote to, and
``_faults`` lists the files that loads could not read completely.
"""

from collections.abc import Collection, Sequence
from datetime import date, timedelta
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    lit,
    octet_length,
    regexp_count,
    sha2,
    struct,
    when,
)

from probelake.functions.common import empty_to_null
from probelake.functions.times import month_start
from probelake.operators.copies import subtract_copies
from probelake.runtime import materialize
from probelake.schema import DAY_PARTITION, LINE_KEY, MEASUREMENT_SCHEMA, LINEAGE_SCHEMA
from probelake.sources.partitioned import (
    PartitionedTable,
    distinct_values,
    folder_pattern,
    isin_null_safe,
)
from probelake.sources.paths import (
    glob_exists,
    escape_glob,
    infer_partition_columns,
    read_text_file,
    supports_unicode_paths,
    write_text_file,
)
from probelake.sources.specs import APPS, extra_columns

# Partition layouts. All store the same rows; coarser layouts produce fewer, larger files.
BY_DAY = DAY_PARTITION
BY_DATE = ("date",)
BY_MONTH = ("month",)
BY_MONTH_AND_APP = ("month", "application")
BY_YEAR_AND_APP = ("year", "application")
LAYOUTS = {
    "day": BY_DAY,
    "date": BY_DATE,
    "month": BY_MONTH,
    "month-app": BY_MONTH_AND_APP,
    "year-app": BY_YEAR_AND_APP,
}

_PERIOD_TYPES = {"date": "date", "month": "date", "year": "int"}
_LOAD_RECORD_SCHEMA = {
    "upload_year": "int",
    "upload_day": "date",
    "test_folder": "string",
    "date": "date",
}

# File names are limited to 255 bytes. Spark percent-encodes each character below as three bytes.
_MAX_VALUE_BYTES = 255 - len("application=")
_ESCAPED_CHARS_PATTERN = r"""["#%'*/:=?\\{\[\]^]"""


class UploadRange(NamedTuple):
    """The uploads to one test folder over an inclusive date range."""

    folder: str
    first_day: date
    last_day: date


def _upload_range_filter(
    uploads: Sequence[UploadRange], date_col: str = "upload_day"
) -> Column:
    """Build a predicate for rows in the upload ranges that can be pushed down to Parquet."""
    predicates = (
        col(date_col).between(r.first_day, r.last_day)
        & (col("test_folder") == r.folder)
        for r in uploads
    )
    return reduce(or_, predicates, lit(False))


def _day_partition() -> Column:
    string_cols = [
        empty_to_null(name).alias(name) for name in ("country", "application")
    ]
    return struct("date", *string_cols).alias("partition")


def _filter_by_day_partitions(
    stored_df: DataFrame, batch_df: DataFrame, how: str
) -> DataFrame:
    """Semi- or anti-join stored rows against the batch on date, country and application."""
    keys = batch_df.select(_day_partition()).distinct()
    return (
        stored_df.select("*", _day_partition())
        .join(keys, "partition", how)
        .drop("partition")
    )


class Lake:
    """Layout-independent reads and idempotent writes of measurements.

    An existing lake keeps its layout and extra columns. A new one uses the given layout, which
    defaults to ``BY_DAY``. Rows written by other jobs without lineage columns are *legacy* rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Sequence[str] | None = None,
        extra: Sequence[str] = (),
    ) -> None:
        stored_layout = infer_partition_columns(spark, path)
        layout = tuple(layout or stored_layout or BY_DAY)
        if stored_layout not in ((), layout):
            raise ValueError(
                f"{path} is partitioned by {stored_layout}, not by {layout}"
            )
        is_unpartitioned = not stored_layout and glob_exists(
            spark, f"{escape_glob(path)}/part-*"
        )
        if is_unpartitioned or layout[0] not in _PERIOD_TYPES:
            raise ValueError(
                f"{path} is not in folders by date; adopt it into a new lake first"
            )

        self.fault_dir = f"{path}/_faults"
        self._columns_note = f"{path}/_columns"
        self._noted = [
            *extra_columns(APPS),
            *read_text_file(spark, self._columns_note).split(),
        ]
        self.extra = list(dict.fromkeys([*self._noted, *extra]))
        self.columns = {
            **MEASUREMENT_SCHEMA,
            **LINEAGE_SCHEMA,
            **dict.fromkeys(self.extra, "string"),
        }
        self._period, *self._text_levels = layout
        self._name_character = (
            r"\P{Cc}" if supports_unicode_paths(spark, path) else "[ -~]"
        )
        self._loads = PartitionedTable(
            spark, f"{path}/_loads", _LOAD_RECORD_SCHEMA, ["upload_year"]
        )
        self.table = PartitionedTable(
            spark,
            str(path),
            {
                **self.columns,
                self._period: _PERIOD_TYPES[self._period],
                **{f"_{name}": "string" for name in self._text_levels},
            },
            partition_by=layout,
            sort_by=[name for name in DAY_PARTITION if name not in layout],
            hex_columns=["doc_id"],
        )

    def _can_name_folder(self, value: Column) -> Column:
        escaped_len = octet_length(value) + 2 * regexp_count(
            value, lit(_ESCAPED_CHARS_PATTERN)
        )
        is_allowed = value.rlike(rf"\A(?!__){self._name_character}*\z")
        return is_allowed & (escaped_len <= _MAX_VALUE_BYTES)

    def folder_name(self, value: Column) -> Column:
        """Return the partition value for a country or application.

        Probes can send arbitrary strings. A value that is not a valid directory name, or that
        looks reserved, is partitioned by its hash, with the original kept in a separate column.
        """
        hashed = concat(lit("__"), sha2(value, 256))
        return when(self._can_name_folder(value), empty_to_null(value)).otherwise(
            hashed
        )

    def to_stored(self, df: DataFrame) -> DataFrame:
        """Convert rows to the storage schema by deriving their partition columns."""
        columns = {"month": month_start(), "year": F.year("date")}
        columns = {name: expr for name, expr in columns.items() if name == self._period}
        for name in self._text_levels:
            value = col(name)
            columns[f"_{name}"] = when(~self._can_name_folder(value), value)
            columns[name] = self.folder_name(value)
        return df.withColumns(columns)

    def from_stored(self, stored_df: DataFrame) -> DataFrame:
        """Convert stored rows back to the logical schema, reversing ``to_stored``."""
        original_values = {
            name: coalesce(f"_{name}", name) for name in self._text_levels
        }
        return stored_df.withColumns(original_values).select(*self.columns)

    def _folders(self, days: Collection[date | None]) -> set[str]:
        def to_period(day: date) -> date | int:
            return {"date": day, "month": day.replace(day=1), "year": day.year}[
                self._period
            ]

        return {folder_pattern(day and to_period(day)) for day in days}

    def _stored_on(self, days: Collection[date | None]) -> DataFrame:
        return self.table.read(self._folders(days)).filter(isin_null_safe("date", days))

    def read(self) -> DataFrame:
        """Read all rows, including those with a null date."""
        return self.from_stored(self.table.read())

    def read_days(self, days: Collection[date | None]) -> DataFrame:
        """Read the rows for the given dates, pruning other partitions."""
        return self.from_stored(self._stored_on(days))

    def read_load(self, uploads: Sequence[UploadRange]) -> DataFrame:
        """Read the rows that were loaded from the given uploads without deduplication."""
        return self.read_days(self._days_of(uploads)).filter(
            _upload_range_filter(uploads)
        )

    def read_range(
        self,
        first_day: date,
        last_day: date,
        application: str | None = None,
        *,
        ignore_missing_files: bool = False,
    ) -> DataFrame:
        """Read an inclusive date range, optionally for one app, pruning other partitions."""
        days = [
            first_day + timedelta(offset)
            for offset in range((last_day - first_day).days + 1)
        ]
        df = self.table.read(
            self._folders(days), ignoreMissingFiles=str(ignore_missing_files)
        )
        df = df.filter(col("date").between(first_day, last_day))
        if application is None:
            return self.from_stored(df)
        if "application" in self._text_levels:
            df = df.filter(col("application") == self.folder_name(lit(application)))
        return self.from_stored(df).filter(col("application") == application)

    def open_for_writing(self) -> None:
        """Recover any interrupted overwrite and register new columns so rewrites preserve them."""
        self.table.recover()
        if set(self.extra) - set(self._noted):
            write_text_file(self.table.spark, self._columns_note, "\n".join(self.extra))
            self._noted = self.extra

    def append(self, df: DataFrame) -> None:
        """Append rows without checking for duplicates."""
        self.open_for_writing()
        self.table.append(self.to_stored(df))

    def merge(self, df: DataFrame) -> None:
        """Insert deduplicated lines that are not yet in the lake, each under its own date.

        Duplicates of a line have the same date, so only IDs on the batch's dates are compared.
        Existing files are never rewritten: an interrupted merge loses no data, and a rerun inserts
        only the missing rows.
        """
        if undeclared := sorted(set(df.columns) - set(self.columns)):
            raise ValueError(f"the lake does not declare the columns {undeclared}")
        self.open_for_writing()
        self.table.insert_missing(self.to_stored(df), LINE_KEY, "date")

    def not_loaded_as_delivered(self, df: DataFrame) -> DataFrame:
        """Filter deduplicated lines to those not already written by ``replace_load``."""
        candidates_df = self.table.candidates(self.to_stored(df), LINE_KEY, "date")
        loaded_keys = candidates_df.filter(col("upload_day").isNotNull()).select(
            *LINE_KEY
        )
        return df.join(loaded_keys, list(LINE_KEY), "anti")

    def rewrite(
        self, is_stale: Column, days: Collection[date | None], df: DataFrame
    ) -> None:
        """Replace the rows matching ``is_stale`` on the given dates with ``df``."""
        self.open_for_writing()
        batch_df = self.to_stored(df)
        is_stale = is_stale & isin_null_safe("date", days)
        partitions = self._partitions_of(
            batch_df, self._stored_on(days).filter(is_stale)
        )
        retained_df = self.table.read_partitions(partitions).filter(
            ~is_stale.eqNullSafe(True)
        )
        self.table.replace_partitions(
            partitions, retained_df.unionByName(batch_df, allowMissingColumns=True)
        )

    def remove_lines(self, df: DataFrame) -> None:
        """Delete rows by line key, rewriting only the affected partitions."""
        self.table.remove(self.to_stored(df), LINE_KEY)

    def overwrite_days(self, df: DataFrame) -> None:
        """Overwrite all rows for each (date, country, application) in the batch."""
        self.open_for_writing()
        batch_df = self.to_stored(df)
        if "upload_day" in df.columns:
            self.record_load(df)
        if self.table.partition_by == BY_DAY:
            self.table.overwrite_partitions(batch_df)
            return
        partitions = self.table.partitions_of(batch_df)
        retained_df = _filter_by_day_partitions(
            self.table.read_partitions(partitions), batch_df, "anti"
        )
        self.table.replace_partitions(
            partitions, retained_df.unionByName(batch_df, allowMissingColumns=True)
        )

    def record_load(self, df: DataFrame) -> None:
        """Record the dates affected by a non-deduplicated load, before its rows are written."""
        dates = df.select("upload_day", "test_folder", "date").dropna(
            subset="upload_day"
        )
        self._loads.append(
            dates.distinct().withColumn("upload_year", F.year("upload_day"))
        )

    def _days_of(self, uploads: Sequence[UploadRange]) -> list[date | None]:
        """Return the dates that any attempt at a load has written or is about to write."""
        years = {
            str(year)
            for upload_range in uploads
            for year in range(
                upload_range.first_day.year, upload_range.last_day.year + 1
            )
        }
        return distinct_values(
            self._loads.read(years).filter(_upload_range_filter(uploads)), "date"
        )

    def _partitions_of(self, new_df: DataFrame, stale_df: DataFrame) -> DataFrame:
        partitions = self.table.partitions_of(new_df).union(
            self.table.partitions_of(stale_df)
        )
        return materialize(partitions.distinct(), "rewritten-partitions")

    def replace_load(self, df: DataFrame, uploads: Sequence[UploadRange]) -> DataFrame:
        """Write a load's cached rows without deduplication, and return the rows to index.

        Replaces rows that earlier attempts loaded from the same uploads, even if their source files
        have since been deleted, as well as legacy rows with the same date, country and application.
        Rows from other loads are preserved. A line that ``merge`` already inserted from these
        uploads counts as one of its occurrences. Only the dates affected by the load are scanned.
        """
        self.open_for_writing()
        self.record_load(df)
        if not self.table.exists():
            self.table.append(self.to_stored(df))
            return df

        in_load = _upload_range_filter(uploads)
        is_merged = _upload_range_filter(uploads, "first_upload_day")
        is_legacy = col("test_folder").isNull()
        existing_df = self._stored_on(self._days_of(uploads))
        full_batch_df = self.to_stored(df)
        matched_df = existing_df.filter(in_load | is_merged | is_legacy)
        n_merged, n_stale = matched_df.agg(
            count_if(is_merged), count_if(in_load | is_legacy)
        ).first()
        if n_merged:
            merged_df = self.from_stored(existing_df.filter(is_merged)).withColumn(
                "upload_day", col("first_upload_day")
            )
            df = materialize(subtract_copies(df, merged_df), "unmerged-rows")
        batch_df = self.to_stored(df)
        if not n_stale:
            self.table.append(batch_df)
            return df

        partitions = self._partitions_of(full_batch_df, existing_df.filter(in_load))
        stored_df = self.table.read_partitions(partitions)
        retained_df = stored_df.filter(
            ~is_legacy & ~in_load.eqNullSafe(True)
        ).unionByName(
            _filter_by_day_partitions(
                stored_df.filter(is_legacy), full_batch_df, "anti"
            )
        )
        self.table.replace_partitions(
            partitions, retained_df.unionByName(batch_df, allowMissingColumns=True)
        )
        return df
