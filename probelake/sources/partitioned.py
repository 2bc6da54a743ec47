"""Partitioned file-based tables and idempotent write operations on them.

Every change is a single Spark write: an append or a dynamic partition overwrite. Spark's commit
protocol protects both against executor loss, but does not protect an overwrite against application
failure. An overwrite that retains existing rows therefore stages its output under ``_staged`` and
records it in ``_pending`` first, so the next writer can complete it.
Concurrent writers are not supported.
"""

import re
import secrets
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, lower, unhex, xxhash64

from probelake.operators.joins import join_null_safe, never_broadcast
from probelake.runtime import empty_frame, overriding
from probelake.schema import to_ddl
from probelake.sources.paths import (
    glob_exists,
    escape_glob,
    limit_listing_parallelism,
    read_text_file,
    working_folder,
    write_text_file,
)

# The directory name Spark uses for a null partition value.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Maximum number of key hashes to broadcast: 16 MB at eight bytes each.
MAX_BROADCAST_KEYS = 2_000_000

# A task writing to at most this many partitions produces reasonably sized files without a shuffle.
_FEW_PARTITIONS = 16

# A dynamic overwrite only replaces partitions that receive rows. To empty a partition, write a
# placeholder row with this column set; reads filter it out.
_EMPTY_MARKER = "_vacant"

# The rebalance hint requires adaptive query execution. Each file has a fixed creation cost, so
# small writes must not be coalesced into a single task.
_WRITE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
}

# Keep staged files small so each task has few rows to sort when publishing without a shuffle.
_STAGING_WRITE_OPTIONS = {"compression": "zstd", "maxRecordsPerFile": "250000"}
_SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "32m"}

# Tasks commit their output to a directory named after this attempt ID, and the job commit publishes
# everything in it. With the default of 0, that would include orphaned files from a killed job.
_ATTEMPT_SETTING = "mapreduce.job.application.attempt.id"


def write_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    *,
    overwrite: bool,
    sort_by: Sequence[str] = (),
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
    regroup: bool = True,
) -> None:
    """Write partitioned output, with one file per small partition and large ones split over tasks.

    ``finish`` is a final transformation applied after the shuffle and sort. If ``regroup`` is false,
    the shuffle is skipped and each task writes files for every partition it has rows for.
    """
    rebalanced_df = df.hint("rebalance", *partition_by) if regroup else df
    sorted_df = rebalanced_df.sortWithinPartitions(*partition_by, *sort_by)
    writer = (
        finish(sorted_df)
        .write.format(file_format)
        .partitionBy(*partition_by)
        .mode("append")
    )
    writer = writer.option(_ATTEMPT_SETTING, secrets.randbits(31))
    if overwrite:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    with overriding(df.sparkSession, _WRITE_SETTINGS):
        writer.options(**(options or {})).save(path)


def distinct_values(df: DataFrame, column: str) -> list:
    """Collect the distinct values of a low-cardinality column, such as dates or bucket numbers."""
    return [row[0] for row in df.select(column).distinct().collect()]


def isin_null_safe(column: str, values: Collection[date | int | str | None]) -> Column:
    """Build a null-safe IN predicate that supports partition pruning and Parquet pushdown."""
    # Parsing thousands of dates as one SQL list is much faster than building individual literals.
    days_sql = ", ".join(
        f"DATE '{value}'" for value in values if isinstance(value, date)
    )
    other_values = [value for value in values if isinstance(value, int | str)]
    predicate = (
        expr(f"`{column}` IN ({days_sql})")
        if days_sql
        else col(column).isin(other_values)
    )
    return predicate | col(column).isNull() if None in values else predicate


def folder_pattern(value: object) -> str:
    """Return a glob for a partition value's directory, regardless of how Spark escapes it."""
    return (
        NULL_PARTITION_VALUE
        if value is None
        else re.sub(r"[^A-Za-z0-9_-]+", "*", str(value))
    )


def _select_broadcastable_days(rows_per_day: Counter) -> set[date | None]:
    """The emptiest days, as many as hold at most ``MAX_BROADCAST_KEYS`` rows together."""
    days = sorted(rows_per_day, key=rows_per_day.get)
    running_totals = accumulate(rows_per_day[day] for day in days)
    return {
        day for day, total in zip(days, running_totals) if total <= MAX_BROADCAST_KEYS
    }


def _join_on_key_hash(
    stored_df: DataFrame,
    batch_df: DataFrame,
    key_cols: Sequence[str],
    how: str = "semi",
) -> DataFrame:
    key_hash = xxhash64(*key_cols)
    hashes = broadcast(batch_df.select(key_hash.alias("offered_hash")))
    return stored_df.join(hashes, key_hash == col("offered_hash"), how)


def prefilter_by_keys(
    df: DataFrame, batch_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Prefilter ``df`` with a broadcast semi-join on key hashes, if the batch is small enough."""
    return (
        _join_on_key_hash(df, batch_df, key_cols)
        if batch_df.count() <= MAX_BROADCAST_KEYS
        else df
    )


@dataclass(frozen=True)
class PartitionedTable:
    """A partitioned Parquet table with a declared schema.

    The first partition column has low cardinality (a calendar unit, index name or bucket number).
    Reads select its directories by name, so a job only lists the part of the table it needs.
    A ``max_rows_per_file`` of 0 means no limit. ``hex_columns`` contain hex-encoded hashes, which
    are converted to binary to halve their shuffle size.
    """

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    partition_by: Sequence[str]
    sort_by: Sequence[str] = ()
    max_rows_per_file: int = 0
    hex_columns: Sequence[str] = ()
    compression: str = "snappy"

    def _glob(self, patterns: Collection[str]) -> str:
        return f"{escape_glob(self.path)}/{self.partition_by[0]}={{{','.join(sorted(patterns))}}}"

    def exists(self) -> bool:
        """Return whether any partition has been written."""
        return glob_exists(self.spark, self._glob(["*"]))

    def read(
        self,
        patterns: Collection[str] = ("*",),
        *,
        with_files: bool = False,
        **options: str,
    ) -> DataFrame:
        """Read the top-level partitions matching the glob patterns; empty if none match.

        ``with_files`` adds the path and size of each row's source file.
        """
        file_schema = (
            {"file_path": "string", "file_size": "bigint"} if with_files else {}
        )
        if not patterns or not glob_exists(self.spark, self._glob(patterns)):
            return empty_frame(self.spark, {**self.columns, **file_schema})
        reader = self.spark.read.schema(
            to_ddl({**self.columns, _EMPTY_MARKER: "boolean"})
        )
        with limit_listing_parallelism(self.spark):
            df = reader.options(basePath=self.path, **options).parquet(
                self._glob(patterns)
            )
        metadata_cols = [f"_metadata.{name}" for name in file_schema]
        return df.filter(col(_EMPTY_MARKER).isNull()).select(
            *self.columns, *metadata_cols
        )

    def _read_around(self, df: DataFrame, column: str) -> tuple[DataFrame, Counter]:
        """Read the top-level partitions a batch affects, and count batch rows by ``column``."""
        partition_col = self.partition_by[0]
        partitions = set()
        counts = Counter()
        if self.exists():
            for partition, value, count in (
                df.groupBy(partition_col, column).count().collect()
            ):
                partitions.add(partition)
                counts[value] += count
        return (
            self.read(set(map(folder_pattern, partitions))).filter(
                isin_null_safe(partition_col, partitions)
            ),
            counts,
        )

    def read_near(self, df: DataFrame, date_col: str | None = None) -> DataFrame:
        """Read the top-level partitions ``df`` affects, optionally only for its ``date_col`` values.

        If files are sorted by date, Parquet statistics allow most of them to be skipped.
        """
        stored_df, days = self._read_around(df, date_col or self.partition_by[0])
        return (
            stored_df.filter(isin_null_safe(date_col, days)) if date_col else stored_df
        )

    def candidates(
        self, df: DataFrame, key_cols: Sequence[str], date_col: str
    ) -> DataFrame:
        """Return stored rows whose key may be in ``df``. The key must determine partition and date.

        A few late-arriving rows can span a whole year, so stored rows on the batch's low-volume
        dates are prefiltered against broadcast key hashes. High-volume dates are returned in full.
        """
        stored_df, rows_per_day = self._read_around(df, date_col)
        small_days = _select_broadcastable_days(rows_per_day)
        is_small_day = isin_null_safe(date_col, small_days)
        filtered_df = _join_on_key_hash(
            stored_df.filter(is_small_day), df.filter(is_small_day), key_cols
        )
        return stored_df.filter(
            isin_null_safe(date_col, rows_per_day.keys() - small_days)
        ).union(filtered_df)

    def candidate_keys(
        self, df: DataFrame, key_cols: Sequence[str], date_col: str
    ) -> DataFrame:
        """Return the key columns of ``candidates``."""
        return self.candidates(df, key_cols, date_col).select(*key_cols)

    def partitions_of(self, df: DataFrame) -> DataFrame:
        """Return the distinct partition values in ``df``."""
        return df.select(*self.partition_by).distinct()

    def read_partitions(self, partitions: DataFrame) -> DataFrame:
        """Read only the given partitions, matching on all partition columns."""
        stored_df = self.read_near(partitions)
        if len(self.partition_by) == 1:
            return stored_df
        return join_null_safe(stored_df, partitions, self.partition_by, "semi")

    def _declared(self, df: DataFrame) -> DataFrame:
        return df.select(*[name for name in self.columns if name in df.columns])

    def _write(self, df: DataFrame, *, overwrite: bool, regroup: bool = True) -> None:
        hash_cols = [name for name in self.hex_columns if name in df.columns]
        options = {
            "compression": self.compression,
            "maxRecordsPerFile": str(self.max_rows_per_file),
        }
        write_partitions(
            df.withColumns({name: unhex(name) for name in hash_cols}),
            self.path,
            self.partition_by,
            overwrite=overwrite,
            sort_by=self.sort_by,
            options=options,
            finish=lambda df: df.withColumns(
                {name: lower(F.hex(name)) for name in hash_cols}
            ),
            regroup=regroup,
        )

    def _publish(self, staging_dir: str, *, regroup: bool) -> None:
        """Overwrite partitions with the rows in a staging directory."""
        staged_df = self.spark.read.parquet(f"{escape_glob(staging_dir)}/rows")
        is_placeholder = col(_EMPTY_MARKER).isNotNull()
        nonempty_partitions = self.partitions_of(staged_df.filter(~is_placeholder))
        placeholders = join_null_safe(
            staged_df.filter(is_placeholder),
            nonempty_partitions,
            self.partition_by,
            "anti",
        )
        output_df = staged_df.filter(~is_placeholder).union(placeholders)
        if regroup:
            self._write(output_df, overwrite=True)
        else:
            with overriding(self.spark, _SMALL_SPLIT_SETTINGS):
                self._write(output_df, overwrite=True, regroup=False)
        write_text_file(self.spark, f"{self.path}/_pending", "")

    def recover(self) -> None:
        """Complete the staged overwrite recorded in ``_pending``, if any."""
        if staging_name := read_text_file(self.spark, f"{self.path}/_pending"):
            self._publish(f"{self.path}/_staged/{staging_name}", regroup=True)

    def append(self, df: DataFrame) -> None:
        """Append rows. Declared columns missing from ``df`` are read back as null."""
        self.recover()
        self._write(self._declared(df), overwrite=False)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions in ``df`` without staging; a rerun must be able to rebuild it."""
        self.recover()
        # An overwrite commits one partition at a time, so an append is faster for a new table.
        self._write(self._declared(df), overwrite=self.exists())

    def replace_partitions(
        self, partitions: DataFrame, df: DataFrame, *, regroup: bool = True
    ) -> None:
        """Overwrite the partitions in ``df`` via staging, and empty the remaining ``partitions``.

        Disable ``regroup`` to skip the shuffle when rows are already clustered by partition.
        """
        if not self.exists():
            self.append(df)
            return
        self.recover()
        placeholders = partitions.withColumn(_EMPTY_MARKER, lit(True))
        staged_df = self._declared(df).unionByName(
            placeholders, allowMissingColumns=True
        )
        with working_folder(self.spark, f"{self.path}/_staged") as staging_dir:
            staged_df.write.options(**_STAGING_WRITE_OPTIONS).parquet(
                f"{staging_dir}/rows"
            )
            write_text_file(
                self.spark, f"{self.path}/_pending", staging_dir.rpartition("/")[2]
            )
            self._publish(staging_dir, regroup=regroup)

    def insert_missing(
        self, df: DataFrame, key_cols: Sequence[str], date_col: str
    ) -> None:
        """Insert rows with new keys. The key must determine the partition and ``date_col``.

        If the table exists, ``df`` is evaluated three times; cache it if it is expensive to compute.
        """
        self.recover()
        if self.exists():
            df = join_null_safe(
                df, self.candidate_keys(df, key_cols, date_col), key_cols, "anti"
            )
        self._write(self._declared(df), overwrite=False)

    def upsert(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Insert or replace rows by key. The key must determine the partition."""
        self.recover()
        partitions = self.partitions_of(df)
        retained_df = join_null_safe(
            self.read_partitions(partitions), df.select(*key_cols), key_cols, "anti"
        )
        self.replace_partitions(
            partitions,
            retained_df.unionByName(df, allowMissingColumns=True),
            regroup=partitions.count() > _FEW_PARTITIONS,
        )

    def remove(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Delete rows whose keys appear in ``df`` by rewriting the affected partitions.

        If the key hashes are small enough to broadcast, only stored rows with a matching hash are
        joined on the full key. All other rows are rewritten without a shuffle.
        """
        self.recover()
        if not self.exists() or not (n_keys := df.count()):
            return
        keys = df.select(*[col(name).cast(self.columns[name]) for name in key_cols])
        partitions = self.partitions_of(df)
        stored_df = self.read_partitions(partitions)

        def anti_join_keys(candidates_df: DataFrame) -> DataFrame:
            return join_null_safe(
                candidates_df, never_broadcast(keys), key_cols, "anti"
            )

        if n_keys > MAX_BROADCAST_KEYS:
            self.replace_partitions(partitions, anti_join_keys(stored_df))
        else:
            retained_df = _join_on_key_hash(stored_df, keys, key_cols, "anti").union(
                anti_join_keys(_join_on_key_hash(stored_df, keys, key_cols))
            )
            self.replace_partitions(partitions, retained_df, regroup=False)
