"""Ingestion quality reports on duplicate, late, quarantined and missing raw lines.

Shuffles carry each line's SHA-256 hash instead of its text, and duplicates are combined map-side.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    lower,
    max_by,
    percentile_approx,
    sequence,
    struct,
    try_divide,
    unix_date,
    unix_seconds,
    when,
    year,
)

from probelake.functions.common import min_max, sum_if, sum_columns
from probelake.functions.times import month_start
from probelake.operators.joins import join_file_metadata, salted_lookup
from probelake.operators.normalize import (
    validate_lines,
    is_valid,
    line_hash,
    valid_measurements,
)
from probelake.runtime import materialize
from probelake.schema import DAY_PARTITION
from probelake.sources.datasets import app_lines, read_table

# Inclusive upper bound of each delay band, in days; longer delays are labeled 'older'.
DELAY_BANDS = {"future": -1, "same_day": 0, "next_day": 1, "week": 7, "month": 30}

DELAY_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Return the valid lines duplicated within a test folder, with each one's first source file."""
    return (
        validate_lines(lines)
        .filter(is_valid())
        .groupBy("test_folder", line_hash(), "object_key", "upload_day")
        .agg(count("*").alias("copies"))
        .groupBy("test_folder", "line_hash")
        .agg(
            lower(F.hex("line_hash")).alias("doc_id"),
            *sum_columns("copies"),
            count("*").alias("files"),
            *min_max("upload_day"),
            F.min("object_key").alias("first_object_key"),
        )
        .filter(col("copies") > 1)
        .drop("line_hash")
    )


def line_accounts(lines: DataFrame) -> DataFrame:
    """Count blank, quarantined, duplicate and loaded lines per upload day and app.

    Grouping sets count all lines per file and valid lines per hash in a single scan.
    """
    file_keys = ["test_folder", "object_key"]
    hash_keys = ["test_folder", "line_hash"]
    counts_df = (
        validate_lines(lines)
        .withColumn("line_hash", when(is_valid(), line_hash()))
        .groupingSets([file_keys, hash_keys], *file_keys, "line_hash")
        .agg(
            F.min("upload_day").alias("upload_day"),
            count("*").alias("lines"),
            count("reason").alias("quarantined"),
            count("start_time").alias("valid"),
        )
    )
    line_count, quarantined_count, valid_count = (
        sum_if(isnotnull("object_key"), name)
        for name in ("lines", "quarantined", "valid")
    )
    loaded_count = count("line_hash")
    return counts_df.groupBy("upload_day", "test_folder").agg(
        count("object_key").alias("files"),
        line_count.alias("lines"),
        (line_count - quarantined_count - valid_count).alias("blank"),
        quarantined_count.alias("quarantined"),
        (valid_count - loaded_count).alias("duplicates"),
        loaded_count.alias("loaded"),
    )


def unusual_days(
    lines: DataFrame,
    baseline_days: int = 14,
    factor: int = 3,
    min_difference: int = 10,
    as_of: date | None = None,
) -> DataFrame:
    """Detect anomalies in each app's daily counts of total, quarantined and duplicate lines.

    The expected line count is the mean over the preceding ``baseline_days``, counting days without
    uploads as zero. Expected quarantined and duplicate counts apply their baseline rates to the
    day's line count. A ``measure`` is reported if it deviates by at least ``factor`` times in
    either direction and by at least ``min_difference``. Each app's series extends to ``as_of``
    (default: the latest upload day across all apps), so that stopped uploads are detected.
    """
    measures = ["lines", "quarantined", "duplicates"]
    keys = ["upload_day", "test_folder"]
    app_window = Window.partitionBy("test_folder").orderBy(unix_date("upload_day"))
    baseline_window = app_window.rangeBetween(-baseline_days, -1)
    counts_df = materialize(line_accounts(lines), "line-accounts")
    end_date = lit(as_of or counts_df.agg(F.max("upload_day")).first()[0]).cast("date")
    fill_until = coalesce(date_sub(lead("upload_day").over(app_window), 1), end_date)
    has_uploads = col("day") == col("upload_day")
    gap_filled_df = (
        counts_df.filter(col("upload_day") <= end_date)
        .withColumn("until", fill_until)
        .withColumn("day", explode(sequence("upload_day", "until")))
        .withColumns(
            {name: when(has_uploads, col(name)).otherwise(0) for name in measures}
        )
        .withColumn("upload_day", col("day"))
    )

    def compare_to_baseline(name: str) -> Column:
        rate = try_divide(
            F.sum(name).over(baseline_window), F.sum("lines").over(baseline_window)
        )
        expected = (
            avg(name).over(baseline_window) if name == "lines" else rate * col("lines")
        )
        return struct(
            lit(name).alias("measure"),
            col(name).alias("observed"),
            expected.alias("expected"),
        )

    high = greatest("observed", "expected")
    low = least("observed", "expected")
    return (
        gap_filled_df.withColumn(
            "comparisons", array(*map(compare_to_baseline, measures))
        )
        .select(*keys, inline("comparisons"))
        .filter((high >= low * factor) & (high - low >= min_difference))
    )


def late_arrivals(lines: DataFrame) -> DataFrame:
    """Bin distinct lines by days from measurement to first upload, per app and upload month."""
    delay = col("delay")
    band = coalesce(
        *[when(delay <= max_days, name) for name, max_days in DELAY_BANDS.items()],
        lit("older"),
    )
    month_window = Window.partitionBy("test_folder", "upload_month")
    return (
        validate_lines(lines)
        .filter(is_valid())
        .groupBy("test_folder", line_hash(), "date")
        .agg(F.min("upload_day").alias("upload_day"))
        .withColumn("delay", datediff("upload_day", "date"))
        .groupBy(
            "test_folder",
            month_start("upload_day").alias("upload_month"),
            band.alias("delay_band"),
        )
        .agg(count("*").alias("measurements"), F.max(delay).alias("max_delay_days"))
        .withColumn(
            "share", col("measurements") / F.sum("measurements").over(month_window)
        )
    )


def overwrite_losses(lines: DataFrame) -> DataFrame:
    """Count the lines that overwrites would drop from each partition with multiple upload days.

    A line is retained if its latest upload falls on its partition's latest upload day. Grouping
    sets aggregate by hash to find each line's latest upload, and by day to count the upload days.
    """
    partition_cols = ["test_folder", *DAY_PARTITION]
    day_keys = [*partition_cols, "day"]
    hash_keys = [*partition_cols, "line_hash"]
    latest_uploads_df = (
        valid_measurements(lines)
        .select(
            *partition_cols, "upload_day", col("upload_day").alias("day"), line_hash()
        )
        .groupingSets([day_keys, hash_keys], *day_keys, "line_hash")
        .agg(F.max("upload_day").alias("upload_day"))
        .groupBy(*partition_cols, "upload_day")
        .agg(count("line_hash").alias("measurements"))
    )
    return (
        latest_uploads_df.groupBy(*partition_cols)
        .agg(
            count("*").alias("upload_days"),
            *min_max("upload_day"),
            *sum_columns("measurements"),
            max_by("measurements", "upload_day").alias("surviving"),
        )
        .filter(col("upload_days") > 1)
        .withColumn("lost", col("measurements") - col("surviving"))
    )


def upload_delays(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Estimate percentiles of the delay from measurement to file upload, in seconds."""
    delay = unix_seconds("last_modified") - unix_seconds("start_time")
    quantiles = percentile_approx(
        delay, list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        join_file_metadata(
            validate_lines(lines).filter(is_valid()), listing, ["object_key"], lines
        )
        .groupBy("test_folder", year("upload_day").alias("year"))
        .agg(
            count("*").alias("measurements"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ],
        )
    )


def unlisted_files(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Find uploaded files missing from the listing and count the lines listing-based loads miss.

    ``measurements`` counts a file's distinct valid lines, and ``missed`` counts those that do not
    appear in any listed file for the same app.
    """
    file_keys = ["object_key", "upload_day", "test_folder"]
    hash_keys = ["test_folder", "line_hash"]
    line_counts_df = (
        validate_lines(lines)
        .groupBy(*file_keys, when(is_valid(), line_hash()).alias("line_hash"))
        .agg(count("*").alias("lines"))
    )
    line_counts_df = materialize(line_counts_df, "lines-per-file")
    listed_df, unlisted_df = (
        salted_lookup(line_counts_df, listing, ["object_key"], ["line_hash"], how)
        for how in ("semi", "anti")
    )
    return (
        salted_lookup(
            unlisted_df,
            listed_df.groupBy(*hash_keys).count(),
            hash_keys,
            ["object_key"],
            "left",
        )
        .groupBy(*file_keys)
        .agg(
            *sum_columns("lines"),
            count("line_hash").alias("measurements"),
            (count("line_hash") - count("count")).alias("missed"),
        )
    )


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a dataset's duplicate measurements and the first source file of each."""
    return repeated_lines(app_lines(spark, data_dir))


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a dataset's line counts between the raw uploads and the lake."""
    return line_accounts(app_lines(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a dataset's arrival delays, which determine the lookback window for loads."""
    return late_arrivals(app_lines(spark, data_dir))


def overwrite_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the partitions of a dataset at risk of data loss from daily overwrites."""
    return overwrite_losses(app_lines(spark, data_dir))


def approx_upload_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a dataset's upload delay percentiles per app and year."""
    return upload_delays(
        app_lines(spark, data_dir), read_table(spark, data_dir, "object_listing")
    )


def unlisted_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report files missing from a dataset's object listing and the measurements backfills miss."""
    return unlisted_files(
        app_lines(spark, data_dir), read_table(spark, data_dir, "object_listing")
    )


def delivery_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with an anomalous upload volume, quarantine rate or duplicate rate in a dataset."""
    return unusual_days(app_lines(spark, data_dir))
