"""Reports on raw data not stored in the lake: endpoints, releases, misfiled lines, corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    datediff,
    explode,
    from_json,
    inline,
    lit,
    lower,
    sqrt,
    struct,
    try_divide,
    when,
)

from probelake.functions.blocking import is_blocked
from probelake.functions.common import merge_min_max, min_max, sum_columns
from probelake.functions.json_text import read_fields
from probelake.functions.times import month_start
from probelake.operators.joins import join_null_safe
from probelake.operators.normalize import line_hash, valid_measurements
from probelake.operators.versions import (
    MEASUREMENT_KEY,
    POSITION_COLUMNS,
    extract_versions,
)
from probelake.reports.series import SERIES_KEY, baseline_rate
from probelake.schema import DAY_PARTITION
from probelake.sources.datasets import app_lines
from probelake.sources.specs import APPS, APPS_BY_NAME

# JSON paths of a record's connection attempts array and of the fields in each attempt.
ATTEMPTS_FIELD = "test_keys.tcp_connect"
ATTEMPT_FIELDS = {"address": "ip", "port": "port", "attempt_failure": "status.failure"}

RELEASE_COLUMNS = ("software_name", "software_version")


def filtered_endpoints(lines: DataFrame, min_measurements: int = 5) -> DataFrame:
    """Count the measurements that failed to connect, per country, app, month and endpoint.

    An endpoint is ``singled_out`` if most connections to it fail while most to the app's other
    endpoints succeed. This indicates filtering by IP address rather than by hostname or protocol.
    """
    group_columns = [*SERIES_KEY, "month"]
    attempts = col("attempts")
    source_specs = [app.with_columns(attempts=ATTEMPTS_FIELD) for app in APPS]
    attempts_array = from_json(
        when(attempts.startswith("["), attempts), "array<string>"
    )
    # Deduplicate redelivered lines and connection retries so each line counts once per endpoint.
    connections_df = (
        valid_measurements(lines, source_specs)
        .select(
            "test_folder",
            line_hash(),
            *SERIES_KEY,
            month_start().alias("month"),
            attempts,
        )
        .withColumn("attempt", explode(attempts_array))
        .select("*", inline(read_fields("attempt", ATTEMPT_FIELDS)))
        .filter(col("address").isNotNull())
        .groupBy("test_folder", "line_hash", *group_columns, "address", "port")
        .agg(bool_and(col("attempt_failure").isNotNull()).alias("failed"))
    )
    endpoints_df = connections_df.groupBy(*group_columns, "address", "port").agg(
        count("*").alias("measurements"), count_if("failed").alias("failed")
    )
    # Spoofed DNS responses make the address count unbounded, so join totals instead of using a window.
    totals_df = endpoints_df.groupBy(*group_columns).agg(
        F.sum("measurements").alias("all_measurements"),
        F.sum("failed").alias("all_failed"),
    )
    others_rate = try_divide(
        col("all_failed") - col("failed"), col("all_measurements") - col("measurements")
    )
    is_targeted = (
        (col("measurements") >= min_measurements)
        & (col("failure_rate") > 0.5)
        & coalesce(col("others_rate") < 0.5, lit(False))
    )
    return (
        join_null_safe(endpoints_df, totals_df, group_columns)
        .withColumn("failure_rate", col("failed") / col("measurements"))
        .withColumn("others_rate", others_rate)
        .withColumn("singled_out", is_targeted)
        .drop("all_measurements", "all_failed")
    )


def release_comparison(lines: DataFrame) -> DataFrame:
    """Compare blocking per app and probe release with the baseline for its countries and months.

    A large absolute ``z_score`` means a release reports more or less blocking than other releases
    in the same countries, so its test may be faulty. Duplicate lines are counted once.
    """
    source_specs = [
        app.with_columns(**{name: name for name in RELEASE_COLUMNS}) for app in APPS
    ]
    expected_rate = baseline_rate(*SERIES_KEY, "month")
    residual = col("blocked") - col("expected_blocked")
    return (
        valid_measurements(lines, source_specs)
        .withColumn("blocked", is_blocked())
        .select(
            "test_folder", line_hash(), *SERIES_KEY, *RELEASE_COLUMNS, "date", "blocked"
        )
        .distinct()
        .groupBy(*SERIES_KEY, month_start().alias("month"), *RELEASE_COLUMNS)
        .agg(
            count("*").alias("measurements"),
            count_if("blocked").alias("blocked"),
            *min_max("date"),
        )
        .withColumn("expected_blocked", col("measurements") * expected_rate)
        .withColumn("variance", col("expected_blocked") * (1 - expected_rate))
        .groupBy("application", *RELEASE_COLUMNS)
        .agg(
            *merge_min_max("date"),
            *sum_columns("measurements", "blocked", "expected_blocked", "variance"),
        )
        .withColumn("z_score", try_divide(residual, sqrt("variance")))
        .drop("variance")
    )


def misfiled(lines: DataFrame) -> DataFrame:
    """Count valid lines stored in the wrong app's folder, per actual and expected folder.

    Ingestion parses these lines with the wrong schema, finds no result and treats them as
    successes. Reparsing them with the correct schema shows how many blocks were missed.
    """
    folder_by_app = create_map(
        *[
            lit(value)
            for name, app in APPS_BY_NAME.items()
            for value in (name, app.folder)
        ]
    )
    misfiled_df = (
        valid_measurements(lines)
        .select(
            col("test_folder").alias("found_in"),
            folder_by_app[lower("application")].alias("test_folder"),
            is_blocked().alias("blocked_as_filed"),
            "upload_day",
            "line",
        )
        .filter(col("test_folder") != col("found_in"))
    )
    return (
        valid_measurements(misfiled_df)
        .groupBy("found_in", col("test_folder").alias("belongs_in"))
        .agg(
            count("*").alias("lines"),
            count_if("blocked_as_filed").alias("blocked_as_filed"),
            count_if(is_blocked() & ~col("blocked_as_filed")).alias("hidden_blocks"),
            *min_max("upload_day"),
        )
    )


def corrections(lines: DataFrame) -> DataFrame:
    """Summarize measurement corrections per app and upload month of the latest version.

    A measurement is corrected if its latest version differs from its first. ``moved`` counts those
    that changed lake partition, and ``longest_wait_days`` shows how long results stay provisional.
    """
    version = struct(
        *POSITION_COLUMNS,
        line_hash(),
        is_blocked().alias("blocked"),
        struct(*DAY_PARTITION).alias("partition"),
    )
    first_version = col("first")
    last_version = col("last")
    return (
        extract_versions(lines)
        .select(*MEASUREMENT_KEY, version.alias("version"))
        .groupBy("measurement_id", "test_folder")
        .agg(F.min("version").alias("first"), F.max("version").alias("last"))
        .filter(first_version.line_hash != last_version.line_hash)
        .groupBy(
            "test_folder", month_start(last_version.upload_day).alias("upload_month")
        )
        .agg(
            count("*").alias("corrected"),
            count_if(~first_version.blocked & last_version.blocked).alias(
                "became_blocked"
            ),
            count_if(first_version.blocked & ~last_version.blocked).alias(
                "became_accessible"
            ),
            count_if(first_version.partition != last_version.partition).alias("moved"),
            F.max(datediff(last_version.upload_day, first_version.upload_day)).alias(
                "longest_wait_days"
            ),
        )
    )


def endpoint_blocking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the server endpoints that each country blocks, using a dataset's app lines."""
    return filtered_endpoints(app_lines(spark, data_dir))


def probe_release_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find probe releases that over- or underreport blocking in a dataset's app lines."""
    return release_comparison(app_lines(spark, data_dir))


def misfiled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a dataset's lines in the wrong app's folder and the blocks missed as a result."""
    return misfiled(app_lines(spark, data_dir))


def resubmission_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often corrections change a dataset's results and how late they arrive."""
    return corrections(app_lines(spark, data_dir))
