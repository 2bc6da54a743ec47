"""Detect incidents in the daily time series: blocking episodes, spikes, outages and data gaps."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    lag,
    last,
    lead,
    lit,
    sequence,
    sqrt,
    struct,
    unix_date,
    when,
)

from probelake.functions.blocking import blocking_counts, has_network, is_mostly_blocked
from probelake.functions.common import share_at_least, sum_columns
from probelake.operators.runs import assign_run_ids
from probelake.reports.series import SERIES_KEY, daily_series, placed
from probelake.runtime import materialize
from probelake.schema import NETWORK_COLUMN
from probelake.sources.datasets import lake_rows

# Dates outside the indexed years come from incorrect clocks.
INDEXED_DAYS = (date(2019, 1, 1), date(2025, 12, 31))

# A rollout is staggered if at least this share of the blocking networks started late.
STAGGERED_SHARE = Fraction(1, 3)

# Maximum gap between two blocked days over which a network is assumed to have kept blocking.
MAX_UNSEEN_DAYS = 28


def episodes(
    rows: DataFrame, max_gap_days: int = 3, min_bad_days: int = 2
) -> DataFrame:
    """Return runs of mostly blocked days per country and app, with each run's recovery date.

    Unmeasured days do not end an episode if its blocked days are at most ``max_gap_days`` apart.
    """
    return _find_episodes(daily_series(rows), max_gap_days, min_bad_days)


def _find_episodes(
    daily_df: DataFrame, max_gap_days: int, min_bad_days: int
) -> DataFrame:
    is_bad_day = col("bad")
    date_window = Window.partitionBy(*SERIES_KEY).orderBy("date")
    # In descending date order, the next unblocked date is a running minimum.
    reverse_window = Window.partitionBy(*SERIES_KEY).orderBy(desc("date"))
    next_clear = F.min(when(~is_bad_day, col("date"))).over(reverse_window)
    flagged_df = daily_df.withColumn("bad", is_mostly_blocked()).withColumn(
        "next_clear", next_clear
    )
    within_max_gap = datediff("date", lag("date").over(date_window)) <= max_gap_days
    return (
        assign_run_ids(
            flagged_df, date_window, lag(is_bad_day).over(date_window) & within_max_gap
        )
        .filter(is_bad_day)
        .groupBy(*SERIES_KEY, "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("bad_days"),
            *sum_columns("measurements", "blocked"),
            F.max("next_clear").alias("recovered_on"),
        )
        .filter(col("bad_days") >= min_bad_days)
        .drop("run")
    )


def _with_onsets(network_days_df: DataFrame) -> DataFrame:
    """Add to each blocked network-day its run's ``onset`` struct (first_bad, last_clear)."""
    date_window = Window.partitionBy(*SERIES_KEY, NETWORK_COLUMN).orderBy("date")
    is_bad_day = is_mostly_blocked()
    prev_is_bad = lag(is_bad_day).over(date_window)
    prev_date = lag("date").over(date_window)
    continues_run = prev_is_bad & (datediff("date", prev_date) <= MAX_UNSEEN_DAYS)
    last_clear = when(~prev_is_bad, prev_date).alias("last_clear")
    onset = struct(col("date").alias("first_bad"), last_clear)
    onsets_df = network_days_df.withColumn(
        "onset", when(is_bad_day & ~continues_run.eqNullSafe(True), onset)
    )
    return onsets_df.withColumn(
        "onset", when(is_bad_day, last("onset", ignorenulls=True).over(date_window))
    )


def rollouts(
    rows: DataFrame, max_gap_days: int = 3, min_bad_days: int = 2
) -> DataFrame:
    """Classify how each blocking episode rolled out across the country's networks.

    A network's onset falls between its last unblocked and first blocked day, and can precede the
    episode. The network is *late* if it was still unblocked after another had started, and otherwise
    *prompt* if those two days are at most ``max_gap_days`` apart. A simultaneous rollout suggests
    centralized filtering; a staggered one suggests an order implemented by each operator. The
    rollout is undetermined if only one network blocks or unclassified networks could change the result.
    """
    network_days_df = (
        placed(rows)
        .groupBy(*SERIES_KEY, "date", NETWORK_COLUMN)
        .agg(*blocking_counts())
    )
    network_days_df = materialize(network_days_df, "network-days")
    daily_df = network_days_df.groupBy(*SERIES_KEY, "date").agg(
        *sum_columns("measurements", "blocked")
    )
    episode_key = [*SERIES_KEY, "start_date", "end_date"]
    # Episodes within a series do not overlap, so each day joins to at most one episode.
    episode_days_df = _find_episodes(daily_df, max_gap_days, min_bad_days).select(
        *episode_key, explode(sequence("start_date", "end_date")).alias("date")
    )
    is_late = col("last_clear") >= col("first_onset")
    is_prompt = ~is_late & (datediff("first_bad", "last_clear") <= max_gap_days)
    rollout_type = (
        when(col("blocking_networks") < 2, "undetermined")
        .when(
            share_at_least("late_networks", "blocking_networks", STAGGERED_SHARE),
            "staggered",
        )
        .when(
            share_at_least("maybe_late", "blocking_networks", STAGGERED_SHARE),
            "undetermined",
        )
        .otherwise("simultaneous")
    )
    return (
        _with_onsets(network_days_df.filter(has_network()))
        .join(episode_days_df, [*SERIES_KEY, "date"])
        .groupBy(*episode_key, NETWORK_COLUMN)
        .agg(F.min("onset").alias("onset"))
        .select(*episode_key, "onset.*")
        .withColumn(
            "first_onset", F.min("first_bad").over(Window.partitionBy(*episode_key))
        )
        .groupBy(*episode_key, "first_onset")
        .agg(
            count("*").alias("networks"),
            count("first_bad").alias("blocking_networks"),
            count_if(is_prompt).alias("prompt_networks"),
            count_if(is_late).alias("late_networks"),
            F.max(when(is_late, datediff("first_bad", "first_onset"))).alias(
                "longest_lag_days"
            ),
        )
        .withColumn("maybe_late", col("blocking_networks") - col("prompt_networks"))
        .withColumn("rollout", rollout_type)
        .drop("maybe_late")
    )


def spike_scores(rows: DataFrame, baseline_days: int = 28) -> DataFrame:
    """Compute each day's blocking z-score against the smoothed rate of the preceding calendar days."""
    baseline_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(unix_date("date"))
        .rangeBetween(-baseline_days, -1)
    )
    total, blocked, baseline_total, baseline_blocked = (
        col(name).cast("decimal(16)")
        for name in (
            "measurements",
            "blocked",
            "baseline_measurements",
            "baseline_blocked",
        )
    )
    residual = blocked * (baseline_total + 2) - total * (baseline_blocked + 1)
    variance = (
        total.cast("double")
        * (baseline_blocked + 1).cast("double")
        * (baseline_total - baseline_blocked + 1).cast("double")
    )
    has_baseline = col("baseline_measurements") > 0
    expected_rate = (col("baseline_blocked") + 1) / (col("baseline_measurements") + 2)
    return (
        daily_series(rows)
        .withColumns(
            {
                f"baseline_{name}": coalesce(F.sum(name).over(baseline_window), lit(0))
                for name in ("measurements", "blocked")
            }
        )
        .withColumn("expected_rate", when(has_baseline, expected_rate))
        .withColumn(
            "z_score", when(has_baseline, residual.cast("double") / sqrt(variance))
        )
    )


def outage_days(
    rows: DataFrame, min_countries: int = 5, failing_share: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Return the days an app failed in nearly all countries, suggesting a server-side outage."""
    return (
        daily_series(rows)
        .groupBy("application", "date")
        .agg(
            count("*").alias("countries"),
            count_if(is_mostly_blocked()).alias("failing_countries"),
            (count_if(is_mostly_blocked()) / count("*")).alias("failing_share"),
            *sum_columns("measurements", "blocked"),
        )
        .filter(col("countries") >= min_countries)
        .filter(share_at_least("failing_countries", "countries", failing_share))
    )


def silences(
    rows: DataFrame,
    min_days: int = 3,
    lead_days: int = 14,
    min_lead_measurements: int = 28,
) -> DataFrame:
    """Return the date ranges in which a recently active country reported no measurements.

    ``measurements_elsewhere`` shows whether other countries kept reporting during the gap.
    """
    daily_df = (
        rows.filter(col("country").isNotNull() & col("date").between(*INDEXED_DAYS))
        .groupBy("country", "date")
        .agg(count("*").alias("measurements"))
    )
    date_window = Window.partitionBy("country").orderBy(unix_date("date"))
    lookback_window = date_window.rangeBetween(1 - lead_days, 0)
    gaps_df = (
        daily_df.withColumn("next_date", lead("date").over(date_window))
        .select(
            "country",
            date_add("date", 1).alias("silence_start"),
            date_sub("next_date", 1).alias("silence_end"),
            (datediff("next_date", "date") - 1).alias("silent_days"),
            F.sum("measurements").over(lookback_window).alias("measurements_before"),
        )
        .filter(col("silent_days") >= min_days)
        .filter(col("measurements_before") >= min_lead_measurements)
    )
    # Explode each gap into dates to turn the range join with the daily totals into an equi-join.
    return (
        gaps_df.withColumn("date", explode(sequence("silence_start", "silence_end")))
        .join(
            daily_df.groupBy("date").agg(*sum_columns("measurements")), "date", "left"
        )
        .groupBy(*gaps_df.columns)
        .agg(coalesce(F.sum("measurements"), lit(0)).alias("measurements_elsewhere"))
    )


def blocking_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the start, end and recovery dates of each blocking episode in a dataset's lake."""
    return episodes(lake_rows(spark, data_dir))


def blocking_spike_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily z-scores to detect blocking spikes in a dataset's lake."""
    return spike_scores(lake_rows(spark, data_dir))


def global_outage_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days in a dataset's lake on which an app was down rather than censored."""
    return outage_days(lake_rows(spark, data_dir))


def measurement_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely internet shutdowns: multi-day gaps for active countries in a dataset's lake."""
    return silences(lake_rows(spark, data_dir))


def blocking_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify blocking rollouts in a dataset's lake as simultaneous, staggered or undetermined."""
    return rollouts(lake_rows(spark, data_dir))
