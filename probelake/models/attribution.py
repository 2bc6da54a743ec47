"""Root cause attribution for bursts of failures.

Four signals distinguish the causes: how the measurements failed, whether the app failed in other
countries on the same days, whether the country's other apps also failed, and the baseline
certificate rejection rate of the app's test in the median country that month.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    lag,
    lit,
    log,
    median,
    struct,
    try_divide,
    when,
)

from probelake.functions.blocking import (
    failure_class,
    flagged_class,
    is_blocked,
    is_mostly_blocked,
)
from probelake.functions.common import share_at_least, sum_columns
from probelake.operators.runs import assign_run_ids
from probelake.reports.series import SERIES_KEY, placed
from probelake.runtime import materialize
from probelake.sources.datasets import lake_rows

# A day is a worldwide failure if the app was down in this share of at least this many other
# countries. Tampering is not an outage: it is deliberate regardless of how many countries do it.
MIN_OTHER_COUNTRIES = 4
WORLDWIDE_SHARE = Fraction(4, 5)

# Minimum measurements of a country's other apps needed to assess its network health.
MIN_OTHER_APP_MEASUREMENTS = 3

# Minimum measurements in a month for a country to be included in the baseline.
MIN_MONTH_MEASUREMENTS = 10

# Certificate rejections are attributed to a faulty test if the median country's rate is at least
# this share, and the burst's log-likelihood ratio against that baseline is within this limit.
FAULTY_TEST_SHARE = 0.05
MAX_CHANCE_EVIDENCE = 10.0

# Matches network failures between probe and server, as opposed to errors in the test itself.
_NO_CONNECTION_PATTERN = (
    r"(?i)time ?out|refused|unreachable|eof|dropped|dns_server_failure"
)

_SYMPTOMS = ("tampering", "bad_certificate", "no_connection", "test_errors")


def _classify_symptom() -> Column:
    """Classify how a blocked measurement failed, returning null for other measurements.

    Without a failure message, only a DNS flag indicates tampering. Any other flag or a bare status
    only shows that the server was not reached, which also happens in an outage.
    """
    failure = col("failure")
    category = when(failure.isNull(), flagged_class()).otherwise(failure_class())
    return (
        when(~is_blocked(), None)
        .when(category.isin("dns", "tcp_reset"), "tampering")
        .when(category == "tls_mitm", "bad_certificate")
        .when(failure.isNull() | failure.rlike(_NO_CONNECTION_PATTERN), "no_connection")
        .otherwise("test_errors")
    )


def _daily_counts_with_peers(rows: DataFrame) -> DataFrame:
    """Aggregate daily counts per country and app, with totals for other countries and apps."""
    by_app = Window.partitionBy("application", "date")
    by_country = Window.partitionBy("country", "date")

    def sum_over_peers(count: Column, window: WindowSpec) -> Column:
        return F.sum(count).over(window) - count

    is_down = ((col("blocked") - col("tampering")) * 2 > col("measurements")).cast(
        "int"
    )
    return (
        placed(rows)
        .withColumn("symptom", _classify_symptom())
        .groupBy(*SERIES_KEY, "month", "date")
        .agg(
            F.count("*").alias("measurements"),
            F.count("symptom").alias("blocked"),
            *[count_if(col("symptom") == name).alias(name) for name in _SYMPTOMS],
        )
        .withColumn("bad", is_mostly_blocked())
        # Repartition by date so both windows share a single shuffle.
        .repartition("date")
        .withColumns(
            {
                "other_countries": sum_over_peers(lit(1), by_app),
                "other_countries_bad": sum_over_peers(col("bad").cast("int"), by_app),
                "other_countries_down": sum_over_peers(is_down, by_app),
                "other_apps": sum_over_peers(col("measurements"), by_country),
                "other_apps_cut_off": sum_over_peers(col("no_connection"), by_country),
            }
        )
        .withColumn(
            "worldwide",
            (col("other_countries") >= MIN_OTHER_COUNTRIES)
            & share_at_least(
                "other_countries_down", "other_countries", WORLDWIDE_SHARE
            ),
        )
    )


def _baseline_cert_rejection_rates(daily_counts: DataFrame) -> DataFrame:
    """Compute the median certificate rejection rate across countries, per app and month."""
    return (
        daily_counts.filter(~col("worldwide"))
        .groupBy(*SERIES_KEY, "month")
        .agg(*sum_columns("measurements", "bad_certificate"))
        .filter(col("measurements") >= MIN_MONTH_MEASUREMENTS)
        .groupBy("application", "month")
        .agg(
            median(col("bad_certificate") / col("measurements")).alias(
                "ordinary_share"
            ),
            F.count("*").alias("countries"),
        )
        .filter(col("countries") > MIN_OTHER_COUNTRIES)
    )


def _cert_rejections_within_baseline() -> Column:
    """Check whether a burst's certificate rejections are consistent with a globally faulty test."""
    total = col("measurements")
    rejected = col("bad_certificate")
    expected = col("ordinary_rejections")

    def llr_term(actual: Column, baseline: Column) -> Column:
        return when(actual > 0, actual * log(try_divide(actual, baseline))).otherwise(
            0.0
        )

    llr = llr_term(rejected, expected) + llr_term(total - rejected, total - expected)
    within_baseline = (rejected <= expected) | (llr <= MAX_CHANCE_EVIDENCE)
    return (expected >= total * FAULTY_TEST_SHARE) & within_baseline


def _classify_cause() -> Column:
    """Return a struct of a burst's ``cause``, ``reason`` text and ``support`` (a failure count)."""
    tampering, cert_errors, no_connection, errors = map(col, _SYMPTOMS)
    worldwide = col("worldwide")

    def is_majority(count: Column) -> Column:
        return count * 2 > col("blocked")

    def verdict(cause: str, reason: str, support: Column) -> Column:
        labels = lit(cause).alias("cause"), lit(reason).alias("reason")
        return struct(*labels, support.alias("support"))

    other_apps_reachable = (col("other_apps") >= MIN_OTHER_APP_MEASUREMENTS) & (
        col("other_apps_cut_off") * 4 < col("other_apps")
    )
    return (
        when(
            is_majority(errors),
            verdict("broken_test", "the test itself reports errors", errors),
        )
        .when(
            worldwide & is_majority(cert_errors),
            verdict("broken_test", "certificates are rejected everywhere", cert_errors),
        )
        .when(
            is_majority(cert_errors) & _cert_rejections_within_baseline(),
            verdict(
                "broken_test",
                "certificates are rejected as often elsewhere",
                cert_errors,
            ),
        )
        .when(
            worldwide & ~is_majority(tampering),
            verdict(
                "service_outage",
                "the app fails everywhere",
                no_connection + cert_errors,
            ),
        )
        .when(
            tampering + cert_errors >= no_connection,
            verdict(
                "deliberate_blocking",
                "traffic is tampered with",
                tampering + cert_errors,
            ),
        )
        .when(
            other_apps_reachable,
            verdict(
                "deliberate_blocking", "only this app cannot connect", no_connection
            ),
        )
        .otherwise(
            verdict("poor_network", "nothing singles this app out", no_connection)
        )
    )


def attribute_bursts(
    rows: DataFrame, min_blocked: int = 3, max_gap_days: int = 3
) -> DataFrame:
    """Return each burst (a run of mostly blocked days for one app and country) with its cause.

    The cause is 'deliberate_blocking', 'service_outage', 'poor_network' or 'broken_test'.
    ``confidence`` is the smoothed share of the burst's failures that support it. A worldwide
    failure during a local one is reported as a separate burst.
    """
    timeline = Window.partitionBy(*SERIES_KEY).orderBy("date")
    continues_run = (
        lag("bad").over(timeline)
        & (lag("worldwide").over(timeline) == col("worldwide"))
        & (datediff("date", lag("date").over(timeline)) <= max_gap_days)
    )
    peer_columns = (
        "other_countries",
        "other_countries_bad",
        "other_apps",
        "other_apps_cut_off",
    )
    daily_counts = materialize(_daily_counts_with_peers(rows), "days-in-context")
    return (
        assign_run_ids(daily_counts, timeline, continues_run)
        .filter("bad")
        .join(
            _baseline_cert_rejection_rates(daily_counts),
            ["application", "month"],
            "left",
        )
        .groupBy(*SERIES_KEY, "run", "worldwide")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            *sum_columns("measurements", "blocked", *_SYMPTOMS, *peer_columns),
            F.sum(col("measurements") * col("ordinary_share")).alias(
                "ordinary_rejections"
            ),
        )
        .filter(col("blocked") >= min_blocked)
        .withColumn("verdict", _classify_cause())
        .select(
            *SERIES_KEY,
            "start_date",
            "end_date",
            "verdict.cause",
            ((col("verdict.support") + 1) / (col("blocked") + 2)).alias("confidence"),
            "verdict.reason",
            "measurements",
            "blocked",
            *_SYMPTOMS,
            try_divide("other_countries_bad", "other_countries").alias(
                "failing_elsewhere"
            ),
            try_divide("other_apps_cut_off", "other_apps").alias("other_apps_cut_off"),
        )
    )


def incident_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate censorship from outages, poor networks and broken tests in a dataset's lake."""
    return attribute_bursts(lake_rows(spark, data_dir))
