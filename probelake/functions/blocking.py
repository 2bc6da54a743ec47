"""Column expressions that detect blocking and classify failures by interference type."""

from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lower,
    trim,
    try_divide,
    when,
)

# Maps probe failure codes to the interference type they indicate.
FAILURE_CLASSES = {
    "dns_nxdomain_error": "dns",
    "connection_reset": "tcp_reset",
    "ssl_unknown_authority": "tls_mitm",
    "connection_refused": "throttle_or_ip_filter",
}
TIMEOUT_KEYWORD = "timeout"
TIMEOUT_CLASS = "throttle_or_ip_filter"

# Each mechanism has a flag column named <mechanism>_blocking.
MECHANISMS = ("dns", "tcp")

# For this app, the DNS flag actually indicates HTTP blocking.
HTTP_FLAG_APP = "telegram"

# Placeholder ASN that probes report when they cannot identify their network.
UNKNOWN_NETWORK = "AS0"


def _flag_matches(mechanism: str, *values: str) -> Column:
    # Matching against all case variants avoids allocating a lowercase copy of every value.
    case_variants = (
        "".join(chars)
        for value in values
        for chars in product(*zip(value, value.upper()))
    )
    return expr(
        f"coalesce({mechanism}_blocking IN ({', '.join(map(repr, case_variants))}), false)"
    )


def is_flag_set(mechanism: str) -> Column:
    """Check whether the mechanism's flag is 'true', ignoring case. Never null."""
    return _flag_matches(mechanism, "true")


def is_flag_tested(mechanism: str) -> Column:
    """Check whether the mechanism's flag is 'true' or 'false', ignoring case. Never null."""
    return _flag_matches(mechanism, "true", "false")


def is_blocked() -> Column:
    """Check whether a measurement has a failure, status 'blocked' or a flag set. Never null."""
    return (
        col("failure").isNotNull()
        | col("status").eqNullSafe("blocked")
        | is_flag_set("dns")
        | is_flag_set("tcp")
    )


def failure_class() -> Column:
    """Classify the failure by interference type: 'none' if null, 'other' if unrecognized."""
    failure = col("failure")
    label = when(failure.isNull(), "none")
    for code, class_name in FAILURE_CLASSES.items():
        label = label.when(failure == code, class_name)
    return label.when(failure.contains(TIMEOUT_KEYWORD), TIMEOUT_CLASS).otherwise(
        "other"
    )


def flagged_class() -> Column:
    """Return the interference type indicated by the blocking flags, or null if none is set."""
    is_http_flag = lower(trim("application")).eqNullSafe(HTTP_FLAG_APP)
    return (
        when(is_flag_set("dns") & ~is_http_flag, "dns")
        .when(is_flag_set("tcp"), TIMEOUT_CLASS)
        .when(is_flag_set("dns"), "http_filter")
    )


def has_network() -> Column:
    """Return a predicate that matches measurements with a known ASN."""
    return col("autonomous_system_number") != UNKNOWN_NETWORK


def blocking_counts() -> list[Column]:
    """Return the ``measurements`` and ``blocked`` count aggregates."""
    return [count("*").alias("measurements"), count_if(is_blocked()).alias("blocked")]


def mechanism_counts() -> list[Column]:
    """Return the ``dns_blocked`` and ``tcp_blocked`` count aggregates."""
    return [count_if(is_flag_set(name)).alias(f"{name}_blocked") for name in MECHANISMS]


def blocked_rate() -> Column:
    """Compute the blocked fraction from aggregated counts; null if there are no measurements."""
    return try_divide("blocked", "measurements")


def accessibility() -> Column:
    """Compute the unblocked fraction from aggregated counts; null if there are no measurements."""
    return try_divide(col("measurements") - col("blocked"), "measurements")


def is_mostly_blocked() -> Column:
    """Check whether more than half of an aggregated group's measurements were blocked."""
    return col("blocked") * 2 > col("measurements")
