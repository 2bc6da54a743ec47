"""Classify URLs by rule, falling back to the likelihood ratio of two character language models.

One Markov model is trained on the URLs that rules allow and another on those that rules block. Each
predicts a character from the longest sufficiently frequent context, interpolated with the shorter
contexts (Witten and Bell, "The zero-frequency problem", 1991). A URL's score is the difference
between its two per-character log-likelihoods. Held-out URLs calibrate that score into a
probability. Counting, smoothing and scoring all run in Spark SQL, so model size is not limited.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    crc32,
    explode,
    left,
    lit,
    log,
    md5,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    substring,
    translate,
    unhex,
    var_pop,
    when,
)

from probelake.llm import tables
from probelake.llm.columns import sigmoid, text_or_empty
from probelake.operators.joins import salted_lookup

ALLOW, BLOCK = VERDICTS = ("allow", "block")

MAX_ORDER = 4
MIN_CONTEXT_COUNT = 2
CALIBRATION_FOLDS = 5
# Each n-gram row is a few characters and a number, so this caps the broadcast at tens of megabytes.
MAX_BROADCAST_GRAMS = 500_000

_START, _END = "\x02", "\x03"
_UNSEEN_PROBABILITY = 1 / 256
# Log ratios are summed in fixed point with this unit, so the result is independent of row order.
_LOG_UNIT = 2.0**-24
_MIN_VARIANCE = 1e-6


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching ``path`` as a prefix."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


SITE_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, the longest matching ``rule`` and its ``verdict``.

    Ties go to the first rule listed. A null URL, or one without ``://``, has an empty host and
    path. If no rule matches, ``rule`` and ``verdict`` are null.
    """
    host, path = (
        regexp_extract(text_or_empty("url"), "://([^/?#]*)([^?#]*)", n) for n in (1, 2)
    )
    letters = "abcdefghijklmnopqrstuvwxyz"
    parsed = pages.withColumns(
        {"host": translate(host, letters.upper(), letters), "path": path}
    )

    def match_rule(rule: Rule) -> Column:
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        outcome = struct(
            lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        return when(host_matches & col("path").startswith(rule.path), outcome)

    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    best_match = coalesce(*map(match_rule, longest_first), no_match)
    return parsed.withColumns(
        {"rule": best_match["rule"], "verdict": best_match["verdict"]}
    )


def _explode_ngrams(urls: DataFrame, order: int) -> DataFrame:
    """Explode ``address`` into n-grams: each character with its ``order`` preceding characters."""
    other_columns = [name for name in urls.columns if name != "address"]
    # Split into an array first, since indexing into a UTF-8 string takes linear time.
    characters = split(concat(lit(_START * order), "address", lit(_END)), "")
    positions = sequence(lit(0), size("characters") - order - 1)
    ngram = concat(
        *(col("characters")[col("place") + offset] for offset in range(order + 1))
    )
    return (
        urls.select(*other_columns, characters.alias("characters"))
        .withColumn("place", explode(positions))
        .select(*other_columns, ngram.alias("gram"))
    )


def _smoothing_terms(
    counts: DataFrame, order: int, min_context_count: int
) -> DataFrame:
    """Compute both models' Witten-Bell terms for n-grams of every length.

    P = ``own`` + ``escape`` * P(lower-order n-gram).
    """
    suffixes = array(
        *(substring("gram", -length, length) for length in range(1, order + 2))
    )
    suffix_counts = (
        counts.withColumn("gram", explode(suffixes))
        .groupBy("gram")
        .agg(*(F.sum(verdict).alias(verdict) for verdict in VERDICTS))
    )
    # A context has one row per following character, so alphabet size bounds each window partition.
    context = Window.partitionBy(left("gram", F.length("gram") - 1))

    def compute_terms(verdict: str) -> Column:
        total = F.sum(verdict).over(context)
        n_types = count_if(col(verdict) > 0).over(context)
        mass = when(total >= max(min_context_count, 1), total + n_types)
        own = col(verdict) / mass
        escape = n_types / mass
        return struct(
            coalesce(own, lit(0.0)).alias("own"),
            coalesce(escape, lit(1.0)).alias("escape"),
        )

    return suffix_counts.withColumns(
        {verdict: compute_terms(verdict) for verdict in VERDICTS}
    )


def compute_ngram_log_ratios(
    urls: DataFrame, order: int = MAX_ORDER, min_context_count: int = MIN_CONTEXT_COUNT
) -> DataFrame:
    """Compute the allow-to-block ``log_ratio`` of the last character of each ``address`` n-gram.

    Each URL trains the model named by its ``label``. URLs with a null label train neither model.
    """
    counts = (
        _explode_ngrams(urls.select("address", "label"), order)
        .groupBy("gram")
        .agg(
            *(count_if(col("label") == verdict).alias(verdict) for verdict in VERDICTS)
        )
    )
    terms = tables.stored(
        _smoothing_terms(counts, order, min_context_count), "url-model-terms"
    )

    def interpolate(ngrams: DataFrame) -> DataFrame:
        probabilities = [
            col(v)["own"] + col(v)["escape"] * col(f"p_{v}") for v in VERDICTS
        ]
        return ngrams.select("gram", *probabilities).toDF("gram", "p_allow", "p_block")

    uniform = {f"p_{verdict}": lit(_UNSEEN_PROBABILITY) for verdict in VERDICTS}
    model = interpolate(terms.filter(F.length("gram") == 1).withColumns(uniform))
    for length in range(2, order + 2):
        # Joining one order at a time limits skew: alphabet size bounds the n-grams per join key.
        ngrams = terms.filter(F.length("gram") == length)
        ngrams = ngrams.withColumn("shorter", substring("gram", 2, length))
        model = interpolate(
            ngrams.join(model.withColumnRenamed("gram", "shorter"), "shorter")
        )
    return model.select("gram", log(col("p_allow") / col("p_block")).alias("log_ratio"))


def _mean_log_ratios(
    urls: DataFrame, ratios: DataFrame, order: int, max_broadcast_grams: int
) -> DataFrame:
    """Replace ``address`` with its mean per-character ``log_ratio``."""
    ngrams = _explode_ngrams(urls, order)
    if ratios.count() <= max_broadcast_grams:
        scored = ngrams.join(broadcast(ratios), "gram")
    else:
        scored = salted_lookup(ngrams, ratios, ["gram"], ["_address"])
    fixed_point_ratio = F.round(col("log_ratio") / _LOG_UNIT).cast("long")
    return scored.groupBy(*ngrams.drop("gram").columns).agg(
        (F.sum(fixed_point_ratio) * _LOG_UNIT / count("*")).alias("log_ratio")
    )


def _calibrate_scores(scores: DataFrame) -> Column:
    """Map ``log_ratio`` to the probability of ``allow``, calibrated on the ``held_out`` labels.

    Both classes are modeled as Gaussians with equal variance, so the log odds are linear in the
    score. If a class is missing or the score does not separate them, it is used as the log odds.
    """
    score = col("log_ratio")
    moments = scores.groupBy("held_out").agg(
        count("*").alias("n"),
        avg(score).alias("mean"),
        var_pop(score).alias("variance"),
    )
    by_label = {row["held_out"]: row for row in moments.collect()}
    allowed = by_label.get(ALLOW)
    blocked = by_label.get(BLOCK)
    if not allowed or not blocked or allowed.mean <= blocked.mean:
        return sigmoid(score)
    pooled = (allowed.n * allowed.variance + blocked.n * blocked.variance) / (
        allowed.n + blocked.n
    )
    slope = (allowed.mean - blocked.mean) / max(pooled, _MIN_VARIANCE)
    midpoint = (allowed.mean + blocked.mean) / 2
    return F.round(
        sigmoid(slope * (score - midpoint) + math.log(allowed.n / blocked.n)), 9
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    min_probability: float = 0.5,
    order: int = MAX_ORDER,
    max_broadcast_grams: int = MAX_BROADCAST_GRAMS,
) -> DataFrame:
    """Run ``apply_rules``, add ``log_ratio`` and ``allow_probability``, and fill null verdicts.

    The models score the full URL. A URL with no matching rule is allowed if its probability is at
    least ``min_probability``; without training URLs all probabilities are 0.5. Null URLs and URLs
    without a host cannot be fetched and are blocked. Duplicate URLs count once in training and get
    the same verdict. Existing columns with the same names as the added ones are overwritten.
    """
    url = text_or_empty("url")
    labeled = apply_rules(pages, rules).drop("log_ratio", "allow_probability")
    labeled = labeled.withColumn("_address", unhex(md5(url)))

    is_held_out = crc32("_address") % CALIBRATION_FOLDS == 0
    distinct_urls = labeled.select(
        "_address", url.alias("address"), "verdict"
    ).distinct()
    urls = tables.stored(
        distinct_urls.select(
            "_address",
            "address",
            when(~is_held_out, col("verdict")).alias("label"),
            when(is_held_out, col("verdict")).alias("held_out"),
        ),
        "url-addresses",
    )
    ratios = tables.stored(compute_ngram_log_ratios(urls, order), "url-model")
    scores = tables.stored(
        _mean_log_ratios(urls.drop("label"), ratios, order, max_broadcast_grams),
        "url-scores",
    )
    calibrated = scores.select(
        "_address", "log_ratio", _calibrate_scores(scores).alias("allow_probability")
    )

    model_allows = (col("host") != "") & (col("allow_probability") >= min_probability)
    verdict = coalesce("verdict", when(model_allows, ALLOW).otherwise(BLOCK))
    joined = salted_lookup(labeled, calibrated, ["_address"], ["page_id"])
    return joined.withColumn("verdict", verdict).drop("_address")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's URL verdict under ``SITE_RULES``, along with its model scores."""
    return filter_urls(
        tables.pages(spark, data_dir).select("page_id", "url"), SITE_RULES
    ).select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "allow_probability"
    )
