"""Rule-based quality filtering that scans text once and evaluates policies as bitmasks.

The rule results table holds each document's text statistics and one failure bit per rule. A policy
is a versioned mask over those bits. Changing the policy or running ablations reads only that table.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_and,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)

from probelake.functions.common import sum_if
from probelake.llm import tables
from probelake.llm.text_stats import compute_text_stats


def _ratio_above(
    numerator: str, percent: int, denominator: str
) -> Callable[[Column], Column]:
    return lambda stats: 100 * stats[numerator] > percent * stats[denominator]


def _ratio_below(
    numerator: str, percent: int, denominator: str
) -> Callable[[Column], Column]:
    return lambda stats: 100 * stats[numerator] < percent * stats[denominator]


# Failure predicates in bit order. Add new rules at the end to keep stored results compatible.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_short": lambda stats: stats["n_words"] < 50,
    "mostly_repeats": _ratio_above("n_repeat_words", 50, "n_words"),
    "many_symbols": _ratio_above("n_symbols", 10, "n_words"),
    "few_letters": _ratio_below("n_letters", 60, "word_chars"),
    "mostly_capitals": _ratio_above("n_capitals", 60, "n_letters"),
    "one_word_dominates": _ratio_above("n_top_word", 30, "n_words"),
    "mostly_repeated_lines": _ratio_above("n_dup_lines", 50, "n_lines"),
    "short_words": _ratio_below("word_chars", 200, "n_words"),
    "long_words": _ratio_above("word_chars", 1500, "n_words"),
    "some_repeats": _ratio_above("n_repeat_words", 20, "n_words"),
    "some_repeated_lines": _ratio_above("n_dup_lines", 30, "n_lines"),
    "unfinished_lines": _ratio_above("n_unfinished_lines", 85, "n_lines"),
    "too_long": lambda stats: stats["n_words"] > 100_000,
}


def build_rule_mask(*rules: str) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


class Policy(NamedTuple):
    """The rules enforced for a version of the corpus. Published versions are immutable."""

    version: int
    mask: int

    def keeps(self) -> Column:
        """Return a predicate matching rows that pass every rule in this policy."""
        return col("failure_bits").bitwiseAND(self.mask) == 0


BASE_POLICY = Policy(1, build_rule_mask("too_short", "mostly_repeats"))
STANDARD_POLICY = Policy(
    2,
    BASE_POLICY.mask
    | build_rule_mask(
        "many_symbols", "few_letters", "mostly_capitals", "one_word_dominates"
    )
    | build_rule_mask("mostly_repeated_lines", "short_words", "long_words"),
)
STRICT_POLICY = Policy(
    3,
    STANDARD_POLICY.mask
    | build_rule_mask(
        "some_repeats", "some_repeated_lines", "unfinished_lines", "too_long"
    ),
)


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Add or replace the ``measures`` and ``failure_bits`` columns.

    Null and empty texts have all-zero statistics and fail only ``too_short``. Long texts are not
    truncated. A ratio exactly at a rule's threshold passes. Duplicate rows and null ids are
    preserved.
    """
    stats = col("measures")
    bits = sum(
        fails(stats).cast("long") * build_rule_mask(rule)
        for rule, fails in RULES.items()
    )
    return docs.withColumn("measures", compute_text_stats()).withColumn(
        "failure_bits", bits
    )


def build_rule_results(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``measures`` and ``failure_bits`` for storage, dropping the text."""
    return evaluate_rules(docs).select("doc_id", "measures", "failure_bits")


def apply_policy(results: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add ``policy_version`` and a ``kept`` flag for documents that pass the policy."""
    return results.withColumns(
        {"policy_version": lit(policy.version), "kept": policy.keeps()}
    )


def filter_by_policy(docs: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Return the rows that pass a policy, preserving the input schema. Requires no shuffle."""
    wrapped = docs.select("text", struct("*").alias("row"))
    return evaluate_rules(wrapped).filter(policy.keeps()).select("row.*")


def compute_rule_ablations(
    results: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Compute how toggling each rule individually would affect the documents a policy keeps.

    ``n_failed`` counts documents that fail the rule, and ``n_kept`` those that pass the policy.
    ``n_kept_if_switched`` is the pass count with the rule disabled if it is ``enforced``, or
    enabled otherwise. ``implied_bits`` marks the other rules that all of its failing documents also
    fail, which exposes redundant rules. The results are first aggregated to their few distinct bit
    patterns. Empty input yields zero counts.
    """
    bits = col("failure_bits")

    def count_docs(condition: Column) -> Column:
        return coalesce(sum_if(condition, "count"), lit(0))

    def summarize_rule(rule: str) -> Column:
        bit = build_rule_mask(rule)
        failed = bits.bitwiseAND(bit) != 0
        return struct(
            lit(rule).alias("rule"),
            lit(bool(policy.mask & bit)).alias("enforced"),
            count_docs(failed).alias("n_failed"),
            count_docs(policy.keeps()).alias("n_kept"),
            count_docs(bits.bitwiseAND(policy.mask ^ bit) == 0).alias(
                "n_kept_if_switched"
            ),
            bit_and(when(failed, bits.bitwiseXOR(bit))).alias("implied_bits"),
        )

    counts = results.groupBy("failure_bits").count()
    return counts.agg(array(*map(summarize_rule, RULES)).alias("rules")).select(
        inline("rules")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize rule results; return each document's main stats and standard policy outcome."""
    results = tables.stored(
        build_rule_results(tables.documents(spark, data_dir)), "quality-ledger"
    )
    stat_names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return apply_policy(results).select(
        "doc_id",
        *(f"measures.{name}" for name in stat_names),
        (~BASE_POLICY.keeps()).alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
    )
