"""Tests for quality rule evaluation, policies and ablations. Low-quality texts are synthetic."""

import re
from collections import Counter
from itertools import batched

import pytest

from probelake.llm import quality_rules
from probelake.llm.quality_rules import (
    RULES,
    STANDARD_POLICY,
    STRICT_POLICY,
    build_rule_mask,
)
from probelake.runtime import literal_frame
from tests.comparing import to_multiset, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    documents_table,
    physical_plan,
    generate_text,
    read_rows,
    write_corpus,
)

WORDS = generate_text(7, 100).split()
FAILING_TEXTS = {
    "too_short": " ".join(WORDS[:49]),
    "mostly_repeats": " ".join(WORDS[:74] + WORDS[:26]),
    "many_symbols": " ".join(WORDS) + "#" * 11,
    "few_letters": " ".join(f"{word}{n:09}" for n, word in enumerate(WORDS)),
    "mostly_capitals": " ".join(WORDS).upper(),
    "one_word_dominates": " or ".join(WORDS),
    "mostly_repeated_lines": " ".join(WORDS) + "\nMore." * 5,
    "short_words": " ".join("".join(WORDS)),
    "long_words": " ".join(word * 4 for word in WORDS),
    "some_repeats": " ".join(WORDS[:75] + WORDS[:25]),
    "some_repeated_lines": " ".join(WORDS) + "\nMore." * 2,
    "unfinished_lines": " etc\n".join(map(" ".join, batched(WORDS, 3))),
    "too_long": generate_text(8, 100_001),
}
BOUNDARY_TEXTS = [
    " ".join(WORDS[:50]),
    " ".join(WORDS[:75] + WORDS[:25]),
    " ".join(WORDS) + "#" * 10,
]


def reference_metrics(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_metrics_match_reference_implementation(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, *enumerate([*FAILING_TEXTS.values(), *BOUNDARY_TEXTS])]
    corpus_dir = write_corpus(tmp_path, documents=documents_table(rows))
    verdicts_df = quality_rules.quality_verdicts(spark, corpus_dir)
    assert to_multiset(verdicts_df.select(verdicts_df.columns[:7])) == to_multiset(
        (doc_id, *reference_metrics(text or "")) for doc_id, text in rows
    )
    assert verdicts_df.filter("base_failed AND kept").isEmpty()


def test_rules_set_failure_bits_and_policies_filter_by_mask(spark):
    texts = [*FAILING_TEXTS.values(), *BOUNDARY_TEXTS, None]
    docs_df = documents(spark, enumerate(texts), "measures failure_bits row kept")
    bits_by_text = dict(
        collect_rows(
            quality_rules.evaluate_rules(docs_df).select("text", "failure_bits")
        )
    )
    assert [
        rule
        for rule in RULES
        if not bits_by_text[FAILING_TEXTS[rule]] & build_rule_mask(rule)
    ] == []
    assert bits_by_text[None] == build_rule_mask("too_short")

    allowed_texts = [
        FAILING_TEXTS[rule]
        for rule in RULES
        if not STANDARD_POLICY.mask & build_rule_mask(rule)
    ]
    filtered_df = quality_rules.filter_by_policy(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df.select("text", "row")) == to_multiset(
        (t, "clash") for t in allowed_texts + BOUNDARY_TEXTS
    )
    assert not to_multiset(
        quality_rules.filter_by_policy(docs_df, STRICT_POLICY).select("text")
    ) & to_multiset(zip(allowed_texts))
    assert re.findall("ArrowEvalPython|Exchange", physical_plan(filtered_df)) == [
        "ArrowEvalPython"
    ]


@pytest.mark.parametrize(
    "patterns", [[], [0] * 5 + [1, 3, 3, 6, 512, 514, 1024, 4096 + 1024]]
)
def test_ablations_match_toggling_each_rule(spark, patterns):
    rule_results_df = literal_frame(
        spark, list(zip(patterns)), {"failure_bits": "long"}
    )
    report = {
        row.rule: row
        for row in quality_rules.compute_rule_ablations(rule_results_df).collect()
    }
    for rule in RULES:
        bit = build_rule_mask(rule)
        assert report[rule][1:5] == (
            bool(STANDARD_POLICY.mask & bit),
            sum(bool(bits & bit) for bits in patterns),
            sum(not bits & STANDARD_POLICY.mask for bits in patterns),
            sum(not bits & (STANDARD_POLICY.mask ^ bit) for bits in patterns),
        )
    assert report["many_symbols"].implied_bits == (
        build_rule_mask("mostly_repeats") if patterns else None
    )


def test_standard_policy_matches_sample_labels(spark, typical_dir):
    labels = dict(read_rows(typical_dir, "labels", "doc_id", "quality"))
    verdicts_df = quality_rules.quality_verdicts(spark, typical_dir).filter(
        "NOT base_failed"
    )
    correct = [
        labels[row.doc_id] == row.kept
        for row in verdicts_df.collect()
        if row.doc_id in labels
    ]
    assert sum(correct) >= 0.99 * len(correct)


def test_empty_input_returns_no_rule_results(spark):
    assert quality_rules.build_rule_results(documents(spark, [])).isEmpty()
