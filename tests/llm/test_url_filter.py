"""Tests for URL filter rules and n-gram models. All hosts are fictitious."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from probelake.llm.url_filter import (
    SITE_RULES,
    Rule,
    apply_rules,
    filter_urls,
    compute_ngram_log_ratios,
)
from probelake.runtime import literal_frame
from tests.comparing import to_multiset, collect_rows
from tests.llm.corpus import physical_plan

URL_RULE_CASES = {
    "https://M.Example.ORG/en/12?x=/#y": (
        "m.example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    "https://example.org/es/": ("example.org", "/es/", "example.org/es/", "block"),
    "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "https://example.org/ES/\n": ("example.org", "/ES/\n", "org/", "allow"),
    "://com/fr/a://b": ("com", "/fr/a://b", "com/fr/", "allow"),
    "https://example.org?/": ("example.org", "", None, None),
    "https://Ä.com:80/de/": ("Ä.com:80", "/de/", None, None),
    "example.org/es/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def make_pages(spark, urls, **extra_columns):
    rows = [(page_id, url, *extra_columns.values()) for page_id, url in enumerate(urls)]
    schema = {"page_id": "long", **dict.fromkeys(["url", *extra_columns], "string")}
    return literal_frame(spark, rows, schema)


def test_applies_longest_matching_rule(spark):
    result_df = apply_rules(make_pages(spark, URL_RULE_CASES), SITE_RULES)
    assert {
        url: tuple(rest) for _, url, *rest in collect_rows(result_df)
    } == URL_RULE_CASES


def fit_smoothed_model(addresses: list[str], order: int):
    counts_by_context = defaultdict(Counter)
    for address in addresses:
        padded = "\x02" * order + address + "\x03"
        for i in range(order, len(padded)):
            for length in range(order + 1):
                counts_by_context[padded[i - length : i]][padded[i]] += 1

    def probability(ngram: str) -> float:
        if not ngram:
            return 1 / 256
        counts = counts_by_context[ngram[:-1]]
        backoff_prob = probability(ngram[1:])
        if counts.total() < 2:
            return backoff_prob
        return (counts[ngram[-1]] + len(counts) * backoff_prob) / (
            counts.total() + len(counts)
        )

    return probability


def test_log_ratios_match_reference_models(spark):
    rng = random.Random(1)
    rows = [
        (
            "".join(rng.choices("ab/é😀", k=rng.randrange(9))),
            rng.choice(["allow", "block", None]),
        )
        for _ in range(80)
    ]
    allow_model, block_model = (
        fit_smoothed_model([address for address, label in rows if label == verdict], 2)
        for verdict in ("allow", "block")
    )
    addresses_df = literal_frame(spark, rows, {"address": "string", "label": "string"})
    padded = [f"\x02\x02{address}\x03" for address, _ in rows]
    ngrams = {text[i : i + 3] for text in padded for i in range(len(text) - 2)}
    expected = {
        ngram: math.log(allow_model(ngram) / block_model(ngram)) for ngram in ngrams
    }
    assert dict(
        collect_rows(compute_ngram_log_ratios(addresses_df, order=2))
    ) == pytest.approx(expected)


def test_model_classifies_unmatched_urls_with_and_without_broadcast(spark):
    rng = random.Random(2)
    words = {
        "allow": ["library", "museum", "school"],
        "block": ["casino", "jackpot", "pills"],
    }

    def make_url(verdict: str, domain: str) -> str:
        name = "-".join(rng.choices(words[verdict], k=2))
        return f"http://{name}{rng.randrange(999)}.{domain}/{rng.randrange(999)}"

    rules = [Rule("allow", "a.example", "/"), Rule("block", "b.example", "/")]
    unmatched_urls = {
        make_url(verdict, "c.example"): verdict for verdict in [*words] * 20
    }
    pages_df = make_pages(
        spark,
        [*(make_url(rule.verdict, rule.host) for rule in rules * 100), *unmatched_urls],
    )
    classified_df = filter_urls(pages_df, rules)
    assert (
        dict(collect_rows(classified_df.where("rule IS NULL").select("url", "verdict")))
        == unmatched_urls
    )
    assert to_multiset(
        filter_urls(pages_df, rules, max_broadcast_grams=0)
    ) == to_multiset(classified_df)


def test_classifies_edge_case_urls_without_python_udfs(spark, stored_plans):
    urls = [*URL_RULE_CASES, *URL_RULE_CASES, "http://long.example/" + "é/" * 20_000]
    conflicting_columns = dict.fromkeys(
        ["verdict", "Host", "log_ratio", "address", "gram"], "clash"
    )
    classified_df = filter_urls(
        make_pages(spark, urls, **conflicting_columns), SITE_RULES
    )
    assert to_multiset(classified_df.select("url", "address")) == to_multiset(
        (url, "clash") for url in urls
    )
    verdicts = set(collect_rows(classified_df.select("url", "verdict")))
    assert len(verdicts) == len(set(urls))
    for url, (host, *_, verdict) in URL_RULE_CASES.items():
        if verdict or not host:
            assert (url, verdict or "block") in verdicts
    assert not re.search(
        "Python|Arrow|Pandas", "".join([*stored_plans, physical_plan(classified_df)])
    )


def test_defaults_to_allow_without_training_urls(spark):
    classified_df = filter_urls(make_pages(spark, ["http://a.example/"]), [])
    assert collect_rows(classified_df.select("allow_probability", "verdict")) == [
        (0.5, "allow")
    ]
    assert filter_urls(make_pages(spark, []), SITE_RULES).isEmpty()
