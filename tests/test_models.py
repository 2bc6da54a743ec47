"""Model tests using brute-force references, held-out data and synthetic cases. All names are fictional."""

import json
import math
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lower, trim, when, year

from probelake.models import attribution, change_points, clusters, name_matching, risk
from probelake.sources.datasets import lake_rows
from probelake.sources.views_sql import COUNTS, LAKE
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    to_multiset,
    connect,
    list_data_files,
    collect_rows,
)
from tests.samples import blocked, make_dataframe, measurement

YEAR_2025 = date(2025, 1, 1), date(2025, 12, 31)
NON_NULL_PARTITION_FILTER = (
    "date IS NOT NULL AND country IS NOT NULL AND application IS NOT NULL"
)


def query_counts(data_dir: str, group_keys: str, condition: str) -> list[tuple]:
    with connect(data_dir) as connection:
        sql = f"SELECT {group_keys}, {COUNTS} FROM lake WHERE {condition} GROUP BY ALL ORDER BY ALL"
        return connection.sql(f"WITH {LAKE} {sql}").fetchall()


def segments_by_brute_force(months: list[tuple]) -> list[tuple]:
    def sum_counts(segment):
        return sum(month[1] for month in segment), sum(month[2] for month in segment)

    def log_likelihood(segment):
        n, n_blocked = sum_counts(segment)
        return sum(
            count * math.log(count / n) for count in (n_blocked, n - n_blocked) if count
        )

    gains = {
        split: log_likelihood(months[:split])
        + log_likelihood(months[split:])
        - log_likelihood(months)
        for split in range(1, len(months))
    }
    if (best_gain := max(gains.values(), default=0)) > 10:
        split = min(split for split, gain in gains.items() if gain >= best_gain - 1e-6)
        return segments_by_brute_force(months[:split]) + segments_by_brute_force(
            months[split:]
        )
    n, n_blocked = sum_counts(months)
    return [(months[0][0], months[-1][0], n, n_blocked, (n - n_blocked) / n)]


def test_change_points_match_brute_force(spark, data_dir):
    series = defaultdict(list)
    for country, application, *month in query_counts(
        data_dir, "country, application, month", NON_NULL_PARTITION_FILTER
    ):
        series[country, application].append(month)
    expected = [
        (*key, *segment)
        for key, months in series.items()
        for segment in segments_by_brute_force(months)
    ]
    assert_same_rows(
        collect_rows(change_points.accessibility_change_points(spark, data_dir)),
        expected,
    )


def test_temporary_blocking_produces_three_segments(spark):
    records = [
        measurement("2024-01-09"),
        measurement("2024-02-09"),
        blocked("2024-06-09"),
    ]
    lake_df = make_dataframe(
        spark, "lake_rows", [*records, measurement("2024-07-09")] * 40
    )
    segments_df = change_points.steady_periods(lake_df).orderBy("first_month")
    assert collect_rows(
        segments_df.select(F.month("first_month"), F.month("last_month"), "blocked")
    ) == [
        (1, 2, 0),
        (6, 6, 40),
        (7, 7, 0),
    ]


def within_cluster_sum_of_squares(profiles: np.ndarray, labels: np.ndarray) -> float:
    groups = [profiles[labels == label] for label in set(labels)]
    return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)


def test_country_clusters_are_converged_compact_and_deterministic(spark, data_dir):
    clusters_df = clusters.country_blocking_clusters(spark, data_dir)
    features_sql = ", ".join(
        f"count(*) FILTER (failure_class = '{failure_class}') / count(*) AS {name}"
        for name, failure_class in clusters.PROFILE_FEATURES.items()
    )
    sql = f"SELECT country, count(*) AS measurements, {features_sql} FROM lake WHERE country NOT NULL"
    profile_sql = f"WITH {LAKE} {sql} GROUP BY 1"
    assert_matches_sql(clusters_df.drop("cluster", "distance"), profile_sql, data_dir)
    repartitioned_df = lake_rows(spark, data_dir).repartition(5)
    assert to_multiset(clusters.technique_clusters(repartitioned_df)) == to_multiset(
        clusters_df
    )

    clusters_pdf = clusters_df.toPandas()
    profiles = clusters_pdf[list(clusters.PROFILE_FEATURES)].to_numpy()
    labels = clusters_pdf["cluster"].to_numpy()
    centroids = {label: profiles[labels == label].mean(axis=0) for label in set(labels)}
    assert set(labels) <= set(range(5))
    assert within_cluster_sum_of_squares(
        profiles, labels
    ) <= within_cluster_sum_of_squares(profiles, profiles.argmax(axis=1))
    for profile, label, distance in zip(profiles, labels, clusters_pdf["distance"]):
        distances = {
            cluster: np.linalg.norm(profile - centroid)
            for cluster, centroid in centroids.items()
        }
        assert distance == pytest.approx(distances[label], abs=1e-12)
        assert distance <= min(distances.values()) + 1e-12


def with_2025_all_failed(df):
    failure = when(year("date") >= 2025, "connection_reset").otherwise(col("failure"))
    return df.withColumn("failure", failure)


def test_scored_networks_have_correct_counts_and_valid_probabilities(spark, data_dir):
    scored_df = risk.blocking_risk_model(spark, data_dir)
    group_keys = "country, autonomous_system_number, application"
    assert to_multiset(scored_df.drop("risk")) == to_multiset(
        query_counts(data_dir, group_keys, "year = 2025")
    )
    assert all(
        0 < probability < 1 for (probability,) in collect_rows(scored_df.select("risk"))
    )


def test_risk_model_beats_per_app_baseline_on_held_out_rows(
    spark, typical_dir, tmp_path
):
    lake_df = lake_rows(spark, typical_dir)
    scored_df = risk.score_period(lake_df, *YEAR_2025, tmp_path / "model")
    scored_rows = collect_rows(
        scored_df.select("application", "measurements", "blocked", "risk")
    )
    history = query_counts(typical_dir, "application", "year < 2025")
    baseline_rates = {app: (n_blocked + 1) / (n + 2) for app, n, n_blocked in history}

    def log_loss(probabilities):
        pairs = zip(scored_rows, probabilities)
        total = sum(
            n_blocked * math.log(p) + (n - n_blocked) * math.log(1 - p)
            for (_, n, n_blocked, _), p in pairs
        )
        return -total / sum(row[1] for row in scored_rows)

    losses = {
        "model": log_loss(row[3] for row in scored_rows),
        "baseline": log_loss(baseline_rates.get(row[0], 0.5) for row in scored_rows),
    }
    assert losses["model"] < 0.95 * losses["baseline"]
    assert risk.RiskModel(spark, tmp_path / "model").log_losses(
        scored_df
    ) == pytest.approx(losses)
    (report_path,) = list_data_files(tmp_path / "model" / risk.EVALUATION_FOLDER)
    period = {"first_day": "2025-01-01", "last_day": "2025-12-31"}
    assert json.loads(report_path.read_text()) == pytest.approx({**period, **losses})

    leakage_check_df = risk.score_period(
        with_2025_all_failed(lake_df), *YEAR_2025, tmp_path / "other"
    )
    assert_same_rows(
        collect_rows(leakage_check_df.drop("blocked")),
        collect_rows(scored_df.drop("blocked")),
    )


def test_saved_model_falls_back_from_network_to_country_to_app(spark, tmp_path):
    history = [blocked("2024-12-01")] * 50 + [
        measurement("2024-12-01", country="QF")
    ] * 150
    risk.RiskModel.fit(
        make_dataframe(spark, "lake_rows", history),
        date(2025, 1, 1),
        tmp_path / "model",
    )
    overrides = [
        {},
        {"autonomous_system_number": "new"},
        {"country": "new"},
        {"application": "new"},
    ]
    records = [
        measurement(platform=str(i), **override) for i, override in enumerate(overrides)
    ]
    scored_df = risk.RiskModel(spark, tmp_path / "model").score(
        make_dataframe(spark, "lake_rows", records)
    )
    known, unseen_network, unseen_country, unseen_app = (
        row.risk for row in scored_df.orderBy("platform").collect()
    )
    assert 1 > known > unseen_network > 0.9
    assert (unseen_country, unseen_app) == (pytest.approx(0.25, abs=0.01), 0.5)


def test_each_series_with_history_has_three_forecasts_with_actuals(spark, data_dir):
    actuals = {
        row[:3]: row[3:]
        for row in query_counts(
            data_dir, "country, application, month", NON_NULL_PARTITION_FILTER
        )
    }
    expected = [
        (*key, n, (n - n_blocked) / n if n else None)
        for series in query_counts(
            data_dir,
            "country, application",
            f"{NON_NULL_PARTITION_FILTER} AND year < 2025",
        )
        for key in [(*series[:2], date(2025, month, 1)) for month in (1, 2, 3)]
        for n, n_blocked in [actuals.get(key, (0, 0))]
    ]
    result = collect_rows(risk.accessibility_forecast(spark, data_dir))
    assert_same_rows([row[:-1] for row in result], expected)
    assert all(0 <= row[-1] <= 1 for row in result)


def test_forecast_beats_per_app_baseline_on_held_out_months(spark, typical_dir):
    lake_df = lake_rows(spark, typical_dir)
    forecast_df = risk.forecast(lake_df, date(2025, 1, 1))
    history = query_counts(
        typical_dir, "application", f"{NON_NULL_PARTITION_FILTER} AND year < 2025"
    )
    baseline_rates = {app: 1 - n_blocked / n for app, n, n_blocked in history}
    observed = forecast_df.where("measurements > 0").collect()
    model_error = sum(
        row.measurements * (row.forecast - row.actual) ** 2 for row in observed
    )
    baseline_error = sum(
        row.measurements * (baseline_rates[row.application] - row.actual) ** 2
        for row in observed
    )
    assert model_error < 0.9 * baseline_error

    leakage_check_df = risk.forecast(with_2025_all_failed(lake_df), date(2025, 1, 1))
    assert_same_rows(
        collect_rows(leakage_check_df.drop("actual")),
        collect_rows(forecast_df.drop("actual")),
    )


def test_synthetic_incidents_are_attributed_to_expected_causes(spark):
    countries = ["XA", "XB", "XC", "XD", "XE", "XF"]
    apps = ["signal", "telegram"]
    incidents = [
        (range(1, 4), ["XA"], apps[:1], "dns_nxdomain_error", "deliberate_blocking"),
        (range(4, 5), countries, apps[:1], "generic_timeout_error", "service_outage"),
        (range(6, 8), ["XB"], apps, "network_unreachable", "poor_network"),
        (
            range(9, 10),
            ["XC"],
            apps[:1],
            "generic_timeout_error",
            "deliberate_blocking",
        ),
        (range(11, 12), countries, apps[1:], "ssl_unknown_authority", "broken_test"),
        (
            range(13, 14),
            ["XD"],
            apps[1:],
            "ssl_unknown_authority",
            "deliberate_blocking",
        ),
        (
            range(15, 16),
            ["XE"],
            apps[:1],
            "unknown_failure: bad test input",
            "broken_test",
        ),
        (range(16, 17), countries, apps[1:], "connection_reset", "deliberate_blocking"),
    ]
    failures, expected = {}, []
    for days, affected_countries, affected_apps, failure, cause in incidents:
        for country in affected_countries:
            for app in affected_apps:
                failures.update({(country, app, day): failure for day in days})
                start_date = date(2024, 3, days[0])
                end_date = date(2024, 3, days[-1])
                expected.append((country, app, start_date, end_date, cause))
    records = [
        measurement(
            f"2024-03-{day:02}",
            country=c,
            application=a,
            failure=failures.get((c, a, day)),
        )
        for c in countries
        for a in apps
        for day in range(1, 17)
    ]
    noise_records = [blocked("2024-05-01"), {}, *[blocked(country=None)] * 5]
    lake_df = make_dataframe(spark, "lake_rows", records * 4 + noise_records)
    bursts_df = attribution.attribute_bursts(lake_df)
    assert to_multiset(bursts_df.select(bursts_df.columns[:5])) == to_multiset(expected)


def test_global_flag_only_burst_is_outage_and_single_country_dns_flag_is_blocking(
    spark,
):
    countries = ["XA", "XB", "XC", "XD", "XE"]
    records = [
        measurement(country=country, tcp_blocking="true") for country in countries
    ]
    records += [
        measurement("2024-04-01", country=country, status="blocked")
        for country in countries
    ]
    records += [measurement("2024-05-01", dns_blocking="true")]
    bursts_df = attribution.attribute_bursts(
        make_dataframe(spark, "lake_rows", records * 3)
    )
    assert to_multiset(bursts_df.select("cause")) == {
        ("service_outage",): 10,
        ("deliberate_blocking",): 1,
    }


def test_global_error_rate_explains_small_bursts_but_not_large_ones(spark):
    def make_ssl_failure(day: str, country: str) -> dict:
        return measurement(day, country=country, failure="ssl_unknown_authority")

    records = [make_ssl_failure("2024-03-10", "XA")] * 3 + [
        make_ssl_failure("2024-03-20", "XB")
    ] * 30
    for country in ("XA", "XB", "XC", "XD", "XE"):
        records += [measurement(country=country)] * 16 + [
            make_ssl_failure("2024-03-01", country)
        ] * 4
    bursts_df = attribution.attribute_bursts(
        make_dataframe(spark, "lake_rows", records)
    )
    assert to_multiset(bursts_df.select("country", "cause")) == to_multiset(
        [("XA", "broken_test"), ("XB", "deliberate_blocking")]
    )


def test_each_burst_has_a_cause_and_symptom_counts_sum_to_blocked(spark, data_dir):
    for burst in attribution.incident_attribution(spark, data_dir).collect():
        symptom_total = (
            burst.tampering
            + burst.bad_certificate
            + burst.no_connection
            + burst.test_errors
        )
        assert symptom_total == burst.blocked > burst.measurements / 2
        assert burst.cause and 0 < burst.confidence < 1


def test_matches_name_variants_without_merging_similar_companies(spark):
    def make_record(name, network="AS1", resolver=None):
        return measurement(
            autonomous_system_number=network,
            telecommunication_company=name,
            resolver_network=resolver,
        )

    canonical = "Norvia Télécom"
    variants = ["NORVIA TÉLÉCOM ", "Norvia Te\u0301le\u0301com"]
    variants += ["Norvia-Telecom, S.A.", "ＮorviaTelecom"]
    typos = ["Norvia Telcom", "Norvai Telecom"]
    non_matches = ["Korvia Télécom", "Norvia Mobile", "Cable 101 Net", "Cable 102 Net"]
    non_matches += ["???", "!!!", "Ltd"]
    records = [
        *[make_record(canonical)] * 5,
        *[make_record(name, "AS2") for name in variants],
        make_record(typos[0], resolver=typos[1]),
        *[make_record(name, "AS3") for name in non_matches],
        *[make_record(name, "AS0") for name in (canonical, non_matches[0])],
        make_record(" ", resolver=""),
        {},
    ]
    matches_df = name_matching.match_names(make_dataframe(spark, "lake_rows", records))
    assert to_multiset(
        matches_df.select("name", "company", "matched_by")
    ) == to_multiset(
        [(name, name, "same") for name in (canonical, *non_matches)]
        + [(name, canonical, "form") for name in variants]
        + [(name, canonical, "slip") for name in typos]
    )


@pytest.mark.parametrize(("min_length", "companies"), [(8, 3), (0, 2)])
def test_fuzzy_matching_handles_very_long_names_and_respects_min_length(
    spark, min_length, companies
):
    long_name = "Norvia Telecom " * 5000
    names = [long_name, long_name.replace("v", "w", 1), "Korva", "Korvia"]
    records = [measurement(telecommunication_company=name) for name in names]
    matches_df = name_matching.match_names(
        make_dataframe(spark, "lake_rows", records), min_length
    )
    assert matches_df.select("company").distinct().count() == companies


def test_free_text_matching_allows_two_typos_without_merging_operators(spark):
    # The names and their typos are synthetic.
    canonical = "Norvia Telecom 24"
    other_operator = "Korvia Telekom 24"
    typos = ["pNorvia Tklecom 24", "Nrvia Telcom 24", "Norvai Telecmo 24"]
    non_matches = ["Nxrvia Txlecxm 24", "Norvia Telecom 35"]
    mentions = [
        (name, "AS1")
        for name in [canonical] * 5 + [*typos, *non_matches, other_operator]
    ]
    mentions += [(other_operator, "AS2")] * 3 + [("Norbia Tepecom 24", "AS3")]
    records = [
        measurement(telecommunication_company=name, autonomous_system_number=network)
        for name, network in mentions
    ]
    matches_df = name_matching.match_typed_names(
        make_dataframe(spark, "lake_rows", records)
    )
    assert to_multiset(matches_df.select("name", "company")) == to_multiset(
        [(name, canonical if name in typos else name) for name in dict(mentions)]
    )


def test_signup_name_matching_reduces_names_not_reported_by_probes(spark, typical_dir):
    name_key = name_matching.name_key
    reported_df = name_matching.operator_name_matching(spark, typical_dir).select(
        name_key(col("name"))
    )
    signup_matches_df = name_matching.signup_name_matching(spark, typical_dir)
    reported_keys = set(collect_rows(reported_df))

    def count_unmatched(column: str) -> int:
        mentions = collect_rows(
            signup_matches_df.select(name_key(col(column)), "as_operator")
        )
        return sum(count for name, count in mentions if (name,) not in reported_keys)

    assert count_unmatched("company") < 0.7 * count_unmatched("name")


def test_each_lake_name_resolves_to_exactly_one_company(spark, data_dir):
    sql = """
        SELECT name, count(*) FILTER (own) AS as_operator, count(*) FILTER (NOT own) AS as_resolver
        FROM (SELECT unnest([telecommunication_company, resolver_network]) AS name,
            unnest([true, false]) AS own FROM lake_rows)
        WHERE trim(name, ' ') <> '' GROUP BY name"""
    matches_df = name_matching.operator_name_matching(spark, data_dir)
    assert_matches_sql(
        matches_df.select("name", "as_operator", "as_resolver"), sql, data_dir
    )
    company_counts_df = matches_df.groupBy(lower(trim("name"))).agg(
        count_distinct("company").alias("n")
    )
    assert company_counts_df.where("n != 1").isEmpty()
