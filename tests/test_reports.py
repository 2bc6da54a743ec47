"""Tests for reports on small datasets with known results. All records are synthetic."""

from datetime import date

import pytest

from probelake.reports import (
    deliveries,
    failures,
    incidents,
    probes,
    reachability,
    websites,
)
from tests.comparing import to_multiset, collect_rows
from tests.samples import (
    blocked,
    failed_line,
    make_dataframe,
    key_of,
    line,
    lines_frame,
    listed,
    measurement,
    make_upload,
)

NOON = "2024-03-01 12:00:00"


def test_endpoint_is_flagged_only_when_other_endpoints_are_reachable(spark):
    def make_tcp_connect_line(
        country: str, report_id: int, *outcomes: str | None
    ) -> str:
        attempts = [
            {"ip": f"192.0.2.{i}", "port": 443, "status": {"failure": outcome}}
            for i, outcome in enumerate(outcomes)
        ]
        return line(
            probe_cc=country, report_id=report_id, test_keys={"tcp_connect": attempts}
        )

    raw_lines = [make_tcp_connect_line("XA", i, "timeout", None) for i in range(5)]
    raw_lines += [
        make_tcp_connect_line("XB", i, "timeout", "timeout") for i in range(5)
    ]
    raw_lines += [make_tcp_connect_line("XC", 0, "timeout", None)] * 5
    endpoints = probes.filtered_endpoints(
        lines_frame(spark, make_upload("2024-03-01", raw_lines))
    )
    assert endpoints.count() == 6
    assert collect_rows(
        endpoints.filter("singled_out").select("country", "address")
    ) == [("XA", "192.0.2.0")]


def test_release_comparison_distinguishes_faulty_release_from_country_blocking(spark):
    raw_lines = [
        make_line(NOON, probe_cc=country, software_version=version, report_id=report_id)
        for make_line, country, version in [
            (line, "XA", "sound"),
            (failed_line, "XA", "faulty"),
            (failed_line, "XB", "unlucky"),
        ]
        for report_id in range(16)
    ]
    releases = probes.release_comparison(
        lines_frame(spark, make_upload("2024-03-01", raw_lines))
    )
    assert to_multiset(
        releases.select("software_version", "expected_blocked", "z_score")
    ) == to_multiset(
        [("sound", 8.0, -4.0), ("faulty", 8.0, 4.0), ("unlucky", 16.0, None)]
    )


def test_misfiled_report_counts_blocks_hidden_by_wrong_app_folder(spark):
    raw_lines = [
        failed_line(NOON),
        line(test_name="Signal"),
        line(test_name="telegram"),
    ]
    report = probes.misfiled(
        lines_frame(spark, make_upload("2024-03-01", raw_lines, "telegram"))
    )
    assert collect_rows(report.select(report.columns[:5])) == [
        ("telegram", "signal", 2, 0, 1)
    ]


def test_correction_requires_latest_version_to_differ_from_first(spark):
    corrected, reverted, duplicated = (line(measurement_uid=uid) for uid in "abc")
    rows = make_upload("2024-03-01", [corrected, reverted, duplicated])
    rows += make_upload(
        "2024-03-04", [failed_line(NOON, measurement_uid=uid) for uid in "ab"]
    )
    rows += make_upload("2024-03-09", [reverted, duplicated])
    assert collect_rows(probes.corrections(lines_frame(spark, rows))) == [
        ("signal", date(2024, 3, 1), 1, 1, 0, 0, 3)
    ]


def test_unlisted_lines_count_as_lost_only_if_absent_from_listed_files(spark):
    listed_rows = make_upload("2024-03-01", [line()])
    unlisted_rows = make_upload(
        "2024-03-02", [line(), line(NOON), line(NOON), "", "null"]
    )
    listing = make_dataframe(spark, "object_listing", [listed(key_of(listed_rows[0]))])
    report = deliveries.unlisted_files(
        lines_frame(spark, listed_rows + unlisted_rows), listing
    )
    assert collect_rows(report) == [
        (key_of(unlisted_rows[0]), date(2024, 3, 2), "signal", 5, 2, 1)
    ]


def test_unusual_days_flags_missing_uploads_and_malformed_lines(spark):
    rows = make_upload("2024-03-05", ["null"] * 20)
    for day in (1, 2, 4):
        rows += make_upload(
            f"2024-03-0{day}", [line(report_id=[day, i]) for i in range(20)]
        )
    assert to_multiset(
        deliveries.unusual_days(lines_frame(spark, rows))
    ) == to_multiset(
        [
            (date(2024, 3, 3), "signal", "lines", 0, 20.0),
            (date(2024, 3, 5), "signal", "quarantined", 20, 0.0),
        ]
    )


def test_high_volume_network_does_not_dominate_balanced_accessibility(spark):
    records = [blocked()] * 98 + [
        measurement(autonomous_system_number=n) for n in ("AS2", "AS3")
    ]
    (month,) = reachability.balanced_by_network(
        make_dataframe(spark, "lake_rows", records)
    ).collect()
    assert (month.accessibility, month.balanced_accessibility) == pytest.approx(
        (0.02, 2 / 3)
    )
    assert month.effective_networks == pytest.approx(1.04, abs=0.01)


def test_unusual_days_flags_only_the_app_whose_uploads_stop(spark):
    def make_daily_upload(day: int, folder: str) -> list[dict]:
        return make_upload(
            f"2024-03-0{day}", [line(report_id=[day, n]) for n in range(30)], folder
        )

    rows = [
        row for day in (1, 2, 3) for row in make_daily_upload(day, "signal")
    ] + make_daily_upload(1, "telegram")
    expected = [(date(2024, 3, 2), "telegram", "lines", 0, 30.0)]
    lines_df = lines_frame(spark, rows)
    assert (
        collect_rows(deliveries.unusual_days(lines_df, as_of=date(2024, 3, 2)))
        == expected
    )
    assert to_multiset(deliveries.unusual_days(lines_df)) == to_multiset(
        [*expected, (date(2024, 3, 3), "telegram", "lines", 0, 15.0)]
    )


def test_rollout_is_classified_by_per_network_onset(spark):
    # One character per day of March: blocked (x), accessible (.) or unmeasured (space).
    timelines_by_country = {
        "spreading": [
            "..xxxxxxxxxxxx",
            ".....xxxxxxxxx",
            "........xxxxxx",
            "...........xxx",
        ],
        "at once": ["..xxxxx", "..xxxxx", ".  xxxx"],
        "unseen before": ["..xxxxx", "      x"],
        "long unseen": ["......xx", ".     xx"],
        "seen clear": ["x x", "x x", ". x"],
    }
    records = [
        (blocked if state == "x" else measurement)(
            f"2024-03-{day:02}", country=country, autonomous_system_number=f"AS{asn}"
        )
        for country, timelines in timelines_by_country.items()
        for asn, timeline in enumerate(timelines, 1)
        for day, state in enumerate(timeline, 1)
        if state != " "
    ]
    report = incidents.rollouts(make_dataframe(spark, "lake_rows", records))
    assert to_multiset(
        report.select("country", "rollout", "longest_lag_days")
    ) == to_multiset(
        [
            ("spreading", "staggered", 9),
            ("at once", "simultaneous", None),
            ("unseen before", "undetermined", None),
            ("long unseen", "undetermined", None),
            ("seen clear", "staggered", 2),
        ]
    )


def test_technique_change_is_detected_from_blocking_flags_alone(spark):
    records = [
        measurement(
            f"2024-0{month}-15", application=app, **{f"{flag}_blocking": "true"}
        )
        for app in ("facebook_messenger", "telegram")
        for month, flag in enumerate(["dns", "tcp"], start=1)
    ]
    changes = failures.technique_changes(
        make_dataframe(spark, "lake_rows", records * 5)
    )
    assert to_multiset(
        changes.select("application", "previous_technique", "technique")
    ) == to_multiset(
        [
            ("facebook_messenger", "dns", "throttle_or_ip_filter"),
            ("telegram", "http_filter", "throttle_or_ip_filter"),
        ]
    )


def test_site_is_locally_blocked_only_if_mostly_reachable_from_other_countries(spark):
    outcomes = {
        "a": {"XA": "x", "XB": "x."},
        "b": {"XA": "x", "XB": "xx."},
        "c": {"XA": "x"},
    }
    raw_lines = [
        line(
            probe_cc=country,
            input=f"https://{site.upper()}:8/{i}",
            test_keys={"page_status": "blocked" if state == "x" else "ok"},
        )
        for site, countries in outcomes.items()
        for country, states in countries.items()
        for i, state in enumerate(states)
    ]
    rows = make_upload(
        "2024-03-01",
        [*raw_lines, *raw_lines, line(input="no scheme")],
        "webconnectivity",
    )
    verdicts = websites.site_verdicts(lines_frame(spark, rows))
    assert to_multiset(
        verdicts.select("site", "country", "measurements", "verdict")
    ) == to_multiset(
        [
            ("a", "XA", 1, "blocked_here"),
            ("a", "XB", 2, "reachable"),
            ("b", "XA", 1, "failing_abroad_too"),
            ("b", "XB", 3, "failing_abroad_too"),
            ("c", "XA", 1, "undetermined"),
        ]
    )


def test_technique_change_is_detected_across_month_without_failures(spark):
    monthly_failures = [
        "connection_reset",
        "connection_reset",
        None,
        "dns_nxdomain_error",
        "eof_error",
    ]
    records = [
        measurement(f"2024-0{month}-15", failure=failure)
        for month, failure in enumerate(monthly_failures, start=1)
    ]
    changes = failures.technique_changes(
        make_dataframe(spark, "lake_rows", records * 5)
    )
    assert collect_rows(changes.drop("country", "application")) == [
        (date(2024, 4, 1), "dns", 5, 5, date(2024, 2, 1), "tcp_reset")
    ]
