"""Boundary tests for report thresholds, using synthetic rows and hand-computed results."""

from datetime import date

from probelake.reports import incidents, mechanisms, networks, reachability
from tests.comparing import to_multiset, collect_rows
from tests.samples import blocked, make_dataframe, measurement


def test_drop_of_exactly_ten_percentage_points_is_sharp(spark):
    def make_month_rows(day: str, app: str, success_count: int) -> list[dict]:
        success_row = measurement(day, application=app)
        blocked_row = blocked(day, application=app)
        return [success_row] * success_count + [blocked_row] * (100 - success_count)

    # In floating point, 0.2 - 0.3 is slightly greater than -0.1.
    records = make_month_rows("2024-01-01", "exact", 30) + make_month_rows(
        "2024-05-01", "exact", 20
    )
    records += make_month_rows("2024-01-01", "short", 30) + make_month_rows(
        "2024-02-01", "short", 21
    )
    changes_df = reachability.monthly_changes(
        make_dataframe(spark, "lake_rows", records)
    )
    assert collect_rows(
        changes_df.filter("sharp_drop").select("application", "month")
    ) == [("exact", date(2024, 5, 1))]


def test_episode_groups_blocked_days_at_most_three_days_apart(spark):
    days = {"three": (1, 4), "four": (1, 5), "half clear between": (1, 2, 3)}
    records = [
        blocked(f"2024-03-0{day}", country=name) for name in days for day in days[name]
    ]
    records += [measurement("2024-03-02", country="half clear between")]
    records += [measurement("2025-01-01", country="three")]
    assert collect_rows(
        incidents.episodes(make_dataframe(spark, "lake_rows", records))
    ) == [
        (
            "three",
            "signal",
            date(2024, 3, 1),
            date(2024, 3, 4),
            2,
            2,
            2,
            date(2025, 1, 1),
        )
    ]


def test_blocking_on_exactly_80_percent_of_networks_is_nationwide(spark):
    records = [
        (blocked if state == "x" else measurement)(
            country=states, autonomous_system_number=f"AS{n}"
        )
        for states in ("xxxx.", "xxx.", "x.", "x", "..")
        for n, state in enumerate(states, 1)
    ]
    scopes_df = networks.scopes(make_dataframe(spark, "lake_rows", records))
    assert dict(collect_rows(scopes_df.select("country", "scope"))) == {
        "xxxx.": "nationwide",
        "xxx.": "several_networks",
        "x.": "single_network",
        "x": "undetermined",
    }


def test_failure_in_exactly_four_of_five_countries_is_an_outage(spark):
    records = [
        (blocked if state == "x" else measurement)(application=states, country=str(n))
        for states in ("xxxx.", "xxxx", "xxxx..")
        for n, state in enumerate(states)
    ]
    outages_df = incidents.outage_days(make_dataframe(spark, "lake_rows", records))
    assert collect_rows(outages_df) == [("xxxx.", date(2024, 3, 1), 5, 4, 0.8, 5, 4)]


def test_data_gap_requires_three_empty_days_and_28_rows_in_prior_14_days(spark):
    days = {
        "enough": [2, *[15] * 27, 19],
        "one too few": [*[15] * 27, 19],
        "one too early": [1, *[15] * 27, 19],
        "too short": [*[15] * 28, 18],
    }
    records = [
        measurement(f"2024-03-{day:02}", country=name)
        for name in days
        for day in days[name]
    ]
    assert collect_rows(
        incidents.silences(make_dataframe(spark, "lake_rows", records))
    ) == [("enough", date(2024, 3, 16), date(2024, 3, 18), 3, 28, 1)]


def test_peak_ties_resolve_to_earliest_year_and_month(spark):
    months = ["2022-01", "2022-02", "2023-05", "2023-05", "2024-01", "2024-01"]
    records = [measurement(f"{month}-09", dns_blocking="TRUE") for month in months]
    assert to_multiset(
        mechanisms.peaks(make_dataframe(spark, "lake_rows", records))
    ) == to_multiset([("signal", "dns", 6, 2022, 2, date(2023, 5, 1), 2)])
