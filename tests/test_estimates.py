"""Tests that sketch-based estimates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from datetime import date

from pyspark.sql.functions import expr

from probelake.reports import blocking_sql, deliveries, facets, networks, operations_sql
from tests.comparing import connect, list_data_files, collect_rows
from tests.samples import blocked, make_dataframe


def run_exact_query(sql: str, data_dir: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def generate_lake_rows(spark, num_rows: int, **column_exprs):
    """Generate lake rows from SQL expressions over a sequential ``id`` column."""
    df = spark.range(num_rows).select(
        *[expr(sql).alias(name) for name, sql in column_exprs.items()]
    )
    return make_dataframe(spark, "lake_rows", []).unionByName(
        df, allowMissingColumns=True
    )


def test_network_counts_are_within_five_percent(spark, data_dir):
    exact = {
        row[:3]: row[3:]
        for row in run_exact_query(blocking_sql.EXACT_NETWORK_COVERAGE, data_dir)
    }
    estimates = collect_rows(networks.approx_network_coverage(spark, data_dir))
    assert len(estimates) == len(exact)
    for row in estimates:
        for estimate, count in zip(row[3:], exact[row[:3]]):
            assert abs(estimate - count) <= max(0.05 * count, 2)
            assert (estimate == 0) == (count == 0)


def test_stored_sketches_merge_across_refreshes_without_double_counting(
    spark, tmp_path
):
    def make_year_df(year, first_asn):
        return generate_lake_rows(
            spark,
            60_000,
            date=f"DATE '{year}-01-01'",
            country="'XA'",
            autonomous_system_number=f"concat('AS', id + {first_asn})",
        )

    networks.coverage(make_year_df(2023, 1), str(tmp_path))
    files_before = list_data_files(tmp_path)
    (total_row,) = collect_rows(
        networks.coverage(make_year_df(2024, 40_001), str(tmp_path)).filter(
            "level = 'all'"
        )
    )
    assert abs(total_row[3] - 100_000) < 5000
    assert total_row[4] == 0
    assert files_before < list_data_files(tmp_path)


def test_delay_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact = {
        row[:2]: row[2]
        for row in run_exact_query(operations_sql.EXACT_UPLOAD_DELAYS, data_dir)
    }
    estimates = collect_rows(deliveries.approx_upload_delay(spark, data_dir))
    assert len(estimates) == len(exact)
    for folder, year, count, *percentiles in estimates:
        delays = exact[folder, year]
        tolerance = 0.001 * count + 1
        assert count == len(delays)
        assert percentiles == sorted(percentiles)
        for quantile, delay in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = bisect_left(delays, delay) + 1
            max_rank = bisect_right(delays, delay)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_finds_all_frequent_values_with_counts_within_tolerance(spark, data_dir):
    exact = {
        row[:3]: row[3:]
        for row in run_exact_query(blocking_sql.EXACT_FACET_VALUES, data_dir)
    }
    estimates = {
        row[:3]: row[3:]
        for row in collect_rows(facets.approx_top_facet_values(spark, data_dir))
    }
    assert {
        key for key, (count, total) in exact.items() if count >= 0.01 * total
    } <= set(estimates)
    for key, (estimate, reported_total) in estimates.items():
        count, total = exact[key]
        assert reported_total == total
        assert count >= 0.005 * total
        assert abs(estimate - count) <= 0.0025 * total


def test_finds_one_percent_value_when_cardinality_exceeds_sketch_capacity(spark):
    failure_expr = "CASE WHEN id % 100 = 0 THEN '' WHEN id % 250 = 1 THEN 'rare' ELSE string(id) END"
    df = generate_lake_rows(
        spark, 400_000, application="'signal'", failure=failure_expr
    )
    df = df.union(
        make_dataframe(spark, "lake_rows", [blocked(application=None, date=date.min)])
    )
    ((_, facet, value, estimate, total),) = collect_rows(facets.frequent_values(df))
    assert (facet, value, total) == ("failure", "", 400_000)
    assert abs(estimate - 4000) <= 1000
