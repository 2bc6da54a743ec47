"""Check query results against reference SQL on typical, edge-case and empty datasets."""

import pytest

from probelake.models import operator_graphs, rules
from probelake.models import results_sql as models_sql
from probelake.plans import (
    cataloging,
    catch_up,
    compaction,
    dashboard,
    index_upkeep,
    indexing,
    merging,
    purge,
    recovery,
    reloading,
    resubmissions,
    upgrade,
)
from probelake.plans import results_sql as plans_sql
from probelake.reports import (
    archive,
    blocking_sql,
    facets,
    failures,
    incidents,
    index,
    mechanisms,
    networks,
    probes,
    probes_sql,
    reachability,
    websites,
)
from probelake.streaming import board, catalog, ingest, monitor
from probelake.streaming import results_sql as streaming_sql
from tests.comparing import assert_matches_sql

# Queries grouped by the module that defines their reference SQL. Each SQL constant uses the
# query's name in uppercase.
QUERIES = {
    plans_sql: [
        cataloging.catalog_build,
        cataloging.catalog_refresh,
        catch_up.catalog_catch_up,
        merging.quarantine_lines,
        recovery.quarantine_recovery,
        merging.ingest_custom_source,
        resubmissions.resubmission_upsert,
        reloading.lake_partition_overwrite,
        dashboard.raw_to_dashboard,
        indexing.index_load,
        index_upkeep.index_reroute,
        index_upkeep.index_repair,
        purge.withdrawn_files_purge,
        upgrade.mapping_upgrade,
    ],
    probes_sql: [
        probes.endpoint_blocking,
        probes.probe_release_health,
        probes.misfiled_lines,
        probes.resubmission_changes,
        websites.website_blocking,
    ],
    blocking_sql: [
        failures.failure_classify,
        failures.failure_breakdown,
        failures.failure_signatures,
        failures.tls_interception_networks,
        failures.technique_shifts,
        reachability.accessibility_trend,
        reachability.accessibility_change,
        reachability.accessibility_before_after,
        reachability.platform_accessibility,
        reachability.network_balanced_accessibility,
        facets.country_heatmap,
        facets.country_month_heatmap,
        facets.facet_counts,
        facets.facet_rollup,
        mechanisms.blocking_mechanism_trend,
        mechanisms.blocking_peak,
        mechanisms.blocking_persistence,
        mechanisms.resolver_dns_blocking,
        incidents.blocking_episodes,
        incidents.blocking_rollout,
        incidents.blocking_spike_scores,
        incidents.global_outage_days,
        incidents.measurement_silences,
        networks.top_blocking_networks,
        networks.blocking_scope,
        networks.cross_app_blocking,
        networks.network_name_history,
    ],
    streaming_sql: [
        ingest.stream_ingest,
        catalog.stream_catalog,
        monitor.stream_hourly_blocking,
        monitor.stream_blocking_alerts,
        monitor.stream_blocking_sessions,
        board.stream_network_state,
    ],
    models_sql: [
        operator_graphs.operator_families,
        operator_graphs.resolver_dependence_rank,
        rules.blocking_rules,
    ],
}


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            query, getattr(sql_module, query.__name__.upper()), id=query.__name__
        )
        for sql_module, queries in QUERIES.items()
        for query in queries
    ],
)
def test_result_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_compaction_preserves_rows_and_writes_one_file_per_small_partition(
    spark, data_dir
):
    report = compaction.lake_compaction(spark, data_dir)
    assert_matches_sql(
        report.drop("files", "bytes"), plans_sql.COMPACTED_FOLDER_CONTENTS, data_dir
    )
    assert report.filter("files != 1 OR bytes <= 0").isEmpty()


def test_yearly_indexes_contain_all_dated_rows_with_unique_ids(spark, data_dir):
    documents = indexing.index_load_by_year(spark, data_dir)
    assert_matches_sql(
        documents.drop("doc_id"), plans_sql.YEARLY_INDEX_CONTENTS, data_dir
    )
    assert documents.select("doc_id").dropna().distinct().count() == documents.count()


def test_bulk_export_contains_all_dated_rows(spark, data_dir):
    manifest = indexing.index_bulk_export(spark, data_dir)
    assert_matches_sql(
        manifest.drop("files", "bytes"), plans_sql.DOCUMENTS_PER_INDEX, data_dir
    )
