"""CLI command that runs a report or model on live tables or exports."""

from datetime import date

from pyspark.sql import DataFrame

from probelake.cli.options import Context, command
from probelake.models import (
    attribution,
    change_points,
    clusters,
    name_matching,
    operator_graphs,
    risk,
    rules,
)
from probelake.plans.backfill import get_files_in_date_range
from probelake.reports import (
    archive,
    deliveries,
    facets,
    failures,
    incidents,
    index,
    mechanisms,
    networks,
    probes,
    quality,
    reachability,
    websites,
)
from probelake.sources.datasets import read_table, uploaded_lines
from probelake.sources.specs import APPS, WEB_CONNECTIVITY

# Maps each raw-line input table to the sources it contains.
_SOURCES_BY_LINE_TABLE = {"raw_lines": APPS, "web_lines": [WEB_CONNECTIVITY]}

# Maps each report to its function and positional arguments (table names or CLI options).
REPORTS = {
    "catalog_day_coverage": (archive.day_coverage, "object_listing", "years"),
    "catalog_gaps": (archive.upload_gaps, "object_listing", "years"),
    "archive_storage_report": (archive.storage_report, "object_listing"),
    "duplicate_lines": (deliveries.repeated_lines, "raw_lines"),
    "ingest_reconciliation": (deliveries.line_accounts, "raw_lines"),
    "delivery_anomalies": (deliveries.unusual_days, "raw_lines"),
    "late_arrival_report": (deliveries.late_arrivals, "raw_lines"),
    "overwrite_loss_audit": (deliveries.overwrite_losses, "raw_lines"),
    "approx_upload_delay": (deliveries.upload_delays, "raw_lines", "object_listing"),
    "unlisted_uploads": (deliveries.unlisted_files, "raw_lines", "object_listing"),
    "misfiled_lines": (probes.misfiled, "raw_lines"),
    "resubmission_changes": (probes.corrections, "raw_lines"),
    "probe_release_health": (probes.release_comparison, "raw_lines"),
    "endpoint_blocking": (probes.filtered_endpoints, "raw_lines"),
    "website_blocking": (websites.site_verdicts, "web_lines"),
    "raw_field_census": (quality.field_census, "raw_lines"),
    "null_rates": (quality.column_fill, "lake_rows"),
    "lake_partition_profile": (quality.partition_profile, "lake_rows"),
    "index_stats": (index.index_statistics, "index_docs"),
    "lake_index_reconcile": (index.reconcile, "lake_rows", "index_docs"),
    "failure_classify": (failures.classify, "lake_rows"),
    "failure_breakdown": (failures.class_shares, "lake_rows"),
    "failure_signatures": (failures.signatures, "lake_rows"),
    "tls_interception_networks": (failures.intercepting_networks, "lake_rows"),
    "technique_shifts": (failures.technique_changes, "lake_rows"),
    "accessibility_trend": (reachability.monthly_accessibility, "lake_rows"),
    "accessibility_change": (reachability.monthly_changes, "lake_rows"),
    "accessibility_before_after": (
        reachability.before_and_after,
        "lake_rows",
        "last_day",
    ),
    "platform_accessibility": (reachability.platform_comparison, "lake_rows"),
    "network_balanced_accessibility": (reachability.balanced_by_network, "lake_rows"),
    "country_heatmap": (facets.world_map, "lake_rows", "countries"),
    "country_month_heatmap": (facets.country_months, "lake_rows"),
    "facet_counts": (facets.filter_counts, "lake_rows"),
    "facet_rollup": (facets.filter_totals, "lake_rows"),
    "approx_top_facet_values": (facets.frequent_values, "lake_rows"),
    "blocking_mechanism_trend": (mechanisms.monthly_mechanisms, "lake_rows"),
    "blocking_peak": (mechanisms.peaks, "lake_rows"),
    "blocking_persistence": (mechanisms.persistence, "lake_rows"),
    "resolver_dns_blocking": (mechanisms.dns_by_resolver, "lake_rows"),
    "blocking_episodes": (incidents.episodes, "lake_rows"),
    "blocking_rollout": (incidents.rollouts, "lake_rows"),
    "blocking_spike_scores": (incidents.spike_scores, "lake_rows"),
    "global_outage_days": (incidents.outage_days, "lake_rows"),
    "measurement_silences": (incidents.silences, "lake_rows"),
    "top_blocking_networks": (networks.worst_networks, "lake_rows"),
    "blocking_scope": (networks.scopes, "lake_rows"),
    "cross_app_blocking": (networks.apps_down_together, "lake_rows"),
    "network_name_history": (networks.name_history, "lake_rows"),
    "approx_network_coverage": (networks.coverage, "lake_rows", "state"),
    "operator_families": (operator_graphs.families, "lake_rows"),
    "resolver_dependence_rank": (operator_graphs.resolver_dependence, "lake_rows"),
    "operator_name_matching": (name_matching.match_names, "lake_rows"),
    "signup_name_matching": (name_matching.match_typed_names, "probe_signups"),
    "accessibility_change_points": (change_points.steady_periods, "lake_rows"),
    "blocking_rules": (rules.mine_rules, "lake_rows"),
    "country_blocking_clusters": (clusters.technique_clusters, "lake_rows"),
    "blocking_risk_model": (
        risk.score_period,
        "lake_rows",
        "first_day",
        "last_day",
        "state",
    ),
    "accessibility_forecast": (risk.forecast, "lake_rows", "first_day"),
    "incident_attribution": (attribution.attribute_bursts, "lake_rows"),
}


def _load_table(context: Context, name: str) -> DataFrame:
    options = context.options
    if name == "lake_rows" and options.lake:
        return context.lake().read()
    if name == "index_docs" and options.index:
        return context.index_folder().read()
    if name == "object_listing" and (options.bucket or options.listing):
        return context.listing()
    if name in _SOURCES_BY_LINE_TABLE and options.catalog:
        first_day = options.first_day or date(options.years[0], 1, 1)
        last_day = options.last_day or date(options.years[-1], 12, 31)
        files = get_files_in_date_range(
            context.catalog(), first_day, last_day, _SOURCES_BY_LINE_TABLE[name]
        )
        return context.archive.lines_of(files)
    if not options.data_dir:
        raise SystemExit(
            f"{options.name} reads {name}; give its location or --data-dir"
        )
    if name in _SOURCES_BY_LINE_TABLE:
        raw_lines = read_table(context.spark, options.data_dir, "raw_lines")
        return uploaded_lines(raw_lines, _SOURCES_BY_LINE_TABLE[name])
    return read_table(context.spark, options.data_dir, name)


def _resolve_argument(context: Context, name: str) -> object:
    if name not in context.options:
        return _load_table(context, name)
    if (value := getattr(context.options, name)) is None:
        raise SystemExit(f"{context.options.name} needs --{name.replace('_', '-')}")
    return value


@command(
    required="",
    optional="lake layout index bucket listing catalog ignore-missing-files data-dir "
    "years first-day last-day state output",
    names=list(REPORTS),
)
def report(context: Context) -> None:
    """Run a report or model."""
    report_fn, *arg_names = REPORTS[context.options.name]
    context.deliver(
        report_fn(*[_resolve_argument(context, name) for name in arg_names])
    )
