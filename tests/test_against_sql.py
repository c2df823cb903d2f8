"""Check that each SQL-expressible job exactly matches its reference query on typical, edge-case and empty tables."""

from __future__ import annotations

import pytest

from riskloom.plans import (
    assets,
    assets_sql,
    bounty,
    bounty_export,
    bounty_sql,
    bounty_sync,
    build_gate,
    compliance,
    compliance_sql,
    current_findings,
    exposure,
    exposure_sql,
    feed,
    feed_sql,
    host_history,
    lifecycle,
    lifecycle_sql,
    network,
    network_sql,
    packages,
    packages_sql,
    raw_quality,
    raw_quality_sql,
    scheduled,
    scheduled_sql,
    screening,
    screening_sql,
)
from riskloom.streaming import bounty as bounty_stream
from riskloom.streaming import builds, controls, results_sql
from riskloom.streaming import feed as feed_stream
from tests.helpers import assert_matches_sql, run_sql

# These jobs use a different code path when a group is too large for a single task.
SPLITTING_JOBS = {
    network.scan_cadence_gaps: network_sql.CADENCE_GAPS,
    bounty.bounty_page_walk: bounty_sql.PAGINATION_STOPS,
    lifecycle.finding_episodes: lifecycle_sql.EPISODES,
    lifecycle.scan_to_scan_changes: lifecycle_sql.SCAN_CHANGES,
    lifecycle.time_to_fix: lifecycle_sql.FIX_TIMES,
    compliance.control_status_history: compliance_sql.STATUS_PERIODS,
    packages.upgrade_priorities: packages_sql.RANKED_UPGRADES,
    build_gate.build_gate_verdicts: packages_sql.GATE_VERDICTS,
    build_gate.exemption_usage: packages_sql.EXEMPTION_USAGE,
    exposure.advisory_families: exposure_sql.CHECK_FAMILIES,
    assets.asset_identity_groups: assets_sql.IDENTITY_GROUPS,
}

JOBS = {
    **SPLITTING_JOBS,
    screening.media_type_gate: screening_sql.ADMITTED_MEDIA_TYPES,
    scheduled.scheduled_scan_load: scheduled_sql.FINDING_HISTORY,
    scheduled.scheduled_audit_load: scheduled_sql.CHECK_HISTORY,
    host_history.history_compaction: scheduled_sql.HOST_TOTALS,
    scheduled.web_csv_conform: scheduled_sql.WEB_FINDINGS,
    feed.feed_ndjson_ingest: feed_sql.FEED_FINDINGS,
    feed.feed_status_routing: feed_sql.ROUTED_LINES,
    feed.severity_label_mapping: feed_sql.SEVERITY_VOCABULARY,
    bounty.bounty_report_listing: bounty_sql.REPORT_LISTING,
    bounty.bounty_scope_hosts: bounty_sql.SCOPE_HOSTS,
    bounty.bounty_program_totals: bounty_sql.PROGRAM_TOTALS,
    bounty_export.bounty_export_csv: bounty_sql.PENDING_EXPORT,
    bounty_export.bounty_export_unfiltered: bounty_sql.UNFILTERED_EXPORT,
    bounty_export.bounty_export_summaries: bounty_sql.SUMMARY_EXPORT,
    bounty_export.bounty_export_funnel: bounty_sql.EXPORT_FUNNEL,
    bounty_export.bounty_api_to_findings: bounty_sql.EXPORTED_FINDINGS,
    bounty_sync.bounty_incremental_sync: bounty_sql.EXPORT_CHANGES,
    raw_quality.raw_rule_violations: raw_quality_sql.RULE_VIOLATIONS,
    raw_quality.required_null_counts: raw_quality_sql.NULL_COUNTS,
    raw_quality.raw_label_distribution: raw_quality_sql.LABEL_DISTRIBUTION,
    network.severity_ordered_findings: network_sql.SEVERITY_ORDER,
    network.host_findings_lookup: network_sql.GATEWAY_FINDINGS,
    network.scan_preview: network_sql.SCAN_PREVIEWS,
    network.urgent_exposed_services: network_sql.EXPOSED_SERVICES,
    network.dashboard_cube: network_sql.RISK_CUBE,
    current_findings.current_findings_upsert: lifecycle_sql.CURRENT_FINDINGS,
    lifecycle.risk_reratings: lifecycle_sql.RISK_CHANGES,
    lifecycle.overdue_findings: lifecycle_sql.OVERDUE_EPISODES,
    lifecycle.weekly_open_backlog: lifecycle_sql.WEEKLY_BACKLOG,
    lifecycle.top_findings_per_host: lifecycle_sql.TOP_URGENT_FINDINGS,
    compliance.compliance_pass_rates: compliance_sql.PASS_RATES,
    compliance.worst_controls: compliance_sql.RANKED_CONTROLS,
    compliance.host_posture: compliance_sql.SCORECARDS,
    packages.package_report_unnest: packages_sql.UNNESTED_REPORTS,
    exposure.cve_spread: exposure_sql.CVE_REACH,
    assets.web_bounty_overlap: assets_sql.WEB_COVERAGE,
    feed_stream.stream_hourly_risk_counts: results_sql.HOURLY_COUNTS,
    feed_stream.stream_first_critical_alerts: results_sql.CRITICAL_ALERTS,
    feed_stream.stream_agent_runs: results_sql.AGENT_RUNS,
    controls.stream_control_state: results_sql.CONTROL_STATE,
    builds.stream_dependency_monitor: results_sql.BUILD_COMPARISONS,
    bounty_stream.stream_bounty_detail_join: results_sql.DETAIL_MATCHES,
}


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), data_dir, JOBS[job])


def test_edge_case_tables_produce_rows_for_every_job(awkward_dir):
    assert [
        job.__name__
        for job, query in JOBS.items()
        if len(run_sql(awkward_dir, query)[1]) < 4
    ] == []


@pytest.mark.parametrize("job", SPLITTING_JOBS)
def test_splitting_large_groups_preserves_results(spark, awkward_dir, tiny_tasks, job):
    assert_matches_sql(job(spark, awkward_dir), awkward_dir, JOBS[job])
