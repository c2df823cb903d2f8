"""Export bug-bounty reports to the nine-column CSV format and load the exported files as findings."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.adapters import BOUNTY_CSV
from riskloom.functions.labels import criticality_risk
from riskloom.functions.network import scope_host
from riskloom.functions.text import mark_line_breaks, shorten
from riskloom.ingest.files import read_csv_export
from riskloom.operators.conform import kept
from riskloom.plans.bounty import enrich_reports
from riskloom.schemas import FINDING, to_ddl
from riskloom.sources.files import CSV_DIALECT
from riskloom.sources.tables import read_table, read_tables
from riskloom.storage.store import Table, stored
from riskloom.storage.workspace import materialize, new_output_path

log = logging.getLogger(__name__)

# Maps each export column to its CSV header.
CSV_HEADERS = {
    "cve": "CVE",
    "risk": "Risk",
    "host": "Host",
    "port": "Port",
    "name": "Name",
    "description": "Description",
    "solution": "Solution",
    "plugin_output": "Plugin Output",
    "vpr_score": "VPR Score",
}
TEXT_LIMIT = 5000

# Source field paths for each report value, in priority order.
DESCRIPTION_PATHS = ("description_html", "description")
REPORT_PATHS = {
    "cve": ("local_id",),
    "name": ("title",),
    "scope": ("scope",),
    "criticality": ("criticity", "cvss.criticity"),
    "description": DESCRIPTION_PATHS,
    "solution": ("remediation_link", "bug_type.remediation_link", *DESCRIPTION_PATHS),
    "state": ("workflow_state", "status.workflow_state", "workflow.state"),
    "verification": ("ask_for_fix_verification_status",),
}

OUTCOMES = ("exported", "skipped_status", "skipped_criticality")

BOUNTY_FINDINGS = Table("bounty_findings", FINDING.columns)


@dataclass(frozen=True)
class ExportResult:
    """The exported rows, the counts from `count_outcomes`, and the CSV directory (None if nothing was exported)."""

    rows: DataFrame
    counts: dict[str, int]
    path: str | None


def triage_reports(
    pages_df: DataFrame, details_df: DataFrame | None, only_pending: bool
) -> DataFrame:
    """Return every listed report with the export columns, `from_detail` and an `outcome` from `OUTCOMES`."""
    reports_df = with_export_columns(
        enrich_reports(pages_df, details_df, REPORT_PATHS), only_pending
    )
    return reports_df.select(
        "program_slug", *CSV_HEADERS, "from_detail", "report_key", "scope", "outcome"
    )


def with_export_columns(reports_df: DataFrame, only_pending: bool) -> DataFrame:
    """Derive the export columns, `from_detail` and `outcome` from `fetch_id` and the `REPORT_PATHS` fields.

    With `only_pending`, a report is marked as skipped unless its detail shows that it is accepted and
    awaiting fix verification.
    """
    is_pending = F.expr(
        "fetch_id IS NOT NULL AND lower(state) = 'accepted' AND verification = 'PENDING'"
    )
    risk = criticality_risk("criticality")
    outcome = (
        F.when(F.lit(only_pending) & ~is_pending, "skipped_status")
        .when(F.isnull(risk), "skipped_criticality")
        .otherwise("exported")
    )
    return reports_df.withColumns(
        {
            "risk": risk,
            "host": scope_host("scope"),
            "port": F.lit("0"),
            "description": shorten(mark_line_breaks("description"), TEXT_LIMIT),
            "solution": shorten(mark_line_breaks("solution"), TEXT_LIMIT),
            "plugin_output": F.lit(""),
            "vpr_score": F.lit(""),
            "from_detail": F.isnotnull("fetch_id"),
            "outcome": outcome,
        }
    )


def count_outcomes(triaged_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count reports by outcome. `failed_details` counts reports that have a `report_key` but no valid detail."""
    return triaged_df.groupBy(*by).agg(
        F.count("*").alias("listed"),
        *(
            F.count_if(F.col("outcome") == outcome).alias(outcome)
            for outcome in OUTCOMES
        ),
        F.expr("count_if(report_key != '' AND NOT from_detail) AS failed_details"),
    )


def export_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    programs: Sequence[str] | None = None,
    only_pending: bool = True,
    use_details: bool = True,
) -> ExportResult:
    """Write the reports for `programs` (default: all) as UTF-8 CSV files to the new directory `output_dir`.

    Workflow state is only available from report details, so `only_pending` implies `use_details`.
    """
    pages_df = read_table(spark, data_dir, "bounty_pages")
    if programs is not None:
        pages_df = pages_df.where(F.col("program_slug").isin(list(programs)))
    if only_pending and not use_details:
        log.warning(
            "filtering by workflow state needs report details, so they are read after all"
        )
    details_df = (
        read_table(spark, data_dir, "bounty_details")
        if use_details or only_pending
        else None
    )

    triaged_df = materialize(
        triage_reports(pages_df, details_df, only_pending).drop("scope")
    )
    counts = count_outcomes(triaged_df).first().asDict()
    if details_df is None:
        counts["failed_details"] = 0
    log.info("bounty export: %s", counts)
    export_df = triaged_df.where("outcome = 'exported'").drop("report_key", "outcome")
    if not counts["exported"]:
        log.warning("no report is left to export, so no file is written")
        return ExportResult(export_df, counts, None)

    path = output_dir or new_output_path(spark, "bounty-export")
    export_df.select(*CSV_HEADERS).toDF(*CSV_HEADERS.values()).write.csv(
        path, emptyValue="", lineSep="\n", **CSV_DIALECT
    )
    return ExportResult(export_df, counts, path)


def bounty_export_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export and return the accepted reports that are awaiting fix verification."""
    return export_reports(spark, data_dir, output_dir).rows.drop("from_detail")


def bounty_export_unfiltered(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export reports in any workflow state, falling back to the summary when a report has no detail."""
    return export_reports(spark, data_dir, output_dir, only_pending=False).rows


def bounty_export_summaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export from the list pages only, which is fast but leaves most descriptions empty."""
    return export_reports(
        spark, data_dir, output_dir, only_pending=False, use_details=False
    ).rows.drop("from_detail")


def bounty_export_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listed reports that the filtered export includes or skips, per program."""
    pages_df, details_df = read_tables(
        spark, data_dir, "bounty_pages", "bounty_details"
    )
    return count_outcomes(
        triage_reports(pages_df, details_df, only_pending=True), by=["program_slug"]
    )


def bounty_api_to_findings(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the pending reports, load the CSV files as findings, and return the stored findings."""
    export_result = export_reports(spark, data_dir, output_dir)
    if export_result.path is None:
        findings_df = spark.createDataFrame([], to_ddl(FINDING.columns))
    else:
        findings_df = kept(
            read_csv_export(spark, export_result.path, BOUNTY_CSV, line_end="\n")
        )
    return stored(spark, store_dir, BOUNTY_FINDINGS, findings_df)
