"""Schemas and readers for the landing tables.

The data directory contains one Parquet file or directory, `<name>.parquet`, per table. Schemas are explicit
rather than inferred, which saves a Spark job per read and is required for streaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.schemas import SOURCE_FIELDS
from riskloom.session import apply_job_settings

# Keeps the first micro-batch of a stream bounded when it starts on a large backlog.
BYTES_PER_MICRO_BATCH = 64 * 1024**3

PACKAGE_ENTRY_FIELDS = (
    "vulnerability_id",
    "pkg_name",
    "installed_version",
    "fixed_version",
    "severity",
    "title",
    "description",
)


def _string_fields_ddl(*names: str) -> str:
    return ", ".join(f"{name} string" for name in names)


def package_report_schema(*entry_fields: str) -> str:
    """Return the `package_reports` schema with each entry pruned to `entry_fields`.

    Spark does not prune fields nested under two levels of arrays, so jobs that do not need the advisory
    text omit it here.
    """
    return (
        "report_id bigint, product string, category string, scanned_at timestamp, received_at timestamp, "
        f"results array<struct<target string, vulnerabilities array<struct<{_string_fields_ddl(*entry_fields)}>>>>"
    )


SCHEMAS = {
    "adapters": f"""
        adapter string, plugin_type string, category string,
        source_headers struct<{_string_fields_ddl(*SOURCE_FIELDS)}>""",
    "uploads": """
        upload_id bigint, adapter string, product string, file_name string, media_type string,
        received_at timestamp, body string""",
    "scans": """
        scan_id bigint, site string, scan_kind string, cadence string, scanned_at timestamp,
        received_at timestamp""",
    "vuln_rows": """
        scan_id bigint, record_no bigint, check_id string, cve string, cvss string, risk string,
        host string, protocol string, port string, name string, description string, solution string,
        plugin_output string, vpr_score string""",
    "audit_rows": """
        scan_id bigint, record_no bigint, host string, port string, risk string, name string,
        description string, solution string, cve string, vpr_score string, plugin_output string""",
    "web_rows": """
        scan_id bigint, record_no bigint, issue_type string, name string, severity string,
        confidence string, host string, host_ip string, url_path string, issue_background string,
        issue_detail string, remediation_background string, remediation_detail string, request string,
        response string""",
    "package_reports": package_report_schema(*PACKAGE_ENTRY_FIELDS),
    "exemptions": """
        exemption_id bigint, product string, vulnerability_id string, pkg_name string,
        valid_from timestamp, valid_until timestamp, reason string""",
    "feed_lines": """
        line_id bigint, agent string, emitted_at timestamp, received_at timestamp, payload string""",
    "bounty_pages": """
        request_id bigint, program_slug string, page_offset int, fetched_at timestamp, body string""",
    "bounty_details": """
        fetch_id bigint, report_key string, fetched_at timestamp, body string""",
    "tool_samples": """
        sample_id bigint, tool string, media_type string, received_at timestamp, body string""",
    "tool_reports": """
        file_id bigint, tool string, received_at timestamp, body string""",
    "tool_mappings": f"""
        mapping_id bigint, tool string, plugin_type string, record_path string,
        source_paths struct<{_string_fields_ddl(*SOURCE_FIELDS)}>""",
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a landing table, optionally with a pruned `schema`."""
    reader = apply_job_settings(spark).read.schema(schema or SCHEMAS[name])
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_package_reports(
    spark: SparkSession, data_dir: str, *entry_fields: str
) -> DataFrame:
    """Read `package_reports` with each entry pruned to `severity` and `entry_fields`."""
    return read_table(
        spark,
        data_dir,
        "package_reports",
        package_report_schema("severity", *entry_fields),
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a landing table as a streaming file source."""
    reader = apply_job_settings(spark).readStream.schema(schema or SCHEMAS[name])
    # The file source requires a directory or a glob; the braces create a glob that also matches a single file.
    return reader.option("maxBytesPerTrigger", BYTES_PER_MICRO_BATCH).parquet(
        f"{data_dir}/{{{name}}}.parquet"
    )
