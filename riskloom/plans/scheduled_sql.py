"""DuckDB reference queries for the scheduled scan loads."""

from riskloom.plans import common_sql as sql

FINDING_HISTORY = f"""
SELECT scan_id, record_no, site, scanned_at::DATE AS scan_date, {sql.NETWORK_FINDING}
FROM {sql.RATED_RECORDS} JOIN {sql.SCANS} USING (scan_id)
"""

HOST_TOTALS = f"""
SELECT host, count(*) AS row_count, count(*) FILTER (risk IN ('CRITICAL', 'HIGH')) AS urgent_count,
    count(DISTINCT scan_id) AS scan_count, min(scan_date) AS first_date, max(scan_date) AS last_date,
    sum(length(description) + length(remediation) + length(evidence))::BIGINT AS text_chars
FROM ({FINDING_HISTORY}) GROUP BY host
"""

_VALUE = rf"(?s)Actual Value:{sql.WHITE_SPACE}*\n(.*)"
_AFTER_TWO_LINES = sql.extract_or_null("description", r"(?s)^[^\n]*\n[^\n]*\n(.*)")
_EXPLANATION = f"regexp_replace({_AFTER_TWO_LINES}, '{_VALUE}', '')"

CHECK_HISTORY = f"""
SELECT scan_id, record_no, site, scanned_at::DATE AS scan_date, 'MEDIUM' AS risk,
    coalesce(host, 'unknown') AS host, {sql.port("port")} AS port,
    coalesce({sql.CONTROL_TITLE}, 'Unknown Vulnerability') AS name,
    coalesce({sql.replace_newlines(_EXPLANATION)}, 'No description available') AS description,
    coalesce({sql.replace_newlines("solution")}, 'No remediation available') AS remediation,
    coalesce({sql.strip_whitespace(sql.replace_newlines(sql.extract_or_null("description", _VALUE)))}, '') AS evidence,
    upper(a.risk) AS status
FROM (SELECT DISTINCT * FROM audit_rows) a JOIN {sql.SCANS} USING (scan_id)
WHERE upper(a.risk) IN ('PASSED', 'FAILED', 'WARNING')
"""

WEB_FINDINGS = f"""
SELECT DISTINCT scan_id, record_no, '' AS cve, upper(severity) AS risk,
    coalesce(nullif(host, ''), nullif(host_ip, ''), 'unknown') AS host, 0::BIGINT AS port,
    coalesce(name, 'Unknown Vulnerability') AS name,
    {sql.replace_newlines("concat(issue_background, '<br/><br/>', issue_detail)")} AS description,
    coalesce({sql.replace_newlines("coalesce(nullif(remediation_background, ''), nullif(remediation_detail, ''))")},
        'No remediation available') AS remediation,
    coalesce({sql.replace_newlines("request")}, '') AS evidence, '' AS vpr_score
FROM web_rows WHERE upper(severity) IN {sql.RISK_LEVELS}
"""
