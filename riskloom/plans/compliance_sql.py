"""DuckDB reference queries for the compliance jobs."""

from riskloom.plans import common_sql as sql
from riskloom.plans.lifecycle_sql import CURRENT_FINDINGS

RESULTS = f"""(
    SELECT host, control, scan_id, scanned_at, site,
        CASE WHEN bool_or(upper(risk) = 'FAILED') THEN 'FAILED'
            WHEN bool_or(upper(risk) = 'WARNING') THEN 'WARNING' ELSE 'PASSED' END AS status
    FROM (SELECT *, {sql.CONTROL_TITLE} AS control FROM audit_rows) JOIN {sql.SCANS} USING (scan_id)
    WHERE host IS NOT NULL AND control IS NOT NULL AND upper(risk) IN ('PASSED', 'FAILED', 'WARNING')
    GROUP BY host, control, scan_id, scanned_at, site)"""

STATUS_PERIODS = f"""
SELECT host, control, period_no, status, lag(status) OVER periods AS previous_status, min(scanned_at) AS valid_from,
    lead(min(scanned_at)) OVER periods AS valid_to, count(*) AS scan_count
FROM (
    SELECT *, (sum(changed::INT) OVER (PARTITION BY host, control ORDER BY scanned_at, scan_id))::INT AS period_no
    FROM (
        SELECT *, status IS DISTINCT FROM lag(status) OVER (PARTITION BY host, control ORDER BY scanned_at, scan_id)
            AS changed
        FROM {RESULTS}))
GROUP BY host, control, period_no, status WINDOW periods AS (PARTITION BY host, control ORDER BY period_no)
"""

PASS_RATES = f"""
SELECT *, lag(pass_rate) OVER (PARTITION BY site ORDER BY scan_month) AS previous_rate
FROM (
    SELECT site, scan_month, count(*) FILTER (status = 'PASSED') AS passed_count,
        count(*) FILTER (status = 'FAILED') AS failed_count, count(*) FILTER (status = 'WARNING') AS warning_count,
        passed_count / count(*) AS pass_rate
    FROM (
        SELECT *, date_trunc('month', scanned_at)::DATE AS scan_month FROM {RESULTS}
        QUALIFY 1 = row_number() OVER (
            PARTITION BY site, scan_month, host, control ORDER BY scanned_at DESC, scan_id DESC))
    GROUP BY site, scan_month)
"""

RANKED_CONTROLS = f"""
SELECT *, failing_hosts / host_count AS fail_rate, (rank() OVER (ORDER BY failing_hosts DESC))::INT AS fail_rank
FROM (
    SELECT control, count(*) AS host_count, count(*) FILTER (status = 'FAILED') AS failing_hosts,
        count(*) FILTER (status = 'FAILED' AND previous_status = 'PASSED') AS regressed_hosts
    FROM ({STATUS_PERIODS}) WHERE valid_to IS NULL GROUP BY control)
"""

_OPEN_COUNTS = ", ".join(
    f"(SELECT count(*) FROM findings f WHERE f.host = h.host AND risk = '{risk.upper()}') AS open_{risk}"
    for risk in ("critical", "high", "medium", "low")
)

SCORECARDS = f"""
WITH findings AS (SELECT * FROM ({CURRENT_FINDINGS}) WHERE is_open),
    controls AS (SELECT * FROM ({STATUS_PERIODS}) WHERE valid_to IS NULL)
SELECT *, {_OPEN_COUNTS}, (SELECT count(*) FROM controls c WHERE c.host = h.host) AS control_count,
    (SELECT count(*) FROM controls c WHERE c.host = h.host AND status = 'FAILED') AS failed_controls
FROM (
    SELECT host, last(site ORDER BY scanned_at, scan_id) AS site, min(scanned_at) AS first_seen,
        max(scanned_at) AS last_seen
    FROM (SELECT host, scan_id FROM vuln_rows UNION SELECT host, scan_id FROM audit_rows)
    JOIN {sql.SCANS} USING (scan_id)
    WHERE host IS NOT NULL GROUP BY host) h
"""
