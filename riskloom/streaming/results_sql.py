"""DuckDB reference queries for the expected streaming results after all input has been processed."""

from riskloom.plans.bounty_sql import DETAILS, LISTED_REPORTS
from riskloom.plans.compliance_sql import RESULTS
from riskloom.plans.feed_sql import FEED_FINDINGS, LINES
from riskloom.plans.packages_sql import RATED_ENTRIES, REPORTS

HOURLY_COUNTS = f"""
SELECT date_trunc('hour', emitted_at) AS hour_start, level AS risk, count(*) AS line_count,
    count(*) FILTER (received_at > emitted_at + INTERVAL 1 HOUR) AS late_count
FROM {LINES} WHERE route = 'vulnerability' AND level IS NOT NULL GROUP BY 1, 2
"""

CRITICAL_ALERTS = f"""
SELECT host, port, name, first(line_id ORDER BY emitted_at, line_id) AS first_line_id, min(emitted_at) AS first_seen,
    max(emitted_at) AS last_seen, count(*) AS sightings
FROM ({FEED_FINDINGS}) JOIN {LINES} USING (line_id) WHERE risk = 'CRITICAL' GROUP BY host, port, name
"""

AGENT_RUNS = f"""
SELECT agent, min(emitted_at) AS run_start, max(emitted_at) AS run_end, count(*) AS line_count,
    count(*) FILTER (route = 'unreadable') AS unreadable_count
FROM (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY agent ORDER BY emitted_at) AS run
    FROM (
        SELECT *,
            emitted_at > lag(emitted_at) OVER (PARTITION BY agent ORDER BY emitted_at) + INTERVAL 30 MINUTE AS starts
        FROM {LINES}))
GROUP BY agent, run
"""

CONTROL_STATE = f"""
SELECT host, control, last(status ORDER BY scanned_at, scan_id) AS status,
    last(scan_id ORDER BY scanned_at, scan_id) AS scan_id, max(scanned_at) AS scanned_at,
    max(scanned_at) FILTER (status = 'FAILED') AS last_failed_at
FROM {RESULTS} GROUP BY host, control
"""

BUILD_COMPARISONS = f"""
SELECT product, category, report_id, previous_report_id, len(ids) AS open_count,
    len(ids) - len(list_intersect(ids, earlier)) AS introduced_count,
    len(earlier) - len(list_intersect(ids, earlier)) AS resolved_count
FROM (
    SELECT product, category, report_id, coalesce(found, []) AS ids,
        lead(report_id) OVER newest_first AS previous_report_id,
        coalesce(lead(found) OVER newest_first, []) AS earlier
    FROM {REPORTS} LEFT JOIN (
        SELECT report_id, list(DISTINCT vulnerability_id) AS found
        FROM {RATED_ENTRIES} WHERE vulnerability_id <> '' GROUP BY report_id) USING (report_id)
    WINDOW newest_first AS (PARTITION BY product, category ORDER BY scanned_at DESC, report_id DESC)
    QUALIFY row_number() OVER newest_first = 1)
"""

DETAIL_MATCHES = f"""
SELECT request_id, item_no, r.report_key, fetch_id,
    (epoch_us(d.fetched_at) - epoch_us(r.fetched_at)) // 1000000 AS wait_seconds
FROM {LISTED_REPORTS} r LEFT JOIN {DETAILS} d
    ON d.report_key = r.report_key AND d.fetched_at BETWEEN r.fetched_at AND r.fetched_at + INTERVAL 60 MINUTE
"""
