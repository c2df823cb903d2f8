"""DuckDB reference queries for the exact values that the sketches estimate."""

from riskloom.plans import common_sql as sql

HOSTS_PER_CVE = f"""
SELECT id AS cve, scan_month, count(DISTINCT host) AS host_estimate
FROM (
    SELECT {sql.cve_id("cve")} AS id, date_trunc('month', scanned_at)::DATE AS scan_month, host
    FROM {sql.RATED_RECORDS} JOIN {sql.SCANS} USING (scan_id))
WHERE id IS NOT NULL AND host IS NOT NULL GROUP BY id, ROLLUP (scan_month)
"""

SORTED_SCORES = f"""
SELECT site, upper(risk) AS risk, list(score ORDER BY score) AS scores
FROM (SELECT *, {sql.score("vpr_score")} AS score FROM {sql.RATED_RECORDS}) JOIN scans USING (scan_id)
WHERE score <= 10 GROUP BY 1, 2
"""

VALUE_COUNTS = """
SELECT column_name, cell, count(*) AS row_count, (SELECT count(*) FROM vuln_rows) AS total
FROM (UNPIVOT vuln_rows ON host, name, cve INTO NAME column_name VALUE cell) GROUP BY 1, 2
"""
