"""DuckDB reference queries for the network scan reports."""

from riskloom.plans import common_sql as sql

SEVERITY_ORDER = f"""
SELECT row_number() OVER (ORDER BY {sql.rank("risk")}, scan_id, record_no) AS sort_no,
    scan_id, record_no, upper(risk) AS risk, host, name
FROM {sql.RATED_RECORDS}
"""

GATEWAY_FINDINGS = f"""
SELECT scan_id, record_no, {sql.NETWORK_FINDING} FROM {sql.RATED_RECORDS} r WHERE r.host = 'gateway.edge-shared.example'
"""

SCAN_PREVIEWS = f"""
SELECT scan_id, record_no, upper(risk) AS risk, coalesce(host, 'unknown') AS host,
    coalesce(name, 'Unknown Vulnerability') AS name, count(*) OVER (PARTITION BY scan_id) AS finding_count
FROM {sql.RATED_RECORDS} QUALIFY row_number() OVER (PARTITION BY scan_id ORDER BY record_no) <= 5
"""

EXPOSED_SERVICES = f"""
SELECT host, port, name, host || ' - ' || name AS label, {sql.worst_risk("risk")} AS risk,
    count(DISTINCT scan_id) AS scan_count
FROM (SELECT * REPLACE ({sql.port("port")} AS port) FROM vuln_rows WHERE upper(risk) IN ('CRITICAL', 'HIGH'))
WHERE name IS NOT NULL AND port > 0 GROUP BY host, port, name
"""

RISK_CUBE = f"""
SELECT site, scan_month, risk, count(*) AS record_count, count(DISTINCT host) AS host_count
FROM (
    SELECT site, date_trunc('month', scanned_at)::DATE AS scan_month, upper(risk) AS risk, host
    FROM {sql.RATED_RECORDS} JOIN {sql.SCANS} USING (scan_id))
GROUP BY CUBE (site, scan_month, risk) HAVING count(*) > 0
"""

CADENCE_GAPS = f"""
SELECT scan_id, site, scan_kind, cadence, gap_start, gap_end, span // {sql.MICROS_PER_DAY} AS gap_days, next_at IS NULL AS ongoing
FROM (
    SELECT *, scanned_at AS gap_start,
        lead(scanned_at) OVER (PARTITION BY site, scan_kind ORDER BY scanned_at, scan_id) AS next_at,
        coalesce(next_at, max(scanned_at) OVER ()) AS gap_end, epoch_us(gap_end) - epoch_us(gap_start) AS span
    FROM {sql.SCANS})
WHERE span > {sql.MICROS_PER_DAY} * CASE cadence WHEN 'daily' THEN 1 WHEN 'weekly' THEN 7 WHEN 'monthly' THEN 31 END
"""
