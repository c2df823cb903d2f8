"""DuckDB reference queries for the network finding lifecycle jobs."""

from riskloom.plans import common_sql as sql

HOST_SCANS = f"""(
    SELECT *, lag(scan_id) OVER timeline AS previous_scan_id, lead(scanned_at) OVER timeline AS next_at
    FROM (SELECT DISTINCT host, scan_id, scanned_at FROM vuln_rows JOIN {sql.SCANS} USING (scan_id) WHERE host NOTNULL)
    WINDOW timeline AS (PARTITION BY host ORDER BY scanned_at, scan_id))"""

_SIGHTINGS = f"""(
    SELECT * FROM {HOST_SCANS} JOIN (
        SELECT host, {sql.port("port")} AS port, name, scan_id, {sql.worst_risk("risk")} AS risk,
            max({sql.score("vpr_score")}) AS score
        FROM {sql.RATED_RECORDS} WHERE name IS NOT NULL GROUP BY 1, 2, 3, 4) USING (host, scan_id))"""

_IN_PREVIOUS_SCAN = f"""EXISTS (
    SELECT 1 FROM {_SIGHTINGS} p
    WHERE p.host = s.host AND p.port = s.port AND p.name = s.name AND p.scan_id = s.previous_scan_id)"""

CURRENT_FINDINGS = f"""
SELECT host, port, name, last(risk ORDER BY scanned_at, scan_id) AS risk, min(scanned_at) AS first_seen,
    max(scanned_at) AS last_seen, count(*) AS scan_count, bool_or(next_at IS NULL) AS is_open
FROM {_SIGHTINGS} GROUP BY host, port, name
"""

EPISODES_WITH_FIRST_SCAN = f"""
SELECT host, port, name, episode_no, first(risk ORDER BY scanned_at, scan_id) AS risk, min(scanned_at) AS opened_at,
    max(scanned_at) AS last_seen, last(next_at ORDER BY scanned_at, scan_id) AS closed_at, count(*) AS scan_count,
    first(scan_id ORDER BY scanned_at, scan_id) AS first_scan_id
FROM (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY host, port, name ORDER BY scanned_at, scan_id))::INT AS episode_no
    FROM (SELECT *, NOT {_IN_PREVIOUS_SCAN} AS opens FROM {_SIGHTINGS} s))
GROUP BY host, port, name, episode_no
"""

EPISODES = f"SELECT * EXCLUDE (first_scan_id) FROM ({EPISODES_WITH_FIRST_SCAN})"

SCAN_CHANGES = f"""
WITH counts AS (
    SELECT host, scan_id, count(*) AS held, count(*) FILTER (old) AS old
    FROM (SELECT *, {_IN_PREVIOUS_SCAN} AS old FROM {_SIGHTINGS} s) GROUP BY host, scan_id)
SELECT v.host, v.scan_id, v.previous_scan_id, coalesce(n.held - n.old, 0) AS new_count,
    coalesce(p.held, 0) - coalesce(n.old, 0) AS fixed_count, coalesce(n.old, 0) AS persisting_count
FROM {HOST_SCANS} v
LEFT JOIN counts n ON n.host = v.host AND n.scan_id = v.scan_id
LEFT JOIN counts p ON p.host = v.host AND p.scan_id = v.previous_scan_id
"""

RISK_CHANGES = f"""
SELECT host, port, name, scan_id, scanned_at,
    lag(risk) OVER (PARTITION BY host, port, name ORDER BY scanned_at, scan_id) AS previous_risk, risk,
    {sql.rank("risk")} < {sql.rank("previous_risk")} AS escalated
FROM {_SIGHTINGS} QUALIFY risk <> previous_risk
"""

OVERDUE_EPISODES = f"""
SELECT host, port, name, risk, opened_at, due_at, (epoch_us(newest) - epoch_us(due_at)) // {sql.MICROS_PER_DAY} AS days_overdue
FROM (
    SELECT *, (SELECT max(scanned_at) FROM {sql.SCANS}) AS newest,
        opened_at + to_days(CASE risk WHEN 'CRITICAL' THEN 0 WHEN 'HIGH' THEN 7 WHEN 'MEDIUM' THEN 30 END) AS due_at
    FROM ({EPISODES}) WHERE closed_at IS NULL)
WHERE due_at < newest
"""

FIX_TIMES = f"""
SELECT risk, opened_month, closed_count, open_count, list_avg(spans) AS mean_days,
    spans[(closed_count + 1) // 2] AS median_days, spans[(9 * closed_count + 9) // 10] AS p90_days
FROM (
    SELECT risk, date_trunc('month', opened_at)::DATE AS opened_month, count(closed_at) AS closed_count,
        count(*) - count(closed_at) AS open_count,
        list_sort(list((epoch_us(closed_at) - epoch_us(opened_at)) / {sql.MICROS_PER_DAY}) FILTER (closed_at NOTNULL)) AS spans
    FROM ({EPISODES}) GROUP BY 1, 2)
"""

WEEKLY_BACKLOG = f"""
WITH weeks AS (
    SELECT unnest(generate_series(date_trunc('week', min(scanned_at)), max(scanned_at), INTERVAL 7 DAY)) AS monday
    FROM {sql.SCANS})
SELECT monday::DATE AS week_start, risk,
    count(*) FILTER (opened_at >= monday AND opened_at < next_monday) AS opened_count,
    count(*) FILTER (closed_at >= monday AND closed_at < next_monday) AS closed_count,
    count(*) FILTER (opened_at < next_monday AND (closed_at IS NULL OR closed_at >= next_monday)) AS backlog
FROM (SELECT monday, monday + INTERVAL 7 DAY AS next_monday, unnest({sql.RISK_LEVEL_LIST}) AS risk FROM weeks)
LEFT JOIN ({EPISODES}) USING (risk) GROUP BY monday, risk
"""

TOP_URGENT_FINDINGS = f"""
SELECT host,
    (row_number() OVER (PARTITION BY host ORDER BY {sql.rank("risk")}, score DESC NULLS LAST, name, port))::INT
        AS priority_no,
    port, name, risk, score
FROM {_SIGHTINGS} WHERE next_at IS NULL QUALIFY priority_no <= 3
"""
