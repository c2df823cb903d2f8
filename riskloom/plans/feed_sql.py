"""DuckDB reference queries for the feed jobs."""

from riskloom.plans import common_sql as sql

LINES = f"""(
    SELECT *, lower(message ->> 'severity') AS label, message ->> 'url' AS url, message ->> 'description' AS prose,
        CASE WHEN message IS NULL THEN 'unreadable'
            WHEN (message ->> 'scan_type') = 'compliance' THEN 'compliance' ELSE 'vulnerability' END AS route,
        CASE WHEN label IN ('c', 'critical') THEN 'CRITICAL' WHEN label IN ('h', 'high') THEN 'HIGH'
            WHEN label IN ('m', 'med', 'medium') THEN 'MEDIUM' WHEN label IN ('l', 'low') THEN 'LOW' END AS level
    FROM (
        SELECT line_id, agent, timezone('UTC', emitted_at) AS emitted_at, timezone('UTC', received_at) AS received_at,
            {sql.json_object("payload")} AS message
        FROM (SELECT DISTINCT * FROM feed_lines)))"""

_NAME = sql.extract_or_null("prose", r"^([^\n:]*):")
_EVIDENCE = sql.extract_or_null("prose", rf"Evidence:{sql.WHITE_SPACE}*([^\n]*)")

FEED_FINDINGS = f"""
SELECT line_id, coalesce(message ->> '$.data.cve', '') AS cve, level AS risk,
    coalesce(regexp_extract(regexp_replace(url, '^https?://', ''), '^[^/:]*'), 'unknown') AS host,
    coalesce(try_cast(regexp_extract(url, ':([0-9]+)', 1) AS BIGINT), 443) AS port,
    coalesce({_NAME}, 'Unknown Vulnerability') AS name,
    coalesce({sql.replace_newlines("prose")}, 'No description available') AS description,
    coalesce({sql.replace_newlines("message ->> '$.data.fix.advice'")}, 'No remediation available') AS remediation,
    coalesce({_EVIDENCE}, '') AS evidence, coalesce(message ->> '$.data.score', '') AS vpr_score
FROM {LINES} WHERE route = 'vulnerability' AND level IS NOT NULL
"""

ROUTED_LINES = f"""
SELECT line_id, route,
    CASE route WHEN 'compliance' THEN message ->> 'severity' WHEN 'vulnerability' THEN 'NEW' END AS status, url
FROM {LINES}
"""

SEVERITY_VOCABULARY = f"""
SELECT agent, label, CASE WHEN label NOT IN ('info', 'informational') THEN coalesce(level, label) END AS risk,
    CASE WHEN label IS NULL THEN 'missing' WHEN level IS NOT NULL THEN 'mapped'
        WHEN label IN ('info', 'informational') THEN 'informational' ELSE 'unmapped' END AS outcome,
    count(*) AS line_count
FROM {LINES} WHERE route = 'vulnerability' GROUP BY agent, label, level
"""
