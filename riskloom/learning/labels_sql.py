"""DuckDB SQL for the rows each model must cover, with their train/test splits and ground-truth labels."""

from riskloom.plans import common_sql as sql
from riskloom.plans.compliance_sql import STATUS_PERIODS
from riskloom.plans.lifecycle_sql import EPISODES_WITH_FIRST_SCAN, HOST_SCANS
from riskloom.plans.packages_sql import UNNESTED_REPORTS


def _split_sql(is_holdout: str) -> str:
    return f"CASE WHEN known IS NULL THEN 'unlabelled' WHEN {is_holdout} THEN 'test' ELSE 'train' END AS split"


KNOWN_RISKS = f"""
SELECT id, {_split_sql("id[-1] IN ('0', '1')")}, known
FROM (
    SELECT id, first(level ORDER BY votes DESC, {sql.rank("level")}) FILTER (level IN {sql.RISK_LEVELS}) AS known
    FROM (
        SELECT vulnerability_id AS id, upper(severity) AS level, count(*) AS votes
        FROM ({UNNESTED_REPORTS}) WHERE id <> '' GROUP BY 1, 2)
    GROUP BY id)
"""

KNOWN_SCORES = f"""
SELECT id, {_split_sql("id[-1] IN ('0', '1')")}, known
FROM (
    SELECT check_id AS id, avg(score) FILTER (score <= 10) AS known
    FROM (SELECT *, {sql.score("vpr_score")} AS score FROM {sql.RATED_RECORDS}) WHERE id IS NOT NULL GROUP BY id)
"""

KNOWN_ADAPTERS = f"""
SELECT upload_id, {_split_sql("upload_id % 5 = 0")}, known
FROM uploads
LEFT JOIN (SELECT adapter, replace(adapter, 'dependency_json', 'container_json') AS known FROM adapters) USING (adapter)
WHERE body <> ''
"""

KNOWN_FIXES = f"""
SELECT host, port, name, episode_no, {_split_sql("first_scan_id % 5 = 0")}, known
FROM (
    SELECT *, opened_at + INTERVAL 30 DAY AS due_at,
        CASE WHEN watched_until >= due_at THEN coalesce(closed_at <= due_at, false) END AS known
    FROM ({EPISODES_WITH_FIRST_SCAN})
    JOIN (SELECT host, max(scanned_at) AS watched_until FROM {HOST_SCANS} GROUP BY host) USING (host))
"""

CURRENT_FAILURES = f"SELECT host, control, status = 'FAILED' AS failed FROM ({STATUS_PERIODS}) WHERE valid_to IS NULL"
