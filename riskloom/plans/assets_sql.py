"""DuckDB SQL equivalents of the asset reports."""

from riskloom.plans import common_sql as sql
from riskloom.plans.bounty_sql import UNFILTERED_EXPORT, scope_host

_HOST_ADDRESSES = """
    SELECT DISTINCT regexp_extract(regexp_replace(lower(host), '^https?://', ''), '^[^/:]*') AS member,
        nullif(host_ip, '') AS link
    FROM web_rows WHERE member <> ''"""

IDENTITY_GROUPS = f"""
{sql.connected_components_cte(_HOST_ADDRESSES)}
SELECT member AS host, head AS group_host, host_count, address_count
FROM groups JOIN (
    SELECT head, count(DISTINCT member) AS host_count, count(DISTINCT link) AS address_count
    FROM groups JOIN links USING (member) GROUP BY head) USING (head)
"""

WEB_COVERAGE = f"""
SELECT web_host AS host, coalesce(issues, 0) AS scanner_issues, coalesce(reports, 0) AS bounty_reports,
    CASE WHEN reports IS NULL THEN 'scanner_only' WHEN issues IS NULL THEN 'bounty_only' ELSE 'both' END AS coverage
FROM (
    SELECT lower({scope_host("host")}) AS web_host,
        count(DISTINCT name) FILTER (upper(severity) IN {sql.RISK_LEVELS}) AS issues
    FROM web_rows GROUP BY 1)
FULL JOIN (
    SELECT lower(host) AS web_host, count(DISTINCT nullif(cve, '')) AS reports FROM ({UNFILTERED_EXPORT}) GROUP BY 1)
USING (web_host) WHERE web_host <> ''
"""

HOST_FINDING_NAMES = f"SELECT DISTINCT host, name FROM {sql.RATED_RECORDS} WHERE host IS NOT NULL AND name IS NOT NULL"
