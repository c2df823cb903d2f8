"""DuckDB reference queries for the CVE exposure reports."""

from riskloom.plans import common_sql as sql
from riskloom.plans.lifecycle_sql import HOST_SCANS
from riskloom.plans.packages_sql import RATED_ENTRIES

CVE_REACH = f"""
SELECT id AS cve, count(DISTINCT host) AS host_count, count(DISTINCT product) AS product_count,
    count(DISTINCT pkg_name) AS package_count, {sql.worst_risk("risk")} AS worst_risk,
    if(count(DISTINCT origin) = 2, 'both', min(origin)) AS seen_by
FROM (
    SELECT {sql.cve_id("cve")} AS id, risk, host, 'network' AS origin FROM {sql.RATED_RECORDS}
    UNION ALL BY NAME
    SELECT {sql.cve_id("vulnerability_id")} AS id, severity AS risk, product, pkg_name, 'packages' AS origin
    FROM {RATED_ENTRIES})
WHERE id IS NOT NULL GROUP BY id
"""

_CHECK_CVES = f"""
    SELECT DISTINCT check_id AS member, {sql.cve_id("cve")} AS link FROM {sql.RATED_RECORDS} WHERE member IS NOT NULL"""

CHECK_FAMILIES = f"""
{sql.connected_components_cte(_CHECK_CVES)}
SELECT member AS check_id, head AS family_id, check_count, cve_count, host_count
FROM groups JOIN (
    SELECT head, count(DISTINCT member) AS check_count, count(DISTINCT {sql.cve_id("cve")}) AS cve_count,
        count(DISTINCT host) AS host_count
    FROM groups JOIN {sql.RATED_RECORDS} ON member = check_id GROUP BY head) USING (head)
"""

SOLVABLE_EXPOSURES = f"""
SELECT solution, host, {sql.cve_id("cve")} AS id FROM {sql.RATED_RECORDS} JOIN {HOST_SCANS} USING (host, scan_id)
WHERE next_at IS NULL AND solution <> '' AND id IS NOT NULL
"""
