"""DuckDB reference queries for the build report and exemption jobs."""

from riskloom.plans import common_sql as sql

REPORTS = "(SELECT DISTINCT ON (report_id) * FROM package_reports)"

_ENTRIES = f"""(
    SELECT * EXCLUDE (entry), entry.* FROM (
        SELECT * EXCLUDE (result), result.target, generate_subscripts(result.vulnerabilities, 1)::INT AS entry_no,
            unnest(result.vulnerabilities) AS entry
        FROM (
            SELECT * EXCLUDE (results), generate_subscripts(results, 1)::INT AS target_no, unnest(results) AS result
            FROM {REPORTS})))"""

RATED_ENTRIES = f"(SELECT * FROM {_ENTRIES} WHERE upper(severity) IN {sql.RISK_LEVELS})"

UNNESTED_REPORTS = f"""
SELECT report_id, target_no, entry_no, product, target, vulnerability_id, pkg_name, installed_version, fixed_version,
    severity, title, description
FROM {_ENTRIES}
"""

RANKED_UPGRADES = f"""
SELECT *, (row_number() OVER (PARTITION BY product ORDER BY {sql.rank("worst_risk")}, fix_count DESC, pkg_name))::INT
    AS priority_no
FROM (
    SELECT product, pkg_name,
        last(fixed_version ORDER BY regexp_extract_all(fixed_version, '[0-9]+')::HUGEINT[], fixed_version)
            AS upgrade_to,
        count(DISTINCT vulnerability_id) AS fix_count, {sql.worst_risk("severity")} AS worst_risk
    FROM {RATED_ENTRIES}
    WHERE pkg_name <> '' AND vulnerability_id <> '' AND fixed_version <> '' AND report_id IN (
        SELECT last(report_id ORDER BY scanned_at, report_id) FROM package_reports GROUP BY product, category)
    GROUP BY product, pkg_name)
"""

_EXEMPTION_APPLIES = """x.product = e.product AND x.vulnerability_id = e.vulnerability_id
    AND (x.pkg_name IS NULL OR x.pkg_name = e.pkg_name)
    AND x.valid_from <= e.scanned_at AND (x.valid_until IS NULL OR x.valid_until > e.scanned_at)"""

GATE_VERDICTS = f"""
SELECT report_id, r.product, count(*) FILTER (NOT exempt AND urgent) AS blocking_count,
    count(*) FILTER (NOT exempt AND NOT urgent) AS warning_count, count(*) FILTER (exempt) AS exempt_count,
    CASE WHEN blocking_count > 0 THEN 'block' WHEN warning_count > 0 THEN 'warn' ELSE 'pass' END AS verdict
FROM {REPORTS} r LEFT JOIN (
    SELECT report_id, upper(severity) IN ('CRITICAL', 'HIGH') AS urgent,
        EXISTS (SELECT 1 FROM exemptions x WHERE {_EXEMPTION_APPLIES}) AS exempt
    FROM {RATED_ENTRIES} e) USING (report_id)
GROUP BY report_id, r.product
"""

EXEMPTION_USAGE = f"""
WITH newest AS (SELECT max(scanned_at) AS instant FROM package_reports)
SELECT exemption_id, count(DISTINCT report_id) AS report_count, timezone('UTC', max(scanned_at)) AS last_used_at,
    CASE WHEN valid_until <= valid_from THEN 'invalid' WHEN valid_from > (FROM newest) THEN 'future'
        WHEN valid_until <= (FROM newest) THEN 'expired' ELSE 'active' END AS state
FROM exemptions x LEFT JOIN {RATED_ENTRIES} e ON {_EXEMPTION_APPLIES}
GROUP BY exemption_id, valid_from, valid_until
"""
