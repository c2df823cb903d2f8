"""DuckDB reference queries for the bug-bounty reports and exports."""

from riskloom.plans import common_sql as sql


def scope_host(scope: str) -> str:
    without_scheme = rf"replace(replace(replace({sql.strip_whitespace(scope)}, '\/', '/'), 'https://', ''), 'http://', '')"
    return f"regexp_replace(split_part(split_part({without_scheme}, '/', 1), ':', 1), '[^a-zA-Z0-9.-]', '', 'g')"


def _first_non_empty(*paths: str) -> str:
    return (
        "coalesce("
        + "".join(f"nullif(source ->> '$.{path}', ''), " for path in paths)
        + "'')"
    )


def _truncated_text(*paths: str) -> str:
    text = sql.replace_newlines(_first_non_empty(*paths))
    return f"CASE WHEN length({text}) > 5000 THEN left({text}, 5000) || '...' ELSE {text} END"


def _parsed_responses(table: str) -> str:
    return f"""(
        SELECT *, {sql.json_object("body")} AS answer, coalesce(len(json_keys(answer)) > 0, false) AS usable,
            CASE WHEN json_type(answer, '$.items') = 'ARRAY' THEN json_extract(answer, '$.items[*]') END AS items
        FROM {table})"""


PAGES = _parsed_responses("bounty_pages")
DETAILS = f"(SELECT * FROM {_parsed_responses('bounty_details')} WHERE usable AND report_key <> '')"

LISTED_REPORTS = f"""(
    SELECT *, coalesce(nullif(nullif(summary ->> 'id', '0'), ''), summary ->> 'local_id', '') AS report_key
    FROM (
        SELECT request_id, program_slug, fetched_at, generate_subscripts(items, 1)::INT AS item_no,
            unnest(items) AS summary
        FROM {PAGES}))"""

_REPORTS_WITH_DETAILS = f"""(
    SELECT r.*, d.fetch_id, coalesce(d.answer, r.summary) AS source
    FROM {LISTED_REPORTS} r
    LEFT JOIN (SELECT * FROM {DETAILS} QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY report_key)) d
    USING (report_key))"""

_RISK = f"""CASE {sql.strip_whitespace(f"lower({_first_non_empty('criticity', 'cvss.criticity')})")}
    WHEN 'c' THEN 'CRITICAL' WHEN 'critical' THEN 'CRITICAL' WHEN 'h' THEN 'HIGH' WHEN 'high' THEN 'HIGH'
    WHEN 'm' THEN 'MEDIUM' WHEN 'medium' THEN 'MEDIUM' WHEN 'l' THEN 'LOW' WHEN 'low' THEN 'LOW' END"""

_PENDING = f"""(fetch_id IS NOT NULL AND {_first_non_empty("ask_for_fix_verification_status")} = 'PENDING'
    AND lower({_first_non_empty("workflow_state", "status.workflow_state", "workflow.state")}) = 'accepted')"""

_EXPORT_COLUMNS = f"""
    program_slug, {_first_non_empty("local_id")} AS cve, {_RISK} AS risk, {scope_host(_first_non_empty("scope"))} AS host, '0' AS port,
    {_first_non_empty("title")} AS name, {_truncated_text("description_html", "description")} AS description,
    {_truncated_text("remediation_link", "bug_type.remediation_link", "description_html", "description")} AS solution,
    '' AS plugin_output, '' AS vpr_score"""

REPORT_LISTING = f"""
SELECT request_id, item_no, program_slug, report_key, fetch_id, {_first_non_empty("title")} AS title FROM {_REPORTS_WITH_DETAILS}
"""

PENDING_EXPORT = f"SELECT {_EXPORT_COLUMNS} FROM {_REPORTS_WITH_DETAILS} WHERE risk IS NOT NULL AND {_PENDING}"

UNFILTERED_EXPORT = f"""
SELECT {_EXPORT_COLUMNS}, fetch_id IS NOT NULL AS from_detail FROM {_REPORTS_WITH_DETAILS} WHERE risk IS NOT NULL
"""

SUMMARY_EXPORT = f"SELECT {_EXPORT_COLUMNS} FROM (SELECT *, summary AS source FROM {LISTED_REPORTS}) WHERE risk IS NOT NULL"

EXPORTED_FINDINGS = f"""
SELECT coalesce(nullif(cve, ''), 'UNKNOWN') AS cve, risk, coalesce(nullif(host, ''), 'unknown') AS host,
    0::BIGINT AS port, coalesce(nullif(name, ''), 'Unknown Vulnerability') AS name,
    coalesce(nullif(description, ''), 'No description available') AS description,
    coalesce(nullif(solution, ''), 'No remediation available') AS remediation, '' AS evidence, '' AS vpr_score
FROM ({PENDING_EXPORT})
"""

# Recompute each report's state from scratch for every day on which data was fetched for it.
EXPORT_CHANGES = f"""
WITH reports AS (
    SELECT program_slug, report_key, min(timezone('UTC', fetched_at)::DATE) AS listed_on FROM {LISTED_REPORTS} GROUP BY ALL
), fetched AS (
    SELECT report_key, fetch_id, answer, timezone('UTC', fetched_at)::DATE AS fetched_on FROM {DETAILS}
), days AS (
    SELECT DISTINCT program_slug, report_key, greatest(listed_on, fetched_on) AS change_date
    FROM reports JOIN fetched USING (report_key)
), latest AS (
    SELECT program_slug, report_key, change_date, max(fetch_id) AS fetch_id, arg_max(answer, fetch_id) AS source
    FROM days JOIN fetched USING (report_key) WHERE fetched_on <= change_date GROUP BY ALL
), states AS (
    SELECT *, if(pending AND risk IS NOT NULL, [risk, host, name, cve, description, solution], NULL) AS state
    FROM (SELECT report_key, change_date, fetch_id, {_PENDING} AS pending, {_EXPORT_COLUMNS} FROM latest)
), steps AS (
    SELECT *, lag(state) OVER (PARTITION BY program_slug, report_key ORDER BY change_date) AS earlier FROM states
)
SELECT program_slug, report_key, change_date,
    CASE WHEN earlier IS NULL THEN 'entered' WHEN state IS NULL THEN 'left' ELSE 'updated' END AS change, fetch_id,
    coalesce(state, earlier)[1] AS risk, coalesce(state, earlier)[2] AS host, coalesce(state, earlier)[3] AS name
FROM steps WHERE state IS DISTINCT FROM earlier
"""

EXPORT_FUNNEL = f"""
SELECT program_slug, count(*) AS listed, count(*) FILTER (pending AND risk IS NOT NULL) AS exported,
    count(*) FILTER (NOT pending) AS skipped_status, count(*) FILTER (pending AND risk IS NULL) AS skipped_criticality,
    count(*) FILTER (report_key <> '' AND fetch_id IS NULL) AS failed_details
FROM (SELECT *, {_PENDING} AS pending, {_RISK} AS risk FROM {_REPORTS_WITH_DETAILS}) GROUP BY program_slug
"""

SCOPE_HOSTS = f"""
SELECT scope, {scope_host("scope")} AS host, count(*) AS report_count
FROM (SELECT coalesce(summary ->> 'scope', '') AS scope FROM {LISTED_REPORTS}) GROUP BY scope
"""

PROGRAM_TOTALS = f"""
SELECT grouping(program_slug) = 1 AS is_total, program_slug, count(usable) AS page_count,
    count(*) FILTER (NOT usable) AS failed_pages, count(report_key) AS report_count,
    count(DISTINCT nullif(report_key, '')) AS distinct_reports
FROM (SELECT program_slug, usable FROM {PAGES} UNION ALL BY NAME SELECT program_slug, report_key FROM {LISTED_REPORTS})
GROUP BY ROLLUP (program_slug)
"""

PAGINATION_STOPS = f"""
WITH RECURSIVE landed AS (
    SELECT program_slug, page_offset, coalesce(len(items), 0) AS size,
        try_cast(answer ->> '$.pagination.total' AS BIGINT) AS total
    FROM {PAGES} WHERE usable QUALIFY request_id = max(request_id) OVER (PARTITION BY program_slug, page_offset)
), walk AS (
    SELECT DISTINCT program_slug, 0::BIGINT AS pages_used, 0::BIGINT AS collected, NULL::BIGINT AS announced,
        NULL::VARCHAR AS stop_reason
    FROM bounty_pages
    UNION ALL
    SELECT w.program_slug, pages_used + if(size > 0, 1, 0), collected + coalesce(size, 0),
        if(size > 0, total, announced),
        CASE WHEN size IS NULL THEN 'failed' WHEN size = 0 THEN 'empty_page'
            WHEN collected + size >= coalesce(total, 0) THEN 'total_reached' END
    FROM walk w LEFT JOIN landed p ON p.program_slug = w.program_slug AND p.page_offset = 100 * w.pages_used
    WHERE stop_reason IS NULL
)
SELECT * FROM walk WHERE stop_reason IS NOT NULL
"""
