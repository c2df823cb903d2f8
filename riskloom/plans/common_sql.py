"""Shared SQL fragments for the DuckDB reference queries that define each job's expected output.

Each `*_sql` module implements the jobs of its sibling module as simply as possible, without optimizing for
scale. The tests compare the two. Tables are registered as views of the same name, and timestamps are in UTC.
"""

from __future__ import annotations

RISK_LEVELS = "('CRITICAL', 'HIGH', 'MEDIUM', 'LOW')"
RISK_LEVEL_LIST = "['CRITICAL', 'HIGH', 'MEDIUM', 'LOW']"
WHITE_SPACE = r"[\t\n\v\f\r\x{85}\p{Z}]"
MICROS_PER_DAY = "86400000000"

SCANS = "(SELECT * REPLACE (timezone('UTC', scanned_at) AS scanned_at) FROM scans)"


def rank(label: str) -> str:
    return f"list_position({RISK_LEVEL_LIST}, upper({label}))"


def worst_risk(label: str) -> str:
    return f"{RISK_LEVEL_LIST}[min({rank(label)})]"


def port(column: str) -> str:
    return f"coalesce(CASE WHEN regexp_full_match({column}, ' *[+-]?[0-9]+ *') THEN try_cast({column} AS BIGINT) END, 0)"


def cve_id(column: str) -> str:
    normalized = f"trim(upper({column}), ' ')"
    return f"CASE WHEN regexp_full_match({normalized}, 'CVE-[0-9]{{4}}-[0-9]{{4,}}') THEN {normalized} END"


def score(column: str) -> str:
    return rf"CASE WHEN regexp_full_match({column}, '[0-9]+(\.[0-9]+)?') THEN {column}::DOUBLE END"


def extract_or_null(text: str, pattern: str) -> str:
    return f"CASE WHEN regexp_matches({text}, '{pattern}') THEN regexp_extract({text}, '{pattern}', 1) END"


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


def replace_newlines(text: str, replacement: str = "<br/>") -> str:
    return f"replace({text}, chr(10), '{replacement}')"


def json_object(text: str) -> str:
    return f"CASE WHEN json_type(try_cast({text} AS JSON)) = 'OBJECT' THEN try_cast({text} AS JSON) END"


NETWORK_FINDING = f"""
    coalesce(cve, '') AS cve, upper(risk) AS risk, coalesce(host, 'unknown') AS host, {port("port")} AS port,
    coalesce(name, 'Unknown Vulnerability') AS name,
    coalesce({replace_newlines("description", " <br/> ")}, 'No description available') AS description,
    coalesce({replace_newlines("solution", " <br/> ")}, 'No remediation available') AS remediation,
    coalesce({replace_newlines("plugin_output", " <br/> ")}, '') AS evidence, coalesce(vpr_score, '') AS vpr_score"""

RATED_RECORDS = f"(SELECT DISTINCT * FROM vuln_rows WHERE upper(risk) IN {RISK_LEVELS})"

CONTROL_TITLE = extract_or_null("description", r"^([^\n]*): \[[^\n]*\]")


def connected_components_cte(links_query: str) -> str:
    """Build a WITH clause that computes connected components.

    `links` holds the `member` and `link` rows of `links_query`. `groups` maps each member to its component's
    smallest member, `head`.
    """
    return f"""WITH RECURSIVE links AS ({links_query}),
    neighbours AS (SELECT DISTINCT a.member, b.member AS other FROM links a JOIN links b USING (link)),
    reached AS (
        SELECT member, member AS origin FROM links
        UNION SELECT other, origin FROM reached JOIN neighbours USING (member) WHERE origin < other),
    groups AS (SELECT member, min(origin) AS head FROM reached GROUP BY member)"""
