"""DuckDB reference queries for the raw data quality reports."""

from riskloom.plans import common_sql as sql

_VIOLATIONS = {
    "risk": "risk IS NULL OR upper(risk) NOT IN ('CRITICAL', 'HIGH', 'MEDIUM', 'LOW', 'NONE')",
    "host": "host IS NULL",
    "name": "name IS NULL",
    "description": "description IS NULL",
    "port": "NOT regexp_full_match(port, '0*[0-9]{1,5}') OR try_cast(port AS DOUBLE) > 65535",
    "cve": "cve <> '' AND NOT regexp_full_match(cve, 'CVE-[0-9]{4}-[0-9]{4,}')",
    "vpr_score": f"vpr_score <> '' AND {sql.score('vpr_score')} IS NULL",
}

RULE_VIOLATIONS = " UNION ".join(
    f"SELECT scan_id, record_no, '{name}' AS field_name, {name} AS cell FROM vuln_rows WHERE {condition}"
    for name, condition in _VIOLATIONS.items()
)

NULL_COUNTS = " UNION ALL ".join(
    rf"""SELECT '{table}' AS source_table, scan_id, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({name}) AS null_count, count(*) FILTER (regexp_full_match({name}, '[ \t\r\n]*')) AS blank_count
    FROM {table} GROUP BY scan_id"""
    for table, column_names in {
        "vuln_rows": "risk host port name description solution",
        "audit_rows": "risk host port description solution",
        "web_rows": "severity host name",
    }.items()
    for name in column_names.split()
)

LABEL_DISTRIBUTION = " UNION ALL ".join(
    f"""SELECT '{table}' AS source_table, {label_col} AS label, count(*) AS row_count,
        count(*) / sum(count(*)) OVER () AS share, coalesce(upper({label_col}) IN {valid_labels}, false) AS kept
    FROM {table} GROUP BY {label_col}"""
    for table, label_col, valid_labels in [
        ("vuln_rows", "risk", sql.RISK_LEVELS),
        ("audit_rows", "risk", "('PASSED', 'FAILED', 'WARNING')"),
        ("web_rows", "severity", sql.RISK_LEVELS),
    ]
)
