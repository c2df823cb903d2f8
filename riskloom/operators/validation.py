"""Data quality checks for conformed rows. Each validation is a single aggregation over its input."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.identifiers import CVE_PATTERN, SCORE_PATTERN
from riskloom.functions.text import matches
from riskloom.schemas import (
    CHECK,
    CHECK_RISKS,
    FINDING,
    MAX_PORT,
    FREE_TEXT_FIELDS,
    RISKS,
    STATUSES,
    require_columns,
)


def malformed_cve() -> Column:
    return ~matches("cve", f"({CVE_PATTERN})?")


def malformed_score() -> Column:
    return ~matches("vpr_score", f"({SCORE_PATTERN})?")


def finding_violations(
    free_form_id: Column | bool, port_is_line: Column | bool
) -> dict[str, Column]:
    """Map each rule name to the condition under which a finding violates it."""
    return {
        "null_rows": _any_null(FINDING.columns),
        "bad_risk": _null_or_not_in("risk", RISKS),
        "bad_cve": malformed_cve() & ~F.lit(free_form_id),
        "bad_port": _port_out_of_range() & ~F.lit(port_is_line),
        "raw_newlines": _has_line_feed(),
        "bad_score": malformed_score(),
    }


def check_violations() -> dict[str, Column]:
    return {
        "null_rows": _any_null(
            col_name for col_name in CHECK.columns if col_name != "risk"
        ),
        "bad_status": _null_or_not_in("status", STATUSES),
        "bad_risk": F.isnotnull("risk") & _null_or_not_in("risk", CHECK_RISKS),
        "bad_port": _port_out_of_range(),
        "raw_newlines": _has_line_feed(),
    }


def broken_rules(violations: Mapping[str, Column]) -> Column:
    """Return an array column with the names of the rules each row violates."""
    return F.array_compact(
        F.array(
            *(
                F.when(condition, rule_name)
                for rule_name, condition in violations.items()
            )
        )
    )


def validate_findings(
    findings_df: DataFrame,
    by: Sequence[str] = (),
    free_form_id: Column | bool = False,
    port_is_line: Column | bool = False,
) -> DataFrame:
    """Count violations per rule for each group of `by`, and flag whether the group `passed`.

    Raises `SchemaError` unless the remaining columns match the finding schema exactly. `free_form_id` exempts
    rows whose `cve` is a report number, and `port_is_line` exempts rows whose `port` is a source line number.
    """
    require_columns(findings_df.drop(*by).dtypes, FINDING.columns)
    return _build_validation_report(
        findings_df, by, finding_violations(free_form_id, port_is_line), {}
    )


def validate_checks(checks_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Validate checks as `validate_findings` does findings. `nonzero_ports` and `statuses` are informational only."""
    require_columns(checks_df.drop(*by).dtypes, CHECK.columns)
    info_metrics = {
        "nonzero_ports": F.expr("count_if(port != 0)"),
        "statuses": F.array_join(F.sort_array(F.collect_set("status")), ","),
    }
    return _build_validation_report(checks_df, by, check_violations(), info_metrics)


def _build_validation_report(
    df: DataFrame,
    by: Sequence[str],
    violations: Mapping[str, Column],
    info_metrics: Mapping[str, Column],
) -> DataFrame:
    counts_df = df.groupBy(*by).agg(
        F.count("*").alias("row_count"),
        *(
            F.count_if(condition).alias(rule_name)
            for rule_name, condition in violations.items()
        ),
        *(metric.alias(name) for name, metric in info_metrics.items()),
    )
    return counts_df.withColumn("passed", F.greatest(*violations) == 0)


def _any_null(col_names: Iterable[str]) -> Column:
    return F.greatest(*map(F.isnull, col_names))


def _null_or_not_in(col_name: str, allowed_values: Sequence[str]) -> Column:
    return F.isnull(col_name) | ~F.col(col_name).isin(*allowed_values)


def _port_out_of_range() -> Column:
    return ~F.col("port").between(0, MAX_PORT)


def _has_line_feed() -> Column:
    return F.greatest(
        *(F.contains(col_name, F.lit("\n")) for col_name in FREE_TEXT_FIELDS)
    )
