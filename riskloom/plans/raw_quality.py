"""Data quality reports on raw scheduled scan records, before conforming fills defaults or drops rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.network import extract_integer
from riskloom.functions.text import or_default
from riskloom.operators.validation import malformed_cve, malformed_score
from riskloom.schemas import MAX_PORT, RISKS, STATUSES
from riskloom.sources.tables import read_table

# Source columns in each table that map to required output columns.
REQUIRED_COLUMNS = {
    "vuln_rows": ("risk", "host", "port", "name", "description", "solution"),
    "audit_rows": ("risk", "host", "port", "description", "solution"),
    "web_rows": ("severity", "host", "name"),
}

# The label column used to filter each table's records, and its accepted values.
LABEL_COLUMNS = {
    "vuln_rows": ("risk", RISKS),
    "audit_rows": ("risk", STATUSES),
    "web_rows": ("severity", RISKS),
}


def find_rule_violations(records: DataFrame) -> DataFrame:
    """Return one row for each raw value in a network scan record that violates a finding validation rule."""
    violation_conditions = {
        "risk": F.isnull("risk") | ~F.upper("risk").isin(*RISKS, "NONE"),
        "host": F.isnull("host"),
        "name": F.isnull("name"),
        "description": F.isnull("description"),
        "port": F.isnotnull("port")
        & (extract_integer("port", r"\A([0-9]+)\z", MAX_PORT + 1) > MAX_PORT),
        "cve": malformed_cve(),
        "vpr_score": malformed_score(),
    }
    structs = (
        F.when(condition, F.expr(f"struct('{name}' AS field_name, {name} AS cell)"))
        for name, condition in violation_conditions.items()
    )
    violations = records.select("scan_id", "record_no", F.inline(F.array(*structs)))
    return violations.where("field_name IS NOT NULL").distinct()


def raw_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw network scan values that violate the finding validation rules."""
    return find_rule_violations(read_table(spark, data_dir, "vuln_rows"))


def null_counts(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows, nulls and blank strings per scan for each of `columns`."""
    count_structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.expr("count(*) AS row_count"),
            F.expr(f"count_if({name} IS NULL) AS null_count"),
            F.expr(rf"count_if(ltrim(' \t\r\n', {name}) = '') AS blank_count"),
        )
        for name in columns
    )
    return (
        records.groupBy("scan_id")
        .agg(F.array(*count_structs).alias("counts"))
        .select("scan_id", F.inline("counts"))
    )


def required_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls and blanks in each scan's required columns, including redelivered rows."""
    return _union_table_reports(
        (table, null_counts(read_table(spark, data_dir, table), columns))
        for table, columns in REQUIRED_COLUMNS.items()
    )


def label_distribution(
    records: DataFrame, label_col: str, valid_labels: Sequence[str]
) -> DataFrame:
    """Return each raw label with its row count, its share of rows and whether conforming accepts it."""
    counts = records.groupBy(F.col(label_col).alias("label")).agg(
        F.count("*").alias("row_count")
    )
    return counts.withColumns(
        {
            "share": F.col("row_count") / records.select(F.count("*")).scalar(),
            "kept": or_default(F.upper("label").isin(*valid_labels), False),
        }
    )


def raw_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw risk and status labels of all scheduled scans to help diagnose missing output rows."""
    return _union_table_reports(
        (
            table,
            label_distribution(
                read_table(spark, data_dir, table), label_col, valid_labels
            ),
        )
        for table, (label_col, valid_labels) in LABEL_COLUMNS.items()
    )


def _union_table_reports(reports: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    tagged_reports = (
        report.select(F.lit(table).alias("source_table"), "*")
        for table, report in reports
    )
    return reduce(DataFrame.union, tagged_reports)
