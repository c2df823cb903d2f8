"""Parse and summarize bug-bounty reports from raw list and detail API responses."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.expressions import evaluate_once, with_value
from riskloom.functions.network import scope_host
from riskloom.functions.text import first_non_empty, or_empty
from riskloom.operators.joins import lookup
from riskloom.operators.ordered import (
    with_window_measures,
    latest_per_group,
    position,
    previous,
    running_total,
)
from riskloom.operators.sizing import repartition_for_parallelism
from riskloom.sources.json_text import document, is_non_empty_object
from riskloom.sources.tables import read_table, read_tables

PAGE_SIZE = 100

REPORT_SCHEMA = """struct<
    id string, local_id string, title string, scope string, criticity string, cvss struct<criticity string>,
    description string, description_html string, remediation_link string, bug_type struct<remediation_link string>,
    workflow_state string, status struct<workflow_state string>, workflow struct<state string>,
    ask_for_fix_verification_status string>"""
PAGE_SCHEMA = f"struct<items array<{REPORT_SCHEMA}>, pagination struct<total bigint>>"

# Key used to request a listed report's detail: its id, falling back to its local id, then ''.
REPORT_KEY = (
    "coalesce(IF(summary.id IN ('0', ''), NULL, summary.id), summary.local_id, '')"
)


def parse_responses(
    responses_df: DataFrame, partition_key: str, schema: str
) -> DataFrame:
    """Replace `body` with the parsed `answer`, which is null for failed requests (anything but a non-empty object)."""

    def parse_if_valid(node: Column) -> Column:
        return F.when(is_non_empty_object(node), F.try_variant_get(node, "$", schema))

    return evaluate_once(
        repartition_for_parallelism(responses_df, partition_key),
        answer=with_value(document("body"), parse_if_valid),
    ).drop("body")


def parse_pages(pages_df: DataFrame) -> DataFrame:
    return parse_responses(pages_df, "request_id", PAGE_SCHEMA)


def parse_valid_details(details_df: DataFrame) -> DataFrame:
    return parse_responses(
        details_df.where("report_key != ''"), "fetch_id", REPORT_SCHEMA
    ).where("answer IS NOT NULL")


def listed_reports(pages_df: DataFrame) -> DataFrame:
    """Explode each page into one row per report, with its `item_no`, `report_key` and `summary`."""
    items_df = parse_pages(pages_df).selectExpr(
        "*", "posexplode(answer.items) AS (place, summary)"
    )
    return items_df.selectExpr(
        "request_id",
        "program_slug",
        "fetched_at",
        "place + 1 AS item_no",
        f"{REPORT_KEY} AS report_key",
        "summary",
    )


def extract_report_fields(
    report_col: str, field_paths: Mapping[str, Sequence[str]], prefix: str = ""
) -> dict[str, Column]:
    """Map each name in `field_paths` to its first non-empty source field in a summary or detail struct, or ''."""
    return {
        prefix
        + name: first_non_empty(
            *(f"{report_col}.{path}" for path in source_paths), default=""
        )
        for name, source_paths in field_paths.items()
    }


def enrich_reports(
    pages_df: DataFrame,
    details_df: DataFrame | None,
    field_paths: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Return the listed reports with a column per name in `field_paths`: its first non-empty source field, or ''.

    Fields come from a report's latest valid detail, which fully replaces the summary: missing fields are
    not backfilled. Reports without a valid detail fall back to their summary and have a null `fetch_id`.
    """
    reports_df = (
        listed_reports(pages_df)
        .withColumns(extract_report_fields("summary", field_paths))
        .drop("summary")
    )
    if details_df is None:
        return reports_df.withColumn("fetch_id", F.lit(None).cast("bigint"))
    parsed_details_df = parse_valid_details(details_df).withColumns(
        extract_report_fields("answer", field_paths, "detail_")
    )
    latest_details_df = latest_per_group(
        parsed_details_df.drop("answer", "fetched_at"), ["report_key"], ["fetch_id"]
    )
    joined_df = lookup(reports_df, latest_details_df, ["report_key"], "left")
    resolved_cols = {
        name: F.expr(f"nvl2(fetch_id, detail_{name}, {name})") for name in field_paths
    }
    return joined_df.withColumns(resolved_cols).select(*reports_df.columns, "fetch_id")


def bounty_report_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reports on all pages, each with its title and the `fetch_id` of its detail."""
    pages_df, details_df = read_tables(
        spark, data_dir, "bounty_pages", "bounty_details"
    )
    reports_df = enrich_reports(pages_df, details_df, {"title": ["title"]})
    return reports_df.select(
        "request_id", "item_no", "program_slug", "report_key", "fetch_id", "title"
    )


def scope_hosts(pages_df: DataFrame) -> DataFrame:
    """Return each raw scope with its normalized host and the number of listed reports."""
    scopes_df = listed_reports(pages_df).select(
        or_empty("summary.scope").alias("scope")
    )
    return scopes_df.groupBy("scope").agg(
        scope_host("scope").alias("host"), F.count("*").alias("report_count")
    )


def bounty_scope_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the free-form scopes of all listed reports to hostnames."""
    return scope_hosts(read_table(spark, data_dir, "bounty_pages"))


def program_totals(pages_df: DataFrame) -> DataFrame:
    """Count pages, failed pages, listed reports and distinct reports per program, plus a grand total row."""
    items_df = parse_pages(pages_df).selectExpr(
        "program_slug", "answer IS NULL AS failed", "answer.items"
    )
    items_df = items_df.selectExpr("*", "posexplode_outer(items) AS (place, summary)")
    key_counts_df = items_df.groupBy(
        "program_slug", F.expr(f"nullif({REPORT_KEY}, '') AS report_key")
    ).agg(
        F.expr("count_if(coalesce(place, 0) = 0) AS page_count"),
        F.expr("count_if(failed) AS failed_pages"),
        F.expr("count(place) AS report_count"),
    )
    agg_exprs = [
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("page_count", "failed_pages", "report_count")
        ),
        F.count_distinct("report_key").alias("distinct_reports"),
    ]
    programs_df = (
        key_counts_df.groupBy("program_slug")
        .agg(*agg_exprs)
        .selectExpr("false AS is_total", "*")
    )
    return programs_df.union(
        key_counts_df.agg(*agg_exprs).selectExpr("true", "NULL", "*")
    )


def bounty_program_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the collected reports per program and overall."""
    return program_totals(read_table(spark, data_dir, "bounty_pages"))


def simulate_pagination(pages_df: DataFrame) -> DataFrame:
    """Determine where and why a client paginating through each program's reports would stop.

    Pagination stops at a page with no items ('empty_page'), when the cumulative report count reaches the
    page's reported total ('total_reached'), or when the next page is missing or invalid ('failed').
    """
    aligned_df = pages_df.where(f"page_offset >= 0 AND page_offset % {PAGE_SIZE} = 0")
    valid_df = (
        parse_pages(aligned_df)
        .where("answer IS NOT NULL")
        .selectExpr(
            *("program_slug", "page_offset", "request_id"),
            "coalesce(array_size(answer.items), 0) AS items",
            "answer.pagination.total",
        )
    )
    numbered_df = with_window_measures(
        latest_per_group(valid_df, ["program_slug", "page_offset"], ["request_id"]),
        keys=["program_slug"],
        order=["page_offset"],
        longest=pages_df.count(),
        page_no=position(),
        collected=running_total("items"),
        before=previous(F.struct("total")),
    )
    contiguous_df = numbered_df.where(
        f"page_offset = (page_no - 1) * {PAGE_SIZE}"
    ).selectExpr(
        "program_slug",
        "page_no",
        "IF(items = 0, page_no - 1, page_no) AS pages_used",
        "collected",
        "IF(items = 0, before.total, total) AS announced",
        """CASE WHEN items = 0 THEN 'empty_page'
                WHEN collected >= coalesce(total, 0) THEN 'total_reached' END AS stop_reason""",
    )
    outcome = F.struct("pages_used", "collected", "announced", "stop_reason")
    first_stop = F.min_by(outcome, F.expr("IF(stop_reason IS NULL, NULL, page_no)"))
    outcomes_df = contiguous_df.groupBy("program_slug").agg(
        F.coalesce(first_stop, F.max_by(outcome, "page_no")).alias("end")
    )
    programs_df = (
        pages_df.select("program_slug")
        .distinct()
        .join(outcomes_df, "program_slug", "left")
    )
    return programs_df.select("program_slug", "end.*").fillna(
        {"pages_used": 0, "collected": 0, "stop_reason": "failed"}
    )


def bounty_page_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where pagination stopped for each program, to detect incomplete report lists."""
    return simulate_pagination(read_table(spark, data_dir, "bounty_pages"))
