"""Cross-tool matching of findings that describe the same weakness on the same asset.

| Finding            | Asset                              | Weakness                                    |
| network, web       | hostname or IP address             | CVE, else title                             |
| static analysis    | product, file and line             | CVE, else class, such as "path traversal"   |
| package            | product and package                | CVE, else the non-CVE advisory ID           |

A finding without a CVE inherits it from other findings with the same asset and title, unless they report
multiple CVEs. Matching on these keys avoids pairwise comparisons.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.adapters import (
    CODE_CSV,
    CODE_JSON,
    CONTAINER_JSON,
    DEPENDENCY_JSON,
    FINDING_ADAPTERS,
)
from riskloom.functions.identifiers import canonical_cve
from riskloom.functions.labels import is_risk, risk_name, risk_rank
from riskloom.functions.text import ColumnOrName, capture, first_non_empty, strip
from riskloom.ingest.core import Ingest
from riskloom.operators.joins import lookup
from riskloom.operators.ordered import top_n_per_group
from riskloom.plans.bounty_export import triage_reports
from riskloom.schemas import NULL_DEFAULTS
from riskloom.sources.tables import read_tables
from riskloom.storage.workspace import materialize

PACKAGE_TOOLS = (CONTAINER_JSON.name, DEPENDENCY_JSON.name)
CODE_TOOLS = (CODE_JSON.name, CODE_CSV.name)

# A finding is identified by its record number within an upload or scan, or by its bounty report key.
IDENTITY_COLUMNS = ("tool", "source_id", "record_no")

_HOST_LABEL_CHAR = r"[\p{L}\p{M}\p{N}_-]"


def host_key(host: ColumnOrName) -> Column:
    """Extract the full lowercase hostname or IP address from a URL, wildcard or free text; null if unknown."""
    authority = F.regexp_replace(
        F.lower(strip(host)), r"[a-z][a-z0-9+]*+:\\?/\\?/(?:[^\s/@]*+@)?|\\?/\S*+", ""
    )
    ipv6_address = capture(
        authority, r"\A\[?+([0-9a-f]*+(?::[0-9a-f.]*+){2,})(?:\]|\z)"
    )
    dotted_host = capture(
        authority,
        rf"(?<!{_HOST_LABEL_CHAR})({_HOST_LABEL_CHAR}++(?:\.{_HOST_LABEL_CHAR}++)++)",
    )
    short_hostname = capture(authority, rf"\A({_HOST_LABEL_CHAR}++)(?::[0-9]+)?\z")
    return F.nullif(
        F.coalesce(ipv6_address, dotted_host, short_hostname),
        F.lit(NULL_DEFAULTS["host"]),
    )


def title_key(name: ColumnOrName) -> Column:
    """Normalize a title to lowercase words, removing any trailing `at /path`; null if the title is unknown."""
    base_title = F.regexp_replace(
        F.nullif(name, F.lit(NULL_DEFAULTS["name"])), r" (?:at|in|on) /\S*\s*\z", ""
    )
    return first_non_empty(
        F.trim(F.regexp_replace(F.lower(base_title), r"[^\p{L}\p{N}]+", " "))
    )


def weakness_class(name: ColumnOrName) -> Column:
    """What a rule id `rules.web.path-traversal` and a title `Path traversal in the uploader` have in common."""
    return title_key(F.regexp_replace(name, r"\A\S*\.(?=[^\s.]+\z)| in .*", ""))


def build_address_aliases(web_records: DataFrame) -> DataFrame:
    """Map IP addresses that only ever served one host to its hostname. Shared addresses are excluded as ambiguous."""
    ip_hosts = (
        web_records.select("host_ip", "host")
        .distinct()
        .select("host_ip", host_key("host").alias("name"))
    )
    hostname_bounds = ip_hosts.groupBy("host_ip").agg(
        F.min("name").alias("first"), F.max("name").alias("last")
    )
    return hostname_bounds.where("first = last").selectExpr(
        "host_ip AS asset", "first AS alias"
    )


def match_findings(findings: DataFrame, aliases: DataFrame) -> DataFrame:
    """Deduplicate rated findings and match them by asset and weakness.

    `findings` must have `IDENTITY_COLUMNS`, `product`, `host`, `port`, `cve`, `name`, `evidence` and `risk`.
    `aliases` maps assets to their canonical names.

    Matched findings share a `match_id`, and exactly one of them, with the worst risk, is flagged `is_primary`.
    A finding with no asset or no weakness gets its own `match_id`.
    """
    is_code = F.col("tool").isin(*CODE_TOOLS)
    is_package = F.col("tool").isin(*PACKAGE_TOOLS)
    source_file = capture(
        "evidence",
        r"(?:\ALine \S+ - \S+ in file :|(?:\A|<br/>)\h*+File:)\h*+(.*?)\s*+(?:<br/>|\z)",
    )
    code_location = F.concat(
        first_non_empty(source_file),
        F.lit(":"),
        F.nullif("port", F.lit(0)).cast("string"),
    )
    asset = (
        F.when(is_code, F.concat("product", F.lit(" file "), code_location))
        .when(
            is_package, F.concat("product", F.lit(" package "), first_non_empty("name"))
        )
        .otherwise(host_key("host"))
    )
    title = (
        F.when(is_code, weakness_class("name"))
        .when(is_package, title_key("cve"))
        .otherwise(title_key("name"))
    )
    match_columns = {
        "asset": asset,
        "cve": canonical_cve("cve"),
        "title": title,
        "rank": risk_rank("risk"),
    }
    keyed = (
        findings.where(is_risk("risk"))
        .withColumns(match_columns)
        .select(*IDENTITY_COLUMNS, "name", *match_columns)
    )
    keyed = top_n_per_group(
        keyed, IDENTITY_COLUMNS, ["rank", "asset", "cve", "name"], 1, "copy"
    )
    keyed = lookup(keyed, aliases, ["asset"], "left").withColumn(
        "asset", F.coalesce("alias", "asset")
    )
    keyed = materialize(keyed.drop("alias", "copy"))

    cve_by_title = keyed.groupBy("asset", "title").agg(
        F.expr("IF(min(cve) = max(cve), min(cve), NULL) AS cve_of_title")
    )
    resolved = lookup(keyed, cve_by_title.dropna(), ["asset", "title"], "left")
    resolved = resolved.withColumn(
        "weakness", F.coalesce("cve", "cve_of_title", "title")
    )
    fallback_key = F.when(
        F.expr("asset IS NULL OR weakness IS NULL"), F.struct(*IDENTITY_COLUMNS)
    )
    resolved = materialize(
        resolved.withColumn(
            "match_id", F.md5(F.to_json(F.struct("asset", "weakness", fallback_key)))
        )
    )

    precedence = F.struct("rank", *IDENTITY_COLUMNS)
    match_groups = resolved.groupBy("match_id").agg(
        F.count("*").alias("finding_count"),
        F.size(F.collect_set("tool")).alias("tool_count"),
        F.min(precedence).alias("primary"),
    )
    return lookup(resolved, match_groups, ["match_id"]).select(
        *("match_id", *IDENTITY_COLUMNS, "asset", "weakness", "name"),
        risk_name("rank").alias("risk"),
        *("finding_count", "tool_count"),
        (precedence == F.col("primary")).alias("is_primary"),
    )


def cross_tool_finding_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match findings across all uploads, scheduled scans and bounty reports so that each issue is tracked once."""
    uploads, catalog, network_records, web_records, bounty_pages, bounty_details = (
        read_tables(
            spark,
            data_dir,
            "uploads",
            "adapters",
            "vuln_rows",
            "web_rows",
            "bounty_pages",
            "bounty_details",
        )
    )
    uploaded_findings = (
        Ingest(FINDING_ADAPTERS, catalog).run(uploads).where("table = 'findings'")
    )
    reports = triage_reports(bounty_pages, bounty_details, only_pending=False)
    scan_columns = ("string(scan_id) AS source_id", "record_no", "name")
    sources = [
        uploaded_findings.selectExpr(
            *(
                "adapter AS tool",
                "string(upload_id) AS source_id",
                "bigint(record_no) AS record_no",
            ),
            *("product", "host", "port", "cve", "name", "evidence", "risk"),
        ),
        network_records.selectExpr(
            "'network_scan' AS tool", *scan_columns, "host", "cve", "risk"
        ),
        web_records.selectExpr(
            "'web_scan' AS tool",
            *scan_columns,
            "nvl(nullif(host, ''), host_ip) AS host",
            "severity AS risk",
        ),
        reports.selectExpr(
            "'bounty_report' AS tool",
            # Fall back to a content hash for reports without an ID.
            "coalesce(nullif(report_key, ''), md5(to_json(struct(program_slug, scope, name)))) AS source_id",
            *("1L AS record_no", "scope AS host", "name", "risk"),
        ),
    ]
    findings = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), sources
    )
    return match_findings(findings, build_address_aliases(web_records))
