"""Load jobs for a single tool's uploads.

Each job writes the tool's findings or checks to a store, along with rejected records, quarantined files
and their rejection reasons, and returns the stored findings or checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import adapters
from riskloom.adapters.spec import Adapter
from riskloom.ingest.core import Ingest
from riskloom.ingest.store import CHECKS, FINDINGS, UploadStore
from riskloom.operators.sizing import broadcast_if_small
from riskloom.schemas import FINDING
from riskloom.sources.tables import read_table


def filter_by_adapter(
    uploads: DataFrame, adapter: Adapter, catalog: DataFrame | None = None
) -> DataFrame:
    """Return the uploads submitted for the given adapter."""
    if not adapter.from_catalog:
        return uploads.where(F.col("adapter") == adapter.name)
    mapped_adapters = catalog.where(
        F.isnotnull("source_headers")
        & (F.col("plugin_type") == adapter.rules.kind.plugin_type)
    )
    return uploads.join(broadcast_if_small(mapped_adapters), "adapter", "left_semi")


def vuln_csv_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load findings from the CSV exports of network vulnerability scans."""
    return _load_adapter_uploads(spark, data_dir, store_dir, adapters.VULN_CSV)


def compliance_csv_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load checks from compliance scan exports, splitting each description into title, explanation and evidence."""
    return _load_adapter_uploads(spark, data_dir, store_dir, adapters.COMPLIANCE_CSV)


def benchmark_csv_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load checks from benchmark audits, extracting the host from the benchmark label."""
    return _load_adapter_uploads(spark, data_dir, store_dir, adapters.BENCHMARK_CSV)


def container_json_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load findings from container scans that nest vulnerabilities under targets."""
    return _load_adapter_uploads(
        spark, data_dir, store_dir, adapters.CONTAINER_JSON, layout="modern"
    )


def container_legacy_json_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load findings from container scans in the legacy flat layout."""
    return _load_adapter_uploads(
        spark, data_dir, store_dir, adapters.CONTAINER_JSON, layout="legacy"
    )


def dependency_json_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load findings from dependency scans, including each file's detected layout."""
    return _load_adapter_uploads(
        spark, data_dir, store_dir, adapters.DEPENDENCY_JSON, "layout"
    )


def code_json_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load findings from static-analysis JSON reports; `port` is the line number where the match starts."""
    return _load_adapter_uploads(spark, data_dir, store_dir, adapters.CODE_JSON)


def code_csv_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load findings from static-analysis CSV exports; `port` is the first line number cited in the evidence."""
    return _load_adapter_uploads(spark, data_dir, store_dir, adapters.CODE_CSV)


def web_xml_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load findings from the XML exports of web application scans."""
    return _load_adapter_uploads(spark, data_dir, store_dir, adapters.WEB_XML)


def bounty_csv_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load findings from bug-bounty CSV exports; `cve` is the report number."""
    return _load_adapter_uploads(spark, data_dir, store_dir, adapters.BOUNTY_CSV)


def multi_format_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load findings from a tool that exports CSV, a JSON array or a JSON object with `items`."""
    return _load_adapter_uploads(spark, data_dir, store_dir, adapters.MULTI_FORMAT)


def mapped_vuln_csv_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load findings from every tool whose CSV headers are declared in the adapter catalog."""
    return _load_adapter_uploads(
        spark, data_dir, store_dir, adapters.MAPPED_FINDINGS, "adapter"
    )


def mapped_compliance_csv_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load checks from every tool whose CSV headers are declared in the adapter catalog."""
    return _load_adapter_uploads(
        spark, data_dir, store_dir, adapters.MAPPED_CHECKS, "adapter"
    )


def _load_adapter_uploads(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    adapter: Adapter,
    *lineage_cols: str,
    layout: str | None = None,
) -> DataFrame:
    catalog = read_table(spark, data_dir, "adapters") if adapter.from_catalog else None
    store = UploadStore(spark, store_dir)
    uploads = filter_by_adapter(
        read_table(spark, data_dir, "uploads"), adapter, catalog
    )
    store.load(uploads, Ingest([adapter], catalog, only_layout=layout))
    schema = adapter.rules.kind
    if schema is FINDING:
        rows = store.read(FINDINGS)
    else:
        rows = store.read(CHECKS).withColumn(
            "risk", F.expr("IF(risk_assigned, NULL, risk)")
        )
    if layout:
        rows = rows.where(F.col("layout") == layout)
    return filter_by_adapter(rows, adapter, catalog).select(
        "upload_id", *lineage_cols, *schema.columns
    )
