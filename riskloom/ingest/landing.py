"""Load folders of report files into a store and report the outcome for every file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.adapters.spec import Adapter
from riskloom.ingest.core import RejectedFileError
from riskloom.ingest.in_parts import FileIngest
from riskloom.ingest.store import CHECKS, FINDINGS, QUARANTINE, REJECTS, UploadStore
from riskloom.operators.ordered import latest_per_group
from riskloom.schemas import URGENT_RISKS
from riskloom.sources.files import Paths, as_uploads, list_files
from riskloom.storage.workspace import materialize

LABELS = ("upload_id", "adapter", "product", "media_type")


def load_landing_folder(
    store: UploadStore,
    folder: str,
    manifest: DataFrame,
    catalog: DataFrame,
    strict: bool = False,
) -> DataFrame:
    """Load new files under `folder` with their adapters and return every file's size, verdict and stored row counts.

    The `manifest` provides each file's `relative_path` and `LABELS`, and is deduplicated by path, keeping the highest
    `upload_id`. Unlisted files have no adapter. Listed files that are missing are reported as 'absent' and loaded by
    the first run that finds them. Rejected files, including empty ones, are quarantined with their path and reason.
    With `strict`, the first missing or rejected file raises `RejectedFileError` instead, and nothing is stored.
    """
    entries = latest_per_group(
        manifest.select("relative_path", *LABELS), ["relative_path"], LABELS
    )
    files = list_files(store.spark, folder).join(entries, "relative_path", "full")
    files = materialize(
        files.withColumn("upload_id", F.coalesce("upload_id", "file_id"))
    )
    missing_files = files.where("path IS NULL").withColumn("verdict", F.lit("absent"))
    if strict and (first_missing := missing_files.orderBy("relative_path").first()):
        raise RejectedFileError(
            f"{first_missing.relative_path}: the file is in the manifest but has not landed"
        )

    uploads = files.where("path IS NOT NULL").selectExpr(
        *LABELS, "path AS file_name", "modified_at AS received_at", "path", "size_bytes"
    )
    if commit := store.stage(uploads, FileIngest(catalog=catalog)):
        if strict and (
            first_rejected := commit.read(QUARANTINE)
            .select("file_name", "refusal")
            .orderBy("file_name")
            .first()
        ):
            raise RejectedFileError(
                f"{first_rejected.file_name}: {first_rejected.refusal}"
            )
        commit.publish()

    stored = store.read(FINDINGS).selectExpr("upload_id", "true AS is_finding")
    stored = (
        stored.union(store.read(CHECKS).selectExpr("upload_id", "false"))
        .groupBy("upload_id")
        .agg(
            F.expr("count_if(is_finding) AS stored_findings"),
            F.expr("count_if(NOT is_finding) AS stored_checks"),
        )
    )
    verdicts = store.verdicts().select("upload_id", "verdict")
    file_statuses = uploads.select("upload_id", "adapter", "size_bytes").join(
        verdicts, "upload_id"
    )
    file_statuses = file_statuses.union(missing_files.select(file_statuses.columns))
    return file_statuses.join(stored, "upload_id", "left").fillna(
        0, ["stored_findings", "stored_checks"]
    )


def load_report_folder(
    store: UploadStore,
    folder: Paths,
    adapter: Adapter,
    media_type: str | None = None,
    suffix: str = "",
) -> DataFrame:
    """Load one vulnerability tool's new files (of any size) ending in `suffix`, and return `get_file_stats`."""
    files = list_files(store.spark, folder).where(F.col("path").endswith(suffix))
    store.load(
        as_uploads(files, adapter.name, media_type=media_type), FileIngest([adapter])
    )
    return get_file_stats(store)


def get_file_stats(store: UploadStore) -> DataFrame:
    """Return each processed file's verdict and its record, finding, urgent finding, CVE and description size totals."""
    findings = store.read(FINDINGS).select(
        "upload_id", "risk", "cve", F.length("description").alias("chars")
    )
    records = findings.unionByName(
        store.read(REJECTS).select("upload_id"), allowMissingColumns=True
    )
    stats = records.groupBy("upload_id").agg(
        F.count("*").alias("records_in"),
        F.count("risk").alias("stored_findings"),
        F.count_if(F.col("risk").isin(*URGENT_RISKS)).alias("urgent_findings"),
        F.expr("count(DISTINCT nullif(cve, '')) AS cve_count"),
        F.sum("chars").alias("description_chars"),
    )
    return (
        store.verdicts().drop("received_at").join(stats, "upload_id", "left").fillna(0)
    )
