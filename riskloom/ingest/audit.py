"""Reconcile a landing folder against its manifest before ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.sources.files import list_files, with_sha256
from riskloom.storage.store import Store, Table
from riskloom.storage.workspace import materialize

LANDING_AUDIT = Table(
    "landing_audit",
    {
        "relative_path": "string",
        "listed_bytes": "bigint",
        "found_bytes": "bigint",
        "verdict": "string",
    },
)

VERDICT = """CASE
    WHEN path IS NULL THEN 'absent'
    WHEN is_consistent IS NULL THEN 'unlisted'
    WHEN (sha256 = listed_sha256) IS NOT TRUE THEN 'altered'
    WHEN size_bytes = 0 THEN 'empty'
    ELSE 'intact' END"""


def audit_landing_folder(store: Store, folder: str, manifest: DataFrame) -> DataFrame:
    """Overwrite the store's audit table with the `reconcile_with_manifest` result for a folder tree, and return it."""
    store.replace(
        LANDING_AUDIT,
        reconcile_with_manifest(list_files(store.spark, folder), manifest),
    )
    return store.read(LANDING_AUDIT)


def reconcile_with_manifest(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return one row per `relative_path` in `files` or the manifest, with expected size, actual size and a verdict.

    The verdict is the first of 'absent', 'unlisted', 'altered', 'empty' and 'intact' that applies. The manifest gives
    each path's `size_bytes` and `sha256`; a file with incomplete or conflicting entries cannot be verified and is
    marked 'altered'. Only files whose size matches the manifest are read.
    """
    entry = F.struct(
        F.col("size_bytes").cast("bigint").alias("listed_bytes"),
        F.lower("sha256").alias("listed_sha256"),
    )
    expected_df = manifest.groupBy("relative_path").agg(
        F.min(entry).alias("least"), F.max(entry).alias("greatest")
    )
    expected_df = expected_df.selectExpr(
        "relative_path", "least.*", "least = greatest AS is_consistent"
    )
    joined_df = materialize(files.join(expected_df, "relative_path", "full"))
    needs_checksum = F.expr("(is_consistent AND size_bytes = listed_bytes) IS TRUE")
    hashed_df = with_sha256(joined_df.where(needs_checksum))
    return hashed_df.unionByName(
        joined_df.where(~needs_checksum), allowMissingColumns=True
    ).selectExpr(
        "relative_path",
        "listed_bytes",
        "size_bytes AS found_bytes",
        f"{VERDICT} AS verdict",
    )


def make_manifest(files: DataFrame) -> DataFrame:
    """Build a manifest with the current size and SHA-256 checksum of each file."""
    return with_sha256(files).select("relative_path", "size_bytes", "sha256")
