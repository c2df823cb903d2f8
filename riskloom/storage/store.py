"""Plain Parquet tables with atomic multi-table commits.

    <root>/commit=7/table=findings/category=VA/adapter=vuln_csv/part-*.parquet
    <root>/commit=7/table=current_findings/bucket=12/part-*.parquet
    <root>/commit=7/_PUBLISHED

A run writes to a new commit directory and then creates its marker file. Readers skip directories without
a marker, so a failed run exposes no partial output and can safely be retried. Files are never overwritten,
which also makes the layout safe on object stores. A store supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.schemas import Columns, SchemaError, to_ddl, require_columns
from riskloom.storage.buckets import HashBuckets, RangeBuckets, get_bucket_count
from riskloom.storage.workspace import new_output_path

PUBLISHED_MARKER = "_PUBLISHED"
# `_REPLACES=findings.3.1` marks a commit that supersedes the table's commits from 3 onward, at compaction level 1.
# An optional third number limits the marker to that bucket.
REPLACES_MARKER = "_REPLACES"
# `_BUCKETS=current_findings.64` records the number of hash buckets the commit was written with.
BUCKETS = "_BUCKETS"

# Number of commits to a table, or to one of its buckets, that are compacted into one.
COMPACT_AFTER = 16


@dataclass(frozen=True)
class Table:
    """Definition of a stored table, partitioned either by the `partition_by` columns or by `buckets`.

    With a `key`, writes are upserts: a commit's rows for a key replace all earlier rows for that key, and a row
    matching `removed_if` is a tombstone that deletes the key. A keyed table's buckets must be derived from its key.
    """

    name: str
    columns: Columns
    partition_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    buckets: HashBuckets | RangeBuckets | None = None
    removed_if: str | None = None


class Segment(NamedTuple):
    """One commit's data for one bucket, or for an unbucketed table. `merges` is its compaction level."""

    commit: int
    bucket: int | None = None
    bucket_count: int = 0
    merges: int = 0


class Store:
    """Tables stored under one root directory, which defaults to a new path in the shared working directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or new_output_path(spark, "store")).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own_folders: set[str] = set()

    def read(self, table: Table, touching: DataFrame | None = None) -> DataFrame:
        """Return a table's published rows, or an empty DataFrame with its schema if it has never been written.

        If `touching` is given, prune the read to the buckets that those rows belong to.
        """
        segments = self.pieces(table)
        if touching is not None and segments:
            bucket_ids = touching.select(
                table.buckets.number(segments[0].bucket_count)
            ).distinct()
            affected_buckets = {bucket_id for (bucket_id,) in bucket_ids.collect()}
            segments = [
                segment for segment in segments if segment.bucket in affected_buckets
            ]
        rows = self.scan(table, segments)
        return (
            rows.where(f"({table.removed_if}) IS NOT TRUE")
            if table.removed_if
            else rows
        )

    def write(self, table: Table, rows: DataFrame) -> None:
        """Append rows to a table, or upsert them if it has a key, in a new commit."""
        with self.begin() as commit:
            commit.write(table, rows)

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Replace a table's contents with `rows` in a new commit."""
        with self.begin() as commit:
            commit.write(
                table, rows, bucket_count=table.buckets and get_bucket_count(self.spark)
            )
            commit.supersede(table)

    def begin(self) -> Commit:
        """Begin a commit. When used as a context manager, it is published unless the block raises."""
        return Commit(self, max(self._entries(""), default=0) + 1)

    def compact(self, table: Table) -> None:
        """Rewrite a table as one commit with the currently configured bucket count. Older files are no longer read."""
        self.replace(table, self.read(table))

    def tidy(self, table: Table) -> None:
        """Run tiered compaction on the buckets that have reached the compaction threshold.

        A bucket's latest segments are compacted only when they share a compaction level. This keeps both write
        amplification (rewrites per row) and read amplification (directories per bucket) logarithmic.
        """
        while True:
            candidates = (
                segments[-COMPACT_AFTER:]
                for segments in self._by_bucket(table).values()
            )
            tiers = [
                tier
                for tier in candidates
                if len(tier) == COMPACT_AFTER and tier[0].merges == tier[-1].merges
            ]
            if not tiers:
                return
            commit = self.begin()
            commit.write(
                table, self.scan(table, [segment for tier in tiers for segment in tier])
            )
            for oldest, *_ in tiers:
                commit.supersede(table, since=oldest)
            self._mark(commit.number, PUBLISHED_MARKER)

    def published_commits(self) -> list[int]:
        return sorted(self._entries(PUBLISHED_MARKER))

    def pieces(self, table: Table) -> list[Segment]:
        """Return a table's active segments, oldest first within each bucket."""
        return [
            segment
            for segments in self._by_bucket(table).values()
            for segment in segments
        ]

    def scan(self, table: Table, segments: Sequence[Segment]) -> DataFrame:
        """Read the given segments. For a keyed table, keep only the latest commit's rows for each key."""
        if not segments:
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
            return self.spark.createDataFrame([], to_ddl(table.columns)).limit(0)
        paths = {
            (segment.commit, segment.bucket): self.folder_of(table, segment)
            for segment in segments
        }
        if table.buckets and table.buckets.for_joins:
            root = self._absolute(self.root)
            bucket_count = segments[0].bucket_count
            paths = {
                segment_key: root + path.removeprefix(self.root)
                for segment_key, path in paths.items()
            }
            rows = table.buckets.scan_for_joins(
                self.spark, root, table.name, table.columns, bucket_count, paths
            )
        else:
            # A table written together with others inherits their partition directories, which do not apply to it.
            options = (
                {"basePath": self.root}
                if table.partition_by or table.key
                else {"recursiveFileLookup": True}
            )
            reader = self.spark.read.schema(
                to_ddl({**table.columns, "commit": "bigint"})
            ).options(**options)
            rows = reader.parquet(*paths.values())
        if table.key and len(segments) > len({segment.bucket for segment in segments}):
            newest_first = Window.partitionBy(*table.key).orderBy(F.desc("commit"))
            rows = rows.withColumn("age", F.rank().over(newest_first)).where("age = 1")
        return rows.select(*table.columns)

    def folder_of(self, table: Table, segment: Segment) -> str:
        bucket_suffix = "" if segment.bucket is None else f"/bucket={segment.bucket}"
        return self._folder(segment.commit, f"table={table.name}{bucket_suffix}")

    def unused_folders(self, table: Table) -> list[str]:
        """List a table's superseded or never-published directories, for a retention policy to expire."""
        latest = max(self.published_commits(), default=0)
        written = (
            Segment(n, bucket)
            for n, buckets in sorted(self._held(table).items())
            if n < latest
            for bucket in buckets
        )
        active_folders = {
            self.folder_of(table, segment) for segment in self.pieces(table)
        }
        return [
            folder
            for segment in written
            if (folder := self.folder_of(table, segment)) not in active_folders
        ]

    def remove_own_unused(self, table: Table) -> list[str]:
        """Delete the `unused_folders` written by this instance and return the remaining ones."""
        unused = self.unused_folders(table)
        owned = [
            folder
            for folder in unused
            if re.sub(r"/bucket=-?[0-9]+\Z", "", folder) in self._own_folders
        ]
        for folder in owned:
            self._files.delete(self._path(folder), True)
        return [folder for folder in unused if folder not in owned]

    def _by_bucket(self, table: Table) -> dict[int | None, list[Segment]]:
        folder = f"table={table.name}"
        buckets = defaultdict(list)
        entries = self._entries(
            f"{{{PUBLISHED_MARKER},{folder},{REPLACES_MARKER}={table.name}.*,{BUCKETS}={table.name}.*}}"
        )
        commits = sorted(
            commit
            for commit, names in entries.items()
            if {PUBLISHED_MARKER, folder} <= names
        )
        buckets_by_commit = (
            self._held(table)
            if table.buckets and commits
            else dict.fromkeys(commits, [None])
        )
        for commit in commits:
            levels = {}
            for first_commit, level, *bucket in _parse_marker_numbers(
                entries[commit], REPLACES_MARKER
            ):
                levels[bucket[0] if bucket else None] = level
                for bucket_id in bucket or list(buckets):
                    buckets[bucket_id] = [
                        segment
                        for segment in buckets[bucket_id]
                        if segment.commit < first_commit
                    ]
            bucket_counts = [
                count for (count,) in _parse_marker_numbers(entries[commit], BUCKETS)
            ]
            if bool(bucket_counts) != bool(table.buckets):
                raise SchemaError(
                    f"{self._folder(commit, folder)} is not laid out in the table's buckets"
                )
            for bucket in buckets_by_commit.get(commit, []):
                buckets[bucket].append(
                    Segment(
                        commit,
                        bucket,
                        max(bucket_counts, default=0),
                        levels.get(bucket, 0),
                    )
                )
        return buckets

    def _held(self, table: Table) -> dict[int, list[int | None]]:
        """Map each commit, published or not, to the table's buckets that have a directory in it."""
        if not table.buckets:
            return dict.fromkeys(self._entries(f"table={table.name}"), [None])
        folders = self._entries(f"table={table.name}/bucket=*")
        return {
            commit: sorted(int(name.rpartition("=")[2]) for name in names)
            for commit, names in folders.items()
        }

    def _folder(self, commit: int | str, entry: str) -> str:
        return f"{self.root}/commit={commit}/{entry}"

    def _absolute(self, folder: str) -> str:
        """Return a fully qualified path, since a catalog resolves relative paths against its warehouse."""
        return self._files.makeQualified(self._path(folder)).toString()

    def _entries(self, pattern: str) -> dict[int, set[str]]:
        """Return the entry names matching a glob, by commit. The listing is fetched from the JVM as one string."""
        jvm = self.spark._jvm
        statuses = self._files.globStatus(self._path(self._folder("*", pattern)))
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
        entries = defaultdict(set)
        for commit, name in re.findall(
            r"/commit=([0-9]+)/?([^/,]*(?:/bucket=-?[0-9]+)?)[,}]", listing
        ):
            entries[int(commit)].add(name)
        return entries

    def _mark(self, commit: int, marker: str) -> None:
        self._files.create(self._path(self._folder(commit, marker)), False).close()


class Commit:
    """A set of writes that are published atomically. Schemas are validated before writing."""

    def __init__(self, store: Store, number: int):
        self.store = store
        self.number = number
        self._tables: list[Table] = []
        self._bucket_counts: dict[str, int] = {}

    def write(
        self,
        table: Table,
        rows: DataFrame,
        bucket_count: int | None = None,
        **options: object,
    ) -> None:
        """Write new rows to a table, passing `options` to the Parquet writer. Empty buckets get no directory.

        `bucket_count` may differ from the table's current count only if this commit supersedes the whole table.
        """
        require_columns(rows.dtypes, table.columns)
        folder = self._folder(f"table={table.name}")
        partition_cols = table.partition_by
        if table.buckets and not bucket_count:
            segments = self.store.pieces(table)
            bucket_count = (
                segments[0].bucket_count
                if segments
                else get_bucket_count(self.store.spark)
            )
        if table.buckets and table.buckets.for_joins:
            table.buckets.write_for_joins(
                rows, bucket_count, self.store._absolute(folder), options
            )
        else:
            if table.buckets:
                rows = rows.withColumn("bucket", table.buckets.number(bucket_count))
                partition_cols = ("bucket",)
            (
                rebalance_by(rows, partition_cols) if partition_cols else rows
            ).write.options(**options).partitionBy(*partition_cols).parquet(folder)
        if table.buckets:
            self._bucket_counts[table.name] = bucket_count
            self.store._mark(self.number, f"{BUCKETS}={table.name}.{bucket_count}")
        self._written(table)

    def write_together(
        self, tables: Sequence[Table], rows: DataFrame, gather: bool = True
    ) -> None:
        """Write several unbucketed tables in one pass, routing each row by its `table` column.

        This must be the commit's first write. Use `gather=False` to skip rebalancing when rows span few partitions.
        """
        dtypes = dict(rows.dtypes)
        tables_by_column: dict[str, list[str]] = {}
        for table in tables:
            require_columns(
                [
                    (column, dtypes[column])
                    for column in table.columns
                    if column in dtypes
                ],
                table.columns,
            )
            for column in table.columns:
                tables_by_column.setdefault(column, []).append(f"'{table.name}'")
        # Null out the columns that belong only to other tables; nulls take almost no space in Parquet.
        exprs = (
            f"IF(table IN ({', '.join(names)}), `{column}`, NULL) AS `{column}`"
            for column, names in tables_by_column.items()
        )
        rows = rows.selectExpr("table", *exprs)
        partition_cols = [
            "table",
            *dict.fromkeys(column for table in tables for column in table.partition_by),
        ]
        (rebalance_by(rows, partition_cols) if gather else rows).write.partitionBy(
            *partition_cols
        ).parquet(self._folder(""))
        self._written(*tables)

    def supersede(self, *tables: Table, since: Segment | None = None) -> None:
        """Mark this commit as replacing all earlier data in the given tables.

        With `since`, it replaces only that segment and the later segments in the same bucket.
        """
        marker_fields = (
            (since.commit, since.merges + 1, since.bucket) if since else (0, 0)
        )
        marker_suffix = ".".join(
            str(field) for field in marker_fields if field is not None
        )
        for table in tables:
            self.store._files.mkdirs(
                self.store._path(self._folder(f"table={table.name}"))
            )
            self.store._mark(
                self.number, f"{REPLACES_MARKER}={table.name}.{marker_suffix}"
            )

    def read(self, table: Table) -> DataFrame:
        """Return the rows that this commit has written to a table."""
        bucket_count = self._bucket_counts.get(table.name, 0)
        buckets = self.store._held(table).get(self.number, [])
        return self.store.scan(
            table, [Segment(self.number, bucket, bucket_count) for bucket in buckets]
        )

    def publish(self) -> None:
        self.store._mark(self.number, PUBLISHED_MARKER)
        if self.number >= COMPACT_AFTER:
            for table in self._tables:
                self.store.tidy(table)

    def _written(self, *tables: Table) -> None:
        self._tables += tables
        self.store._own_folders.update(
            self._folder(f"table={table.name}") for table in tables
        )

    def _folder(self, entry: str) -> str:
        return self.store._folder(self.number, entry)

    def __enter__(self) -> Commit:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None:
            self.publish()


def rebalance_by(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rebalance rows by the output partition columns to avoid writing many small files.

    Adaptive query execution still splits a large partition across multiple tasks.
    """
    return rows.hint("rebalance", *columns)


def stored(
    spark: SparkSession, root: str | None, table: Table, rows: DataFrame
) -> DataFrame:
    """Replace the contents of a table under `root` with `rows`, then read the table back."""
    store = Store(spark, root)
    store.replace(table, rows)
    return store.read(table)


def _parse_marker_numbers(names: set[str], marker: str) -> list[list[int]]:
    """Parse the numeric fields after the table name in each marker of the given type."""
    return [
        list(map(int, name.split(".")[1:])) for name in names if name.startswith(marker)
    ]
