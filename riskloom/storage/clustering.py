"""Compact a table's small loads into files sorted by a clustering key, so lookups can skip most of the data."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskloom.storage.store import Segment, Store, Table

log = logging.getLogger(__name__)

# A sorted run is merged with newer data unless it is more than this many times larger in bytes.
RUN_RATIO = 4


class CompactionError(RuntimeError):
    """Raised when the rows in the compacted files do not match those in the source files."""


class StorageStats(NamedTuple):
    files: int
    bytes: int


@dataclass(frozen=True)
class CompactionResult:
    """Storage stats `before` and `after`, the number of `rows` rewritten, and superseded directories left to expire."""

    before: StorageStats
    after: StorageStats
    rows: int
    left_to_expire: list[str]


@dataclass(frozen=True)
class ClusteredTable:
    """A table whose rows are appended to `loads` and compacted into `runs`, each sorted by `order`.

    The first sort column is the lookup key. The remaining columns must break ties, so that a skewed key is
    distributed across tasks and files like any other range.
    """

    loads: Table
    order: tuple[str, ...]
    rows_per_file: int = 1_000_000
    rows_per_group: int = 20_000

    @property
    def runs(self) -> Table:
        return Table(f"{self.loads.name}_by_{self.order[0]}", self.loads.columns)

    def read(self, store: Store) -> DataFrame:
        """Read all rows, both compacted and uncompacted."""
        return store.read(self.loads).union(store.read(self.runs))

    def lookup(self, store: Store, value: object) -> DataFrame:
        """Return rows whose lookup key equals `value`. Min/max statistics and Bloom filters prune row groups."""
        return self.read(store).where(F.col(self.order[0]) == value)

    def compact(self, store: Store) -> CompactionResult:
        """Merge the loads, and the latest runs within `RUN_RATIO` of the accumulated size, into one sorted run.

        Each row is therefore rewritten a logarithmic number of times. The new files are read back and verified against
        the old ones before an atomic commit swaps them, so an interrupted or failed compaction changes nothing. Only
        superseded directories written by this `store` instance are then deleted; older ones may still have readers.
        """
        loads = store.pieces(self.loads)
        runs = store.pieces(self.runs)
        stats_before = self.footprint(store)
        total_bytes = _get_storage_stats(store, self.loads, loads).bytes
        runs_to_merge = []
        if not total_bytes:
            return CompactionResult(stats_before, stats_before, 0, [])
        while (
            runs
            and (run_bytes := _get_storage_stats(store, self.runs, runs[-1:]).bytes)
            <= RUN_RATIO * total_bytes
        ):
            runs_to_merge.insert(0, runs.pop())
            total_bytes += run_bytes

        source_df = store.scan(self.loads, loads).union(
            store.scan(self.runs, runs_to_merge)
        )
        expected = _checksum(source_df)
        partitioned_df = source_df.repartitionByRange(
            max(math.ceil(expected.rows / self.rows_per_file * 1.1), 1), *self.order
        )
        with store.begin() as commit:
            commit.write(
                self.runs,
                partitioned_df.sortWithinPartitions(*self.order),
                **self._file_options(),
            )
            if (actual := _checksum(commit.read(self.runs))) != expected:
                raise CompactionError(
                    f"{self.loads.name} had {expected}, but its compacted files have {actual}"
                )
            commit.supersede(self.loads)
            if runs_to_merge:
                commit.supersede(self.runs, since=runs_to_merge[0])

        left_to_expire = [
            path
            for table in (self.loads, self.runs)
            for path in store.remove_own_unused(table)
        ]
        result = CompactionResult(
            stats_before, self.footprint(store), expected.rows, left_to_expire
        )
        log.info("compacted %s: %s", self.loads.name, result)
        return result

    def footprint(self, store: Store) -> StorageStats:
        table_stats = (
            _get_storage_stats(store, table, store.pieces(table))
            for table in (self.loads, self.runs)
        )
        return StorageStats(*map(sum, zip(*table_stats)))

    def _file_options(self) -> dict[str, object]:
        return {
            "maxRecordsPerFile": self.rows_per_file,
            "parquet.block.row.count.limit": self.rows_per_group,
            f"parquet.bloom.filter.enabled#{self.order[0]}": True,
            f"parquet.bloom.filter.expected.ndv#{self.order[0]}": self.rows_per_group,
        }


def _get_storage_stats(
    store: Store, table: Table, segments: Sequence[Segment]
) -> StorageStats:
    if not segments:
        return StorageStats(0, 0)
    reader = store.spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load([store.folder_of(table, segment) for segment in segments])
    return StorageStats(
        *files_df.selectExpr("count(*)", "zeroifnull(sum(length))").first()
    )


def _checksum(df: DataFrame) -> Row:
    """Return the row count and an order-independent checksum. Spark's hash skips nulls, so hash null flags too."""
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns)).cast(
        "decimal(38, 0)"
    )
    return df.agg(F.count("*").alias("rows"), F.sum(row_hash).alias("checksum")).first()
