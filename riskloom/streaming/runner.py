"""Helpers for starting streaming queries whose checkpoints are stored alongside their output tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskloom.storage.store import Store, Table

# The state partition count is fixed when a query first starts, so it is configured explicitly rather than derived.
STATE_PARTITIONS = "spark.riskloom.statePartitions"
DEFAULT_STATE_PARTITIONS = "32"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame], None],
    store: Store,
    name: str,
    every: str | None,
) -> StreamingQuery:
    """Call `process_batch` on each micro-batch. It must be idempotent, as a restart can replay the last batch.

    `every` is the trigger interval, such as '1 minute'. If unset, the query processes the available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: process_batch(batch)
    )
    return (
        writer.option("checkpointLocation", f"{store.root}/_progress/{name}")
        .trigger(**trigger)
        .start()
    )


def start_upserts(
    aggregated_df: DataFrame, store: Store, table: Table, every: str | None
) -> StreamingQuery:
    """Upsert the changed rows of a streaming aggregation into a keyed table. Idempotent on replay.

    The state partition count comes from `STATE_PARTITIONS`, falling back to the session's explicitly
    configured shuffle partition count and then to `DEFAULT_STATE_PARTITIONS`.
    """
    conf = store.spark.conf
    original_partitions = conf.get(SHUFFLE_PARTITIONS, None)
    conf.set(
        SHUFFLE_PARTITIONS,
        conf.get(STATE_PARTITIONS, original_partitions or DEFAULT_STATE_PARTITIONS),
    )
    try:
        return start_foreach_batch(
            aggregated_df,
            lambda batch: store.write(table, batch),
            store,
            table.name,
            every,
        )
    finally:
        if original_partitions is None:
            conf.unset(SHUFFLE_PARTITIONS)
        else:
            conf.set(SHUFFLE_PARTITIONS, original_partitions)
