"""Near-duplicate clustering with bottom-k MinHash sketches, without enumerating all pairs in a group.

1. Sketch every document and count each sketch value's frequency in the corpus. Near duplicates overlap enough to share
   one of their rarest values, so only those enter the inverted index (prefix filtering). This excludes boilerplate.
2. Link documents with identical shingle sets immediately, and pass only the first of them to the next steps.
3. Assign each document to the candidate cluster (`family`) of the most typical document in any of its posting lists,
   and compare it with that representative in a tile. This resolves a group of near copies of any size in linear work.
4. Split each cluster into two subclusters (`side`): members linked to the representative (`settled`) and the rest.
   Where a posting list spans two subclusters, or an unlinked one, screen its documents in large tiles using compact
   bitmaps instead of their texts.
5. Compare only the documents that still have a candidate match in tiles again. A pair in a posting list is skipped
   only if it is already connected or provably too different, and texts of near misses are not shuffled a second time.

Within a tile, an inverted index counts overlaps, the union's sketch filters candidates, and the full shingle sets
verify them; see `bottom_k`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from riskloom.llm import parcels
from riskloom.llm.arrays import RaggedArray, find_sorted, concat_ranges
from riskloom.llm.bottom_k import (
    SimilarityConfig,
    link_tile,
    build_parity_bitmaps,
    find_tile_candidates,
)
from riskloom.llm.corpus import select_id_and_text, map_texts, exclude_doc_ids
from riskloom.operators.components import connected_components
from riskloom.operators.joins import lookup
from riskloom.operators.ordered import top_n_per_group
from riskloom.operators.sizing import broadcast_if_few_rows
from riskloom.storage.workspace import materialize

# Per-document overhead added to the shingle count, which bounds the number of tiny documents in a tile.
DOCUMENT_WEIGHT = 64
# Screening tiles contain no text, so they hold this many times as many documents.
SCREENING_SCALE = 8

# Columns describing a document assigned to a tile. Documents with the same `group` are known to be connected.
ASSIGNMENT_COLUMNS = ("doc_id", "weight", "group")
SHINGLE_SET_SCHEMA = "doc_id bigint, version bigint, n_shingles bigint, set_id binary"
CANDIDATE_ASSIGNMENT_SCHEMA = (
    "doc_id bigint, weight bigint, group bigint, host bigint, is_guest boolean"
)


def near_duplicate_groups(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = 200_000,
) -> DataFrame:
    """Group near duplicates, returning one row per `doc_id` with `n_shingles`, `component_id` and `kept`.

    `component_id` is the smallest id in the connected component, and `kept` is true for the document with that id.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size forms a
    single shingle. Null or blank texts have no shingles and match nothing. Shingles are compared by 64-bit hashes.
    Rows are deduplicated by `doc_id`, keeping the text with the smallest hash; rows with a null `doc_id` are dropped.
    `tile_shingles` bounds the work per task and never changes the result.
    """
    texts = select_id_and_text(docs).withColumn("version", F.xxhash64("text"))
    profiles = materialize(_build_profiles(texts, rule))
    candidates = profiles.where("size(listed) > 0")

    canonical_ids = candidates.groupBy("set_id").agg(
        F.min("doc_id").alias("other"), F.count("*").alias("copies")
    )
    exact_duplicates = lookup(
        candidates.select("set_id", "doc_id"),
        canonical_ids.where("copies > 1"),
        ["set_id"],
    )

    members = materialize(
        _build_candidate_clusters(
            top_n_per_group(candidates, ["set_id"], ["doc_id"], 1, "copy")
        )
    )
    member_keys = broadcast_if_few_rows(members.select("doc_id", "version"))
    contents = texts.join(member_keys, ["doc_id", "version"], "left_semi").select(
        "doc_id", "text"
    )
    contents = materialize(
        contents.join(members.select("doc_id", "family", "listed"), "doc_id")
    )

    probes = members.selectExpr("doc_id", "weight", "doc_id AS group", "family AS host")
    representatives = members.selectExpr(
        "family AS doc_id", "head_weight AS weight", "family AS group", "family AS host"
    )
    initial_edges = materialize(
        _find_edges_in_tiles(
            representatives.distinct(), probes, contents, rule, tile_shingles
        )
    )
    assignments = _screen_candidates(
        _assign_subclusters(members, initial_edges), contents, rule, tile_shingles
    )
    remaining_edges = _find_edges_in_tiles(*assignments, contents, rule, tile_shingles)

    edges = (
        exact_duplicates.selectExpr("doc_id AS node", "other")
        .union(initial_edges)
        .union(remaining_edges)
    )
    components = connected_components(edges).toDF("doc_id", "smallest")
    grouped = profiles.select("doc_id", "n_shingles").join(components, "doc_id", "left")
    component_id = F.coalesce("smallest", "doc_id")
    return grouped.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop rows whose `doc_id` is not the smallest in its group, as computed by `near_duplicate_groups`."""
    return exclude_doc_ids(docs, near_duplicate_groups(docs, rule).where("NOT kept"))


def _build_profiles(texts: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Compute each document's shingle set size and digest, rarest shared sketch values (`listed`) and `typicality`."""
    exchange = parcels.ShuffleExchange.for_bundles_of(
        texts, F.least(F.octet_length("text"), F.lit(8 * rule.sketch_size))
    )
    counter = parcels.DistributedCounter(exchange, ("uses",), np.uint32)

    def sketch_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = rule.sets(batch["text"])
        set_ids = pa.array(
            (
                xxhash.xxh3_128_digest(shingle_sets.row(row))
                for row in range(batch.num_rows)
            ),
            pa.binary(),
        )
        columns = [
            batch["doc_id"],
            batch["version"],
            shingle_sets.lengths,
            set_ids,
            rule.sketches(shingle_sets).to_binary(),
        ]
        return pa.record_batch(
            columns, ["doc_id", "version", "n_shingles", "set_id", "sketch"]
        )

    def count_values(bundle_id: int, bundle: pa.Table) -> pa.Table:
        sketches = RaggedArray.of_bytes(
            parcels.deduplicate_bundle(bundle, "version")["sketch"], np.uint64
        )
        values, frequencies = np.unique(sketches.values, return_counts=True)
        return counter.ask(bundle_id, values, uses=frequencies)

    def select_rarest_values(
        bundle_id: int, bundle: pa.Table, responses: pa.Table
    ) -> pa.Table:
        rows = parcels.deduplicate_bundle(bundle, "version")
        sketches = RaggedArray.of_bytes(rows["sketch"], np.uint64)
        values, value_indices = np.unique(sketches.values, return_inverse=True)
        frequencies = counter.totals(responses, values)["uses"][value_indices]
        # Sketches are sorted ascending, so a stable sort gives all documents the same order: by frequency, then value.
        order = np.argsort(sketches.rows << 40 | frequencies, kind="stable")
        prefix_lengths = (
            sketches.lengths - rule.shared_with_any(rows["n_shingles"].to_numpy()) + 1
        )
        prefixes = RaggedArray.of_lengths(
            order[concat_ranges(sketches.bounds[:-1], prefix_lengths)], prefix_lengths
        )
        shared = prefixes.where(frequencies[prefixes.values] > 1)
        typicality = np.bincount(
            shared.rows, np.log(frequencies[shared.values]), len(prefix_lengths)
        ) / np.maximum(prefix_lengths, 1)
        index_keys = pa.ListArray.from_arrays(
            shared.bounds.astype(np.int32),
            sketches.values[shared.values].view(np.int64),
        )
        profiles = rows.drop_columns(["sketch", "bundle"])
        return profiles.append_column("listed", index_keys).append_column(
            "typicality", pa.array(typicality)
        )

    bundles = exchange.deal(
        map_texts(texts, sketch_batch, f"{SHINGLE_SET_SCHEMA}, sketch binary")
    )
    return counter.apply(
        bundles,
        count_values,
        select_rarest_values,
        f"{SHINGLE_SET_SCHEMA}, listed array<bigint>, typicality double",
    )


def _build_candidate_clusters(profiles: DataFrame) -> DataFrame:
    """Return documents that share a posting list, with their shared index keys and cluster representative (`family`)."""
    weighted = profiles.withColumn("weight", F.col("n_shingles") + DOCUMENT_WEIGHT)
    postings = weighted.selectExpr(
        "struct(typicality, doc_id, weight) AS doc",
        "version",
        "explode(listed) AS value",
    )
    posting_stats = postings.groupBy("value").agg(
        F.max("doc").alias("head"), F.count("*").alias("length")
    )
    members = (
        lookup(postings, posting_stats.where("length > 1"), ["value"])
        .groupBy("doc.doc_id", "version", "doc.weight")
        .agg(F.max("head").alias("head"), F.collect_list("value").alias("listed"))
    )
    return members.selectExpr(
        "* EXCEPT (head)", "head.doc_id AS family", "head.weight AS head_weight"
    )


def _assign_subclusters(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each member a `group` and subcluster (`side`) based on whether `edges` links it to its representative."""
    matched = edges.selectExpr(
        "node AS doc_id", "other AS family", "true AS settled"
    ).distinct()
    assignments = members.join(matched, ["doc_id", "family"], "left")
    assignments = assignments.withColumn(
        "settled", F.expr("settled IS NOT NULL OR doc_id = family")
    )
    subclusters = assignments.groupBy("family", "settled").agg(
        F.sum("weight").alias("load")
    )
    # Order subclusters by load first, so that the smaller one's documents are shuffled to the larger one.
    assignments = lookup(assignments, subclusters, ["family", "settled"]).withColumn(
        "side", F.struct("load", "family", "settled")
    )
    assignments = assignments.withColumn("group", F.expr("IF(settled, family, doc_id)"))
    return materialize(assignments.select(*ASSIGNMENT_COLUMNS, "side", "listed"))


def _screen_candidates(
    assignments: DataFrame,
    contents: DataFrame,
    rule: SimilarityConfig,
    tile_shingles: int,
) -> tuple[DataFrame, DataFrame]:
    """Screen candidates and return the (targets, probes) that still need a full comparison.

    Targets are assigned to a hash bucket of their own subcluster, and probes to each bucket with a candidate match.
    To find them, every document that shares a posting list with a subcluster is replicated to all of that subcluster's
    larger screening buckets.
    """
    postings = assignments.withColumn("value", F.explode("listed")).drop("listed")
    subcluster_index = postings.selectExpr("value", "side AS visited").distinct()
    probe_subclusters = lookup(postings, subcluster_index, ["value"]).where(
        "side < visited OR (side = visited AND NOT side.settled AND side.load > weight)"
    )
    probe_subclusters = probe_subclusters.selectExpr(
        *ASSIGNMENT_COLUMNS, "visited AS side"
    ).distinct()

    screening_tile_size = SCREENING_SCALE * tile_shingles
    n_buckets, n_screening_buckets = (
        F.ceil(F.col("side.load") / size)
        for size in (tile_shingles, screening_tile_size)
    )
    bucket, screening_bucket = (
        F.xxhash64("side", _doc_hash_bucket(count, seed=1))
        for count in (n_buckets, n_screening_buckets)
    )
    targets = assignments.select(
        *ASSIGNMENT_COLUMNS, screening_bucket.alias("host"), bucket.alias("home")
    )
    probes = probe_subclusters.withColumn(
        "cell", F.explode(F.sequence(F.lit(0), n_screening_buckets - 1))
    )
    probes = probes.selectExpr(
        *ASSIGNMENT_COLUMNS, "xxhash64(side, cell) AS host", "bigint(NULL) AS home"
    )

    tiles = _group_into_tiles(
        targets, probes, _build_screening_summaries(contents, rule), screening_tile_size
    )
    candidates = materialize(
        tiles.applyInArrow(
            lambda tile: _assign_tile_candidates(tile, rule),
            CANDIDATE_ASSIGNMENT_SCHEMA,
        ).distinct()
    )
    return candidates.where("NOT is_guest").drop("is_guest"), candidates.where(
        "is_guest"
    ).drop("is_guest")


def _build_screening_summaries(
    contents: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return each document's index keys, shingle count and parity bitmap, which replace its text during screening."""

    def summarise_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = rule.sets(batch["text"])
        columns = [
            batch["doc_id"],
            batch["listed"],
            shingle_sets.lengths,
            build_parity_bitmaps(shingle_sets, rule).to_binary(),
        ]
        return pa.record_batch(columns, ["doc_id", "listed", "n_shingles", "bitmap"])

    summaries = map_texts(
        contents,
        summarise_batch,
        "doc_id bigint, listed array<bigint>, n_shingles bigint, bitmap binary",
    )
    return top_n_per_group(summaries, ["doc_id"], ["doc_id"], 1, "copy").drop("copy")


def _assign_tile_candidates(tile: pa.Table, rule: SimilarityConfig) -> pa.Table:
    """Assign each probe and its candidate matches to those matches' buckets (`home`). Probe rows have a null `home`."""
    sizes = tile["n_shingles"].to_numpy()
    groups = tile["group"].to_numpy()
    buckets = tile["home"].fill_null(0).to_numpy()
    is_probe = tile["home"].is_null().to_numpy()
    bitmaps = RaggedArray.of_bytes(tile["bitmap"], np.uint64)
    is_candidate = np.zeros(len(sizes), bool)
    probes = []
    probe_buckets = []
    for probe, candidates in find_tile_candidates(
        sizes, bitmaps, _get_index_keys(tile), groups, is_probe, rule
    ):
        is_candidate[candidates] = True
        probe_buckets.append(np.unique(buckets[candidates]))
        probes.append(np.full(len(probe_buckets[-1]), probe))
    rows = np.concatenate([np.flatnonzero(is_candidate), *probes])
    assigned_buckets = np.concatenate([buckets[is_candidate], *probe_buckets])
    columns = [tile["doc_id"].take(rows), sizes[rows] + DOCUMENT_WEIGHT, groups[rows]]
    return pa.table(
        [*columns, assigned_buckets, is_probe[rows]],
        [*ASSIGNMENT_COLUMNS, "host", "is_guest"],
    )


def _find_edges_in_tiles(
    targets: DataFrame,
    probes: DataFrame,
    contents: DataFrame,
    rule: SimilarityConfig,
    tile_shingles: int,
) -> DataFrame:
    """Return spanning edges for all matches between each probe and the targets in its bucket (`host`)."""
    tiles = _group_into_tiles(targets, probes, contents, tile_shingles)
    return tiles.applyInArrow(
        lambda tile: _spanning_edges(tile, rule), "node bigint, other bigint"
    )


def _group_into_tiles(
    targets: DataFrame, probes: DataFrame, contents: DataFrame, tile_shingles: int
) -> GroupedData:
    """Group each probe with the targets in its bucket (`host`), joining both to their `contents`.

    Buckets with many probes are salted into several tiles, with all targets replicated to each. Small tiles share a task.
    """
    probes = materialize(probes)
    tile_counts = probes.groupBy("host").agg(
        F.ceil(F.sum("weight") / tile_shingles).alias("tiles")
    )
    salted_probes = lookup(probes, tile_counts, ["host"]).withColumn(
        "tile", _doc_hash_bucket(F.col("tiles"), seed=2)
    )
    replicated_targets = lookup(targets, tile_counts, ["host"]).withColumn(
        "tile", F.expr("explode(sequence(0, tiles - 1))")
    )
    assignments = materialize(salted_probes.unionByName(replicated_targets))

    n_tasks = parcels.estimate_group_count(assignments, F.col("weight"), tile_shingles)
    assignments = assignments.withColumn(
        "task", F.expr(f"int(pmod(xxhash64(host, tile), {n_tasks}))")
    )
    assignments = assignments.drop("weight", "host", "tile", "tiles").distinct()
    return parcels.group_by_index(
        lookup(assignments, contents, ["doc_id"]), "task", n_tasks
    )


def _get_index_keys(table: pa.Table) -> RaggedArray:
    index_keys = table["listed"].combine_chunks()
    return RaggedArray.of_lengths(
        index_keys.flatten().to_numpy(), index_keys.value_lengths().to_numpy()
    )


def _doc_hash_bucket(n_buckets: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), n_buckets)


def _spanning_edges(tile: pa.Table, rule: SimilarityConfig) -> pa.Table:
    """Return one edge per connected document: to its cluster representative if connected to it, else to its group id."""
    rows = parcels.deduplicate_bundle(tile, "group")
    doc_ids = rows["doc_id"].to_numpy()
    cluster_ids = rows["family"].to_numpy()
    representatives_first = np.argsort(~np.isin(doc_ids, cluster_ids), kind="stable")
    groups = link_tile(
        rule.sets(rows["text"]),
        _get_index_keys(rows),
        rows["group"].to_numpy(),
        representatives_first,
        rule,
    )
    representative_rows, has_representative = find_sorted(doc_ids, cluster_ids)
    linked_to_representative = (
        has_representative
        & (cluster_ids != doc_ids)
        & (groups.take(representative_rows, mode="clip") == groups)
    )
    destination_ids = np.where(linked_to_representative, cluster_ids, groups)
    return pa.table({"node": doc_ids, "other": destination_ids}).filter(
        destination_ids != doc_ids
    )
