"""Merkle manifests: a root digest covering every row of a dataset, with a short inclusion proof for each row.

Each partition of the dataset (by default, each language) has a binary tree over its rows in ascending `doc_id` order.
A top-level tree (`crown`) combines the partition subroots into the root, with partitions ordered nulls first and then
bytewise. Each node is the SHA-256 of its children's hex digests; an unpaired last node in a level is hashed alone.

Only every `stride`-th level is stored. Stored levels are separated by aligned subtrees of `2 ** stride` nodes, each of
which fits in one row. Proofs are built top-down: each subtree on the path is recomputed from its stored descendants to
extract the sibling digests, then discarded. Only subtree proofs are shuffled, never per-row proofs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.expressions import evaluate_once, with_value
from riskloom.functions.text import ColumnOrName
from riskloom.operators.joins import lookup
from riskloom.operators.ordered import number_rows
from riskloom.operators.sizing import broadcast_if_few_rows
from riskloom.storage.workspace import materialize, new_output_path

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STRIDE = 8

SUMMARY_SCHEMA = "root string, leaves bigint, fields array<string>, stride int, part_height int, crown_height int"
# A leaf's `id` is its `doc_id`, or the partition's `tree` id in the top-level tree. `position` is zero-based per level.
NODE_SCHEMA = "tree bigint, height int, position bigint, digest string, id bigint"
EMPTY_PROOF = "CAST(array() AS array<struct<sibling: string, on_left: boolean>>)"


def build_manifest(
    docs: DataFrame,
    folder: str | None = None,
    fields: Sequence[str] = LEAF_FIELDS,
    partition_col: str = "lang",
    stride: int = STRIDE,
) -> Manifest:
    """Write the manifest of `docs` to a new folder. Only the `fields`, `partition_col` and `doc_id` columns are read.

    Every row becomes a leaf, including duplicates and rows with a null `doc_id`. Null ids sort first, and rows that
    share an id are ordered by digest. Nulls and empty strings hash differently. An empty dataset has a null root.
    """
    spark = docs.sparkSession
    folder = folder or new_output_path(spark, "manifest")
    leaves = docs.select(
        F.struct(partition_col), F.col("doc_id").cast("bigint"), leaf_digest(fields)
    )
    partition_trees = _MerkleForest.grow(
        materialize(leaves.toDF("part", "id", "digest")), f"{folder}/parts", stride
    )
    top_tree = _MerkleForest.grow(
        partition_trees.roots().selectExpr("0 AS part", "tree AS id", "digest"),
        f"{folder}/crown",
        stride,
    )
    metadata = (
        partition_trees.level(0).count(),
        list(fields),
        stride,
        partition_trees.height,
        top_tree.height,
    )
    summary = top_tree.roots().agg(
        F.struct(F.max("digest"), *map(F.lit, metadata))
        .cast(f"struct<{SUMMARY_SCHEMA}>")
        .alias("all")
    )
    # Write the summary last so that its presence marks the manifest as complete.
    summary.select("all.*").write.parquet(f"{folder}/summary")
    return Manifest(spark, folder)


class Manifest:
    """A stored manifest, with its `root` digest and leaf count (`leaves`)."""

    def __init__(self, spark: SparkSession, folder: str):
        summary = spark.read.schema(SUMMARY_SCHEMA).parquet(f"{folder}/summary").first()
        self.folder = folder
        self.root = summary.root
        self.leaves = summary.leaves
        self.fields = summary.fields
        self._parts = _MerkleForest(
            spark, f"{folder}/parts", summary.stride, summary.part_height
        )
        self._crown = _MerkleForest(
            spark, f"{folder}/crown", summary.stride, summary.crown_height
        )

    def proofs(self, ids: DataFrame | None = None) -> DataFrame:
        """Return `doc_id`, `leaf`, `subroot`, `root` and `proof` for each leaf, optionally filtered to `ids`.

        A proof has one step per level from the leaf up: the `sibling` digest, if any, and whether it is `on_left`.
        """
        leaves = self._parts.level(0).withColumnRenamed("id", "doc_id")
        if ids is not None:
            leaves = leaves.join(ids.select("doc_id"), "doc_id", "left_semi")
        return self._proven(leaves.select("tree", "position", "doc_id"))

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify each distinct row against the manifest. Return the `proofs` columns, the root recomputed from the
        row's current values (`folded_root`), and whether it equals the manifest root (`verified`).

        A modified row is checked against the first leaf with its `doc_id`. Unknown ids get null proof columns.
        """
        rows = docs.select(
            F.col("doc_id").cast("bigint"), leaf_digest(self.fields).alias("found")
        ).distinct()
        rows = rows.selectExpr("*", "array(doc_id) AS key")
        leaves = self._parts.level(0).selectExpr(
            "array(id) key", "digest found", "struct(tree, position) place"
        )
        for name, join_keys in {
            "same_row": ["key", "found"],
            "same_id": ["key"],
        }.items():
            rows = lookup(
                rows,
                leaves.groupBy(join_keys).agg(F.min("place").alias(name)),
                join_keys,
                "left",
            )
        leaf_positions = materialize(
            rows.selectExpr(
                "inline_outer(array(coalesce(same_row, same_id)))", "doc_id", "found"
            )
        )

        proofs = evaluate_once(
            self._proven(leaf_positions.dropna(subset="tree")),
            folded_root=compute_root_from_proof("found", "proof"),
        )
        results = proofs.unionByName(
            leaf_positions.where("tree IS NULL").select("doc_id"),
            allowMissingColumns=True,
        )
        return results.drop("found").withColumn(
            "verified", F.expr("(folded_root = root) IS TRUE")
        )

    def changes_since(self, previous: Manifest) -> DataFrame:
        """Return each `doc_id` whose rows differ from `previous`, with its `change`: 'added', 'removed' or 'altered'.

        No documents are read, and leaves under stored nodes common to both manifests are skipped. A change in a row's
        duplicate count is reported as added or removed. Rows with a null id are treated as one document.
        """
        if (self.fields, self._parts.stride) != (
            previous.fields,
            previous._parts.stride,
        ):
            raise ValueError(
                "only manifests of the same fields and stride can be compared"
            )
        new, old = self._parts, previous._parts
        shared_nodes = materialize(
            _diff_row_counts(new.lowest_nodes(), old.lowest_nodes())
            .where("surplus = 0")
            .drop("surplus")
        )
        changed_leaves = _diff_row_counts(
            new.leaves_outside(shared_nodes), old.leaves_outside(shared_nodes)
        ).where("surplus != 0")
        change_type = "CASE WHEN min(surplus) > 0 THEN 'added' WHEN max(surplus) < 0 THEN 'removed' ELSE 'altered' END"
        return changed_leaves.groupBy(F.col("id").alias("doc_id")).agg(
            F.expr(change_type).alias("change")
        )

    def _proven(self, targets: DataFrame) -> DataFrame:
        """Replace the `tree` and `position` columns of the target leaves with their digests and proofs."""
        subroots = self._crown.level(0).join(
            targets.selectExpr("tree AS id").distinct(), "id", "left_semi"
        )
        root_proof = self._crown.roots().selectExpr("tree", f"{EMPTY_PROOF} AS proof")
        subroot_proofs = self._crown.prove(
            subroots.select("tree", "position", "id"), root_proof
        )
        proofs = self._parts.prove(
            targets, subroot_proofs.selectExpr("id AS tree", "proof")
        )
        proofs = proofs.withColumn("root", F.lit(self.root).cast("string"))
        return proofs.selectExpr(
            *targets.columns[2:], "digest AS leaf", "top AS subroot", "root", "proof"
        )


def leaf_digest(fields: Sequence[str]) -> Column:
    """Compute a row's digest. Each field is encoded as `<byte length>:<text>`, or as `-` if null."""
    texts = [F.col(name).cast("string") for name in fields]
    encoded = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    )
    return _digest(*(F.coalesce(field, F.lit("-")) for field in encoded))


def compute_root_from_proof(leaf: ColumnOrName, proof: ColumnOrName) -> Column:
    """Compute the root digest from a leaf and its proof, without access to the manifest."""

    def hash_with_sibling(node: Column, step: Column) -> Column:
        return F.when(step["on_left"], _digest(step["sibling"], node)).otherwise(
            _digest(node, step["sibling"])
        )

    return F.aggregate(proof, leaf, hash_with_sibling)


class _MerkleForest:
    """Stored levels of Merkle trees with a maximum `height`. Each root is in the first stored level at or above it."""

    def __init__(self, spark: SparkSession, folder: str, stride: int, height: int = 0):
        self.spark = spark
        self.folder = folder
        self.stride = stride
        self.height = height

    @classmethod
    def grow(cls, leaves: DataFrame, folder: str, stride: int) -> _MerkleForest:
        """Build and write one tree per `part` over its `digest` values, ordered by `id`.

        A single distributed sort numbers all leaves, regardless of partition size.
        """
        numbered = number_rows(leaves, ["part", "id", "digest"], "number")
        height = F.expr("IF(count(*) = 1, 0, length(bin(count(*) - 1))) AS height")
        trees = numbered.groupBy("part").agg(F.min("number").alias("tree"), height)
        leaf_nodes = lookup(numbered, trees, ["part"]).withColumn(
            "position", F.expr("number - tree")
        )
        leaf_nodes.drop("part", "number").write.parquet(f"{folder}/level=0")

        forest = cls(leaves.sparkSession, folder, stride)
        forest.height = forest.level(0).agg(F.max("height")).first()[0] or 0
        for level in range(0, forest.height, stride):
            subtrees = forest._subtrees(
                forest.level(level).where(F.col("height") > level)
            )
            root_digest = F.element_at(forest._tiers(level), -1)[0]
            subtree_roots = subtrees.select(
                "tree",
                "height",
                F.col("subtree").alias("position"),
                root_digest.alias("digest"),
            )
            subtree_roots.write.parquet(f"{folder}/level={level + stride}")
        return forest

    def level(self, level: int) -> DataFrame:
        return self.spark.read.schema(NODE_SCHEMA).parquet(
            f"{self.folder}/level={level}"
        )

    def roots(self) -> DataFrame:
        stored_levels = range(0, self.height + self.stride, self.stride)
        return reduce(
            DataFrame.union,
            (
                self.level(level).where(F.col("height") <= level)
                for level in stored_levels
            ),
        )

    def lowest_nodes(self, *extra_cols: str) -> DataFrame:
        """Return `position` and `digest` for the first stored level above the leaves. Single-leaf trees have none."""
        nodes = self.level(self.stride) if self.height else self.level(0).limit(0)
        return nodes.select("position", "digest", *extra_cols)

    def leaves_outside(self, nodes: DataFrame) -> DataFrame:
        """Return `id` and `digest` for leaves that do not descend from `nodes`, a subset of `lowest_nodes`."""
        unmatched_nodes = self.lowest_nodes("tree").join(
            nodes, nodes.columns, "left_anti"
        )
        subtree_keys = broadcast_if_few_rows(
            materialize(unmatched_nodes.selectExpr("tree", "position AS subtree"))
        )
        leaves = self.level(0).select("tree", self._subtree(), "height", "id", "digest")
        return (
            leaves.join(subtree_keys, subtree_keys.columns, "left_semi")
            .union(leaves.where("height = 0"))
            .select("id", "digest")
        )

    def prove(self, targets: DataFrame, root_proofs: DataFrame) -> DataFrame:
        """Add the `digest`, tree root (`top`) and `proof` to each target leaf, identified by `tree` and `position`.

        Each proof is extended beyond its tree's root with that tree's `proof` from `root_proofs`.
        """
        roots = (
            self.roots()
            .selectExpr("tree", "height", "position", "digest AS top")
            .join(root_proofs, "tree")
        )
        proofs = roots.drop("height").limit(0)
        for level in reversed(range(0, max(self.height, 1), self.stride)):
            level_roots = roots.where(
                F.greatest("height", F.lit(1)).between(level + 1, level + self.stride)
            )
            parent_proofs = proofs.drop("digest").unionByName(
                level_roots.drop("height")
            )
            ancestors = targets.select(
                "tree", F.shiftright("position", level).alias("position")
            ).distinct()
            proofs = self._descend(
                level, ancestors if level else targets, parent_proofs
            )
        return proofs

    def _descend(
        self, level: int, targets: DataFrame, parent_proofs: DataFrame
    ) -> DataFrame:
        """Build proofs for the target nodes at `level` from the proofs one stored level above."""
        target_cols = targets.drop("tree").columns
        members = targets.groupBy("tree", self._subtree()).agg(
            F.collect_list(F.struct(*target_cols)).alias("members")
        )
        subtrees = self._subtrees(self.level(level)).join(members, ["tree", "subtree"])
        subtrees = subtrees.join(
            parent_proofs.withColumnRenamed("position", "subtree"), ["tree", "subtree"]
        )

        def build_proof(member: Column, levels: Column) -> Column:
            offset = (member["position"] % 2**self.stride).cast("int")

            def build_step(level_nodes: Column, level_index: Column) -> Column:
                index = F.call_function("shiftright", offset, level_index)
                return F.struct(
                    F.get(level_nodes, index.bitwiseXOR(1)).alias("sibling"),
                    (index % 2 == 1).alias("on_left"),
                )

            proof = F.concat(
                F.transform(F.slice(levels, 1, F.size(levels) - 1), build_step), "proof"
            )
            passthrough_cols = (member[name].alias(name) for name in target_cols)
            return F.struct(
                *passthrough_cols,
                F.get("nodes", offset).alias("digest"),
                proof.alias("proof"),
            )

        rows = with_value(
            self._tiers(level),
            lambda levels: F.transform(
                "members", lambda member: build_proof(member, levels)
            ),
        )
        return subtrees.select("tree", "top", F.inline(rows))

    def _subtree(self) -> Column:
        return F.shiftright("position", self.stride).alias("subtree")

    def _subtrees(self, nodes: DataFrame) -> DataFrame:
        ordered_digests = F.sort_array(F.collect_list(F.struct("position", "digest")))[
            "digest"
        ]
        return nodes.groupBy("tree", self._subtree()).agg(
            F.max("height").alias("height"), ordered_digests.alias("nodes")
        )

    def _tiers(self, level: int) -> Column:
        """Compute all levels of a subtree by hashing from its stored `nodes` up to its root."""

        def hash_pairs(nodes: Column) -> Column:
            left_indices = F.sequence(F.lit(1), F.size(nodes), F.lit(2))
            return F.transform(
                left_indices, lambda index: _digest(F.slice(nodes, index, 2))
            )

        def append_parent_level(levels: Column, _: Column) -> Column:
            return F.concat(levels, F.array(hash_pairs(F.element_at(levels, -1))))

        steps = F.array_repeat(
            F.lit(0), F.least(F.lit(self.stride), F.col("height") - level)
        )
        return F.aggregate(steps, F.array("nodes"), append_parent_level)


def _diff_row_counts(new: DataFrame, old: DataFrame) -> DataFrame:
    """Return each distinct row of either input with its count in `new` minus its count in `old`, as `surplus`."""
    signed = new.withColumn("sign", F.lit(1)).union(old.withColumn("sign", F.lit(-1)))
    return signed.groupBy(new.columns).agg(F.sum("sign").alias("surplus"))


def _digest(*texts: Column) -> Column:
    return F.sha2(F.concat_ws("", *texts), 256)
