"""A Merkle manifest of a corpus: one root digest and an inclusion proof for each document.

The documents of each group, such as a language, are the leaves of one subtree, so a group can be
distributed separately under its own subroot. The subroots are the leaves of the top-level tree.
Digests are SHA-256 in lowercase hex, and a parent hashes its children's concatenated hex digests,
even if it has only one child. Texts are hashed map-side and are never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.time_forward import SELF, HashForest, TreeShape
from panelrisk.operators.ranking import with_running_totals
from panelrisk.operators.skew import HotKeys
from panelrisk.runtime import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_DIGEST_HEX_LENGTH = 64


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Hash a row, encoding each field as `-` if null and as length-prefixed `BYTES:value` otherwise."""
    values = (F.col(name).cast("string") for name in fields)
    prefixed = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return F.sha2(F.concat(*(F.coalesce(value, F.lit("-")) for value in prefixed)), 256)


def build_manifest(
    docs: DataFrame,
    group_col: str = "lang",
    fields: Sequence[str] = FIELDS,
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """Build a manifest with one entry per row of `docs`, hashing its `fields` without truncation.

    Leaves are sorted by `doc_id` within each `group_col` value, and groups by their UTF-8 bytes,
    both ascending with nulls first. Ties on id are broken by digest, and each duplicate row gets
    its own leaf. Null and empty fields hash differently. Other columns are ignored, and empty input
    gives empty output.

    Returns `doc_id`, `group`, the zero-based `position` in the group, `leaf`, `subroot`, `root` and
    `proof`. The proof has one step per level from leaf to root: the child digests that the parent
    hashes, with `*` as a placeholder for the digest computed so far.
    """
    leaves = docs.select(
        F.col(group_col).alias("tree"),
        F.col("doc_id").alias("item"),
        leaf_digest(fields).alias("digest"),
    )
    subtrees = _build_forest(leaves, shape)
    top_tree = _build_forest(
        subtrees.roots().selectExpr("0 AS tree", "tree AS item", "digest"), shape
    )

    subroots = top_tree.proofs(
        top_tree.roots().selectExpr("tree", "'' AS proof", "digest AS note")
    )
    subroot_proofs = subroots.selectExpr(
        "item AS tree", "proof", "concat(digest, note) AS note"
    )
    return subtrees.proofs(subroot_proofs).selectExpr(
        "item AS doc_id",
        "tree AS group",
        "position",
        "digest AS leaf",
        f"left(note, {_DIGEST_HEX_LENGTH}) AS subroot",
        f"right(note, {_DIGEST_HEX_LENGTH}) AS root",
        "array_remove(split(proof, ' '), '') AS proof",
    )


def fold_proof(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """Recompute the root digest from the `leaf` digest and its inclusion `proof`."""

    def hash_parent(digest: Column, step: Column) -> Column:
        return F.sha2(F.replace(step, F.lit(SELF), digest), 256)

    return F.aggregate(proof, leaf, hash_parent)


def concat_sibling_digests(proof: Column | str = "proof") -> Column:
    """Concatenate the sibling digests in `proof`, level by level and from left to right."""
    return F.replace(F.array_join(proof, ""), F.lit(SELF))


def verify(
    docs: DataFrame, manifest: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Verify a copy of the corpus against each entry of `manifest`.

    Adds `folded_root`, the root recomputed from the entry's proof and the `docs` row with the same
    id, and `verified`, whether it equals `root`. If several rows share the id (null included), the
    row with the matching digest is used, falling back to the smallest digest. If no row has the id,
    `folded_root` is null and `verified` is false.
    """
    join_key = F.struct("doc_id").alias("id")
    hot_ids = HotKeys.find(docs.select(join_key), ["id"])
    leaves = materialize(
        docs.select(join_key, leaf_digest(fields).alias("leaf")).distinct()
    )
    min_leaves = materialize(leaves.groupBy("id").agg(F.min("leaf").alias("leaf")))
    entries = manifest.withColumn("id", join_key)
    entries = hot_ids.join(
        entries, min_leaves.toDF("id", "found"), ["id"], "left", ["position"]
    )
    if leaves.count() > min_leaves.count():
        other_leaves = leaves.subtract(min_leaves).withColumn("fits", F.lit(True))
        hot_leaves = HotKeys.find(manifest, ["leaf"])
        entries = hot_leaves.join(
            entries, other_leaves, ["id", "leaf"], "left", ["position"]
        )
        entries = entries.withColumn("found", F.expr("IF(fits, leaf, found)"))
    recomputed = entries.select(
        *manifest.columns, fold_proof("found").alias("folded_root")
    )
    return recomputed.withColumn(
        "verified", F.col("folded_root").eqNullSafe(F.col("root"))
    )


def find_unlisted_rows(
    docs: DataFrame, manifest: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return the `doc_id` and `leaf` of rows added, changed or duplicated since `manifest` was built."""
    leaves = docs.select("doc_id", leaf_digest(fields).alias("leaf"))
    return leaves.exceptAll(manifest.select("doc_id", "leaf"))


def _build_forest(leaves: DataFrame, shape: TreeShape) -> HashForest:
    leaves = materialize(leaves)
    ranked = with_running_totals(leaves, ["item", "digest"], {"n": "1"}, ["tree"])
    indexed = ranked.selectExpr(
        *leaves.columns, "n_upto - 1 AS position", "n_total AS n_leaves"
    )
    return HashForest.build(indexed, leaves.count(), shape)
