"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH banding.

1. Documents with the same n-gram set collapse into one node, so exact duplicates add no more work.
2. Nodes are shuffled on their band hashes. Those that share a bucket are candidates.
3. Candidates are verified on their full n-gram sets, in the tiles of `candidates.py`. When
   clustering, a tile emits only link counts and a spanning forest, so pairs never become rows.

Bucket sizes are not capped. For a group of mutually similar texts, both the work and the number of
links are quadratic in the group size; the work runs as matrix products distributed across tiles.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.batches import map_texts
from panelrisk.llm.candidates import Candidates, verify_candidate_pairs
from panelrisk.llm.components import connected_components, find_local_roots
from panelrisk.llm.joins import lookup, select_one_row_per_key, with_group_totals
from panelrisk.llm.minhash import SimilarityConfig, hash_ngram_sets, set_key
from panelrisk.llm.text import row_key
from panelrisk.runtime import materialize

_MIN_ROW_KEY_SQL = "min(struct(row_key.doc_id IS NULL, row_key)).row_key"


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to a near-duplicate cluster and count its links.

    Two rows are linked if the similarity of their n-gram sets (of lowercased, space-separated
    words) reaches the threshold, and a cluster is a connected component. A text shorter than one
    n-gram is linked only to texts with the same words, so null, empty and blank texts form one
    cluster. Duplicate rows are linked to each other and all returned. Other columns are ignored,
    and empty input yields empty output. Texts are never truncated.

    Returns `doc_id`, `class_id` (the cluster's smallest id; null only if all its ids are null),
    `class_size`, `n_links` (linked rows, including exact duplicates) and `n_copies` (other rows
    with an identical n-gram set).
    """
    signatures = _compute_signatures(docs, similarity)
    nodes = _cluster_nodes(docs, _build_nodes(signatures), similarity).selectExpr(
        "set_key",
        "keeper.doc_id AS class_id",
        "class_size",
        "n_links + n_rows - 1 AS n_links",
        "n_rows - 1 AS n_copies",
    )
    joined = lookup(
        signatures.select("row_key", "set_key"), nodes, "set_key", "row_key"
    )
    return joined.select("row_key.doc_id", *nodes.columns[1:])


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row per `cluster_near_duplicates` cluster: the one whose id is `class_id`."""
    signatures = _compute_signatures(docs, similarity)
    nodes = _cluster_nodes(docs, _build_nodes(signatures), similarity)
    key_counts = signatures.groupBy("row_key").agg(F.count("*").alias("repeats"))
    return select_one_row_per_key(
        docs, key_counts.join(nodes.filter("row_key = keeper"), "row_key", "left_semi")
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return similar pairs of distinct n-gram sets as `left_id`, `right_id` and `jaccard`.

    Each set is identified by its smallest `doc_id`. Edge cases are handled as in
    `cluster_near_duplicates`. Prefer that function when large clusters are expected, since this one
    emits a row per pair.
    """

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        left, right, jaccard = verify_candidate_pairs(tile, similarity)
        ids = tile["doc_id"]
        return pa.table(
            {"one": ids.take(left), "other": ids.take(right), "jaccard": jaccard}
        )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    tiles = Candidates.among(
        _build_nodes(_compute_signatures(docs, similarity)), docs, similarity
    ).tiles()
    pairs = tiles.applyInArrow(
        find_tile_pairs, f"one {id_type}, other {id_type}, jaccard double"
    )
    ordered_pairs = pairs.withColumn("ids", F.array_sort(F.array("one", "other")))
    return ordered_pairs.selectExpr(
        "ids[0] AS left_id", "ids[1] AS right_id", "jaccard"
    )


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    banding = similarity.banding()

    def hash_batch(texts: pa.Array) -> tuple:
        sets = hash_ngram_sets(texts, similarity.gram_words)
        return (
            list(map(set_key, sets)),
            list(map(len, sets)),
            list(banding.band_hashes(sets)),
        )

    schema = "set_key binary, n_grams int, bands array<bigint>"
    return materialize(map_texts(docs, [row_key()], hash_batch, schema))


def _build_nodes(signatures: DataFrame) -> DataFrame:
    """Build one node per distinct n-gram set, checkpointing to keep the generated ids stable."""
    distinct_sets = signatures.groupBy("set_key", "n_grams", "bands").agg(
        F.expr(_MIN_ROW_KEY_SQL).alias("row_key"), F.count("*").alias("n_rows")
    )
    return materialize(
        distinct_sets.withColumn("node", F.monotonically_increasing_id())
    )


def _cluster_nodes(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add each node's `n_links` to other nodes' rows, cluster size and canonical key (`keeper`)."""

    def summarise_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        left, right, _ = verify_candidate_pairs(tile, similarity)
        node = tile["node"].to_numpy()
        n_rows = tile["n_rows"].to_numpy()
        n_links = np.zeros(len(node), np.int64)
        np.add.at(n_links, left, n_rows[right])
        np.add.at(n_links, right, n_rows[left])
        root = node[find_local_roots(len(node), left, right)]
        linked = n_links > 0
        return pa.table(
            {"node": node[linked], "root": root[linked], "n_links": n_links[linked]}
        )

    candidates = Candidates.among(nodes, docs, similarity).with_cores()
    verified = candidates.tiles().applyInArrow(
        summarise_tile, "node long, root long, n_links long"
    )
    forests = materialize(verified.union(candidates.core_links()))
    roots = connected_components(forests.filter("root < node"))
    degrees = forests.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    joined = nodes.join(degrees, "node", "left").join(roots, "node", "left")
    return with_group_totals(
        joined.withColumn("root", F.coalesce("root", "node")).fillna({"n_links": 0}),
        "root",
        "node",
        F.expr(_MIN_ROW_KEY_SQL).alias("keeper"),
        F.sum("n_rows").alias("class_size"),
    )
