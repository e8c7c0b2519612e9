"""Tests for the Merkle manifest against a level-by-level reference, and for copy verification."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from panelrisk.llm import queries
from panelrisk.llm.merkle import (
    build_manifest,
    fold_proof,
    concat_sibling_digests,
    find_unlisted_rows,
    verify,
)
from panelrisk.llm.time_forward import MessageQueue, TreeShape
from panelrisk.runtime import materialize, create_small_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, prose, read_table_rows

LANGUAGES = ["en"] * 5 + ["de", None, "", "é", "￿", "\U0001f600"]
ROWS = [
    (n, prose(5, n), LANGUAGES[n % 11], n % 3 and "web" or None, n)
    for n in range(-3, 80)
]
ROWS += [(doc_id, text, "en", "", None) for doc_id, text in EDGE_CASE_ROWS] + [
    (99, "-", "zu", "1:", 0)
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_leaf_hash(doc_id, text, lang, source, n_chars) -> str:
    fields = (doc_id, source, lang, n_chars, text)
    return sha256(
        "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields)
    )


def reference_tree(hashes: list[str], fan_out: int) -> tuple[str, list[list[str]]]:
    """Return the Merkle root of the given leaf hashes and an inclusion proof for each leaf."""
    proofs, leaves_per_node = [[] for _ in hashes], 1
    while len(hashes) > 1:
        sibling_groups = [
            hashes[start : start + fan_out] for start in range(0, len(hashes), fan_out)
        ]
        for leaf_index, proof in enumerate(proofs):
            group_index, offset = divmod(leaf_index // leaves_per_node, fan_out)
            proof.append(
                "".join(
                    "*" if n == offset else digest
                    for n, digest in enumerate(sibling_groups[group_index])
                )
            )
        hashes, leaves_per_node = [
            sha256("".join(group)) for group in sibling_groups
        ], leaves_per_node * fan_out
    return hashes[0], proofs


def reference_manifest(rows: list[tuple], fan_out: int = 2) -> list[tuple]:
    def nulls_first(value):
        return value is not None, value.encode() if isinstance(value, str) else value

    leaves_by_lang = {
        lang: [] for lang in sorted({row[2] for row in rows}, key=nulls_first)
    }
    for row in sorted(
        rows, key=lambda row: (nulls_first(row[0]), reference_leaf_hash(*row))
    ):
        leaves_by_lang[row[2]].append((row[0], reference_leaf_hash(*row)))
    subtrees = [
        reference_tree([leaf for _, leaf in leaves], fan_out)
        for leaves in leaves_by_lang.values()
    ]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in subtrees], fan_out)
    return [
        (
            doc_id,
            lang,
            position,
            leaf,
            subroot,
            root,
            (*proofs[position], *subroot_proof),
        )
        for (lang, leaves), (subroot, proofs), subroot_proof in zip(
            leaves_by_lang.items(), subtrees, subroot_proofs
        )
        for position, (doc_id, leaf) in enumerate(leaves)
    ]


def corpus(spark, rows):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    conflicting_columns = dict.fromkeys(
        "tree item digest leaf id position proof group".split(), F.lit("x")
    )
    return (
        create_small_dataframe(spark, rows, schema)
        .repartition(3)
        .withColumns(conflicting_columns)
    )


def entries(manifest) -> Counter:
    return Counter((*row[:-1], tuple(row.proof)) for row in manifest.collect())


@pytest.fixture(scope="module")
def manifest(spark):
    return materialize(
        build_manifest(corpus(spark, ROWS), shape=TreeShape(tier_levels=2))
    )


def test_multi_tier_manifest_matches_reference_and_all_proofs_verify(manifest):
    assert entries(manifest) == Counter(reference_manifest(ROWS))
    assert manifest.filter(fold_proof("leaf") == F.col("root")).count() == len(ROWS)
    for proof, sibling_digests in manifest.select(
        "proof", concat_sibling_digests()
    ).collect():
        assert sibling_digests == "".join(proof).replace("*", "")


def test_higher_fan_out_matches_reference(spark):
    actual = build_manifest(
        corpus(spark, ROWS), shape=TreeShape(fan_out=3, tier_levels=3)
    )
    assert entries(actual) == Counter(reference_manifest(ROWS, fan_out=3))


def test_manifest_query_covers_entire_table(spark, small_book):
    expected = reference_manifest(read_table_rows(small_book))
    assert entries(queries.merkle_manifest(spark, small_book)) == Counter(expected)


def test_single_leaf_is_root_with_empty_proof(spark):
    docs = corpus(spark, ROWS[:1])
    leaf = reference_leaf_hash(*ROWS[0])
    (entry,) = verify(docs, build_manifest(docs)).collect()
    assert entry[3:] == (leaf, leaf, leaf, [], leaf, True)


def test_verification_flags_only_modified_missing_and_added_rows(spark, manifest):
    modified_rows = [
        (5, "other text", *ROWS[8][2:]),
        (9007, "one of two with this id", "en", "", None),
    ]
    removed_rows = {ROWS[8], ROWS[9], next(row for row in ROWS if row[0] == 9007)}
    tampered_docs = corpus(
        spark,
        [row for row in ROWS if row not in removed_rows] + modified_rows + [ROWS[0]],
    )
    failed = verify(tampered_docs, manifest).filter("NOT verified").collect()
    assert sorted((row.doc_id, row.folded_root is None) for row in failed) == [
        (5, False),
        (6, True),
        (9007, False),
    ]
    assert sorted(
        row.doc_id for row in find_unlisted_rows(tampered_docs, manifest).collect()
    ) == [-3, 5, 9007]


def test_queue_merges_sent_and_stored_messages():
    queue = MessageQueue([(1, "a"), (4, "b"), (4, "c")])
    delivered = []
    for label, messages in queue:
        delivered.append((label, "".join(messages)))
        if label == 1:
            for target_label, payload in [(9, "z"), (4, "y"), (2, "x"), (4, "w")]:
                queue.send(target_label, payload)
    assert delivered == [(1, "a"), (2, "x"), (4, "bcyw"), (9, "z")]
