"""Tests for exact deduplication against a reference that groups by full text."""

from collections import Counter, defaultdict

import pytest

from panelrisk.llm.exact_dedup import (
    ChunkingConfig,
    split_into_chunks,
    drop_exact_duplicates,
    group_exact_duplicates,
)
from panelrisk.llm.text import WHITESPACE
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose

ROWS = [
    *EDGE_CASE_ROWS,
    *((doc_id, prose(300, doc_id % 7)) for doc_id in range(20)),
    (20, prose(300, 1).replace(" ", " \n")),
    (21, prose(300, 2)[:-1] + "!"),
    (22, prose(300, 3)[:900]),
    (23, prose(300, 4) + prose(300, 5)),
    (24, prose(300, 5) + prose(300, 4)),
    (None, prose(300, 6)),
]


def duplicate_groups() -> list[list[tuple]]:
    rows_by_text = defaultdict(list)
    for row in sorted(
        ROWS, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
    ):
        rows_by_text["".join(c for c in row[1] or "" if c not in WHITESPACE)].append(
            row
        )
    return list(rows_by_text.values())


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(64, 512, 3, fingerprint_bits=1)]
)
def test_groups_are_exact_despite_fingerprint_collisions(spark, chunking):
    actual = (
        group_exact_duplicates(documents(spark, ROWS), chunking)
        .drop("text_sha256")
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        (doc_id, group[0][0], len(group), index == 0)
        for group in duplicate_groups()
        for index, (doc_id, _) in enumerate(group)
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark):
    docs_df = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        group[0] for group in duplicate_groups()
    )


def test_chunking_is_lossless_and_insertion_changes_few_chunks(spark):
    text = prose(20_000, 1).replace(" ", "é")
    chunks_df = split_into_chunks(
        documents(spark, [(0, text), (1, f"new{text}")]), ChunkingConfig()
    )
    rows = chunks_df.orderBy("position").select("row_key.doc_id", "chunk").collect()
    before, after = (
        [bytes(chunk) for doc_id, chunk in rows if doc_id == n] for n in (0, 1)
    )
    assert (
        b"".join(before) == text.encode()
        and max(map(len, before)) <= ChunkingConfig().max_bytes
    )
    assert len(before) > 20 and len(set(before) - set(after)) <= 3
