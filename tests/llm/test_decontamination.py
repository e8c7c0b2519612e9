"""Tests for greedy string tiling against a reference, and for detecting synthetic benchmark items."""

import random
import re
from itertools import product

import numpy as np
import pytest

from panelrisk.llm import decontamination
from panelrisk.llm.decontamination import (
    TilingConfig,
    detect_contamination,
    drop_contaminated,
)
from panelrisk.llm.joins import lookup
from panelrisk.llm.tiling import greedy_string_tiling
from panelrisk.runtime import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, documents, ids, prose

ITEM_WORDS = prose(48, 1).split()
ITEM_CHUNKS = [" ".join(ITEM_WORDS[start : start + 6]) for start in range(0, 48, 6)]
BENCHMARK_ITEMS = [
    (1, " ".join(ITEM_WORDS)),
    (1, " ".join(ITEM_WORDS)),
    (2, prose(30, 2)),
    (3, "in neither"),
    (4, None),
]
BENCHMARK_ITEMS += [(None, prose(20, 3)), (5, prose(30, 2).upper())]
ROWS = [
    (0, f"{prose(5000, 10)} {' '.join(ITEM_WORDS)}"),
    (1, " —\n".join(ITEM_WORDS).upper()),
    (2, f" {prose(7, 11)} ".join(reversed(ITEM_CHUNKS))),
    (3, " ".join(ITEM_CHUNKS[:4])),
    (4, " ".join(ITEM_CHUNKS[:3] * 5)),
    (5, " ".join(sorted(ITEM_WORDS))),
    (6, f"{prose(30, 2)} {' '.join(ITEM_CHUNKS[:6])} {prose(20, 3)}"),
    (7, prose(300, 12)),
    *EDGE_CASE_ROWS,
]


def reference_tiles(item: list, text: list, min_words: int) -> list[tuple]:
    item, text, tiles = list(item), list(text), []
    while True:
        longest_match = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while (
                    i + n < len(item)
                    and j + n < len(text)
                    and item[i + n] == text[j + n]
                ):
                    n += 1
                longest_match = (i, j, n) if n > longest_match[2] else longest_match
        i, j, n = longest_match
        if n < min_words:
            return tiles
        tiles.append(longest_match)
        item[i : i + n], text[j : j + n] = ["marked item"] * n, ["marked text"] * n


@pytest.fixture(scope="module")
def items(spark):
    return create_small_dataframe(spark, BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.parametrize("n_symbols, min_words", [(1, 2), (2, 3), (3, 1), (8, 2)])
def test_running_karp_rabin_matches_reference_tiling(n_symbols, min_words):
    rng = random.Random(n_symbols)
    for _ in range(40):
        item, noise = (
            rng.choices(range(n_symbols), k=rng.randrange(50)) for _ in range(2)
        )
        text = item[rng.randrange(20) :] + noise + item[: rng.randrange(20)]
        actual = greedy_string_tiling(
            np.array(item, np.uint64), np.array(text, np.uint64), min_words
        )
        assert actual == reference_tiles(item, text, min_words)


@pytest.mark.parametrize("tiling", [TilingConfig(), TilingConfig(filter_words=1)])
def test_detects_reordered_items_even_with_saturated_filter(spark, items, tiling):
    rows = detect_contamination(documents(spark, ROWS), items, tiling).collect()
    matches_by_doc = {row.doc_id: row.matches for row in rows if row.contaminated}
    assert ids(rows) == ids(ROWS)
    assert {
        doc_id: [match[:2] for match in matches]
        for doc_id, matches in matches_by_doc.items()
    } == {
        0: [(1, 1.0)],
        1: [(1, 1.0)],
        2: [(1, 1.0)],
        3: [(1, 0.5)],
        6: [(None, 1.0), (2, 1.0), (5, 1.0), (1, 0.75)],
    }
    for doc_id in (0, 2):
        words = (
            re.findall("[a-z]+", text.lower())
            for text in (BENCHMARK_ITEMS[0][1], ROWS[doc_id][1])
        )
        assert matches_by_doc[doc_id][0].tiles == sorted(reference_tiles(*words, 4))


def test_detects_short_and_unspaced_items(spark):
    questions = [
        "Who wrote Hamlet?",
        "Sphygmomanometer",
        "地球上最高的山峰是哪一座，它有多高？",
        "?!",
    ]
    texts = [
        "who wrote hamlet",
        f"{prose(50, 1)} WHO wrote\nHamlet, a sphygmomanometer? {prose(50, 2)}",
        "请问地球上最高的山峰是哪一座它有多高呢",
        "Who wrote it? Hamlet did not. 地球上最长的河流是哪一条？",
    ]
    benchmark_df = create_small_dataframe(
        spark, list(enumerate(questions)), "item_id long, text string"
    )
    result_df = detect_contamination(
        documents(spark, list(enumerate(texts))), benchmark_df
    ).sort("doc_id")
    actual = [[match[:2] for match in row.matches] for row in result_df.collect()]
    assert actual == [[(0, 1.0)], [(0, 1.0), (1, 1.0)], [(2, 1.0)], []]


def test_common_phrase_generates_no_candidates_but_counts_toward_coverage(
    spark, monkeypatch
):
    common_phrase = "which of the following statements is true"
    unique_words = [[f"q{item}w{word}" for word in range(15)] for item in range(200)]
    questions = [
        (item, " ".join([common_phrase, *words]))
        for item, words in enumerate(unique_words)
    ]
    rows = [(n, f"{prose(20, n)} {common_phrase}") for n in range(200)]
    rows.append((200, " ".join([*unique_words[7][-4:], common_phrase])))
    join_results = []
    monkeypatch.setattr(
        decontamination,
        "lookup",
        lambda *args: join_results.append(lookup(*args)) or join_results[-1],
    )
    benchmark_df = create_small_dataframe(spark, questions, "item_id long, text string")
    contaminated_df = detect_contamination(documents(spark, rows), benchmark_df).filter(
        "contaminated"
    )
    assert contaminated_df.select("doc_id", "item_id", "coverage").collect() == [
        (200, 7, 0.5)
    ]
    assert join_results[0].count() == 1


def test_matches_all_pairs_tiling_when_most_seeds_are_common(spark):
    rng = random.Random(0)
    questions, texts = (
        [rng.choices("abcd", k=rng.randint(1, 24)) for _ in range(40)] for _ in range(2)
    )
    expected = set()
    for (doc_id, text), (item_id, item) in product(
        enumerate(texts), enumerate(questions)
    ):
        n_covered = sum(
            n_words for *_, n_words in reference_tiles(item, text, min(3, len(item)))
        )
        if 2 * n_covered >= len(item) and n_covered >= min(len(item), 6):
            expected.add((doc_id, item_id, n_covered / len(item)))

    docs_df = documents(spark, list(enumerate(map(" ".join, texts))))
    benchmark_rows = list(enumerate(map(" ".join, questions)))
    benchmark_df = create_small_dataframe(
        spark, benchmark_rows, "item_id long, text string"
    )
    tiling = TilingConfig(min_tile_words=3, min_covered_words=6, stock_uses=0)
    rows = detect_contamination(docs_df, benchmark_df, tiling).collect()
    actual = {(row.doc_id, *match[:2]) for row in rows for match in row.matches}
    assert len(expected) > 50 and actual == expected


def test_drop_contaminated_preserves_clean_rows_and_handles_empty_benchmark(
    spark, items
):
    docs_df = documents(spark, ROWS)
    clean_df = drop_contaminated(docs_df, items)
    assert clean_df.columns == docs_df.columns
    assert ids(clean_df.collect()) == ids([(4,), (5,), (7,), *EDGE_CASE_ROWS])
    assert drop_contaminated(docs_df, items.limit(0)).count() == len(ROWS)
