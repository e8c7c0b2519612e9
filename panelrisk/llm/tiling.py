"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np

from panelrisk.llm.words import window_hashes

_INITIAL_SEARCH_LENGTH = 32


class Tile(NamedTuple):
    """A contiguous sequence of words that occurs in both an item and a text."""

    item_start: int
    text_start: int
    n_words: int


def greedy_string_tiling(
    item: np.ndarray, text: np.ndarray, min_words: int
) -> list[Tile]:
    """Repeatedly mark the longest match of unmarked words, down to a length of `min_words`.

    `item` and `text` are arrays of word hashes. Tiles never overlap and may occur in any order in
    either array. Ties on length are broken by earliest position in the item, then in the text.
    """
    item_unmarked = np.ones(len(item), bool)
    text_unmarked = np.ones(len(text), bool)
    tiles = []
    width = max(_INITIAL_SEARCH_LENGTH, min_words)
    while True:
        queue = list(
            _find_maximal_matches(item, text, item_unmarked, text_unmarked, width)
        )
        heapq.heapify(queue)
        while queue:
            neg_length, i, j = heapq.heappop(queue)
            unmarked = (
                item_unmarked[i : i - neg_length] & text_unmarked[j : j - neg_length]
            )
            if unmarked.all():
                item_unmarked[i : i - neg_length] = text_unmarked[
                    j : j - neg_length
                ] = False
                tiles.append(Tile(i, j, -neg_length))
                continue
            for is_unmarked, run in groupby(range(-neg_length), unmarked.__getitem__):
                if is_unmarked and len(remainder := list(run)) >= width:
                    heapq.heappush(
                        queue, (-len(remainder), i + remainder[0], j + remainder[0])
                    )
        if width == min_words or item_unmarked.sum() < min_words:
            return tiles
        width = max(width // 2, min_words)


def _find_maximal_matches(
    item: np.ndarray,
    text: np.ndarray,
    item_unmarked: np.ndarray,
    text_unmarked: np.ndarray,
    width: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield `(-length, item_start, text_start)` for each unmarked match of `width`+ words."""

    def match_mask(i: int, j: int, n: int) -> np.ndarray:
        return (
            (item[i : i + n] == text[j : j + n])
            & item_unmarked[i : i + n]
            & text_unmarked[j : j + n]
        )

    item_starts, item_hashes = _hash_unmarked_windows(item, item_unmarked, width)
    text_starts, text_hashes = _hash_unmarked_windows(text, text_unmarked, width)
    # Windows preceded by the same word are part of a longer match, so group starts by that word.
    starts_by_hash = defaultdict(lambda: defaultdict(list))
    for i, window_hash in zip(item_starts.tolist(), item_hashes.tolist()):
        starts_by_hash[window_hash][
            _previous_unmarked_word(item, item_unmarked, i)
        ].append(i)
    is_shared = np.isin(text_hashes, item_hashes)
    for j, window_hash in zip(
        text_starts[is_shared].tolist(), text_hashes[is_shared].tolist()
    ):
        prev_text_word = _previous_unmarked_word(text, text_unmarked, j)
        for prev_item_word, starts in starts_by_hash[window_hash].items():
            for i in (
                starts
                if prev_item_word is None or prev_item_word != prev_text_word
                else ()
            ):
                is_match = match_mask(i, j, min(len(item) - i, len(text) - j))
                length = len(is_match) if is_match.all() else int(is_match.argmin())
                if length >= width:
                    yield -length, i, j


def _hash_unmarked_windows(
    words: np.ndarray, unmarked: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    prefix_counts = np.r_[0, np.cumsum(unmarked)]
    starts = np.flatnonzero(prefix_counts[width:] - prefix_counts[:-width] == width)
    return starts, window_hashes(words, width)[starts]


def _previous_unmarked_word(
    words: np.ndarray, unmarked: np.ndarray, position: int
) -> int | None:
    return int(words[position - 1]) if position and unmarked[position - 1] else None
