"""Word n-gram hashing, MinHash LSH banding and exact intersection counts for batches of texts."""

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelrisk.llm.words import Words, mix64, window_hashes

_COLUMNS_PER_MATMUL = 2048


@dataclass(frozen=True)
class Banding:
    """LSH banding: two sets are candidates if all `n_rows` MinHashes match in at least one band."""

    n_bands: int
    n_rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that achieves `recall` for pairs at `threshold`."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for n_rows in range(max_hashes, 0, -1):
            for n_bands in range(1, max_hashes // n_rows + 1):
                if cls(n_bands, n_rows).recall(threshold) >= recall:
                    return cls(n_bands, n_rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity become candidates."""
        return 1 - math.pow(1 - similarity**self.n_rows, self.n_bands)

    def band_hashes(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute one row of `n_bands` signed hashes per set. All sets must be non-empty."""
        # The n-gram hashes are already random, so an odd multiplier is a sufficient permutation.
        grams = np.concatenate(sets).astype(np.uint32) | np.uint32(1)
        offsets = np.cumsum([0, *map(len, sets[:-1])])
        seeds = mix64(np.arange(1, self.n_bands * self.n_rows + 1, dtype=np.uint64))
        multipliers = seeds.astype(np.uint32) | np.uint32(1)
        minhashes = np.array(
            [np.minimum.reduceat(grams * factor, offsets) for factor in multipliers]
        )
        bands = seeds[: self.n_bands, None]
        for row in minhashes.reshape(self.n_rows, self.n_bands, len(sets)):
            bands = mix64(bands + row)
        return np.ascontiguousarray(bands.T).view(np.int64)


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching criteria and per-task size limits for the similarity join."""

    gram_words: int = 5
    threshold: float = 0.8
    recall: float = (
        0.9999  # for pairs exactly at the threshold; higher for more similar pairs
    )
    max_hashes: int = 128
    block_texts: int = 1024
    block_grams: int = 500_000
    shard_blocks: int = (
        65_536  # approximate maximum number of blocks per routing table row
    )

    def banding(self) -> Banding:
        """Return the LSH banding that achieves the configured recall."""
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)


def hash_ngram_sets(texts: pa.Array, ngram_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's lowercased word n-grams.

    A text with fewer than `ngram_size` words, including an empty one, yields one padded n-gram.
    """
    words = Words.between_spaces(pc.utf8_lower(texts))
    padded = np.zeros(len(words.starts) + ngram_size * len(texts), np.uint64)
    padded[np.arange(len(words.starts)) + ngram_size * words.owners()] = words.hashes()
    grams = window_hashes(padded, ngram_size)
    starts = words.offsets[:-1] + ngram_size * np.arange(len(texts))
    ends = starts + np.maximum(words.counts() - ngram_size + 1, 1)
    sorted_grams = (np.sort(grams[start:end]) for start, end in zip(starts, ends))
    return [hashes[_run_start_mask(hashes)] for hashes in sorted_grams]


def set_key(grams: np.ndarray) -> bytes:
    """Return a 128-bit digest that identifies a sorted set of n-grams."""
    return hashlib.sha256(grams).digest()[:16]


def count_intersections(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the pairwise intersection sizes between `sets[left]` and `sets[right]`.

    Multiplies two incidence matrices, processing the shared elements in chunks.
    """
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    set_indices = np.repeat(np.arange(len(sets)), [len(members) for members in sets])[
        order
    ]
    is_first = _run_start_mask(elements[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_indices = set_indices[is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1

    intersection_sizes = np.zeros((len(left), len(right)))
    n_columns = columns[-1] + 1 if len(columns) else 0
    for start in range(0, n_columns, _COLUMNS_PER_MATMUL):
        chunk_size = min(_COLUMNS_PER_MATMUL, n_columns - start)
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros((len(sets), chunk_size), np.float32)
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        intersection_sizes += incidence[left] @ incidence[right].T
    return intersection_sizes


def _run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_start[1:])
    return is_start
