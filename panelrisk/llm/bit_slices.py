"""Bit-sliced Hamming distance search over 64-bit fingerprints, using 64 lanes per word.

Fingerprints are transposed into bit planes: a plane holds one bit of each fingerprint, and a block
is one word from every plane. A query is compared with a block plane by plane. Each lane counts its
differing bits in a bit-sliced counter that overflows as soon as the count exceeds the radius. The
comparison terminates early once all lanes have overflowed.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from panelrisk.llm.batches import concat_ranges

BITS = 64
_ALL_LANES = ~np.uint64(0)
_PLANES_PER_CHECK = 4  # planes processed between early-termination checks
_COMPARISONS_PER_BATCH = 2**16


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Return words indexed by [plane, block]. Fingerprint `i` is lane `i % 64` of block `i // 64`."""
    padded = np.r_[fingerprints, np.zeros(-len(fingerprints) % BITS, np.uint64)]
    return np.packbits(_unpack_bits(padded).T.copy(), axis=1, bitorder="little").view(
        "<u8"
    )


def find_pairs_within_radius(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of all index pairs `i < j < ends[i]` within Hamming distance `radius`."""
    planes = to_bit_planes(fingerprints)
    starts = np.arange(1, len(fingerprints) + 1)
    n_blocks = np.where(starts < ends, (ends - 1) // BITS - starts // BITS + 1, 0)
    batch_starts = np.flatnonzero(
        np.diff(np.cumsum(n_blocks) // _COMPARISONS_PER_BATCH, prepend=-1)
    )
    for start, end in pairwise([*batch_starts, len(fingerprints)]):
        queries = np.repeat(np.arange(start, end), n_blocks[start:end])
        blocks = concat_ranges(starts[start:end] // BITS, n_blocks[start:end])
        lanes = _lane_mask_from(queries + 1, blocks) & ~_lane_mask_from(
            ends[queries], blocks
        )
        pair_indices, lanes = find_lanes_within_radius(
            planes, fingerprints[queries], blocks, lanes, radius
        )
        matches, lane = np.nonzero(_unpack_bits(lanes))
        yield queries[pair_indices[matches]], blocks[
            pair_indices[matches]
        ] * BITS + lane


def find_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of (query, block) pairs with any `lanes` within `radius`.

    A carry-save adder adds two planes at a time to the counter's lowest bit, so only one carry has
    to ripple through the higher bits.
    """
    n_digits, pair_indices = max(radius.bit_length(), 1), np.arange(len(queries))
    initial_count = 2**n_digits - 1 - radius
    digits = [
        np.full(len(queries), _ALL_LANES * (initial_count >> n & 1))
        for n in range(n_digits)
    ]
    for first_plane in range(0, BITS, _PLANES_PER_CHECK):
        if not len(pair_indices):
            break
        for plane in range(first_plane, first_plane + _PLANES_PER_CHECK, 2):
            diff_a, diff_b = (
                planes[n][blocks] ^ -(queries >> n & 1) for n in (plane, plane + 1)
            )
            parity = diff_a ^ diff_b
            carry, digits[0] = diff_a & diff_b | parity & digits[0], parity ^ digits[0]
            for n in range(1, n_digits):
                carry, digits[n] = carry & digits[n], carry ^ digits[n]
            lanes = lanes & ~carry
        active = np.flatnonzero(lanes)
        pair_indices, queries, blocks, lanes, *digits = (
            values[active] for values in (pair_indices, queries, blocks, lanes, *digits)
        )
    return pair_indices, lanes


def _lane_mask_from(start_indices: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Return each block's mask of lanes whose fingerprint index is at or after its start index."""
    skipped = np.clip(start_indices - blocks * BITS, 0, BITS).astype(np.uint64)
    return np.where(skipped < BITS, _ALL_LANES << skipped % BITS, np.uint64(0))


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    word_bytes = words.astype("<u8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(word_bytes, axis=1, bitorder="little")
