"""Feature binning and byte packing, done once and reused by all trees on a large training set.

Feature slots with few bins share a byte, so one histogram of that byte covers all of them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

MAX_BINS = 64
BYTE_VALUES = 256


@dataclass(frozen=True)
class Bins:
    """Upper bin `edges` per feature slot, excluding the last bin. Nonzero arity means categorical."""

    edges: list[np.ndarray]
    arities: list[int]

    @classmethod
    def fit(cls, sample: np.ndarray, arities: Sequence[int]) -> "Bins":
        """Compute bins for each column of `sample`. Categorical slots get one bin per category."""
        edges = [
            np.arange(arity - 1) + 0.5 if arity else _compute_bin_edges(values)
            for values, arity in zip(sample.T, arities)
        ]
        return cls(edges, list(arities))

    @cached_property
    def sizes(self) -> list[int]:
        """The number of bins in each slot."""
        return [len(edges) + 1 for edges in self.edges]

    @cached_property
    def spans(self) -> list[slice]:
        """The histogram slice that holds each slot's bins."""
        return [
            slice(end - size, end)
            for end, size in zip(np.cumsum(self.sizes), self.sizes)
        ]

    @cached_property
    def places(self) -> list[tuple[int, int]]:
        """The byte index and mixed-radix stride of each slot in a packed row."""
        cardinalities, layout = [], {}
        for slot, size in sorted(enumerate(self.sizes), key=lambda pair: -pair[1]):
            candidates = (
                i
                for i, used in enumerate(cardinalities)
                if used * max(size, 2) <= BYTE_VALUES
            )
            if (byte := next(candidates, len(cardinalities))) == len(cardinalities):
                cardinalities.append(1)
            layout[slot] = byte, cardinalities[byte]
            cardinalities[byte] *= size
        return [layout[slot] for slot in range(len(self.sizes))]

    @property
    def n_bytes(self) -> int:
        """The size of a packed row in bytes."""
        return 1 + max(byte for byte, _ in self.places)

    def pack(self, slots: np.ndarray) -> np.ndarray:
        """Bin the slot values and pack them into a byte array of shape (n_bytes, n_rows)."""
        packed = np.zeros((self.n_bytes, len(slots)), np.uint8)
        for values, edges, (byte, stride) in zip(slots.T, self.edges, self.places):
            packed[byte] += (np.searchsorted(edges, values) * stride).astype(np.uint8)
        return packed

    def unpack(self, packed: np.ndarray, slot: int) -> np.ndarray:
        """Return the bin index of `slot` for each packed row."""
        (byte, stride), size = self.places[slot], self.sizes[slot]
        shifted = packed[byte] // stride
        return shifted - shifted // size * size

    @cached_property
    def members(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each byte, its bins' histogram indices and a value-to-bin indicator matrix."""
        values = np.tile(np.arange(BYTE_VALUES), (self.n_bytes, 1))
        positions, indicators = ([[] for _ in values] for _ in range(2))
        for slot, ((byte, _), span) in enumerate(zip(self.places, self.spans)):
            positions[byte] += range(span.start, span.stop)
            indicators[byte].append(np.eye(self.sizes[slot])[self.unpack(values, slot)])
        return [
            (np.array(indices), np.hstack(one_hots))
            for indices, one_hots in zip(positions, indicators)
        ]


def _compute_bin_edges(sample: np.ndarray) -> np.ndarray:
    """Return midpoint edges for roughly equal-frequency bins. Frequent values get their own bin."""
    values, counts = np.unique(sample[np.isfinite(sample)], return_counts=True)
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) <= MAX_BINS:
        return midpoints
    counts = np.minimum(counts, 2 * counts.sum() / MAX_BINS)
    bin_ids = np.floor((counts.cumsum() - counts / 2) / counts.sum() * MAX_BINS)
    return midpoints[np.diff(bin_ids) > 0]
