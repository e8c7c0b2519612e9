"""A z-fast trie (Belazzougui, Boldi and Vigna, 2010) over one batch of sequences.

Each sequence is represented by its prefix hashes, starting at length 1. A compacted node covers an
interval of depths and is indexed by its handle: its prefix at the depth in that interval with the
most trailing zero bits. Probing these depths finds a sequence's exit node in time logarithmic in
the sequence length, regardless of the number of nodes on its path.
"""

from bisect import bisect_left
from collections.abc import Hashable, Sequence
from typing import Any, NamedTuple

Prefixes = Sequence[Hashable]


class Node(NamedTuple):
    """A compacted node covering depths (`top`, `bottom`] of `prefixes`, with its `payload`."""

    top: int
    bottom: int
    prefixes: Prefixes
    payload: Any

    @property
    def handle(self) -> Hashable:
        """The prefix hash used as the node's lookup key."""
        return self.prefixes[two_fattest(self.top, self.bottom) - 1]


def two_fattest(low: int, high: int) -> int:
    """Return the integer in (`low`, `high`] divisible by the largest power of two."""
    return high & -1 << (low ^ high).bit_length() - 1


class ZFastTrie:
    """A compacted trie whose nodes are indexed by handle and by name (their shortest prefix)."""

    def __init__(self):
        self.by_handle: dict[Hashable, Node] = {}
        self.by_name: dict[Hashable, Node] = {}

    def exit(self, prefixes: Prefixes) -> tuple[Node | None, int]:
        """Return the sequence's exit node, if any, and the length of their common prefix."""
        node, low, high = None, 0, len(prefixes)
        while low < high:
            depth = two_fattest(low, high)
            if found := self.by_handle.get(prefixes[depth - 1]):
                node, low = found, found.bottom
            else:
                high = depth - 1
        if low < len(
            prefixes
        ):  # The sequence may enter a child and diverge before its handle
            node = self.by_name.get(prefixes[low], node)
        if node is None:
            return None, 0
        indices = range(min(node.bottom, len(prefixes)))
        return node, bisect_left(
            indices, True, node.top, key=lambda i: prefixes[i] != node.prefixes[i]
        )

    def insert(self, prefixes: Prefixes, payload: Any = None) -> int:
        """Insert a sequence and return the length of its longest prefix already in the trie."""
        node, depth = self.exit(prefixes)
        if depth < len(prefixes):
            if (
                node and depth < node.bottom
            ):  # Split the node; one half inherits its handle
                self._store(node._replace(bottom=depth))
                self._store(node._replace(top=depth))
            self._store(Node(depth, len(prefixes), prefixes, payload))
        return depth

    def _store(self, node: Node) -> None:
        self.by_handle[node.handle] = self.by_name[node.prefixes[node.top]] = node
