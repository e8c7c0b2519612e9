"""NumPy kernels for a log-bilinear language model (Mnih and Hinton, 2007; Mnih and Teh, 2012).

A context vector is the sum of position-specific embeddings of the previous two tokens. The next
token is predicted with a hierarchical softmax (Goodman, 2001), in which each internal node groups
a contiguous range of children:

    P(node | its parent, context) = unigram[node] * exp(context . target[node]) / Z,

where Z sums over that parent's children. A leaf's probability is the product along its path, so
probabilities are exactly normalised at a cost logarithmic in the number of leaves.
"""

import math
from collections.abc import Iterator

import numpy as np

from panelrisk.llm.batches import concat_ranges

STORAGE_DTYPE = (
    np.float16
)  # for storing and transferring vectors; computation uses float32
EMBEDDING_DIM = 32  # maximum number of children per tree node

_TOKENS_PER_MATMUL = 2048
_TOKENS_PER_NOISE_SAMPLE = 16
_INITIAL_ACCUMULATOR = (
    0.1  # damps early updates so one example cannot dominate a rare row
)
_MAX_SAFE_SCORE = 80  # exp() of this is well within float32 range
_MIN_MASS = 1e-20  # avoids log(0) for zero-mass leaves


class SoftmaxTrees:
    """A hierarchical softmax forest. Tree `i` has the next `sizes[i]` leaves of unigram `masses`.

    Nodes are indexed level by level from the leaves, excluding the roots. All trees have the same
    depth, set by the largest tree.
    """

    def __init__(self, masses: np.ndarray, sizes: np.ndarray):
        self.ends = np.cumsum(sizes)
        self.edges = np.r_[0, np.cumsum(masses)]
        self.starts = self.ends - sizes
        self.n_nodes = 0
        self.levels = []
        paths = []
        masses, ancestors = np.maximum(masses, _MIN_MASS), np.arange(len(masses))
        while not self.levels or sizes.max() > 1:
            n_parents = -(-sizes // EMBEDDING_DIM)
            child_offsets = (np.cumsum(sizes) - sizes).repeat(n_parents)
            child_offsets = np.r_[
                child_offsets
                + EMBEDDING_DIM * concat_ranges(np.zeros_like(sizes), n_parents),
                len(masses),
            ]
            parents = np.arange(len(child_offsets) - 1).repeat(np.diff(child_offsets))
            totals = np.bincount(parents, masses)
            priors = (masses / totals[parents]).astype(np.float32)
            self.levels.append((self.n_nodes, parents, child_offsets, priors))
            paths.append(self.n_nodes + ancestors)
            self.n_nodes += len(masses)
            masses = totals
            sizes = n_parents
            ancestors = parents[ancestors]
        self.paths = np.array(paths)

    def log_lifts(
        self, targets: np.ndarray, contexts: np.ndarray, leaves: np.ndarray
    ) -> np.ndarray:
        """Return `ln(P(leaf | context) / P_unigram(leaf))` for each leaf and its context."""
        order = _stable_argsort(leaves)
        lifts = np.zeros(len(leaves), np.float32)
        nodes, contexts = leaves[order].astype(np.intp), contexts.take(order, axis=0)
        columns = np.arange(_TOKENS_PER_MATMUL)
        squared_norms = (
            np.einsum("rd,rd->r", x, x) for x in (targets[: self.n_nodes], contexts)
        )
        may_overflow = (
            math.prod(x.max(initial=0) for x in squared_norms) > _MAX_SAFE_SCORE**2
        )
        for offset, parents, child_offsets, priors in self.levels:
            bounds = nodes.searchsorted(child_offsets)
            for parent in np.flatnonzero(np.diff(bounds)).tolist():
                children = slice(child_offsets[parent], child_offsets[parent + 1])
                for start in range(
                    bounds[parent], bounds[parent + 1], _TOKENS_PER_MATMUL
                ):
                    batch = slice(
                        start, min(start + _TOKENS_PER_MATMUL, bounds[parent + 1])
                    )
                    scores = targets[offset:][children] @ contexts[batch].T
                    if may_overflow:
                        scores -= scores.max(axis=0)
                    lifts[batch] += scores[
                        nodes[batch] - children.start, columns[: scores.shape[1]]
                    ]
                    lifts[batch] -= np.log(
                        priors[children] @ np.exp(scores, out=scores)
                    )
            nodes = parents[nodes]
        return np.bincount(order, lifts, len(order))

    def parents(self, leaves: np.ndarray) -> np.ndarray:
        """Return the index of each leaf's parent within its level."""
        return self.levels[0][1][leaves]

    def noise(
        self, leaves: np.ndarray, n_samples: int, rng: np.random.Generator
    ) -> np.ndarray:
        """Draw `n_samples` noise samples per leaf from the unigram distribution of its tree."""
        tree_ids = self.ends.searchsorted(leaves, "right")[:, None]
        low = self.edges[self.starts[tree_ids]]
        high = self.edges[self.ends[tree_ids]]
        points = low + (high - low) * rng.random((len(leaves), n_samples))
        samples = self.edges.searchsorted(points, "right")
        return np.minimum(samples, self.ends[tree_ids]) - 1


class AdaGrad:
    """Row-wise AdaGrad optimiser that updates a copy of `vectors` with per-row step sizes."""

    def __init__(self, vectors: np.ndarray, learning_rate: float):
        self.vectors = vectors.astype(np.float32)
        self.learning_rate = learning_rate
        self.squares = np.full(len(vectors), _INITIAL_ACCUMULATOR, np.float32)
        self._places = np.zeros(len(vectors), np.intp)

    def ascend(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        """Apply a gradient ascent step to each of `rows`, summing the gradients of repeated rows.

        To avoid a sort, each row's sum starts from one of its gradients and accumulates the rest.
        """
        dimension, rows, positions = (
            gradients.shape[-1],
            rows.ravel(),
            np.arange(rows.size),
        )
        self._places[rows] = positions
        is_initial = self._places[rows] == positions
        gradients = gradients.reshape(-1, dimension)
        initial = np.flatnonzero(is_initial)
        duplicates = np.flatnonzero(~is_initial)
        unique_rows = rows[initial]
        updates = gradients.take(initial, axis=0)
        self._places[unique_rows] = positions[: len(unique_rows)]
        flat_indices = np.arange(updates.size).reshape(updates.shape)
        flat_indices = flat_indices.take(self._places[rows[duplicates]], axis=0)
        np.add.at(
            updates.ravel(),
            flat_indices.ravel(),
            gradients.take(duplicates, axis=0).ravel(),
        )

        sum_squares = (
            self.squares[unique_rows]
            + np.einsum("rd,rd->r", updates, updates) / dimension
        )
        updates *= (self.learning_rate / np.sqrt(sum_squares))[:, None]
        updates += self.vectors.take(unique_rows, axis=0)
        row_dtype = np.dtype((np.void, updates.strides[0]))
        self.vectors.view(row_dtype).put(unique_rows, updates.view(row_dtype))
        self.squares[unique_rows] = sum_squares

    def changes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of updated rows and their accumulated squared gradients."""
        rows = np.flatnonzero(self.squares > _INITIAL_ACCUMULATOR)
        return rows, self.squares[rows] - _INITIAL_ACCUMULATOR


class NoiseContrastiveEstimator:
    """Noise-contrastive estimation: train each level to separate true nodes from unigram noise."""

    def __init__(self, n_noise: int, batch_tokens: int, seed: list[int]):
        self.n_noise = n_noise
        self.batch_tokens = batch_tokens
        self.random = np.random.default_rng(seed)

    def batches(
        self, trees: SoftmaxTrees, leaves: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Batch one epoch of `leaves` into shuffled sibling groups that share noise and ancestors.

        Yields indices into `leaves`, one row per group, and a mask marking the padding.
        """
        parents = trees.parents(leaves)
        order = self.random.permutation(len(leaves))
        order = order[_stable_argsort(parents[order])]
        sizes = np.bincount(parents)
        pad_positions = np.cumsum(sizes).repeat(-sizes % _TOKENS_PER_NOISE_SAMPLE)
        groups = np.insert(order, pad_positions, -1).reshape(
            -1, _TOKENS_PER_NOISE_SAMPLE
        )
        groups, step = self.random.permutation(groups), -(
            -self.batch_tokens // groups.shape[1]
        )
        for start in range(0, len(groups), step):
            indices = groups[start : start + step]
            yield indices, indices < 0

    def gradient(
        self,
        trees: SoftmaxTrees,
        targets: AdaGrad | np.ndarray,
        contexts: np.ndarray,
        leaves: np.ndarray,
    ) -> np.ndarray:
        """Return the gradient with respect to `contexts`, and update `targets` if trainable."""
        is_trainable = isinstance(targets, AdaGrad)
        vectors = targets.vectors if is_trainable else targets
        n_ancestors = len(trees.paths) - 1
        noise_leaves = trees.noise(leaves[:, 0], self.n_noise, self.random)
        shared_nodes = np.hstack(
            [trees.paths[1:, leaves[:, 0]].T, *trees.paths[:, noise_leaves]]
        )
        leaf_vectors = vectors.take(leaves, axis=0)
        shared_vectors = vectors.take(shared_nodes, axis=0)

        leaf_errors = self._noise_chances(
            np.einsum("gtd,gtd->gt", contexts, leaf_vectors)
        )
        leaf_errors = leaf_errors.repeat(leaf_vectors.shape[-1]).reshape(
            leaf_vectors.shape
        )
        shared_errors = self._noise_chances(shared_vectors @ contexts.mT)
        shared_errors[:, n_ancestors:] -= 1
        if is_trainable:
            target_gradients = np.hstack(
                [leaf_errors * contexts, shared_errors @ contexts]
            )
            targets.ascend(np.hstack([leaves, shared_nodes]), target_gradients)
        return leaf_errors * leaf_vectors + shared_errors.mT @ shared_vectors

    def _noise_chances(self, scores: np.ndarray) -> np.ndarray:
        """Convert each score in place to the predicted probability that its node is noise."""
        with np.errstate(over="ignore"):
            np.exp(scores, out=scores)
        scores += self.n_noise
        return np.divide(self.n_noise, scores, out=scores)


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return the stable argsort of non-negative integers, downcast so NumPy can use radix sort."""
    return np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )
