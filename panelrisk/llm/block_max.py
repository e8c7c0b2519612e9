"""Exact sparse nearest-neighbour search with a block-max inverted index (Ding and Suel, 2011).

Posting lists are split into segments at shared vector id boundaries, and each segment stores its
maximum weight. These maxima give an upper bound on the scores in a block, so a query scans blocks
in descending order of bound and stops when no remaining block can affect its top k. Queries are
batched. The longest lists are stored densely and scored with one matrix product per block.
"""

from dataclasses import dataclass

import numpy as np

from panelrisk.llm.batches import concat_ranges

DECIMALS = 9  # similarities are rounded so that ties do not depend on summation order

_SCORES_PER_BATCH = 2**18
_DENSITY_THRESHOLD = (
    1 / 24
)  # fraction of vectors; shorter lists are cheaper to scan than multiply


@dataclass(frozen=True)
class BlockMaxIndex:
    """An index of non-negative vectors. Pruning works best when similar vectors have nearby ids."""

    block_size: int
    dense_rows: np.ndarray  # per term: row index in the dense lists, or -1
    dense: list[
        tuple[np.ndarray, np.ndarray]
    ]  # per block: non-zero rows and their weight matrix
    dense_maxima: np.ndarray  # maximum weight per dense row and block
    first_pieces: (
        np.ndarray
    )  # start offset of each term's segments, plus the final end offset
    blocks: np.ndarray  # block id per segment
    maxima: np.ndarray  # maximum weight per segment
    first_postings: (
        np.ndarray
    )  # start offset of each segment's postings, plus the final end offset
    vectors: np.ndarray  # vector id per posting
    weights: np.ndarray  # weight per posting

    @classmethod
    def build(
        cls,
        vector_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
        block_size: int = 128,
    ) -> "BlockMaxIndex":
        """Build the index from postings given as parallel arrays of vector ids, terms and weights.

        Dense storage is capped at twice as many entries as there are postings.
        """
        n_blocks = vector_ids.max(initial=0) // block_size + 1
        lengths = np.bincount(terms, minlength=n_terms)
        n_vectors = n_blocks * block_size
        dense_terms = np.argsort(-lengths, kind="stable")[: 2 * len(terms) // n_vectors]
        dense_terms = dense_terms[
            lengths[dense_terms] >= _DENSITY_THRESHOLD * n_vectors
        ]
        rows = np.full(n_terms, -1, np.int32)
        dense = np.zeros((n_blocks, len(dense_terms), block_size))
        rows[dense_terms] = np.arange(len(dense_terms))
        (blocks, slots), is_dense = np.divmod(vector_ids, block_size), rows[terms] >= 0
        dense[blocks[is_dense], rows[terms[is_dense]], slots[is_dense]] = weights[
            is_dense
        ]

        segment_keys = terms.astype(np.int64) * n_blocks + blocks
        order = np.flatnonzero(~is_dense)
        order = order[np.argsort(segment_keys[order], kind="stable")]
        segment_starts = np.flatnonzero(np.diff(segment_keys[order], prepend=-1))
        return cls(
            block_size,
            rows,
            [
                (np.flatnonzero(matrix.any(axis=1)), matrix[matrix.any(axis=1)])
                for matrix in dense
            ],
            dense.max(axis=2).T,
            terms[order[segment_starts]]
            .searchsorted(np.arange(n_terms + 1))
            .astype(np.int32),
            blocks[order[segment_starts]].astype(np.int32),
            np.maximum.reduceat(weights[order], segment_starts),
            np.append(segment_starts, len(order)).astype(np.int32),
            vector_ids[order].astype(np.int32),
            weights[order],
        )

    def nearest(
        self,
        query_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_queries: int,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and positive dot products of each query's top `k` vectors, best first.

        Queries are given as postings sorted by query id. Ties go to the smaller vector id. If fewer
        than `k` vectors share a term with a query, its results are padded with id -1 and product 0.
        """
        neighbours = np.full((n_queries, k), -1)
        products = np.zeros((n_queries, k))
        step = _SCORES_PER_BATCH // (len(self.dense) * self.block_size) + 1
        for start in range(0, n_queries, step):
            batch = slice(*query_ids.searchsorted([start, start + step]))
            batch_size = min(step, n_queries - start)
            scores, thresholds = self._search(
                query_ids[batch] - start, terms[batch], weights[batch], batch_size, k
            )
            query, vector = np.nonzero(
                scores >= np.maximum(thresholds, 10.0**-DECIMALS)
            )
            score = scores[query, vector].round(DECIMALS)
            order = np.lexsort((vector, -score, query))
            rank = np.arange(len(query)) - query.searchsorted(query)
            top_k = order[rank < k]
            positions = (start + query[rank < k], rank[rank < k])
            neighbours[positions], products[positions] = vector[top_k], score[top_k]
        return neighbours, products

    def _search(
        self, query_ids, terms, weights, n_queries: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the scores for all unpruned blocks and each query's top-k score threshold."""
        (n_rows, n_blocks), block_size = self.dense_maxima.shape, self.block_size
        dense_queries = np.zeros((n_queries, n_rows))
        rows = self.dense_rows[terms]
        dense_queries[query_ids[rows >= 0], rows[rows >= 0]] = weights[rows >= 0]
        n_segments = self.first_pieces[terms + 1] - self.first_pieces[terms]
        segments = concat_ranges(self.first_pieces[terms], n_segments)
        weights = weights.repeat(n_segments)
        query_block_ids = (query_ids * n_blocks).repeat(n_segments) + self.blocks.take(
            segments
        )
        bounds = np.bincount(
            query_block_ids, weights * self.maxima.take(segments), n_queries * n_blocks
        )
        bounds = bounds.reshape(n_queries, -1) + dense_queries @ self.dense_maxima

        block_ranks = np.argsort(np.argsort(-bounds, axis=1), axis=1)
        scores = np.zeros((n_queries, n_blocks * block_size))
        thresholds = np.zeros((n_queries, 1))
        pending, rank_limit = bounds > 0, 4
        while pending.any():
            block_mask = pending & (block_ranks < rank_limit)
            self._visit(
                scores, block_mask, dense_queries, query_block_ids, segments, weights
            )
            if (
                k <= block_size
            ):  # the maxima at k different slots come from k distinct vectors
                slot_maxima = scores.reshape(n_queries, n_blocks, block_size).max(
                    axis=1
                )
                thresholds = np.sort(slot_maxima, axis=1)[:, [-k]] - 2 * 10.0**-DECIMALS
            pending = pending & ~block_mask & (bounds >= thresholds)
            rank_limit = 8 * rank_limit
        return scores, thresholds

    def _visit(
        self, scores, block_mask, dense_queries, query_block_ids, segments, weights
    ) -> None:
        """Add dot products to `scores` for the (query, block) pairs selected by `block_mask`."""
        selected = np.flatnonzero(block_mask.ravel().take(query_block_ids))
        segments = segments.take(selected)
        starts = self.first_postings.take(segments)
        lengths = self.first_postings.take(segments + 1) - starts
        segment_indices = np.arange(len(selected)).repeat(lengths)
        postings = (starts - np.cumsum(lengths) + lengths).take(segment_indices)
        postings += np.arange(len(postings))
        flat_indices = (
            query_block_ids.take(selected) // block_mask.shape[1] * scores.shape[1]
        ).take(segment_indices)
        flat_indices += self.vectors.take(postings)
        products = weights.take(selected).take(segment_indices)
        products *= self.weights.take(postings)
        np.add.at(scores.ravel(), flat_indices, products)
        block_scores = scores.reshape(*block_mask.shape, -1)
        for block in np.flatnonzero(block_mask.any(axis=0)):
            query_ids = np.flatnonzero(block_mask[:, block])
            rows, weights = self.dense[block]
            block_scores[query_ids, block] += (
                dense_queries.take(query_ids, axis=0).take(rows, axis=1) @ weights
            )
