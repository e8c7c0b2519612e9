"""The part of the language model that grows with the corpus: embeddings sharded by tail class.

A tail word that reaches the minimum count has three vectors. Its target vector scores it within its
class. Its near and far context vectors are added to those of its class when predicting the next two
classes; if both context tokens are tail words, only the nearer one contributes. The remaining words
of a class, including its unknown token, share one extra leaf in proportion to their add-one counts.

The vectors stay in their shards. Each tail token is shuffled to its shard with the two classes on
either side of it, which is all that training and scoring need. A cell is the record that one block
sends to one shard.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.functions.literals import constant
from panelrisk.llm.bilinear import (
    STORAGE_DTYPE,
    AdaGrad,
    NoiseContrastiveEstimator,
    SoftmaxTrees,
)
from panelrisk.llm.lm_classes import ClassNetwork
from panelrisk.llm.lm_vocabulary import (
    CLASS,
    CODE,
    END_CLASS,
    Block,
    TrainingConfig,
    serialise_words,
    deserialise_words,
)
from panelrisk.runtime import materialize_and_release, get_shuffle_partitions

TOKENS_PER_TASK = 2**22  # a shard with more tokens to score than this is split by block
_TOKENS_PER_BATCH = 2**18
_CELLS_SCHEMA = "shard long, block long, words binary, repeats binary, windows binary, owners binary"
_SHARDS_SCHEMA = "shard long, tokens binary, counts array<bigint>, classes array<bigint>, vectors binary"
# Partial aggregates per document: the number of tokens seen in training, the sum of their log10
# add-one counts, and the sum of the tokens' natural log lifts.
SUMS_DTYPE = np.dtype(
    [("owner", CODE), ("n_known", CODE), ("logs", "f8"), ("lift", "f4")]
)


class TailTokens(NamedTuple):
    """A batch of tail tokens deserialised from cells."""

    words: np.ndarray  # indices into the shard's vocabulary; -1 if out of vocabulary
    windows: (
        np.ndarray
    )  # per token: its class, the previous two (near, far), and the next two
    blocks: np.ndarray
    owners: np.ndarray


class Shard:
    """The words and vectors of a subset of tail classes, with one softmax tree per class."""

    def __init__(
        self, row: dict, n_shards: int, network: ClassNetwork, config: TrainingConfig
    ):
        self.network = network
        self.n_shards = n_shards
        self.words = deserialise_words(row["tokens"])
        self.counts = np.array(
            [*row["counts"], 0]
        )  # the last entry is for out-of-vocabulary words
        frequent_ids = np.flatnonzero(self.counts[:-1] >= config.min_count)
        tree_ids = self._tree_of(np.array(row["classes"], int)[frequent_ids])
        class_masses = network.classes.masses[
            network.classes.first_tail + row["shard"] :: n_shards
        ]
        n_trees = len(class_masses)

        self.leaves = np.full(len(self.counts), -1)
        self.leaves[frequent_ids] = np.arange(len(frequent_ids)) + tree_ids
        sizes = np.bincount(tree_ids, minlength=n_trees)
        masses = self.counts[frequent_ids] + 1.0
        residual_masses = class_masses - np.bincount(tree_ids, masses, n_trees)
        self.trees = SoftmaxTrees(
            np.insert(masses, np.cumsum(sizes), residual_masses), sizes + 1
        )
        self.n_leaves = len(frequent_ids) + n_trees
        self.vectors = np.zeros(
            (self.trees.n_nodes + 2 * self.n_leaves, config.dimension), "f4"
        )
        if row["vectors"]:
            self.vectors[:] = np.frombuffer(row["vectors"], STORAGE_DTYPE).reshape(
                self.vectors.shape
            )

    def tokens(self, cells: Iterable[dict]) -> Iterator[TailTokens]:
        """Yield the tokens of `cells` in batches large enough for efficient matrix products."""
        buffer, n_tokens = [], 0
        for cell in cells:
            buffer.append(cell)
            n_tokens += len(cell["windows"]) // 10
            if n_tokens >= max(_TOKENS_PER_BATCH, len(self.words)):
                yield self._unpacked(buffer)
                buffer, n_tokens = [], 0
        if buffer:
            yield self._unpacked(buffer)

    def learn(
        self, tokens: TailTokens, replica: AdaGrad, nce: NoiseContrastiveEstimator
    ) -> None:
        """Train `replica`, a copy of the shard's vectors, on `tokens`. The class network is frozen."""
        network = self.network
        leaves = self._leaves(tokens)
        for indices, is_padding in nce.batches(self.trees, leaves):
            contexts = network.contexts(*tokens.windows[1:3].take(indices, axis=1))
            contexts[is_padding] = 0
            nce.gradient(self.trees, replica, contexts, leaves[indices])
        _, rows, trigrams = self._followers(tokens)
        for indices, is_padding in nce.batches(network.tree, trigrams[0, rows >= 0]):
            targets, *history = trigrams.take(indices, axis=1)
            contexts = network.contexts(*history) + replica.vectors.take(
                rows[indices], axis=0
            )
            gradient = nce.gradient(network.tree, network.vectors, contexts, targets)
            replica.ascend(rows[indices[~is_padding]], gradient[~is_padding])

    def log_lifts(self, tokens: TailTokens) -> np.ndarray:
        """Return each token's within-class log lift plus those of the classes it predicts."""
        network, (indices, rows, (targets, *history)) = self.network, self._followers(
            tokens
        )
        contexts = network.contexts(*history)
        n_embedded = np.count_nonzero(rows >= 0)
        contexts[:n_embedded] += self.vectors.take(rows[:n_embedded], axis=0)
        class_lifts = network.tree.log_lifts(network.vectors, contexts, targets)
        contexts = network.contexts(*tokens.windows[1:3])
        word_lifts = self.trees.log_lifts(self.vectors, contexts, self._leaves(tokens))
        return word_lifts + np.bincount(indices, class_lifts, len(word_lifts))

    def _tree_of(self, classes: np.ndarray) -> np.ndarray:
        return (classes - self.network.classes.first_tail) // self.n_shards

    def _leaves(self, tokens: TailTokens) -> np.ndarray:
        leaves = self.leaves[tokens.words]
        fallback = self.trees.ends[self._tree_of(tokens.windows[0])] - 1
        return np.where(leaves < 0, fallback, leaves)

    def _followers(
        self, tokens: TailTokens
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the trigrams in which one of `tokens` is the nearest tail word of the context.

        Returns the token indices, their context vector rows and the trigrams. Tokens without a
        context vector have row -1 and are sorted last.
        """
        current, previous, _, next1, next2 = tokens.windows
        far = np.flatnonzero(
            (next1 != END_CLASS) & (next1 < self.network.classes.first_tail)
        )
        indices = np.r_[np.arange(len(current)), far]
        trigrams = np.c_[
            np.stack([next1, current, previous]),
            np.stack([next2, next1, current])[:, far],
        ]
        leaves = self.leaves[tokens.words[indices]]
        rows = (
            self.trees.n_nodes
            + leaves
            + self.n_leaves * (np.arange(len(indices)) >= len(current))
        )
        order = np.argsort(leaves < 0, kind="stable")
        return (
            indices[order],
            np.where(leaves < 0, -1, rows)[order],
            trigrams.take(order, axis=1),
        )

    def _unpacked(self, cells: list[dict]) -> TailTokens:
        def decode_field(name: str, dtype: type) -> np.ndarray:
            return np.frombuffer(b"".join(cell[name] for cell in cells), dtype)

        word_ids = pc.index_in(
            deserialise_words(b" ".join(cell["words"] for cell in cells)), self.words
        )
        sizes = [len(cell["windows"]) // 10 for cell in cells]
        return TailTokens(
            word_ids.fill_null(-1).to_numpy().repeat(decode_field("repeats", CODE)),
            np.hstack(
                [np.frombuffer(cell["windows"], CLASS).reshape(5, -1) for cell in cells]
            ),
            np.repeat([cell["block"] for cell in cells], sizes),
            decode_field("owners", CODE),
        )


@dataclass(frozen=True)
class Tail:
    """The tail model: a `table` with one row per shard, and the broadcast `network` it extends."""

    table: DataFrame
    n_shards: int
    network: Broadcast
    training: TrainingConfig

    @classmethod
    def fit(
        cls,
        blocks: DataFrame,
        words: DataFrame,
        network: ClassNetwork,
        config: TrainingConfig,
    ) -> "Tail":
        """Fit the vectors of the tail `words` on all training tokens in `blocks`.

        A tail word cannot be a hot key, since every head word is at least as frequent.
        """
        spark = blocks.sparkSession
        first_tail = network.classes.first_tail
        n_shards = min(get_shuffle_partitions(spark), network.classes.n_tails)
        shard_words = words.groupBy(
            ((F.col("class_no") - first_tail) % n_shards).alias("shard")
        ).agg(
            F.expr(
                "sort_array(collect_list(struct(class_no, -n AS rank, token, n))) AS words"
            )
        )
        untrained = (
            spark.range(n_shards)
            .toDF("shard")
            .join(shard_words, "shard", "left")
            .selectExpr(
                "shard",
                "binary(concat_ws(' ', words.token)) AS tokens",
                "coalesce(words.n, array()) AS counts",
                "coalesce(words.class_no, array()) AS classes",
                "binary(NULL) AS vectors",
            )
        )
        network_bc = spark.sparkContext.broadcast(network)

        def train_shard(
            row: dict, shard: Shard, cells: Iterable[dict]
        ) -> Iterator[list]:
            seed = [config.seed, row["shard"]]
            nce = NoiseContrastiveEstimator(config.n_noise, config.batch_tokens, seed)
            replica = AdaGrad(shard.vectors, config.learning_rate)
            for tokens in shard.tokens(cells):
                for _ in range(config.n_epochs):
                    shard.learn(tokens, replica, nce)
            list_columns = (
                pa.array([row[name]], pa.list_(pa.int64()))
                for name in ("counts", "classes")
            )
            yield [
                [row["shard"]],
                [row["tokens"]],
                *list_columns,
                [replica.vectors.astype(STORAGE_DTYPE).tobytes()],
            ]

        initial = cls(untrained, n_shards, network_bc, config)
        table = initial._visit(
            blocks, F.lit(1), train_shard, _SHARDS_SCHEMA, to_learn=True
        )
        return cls(materialize_and_release(table), n_shards, network_bc, config)

    def sums(self, blocks: DataFrame) -> DataFrame:
        """Score each cell, returning its `block` and per-document `sums` as `SUMS_DTYPE` bytes.

        Skewed shards are salted by block, so a hot word is spread over many tasks.
        """

        def score_shard(
            row: dict, shard: Shard, cells: Iterable[dict]
        ) -> Iterator[list]:
            for tokens in shard.tokens(cells):
                cell_no = np.cumsum(np.diff(tokens.blocks, prepend=-1) != 0)
                keys = cell_no << 32 | tokens.owners
                _, first_indices, inverse = np.unique(
                    keys, return_index=True, return_inverse=True
                )
                counts = shard.counts[tokens.words]
                metrics = counts > 0, np.log10(counts + 1), shard.log_lifts(tokens)
                totals = (np.bincount(inverse, metric) for metric in metrics)
                sums = np.rec.fromarrays(
                    [tokens.owners[first_indices], *totals], SUMS_DTYPE
                )
                starts = np.flatnonzero(np.diff(cell_no[first_indices], prepend=0))
                sums_by_cell = [chunk.tobytes() for chunk in np.split(sums, starts[1:])]
                yield [tokens.blocks[first_indices[starts]], sums_by_cell]

        network_bc, n_shards = self.network, self.n_shards

        def count_shard_tokens(batches):
            first_tail = network_bc.value.classes.first_tail
            for block in Block.all_in(batches):
                sizes = np.bincount(
                    (block.classes[block.classes >= first_tail] - first_tail) % n_shards
                )
                yield pa.record_batch({"shard": np.arange(len(sizes)), "n": sizes})

        partial_counts = blocks.select("classes").mapInArrow(
            count_shard_tokens, "shard long, n long"
        )
        sizes = dict(partial_counts.groupBy("shard").sum("n").collect())
        n_parts = [
            math.ceil((sizes.get(i) or 1) / TOKENS_PER_TASK) for i in range(n_shards)
        ]
        n_parts_col = constant(n_parts, "array<int>")[F.col("shard")]
        return self._visit(
            blocks, n_parts_col, score_shard, "block long, sums binary", to_learn=False
        )

    def _visit(
        self, blocks: DataFrame, n_parts: Column, shard_fn, schema: str, to_learn: bool
    ):
        """Stream the cells of each shard part through `shard_fn` and return its output columns."""
        network_bc = self.network
        n_shards = self.n_shards
        config = self.training
        column_names = [field.split()[0] for field in schema.split(",")]

        def emit_cells(batches):
            for block in Block.all_in(batches):
                yield from _shard_tail_tokens(
                    block, network_bc.value.classes.first_tail, n_shards, to_learn
                )

        def process_partition(batches):
            rows = (row for batch in batches for row in batch.to_pylist())
            for _, cells in groupby(rows, lambda row: (row["shard"], row["part"])):
                row = next(cells)
                for columns in shard_fn(
                    row, Shard(row, n_shards, network_bc.value, config), cells
                ):
                    yield pa.record_batch(columns, column_names)

        cells = blocks.drop("doc_ids").mapInArrow(emit_cells, _CELLS_SCHEMA)
        cells = cells.withColumn("part", F.pmod(F.hash("block"), n_parts))
        shards = self.table.withColumn(
            "part", F.explode(F.sequence(F.lit(0), n_parts - 1))
        )
        rows = cells.unionByName(shards, allowMissingColumns=True).repartition(
            "shard", "part"
        )
        return rows.sortWithinPartitions("shard", "part", "block").mapInArrow(
            process_partition, schema
        )


def _shard_tail_tokens(
    block: Block, first_tail: int, n_shards: int, to_learn: bool
) -> Iterator[pa.RecordBatch]:
    """Partition a block's tail tokens into one cell per shard, run-length encoded by word."""
    positions, (words, codes) = (
        np.flatnonzero(block.classes >= first_tail),
        block.tail_words(),
    )
    if to_learn:
        train_mask = block.teaching()[positions]
        positions = positions[train_mask]
        codes = codes[train_mask]
    shards = (block.classes[positions].astype(np.int64) - first_tail) % n_shards
    order = np.argsort(shards << 32 | codes)
    positions = positions[order]
    codes = codes[order]
    shards = shards[order]
    next_classes = block.classes.take([positions + 1, positions + 2], mode="wrap")
    windows = np.r_[block.trigrams(positions), next_classes]
    doc_indices = block.owners()[positions]

    cells = []
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(shards, prepend=-1)), len(positions)]
    ):
        run_starts = start + np.flatnonzero(np.diff(codes[start:end], prepend=-1))
        cell = {
            "shard": int(shards[start]),
            "block": block.fields["block"],
            "words": serialise_words(words.take(codes[run_starts])),
            "repeats": np.diff(run_starts, append=end).astype(CODE).tobytes(),
            "windows": windows[:, start:end].tobytes(),
            "owners": b"" if to_learn else doc_indices[start:end].tobytes(),
        }
        cells.append(cell)
    if cells:
        yield pa.RecordBatch.from_pylist(cells)
