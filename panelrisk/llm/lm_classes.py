"""The broadcast part of the language model, which predicts a word class from the previous two.

Its size is bounded by `TrainingConfig.n_classes`, regardless of corpus size.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.bilinear import (
    STORAGE_DTYPE,
    AdaGrad,
    NoiseContrastiveEstimator,
    SoftmaxTrees,
)
from panelrisk.llm.lm_vocabulary import Block, WordClasses, TrainingConfig
from panelrisk.runtime import release_shuffles

_TOKENS_PER_BATCH = 2**18
_ROWS_PER_SLAB = 1024
_SLABS_SCHEMA = "slab long, rows binary, weights binary, vectors binary"
_FIELD_DTYPES = {"rows": np.uint32, "weights": np.float32, "vectors": STORAGE_DTYPE}
_COPIES_PER_MEAN = (
    1024  # fan-in of the two-stage aggregation, enough for a million task replicas
)


@dataclass(frozen=True)
class ClassNetwork:
    """Class embeddings: a target vector per tree node, then the near and far context vectors."""

    classes: WordClasses
    stored: np.ndarray

    @classmethod
    def fit(
        cls, blocks: DataFrame, classes: WordClasses, config: TrainingConfig
    ) -> "ClassNetwork":
        """Initialise to the unigram model, then fit on all training tokens in `blocks`."""
        n_classes = len(classes.masses)
        rng = np.random.default_rng(config.seed)
        targets = np.zeros(
            (
                SoftmaxTrees(classes.masses, np.array([n_classes])).n_nodes,
                config.dimension,
            )
        )
        contexts = rng.normal(0, 0.1, (2 * n_classes, config.dimension))
        params = np.r_[targets, contexts].astype(STORAGE_DTYPE)
        # Each sync round uses only a slice of each block, so coalesce to share a model replica.
        n_cores = blocks.sparkSession.sparkContext.defaultParallelism
        n_tasks = n_cores * max(
            blocks.rdd.getNumPartitions() // (config.n_syncs * n_cores), 1
        )
        sequences = blocks.select("classes", "teaches").coalesce(n_tasks)
        for sync_round in range(config.n_epochs * config.n_syncs):
            _train_data_parallel(sequences, cls(classes, params), config, sync_round)
        return cls(classes, params)

    @cached_property
    def tree(self) -> SoftmaxTrees:
        """The hierarchical softmax tree over all classes."""
        return SoftmaxTrees(self.classes.masses, np.array([len(self.classes.masses)]))

    @cached_property
    def vectors(self) -> np.ndarray:
        """The stored vectors, cast to float32 for computation."""
        return self.stored.astype(np.float32)

    def context_rows(
        self, near: np.ndarray, far: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices for the classes one (`near`) and two (`far`) positions back."""
        offset = np.int64(self.tree.n_nodes)
        return offset + near, offset + len(self.classes.masses) + far

    def contexts(self, near: np.ndarray, far: np.ndarray) -> np.ndarray:
        """Return the context vector for each pair of preceding classes."""
        near_rows, far_rows = self.context_rows(near, far)
        return self.vectors.take(near_rows, axis=0) + self.vectors.take(
            far_rows, axis=0
        )

    def log_lifts(self, trigrams: np.ndarray) -> np.ndarray:
        """Return ln(P(class | previous two classes) / P(class)) for each trigram."""
        batches = np.array_split(
            trigrams, trigrams.shape[1] // _TOKENS_PER_BATCH + 1, axis=1
        )
        score = self.tree.log_lifts
        return np.concatenate(
            [
                score(self.vectors, self.contexts(*history), targets)
                for targets, *history in batches
            ]
        )


def _train_data_parallel(
    blocks: DataFrame, network: ClassNetwork, config: TrainingConfig, sync_round: int
) -> None:
    """Train a replica per task on a slice of its blocks, and average them into `network` in place.

    Each replica of a vector is weighted by how much it was trained, so tasks that never saw a class
    do not dilute the other tasks' updates and do not need to send its vectors.
    """
    network_bc = blocks.sparkSession.sparkContext.broadcast(network)

    def train_partition(batches):
        initial = network_bc.value
        seed = [config.seed, sync_round, TaskContext.get().partitionId()]
        nce = NoiseContrastiveEstimator(config.n_noise, config.batch_tokens, seed)
        replica = AdaGrad(initial.stored, config.learning_rate)
        for block in Block.all_in(batches):
            splits = np.array_split(np.flatnonzero(block.teaching()), config.n_syncs)
            trigrams = block.trigrams(splits[sync_round % config.n_syncs])
            for indices, is_padding in nce.batches(initial.tree, trigrams[0]):
                leaves, *history = trigrams.take(indices, axis=1)
                near, far = initial.context_rows(*history)
                contexts = replica.vectors.take(near, axis=0) + replica.vectors.take(
                    far, axis=0
                )
                contexts[is_padding] = 0
                gradient = nce.gradient(initial.tree, replica, contexts, leaves)
                gradient[is_padding] = 0
                replica.ascend(near, gradient)
                replica.ascend(far, gradient)
        rows, weights = replica.changes()
        slab_starts = np.flatnonzero(np.diff(rows // _ROWS_PER_SLAB, prepend=-1))
        for start, end in pairwise([*slab_starts, len(rows)]):
            yield _pack(
                rows[start:end], weights[start:end], replica.vectors[rows[start:end]]
            )

    replicas = blocks.mapInArrow(train_partition, _SLABS_SCHEMA)
    if blocks.rdd.getNumPartitions() > _COPIES_PER_MEAN:
        salted = replicas.withColumn(
            "team", F.floor(F.spark_partition_id() / _COPIES_PER_MEAN)
        )
        replicas = salted.groupBy("slab", "team").applyInArrow(
            _average_replicas, _SLABS_SCHEMA
        )
    averaged = replicas.groupBy("slab").applyInArrow(_average_replicas, _SLABS_SCHEMA)
    for batch in averaged.toArrow().to_batches():
        rows, _, flat_vectors = _unpack(batch)
        network.stored[rows] = flat_vectors.reshape(len(rows), config.dimension)
    release_shuffles(averaged)
    network_bc.destroy()


def _average_replicas(copies: pa.Table) -> pa.Table:
    """Return the weighted mean of the replicas of one slab (a contiguous range of parameter rows)."""
    rows, weights, flat_vectors = _unpack(copies)
    unique_rows, inverse = np.unique(rows, return_inverse=True)
    total_weights = np.bincount(inverse, weights)
    norm_weights = weights / total_weights[inverse]
    means = [
        np.bincount(inverse, column * norm_weights)
        for column in flat_vectors.reshape(len(rows), -1).T
    ]
    return pa.Table.from_batches(
        [_pack(unique_rows, total_weights, np.stack(means, axis=1))]
    )


def _pack(rows: np.ndarray, weights: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
    """Serialise parameter rows from one slab into a single record."""
    fields = zip(_FIELD_DTYPES.items(), (rows, weights, vectors))
    packed = {
        name: [values.astype(dtype).tobytes()] for (name, dtype), values in fields
    }
    return pa.record_batch({"slab": [int(rows[0]) // _ROWS_PER_SLAB]} | packed)


def _unpack(slabs: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    """Deserialise `slabs` into row indices, weights and flattened vectors."""
    return [
        np.frombuffer(b"".join(slabs[name].to_pylist()), dtype)
        for name, dtype in _FIELD_DTYPES.items()
    ]
