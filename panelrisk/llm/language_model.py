"""Score documents with a log-bilinear language model trained on the corpus itself.

Every training token is counted and used in training. Each token that reaches a minimum count gets
its own target and context vectors, with no cap on vocabulary size. A token's probability is its
class probability times its probability within the class. The most frequent words each form their
own class, and the class network has a bounded size and is broadcast (`lm_classes.py`). All other
vectors stay in a sharded table (`lm_tail.py`), so collected and broadcast data stays bounded.

Training starts from the add-one smoothed unigram model, except that each tail class has its own
unknown token. The model is a normalised distribution, so its score is comparable with the unigram
score.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.lm_classes import ClassNetwork
from panelrisk.llm.lm_tail import SUMS_DTYPE, Tail
from panelrisk.llm.lm_vocabulary import Block, TrainingConfig, Vocabulary


@dataclass(frozen=True)
class LanguageModel:
    """A vocabulary, with the class network and tail model trained on it."""

    vocabulary: Vocabulary
    network: ClassNetwork
    tail: Tail

    @classmethod
    def fit(
        cls, docs: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> "LanguageModel":
        """Train on all of `docs`, including duplicate rows.

        Tasks train in parallel, so the weights depend on how `docs` is partitioned. The counts
        do not. If `docs` is empty, every token is unknown and has probability 1.
        """
        return cls._fit(docs, F.lit(True), config)[0]

    @classmethod
    def fit_and_score(
        cls,
        docs: DataFrame,
        train_filter: Column,
        config: TrainingConfig = TrainingConfig(),
    ) -> tuple["LanguageModel", DataFrame]:
        """Fit on the rows matching `train_filter` and score all rows, encoding them only once."""
        model, blocks = cls._fit(docs, train_filter, config)
        return model, model._score(blocks)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each full text, tokenised as ASCII-lowercased words followed by one end token.

        A null or empty text has only the end token. Rows are scored independently, so null ids and
        duplicate rows are preserved. Other columns are ignored, and empty input yields empty
        output.

        Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), the log10 probability
        under the unigram model as `base_score` and under the network as `score`, and `perplexity`.
        """
        return self._score(self.vocabulary.encode(docs, F.lit(False)))

    @classmethod
    def _fit(
        cls, docs: DataFrame, train_filter: Column, config: TrainingConfig
    ) -> tuple:
        vocabulary = Vocabulary.count(docs.filter(train_filter), config)
        blocks = vocabulary.encode(docs, train_filter)
        network = ClassNetwork.fit(blocks, vocabulary.classes, config)
        tail = Tail.fit(blocks, vocabulary.tail, network, config)
        return cls(vocabulary, network, tail), blocks

    def _score(self, blocks: DataFrame) -> DataFrame:
        partial_sums = self._head_sums(blocks).unionByName(self.tail.sums(blocks), True)
        id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
        schema = (
            f"doc_id {id_type}, n_tokens long, n_known long, logs double, lift double"
        )
        doc_totals = partial_sums.groupBy("block").applyInArrow(
            _aggregate_by_text, schema
        )

        smoothed_count = self.vocabulary.n_tokens + self.vocabulary.n_distinct
        total_mass = self.vocabulary.classes.masses.sum() if smoothed_count else 1
        base_score = F.col("logs") - F.col("n_tokens") * math.log10(smoothed_count + 1)
        score = (
            F.col("logs")
            - F.col("n_tokens") * math.log10(total_mass)
            + F.col("lift") / math.log(10)
        )
        return doc_totals.select(
            "doc_id",
            "n_tokens",
            "n_known",
            base_score.alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
        )

    def _head_sums(self, blocks: DataFrame) -> DataFrame:
        """Sum the head-word counts, and the log lifts in head-word contexts, per block and text."""
        broadcast_network = self.tail.network

        def sum_block(block: Block, network: ClassNetwork) -> dict:
            first_tail = network.classes.first_tail
            text_indices = block.owners()
            trigrams = block.trigrams(np.arange(len(text_indices)))
            n_texts = len(block.lengths)
            log_masses = np.log10(network.classes.masses)[block.classes] * (
                block.classes < first_tail
            )
            has_head_context = trigrams[1:].max(axis=0) < first_tail
            lifts = network.log_lifts(trigrams.compress(has_head_context, axis=1))
            sums = [
                np.arange(n_texts),
                np.bincount(text_indices, log_masses > 0),
                np.bincount(text_indices, log_masses),
                np.bincount(text_indices[has_head_context], lifts, n_texts),
            ]
            return {
                "lengths": block.lengths,
                "sums": np.rec.fromarrays(sums, SUMS_DTYPE).tobytes(),
            }

        @F.arrow_udf("lengths array<bigint>, sums binary")
        def head_sums_udf(classes: pa.Array) -> pa.Array:
            decoded_blocks = Block.all_in([pa.record_batch({"classes": classes})])
            return pa.array(
                [sum_block(block, broadcast_network.value) for block in decoded_blocks]
            )

        block_sums = blocks.select(
            "block", "doc_ids", head_sums_udf("classes").alias("head")
        )
        return block_sums.select("block", "doc_ids", "head.*")


def _aggregate_by_text(parts: pa.Table) -> pa.Table:
    """Combine a block's partial sums from the head and every tail shard into per-text totals."""
    sums = np.frombuffer(b"".join(parts["sums"].to_pylist()), SUMS_DTYPE)
    n_known, logs, lift = (
        np.bincount(sums["owner"], sums[name]) for name in SUMS_DTYPE.names[1:]
    )
    doc_ids, lengths = (pc.list_flatten(parts[name]) for name in ("doc_ids", "lengths"))
    names = ["doc_id", "n_tokens", "n_known", "logs", "lift"]
    return pa.table([doc_ids, lengths, n_known.astype(np.int64), logs, lift], names)
