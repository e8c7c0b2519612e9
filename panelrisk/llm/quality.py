"""A weakly supervised quality classifier that needs no manual labels.

Overlapping labelling functions vote on every document, and a label model estimates their accuracy
from their agreement. Its posteriors are used as soft labels to train a logistic regression on
hashed features, which can also score texts on which all labelling functions abstain.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelrisk.llm.batches import to_list_array, map_texts, slice_batches
from panelrisk.llm.label_model import LabellingFunction, LabelModel
from panelrisk.llm.logistic import sigmoid
from panelrisk.llm.quality_signals import SIGNALS_SCHEMA, WordFeatures
from panelrisk.llm.sampling import bounded_sample
from panelrisk.llm.text import whole_text
from panelrisk.runtime import materialize

# Heuristics over `quality_signals.RATIO_SIGNALS`. Each type of low-quality text triggers several.
LABELLING_FUNCTIONS = (
    LabellingFunction(
        "plain_words",
        "plain < 0.55 AND (1 - plain) * n_words > 1.5",
        "greatest(symbols, doubled_mark, shouted, echoes) < 0.15 AND reused_pairs < 0.4",
    ),
    LabellingFunction("symbols", "symbols > 0.25 AND symbols * n_words > 1.5"),
    LabellingFunction("letterless", "letterless > 0.35 AND letterless * n_words > 1.5"),
    LabellingFunction("non_letters", "non_letter_bytes > 0.4 AND n_words >= 4"),
    LabellingFunction("word_length", "unspaced > 0.5"),
    LabellingFunction("shouting", "shouted > 0.3 AND shouted * n_words > 1.5"),
    LabellingFunction("exclamations", "exclaimed > 0.3"),
    LabellingFunction("doubled_marks", "doubled_mark > 0.25"),
    LabellingFunction(
        "stop_words",
        "n_words >= 40 AND stop_words NOT BETWEEN 0.06 AND 0.75",
        "stop_words BETWEEN 0.15 AND 0.65 AND echoes < 0.1",
    ),
    LabellingFunction("stuttering", "echoes > 0.25 AND echoes * n_words > 1.5"),
    LabellingFunction(
        "repeated_phrases", "reused_pairs > 0.2 + 0.1 * log10(n_words + 1)"
    ),
    LabellingFunction(
        "small_vocabulary",
        "n_words >= 8 AND n_words * (1 - reused) < pow(n_words, 0.65)",
    ),
)

# Expand each soft label into a weighted positive and negative row. An epsilon avoids zero weights.
_WEIGHTED_ROWS_SQL = "stack(2, 1D, good + 1e-4, 0D, 1 - good + 1e-4) AS (label, weight)"
# Each task returns a full gradient per iteration, so derive the task count from the sample size
# limit rather than the corpus's partition count.
_EXAMPLES_PER_TASK = 8000


@dataclass(frozen=True)
class HashedScorer:
    """A logistic regression model with one weight per feature hash bucket."""

    weights: np.ndarray
    intercept: float

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality."""
        word_features = WordFeatures(texts)
        text_indices, buckets, values = word_features.features(len(self.weights))
        margins = np.bincount(text_indices, self.weights[buckets] * values, len(texts))
        return np.where(
            word_features.counts > 0, sigmoid(margins + self.intercept), 0.0
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted label model and the scorer trained on its posteriors."""

    label_model: LabelModel
    scorer: HashedScorer

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labelling_functions: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
        max_examples: int = 40_000,
        n_buckets: int = 2**14,
    ) -> "QualityClassifier":
        """Fit the label model on all documents, and the scorer on at most `max_examples`.

        Texts with no words are excluded. Without any training examples, the scorer predicts 0.5.
        """
        signals = map_texts(
            docs, [], lambda texts: WordFeatures(texts).signals(), SIGNALS_SCHEMA
        )
        label_model = LabelModel.fit(signals.filter("n_words > 0"), labelling_functions)

        def extract_features(texts: pa.Array) -> list:
            word_features = WordFeatures(texts)
            text_indices, buckets, values = word_features.features(n_buckets)
            sparse_vector = {
                "type": np.zeros(len(texts), np.int8),
                "size": np.full(len(texts), n_buckets, np.int32),
                "indices": to_list_array(
                    buckets.astype(np.int32), text_indices, len(texts)
                ),
                "values": to_list_array(values, text_indices, len(texts)),
            }
            return [
                *word_features.signals(),
                pa.record_batch(sparse_vector).to_struct_array(),
            ]

        sample = bounded_sample(docs.select("doc_id", "text"), max_examples)
        schema = StructType.fromDDL(SIGNALS_SCHEMA).add("features", VectorUDT())
        examples = map_texts(sample, [], extract_features, schema).filter("n_words > 0")
        labelled = materialize(
            examples.select("features", label_model.posterior().alias("good"))
        )
        if labelled.isEmpty():
            return cls(label_model, HashedScorer(np.zeros(n_buckets), 0.0))
        labelled = labelled.coalesce(math.ceil(max_examples / _EXAMPLES_PER_TASK))
        model = LogisticRegression(
            weightCol="weight",
            regParam=2e-6,
            standardization=False,
            maxIter=40,
            tol=1e-5,
        ).fit(labelled.selectExpr("features", _WEIGHTED_ROWS_SQL))
        return cls(
            label_model, HashedScorer(model.coefficients.toArray(), model.intercept)
        )

    def classify(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return each row's `doc_id`, a quality `score` in [0, 1] and a `keep` flag.

        `keep` is true if the score is at least `threshold`. Null, empty or blank texts score 0.
        Scores depend only on the full, untruncated text, so null ids and duplicate rows are
        preserved. Other columns are ignored, and empty input gives empty output.
        """
        scorer = self.scorer
        scored = map_texts(
            docs, ["doc_id"], lambda texts: [scorer(texts)], "score double"
        )
        return scored.withColumn("keep", F.col("score") >= threshold)

    def keep(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to the rows that `classify` keeps, preserving all columns. Needs no shuffle."""
        scorer = self.scorer

        @F.arrow_udf("double")
        def score_quality(texts: pa.Array) -> pa.Array:
            batches = slice_batches([pa.record_batch({"text": texts})])
            return pa.array(
                np.concatenate([[], *(scorer(batch["text"]) for batch in batches)])
            )

        return docs.filter(score_quality(whole_text()) >= threshold)
