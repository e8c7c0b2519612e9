"""Toxicity scoring by k-nearest-neighbour voting over labelled examples.

Texts are TF-IDF vectors over all their terms: the square root of each term's count times its
corpus-wide weight. Exact cosine neighbours are found in a bounded-size index available to every
task, so the texts are never shuffled. Rare terms that occur in no example cannot change the
neighbours. They only increase the vector norm, so their weights are joined afterwards. Votes are
distance-weighted and calibrated on leave-one-out predictions for the examples.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.functions.literals import constant
from panelrisk.functions.numeric import round_to, sigmoid
from panelrisk.llm.batches import to_list_array, from_lists, map_texts
from panelrisk.llm.block_max import DECIMALS, BlockMaxIndex
from panelrisk.llm.logistic import fit_platt_scaling
from panelrisk.llm.minhash import hash_ngram_sets
from panelrisk.llm.sampling import bounded_sample
from panelrisk.llm.text import whole_text
from panelrisk.llm.toxic_terms import (
    SLICE_BYTES,
    Bags,
    rare_squares,
    compute_term_weights,
)
from panelrisk.operators.ranking import with_running_totals
from panelrisk.runtime import materialize, materialize_and_release

MIN_DISTANCE = (
    0.05  # added to every distance so that no single example dominates the vote
)
_SEARCH_RESULT_SCHEMA = """found array<int>, cosines array<double>, held_squares double, terms array<string>,
    rare array<bigint>, rare_counts array<int>"""


@dataclass(frozen=True)
class KnnConfig:
    """Limits on the labelled training data, and the number of neighbours that vote."""

    n_neighbours: int = 15
    n_evidence: int = 3  # number of neighbours reported in the output
    max_examples: int = 50_000  # labelled rows used to compute term boosts
    max_postings: int = (
        2_000_000  # total terms of the indexed examples, which are never truncated
    )
    term_penalty: float = 2.0  # see `compute_term_weights` for this and `term_boost`
    term_boost: float = 2.0
    max_common_terms: int = (
        2**20
    )  # kept in memory with the examples' terms; no effect on results


@dataclass(frozen=True)
class LabelledExamples:
    """Labelled examples, with a weighted vocabulary of their terms and the common corpus terms."""

    hashes: np.ndarray  # sorted ascending
    weights: np.ndarray
    is_evidence: (
        np.ndarray
    )  # whether a term is boosted and occurs in at least one example
    bags: tuple[
        np.ndarray, ...
    ]  # number of terms per example, term ids, and term counts
    doc_ids: list[int]
    labels: list[int]

    @cached_property
    def index(self) -> BlockMaxIndex:
        """The search index, built once per worker as it is several times larger than the bags."""
        sizes, term_ids, counts = self.bags
        example_indices = np.arange(len(sizes)).repeat(sizes)
        normalised, _ = _normalise_vectors(
            example_indices, self.weights[term_ids], counts, len(sizes)
        )
        return BlockMaxIndex.build(
            example_indices, term_ids, normalised, len(self.hashes)
        )

    def search(self, texts: pa.Array, k: int) -> list:
        """Return the `_SEARCH_RESULT_SCHEMA` columns. The cosines ignore `rare` terms."""
        bags, n = Bags.of(texts), len(texts)
        vocab_ids = self.hashes.searchsorted(bags.hashes)
        in_vocab = vocab_ids < len(self.hashes)
        in_vocab[in_vocab] = self.hashes[vocab_ids[in_vocab]] == bags.hashes[in_vocab]
        vocab_mask = in_vocab[bags.places]
        rare_indices = np.flatnonzero(~in_vocab[bags.places])
        owners = bags.owners[vocab_mask]
        term_indices = bags.places[vocab_mask]
        term_ids = vocab_ids[term_indices]
        is_evidence = self.is_evidence[term_ids]
        return [
            *self.nearest(owners, term_ids, bags.counts[vocab_mask], n, k),
            to_list_array(
                bags.terms.take(term_indices[is_evidence]), owners[is_evidence], n
            ),
            to_list_array(
                bags.hashes[bags.places[rare_indices]], bags.owners[rare_indices], n
            ),
            to_list_array(
                bags.counts[rare_indices].astype(np.int32), bags.owners[rare_indices], n
            ),
        ]

    def nearest(
        self,
        owners: np.ndarray,
        term_ids: np.ndarray,
        counts: np.ndarray,
        n: int,
        k: int,
    ):
        """Return the nearest examples, cosines and squared norms for `n` in-vocabulary bags."""
        weights, squared_norms = _normalise_vectors(
            owners, self.weights[term_ids], counts, n
        )
        neighbours, cosines = self.index.nearest(owners, term_ids, weights, n, k)
        text_indices, _ = hits = np.nonzero(neighbours >= 0)
        lists = (
            to_list_array(arr[hits], text_indices, n)
            for arr in (neighbours.astype(np.int32), cosines)
        )
        return *lists, squared_norms


def score_toxicity(
    docs: DataFrame, labels: DataFrame, config: KnnConfig = KnnConfig()
) -> DataFrame:
    """Score every document, training on those labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    The examples are a sample of the labelled documents, bounded by `max_examples` and
    `max_postings`. Labels with a null id or value are ignored, and conflicting labels for an id
    resolve to 1. A score depends only on the full, untruncated text, so null ids and duplicate rows
    are preserved. A text that shares no term with any example, such as a null or empty one, has no
    neighbours and a vote of 0. Similarity ties go to the clean example. If there are no toxic
    examples, every score is near 0. Other columns are ignored, and empty input gives empty output.

    Returns `doc_id`, the calibrated `score` from 0 to 1, the raw `vote`, and as evidence the text's
    boosted `terms` and its nearest `neighbours`.
    """
    sample = _sample_labelled_docs(docs, labels, config.max_examples)
    weights = compute_term_weights(docs, sample, config.term_penalty, config.term_boost)
    is_common = F.col("n") >= _find_common_term_threshold(
        weights, config.max_common_terms
    )
    chosen = _select_examples(sample, config)
    examples = _index(chosen, weights, is_common)
    examples_bc = docs.sparkSession.sparkContext.broadcast(examples)
    k = config.n_neighbours
    slope, intercept = _fit_calibration(chosen, examples_bc, examples.labels, k)

    def search(texts: pa.Array) -> list:
        return examples_bc.value.search(texts, k)

    search_results = map_texts(
        docs, ["doc_id"], search, _SEARCH_RESULT_SCHEMA, SLICE_BYTES // 2
    )
    renormalised = _renormalise_cosines(search_results, weights.filter(~is_common))
    doc_ids, label_array = (
        constant(values, "array<bigint>")
        for values in (examples.doc_ids, examples.labels)
    )

    def build_neighbour(example_index: Column, rank: Column) -> Column:
        similarity = F.col("cosines")[rank].alias("similarity")
        toxic = label_array[example_index].cast("int")
        return F.struct(
            doc_ids[example_index].alias("doc_id"), similarity, toxic.alias("toxic")
        )

    return renormalised.withColumn("vote", _knn_vote(examples.labels)).select(
        "doc_id",
        sigmoid(slope * F.col("vote") + intercept).alias("score"),
        "vote",
        F.sort_array("terms").alias("terms"),
        F.transform(F.slice("found", 1, config.n_evidence), build_neighbour).alias(
            "neighbours"
        ),
    )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts and deduplicate them by label and minimum n-gram hash.

    Near-duplicates usually share that hash. Without deduplication, a text copied a thousand times
    would make all its words look predictive.
    """
    int_labels = labels.selectExpr("doc_id", "int(toxic) AS toxic")
    sample = bounded_sample(
        int_labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)"), max_examples
    )
    labelled = docs.select("doc_id", whole_text().alias("text")).join(
        F.broadcast(sample), "doc_id"
    )

    def compute_minhash(texts: pa.Array) -> list[np.ndarray]:
        return [
            np.array([ngrams[0] for ngrams in hash_ngram_sets(texts, 5)]).view(np.int64)
        ]

    hashed = map_texts(
        labelled, ["doc_id", "toxic", "text"], compute_minhash, "family long"
    )
    deduped = hashed.groupBy("family", "toxic").agg(
        F.min(F.struct("doc_id", "text")).alias("row")
    )
    return materialize_and_release(deduped.select("row.*", "toxic"))


def _find_common_term_threshold(weights: DataFrame, max_terms: int) -> int:
    """Return the smallest power-of-two document frequency reached by at most `max_terms` terms."""
    histogram = dict(weights.groupBy(F.length(F.bin("n"))).count().collect())
    exponents = (
        p
        for p in range(63)
        if sum(n for bits, n in histogram.items() if bits > p) <= max_terms
    )
    return 2 ** next(exponents)


def _select_examples(sample: DataFrame, config: KnnConfig) -> DataFrame:
    """Select random examples up to the configured limits, numbered so that similar ones are close.

    The numbering window is unpartitioned, but holds only a few numbers per selected example.
    """

    def count_terms(texts: pa.Array) -> list:
        bags = Bags.of(texts)
        arrays = bags.hashes[bags.places], bags.counts.astype(np.int32)
        return [to_list_array(arr, bags.owners, len(texts)) for arr in arrays]

    keys = ["doc_id", "toxic", F.xxhash64("doc_id", "text").alias("draw")]
    bags = map_texts(
        sample, keys, count_terms, "terms array<bigint>, counts array<int>", SLICE_BYTES
    )
    top_term = "array_max(arrays_zip(counts, terms)).terms AS commonest"
    sizes = bags.selectExpr("doc_id", "toxic", "draw", "size(terms) AS size", top_term)
    sizes = materialize(sizes.filter(F.col("size").between(1, config.max_postings)))
    running_totals = with_running_totals(
        sizes, ["draw"], {"examples": "1", "postings": "size"}
    )
    within_limits = f"examples_upto <= {config.max_examples} AND postings_upto <= {config.max_postings}"
    row_number = (
        "row_number() OVER (ORDER BY toxic, commonest, doc_id, draw) - 1 AS number"
    )
    numbered = running_totals.filter(within_limits).selectExpr("draw", row_number)
    texts = sample.select(*keys, "text").join(
        F.broadcast(materialize(numbered)), "draw"
    )
    schema = "terms array<bigint>, counts array<int>"
    return materialize(
        map_texts(texts, ["number", "doc_id", "toxic"], count_terms, schema)
    )


def _index(
    chosen: DataFrame, weights: DataFrame, is_common: Column
) -> LabelledExamples:
    indexed_terms = chosen.selectExpr(
        "explode(terms) AS term", "true AS indexed"
    ).distinct()
    vocab = weights.join(indexed_terms, "term", "left").filter(
        is_common | F.col("indexed")
    )
    vocab = vocab.selectExpr(
        "term", "weight", "stress > 1 AND indexed IS NOT NULL AS is_evidence"
    )
    hashes, vocab_weights, is_evidence = (
        col.to_numpy() for col in vocab.toArrow().sort_by("term").columns
    )

    table = chosen.toArrow().sort_by("number")
    terms, example_indices = from_lists(table["terms"].combine_chunks())
    counts, _ = from_lists(table["counts"].combine_chunks())
    bags = np.bincount(example_indices), hashes.searchsorted(terms), counts
    bags = tuple(arr.astype(np.min_scalar_type(arr.max(initial=0))) for arr in bags)
    doc_ids = table["doc_id"].to_pylist()
    labels = table["toxic"].to_pylist()
    return LabelledExamples(hashes, vocab_weights, is_evidence, bags, doc_ids, labels)


def _normalise_vectors(
    owners: np.ndarray, weights: np.ndarray, counts: np.ndarray, n: int
) -> tuple:
    """Return the L2-normalised entries of `n` sparse vectors and their original squared norms."""
    entries = np.sqrt(counts, dtype=float) * weights
    squared_norms = np.bincount(owners, entries**2, n).astype(float)
    return entries / np.sqrt(squared_norms)[owners], squared_norms


def _renormalise_cosines(
    search_results: DataFrame, rare_weights: DataFrame
) -> DataFrame:
    """Scale down `cosines` to account for the rare terms' contribution to each vector's norm."""
    df = materialize(search_results.withColumn("row", F.monotonically_increasing_id()))
    squares = rare_squares(df.select("row", "rare", "rare_counts"), rare_weights)
    scale = F.expr("sqrt(held_squares / (held_squares + coalesce(rare_squares, 0)))")
    cosines = F.transform("cosines", lambda cosine: round_to(cosine * scale, DECIMALS))
    return df.join(squares, "row", "left").withColumn("cosines", cosines)


def _knn_vote(labels: list[int]) -> Column:
    """Return the toxic fraction of `found`, weighted by inverse squared distance, or 0 if empty."""

    def sum_array(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)

    label_array = constant(labels, "array<int>")
    weights = F.transform(
        "cosines", lambda cosine: cosine / (1 - cosine + MIN_DISTANCE)
    )
    toxic_weights = F.zip_with(
        weights, "found", lambda weight, index: weight * label_array[index]
    )
    return F.coalesce(
        F.try_divide(sum_array(toxic_weights), sum_array(weights)), F.lit(0.0)
    )


def _fit_calibration(
    chosen: DataFrame, examples_bc: Broadcast, labels: list[int], k: int
) -> tuple:
    """Fit Platt scaling on the leave-one-out votes, plus one synthetic clean vote of 0."""

    def search(batches):
        for batch in batches:
            (terms, owners), (counts, _) = map(
                from_lists, (batch["terms"], batch["counts"])
            )
            terms = examples_bc.value.hashes.searchsorted(terms)
            neighbours, cosines, _ = examples_bc.value.nearest(
                owners, terms, counts, len(batch), k + 1
            )
            yield pa.record_batch(
                [batch["number"], batch["toxic"], neighbours, cosines], columns
            )

    columns = ["number", "toxic", "found", "cosines"]
    schema = "number int, toxic int, found array<int>, cosines array<double>"
    nearest = chosen.mapInArrow(search, schema)
    without_self = (
        f"slice(filter(arrays_zip(found, cosines), one -> one.found != number), 1, {k})"
    )
    leave_one_out = nearest.selectExpr(
        "toxic", f"{without_self}.found AS found", f"{without_self}.cosines AS cosines"
    )
    votes = leave_one_out.select(_knn_vote(labels), "toxic", F.lit(1)).collect()
    return fit_platt_scaling(*np.array([(0.0, 0, 1), *sorted(votes)]).T)
