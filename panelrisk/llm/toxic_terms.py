"""Term extraction and weighting for toxicity scoring.

Every word is a term, as is the stem of every long word. With IDF weights alone, a text's nearest
neighbours would share its topic and language, and a few insults would barely change its vector.
Terms associated with the toxic label are therefore boosted. No terms are dropped or merged.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.batches import count_pairs, from_lists, slice_batches
from panelrisk.llm.text import whole_text
from panelrisk.llm.words import Words
from panelrisk.runtime import materialize_and_release, get_shuffle_partitions

STEM_CHARS = 5
MIN_IDF = 0.3  # IDF of a term that occurs in every document
SLICE_BYTES = 2**22

_ENTRY_DTYPE = np.dtype([("row", "i8"), ("term", "i8"), ("count", "i4")])
_SQUARE_DTYPE = np.dtype([("row", "i8"), ("square", "f8")])
_ENTRIES_PER_SHARD, _ROWS_PER_REPLY = 2**20, 2**14


class Bags(NamedTuple):
    """Bags of words: the distinct `terms` of a batch and sparse term counts, ordered by text."""

    terms: pa.Array
    hashes: np.ndarray  # 64-bit hash of each term, used as its key in DataFrames
    owners: np.ndarray
    places: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Bags":
        """Count words and stems per text. Stems end in `*` and group rare forms of a word."""
        words = Words.alphanumeric(texts)
        encoded = pc.dictionary_encode(words.strings())
        text_indices = words.owners()
        vocabulary = encoded.dictionary
        codes = encoded.indices.to_numpy()
        is_long = pc.greater_equal(pc.utf8_length(vocabulary), STEM_CHARS)
        truncated = pc.utf8_replace_slice(vocabulary, STEM_CHARS, 2**31, "*")
        stems = pc.dictionary_encode(pc.if_else(is_long, truncated, None))
        stem_codes = stems.indices.fill_null(-1).to_numpy()[codes]
        terms = pa.concat_arrays([vocabulary, stems.dictionary])
        has_stem = stem_codes >= 0
        term_indices = np.r_[codes, len(vocabulary) + stem_codes[has_stem]]
        pairs = count_pairs(
            np.r_[text_indices, text_indices[has_stem]], term_indices, len(terms)
        )
        return cls(terms, Words.between_spaces(terms).hashes().view(np.int64), *pairs)


def compute_term_weights(
    docs: DataFrame, examples: DataFrame, penalty: float, boost: float
) -> DataFrame:
    """Return each `term`, its document frequency `n` in `docs`, its `stress` and its `weight`.

    The weight is the IDF times the boost factor `stress`, which is 1 unless the term is associated
    with `toxic` = 1 in `examples`. In that case it increases by `boost` times the excess of the log
    odds ratio over 1, scaled by a G-test confidence. With more examples, more terms could pass by
    chance, so the G statistic needed for half the increase is `penalty` times the log of the
    number of examples.
    """
    n_toxic, n_clean = examples.selectExpr(
        "count_if(toxic = 1)", "count_if(toxic = 0)"
    ).first()
    doc_freqs = _count_doc_frequencies(docs, "n")
    for count_col, label in (("toxic", 1), ("clean", 0)):
        label_freqs = _count_doc_frequencies(
            examples.filter(F.col("toxic") == label), count_col
        )
        doc_freqs = doc_freqs.unionByName(label_freqs, allowMissingColumns=True)
    counts = (
        doc_freqs.groupBy("term")
        .sum("n", "toxic", "clean")
        .toDF(*doc_freqs.columns)
        .fillna(0)
    )

    toxic, clean = F.col("toxic"), F.col("clean")
    odds_ratio = (
        (toxic + 0.5)
        / (n_toxic - toxic + 0.5)
        * (n_clean - clean + 0.5)
        / (clean + 0.5)
    )
    g_statistic = 2 * (
        _log_likelihood(toxic, clean)
        + _log_likelihood(n_toxic - toxic, n_clean - clean)
        - _log_likelihood(F.lit(n_toxic), F.lit(n_clean))
    )
    confidence = F.least(
        g_statistic / math.log(n_toxic + n_clean + 2) - penalty + 0.5, F.lit(1.0)
    )
    gain = F.greatest(confidence, F.lit(0.0)) * F.greatest(
        F.log(odds_ratio) - 1, F.lit(0.0)
    )
    idf = MIN_IDF + F.log((1 + docs.count()) / (1 + F.col("n")))
    boosted = counts.select("term", "n", (1 + boost * gain).alias("stress"))
    return materialize_and_release(boosted.withColumn("weight", F.col("stress") * idf))


def rare_squares(bags: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute `rare_squares`, the squared norm of the `rare` terms, for each `row` of `bags`.

    Every rare term must be in `weights`. Entries are shuffled to term shards and back, packed
    thousands per record. Shard size is bounded as long as `weights` has no very common term.
    """
    n_entries = weights.agg(F.sum("n")).first()[0] or 0
    n_shards = max(
        n_entries // _ENTRIES_PER_SHARD + 1, get_shuffle_partitions(bags.sparkSession)
    )

    def shard_entries(batches):
        for batch in batches:
            (terms, row_indices), (counts, _) = map(
                from_lists, (batch["rare"], batch["rare_counts"])
            )
            entries = np.rec.fromarrays(
                [batch["row"].to_numpy()[row_indices], terms, counts], _ENTRY_DTYPE
            )
            yield from _pack_by_key(entries, terms % n_shards).to_batches()

    def compute_squares(requests: pa.Table, shard: pa.Table) -> pa.Table:
        entries = _unpacked(requests, _ENTRY_DTYPE)
        shard = shard.sort_by("term")
        entry_weights = shard["weight"].to_numpy()[
            shard["term"].to_numpy().searchsorted(entries["term"])
        ]
        squares = np.rec.fromarrays(
            [entries["row"], entries["count"] * entry_weights**2], _SQUARE_DTYPE
        )
        return _pack_by_key(squares, entries["row"] // _ROWS_PER_REPLY)

    def sum_squares(replies: pa.Table) -> pa.Table:
        squares = _unpacked(replies, _SQUARE_DTYPE)
        row_ids, inverse = np.unique(squares["row"], return_inverse=True)
        return pa.table(
            {"row": row_ids, "rare_squares": np.bincount(inverse, squares["square"])}
        )

    shards = weights.select(
        F.pmod("term", F.lit(n_shards)).alias("key"), "term", "weight"
    )
    requests = bags.mapInArrow(shard_entries, "key long, packed binary").groupBy("key")
    replies = requests.cogroup(shards.groupBy("key")).applyInArrow(
        compute_squares, "key long, packed binary"
    )
    return replies.groupBy("key").applyInArrow(
        sum_squares, "row long, rare_squares double"
    )


def _pack_by_key(records: np.ndarray, keys: np.ndarray) -> pa.Table:
    order = np.argsort(keys, kind="stable")
    unique_keys, group_starts = np.unique(keys[order], return_index=True)
    parts = [part.tobytes() for part in np.split(records[order], group_starts)[1:]]
    return pa.table({"key": unique_keys, "packed": pa.array(parts, pa.binary())})


def _unpacked(table: pa.Table, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(table["packed"].to_pylist()), dtype)


def _count_doc_frequencies(docs: DataFrame, count_col: str) -> DataFrame:
    """Return partial (per-batch) document frequencies for each `term` in column `count_col`."""

    def count_terms(batches):
        for batch in slice_batches(batches, SLICE_BYTES):
            bags = Bags.of(batch["text"])
            yield pa.record_batch(
                {"term": bags.hashes, count_col: np.bincount(bags.places)}
            )

    return docs.select(whole_text().alias("text")).mapInArrow(
        count_terms, f"term long, {count_col} long"
    )


def _log_likelihood(count_a: Column, count_b: Column) -> Column:
    """Return the log-likelihood of two counts under their observed proportions."""
    parts = (
        F.when(n > 0, n * F.log(n / (count_a + count_b))).otherwise(0.0)
        for n in (count_a, count_b)
    )
    return sum(parts, F.lit(0.0))
