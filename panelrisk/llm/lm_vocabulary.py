"""Language model vocabulary: token counts, word classes, and encoding texts as blocks of class ids."""

import hashlib
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from panelrisk.llm.batches import slice_batches
from panelrisk.llm.text import whole_text
from panelrisk.llm.words import Words
from panelrisk.runtime import materialize, materialize_and_release

END = ""  # end-of-text token; cannot collide with a word, as words are never empty
END_CLASS = (
    0  # followed by the head classes in descending frequency, then the tail classes
)
CLASS, CODE = np.uint16, np.int32

_SLICE_BYTES = 2**23
_MAX_TOKEN_LENGTH = 64  # in bytes; longer words are replaced by their SHA-256 digest
_HASH_SEED = 42  # matches the seed of Spark's xxhash64


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters."""

    min_count: int = (
        10  # tokens at least this frequent get their own vectors, with no vocabulary cap
    )
    n_classes: int = (
        2**15
    )  # upper bound; affects where vectors are stored, not which tokens get them
    n_tail_classes: int = 2**12  # upper bound; included in n_classes
    tokens_per_tail_class: int = 64  # minimum average number of distinct tokens
    dimension: int = 24
    n_noise: int = 8
    learning_rate: float = 0.15
    batch_tokens: int = 4096
    n_epochs: int = 1
    n_syncs: int = 4  # times per epoch that the class network's replicas are averaged
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.n_tail_classes < self.n_classes <= 2**16:
            raise ValueError(
                "there must be a tail class, an end class and at most 65,536 in all"
            )


@dataclass(frozen=True)
class WordClasses:
    """Maps the most frequent words (`head`) to one class each and hashes the rest to tail classes."""

    head: pa.Array
    masses: (
        np.ndarray
    )  # add-one smoothed count per class; each tail class includes an unknown token

    @property
    def first_tail(self) -> int:
        """The id of the first tail class."""
        return 1 + len(self.head)

    @property
    def n_tails(self) -> int:
        """The number of tail classes."""
        return len(self.masses) - self.first_tail

    def of(self, words: pa.Array) -> np.ndarray:
        """Return the class id of each word."""
        classes = pc.index_in(words, self.head).fill_null(-1).to_numpy() + 1
        tail = (
            words.filter(classes == 0).cast(pa.binary()).to_numpy(zero_copy_only=False)
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, tail, repeat(_HASH_SEED)), np.uint64, len(tail)
        )
        classes[classes == 0] = self.first_tail + hashes.view(np.int64) % self.n_tails
        return classes.astype(CLASS)


@dataclass(frozen=True)
class Vocabulary:
    """A table of the training count `n` of each `token`, and the word classes derived from it."""

    counts: DataFrame
    tail: DataFrame  # the words outside the head, with their `class_no`
    n_tokens: int
    n_distinct: int
    classes: WordClasses

    @classmethod
    def count(cls, docs: DataFrame, config: TrainingConfig) -> "Vocabulary":
        """Count the tokens in `docs`. Collects at most one row per class to the driver."""

        def count_tokens(batches):
            for batch in slice_batches(batches, _SLICE_BYTES):
                _, tokens, codes = _tokenise(batch["text"])
                yield pa.record_batch({"token": tokens, "n": np.bincount(codes)})
                yield pa.record_batch({"token": [END], "n": [batch.num_rows]})

        texts = docs.select(whole_text().alias("text"))
        partial_counts = texts.mapInArrow(count_tokens, "token string, n long")
        counts = materialize_and_release(
            partial_counts.groupBy("token").agg(F.sum("n").alias("n"))
        )
        n_tokens, n_distinct, n_texts = counts.selectExpr(
            "coalesce(sum(n), 0)",
            "count(*)",
            f"coalesce(sum(n) FILTER (WHERE token = '{END}'), 0)",
        ).first()

        words = counts.filter(F.col("token") != END)
        n = F.col("n")
        token = F.col("token")
        ranked = words.filter(n >= config.min_count).orderBy(n.desc(), token)
        head = ranked.limit(config.n_classes - config.n_tail_classes - 1).toArrow()
        for last in head.slice(max(len(head) - 1, 0)).to_pylist():
            words = words.filter(
                (n < last["n"]) | ((n == last["n"]) & (token > last["token"]))
            )

        n_tail_words = n_distinct - len(head) - bool(n_texts)
        n_tails = min(
            1 + n_tail_words // config.tokens_per_tail_class, config.n_tail_classes
        )
        tail = words.withColumn(
            "class_no", 1 + len(head) + F.pmod(F.xxhash64(token), n_tails)
        )
        masses = 1 + np.r_[n_texts, head["n"].to_numpy(), np.zeros(n_tails)]
        for class_no, mass in tail.groupBy("class_no").agg(F.sum(n + 1)).collect():
            masses[class_no] += mass
        classes = WordClasses(head["token"].combine_chunks(), masses)
        return cls(counts, tail, n_tokens, n_distinct, classes)

    def encode(self, docs: DataFrame, is_training: Column) -> DataFrame:
        """Encode and materialize `docs` as numbered blocks of a few megabytes, one row per `Block`."""
        classes = self.classes

        def encode_partition(batches):
            for batch in slice_batches(batches, _SLICE_BYTES):
                offsets, words, codes = _tokenise(batch["text"])
                class_ids = classes.of(words)
                sequence = class_ids[codes]
                is_tail = class_ids >= classes.first_tail
                tail_codes = (np.cumsum(is_tail) - 1).astype(CODE)[
                    codes[is_tail[codes]]
                ]
                block = {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, batch.num_rows], batch["doc_id"]
                    ),
                    "teaches": [
                        batch["teaches"].to_numpy(zero_copy_only=False).tobytes()
                    ],
                    "classes": [np.insert(sequence, offsets[1:], END_CLASS).tobytes()],
                    "words": [serialise_words(words.filter(is_tail))],
                    "codes": [tail_codes.tobytes()],
                }
                yield pa.record_batch(block)

        train_flag = is_training.eqNullSafe(True).alias("teaches")
        texts = docs.select("doc_id", train_flag, whole_text().alias("text"))
        schema = f"""doc_ids array<{texts.dtypes[0][1]}>, teaches binary, classes binary,
            words binary, codes binary"""
        encoded = texts.mapInArrow(encode_partition, schema)
        return materialize(encoded.withColumn("block", F.monotonically_increasing_id()))


class Block:
    """A batch of documents encoded as one sequence of `classes`, including end-of-text tokens."""

    def __init__(self, batch: pa.RecordBatch, row: int):
        self.fields = {name: batch[name][row].as_py() for name in batch.schema.names}
        self.classes = np.frombuffer(self.fields["classes"], CLASS)
        self.lengths = np.diff(np.flatnonzero(self.classes == END_CLASS), prepend=-1)

    @classmethod
    def all_in(cls, batches):
        """Yield one block per row of `batches`. Unused columns may be omitted."""
        return (cls(batch, row) for batch in batches for row in range(batch.num_rows))

    def owners(self) -> np.ndarray:
        """Return each token's document index within the block."""
        return np.arange(len(self.lengths), dtype=CODE).repeat(self.lengths)

    def teaching(self) -> np.ndarray:
        """Return a boolean mask of the tokens that may be used for training."""
        return np.frombuffer(self.fields["teaches"], bool).repeat(self.lengths)

    def trigrams(self, positions: np.ndarray) -> np.ndarray:
        """Stack the classes at `positions` and the previous two, left-padding texts with `END_CLASS`."""
        near = self.classes.take(positions - 1, mode="wrap")
        far = np.where(
            near == END_CLASS, near, self.classes.take(positions - 2, mode="wrap")
        )
        return np.stack([self.classes.take(positions, mode="wrap"), near, far])

    def tail_words(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct tail words and each tail token's index into them."""
        return deserialise_words(self.fields["words"]), np.frombuffer(
            self.fields["codes"], CODE
        )


def serialise_words(words: pa.Array) -> bytes:
    """Join words into one space-delimited value, far cheaper for Spark to transfer than many."""
    word_list = pa.ListArray.from_arrays([0, len(words)], words.cast(pa.binary()))
    return pc.binary_join(word_list, b" ")[0].as_py()


def deserialise_words(data: bytes) -> pa.Array:
    """Split the output of `serialise_words` back into an array of words."""
    return pc.split_pattern(
        pa.array([data] if data else [], pa.string()), " "
    ).flatten()


def _tokenise(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Dictionary-encode `texts`, returning per-text offsets, the distinct tokens and token codes."""
    words = Words.between_spaces(pc.ascii_lower(texts))
    encoded = pc.dictionary_encode(words.strings())
    is_long = pc.greater(pc.binary_length(encoded.dictionary), _MAX_TOKEN_LENGTH)
    long_words = encoded.dictionary.filter(is_long).to_pylist()
    digests = pa.array(
        [hashlib.sha256(word.encode()).hexdigest() + "H" for word in long_words],
        "string",
    )
    tokens = pc.replace_with_mask(encoded.dictionary, is_long, digests)
    return words.offsets, tokens, encoded.indices.to_numpy()
