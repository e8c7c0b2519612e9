"""Quality classifier inputs: ratio signals for labelling functions, hashed features for scoring."""

import numpy as np
import pyarrow as pa

from panelrisk.llm.batches import count_pairs
from panelrisk.llm.stop_words import STOP_WORDS
from panelrisk.llm.text import WHITESPACE
from panelrisk.llm.words import Words, mix64, translate

# Each signal except the last is the fraction of a text's words that match the description.
RATIO_SIGNALS = (
    "plain",  # letters, optionally with ordinary punctuation
    "symbols",  # contains a character that is rare in prose
    "letterless",
    "shouted",  # all caps
    "exclaimed",
    "doubled_mark",  # ends in a repeated punctuation mark
    "stop_words",
    "echoes",  # identical to the previous word
    "reused",  # seen earlier in the text
    "reused_pairs",  # completes a bigram seen earlier in the text
    "unspaced",  # chunks of an ASCII token that is far too long to be a word
    "non_letter_bytes",  # fraction of word bytes that are not part of a letter
)
SIGNALS_SCHEMA = ", ".join(
    ["n_words bigint", *(f"{name} double" for name in RATIO_SIGNALS)]
)

_LOWER, _UPPER, _DIGIT, _FOREIGN, _PAUSE, _EXCLAMATION, _SYMBOL = (
    1 << bit for bit in range(7)
)
_LETTER = _LOWER | _UPPER | _FOREIGN
_BLANK_WORDS = 8
_LONGEST_WORD, _PIECE = 48, 6  # in bytes
_MAX_FOREIGN_STOP_WORD_LENGTH = 6  # in bytes: three letters in most alphabets


def _classify_byte(byte: int) -> int:
    character = chr(byte)
    if byte > 127:
        return _FOREIGN
    if character.isalnum():
        return (
            _LOWER if character.islower() else _UPPER if character.isupper() else _DIGIT
        )
    if character in WHITESPACE:
        return 0
    return (
        _PAUSE
        if character in ".,;:?'\"()-"
        else _EXCLAMATION if character == "!" else _SYMBOL
    )


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))
_ALPHABET_LEAD_BYTES = range(
    0xCE, 0xDC
)  # UTF-8 lead bytes for the scripts from Greek to Arabic
_STOP_WORD_HASHES = np.sort(Words.between_spaces(pa.array(sorted(STOP_WORDS))).hashes())


class WordFeatures:
    """Features of each whitespace-delimited word in a batch of texts.

    Overlong ASCII tokens are split into word-sized chunks that each count as a word. The stop-word
    lists do not cover non-Latin scripts, so very short words in those scripts serve as a proxy.
    """

    def __init__(self, texts: pa.Array):
        words = Words.between_spaces(texts)
        byte_classes = translate(words.data, _BYTE_CLASSES)
        self.kinds = np.bitwise_or.reduceat(byte_classes, words.starts)
        self.unspaced = (words.ends - words.starts > _LONGEST_WORD) & (
            self.kinds & _FOREIGN == 0
        )
        if self.unspaced.any():
            words, self.unspaced = words.cut(self.unspaced, _PIECE)
            self.kinds = np.bitwise_or.reduceat(byte_classes, words.starts)
        self.hashes = words.hashes()
        self.counts = words.counts()
        self.owners = words.owners()
        self.lengths = words.ends - words.starts
        self._byte_kinds = byte_classes
        self._starts = words.starts
        last_bytes = words.data[words.ends - 1]
        self.mark = np.where(byte_classes[words.ends - 1] >= _PAUSE, last_bytes, 0)
        self.doubled = (self.mark > 0) & (words.data[words.ends - 2] == last_bytes)
        lookup_indices = np.searchsorted(_STOP_WORD_HASHES[:-1], self.hashes)
        self.stop = _STOP_WORD_HASHES[lookup_indices] == self.hashes
        short_words = np.flatnonzero(self.kinds == _FOREIGN)
        short_words = short_words[
            self.lengths[short_words] <= _MAX_FOREIGN_STOP_WORD_LENGTH
        ]
        self.stop[short_words] |= np.isin(
            words.data[words.starts[short_words]], _ALPHABET_LEAD_BYTES
        )
        is_irregular = (
            (self.kinds & (_DIGIT | _SYMBOL) > 0) | self.doubled | self.unspaced
        )
        self.plain = (self.kinds & _LETTER > 0) & ~is_irregular
        self.follows = np.diff(self.owners, prepend=-1) == 0
        self.echo = self.follows & (self.hashes == np.roll(self.hashes, 1))

    def signals(self) -> list[np.ndarray]:
        """Compute the signal columns, in `SIGNALS_SCHEMA` order."""
        masks = {
            "plain": self.plain,
            "symbols": self.kinds & _SYMBOL > 0,
            "letterless": self.kinds & _LETTER == 0,
            "shouted": (self.kinds & (_LOWER | _UPPER) == _UPPER) & (self.lengths > 2),
            "exclaimed": self.kinds & _EXCLAMATION > 0,
            "doubled_mark": self.doubled,
            "stop_words": self.stop,
            "echoes": self.echo,
            "unspaced": self.unspaced,
        }
        match_counts = {
            name: self._tally(self.owners[mask]) for name, mask in masks.items()
        }
        match_counts["reused"] = self._n_reused(self.hashes)
        match_counts["reused_pairs"] = self._n_reused(self._pairs(self.hashes))
        ratios = {
            name: n / np.maximum(self.counts, 1) for name, n in match_counts.items()
        }
        non_letters = np.flatnonzero(self._byte_kinds & (0xFF ^ _LETTER))
        non_letters = self._starts.searchsorted(non_letters, "right")
        n_bytes = np.bincount(self.owners, self.lengths, len(self.counts))
        ratios["non_letter_bytes"] = self._tally(
            self.owners[non_letters - 1]
        ) / np.maximum(n_bytes, 1)
        return [self.counts, *(ratios[name] for name in RATIO_SIGNALS)]

    def features(self, n_buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return hashed features as (text index, bucket, value) arrays, sorted by text and bucket.

        Each word contributes its script-independent word shape and a bigram of coarse shapes with
        the previous word. Repeated words also contribute their own hash. Three fixed features count
        repeated bigrams, non-plain words and a constant number of padding words, which smooths out
        noise in very short texts. Each value is the square root of a relative frequency.
        """
        classes = self.kinds & (0xFF ^ _FOREIGN) | (
            self.kinds & _FOREIGN > 0
        ) * np.uint8(_LOWER)
        coarse_shapes = classes.astype(np.uint64) << 3
        coarse_shapes |= (
            self.doubled * np.uint8(4) | self.stop * np.uint8(2) | self.echo
        )
        length_bins = np.minimum(self.lengths // 3, 7).astype(np.uint64)
        shapes = mix64(coarse_shapes << 12 | length_bins << 8 | self.mark)
        repeat_text_indices, repeat_hashes = self._reused(self.hashes)
        hashes = np.r_[
            shapes, self._pairs(mix64(~coarse_shapes)), repeat_hashes.view(np.uint64)
        ]
        padding = np.arange(len(self.counts)).repeat(_BLANK_WORDS)
        fixed_features = (
            self._reused(self._pairs(self.hashes))[0],
            self.owners[~self.plain],
            padding,
        )
        fixed_buckets = np.arange(len(fixed_features)).repeat(
            [*map(len, fixed_features)]
        )
        buckets = np.r_[(hashes % n_buckets).view(np.int64), fixed_buckets]
        text_indices = np.r_[
            self.owners, self.owners, repeat_text_indices, *fixed_features
        ]
        text_indices, buckets, counts = count_pairs(text_indices, buckets, n_buckets)
        return (
            text_indices,
            buckets,
            np.sqrt(counts / (self.counts[text_indices] + _BLANK_WORDS)),
        )

    def _pairs(self, hashes: np.ndarray) -> np.ndarray:
        return mix64(hashes + 3 * np.roll(hashes, 1) * self.follows)

    def _reused(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and top 40 bits of each hash already seen in the same text."""
        sorted_keys = np.sort(self.owners << 40 | (hashes >> 24).view(np.int64))
        duplicates = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
        return duplicates >> 40, duplicates & 2**40 - 1

    def _n_reused(self, hashes: np.ndarray) -> np.ndarray:
        return self._tally(self._reused(hashes)[0])

    def _tally(self, text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(self.counts))
