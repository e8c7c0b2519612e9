"""Vectorised tokenisation of text batches, and hashing of words and word n-grams."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelrisk.llm.batches import concat_ranges
from panelrisk.llm.text import WHITESPACE

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_NOT_SPACE = bytes(chr(byte) not in WHITESPACE for byte in range(256))
_ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# Start and end bounds, as the first two UTF-8 bytes, of scripts written without spaces:
# Thai and Lao, Burmese, Khmer, kana and Han, and the supplementary Han characters.
_UNSPACED_SCRIPT_BOUNDS = [
    0xE0B8,
    0xE0BC,
    0xE180,
    0xE183,
    0xE19E,
    0xE1A0,
    0xE381,
    0xEA80,
    0xF0A0,
    0xF0B4,
]


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts in reading order, stored as spans of a UTF-8 byte buffer."""

    data: np.ndarray
    inside: np.ndarray  # mask of the bytes that belong to a word
    starts: np.ndarray
    ends: np.ndarray
    offsets: (
        np.ndarray
    )  # text i contains the words from offsets[i] up to offsets[i + 1]

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace."""
        data, text_starts = _to_byte_buffer(texts)
        return cls._from_mask(data, translate(data, _NOT_SPACE).view(bool), text_starts)

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> "Words":
        """Split texts into lowercased runs of letters and digits.

        All non-ASCII characters count as letters, except Latin-1, general, CJK and full-width
        punctuation. In scripts written without spaces, each character is a word.
        """
        data, text_starts = _to_byte_buffer(pc.utf8_lower(texts))
        in_word = translate(data, _ALPHANUMERIC).astype(bool)
        latin1_leads = np.flatnonzero(data == 0xC2)
        punct_leads = np.flatnonzero((data | 1) == 0xE3)
        in_word[latin1_leads[:, None] + np.arange(2)] = False
        in_word[punct_leads[data[punct_leads + 1] == 0x80, None] + np.arange(3)] = False
        leads = np.flatnonzero(data >= 0xE0)
        prefixes = data[leads].astype(int) << 8 | data[leads + 1]
        fullwidth = leads[prefixes | 1 == 0xEFBD]
        ascii_codes = 0x20 + (
            (data[fullwidth + 1] & 1) << 6 | data[fullwidth + 2] & 0x3F
        )
        in_word[
            fullwidth[translate(ascii_codes, _ALPHANUMERIC) == 0, None] + np.arange(3)
        ] = False
        unspaced = leads[
            np.searchsorted(_UNSPACED_SCRIPT_BOUNDS, prefixes, "right") % 2 == 1
        ]
        splits = np.union1d(unspaced, unspaced + 3 + (data[unspaced] >= 0xF0))
        return cls._from_mask(
            data, in_word, text_starts, splits[in_word[splits - 1] & in_word[splits]]
        )

    @classmethod
    def _from_mask(
        cls,
        data: np.ndarray,
        in_word: np.ndarray,
        text_starts: np.ndarray,
        splits: Sequence[int] = (),
    ) -> "Words":
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        if len(splits):
            boundaries = np.sort(np.r_[boundaries, splits, splits], kind="stable")
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, in_word, starts, ends, np.searchsorted(starts, text_starts))

    def cut(self, mask: np.ndarray, n_bytes: int) -> tuple["Words", np.ndarray]:
        """Split the words in `mask` into `n_bytes` chunks. Return the new words and their mask."""
        n_chunks = np.where(mask, (self.ends - self.starts - 1) // n_bytes + 1, 1)
        starts = self.starts.repeat(n_chunks) + n_bytes * concat_ranges(
            np.zeros_like(n_chunks), n_chunks
        )
        chunk_mask = mask.repeat(n_chunks)
        ends = self.ends.repeat(n_chunks)
        ends = np.where(chunk_mask, np.minimum(starts + n_bytes, ends), ends)
        offsets = np.r_[0, np.cumsum(n_chunks)][self.offsets]
        return Words(self.data, self.inside, starts, ends, offsets), chunk_mask

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        offsets = np.r_[0, np.cumsum(self.ends - self.starts)].astype(np.int32)
        buffers = pa.py_buffer(offsets), pa.py_buffer(self.data[self.inside])
        return pa.StringArray.from_buffers(len(self.starts), *buffers)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, computed eight bytes at a time."""
        padded = np.r_[self.data, np.zeros(8, np.uint8)]
        chunks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts

        def hash_chunk(start: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
            unused_bits = (8 * np.maximum(8 - n_remaining, 0)).view(np.uint64)
            return mix64(
                (chunks[start] << unused_bits)
                + n_remaining.view(np.uint64) * _HASH_BASE
            )

        hashes = hash_chunk(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra = (lengths[long_words] - 1) // 8
        word = np.repeat(long_words, n_extra)
        offset = 8 * concat_ranges(np.ones_like(long_words), n_extra)
        np.add.at(
            hashes, word, hash_chunk(self.starts[word] + offset, lengths[word] - offset)
        )
        return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the Karp-Rabin hash of every window of `width` consecutive word hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    windows = hashes[:n_windows].copy()
    for shift in range(1, width):
        windows *= _HASH_BASE
        windows += hashes[shift : shift + n_windows]
    return mix64(windows)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Replace each byte of `data` with its entry in the lookup `table`."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def _to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a buffer of the space-terminated texts, and their start offsets plus the final end."""
    terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    _, offsets, data = terminated.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int32)
    text_starts = np.frombuffer(offsets, np.int32, len(terminated) + 1)
    return np.frombuffer(data, np.uint8, text_starts[-1]), text_starts
