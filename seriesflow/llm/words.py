"""Vectorized word splitting and hashing that avoids allocating a string per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from seriesflow.llm.batches import lengths_to_offsets, concat_ranges, utf8_bytes
from seriesflow.llm.columns import WHITESPACE

# Lookup tables of word bytes: anything but whitespace, or only digits, letters and non-ASCII.
NOT_SPACE = np.array([chr(byte) not in WHITESPACE for byte in range(256)])
ALPHANUMERIC = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Words longer than this many bytes are rare enough to be hashed individually.
_SHORT_WORD = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


@dataclass(frozen=True)
class Words:
    """Words as byte ranges of ``data``. Text i contains words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, is_word_byte: np.ndarray, lower: bool = True
    ) -> "Words":
        """Split texts into maximal runs of word bytes, lowercasing A-Z by default."""
        texts = pc.ascii_lower(texts) if lower else texts
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        data, bounds = utf8_bytes(pc.binary_join_element_wise(empty, texts, space))
        data = np.concatenate([data, np.full(8, ord(" "), np.uint8)])
        word_mask = is_word_byte.take(data)
        edges = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, bounds))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def stems(self, width: int) -> "Words":
        """Return the ``width``-byte prefix of each word longer than ``width`` bytes."""
        long_indices = np.flatnonzero(self.ends - self.starts > width)
        starts = self.starts.take(long_indices)
        return Words(
            self.data, starts, starts + width, long_indices.searchsorted(self.offsets)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        lengths = self.ends - self.starts
        prefixes = self._load(self.starts, np.minimum(lengths, 8))
        hashes = mix64(prefixes + lengths.astype(np.uint64) * GOLDEN_RATIO_64)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD, 8):
            chunks = self._load(
                self.starts[pending] + offset, np.minimum(lengths[pending] - offset, 8)
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[lengths[pending] > offset + 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def _load(self, positions: np.ndarray, byte_counts: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[positions] & _BYTE_MASKS[byte_counts]


def hash_shingles(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ``width``-word shingles and the per-text offsets."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    rolling_hashes = hashes[: max(len(hashes) - width + 1, 0)].copy()
    for step in range(1, width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += hashes[step : step + len(rolling_hashes)]
    return mix64(
        rolling_hashes[concat_ranges(offsets[:-1], counts)]
    ), lengths_to_offsets(counts)


def hash_text_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Split on whitespace and apply :func:`hash_shingles`, padding short texts to one shingle."""
    words = Words.of(texts, NOT_SPACE)
    pad_counts = np.maximum(width - words.counts, 0)
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], pad_counts), 0)
    return hash_shingles(padded, lengths_to_offsets(words.counts + pad_counts), width)
