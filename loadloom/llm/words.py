"""Vectorised word tokenisation, and hashing of words and n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from loadloom.llm.batches import sizes_to_offsets

# Separator bytes for the two tokenisation schemes in use.
WHITESPACE = b"\t\n\v\f\r "
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

SPACE = ord(" ")
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64)
_LONG_WORD_BYTES = 32


@dataclass(frozen=True)
class TokenisedTexts:
    """A batch of tokenised texts. Text i contains words ``bounds[i]:bounds[i + 1]``.

    ``data`` holds the concatenated texts, with A-Z lowercased and separators replaced by spaces.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], separators: bytes) -> TokenisedTexts:
        translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
        data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        is_word_byte = np.frombuffer(data, np.uint8) != SPACE
        word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = word_boundaries[::2].copy()
        ends = word_boundaries[1::2].copy()
        text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
        return cls(data, starts, ends, np.searchsorted(starts, text_starts))

    @classmethod
    def of_prose(cls, texts: pa.Array) -> TokenisedTexts:
        """Tokenise texts into lowercase runs of Unicode letters and digits."""
        cleaned = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
        )
        return cls.of(cleaned.cast(pa.binary()).to_pylist(), NOT_ALPHANUMERIC)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def of_text(self, text_idx: int) -> list[bytes]:
        first = self.bounds[text_idx]
        last = self.bounds[text_idx + 1] - 1
        return (
            self.data[self.starts[first] : self.ends[last]].split()
            if first <= last
            else []
        )

    def prefixes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and prefix keys of words longer than ``size`` bytes (at most 16)."""
        long_idx = np.flatnonzero(self.ends - self.starts > size)
        prefix_keys = self._bytes_at(self.starts[long_idx], min(size, 8))
        if size > 8:
            prefix_keys = mix64(prefix_keys) + self._bytes_at(
                self.starts[long_idx] + 8, size - 8
            )
        return long_idx, prefix_keys

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        sizes = self.ends - self.starts
        hashes = mix64(self._bytes_at(self.starts, np.minimum(sizes, 8)))
        long_idx = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            chunk = self._bytes_at(
                self.starts[long_idx] + offset, np.minimum(sizes[long_idx] - offset, 8)
            )
            hashes[long_idx] = mix64(hashes[long_idx] + chunk)
            long_idx = long_idx[sizes[long_idx] > offset + 8]
        for idx in long_idx:
            hashes[idx] = xxh3_64_intdigest(
                self.data[self.starts[idx] : self.ends[idx]]
            )
        return hashes

    def _bytes_at(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        return sliding_uint64_view(self.data)[starts] & _PREFIX_MASKS[sizes]


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view of the eight bytes at each offset as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit integers."""
    product = values * _GOLDEN_RATIO
    product ^= product >> np.uint64(32)
    return product


def ngram_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash each n-gram of ``size`` consecutive 64-bit values."""
    return _reduce_windows(values, size, lambda left, right: mix64(left) + right)


def sliding_window_min(values: np.ndarray, size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``size`` values."""
    return _reduce_windows(values, size, np.minimum)


def _reduce_windows(values: np.ndarray, size: int, combine) -> np.ndarray:
    """Reduce every sliding window in log2(size) passes, doubling the window width each pass."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = combine(values[:-step], values[step:])
        width += step
    return values
