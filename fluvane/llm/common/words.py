"""Vectorized tokenization and shingling of text batches, using flat arrays.

Tokenization operates on UTF-8 bytes. Each text is normalized with a `bytes.translate` table and
split on ASCII whitespace, so its words are `text.translate(translation_table).split()`.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

PRESERVE_CASE = bytes(range(256))
LOWER_CASE = PRESERVE_CASE.lower()
LOWER_CASE_WITHOUT_PUNCTUATION = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in LOWER_CASE
)

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch's dictionary-encoded words, in order. Text `i` spans `bounds[i]:bounds[i + 1]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
        """Tokenize a batch of texts. A null text has no words."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        normalized = (
            data[offsets[0] : offsets[-1]].to_pybytes().translate(translation_table)
        )
        buffers = pa.py_buffer(offsets - offsets[0]), pa.py_buffer(normalized)
        tokens = pc.ascii_split_whitespace(
            pa.LargeStringArray.from_buffers(len(texts), *buffers)
        )
        encoded = tokens.values.view(pa.large_binary()).dictionary_encode()
        # Leading or trailing whitespace produces an empty token.
        empty_indices = np.flatnonzero(pc.binary_length(tokens.values).to_numpy() == 0)
        bounds = tokens.offsets.to_numpy().astype(np.int64)
        codes = np.delete(encoded.indices.to_numpy(), empty_indices)
        return cls(
            encoded.dictionary, codes, bounds - np.searchsorted(empty_indices, bounds)
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.codes))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word that depends only on its bytes."""
        vocab = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
            self.codes
        ]


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix so that similar values differ in both high and low bits."""
    values = values * _GOLDEN_RATIO
    values ^= values >> np.uint64(32)
    return values


def shingle_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the `size`-word shingle starting at each word. Shingles can cross text boundaries."""
    padded = np.concatenate([word_hashes, np.zeros(size - 1, np.uint64)])
    hashes = word_hashes
    for offset in range(1, size):
        hashes = mix_bits(hashes)
        hashes += padded[offset : offset + len(word_hashes)]
    return hashes


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `start : start + length` into one array."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)
