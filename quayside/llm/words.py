"""Vectorized tokenization and hashing of text batches using flat arrays."""

from __future__ import annotations

import re
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

TERM_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
"""Matches a run of ASCII letters, digits and non-ASCII characters. `split_terms` uses the same token boundaries."""

_TERM_BYTE_TABLE = bytes(
    code if TERM_PATTERN.match(chr(code)) else ord(" ") for code in range(256)
).lower()
_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# The odd 64-bit number nearest to 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """A batch of tokenized texts. The tokens of text ``i`` are ``flat[bounds[i]:bounds[i + 1]]``."""

    flat: pa.Array
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of each token's source text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the tokens, returning the vocabulary and each token's index into it."""
        encoded_tokens = self.flat.dictionary_encode()
        return encoded_tokens.dictionary, encoded_tokens.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        vocabulary, indices = self.encoded()
        return hash_strings(vocabulary)[indices]

    def begins_window(self, window_size: int) -> np.ndarray:
        """Return a mask of the tokens that start a full window of ``window_size`` tokens within their text."""
        return np.arange(len(self.flat)) + window_size <= np.repeat(
            self.bounds[1:], self.counts()
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token integer ``values`` for each text."""
        return np.diff(
            np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[self.bounds]
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(texts)
    is_nonempty = pc.binary_length(tokens.values).to_numpy() > 0
    bounds = np.concatenate([[0], np.cumsum(is_nonempty)])[tokens.offsets.to_numpy()]
    return TokenizedTexts(tokens.values.filter(is_nonempty), bounds)


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into `TERM_PATTERN` matches, lowercasing ASCII letters."""
    offsets, data = string_bytes(texts)
    normalized = pa.py_buffer(data.tobytes().translate(_TERM_BYTE_TABLE))
    return split_words(
        pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), normalized)
    )


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters only. Unlike Unicode lowercasing, this always preserves length."""
    return text.translate(_LOWERCASE_TABLE)


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(offsets, data)``, where ``data[offsets[i]:offsets[i + 1]]`` holds string ``i`` as UTF-8."""
    large_strings = strings.cast(pa.large_string())
    _, offsets, data = large_strings.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_strings) + 1, 8 * large_strings.offset
    )
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def as_bytes(strings: pa.Array) -> np.ndarray:
    """Convert each string to a ``bytes`` object."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    )


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the sliding window starting at each position. Windows are truncated at the end of the array."""
    rolling_hashes = hashes.copy()
    for offset in range(1, window_size):
        rolling_hashes *= HASH_MULTIPLIER
        rolling_hashes[:-offset] += hashes[offset:]
    return rolling_hashes


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Test each value for membership in ``sorted_values`` using binary search."""
    if not len(sorted_values):
        return np.zeros(len(values), dtype=bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )
