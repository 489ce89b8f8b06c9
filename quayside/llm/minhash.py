"""Word shingles and their circulant MinHash signatures (Li and Li, "C-MinHash", 2022).

Classic MinHash needs one permutation per hash value. C-MinHash needs only two: sigma breaks up any structure in the
set, and pi is reused for every hash value. Hash ``k`` is the minimum of pi over the set after a circular shift by ``k``
positions. Both permute the 32-bit integers and are computed on the fly rather than stored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.words import (
    HASH_MULTIPLIER,
    sorted_distinct,
    split_words,
    window_hashes,
)

ROWS_PER_BAND = 5
MISS_PROBABILITY = 1e-6

# Two pairs of odd multipliers with good avalanche behaviour. Any odd number is invertible modulo 2^32.
_SIGMA_MULTIPLIERS = (np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35))
_PI_MULTIPLIERS = (np.uint32(0x7FEB352D), np.uint32(0x846CA68B))

# Sized so that a chunk's (shingles x hashes) matrix fits in the CPU cache.
_SHINGLES_PER_CHUNK = 256


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's word n-grams, after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words has one shingle covering all of them. A text without words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    shingle_hashes = window_hashes(word_hashes, shingle_size)
    for start, stop in pairwise(words.bounds.tolist()):
        if stop - start < shingle_size:
            yield window_hashes(word_hashes[start:stop], shingle_size)[:1]
        else:
            yield sorted_distinct(shingle_hashes[start : stop - shingle_size + 1])


def compute_signature(shingles: np.ndarray, num_hashes: int) -> np.ndarray:
    """Compute a MinHash signature. Two sets match at each position with probability equal to their Jaccard similarity."""
    positions = _permute(
        (shingles >> np.uint64(32)).astype(np.uint32), _SIGMA_MULTIPLIERS
    )
    shifts = np.arange(1, num_hashes + 1, dtype=np.uint32)
    signature = np.full(num_hashes, np.iinfo(np.uint32).max, dtype=np.uint32)
    for start in range(0, len(positions), _SHINGLES_PER_CHUNK):
        shifted = positions[start : start + _SHINGLES_PER_CHUNK, None] - shifts
        np.minimum(
            signature, _permute(shifted, _PI_MULTIPLIERS).min(axis=0), out=signature
        )
    return signature


def compute_num_bands(similarity_percent: int) -> int:
    """Return the number of LSH bands needed to keep the miss rate at this similarity within `MISS_PROBABILITY`."""
    band_miss_prob = 1 - (similarity_percent / 100) ** ROWS_PER_BAND
    return (
        math.ceil(math.log(MISS_PROBABILITY) / math.log(band_miss_prob))
        if band_miss_prob
        else 1
    )


def compute_lsh_buckets(shingle_sets: list[np.ndarray], num_bands: int) -> np.ndarray:
    """Hash each band of each set's signature to a bucket. The band number seeds the hash to keep bands separate."""
    signatures = np.array(
        [
            compute_signature(shingles, num_bands * ROWS_PER_BAND)
            for shingles in shingle_sets
        ]
    )
    buckets = np.tile(
        np.arange(1, num_bands + 1, dtype=np.uint64), (len(shingle_sets), 1)
    )
    for row in range(ROWS_PER_BAND):
        buckets = buckets * HASH_MULTIPLIER + signatures[:, row::ROWS_PER_BAND]
    return buckets.view(np.int64)


def _permute(
    values: np.ndarray, multipliers: tuple[np.uint32, np.uint32]
) -> np.ndarray:
    """Apply a permutation of the 32-bit integers in place. Each of the three steps is invertible."""
    values *= multipliers[0]
    values ^= values >> np.uint32(15)
    values *= multipliers[1]
    return values
