"""A cuckoo filter (Fan et al., 2014): a probabilistic set that, unlike a Bloom filter, supports deletion."""

from __future__ import annotations

import random

import numpy as np

_SLOTS_PER_BUCKET = 4
_MAX_EVICTIONS = 500

# An odd hash multiplier that distributes fingerprints across buckets.
_FINGERPRINT_MULTIPLIER = 0x5BD1E995


class FilterFullError(Exception):
    """An insert found no free slot. The filter has lost a fingerprint and must be rebuilt with more capacity."""


class CuckooFilter:
    """A set of 64-bit hashes, each stored as a 16-bit fingerprint in one of two buckets. Zero marks a free slot.

    Lookups have no false negatives and a false positive rate of at most about 1 in 8,000.
    """

    def __init__(self, slots: bytes) -> None:
        self._buckets = (
            np.frombuffer(slots, "<u2").reshape(-1, _SLOTS_PER_BUCKET).copy()
        )
        self._mask = len(self._buckets) - 1

    @classmethod
    def sized_for(cls, num_keys: int) -> CuckooFilter:
        """Create an empty filter that holds ``num_keys`` keys at a load factor of at most 50%."""
        num_buckets = 1 << max(4, (2 * num_keys // _SLOTS_PER_BUCKET).bit_length())
        return cls(bytes(2 * _SLOTS_PER_BUCKET * num_buckets))

    def to_bytes(self) -> bytes:
        """Serialize the filter to the format accepted by the constructor."""
        return self._buckets.tobytes()

    def might_contain(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask that is false for keys that are definitely absent."""
        fingerprints, primary_buckets = self._locate(keys)
        slots = np.hstack(
            [
                self._buckets[primary_buckets],
                self._buckets[self._other_bucket(primary_buckets, fingerprints)],
            ]
        )
        return (slots == fingerprints[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> None:
        """Insert keys, which must not already be in the filter."""
        rng = random.Random(0)
        for fingerprint, bucket in zip(
            *[array.tolist() for array in self._locate(keys)], strict=True
        ):
            for _ in range(_MAX_EVICTIONS):
                if self._replace(bucket, fingerprint, old=0, new=fingerprint):
                    break
                slot = rng.randrange(_SLOTS_PER_BUCKET)
                fingerprint, self._buckets[bucket, slot] = (
                    int(self._buckets[bucket, slot]),
                    fingerprint,
                )
                bucket = self._other_bucket(bucket, fingerprint)
            else:
                raise FilterFullError

    def delete(self, keys: np.ndarray) -> None:
        """Delete previously inserted keys. Deleting any other key could remove a colliding key's fingerprint."""
        for fingerprint, bucket in zip(
            *[array.tolist() for array in self._locate(keys)], strict=True
        ):
            if not self._replace(bucket, fingerprint, old=fingerprint, new=0):
                raise KeyError("The filter does not hold a key that was to be deleted")

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (keys >> 32) % 0xFFFF + 1, keys & self._mask

    def _other_bucket(self, bucket, fingerprint):
        return (bucket ^ fingerprint * _FINGERPRINT_MULTIPLIER) & self._mask

    def _replace(self, bucket: int, fingerprint: int, old: int, new: int) -> bool:
        for candidate in (bucket, self._other_bucket(bucket, fingerprint)):
            slots = self._buckets[candidate].tolist()
            if old in slots:
                self._buckets[candidate, slots.index(old)] = new
                return True
        return False
