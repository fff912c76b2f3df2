"""A vectorized cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, CoNEXT 2014).

Each key is stored as a 16-bit fingerprint in one of two buckets. Either bucket can be derived from
the other and the fingerprint, so fingerprints can be relocated without their keys. Resizing the
table, however, needs more bits of each key than the filter stores.
"""

import numpy as np

from lapsewatch.llm.arrays import mix64

SLOTS_PER_BUCKET = 4

_MAX_KICKS = 500
_MIN_BUCKETS = 64


class FilterOverflowError(Exception):
    """No slot was found for a fingerprint. It has been lost, so the filter must be rebuilt."""


class CuckooFilter:
    """An approximate set of unsigned 64-bit keys, with rare false positives and no false negatives.

    Args:
        slots: The fingerprints, with zero for an empty slot. The number of buckets must be a
            power of two.
    """

    def __init__(self, slots: np.ndarray) -> None:
        self.slots = slots.reshape(-1, SLOTS_PER_BUCKET)

    @classmethod
    def of(cls, keys: np.ndarray, num_buckets: int = _MIN_BUCKETS) -> "CuckooFilter":
        """Build a filter from distinct keys, doubling `num_buckets` until they all fit."""
        while True:
            cuckoo = cls(np.zeros(num_buckets * SLOTS_PER_BUCKET, np.uint16))
            try:
                cuckoo.insert(keys)
            except FilterOverflowError:
                num_buckets *= 2
            else:
                return cuckoo

    def __len__(self) -> int:
        return np.count_nonzero(self.slots)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership, with a false positive rate of about 1 in 8,000."""
        fingerprints, buckets = self._address(keys)
        candidates = np.hstack(
            [self.slots[buckets], self.slots[self._other(fingerprints, buckets)]]
        )
        return (candidates == fingerprints[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> None:
        """Add distinct keys that aren't in the filter yet.

        Raises:
            FilterOverflowError: The filter is too full.
        """
        if len(self) + len(keys) > self.slots.size:
            raise FilterOverflowError
        fingerprints, buckets = self._address(keys)
        for kick in range(_MAX_KICKS):
            if not len(fingerprints):
                return
            is_free = self.slots[buckets] == 0
            victim_slots = (
                mix64(fingerprints + np.uint64(kick << 16)) % SLOTS_PER_BUCKET
            ).astype(np.int64)
            slots = np.where(is_free.any(axis=1), is_free.argmax(axis=1), victim_slots)
            # Swap one fingerprint into each target slot. The rest try their alternate bucket.
            _, selected = np.unique(
                buckets * SLOTS_PER_BUCKET + slots, return_index=True
            )
            targets = buckets[selected], slots[selected]
            self.slots[targets], fingerprints[selected] = (
                fingerprints[selected],
                self.slots[targets],
            )
            fingerprints, buckets = (
                fingerprints[fingerprints != 0],
                self._other(fingerprints, buckets)[fingerprints != 0],
            )
        raise FilterOverflowError

    def delete(self, keys: np.ndarray) -> None:
        """Remove distinct keys. Deleting a key never inserted may remove another's fingerprint."""
        fingerprints, buckets = self._address(keys)
        # At most two buckets' worth of keys can compete for the same slots.
        for _ in range(4 * SLOTS_PER_BUCKET):
            matches = self.slots[buckets] == fingerprints[:, None]
            present = np.flatnonzero(matches.any(axis=1))
            slots = matches.argmax(axis=1)
            selected = present[
                np.unique(
                    (buckets * SLOTS_PER_BUCKET + slots)[present], return_index=True
                )[1]
            ]
            self.slots[buckets[selected], slots[selected]] = 0
            fingerprints, buckets = np.delete(fingerprints, selected), np.delete(
                self._other(fingerprints, buckets), selected
            )
        if len(fingerprints):
            raise KeyError(f"{len(fingerprints)} keys to delete aren't in the filter")

    def _address(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(keys)
        fingerprints = ((hashes >> 32) % 0xFFFF + 1).astype(np.uint16)
        return fingerprints, (hashes & (len(self.slots) - 1)).astype(np.int64)

    def _other(self, fingerprints: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ (
            mix64(fingerprints.astype(np.uint64)) & (len(self.slots) - 1)
        ).astype(np.int64)
