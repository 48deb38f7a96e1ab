"""Counts keyed by 64-bit hash, losslessly packed into about seven bytes per entry and searched in place.

Sorted hashes share their leading bytes, so each prefix is stored once per bucket. Nearly all counts are small,
so an entry's counts are bit-packed into one byte, and the few entries that do not fit go to overflow arrays.
"""

from collections.abc import Mapping, Sequence

import numpy as np

from civiclake.llm.arrays import downcast_counts, lengths_to_offsets

OVERFLOW_MARKER = 255


def pack_counts(
    keys: np.ndarray, counts: Mapping[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Build the arrays backing a ``CountTable``. The hashes in ``keys`` must be non-empty, sorted and distinct."""
    key_range = int(keys[-1] - keys[0])
    suffix_bytes = next(
        (width for width in range(1, 7) if key_range >> 8 * width <= len(keys) // 2), 7
    )
    bucket_ids = (keys - keys[0]) >> np.uint64(8 * suffix_bytes)
    bucket_offsets = lengths_to_offsets(np.bincount(bucket_ids.astype(np.int64)))
    # Hashes are uniformly distributed, so each bucket's offset is close to its linear estimate.
    residuals = bucket_offsets - np.arange(len(bucket_offsets)) * len(keys) // len(
        bucket_offsets
    )
    suffixes = (
        (keys - keys[0]).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :suffix_bytes]
    )

    bits_per_count = 8 // len(counts)
    codes = np.zeros(len(keys), np.uint8)
    for i, values in enumerate(counts.values()):
        codes |= np.where(
            values < 2**bits_per_count,
            values.astype(np.uint8) << i * bits_per_count,
            np.uint8(OVERFLOW_MARKER),
        )
    overflow_positions = np.flatnonzero(codes == OVERFLOW_MARKER)
    return {
        "bounds": keys[[0, -1]],
        "shape": np.array([suffix_bytes, np.diff(bucket_offsets).max()]),
        "drift": residuals.astype(np.min_scalar_type(-1 - np.abs(residuals).max())),
        "tails": np.concatenate([suffixes.ravel(), np.zeros(8, np.uint8)]),
        "codes": codes,
        "apart": downcast_counts(overflow_positions),
    } | {
        name: downcast_counts(values[overflow_positions])
        for name, values in counts.items()
    }


class CountTable:
    """Zero-copy lookup table over the output of ``pack_counts``. ``names`` must match the order of the counts."""

    def __init__(self, arrays: Mapping[str, np.ndarray], names: Sequence[str]):
        self._arrays, self._names = arrays, names
        self.first_key, self.last_key = arrays["bounds"]
        suffix_bytes, self._longest_run = map(int, arrays["shape"])
        self._tail_bits = 8 * suffix_bytes
        self._tails = np.ndarray(
            len(arrays["codes"]), "<u8", arrays["tails"], strides=(suffix_bytes,)
        )

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Return the indices of the keys found and their counts. All keys must be in ``[first_key, last_key]``."""
        keys = keys - self.first_key
        mask = np.uint64(2**self._tail_bits - 1)
        bucket_ids = (keys >> np.uint64(self._tail_bits)).astype(np.int64)
        suffixes = keys & mask
        positions = self._start(bucket_ids)
        last_positions = self._start(bucket_ids + 1) - 1
        is_bucket_nonempty = positions <= last_positions
        for power in reversed(range((self._longest_run - 1).bit_length())):
            probes = np.minimum(positions + 2**power, last_positions)
            positions += (self._tails[probes] & mask <= suffixes) * (probes - positions)
        hits = np.flatnonzero(
            is_bucket_nonempty & (self._tails[positions] & mask == suffixes)
        )
        return hits, self._counts(positions[hits])

    def _start(self, bucket_ids: np.ndarray) -> np.ndarray:
        residuals = self._arrays["drift"]
        return bucket_ids * len(self._tails) // len(residuals) + residuals[bucket_ids]

    def _counts(self, positions: np.ndarray) -> dict[str, np.ndarray]:
        bits_per_count = 8 // len(self._names)
        codes = self._arrays["codes"][positions].astype(np.int64)
        overflow_hits = np.flatnonzero(codes == OVERFLOW_MARKER)
        overflow_positions = self._arrays["apart"]
        overflow_slots = overflow_positions.searchsorted(
            positions[overflow_hits].astype(overflow_positions.dtype)
        )
        counts = {
            name: (codes >> i * bits_per_count) & (2**bits_per_count - 1)
            for i, name in enumerate(self._names)
        }
        for name, values in counts.items():
            values[overflow_hits] = self._arrays[name][overflow_slots]
        return counts
