"""Utilities for ragged arrays, stored as a flat NumPy array with item start offsets and a final end offset."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio, the standard constant for multiplicative hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``lengths``, from zero to their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def get_run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a mask of run starts to run offsets."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Downcast counts to the smallest dtype that can hold them."""
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Argsort uint64 hashes. Sorting with the indices packed into the low bits is much faster than ``argsort``."""
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    presorted = hashes[order]
    return (
        order
        if (presorted[1:] >= presorted[:-1]).all()
        else order[np.argsort(presorted, kind="stable")]
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to uint64 values."""
    mixed = hashes * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed *= GOLDEN_RATIO_64
    return mixed


def scale_hashes(hashes: np.ndarray, n_buckets: np.ndarray | int) -> np.ndarray:
    """Map 64-bit hashes to buckets ``0 .. n_buckets - 1``, preserving their order."""
    return ((hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(
        np.int64
    )


def sliding_uint64(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Return the 8-byte sliding window at each byte offset as a uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array. The bytes are a zero-copy view."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from flat data and offsets, with one value per item."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of an Arrow list array."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets, with one list per item."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
