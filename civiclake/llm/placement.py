"""Skew-aware assignment of n-grams to the language model shards that aggregate and store them.

N-grams are partitioned by their pivot: the one word an n-gram shares with its suffixes and their contexts.
A task that holds all n-grams of a pivot can therefore derive their lower orders without a shuffle.

A pivot too frequent for one task is *split*. Split pivots get the first shards of their partition, in
proportion to their frequency, and their n-grams are spread over those shards by hash. The other shards hold
unsplit pivots: frequent ones are assigned contiguous ranges to balance the load, and rare ones are hashed.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from civiclake.llm.arrays import mix_hashes, lengths_to_offsets, scale_hashes

# Number of words sampled per shard to detect frequent words. Sampling never affects the model's counts.
SAMPLES_PER_SHARD = 2048

# Minimum sample counts for a word to be treated as frequent, and to be split across shards.
FREQUENT_SAMPLE_THRESHOLD = SAMPLES_PER_SHARD // 64
SPLIT_SAMPLE_THRESHOLD = SAMPLES_PER_SHARD // 4

# The list of frequent words is sent to every task, so it is capped regardless of corpus size.
MAX_FREQUENT_WORDS = 2**16


class ShardLayout:
    """The layout of ``n_shards`` shards for each of ``n_parts`` vocabulary partitions.

    ``frequent`` lists the hash and sample count of each frequent word. If it is ``None``, every
    word is split across all shards of its partition.
    """

    def __init__(
        self, n_parts: int, n_shards: int, frequent: Sequence[Sequence[int]] | None
    ):
        self.n_parts = n_parts
        self.n_shards = n_shards
        self._splits_all = frequent is None
        self._words = np.array([word for word, _ in frequent or ()], np.uint64)
        sample_counts = np.array(
            [n_samples for _, n_samples in frequent or ()], np.int64
        )
        self._starts = np.zeros_like(sample_counts)
        self._widths = np.zeros_like(sample_counts)
        self._n_split = np.zeros(n_parts, np.int64)
        n_rare_samples = max(
            0, SAMPLES_PER_SHARD * n_shards - sample_counts.sum() / n_parts
        )
        for partition_id in range(n_parts):
            in_partition = scale_hashes(self._words, n_parts) == partition_id
            split_mask = (
                in_partition
                & (sample_counts >= SPLIT_SAMPLE_THRESHOLD)
                & (n_shards > 1)
            )
            if split_mask.any():
                split_fraction = sample_counts[split_mask].sum() / (
                    sample_counts[in_partition].sum() + n_rare_samples
                )
                self._n_split[partition_id] = np.clip(
                    round(split_fraction * n_shards), 1, n_shards - 1
                )
                self._starts[split_mask], self._widths[split_mask] = (
                    _allocate_shard_ranges(
                        sample_counts[split_mask], 0, self._n_split[partition_id]
                    )
                )
            if (unsplit_mask := in_partition & ~split_mask).any():
                self._starts[unsplit_mask], _ = _allocate_shard_ranges(
                    sample_counts[unsplit_mask], self._n_split[partition_id], n_shards
                )

    def is_split(self, partition_id: int, shard_id: int) -> bool:
        """Return whether other shards may hold n-grams with the same pivots as this one."""
        return self._splits_all or (
            shard_id < self._n_split[partition_id] and self._n_split[partition_id] > 1
        )

    def shards(self, pivots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return each n-gram's shard id within its pivot's partition, given its pivot and hash."""
        if self._splits_all:
            return scale_hashes(keys, self.n_shards)
        n_split = self._n_split[scale_hashes(pivots, self.n_parts)]
        shard_ids = n_split + scale_hashes(mix_hashes(pivots), self.n_shards - n_split)
        word_indices = (
            pc.index_in(pivots, pa.array(self._words)).fill_null(-1).to_numpy()
        )
        frequent_rows = np.flatnonzero(word_indices >= 0)
        starts = self._starts[word_indices[frequent_rows]]
        widths = self._widths[word_indices[frequent_rows]]
        shard_ids[frequent_rows] = (
            starts + scale_hashes(keys[frequent_rows], widths)
        ) // SAMPLES_PER_SHARD
        return shard_ids


def _allocate_shard_ranges(
    sample_counts: np.ndarray, first_shard: int, end_shard: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and width of each word's proportional range. Each shard is ``SAMPLES_PER_SHARD`` wide."""
    bounds = (
        lengths_to_offsets(sample_counts)
        * (end_shard - first_shard)
        * SAMPLES_PER_SHARD
        // sample_counts.sum()
    )
    return first_shard * SAMPLES_PER_SHARD + bounds[:-1], np.diff(bounds)
