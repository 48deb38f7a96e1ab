"""64-bit hashing of words and word n-grams."""

from collections.abc import Iterable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from civiclake.llm.arrays import (
    flatten_bytes,
    mix_hashes,
    sliding_uint64,
    lengths_to_offsets,
)

BYTE_PREFIX_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def hash_words(texts: Iterable[Sequence[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Hash the words of one or more texts, returning a flat array of hashes and each text's offset into it."""
    hashes = [
        np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        for words in texts
    ]
    return np.concatenate(hashes), lengths_to_offsets(
        [len(text_hashes) for text_hashes in hashes]
    )


def hash_lowercase_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z, split on ASCII whitespace, and return the word hashes and each text's offset.

    Hashing is vectorized for words of up to 24 bytes, in 8-byte chunks. The hashes differ from those of ``hash_words``.
    """
    data, offsets = flatten_bytes(texts)
    lowercased = np.insert(data, offsets, ord(" ")).tobytes().lower()
    data = np.frombuffer(lowercased, np.uint8)
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_windows = sliding_uint64(data, "<")

    hashes = mix_hashes(lengths.view(np.uint64))
    for byte_offset in (0, 8, 16):
        word_indices = (
            np.flatnonzero(lengths > byte_offset) if byte_offset else slice(None)
        )
        chunk = (
            uint64_windows[starts[word_indices] + byte_offset]
            & BYTE_PREFIX_MASKS[np.minimum(lengths[word_indices] - byte_offset, 8)]
        )
        mixed = mix_hashes(hashes[word_indices] ^ chunk)
        hashes[word_indices] = mix_hashes(mixed ^ mixed >> np.uint64(29))
    word_indices = np.flatnonzero(lengths > 24)
    spans = zip(starts[word_indices].tolist(), lengths[word_indices].tolist())
    hashes[word_indices] = np.fromiter(
        (
            xxh3_64_intdigest(lowercased[start : start + length])
            for start, length in spans
        ),
        np.uint64,
    )
    return hashes, starts.searchsorted(offsets + np.arange(len(offsets)))


def hash_sequences(hashes_by_position: Sequence[np.ndarray]) -> np.ndarray:
    """Compute one hash per sequence, given an array of word hashes for each position in the sequences."""
    return reduce(
        lambda acc, word_hashes: mix_hashes(acc) + word_hashes, hashes_by_position
    )
