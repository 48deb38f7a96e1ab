"""Split texts into pre-tokens: substrings that a tokenizer encodes the same way regardless of context.

Texts are split before the last whitespace character preceding a word. Tokenizers that split on
whitespace never merge across these boundaries, so each distinct pre-token only needs encoding once.
"""

import os
from collections.abc import Callable
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from civiclake.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
)
from civiclake.sources import filesystem

ASCII_WHITESPACE = b" \t\n\r"

# UTF-8 lead bytes of non-ASCII whitespace characters. Some non-whitespace characters share them.
WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

# Limit the size because vocabularies are broadcast. The largest public ones are a third of this size.
MAX_TOKENIZER_BYTES = 100 * 2**20

CACHE_SCHEMA = pa.schema(
    {"pre_token": pa.binary(), "ids": pa.list_(pa.int32()), "uses": pa.int32()}
)
MAX_REMEMBERED_BYTES = 24 * 2**20
PRE_TOKENS_PER_CALL = 2000

# A tokenizer is accepted only if pre-tokenizing this text leaves its token ids unchanged.
PROBE_TEXT = "One of the  cuts.\n\nIt's 1 2,\t(a)\r\n b   c ́d !\n e "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


def read_tokenizer(spark: SparkSession, path: str) -> Tokenizer:
    """Load a ``tokenizers`` JSON file from a local path or URI, with truncation and padding disabled."""
    tokenizer_json = (
        filesystem.read_text(spark, path)
        if urlparse(path).scheme
        else Path(path).read_text("utf-8")
    )
    if len(tokenizer_json) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large to be a tokenizer")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def get_ids_type(as_bytes: bool) -> str:
    """Return the Spark type of the token ids column."""
    return "binary" if as_bytes else "array<int>"


def to_ids_column(ids: pa.ListArray, as_bytes: bool) -> pa.Array:
    """Return each text's token ids unchanged, or packed as little-endian uint32 bytes if ``as_bytes`` is set."""
    if not as_bytes:
        return ids
    values, offsets = flatten_lists(ids)
    return to_binary_array(values.astype("<u4"), offsets)


def decode_utf8(values: pa.Array) -> list[str]:
    """Decode binary values as UTF-8, using the replacement character for invalid bytes."""
    return [
        value.decode(errors="replace")
        for value in values.to_numpy(zero_copy_only=False)
    ]


class PreTokenizer:
    """Splits texts into pre-tokens for a given tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        # An added token terminates the preceding text, which changes how the whitespace before it is split.
        added_lead_bytes = bytes(
            token.content.encode()[0]
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._is_space = np.isin(np.arange(256), list(ASCII_WHITESPACE))
        self._opens_word = (np.arange(256) > ord(" ")) & ~np.isin(
            np.arange(256), list(WHITESPACE_LEAD_BYTES + added_lead_bytes)
        )

    def cut(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return a flat array of pre-tokens and each text's offset into it."""
        data, offsets = flatten_bytes(texts)
        candidates = np.flatnonzero(data[:-1] <= ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates] = (
            self._is_space[data[candidates]] & self._opens_word[data[candidates + 1]]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class CachingTextEncoder:
    """Encodes whole texts using a size-bounded cache of token ids per pre-token.

    When broadcast, the encoder lives as long as the worker, so later tasks reuse the cache.
    """

    def __init__(
        self, pre_tokenizer: PreTokenizer, encode_fn: Callable[[pa.Array], pa.ListArray]
    ):
        self._cutter = pre_tokenizer
        self._encode = encode_fn
        self._known = pa.RecordBatch.from_pylist([], CACHE_SCHEMA)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        pre_tokens, text_offsets = self._cutter.cut(texts)
        dict_encoded = pre_tokens.dictionary_encode()
        ids, offsets = flatten_lists(
            self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return to_list_array(ids, offsets[text_offsets])

    def _recall(self, distinct: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct pre-tokens, encoding only cache misses."""
        cache = self._known
        input_indices = (
            pc.index_in(cache["pre_token"], distinct).fill_null(-1).to_numpy()
        )
        is_hit = input_indices >= 0
        cache_indices = np.full(len(distinct), -1)
        cache_indices[input_indices[is_hit]] = np.flatnonzero(is_hit)
        misses = distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cache) + np.arange(len(misses))

        use_counts = cache["uses"].to_numpy() + is_hit
        new_entries = pa.record_batch(
            [misses, self._encode(misses), np.ones(len(misses), np.int32)], CACHE_SCHEMA
        )
        self._known = cache = pa.concat_batches(
            [cache.drop_columns("uses").append_column("uses", use_counts), new_entries]
        )
        ids = cache["ids"].take(cache_indices)
        while cache.nbytes > MAX_REMEMBERED_BYTES:
            most_used = np.argsort(-cache["uses"].to_numpy(), kind="stable")[
                : len(cache) * 3 // 4
            ]
            self._known = cache = cache.take(most_used)
        return ids


class HuggingFaceEncoder:
    """Encodes pre-tokens with the ``tokenizers`` library, without adding special tokens."""

    def __init__(self, tokenizer: Tokenizer):
        self.cutter = PreTokenizer(tokenizer)
        self.n_ids = max(tokenizer.get_vocab().values()) + 1
        self.texts = CachingTextEncoder(self.cutter, self.encode)
        self._tokenizer = tokenizer
        probe_ids = self.encode(self.cutter.cut(pa.array([PROBE_TEXT]))[0])
        if (
            probe_ids.flatten().to_pylist()
            != tokenizer.encode(PROBE_TEXT, add_special_tokens=False).ids
        ):
            raise ValueError(
                "This tokenizer looks across white space, so its pre-tokens cannot be encoded apart"
            )

    def encode(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Return the token ids of each pre-token."""
        chunks = [pa.array([], pa.list_(pa.int32()))]
        for start in range(0, len(pre_tokens), PRE_TOKENS_PER_CALL):
            words = decode_utf8(pre_tokens.slice(start, PRE_TOKENS_PER_CALL))
            encoding = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(words)
            )
            chunks.append(
                to_list_array(
                    np.array(encoding.ids, np.int32), lengths_to_offsets(lengths)
                )
            )
        return pa.concat_arrays(chunks)
