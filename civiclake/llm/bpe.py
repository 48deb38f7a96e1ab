"""Speculative byte-level BPE: tokenize by greedy longest match, verify, and run exact merges only on failure.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). All three steps
are vectorized over arrays of words, and each worker caches the pre-tokens it has encoded.
"""

import json
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, coalesce, col
from tokenizers import Tokenizer

from civiclake.llm.arrays import (
    to_binary_array,
    mark_run_starts,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    get_run_offsets,
)
from civiclake.llm.corpus import to_utf8_texts
from civiclake.llm.pre_tokens import (
    PreTokenizer,
    CachingTextEncoder,
    decode_utf8,
    to_ids_column,
    get_ids_type,
    read_tokenizer,
)
from civiclake.llm.tasks import map_slices

# A byte-level vocabulary maps these bytes to themselves, and the rest, in order, to code points from U+0100.
VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
BYTE_OF_CHARACTER = np.concatenate(
    [np.arange(256), np.setdiff1d(np.arange(256), VISIBLE_BYTES)]
).astype(np.uint8)

NO_TOKEN = -1

# Greedy matching takes one iteration per token of the longest word, and exact merging one per merge. For very
# long words, matching therefore restarts every PROPOSAL_BYTES and merging runs on chunks of about STRETCH_BYTES.
PROPOSAL_BYTES = 4096
STRETCH_BYTES = 32


def encode_documents(
    documents: DataFrame,
    tokenizer_path: str,
    with_decoded: bool = False,
    as_bytes: bool = False,
) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``n_tokens`` and ``ids``, matching the ``tokenizers`` library's output.

    Special tokens are not added, but any that appear in the text map to their ids. ``with_decoded`` adds a
    ``decoded`` column with the round-tripped text. ``as_bytes`` returns the ids as little-endian 32-bit integers.

    Null or empty text yields no ids. Every row produces a result, even if its ``doc_id`` is null or duplicated.
    Other columns are ignored, and empty input yields no rows.
    """
    vocab_broadcast = broadcast_vocabulary(documents.sparkSession, tokenizer_path)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        ids = vocab_broadcast.value.texts.encode(batch["text"])
        columns = {
            "n_tokens": ids.value_lengths().cast(pa.int64()),
            "ids": to_ids_column(ids, as_bytes),
        }
        return (
            {"doc_id": batch["doc_id"]}
            | columns
            | ({"decoded": vocab_broadcast.value.decode(ids)} if with_decoded else {})
        )

    schema = (
        f"doc_id long, n_tokens long, ids {get_ids_type(as_bytes)}"
        + ", decoded string" * with_decoded
    )
    return map_slices(to_utf8_texts(documents).drop("version"), encode_batch, schema)


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``ids`` array, including special tokens, and return ``doc_id`` and ``text``.

    A null array decodes to an empty string. Null and out-of-vocabulary ids are skipped, and invalid
    UTF-8 bytes become the replacement character.
    """
    vocab_broadcast = broadcast_vocabulary(encoded_df.sparkSession, tokenizer_path)
    ids = coalesce(array_compact("ids"), array()).cast("array<int>")

    def decode_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "text": vocab_broadcast.value.decode(batch["ids"]),
        }

    ids_df = encoded_df.select(
        col("doc_id").cast("long").alias("doc_id"), ids.alias("ids")
    )
    return map_slices(ids_df, decode_batch, "doc_id long, text string", "ids")


def broadcast_vocabulary(spark: SparkSession, tokenizer_path: str) -> Broadcast:
    """Broadcast the ``Vocabulary`` of a ``tokenizers`` JSON file. Jobs with the same tokenizer reuse the broadcast."""
    return _get_or_create_broadcast(
        spark.sparkContext, read_tokenizer(spark, tokenizer_path).to_str()
    )


@lru_cache(maxsize=1)
def _get_or_create_broadcast(context: SparkContext, definition: str) -> Broadcast:
    return context.broadcast(Vocabulary(Tokenizer.from_str(definition)))


class Vocabulary:
    """The tokens and merges of a byte-level BPE tokenizer, stored as arrays."""

    def __init__(self, tokenizer: Tokenizer):
        definition = json.loads(tokenizer.to_str())
        _validate_byte_level_bpe(definition)
        token_to_id = definition["model"]["vocab"]
        merges = definition["model"]["merges"]
        self.special_ids = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        self.size = max(*token_to_id.values(), *self.special_ids.values()) + 1
        self.texts = CachingTextEncoder(
            PreTokenizer(tokenizer), self._encode_pre_tokens
        )
        self._pre_tokenizer = tokenizer.pre_tokenizer
        specials_by_length = sorted(self.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, specials_by_length)) or '(?!)'})"
        )

        id_to_bytes = dict(
            zip(
                token_to_id.values(),
                to_binary_array(*_byte_level_to_bytes(list(token_to_id))).to_pylist(),
            )
        )
        id_to_bytes |= {
            token: text.encode() for text, token in self.special_ids.items()
        }
        self._bytes = pa.array(
            [id_to_bytes.get(token, b"") for token in range(self.size + 1)]
        )
        byte_to_id = {
            content: token
            for token, content in id_to_bytes.items()
            if len(content) == 1
        }
        self._byte_ids = np.array([byte_to_id[bytes([byte])] for byte in range(256)])

        # A merge's rank is its list index. A token has the rank of the merge that produces it, or -1 for a single byte.
        left, right, merged = (
            np.array(
                [
                    (token_to_id[a], token_to_id[b], token_to_id[a + b])
                    for a, b in merges
                ],
                np.int64,
            )
            .reshape(-1, 3)
            .T
        )
        self._left = left
        self._right = right
        self._made = merged
        self._pairs = pd.Index(left * self.size + right)
        self._rank = np.full(self.size, -1)
        self._rank[merged] = ranks = np.arange(len(merges))
        if (
            len(set(merged)) < len(merged)
            or (np.maximum(self._rank[left], self._rank[right]) >= ranks).any()
        ):
            raise ValueError(
                "Each token must come from one merge, which is listed after those of its parts"
            )
        self._build_trie(
            {id_to_bytes[token]: token for token in self._reachable_tokens()}
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of ids to text."""
        tokens, offsets = flatten_lists(ids)
        data, byte_offsets = flatten_bytes(
            self._bytes.take(
                np.where((tokens < 0) | (tokens > self.size), self.size, tokens)
            )
        )
        return pa.array(
            decode_utf8(to_binary_array(data, byte_offsets[offsets])), pa.string()
        )

    def encode_words(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the token starting at each byte position of the words, or ``NO_TOKEN``.

        Split points between a long word's chunks are verified like any other token boundary. An invalid one is
        dropped with all others in a growing radius, since in a periodic word an error can propagate end to end.
        """
        position_in_word = np.arange(len(data)) - offsets[get_parent_indices(offsets)]
        tokens = self.propose(
            data, get_run_offsets(position_in_word % PROPOSAL_BYTES == 0)
        )
        starts = np.flatnonzero(tokens != NO_TOKEN)
        is_mid_word = position_in_word[starts] > 0
        splits = starts[
            is_mid_word & mark_run_starts(position_in_word[starts] // STRETCH_BYTES)
        ]
        invalid_boundaries = self._faults(tokens, starts[is_mid_word])
        radius = 0
        while len(invalid_boundaries):
            splits = splits[
                invalid_boundaries.searchsorted(splits - radius)
                == invalid_boundaries.searchsorted(splits + radius, "right")
            ]
            chunk_offsets = np.union1d(offsets, splits)
            invalid_chunks = np.unique(
                chunk_offsets.searchsorted(invalid_boundaries, "right") - 1
            )
            lengths = np.diff(chunk_offsets)[invalid_chunks]
            positions = concat_ranges(chunk_offsets[invalid_chunks], lengths)
            tokens[positions] = self.merge(
                data[positions], np.repeat(invalid_chunks, lengths)
            )
            invalid_boundaries = self._faults(tokens, splits)
            radius = 4 * radius + 1
        return tokens

    def propose(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokenize by greedy left-to-right longest match, with the same output format as ``encode_words``."""
        word_end = offsets[1:][get_parent_indices(offsets)]
        longest_match = self._byte_ids[data]
        lengths = np.ones(len(data), np.int64)
        positions = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        depth = 0
        while len(positions):
            node = self._edges.get_indexer(node * 256 + data[positions + depth]) + 1
            depth += 1
            matches = np.flatnonzero(self._token_at[node] != NO_TOKEN)
            longest_match[positions[matches]], lengths[positions[matches]] = (
                self._token_at[node[matches]],
                depth,
            )
            active = np.flatnonzero(
                (node > 0) & (positions + depth < word_end[positions])
            )
            positions, node = positions[active], node[active]

        tokens = np.full(len(data), NO_TOKEN)
        positions = offsets[:-1][np.diff(offsets) > 0]
        while len(positions):
            tokens[positions], next_positions = (
                longest_match[positions],
                positions + lengths[positions],
            )
            positions = next_positions[next_positions < word_end[positions]]
        return tokens

    def compatible(
        self, left: np.ndarray, right: np.ndarray, before: np.ndarray | None = None
    ) -> np.ndarray:
        """Check that no merge crosses the boundary of each token pair, optionally only for ranks below ``before``.

        Undoes the two tokens' merges in reverse order. At each step, the pair at the boundary must
        not be one that BPE would have applied before the merge just undone.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        rank_limit = np.full(len(left), len(self._made)) if before is None else before
        while len(pending):
            crosses_boundary = self._merge_ranks(left, right) < rank_limit
            is_compatible[pending[crosses_boundary]] = False
            max_rank = np.maximum(self._rank[left], self._rank[right])
            active = np.flatnonzero(~crosses_boundary & (max_rank >= 0))
            pending = pending[active]
            left = left[active]
            right = right[active]
            max_rank = max_rank[active]
            # Equal-rank merges apply left to right, so one across the boundary would precede the right token's.
            is_right = self._rank[right] == max_rank
            left = np.where(is_right, left, self._right[max_rank])
            right = np.where(is_right, self._left[max_rank], right)
            rank_limit = max_rank + is_right
        return is_compatible

    def merge(self, data: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Run exact BPE, applying each word's lowest-rank merge per iteration. Output is as in ``encode_words``."""
        no_merge_rank = len(self._made)
        result = np.full(len(data), NO_TOKEN)
        positions = np.arange(len(data))
        tokens = self._byte_ids[data]
        is_word_start = mark_run_starts(word)
        ranks = np.full(len(data), no_merge_rank)
        stale = np.flatnonzero(~is_word_start)
        while len(tokens):
            # ranks[i] is the rank of the merge of tokens i - 1 and i.
            ranks[stale] = self._merge_ranks(tokens[stale - 1], tokens[stale])
            word_starts = np.flatnonzero(is_word_start)
            min_rank = np.repeat(
                np.minimum.reduceat(ranks, word_starts),
                np.diff(word_starts, append=len(tokens)),
            )
            is_done = min_rank == no_merge_rank
            result[positions[is_done]] = tokens[is_done]

            # Candidate pairs overlap in a run of identical tokens, so merge every other one.
            candidates = np.flatnonzero((ranks == min_rank) & ~is_done)
            run_start = np.maximum.accumulate(
                np.where(np.diff(candidates, prepend=-1) > 1, candidates, 0)
            )
            merged = candidates[(candidates - run_start) % 2 == 0]
            tokens[merged - 1] = self._made[ranks[merged]]
            is_stale = np.zeros(len(tokens) + 1, bool)
            is_stale[merged - 1] = is_stale[merged + 1] = is_done[merged] = True

            active = np.flatnonzero(~is_done)
            positions = positions[active]
            tokens = tokens[active]
            ranks = ranks[active]
            is_word_start = is_word_start[active]
            stale = np.flatnonzero(is_stale[active] & ~is_word_start)
        return result

    def _faults(self, tokens: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Return the boundaries whose adjacent tokens are incompatible."""
        starts = np.flatnonzero(tokens != NO_TOKEN)
        return boundaries[
            ~self.compatible(
                tokens[starts[starts.searchsorted(boundaries) - 1]], tokens[boundaries]
            )
        ]

    def _merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left * self.size + right)
        return np.where(ranks < 0, len(self._made), ranks)

    def _reachable_tokens(self) -> set[int]:
        """Return the tokens whose bytes encode back to the same token. Greedy matching may use only these."""
        is_compatible = self.compatible(
            self._left, self._right, before=np.arange(len(self._made))
        )
        reachable = set(self._byte_ids.tolist())
        for left, right, merged in np.column_stack(
            [self._left, self._right, self._made]
        )[is_compatible].tolist():
            if left in reachable and right in reachable:
                reachable.add(merged)
        return reachable

    def _build_trie(self, tokens: dict[bytes, int]) -> None:
        """Build a byte trie rooted at node 0. Edge ``n``, keyed by parent node and byte, leads to node ``n + 1``."""
        prefixes = sorted(
            {token[:length] for token in tokens for length in range(len(token) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self._edges = pd.Index(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:]]
        )
        self._token_at = np.array([tokens.get(prefix, NO_TOKEN) for prefix in prefixes])

    def _encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Split each pre-token into words with the tokenizer's own pattern, and encode all words in one batch."""
        words = []
        word_offsets = []
        special_id_by_index = {}
        for pre_token in decode_utf8(pre_tokens):
            for part in self._special.split(pre_token):
                if part in self.special_ids:
                    # A one-byte placeholder encodes to exactly one token, later replaced by the special token's id.
                    special_id_by_index[len(words)] = self.special_ids[part]
                    words.append("!")
                else:
                    words.extend(
                        [word for word, _ in self._pre_tokenizer.pre_tokenize_str(part)]
                    )
            word_offsets.append(len(words))
        data, offsets = _byte_level_to_bytes(words)
        tokens = self.encode_words(data, offsets)
        tokens[offsets[list(special_id_by_index)]] = list(special_id_by_index.values())
        starts = np.flatnonzero(tokens != NO_TOKEN)
        return to_list_array(
            tokens[starts].astype(np.int32),
            starts.searchsorted(offsets[[0, *word_offsets]]),
        )


def _byte_level_to_bytes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Convert words in the byte-level alphabet to raw bytes and offsets."""
    code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    return BYTE_OF_CHARACTER[code_points], lengths_to_offsets(
        np.fromiter(map(len, words), np.int64, len(words))
    )


def _validate_byte_level_bpe(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = (
        definition["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in definition["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
        *(re.search(r"\s", token["content"]) for token in definition["added_tokens"]),
    )
    if (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex")) != (
        "BPE",
        "ByteLevel",
        True,
    ) or any(unsupported_options):
        raise ValueError(
            "Only byte-level BPE without normalization, affixes or dropout is supported"
        )
