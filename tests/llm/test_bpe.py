import hashlib
import itertools
import random
import string

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from civiclake.llm import bpe, pre_tokens
from civiclake.llm.arrays import flatten_bytes
from civiclake.llm.bpe import NO_TOKEN, Vocabulary, decode_documents, encode_documents
from civiclake.llm.queries import bpe_round_trip
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
)

TEXT_FRAGMENTS = [
    *"aeth'sS1 \n\t\r.<é日\u00a0\u2003\u0085\x1c\x0b",
    "  ",
    "<|endoftext|>",
    "'ll",
    "ing",
    "tion",
]


@pytest.fixture(scope="module")
def library(byte_bpe):
    return Tokenizer.from_file(byte_bpe)


@pytest.fixture(scope="module")
def vocabulary(library):
    return Vocabulary(library)


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_sample_round_trip_matches_reference(spark, sample_dir, sample_texts, library):
    expected = []
    for doc_id, text in sample_texts.items():
        ids = encode_token_ids(library, text)
        payloads = (
            np.array(ids, "<u4").tobytes(),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert to_sorted_tuples(bpe_round_trip(spark, sample_dir)) == to_sorted_tuples(
        expected
    )


def test_edge_case_rows_round_trip(spark, byte_bpe, library):
    rows = make_edge_case_rows()
    encoded_df = encode_documents(documents(spark, rows), byte_bpe)
    assert to_sorted_tuples(encoded_df, "doc_id", "ids") == to_sorted_tuples(
        (doc_id, encode_token_ids(library, text)) for doc_id, text in rows
    )
    assert to_sorted_tuples(decode_documents(encoded_df, byte_bpe)) == to_sorted_tuples(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_empty_input_returns_no_rows(spark, byte_bpe):
    assert (
        decode_documents(
            encode_documents(documents(spark, []), byte_bpe), byte_bpe
        ).collect()
        == []
    )


def test_decoding_invalid_ids_matches_reference(spark, byte_bpe, library):
    rng = random.Random(0)
    rows = [
        (doc_id, rng.choices([*range(90, 260), 50256, 60000], k=8))
        for doc_id in range(300)
    ]
    expected = [
        (doc_id, library.decode(ids, skip_special_tokens=False)) for doc_id, ids in rows
    ]
    encoded_df = spark.createDataFrame(
        [*rows, (-1, None), (-2, [None, -4, 64])], "doc_id long, ids array<int>"
    )
    assert to_sorted_tuples(decode_documents(encoded_df, byte_bpe)) == to_sorted_tuples(
        [*expected, (-1, ""), (-2, "a")]
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_encoding_arbitrary_text_matches_reference(library, vocabulary, texts):
    assert vocabulary.texts.encode(pa.array(texts)).to_pylist() == [
        encode_token_ids(library, text) for text in texts
    ]


def test_merges_only_words_with_incorrect_candidate_tokens(
    library, vocabulary, monkeypatch
):
    words = [
        " the",
        " international",
        *(f" {word}" for word in generate_text(0, 300).split()),
    ]
    candidates = (
        vocabulary.propose(*flatten_bytes(pa.array([word]))) for word in words
    )
    mismatched_words = [
        word
        for word, ids in zip(words, candidates)
        if ids[ids != NO_TOKEN].tolist() != encode_token_ids(library, word)
    ]
    merge_inputs = []
    original_merge = vocabulary.merge
    monkeypatch.setattr(
        vocabulary,
        "merge",
        lambda data, word_ids: merge_inputs.append(data.tobytes())
        or original_merge(data, word_ids),
    )
    vocabulary.encode_words(*flatten_bytes(pa.array(words)))
    assert 0 < len(mismatched_words) < len(words) and merge_inputs == [
        "".join(mismatched_words).encode()
    ]


def test_merges_text_without_whitespace_in_small_chunks(
    library, vocabulary, monkeypatch
):
    texts = [
        "".join(random.Random(0).choices(string.ascii_letters, k=200_000)),
        generate_text(0, 40_000).replace(" ", ""),
    ]
    max_chunk_sizes = []
    original_merge = vocabulary.merge

    def merge_spy(data, word_ids):
        max_chunk_sizes.append(np.bincount(word_ids).max())
        return original_merge(data, word_ids)

    monkeypatch.setattr(vocabulary, "merge", merge_spy)
    assert vocabulary.texts.encode(pa.array(texts)).to_pylist() == [
        encode_token_ids(library, text) for text in texts
    ]
    assert max(max_chunk_sizes) < 2000


@pytest.mark.parametrize("period", ["a", "ab", "ACGT", "0", "=", "-=", "日本", "\n"])
def test_encoding_long_periodic_word_matches_reference(library, vocabulary, period):
    texts = [f"{prefix}{period * 9001}" for prefix in ("", " ", period[-1])]
    assert vocabulary.texts.encode(pa.array(texts)).to_pylist() == [
        encode_token_ids(library, text) for text in texts
    ]


@pytest.mark.parametrize("stretch_bytes", [2, bpe.STRETCH_BYTES])
@pytest.mark.parametrize("seed", range(20))
def test_random_merges_with_unreachable_tokens_match_reference(
    monkeypatch, seed, stretch_bytes
):
    monkeypatch.setattr(bpe, "STRETCH_BYTES", stretch_bytes)
    monkeypatch.setattr(bpe, "PROPOSAL_BYTES", 3 * stretch_bytes)
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            merges.append((left, right))
            tokens.append(left + right)
    vocab_tokens = [*sorted(pre_tokenizers.ByteLevel.alphabet()), *tokens[2:]]
    tokenizer = Tokenizer(
        models.BPE(
            {token: token_id for token_id, token in enumerate(vocab_tokens)}, merges
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    words = [
        "".join(letters)
        for length in range(1, 10)
        for letters in itertools.product("ab", repeat=length)
    ]
    words += ["".join(rng.choices("ab", [weight, 1], k=500)) for weight in range(1, 30)]
    encoded = Vocabulary(tokenizer).texts.encode(pa.array(words))
    assert encoded.to_pylist() == [encode_token_ids(tokenizer, word) for word in words]


def test_pre_token_cache_eviction_does_not_change_encoding(
    library, vocabulary, monkeypatch
):
    monkeypatch.setattr(pre_tokens, "MAX_REMEMBERED_BYTES", 2000)
    encoder = vocabulary.texts
    for text in (generate_text(seed, 300, vocabulary=400) for seed in range(5)):
        assert encoder.encode(pa.array([text])).to_pylist() == [
            encode_token_ids(library, text)
        ]


def test_rejects_non_byte_level_tokenizer(word_bpe):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(Tokenizer.from_file(word_bpe))
