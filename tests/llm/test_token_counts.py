import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, normalizers

from civiclake.llm.pre_tokens import HuggingFaceEncoder, resolve_tokenizer_path
from civiclake.llm.queries import token_counts
from civiclake.llm.sentence_pieces import SentencePieceEncoder, read_model
from civiclake.llm.token_counts import count_tokens
from tests.llm.samples import documents, make_edge_case_rows, to_sorted_tuples

TEXT_FRAGMENTS = [
    *"aΣ's1 \n\t.<É\u0301\u00a0\u0085\x1c",
    "<|endoftext|>",
    "<|startoftext|>",
]


@pytest.fixture(scope="module")
def library(word_bpe):
    return Tokenizer.from_file(word_bpe)


@pytest.fixture(scope="module")
def encoder(library):
    return HuggingFaceEncoder(library)


@pytest.fixture(scope="module")
def piece_bpe():
    return resolve_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def piece_model(spark, piece_bpe):
    return read_model(spark, f"file://{piece_bpe}")


def reference_token_counts(rows, tokenizer_path):
    """Return the expected ``(doc_id, n_bytes, n_tokens)`` by encoding each text without splitting it first."""
    texts = [text or "" for _, text in rows]
    if tokenizer_path.endswith(".model"):
        encoded = SentencePieceProcessor(model_file=tokenizer_path).encode(texts)
    else:
        encoded = Tokenizer.from_file(tokenizer_path).encode_batch(
            texts, add_special_tokens=False
        )
    return to_sorted_tuples(
        (row[0], len(text.encode()), len(ids))
        for row, text, ids in zip(rows, texts, encoded)
    )


def test_sample_counts_match_reference_tokenizer(
    spark, sample_dir, sample_texts, library
):
    counts = {
        doc_id: len(library.encode(text, add_special_tokens=False))
        for doc_id, text in sample_texts.items()
    }
    expected = [
        (doc_id, len(sample_texts[doc_id].encode()), count, count > 2048)
        for doc_id, count in counts.items()
    ]
    assert to_sorted_tuples(token_counts(spark, sample_dir)) == to_sorted_tuples(
        expected
    )


@pytest.mark.parametrize(
    ("tokenizer", "n_common"),
    [("word_bpe", 0), ("word_bpe", 1000), ("byte_bpe", 10**6), ("piece_bpe", 1000)],
)
def test_edge_case_counts_are_independent_of_broadcast_size(
    spark, request, tokenizer, n_common
):
    tokenizer_path = request.getfixturevalue(tokenizer)
    rows = [*make_edge_case_rows(), (77, "77")]
    assert to_sorted_tuples(
        count_tokens(documents(spark, rows), tokenizer_path, n_common)
    ) == reference_token_counts(rows, tokenizer_path)


def test_preserves_duplicate_rows_split_across_tasks(spark, word_bpe, monkeypatch):
    monkeypatch.setattr("civiclake.llm.token_counts.COPIES_PER_TASK", 3)
    rows = [
        (None, "word " * n_copies) for n_copies in range(1, 8) for _ in range(n_copies)
    ]
    assert to_sorted_tuples(
        count_tokens(documents(spark, rows), word_bpe)
    ) == reference_token_counts(rows, word_bpe)


def test_empty_input_returns_no_rows(spark, word_bpe):
    assert count_tokens(documents(spark, []), word_bpe).collect() == []


@settings(max_examples=300, deadline=None)
@given(st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join))
def test_pre_tokenization_preserves_token_ids(library, encoder, text):
    ids = encoder.texts.encode(pa.array([text]))
    assert ids.to_pylist() == [library.encode(text, add_special_tokens=False).ids]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from([*TEXT_FRAGMENTS, *"   \u2581"])).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_splitting_on_spaces_preserves_sentencepiece_ids(piece_model, texts):
    encoder = SentencePieceEncoder(piece_model)
    pre_tokens, offsets = encoder.cutter.cut(pa.array(texts))
    ids = encoder.encode(pre_tokens)
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert ids[start:end].flatten().to_pylist() == piece_model.encode(text)


def test_rejects_tokenizer_that_depends_on_start_of_text(byte_bpe):
    tokenizer = Tokenizer.from_file(byte_bpe)
    tokenizer.normalizer = normalizers.Prepend("_")
    with pytest.raises(ValueError, match="across white space"):
        HuggingFaceEncoder(tokenizer)
