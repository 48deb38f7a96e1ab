import pytest

from civiclake.llm.pre_tokens import resolve_tokenizer_path
from civiclake.llm.queries import BYTE_BPE, WORD_BPE
from tests.llm.samples import read_rows


@pytest.fixture(scope="session")
def byte_bpe():
    return resolve_tokenizer_path(BYTE_BPE)


@pytest.fixture(scope="session")
def word_bpe():
    return resolve_tokenizer_path(WORD_BPE)


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    return {
        row["doc_id"]: row["text"] or "" for row in read_rows(sample_dir, "documents")
    }
