"""Pre-tokenization for SentencePiece models, which prepend a space to each text and attach spaces to the next word."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from civiclake.llm.arrays import to_binary_array, flatten_bytes
from civiclake.llm.pre_tokens import MAX_TOKENIZER_BYTES, PROBE_TEXT, decode_utf8

SPACE = ord(" ")

# SentencePiece represents spaces with this character, so a literal one in the text can merge with a following space.
SPACE_MARK = "▁".encode()


def read_model(spark: SparkSession, path: str) -> SentencePieceProcessor:
    """Load a SentencePiece ``.model`` file from a local path or URI."""
    is_uri = bool(urlparse(path).scheme)
    model_bytes = (
        spark.read.format("binaryFile").load(path).first().content
        if is_uri
        else Path(path).read_bytes()
    )
    if len(model_bytes) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large to be a tokenizer")
    return SentencePieceProcessor(model_proto=bytes(model_bytes))


class SpacePreTokenizer:
    """Splits before each run of spaces. Every pre-token is a space (original or prepended) plus at least one byte."""

    def cut(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return a flat array of pre-tokens and each text's offset into it."""
        texts = texts.cast(pa.binary())
        prefixed = pc.if_else(
            pc.equal(texts, b""), texts, pc.binary_join_element_wise(b" ", texts, b"")
        )
        data, offsets = flatten_bytes(prefixed)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (data[1:] == SPACE) & (data[:-1] != SPACE) & (data[:-1] != SPACE_MARK[-1])
        )
        is_boundary[offsets[1:] - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class SentencePieceEncoder:
    """Encodes pre-tokens with the ``sentencepiece`` library, without adding BOS or EOS tokens."""

    def __init__(self, model: SentencePieceProcessor):
        self.cutter = SpacePreTokenizer()
        self._model = model
        if self.encode(
            self.cutter.cut(pa.array([PROBE_TEXT]))[0]
        ).flatten().to_pylist() != model.encode(PROBE_TEXT):
            raise ValueError(
                "This model looks across spaces or adds none, so its pre-tokens cannot be encoded apart"
            )

    def encode(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Return the token ids of each pre-token. The leading space is stripped because the model adds it back."""
        words = [pre_token[1:] for pre_token in decode_utf8(pre_tokens)]
        return pa.array(self._model.encode(words, num_threads=1), pa.list_(pa.int32()))
