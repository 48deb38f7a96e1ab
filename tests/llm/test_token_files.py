import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from civiclake.llm.queries import packed_token_files
from civiclake.llm.token_files import (
    BLOCK_IDS,
    TokenFileReader,
    TokenFileWriter,
    read_tokens,
    read_token_index,
    write_token_files,
)
from tests.llm.samples import documents, make_edge_case_rows, to_sorted_tuples


def test_sample_round_trips_in_doc_id_order(spark, sample_dir, sample_texts, byte_bpe):
    tokenizer = Tokenizer.from_file(byte_bpe)
    expected = []
    start = 0
    for doc_id, text in sorted(sample_texts.items()):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert to_sorted_tuples(packed_token_files(spark, sample_dir)) == to_sorted_tuples(
        expected
    )


@pytest.mark.parametrize(("end_id", "bits"), [(50256, 16), (70_000, 17)])
def test_edge_case_rows_are_packed_contiguously(
    spark, byte_bpe, tmp_path, end_id, bits
):
    tokenizer = Tokenizer.from_file(byte_bpe)
    rows = make_edge_case_rows()
    output_dir = tmp_path / "with space"
    write_token_files(documents(spark, rows), byte_bpe, str(output_dir), end_id)
    token_stream = []
    for path in sorted(output_dir.glob("*.bin")):
        with TokenFileReader(str(path)) as reader:
            assert (
                reader.bits == bits
                and path.stat().st_size < len(reader) * bits / 8 + 1000
            )
            token_stream += reader.read(0, len(reader)).tolist()

    # Simulate a partial file left by a lost executor.
    (output_dir / "ids-00000000-lost.bin").write_bytes(b"half a file")
    index_df = read_token_index(spark, str(output_dir))
    stored_rows = read_tokens(index_df, str(output_dir)).orderBy("start").collect()
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id])
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(
        (row.doc_id, row.ids) for row in stored_rows
    ) == to_sorted_tuples(expected)
    assert [row.doc_id for row in stored_rows] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
        None,
    ]
    assert [token for row in stored_rows for token in row.ids] == token_stream
    for row in read_tokens(
        index_df.filter("doc_id % 2 = 0"), str(output_dir)
    ).collect():
        assert row.ids == token_stream[row.start : row.start + row.n_tokens]


def test_empty_input_writes_empty_corpus_that_cannot_be_overwritten(
    spark, byte_bpe, tmp_path
):
    write_token_files(documents(spark, []), byte_bpe, str(tmp_path), 0)
    assert (
        read_tokens(read_token_index(spark, str(tmp_path)), str(tmp_path)).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), byte_bpe, str(tmp_path), 0)


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 31])
def test_reads_arbitrary_ranges_at_any_bit_width(tmp_path, bits):
    rng = np.random.default_rng(bits)
    path = str(tmp_path / "ids.bin")
    ids = rng.integers(0, 2**bits, 2 * BLOCK_IDS + 11)
    with TokenFileWriter(path, bits) as writer:
        for chunk in np.split(ids, [3, 3, 1000]):
            writer.append(chunk)
    with TokenFileReader(path) as reader:
        ranges = np.sort(rng.integers(0, len(ids), (30, 2)))
        for start, end in [(0, len(ids)), (2, 4), (len(ids), len(ids)), *ranges]:
            assert np.array_equal(reader.read(start, end - start), ids[start:end])
        with pytest.raises(IndexError):
            reader.read(len(ids), 1)


def test_rejects_incomplete_file_from_failed_write(tmp_path):
    path = str(tmp_path / "ids.bin")
    with pytest.raises(RuntimeError), TokenFileWriter(path, 16) as writer:
        writer.append(np.arange(100))
        raise RuntimeError
    with pytest.raises(ValueError, match="not a complete"):
        TokenFileReader(path)
