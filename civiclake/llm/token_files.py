"""Binary storage for token ids, bit-packed to the minimum width the vocabulary requires.

A stored corpus is a folder of ``.bin`` files, a Parquet ``index`` with each document's location, and
a Parquet table ``files`` with each file's global token offset. The ``files`` table is written last.

Each file is a sequence of blocks followed by a footer of little-endian 64-bit integers::

    blocks    bit-packed ids, least significant bit first; each block is byte-aligned
    offsets   (token offset, byte offset) for each block, plus a final entry marking the end
    trailer   block count, bits per id, MAGIC
"""

from contextlib import AbstractContextManager
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lit

from civiclake.llm import shared_files
from civiclake.llm.arrays import (
    mark_run_starts,
    flatten_lists,
    to_list_array,
    sliding_uint64,
    lengths_to_offsets,
    get_run_offsets,
)
from civiclake.llm.corpus import to_utf8_texts
from civiclake.llm.pre_tokens import (
    HuggingFaceEncoder,
    to_ids_column,
    get_ids_type,
    read_tokenizer,
)
from civiclake.llm.tasks import BATCH_SLICE_BYTES, Batches, map_batches, slice_batches
from civiclake.operators.skew import lookup_join
from civiclake.sources import filesystem

MAGIC = int.from_bytes(b"TOKBITS1", "little")
BLOCK_IDS = 2**16
MAX_BITS = 31

INDEX_DDL = "doc_id long, file string, first long, n_tokens long"


def pack_bits(ids: np.ndarray, bits: int) -> np.ndarray:
    """Pack the lowest ``bits`` bits of each id into a contiguous byte array."""
    bit_matrix = np.unpackbits(
        ids.astype("<u4").view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
    return np.packbits(bit_matrix[:, :bits], bitorder="little")


def unpack(
    packed: np.ndarray, bits: int, count: int, bit_offset: int = 0
) -> np.ndarray:
    """Unpack ``count`` ids from a bit-packed byte array, starting at ``bit_offset``."""
    bit_positions = np.arange(bit_offset, bit_offset + bits * count, bits)
    return (
        sliding_uint64(packed, "<")[bit_positions >> 3].view(np.int64)
        >> (bit_positions & 7)
        & (1 << bits) - 1
    ).astype(np.int32)


class TokenFileWriter(AbstractContextManager):
    """Writer for a single token file. The footer is omitted on error, so a partial file is never valid."""

    def __init__(self, uri: str, bits: int):
        self.n_ids = 0
        self._sink = shared_files.create(uri)
        self._bits = bits
        self._offsets = [(0, 0)]

    def append(self, ids: np.ndarray) -> None:
        for start in range(0, len(ids), BLOCK_IDS):
            block = ids[start : start + BLOCK_IDS]
            self._sink.write(pack_bits(block, self._bits))
            self.n_ids += len(block)
            self._offsets.append((self.n_ids, self._sink.tell()))

    def __exit__(self, exc_type, *_) -> None:
        with self._sink:
            if exc_type is None:
                self._sink.write(
                    np.array(
                        [
                            *chain(*self._offsets),
                            len(self._offsets) - 1,
                            self._bits,
                            MAGIC,
                        ],
                        "<i8",
                    )
                )


class TokenFileReader(AbstractContextManager):
    """Random-access reader for a single token file, usable in both Spark tasks and training loops."""

    def __init__(self, uri: str):
        self._source = shared_files.open_seekable(uri)
        if self._source.size() < 5 * 8 or self._last_integers(1)[0] != MAGIC:
            self._source.close()
            raise ValueError(f"{uri} is not a complete token file")
        n_blocks, self.bits, _ = self._last_integers(3).tolist()
        self._first_ids, self._first_bytes = (
            self._last_integers(2 * n_blocks + 5)[:-3].reshape(-1, 2).T
        )

    def __len__(self) -> int:
        return int(self._first_ids[-1])

    def read(self, start: int, count: int) -> np.ndarray:
        """Read ``count`` ids from token offset ``start``, fetching only the required byte ranges."""
        end = start + count
        if not 0 <= start <= end <= len(self):
            raise IndexError(
                f"Ids {start} to {end} do not lie within the {len(self)} of this file"
            )
        chunks = [np.empty(0, np.int32)]
        while start < end:
            block_index = self._first_ids.searchsorted(start, "right") - 1
            n_ids = min(end, self._first_ids[block_index + 1]) - start
            byte_offset, bit_offset = divmod(
                (start - self._first_ids[block_index]) * self.bits, 8
            )
            n_bytes = (bit_offset + n_ids * self.bits + 7) // 8
            packed = self._source.read_at(
                n_bytes, self._first_bytes[block_index] + byte_offset
            )
            chunks.append(
                unpack(np.frombuffer(packed, np.uint8), self.bits, n_ids, bit_offset)
            )
            start += n_ids
        return np.concatenate(chunks)

    def __exit__(self, *_) -> None:
        self._source.close()

    def _last_integers(self, count: int) -> np.ndarray:
        return np.frombuffer(
            self._source.read_at(8 * count, self._source.size() - 8 * count), "<i8"
        )


def write_token_files(
    documents: DataFrame, tokenizer_path: str, folder: str, eos_id: int
) -> None:
    """Tokenize each text, append ``eos_id``, and write the ids to an empty shared folder in ascending ``doc_id`` order.

    Each ``doc_id`` range partition is written to one file by one task. A null or empty text produces
    only the EOS id. Rows with the same ``doc_id`` are all written, in an order determined by their
    texts, and null ids sort last. Other columns are ignored, and empty input produces an empty index.
    """
    spark = documents.sparkSession
    encoder = HuggingFaceEncoder(read_tokenizer(spark, tokenizer_path))
    bits = max(encoder.n_ids - 1, eos_id, 1).bit_length()
    if eos_id < 0 or bits > MAX_BITS:
        raise ValueError(f"The end id {eos_id} does not fit {MAX_BITS} unsigned bits")
    broadcast_encoder, folder = spark.sparkContext.broadcast(
        encoder
    ), shared_files.create_output_folder(spark, folder)

    def write_partition(batches: Batches) -> Batches:
        slices = slice_batches(batches)
        if (first_slice := next(slices, None)) is None:
            return
        filename = shared_files.make_unique_filename(
            f"ids-{TaskContext.get().partitionId():08}", ".bin"
        )
        with TokenFileWriter(f"{folder}/{filename}", bits) as writer:
            for batch in chain([first_slice], slices):
                ids, offsets = flatten_lists(
                    broadcast_encoder.value.texts.encode(batch["text"])
                )
                doc_offsets = writer.n_ids + offsets + np.arange(len(offsets))
                writer.append(np.insert(ids, offsets[1:], eos_id))
                index_columns = {
                    "file": pa.repeat(filename, len(batch)),
                    "first": doc_offsets[:-1],
                    "n_tokens": np.diff(doc_offsets),
                }
                yield pa.record_batch({"doc_id": batch["doc_id"], **index_columns})

    sorted_texts = to_utf8_texts(documents).orderBy(asc_nulls_last("doc_id"), "version")
    map_batches(sorted_texts, write_partition, INDEX_DDL).write.parquet(
        f"{folder}/index"
    )

    # An unpartitioned window is safe here because there is only one row per file.
    preceding_window = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = (
        _read_raw_index(spark, folder)
        .groupBy("file")
        .agg(F.sum("n_tokens").alias("n_ids"))
    )
    files.withColumn(
        "ids_before", coalesce(F.sum("n_ids").over(preceding_window), lit(0))
    ).write.parquet(f"{folder}/files")


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's location: ``start`` is its token offset in the corpus, ``first`` its offset in its ``file``."""
    files = spark.read.schema("file string, ids_before long").parquet(f"{folder}/files")
    index = lookup_join(_read_raw_index(spark, folder), files, ["file"], ["first"])
    return index.withColumn("start", col("ids_before") + col("first")).drop(
        "ids_before"
    )


def read_tokens(index: DataFrame, folder: str, as_bytes: bool = False) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and the stored ``ids`` for any rows from ``read_token_index``.

    Contiguous documents are fetched in a single read. ``as_bytes`` returns the ids as little-endian 32-bit integers.
    """
    folder = filesystem.qualify_path(index.sparkSession, folder)

    def read_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "n_tokens", BATCH_SLICE_BYTES // 2):
            doc_offsets = batch["first"].to_numpy()
            lengths = batch["n_tokens"].to_numpy()
            is_run_start = mark_run_starts(
                batch["file"].dictionary_encode().indices.to_numpy()
            )
            is_run_start[1:] |= doc_offsets[1:] != (doc_offsets + lengths)[:-1]
            for start, end in pairwise(get_run_offsets(is_run_start)):
                offsets = lengths_to_offsets(lengths[start:end])
                with TokenFileReader(
                    f"{folder}/{batch['file'][start].as_py()}"
                ) as reader:
                    ids = to_ids_column(
                        to_list_array(
                            reader.read(doc_offsets[start], offsets[-1]), offsets
                        ),
                        as_bytes,
                    )
                yield batch[start:end].select(
                    ["doc_id", "start", "n_tokens"]
                ).append_column("ids", ids)

    return map_batches(
        index,
        read_partition,
        f"doc_id long, start long, n_tokens long, ids {get_ids_type(as_bytes)}",
    )


def _read_raw_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX_DDL).parquet(f"{folder}/index")
