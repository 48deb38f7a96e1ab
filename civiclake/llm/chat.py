"""Convert conversations to training sequences of token ids with a loss mask.

Sequences are assembled from ids, never from a formatted string. Roles and texts are encoded separately
and the template's reserved ids are inserted between them, so no token spans a segment boundary and the
mask can be derived from lengths alone. Control strings inside roles and texts are still escaped, so
that turn boundaries are also unambiguous in the decoded text.
"""

import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    floor,
    lit,
    octet_length,
    regexp_replace,
    sort_array,
    struct,
    transform,
)

from civiclake.llm.arrays import flatten_lists, to_list_array, lengths_to_offsets
from civiclake.llm.bpe import Vocabulary, broadcast_vocabulary
from civiclake.llm.corpus import text_or_empty
from civiclake.llm.tasks import BATCH_SLICE_BYTES, map_slices

# Reserved ids are appended after the vocabulary, in this order.
BEGIN, ROLE_START, ROLE_END, TURN_END = CONTROLS = range(4)

# Conversations that span more turn numbers or more text than this are split into multiple sequences.
SECTION_TURNS = 1024
PART_BYTES = 4 * 2**20

SEQUENCE_KEY = ("conv_id", "section", "part")


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings for the reserved ids: ``<s>[INST]user[/INST]Hello</s>[INST]assistant[/INST]Hi</s>``."""

    begin: str = "<s>"
    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in astuple(self)):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )


def escape(text: Column, control_strings: Sequence[str]) -> Column:
    """Double each backslash, and put one after the first character of each control string."""
    patterns = (
        f"{re.escape(control[0])}(?={re.escape(control[1:])})"
        for control in control_strings
    )
    return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")


def unescape(text: Column) -> Column:
    """Remove the backslashes added by ``escape``."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def get_section_index(section_turns: int = SECTION_TURNS) -> Column:
    """Return the section index of each row. A single task formats all parts of a conversation's section."""
    return coalesce(floor(col("turn") / section_turns), lit(2**63 - 1))


def format_conversations(
    turns_df: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    learn_turn_end: bool = False,
    section_turns: int = SECTION_TURNS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Encode rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``SEQUENCE_KEY``, ``ids`` and ``loss_mask``.

    The loss mask selects the text of ``loss_roles``, plus their end-of-turn ids if ``learn_turn_end`` is set. A
    typical conversation yields one row. Longer ones are distributed across tasks in sections of ``section_turns``
    turn numbers, each split at turn boundaries into parts of about ``part_bytes``. No turn is dropped or truncated.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role and then text,
    and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Other
    columns are ignored, and empty input yields no rows.
    """
    vocab_broadcast = broadcast_vocabulary(turns_df.sparkSession, tokenizer_path)
    control_strings = [*astuple(template), *vocab_broadcast.value.special_ids]
    sectioned_df = turns_df.select(
        "conv_id",
        get_section_index(section_turns).alias("section"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    turn_window = Window.partitionBy("conv_id", "section").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    turn_size = octet_length("role") + octet_length("text") + len(CONTROLS)
    sectioned_df = sectioned_df.withColumn(
        "place",
        F.sum(turn_size).over(turn_window.rowsBetween(Window.unboundedPreceding, 0))
        - turn_size,
    )
    turn_struct = struct(
        "place",
        escape(col("role"), control_strings).alias("role"),
        escape(col("text"), control_strings).alias("text"),
        col("role").isin(*loss_roles).alias("is_learned"),
    )
    parts = sectioned_df.groupBy(
        "conv_id", "section", floor(col("place") / part_bytes).alias("part")
    )
    parts = parts.agg(
        sort_array(collect_list(turn_struct)).alias("turns"),
        F.sum(turn_size).alias("size"),
    )

    def encode_batch(batch: pa.RecordBatch) -> dict:
        return {name: batch[name] for name in SEQUENCE_KEY} | _encode_turns(
            batch["turns"], vocab_broadcast.value, learn_turn_end
        )

    return map_slices(
        parts,
        encode_batch,
        f"{_get_key_schema(turns_df)}, ids array<int>, loss_mask array<boolean>",
        "size",
    )


def decode_conversations(
    sequences_df: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Decode each sequence's ids and loss mask into ``turns``, ``loss_text`` and the ``formatted`` text.

    The first two are unescaped, so they match the input to ``format_conversations``.
    """
    vocab_broadcast = broadcast_vocabulary(sequences_df.sparkSession, tokenizer_path)

    def decode_batch(batch: pa.RecordBatch) -> dict:
        keys = {name: batch[name] for name in SEQUENCE_KEY}
        return keys | _decode_sequences(
            batch["ids"], batch["loss_mask"], vocab_broadcast.value
        )

    schema = f"{_get_key_schema(sequences_df)}, segments array<struct<control: int, text: string>>, loss_text string"
    decoded_df = map_slices(
        sequences_df, decode_batch, schema, "ids", BATCH_SLICE_BYTES // 2
    )

    def get_texts_after(control: int) -> Column:
        return transform(
            F.filter("segments", lambda segment: segment.control == control),
            lambda segment: unescape(segment.text),
        )

    control_strings = array(*map(lit, astuple(template)))
    formatted = concat_ws(
        "",
        transform(
            "segments",
            lambda segment: concat(control_strings[segment.control], segment.text),
        ),
    )
    return decoded_df.select(
        *SEQUENCE_KEY,
        arrays_zip(
            get_texts_after(ROLE_START).alias("role"),
            get_texts_after(ROLE_END).alias("text"),
        ).alias("turns"),
        unescape(col("loss_text")).alias("loss_text"),
        formatted.alias("formatted"),
    )


def _get_key_schema(df: DataFrame) -> str:
    return f"conv_id {df.schema['conv_id'].dataType.simpleString()}, section long, part long"


def _encode_turns(
    turns: pa.ListArray, vocabulary: Vocabulary, learn_turn_end: bool
) -> dict:
    """Encode each list of turns as token ids and a loss mask."""
    flat_turns = turns.flatten()
    turn_offsets = lengths_to_offsets(turns.value_lengths().to_numpy())
    control_segments = pa.array(
        [*([vocabulary.size + control] for control in CONTROLS), []],
        pa.list_(pa.int32()),
    )
    segments = pa.concat_arrays(
        [
            control_segments,
            *(
                vocabulary.texts.encode(flat_turns.field(name))
                for name in ("role", "text")
            ),
        ]
    )

    # Each turn has six segments. The first is empty unless the turn starts a sequence.
    begin_indices = np.full(len(flat_turns), len(control_segments) - 1)
    begin_indices[turn_offsets[:-1]] = BEGIN
    role_indices = len(control_segments) + np.arange(len(flat_turns))
    layout = np.column_stack(
        np.broadcast_arrays(
            begin_indices,
            ROLE_START,
            role_indices,
            ROLE_END,
            role_indices + len(flat_turns),
            TURN_END,
        )
    )
    ids, offsets = flatten_lists(segments.take(layout.ravel()))

    segment_ends = offsets[1:].reshape(layout.shape)
    *_, text_start, text_end, turn_end = segment_ends[
        np.asarray(flat_turns.field("is_learned"))
    ].T
    mask_deltas = np.zeros(len(ids) + 1, np.int8)
    mask_deltas[text_start] += 1
    mask_deltas[turn_end if learn_turn_end else text_end] -= 1
    sequence_offsets = offsets[turn_offsets * layout.shape[1]]
    loss_mask = np.cumsum(mask_deltas[:-1], dtype=np.int8) > 0
    return {
        "ids": to_list_array(ids, sequence_offsets),
        "loss_mask": to_list_array(loss_mask, sequence_offsets),
    }


def _decode_sequences(
    sequences: pa.ListArray, loss_masks: pa.ListArray, vocabulary: Vocabulary
) -> dict:
    """Decode each sequence into (control token, following text) segments and the text selected by its loss mask."""
    ids, offsets = flatten_lists(sequences)
    is_text = ids < vocabulary.size
    control_positions = np.flatnonzero(~is_text)
    texts = vocabulary.decode(
        to_list_array(
            ids[is_text],
            lengths_to_offsets(is_text)[np.append(control_positions, len(ids))],
        )
    )
    segments = pa.StructArray.from_arrays(
        [ids[control_positions] - vocabulary.size, texts], ["control", "text"]
    )
    is_loss_token = flatten_lists(loss_masks)[0] & is_text
    return {
        "segments": to_list_array(segments, control_positions.searchsorted(offsets)),
        "loss_text": vocabulary.decode(
            to_list_array(
                ids[is_loss_token], lengths_to_offsets(is_loss_token)[offsets]
            )
        ),
    }
