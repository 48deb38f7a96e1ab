import hashlib
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from civiclake.llm import buckets
from civiclake.llm.queries import repeated_passages
from civiclake.llm.repeats import (
    CHUNK_BYTES,
    deduplicate_substrings,
    group_equal_windows,
    remove_repeated_bytes,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    to_sorted_tuples,
)


def reference_repeat_removal(rows, width=50):
    """Yield the expected ``(doc_id, n_bytes, n_removed, n_spans, retained_bytes)`` by indexing every byte window."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - width + 1):
            min_id_by_window.setdefault(text[start : start + width], doc_id)
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if (
                doc_id is not None
                and min_id_by_window[text[start : start + width]] < doc_id
            ):
                removal_mask[start : start + width] = b"\1" * width
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, len(text), sum(removal_mask), sum(
            flag for flag, _ in groupby(removal_mask)
        ), retained_bytes


def run_repeat_removal(spark, rows, **options):
    result = (
        remove_repeated_bytes(documents(spark, rows), **options)
        .drop("document")
        .collect()
    )
    return to_sorted_tuples(
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            len(row.starts),
            b"".join(row.kept_parts),
        )
        for row in result
    )


def test_sample_matches_brute_force_reference(spark, sample_dir, sample_texts):
    expected = [
        (*fields, hashlib.sha256(retained_bytes).hexdigest())
        for *fields, retained_bytes in reference_repeat_removal(sample_texts.items())
    ]
    assert to_sorted_tuples(repeated_passages(spark, sample_dir)) == to_sorted_tuples(
        expected
    )


def test_handles_edge_case_rows_and_min_length_boundary(spark):
    passage = generate_text(1, 40)
    long_text = generate_text(2, 200_000)
    rows = list(enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]))
    rows += [
        (50, passage),
        (51, f"<{passage[:49]}>"),
        (52, f"<{passage[:50]}>"),
        (53, passage[100:150] + passage[:50]),
    ]
    rows += [
        (54, passage[:30]),
        (55, passage[30:60]),
        (56, generate_text(3, 20) * 3),
        (None, passage),
        (None, generate_text(4, 20)),
    ]
    rows += [
        (57, generate_text(4, 20)),
        (57, generate_text(4, 20)),
        (57, f"{generate_text(4, 20)} {passage}"),
    ]
    rows += [
        (-1, long_text[CHUNK_BYTES - 25 : CHUNK_BYTES + 25]),
        (60, long_text),
        (61, long_text[-70:]),
    ]
    assert run_repeat_removal(spark, rows) == to_sorted_tuples(
        reference_repeat_removal(rows)
    )


@pytest.mark.parametrize("width", [1, 5, 9, 13, 50])
def test_frequent_substrings_match_reference_with_small_buckets(
    spark, monkeypatch, width
):
    monkeypatch.setattr(buckets, "FAN_OUT", 5)
    rng = random.Random(width)
    passage = generate_text(0, 30)
    texts = [
        f"{generate_text(seed, 9)} {passage[rng.randrange(20) :]} {generate_text(-seed, 5)}"
        for seed in range(1, 300)
    ]
    texts += [
        "".join(rng.choices("ab", [20, 1], k=rng.randrange(200))) for _ in range(200)
    ] + [passage] * 200
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    assert run_repeat_removal(
        spark, rows, min_bytes=width, bucket_windows=2000
    ) == to_sorted_tuples(reference_repeat_removal(rows, width))


def test_removes_many_duplicate_spans_from_long_text(spark):
    line, n_lines = generate_text(0, 10), 100_000
    input_df = documents(
        spark, [(1, line), (2, "".join(f"{line}{i:06}" for i in range(n_lines)))]
    )
    kept_parts = (
        remove_repeated_bytes(input_df)
        .filter("doc_id = 2")
        .select("kept_parts")
        .first()[0]
    )
    assert kept_parts == [b"", *(b"%06d" % i for i in range(n_lines))]


@given(
    st.lists(st.sampled_from([0, 1, 255]), max_size=200).map(bytes), st.integers(1, 20)
)
def test_groups_equal_windows_in_sorted_order(data, width):
    data += data[:40]
    windows = [data[start : start + width] for start in range(len(data) - width + 1)]
    duplicate_indices, offsets = group_equal_windows(
        np.frombuffer(data, np.uint8), np.arange(len(windows)), width
    )
    assert [windows[i] for i in duplicate_indices] == sorted(
        window for window in windows if windows.count(window) > 1
    )
    assert [windows[duplicate_indices[offset]] for offset in offsets[:-1]] == sorted(
        {windows[i] for i in duplicate_indices}
    )


def test_deduplication_respects_utf8_character_boundaries(spark):
    passage = generate_text(1, 20)
    # The adjacent characters share trailing or leading UTF-8 bytes, so the match starts and ends mid-character.
    rows = [
        (1, f"é{passage}日"),
        (2, f"a ©{passage}旦 b"),
        (3, f"{passage}\n"),
        (4, None),
        (5, ""),
        (None, passage),
    ]
    input_df = documents(spark, rows)
    deduplicated_df = deduplicate_substrings(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert to_sorted_tuples(deduplicated_df) == to_sorted_tuples(
        documents(spark, [rows[0], (2, "a  b"), *rows[3:]])
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_substrings(documents(spark, [])).collect() == []
