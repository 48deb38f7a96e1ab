import random
import re

import pytest

from civiclake.llm.decontamination import drop_contaminated, find_contamination
from civiclake.llm.queries import benchmark_overlap
from civiclake.llm.sql import BENCHMARK_OVERLAP
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
    run_sql,
    to_sorted_tuples,
    with_conflicting_columns,
)


def benchmark(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(rows, items, is_match=list.__eq__):
    """Yield ``(doc_id, n_words, n_hit, item_ids)`` by checking every benchmark n-gram at every document position."""
    tokenized_items = [
        (item_id, split_words(text)) for item_id, text in items if split_words(text)
    ]
    ngrams = [
        (item_id, words[i : i + 10])
        for item_id, words in tokenized_items
        for i in range(max(len(words) - 9, 1))
    ]
    for doc_id, text in rows:
        words, matched_positions, matched_item_ids = split_words(text), set(), set()
        for item_id, ngram in ngrams:
            for start in range(len(words) - len(ngram) + 1):
                if is_match(ngram, words[start : start + len(ngram)]):
                    matched_positions.update(range(start, start + len(ngram)))
                    matched_item_ids.add(item_id)
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_item_ids - {None}
        )


def collect_contamination(spark, rows, items, **options):
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), **options
    )
    return to_sorted_tuples(result_df, "doc_id", "n_words", "n_hit", "item_ids")


def test_sample_matches_sql(spark, sample_dir):
    expected = run_sql(
        BENCHMARK_OVERLAP,
        **{name: read_rows(sample_dir, name) for name in ("documents", "benchmark")},
    )
    assert any(contaminated for *_, contaminated in expected)
    assert to_sorted_tuples(benchmark_overlap(spark, sample_dir)) == expected


def test_edge_case_rows_and_short_items_match_reference(spark):
    words = generate_text(7, 14).split()
    items = [
        (1, " ".join(words)),
        (2, " ".join(words[2:12])),
        (3, "ONE"),
        (4, "two, words!"),
        (5, "É é"),
        (5, "last"),
    ]
    items += [
        (6, None),
        (7, "?!"),
        (None, generate_text(2, 10)),
        (3, "one"),
        (8, generate_text(1, 11)),
    ]
    rows = [
        *make_edge_case_rows(),
        (200, "-".join(words[:10]).upper()),
        (201, " ".join(words[:9])),
        (202, " ".join(words[9:])),
    ]
    rows += [
        (203, f"{' '.join(words)} x {' '.join(words[4:])}"),
        (204, "é É"),
        (205, " ".join(reversed(words))),
    ]
    assert collect_contamination(spark, rows, items) == to_sorted_tuples(
        reference_contamination(rows, items)
    )


@pytest.mark.parametrize("min_containment", [1.0, 0.75, 0.5])
def test_finds_all_matches_with_small_vocabulary(spark, min_containment):
    def is_match(ngram, span):
        offsets = range(max(len(ngram) - 2, 1))
        return sum(
            ngram[i : i + 3] == span[i : i + 3] for i in offsets
        ) >= min_containment * len(offsets)

    rng = random.Random(3)
    rows = [
        (doc_id, " ".join(rng.choices("abc", [5, 3, 1], k=rng.randrange(60))))
        for doc_id in range(150)
    ]
    items = [
        (item_id, " ".join(rng.choices("abc", [5, 3, 1], k=rng.randrange(5, 16))))
        for item_id in range(25)
    ]
    assert collect_contamination(
        spark, rows, items, min_containment=min_containment
    ) == to_sorted_tuples(reference_contamination(rows, items, is_match))


def test_drops_only_contaminated_rows(spark):
    item = generate_text(0, 30)
    clean_rows = [
        (1, generate_text(1, 50)),
        (1, generate_text(1, 50)),
        (2, None),
        (None, generate_text(2, 50)),
    ]
    input_df = documents(
        spark,
        [
            *clean_rows,
            (1, item),
            (None, item),
            *((doc_id, f"a {item}") for doc_id in range(3, 1200)),
        ],
    )
    result_df = drop_contaminated(input_df, benchmark(spark, [(1, item)]))
    assert result_df.dtypes == input_df.dtypes and to_sorted_tuples(
        result_df
    ) == to_sorted_tuples(documents(spark, clean_rows))


def test_empty_tables(spark):
    assert collect_contamination(spark, [], [(1, "a b")]) == []
    assert collect_contamination(spark, [(1, "a b")], []) == [(1, 2, 0, [])]
