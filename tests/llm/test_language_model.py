import json
import math
import random
import time
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from civiclake.llm import buckets, language_model, shared_files
from civiclake.llm.count_tables import CountTable, pack_counts
from civiclake.llm.language_model import (
    MANIFEST_FILE,
    MAX_PASSES,
    score_documents,
    train_language_model,
)
from civiclake.llm.queries import language_model_scores
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
)

BEGIN, END = "begin", "end"


def split_tokens(text):
    return [*(text or "").encode().lower().split(), END]


class ReferenceModel:
    """Reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.seen = Counter(token for text in texts for token in split_tokens(text))
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.counts = {}
        self.discounts = {}
        self.totals = Counter()
        self.set_aside = defaultdict(float)
        for n in range(order, 0, -1):
            self.discounts[n] = self.estimate(Counter(counts.values()))
            self.counts |= counts
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.set_aside[ngram[:-1]] += self.discounts[n][min(count, 3)]
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def estimate(n):
        if all(n[k] for k in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def ngrams(self, text):
        tokens = [BEGIN] * (self.order - 1) + split_tokens(text)
        return zip(*(tokens[offset:] for offset in range(self.order)))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.seen) + 1)
        context = ngram[:-1]
        count = self.counts.get(ngram, 0)
        lower_order_prob = self.probability(ngram[1:])
        if not self.totals[context]:
            return lower_order_prob
        discount = self.discounts[len(ngram)][min(count, 3)]
        return (
            count - discount + self.set_aside[context] * lower_order_prob
        ) / self.totals[context]

    def measures(self, text):
        tokens = split_tokens(text)
        total = self.seen.total()
        base_score = sum(
            math.log10((self.seen[token] + 1) / (total + len(self.seen) + 1))
            for token in tokens
        )
        score = sum(math.log10(self.probability(ngram)) for ngram in self.ngrams(text))
        return pytest.approx(
            (
                len(tokens),
                sum(token in self.seen for token in tokens),
                total,
                base_score,
                score,
            ),
            rel=1e-9,
        )


def measures(row):
    return row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score


def test_sample_scores_match_reference_model(spark, sample_dir, sample_texts):
    held_out_ids = {
        doc_id for doc_id in sample_texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    model = ReferenceModel(
        [text for doc_id, text in sample_texts.items() if doc_id not in held_out_ids],
        order=3,
    )
    rows = language_model_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample_texts)
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids
    assert [measures(row) for row in rows] == [
        model.measures(sample_texts[row.doc_id]) for row in rows
    ]
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_sharded_model_matches_reference_across_ngram_orders(
    spark, sample_texts, tmp_path, monkeypatch, order
):
    monkeypatch.setattr(buckets, "FAN_OUT", 4)
    texts = [
        *EDGE_CASE_TEXTS,
        *list(sample_texts.values())[:150],
        "begin end",
        "begin end",
    ]
    train_texts = texts[::2]
    train_language_model(
        documents(spark, enumerate(train_texts)),
        str(tmp_path),
        order,
        shard_text_bytes=10_000,
    )
    rows = (
        score_documents(documents(spark, enumerate(texts)), str(tmp_path))
        .orderBy("doc_id")
        .collect()
    )
    model = ReferenceModel(train_texts, order)
    assert [measures(row) for row in rows] == [model.measures(text) for text in texts]


def test_multi_pass_training_cleans_up_shuffle_files_and_writes_compact_model(
    spark, tmp_path
):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    rng = random.Random(0)
    vocabulary = [f"word{i}" for i in range(5000)]
    texts = [" ".join(rng.choices(vocabulary, k=2000)) for _ in range(100)]
    files_before = list_shuffle_files()
    train_language_model(
        documents(spark, enumerate(texts)), str(tmp_path), shard_text_bytes=100_000
    )
    # Spark removes shuffle files asynchronously.
    time.sleep(2)
    n_tokens = 2000 * len(texts)
    assert (
        sum(path.stat().st_size for path in list_shuffle_files() - files_before)
        < 10 * n_tokens
    )
    assert sum(path.stat().st_size for path in tmp_path.iterdir()) < 20 * n_tokens
    assert (
        len(json.loads((tmp_path / MANIFEST_FILE).read_text())[0]["files"])
        == MAX_PASSES
    )


@pytest.fixture
def shuffled(monkeypatch):
    """Capture the record count per shard for each shuffle during training."""
    shard_counts = []

    def spy_per_bucket(bucketed_df, *args):
        shard_counts.append(Counter())
        blocks = bucketed_df.filter("block IS NOT NULL").toArrow()
        for bucket, records in zip(
            blocks["bucket"].to_pylist(), buckets.deserialize_blocks(blocks["block"])
        ):
            shard_counts[-1][bucket] += len(records)
        return buckets.per_bucket(bucketed_df, *args)

    monkeypatch.setattr(language_model, "per_bucket", spy_per_bucket)
    monkeypatch.setattr(language_model, "count_buckets", lambda *_: 8)
    return shard_counts


def test_lower_order_ngrams_are_aggregated_without_another_full_shuffle(
    spark, tmp_path, shuffled
):
    rng = random.Random(0)
    vocabulary = [f"word{i}" for i in range(5000)]
    texts = [" ".join(rng.choices(vocabulary, k=200)) for _ in range(100)]
    train_language_model(documents(spark, enumerate(texts)), str(tmp_path))
    n_trigrams, n_bigrams, n_unigrams = (
        shard_counts.total() for shard_counts in shuffled
    )
    assert n_bigrams + n_unigrams < n_trigrams / 10


@pytest.mark.parametrize(
    "template", ["{} the {} the {}", "{} of the {} of the {}", "{}"]
)
def test_hot_keys_are_balanced_across_shards_and_counted_exactly(
    spark, tmp_path, shuffled, template
):
    rng = random.Random(0)
    texts = [template.format(*rng.choices(range(3000), k=3)) for _ in range(4000)]
    rows = [*enumerate(texts), (0, texts[0]), (0, None), (None, ""), (None, "the")]
    train_language_model(documents(spark, rows), str(tmp_path))
    assert max(shuffled[0].values()) < 2 * shuffled[0].total() / 8

    model, rows = ReferenceModel([text for _, text in rows], 3), [
        *rows[-300:],
        (1, "the unseen of the the"),
    ]
    scored_rows = score_documents(documents(spark, rows), str(tmp_path)).collect()
    assert [(row.doc_id, measures(row)) for row in scored_rows] == [
        (doc_id, model.measures(text)) for doc_id, text in rows
    ]


def test_trains_on_only_null_and_empty_texts(spark, tmp_path):
    train_language_model(documents(spark, [(1, None), (1, "")]), str(tmp_path))
    [row] = score_documents(documents(spark, [(1, "a")]), str(tmp_path)).collect()
    assert measures(row) == ReferenceModel([None, ""], 3).measures("a")


@pytest.mark.parametrize("n_keys", [1, 2, 300, 200_000])
@pytest.mark.parametrize("names", ["a", "ab", "abcd"])
def test_packed_hashes_and_counts_round_trip_losslessly(n_keys, names):
    rng = np.random.default_rng(0)
    keys = np.unique(rng.integers(0, 2**63, n_keys, np.uint64) * np.uint64(2))
    counts = {
        name: rng.choice([0, 1, 2, 3, 4, 15, 16, 254, 255, 256, 2**40], n_keys)
        for name in names
    }
    table = CountTable(pack_counts(keys, counts), names)
    hit_indices, actual_counts = table.find(
        np.concatenate([keys, keys[:-1] + np.uint64(1)])
    )
    assert hit_indices.tolist() == list(range(n_keys))
    assert all((actual_counts[name] == counts[name]).all() for name in names)


def test_unseen_trigrams_of_known_bigrams_score_lower(spark, tmp_path):
    seen_texts = ["cats chase mice", "dogs chase cars"]
    unseen_texts = ["cats chase cars", "dogs chase mice"]
    train_language_model(documents(spark, enumerate(seen_texts * 5)), str(tmp_path))
    rows = (
        score_documents(
            documents(spark, enumerate(seen_texts + unseen_texts)), str(tmp_path)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert min(row.score for row in rows[:2]) > max(row.score for row in rows[2:])


def test_reference_model_probabilities_sum_to_one(sample_texts):
    model = ReferenceModel(list(sample_texts.values())[:50], order=3)
    for context in [
        (BEGIN, BEGIN),
        (b"of", b"the"),
        (b"unseen", b"the"),
        (b"the", b"unseen"),
    ]:
        assert sum(
            model.probability((*context, token)) for token in [*model.seen, b"unseen"]
        ) == pytest.approx(1)


def test_trains_on_and_scores_all_edge_case_rows(spark, tmp_path):
    rows = make_edge_case_rows()
    train_language_model(documents(spark, rows), str(tmp_path))
    scored_rows = score_documents(documents(spark, rows), str(tmp_path)).collect()
    model = ReferenceModel([text for _, text in rows], 3)
    assert [(row.doc_id, measures(row)) for row in scored_rows] == [
        (doc_id, model.measures(text)) for doc_id, text in rows
    ]


def test_model_in_remote_storage_is_copied_to_executors(spark, tmp_path, monkeypatch):
    input_df = documents(spark, [(1, "a b a")])
    train_language_model(input_df, str(tmp_path))
    local_scores = to_sorted_tuples(score_documents(input_df, str(tmp_path)))
    monkeypatch.setattr(shared_files, "mounted_path", lambda _: None)
    assert to_sorted_tuples(score_documents(input_df, str(tmp_path))) == local_scores


def test_handles_empty_training_and_scoring_input(spark, tmp_path):
    train_language_model(documents(spark, []), str(tmp_path))
    assert to_sorted_tuples(
        score_documents(documents(spark, [(1, generate_text(0, 4))]), str(tmp_path))
    ) == [(1, 5, 0, 0, 0.0, 0.0, 1.0)]
    assert score_documents(documents(spark, []), str(tmp_path)).collect() == []
