import random
import re
import string
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from civiclake.llm.queries import simhash_groups
from civiclake.llm.simhash import (
    find_similar_fingerprints,
    drop_near_duplicates,
    group_near_duplicates,
)
from civiclake.operators import skew
from tests.helpers import physical_plan
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
)

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_CASE))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_groups(rows):
    """Compare all pairs and return ``(doc_id, fingerprint, minimum ID in the connected component)`` per row."""
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3 and groups[
            a
        ] is not groups[b]:
            groups[a] |= groups[b]
            for member in groups[b]:
                groups[member] = groups[a]
    component_ids = (
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    )
    return [
        (doc_id, fingerprint, component_id)
        for (doc_id, _), fingerprint, component_id in zip(
            rows, fingerprints, component_ids
        )
    ]


def test_sample_matches_all_pairs_reference(spark, sample_dir, sample_texts):
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_groups(
            list(sample_texts.items())
        )
    ]
    assert to_sorted_tuples(simhash_groups(spark, sample_dir)) == to_sorted_tuples(
        expected
    )


def test_groups_edge_case_rows_and_transitive_near_duplicates(spark):
    words = generate_text(9, 600).split()
    rows = make_edge_case_rows()
    for step in range(150):
        words[4 * step] = f"edit{step}"
        rows.append((1000 - step, " ".join(words)))
    actual = to_sorted_tuples(
        group_near_duplicates(documents(spark, rows)),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert to_sorted_tuples(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    ) == to_sorted_tuples(reference_groups(rows))
    assert (
        len({fingerprint for _, fingerprint, _ in actual})
        > len({component_id for *_, component_id in actual}) + 50
    )


@pytest.mark.parametrize(
    ("max_distance", "segments"), [(3, 2), (3, 4), (5, 2), (4, 3), (1, 1), (0, 2)]
)
def test_finds_each_pair_within_hamming_distance_exactly_once(
    spark, max_distance, segments
):
    rng = random.Random(1)
    base_fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(5))]
    flippable_bits = [0, 1, 15, 16, 21, 31, 32, 42, 47, 48, 62, 63]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(flippable_bits, rng.randrange(6)))
        for _ in range(800)
    )
    fingerprints = {rng.choice(base_fingerprints) ^ mask for mask in flip_masks}
    signed_df = spark.createDataFrame(
        [((fingerprint + 2**63) % 2**64 - 2**63,) for fingerprint in fingerprints],
        "fingerprint long",
    )
    actual = [
        sorted((a % 2**64, b % 2**64))
        for a, b in find_similar_fingerprints(
            signed_df, max_distance, segments
        ).collect()
    ]
    pairs = combinations(sorted(fingerprints), 2)
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (a, b) for a, b in pairs if (a ^ b).bit_count() <= max_distance
    )


def test_similarity_search_avoids_broadcast_joins(spark):
    pairs_df = find_similar_fingerprints(
        spark.range(1000).selectExpr("xxhash64(id) AS fingerprint").distinct()
    )
    assert pairs_df.collect() == []
    assert "Broadcast" not in physical_plan(pairs_df)


def test_unique_documents_are_not_broadcast(spark, monkeypatch):
    broadcast_row_counts = []
    original_broadcast = skew.F.broadcast
    monkeypatch.setattr(
        skew.F,
        "broadcast",
        lambda df: broadcast_row_counts.append(df.count()) or original_broadcast(df),
    )
    groups_df = group_near_duplicates(
        documents(
            spark, [(doc_id, generate_text(doc_id % 99, 60)) for doc_id in range(100)]
        )
    )
    assert to_sorted_tuples(groups_df, "doc_id", "component_id") == to_sorted_tuples(
        (doc_id, doc_id % 99) for doc_id in range(100)
    )
    assert max(broadcast_row_counts) == 1


def test_keeps_one_document_per_duplicate_group(spark):
    text = generate_text(1, 2000)
    other_text = generate_text(2, 100)
    rows = [(doc_id, text) for doc_id in range(10, 1500)] + [
        (7, f"{text} more"),
        (7, f"{text} more"),
        (None, text),
    ]
    rows += [(7, other_text), (2, None), (3, ""), (None, EDGE_CASE_TEXTS[6])]
    input_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert to_sorted_tuples(deduplicated_df) == to_sorted_tuples(
        documents(
            spark,
            [
                (7, f"{text} more"),
                (7, other_text),
                (2, None),
                (None, EDGE_CASE_TEXTS[6]),
            ],
        )
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
