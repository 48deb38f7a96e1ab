"""Tests for hot-spot incidents, learned labels and cross-system record linkage. All reports are synthetic."""

import json
import math
import random
import unicodedata
from datetime import date

import pytest
from pyspark.sql.functions import col, dayofmonth, lit, replace, when

from civiclake.catalog import DEFAULT_CATALOG
from civiclake.matching import cross_source, names, sql
from civiclake.operators import skew
from civiclake.operators.sql import normalization_ctes
from civiclake.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from civiclake.sources.tables import read_table
from tests.helpers import make_df, collect_sorted_rows, run_sql

DEGREES_PER_METRE = 1 / 111_195


def test_typos_cluster_transitively_within_commune_only(spark):
    spellings = [
        "Tokoin",
        "Tokoin",
        " tokoin",
        "Tokon",
        "Takon",
        "Otkoin",
        "x" * 3000,
        "x" * 2999 + "y",
    ]
    rows = [{"commune": "A", "neighborhood": name} for name in spellings] + [
        {"commune": "B", "neighborhood": "Takon"}
    ]
    canonical = {
        row[:2]: row[3]
        for row in collect_sorted_rows(
            names.cluster_typos(make_df(spark, rows, SILVER_SCHEMA))
        )
    }
    assert [canonical["A", name] for name in spellings] == ["Tokoin"] * 5 + [
        "Otkoin"
    ] + ["x" * 3000] * 2
    assert canonical["B", "Takon"] == "Takon"


def test_links_report_to_latest_match_from_another_system(spark):
    def make_report(request_id, system, hour, city="Kara", text=None):
        fields = {
            "id": request_id,
            system: "eau",
            "city": city,
            "district": "Bè",
            "date": hour * 3600,
        }
        return json.dumps({**fields, "description": text})

    docs = [
        make_report("first", "type", 46, text="Pipe burst by the school"),
        make_report("same system", "type", 47, text="pipe burst, by the school!"),
        make_report(
            "match", "service", 49, city=" KARA", text="PIPE BURST BY THE SCHOOL"
        ),
        make_report(
            "match", "service", 49, city=" KARA", text="PIPE BURST BY THE SCHOOL"
        ),
        make_report("unlike", "service", 49, text="No pressure"),
        make_report("elsewhere", "service", 49, city="Aného"),
        make_report("too late", "category", 98),
        None,
    ]
    bronze = make_df(
        spark,
        [(n, "f", date(2026, 2, 1 + 3 * n), doc) for n, doc in enumerate(docs)],
        BRONZE_SCHEMA,
    )
    links = cross_source.link_across_systems(bronze, DEFAULT_CATALOG, min_probability=0)
    similar, dissimilar = collect_sorted_rows(links)
    assert similar[:6] == (2, "match", 1, "same system", 2.0, 1.0)
    assert dissimilar[:6] == (4, "unlike", 1, "same system", 2.0, 0.0)
    assert 0 < dissimilar[6] < similar[6] < 1


def test_links_and_groups_reports_despite_unrelated_reports_and_typos(spark):
    shared_text = "Pipe burst by the school"
    reports = [
        ("first", "type", "Tokoin", shared_text),
        ("unrelated", "type", "Tokoin", "No pressure"),
        ("misspelt", "service", "Tokon", shared_text),
        ("unplaced", "category", None, shared_text),
        ("across town", "type", "Hanoukopé", "Meter leaks"),
    ]
    docs = [
        {
            "id": request_id,
            system: "eau",
            "city": "Kara",
            "district": district,
            "date": n * 3600,
            "description": text,
        }
        for n, (request_id, system, district, text) in enumerate(reports, start=1)
    ]
    bronze = make_df(
        spark,
        [(n, "f", date(2026, 2, 1), json.dumps(doc)) for n, doc in enumerate(docs)],
        BRONZE_SCHEMA,
    )
    groups = cross_source.group_links(
        cross_source.link_across_systems(bronze, DEFAULT_CATALOG)
    )
    assert collect_sorted_rows(
        groups.select("request_id", "matched_request_id", "group_id", "group_size")
    ) == [
        ("misspelt", "first", 0, 3),
        ("unplaced", "misspelt", 0, 3),
    ]


@pytest.mark.parametrize(("n_reports", "min_recall"), [(10, 1.0), (500, 0.99)])
def test_near_duplicates_with_same_timestamp_link_to_originals(
    spark, n_reports, min_recall
):
    rng = random.Random(0)
    vocabulary = [f"word{i}" for i in range(300)]
    texts = [
        ["water", "leak", *rng.sample(vocabulary, 8)] for _ in range(2 * n_reports)
    ]
    # Half of the second system's reports are near-duplicates with one word changed; the rest are unrelated.
    reports = [("type", text) for text in texts[:n_reports]] + [
        ("service", [*text[:-1], "again"]) for text in texts
    ]
    base = {"city": "Kara", "district": "Bè", "date": "2026-02-01"}
    docs = [
        {"id": n, system: "eau", "description": " ".join(text), **base}
        for n, (system, text) in enumerate(reports)
    ]
    bronze = make_df(
        spark,
        [(n, "f", date(2026, 2, 1), json.dumps(doc)) for n, doc in enumerate(docs)],
        BRONZE_SCHEMA,
    )
    links = collect_sorted_rows(
        cross_source.link_across_systems(bronze, DEFAULT_CATALOG).select(
            "record_id", "matched_record_id"
        )
    )
    n_correct = sum(
        duplicate_id == original_id + n_reports for duplicate_id, original_id in links
    )
    assert n_correct >= min_recall * n_reports and n_correct >= 0.99 * len(links)


def make_same_day_reports(spark, reports):
    """Build bronze rows from (request id, system, description) tuples with one neighborhood and date, and no time."""
    base = {"city": "Kara", "district": "Bè", "date": "2026-02-01"}
    docs = [
        {"id": request_id, system: "eau", "description": text, **base}
        for request_id, system, text in reports
    ]
    return make_df(
        spark,
        [(n, "f", date(2026, 2, 1), json.dumps(doc)) for n, doc in enumerate(docs)],
        BRONZE_SCHEMA,
    )


@pytest.mark.parametrize("at_scale", [False, True])
def test_reworded_duplicates_link_to_correct_same_day_originals(
    spark, monkeypatch, at_scale
):
    if at_scale:
        monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(skew, "MIN_HOT_ROWS", 5)
    originals = [
        (f"a{n}", "type", f"pipe burst outside landmark{n} since this morning")
        for n in range(30)
    ]
    duplicates = [
        (f"b{n}", "service", f"street flooded near landmark{n} please send someone")
        for n in range(30)
    ]
    bronze = make_same_day_reports(spark, originals + duplicates)
    links = cross_source.link_across_systems(bronze, DEFAULT_CATALOG, min_probability=0)
    assert dict(
        collect_sorted_rows(links.select("request_id", "matched_request_id"))
    ) == {f"b{n}": f"a{n}" for n in range(30)}


def test_links_report_when_first_tied_candidate_has_same_request_id(spark):
    keys = [
        ("x", "type"),
        ("y", "type"),
        ("z", "type"),
        ("x", "service"),
        ("w", "service"),
    ]
    bronze = make_same_day_reports(
        spark, [(*key, "Pipe burst by the school") for key in keys]
    )
    links = cross_source.link_across_systems(bronze, DEFAULT_CATALOG)
    assert collect_sorted_rows(links.select("record_id", "matched_record_id")) == [
        (3, 1),
        (4, 0),
    ]


def test_min_probability_prunes_pairs_before_scoring_without_losing_links(
    spark, monkeypatch
):
    scored_dfs = []
    with_probability = cross_source.with_probability
    monkeypatch.setattr(
        cross_source,
        "with_probability",
        lambda df, *model: scored_dfs.append(df) or with_probability(df, *model),
    )
    # One commune and day: 80 incidents reported by both systems at nearly the same coordinates, and 20 by only one.
    base = {
        "city": "Kara",
        "date": "2026-02-01",
        "description": "Pipe burst by the school",
    }
    docs = [
        {
            "id": f"{system}{n}",
            system: "eau",
            "district": f"zone{n}",
            "geo": f"{6 + n / 100:.2f},{longitude}",
            **base,
        }
        for system, n_reports, longitude in [
            ("type", 80, 1.2),
            ("service", 100, 1.2001),
        ]
        for n in range(n_reports)
    ]
    bronze = make_df(
        spark,
        [(n, "f", date(2026, 2, 1), json.dumps(doc)) for n, doc in enumerate(docs)],
        BRONZE_SCHEMA,
    )
    all_links, likely_links = (
        collect_sorted_rows(
            cross_source.link_across_systems(bronze, DEFAULT_CATALOG, threshold)
        )
        for threshold in (0, 0.6)
    )
    assert likely_links and likely_links == [
        link for link in all_links if link[-1] >= 0.6
    ]
    assert scored_dfs[1].count() < scored_dfs[0].count() / 2


def test_link_precision_against_held_out_coordinates(spark, large_dir):
    query = f"WITH {normalization_ctes()} SELECT record_id, latitude, longitude FROM silver WHERE latitude + longitude > 0"
    coords_by_id = {
        record_id: coords
        for record_id, *coords in collect_sorted_rows(run_sql(large_dir, query))
    }
    documents = read_table(spark, large_dir, "bronze_documents")
    outcomes = []
    for fold in (0, 1):
        # Two-fold cross-validation: evaluate links in one half of the month while the model trains on the other.
        is_held_out = (dayofmonth("batch_date") > 14).cast("int") == fold
        held_out_ids = {
            record_id
            for (record_id,) in collect_sorted_rows(
                documents.filter(is_held_out).select("record_id")
            )
        } & set(coords_by_id)
        masked_doc = when(
            is_held_out, replace("doc", lit('"geo"'), lit('"hidden"'))
        ).otherwise(col("doc"))
        links = cross_source.link_across_systems(
            documents.withColumn("doc", masked_doc), DEFAULT_CATALOG
        )
        for record_id, _, matched_id, *_, probability in collect_sorted_rows(links):
            if record_id in held_out_ids and matched_id in held_out_ids:
                outcomes.append(
                    (
                        probability,
                        math.dist(coords_by_id[record_id], coords_by_id[matched_id])
                        < 100 * DEGREES_PER_METRE,
                    )
                )
    likely_outcomes = [
        is_close for probability, is_close in outcomes if probability >= 0.5
    ]
    assert (
        len(likely_outcomes) >= 100
        and sum(likely_outcomes) / len(likely_outcomes) >= 0.7
    )
    assert sum(is_close for _, is_close in outcomes) / len(outcomes) >= 0.5
