import numpy as np
import pytest

from civiclake.llm.quality import (
    QualityRule,
    drop_low_quality,
    evaluate_quality,
    fit_thresholds,
    compute_quality_metrics,
    sketch_ratios,
)
from civiclake.llm.queries import quality_results
from civiclake.llm.sql import BASE_QUALITY_MEASURES
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
    run_sql,
    to_sorted_tuples,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def generate_text_with_markup(seed):
    return generate_text(seed, 80).replace(" ", "* ")


def test_sample_results_match_reference_sql_and_labels(spark, sample_dir):
    result_df = quality_results(spark, sample_dir)
    assert to_sorted_tuples(result_df, *BASE_COLUMNS) == run_sql(
        BASE_QUALITY_MEASURES, documents=read_rows(sample_dir, "documents")
    )

    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
    base_passed_rows = result_df.where("NOT base_failed").collect()
    low_quality_kept, high_quality_kept = (
        [row.kept for row in base_passed_rows if labels.get(row.doc_id) == label]
        for label in (0, 1)
    )
    assert sum(high_quality_kept) >= 0.95 * len(high_quality_kept) and sum(
        low_quality_kept
    ) <= 0.4 * len(low_quality_kept)


def test_edge_case_metrics_match_reference_sql(spark):
    repetitive_texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "a b c\na b c\n \n \na b c\r\n",
        "ab c d a bc d",
        "# <é> |" * 30,
    ]
    input_df = documents(
        spark,
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *repetitive_texts,
                generate_text(0, 100_000, vocabulary=60),
            ]
        ),
    )
    texts_df = input_df.select("doc_id", "text")
    assert to_sorted_tuples(
        compute_quality_metrics(input_df), *BASE_COLUMNS
    ) == run_sql(BASE_QUALITY_MEASURES, documents=texts_df)


def test_thresholds_adapt_to_source_and_language(spark):
    rows = [(seed, generate_text(seed, 80), "en", "news") for seed in range(300)]
    rows += [
        (seed, generate_text_with_markup(seed), "en", "wiki")
        for seed in range(300, 360)
    ]
    rows += [
        (seed, generate_text_with_markup(seed), None, None) for seed in range(360, 420)
    ]
    rows += [(seed, generate_text(seed, 80), "de", "news") for seed in range(420, 600)]
    rows += [
        (-1, generate_text_with_markup(1), "en", "news"),
        (-2, generate_text_with_markup(2), "en", "rare"),
        (-3, generate_text_with_markup(3), None, "rare"),
    ]
    rows += [
        (-4, generate_text_with_markup(4), "rare", "wiki"),
        (-5, generate_text(5, 80).upper(), "en", "wiki"),
    ]
    rejected_df = evaluate_quality(documents(spark, rows)).where("NOT kept")
    reasons = dict(to_sorted_tuples(rejected_df, "doc_id", "broken_rules"))
    assert reasons == {
        -1: ["symbols"],
        -2: ["symbols"],
        -4: ["symbols"],
        -5: ["capitals"],
    }


def test_merged_sketches_give_same_quartiles_as_full_sketch(spark):
    values = np.random.default_rng(0).lognormal(size=4000)
    values_df = spark.createDataFrame(
        enumerate(values.tolist()), "number long, value double"
    )
    metrics_df = values_df.selectExpr(
        "*", "1 AS one", "false AS base_failed", "'en' AS lang", "'web' AS source"
    )
    rules = [QualityRule("size", "value", "one", min_spread=0, has_lower_limit=True)]
    sketches = [
        sketch_ratios(metrics_df.where(predicate), rules)
        for predicate in ("true", "number < 900", "number >= 900")
    ]
    [full], [merged] = (
        fit_thresholds(sketch_df, rules, fence=0).collect()
        for sketch_df in (sketches[0], sketches[1].union(sketches[2]))
    )
    assert merged == full and tuple(full.limits.size) == pytest.approx(
        np.quantile(values, [0.25, 0.75]), rel=0.011
    )


def test_heavy_duplication_does_not_reject_other_documents(spark):
    rows = [
        (doc_id, generate_text(doc_id if doc_id < 50 else 0, 80))
        for doc_id in range(1000)
    ]
    assert drop_low_quality(documents(spark, rows)).count() == len(rows)


def test_edge_case_rows_are_filtered_independently(spark):
    rows = [
        *make_edge_case_rows(),
        (100, "too short"),
        (101, generate_text(0, 49)),
        (102, generate_text(0, 50)),
    ]
    input_df = documents(spark, rows)
    filtered_df = drop_low_quality(input_df)
    assert filtered_df.dtypes == input_df.dtypes
    assert to_sorted_tuples(filtered_df) == to_sorted_tuples(
        documents(spark, [row for row in rows if len((row[1] or "").split()) >= 50])
    )


def test_physical_plans_contain_no_python_udfs(spark, sample_dir):
    input_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    for result_df in (
        compute_quality_metrics(input_df),
        evaluate_quality(input_df),
        drop_low_quality(input_df),
    ):
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))


def test_empty_input_returns_no_rows(spark):
    assert drop_low_quality(documents(spark, [])).collect() == []
