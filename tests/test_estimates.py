"""Compare sketch-based estimates with exact results."""

import bisect

from civiclake.quality import sql as quality_sql
from civiclake.quality.deliveries import approx_overused_ids, find_overused_ids
from civiclake.quality.schema import approx_field_cardinality
from civiclake.reports import estimates, sql
from civiclake.sources.tables import read_table
from tests.helpers import collect_sorted_rows, run_sql


def assert_close_counts(estimated, exact, column):
    for actual, expected in zip(
        collect_sorted_rows(estimated), collect_sorted_rows(exact), strict=True
    ):
        assert (
            actual[:column] + actual[column + 1 :]
            == expected[:column] + expected[column + 1 :]
        )
        assert abs(actual[column] - expected[column]) <= max(2, 0.05 * expected[column])


def assert_heavy_hitters(heavy_hitters, exact_counts):
    total, heavy_hitters = sum(exact_counts.values()), collect_sorted_rows(
        heavy_hitters
    )
    assert {key for key, n in exact_counts.items() if n >= 0.002 * total} <= {
        key for key, *_ in heavy_hitters
    }
    for key, approx_rows, total_rows in heavy_hitters:
        assert (
            exact_counts[key] >= 0.001 * total
            and abs(approx_rows - exact_counts[key]) <= 0.001 * total
            and total_rows == total
        )


def test_distinct_requests(spark, data_dir):
    exact = run_sql(data_dir, sql.EXACT_DISTINCT_REQUESTS)
    assert_close_counts(
        estimates.approx_distinct_requests(spark, data_dir), exact, column=3
    )


def test_merges_sketches_from_separate_writes(spark, large_dir, tmp_path):
    for date_filter in (
        "ingested_at < TIMESTAMP_NTZ '2025-07-01'",
        "ingested_at >= TIMESTAMP_NTZ '2025-06-01'",
    ):
        estimates.store_request_summaries(
            read_table(spark, large_dir, "served_requests").filter(date_filter),
            str(tmp_path),
        )
    exact = run_sql(large_dir, sql.EXACT_DISTINCT_REQUESTS)
    assert_close_counts(
        estimates.estimate_distinct_requests(spark, str(tmp_path)), exact, column=3
    )


def test_field_cardinality(spark, data_dir):
    exact = run_sql(data_dir, quality_sql.EXACT_FIELD_CARDINALITY)
    assert_close_counts(approx_field_cardinality(spark, data_dir), exact, column=2)


def test_load_delay_quantiles(spark, data_dir):
    estimated = collect_sorted_rows(
        estimates.approx_load_delay_quantiles(spark, data_dir)
    )
    exact = collect_sorted_rows(run_sql(data_dir, sql.SORTED_LOAD_DELAYS))
    for (category, n, *quantiles), (expected_category, delays) in zip(
        estimated, exact, strict=True
    ):
        assert (category, n) == (
            expected_category,
            len(delays),
        ) and quantiles == sorted(quantiles)
        for probability, value in zip(estimates.DELAY_QUANTILES.values(), quantiles):
            ranks = range(
                bisect.bisect_left(delays, value) + 1,
                bisect.bisect_right(delays, value) + 1,
            )
            assert any(abs(rank - probability * n) <= 0.005 * n + 1 for rank in ranks)


def test_overused_ids(spark, data_dir):
    assert_heavy_hitters(
        approx_overused_ids(spark, data_dir),
        dict(collect_sorted_rows(run_sql(data_dir, quality_sql.ROWS_PER_ID))),
    )


def test_overused_ids_when_cardinality_exceeds_sketch_capacity(spark):
    request_id_expr = """CASE WHEN id % 500 = 0 THEN '' WHEN id % 1010 = 1 THEN 'rare' WHEN id < 1700 THEN 'early'
                   ELSE string(id) END"""
    ids_df = spark.range(800_000).selectExpr(f"{request_id_expr} AS request_id")
    exact = ids_df.groupBy("request_id").count().toArrow().to_pydict()
    assert_heavy_hitters(
        find_overused_ids(ids_df), dict(zip(exact["request_id"], exact["count"]))
    )
