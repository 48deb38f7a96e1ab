"""Tests for the core operators, with thresholds lowered so small inputs exercise the large-scale code paths."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import desc, expr, lit, spark_partition_id

from civiclake.operators import components, skew
from civiclake.operators.numbering import number_rows
from civiclake.operators.percentiles import exact_percentiles
from civiclake.operators.runs import number_runs
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    make_df,
    physical_plan,
    collect_sorted_rows,
    settings,
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which one third of the rows have a null key."""
    return spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 1000) AS key"
    )


@pytest.fixture
def lookup(spark):
    return make_df(
        spark,
        [(None, -1), *((key, 2 * key) for key in range(500))],
        "key bigint, value bigint",
    )


def test_only_high_frequency_keys_are_hot(skewed):
    assert collect_sorted_rows(
        skewed.filter(skew.find_hot_keys(skewed, ["key"]).is_hot)
        .select("key")
        .distinct()
    ) == [(None,)]
    assert skew.find_hot_keys(skewed, ["id"]) is None


def test_large_cluster_detects_small_hot_keys_and_salts_by_row_count(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "shuffle_partitions", lambda _: 50_000)
    # A balanced task gets 100 rows. Key -1 has 40 times that, yet holds under 0.1% of all rows.
    df = spark.range(5_000_000).selectExpr(
        "CASE WHEN id < 4000 THEN -1 WHEN id < 404000 THEN -2 ELSE id END AS key"
    )
    n_salts = dict(
        collect_sorted_rows(
            spark.range(-2, 1)
            .toDF("key")
            .select("key", skew.find_hot_keys(df, ["key"]).n_shares)
        )
    )
    assert (
        n_salts[0] == 1
        and 2 * 40 <= n_salts[-1] <= 16 * 40
        and 2 * 4000 <= n_salts[-2] <= 16 * 4000
    )


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_hot_key_detection_handles_empty_partitions(spark, skewed, adaptive):
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": adaptive, "spark.sql.shuffle.partitions": "30"},
    ):
        assert skew.find_hot_keys(skewed.filter("id < 7000"), ["key"]) is not None
        assert skew.find_hot_keys(skewed.filter("id < 0"), ["key"]) is None


def test_small_lookup_table_is_broadcast(skewed, lookup):
    assert "BroadcastHashJoin" in physical_plan(
        skew.lookup_join(skewed, lookup, ["key"], ["id"])
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_join_matches_plain_join_without_broadcast(
    monkeypatch, skewed, lookup, how
):
    expected = skewed.join(
        lookup.toDF("other", "value"), expr("key <=> other"), how
    ).drop("other")
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 100)
    joined = skew.lookup_join(skewed, lookup, ["key"], ["id"], how)
    assert "Broadcast" not in physical_plan(joined)
    assert_same_rows(joined, expected)


@pytest.mark.parametrize("max_bytes", [100, 2**20])
def test_stored_lookup_table_is_sized_without_rematerializing(
    monkeypatch, skewed, lookup, max_bytes
):
    expected = skew.lookup_join(skewed, lookup, ["key"], ["id"])
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", max_bytes)
    monkeypatch.delattr(skew, "pin_and_measure")
    joined = skew.lookup_join(skewed, lookup, ["key"], ["id"], is_stored=True)
    assert ("Broadcast" in physical_plan(joined)) == (max_bytes > 100)
    assert_same_rows(joined, expected)


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed, lookup):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = skew.salted_join(skewed, lookup.hint("merge"), ["key"], ["id"], "left")
        partition_sizes = [
            row["count"]
            for row in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 6_000


def test_rows_are_numbered_in_sorted_order_across_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered = number_rows(spark.range(1000).orderBy(desc("id")), "n", after=2**40)
    assert_same_rows(numbered, [(value, 2**40 + 1000 - value) for value in range(1000)])


def test_row_numbering_handles_duplicates_and_empty_partitions(spark):
    df = (
        spark.range(0, 100, 1, 10)
        .filter("id BETWEEN 25 AND 44 OR id = 70")
        .select(lit("same"))
    )
    assert sorted(row.n for row in number_rows(df, "n").collect()) == list(range(1, 22))
    assert number_rows(df.limit(0), "n").isEmpty()


@pytest.mark.parametrize("mean_run", [1, 40, 3000])
def test_hot_key_runs_continue_across_range_buckets(spark, mean_run):
    rng = random.Random(mean_run)
    rows = []
    state = None
    for i in range(9000):
        if rng.random() < 1 / mean_run:
            state = rng.choice([None, "a", "b"])
        rows.append(
            (
                "hot" if rng.random() < 0.6 else f"k{rng.randrange(300)}",
                2**60 + i**2,
                state,
            )
        )
    expected = []
    for _, history in itertools.groupby(sorted(rows), key=lambda row: row[0]):
        previous = None
        for run_no, (_, run) in enumerate(
            itertools.groupby(history, key=lambda row: row[2]), start=1
        ):
            for row in run:
                expected.append((*row, run_no, previous))
                previous = {"status": row[2]}
    df = make_df(
        spark, rng.sample(rows, len(rows)), "key string, id bigint, status string"
    )
    assert skew.find_hot_keys(df, ["key"]) is not None
    assert_same_rows(number_runs(df, "key", "id", ["status"]), expected)


def test_unskewed_runs_are_numbered_and_aggregated_in_one_shuffle(spark):
    df = spark.range(5000).selectExpr("id", "id % 1000 AS key", "id % 3 AS state")
    run_lengths = number_runs(
        df, "key", "id", ["state"], lambda runs: runs.groupBy("key", "run_no").count()
    )
    assert physical_plan(run_lengths).count("Exchange") == 1


def test_percentiles_are_exact_for_groups_of_any_size(spark):
    rng = np.random.default_rng(1)
    groups = {
        "large": rng.lognormal(size=60_000),
        "ties": rng.integers(0, 3, 20_001).astype(float),
        "step": np.repeat([0.0, 1e9], 5_000),
        "one": np.array([4.0]),
        None: np.array([1.0, 2.0, 10.0, -3.0]),
    }
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values.tolist(), None]
    ]
    quantiles = {"least": 0.0, "median": 0.5, "p90": 0.9, "greatest": 1.0}
    result = exact_percentiles(
        make_df(spark, rows, "name string, x double").repartition(8),
        ["name"],
        "x",
        quantiles,
    )
    expected = [
        (name, *np.quantile(values, list(quantiles.values())).tolist())
        for name, values in groups.items()
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize("max_task_edges", [0, 300, components.MAX_TASK_EDGES])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, monkeypatch, max_task_edges
):
    rng = random.Random(2)
    edges = [(node, node + 1) for node in range(300)] + [
        (1000, leaf) for leaf in range(1001, 2200)
    ]
    edges += [(-1, -1), (1, 0)]
    edges += [
        (rng.randrange(5000, 5400), rng.randrange(5000, 5400)) for _ in range(200)
    ]
    monkeypatch.setattr(components, "MAX_TASK_EDGES", max_task_edges)
    members = defaultdict(list)
    for node, component in collect_sorted_rows(
        components.connected_components(make_df(spark, edges, "a bigint, b bigint"))
    ):
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, brute_force.find_connected_components(edges))
    )
    assert all(component in nodes for component, nodes in members.items())
