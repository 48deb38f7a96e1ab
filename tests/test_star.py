"""Tests for the fact and dimension tables of the dashboard star schema."""

from datetime import datetime

import pytest

from civiclake.plans import sql, star
from civiclake.schemas import SERVED_SCHEMA
from tests.helpers import (
    assert_matches_sql,
    read_data_files,
    make_df,
    collect_sorted_rows,
)


def test_incremental_refresh_matches_full_build(spark, data_dir):
    model = star.dashboard_star_schema(spark, data_dir)
    assert_matches_sql(
        model.drop("place_key", "service_key"), data_dir, sql.REQUEST_LIFE_CYCLES
    )
    for dimension in star.DIMENSIONS:
        members = collect_sorted_rows(
            model.select(dimension.key, *dimension.columns).distinct()
        )
        assert (
            len(members)
            == len({member[0] for member in members})
            == len({member[1:] for member in members})
        )


def test_refresh_preserves_surrogate_keys_and_writes_only_changed_facts(
    spark, tmp_path
):
    states = [
        ("a", "Kara", "closed"),
        ("b", None, "open"),
        ("a", "Kara", None),
        ("a", "", "rouvert"),
    ]
    rows = [
        dict(zip(("id", "request_id", "commune", "status"), (n, *state)))
        for n, state in enumerate(states)
    ]
    served = make_df(
        spark,
        [row | {"ingested_at": datetime(2025, 1, 1)} for row in rows],
        SERVED_SCHEMA,
    )
    root = str(tmp_path)
    place_dim = star.DIMENSIONS[0]
    star.refresh_star_schema(served.filter("id < 2"), root)
    star.refresh_star_schema(served, root)
    assert collect_sorted_rows(place_dim.open(spark, root).read()) == [
        (1, None, None),
        (2, "Kara", None),
        (3, "", None),
    ]
    facts = star.open_fact_table(spark, root).read()
    assert collect_sorted_rows(
        facts.select("request_id", "place_key", "n_reopenings")
    ) == [("a", 3, 1), ("b", 1, 0)]
    assert spark.read.parquet(f"{root}/facts/rows-*").count() == 3

    files_before = read_data_files(root)
    star.refresh_star_schema(served, root)
    assert read_data_files(root) == files_before

    place_dim.open(spark, root).append(place_dim.open(spark, root).read())
    with pytest.raises(ValueError, match="exactly one place"):
        star.validate_foreign_keys(facts, root)
