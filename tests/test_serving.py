"""Tests for the serving table, database export, gold layer and lookups."""

import logging
import math
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from civiclake.plans import gold, sql
from civiclake.reports import backlog, lookups
from civiclake.schemas import SERVED_SCHEMA, SILVER_SCHEMA
from civiclake.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    read_data_files,
    make_df,
    physical_plan,
    collect_sorted_rows,
    run_sql,
)

MORNING = datetime(2026, 1, 1, 6)
EVENING = datetime(2026, 1, 1, 18)


def requests(spark, *rows):
    return make_df(spark, [{"request_id": "r", **row} for row in rows], SILVER_SCHEMA)


def assert_geometry_follows_coordinates(df):
    for latitude, longitude, geom in collect_sorted_rows(
        df.select("latitude", "longitude", "geom")
    ):
        if latitude is None or longitude is None:
            assert geom is None
        else:
            x, y = re.fullmatch(r"SRID=4326;POINT\((\S+) (\S+)\)", geom).groups()
            assert repr((float(x), float(y))) == repr((longitude, latitude))


def count_files_read(df):
    """Execute a single-scan query and return the number of files it read."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numFiles").value()


def publish(spark, tmp_path, communes):
    requests(spark, *({"commune": name} for name in communes)).write.mode(
        "overwrite"
    ).parquet(str(tmp_path / "silver"))
    gold.publish_gold(spark, str(tmp_path / "silver"), str(tmp_path / "gold"))
    return str(tmp_path / "gold")


def test_publish_gold_removes_stale_commune_partitions(spark, tmp_path):
    publish(spark, tmp_path, ["old"])
    path = publish(spark, tmp_path, [None, "", "007", "007"])
    assert_same_rows(
        gold.read_gold(spark, path), [(None, None, 1), ("", None, 1), ("007", None, 2)]
    )
    assert len(read_data_files(path)) == 3
    assert collect_sorted_rows(gold.read_commune(spark, path, None)) == [
        (None, None, 1)
    ]
    assert count_files_read(gold.read_commune(spark, path, "007")) == 1


def test_refresh_gold_rewrites_only_changed_commune_partitions(spark, tmp_path):
    path = publish(spark, tmp_path, ["same", "grown", "gone"])
    unchanged_files = read_data_files(f"{path}/commune_folder=same")
    snapshot = requests(
        spark, *({"commune": name} for name in ["same", "grown", "grown", "new"])
    )
    gold.refresh_gold(snapshot, path)
    assert collect_sorted_rows(gold.read_gold(spark, path)) == [
        ("grown", None, 2),
        ("new", None, 1),
        ("same", None, 1),
    ]
    assert read_data_files(f"{path}/commune_folder=same") == unchanged_files

    refreshed_files = read_data_files(path)
    assert gold.refresh_gold(snapshot, path).filter("commune_changed").isEmpty()
    assert read_data_files(path) == refreshed_files


def test_lookups_prune_partitions(spark, sample_dir):
    for result in (
        lookups.lookup_time_range(spark, sample_dir),
        lookups.lookup_bbox(spark, sample_dir),
    ):
        assert count_files_read(result) <= 2 < len(result.inputFiles())


def test_all_label_lookups_share_one_filtered_scan(spark, sample_dir):
    plan = physical_plan(lookups.lookup_labels(spark, sample_dir))
    assert plan.count("FileScan") == 1 and "PushedFilters: [Or(In(status" in plan


def test_backlog_history_includes_commune_superseded_within_one_load(spark):
    request = {"request_id": "r", "status": "open", "ingested_at": MORNING}
    served = make_df(
        spark,
        [request | {"id": 1, "commune": "A"}, request | {"id": 2, "commune": "B"}],
        SERVED_SCHEMA,
    )
    assert collect_sorted_rows(backlog.compute_backlog_history(served)) == [
        ("A", MORNING.date(), 0, 0),
        ("B", MORNING.date(), 1, 1),
    ]


@pytest.mark.parametrize("centre", [(89.9999, -100.0), (-16.8, -179.9999), (0.0, 0.0)])
def test_radius_filter_handles_pole_and_antimeridian(spark, awkward_dir, centre):
    def to_unit_vector(latitude, longitude):
        lat_rad = math.radians(latitude)
        lon_rad = math.radians(longitude)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    served = read_table(spark, awkward_dir, "served_requests")
    valid = served.filter("abs(latitude) <= 90 AND abs(longitude) <= 180").select(
        "id", "latitude", "longitude"
    )
    expected = [
        (row_id,)
        for row_id, *coords in collect_sorted_rows(valid)
        if math.dist(to_unit_vector(*coords), to_unit_vector(*centre)) * 6371000 <= 60
    ]
    assert expected
    assert_same_rows(
        lookups.filter_by_radius(served, *centre, 60).select("id"), expected
    )
