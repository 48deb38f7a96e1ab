"""Test loads from uploads to gold, including crashes and reruns. All files, valid or malformed, are synthetic."""

import json
from datetime import date

import pytest

from civiclake.catalog import DEFAULT_CATALOG
from civiclake.operators.normalize import normalize
from civiclake.operators.sql import file_records_cte
from civiclake.plans import sql, unpack
from civiclake.plans.gold import read_gold
from civiclake.plans.inbox import json_file_records
from civiclake.schemas import UPLOADS_SCHEMA
from tests.helpers import (
    assert_matches_sql,
    make_df,
    collect_sorted_rows,
    run_sql,
    settings,
)

MONDAY = date(2026, 3, 2)
TUESDAY = date(2026, 3, 3)
LONG_ID = "x" * 51


def make_json_array(*ids):
    return json.dumps(
        [{"id": request_id, "city": "Kara", "type": "Eau"} for request_id in ids],
        indent=1,
    )


@pytest.fixture
def uploads(spark):
    rows = [
        (1, "app.1.json", MONDAY, make_json_array("old")),
        (2, "app.1.json", MONDAY, make_json_array("a", "a", None, LONG_ID)),
        (3, "app.1.json", MONDAY, None),
        (4, "app.2.jsonl", MONDAY, '{"id":"b"}\n{"id":'),
        (5, "desk.json", MONDAY, '[{"id":"lost"},'),
        (6, "app.1.json", TUESDAY, None),
        (7, "desk.json", TUESDAY, make_json_array("c")),
    ]
    return make_df(spark, rows, UPLOADS_SCHEMA)


def test_parsed_records_preserve_json_content(spark, data_dir):
    records_df = json_file_records(spark, data_dir)
    assert_matches_sql(records_df.drop("doc"), data_dir, sql.RECORD_KINDS)
    expected_records = run_sql(
        data_dir,
        f"WITH {file_records_cte('landing_files')} SELECT upload_id, record_no, doc FROM records",
    )
    for (*_, is_object, doc), (*_, expected) in zip(
        collect_sorted_rows(records_df),
        collect_sorted_rows(expected_records),
        strict=True,
    ):
        if doc != expected:
            assert json.loads(doc) in (
                json.loads(expected),
                None if is_object else expected,
            )


def test_unpacked_documents_match_stored_files(spark, data_dir):
    documents_df = unpack.bronze_unpack(spark, data_dir)
    assert_matches_sql(
        documents_df.drop("record_id", "doc"), data_dir, sql.UNPACKED_RECORD_POSITIONS
    )
    assert (
        documents_df.groupBy("record_id")
        .count()
        .filter("count > 1 OR record_id IS NULL")
        .isEmpty()
    )
    snapshot_query = f"SELECT * EXCLUDE (snapshot_name) FROM ({sql.SILVER_FILE_LOAD})"
    assert_matches_sql(
        normalize(documents_df, DEFAULT_CATALOG), data_dir, snapshot_query
    )


def test_record_ids_are_ordered_by_date_file_and_position_regardless_of_partitioning(
    spark, awkward_dir
):
    for n_partitions in ("3", "8"):
        with settings(
            spark,
            {
                "spark.sql.shuffle.partitions": n_partitions,
                "spark.sql.adaptive.enabled": "false",
            },
        ):
            documents_df = unpack.bronze_unpack(spark, awkward_dir).orderBy(
                "batch_date", "source_file", "record_no"
            )
            ids = [row.record_id for row in documents_df.collect()]
        assert ids == list(range(1, len(ids) + 1))
