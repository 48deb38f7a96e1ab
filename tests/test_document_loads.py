"""Test loads from bronze, including crashes and reruns. All documents, valid or malformed, are synthetic."""

from datetime import date

import pytest

from civiclake.catalog import DEFAULT_CATALOG, Catalog
from civiclake.plans import backfill, silver, sql
from civiclake.schemas import BRONZE_SCHEMA
from civiclake.sources.tables import read_table
from civiclake.sources.versioned import VersionedRecord
from tests.helpers import (
    Stop,
    read_data_files,
    failing,
    make_df,
    collect_sorted_rows,
    run_sql,
)

DAYS = [date(2026, 2, day) for day in (1, 2, 3)]
TICKET_CATALOG = Catalog.from_entries({"request_id": ["ticket", "ref"]})


@pytest.fixture
def bronze(spark):
    rows = [
        (1, "done.json", DAYS[0], '{"id":"a"}'),
        (2, "mixed.json", DAYS[1], '{"id":"b","ticket":"B"}'),
        (3, "mixed.json", DAYS[1], '{"ticket":"C"}'),
        (4, "mixed.json", DAYS[2], '{"ref":"d"}'),
        (5, "bad.json", DAYS[2], '{"ticket":"E"'),
        (6, "bad.json", DAYS[2], '{"ticket":"F"}'),
    ]
    return make_df(spark, rows, BRONZE_SCHEMA)


@pytest.fixture
def paths(tmp_path):
    return str(tmp_path / "silver"), str(tmp_path / "quarantine")


def read_stored_ids(spark, paths):
    tables = silver.read_silver(spark, paths[0]), silver.read_quarantine(
        spark, paths[1]
    )
    return [sorted(row.record_id for row in table.collect()) for table in tables]


def read_request_ids(spark, path):
    return "".join(
        row.request_id
        for row in silver.read_silver(spark, path).orderBy("record_id").collect()
    )


def test_write_silver_overwrites_existing_table(bronze, paths):
    silver.write_silver(bronze, DEFAULT_CATALOG, paths[0])
    assert sorted(
        row.request_id
        for row in silver.write_silver(bronze, TICKET_CATALOG, paths[0]).collect()
    ) == list("BCFd")


def test_quarantine_rerun_leaves_no_duplicate_or_stale_rows(spark, bronze, paths):
    for catalog, expected in (
        (DEFAULT_CATALOG, [3, 5, 6]),
        (DEFAULT_CATALOG, [3, 5, 6]),
        (TICKET_CATALOG, [1, 5]),
    ):
        silver.quarantine_documents(bronze, catalog, paths[1])
        assert read_stored_ids(spark, paths)[1] == expected


def test_interrupted_replay_completes_on_retry(spark, bronze, paths):
    silver.split_documents(bronze, DEFAULT_CATALOG, *paths)
    with failing(silver, "replace_dates"), pytest.raises(Stop):
        silver.replay_quarantine(spark, TICKET_CATALOG, *paths)
    outcomes_df = silver.replay_quarantine(spark, TICKET_CATALOG, *paths).select(
        "record_id", "outcome", "request_id"
    )
    assert collect_sorted_rows(outcomes_df) == [
        (3, "released", "C"),
        (5, "malformed_json", None),
        (6, "released", "F"),
    ]
    assert read_stored_ids(spark, paths) == [[1, 2, 3, 4, 6], [5]]
    assert (
        silver.replay_quarantine(spark, TICKET_CATALOG, *paths)
        .filter("outcome = 'released'")
        .isEmpty()
    )


def test_backfill_resumes_without_reprocessing_completed_dates(spark, bronze, paths):
    backfill.backfill(bronze, DEFAULT_CATALOG, paths[0])
    assert read_request_ids(spark, paths[0]) == "abd"
    with failing(backfill, "replace_dates", on_calls=[3]), pytest.raises(Stop):
        backfill.backfill(bronze, TICKET_CATALOG, paths[0], dates_per_step=1)
    completed_partition_files = read_data_files(f"{paths[0]}/batch_date={DAYS[1]}")

    assert backfill.backfill(bronze, TICKET_CATALOG, paths[0]) == DAYS[2:]
    assert read_request_ids(spark, paths[0]) == "BCdF"
    assert (
        read_data_files(f"{paths[0]}/batch_date={DAYS[1]}") == completed_partition_files
    )
    assert backfill.backfill(bronze, TICKET_CATALOG, paths[0]) == []


def test_interrupted_date_range_backfill_can_be_rolled_back(spark, bronze, paths):
    backfill.backfill(bronze, DEFAULT_CATALOG, paths[0])
    with failing(VersionedRecord, "update", on_calls=[2]), pytest.raises(Stop):
        backfill.backfill(
            bronze, TICKET_CATALOG, paths[0], first_date=DAYS[1], last_date=DAYS[1]
        )
    assert read_request_ids(spark, paths[0]) == "aBCd"
    assert backfill.backfill(bronze, DEFAULT_CATALOG, paths[0]) == [DAYS[1]]
    assert read_request_ids(spark, paths[0]) == "abd"
