"""Streaming tests using shuffled input, multiple micro-batches, and restarts that replay a batch."""

import os
import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from civiclake.catalog import DEFAULT_CATALOG
from civiclake.plans import sql as batch_sql
from civiclake.plans.inbox import write_uploads_to_inbox
from civiclake.schemas import INPUT_TABLE_SCHEMAS, SERVED_SCHEMA
from civiclake.sources.partitioned import read_partitioned
from civiclake.sources.tables import read_table, stream_table
from civiclake.streaming import bursts, documents, ingest, served, sql
from civiclake.streaming.running import await_all
from tests.helpers import (
    make_arrow_table,
    assert_matches_sql,
    failing,
    collect_sorted_rows,
)


def delete_last_commit(root):
    """Delete each checkpoint's latest commit to simulate a crash just after the output was written."""
    for commits_dir in Path(root).glob("checkpoints/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def run_in_pieces(spark, awkward_dir, tmp_path):
    def run(table_name, start_stream, *args):
        arrow_table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        shuffled_indices = random.Random(5).sample(
            range(len(arrow_table)), len(arrow_table)
        )
        (tmp_path / f"{table_name}.parquet").mkdir()
        root = str(tmp_path / "out")
        for batch_index in range(3):
            pq.write_table(
                arrow_table.take(shuffled_indices[batch_index::3]),
                tmp_path / f"{table_name}.parquet" / f"{batch_index}.parquet",
            )
            await_all(
                start_stream(
                    stream_table(spark, str(tmp_path), table_name), *args, root
                )
            )
            if batch_index == 1:
                delete_last_commit(root)
        return root

    return run


def test_silver_and_quarantine(spark, awkward_dir, run_in_pieces):
    root = run_in_pieces("bronze_documents", documents.start_silver, DEFAULT_CATALOG)
    assert_matches_sql(
        documents.read_streamed_silver(spark, root).drop("source_file"),
        awkward_dir,
        sql.STREAM_SILVER,
    )
    assert_matches_sql(
        documents.read_streamed_quarantine(spark, root),
        awkward_dir,
        batch_sql.QUARANTINE_REJECTS,
    )


def test_gold_counts(spark, awkward_dir, run_in_pieces):
    root = run_in_pieces(
        "bronze_documents", documents.start_gold_counts, DEFAULT_CATALOG
    )
    assert_matches_sql(
        documents.open_gold_counts(spark, root).read(),
        awkward_dir,
        sql.STREAM_GOLD_COUNTS,
    )


def test_distinct_versions(spark, awkward_dir, run_in_pieces):
    root = run_in_pieces(
        "bronze_documents", documents.start_distinct_versions, DEFAULT_CATALOG
    )
    assert_matches_sql(
        documents.read_versions(spark, root), awkward_dir, sql.STREAM_DROP_REDELIVERIES
    )


def test_current_requests(spark, awkward_dir, run_in_pieces):
    root = run_in_pieces("served_requests", served.start_current_requests)
    assert_matches_sql(
        served.open_current_requests(spark, root).read(),
        awkward_dir,
        sql.STREAM_CURRENT_REQUESTS,
    )


def test_daily_counts_and_late_rows(spark, awkward_dir, run_in_pieces):
    root = run_in_pieces("served_requests", served.start_daily_counts)
    assert_matches_sql(
        served.open_daily_counts(spark, root).read(),
        awkward_dir,
        sql.STREAM_DAILY_COUNTS,
    )
    late_rows_sql = "SELECT * FROM served_requests WHERE ingested_at > request_timestamp + INTERVAL 7 DAYS"
    assert_matches_sql(
        read_partitioned(spark, f"{root}/late", SERVED_SCHEMA),
        awkward_dir,
        late_rows_sql,
    )


def test_reads_new_file_with_old_modification_time(spark, tmp_path):
    source_dir = tmp_path / "served_requests.parquet"
    root = str(tmp_path / "out")
    source_dir.mkdir()
    for batch_index, modified_at in enumerate(
        [datetime(2026, 1, 1), datetime(2025, 1, 1)]
    ):
        path = source_dir / f"{batch_index}.parquet"
        pq.write_table(
            make_arrow_table([{"id": batch_index, "request_id": "r"}], SERVED_SCHEMA),
            path,
        )
        os.utime(path, (modified_at.timestamp(), modified_at.timestamp()))
        await_all(
            served.start_current_requests(
                stream_table(spark, str(tmp_path), "served_requests"), root
            )
        )
    assert served.open_current_requests(spark, root).read().first().n_rows == 2


def test_bursts(spark, awkward_dir, run_in_pieces):
    root = run_in_pieces("silver_requests", bursts.start_bursts)
    assert_matches_sql(
        bursts.read_bursts(spark, root), awkward_dir, sql.STREAM_REPORT_BURSTS
    )


def test_late_report_merges_two_bursts(spark, tmp_path):
    source_dir = tmp_path / "silver_requests.parquet"
    root = str(tmp_path / "out")
    source_dir.mkdir()
    group_key = {"commune": "Kara", "neighborhood": "Centre", "category": "eau"}
    for batch_index, (hours, expected_sizes) in enumerate(
        [((0, 1, 13, 14), [(2,), (2,)]), ((7,), [(5,)])]
    ):
        rows = [
            group_key
            | {
                "request_id": f"r{hour}",
                "request_timestamp": datetime(2026, 1, 1, hour),
            }
            for hour in hours
        ]
        pq.write_table(
            make_arrow_table(rows, INPUT_TABLE_SCHEMAS["silver_requests"]),
            source_dir / f"{batch_index}.parquet",
        )
        await_all(
            bursts.start_bursts(
                stream_table(spark, str(tmp_path), "silver_requests"), root
            )
        )
        assert (
            collect_sorted_rows(bursts.read_bursts(spark, root).select("n_requests"))
            == expected_sizes
        )


def test_ingests_files_exactly_once_after_failure_between_layers(
    spark, awkward_dir, tmp_path
):
    uploads_df = read_table(spark, awkward_dir, "landing_files")
    inbox = str(tmp_path / "in")
    root = str(tmp_path / "out")
    write_uploads_to_inbox(uploads_df.filter("upload_id > 30"), inbox)
    with failing(ingest, "write_batch", on_calls=[3]), pytest.raises(
        StreamingQueryException
    ):
        await_all(ingest.start_file_ingest(spark, inbox, DEFAULT_CATALOG, root))
    write_uploads_to_inbox(uploads_df.filter("upload_id <= 30"), inbox)
    await_all(ingest.start_file_ingest(spark, inbox, DEFAULT_CATALOG, root))

    layer_dfs = {
        layer: ingest.read_layer(spark, root, layer) for layer in ingest.LAYER_SCHEMAS
    }
    assert_matches_sql(
        layer_dfs["audit"].drop("run_date", "ingested_at"),
        awkward_dir,
        sql.STREAM_FILE_INGEST,
    )
    audit_totals = (
        layer_dfs["audit"]
        .groupBy()
        .sum("read_rows", "rows_written", "bad_records")
        .first()
    )
    assert tuple(audit_totals) == tuple(
        layer_dfs[layer].count() for layer in ("bronze", "silver", "quarantine")
    )


def test_rereads_only_large_or_undecodable_files_and_splits_records_consistently(
    spark, tmp_path, monkeypatch
):
    # Synthetic data with intentionally malformed records and invalid bytes.
    jsonl_bytes = (
        b'\xef\xbb\xbf{"id": 1}\r\n \r\n\n{"id": 2}\r\r\n{"id":\r3}\n{"id": 4\r'
    )
    file_contents = {
        "a.jsonl": jsonl_bytes,
        "b.json": b'[{"id": 5}, 6]',
        "large.jsonl": jsonl_bytes * 9,
        "latin.jsonl": b"caf\xe9\n",
    }
    inbox = tmp_path / "in"
    root = str(tmp_path / "out")
    inbox.mkdir()
    for name, content in file_contents.items():
        (inbox / name).write_bytes(content)
    reread_paths = []
    original_read_records = ingest.read_records
    monkeypatch.setattr(ingest, "SMALL_FILE_BYTES", 100, raising=False)
    monkeypatch.setattr(
        ingest,
        "read_records",
        lambda spark, paths: reread_paths.extend(paths)
        or original_read_records(spark, paths),
    )
    ingest.watch_inbox(spark, str(inbox), DEFAULT_CATALOG, root)

    assert sorted(path.rpartition("/")[2] for path in reread_paths) == [
        "large.jsonl",
        "latin.jsonl",
    ]
    expected_df = original_read_records(spark, [str(inbox)]).selectExpr(
        "substring_index(path, '/', -1)", "record_no", "hex(doc)"
    )
    bronze_df = ingest.read_layer(spark, root, "bronze").selectExpr(
        "filename", "record_no", "hex(doc)"
    )
    assert collect_sorted_rows(bronze_df) == collect_sorted_rows(expected_df)


def test_scans_input_files_once_without_caching_content(spark, tmp_path, monkeypatch):
    inbox = tmp_path / "in"
    scan_counts = []
    cached_columns = []
    inbox.mkdir()
    # Synthetic test data.
    for name, content in {
        "a.json": b'[{"id": 1}]',
        "b.jsonl": b'{"id": 2}',
        "c.json": b"[]",
    }.items():
        (inbox / name).write_bytes(content)

    def count_scans(df, *_):
        plan_leaves = df._jdf.queryExecution().analyzed().collectLeaves()
        scan_counts.append(
            sum(
                "content" in plan_leaves.apply(index).schema().toDDL()
                for index in range(plan_leaves.size())
            )
        )

    original_cached = ingest.cached
    monkeypatch.setattr(
        ingest,
        "cached",
        lambda df: cached_columns.append(df.columns) or original_cached(df),
    )
    monkeypatch.setattr(ingest, "write_batch", count_scans)
    ingest.watch_inbox(spark, str(inbox), DEFAULT_CATALOG, str(tmp_path / "out"))
    assert scan_counts == [1] * len(ingest.LAYER_SCHEMAS)
    assert len(cached_columns) == 1 and "content" not in cached_columns[0]


@pytest.mark.parametrize("small_file_bytes", [0, 20, ingest.SMALL_FILE_BYTES])
def test_edge_case_files_produce_one_audit_entry_each_and_no_extra_records(
    spark, tmp_path, monkeypatch, small_file_bytes
):
    # Synthetic data with intentionally malformed records and invalid bytes. The filenames have no upload ID or run date.
    files = {
        "blank.jsonl": (b" \r\n" * 9, 0, 0),
        "empty.json": (b"[]", 0, 0),
        "twice.json": (b'[{"id": 1}, {"id": 1}, null, {"id": null}]', 2, 2),
        "array.jsonl": (b'[{"id": 1}, 2]', 0, 1),
        "torn.json": (b'[{"id": 1},\n{', 0, 1),
        "latin.jsonl": (b'\xe9\n{"id": 1}', 1, 1),
    }
    inbox = tmp_path / "in"
    root = str(tmp_path / "out")
    inbox.mkdir()
    for name, (content, *_) in files.items():
        (inbox / name).write_bytes(content)
    monkeypatch.setattr(ingest, "SMALL_FILE_BYTES", small_file_bytes)
    ingest.watch_inbox(spark, str(inbox), DEFAULT_CATALOG, root)

    expected_rows = [
        (None, name, None, n_valid + n_invalid, n_valid, n_invalid)
        for name, (_, n_valid, n_invalid) in files.items()
    ]
    assert collect_sorted_rows(
        ingest.read_layer(spark, root, "audit").drop("ingested_at")
    ) == collect_sorted_rows(expected_rows)
    assert [
        ingest.read_layer(spark, root, layer).count()
        for layer in ("bronze", "silver", "quarantine")
    ] == [8, 3, 5]
