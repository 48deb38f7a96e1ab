"""Tests for file and table storage. All file contents, including corrupt ones, are synthetic."""

import re
from itertools import product
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from civiclake.functions.text import to_partition_name
from civiclake.schemas import BRONZE_SCHEMA
from civiclake.session import object_store_settings
from civiclake.sources import keyed, tables
from civiclake.sources.batches import read_batches, write_batch
from civiclake.sources.partitioned import read_partitioned, overwrite_partitions
from civiclake.sources.scratch import make_scratch_dir, get_scratch_root
from civiclake.sources.versioned import VersionedRecord, VersionedTable
from tests.awkward import COMMUNES
from tests.helpers import (
    Stop,
    make_arrow_table,
    read_data_files,
    failing,
    make_df,
    physical_plan,
    collect_sorted_rows,
    settings,
)


def test_partition_names_are_unique_and_path_safe(spark):
    df = make_df(
        spark,
        [(value,) for value in [*COMMUNES, "kara", "Kara", "~null"]],
        "value string",
    )
    names = [
        name
        for (name,) in collect_sorted_rows(df.select(to_partition_name(col("value"))))
    ]
    assert len({name.lower() for name in names}) == len(names)
    assert "kara" in names and all(
        len(name) < 100 and name.isascii() and "/" not in name for name in names
    )


@pytest.mark.parametrize(
    ("row_group_size", "is_shuffled"), [(20_000, True), (100, False)]
)
def test_read_bronze_repartitions_only_when_scan_is_skewed(
    spark, tmp_path, monkeypatch, row_group_size, is_shuffled
):
    if spark.sparkContext.defaultParallelism <= 2:
        pytest.skip("with two cores, one task already uses half of them")
    rows = [{"record_id": i, "doc": f'{{"id":{i**9}}}'} for i in range(20_000)]
    pq.write_table(
        make_arrow_table(rows, BRONZE_SCHEMA),
        tmp_path / "bronze_documents.parquet",
        row_group_size=row_group_size,
    )
    monkeypatch.setattr(tables, "MIN_SCAN_TASK_BYTES", 1)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        assert (
            "Exchange" in physical_plan(tables.read_bronze(spark, str(tmp_path)))
        ) == is_shuffled


def test_micro_batch_write_is_idempotent_and_detects_lost_checkpoint(spark, tmp_path):
    for batch_id in (0, 1, 1):
        write_batch(spark.range(batch_id, batch_id + 1), str(tmp_path), batch_id)
    assert collect_sorted_rows(read_batches(spark, str(tmp_path), "id bigint")) == [
        (0,),
        (1,),
    ]
    with pytest.raises(RuntimeError, match="is past batch 0"):
        write_batch(spark.range(1), str(tmp_path), 0)


def test_failed_write_leaves_versioned_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    assert table.read().isEmpty()
    table.append(spark.range(2), "first")
    for write in (table.append, table.replace):
        with failing(VersionedRecord, "update"), pytest.raises(Stop):
            write(spark.range(5, 9))
    reopened = VersionedTable(spark, str(tmp_path), "id bigint")
    assert collect_sorted_rows(reopened.read()) == [(0,), (1,)]
    assert len(reopened.unused_folders()) == 2


def test_versioned_table_supports_idempotent_append_and_self_overwrite(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(2), "first")
    table.replace(table.read().selectExpr("id + 10 AS id"), greatest=F.max("id"))
    assert table.append(spark.range(2), "first").isEmpty()
    assert (
        collect_sorted_rows(table.read()) == [(10,), (11,)]
        and table.note("greatest") == 11
    )


def test_stale_writer_fails_on_commit_conflict(spark, tmp_path):
    first_writer, stale_writer = (
        VersionedTable(spark, str(tmp_path), "id bigint") for _ in range(2)
    )
    first_writer.append(spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.append(spark.range(5))


def test_overwrite_clears_owned_partitions_and_preserves_others(spark, tmp_path):
    schema = "n bigint, day string"
    path = str(tmp_path)
    overwrite_partitions(
        make_df(spark, [(1, "a"), (2, "b"), (3, "c")], schema), path, ["day"]
    )
    unchanged_files = read_data_files(tmp_path / "day=c")
    overwrite_partitions(
        make_df(spark, [(4, "a")], schema),
        path,
        ["day"],
        owned=["day=a", "day=b", "day=d"],
    )
    assert collect_sorted_rows(read_partitioned(spark, path, schema)) == [
        (3, "c"),
        (4, "a"),
    ]
    assert read_data_files(tmp_path / "day=c") == unchanged_files


def test_keyed_table_upserts_idempotently_and_compacts_changes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_PARTS", 2)
    table = keyed.KeyedTable(spark, str(tmp_path), "key string, n bigint", ["key"])
    batches = [
        ([("a", 1), (None, 1)], []),
        ([("b", 2)], [("a",), ("b",)]),
        ([(None, 3)], []),
        ([], []),
    ]
    for batch_id, (rows, deleted_keys) in enumerate(batches):
        table.upsert(
            make_df(spark, rows, "key string, n bigint"),
            batch_id,
            make_df(spark, deleted_keys, "key string"),
        )
    table.upsert(make_df(spark, [("replayed", 9)], "key string, n bigint"), 3)
    assert collect_sorted_rows(table.read()) == [("b", 2), (None, 3)]
    with pytest.raises(RuntimeError, match="is at batch 3"):
        table.upsert(make_df(spark, [], "key string, n bigint"), 0)


def test_scratch_dirs_are_unique_and_under_scratch_root(spark):
    first_dir = make_scratch_dir(spark, "x")
    second_dir = make_scratch_dir(spark, "x")
    assert first_dir != second_dir and first_dir.startswith(get_scratch_root(spark))


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_object_store_settings_come_from_the_environment():
    assert object_store_settings({}) == {}
    assert object_store_settings({"AWS_ENDPOINT_URL": "http://store.invalid"}) == {
        "spark.hadoop.fs.s3a.endpoint": "http://store.invalid",
        "spark.hadoop.fs.s3a.path.style.access": "true",
    }
