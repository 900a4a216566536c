"""Tests for snapshot publishing, partition rewrites, and scratch storage."""

import shutil
import time
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from starmart.session import run_concurrently
from starmart.storage import scratch
from starmart.storage.layer import (
    LOADS_PER_COMPACTION,
    MissingTableError,
    PublishConflictError,
)
from starmart.storage.upsert import partition_by_month, upsert_by_key
from starmart.warehouse import Warehouse
from tests.support import assert_same_rows, create_df

JAN = date(2024, 1, 9)
FEB = date(2024, 2, 9)
MAR = date(2024, 3, 9)
ORDERS_SCHEMA = "number string, day date"


def test_write_is_not_visible_until_published(spark, warehouse):
    layer = warehouse.silver
    version = layer.write("numbers", spark.range(3))
    assert version.rows_written == 3
    with pytest.raises(MissingTableError):
        layer.table("numbers")
    layer.publish(layer.current(), [version])
    assert layer.table("numbers").count() == 3


def test_reader_has_snapshot_isolation(spark, warehouse):
    layer = warehouse.silver
    layer.publish(layer.current(), [layer.write(name, spark.range(1)) for name in "ab"])
    snapshot_reader = layer.reader()
    layer.publish(layer.current(), [layer.write("a", spark.range(5))])
    assert [snapshot_reader(name).count() for name in "ab"] == [1, 1]
    assert [layer.table(name).count() for name in "ab"] == [5, 1]


def test_publish_from_stale_snapshot_raises_conflict(spark, warehouse):
    layer = warehouse.silver
    base_snapshot = layer.current()
    layer.publish(base_snapshot, [layer.write("a", spark.range(1))])
    with pytest.raises(PublishConflictError):
        layer.publish(base_snapshot, [layer.write("a", spark.range(2))])
    assert layer.table("a").count() == 1


def test_copied_warehouse_reads_its_own_files(spark, warehouse, tmp_path):
    layer = warehouse.silver
    layer.publish(layer.current(), [layer.write("a", spark.range(4))])
    copy_path = shutil.copytree(warehouse.folder.path, tmp_path / "copy")
    df = Warehouse(spark, copy_path).silver.table("a")
    assert df.count() == 4 and all("/copy/" in file for file in df.inputFiles())


def test_upsert_rewrites_only_affected_month_partitions(spark, warehouse):
    layer = warehouse.silver
    rows = [("a", JAN), ("a", JAN), ("b", FEB), ("c", None), (None, None)]
    base_version = layer.write(
        "orders", create_df(spark, ORDERS_SCHEMA, rows), partition_by_month("day")
    )
    merged_version = upsert_by_key(
        layer,
        base_version,
        create_df(spark, ORDERS_SCHEMA, [("a", MAR), ("c", MAR)]),
        "number",
    )
    assert_same_rows(
        layer.read(merged_version), [("a", MAR), ("c", MAR), ("b", FEB), (None, None)]
    )
    assert [
        name[-6:] for name in merged_version.folders if name in base_version.folders
    ] == ["202402"]
    assert_same_rows(layer.read(base_version), rows)


def test_changes_upsert_and_delete_with_null_safe_key_matching(spark, warehouse):
    layer = warehouse.silver
    schema = f"{ORDERS_SCHEMA}, total int"
    rows = [(None, JAN, 1), (None, JAN, 1), ("a", JAN, 1), ("a", FEB, 1)]
    base_version = layer.write("totals", create_df(spark, schema, rows))
    upserts_df = create_df(spark, schema, [(None, JAN, 2)])
    deletes_df = create_df(spark, schema, rows[-1:])
    merged_version = layer.append(
        base_version,
        layer.write_changes("totals", "number, day", upserts_df, deletes_df),
    )
    for actual_df in (
        layer.read(merged_version),
        spark.sql(layer.query(merged_version)),
    ):
        assert_same_rows(actual_df, [(None, JAN, 2), ("a", JAN, 1)])
    assert (
        merged_version.rows_written == 2
        and merged_version.folders[0] == base_version.folders[0]
    )


def test_small_loads_are_compacted_without_rewriting_base_load(spark, warehouse):
    layer = warehouse.silver
    expected = {key: [0] for key in range(100)}
    version = base_version = layer.write(
        "t", spark.range(100).selectExpr("id", "0L AS batch")
    )
    for batch_id in range(1, 11):
        key = batch_id % 4
        batch_df = create_df(spark, "id long, batch long", [(key, batch_id)])
        if batch_id % 5 == 3:
            batch_version, expected[key] = (
                layer.write_changes("t", "id", batch_df.limit(0), batch_df),
                [],
            )
        elif batch_id % 5 == 2:
            batch_version, expected[key] = layer.write("t", batch_df), [
                *expected[key],
                batch_id,
            ]
        else:
            batch_version, expected[key] = layer.write_changes("t", "id", batch_df), [
                batch_id
            ]
        version = layer.append(version, batch_version)
        assert (
            len(version.folders) <= LOADS_PER_COMPACTION
            and version.rows_written <= batch_id
        )
    assert version.folders[0] == base_version.folders[0]
    expected_rows = [
        (key, batch_id) for key, batch_ids in expected.items() for batch_id in batch_ids
    ]
    assert_same_rows(layer.read(version), expected_rows)
    layer.publish(layer.current(), [version])
    layer.compact()
    assert_same_rows(layer.table("t"), expected_rows)


def test_unused_folders_are_listed_but_not_removed(spark, warehouse):
    layer = warehouse.live("orders")
    base_version = layer.write(
        "orders",
        create_df(spark, ORDERS_SCHEMA, [("a", JAN), ("b", FEB)]),
        partition_by_month("day"),
    )
    base_snapshot = layer.publish(layer.current(), [base_version])
    upserts_df = create_df(spark, ORDERS_SCHEMA, [("a", JAN)])
    layer.publish(
        base_snapshot, [upsert_by_key(layer, base_version, upserts_df, "number")]
    )
    unpublished_version = warehouse.gold.write("a", spark.range(1))

    def get_folder_path(version, index: int) -> str:
        return f"{warehouse.folder.path}/{version.home}/{version.folders[index]}"

    assert warehouse.unused_folders(keep=2) == [get_folder_path(unpublished_version, 0)]
    assert warehouse.unused_folders(keep=1) == [
        get_folder_path(unpublished_version, 0),
        get_folder_path(base_version, 0),
    ]
    assert Path(get_folder_path(base_version, 0)).exists()


def test_intermediate_results_are_staged_in_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in scratch.stage(spark.range(5)).inputFiles()
    )
    assert checkpoint_dir in Warehouse(spark).folder.path


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_job_failure_cancels_concurrent_jobs(spark):
    def run_long_job() -> None:
        spark.range(0, 10**13, numPartitions=2).selectExpr("max(hash(id))").collect()

    def run_failing_job() -> None:
        time.sleep(0.5)
        raise KeyError("the first error")

    with pytest.raises(KeyError, match="the first error"):
        run_concurrently(spark, {"endless": run_long_job, "failing": run_failing_job})
    assert spark.range(3).count() == 3
