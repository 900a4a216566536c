"""Intermediate results, materialized on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starmart.storage.folder import Folder, TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_staged_in_block: ContextVar[list[TemporaryFolder]] = ContextVar("staged_in_block")


def get_scratch_root(spark: SparkSession) -> Folder:
    """The folder that ``spark.checkpoint.dir`` names, or else the context's checkpoint folder.

    Only a local session falls back to the temporary folder. On a cluster that folder would
    differ from machine to machine, so there the setting is required.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    path = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if path is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        path = (
            Folder(spark, f"file:{tempfile.gettempdir()}")
            .temporary_child("starmart")
            .path
        )
    if checkpoint_dir is None:
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def create_scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """Create a temporary folder on shared storage that lasts until the application exits."""
    return get_scratch_root(spark).temporary_child(purpose)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so that later reads do not recompute it."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize a DataFrame as a Parquet table that lasts until the application exits.

    Unlike a checkpoint, this allows column and partition pruning, and gives Spark accurate size
    statistics for choosing a join strategy.
    """
    folder = create_scratch_folder(rows.sparkSession, "staged")
    _staged_in_block.get([]).append(folder)
    path = (folder / "rows").path
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


@contextmanager
def cleared_afterwards() -> Iterator[None]:
    """On exit, delete the data staged by the ``with`` block and by any tasks that it runs."""
    folders: list[TemporaryFolder] = []
    token = _staged_in_block.set(folders)
    try:
        yield
    finally:
        _staged_in_block.reset(token)
        for folder in folders:
            folder.remove()
