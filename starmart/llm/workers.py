"""Utilities for running the operators' Python code on Spark executors."""

import re
import threading
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Approximate chunk size for text processing, independent of Spark's Arrow batch size.
CHUNK_BYTES = 1024**2

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_distribution_lock = threading.Lock()


def distribute_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, unless it was submitted as an archive."""
    archive = Path(
        SparkFiles.getRootDirectory(), "library", f"{_PACKAGE_DIR.name}-library.zip"
    )
    with _distribution_lock:
        if archive.exists() or not _PACKAGE_DIR.is_dir():
            return
        archive.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive, "w") as zip_file:
            for module in _PACKAGE_DIR.rglob("*.py"):
                name = module.relative_to(_PACKAGE_DIR.parent).as_posix()
                zip_file.writestr(name, module.read_bytes())
        spark.sparkContext.addPyFile(str(archive))


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous chunks that exceed ``limit`` by at most their last item."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    bounds = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(bounds) if start < end)


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices that group whole texts into chunks of about ``chunk_bytes``."""
    return chunk_by_size(pc.binary_length(texts).to_numpy(), chunk_bytes)


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: pa.DataType
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of a text column and any other columns.

    A worker holds an entire Arrow batch and its result in memory, so this sets a small batch size
    unless the session already configures one.
    """
    distribute_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 8 * CHUNK_BYTES)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[rows] for column in columns))
            for rows in chunk_slices(columns[0])
        )
        return pa.concat_arrays([pa.array([], return_type), *results])

    return arrow_udf(apply_in_chunks, from_arrow_type(return_type))


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_pylist()


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path for use inside a task."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
