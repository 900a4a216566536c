"""Append-only streams that load source lines into bronze and order lines into the fact table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from starmart.model.cleaning import clean_sales
from starmart.model.facts import make_fact_builder
from starmart.plans.layers import FACT_PARTITIONING
from starmart.schemas import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_SALES,
    LOADED_FILES,
    QUARANTINE,
    RAW_SCHEMAS,
    TableReader,
)
from starmart.session import run_concurrently
from starmart.sources.files import SourceFiles
from starmart.sources.lines import (
    ACCEPTED,
    SKIPPED,
    DeliveredLines,
    Delivery,
    with_verdict,
)
from starmart.storage.folder import FILE_INFO_COLUMNS, FileInfo
from starmart.storage.layer import Layer, Snapshot, TableVersion
from starmart.streaming.sink import start_stream

FILE_LOG = "file_log"


def _append_to_bronze(
    bronze: Layer, delivery: Delivery, lines_df: DataFrame, base: Snapshot
) -> list[TableVersion]:
    tables = {
        **{source: delivery.accepted(source) for source in RAW_SCHEMAS},
        QUARANTINE: delivery.rejected(),
        FILE_LOG: with_verdict(lines_df)
        .groupBy("file_name", "source_name", "verdict")
        .count(),
    }
    write_tasks = {name: partial(bronze.write, name, df) for name, df in tables.items()}
    versions = run_concurrently(bronze.spark, write_tasks)
    return [
        bronze.append(base.tables.get(name), version)
        for name, version in versions.items()
    ]


def ingest_lines(
    lines_df: DataFrame, bronze: Layer, every: str | None = None
) -> StreamingQuery:
    """Route incoming source file lines to their raw tables or to the quarantine table.

    The tables and a per-file log of validation results are committed in one snapshot per batch.
    """

    def write_batch(batch_df: DataFrame, base: Snapshot) -> list[TableVersion]:
        return _append_to_bronze(bronze, DeliveredLines(batch_df), batch_df, base)

    return start_stream(lines_df, bronze, "source_lines", write_batch, every)


def ingest_files(
    folder: str, bronze: Layer, every: str | None = None, files_per_batch: int = 1000
) -> StreamingQuery:
    """Ingest CSV files into bronze as they land in a folder, routing lines like ``ingest_lines``.

    Files must appear atomically. Those already loaded by the last full load or a merge are skipped.
    """
    spark = bronze.spark
    file_stream_df = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .load(folder, recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch)
        .selectExpr(*FILE_INFO_COLUMNS)
    )

    def write_batch(files_df: DataFrame, base: Snapshot) -> list[TableVersion]:
        if LOADED_FILES in base.tables:
            loaded_files_df = bronze.read(base.tables[LOADED_FILES]).toDF("path")
            files_df = files_df.join(loaded_files_df, "path", "left_anti")
        files = SourceFiles.among(spark, map(FileInfo._make, files_df.collect()))
        return (
            _append_to_bronze(bronze, files, files.unnumbered_lines(), base)
            if files.by_source
            else []
        )

    return start_stream(file_stream_df, bronze, "source_files", write_batch, every)


def ingest_progress(bronze: Layer) -> DataFrame:
    """Return per-file counts of the lines the stream has read, loaded, rejected and skipped."""
    predicates = {
        "lines_read": "true",
        "rows_loaded": f"verdict = '{ACCEPTED}'",
        "rows_rejected": f"verdict NOT IN ('{ACCEPTED}', '{SKIPPED}')",
        "lines_skipped": f"verdict = '{SKIPPED}'",
    }
    counts = (
        expr(f"sum(if({predicate}, count, 0)) AS {name}")
        for name, predicate in predicates.items()
    )
    return bronze.table(FILE_LOG).groupBy("file_name", "source_name").agg(*counts)


def append_fact(
    raw_sales_df: DataFrame,
    star_reader: TableReader,
    layer: Layer,
    every: str | None = None,
) -> StreamingQuery:
    """Clean incoming order lines, look up their surrogate keys and append them to the fact table.

    The first run copies both dimensions from ``star_reader`` into the layer. All lookups use those
    copies, so the fact table's foreign keys stay valid when a gold load reassigns surrogate keys.
    """

    def copy_dimension(name: str) -> TableVersion:
        return layer.write(name, star_reader(name))

    snapshot = layer.current()
    if DIM_CUSTOMERS not in snapshot.tables:
        write_tasks = {
            name: partial(copy_dimension, name)
            for name in (DIM_CUSTOMERS, DIM_PRODUCTS)
        }
        snapshot = layer.publish(
            snapshot, run_concurrently(layer.spark, write_tasks).values()
        )
    build_fact = make_fact_builder(
        *map(layer.reader(snapshot), (DIM_CUSTOMERS, DIM_PRODUCTS))
    )

    def write_batch(batch_df: DataFrame, base: Snapshot) -> list[TableVersion]:
        # Join per micro-batch rather than in the streaming plan, so that AQE can split hot keys.
        increment = layer.write(
            FACT_SALES, build_fact(clean_sales(batch_df)), FACT_PARTITIONING
        )
        return [layer.append(base.tables.get(FACT_SALES), increment)]

    return start_stream(raw_sales_df, layer, FACT_SALES, write_batch, every)
