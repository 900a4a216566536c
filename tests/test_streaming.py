"""Streaming results must match batch results regardless of micro-batching, restarts and replays."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from starmart import schemas
from starmart.sources.extracts import FILE_LINES, Extracts
from starmart.storage.layer import Layer
from starmart.streaming import queries, summaries
from tests.made_up import make_order_line
from tests.support import SCHEMAS, assert_same_rows, run_reference_sql, write_table

STREAMED_TABLES = {
    "stream_file_ingest": FILE_LINES,
    "stream_fact_sales": schemas.SALES,
    "stream_customer_upsert": schemas.CUSTOMERS,
    "stream_monthly_sales": schemas.SALES,
    "stream_customer_segments": schemas.SALES,
}


def write_file_atomically(
    source_dir: Path, table: str, part: int, rows: list[tuple]
) -> None:
    """Write to a hidden file, then rename it so a running stream never reads a partial file."""
    hidden_path = source_dir / f"{table}.parquet" / f"_part-{part}.parquet"
    write_table(hidden_path, table, rows)
    hidden_path.rename(hidden_path.with_name(hidden_path.name[1:]))


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_processing_is_exactly_once_despite_crashes_before_and_after_publish(
    spark, warehouse, tmp_path, monkeypatch, messy, messy_tables, name
):
    source_dir = tmp_path / "in"
    streamed_table = STREAMED_TABLES[name]
    for table in SCHEMAS.keys() - {streamed_table}:
        write_file_atomically(source_dir, table, 0, messy_tables[table])

    def run_query():
        return getattr(queries, name)(spark, str(source_dir), warehouse.folder.path)

    def crash_before_publish(*args, **kwargs):
        raise OSError("the machine is gone")

    def crash_after_publish(*args, original_publish=Layer.publish, **kwargs):
        original_publish(*args, **kwargs)
        raise OSError("the machine is gone")

    write_file_atomically(
        source_dir, streamed_table, 0, messy_tables[streamed_table][0::3]
    )
    run_query()
    for part, failing_publish in ((1, crash_after_publish), (2, crash_before_publish)):
        write_file_atomically(
            source_dir, streamed_table, part, messy_tables[streamed_table][part::3]
        )
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Layer, "publish", failing_publish)
            run_query()
        run_query()

    assert_same_rows(run_query(), run_reference_sql(messy, name))
    if streamed_table == FILE_LINES:
        for table in schemas.RAW_SCHEMAS:
            assert_same_rows(
                warehouse.raw(table), run_reference_sql(messy, f"delivered_{table}")
            )
        assert_same_rows(
            warehouse.raw(schemas.QUARANTINE),
            run_reference_sql(messy, "bronze_rejects"),
        )


def test_running_stream_upgrades_and_downgrades_customer_segment(
    spark, warehouse, tmp_path
):
    layer = warehouse.live("segments")
    segment_transitions = [
        (make_order_line(1, 1, 20240301, 6000), "New"),
        (make_order_line(1, 1, 20230331, 10), "VIP"),
        (make_order_line(1, 1, 20230601, 1010, sls_quantity=-1), "Regular"),
    ]
    write_file_atomically(tmp_path, schemas.SALES, 0, [])
    sales_stream_df = Extracts(spark, tmp_path).stream(schemas.SALES)
    query = summaries.maintain_segments(
        sales_stream_df, layer, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        for part, (row, expected_segment) in enumerate(segment_transitions, start=1):
            write_file_atomically(tmp_path, schemas.SALES, part, [row])
            while layer.current().number <= part and query.isActive:
                query.processAllAvailable()
            assert (
                layer.table(summaries.CUSTOMER_SEGMENTS).first().customer_segment
                == expected_segment
            )
        assert f"{query.id}/3" in layer.current().notes.values()
    finally:
        query.stop()


@pytest.mark.parametrize("name", ["stream_customer_segments", "stream_monthly_sales"])
def test_micro_batch_writes_only_changed_rows(spark, warehouse, tmp_path, name):
    for part, customer_ids in enumerate((range(500), (7, 900))):
        write_file_atomically(
            tmp_path,
            schemas.SALES,
            part,
            [
                make_order_line(customer_id, 1, 20240105, 1)
                for customer_id in customer_ids
            ],
        )
        getattr(queries, name)(spark, str(tmp_path), warehouse.folder.path)
    table_versions = (
        warehouse.live(name.removeprefix("stream_")).current().tables.values()
    )
    assert 0 < max(version.rows_written for version in table_versions) <= 2
