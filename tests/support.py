"""Helpers for building small tables and comparing results with DuckDB."""

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.model.cleaning import clean_tables
from starmart.model.star import DerivedStar, Star
from starmart.schemas import FILE_LINES_SCHEMA, RAW_SCHEMAS, TableReader
from starmart.sources.extracts import BUSINESS_DATE, FILE_LINES
from starmart.sql_statements import read_statements, build_standalone_sql

SCHEMAS = {**RAW_SCHEMAS, FILE_LINES: FILE_LINES_SCHEMA}
STATEMENTS = read_statements()

Tables = Mapping[str, Sequence[tuple]]


def _to_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, table_or_ddl: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from rows, using a source table's schema or a DDL schema string."""
    schema = (
        SCHEMAS[table_or_ddl]
        if table_or_ddl in SCHEMAS
        else StructType.fromDDL(table_or_ddl)
    )
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def raw_reader(spark: SparkSession, tables: Tables) -> TableReader:
    """Return a reader over the given raw tables. Omitted tables are empty."""
    return lambda name: create_df(spark, name, tables.get(name, []))


def clean_reader(spark: SparkSession, tables: Tables) -> TableReader:
    return clean_tables(raw_reader(spark, tables), BUSINESS_DATE)


def build_test_star(spark: SparkSession, tables: Tables) -> Star:
    return DerivedStar(clean_reader(spark, tables))


def write_table(path: Path, table: str, rows: Iterable[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(SCHEMAS[table], rows), path)


def write_extracts(folder: Path, tables: Tables) -> str:
    """Write all seven tables as Parquet. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def write_source_files(folder: Path, lines: Iterable[tuple]) -> str:
    """Reconstruct source files from rows of the file lines table."""
    for file_name, _, _, text in sorted(lines):
        path = folder / file_name
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("a", encoding="utf-8", newline="") as file:
            file.write(f"{text}\n")
    return str(folder)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each extract in ``folder`` registered as a view."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
    return connection


def run_reference_sql(folder: str, name: str, on_delivery: bool = False) -> list[tuple]:
    """Run a named SQL statement in DuckDB against the typed tables or the delivered file lines."""
    overrides = {
        table: f"FROM delivered_{table}" for table in RAW_SCHEMAS if on_delivery
    }
    return (
        connect_duckdb(folder)
        .execute(build_standalone_sql(name, STATEMENTS | overrides))
        .fetchall()
    )


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def collect_sorted(result: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted(map(tuple, rows), key=_row_sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = collect_sorted(actual)
    expected = collect_sorted(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            (
                math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
                if isinstance(left, float) and isinstance(right, float)
                else left == right
            )
            for left, right in zip(actual_row, expected_row, strict=True)
        ), f"found {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"
