"""Load summary metrics, computed by reading back the published tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, expr, lit, try_element_at

from starmart.functions.text import UNKNOWN
from starmart.operators.reshape import union_all
from starmart.plans.run import Run
from starmart.schemas import (
    FACT_SALES,
    PRIMARY_KEYS,
    QUARANTINE,
    RAW_SCHEMAS,
    STAR_SCHEMAS,
    TableReader,
)
from starmart.storage.layer import Layer
from starmart.warehouse import LOAD_TIMESTAMP_COLUMN, Warehouse


def _null_count_sql(df: DataFrame) -> str:
    non_null_count_sql = " + ".join(f"count({name})" for name in df.columns)
    return f"count(*) * {len(df.columns)} - ({non_null_count_sql}) AS null_cells"


def bronze_summary(warehouse: Warehouse) -> DataFrame:
    """Count loaded rows, rejected rows, nulls and distinct values for each raw table column."""
    bronze_reader = warehouse.raw

    def unpivot_table(table: str) -> DataFrame:
        cast_exprs = (f"string({name}) AS {name}" for name in RAW_SCHEMAS[table].names)
        df = bronze_reader(table).selectExpr(f"'{table}' AS table_name", *cast_exprs)
        return df.unpivot("table_name", None, "column_name", "value")

    stats_df = (
        union_all(map(unpivot_table, RAW_SCHEMAS))
        .groupBy("table_name", "column_name")
        .agg(
            expr("count(*) AS rows_loaded"),
            expr("count_if(value IS NULL) AS null_values"),
            expr("count(DISTINCT value) AS distinct_values"),
        )
    )
    reject_counts_df = (
        bronze_reader(QUARANTINE)
        .groupBy("source_name")
        .count()
        .toDF("table_name", "rows_rejected")
    )
    pairs = (
        f"('{table}', '{name}')"
        for table, schema in RAW_SCHEMAS.items()
        for name in schema.names
    )
    schema_df = warehouse.spark.sql(f"VALUES {', '.join(pairs)}").toDF(
        "table_name", "column_name"
    )
    return (
        schema_df.join(stats_df, schema_df.columns, "left")
        .join(reject_counts_df, "table_name", "left")
        .select(
            *schema_df.columns,
            "rows_loaded",
            "rows_rejected",
            "null_values",
            "distinct_values",
        )
        .fillna(0)
    )


def silver_summary(warehouse: Warehouse, raw_reader: TableReader) -> DataFrame:
    """Return input/output row counts, null/unknown counts and load timestamp per silver table."""
    silver_reader = warehouse.silver.reader()

    def summarise_table(name: str) -> DataFrame:
        df = silver_reader(name)
        string_columns = (column for column, dtype in df.dtypes if dtype == "string")
        unknown_count_sql = " + ".join(
            f"count_if({column} = '{UNKNOWN}')" for column in string_columns
        )
        return df.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS rows_loaded",
            _null_count_sql(df),
            f"{unknown_count_sql} AS unknown_cells",
            f"max({LOAD_TIMESTAMP_COLUMN}) AS {LOAD_TIMESTAMP_COLUMN}",
        )

    source_counts_df = union_all(
        raw_reader(name).selectExpr(
            f"'{name}' AS table_name", "count(*) AS source_rows"
        )
        for name in RAW_SCHEMAS
    )
    return source_counts_df.join(
        union_all(map(summarise_table, RAW_SCHEMAS)), "table_name"
    )


def gold_summary(warehouse: Warehouse) -> DataFrame:
    """Return the row count, null count, key range and total sales of each published gold table."""
    gold_reader = warehouse.gold.reader()

    def summarise_table(name: str) -> DataFrame:
        df = gold_reader(name)
        key_sql = PRIMARY_KEYS.get(name, "NULL")
        amount_sql = "sales_amount" if name == FACT_SALES else "NULL"
        return df.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            _null_count_sql(df),
            f"min(bigint({key_sql})) AS min_key",
            f"max(bigint({key_sql})) AS max_key",
            f"sum(bigint({amount_sql})) AS total_sales",
        )

    return union_all(map(summarise_table, STAR_SCHEMAS))


def with_load_seconds(summary_df: DataFrame, run: Run, layer: Layer) -> DataFrame:
    """Add the run's load duration for each ``table_name`` in a layer summary."""
    steps = [step for step in run.steps.values() if step.layer == layer.name]
    seconds_by_table = create_map(
        *(lit(value) for step in steps for value in (step.step, step.seconds))
    )
    return summary_df.withColumn(
        "load_seconds", try_element_at(seconds_by_table, "table_name")
    )
