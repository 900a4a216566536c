"""Star schema constraints. Parquet does not enforce them, so they are checked before publishing.

Every check returns one row per rule, with ``table_name``, ``column_name``, ``rule`` and
``violations`` (the number of violating rows).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline
from pyspark.sql.types import StringType

from starmart import schemas
from starmart.operators.reshape import union_all
from starmart.schemas import FACT_SALES, TEXT_WIDTH, TableReader

# (table name, column name, constraint type)
Rule = tuple[str, str, str]

# Maps each unique, non-null key column to its table. The fact table references two of them.
KEY_TABLES = {key: table for table, key in schemas.PRIMARY_KEYS.items()} | {
    "full_date": schemas.DIM_DATE
}
FOREIGN_KEYS = ("customer_key", "product_key")

TABLES_WITH_SOURCE_TEXT = (schemas.DIM_CUSTOMERS, schemas.DIM_PRODUCTS, FACT_SALES)


class ConstraintError(ValueError):
    """Raised when key constraints fail. ``violations`` counts violating rows per failed rule."""

    def __init__(self, violations: dict[Rule, int]) -> None:
        self.violations = violations
        messages = (
            f"{table}.{column} {rule} ({count} rows)"
            for (table, column, rule), count in sorted(violations.items())
        )
        super().__init__(f"Broken key rules: {'; '.join(messages)}")


def key_violations(reader: TableReader) -> DataFrame:
    """Count not-null, unique and foreign key violations, which drop or duplicate rows in joins.

    A single aggregation covers all constraints without a join: for each value of each key, it
    counts the dimension rows that contain it and the fact rows that reference it.
    """

    def select_key_values(table: str, key: str) -> DataFrame:
        return reader(table).selectExpr(
            f"'{key}' AS key", key, f"{table == FACT_SALES} AS in_fact"
        )

    key_counts_df = (
        union_all(
            [
                *map(select_key_values, KEY_TABLES.values(), KEY_TABLES),
                *(select_key_values(FACT_SALES, k) for k in FOREIGN_KEYS),
            ]
        )
        .groupBy("key", *KEY_TABLES)
        .agg(
            expr("count_if(NOT in_fact) AS holders"), expr("count_if(in_fact) AS lines")
        )
    )
    count_exprs = {}
    for key, table in KEY_TABLES.items():
        is_not_null = f"{key} IS NOT NULL"
        is_null = f"key = '{key}' AND {key} IS NULL"
        count_exprs[table, key, "not_null"] = f"sum(holders) FILTER (WHERE {is_null})"
        count_exprs[table, key, "unique"] = (
            f"sum(holders) FILTER (WHERE {is_not_null} AND holders > 1)"
        )
        if key in FOREIGN_KEYS:
            orphan_count_sql = (
                f"sum(lines) FILTER (WHERE {is_not_null} AND holders = 0)"
            )
            count_exprs[FACT_SALES, key, "foreign_key"] = orphan_count_sql
    return _evaluate_rules(key_counts_df, count_exprs)


def length_violations(reader: TableReader) -> DataFrame:
    """Count strings over the declared maximum length. They are reported but loaded untruncated."""
    result_dfs = []
    for table in TABLES_WITH_SOURCE_TEXT:
        count_exprs = {
            (
                table,
                field.name,
                "max_length",
            ): f"count_if(length({field.name}) > {TEXT_WIDTH})"
            for field in schemas.STAR_SCHEMAS[table]
            if isinstance(field.dataType, StringType)
        }
        result_dfs.append(_evaluate_rules(reader(table), count_exprs))
    return union_all(result_dfs)


def count_violations(reader: TableReader) -> DataFrame:
    """Count violations of every declared constraint."""
    return key_violations(reader).union(length_violations(reader))


def _evaluate_rules(df: DataFrame, count_exprs: dict[Rule, str]) -> DataFrame:
    """Evaluate one SQL aggregate per rule, and return a labelled row for each."""
    struct_exprs = (
        f"struct('{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, "
        f"nvl({count_sql}, 0) AS violations)"
        for (table, column, rule), count_sql in count_exprs.items()
    )
    return df.selectExpr(f"array({', '.join(struct_exprs)}) AS results").select(
        inline("results")
    )


def require_valid_keys(reader: TableReader) -> None:
    """Raise a ``ConstraintError`` listing all violated key constraints, if any."""
    results = key_violations(reader).collect()
    violations = {
        (table, column, rule): count for table, column, rule, count in results if count
    }
    if violations:
        raise ConstraintError(violations)
