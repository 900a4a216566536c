"""Data quality checks on the sources and the silver layer."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    greatest,
    isnull,
    lit,
    nullifzero,
    trunc,
)

from starmart import schemas
from starmart.functions.dates import date_from_yyyymmdd
from starmart.functions.text import has_untrimmed_spaces, normalize_key
from starmart.model.cleaning import SALES_DATES, sales_repair_columns
from starmart.operators.filters import filter_without_pushdown
from starmart.operators.joins import join_lookup
from starmart.operators.reshape import union_all
from starmart.schemas import TableReader

# Plausible date ranges; bounds are inclusive.
DUE_DATE_RANGE = (19000101, 20500101)
EARLIEST_BIRTHDATE = date(1924, 1, 1)

STANDARDISED_COLUMNS = {
    schemas.CUSTOMERS: "cst_marital_status",
    schemas.PRODUCTS: "prd_line",
    schemas.DEMOGRAPHICS: "gen",
    schemas.LOCATIONS: "cntry",
    schemas.CATEGORIES: "maintenance",
}


def _is_inconsistent(sales: str = "sls_sales", price: str = "sls_price") -> Column:
    """Flag rows unless amount, quantity and price are positive and amount = quantity * price."""
    valid_sql = f"sls_quantity > 0 AND {price} > 0 AND {sales} = try_multiply(sls_quantity, {price})"
    return F.expr(f"({valid_sql}) IS NOT TRUE")


def _has_implausible_due_date() -> Column:
    return ~col("sls_due_dt").between(*DUE_DATE_RANGE)


def _find_null_or_duplicate_keys(
    df: DataFrame, key: Column, key_name: str
) -> DataFrame:
    return (
        df.groupBy(key.alias(key_name))
        .count()
        .filter(f"{key_name} IS NULL OR count > 1")
    )


class SilverChecks:
    """Pass/fail data quality checks that run after a silver load."""

    def __init__(
        self, read_raw: TableReader, read_clean: TableReader, today: date
    ) -> None:
        customers = read_clean(schemas.CUSTOMERS)
        products = read_clean(schemas.PRODUCTS)
        # Primary key checks: the column must be non-null and unique.
        self._keys = {
            "customer_id": (customers, "cst_id"),
            "product_id": (products, "prd_id"),
        }
        # Row-level checks: each table with its failure conditions, keyed by check name.
        self._conditions: list[tuple[DataFrame, dict[str, Column]]] = [
            (customers, {"customer_key_spaces": has_untrimmed_spaces("cst_key")}),
            (
                products,
                {
                    "product_name_spaces": has_untrimmed_spaces("prd_nm"),
                    "product_cost": F.expr("(prd_cost >= 0) IS NOT TRUE"),
                    "product_dates": F.expr("prd_start_dt > prd_end_dt"),
                },
            ),
            (
                read_clean(schemas.CATEGORIES),
                {
                    "category_spaces": has_untrimmed_spaces(
                        "cat", "subcat", "maintenance"
                    )
                },
            ),
            (read_raw(schemas.SALES), {"raw_due_date": _has_implausible_due_date()}),
            (
                read_clean(schemas.SALES),
                {
                    "sales_date_order": F.expr(
                        "sls_order_dt > least(sls_ship_dt, sls_due_dt)"
                    ),
                    "sales_arithmetic": _is_inconsistent(),
                },
            ),
            (
                read_clean(schemas.DEMOGRAPHICS),
                {"birthdate_range": ~col("bdate").between(EARLIEST_BIRTHDATE, today)},
            ),
        ]

    def offending_rows(self, check: str) -> DataFrame:
        """Return the rows that fail the named check, with all columns of their table."""
        for df, conditions in self._conditions:
            if check in conditions:
                return filter_without_pushdown(df, conditions[check])
        if check not in self._keys:
            raise ValueError(f"There is no check named {check}")
        df, key = self._keys[check]
        duplicates = join_lookup(
            df, _find_null_or_duplicate_keys(df, col(key), key), key, "left_semi"
        )
        return df.filter(isnull(key)).unionByName(duplicates)

    def violations(self) -> DataFrame:
        """Return the failing rows of all checks, each serialised as a JSON object."""
        checks = [
            *self._keys,
            *(check for _, conditions in self._conditions for check in conditions),
        ]
        json_expr = (
            "to_json(struct(*), map('ignoreNullFields', 'false')) AS offending_row"
        )
        return union_all(
            self.offending_rows(check).selectExpr(f"'{check}' AS check_name", json_expr)
            for check in checks
        )

    def summary(self) -> DataFrame:
        """Count checked rows and violations per check. A table's row checks share one scan."""
        counts = []
        for check, (df, key) in self._keys.items():
            violations = f"nvl(sum(count) FILTER (WHERE {key} IS NULL OR count > 1), 0) AS {check}"
            key_counts = df.groupBy(key).count()
            counts.append(
                key_counts.selectExpr("nvl(sum(count), 0) AS checked", violations)
            )
        for df, conditions in self._conditions:
            violations = (
                count_if(fails).alias(check) for check, fails in conditions.items()
            )
            counts.append(df.agg(count("*").alias("checked"), *violations))
        results = (
            df.unpivot("checked", None, "check_name", "violations") for df in counts
        )
        return union_all(results).selectExpr(
            "check_name",
            "checked AS rows_checked",
            "violations",
            "violations = 0 AS passed",
        )


def find_source_key_violations(
    read_raw: TableReader, read_clean: TableReader
) -> DataFrame:
    """Return null and duplicate master data keys, which drop or fan out warehouse rows."""
    keys = {
        schemas.CUSTOMERS: (read_raw, col("cst_id")),
        schemas.PRODUCTS: (read_raw, col("prd_id")),
        schemas.CATEGORIES: (read_raw, normalize_key("id")),
        schemas.DEMOGRAPHICS: (read_clean, normalize_key("cid")),
        schemas.LOCATIONS: (read_clean, normalize_key("cid")),
    }
    return union_all(
        _find_null_or_duplicate_keys(read(table), key, "key").selectExpr(
            f"'{table}' AS table_name", "string(key) AS key_value", "count AS row_count"
        )
        for table, (read, key) in keys.items()
    )


def value_domains(read_clean: TableReader) -> DataFrame:
    """Count rows per value of each standardised column, to spot codes that cleaning missed."""
    values = union_all(
        read_clean(table).selectExpr(
            f"'{column}' AS column_name", f"{column} AS column_value"
        )
        for table, column in STANDARDISED_COLUMNS.items()
    )
    return values.groupBy("column_name", "column_value").agg(
        count("*").alias("row_count")
    )


def find_sales_date_violations(raw_sales: DataFrame) -> DataFrame:
    """Return raw lines with an implausible due date or ordered after their ship or due date."""
    order_date, ship_date, due_date = map(date_from_yyyymmdd, SALES_DATES)
    flags = {
        "bad_due_date": _has_implausible_due_date(),
        "ordered_after_shipping": order_date > ship_date,
        "ordered_after_due": order_date > due_date,
    }
    # yyyymmdd integers sort chronologically, so most lines are filtered out without parsing.
    out_of_order = F.expr("sls_order_dt > least(sls_ship_dt, sls_due_dt)")
    candidates = raw_sales.filter(out_of_order | _has_implausible_due_date()).select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_order_dt",
        "sls_ship_dt",
        nullifzero("sls_due_dt").alias("sls_due_dt"),
        *(coalesce(flag, lit(False)).alias(name) for name, flag in flags.items()),
    )
    return filter_without_pushdown(candidates, greatest(*flags))


def find_inconsistent_amounts(clean_sales: DataFrame) -> DataFrame:
    """Return amount, quantity and price combinations that remain inconsistent after repair."""
    return (
        clean_sales.filter(_is_inconsistent())
        .groupBy("sls_sales", "sls_quantity", "sls_price")
        .agg(count("*").alias("line_count"))
    )


def repair_impact(raw_sales: DataFrame) -> DataFrame:
    """Return repaired line counts and revenue before and after cleaning, by order month."""
    lines = raw_sales.withColumns(
        {f"clean_{name}": expr for name, expr in sales_repair_columns().items()}
    )
    nulled_dates = (
        f"({name} IS NOT NULL AND clean_{name} IS NULL)" for name in SALES_DATES
    )
    still_inconsistent = _is_inconsistent("clean_sls_sales", "clean_sls_price")
    return lines.groupBy(trunc("clean_sls_order_dt", "month").alias("month_start")).agg(
        count("*").alias("line_count"),
        count_if(F.expr(" OR ".join(nulled_dates))).alias("dates_nulled"),
        count_if(~equal_null("sls_sales", "clean_sls_sales")).alias("sales_changed"),
        count_if(~equal_null("sls_price", "clean_sls_price")).alias("price_changed"),
        count_if(still_inconsistent).alias("still_inconsistent"),
        F.sum("sls_sales").alias("raw_sales"),
        F.sum("clean_sls_sales").alias("clean_sales"),
    )
