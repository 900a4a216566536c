"""The sales fact table."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from starmart import schemas
from starmart.functions.text import normalize_key
from starmart.model.dimensions import CUSTOMER, PRODUCT
from starmart.operators.joins import SkewJoinTable

FACT_COLUMNS = schemas.STAR_SCHEMAS[schemas.FACT_SALES].fieldNames()

# Control totals recorded on every fact table write, for downstream reconciliation.
CONTROL_TOTALS = {
    "Order Lines": "count(*)",
    "Line Amounts": "nvl(sum(sales_amount), 0)",
    "Customer Amounts": "nvl(sum(nvl2(customer_key, sales_amount, 0)), 0)",
    "Line Checksum": f"nvl(sum(hash({', '.join(FACT_COLUMNS)})), 0)",
}


def order_lines(clean_sales: DataFrame) -> DataFrame:
    """Map cleaned order lines to the fact table's column names, retaining business keys."""
    return clean_sales.withColumn(
        PRODUCT.link, normalize_key("sls_prd_key")
    ).selectExpr(
        "sls_ord_num AS order_number",
        PRODUCT.link,
        f"sls_cust_id AS {CUSTOMER.link}",
        "sls_order_dt AS order_date",
        "sls_ship_dt AS shipping_date",
        "sls_due_dt AS due_date",
        "sls_sales AS sales_amount",
        "sls_quantity AS quantity",
        "sls_price AS price",
    )


def make_fact_builder(
    customers: DataFrame, products: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that replaces business keys with surrogate keys in each sales batch.

    Unmatched order lines get a null key, and a duplicate business key in a dimension duplicates
    the line. Both dimensions grow with the business, so neither has a broadcast hint: Spark
    broadcasts a dimension if its measured size is small, and otherwise splits the skewed keys.
    """
    lookups = [
        SkewJoinTable(df.select(dim.business_key().alias(dim.link), dim.key), dim.link)
        for dim, df in ((PRODUCT, products), (CUSTOMER, customers))
    ]

    def build(clean_sales: DataFrame) -> DataFrame:
        lines = order_lines(clean_sales)
        for lookup in lookups:
            lines = lookup.joined_to(lines)
        return lines.select(FACT_COLUMNS)

    return build


def build_fact(
    clean_sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Build the sales fact table from cleaned order lines."""
    return make_fact_builder(customers, products)(clean_sales)
