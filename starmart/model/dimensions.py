"""The customer and product dimensions."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct

from starmart import schemas
from starmart.functions.text import UNKNOWN, normalize_key
from starmart.operators.joins import SkewJoinTable
from starmart.operators.numbering import with_dense_key, with_group_index
from starmart.schemas import TableReader
from starmart.storage import scratch


def customer_members(clean: TableReader) -> DataFrame:
    """Enrich CRM customers with their ERP birthdate, gender and country.

    Duplicate ERP records produce duplicate customer rows, which the quality checks report. The CRM
    is the system of record for gender; the ERP value is used only when the CRM value is unknown.
    """
    customers = clean(schemas.CUSTOMERS).withColumn("number", normalize_key("cst_key"))
    for erp_table in (schemas.DEMOGRAPHICS, schemas.LOCATIONS):
        erp_df = clean(erp_table).withColumn("number", normalize_key("cid")).drop("cid")
        customers = SkewJoinTable(erp_df, "number").joined_to(customers)
    return customers.selectExpr(
        "cst_id AS customer_id",
        "cst_key AS customer_number",
        "cst_firstname AS first_name",
        "cst_lastname AS last_name",
        "cntry AS country",
        "cst_marital_status AS marital_status",
        f"coalesce(nullif(cst_gndr, '{UNKNOWN}'), gen, '{UNKNOWN}') AS gender",
        "bdate AS birthdate",
        "cst_create_date AS create_date",
    )


def product_members(clean: TableReader) -> DataFrame:
    """Return current product versions with their ERP category, or nulls if none matches."""
    return (
        clean(schemas.PRODUCTS)
        .filter("prd_end_dt IS NULL")
        .join(
            clean(schemas.CATEGORIES),
            normalize_key("cat_id") == normalize_key("id"),
            "left",
        )
        .selectExpr(
            "prd_id AS product_id",
            "prd_key AS product_number",
            "prd_nm AS product_name",
            "cat_id AS category_id",
            "cat AS category",
            "subcat AS subcategory",
            "maintenance",
            "prd_cost AS cost",
            "prd_line AS product_line",
            "prd_start_dt AS start_date",
        )
    )


@dataclass(frozen=True)
class Dimension:
    """Defines how a dimension is built and joined to order lines.

    ``key_order`` covers every column in which two rows can differ, so surrogate key assignment
    is deterministic. ``link`` names the order line column that joins to ``business_key``.
    """

    table: str
    members: Callable[[TableReader], DataFrame]
    key_order: tuple[str, ...]
    business_key: Callable[[], Column]
    link: str

    @property
    def key(self) -> str:
        """The name of the surrogate key column."""
        return schemas.PRIMARY_KEYS[self.table]

    @property
    def columns(self) -> list[str]:
        """All column names, starting with the surrogate key."""
        return schemas.STAR_SCHEMAS[self.table].fieldNames()

    def build(self, clean: TableReader) -> DataFrame:
        """Build the dimension with surrogate keys 1 to N."""
        return with_dense_key(self.members(clean), self.key, self.key_order)

    def with_stable_keys(
        self, members: DataFrame, existing: DataFrame, next_key: int
    ) -> DataFrame:
        """Reuse surrogate keys from ``existing`` by business key; give unmatched members new keys.

        If a business key has several rows, existing and incoming rows are matched in sort order.
        """

        def with_join_keys(df: DataFrame, *order_by: str) -> DataFrame:
            keyed_df = df.withColumn(
                "_member", struct(self.business_key().alias("value"))
            )
            return with_group_index(keyed_df, "_place", "_member", order_by)

        keys = with_join_keys(existing, self.key).select("_member", "_place", self.key)
        joined = with_join_keys(members, *self.key_order).join(
            keys, ["_member", "_place"], "left"
        )
        joined = scratch.stage(joined.select(self.columns))
        is_new = isnull(self.key)
        unmatched = joined.filter(is_new).drop(self.key)
        new_members = with_dense_key(unmatched, self.key, self.key_order, next_key)
        return joined.filter(~is_new).union(new_members)


CUSTOMER = Dimension(
    table=schemas.DIM_CUSTOMERS,
    members=customer_members,
    key_order=("customer_id", "country", "gender", "birthdate"),
    business_key=lambda: col("customer_id"),
    link="customer_link",
)

PRODUCT = Dimension(
    table=schemas.DIM_PRODUCTS,
    members=product_members,
    key_order=(
        "start_date",
        "product_number",
        "product_id",
        "product_name",
        "category_id",
        "category",
        "subcategory",
        "maintenance",
        "cost",
        "product_line",
    ),
    business_key=lambda: normalize_key("product_number"),
    link="product_link",
)

DIMENSIONS = (CUSTOMER, PRODUCT)
