"""Table names and declared schemas for the raw layer and the star schema."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Reads a table from one layer by name. Jobs take a reader so they open only the tables they need.
TableReader = Callable[[str], DataFrame]

# Maximum length of every text column, in code points.
TEXT_WIDTH = 50

CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
DEMOGRAPHICS = "erp_cust_az12"
LOCATIONS = "erp_loc_a101"
CATEGORIES = "erp_px_cat_g1v2"

DIM_CUSTOMERS = "dim_customers"
DIM_PRODUCTS = "dim_products"
FACT_SALES = "fact_sales"
DIM_DATE = "dim_date"

QUARANTINE = "quarantine"
LOADED_FILES = "loaded_files"

_TEXT = StringType()
_INT = IntegerType()
_BIGINT = LongType()
_DATE = DateType()


def _nullable_fields(**columns: DataType) -> list[StructField]:
    return [StructField(name, data_type, True) for name, data_type in columns.items()]


def _required_fields(**columns: DataType) -> list[StructField]:
    return [StructField(name, data_type, False) for name, data_type in columns.items()]


# Schemas of the six sources. Column order matches the field order in the source files.
RAW_SCHEMAS = {
    CUSTOMERS: StructType(
        _nullable_fields(
            cst_id=_BIGINT,
            cst_key=_TEXT,
            cst_firstname=_TEXT,
            cst_lastname=_TEXT,
            cst_marital_status=_TEXT,
            cst_gndr=_TEXT,
            cst_create_date=_DATE,
        )
    ),
    PRODUCTS: StructType(
        _nullable_fields(
            prd_id=_BIGINT,
            prd_key=_TEXT,
            prd_nm=_TEXT,
            prd_cost=_INT,
            prd_line=_TEXT,
            prd_start_dt=TimestampNTZType(),
            prd_end_dt=TimestampNTZType(),
        )
    ),
    SALES: StructType(
        _nullable_fields(
            sls_ord_num=_TEXT,
            sls_prd_key=_TEXT,
            sls_cust_id=_BIGINT,
            sls_order_dt=_INT,
            sls_ship_dt=_INT,
            sls_due_dt=_INT,
            sls_sales=_INT,
            sls_quantity=_INT,
            sls_price=_INT,
        )
    ),
    DEMOGRAPHICS: StructType(_nullable_fields(cid=_TEXT, bdate=_DATE, gen=_TEXT)),
    LOCATIONS: StructType(_nullable_fields(cid=_TEXT, cntry=_TEXT)),
    CATEGORIES: StructType(
        _nullable_fields(id=_TEXT, cat=_TEXT, subcat=_TEXT, maintenance=_TEXT)
    ),
}

# A delivery of source files, one row per line. Line 1 of each file is its header.
FILE_LINES_SCHEMA = StructType(
    _nullable_fields(
        file_name=_TEXT, line_no=_BIGINT, source_name=_TEXT, line_text=_TEXT
    )
)

STAR_SCHEMAS = {
    DIM_CUSTOMERS: StructType(
        _required_fields(customer_key=_BIGINT)
        + _nullable_fields(
            customer_id=_BIGINT,
            customer_number=_TEXT,
            first_name=_TEXT,
            last_name=_TEXT,
            country=_TEXT,
            marital_status=_TEXT,
            gender=_TEXT,
            birthdate=_DATE,
            create_date=_DATE,
        )
    ),
    DIM_PRODUCTS: StructType(
        _required_fields(product_key=_BIGINT)
        + _nullable_fields(
            product_id=_BIGINT,
            product_number=_TEXT,
            product_name=_TEXT,
            category_id=_TEXT,
            category=_TEXT,
            subcategory=_TEXT,
            maintenance=_TEXT,
            cost=_INT,
            product_line=_TEXT,
            start_date=_DATE,
        )
    ),
    FACT_SALES: StructType(
        _nullable_fields(
            order_number=_TEXT,
            product_key=_BIGINT,
            customer_key=_BIGINT,
            order_date=_DATE,
            shipping_date=_DATE,
            due_date=_DATE,
            sales_amount=_BIGINT,
            quantity=_INT,
            price=_BIGINT,
        )
    ),
    DIM_DATE: StructType(
        _required_fields(
            date_key=_INT,
            full_date=_DATE,
            calendar_year=_INT,
            calendar_quarter=_INT,
            month_number=_INT,
            month_name=_TEXT,
            month_short=_TEXT,
            year_month=_TEXT,
            day_of_month=_INT,
            weekday_number=_INT,
            weekday_name=_TEXT,
            is_weekend=BooleanType(),
        )
    ),
}

PRIMARY_KEYS = {
    DIM_CUSTOMERS: "customer_key",
    DIM_PRODUCTS: "product_key",
    DIM_DATE: "date_key",
}
