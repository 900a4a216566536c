"""Date validation for a strict load of the silver layer."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from starmart.functions.dates import date_from_yyyymmdd
from starmart.model.cleaning import SALES_DATES

_ORDER_LINE_KEYS = ["sls_ord_num", "sls_prd_key", "sls_cust_id"]


class InvalidDatesError(ValueError):
    """Raised when order lines have invalid calendar dates; ``dates`` lists them all."""

    def __init__(self, dates: DataFrame) -> None:
        self.dates = dates
        example = dates.first()
        super().__init__(
            f"{dates.count()} dates are impossible, such as {example.raw_value} "
            f"in {example.column_name} of order {example.sls_ord_num}"
        )


def find_invalid_dates(raw_sales: DataFrame) -> DataFrame:
    """Return one row per order line and date column with an invalid eight-character yyyymmdd value.

    A minus sign counts as a character. Values of other lengths are treated as unknown, not invalid.
    """
    value = col("raw_value")
    has_eight_chars = value.between(10**7, 10**8 - 1) | value.between(
        1 - 10**7, -(10**6)
    )
    dates = raw_sales.unpivot(
        _ORDER_LINE_KEYS, list(SALES_DATES), "column_name", "raw_value"
    )
    return dates.filter(has_eight_chars & isnull(date_from_yyyymmdd("raw_value")))


def require_valid_dates(raw_sales: DataFrame) -> None:
    """Raise ``InvalidDatesError`` if any order line has an invalid date."""
    invalid_dates = find_invalid_dates(raw_sales)
    if not invalid_dates.isEmpty():
        raise InvalidDatesError(invalid_dates)
