"""Date arithmetic that is independent of the session time zone and locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofmonth, element_at, expr, get, lit, weekday

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def date_from_yyyymmdd(column: str) -> Column:
    """Convert an eight-digit yyyymmdd integer to a date, or null if it is invalid.

    Extracting the parts arithmetically is several times faster than formatting and parsing.
    """
    year = f"int({column} DIV 10000)"
    month = f"int({column} DIV 100 % 100)"
    day = f"{column} % 100"
    return expr(f"""CASE WHEN {column} >= 10000000 AND {column} <= 99999999
            AND {month} >= 1 AND {month} <= 12 AND {day} >= 1
            AND ({day} <= 28 OR {day} <= day(last_day(make_date({year}, {month}, 1))))
        THEN make_date({year}, {month}, {day}) END""")


def date_to_yyyymmdd(date: Column | str) -> Column:
    """Convert a date to a yyyymmdd integer."""
    return F.year(date) * 10000 + F.month(date) * 100 + dayofmonth(date)


def month_index(date: Column | str) -> Column:
    """Return a sequential month index that increments at every month boundary."""
    return F.year(date) * 12 + F.month(date)


def months_apart_sql(start: str, end: str) -> str:
    """Build SQL counting month boundaries between dates; 31 January to 1 February is one month."""
    return f"((year({end}) - year({start})) * 12 + month({end}) - month({start}))"


def months_apart(start: str, end: str) -> Column:
    """Return ``months_apart_sql`` as a Column."""
    return expr(months_apart_sql(start, end))


def completed_years_sql(birthdate: str, as_of_date: str) -> str:
    """Build SQL for age in whole years. 29 February birthdays use the 28th in non-leap years."""
    years = f"(year({as_of_date}) - year({birthdate}))"
    return f"({years} - int(add_months({birthdate}, {years} * 12) > {as_of_date}))"


def completed_years(birthdate: str, as_of_date: str) -> Column:
    """Return ``completed_years_sql`` as a Column."""
    return expr(completed_years_sql(birthdate, as_of_date))


def month_name(date: Column | str) -> Column:
    """Return the English month name for a date."""
    return element_at(lit(list(MONTH_NAMES)), F.month(date))


def weekday_name(date: Column | str) -> Column:
    """Return the English weekday name for a date."""
    return get(lit(list(WEEKDAY_NAMES)), weekday(date))
