"""Arithmetic on whole currency units. Division by zero returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    isnull,
    least,
    lit,
    try_divide,
    when,
)
from pyspark.sql.window import WindowSpec


def truncated_mean(column: str, window: WindowSpec | None = None) -> Column:
    """Average an integer column over a group or ``window``, truncating toward zero."""
    total, count = F.sum(column), F.count(column)
    if window is not None:
        total = total.over(window)
        count = count.over(window)
    return call_function("div", total, when(count > 0, count))


def divide_and_round_sql(dividend: str, divisor: str) -> str:
    """Build SQL that divides integers and rounds to two decimals, half away from zero.

    Decimal arithmetic keeps ties exact: 201 / 200 gives 1.01, where a double could give 1.00.
    """
    quotient = f"try_divide(CAST({dividend} AS decimal(22, 0)), CAST({divisor} AS decimal(19, 0)))"
    return f"try_cast({quotient} AS decimal(18, 2))"


def divide_and_round(dividend: str, divisor: str) -> Column:
    """Return ``divide_and_round_sql`` as a Column."""
    return expr(divide_and_round_sql(dividend, divisor))


def difference(minuend: str, subtrahend: str) -> Column:
    """Subtract two columns, treating null as zero. Return null only if both are null."""
    return coalesce(col(minuend) - col(subtrahend), minuend, F.negative(subtrahend))


def growth_rate(current: str, previous: str) -> Column:
    """Return relative change as a fraction. A current period without sales gives -1 (-100%)."""
    return try_divide(difference(current, previous), previous)


def count_distinct_with_null(column: str) -> Column:
    """Count distinct values including null, matching dashboard distinct count semantics."""
    return count_distinct(column) + least(count_if(isnull(column)), lit(1))


def sign_label(column: str, positive: str, negative: str, otherwise: str) -> Column:
    """Label a number by its sign; zero and null map to ``otherwise``."""
    value = col(column)
    return when(value > 0, positive).when(value < 0, negative).otherwise(otherwise)
