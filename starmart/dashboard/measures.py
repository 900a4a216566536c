"""Dashboard measures, evaluated for any grouping and slicer selection."""

import re
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, try_divide, year

from starmart.functions.numbers import count_distinct_with_null, difference
from starmart.functions.text import UNKNOWN
from starmart.model.date_dimension import CALENDAR_COLUMNS, calendar_columns
from starmart.model.dimensions import DIMENSIONS
from starmart.model.facts import FACT_COLUMNS
from starmart.model.star import (
    MEASURE_COLUMNS,
    CUSTOMER_IDENTITY,
    PERIOD_EXPRESSIONS,
    Star,
    StoredStar,
)
from starmart.schemas import DIM_DATE, FACT_SALES

# Maps each sliced column of the star to its allowed values. Nulls never match a slicer.
Selection = Mapping[str, Collection]

# Order date slicers that filter at year, month and day granularity.
YEAR_SLICERS = {"order_year", "calendar_year"}
MONTH_SLICERS = YEAR_SLICERS | {"month_start", "year_month", "calendar_quarter"}
MONTH_SLICERS |= {"month_number", "month_name", "month_short"}
DATE_SLICERS = {"order_date", *PERIOD_EXPRESSIONS, *CALENDAR_COLUMNS}

# Slicers that select specific months or days, not recurring ones such as Mondays or Decembers.
SINGLE_PERIOD_SLICERS = {
    "month_start",
    "year_month",
    "order_date",
    "full_date",
    "date_key",
}
_PERIOD_PATTERN = re.compile(r"(\d{4})(-\d\d|-\d\d-\d\d|\d{4})?", re.ASCII)

UNKNOWN_LABEL = "Unknown"
_RELABELLED_COLUMNS = (
    "country",
    "gender",
    "marital_status",
    "age_group",
    "product_line",
)


class Aggregate(NamedTuple):
    """A measure that aggregates order lines by applying ``function`` to the star's ``columns``.

    An ``additive`` measure gives the same result from the star's subtotals as from single lines.
    """

    function: Callable[..., Column]
    columns: tuple[str, ...]
    additive: bool = False


class Formula(NamedTuple):
    """A measure derived from two other measures."""

    combine: Callable[[str, str], Column]
    left: str
    right: str


def _sum_of_products(one: str, other: str) -> Column:
    return expr(f"sum(bigint({one}) * {other})")


AGGREGATES = {
    "total_sales": Aggregate(F.sum, ("sales_amount",), additive=True),
    "total_quantity": Aggregate(F.sum, ("quantity",), additive=True),
    "total_cost": Aggregate(_sum_of_products, ("quantity", "cost"), additive=True),
    "line_count": Aggregate(lambda: count("*"), ()),
    "total_orders": Aggregate(count_distinct_with_null, ("order_number",)),
    "total_customers": Aggregate(count_distinct_with_null, (CUSTOMER_IDENTITY,)),
    "first_order_date": Aggregate(F.min, ("order_date",)),
    "last_order_date": Aggregate(F.max, ("order_date",)),
}

# Listed in dependency order: a formula may reference those defined above it.
FORMULAS = {
    "gross_profit": Formula(difference, "total_sales", "total_cost"),
    "profit_margin": Formula(try_divide, "gross_profit", "total_sales"),
    "avg_order_value": Formula(try_divide, "total_sales", "total_orders"),
    "avg_selling_price": Formula(try_divide, "total_sales", "total_quantity"),
    "avg_sales_per_customer": Formula(try_divide, "total_sales", "total_customers"),
    "lines_per_order": Formula(try_divide, "line_count", "total_orders"),
}


def aggregate(name: str) -> Column:
    """Return the expression for an aggregate measure, aliased to its name."""
    function, columns, _ = AGGREGATES[name]
    return function(*columns).alias(name)


def show_unknown(df: DataFrame) -> DataFrame:
    """Replace the warehouse's unknown marker with its display label in chart label columns."""
    return df.withColumns(
        {
            name: expr(f"if({name} = '{UNKNOWN}', '{UNKNOWN_LABEL}', {name})")
            for name in _RELABELLED_COLUMNS
            if name in df.columns
        }
    )


def apply_selection(df: DataFrame, selection: Selection) -> DataFrame:
    """Filter to the rows that match every slicer."""
    for column, values in selection.items():
        df = df.filter(col(column).isin(list(values)))
    return df


def only(selection: Selection | None, slicers: Collection[str]) -> Selection:
    """Return the selection restricted to the given slicers."""
    return {
        name: values for name, values in (selection or {}).items() if name in slicers
    }


def without(selection: Selection | None, slicers: Collection[str]) -> Selection:
    """Return the selection with the given slicers removed."""
    return {
        name: values
        for name, values in (selection or {}).items()
        if name not in slicers
    }


def get_selected_years(selection: Selection | None) -> set[int]:
    """Return years covering all selected dates, or an empty set if no slicer specifies them."""
    for values in only(selection, YEAR_SLICERS | SINGLE_PERIOD_SLICERS).values():
        matches = [_PERIOD_PATTERN.fullmatch(str(value)) for value in values]
        if all(matches):
            return {int(match[1]) for match in matches}
    return set()


def is_date_selected(
    selection: Selection, date_col: str, month_start_col: str
) -> Column:
    """Return a predicate that tests a date and its month start against the date slicers."""
    predicate = lit(True)
    for name, values in only(selection, DATE_SLICERS).items():
        source = month_start_col if name in MONTH_SLICERS else date_col
        value = (
            year(source) if name == "order_year" else calendar_columns(source).get(name)
        )
        predicate &= (col(source) if value is None else value).isin(list(values))
    return predicate


def source_of(name: str, date_role: str = "order_date") -> str:
    """Return the star's source column for ``name``, preferring the month for partition pruning."""
    if name not in CALENDAR_COLUMNS:
        return name
    return (
        "month_start"
        if date_role == "order_date" and name in MONTH_SLICERS
        else date_role
    )


def with_labels(
    df: DataFrame, names: Iterable[str], date_role: str = "order_date"
) -> DataFrame:
    """Add the calendar columns listed in ``names`` and relabel unknown values for display."""
    calendar_names = (name for name in names if name in CALENDAR_COLUMNS)
    calendar = {
        name: calendar_columns(source_of(name, date_role))[name]
        for name in calendar_names
    }
    return show_unknown(df.withColumns(calendar))


def _resolve_dependencies(measures: Sequence[str]) -> set[str]:
    unknown = set(measures) - AGGREGATES.keys() - FORMULAS.keys()
    if unknown:
        raise ValueError(f"Unknown measures: {', '.join(sorted(unknown))}")
    required = set(measures)
    for name, formula in reversed(FORMULAS.items()):
        if name in required:
            required |= {formula.left, formula.right}
    return required


def with_formulas(aggregated: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add the requested formula measures to a DataFrame that has their input aggregates."""
    required = _resolve_dependencies(measures)
    for name, formula in FORMULAS.items():
        if name in required:
            aggregated = aggregated.withColumn(
                name, formula.combine(formula.left, formula.right)
            )
    return aggregated


def evaluate_measures(
    star: Star,
    measures: Sequence[str],
    group_by: Sequence[str] = (),
    selection: Selection | None = None,
    date_role: Literal["order_date", "shipping_date", "due_date"] = "order_date",
) -> DataFrame:
    """Evaluate measures over the selected lines, per group or as a single total row.

    Any column of the star can be grouped or sliced on. Calendar columns are derived from the
    ``date_role`` date. Only the required dimensions are joined, and Spark pushes each slicer's
    filter down to its table.
    """
    selection = selection or {}
    order_selection = (
        selection if date_role == "order_date" else without(selection, CALENDAR_COLUMNS)
    )
    star = star.pruned_to(get_selected_years(order_selection))
    required = _resolve_dependencies(measures)
    aggregates = {name: agg for name, agg in AGGREGATES.items() if name in required}
    attributes = [source_of(name, date_role) for name in (*group_by, *selection)]
    inputs = [column for agg in aggregates.values() for column in agg.columns]
    columns = dict.fromkeys([*attributes, *inputs])
    if all(agg.additive for agg in aggregates.values()) and set(attributes).isdisjoint(
        MEASURE_COLUMNS
    ):
        df = star.subtotals(
            *(column for column in columns if column not in MEASURE_COLUMNS)
        )
    else:
        df = star.lines(*columns)
    df = with_labels(df, [*group_by, *selection], date_role)
    grouped = apply_selection(df, selection).groupBy(*group_by)
    return with_formulas(grouped.agg(*map(aggregate, aggregates)), measures).select(
        *group_by, *measures
    )


def slice_star(star: Star, selection: Selection | None) -> Star:
    """Filter a star to the selected lines, so any report or analysis can run under slicers.

    Each dimension is filtered only by its own slicers, so a customer without selected lines
    remains as a non-buyer. Ages and recency still use the unfiltered fact table's last order date.
    """
    if not selection:
        return star
    output_columns = [*FACT_COLUMNS, *PERIOD_EXPRESSIONS]
    columns = dict.fromkeys([*output_columns, *map(source_of, selection)])
    lines = with_labels(
        star.pruned_to(get_selected_years(selection)).lines(*columns), selection
    )
    tables = {
        FACT_SALES: apply_selection(lines, selection).select(output_columns),
        DIM_DATE: star.calendar(),
    }
    for dimension in DIMENSIONS:
        labelled = show_unknown(
            star.table(dimension.table).withColumn("member", struct("*"))
        )
        members = apply_selection(labelled, only(selection, dimension.columns))
        tables[dimension.table] = members.select("member.*")
    return StoredStar(tables, star.order_span(), computed=True)
