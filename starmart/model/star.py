"""Query interface to the star schema: order lines with any customer or product column.

An analysis requests the columns it needs and only those are joined. The same analysis runs on a
``StoredStar``, which reads the published gold tables, and on a ``DerivedStar``, which computes
the same rows from the clean tables without materializing them.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterable, Mapping
from copy import copy
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    expr,
    isnotnull,
    lit,
    spark_partition_id,
    struct,
)

from starmart import schemas
from starmart.model.date_dimension import build_calendar
from starmart.model.dimensions import CUSTOMER, DIMENSIONS, PRODUCT, Dimension
from starmart.model.facts import FACT_COLUMNS, order_lines
from starmart.operators.joins import SkewJoinTable, get_hot_key_rows
from starmart.schemas import TableReader
from starmart.session import run_concurrently
from starmart.storage import scratch
from starmart.storage.upsert import MONTH_COLUMN

# Period columns derived from the order date, which can be requested like fact columns.
PERIOD_EXPRESSIONS = {
    "order_year": "year(order_date)",
    "month_start": "trunc(order_date, 'month')",
}

# The same columns derived from a stored fact's partition column, to enable partition pruning.
_PARTITION_PERIOD_EXPRESSIONS = {
    "order_year": f"if({MONTH_COLUMN} > 0, int({MONTH_COLUMN} DIV 100), NULL)",
    "month_start": f"if({MONTH_COLUMN} > 0, make_date({MONTH_COLUMN} DIV 100, {MONTH_COLUMN} % 100, 1), NULL)",
}

# An opaque identifier that distinguishes customers exactly as customer_key does. Counting customers
# by it lets a derived star skip the sort that assigns surrogate keys.
CUSTOMER_IDENTITY = "customer_identity"

MEASURE_COLUMNS = ("sales_amount", "quantity")


class Star(ABC):
    """Base class for querying the sales fact and its customer, product and date dimensions."""

    # Dimensions whose join can fan out: one order line gives a fact row for each matching row.
    _multiplying: Collection[Dimension]

    @property
    @abstractmethod
    def _fact(self) -> DataFrame:
        """The order lines with their period columns and one join key per dimension."""

    @abstractmethod
    def _linked(self, dimension: Dimension, columns: Collection[str]) -> DataFrame:
        """Return a dimension's rows with its join key and at least the given columns."""

    @abstractmethod
    def calendar(self) -> DataFrame:
        """Return the date dimension."""

    def customers(self, *columns: str) -> DataFrame:
        """Return the given columns of the customer dimension, or all of them by default."""
        columns = columns or CUSTOMER.columns
        return self._linked(CUSTOMER, columns).select(*columns)

    def products(self, *columns: str) -> DataFrame:
        """Return the given columns of the product dimension, or all of them by default."""
        columns = columns or PRODUCT.columns
        return self._linked(PRODUCT, columns).select(*columns)

    def table(self, name: str) -> DataFrame:
        """Return one of the four star schema tables by name."""
        readers = {
            schemas.DIM_CUSTOMERS: self.customers,
            schemas.DIM_PRODUCTS: self.products,
            schemas.FACT_SALES: self.lines,
            schemas.DIM_DATE: self.calendar,
        }
        return readers[name]()

    def lines(self, *columns: str) -> DataFrame:
        """Return one row per fact row, with the given fact, period or dimension columns.

        A line with no matching customer or product has nulls in that dimension's columns.
        """
        return self._lines(columns or FACT_COLUMNS, self._multiplying)

    def described_lines(self, *columns: str) -> DataFrame:
        """Like ``lines``, but optimized for full scans with text columns from both dimensions.

        If the product dimension is too large to broadcast, only its hot keys are broadcast. Just
        the remaining products' lines are shuffled a second time, with their customer columns.
        """
        join_key = PRODUCT.link
        product_columns = self._asked_of(PRODUCT, columns)
        products = self._linked(PRODUCT, product_columns).select(
            join_key, *product_columns
        )
        hot_products = get_hot_key_rows(products, self._fact, join_key)
        if hot_products is None:
            return self.lines(*columns)
        df = self.lines_before_join(
            PRODUCT, *(c for c in columns if c not in product_columns)
        )
        rest = self._join(
            df.join(hot_products, join_key, "left_anti"), products, join_key, "left"
        )
        return df.join(hot_products, join_key).unionByName(rest).select(*columns)

    def stored(self, *columns: str) -> "Star":
        """Return a star with the surrogate keys and given fact columns materialized for reuse."""
        fact = scratch.stage(self.lines(*(dim.key for dim in DIMENSIONS), *columns))
        tables = {dim.table: self.table(dim.table) for dim in DIMENSIONS}
        tables |= {schemas.FACT_SALES: fact, schemas.DIM_DATE: self.calendar()}
        return StoredStar(tables, self.order_span())

    def with_stored_members(self) -> "Star":
        """Return a star whose dimension rows are computed once, for repeated reads."""
        return self

    def pruned_to(self, years: Collection[int]) -> "Star":
        """Return a star that may skip lines outside the given order years, if any are given.

        This is only a scan optimization; the caller still has to filter.
        """
        return self

    def combinations(self, *columns: str) -> DataFrame:
        """Like ``lines``, but cheaper when the number of duplicate rows doesn't matter."""
        return self._lines(columns, ())

    def lines_before_join(self, dimension: Dimension, *columns: str) -> DataFrame:
        """Return the lines with a dimension's join key, for pre-aggregation before the join.

        The join then handles one row per customer or product, however many lines it has.
        """
        other_dimensions = [dim for dim in self._multiplying if dim != dimension]
        return self._lines([dimension.link, *columns], other_dimensions)

    def weighted_lines(self, *columns: str) -> DataFrame:
        """Return order line columns plus ``weight``, the number of fact rows each line produces.

        Only a dimension's duplicate business keys are looked up, which rarely needs a shuffle.
        A dimension whose join key is in ``columns`` is skipped, as the caller will ``join`` it.
        """
        df = self._fact.withColumn("weight", lit(1).cast("long"))
        for dimension in self._multiplying:
            if dimension.link not in columns:
                key_counts = self._linked(dimension, ()).groupBy(dimension.link).count()
                df = df.join(
                    scratch.stage(key_counts.filter("count > 1")),
                    dimension.link,
                    "left",
                )
                df = df.withColumn("weight", expr("weight * nvl(count, 1)")).drop(
                    "count"
                )
        return df.select(*columns, "weight")

    def join(
        self, df: DataFrame, dimension: Dimension, *columns: str, how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to a dimension on its join key, adding the given columns."""
        lookup = self._linked(dimension, columns).select(dimension.link, *columns)
        return self._join(df, lookup, dimension.link, how, grouped=True)

    def subtotals(self, *group_by: str) -> DataFrame:
        """Return partial sums of ``sales_amount`` and ``quantity`` with the ``group_by`` columns.

        Lines are pre-aggregated by join key before the last dimension is joined. A group can span
        several rows, so the caller must apply its own ``groupBy``, ``rollup`` or ``pivot``.
        """
        requested_dimensions = [
            dim for dim in DIMENSIONS if self._asked_of(dim, group_by)
        ]
        if not requested_dimensions and not self._multiplying:
            return self.lines(*group_by, *MEASURE_COLUMNS)
        *_, last_dim = requested_dimensions or self._multiplying
        dim_cols = [name for name in group_by if name in last_dim.columns]
        other_cols = [name for name in group_by if name not in dim_cols]
        sums = (
            self.lines_before_join(last_dim, *other_cols, *MEASURE_COLUMNS)
            .groupBy(last_dim.link, *other_cols)
            .agg(*(expr(f"sum({name}) AS {name}") for name in MEASURE_COLUMNS))
        )
        return self.join(sums, last_dim, *dim_cols, how="left").select(
            *group_by, *MEASURE_COLUMNS
        )

    def sales_by(self, *group_by: str, name: str = "total_sales") -> DataFrame:
        """Return total sales for each combination of ``group_by`` values that has order lines."""
        return (
            self.subtotals(*group_by)
            .groupBy(*group_by)
            .agg(F.sum("sales_amount").alias(name))
        )

    def catalogue(self, *columns: str) -> DataFrame:
        """Return product columns plus ``sold``, which is true if the product has any order line."""
        sold = self._fact.groupBy(PRODUCT.link).agg(lit(True).alias("sold"))
        flagged = self.join(sold, PRODUCT, *columns, how="right")
        return flagged.selectExpr(*columns, "sold IS NOT NULL AS sold")

    def first_order_date(self) -> Column:
        """Return the earliest order date as a scalar subquery."""
        return self.order_span().scalar()[0]

    def last_order_date(self) -> Column:
        """Return the latest order date as a scalar subquery.

        This is the reference date for age and recency, so they only change when the data does.
        """
        return self.order_span().scalar()[1]

    def spans_year(self, year: str) -> Column:
        """Return whether the order date range covers the entire year; never null."""
        covers_start = self.first_order_date() <= expr(f"make_date({year}, 1, 1)")
        covers_end = self.last_order_date() >= expr(f"make_date({year}, 12, 31)")
        return coalesce(covers_start & covers_end, lit(False))

    def order_span(self) -> DataFrame:
        """Return one row with the order date range as array ``span``; evaluated once per query."""
        return get_order_date_range(self._fact)

    def _asked_of(self, dimension: Dimension, columns: Iterable[str]) -> list[str]:
        """Return the requested columns that must be fetched from the dimension."""
        available = {
            *dimension.columns,
            *([CUSTOMER_IDENTITY] if dimension == CUSTOMER else []),
        }
        return [
            name
            for name in columns
            if name in available and name not in self._fact.columns
        ]

    def _lines(
        self, columns: Collection[str], always_joined: Collection[Dimension]
    ) -> DataFrame:
        df = self._fact
        requested = {
            dimension: self._asked_of(dimension, columns) for dimension in DIMENSIONS
        }
        # Joins that add no columns go first, while the rows are narrow. Otherwise join customers
        # last, which keeps an order's lines co-located for downstream aggregations.
        join_order = sorted(
            (PRODUCT, CUSTOMER), key=lambda dimension: bool(requested[dimension])
        )
        lookups = {
            dimension: partial(self._linked, dimension, requested[dimension])
            for dimension in join_order
            if requested[dimension] or dimension in always_joined
        }
        for dimension, lookup in run_concurrently(df.sparkSession, lookups).items():
            join_key = dimension.link
            df = self._join(
                df, lookup.select(join_key, *requested[dimension]), join_key, "left"
            )
        return df.select(*columns)

    def _join(
        self,
        df: DataFrame,
        dim_df: DataFrame,
        join_key: str,
        how: str,
        grouped: bool = False,
    ) -> DataFrame:
        return df.join(dim_df, join_key, how)


def get_order_date_range(lines: DataFrame) -> DataFrame:
    """Return a single row with the earliest and latest order date as an array."""
    return lines.agg(array(F.min("order_date"), F.max("order_date")).alias("span"))


def _with_periods(lines: DataFrame) -> DataFrame:
    periods = (
        _PARTITION_PERIOD_EXPRESSIONS
        if MONTH_COLUMN in lines.columns
        else PERIOD_EXPRESSIONS
    )
    missing = (
        f"{sql} AS {name}" for name, sql in periods.items() if name not in lines.columns
    )
    return lines.selectExpr("*", *missing)


def _with_customer_identity(customers: DataFrame) -> DataFrame:
    """Add a unique row identifier, numbering duplicates per input partition to avoid skew."""
    partition_by = ["customer_id", "_origin"]
    row_number = F.row_number().over(
        Window.partitionBy(partition_by).orderBy(*CUSTOMER.key_order)
    )
    with_partition_id = customers.withColumn("_origin", spark_partition_id())
    return with_partition_id.withColumn(
        CUSTOMER_IDENTITY, struct(*partition_by, row_number)
    )


class StoredStar(Star):
    """A star backed by four prebuilt tables, joined on surrogate keys only when needed.

    If the fact includes its partition column, filters on period columns prune partitions. ``span``
    overrides the fact's own order date range. Set ``computed`` if the fact is recomputed on every
    read, so that it is materialized before repeated reads.
    """

    _multiplying = ()

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        span: DataFrame | None = None,
        computed: bool = False,
    ) -> None:
        self._tables = tables
        self._span = span
        self._computed = computed

    def stored(self, *columns: str) -> Star:
        return super().stored(*columns) if self._computed else self

    def described_lines(self, *columns: str) -> DataFrame:
        return (
            self.lines(*columns)
            if self._computed
            else super().described_lines(*columns)
        )

    def order_span(self) -> DataFrame:
        return super().order_span() if self._span is None else self._span

    @cached_property
    def _fact(self) -> DataFrame:
        join_keys = (f"{dimension.key} AS {dimension.link}" for dimension in DIMENSIONS)
        identity = f"{CUSTOMER.key} AS {CUSTOMER_IDENTITY}"
        return _with_periods(
            self._tables[schemas.FACT_SALES].selectExpr("*", *join_keys, identity)
        )

    def _linked(self, dimension: Dimension, columns: Collection[str]) -> DataFrame:
        return self._tables[dimension.table].selectExpr(
            "*", f"{dimension.key} AS {dimension.link}"
        )

    def join(
        self, df: DataFrame, dimension: Dimension, *columns: str, how: str = "inner"
    ) -> DataFrame:
        if how == "inner" and not columns:
            # The key constraints guarantee exactly one dimension row for every non-null key.
            return df.filter(isnotnull(dimension.link))
        return super().join(df, dimension, *columns, how=how)

    def calendar(self) -> DataFrame:
        return self._tables[schemas.DIM_DATE]


class DerivedStar(Star):
    """A star computed on demand from the clean tables, for queries that run before any load.

    Lines are joined directly to each dimension on its business key. Assigning surrogate keys
    requires a sort, so it is deferred until a dimension's surrogate key is requested.

    A filter on a parsed date cannot be pushed down to a scan of raw numeric dates. Instead,
    ``sales_between`` reads the clean sales for an inclusive range of order years.
    """

    _multiplying = DIMENSIONS

    def __init__(
        self,
        read_clean: TableReader,
        sales_between: Callable[[int, int], DataFrame] | None = None,
    ) -> None:
        self._clean = read_clean
        self._sales_between = sales_between
        self._numbered: dict[Dimension, DataFrame] = {}
        self._members: dict[Dimension, DataFrame] = {}

    def with_stored_members(self) -> Star:
        staged = copy(self)
        tasks = {
            dim: partial(scratch.stage, dim.members(self._clean)) for dim in DIMENSIONS
        }
        staged._members = run_concurrently(self._fact.sparkSession, tasks)
        return staged

    def pruned_to(self, years: Collection[int]) -> Star:
        if not years or self._sales_between is None:
            return self
        pruned = copy(self)
        pruned._fact = _with_periods(
            order_lines(self._sales_between(min(years), max(years)))
        )
        return pruned

    @cached_property
    def _fact(self) -> DataFrame:
        return _with_periods(order_lines(self._clean(schemas.SALES)))

    def _linked(self, dimension: Dimension, columns: Collection[str]) -> DataFrame:
        if dimension.key in columns and dimension not in self._numbered:
            self._numbered[dimension] = dimension.build(self._clean)
        if dimension in self._numbered:
            df = self._numbered[dimension]
        elif dimension in self._members:
            df = self._members[dimension]
        else:
            df = dimension.members(self._clean)
        if CUSTOMER_IDENTITY in columns:
            df = _with_customer_identity(df)
        return df.withColumn(dimension.link, dimension.business_key())

    def _join(
        self,
        df: DataFrame,
        dim_df: DataFrame,
        join_key: str,
        how: str,
        grouped: bool = False,
    ) -> DataFrame:
        # Unlike a surrogate key, a business key can also be skewed on the dimension side.
        return SkewJoinTable(dim_df, join_key).joined_to(df, how, grouped)

    def calendar(self) -> DataFrame:
        return build_calendar(self._clean(schemas.SALES))
