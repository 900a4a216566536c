"""All dashboard pages, filtered by a shared slicer selection."""

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, zeroifnull

from starmart.dashboard import customers, drillthrough, overview, periods, products
from starmart.dashboard.measures import Selection, slice_star
from starmart.model.star import Star
from starmart.operators.reshape import union_all

_BREAKDOWN_COLUMNS = ("category", "country", "product_line", "age_group")


class Dashboard:
    """A star filtered by slicers. Each takes one or more values and is ignored if omitted or None.

    Prior-period comparisons read data outside the selected dates, and ages are unaffected by
    slicers.
    """

    def __init__(self, star: Star, selection: Selection) -> None:
        self._star = star
        self.selection = {
            name: _as_collection(value)
            for name, value in selection.items()
            if value is not None
        }

    @cached_property
    def sliced(self) -> Star:
        """The star filtered to the selected lines, for use with any other chart or analysis."""
        return slice_star(self._star, self.selection)

    def cards(self) -> DataFrame:
        """Return the ten KPIs as ``measure`` and ``figure``; a count over no lines is 0."""
        repeat_stats = customers.repeat_customers(self.sliced).filter("all_years")
        coverage = products.compute_product_coverage(self.sliced).filter(
            "all_categories"
        )
        counts = repeat_stats.select("repeat_customers"), coverage.drop(
            "all_categories", "category"
        )
        totals = (
            rows.agg(*(zeroifnull(F.sum(name)).alias(name) for name in rows.columns))
            for rows in counts
        )
        return union_all(
            map(
                _unpivot_metrics,
                [overview.compute_executive_kpis(self._star, self.selection), *totals],
            )
        )

    def months(self) -> DataFrame:
        """Return sales, running totals and growth for each month that has selected lines."""
        monthly = periods.compute_monthly_time_intelligence(
            self._star, (), self.selection, ["line_count"]
        )
        return monthly.filter("line_count > 0").drop("line_count")

    def breakdowns(self) -> DataFrame:
        """Return selected sales and shares by category, country, product line and age group."""
        sales = overview.sales_by_attribute(self.sliced)
        return sales.filter(col("attribute").isin(*_BREAKDOWN_COLUMNS)).drop(
            "second_value"
        )

    def order_lines(
        self, customer_key: int | None = None, product_key: int | None = None
    ) -> DataFrame:
        """Drill through to the selected lines of one customer or product."""
        return drillthrough.order_detail(self.sliced, customer_key, product_key)

    def figures(self) -> DataFrame:
        """Return the metrics of all pages as ``visual``, ``label``, ``measure`` and ``figure``."""
        month_labels = {
            "visual": lit("month"),
            "label": expr("left(string(month_start), 7)"),
        }
        renames = {"attribute": "visual", "attribute_value": "label"}
        parts = [
            _unpivot_metrics(
                self.months().withColumns(month_labels).drop("month_start"),
                "visual",
                "label",
            ),
            _unpivot_metrics(
                self.breakdowns().withColumnsRenamed(renames), "visual", "label"
            ),
            self.cards().withColumn("visual", lit("cards")),
        ]
        return union_all(parts)


def _as_collection(value: object) -> Collection:
    return (
        value
        if isinstance(value, Collection) and not isinstance(value, str)
        else [value]
    )


def _unpivot_metrics(rows: DataFrame, *labels: str) -> DataFrame:
    metrics = rows.unpivot(list(labels), None, "measure", "figure")
    return metrics.withColumn("figure", col("figure").cast("double"))
