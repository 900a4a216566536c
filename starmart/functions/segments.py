"""Business segment and bucket definitions shared by reports, dashboards and streaming jobs."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from starmart.functions.text import UNKNOWN


@dataclass(frozen=True)
class Buckets:
    """Labelled ranges for bucketing integer values.

    ``up_to`` maps each label to its inclusive upper bound, in ascending order. Higher
    values are labelled ``above`` and null is labelled ``missing``.
    """

    up_to: dict[str, int]
    above: str
    missing: str

    @property
    def labels(self) -> list[str]:
        """Distinct labels in chart display order."""
        return list(dict.fromkeys([*self.up_to, self.above, self.missing]))

    def label_sql(self, value: str) -> str:
        """Build a SQL CASE expression that maps a value to its bucket label."""
        cases = " ".join(
            f"WHEN {value} <= {bound} THEN {name!r}"
            for name, bound in self.up_to.items()
        )
        return f"CASE WHEN {value} IS NULL THEN {self.missing!r} {cases} ELSE {self.above!r} END"

    def label(self, column: str) -> Column:
        """Return ``label_sql`` as a Column."""
        return expr(self.label_sql(column))


# Labels and thresholds used in the published reports; amounts are in whole currency units.
AGE_GROUPS = Buckets(
    {"Under 20": 19, "20-29": 29, "30-39": 39, "40-49": 49},
    above="50 and above",
    missing=UNKNOWN,
)
COST_RANGES = Buckets(
    {"Below 100": 99, "100-500": 500, "500-1000": 1000},
    above="Above 1000",
    missing="Above 1000",
)
PRODUCT_SEGMENTS = Buckets(
    {"Low-Performer": 9999, "Mid-Range": 50000},
    above="High-Performer",
    missing="Low-Performer",
)
ORDER_BUCKETS = Buckets(
    {"No orders": 0, "1 order": 1, "2 orders": 2, "3 orders": 3},
    above="4+ orders",
    missing="No orders",
)
CUSTOMER_SEGMENTS = ("VIP", "Regular", "New")
MIN_LIFESPAN_MONTHS = 12
VIP_SALES_THRESHOLD = 5000


def customer_segment_sql(
    lifespan: str,
    sales: str,
    months: int = MIN_LIFESPAN_MONTHS,
    vip_sales: int = VIP_SALES_THRESHOLD,
) -> str:
    """Build a SQL CASE expression that classifies customers as VIP, Regular or New.

    Customers whose orders span at least ``months`` are VIP if their sales exceed ``vip_sales``,
    otherwise Regular. A shorter lifespan, or a null lifespan or sales, gives New.
    """
    vip, regular, new = CUSTOMER_SEGMENTS
    return f"""CASE
        WHEN {lifespan} >= {months} AND {sales} > {vip_sales} THEN '{vip}'
        WHEN {lifespan} >= {months} AND {sales} IS NOT NULL THEN '{regular}'
        ELSE '{new}' END"""


def customer_segment(lifespan: str, sales: str, **thresholds: int) -> Column:
    """Return ``customer_segment_sql`` as a Column."""
    return expr(customer_segment_sql(lifespan, sales, **thresholds))
