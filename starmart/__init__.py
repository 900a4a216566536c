"""A sales data warehouse and analytics library built on Spark."""

from starmart.plans.refresh import refresh_warehouse
from starmart.session import build_session
from starmart.sources.extracts import Extracts
from starmart.warehouse import Warehouse, open_star

__all__ = ["Extracts", "Warehouse", "build_session", "open_star", "refresh_warehouse"]
