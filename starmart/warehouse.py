"""Access to a warehouse's layers, audit log and SQL views."""

import re
import threading
import zlib
from datetime import date
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from starmart.catalog import has_current_views, replace_views
from starmart.model.reports import REPORTS
from starmart.model.star import Star, StoredStar, get_order_date_range
from starmart.schemas import FACT_SALES, STAR_SCHEMAS
from starmart.session import force_skew_join_optimisation
from starmart.sources.extracts import BUSINESS_DATE, Extracts
from starmart.storage import scratch
from starmart.storage.folder import Folder
from starmart.storage.layer import (
    Layer,
    MissingTableError,
    SnapshotReader,
    TableVersion,
)

LOAD_TIMESTAMP_COLUMN = "dwh_create_date"
REPORT_LAYER = "report"

AUDIT_SCHEMA = (
    "run_id string, layer string, step string, started_at timestamp, "
    "seconds double, rows bigint, error string"
)

# Maps each session to the warehouse that its temporary views point to.
_REGISTERED_VIEW_LOCATIONS: WeakKeyDictionary[SparkSession, str] = WeakKeyDictionary()

# All sessions of an application share one catalog, and any reader may be the first to populate it.
_CATALOG_LOCK = threading.RLock()


class Warehouse:
    """The layered tables stored under one root location.

    ``bronze`` holds the raw source data, ``silver`` the cleaned data and ``gold`` the star
    schema; the report layer is two views over gold. ``dashboard`` is the data model for charts.

    Without a location, the warehouse is stored in shared scratch space until the application exits.
    """

    def __init__(self, spark: SparkSession, location: str | None = None) -> None:
        force_skew_join_optimisation(spark)
        self.spark = spark
        if location is None:
            location = scratch.create_scratch_folder(spark, "warehouse").path
        self.folder = Folder(spark, str(location))
        self.audit_folder = self.folder / "audit"
        self.bronze, self.silver, self.gold, self.dashboard = (
            Layer(self.folder, name, self._move_views)
            for name in ("bronze", "silver", "gold", "dashboard")
        )
        self.report = Layer(self.folder, REPORT_LAYER)

    def live(self, job_name: str) -> Layer:
        """Return the layer that a merge or streaming job updates between full loads.

        Each job has its own layer, so the jobs can run concurrently.
        """
        return Layer(self.folder, f"live/{job_name}", self._move_views)

    def layers(self) -> list[Layer]:
        """Return all data layers, including those of merge and streaming jobs."""
        live_layers = map(self.live, (self.folder / "live").names())
        return [self.bronze, self.silver, self.gold, self.dashboard, *live_layers]

    def create(self) -> None:
        """Create the bronze, silver, gold and report layers if they do not exist."""
        for layer in (self.bronze, self.silver, self.gold, self.report):
            layer.create()

    def exists(self) -> bool:
        """Return whether a warehouse exists at this location."""
        return any(layer.exists() for layer in (self.bronze, self.silver, self.gold))

    @property
    def raw(self) -> SnapshotReader:
        """A reader for the raw tables in the current bronze snapshot."""
        return self.bronze.reader()

    @property
    def clean(self) -> SnapshotReader:
        """A reader for the current silver snapshot that drops the load timestamp column."""
        return SnapshotReader(
            self.silver, self.silver.current(), hidden=(LOAD_TIMESTAMP_COLUMN,)
        )

    def star(self) -> Star:
        """Return the star schema pinned to the current gold snapshot, unaffected by later loads."""
        return read_stored_star(self.gold, self.gold.current().tables)

    def share(self, prefix: str | None = None) -> str:
        """Register the star schema and reports as catalog views, and return their name prefix.

        Any session can then query ``<prefix>gold.fact_sales`` or ``<prefix>report.customers``. The
        prefix is persisted, so later loads from any session refresh the views. It defaults to the
        previously used prefix, or else one unique to this location.
        """
        if prefix is None and (prefix := self.shared_prefix()) is None:
            name = re.sub("[^a-z0-9]", "_", self.folder.uri.rpartition("/")[2].lower())
            prefix = f"{name}_{zlib.crc32(self.folder.uri.encode()):08x}_"
        if not re.fullmatch(r"\w*", prefix, re.ASCII):
            raise ValueError(
                f"A prefix may have only letters, digits and underscores: {prefix}"
            )
        with _CATALOG_LOCK:
            replace_views(self.gold, self.report, prefix)
            if prefix != self.shared_prefix():
                self.report.publish(
                    self.report.current(), [], **{self.folder.uri: prefix}
                )
        return prefix

    def shared_prefix(self) -> str | None:
        """Return the catalog prefix, if any. A copy of a shared warehouse does not inherit it."""
        return self.report.current().notes.get(self.folder.uri)

    def report_view(self, name: str) -> DataFrame:
        """Read the ``customers`` or ``products`` report through its catalog view."""
        with _CATALOG_LOCK:
            prefix = self.shared_prefix()
            if prefix is None or not has_current_views(self.gold, self.report, prefix):
                prefix = self.share()
        return self.spark.table(f"{prefix}{REPORT_LAYER}.{name}")

    def register_views(self) -> dict[tuple[str, str], DataFrame]:
        """Register a temporary view ``<layer>_<name>`` for every table and both reports.

        The views are refreshed whenever this session publishes to the warehouse; call again to
        pick up loads from other sessions. Returns the views keyed by layer and name.
        """
        _REGISTERED_VIEW_LOCATIONS[self.spark] = self.folder.path
        return {
            key: df
            for layer in self.layers()
            for key, df in self._register(layer).items()
        }

    def _register(self, layer: Layer) -> dict[tuple[str, str], DataFrame]:
        versions = layer.current().tables
        prefix = layer.name.replace("/", "_")
        views = {
            (prefix, name): layer.read(version) for name, version in versions.items()
        }
        if layer is self.gold and versions:
            star = read_stored_star(layer, versions)
            views |= {
                (REPORT_LAYER, name): report(star) for name, report in REPORTS.items()
            }
        for name_parts, df in views.items():
            df.createOrReplaceTempView("_".join(name_parts))
        return views

    def _move_views(self, layer: Layer) -> None:
        if _REGISTERED_VIEW_LOCATIONS.get(self.spark) == self.folder.path:
            self._register(layer)
        if layer is self.gold and self.shared_prefix() is not None:
            self.share()

    def audit(self) -> DataFrame:
        """Read the audit log: every load step with its row count, duration and error, if any."""
        self.audit_folder.create()
        return self.spark.read.schema(AUDIT_SCHEMA).json(self.audit_folder.path)

    def unused_folders(self, keep: int = 2) -> list[str]:
        """List the data folders not referenced by the last ``keep`` snapshots of any layer.

        They hold superseded table versions and orphaned output of failed loads. No job deletes
        them, as a reader may still hold an old snapshot; remove them only when no load is running.
        """
        layers = self.layers()
        referenced = {
            f"{version.home}/{folder}"
            for layer in layers
            for snapshot in layer.history(keep)
            for version in snapshot.tables.values()
            for folder in version.folders
        }
        all_folders = (folder for layer in layers for folder in layer.data_folders())
        return [
            (self.folder / folder).path
            for folder in all_folders
            if folder not in referenced
        ]


def read_stored_star(layer: Layer, versions: dict[str, TableVersion]) -> Star:
    """Read a star schema from table versions, using its first and last month for the date range."""
    if not versions.keys() >= STAR_SCHEMAS.keys():
        raise MissingTableError(f"No star schema is published in {layer.folder.path}")
    tables = {
        name: layer.read(versions[name], with_partition=True) for name in STAR_SCHEMAS
    }
    months = sorted(versions[FACT_SALES].partitions - {0})
    boundary_months, _ = versions[FACT_SALES].split(months[:1] + months[-1:])
    return StoredStar(tables, get_order_date_range(layer.read(boundary_months)))


def open_location(
    spark: SparkSession, location: str, today: date = BUSINESS_DATE
) -> Warehouse | Extracts:
    """Open the location as a warehouse if one exists, otherwise as a folder of typed extracts."""
    warehouse = Warehouse(spark, location)
    return warehouse if warehouse.exists() else Extracts(spark, location, today)


def open_star(spark: SparkSession, location: str) -> Star:
    """Return the star schema of a warehouse or of a folder of typed extracts."""
    return open_location(spark, location).star()
