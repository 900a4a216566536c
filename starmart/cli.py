"""Load, check and query a sales warehouse."""

import argparse
import importlib
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starmart import schemas
from starmart.dashboard import measures
from starmart.dashboard.model import refresh_model
from starmart.dashboard.periods import DATE_ROLES
from starmart.model.reports import get_top_report_rows
from starmart.plans import layers
from starmart.plans.increments import apply_delivery
from starmart.plans.refresh import refresh_warehouse
from starmart.plans.run import LoadError, Run
from starmart.quality.gold import star_summary
from starmart.quality.silver import SilverChecks
from starmart.session import build_session
from starmart.sources.files import SourceFiles, SourceFilesError
from starmart.storage.layer import MissingTableError, PublishConflictError
from starmart.streaming.loads import ingest_files
from starmart.warehouse import Warehouse, open_location, open_star

_QUERY_PACKAGES = (
    "model",
    "quality",
    "analysis",
    "dashboard",
    "learning",
    "plans",
    "streaming",
)

# Default descending sort column for displaying each query, unless another order is requested.
_SORT_COLUMNS = {
    "customer_counts": "total_customers",
    "category_products": "total_products",
    "category_share": "total_sales",
    "cost_bands": "total_products",
    "customer_segment_counts": "total_customers",
    "revenue_by_customer": "total_revenue",
    "items_by_country": "total_sold_items",
}

# These errors have self-explanatory messages, so they are printed without a traceback.
_EXPECTED_ERRORS = (
    AnalysisException,
    LoadError,
    MissingTableError,
    PublishConflictError,
    SourceFilesError,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the functions defined in each package's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"starmart.{name}.queries") for name in _QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
    }


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.order_by:
        df = df.orderBy(options.order_by, ascending=not options.descending)
    if options.output:
        df.write.format(options.format).option("header", True).save(options.output)
    else:
        df.show(options.rows, truncate=False)


def _refresh(options: argparse.Namespace) -> None:
    """Rebuild the warehouse from CSV files and show the top ten rows of both reports."""
    warehouse = refresh_warehouse(
        build_session(),
        options.source,
        options.warehouse,
        options.at,
        strict=options.strict,
    )
    get_top_report_rows(warehouse.star()).show(truncate=False)


def _load(options: argparse.Namespace) -> None:
    """Reload one layer from its upstream source."""
    warehouse = Warehouse(build_session(), options.warehouse)
    run = Run(warehouse)
    if options.layer == "bronze":
        layers.load_bronze(run, SourceFiles.find(warehouse.spark, options.source))
    elif options.layer == "silver":
        layers.load_silver(run, warehouse.raw, options.at, strict=options.strict)
    elif options.layer == "gold":
        layers.load_gold(run, warehouse.clean)
    else:
        refresh_model(run).orderBy("measure", "label").show(100, truncate=False)


def _merge(options: argparse.Namespace) -> None:
    """Merge an incremental batch of CSV files into all three layers, writing only the changes."""
    warehouse = Warehouse(build_session(), options.warehouse)
    files = SourceFiles.find(warehouse.spark, options.source, complete=False)
    apply_delivery(Run(warehouse), files, options.at)


def _share(options: argparse.Namespace) -> None:
    """Keep star tables and reports synced to the catalog as <prefix>gold.* and <prefix>report.*."""
    prefix = Warehouse(build_session(), options.warehouse).share(options.prefix)
    print(f"The databases {prefix}gold and {prefix}report now follow this warehouse")


def _ingest(options: argparse.Namespace) -> None:
    """Append new CSV files from a folder to bronze, once or continuously."""
    bronze = Warehouse(build_session(), options.warehouse).bronze
    ingest_files(options.source, bronze, options.every).awaitTermination()


def _check(options: argparse.Namespace) -> bool:
    """Run data quality checks on the silver layer and the star schema; exit with 1 if any fails."""
    source = open_location(build_session(), options.location, options.today)
    silver_summary = (
        SilverChecks(source.raw, source.clean, options.today)
        .summary()
        .drop("rows_checked")
    )
    results = silver_summary.union(
        star_summary(source.star(), source.clean(schemas.SALES))
    ).collect()
    metrics = {name: value for name, value, _ in results}
    statuses = {name: passed for name, _, passed in results}
    statuses |= {
        name: str(metrics.get(name)) == expected for name, expected in options.expect
    }
    labels = {True: "ok", False: "FAILED", None: ""}
    for name, passed in statuses.items():
        print(f"{name:28}{metrics.get(name, 'no such figure'):>16}  {labels[passed]}")
    return False in statuses.values()


def _query(options: argparse.Namespace) -> None:
    """Run a named query."""
    query = named_queries()[options.name]
    parameters = inspect.signature(query).parameters
    if options.into and "folder" not in parameters:
        raise SystemExit(f"{options.name} stores nothing, so it takes no --into")
    optional_kwargs = {
        "location": options.into,
        "selection": _build_selection(options) or None,
        "customer_key": options.customer_key,
        "product_key": options.product_key,
    }
    query_kwargs = {
        name: value for name, value in optional_kwargs.items() if value is not None
    }
    if unsupported := sorted(query_kwargs.keys() - parameters.keys()):
        raise SystemExit(f"{options.name} takes no {unsupported[0].replace('_', ' ')}")
    df = query(build_session(), options.location, **query_kwargs)
    if options.name in _SORT_COLUMNS and not options.output:
        df = df.orderBy(_SORT_COLUMNS[options.name], ascending=False)
    _write_or_show(df, options)


def _build_selection(options: argparse.Namespace) -> measures.Selection:
    selection: dict[str, list[str]] = {}
    for column, value in options.where:
        selection.setdefault(column, []).append(value)
    return selection


def _measure(options: argparse.Namespace) -> None:
    """Evaluate dashboard measures for any grouping and slicer selection."""
    star = open_star(build_session(), options.location)
    selection = _build_selection(options)
    result = measures.evaluate_measures(
        star, options.measures, options.by, selection, options.date_role
    )
    _write_or_show(result, options)


def _sql(options: argparse.Namespace) -> None:
    """Run Spark SQL over views named <layer>_<table>, such as gold_fact_sales."""
    warehouse = Warehouse(build_session(), options.warehouse)
    warehouse.register_views()
    _write_or_show(warehouse.spark.sql(options.statement), options)


def _audit(options: argparse.Namespace) -> None:
    """Show the audit log of past load steps, newest first."""
    audit_log = Warehouse(build_session(), options.warehouse).audit()
    _write_or_show(audit_log.orderBy("started_at", ascending=False), options)


def _compact(options: argparse.Namespace) -> None:
    """Compact tables that streaming writes and merges have fragmented into many small folders."""
    for layer in Warehouse(build_session(), options.warehouse).layers():
        layer.compact()


def _unused(options: argparse.Namespace) -> None:
    """List the data folders that no recent snapshot references."""
    for path in Warehouse(build_session(), options.warehouse).unused_folders(
        options.keep
    ):
        print(path)


def _list(options: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in named_queries().items():
        print(f"{name:30}{inspect.getdoc(query)}")


def _pair(argument: str) -> tuple[str, str]:
    key, value = argument.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    argument_specs = {
        "source": {"help": "folder of CSV files"},
        "--source": {"default": ".", "help": "folder of CSV files, for bronze"},
        "warehouse": {"help": "location of the warehouse"},
        "location": {"help": "a warehouse, or a folder of typed Parquet extracts"},
        "layer": {"choices": ["bronze", "silver", "gold", "dashboard"]},
        "name": {
            "choices": named_queries(),
            "metavar": "name",
            "help": "see the list command",
        },
        "measures": {
            "nargs": "+",
            "choices": [*measures.AGGREGATES, *measures.FORMULAS],
        },
        "statement": {},
        "--by": {"nargs": "+", "default": [], "metavar": "COLUMN"},
        "--where": {
            "nargs": "+",
            "type": _pair,
            "default": [],
            "metavar": "COLUMN=VALUE",
        },
        "--customer-key": {"type": int, "help": "drill through to one customer"},
        "--product-key": {"type": int, "help": "drill through to one product"},
        "--strict": {
            "action": "store_true",
            "help": "refuse order lines with impossible dates",
        },
        "--prefix": {"help": "start of both databases' names; may be empty"},
        "--date-role": {"choices": list(DATE_ROLES.values()), "default": "order_date"},
        "--expect": {
            "nargs": "+",
            "type": _pair,
            "default": [],
            "metavar": "FIGURE=VALUE",
        },
        "--order-by": {"nargs": "+", "metavar": "COLUMN"},
        "--descending": {"action": "store_true"},
        "--at": {
            "type": datetime.fromisoformat,
            "default": datetime.now(),
            "help": "load time",
        },
        "--today": {"type": date.fromisoformat, "default": date.today()},
        "--every": {
            "metavar": "INTERVAL",
            "help": "keep running, such as every '5 minutes'",
        },
        "--into": {
            "metavar": "WAREHOUSE",
            "help": "where a load, merge or stream stores",
        },
        "--keep": {"type": int, "default": 2, "help": "snapshots to keep per layer"},
        "--rows": {"type": int, "default": 50, "help": "rows to show"},
        "--output": {"help": "write the whole result to this new folder"},
        "--format": {"choices": ["parquet", "csv", "json"], "default": "parquet"},
    }
    slicer_args = "--where", "--customer-key", "--product-key"
    output_args = "--order-by", "--descending", "--rows", "--output", "--format"
    for handler, argument_names in {
        _refresh: ("source", "warehouse", "--at", "--strict"),
        _load: ("layer", "warehouse", "--source", "--at", "--strict"),
        _merge: ("source", "warehouse", "--at"),
        _share: ("warehouse", "--prefix"),
        _ingest: ("source", "warehouse", "--every"),
        _check: ("location", "--today", "--expect"),
        _query: ("name", "location", "--into", *slicer_args, *output_args),
        _measure: (
            "location",
            "measures",
            "--by",
            "--where",
            "--date-role",
            *output_args,
        ),
        _sql: ("warehouse", "statement", *output_args),
        _audit: ("warehouse", *output_args),
        _compact: ("warehouse",),
        _unused: ("warehouse", "--keep"),
        _list: (),
    }.items():
        summary = handler.__doc__
        subparser = subparsers.add_parser(
            handler.__name__[1:], help=summary, description=summary
        )
        subparser.set_defaults(action=handler)
        for name in argument_names:
            subparser.add_argument(name, **argument_specs[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 for success, 1 for failed checks, 2 for a failed job."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    try:
        return 1 if options.action(options) else 0
    except _EXPECTED_ERRORS as error:
        print(error, file=sys.stderr)
        return 2
