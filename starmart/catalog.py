"""Publish the star tables and reports as Spark catalog views that any session can query.

With a metastore the views outlive the application, so BI tools can connect to them directly.
Each view is pinned to one snapshot's files, so a report never mixes tables from different loads.
"""

from functools import partial

from starmart.model.facts import FACT_COLUMNS
from starmart.model.reports import REPORT_STATEMENTS
from starmart.schemas import FACT_SALES, STAR_SCHEMAS
from starmart.session import run_concurrently
from starmart.storage.layer import Layer, Snapshot
from starmart.storage.upsert import MONTH_COLUMN


def replace_views(gold: Layer, report: Layer, prefix: str) -> None:
    """Point ``<prefix>gold.*`` and ``<prefix>report.*`` at the current gold snapshot."""
    reader, spark = gold.reader(), gold.spark
    table_queries = {
        name: f"({gold.query(reader.version(name))})" for name in STAR_SCHEMAS
    }
    fact_query = table_queries[FACT_SALES]
    last_month = max(reader.version(FACT_SALES).partitions, default=0)
    date_range_query = f"(SELECT array(NULL, max(order_date)) AS span FROM {fact_query} WHERE {MONTH_COLUMN} = {last_month})"
    table_queries[FACT_SALES] = f"SELECT {', '.join(FACT_COLUMNS)} FROM {fact_query}"

    views = {f"{gold.name}.{name}": query for name, query in table_queries.items()}
    for name, (query, dimension) in REPORT_STATEMENTS.items():
        views[f"{report.name}.{name}"] = query.format(
            fact=fact_query, members=table_queries[dimension], span=date_range_query
        )
    for layer in (gold, report):
        # Dropping a database deletes its location, so use a folder that holds no data.
        location = (layer.folder / "_database").qualified_path
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {prefix}{layer.name} LOCATION {location!r}"
        )

    def create_or_alter_view(name: str) -> None:
        # CREATE OR REPLACE drops the view first, so a concurrent reader could find it missing.
        ddl_command = (
            "ALTER" if spark.catalog.tableExists(f"{prefix}{name}") else "CREATE"
        )
        spark.sql(f"{ddl_command} VIEW {prefix}{name} AS {views[name]}")

    run_concurrently(
        spark, {name: partial(create_or_alter_view, name) for name in views}
    )
    spark.sql(
        f"COMMENT ON DATABASE {prefix}{report.name} IS '{_format_snapshot_comment(reader.snapshot)}'"
    )


def has_current_views(gold: Layer, report: Layer, prefix: str) -> bool:
    """Return whether this catalog's views point at the current snapshot.

    They can be stale if a load ran against a different catalog.
    """
    catalog = gold.spark.catalog
    database = f"{prefix}{report.name}"
    comment = (
        catalog.databaseExists(database) and catalog.getDatabase(database).description
    )
    return comment == _format_snapshot_comment(gold.current())


def _format_snapshot_comment(snapshot: Snapshot) -> str:
    return f"Reports on gold snapshot {snapshot.number}"
