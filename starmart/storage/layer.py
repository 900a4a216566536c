"""A group of Parquet tables that are committed atomically through snapshots.

Data is never overwritten. Each write goes to a new folder, which becomes visible to readers only
once a small snapshot file references it::

    <warehouse>/<layer>/<table>/dwh_load=<id>/[<partition>=<value>/]part-*.parquet
    <warehouse>/<layer>/_snapshots/<number>.json

A job that fails before publishing leaves only unreferenced folders, so it is safe to retry.
A reader sees a consistent set of tables for as long as it holds its snapshot.

Upserts are merge-on-read: a job writes only the new rows for the changed keys. Readers filter out
the rows that earlier loads hold for those keys, until small loads are compacted into one.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr, lit, spark_partition_id
from pyspark.sql.types import StructType

from starmart.storage.folder import Folder

LOADS_PER_COMPACTION = 8

_LOAD_COLUMN = "dwh_load"

# Non-null on rows that supersede earlier rows with the same key: true for deletes, else false.
_TOMBSTONE_COLUMN = "dwh_removed"


class MissingTableError(LookupError):
    """Raised when a table has not been published in the layer."""


class PublishConflictError(RuntimeError):
    """Raised when a concurrent job published to the layer first."""


class Partitioning(NamedTuple):
    """Partitions a table by ``column``, which is derived from an integer SQL ``expression``.

    Rows are shuffled into evenly sized files. With ``cluster_by``, each file of a partition holds
    a narrow range of that column, and ``sort_by`` sorts the rows within a file. Parquet statistics
    then let a lookup skip most files on ``cluster_by`` and most pages on ``sort_by``.
    """

    column: str
    expression: str
    cluster_by: str | None = None
    sort_by: str | None = None

    def distribute(self, df: DataFrame) -> DataFrame:
        """Add the partition column and repartition, spreading hot keys over several ranges."""
        df = df.withColumn(self.column, expr(self.expression))
        if not self.cluster_by:
            return df.hint("rebalance", self.column)
        salted_df = df.withColumn("_origin", spark_partition_id())
        return salted_df.repartitionByRange(
            self.column, self.cluster_by, "_origin"
        ).drop("_origin")


class Load(NamedTuple):
    """Metadata for one write: its row count and whether its rows may supersede earlier ones."""

    rows: int
    amends: bool


@dataclass(frozen=True)
class TableVersion:
    """The data folders and metadata of one version of a table.

    ``home`` is relative to the warehouse and ``folders`` are relative to ``home``, so a
    warehouse can be copied or moved. ``loads`` are in write order, and ``key`` is the SQL for the
    merge key on which later loads supersede earlier ones. ``rows_written`` and ``totals`` are the
    metrics observed during the latest write.
    """

    name: str
    home: str
    folders: list[str]
    schema: dict[str, Any]
    partitioning: Partitioning | None
    rows_written: int
    loads: dict[str, Load]
    key: str | None = None
    totals: dict[str, int] = field(default_factory=dict)

    @property
    def partitions(self) -> set[int]:
        """The partition values of all non-empty partitions."""
        return set(map(_parse_partition_value, self.folders))

    def only(self, folders: Iterable[str]) -> "TableVersion":
        """Return this version restricted to the given folders."""
        selected_folders = list(folders)
        loads = {
            load_id: self.loads[load_id]
            for load_id in map(_parse_load_id, selected_folders)
        }
        return replace(self, folders=selected_folders, loads=loads)

    def split(
        self, partitions: Collection[int]
    ) -> tuple["TableVersion", "TableVersion"]:
        """Split this version into the given partitions and the remaining ones."""
        matching = [
            folder
            for folder in self.folders
            if _parse_partition_value(folder) in partitions
        ]
        return self.only(matching), self.without(matching)

    def without(self, folders: Iterable[str]) -> "TableVersion":
        """Return this version excluding the given folders, such as those of an earlier version."""
        excluded = set(folders)
        return self.only(folder for folder in self.folders if folder not in excluded)

    def added_to(self, previous: "TableVersion | None") -> "TableVersion":
        """Return a version with this version's loads appended to those of ``previous``."""
        if previous is None:
            return self
        combined = replace(
            self, loads=previous.loads | self.loads, key=self.key or previous.key
        )
        return combined.only(
            previous.folders + (self.folders if self.rows_written else [])
        )


@dataclass(frozen=True)
class Snapshot:
    """The published state of a layer. ``notes`` holds the publishing jobs' progress metadata."""

    number: int = 0
    tables: dict[str, TableVersion] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> "Snapshot":
        """Parse the contents of a snapshot file."""
        payload = json.loads(text)
        tables = {}
        for name, table in payload["tables"].items():
            partitioning = table["partitioning"] and Partitioning(
                *table["partitioning"]
            )
            raw_loads = table.get("loads") or dict.fromkeys(
                map(_parse_load_id, table["folders"]), (0, False)
            )
            loads = {load_id: Load(*values) for load_id, values in raw_loads.items()}
            tables[name] = TableVersion(
                **{**table, "partitioning": partitioning, "loads": loads}
            )
        return cls(payload["number"], tables, payload["notes"])


@dataclass(frozen=True)
class SnapshotReader:
    """Reads tables by name from a single snapshot, dropping the ``hidden`` columns."""

    layer: "Layer"
    snapshot: Snapshot
    hidden: tuple[str, ...] = ()

    def __call__(self, name: str) -> DataFrame:
        return self.layer.read(self.version(name)).drop(*self.hidden)

    def version(self, name: str) -> TableVersion:
        """Return the snapshot's version of a table."""
        if name not in self.snapshot.tables:
            raise MissingTableError(
                f"{name} is not published in {self.layer.folder.path}"
            )
        return self.snapshot.tables[name]


class Layer:
    """A warehouse layer. Supports a single writer at a time and many concurrent readers."""

    def __init__(
        self,
        warehouse: Folder,
        name: str,
        on_publish: Callable[["Layer"], None] | None = None,
    ) -> None:
        self._on_publish = on_publish
        self.spark = warehouse.spark
        self.name = name
        self.folder = warehouse / name
        self._warehouse = warehouse
        self._snapshots = self.folder / "_snapshots"
        self._latest_seen = Snapshot()

    def create(self) -> None:
        """Create the layer if it does not exist."""
        self._snapshots.create()

    def exists(self) -> bool:
        """Return whether the layer has been created or published to."""
        return self._snapshots.exists()

    def history(self, count: int) -> list[Snapshot]:
        """Return the last ``count`` snapshots, oldest first."""
        file_names = self._snapshots.names()[-count:]
        return [
            Snapshot.from_json(self._snapshots.read_text(name)) for name in file_names
        ]

    def current(self) -> Snapshot:
        """Return the latest snapshot, or an empty one if nothing has been published."""
        # Cached because streams call this on every batch and listing slows as snapshots accumulate.
        cached_number = self._latest_seen.number
        if (
            cached_number == 0
            or (self._snapshots / _snapshot_file_name(cached_number + 1)).exists()
        ):
            self._latest_seen = next(iter(self.history(1)), Snapshot())
        return self._latest_seen

    def data_folders(self) -> Iterator[str]:
        """Yield every data folder in the layer, published or not, relative to the warehouse."""
        for table in self.folder.names():
            for load_dir in (self.folder / table).names():
                folder = f"{self.name}/{table}/{load_dir}"
                partitions = [
                    name for name in (self._warehouse / folder).names() if "=" in name
                ]
                yield from [f"{folder}/{partition}" for partition in partitions] or [
                    folder
                ]

    def reader(self, snapshot: Snapshot | None = None) -> SnapshotReader:
        """Return a table reader pinned to ``snapshot``, which defaults to the current one."""
        return SnapshotReader(self, snapshot or self.current())

    def table(self, name: str) -> DataFrame:
        """Read a table from the current snapshot."""
        return self.reader()(name)

    def read(self, version: TableVersion, with_partition: bool = False) -> DataFrame:
        """Read a table version, published or not.

        ``with_partition`` includes the partition column, so filters on it can prune partitions.
        """
        df = self._latest(version)
        if version.key:
            df = df.filter(f"{_TOMBSTONE_COLUMN} IS NOT TRUE")
        return df.select(_schema(version, with_partition).names)

    def written_rows(self, version: TableVersion) -> DataFrame:
        """Read every row in a version's folders, including superseded rows and tombstones."""
        schema = (
            _schema(version, True)
            .add(_TOMBSTONE_COLUMN, "boolean")
            .add(_LOAD_COLUMN, "string")
        )
        if not version.folders:
            return self.spark.sql(_empty_table_sql(schema))
        table_root = self._warehouse / version.home
        reader = self.spark.read.schema(schema).option("basePath", table_root.path)
        return reader.parquet(
            *((table_root / folder).path for folder in version.folders)
        )

    def _latest(self, version: TableVersion) -> DataFrame:
        df = self.written_rows(version)
        if not version.key or len(version.loads) < 2:
            return df
        return self.spark.sql(_not_superseded_sql(version, "{rows}"), rows=df)

    def query(self, version: TableVersion) -> str:
        """Build view SQL that reads a version and its partition column directly from files."""
        schema = _schema(version, True)
        if not version.folders:
            return _empty_table_sql(schema)
        columns, selects = ", ".join(schema.names), []
        for load_id, load in version.loads.items():
            path = (
                self._warehouse / version.home / f"{_LOAD_COLUMN}={load_id}"
            ).qualified_path
            tombstone = (
                _TOMBSTONE_COLUMN
                if load.amends
                else f"boolean(NULL) AS {_TOMBSTONE_COLUMN}"
            )
            select = f"SELECT {columns}, {tombstone}, '{load_id}' AS {_LOAD_COLUMN} FROM parquet.`{path}`"
            if version.partitioning:
                values = (
                    str(_parse_partition_value(folder))
                    for folder in version.folders
                    if load_id in folder
                )
                select += (
                    f" WHERE {version.partitioning.column} IN ({', '.join(values)})"
                )
            selects.append(select)
        subquery = " UNION ALL ".join(selects)
        if version.key:
            subquery = _not_superseded_sql(version, f"({subquery})")
        return (
            f"SELECT {columns} FROM ({subquery}) WHERE {_TOMBSTONE_COLUMN} IS NOT TRUE"
        )

    def write(
        self,
        name: str,
        df: DataFrame,
        partitioning: Partitioning | None = None,
        totals: Mapping[str, str] | None = None,
    ) -> TableVersion:
        """Write a DataFrame as a new, unpublished version of a table.

        ``totals`` are SQL aggregates that are observed during the write and saved with the version.
        """
        load_id = uuid.uuid4().hex
        folders = [f"{_LOAD_COLUMN}={load_id}"]
        target = self.folder / name / folders[0]
        schema = df.drop(_TOMBSTONE_COLUMN).schema.jsonValue()
        is_upsert = _TOMBSTONE_COLUMN in df.columns
        metrics = {"rows": "count(*)", **(totals or {})}
        observation = Observation()
        if partitioning:
            df = partitioning.distribute(df)
        df = df.observe(
            observation, *(expr(sql).alias(metric) for metric, sql in metrics.items())
        )
        if partitioning and partitioning.sort_by:
            df = df.sortWithinPartitions(partitioning.column, partitioning.sort_by)
        df.write.parquet(target.path, partitionBy=partitioning and partitioning.column)
        if partitioning:
            folders = [f"{folders[0]}/{partition}" for partition in target.names()]
        observed = dict(observation.get)
        row_count = observed.pop("rows")
        table_root = f"{self.name}/{name}"
        loads = {load_id: Load(row_count, is_upsert)}
        return TableVersion(
            name,
            table_root,
            folders,
            schema,
            partitioning,
            row_count,
            loads,
            None,
            observed,
        )

    def write_changes(
        self,
        name: str,
        key: str,
        upserts_df: DataFrame,
        deletes_df: DataFrame | None = None,
    ) -> TableVersion:
        """Write upserts that, once appended, replace all earlier rows with the same ``key``.

        ``key`` is a comma-separated list of SQL expressions, compared null-safely. A table must
        always use the same key. The keys in ``deletes_df`` are deleted by writing tombstones.
        """
        changes_df = upserts_df.withColumn(_TOMBSTONE_COLUMN, lit(False))
        if deletes_df is not None:
            changes_df = changes_df.unionByName(
                deletes_df.withColumn(_TOMBSTONE_COLUMN, lit(True))
            )
        return replace(self.write(name, changes_df), key=key)

    def append(
        self, existing: TableVersion | None, increment: TableVersion
    ) -> TableVersion:
        """Append a load to the existing version, compacting if small loads have accumulated.

        Compaction starts at a load only once the later ones total at least as many rows. This keeps
        both the number of loads and the number of rewrites per row logarithmic.
        """
        version = increment.added_to(existing)
        load_ids = list(version.loads)
        row_counts = [load.rows for load in version.loads.values()]
        for start in range(len(load_ids) - LOADS_PER_COMPACTION + 1):
            if row_counts[start] <= sum(row_counts[start + 1 :]):
                return self._compacted(version, load_ids[start:])
        return version

    def _compacted(
        self, version: TableVersion, load_ids: Collection[str]
    ) -> TableVersion:
        """Compact the given loads, which must be the most recent ones, into a single load."""
        newer = version.only(
            folder for folder in version.folders if _parse_load_id(folder) in load_ids
        )
        older = version.without(newer.folders)
        if not older.folders:
            compacted = self.write(
                version.name, self.read(version), version.partitioning
            )
            return replace(compacted, totals=version.totals)
        df = self._latest(newer).select(*_schema(version).names, _TOMBSTONE_COLUMN)
        return self.write(version.name, df, version.partitioning).added_to(older)

    def publish(
        self, base: Snapshot, versions: Iterable[TableVersion], **notes: Any
    ) -> Snapshot:
        """Atomically commit the versions on top of ``base``, the snapshot the job started from."""
        tables = base.tables | {version.name: version for version in versions}
        snapshot = Snapshot(base.number + 1, tables, base.notes | notes)
        try:
            self._snapshots.add_text(
                _snapshot_file_name(snapshot.number), json.dumps(asdict(snapshot))
            )
        except FileExistsError as error:
            raise PublishConflictError(
                f"{self.folder.path} changed while this job ran; nothing was published"
            ) from error
        self._latest_seen = snapshot
        if self._on_publish:
            self._on_publish(self)
        return snapshot

    def compact(self) -> None:
        """Compact every table that appends or merges have fragmented into multiple loads."""
        base = self.current()
        fragmented = [
            version for version in base.tables.values() if len(version.loads) > 1
        ]
        if fragmented:
            self.publish(
                base,
                [self._compacted(version, version.loads) for version in fragmented],
            )


def _snapshot_file_name(number: int) -> str:
    return f"{number:012d}.json"


def _parse_load_id(folder: str) -> str:
    return folder.partition("/")[0].removeprefix(f"{_LOAD_COLUMN}=")


def _parse_partition_value(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _schema(version: TableVersion, with_partition: bool = False) -> StructType:
    schema = StructType.fromJson(version.schema)
    if with_partition and version.partitioning:
        schema.add(version.partitioning.column, "integer")
    return schema


def _empty_table_sql(schema: StructType) -> str:
    nulls = (
        f"CAST(NULL AS {column.dataType.simpleString()}) {column.name}"
        for column in schema
    )
    return f"SELECT {', '.join(nulls)} FROM range(0)"


def _not_superseded_sql(version: TableVersion, relation: str) -> str:
    """Build SQL that selects the rows of ``relation`` not superseded by a later load.

    ``greatest`` hides from the optimizer that the changed keys are already grouped, so that
    skew join handling can still split a hot key.
    """
    load_ids = ", ".join(f"'{load_id}'" for load_id in version.loads)
    key = f"struct({version.key})"
    rank = f"array_position(array({load_ids}), {_LOAD_COLUMN})"
    ranked = f"(SELECT *, {key} AS _key, {rank} AS _rank FROM {relation})"
    return f"""
        SELECT * FROM {ranked} LEFT ANTI JOIN (
            SELECT greatest(_key, _key) AS amended, max(_rank) AS latest FROM {ranked}
            WHERE _rank > 1 AND {_TOMBSTONE_COLUMN} IS NOT NULL GROUP BY _key
        ) ON _key = amended AND _rank < latest"""
