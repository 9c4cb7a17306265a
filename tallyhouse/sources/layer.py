"""A group of Parquet tables with atomic multi-table commits.

Overwriting a Parquet folder in place loses the old rows if the job fails, and is not atomic across tables.
Instead, every write goes to a new folder, and a small versioned manifest (a release) lists the folders that
make up each table. Creating the manifest commits the change. Nothing is overwritten or deleted, which also
gives running queries snapshot isolation.
"""

import json
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.concurrency import map_concurrently
from tallyhouse.sources.files import Folder
from tallyhouse.sources.tables import literal_table

_UNPARTITIONED = ""

# Files are retained for every release, so compression ratio matters more than peak write speed.
_COMPRESSION = "zstd"


def _release_file(version: int) -> str:
    return f"_releases/{version:012}.json"


def _column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}


@dataclass
class StoredTable:
    """Table metadata: column types and the data folders of each partition."""

    columns: dict[str, str]
    partitions: dict[str, list[str]] = field(default_factory=dict)

    def folders(self, partitions: Iterable[object] | None = None) -> list[str]:
        """Return the folders of the given partitions, or of all partitions by default."""
        partition_values = (
            self.partitions
            if partitions is None
            else dict.fromkeys(map(str, partitions))
        )
        return [
            folder
            for value in partition_values
            for folder in self.partitions.get(value, ())
        ]

    def writes(self) -> dict[str, list[str]]:
        """Map each referenced write folder to its referenced ``column=value`` subfolders."""
        subfolders_by_write: dict[str, list[str]] = {}
        for folder in self.folders():
            table, write_id, *subfolder = folder.split("/")
            subfolders_by_write.setdefault(f"{table}/{write_id}", []).extend(subfolder)
        return subfolders_by_write

    def as_sql(self, layer_path: str, partition_col: str | None = None) -> str:
        """Build a Spark SQL query for the table, with the integer ``partition_col`` as the last column if given."""
        column_types = self.columns | ({partition_col: "int"} if partition_col else {})
        select_list = ", ".join(f"`{name}`" for name in column_types)
        scans = []
        for write_dir, subfolders in self.writes().items():
            predicate = " OR ".join(
                "`{}` = '{}'".format(*subfolder.split("=")) for subfolder in subfolders
            )
            scans.append(
                f"SELECT {select_list} FROM parquet.`{layer_path}/{write_dir}` WHERE {predicate or 'true'}"
            )
        null_columns = ", ".join(
            f"CAST(NULL AS {data_type}) AS `{name}`"
            for name, data_type in column_types.items()
        )
        return " UNION ALL ".join(scans) or f"SELECT {null_columns} WHERE false"


@dataclass
class Release:
    """A consistent snapshot of a layer. ``labels`` record what produced it."""

    layer: "Layer"
    number: int
    tables: dict[str, StoredTable]
    labels: dict[str, Any]

    def read(self, table: str, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given partitions."""
        if table not in self.tables:
            raise LookupError(f"{self.layer.path} has no published table {table}")
        return self._read_folders(table, self.tables[table].folders(partitions))

    def changes_since(
        self, previous: "Release", table: str, exclude_cols: Collection[str] = ()
    ) -> DataFrame:
        """Return the distinct rows whose count changed since ``previous``, with the signed ``difference``.

        Folders are immutable, so those shared by both releases are skipped. ``exclude_cols`` are dropped first.
        """
        new, old = (
            set(release.tables[table].folders()) for release in (self, previous)
        )
        added, removed = (
            self._read_folders(table, sorted(dirs)).drop(*exclude_cols)
            for dirs in (new - old, old - new)
        )
        deltas = added.withColumn("difference", F.lit(1)).union(
            removed.withColumn("difference", F.lit(-1))
        )
        net_changes = deltas.groupBy(*added.columns).agg(
            F.sum("difference").alias("difference")
        )
        return net_changes.filter(F.col("difference") != 0)

    def _read_folders(self, table: str, folders: Iterable[str]) -> DataFrame:
        schema = ", ".join(
            f"`{name}` {data_type}"
            for name, data_type in self.tables[table].columns.items()
        )
        paths = [f"{self.layer.path}/{folder}" for folder in folders]
        if not paths:
            return literal_table(self.layer.spark, [], schema)
        return self.layer.spark.read.schema(schema).parquet(*paths)


class Draft(Release):
    """An uncommitted release. The writer can read it back, but it is not visible to other readers."""

    def replace(
        self, table: str, rows: DataFrame, partition_col: Column | None = None
    ) -> None:
        """Replace the table's contents with ``rows``."""
        self.drop(table)
        self.append(table, rows, partition_col)

    def append(
        self, table: str, rows: DataFrame, partition_col: Column | None = None
    ) -> None:
        """Append rows, creating the table if needed. ``partition_col`` must be a named, non-null integer or date."""
        column_types = _column_types(rows.schema)
        metadata = self.tables.setdefault(table, StoredTable(column_types))
        if column_types != metadata.columns:
            raise ValueError(
                f"Table {table} has the columns {metadata.columns}, not {column_types}"
            )
        for value, folder in self._write(
            f"{table}/{uuid4().hex}", rows, partition_col
        ).items():
            metadata.partitions.setdefault(value, []).append(folder)

    def _write(
        self, folder: str, rows: DataFrame, partition_col: Column | None
    ) -> dict[str, str]:
        path = f"{self.layer.path}/{folder}"
        if partition_col is None:
            rows.write.parquet(path, compression=_COMPRESSION)
            return {_UNPARTITIONED: folder}
        output_df = rows.select("*", partition_col)
        output_df.write.partitionBy(output_df.columns[-1]).parquet(
            path, compression=_COMPRESSION
        )
        return {
            name.rpartition("=")[2]: name
            for name in self.layer.folder.names(f"{folder}/*=*")
        }

    def replace_partition(self, table: str, value: object, rows: DataFrame) -> None:
        """Replace one existing partition with ``rows``, avoiding the sort that a partitioned write requires."""
        partitions = self.tables[table].partitions
        subfolder = partitions[str(value)][0].rpartition("/")[2]
        partitions[str(value)] = list(
            self._write(f"{table}/{uuid4().hex}/{subfolder}", rows, None).values()
        )

    def combine_appends(self, table: str, num_appends: int) -> None:
        """Compact the last ``num_appends`` appends to an unpartitioned table into one folder of well-sized files."""
        folders = self.tables[table].partitions[_UNPARTITIONED]
        rows = self._read_folders(table, folders[-num_appends:])
        del folders[-num_appends:]
        self.append(table, rows.hint("rebalance"))

    def drop(self, table: str) -> None:
        """Drop a table from this release. A declared table is truncated instead."""
        self.tables.pop(table, None)
        if table in self.layer.declared:
            self.tables[table] = StoredTable(_column_types(self.layer.declared[table]))

    def drop_partitions(self, table: str, partitions: Iterable[object]) -> None:
        """Drop the given partitions of a table from this release, if they exist."""
        if table in self.tables:
            for value in partitions:
                self.tables[table].partitions.pop(str(value), None)


class Layer:
    """Versioned tables under one root folder, supporting concurrent readers and a single writer.

    ``declared`` tables start out empty and enforce their schema on write. If ``database`` is set, every table
    is also registered under its own name as a view in Spark's catalog. Each table in ``partitioned_by`` has a
    second view, ``<table>_by_<column>``, that exposes the partition column to allow partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        declared: Mapping[str, StructType] | None = None,
        database: str | None = None,
        partitioned_by: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self.name = self.path.rpartition("/")[2]
        self.declared = declared or {}
        self.database = database
        self.partitioned_by = partitioned_by or {}
        self._last_seen = 0

    def create(self) -> None:
        """Create the layer's folder and catalog database if they do not exist."""
        self.folder.create()
        if self.database:
            # Give the database its own empty location, so that dropping it cannot delete table data.
            statement = (
                f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION :location"
            )
            self.spark.sql(statement, {"location": f"{self.path}/_database"})

    def _latest_number(self) -> int:
        """Find the latest release number by exponential search from the last one seen. Numbers are contiguous."""
        latest, step = self._last_seen, 1
        while step:
            if self.folder.has(_release_file(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        self._last_seen = latest
        return latest

    def current(self) -> Release:
        """Return the latest release. Use it to read several tables from one consistent snapshot."""
        return self.release(self._latest_number())

    def release(self, version: int) -> Release:
        """Load a release by version. It stays readable while its folders are retained. Version 0 is empty."""
        if version == 0:
            empty_tables = {
                table: StoredTable(_column_types(schema))
                for table, schema in self.declared.items()
            }
            return Release(self, 0, empty_tables, {})
        manifest = json.loads(self.folder.read_text(_release_file(version)))
        tables = {
            table: StoredTable(**metadata)
            for table, metadata in manifest["tables"].items()
        }
        return Release(self, manifest["number"], tables, manifest["labels"])

    def read(self, table: str) -> DataFrame:
        """Read a table from the latest release."""
        return self.current().read(table)

    @contextmanager
    def publishing(self, **labels: Any) -> Iterator[Draft]:
        """Yield a draft of the next release, and commit it only if the block exits without an error.

        Raises ``FileExistsError`` if another writer has committed in the meantime.
        """
        self.create()
        base = self.current()
        draft = Draft(
            self, base.number + 1, deepcopy(base.tables), base.labels | labels
        )
        yield draft
        tables = {table: asdict(metadata) for table, metadata in draft.tables.items()}
        manifest = {"number": draft.number, "labels": draft.labels, "tables": tables}
        self.folder.create_text(
            _release_file(draft.number), json.dumps(manifest, indent=1)
        )
        if self.database:
            changed = [
                name
                for name in base.tables | draft.tables
                if base.tables.get(name) != draft.tables.get(name)
            ]
            self._point_views(draft, changed if base.number else draft.tables)

    def register_views(self) -> None:
        """Register the current tables as catalog views. Required in each new session that has no metastore."""
        self.create()
        if self.database:
            release = self.current()
            self._point_views(release, release.tables)

    def _point_views(self, release: Release, tables: Iterable[str]) -> None:
        def sync_view(target: tuple[str, str | None]) -> None:
            table, partition_col = target
            view = (
                f"`{self.database}`.`{table}_by_{partition_col}`"
                if partition_col
                else f"`{self.database}`.`{table}`"
            )
            if table in release.tables:
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {view} AS {release.tables[table].as_sql(self.path, partition_col)}"
                )
            else:
                self.spark.sql(f"DROP VIEW IF EXISTS {view}")

        targets = [
            (table, column)
            for table in tables
            for column in {None, self.partitioned_by.get(table)}
        ]
        map_concurrently(self.spark, sync_view, targets)

    def unused_folders(self, *retained_releases: Release) -> list[str]:
        """List folders from superseded or failed writes. A retention job may delete them while the layer is idle."""
        tables = [
            metadata
            for release in (self.current(), *retained_releases)
            for metadata in release.tables.values()
        ]
        write_dirs = {
            write_dir for metadata in tables for write_dir in metadata.writes()
        }
        partitions = [
            name
            for write_dir in write_dirs
            for name in self.folder.names(f"{write_dir}/*=*")
        ]
        in_use = write_dirs.union(*(metadata.folders() for metadata in tables))
        return sorted(
            f"{self.path}/{name}"
            for name in self.folder.names("[!_]*/*") + partitions
            if name not in in_use
        )
