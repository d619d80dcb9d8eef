"""The warehouse: external Parquet tables in Spark's catalog, one database per layer.

Overwriting Parquet in place leaves the table unreadable if the job fails midway. New data is therefore first
*staged* in its own directory and then *published* with a single catalog statement: ``SET LOCATION`` to replace
a table or a key range, ``ADD PARTITION`` to add a load, ``ALTER VIEW`` to replace all loads. A table can be
overwritten by a query that reads from it, and files are never deleted. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from threading import Lock
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, length, raise_error, when
from pyspark.sql.types import StructType

from carrel.errors import JobError
from carrel.functions.literals import sql_literal, sql_name
from carrel.functions.times import utc_now
from carrel.operators.changes import replace_by_key
from carrel.runtime.paths import (
    exists,
    make_folder,
    move,
    qualify_path,
    list_subfolders,
)
from carrel.runtime.scratch import materialize, create_scratch_folder
from carrel.runtime.sizing import estimate_scan_bytes

LOAD_ID = "load_id"
KEY_RANGE = "key_range"
MAX_LENGTH_PROPERTY_PREFIX = "carrel.max_length."
RANGE_BYTES, FEWEST_RANGES = 64 * 2**20, 8

# Documents are always read in full, so variant shredding would only slow down both writes and reads.
_NO_VARIANT_SHREDDING = {"spark.sql.variant.inferShreddingSchema": "false"}
_CREATE_DATABASE_LOCK = Lock()
_DRAFT, _VERSION = "_draft_", "_version_"
_FOLDERS_BY = "carrel.folders_by"
_RANGE_KEY = "carrel.range_key"
_MIN_KEY = -(2**63)
_SNAPSHOT_PATH_PATTERN = re.compile(r"(.*)/(\d{8}T\d{12}-[0-9a-f]{8})")


def new_load_id() -> str:
    """Return a unique, time-sortable ID for a load or snapshot."""
    return f"{utc_now():%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}"


@dataclass(frozen=True)
class StagedWrite:
    """A completed write that is not yet visible to readers."""

    location: str
    schema: StructType
    rows: int
    partition_by: tuple[str, ...] = ()

    def only(self, *columns: str) -> StagedWrite:
        """Return a staged write over the same files, with its schema restricted to ``columns``."""
        return replace(self, schema=StructType([self.schema[name] for name in columns]))


class Warehouse:
    """A set of layers under one root directory. Their catalog databases are named ``<name>_<layer>``."""

    def __init__(self, spark: SparkSession, root: str, name: str = "library"):
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.name = name

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty, temporary warehouse whose files last for the lifetime of the application."""
        return cls(
            spark,
            create_scratch_folder(spark, "warehouse"),
            f"scratch_{uuid4().hex[:12]}",
        )

    def layer(self, name: str) -> Layer:
        """Return a layer by name, such as the one that holds a role's dataset."""
        database = f"{self.name}_{name}".lower()
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(f"{database!r} is not a valid database name")
        return Layer(self.spark, database, f"{self.root}/{name.lower()}")

    def layers(self) -> list[Layer]:
        """List the layers that have been written to."""
        databases = [
            row[0]
            for row in self.spark.sql(f"SHOW DATABASES LIKE '{self.name}_*'").collect()
        ]
        return [self.layer(database[len(self.name) + 1 :]) for database in databases]

    def superseded_snapshots(self) -> list[str]:
        """List superseded snapshot directories, which a retention job can expire once no reader needs them."""
        tables = [
            layer.table(name)
            for layer in self.layers()
            for name in layer.table_names()
            if layer.has(name)
        ]
        active_snapshots = [
            match.groups()
            for table in tables
            if (match := _SNAPSHOT_PATH_PATTERN.match(table.location() or ""))
        ]
        superseded = {
            snapshot
            for folder, oldest_active in dict(
                sorted(active_snapshots, reverse=True)
            ).items()
            if folder.startswith(f"{self.root}/")
            for snapshot in list_subfolders(self.spark, folder)
            if _SNAPSHOT_PATH_PATTERN.match(snapshot)
            and snapshot < f"{folder}/{oldest_active}"
        }
        superseded_ranges = (
            folder for table in tables for folder in table.replaced_ranges()
        )
        return sorted(
            superseded
            | {
                folder
                for folder in superseded_ranges
                if folder.rpartition("/")[0] not in superseded
            }
        )

    @property
    def raw(self) -> Layer:
        """Unmodified copies of the lending database tables."""
        return self.layer("raw")

    @property
    def lending(self) -> Layer:
        """The working tables used to issue and settle penalties."""
        return self.layer("lending")

    @property
    def quarantine(self) -> Layer:
        """Rejected rows and their rejection reasons."""
        return self.layer("quarantine")

    @property
    def reviews(self) -> Layer:
        """Review documents and the tables derived from them."""
        return self.layer("reviews")

    @property
    def operations(self) -> Layer:
        """The run log and the mask bindings."""
        return self.layer("operations")


@dataclass(frozen=True)
class Layer:
    """A catalog database and its directory, created on first write."""

    spark: SparkSession
    database: str
    folder: str

    def create(self) -> None:
        """Create the database if it does not exist."""
        with _CREATE_DATABASE_LOCK:
            if self.spark.catalog.databaseExists(self.database):
                return
            # Recreating the database here would pair empty tables with stale streaming checkpoints and lose rows.
            if exists(self.spark, self.folder):
                raise JobError(
                    f"{self.folder} is in use, but the catalog has no database {self.database}; "
                    "connect to the metastore that this warehouse was built with"
                )
            self.spark.sql(
                f"CREATE DATABASE {self.database} LOCATION {sql_literal(self.folder)}"
            )

    def table(self, name: str) -> Table:
        return Table(self, name)

    def load_table(self, name: str) -> AppendOnlyTable:
        return AppendOnlyTable(self, name)

    def ranged_table(self, name: str, key: str) -> RangePartitionedTable:
        return RangePartitionedTable(self, name, key)

    def has(self, table_name: str) -> bool:
        return self.table(table_name).exists()

    def read(self, table_name: str) -> DataFrame:
        return self.table(table_name).read()

    def table_names(self) -> list[str]:
        """Return the lowercase names of the layer's tables and views."""
        if not self.spark.catalog.databaseExists(self.database):
            return []
        table_rows = self.spark.sql(f"SHOW TABLES IN {self.database}").collect()
        names = [row.tableName.lower() for row in table_rows if not row.isTemporary]
        return sorted(
            {name.removeprefix(_DRAFT) for name in names if _VERSION not in name}
        )

    def create_view(self, name: str, query: str) -> None:
        """Create a view or atomically redefine it. ``CREATE OR REPLACE`` is not atomic in every catalog."""
        self.spark.sql(
            f"{'ALTER' if self.has(name) else 'CREATE'} VIEW {self.table(name).identifier} AS {query}"
        )

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this layer."""
        self.create()
        return f"{self.folder}/_checkpoints/{stream_name}"


class CatalogTable:
    """Base class for replaceable and append-only tables: a catalog entry and a directory for staged writes."""

    def __init__(self, layer: Layer, name: str):
        self.layer = layer
        self.spark = layer.spark
        self.name = name
        self.identifier = f"{layer.database}.{sql_name(name)}"
        self.folder = f"{layer.folder}/{name}"

    def exists(self) -> bool:
        """Return whether the table is in the catalog, first completing any interrupted table swap."""
        if self.spark.catalog.tableExists(self.identifier):
            return True
        if not self.spark.catalog.tableExists(self._draft().identifier):
            return False
        self._draft()._alter(f"RENAME TO {self.identifier}")
        return True

    def _draft(self) -> CatalogTable:
        return CatalogTable(self.layer, _DRAFT + self.name)

    def stage(self, df: DataFrame, partition_by: Sequence[str] = ()) -> StagedWrite:
        """Write ``df`` to a new directory under this table, counting its rows in the same pass."""
        location, (row_count,) = self._write(
            self._guarded(df, exempt="FALSE"), partition_by, ["TRUE"]
        )
        return StagedWrite(location, df.schema, row_count, tuple(partition_by))

    def stage_split(
        self, df: DataFrame, reject_condition: str
    ) -> tuple[StagedWrite, StagedWrite]:
        """Stage ``df`` in one pass as accepted and rejected rows, split by the SQL predicate ``reject_condition``."""
        sides = ("kept", "aside")
        labeled_df = self._guarded(df, exempt=reject_condition).withColumn(
            "side", expr(f"IF({reject_condition}, 'aside', 'kept')")
        )
        location, counts = self._write(
            labeled_df, ["side"], [f"side = '{side}'" for side in sides]
        )
        accepted, rejected = (
            StagedWrite(f"{location}/side={side}", df.schema, n)
            for side, n in zip(sides, counts)
        )
        make_folder(self.spark, accepted.location)
        make_folder(self.spark, rejected.location)
        return accepted, rejected

    def _guarded(self, df: DataFrame, exempt: str) -> DataFrame:
        """Add checks that fail the write on a constraint violation, except for rows matching ``exempt``."""
        return df

    def _write(
        self, df: DataFrame, partition_by: Sequence[str], conditions: Sequence[str]
    ) -> tuple[str, list[int]]:
        """Write to a new directory and return its path and the number of rows matching each condition."""
        self.layer.create()
        location = f"{self.folder}/{new_load_id()}"
        observation = Observation()
        metrics = [
            expr(f"count_if({condition}) AS n{index}")
            for index, condition in enumerate(conditions)
        ]
        writer = df.observe(observation, *metrics).write.options(
            **_NO_VARIANT_SHREDDING
        )
        writer.parquet(location, partitionBy=list(partition_by) or None)
        return location, [count for _, count in sorted(observation.get.items())]

    def _describe(self) -> dict:
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.identifier} AS JSON").first()[0]
        )

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.identifier} {clause}")

    def location(self) -> str | None:
        """Return the location of the published data, or None for a view."""
        location = self._describe().get("location")
        return location and unquote(location)

    def comment(self) -> str | None:
        return self._describe().get("comment")

    def set_comment(self, text: str, column: str | None = None) -> None:
        """Set the comment on the table or one of its columns. Comments are preserved across overwrites."""
        if column:
            self._alter(f"ALTER COLUMN {sql_name(column)} COMMENT {sql_literal(text)}")
        else:
            self.spark.sql(f"COMMENT ON TABLE {self.identifier} IS {sql_literal(text)}")

    def properties(self) -> dict[str, str]:
        return self._describe().get("table_properties", {})

    def set_property(self, key: str, value: str) -> None:
        """Set a table property. Properties are preserved across overwrites."""
        self._alter(f"SET TBLPROPERTIES ({sql_literal(key)} = {sql_literal(value)})")

    def forget(self) -> None:
        """Drop the table from the catalog without deleting its files."""
        self._require_external(self._describe())
        self.spark.sql(f"DROP TABLE {self.identifier}")

    def _require_external(self, metadata: dict) -> None:
        if metadata.get("type", "EXTERNAL") != "EXTERNAL":
            raise JobError(
                f"{self.identifier} is not an external table; dropping it could lose data"
            )

    def _define(
        self,
        schema: StructType,
        location: str,
        layout_clause: str,
        add_partitions_clause: str | None = None,
        properties: Mapping[str, str] | None = None,
    ) -> None:
        """Create the catalog entry, or swap in a new one that preserves the existing comments and properties.

        ``add_partitions_clause`` is the ``ALTER TABLE`` clause that registers partitions. Only a schema or layout
        change requires a swap. The table name is briefly unresolvable during the swap (or, after an interruption,
        until the next ``exists`` call), but it never resolves to an empty or incomplete table.
        """
        self.layer.create()
        old_metadata = self._describe() if self.exists() else {}
        self._require_external(old_metadata)
        comments = {
            column["name"].lower(): column.get("comment")
            for column in old_metadata.get("columns", [])
        }
        columns_ddl = ", ".join(
            f"{sql_name(field.name)} {field.dataType.simpleString()}{_comment_clause(comments.get(field.name.lower()))}"
            for field in schema
        )
        new_table = self._draft() if old_metadata else self
        if old_metadata and self.spark.catalog.tableExists(new_table.identifier):
            new_table.forget()
        self.spark.sql(
            f"CREATE TABLE {new_table.identifier} ({columns_ddl}) USING parquet {layout_clause} "
            f"LOCATION {sql_literal(location)}{_comment_clause(old_metadata.get('comment'))}"
        )
        for key, value in {
            **old_metadata.get("table_properties", {}),
            **(properties or {}),
        }.items():
            new_table.set_property(key, value)
        if add_partitions_clause:
            new_table._alter(add_partitions_clause)
        if old_metadata:
            self.spark.sql(f"DROP TABLE {self.identifier}")
            new_table._alter(f"RENAME TO {self.identifier}")


def _comment_clause(comment: str | None) -> str:
    return f" COMMENT {sql_literal(comment)}" if comment else ""


class Table(CatalogTable):
    """A table that supports full overwrites and appends."""

    def read(self) -> DataFrame:
        """Read the current snapshot. The DataFrame stays pinned to it even after the table is overwritten."""
        if not self.exists():
            raise JobError(f"There is no table {self.identifier}")
        df = self.spark.table(self.identifier)
        # Any partition filter makes Spark estimate the table size from its files instead of assuming it is huge.
        return (
            df.filter(f"{KEY_RANGE} IS NOT NULL").drop(KEY_RANGE)
            if KEY_RANGE in df.columns
            else df
        )

    def version(self) -> tuple | None:
        """Return the snapshot's schema and files, which change on every write, or None if not snapshot-backed."""
        if not self.exists() or not _SNAPSHOT_PATH_PATTERN.fullmatch(
            self.location() or ""
        ):
            return None
        df = self.read()
        return df.dtypes, sorted(df.inputFiles())

    def replaced_ranges(self) -> list[str]:
        """List the superseded partition directories of a ``RangePartitionedTable``. Empty for other tables."""
        if KEY_RANGE not in self.spark.table(self.identifier).columns:
            return []
        current_snapshots = {
            partition: snapshot
            for *_, snapshot, partition, _ in (
                file.split("/") for file in self.read().inputFiles()
            )
        }
        partition_dirs = (
            path
            for snapshot_dir in list_subfolders(self.spark, self.folder)
            for path in list_subfolders(self.spark, snapshot_dir)
        )
        return [
            path
            for path in partition_dirs
            if path.split("/")[-2] < current_snapshots.get(path.split("/")[-1], "")
        ]

    def length_limits(self) -> dict[str, int]:
        """Return the maximum character length per column. Longer values fail the write and are never truncated."""
        properties = self.properties() if self.exists() else {}
        limits = {
            key: int(value)
            for key, value in properties.items()
            if key.startswith(MAX_LENGTH_PROPERTY_PREFIX)
        }
        return {
            key.removeprefix(MAX_LENGTH_PROPERTY_PREFIX): limit
            for key, limit in limits.items()
        }

    def _guarded(self, df: DataFrame, exempt: str) -> DataFrame:
        limits = self.length_limits()
        for name in (name for name in df.columns if name.lower() in limits):
            value = col(sql_name(name))
            limit = limits[name.lower()]
            length_error = raise_error(
                f"A value is too long for {self.name}.{name}, which holds {limit} characters"
            )
            validated = (
                when(expr(exempt), value)
                .when(length(value) > limit, length_error)
                .otherwise(value)
            )
            df = df.withColumn(name, validated)
        return df

    def publish(self, staged: StagedWrite) -> None:
        """Point the table at a staged write, creating the table or updating its schema as needed."""
        # Spark discovers an unpartitioned table's subdirectories at read time, so one new location replaces them all.
        data_columns = [
            name for name in staged.schema.names if name not in staged.partition_by
        ]
        schema = staged.only(*data_columns, *staged.partition_by).schema
        partitioning = ",".join(staged.partition_by)
        old_schema = (
            self.spark.table(self.identifier).schema.simpleString()
            if self.exists()
            else None
        )
        old_partitioning = self.properties().get(_FOLDERS_BY, "") if old_schema else ""
        if old_schema == schema.simpleString() and old_partitioning == partitioning:
            self._alter(f"SET LOCATION {sql_literal(staged.location)}")
            return
        layout_clause = "" if partitioning else "OPTIONS (recursiveFileLookup 'true')"
        property_updates = (
            {_FOLDERS_BY: partitioning} if partitioning != old_partitioning else None
        )
        self._define(
            schema, staged.location, layout_clause, properties=property_updates
        )

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> int:
        """Create or overwrite the table and return the number of rows written."""
        staged = self.stage(df, partition_by)
        self.publish(staged)
        return staged.rows

    def append(self, df: DataFrame) -> int:
        """Append rows to an unpartitioned or new table, matching columns by name, and return the row count.

        The rows are staged and then moved in as a single directory. A killed ``INSERT`` would leave the files of
        completed tasks in the table directory, where the next ``INSERT`` would commit them along with its own.
        """
        if not self.exists():
            return self.replace(df)
        metadata = self._describe()
        properties = metadata.get("table_properties", {})
        if properties.get(_FOLDERS_BY):
            raise ValueError(
                f"{self.identifier} is partitioned and can only be replaced"
            )
        existing_df = self.read()
        if unknown_columns := set(map(str.lower, df.columns)) - set(
            map(str.lower, existing_df.columns)
        ):
            raise ValueError(
                f"{self.identifier} has no column {', '.join(sorted(unknown_columns))}"
            )
        if "partition_columns" in metadata:
            new_df = materialize(df.to(existing_df.schema), "appended")
            self.layer.ranged_table(self.name, properties[_RANGE_KEY]).update(
                new_df, new_df.unionByName
            )
            return new_df.count()
        staged = self.stage(df.to(existing_df.schema))
        if staged.rows:
            move(self.spark, staged.location, f"{self.location()}/{new_load_id()}")
            self.spark.catalog.refreshTable(self.identifier)
        return staged.rows


class RangePartitionedTable(Table):
    """A table for frequent small updates, range-partitioned by ``key``, a non-null bigint SQL expression.

    Each partition is named after its lower bound. An update reads and replaces only the affected partitions, one
    at a time, so it must be idempotent to be retried after a failure. The table is partitioned on its first update
    and repartitioned whenever the partitions grow too large.
    """

    def __init__(self, layer: Layer, name: str, key: str):
        super().__init__(layer, name)
        self.key = key

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Read the partitions whose ranges cover the keys in ``keys_df``."""
        return self._read_ranges(self._ranges_of(keys_df))

    def update(
        self, keys_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite ``read_around(keys_df)`` with ``transform``, which may only add or remove rows with those keys."""
        ranges = self._ranges_of(keys_df)
        if ranges == []:
            return
        existing_df = self._read_ranges(ranges)
        if ranges is None or estimate_scan_bytes(existing_df) > 4 * RANGE_BYTES * len(
            ranges
        ):
            self._lay_out(transform(self.read()), self.read())
        else:
            self.publish(
                self._stage_ranges(
                    transform(existing_df).to(existing_df.schema), ranges
                ),
                ranges,
            )

    def upsert(self, keys_df: DataFrame, updates_df: DataFrame) -> None:
        """Replace the rows matching ``keys_df`` with ``updates_df``, creating the table if needed."""
        if self.exists():
            self.update(
                keys_df,
                lambda existing_df: replace_by_key(existing_df, keys_df, updates_df),
            )
        else:
            self._lay_out(updates_df, keys_df)

    def publish(self, staged: StagedWrite, ranges: Sequence[int] | None = None) -> None:
        """Publish a staged write to the given range partitions, or as the whole table if ``ranges`` is None."""
        if staged.partition_by != (KEY_RANGE,):
            super().publish(staged)
        elif ranges is None:
            partition_dirs = list_subfolders(self.spark, staged.location)
            partition_clauses = (
                f"PARTITION ({path.rpartition('/')[2]}) LOCATION {sql_literal(path)}"
                for path in partition_dirs
            )
            layout_clause = f"PARTITIONED BY ({KEY_RANGE})"
            add_partitions_clause = f"ADD {' '.join(partition_clauses)}"
            self._define(
                staged.schema,
                staged.location,
                layout_clause,
                add_partitions_clause,
                {_RANGE_KEY: self.key},
            )
        else:
            for lower_bound in ranges:
                location = sql_literal(f"{staged.location}/{KEY_RANGE}={lower_bound}")
                self._alter(
                    f"PARTITION ({KEY_RANGE} = {lower_bound}) SET LOCATION {location}"
                )

    def _range_of(self, lower_bounds: Sequence[int]) -> Column:
        """Build an expression that binary-searches the sorted ``lower_bounds`` for the largest one <= the key."""
        bounds_sql = f"array({', '.join(f'{bound}L' for bound in lower_bounds)})"
        step_sizes = ", ".join(
            str(2**bit) for bit in reversed(range(len(lower_bounds).bit_length()))
        )
        search_step = f"(at, step) -> IF(get({bounds_sql}, at + step) <= {self.key}, at + step, at)"
        return expr(
            f"aggregate(array({step_sizes}), 0, {search_step}, at -> {bounds_sql}[at])"
        )

    def _ranges_of(self, keys_df: DataFrame) -> list[int] | None:
        if (
            not self.exists()
            or KEY_RANGE not in self.spark.table(self.identifier).columns
        ):
            return None
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.identifier}").collect()
        lower_bounds = sorted(int(name.partition("=")[2]) for (name,) in partitions)
        return sorted(
            bound
            for (bound,) in keys_df.select(self._range_of(lower_bounds))
            .distinct()
            .collect()
        )

    def _read_ranges(self, ranges: Sequence[int] | None) -> DataFrame:
        if ranges is None:
            return self.read()
        return (
            self.spark.table(self.identifier)
            .filter(col(KEY_RANGE).isin(list(ranges)))
            .drop(KEY_RANGE)
        )

    def _stage_ranges(self, df: DataFrame, lower_bounds: Sequence[int]) -> StagedWrite:
        with_range_df = df.withColumn(KEY_RANGE, self._range_of(lower_bounds))
        staged = self.stage(with_range_df.hint("rebalance", KEY_RANGE), [KEY_RANGE])
        for lower_bound in lower_bounds:
            make_folder(self.spark, f"{staged.location}/{KEY_RANGE}={lower_bound}")
        return staged

    def _lay_out(self, df: DataFrame, keys_df: DataFrame) -> None:
        """Overwrite the table with ``df``, using approximate quantiles of ``keys_df`` as range boundaries."""
        num_ranges = max(FEWEST_RANGES, estimate_scan_bytes(keys_df) // RANGE_BYTES)
        quantiles = ", ".join(f"{i / num_ranges}D" for i in range(1, num_ranges))
        boundaries = keys_df.selectExpr(
            f"percentile_approx({self.key}, array({quantiles}), {20 * num_ranges})"
        ).first()[0]
        self.publish(self._stage_ranges(df, sorted({_MIN_KEY, *(boundaries or [])})))


class AppendOnlyTable(CatalogTable):
    """An append-only table with one partition per load. Loads commit atomically and at most once per ID."""

    def _read_where(self, condition: str) -> DataFrame:
        return self.spark.table(self.identifier).filter(condition).drop(LOAD_ID)

    def read(self) -> DataFrame:
        """Read all loads."""
        return self._read_where(f"{LOAD_ID} IS NOT NULL")

    def read_load(self, load_id: str) -> DataFrame:
        """Read the rows of a single load."""
        return self._read_where(_partition_spec(load_id))

    def has_load(self, load_id: str | None = None) -> bool:
        """Return whether the given load, or any load if no ID is given, has been committed."""
        partition_clause = f"PARTITION ({_partition_spec(load_id)})" if load_id else ""
        return self.exists() and bool(
            self.spark.sql(
                f"SHOW PARTITIONS {self.identifier} {partition_clause}"
            ).head()
        )

    def create(
        self, schema: StructType, add_partitions_clause: str | None = None
    ) -> None:
        """Create the table. It is empty unless ``add_partitions_clause`` registers a load."""
        self._define(
            StructType(list(schema)).add(LOAD_ID, "string"),
            self.folder,
            f"PARTITIONED BY ({LOAD_ID})",
            add_partitions_clause,
        )

    def publish(self, staged: StagedWrite, load_id: str) -> None:
        """Commit a staged write as a load, unless ``load_id`` is already committed."""
        add_partitions_clause = f"ADD PARTITION ({_partition_spec(load_id)}) LOCATION {sql_literal(staged.location)}"
        if not self.exists():
            self.create(staged.schema, add_partitions_clause)
        elif not self.has_load(load_id):
            self._alter(add_partitions_clause)

    def add_load(self, df: DataFrame, load_id: str) -> None:
        """Append ``df`` as a load, unless ``load_id`` is already committed."""
        if not self.has_load(load_id):
            self.publish(self.stage(df), load_id)


class ReloadableTable:
    """A view over an ``AppendOnlyTable`` that can be repointed to another one to replace all loads atomically."""

    def __init__(self, layer: Layer, name: str):
        self.layer = layer
        self.view = CatalogTable(layer, name)

    def current(self) -> AppendOnlyTable:
        return self.layer.load_table(
            re.search(rf"\w+{_VERSION}\w+", self.view._describe()["view_text"])[0]
        )

    def successor(self) -> AppendOnlyTable:
        """Return a new backing table, which is not visible to readers until it is passed to ``switch_to``."""
        return self.layer.load_table(
            f"{self.view.name}{_VERSION}{new_load_id().replace('-', '_').lower()}"
        )

    def switch_to(self, table: AppendOnlyTable) -> None:
        self.layer.create_view(
            self.view.name,
            f"SELECT * FROM {table.identifier} WHERE {LOAD_ID} IS NOT NULL",
        )


def _partition_spec(load_id: str) -> str:
    return f"{LOAD_ID} = {sql_literal(load_id)}"
