"""Role-based access control and PII masking.

Spark does not enforce access control on the raw files, so ``RoleView`` is only for trusted jobs. For end
users, ``publish`` writes a separate dataset per role, which can be protected with storage permissions.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from carrel.errors import JobError
from carrel.functions.literals import sql_name
from carrel.functions.masks import (
    ANALYST_ROLE,
    ENGINEER_ROLE,
    INTERN_ROLE,
    LOADER_ROLE,
    MANAGER_ROLE,
    MASKS,
)
from carrel.plans.people import loan_extract
from carrel.runtime.paths import exists, make_folder, move, list_subfolders
from carrel.runtime.session import MAX_CONCURRENT_JOBS, run_concurrently
from carrel.sources.tables import Source, create_small_df
from carrel.sources.warehouse import Layer, Table, Warehouse

Bindings = Mapping[tuple[str, str], str]
"""Mask names keyed by lowercase ``(table, column)``."""

Grants = Mapping[str, Collection[str]]
"""Lowercase names of the tables that each role can read. ``ALL_TABLES`` also covers future tables."""

ALL_TABLES = "*"

# Default read grants, used unless a job overrides them.
GRANTS: Grants = {
    ENGINEER_ROLE: frozenset({ALL_TABLES}),
    LOADER_ROLE: frozenset({ALL_TABLES}),
    ANALYST_ROLE: frozenset(
        {"users", "loans", "copies", "editions", "books", "authors", "categories"}
    ),
    MANAGER_ROLE: frozenset({"users"}),
    INTERN_ROLE: frozenset({"users"}),
}
PUBLISHED_ROLES = (ENGINEER_ROLE, ANALYST_ROLE, MANAGER_ROLE, INTERN_ROLE)
PUBLISHED_GRANTS: Grants = {role: GRANTS[role] for role in PUBLISHED_ROLES}
DEFAULT_BINDINGS: Bindings = {
    ("users", "phone"): "mask_phone",
    ("users", "email"): "mask_email",
}

LOAN_EXTRACT = "loan_extract"
LOAN_EXTRACT_SOURCES = ("loans", "users", "copies", "editions", "books")
WITHDRAWN_FOLDER = "_withdrawn"

_ROLE_GRANTS_TABLE = "role_grants"


class AccessDeniedError(JobError):
    """Raised when a role tries to read a table that it has not been granted."""


def is_granted(role: str, table: str, grants: Grants = GRANTS) -> bool:
    """Return whether a role can read a table. Unlisted roles are denied by default."""
    return not {ALL_TABLES, table.lower()}.isdisjoint(grants.get(role, ()))


@dataclass(frozen=True)
class RoleView:
    """A table source that applies a role's grants and masks on read. Fully masked columns are pruned from the scan."""

    source: Source
    role: str
    bindings: Bindings = field(default_factory=lambda: DEFAULT_BINDINGS)
    grants: Grants = field(default_factory=lambda: GRANTS)

    def has(self, table: str) -> bool:
        return is_granted(self.role, table, self.grants) and self.source.has(table)

    def read(self, table: str) -> DataFrame:
        """Read a table with its masks applied. Raises ``AccessDeniedError`` if the role has no grant on it."""
        if not is_granted(self.role, table, self.grants):
            raise AccessDeniedError(f"{self.role} may not read {table}")
        return apply_masks(self.source.read(table), table, self.role, self.bindings)

    def origin(self, table: str) -> tuple | None:
        """Return the table version and column expressions for change detection, or None for an unversioned source."""
        version = (
            self.source.table(table).version()
            if isinstance(self.source, Layer)
            else None
        )
        if version is None:
            return None
        columns = self.source.read(table).columns
        mask_exprs = _build_mask_expressions(columns, table, self.role, self.bindings)
        return version, [
            str(mask_exprs.get(name, col(sql_name(name)))) for name in columns
        ]


def apply_masks(
    df: DataFrame, table: str, role: str, bindings: Bindings = DEFAULT_BINDINGS
) -> DataFrame:
    """Apply a table's column masks for the given role."""
    return df.withColumns(_build_mask_expressions(df.columns, table, role, bindings))


def _build_mask_expressions(
    columns: Sequence[str], table: str, role: str, bindings: Bindings
) -> dict[str, Column]:
    mask_by_column = {
        name: bindings.get((table.lower(), name.lower())) for name in columns
    }
    return {
        name: MASKS[mask](col(sql_name(name)), role)
        for name, mask in mask_by_column.items()
        if mask
    }


class MaskBindings:
    """A warehouse's column-to-mask bindings. ``DEFAULT_BINDINGS`` applies until they are modified.

    Bindings are stored separately from the tables and matched by name, so reloading a table cannot drop them.
    """

    def __init__(self, warehouse: Warehouse):
        self._table = warehouse.operations.table("mask_bindings")

    def current(self) -> dict[tuple[str, str], str]:
        """Return all active bindings."""
        if not self._table.exists():
            return dict(DEFAULT_BINDINGS)
        return {
            (row.table_name, row.column_name): row.mask
            for row in self._table.read().collect()
        }

    def of_table(self, table: str) -> dict[str, str]:
        """Return a table's mask names, keyed by column."""
        return {
            column: mask
            for (name, column), mask in self.current().items()
            if name == table.lower()
        }

    def bind(self, table: str, column: str, mask: str) -> None:
        """Bind a mask to a column, replacing any existing mask."""
        self.replace(self.current() | {(table.lower(), column.lower()): mask})

    def unbind(self, table: str, column: str) -> None:
        """Remove a column's mask, exposing its values to every role that can read the table."""
        bindings = self.current()
        bindings.pop((table.lower(), column.lower()), None)
        self.replace(bindings)

    def replace(self, bindings: Bindings) -> None:
        """Overwrite all stored bindings."""
        if unknown_masks := set(bindings.values()) - set(MASKS):
            raise ValueError(
                f"Unknown mask {min(unknown_masks)!r}; the masks are {', '.join(MASKS)}"
            )
        rows = [(*column_key, mask) for column_key, mask in bindings.items()]
        schema = "table_name string, column_name string, mask string"
        self._table.replace(
            create_small_df(self._table.spark, rows, schema).coalesce(1)
        )


def get_effective_grants(warehouse: Warehouse) -> Grants:
    """Return the grants last saved by ``publish``, or the defaults if there are none. Revoked roles have no tables."""
    if not warehouse.operations.has(_ROLE_GRANTS_TABLE):
        return PUBLISHED_GRANTS
    return {
        role: frozenset(tables)
        for role, tables in warehouse.operations.read(_ROLE_GRANTS_TABLE).collect()
    }


def get_role_view(warehouse: Warehouse, role: str) -> RoleView:
    """Return a role's view of the raw layer, using the warehouse's current bindings and grants."""
    return RoleView(
        warehouse.raw,
        role,
        MaskBindings(warehouse).current(),
        {**GRANTS, **get_effective_grants(warehouse)},
    )


def create_role_views(warehouse: Warehouse, role: str) -> None:
    """Create a masked temp view named after each raw table the role can read, and drop the views of the others."""
    view = get_role_view(warehouse, role)
    for table in warehouse.raw.table_names():
        if view.has(table):
            view.read(table).createOrReplaceTempView(table)
        else:
            warehouse.spark.catalog.dropTempView(table)


@dataclass(frozen=True)
class PublishedTable:
    """The location, resulting ``Table.version`` and ``RoleView.origin`` of a table written by ``publish``."""

    location: str
    version: tuple | None
    origin: tuple | None


Publication = Mapping[tuple[str, str], PublishedTable]
"""The result of one ``publish`` call, keyed by ``(role, table)``."""


def publish(
    warehouse: Warehouse,
    source: Source | None = None,
    tables: Sequence[str] | None = None,
    grants: Grants | None = None,
    earlier: Publication | None = None,
) -> Publication:
    """Write masked copies of each role's granted tables to that role's layer. Defaults to all raw tables.

    Passing ``grants`` replaces the current grants and revokes access for any role not listed. Afterwards, a role's
    folder contains only what this call published. All other snapshots may expose data that is now restricted, so
    they are moved to the warehouse's ``_withdrawn`` folder, which no role should be able to read.

    If ``earlier`` is the result of a previous call, a role's table is skipped when the published table, its source
    table in the warehouse and the role's masks on it are all unchanged since that call.
    """
    source = source or warehouse.raw
    tables = warehouse.raw.table_names() if tables is None else tables
    bindings, effective_grants = MaskBindings(
        warehouse
    ).current(), get_effective_grants(warehouse)
    if grants is not None:
        effective_grants = _replace_grants(warehouse, effective_grants, grants)

    def publish_table(grant: tuple[str, str]) -> PublishedTable:
        role, table_name = grant
        view = RoleView(source, role, bindings, effective_grants)
        target = warehouse.layer(role).table(table_name)
        origin = view.origin(table_name)
        previous = (earlier or {}).get(grant)
        if (
            origin
            and previous
            and (previous.origin, previous.version) == (origin, target.version())
        ):
            return previous
        staged = target.stage(view.read(table_name))
        target.publish(staged)
        return PublishedTable(staged.location, target.version(), origin)

    granted_pairs = [
        (role, table)
        for table in tables
        for role in effective_grants
        if is_granted(role, table, effective_grants)
    ]
    existing_layers = [
        warehouse.layer(role)
        for role in effective_grants
        if exists(warehouse.spark, warehouse.layer(role).folder)
    ]
    published_tables = run_concurrently(
        warehouse.spark, publish_table, granted_pairs, limit=2 * MAX_CONCURRENT_JOBS
    )
    for layer in existing_layers:
        _withdraw_stale_snapshots(
            warehouse, layer, [table.location for table in published_tables]
        )
    return dict(zip(granted_pairs, published_tables))


def _replace_grants(
    warehouse: Warehouse, old_grants: Grants, new_grants: Grants
) -> Grants:
    reserved_layers = {
        *warehouse.layers(),
        warehouse.raw,
        warehouse.lending,
        warehouse.quarantine,
        warehouse.reviews,
    }
    reserved_layers |= {warehouse.operations, *map(warehouse.layer, old_grants)}
    for role in sorted(new_grants.keys() - old_grants.keys()):
        if warehouse.layer(role) in reserved_layers or role.startswith("_"):
            raise JobError(
                f"{role} cannot be a role, because that name is in use for another layer"
            )
        reserved_layers.add(warehouse.layer(role))
    grants = {
        role: sorted(map(str.lower, new_grants.get(role, ())))
        for role in {**old_grants, **new_grants}
    }
    grants_df = create_small_df(
        warehouse.spark, grants.items(), "role string, tables array<string>"
    )
    warehouse.operations.table(_ROLE_GRANTS_TABLE).replace(grants_df.coalesce(1))
    return grants


def _withdraw_stale_snapshots(
    warehouse: Warehouse, layer: Layer, active_locations: Collection[str]
) -> None:
    spark = warehouse.spark
    for table in map(layer.table, layer.table_names()):
        if table.exists() and table.location() not in (*active_locations, None):
            table.forget()
    for table_folder in list_subfolders(spark, layer.folder):
        for snapshot_path in set(list_subfolders(spark, table_folder)) - set(
            active_locations
        ):
            withdrawn_path = f"{warehouse.root}/{WITHDRAWN_FOLDER}{snapshot_path.removeprefix(warehouse.root)}"
            make_folder(spark, withdrawn_path.rpartition("/")[0])
            move(spark, snapshot_path, withdrawn_path)


def get_published_view(warehouse: Warehouse, role: str) -> RoleView:
    """Return a view of a role's published dataset. The data is already masked, so only the grants apply."""
    return RoleView(warehouse.layer(role), role, {}, get_effective_grants(warehouse))


def publish_loan_extract(view: RoleView, target: Table) -> int:
    """Overwrite a role's denormalised loans table, partitioned by loan month, and return the row count."""
    # Rebalance to avoid small files and to split skewed months across multiple tasks.
    return target.replace(
        loan_extract(view).hint("rebalance", "loan_month"), partition_by=["loan_month"]
    )
