"""Table writes that enforce the lending database's defaults, identity columns, length limits and constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from carrel.errors import JobError
from carrel.functions.literals import sql_literal, sql_name
from carrel.model import ID_FIELD, RUN_DATE, TABLES, TableSpec
from carrel.operators.constraints import VIOLATIONS, with_violations
from carrel.operators.numbering import with_global_row_number
from carrel.runtime.scratch import materialize
from carrel.runtime.session import run_concurrently
from carrel.sources.tables import Source, relational_tables
from carrel.sources.warehouse import (
    MAX_LENGTH_PROPERTY_PREFIX,
    Layer,
    AppendOnlyTable,
    Table,
)


class ConstraintError(JobError):
    """Raised when rows violate declared constraints in a strict load."""


@dataclass(frozen=True)
class LoadCounts:
    """Counts of loaded and rejected rows for one table."""

    loaded: int
    rejected: int


def get_max_id(table: Table) -> int | None:
    """Return the table's maximum id, or None if the table is empty or does not exist."""
    return table.read().selectExpr("max(id)").first()[0] if table.exists() else None


def with_defaults(df: DataFrame, spec: TableSpec, today: date) -> DataFrame:
    """Conform ``df`` to the table schema. Missing columns get their default; explicit nulls are preserved."""
    input_columns = {name.lower() for name in df.columns}
    if unknown_columns := input_columns - set(spec.columns):
        raise ValueError(
            f"{spec.name} has no column {', '.join(sorted(unknown_columns))}"
        )
    select_exprs = []
    for field in spec.fields:
        if field.name in input_columns:
            value = field.name
        elif field.default is None:
            value = "NULL"
        else:
            value = sql_literal(today if field.default is RUN_DATE else field.default)
        select_exprs.append(f"CAST({value} AS {field.type}) AS {field.name}")
    return df.selectExpr(*select_exprs)


def insert(
    table: Table, spec: TableSpec, df: DataFrame, order_by: Sequence[str], today: date
) -> range:
    """Append rows with column defaults and auto-incremented ids, and return the generated ids.

    Ids are assigned in ``order_by`` order. Sort columns that are not in the table schema are dropped before writing.
    """
    if ID_FIELD not in spec.fields:
        table.append(with_defaults(df, spec, today))
        return range(0)
    if ID_FIELD.name in map(str.lower, df.columns):
        raise ValueError(f"{spec.name}.id is always generated")
    first_id = (get_max_id(table) or 0) + 1
    sort_only_columns = [name for name in order_by if name.lower() not in spec.columns]
    numbered_df = with_global_row_number(df, order_by, ID_FIELD.name, first_id).drop(
        *sort_only_columns
    )
    return range(
        first_id, first_id + table.append(with_defaults(numbered_df, spec, today))
    )


def set_length_limit(table: Table, column: str, limit: int, comment: str) -> None:
    """Set a column's length limit and comment in the table metadata.

    Parquet tables cannot widen a ``VARCHAR``, so the limit is a table property and increasing it rewrites no
    data. Adding or lowering a limit raises ``ConstraintError`` if an existing value exceeds it.
    """
    is_widening = limit >= table.length_limits().get(column.lower(), float("inf"))
    if (
        not is_widening
        and not table.read().filter(f"length({sql_name(column)}) > {limit}").isEmpty()
    ):
        raise ConstraintError(
            f"{table.name}.{column} holds values of over {limit} characters"
        )
    table.set_property(MAX_LENGTH_PROPERTY_PREFIX + column.lower(), str(limit))
    table.set_comment(comment, column)


def _exceeds_length_limit_sql(table: Table) -> str:
    conditions = [
        f"length({sql_name(column)}) > {limit}"
        for column, limit in table.length_limits().items()
    ]
    return f"({' OR '.join(conditions) or 'FALSE'}) IS TRUE"


def load_with_length_limits(df: DataFrame, table: Table, rejects: Table) -> LoadCounts:
    """Append rows within the table's length limits, and write the rest to ``rejects`` without truncation."""
    exceeds_limit = _exceeds_length_limit_sql(table)
    return LoadCounts(
        table.append(df.filter(f"NOT {exceeds_limit}")),
        rejects.append(df.filter(exceeds_limit)),
    )


def retry_rejects(table: Table, rejects: Table) -> LoadCounts:
    """Move rejected rows that now satisfy the length limits into the table, skipping ids that already exist."""
    exceeds_limit = _exceeds_length_limit_sql(table)
    rejected_df = rejects.read()
    valid_df = rejected_df.filter(f"NOT {exceeds_limit}").join(
        table.read().select("id"), "id", "left_anti"
    )
    return LoadCounts(
        table.append(valid_df), rejects.replace(rejected_df.filter(exceeds_limit))
    )


def _raise_on_violations(table_name: str, validated_df: DataFrame) -> None:
    if (
        violations := validated_df.select(explode(VIOLATIONS).alias("rule"))
        .groupBy("rule")
        .count()
        .collect()
    ):
        raise ConstraintError(
            f"{table_name} breaks "
            + ", ".join(f"{rule} in {count} rows" for rule, count in sorted(violations))
        )


def _materialize_unless_file_backed(df: DataFrame) -> DataFrame:
    """Materialize non-file sources, such as a live database, so they are extracted only once. Files can be reread."""
    return df if df.inputFiles() else materialize(df, "extract")


def validated_load(
    source: Source, target: Layer, quarantine: Layer, *, strict: bool = False
) -> dict[str, LoadCounts]:
    """Validate and load all tables, quarantining each invalid row with all of its constraint violations.

    A foreign key is satisfied by any parent row in the source, even one that is itself quarantined. With
    ``strict``, any invalid row raises ``ConstraintError`` before either layer is written to.
    """
    source_names = relational_tables(source)
    tables = dict(
        zip(
            source_names,
            run_concurrently(
                target.spark,
                lambda name: _materialize_unless_file_backed(source.read(name)),
                source_names,
            ),
        )
    )

    def validate_table(name: str) -> DataFrame:
        validated_df = with_violations(tables[name], TABLES[name], tables)
        if strict:
            _raise_on_violations(name, validated_df)
        return validated_df

    def load_table(name: str) -> LoadCounts:
        staged_valid, staged_invalid = target.table(name).stage_split(
            validated_dfs[name], f"size({VIOLATIONS}) > 0"
        )
        quarantine.table(name).publish(staged_invalid)
        target.table(name).publish(staged_valid.only(*tables[name].columns))
        return LoadCounts(staged_valid.rows, staged_invalid.rows)

    # The largest tables come last in load order and should start first.
    names = list(reversed(tables))
    validated_dfs = dict(
        zip(names, run_concurrently(target.spark, validate_table, names))
    )
    return dict(
        reversed(list(zip(names, run_concurrently(target.spark, load_table, names))))
    )


def get_quarantine_table(quarantine: Layer, table_name: str) -> AppendOnlyTable:
    """Return the table of rows rejected by ``validated_append``, with their ``violations`` and one load per delivery."""
    return quarantine.load_table(f"unappended_{table_name}")


def validated_append(
    delivery: Mapping[str, DataFrame],
    target: Layer,
    quarantine: Layer,
    delivery_id: str,
    *,
    strict: bool = False,
) -> dict[str, LoadCounts]:
    """Validate and append rows that already have ids, quarantining invalid rows (see ``get_quarantine_table``).

    Rows are validated against each other and against existing rows, which are never modified. A foreign key is
    satisfied by an existing parent row or a valid one in this delivery; it is not checked if the layer lacks the
    parent table. With ``strict``, any invalid row raises ``ConstraintError`` before anything is appended. A rerun
    appends no duplicates because the keys already exist, and quarantines no duplicates under the same ``delivery_id``.
    """
    reference_dfs = {name: target.read(name) for name in TABLES if target.has(name)}
    is_invalid = f"size({VIOLATIONS}) > 0"
    validated_dfs = {}
    for name in sorted(delivery, key=list(TABLES).index):
        flagged_df = with_violations(
            _materialize_unless_file_backed(delivery[name]),
            TABLES[name],
            reference_dfs,
            reference_dfs.get(name),
        )
        validated_dfs[name] = materialize(flagged_df, "delivery")
        if strict:
            _raise_on_violations(name, validated_dfs[name])
        valid_df = validated_dfs[name].filter(f"NOT {is_invalid}").drop(VIOLATIONS)
        reference_dfs[name] = (
            reference_dfs[name].unionByName(valid_df)
            if name in reference_dfs
            else valid_df
        )

    counts = {}
    for name, df in validated_dfs.items():
        quarantine_table = get_quarantine_table(quarantine, name)
        staged_invalid = quarantine_table.stage(df.filter(is_invalid))
        quarantine_table.publish(staged_invalid, delivery_id)
        counts[name] = LoadCounts(
            target.table(name).append(df.filter(f"NOT {is_invalid}").drop(VIOLATIONS)),
            staged_invalid.rows,
        )
    return counts
