"""Validate tables against the constraints of a ``TableSpec``.

Checks follow SQL semantics: nulls pass every constraint except 'required', and strings are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from carrel.functions.literals import sql_literal, sql_name
from carrel.model import Field, TableSpec
from carrel.operators.joins import join_dimension, union_all
from carrel.operators.numbering import explode_sequence
from carrel.runtime.scratch import materialize, materialize_if_large
from carrel.runtime.sizing import is_broadcastable

VIOLATIONS = "violations"


@dataclass(frozen=True)
class RowCheck:
    """A row-level constraint. ``failed`` is the SQL failure predicate and ``actual`` is SQL for the value to report."""

    kind: str
    name: str
    failed: str
    actual: str = "NULL"


def row_checks(spec: TableSpec) -> Iterator[RowCheck]:
    """Yield a table's row-level checks, of kind 'required', 'allowed', 'length', 'range' or 'rule'."""
    for field in spec.fields:
        name = field.name
        if field.required:
            yield RowCheck("required", name, f"{name} IS NULL")
        if field.allowed:
            yield RowCheck(
                "allowed",
                name,
                f"{name} NOT IN ({', '.join(map(sql_literal, field.allowed))})",
                name,
            )
        if field.max_length is not None:
            yield RowCheck(
                "length",
                name,
                f"length({name}) > {field.max_length}",
                f"length({name})",
            )
        if field.bounds:
            low, high = field.bounds
            yield RowCheck("range", name, f"({name} < {low} OR {name} > {high})", name)
    for name, condition in spec.row_rules.items():
        yield RowCheck("rule", name, f"NOT ({condition})")


def row_key_sql(spec: TableSpec) -> str:
    """Return SQL that formats the primary key as a ':'-separated string, with nulls rendered as 'null'."""
    key_exprs = ", ".join(
        f"coalesce(CAST({name} AS STRING), 'null')" for name in spec.key
    )
    return f"concat_ws(':', {key_exprs})"


def find_row_violations(
    df: DataFrame, spec: TableSpec, checks: Sequence[RowCheck]
) -> DataFrame:
    """Return ``row_key``, ``kind``, ``name`` and ``actual`` for each violation, in one scan without a shuffle."""
    result_structs = ", ".join(
        f"struct('{check.kind}' AS kind, '{check.name}' AS name, "
        f"CAST({check.actual} AS STRING) AS actual, {check.failed} AS failed)"
        for check in checks
    )
    return (
        df.filter(" OR ".join(check.failed for check in checks))
        .selectExpr(
            f"{row_key_sql(spec)} AS row_key",
            f"explode(array({result_structs})) AS result",
        )
        .filter("result.failed")
        .selectExpr("row_key", "result.kind", "result.name", "result.actual")
    )


def find_invalid_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return primary key values that are duplicated or contain a null, with their ``occurrences``."""
    counts_df = df.groupBy(*key).agg(expr("count(*) AS occurrences"))
    return counts_df.filter(
        " OR ".join(["occurrences > 1", *(f"{name} IS NULL" for name in key)])
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values of a column, with their ``occurrences``."""
    return find_invalid_keys(df.filter(f"{column} IS NOT NULL"), [column])


def find_orphans(df: DataFrame, column: str, parent_df: DataFrame) -> DataFrame:
    """Return the rows whose ``column`` is non-null and matches no id in the parent table."""
    return join_dimension(
        df.filter(f"{column} IS NOT NULL"),
        parent_df.selectExpr(f"id AS {column}"),
        column,
        "left_anti",
    )


def get_foreign_keys(spec: TableSpec, parents: Mapping[str, DataFrame]) -> list[Field]:
    """Return the foreign key fields that reference a table in ``parents``."""
    return [field for field in spec.fields if field.parent in parents]


def count_orphans(
    df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the key, ``column_name``, ``missing_id`` and ``occurrences`` of orphan rows across all foreign keys.

    Only distinct ids are joined to the parent tables. The missing ids, usually few, are then used to filter the rows.
    """
    foreign_keys = get_foreign_keys(spec, parents)
    join_keys = ["column_name", "missing_id"]
    stack_args = ", ".join(f"'{field.name}', {field.name}" for field in foreign_keys)
    stack_expr = (
        f"stack({len(foreign_keys)}, {stack_args}) AS (column_name, missing_id)"
    )
    parent_ids_df = union_all(
        parents[field.parent].select(lit(field.name), "id").toDF(*join_keys)
        for field in foreign_keys
    )
    missing_df = (
        df.selectExpr(stack_expr)
        .dropna()
        .distinct()
        .join(parent_ids_df, join_keys, "left_anti")
    )

    is_junction_table = len(spec.key) == len(spec.fields)
    counts_df = (
        df.groupBy(*spec.key).count()
        if is_junction_table
        else df.withColumn("count", lit(1))
    )
    references_df = counts_df.selectExpr(*spec.key, "count", stack_expr)
    missing_df = materialize_if_large(missing_df, "missing-ids")
    orphans_df = join_dimension(
        references_df,
        missing_df,
        join_keys,
        "left_semi",
        keys_from=df.selectExpr(stack_expr),
    )
    return orphans_df.groupBy(*spec.key, *join_keys).agg(
        F.sum("count").alias("occurrences")
    )


def _cross_row_rules(
    spec: TableSpec, parents: Mapping[str, DataFrame]
) -> dict[str, Sequence[str]]:
    """Map each primary key, unique and foreign key rule to the columns it covers."""
    unique_rules = {
        f"unique:{field.name}": [field.name] for field in spec.fields if field.unique
    }
    foreign_key_rules = {
        f"foreign_key:{field.name}": [field.name]
        for field in get_foreign_keys(spec, parents)
    }
    return {"primary_key": spec.key, **unique_rules, **foreign_key_rules}


def _find_violating_values(
    df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each cross-row ``_rule`` with the values that violate it, in one pass over the constrained columns."""
    rules = _cross_row_rules(spec, parents)
    foreign_keys = get_foreign_keys(spec, parents)
    columns = [
        name for name in spec.columns if any(name in key for key in rules.values())
    ]
    projections = ", ".join(
        f"{rule_id}, {', '.join(name if name in key else 'NULL' for name in columns)}"
        for rule_id, key in enumerate(rules.values())
    )
    values_df = df.selectExpr(
        f"stack({len(rules)}, {projections}) AS (_rule, {', '.join(columns)})"
    )
    counts_df = (
        values_df.dropna("all", subset=columns).groupBy("_rule", *columns).count()
    )
    first_fk_rule_id = len(rules) - len(foreign_keys)
    candidates_df = counts_df.filter(f"count > 1 OR _rule >= {first_fk_rule_id}")
    if foreign_keys:
        fk_rules = list(enumerate(foreign_keys, first_fk_rule_id))
        parent_ids_df = union_all(
            parents[field.parent].selectExpr(f"{i} AS _rule", "id AS _parent")
            for i, field in fk_rules
        )
        cases = " ".join(
            f"WHEN {rule_id} THEN {field.name}" for rule_id, field in fk_rules
        )
        # Other rules have no parent table, so the hash never matches; it only avoids skew on the join key.
        parent_key = expr(f"CASE _rule {cases} ELSE xxhash64({', '.join(columns)}) END")
        candidates_df = candidates_df.withColumn("_parent", parent_key).join(
            parent_ids_df, ["_rule", "_parent"], "left_anti"
        )
    return candidates_df.select(lit(list(rules))[col("_rule")].alias("_rule"), *columns)


def _find_existing_conflicts(
    df: DataFrame, spec: TableSpec, existing_df: DataFrame
) -> Iterator[DataFrame]:
    """Yield the primary keys already in ``existing_df``, then the unique values it contains under a different key."""
    key_conflicts_df = join_dimension(
        existing_df.select(*spec.key),
        df.select(*spec.key).distinct(),
        spec.key,
        "left_semi",
    )
    yield key_conflicts_df.withColumn("_rule", lit("primary_key"))
    for name in (field.name for field in spec.fields if field.unique):
        new_df, old_df = (
            side.selectExpr(name, f"{row_key_sql(spec)} AS _holder").dropna()
            for side in (df, existing_df)
        )
        combined_df = join_dimension(
            old_df, new_df.select(name).distinct(), name, "left_semi"
        ).union(new_df)
        conflicts_df = (
            combined_df.groupBy(name)
            .agg(expr("min(_holder) <> max(_holder) AS _shared"))
            .filter("_shared")
        )
        yield conflicts_df.selectExpr(f"'unique:{name}' AS _rule", name)


def _add_violation_flags(
    df: DataFrame,
    spec: TableSpec,
    parents: Mapping[str, DataFrame],
    existing_df: DataFrame | None = None,
) -> tuple[DataFrame, dict[str, str]]:
    """Return the rows with flag columns added, and a mapping from rule name to its SQL violation predicate.

    Foreign keys are checked for the tables in ``parents``. Cross-row rules first shuffle only the constrained
    columns to find the violating values. These are materialized so that Spark knows their size, which is usually
    small, and can flag the full rows without shuffling them.
    """
    violations_df = _find_violating_values(df, spec, parents)
    if existing_df is not None:
        violations_df = union_all(
            [violations_df, *_find_existing_conflicts(df, spec, existing_df)]
        ).distinct()
    materialized_df = materialize(violations_df, f"{spec.name}-offenders")

    # Duplicates in a junction table are identical rows that salting cannot spread, so collapse them for the shuffle.
    collapse_duplicates = len(df.columns) == len(spec.key) and not is_broadcastable(
        materialized_df
    )
    flagged_df = (
        df.groupBy(*df.columns).agg(expr("count(*) AS _repeats"))
        if collapse_duplicates
        else df
    )
    predicates = {
        f"{check.kind}:{check.name}": check.failed for check in row_checks(spec)
    }
    for rule_id, (rule, key) in enumerate(_cross_row_rules(spec, parents).items()):
        values_df = materialized_df.filter(f"_rule = '{rule}'").selectExpr(
            *key, f"TRUE AS _breaks_{rule_id}"
        )
        flagged_df = join_dimension(flagged_df, values_df, key, "left", keys_from=df)
        predicates[rule] = f"_breaks_{rule_id}"
    return (
        explode_sequence(flagged_df, "_repeats", "_repeat")
        if collapse_duplicates
        else flagged_df
    ), predicates


def with_violations(
    df: DataFrame,
    spec: TableSpec,
    parents: Mapping[str, DataFrame],
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``violations``, the list of all rules that a row breaks, such as 'unique:email'.

    If the rows are to join ``existing`` ones, their keys and unique values are also checked against those.
    """
    flagged_df, predicates = _add_violation_flags(df, spec, parents, existing_df)
    rule_exprs = ", ".join(
        f"IF({condition}, '{rule}', NULL)" for rule, condition in predicates.items()
    )
    violations_expr = f"IF({' OR '.join(predicates.values())}, split(concat_ws(' ', {rule_exprs}), ' '), array())"
    return flagged_df.selectExpr(
        *map(sql_name, df.columns), f"{violations_expr} AS {VIOLATIONS}"
    )


def count_violations(
    df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ``rule``, ``failing_rows`` and ``table_rows`` for every rule of a table, including those that pass."""
    flagged_df, predicates = _add_violation_flags(df, spec, parents)
    count_exprs = [
        f"count_if({condition}) AS {sql_name(rule)}"
        for rule, condition in predicates.items()
    ]
    counts_df = flagged_df.selectExpr("count(*) AS table_rows", *count_exprs).unpivot(
        "table_rows", None, "rule", "failing_rows"
    )
    return counts_df.select("rule", "failing_rows", "table_rows")
