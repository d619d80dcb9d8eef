"""Extract typed values from untrusted JSON stored in variant columns.

Spark's built-in variant casts truncate fractions, turn ``true`` into 1 and parse "2026" as a date. This module
reads each value as a string and casts it only if it matches the target type's format, which also makes
quoted and unquoted values behave the same. Fractions are rounded half away from zero.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

_NUMBER_PATTERN = r"^ *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d{1,3})? *\z"
_ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)?)?\z"
)

STRING_ARRAY_TYPE = "array<string>"


def _scalar_text_sql(text: str, variant: str) -> str:
    """Build SQL that nulls out arrays and objects. The expensive type check runs only if the text starts like one."""
    looks_nested = f"(startswith({text}, '[') OR startswith({text}, '{{'))"
    return (
        f"IF({looks_nested} AND schema_of_variant({variant}) <> 'STRING', NULL, {text})"
    )


def _conversion_sql(text: str, variant: str, data_type: str) -> str:
    element = f"try_variant_get({variant}, '$', 'array<variant>')[place]"
    return {
        "string": _scalar_text_sql(text, variant),
        "bigint": f"try_cast(try_cast(IF({text} RLIKE r'{_NUMBER_PATTERN}', {text}, NULL) AS DECIMAL(38, 0)) AS BIGINT)",
        "boolean": f"CASE {text} WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END",
        "date": f"try_cast(IF({text} RLIKE r'{_ISO_TIMESTAMP_PATTERN}', {text}, NULL) AS DATE)",
        "timestamp_ntz": f"try_cast(IF({text} RLIKE r'{_ISO_TIMESTAMP_PATTERN}', {text}, NULL) AS TIMESTAMP_NTZ)",
        STRING_ARRAY_TYPE: f"transform({text}, (item, place) -> {_scalar_text_sql('item', element)})",
    }[data_type]


def _strict_conversion_sql(
    converted: str, text: str, variant: str, field_name: str, data_type: str
) -> str:
    cast_failed = (
        f"{converted} IS NULL AND try_variant_get({variant}, '$', 'string') IS NOT NULL"
    )
    if data_type == STRING_ARRAY_TYPE:
        cast_failed += f" OR {converted} <> {text}"
    message = f"concat('Cannot read {field_name} as {data_type}: ', to_json({variant}))"
    return f"IF({cast_failed}, raise_error({message}), {converted})"


def with_typed_fields(
    df: DataFrame,
    variant_col: str,
    field_types: Mapping[str, str],
    *,
    strict: bool = False,
) -> DataFrame:
    """Add a typed column for each entry in ``field_types``, which maps JSON keys in ``variant_col`` to data types.

    Keys are case-sensitive. Missing and null values become null. Values that cannot be cast also become null,
    unless ``strict`` is set, in which case evaluating them fails the job.
    """
    text_exprs, typed_exprs = [], []
    for field_name, data_type in field_types.items():
        text = f"_text_{field_name}"
        variant = f"try_variant_get({variant_col}, '$.{field_name}')"
        read_type = STRING_ARRAY_TYPE if data_type == STRING_ARRAY_TYPE else "string"
        converted = _conversion_sql(text, variant, data_type)
        if strict:
            converted = _strict_conversion_sql(
                converted, text, variant, field_name, data_type
            )
        text_exprs.append(
            f"try_variant_get({variant_col}, '$.{field_name}', '{read_type}') AS {text}"
        )
        typed_exprs.append(f"{converted} AS {field_name}")
    # Use two projections so that each key is extracted once, however often its conversion references it.
    return df.selectExpr("*", *text_exprs).selectExpr(*df.columns, *typed_exprs)


def json_type(variant: str) -> Column:
    """Return the JSON type of a variant: null, array, object, string, boolean or number."""
    return expr(f"""
        CASE
            WHEN {variant} IS NULL OR is_variant_null({variant}) THEN 'null'
            WHEN try_variant_get({variant}, '$', 'array<variant>') IS NOT NULL THEN 'array'
            WHEN try_variant_get({variant}, '$', 'map<string, variant>') IS NOT NULL THEN 'object'
            ELSE decode(schema_of_variant({variant}), 'STRING', 'string', 'BOOLEAN', 'boolean', 'number')
        END
        """)
