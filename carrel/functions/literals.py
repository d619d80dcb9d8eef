"""Format SQL literals and identifiers for expressions that are built as strings."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal


def sql_literal(value: str | int | float | Decimal | date) -> str:
    """Format a Python value as a SQL literal. A ``datetime`` becomes a ``TIMESTAMP_NTZ``."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return str(value)


def sql_name(name: str) -> str:
    """Quote a table or column identifier so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"
