"""Date and timestamp helpers. Timestamps are stored as ``TIMESTAMP_NTZ`` in UTC, whatever the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

from carrel.functions.literals import sql_literal


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def audit_timestamp(timestamp: datetime | None = None) -> Column:
    """Return a constant audit timestamp for all rows in a write. Defaults to the current UTC time."""
    return expr(sql_literal(timestamp or utc_now()))


def utc_from_millis(epoch_millis: str) -> Column:
    """Convert epoch milliseconds to a UTC timestamp."""
    return expr(
        f"timestampadd(MILLISECOND, {epoch_millis}, TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    )


def truncate_to_hour(ts_col: str) -> Column:
    """Truncate a ``TIMESTAMP_NTZ`` to the hour. Avoids ``date_trunc``, which converts via the session time zone."""
    return expr(
        f"make_timestamp_ntz(year({ts_col}), month({ts_col}), day({ts_col}), hour({ts_col}), 0, 0)"
    )


def age_in_years(birth_date: str, today: date) -> Column:
    """Return the age in whole years. In non-leap years, a 29 February birthday is treated as 1 March."""
    is_before_birthday = f"month({birth_date}) * 100 + day({birth_date}) > {today.month * 100 + today.day}"
    return expr(f"{today.year} - year({birth_date}) - IF({is_before_birthday}, 1, 0)")
