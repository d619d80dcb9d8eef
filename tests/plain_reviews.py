"""Pure-Python reference implementation of review file parsing, used to verify the Spark plans."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from carrel.plans.reviews import ENTRY_FIELDS, REVIEW_FIELDS
from tests.support import read_records


def _raise_value_error(what: object) -> None:
    raise ValueError(what)


def _reject_duplicate_keys(pairs: list[tuple]) -> dict:
    return (
        dict(pairs)
        if len(dict(pairs)) == len(pairs)
        else _raise_value_error("a key twice")
    )


def parse(content: str) -> object:
    return json.loads(
        content,
        object_pairs_hook=_reject_duplicate_keys,
        parse_float=Decimal,
        parse_constant=_raise_value_error,
    )


def elements(content: str) -> list | None:
    try:
        value = parse(content)
    except ValueError:
        return None
    return value if isinstance(value, list) else None


def cast_value(value: object, data_type: str) -> object:
    if value is None or isinstance(value, list | dict):
        return None
    text = json.dumps(value) if isinstance(value, bool) else str(value)
    try:
        if data_type == "bigint":
            number = int(Decimal(text).to_integral_value(ROUND_HALF_UP))
            return number if -(2**63) <= number < 2**63 else None
        if data_type in ("date", "timestamp_ntz"):
            timestamp = datetime.fromisoformat(
                text if re.match(r"\d{4}-\d\d-\d\d", text) else ""
            )
            return (
                timestamp.date()
                if data_type == "date"
                else timestamp.replace(tzinfo=None)
            )
    except (ValueError, InvalidOperation, OverflowError):
        return None
    return {"true": True, "false": False}.get(text) if data_type == "boolean" else text


def get_field(value: object, key: str) -> object:
    return value.get(key) if isinstance(value, dict) else None


def _cast_fields(value: object, fields: dict[str, str]) -> dict:
    return {
        name: cast_value(get_field(value, name), data_type)
        for name, data_type in fields.items()
    }


def entries(folder: str) -> Iterator[dict]:
    """Yield the entries of every valid review file in a data folder, in export order."""
    for file in sorted(
        read_records(folder, "review_files"),
        key=lambda file: (file["modified_at"], file["file_name"]),
    ):
        for index, document in enumerate(elements(file["content"]) or []):
            raw_entry = {
                "file_name": file["file_name"],
                "entry_index": index,
                "document": document,
            }
            yield raw_entry | _cast_fields(document, ENTRY_FIELDS)


def reviews(folder: str) -> Iterator[dict]:
    for entry in entries(folder):
        raw_reviews = get_field(entry["document"], "reviews")
        for review in raw_reviews if isinstance(raw_reviews, list) else []:
            tags = get_field(review, "tags")
            tags = (
                [cast_value(tag, "string") for tag in tags]
                if isinstance(tags, list)
                else None
            )
            yield entry | _cast_fields(review, REVIEW_FIELDS) | {"tags": tags}


def get_latest_reviews(folder: str) -> dict[str, dict]:
    return {
        review["review_id"]: review
        for review in reviews(folder)
        if review["review_id"] is not None
    }
