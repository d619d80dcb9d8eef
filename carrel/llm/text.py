"""Text helpers shared by the operators. Whitespace is the space character plus tab through carriage return."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, regexp_count, replace

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def clean_text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with the Unicode replacement character."""
    return make_valid_utf8(coalesce(text, lit("")))


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def remove_whitespace(text: Column | str) -> Column:
    """Remove all whitespace from the text. Null becomes an empty string."""
    result = coalesce(text, lit(""))
    for character in WHITESPACE:
        result = replace(result, lit(character))
    return result
