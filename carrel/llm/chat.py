"""Format conversations of typed content parts as training samples, using only DataFrame operations.

Each turn is rendered as ``<|turn|>role<|content|>parts</s>``, with a newline between parts. Text parts are escaped, and
images, audio and documents are replaced with numbered placeholders such as ``<|image_1|>``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    flatten,
    format_string,
    greatest,
    least,
    length,
    lit,
    posexplode,
    regexp_replace,
    sort_array,
    split,
    split_part,
    struct,
    substr,
    transform,
    when,
)

from carrel.operators.numbering import with_group_row_number

TURN_START = "<|turn|>"
CONTENT_START = "<|content|>"
TURN_END = "</s>"
# Strings that must be escaped in text: this template's delimiters and the special tokens of common tokenizers.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]")

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}


def part(**fields: Column | str | float) -> Column:
    """Build a content part struct from the given ``PART_FIELDS``. Omitted fields are null."""
    return struct(
        *(
            lit(fields.get(name)).cast(data_type).alias(name)
            for name, data_type in PART_FIELDS.items()
        )
    )


def _build_control_pattern(escape_pattern: str) -> str:
    return "|".join(
        rf"{re.escape(token[0])}{escape_pattern}(?=\\*+{re.escape(token[1:])})"
        for token in CONTROL_STRINGS
    )


def escape(text: Column) -> Column:
    r"""Insert a backslash after the first character of each control string, even if it is already escaped.

    For example, ``</s>`` becomes ``<\/s>``, which in turn becomes ``<\\/s>``. All other text is unchanged.
    """
    return regexp_replace(text, _build_control_pattern(""), r"$0\\")


def unescape(text: Column) -> Column:
    """Remove one level of escaping added by ``escape``."""
    return regexp_replace(text, "(?=" + _build_control_pattern(r"\\") + r")(.)\\", "$1")


def _build_segment(
    text: Column,
    kind: str = "mark",
    uri: Column | None = None,
    tokens: Column | None = None,
) -> Column:
    attachment_fields = lit(uri).cast("string").alias("uri"), lit(tokens).cast(
        "long"
    ).alias("tokens")
    return struct(text.alias("text"), lit(kind).alias("kind"), *attachment_fields)


@dataclass(frozen=True)
class PartVisitor:
    """Convert content parts to output segments, dispatching on the part type.

    Subclasses can override a ``visit_*`` method, or add one and list its type in ``types``. An attachment counts as one
    token per image patch, or a fixed number of tokens per second or page. Attachments of unknown size count as one token.
    """

    types: tuple[str, ...] = ("text", "image", "audio", "document")
    patch_pixels: int = 28
    max_image_tokens: int = 4096
    tokens_per_second: int = 25
    tokens_per_page: int = 1024

    def visit(self, part: Column) -> Column:
        """Convert a part to a segment. Null or untyped parts are text; unknown types become a one-token ``file``."""
        part_type = coalesce(part["type"], lit("text"))
        branches = (
            when(part_type == name, getattr(self, f"visit_{name}")(part))
            for name in self.types
        )
        return coalesce(*branches, self.attachment(part, "file", lit(1)))

    def attachment(self, part: Column, kind: str, tokens: Column) -> Column:
        return _build_segment(lit(""), kind, part["uri"], greatest(tokens, lit(1)))

    def visit_text(self, part: Column) -> Column:
        return _build_segment(escape(coalesce(part["text"], lit(""))), "text")

    def visit_image(self, part: Column) -> Column:
        patches = ceil(part["width"] / self.patch_pixels) * ceil(
            part["height"] / self.patch_pixels
        )
        return self.attachment(
            part, "image", least(coalesce(patches, lit(1)), lit(self.max_image_tokens))
        )

    def visit_audio(self, part: Column) -> Column:
        return self.attachment(
            part, "audio", ceil(part["seconds"] * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        return self.attachment(
            part, "document", part["pages"].cast("long") * self.tokens_per_page
        )


def _build_turn_segments(visitor: PartVisitor) -> Column:
    header = concat(
        lit(TURN_START), escape(coalesce("role", lit(""))), lit(CONTENT_START)
    )
    part_segments = transform(
        "parts",
        lambda part, index: array(
            _build_segment(when(index > 0, "\n").otherwise("")), visitor.visit(part)
        ),
    )
    return concat(
        array(_build_segment(header)),
        coalesce(flatten(part_segments), array()),
        array(_build_segment(lit(TURN_END))),
    )


def format_conversations(
    turns: DataFrame,
    *,
    visitor: PartVisitor = PartVisitor(),
    trained_roles: tuple[str, ...] = ("assistant",),
    turns_per_sample: int = 256,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of ``part``) as training samples.

    Each conversation is split into samples of at most ``turns_per_sample`` turns, numbered from 0 in ``sample``, so
    that no task has to collect a very large conversation. Each sample has ``n_turns``, the ``formatted`` text, the
    ``loss_spans`` covering the text parts of ``trained_roles``, its ordered ``attachments``, and their total
    ``attachment_tokens``. Offsets are zero-based code point positions, end exclusive.

    Rows with a null ``turn`` sort last, and ties are broken by role and content. Duplicate rows are kept. A null role,
    text or parts array is treated as empty, rows with a null ``conv_id`` form one conversation, and other columns are
    ignored.
    """
    sort_order = [asc_nulls_last(column) for column in ("turn", "role", "parts")]
    numbered_turns = with_group_row_number(
        turns.select("conv_id", "turn", "role", "parts"),
        ["conv_id"],
        sort_order,
        "number",
    )
    segments = numbered_turns.select(
        "conv_id",
        expr(f"(number - 1) DIV {turns_per_sample}").alias("sample"),
        "number",
        col("role").isin(*trained_roles).alias("trained"),
        posexplode(_build_turn_segments(visitor)).alias("place", "piece"),
    ).select("*", "piece.*")

    running_window = Window.partitionBy("conv_id", "sample").orderBy("number", "place")
    is_attachment = col("tokens").isNotNull()
    placeholder = format_string(
        "<|%s_%d|>", "kind", count("tokens").over(running_window)
    )
    segments = segments.withColumn(
        "text", when(is_attachment, placeholder).otherwise(col("text"))
    )
    segments = segments.withColumn("end", F.sum(length("text")).over(running_window))
    segments = segments.withColumn("start", col("end") - length("text"))

    def collect_sorted(condition: Column, *fields: str) -> Column:
        return sort_array(
            collect_list(when(condition, struct("start", "end", *fields)))
        )

    return segments.groupBy("conv_id", "sample").agg(
        count_if(col("place") == 0).alias("n_turns"),
        array_join(collect_sorted(lit(True), "text")["text"], "").alias("formatted"),
        collect_sorted(expr("trained AND kind = 'text' AND end > start")).alias(
            "loss_spans"
        ),
        collect_sorted(is_attachment, "kind", "uri", "tokens").alias("attachments"),
        coalesce(F.sum("tokens"), lit(0)).alias("attachment_tokens"),
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted sample into the ``role`` and ``text`` of each turn. Placeholders remain in the text."""

    def parse_turn(turn: Column) -> Column:
        role, text = (
            split_part(turn, lit(CONTENT_START), lit(position)) for position in (1, 2)
        )
        role = substr(role, lit(len(TURN_START) + 1))
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(
        array_remove(split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def extract_loss_text(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Return the unescaped text of a sample's loss spans, concatenated without a separator."""
    span_texts = transform(
        loss_spans,
        lambda span: unescape(substr(formatted, span.start + 1, span.end - span.start)),
    )
    return array_join(span_texts, "")
