"""Tests for chat formatting. All conversations are synthetic."""

from random import Random

from pyspark.sql.functions import col

from carrel.llm import chat
from carrel.sources.tables import create_small_df
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import get_physical_plan

PART_SCHEMA = ", ".join(
    f"{name}: {data_type}" for name, data_type in chat.PART_FIELDS.items()
)


def formatted(spark, rows, **options):
    turns_df = create_small_df(
        spark,
        rows,
        f"conv_id long, turn long, role string, parts array<struct<{PART_SCHEMA}>>",
    )
    samples_df = chat.format_conversations(
        with_conflicting_columns(turns_df), **options
    )
    parsed_columns = {
        "turns": chat.parse_turns("formatted"),
        "loss": chat.extract_loss_text("formatted", "loss_spans"),
    }
    return samples_df.withColumns(parsed_columns)


def text_parts(text):
    return [{"type": "text", "text": text}]


def test_escaping_round_trips_and_removes_control_strings(spark):
    rng = Random(12)
    fragments = [
        "<",
        "\\",
        "|",
        "/",
        "s>",
        "[",
        "INST]",
        "$0",
        "😀",
        "\n",
        *chat.CONTROL_STRINGS,
    ]
    texts = [
        "a < b [1] \\n",
        *("".join(rng.choices(fragments, k=n % 9)) for n in range(3000)),
    ]
    escaped_col = chat.escape(col("text"))
    rows = (
        documents(spark, texts)
        .select("text", escaped_col, chat.unescape(escaped_col))
        .collect()
    )
    assert all(
        text == unescaped
        and not any(token in escaped for token in chat.CONTROL_STRINGS)
        for text, escaped, unescaped in rows
    )
    assert rows[0][1] == texts[0]


def test_attachments_become_ordered_placeholders(spark):
    question = [
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        {"type": "text", "text": "é <|image_1|>?"},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
    ]
    answer = [
        *text_parts("see <"),
        *text_parts("/s>"),
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"type": "video"},
    ]
    result = formatted(spark, [(1, 1, "assistant", answer), (1, 0, "user", question)])
    (sample,) = result.collect()
    assert sample.formatted == (
        "<|turn|>user<|content|><|image_1|>\né <\\|image_1|>?\n<|audio_2|></s>"
        "<|turn|>assistant<|content|>see <\n/s>\n<|document_3|>\n<|file_4|></s>"
    )
    assert [
        (sample.formatted[item.start : item.end], item.uri, item.tokens)
        for item in sample.attachments
    ] == [
        ("<|image_1|>", "a.png", 6),
        ("<|audio_2|>", "b.wav", 38),
        ("<|document_3|>", "c.pdf", 2048),
        ("<|file_4|>", None, 1),
    ]
    assert (sample.attachment_tokens, sample.n_turns, sample.loss) == (
        2093,
        2,
        "see </s>",
    )
    assert "Python" not in get_physical_plan(result)


def test_handles_nulls_ties_and_duplicate_turns(spark):
    long_text = "😀</s>" * 100_000
    rows = [
        (1, None, "user", text_parts("last")),
        (1, 0, "user", text_parts("b")),
        (1, 0, "user", text_parts("a")),
    ]
    rows += [(1, 1, "assistant", text_parts(long_text))] * 2 + [
        (1, 2, None, None),
        (1, 3, "</s>", [None]),
    ]
    rows += [(None, 0, "assistant", text_parts(None)), (None, 1, "user", [])]
    samples = {row.conv_id: row for row in formatted(spark, rows).collect()}
    middle_turns = [("assistant", long_text)] * 2 + [("", ""), ("</s>", "")]
    assert samples[1].turns == [
        ("user", "a"),
        ("user", "b"),
        *middle_turns,
        ("user", "last"),
    ]
    assert samples[1].loss == 2 * long_text
    assert (samples[None].turns, samples[None].loss_spans) == (
        [("assistant", ""), ("user", "")],
        [],
    )
    assert formatted(spark, []).collect() == []


def test_splits_long_conversation_into_multiple_samples(large_scale):
    rows = [
        (0 if n < 1000 else n, n, "assistant", text_parts(f"{n},")) for n in range(1100)
    ]
    samples = (
        formatted(large_scale, rows[::-1], turns_per_sample=300)
        .filter("conv_id = 0")
        .orderBy("sample")
        .collect()
    )
    assert [row.n_turns for row in samples] == [300, 300, 300, 100]
    assert "".join(row.loss for row in samples) == "".join(f"{n}," for n in range(1000))
