"""Tests for review parsing. The JSON is synthetic, and much of it is intentionally malformed."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException

from carrel.functions.json_values import json_type, with_typed_fields
from carrel.plans import reviews
from carrel.queries import ingest
from carrel.queries import reviews as review_queries
from carrel.sources.tables import create_small_df
from tests import plain_reviews
from tests.support import make_review_files_df, collect_sorted_tuples

VALID_CONTENTS = [
    "[]",
    " \t\r\n[1, null]\n",
    '[{"a": 1, "A": 2, "b": {"a": 3}}]',
    '["],0]"]',
]
MALFORMED_CONTENTS = [
    *[
        "",
        " ",
        "null",
        "7",
        '"[]"',
        "{}",
        "<html>",
        "[1",
        "[1,]",
        "[01]",
        "[NaN]",
        "['a']",
        '["a\nb"]',
    ],
    *[
        '""',
        "[1],[]",
        "[1] x",
        "[1] [2]",
        "[1],[2]",
        "[1]]",
        "[1],0] x",
        "[1] // note",
        "x [1]",
    ],
    *["\N{BYTE ORDER MARK}[1]", "[1]\N{NO-BREAK SPACE}"],
    *['[{"a": 1, "a": 1}]', '[{"deep": [{"a": 1, "\\u0061": 2}]}]', '[1],"'],
]

CAST_CASES = {
    "bigint": {
        **{
            "4": 4,
            '"4"': 4,
            "4.5": 5,
            '"4.5"': 5,
            "4.49": 4,
            "-2.5": -3,
            "0.5": 1,
            "1e2": 100,
            "-0.4": 0,
        },
        **{
            "9223372036854775807": 2**63 - 1,
            "9223372036854775808": None,
            "1e300": None,
            '"1e-999999999"': None,
        },
        **dict.fromkeys(["true", "null", '""', '"four"', '"NaN"', "[4]", '{"n": 4}']),
    },
    "string": {
        **{
            '" a "': " a ",
            '""': "",
            "978": "978",
            "1.5": "1.5",
            "true": "true",
            '"[x]"': "[x]",
            '"{}"': "{}",
        },
        **dict.fromkeys(["null", "[]", '["x"]', "{}"]),
    },
    "boolean": {
        **{"true": True, "false": False, '"true"': True, '"false"': False},
        **dict.fromkeys(["1", "0", '"yes"', '"t"', "null", "[true]"]),
    },
    "date": {
        **dict.fromkeys(['"2026-02-28"', '"2026-02-28T23:59:59"'], date(2026, 2, 28)),
        **dict.fromkeys(
            [
                '"2026-02-30"',
                '"2026"',
                "2026",
                '"2026-2-8"',
                '"2026-02-28 or so"',
                '"today"',
                "null",
            ]
        ),
    },
    "timestamp_ntz": {
        **dict.fromkeys(
            [
                '"2026-03-08T02:30:00"',
                '"2026-03-08 02:30"',
                '"2026-03-08T02:30:00-05:00"',
            ],
            datetime(2026, 3, 8, 2, 30),
        ),
        **{
            '"2026-03-08"': datetime(2026, 3, 8),
            '"2026-03-08T00:00:00.000123"': datetime(2026, 3, 8, 0, 0, 0, 123),
        },
        **dict.fromkeys(
            ['"2026-03-08T25:00:00"', '"09:00:00"', "1775034000", '"soon"']
        ),
    },
    "array<string>": {
        **{
            "[]": [],
            '["a", null, 7, "a", " A", "[b]", ["c"], {}]': [
                "a",
                None,
                "7",
                "a",
                " A",
                "[b]",
                None,
                None,
            ],
        },
        **dict.fromkeys(['"a"', "null", '{"0": "a"}']),
    },
}


def test_parse_files_accepts_only_single_well_formed_array(spark):
    files_df = make_review_files_df(
        spark, {content: content for content in VALID_CONTENTS + MALFORMED_CONTENTS}
    )
    is_valid_by_file = dict(
        reviews.parse_files(files_df)
        .selectExpr("file_name", "elements IS NOT NULL")
        .collect()
    )
    assert is_valid_by_file == dict.fromkeys(VALID_CONTENTS, True) | dict.fromkeys(
        MALFORMED_CONTENTS, False
    )


def _make_long_comments_file(spark, num_entries: int, comment_length: int):
    entry_expr = f"""'{{"reviews": [{{"comment": "' || repeat('x', int(id) + {comment_length}) || '"}}]}}'"""
    content_expr = (
        f"'[' || repeat({entry_expr} || ',', {num_entries}) || '0]' AS content"
    )
    return spark.range(1).selectExpr("'big' AS file_name", content_expr)


@pytest.mark.parametrize(("entries", "characters"), [(1500, 100_000), (1, 20_100_000)])
def test_parses_all_entries_of_large_valid_file(spark, entries, characters):
    reviews_df = reviews.reviews(
        reviews.documents(_make_long_comments_file(spark, entries, characters))
    )
    assert reviews_df.selectExpr("count(*)", "min(length(comment))").first() == (
        entries,
        characters,
    )


def test_oversized_entry_raises_specific_error(spark):
    with pytest.raises(SparkRuntimeException, match="An entry of big is too large"):
        reviews.documents(_make_long_comments_file(spark, 1, 135_000_000)).count()


def test_non_utf8_file_is_malformed(spark):
    latin1_df = create_small_df(
        spark, [('["año"]'.encode("latin-1"),)], "content binary"
    )
    assert (
        reviews.parse_files(latin1_df.selectExpr("CAST(content AS STRING)"))
        .first()
        .elements
        is None
    )


@pytest.mark.parametrize("data_type", CAST_CASES)
def test_with_typed_fields_casts_values(large_scale, data_type):
    cases = CAST_CASES[data_type]
    df = create_small_df(
        large_scale,
        [(text, f'{{"V": 1, "v": {text}}}') for text in cases],
        "text string, json string",
    )
    typed_df = with_typed_fields(
        df.selectExpr("text", "parse_json(json) AS document"),
        "document",
        {"v": data_type},
    )
    assert dict(typed_df.select("text", "v").collect()) == cases


def test_json_type(spark):
    expected_types = {
        "null": "null",
        "[]": "array",
        "{}": "object",
        '"1"': "string",
        "1": "number",
        "1e9": "number",
        "true": "boolean",
    }
    df = create_small_df(spark, [(text,) for text in expected_types], "text string")
    assert (
        dict(df.select("text", json_type("parse_json(text)")).collect())
        == expected_types
    )


def test_flatten_keeps_untagged_reviews_and_drops_entries_without_reviews(spark):
    input_reviews = [{"review_id": "two", "tags": ["a", "a"]}, {"review_id": "absent"}]
    input_reviews += [
        {"review_id": review_id, "tags": tags}
        for review_id, tags in {"empty": [], "null": None, "object": {"a": 1}}.items()
    ]
    content = json.dumps(
        [
            {"reviews": input_reviews},
            {"reviews": []},
            {"reviews": {"review_id": "no list"}},
            {},
            5,
        ]
    )
    flat_df = reviews.flatten(
        reviews.documents(make_review_files_df(spark, {"a.json": content}))
    )
    assert collect_sorted_tuples(flat_df, "review_id", "tag") == [
        *[(review_id, None) for review_id in ("absent", "empty", "null", "object")],
        *[("two", "a")] * 2,
    ]


@pytest.mark.parametrize(
    "review", [{"rating": "none"}, {"comment": ["a"]}, {"tags": "a"}, {"tags": [["a"]]}]
)
def test_strict_flatten_raises_on_invalid_cast(spark, review):
    documents_df = reviews.documents(
        make_review_files_df(spark, {"a.json": json.dumps([{"reviews": [review]}])})
    )
    with pytest.raises(
        SparkRuntimeException, match=f"Cannot read {next(iter(review))}"
    ):
        reviews.flatten(documents_df, strict=True).collect()


def test_strict_flatten_accepts_missing_and_null_values(spark):
    content = json.dumps(
        [
            {
                "book_id": None,
                "reviews": [{"rating": "4", "tags": [None]}, {"tags": None}, {}],
            }
        ]
    )
    flat_df = reviews.flatten(
        reviews.documents(make_review_files_df(spark, {"a.json": content})), strict=True
    )
    assert [row.rating for row in flat_df.collect()] == [4, None, None]


@pytest.mark.parametrize("dataset", ["small", "odd"])
def test_entry_headers_preserve_reviews_json(spark, dataset, request):
    folder = request.getfixturevalue(dataset)
    rows_by_key = {
        (row.file_name, row.entry_index): row
        for row in review_queries.review_entry_headers(spark, folder).collect()
    }
    for entry in plain_reviews.entries(folder):
        row, expected_reviews = rows_by_key.pop(
            (entry["file_name"], entry["entry_index"])
        ), plain_reviews.get_field(entry["document"], "reviews")
        assert all(row[name] == entry[name] for name in reviews.ENTRY_FIELDS)
        assert row.review_count == (
            len(expected_reviews) if isinstance(expected_reviews, list) else None
        )
        assert (
            row.reviews_json is None
            if expected_reviews is None
            else plain_reviews.parse(row.reviews_json) == expected_reviews
        )
    assert not rows_by_key


@pytest.mark.parametrize("dataset", ["small", "odd"])
def test_ingested_documents_match_source(spark, dataset, request):
    folder = request.getfixturevalue(dataset)
    expected = {
        (entry["file_name"], entry["entry_index"]): entry
        for entry in plain_reviews.entries(folder)
    }
    for row in ingest.ingest_review_files(spark, folder).collect():
        entry = expected.pop((row.file_name, row.entry_index))
        document = entry["document"]
        assert plain_reviews.parse(row.raw_json) == document
        assert row.book_id == entry["book_id"]
        assert row.key_names == (
            ",".join(sorted(document)) if isinstance(document, dict) else None
        )
    assert not expected
