from random import Random

import pytest

from carrel.llm.language import identify_language, train_dictionaries
from carrel.llm.queries import document_languages
from carrel.llm.sampling import sample_by_label
from carrel.sources.tables import create_small_df
from tests.llm.corpus import documents, generate_text
from tests.support import get_physical_plan, read_records, collect_sorted_tuples

# Syllables for two synthetic languages.
SYLLABLES = {"aa": "ka ki ku ma mi mu ta ti", "bb": "sör löv bör gäst hän drö"}
LABELED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def dictionaries(spark):
    rng = Random(1)
    rows = [
        (doc_id, generate_text(rng, 80, SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate(["aa", "bb", "bb"] * 10)
    ]
    rows += [(100, None, "cc"), (101, "no label", None), (None, "no id", "dd"), rows[0]]
    return train_dictionaries(create_small_df(spark, rows, LABELED_SCHEMA))


def test_training_skips_incomplete_rows_and_orders_languages_by_frequency(dictionaries):
    assert list(dictionaries.contents) == ["bb", "aa"]


def test_identifies_language_of_edge_case_texts(spark, dictionaries):
    rng = Random(2)
    mostly_aa = (
        generate_text(rng, 2_000, SYLLABLES["bb"])
        + " "
        + generate_text(rng, 200_000, SYLLABLES["aa"])
    )
    uppercase_bb = generate_text(rng, 20, SYLLABLES["bb"]).upper()
    result = identify_language(
        documents(
            spark, [None, "", "12 + 3", "日本", uppercase_bb, uppercase_bb, mostly_aa]
        ),
        dictionaries,
    )
    expected = [("und", "und")] * 3 + [
        ("bb", "und"),
        ("bb", "bb"),
        ("bb", "bb"),
        ("aa", "aa"),
    ]
    rows = collect_sorted_tuples(result, "doc_id", "best_language", "language", "score")
    assert [row[1:3] for row in rows] == expected
    assert [row[3] for row in rows] == pytest.approx([0, 0, 0, 0.5, 1, 1, 1], abs=0.01)
    assert "Exchange" not in get_physical_plan(result)


@pytest.mark.parametrize(("rows", "expected"), [([], "und"), ([(1, "a", "xx")], "xx")])
def test_handles_zero_or_one_training_language(spark, rows, expected):
    model = train_dictionaries(create_small_df(spark, rows, LABELED_SCHEMA))
    assert collect_sorted_tuples(
        identify_language(documents(spark, ["word"]), model), "language"
    ) == [(expected,)]
    assert identify_language(documents(spark, []), model).collect() == []


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    labeled_df = spark.range(400).selectExpr(
        "id", "repeat(id || ' ', 25) AS text", "id % 10 = 0 AS label"
    )
    input_dfs = labeled_df, labeled_df.repartition(3)
    sample, repartitioned_sample = (
        sample_by_label(df.drop("label"), df.drop("text"), 20, 3000) for df in input_dfs
    )
    assert sample == repartitioned_sample
    assert all(0 < sum(map(len, texts)) <= 1500 for texts in sample.values()) and list(
        sample
    ) == [False, True]


def test_held_out_accuracy(spark, medium):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_records(medium, "documents")
    }
    rows = document_languages(spark, medium).collect()
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == len(true_labels) and all(0 <= row.score <= 1 for row in rows)
    assert (
        sum(row.lang_pred == true_labels[row.doc_id] for row in held_out)
        >= 0.97 * len(held_out)
        > 250
    )
