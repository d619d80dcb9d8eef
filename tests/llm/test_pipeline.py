from collections import Counter
from random import Random

import pyarrow as pa

import corpus_pipeline
from carrel.llm.queries import SEQUENCE_COSTS
from carrel.runtime.paths import exists
from carrel.sources.tables import create_small_df
from tests.llm.corpus import apply_random_edits, generate_text, with_conflicting_columns
from tests.llm.test_packing import assert_valid_packing, reference_token_counts


def write_corpus(spark, data_dir, rows, labels):
    docs = with_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, text string, source string")
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    create_small_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return docs


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    rng = Random(14)
    clean_texts = [generate_text(rng, 120) for _ in range(40)] + [
        generate_text(rng, 20_000)
    ]
    # Toxic documents contain a placeholder insult. Only some of them are labeled.
    rows = [(n, text, ["a", "b", None][n % 3]) for n, text in enumerate(clean_texts)]
    rows += [
        (100 + n, f"{generate_text(rng, 50)} numbskull {generate_text(rng, 50)}", "a")
        for n in range(15)
    ]
    rows += [
        (200, clean_texts[1].replace(" ", "", 1), "a"),
        (201, apply_random_edits(rng, clean_texts[2], 1) + " ba", "b"),
    ]
    rows += [(300, None, "a"), (301, "", None), (None, "no id", "a"), rows[5]]
    docs = write_corpus(
        spark,
        tmp_path,
        rows,
        [(n, 0) for n in range(30)] + [(100 + n, 1) for n in range(10)],
    )

    stage_inputs = []
    input_files = []
    expected_columns = docs.columns

    def spy_on(stage):
        def wrapper(spark, docs, sf_dir):
            assert docs.columns == expected_columns
            stage_inputs.append(docs.collect())
            input_files.append(docs.inputFiles()[0])
            return stage(spark, docs, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    packed_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()

    assert [exists(spark, file) for file in input_files] == [
        True,
        False,
        False,
        False,
        False,
    ]
    id_counts = [
        Counter(row.doc_id for row in stage_input) for stage_input in stage_inputs
    ]
    assert set(id_counts[0] - id_counts[1]) == set(range(100, 115))
    assert set(id_counts[1] - id_counts[2]) == {200, 301, None, 5}
    assert set(id_counts[2] - id_counts[3]) == {201}
    assert set(id_counts[4]) <= set(id_counts[3]) and max(id_counts[4].values()) == 2
    mixed_rows = [row for row in stage_inputs[4] if row.text]
    sizes = zip(
        (row.doc_id for row in mixed_rows),
        reference_token_counts(row.text for row in mixed_rows),
    )
    assert_valid_packing(packed_rows, sizes, SEQUENCE_COSTS)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_packing_stage_limits_arrow_batch_size(spark):
    session = spark.newSession()
    docs = session.range(3000, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('word ', 1000) || id AS text"
    )
    corpus_pipeline.pack_sequences(session, docs, "")
    batch_sizes_df = docs.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n long",
    )
    assert max(size for (size,) in batch_sizes_df.collect()) < 3 * 2**20
