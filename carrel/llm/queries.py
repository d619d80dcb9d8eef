"""Predefined queries over a directory of corpus tables, with equivalent DuckDB SQL where SQL can express the result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from carrel.llm import exact_dedup, language, mixing, packing, search, toxicity
from carrel.llm.jaccard.join import find_near_duplicate_groups
from carrel.llm.text import word_count
from carrel.llm.tokens import token_count
from carrel.llm.web.extraction import extract_main_text, train_content_model
from carrel.runtime.scratch import materialize
from carrel.runtime.sizing import ensure_parallelism
from carrel.sources.tables import ParquetFolder

SOURCE_WEIGHTS = mixing.cyclic_weights([3, 1, 2])
MIX_EPOCHS = {"total_epochs": 1.5, "max_epochs": 2}
SEQUENCE_COSTS = packing.compute_training_costs([512, 1024, 2048, 4096, 8192])


def _read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return ParquetFolder(spark, data_dir).read(table)


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language after training on two thirds of them; ``rejected`` flags low margins."""
    docs = _read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(3) == 1
    dictionaries = language.train_dictionaries(docs.filter(~is_held_out))
    return language.identify_language(
        ensure_parallelism(docs, "doc_id"), dictionaries
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("best_language").alias("lang_pred"),
        "score",
        "margin",
        (col("language") == language.UNDETERMINED).alias("rejected"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding by quantized inner product, excluding itself."""
    vectors = _read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", search.quantize("embedding", 256)
    )
    matches = search.top_k(
        vectors.filter("vec_id % 50 = 0"), vectors, 5, exclude_self=True
    )
    return matches.withColumnRenamed("match_id", "vec_id")


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.v, c.v)]), 0) AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id,
       score::BIGINT AS score
FROM scores QUALIFY rank <= 5"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to a 1.5-epoch mix, with each source capped at two epochs."""
    sizes = _read_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count("text").alias("size")
    )
    planned = mixing.plan_mix(
        materialize(sizes, "word-counts"), col("size"), SOURCE_WEIGHTS, **MIX_EPOCHS
    )
    return planned.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity after training on the labels of four fifths of them."""
    docs = _read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(5) == 0
    model = toxicity.train_toxicity_model(
        docs, _read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored = toxicity.score_toxicity(
        ensure_parallelism(docs, "doc_id"), model
    ).withColumn("held_out", is_held_out)
    return scored.selectExpr(
        "doc_id", "held_out", "toxicity AS score", "int(toxicity >= 0.5) AS predicted"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return exact_dedup.find_exact_duplicates(_read_table(spark, data_dir, "documents"))


EXACT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(length(text), 0) AS length,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content FROM documents)
SELECT doc_id, first(doc_id) OVER (PARTITION BY content ORDER BY length DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM texts"""


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 80% Jaccard threshold on five-word shingles."""
    return find_near_duplicate_groups(_read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences of 512 to 8,192 tokens and return the placement of each piece."""
    docs = ensure_parallelism(_read_table(spark, data_dir, "documents"), "doc_id")
    return packing.pack_documents(docs, token_count("text"), SEQUENCE_COSTS)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of every web page as plain text."""
    extracted = extract_main_text(
        ensure_parallelism(_read_table(spark, data_dir, "pages"), "page_id"),
        train_content_model(),
    )
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )
