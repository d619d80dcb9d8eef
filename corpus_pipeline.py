"""Filter, deduplicate, mix and pack raw documents into training sequences.

Each stage takes the session, the previous stage's output and the input table directory. All stages but the last
preserve the input columns, regardless of their names. Every stage processes texts without truncation and returns an
empty result for empty input. Stages that pass text to Python workers limit the session's Arrow batch size.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from carrel.llm import exact_dedup, mixing, packing, toxicity
from carrel.llm.frames import limit_arrow_batches
from carrel.llm.jaccard.join import drop_near_duplicates
from carrel.llm.queries import MIX_EPOCHS, SEQUENCE_COSTS, SOURCE_WEIGHTS
from carrel.llm.text import word_count
from carrel.llm.tokens import token_count
from carrel.runtime.scratch import ScratchScope, materialize_step
from carrel.sources.tables import ParquetFolder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the documents covered by ``labels`` and drop all documents it scores as toxic.

    Null and empty texts are kept, as are non-toxic rows that are duplicated or have a null id. If there are no usable
    labels, all rows are kept.
    """
    limit_arrow_batches(spark)
    return toxicity.drop_toxic(
        docs,
        toxicity.train_toxicity_model(
            docs, ParquetFolder(spark, sf_dir).read("labels")
        ),
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents ignoring whitespace, keeping the longest and breaking ties by smallest id.

    Null text is treated as empty. Rows with a null id are dropped. Among rows with the same id, only the one whose text
    sorts last is considered.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each connected component of near-duplicates.

    Documents are linked when the Jaccard similarity of their five-word shingles is at least 80%. Null and blank texts
    never match and are kept. Null and duplicate ids are handled as in ``remove_exact_copies``.
    """
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source meets its target size. Repeated rows keep their id.

    Null is treated as its own source, and null text counts as zero words. Rows with the same source and id are sampled
    together.
    """
    return mixing.mix(docs, word_count("text"), SOURCE_WEIGHTS, **MIX_EPOCHS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mixed documents into training sequences, assigning every token a position.

    The ``copy`` column distinguishes repeated rows. Long texts are split into chunks; null or empty texts produce none.
    """
    limit_arrow_batches(spark)
    return packing.pack_documents(docs, token_count("text"), SEQUENCE_COSTS)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in the shared scratch directory.

    Once a stage's output is written, its intermediate tables and the previous stage's output are deleted.
    """
    docs = ParquetFolder(spark, sf_dir).read("documents")
    previous_scope = ScratchScope()
    for name, stage in STAGES:
        with ScratchScope().collecting() as current_scope:
            docs = materialize_step(partial(stage, spark, docs, sf_dir), name)
        previous_scope.release()
        previous_scope = current_scope
    return docs
