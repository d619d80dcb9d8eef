"""DataFrame helpers shared by several operators, designed to minimize shuffling of text columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col, max_by, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from carrel.functions.literals import sql_name
from carrel.llm.arrays import release_memory, slice_by_bytes
from carrel.llm.text import clean_text_or_empty

MAX_BROADCAST_IDS = 2_000_000
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2 * 2**20


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the session's Arrow batches at a few megabytes, unless a limit is already configured.

    Spark's default of 10,000 rows can be tens of megabytes of text, and each task holds several copies off-heap.
    This mutates the given session, because a separate session would start extra Python workers on every executor.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def with_text_annotations(
    df: DataFrame,
    text_column: str,
    annotate: Callable[[pa.Array], list[tuple]],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` without a shuffle, replacing existing columns of the same name.

    ``annotate`` receives a few megabytes of texts per call, with nulls replaced by empty strings, and must return one
    tuple per text.
    """
    result_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(result_schema)

    @arrow_udf(result_schema)
    def annotate_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk_slice in slice_by_bytes(texts):
                yield pa.array(annotate(texts[chunk_slice]), arrow_type)
        release_memory()

    # Spark would evaluate a deterministic UDF twice: once for a downstream filter on its result and once for the output.
    result = annotate_texts.asNondeterministic()(clean_text_or_empty(text_column))
    temp_column = f"result_{uuid4().hex}"
    fields = {name: col(temp_column)[name] for name in result_schema.names}
    return df.withColumn(temp_column, result).withColumns(fields).drop(temp_column)


def deduplicate_by_id(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Drop rows with a null id and keep one row per id, choosing the lexicographically greatest text.

    The id column is checked first, so texts are only shuffled if there are duplicate ids.
    """
    docs = docs.where(col(id_column).isNotNull())
    by_id = docs.groupBy(col(id_column).alias("key"))
    if by_id.count().where("count > 1").count() == 0:
        return docs
    selected_row = max_by(
        struct(*map(sql_name, docs.columns)), clean_text_or_empty(text_column)
    )
    return by_id.agg(selected_row.alias("row")).select("row.*")


def filter_by_id(
    docs: DataFrame, id_column: str, ids: DataFrame, *, keep: bool
) -> DataFrame:
    """Keep or drop the documents whose id is in ``ids``, a single-column DataFrame that should be cheap to count.

    Uses a broadcast join for up to ``MAX_BROADCAST_IDS`` ids. Above that, both sides are shuffled by id.
    """
    ids = ids.toDF(id_column)
    lookup_ids = broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
    return docs.join(
        lookup_ids, id_column, "left_semi" if keep else "left_anti"
    ).select(*map(sql_name, docs.columns))
