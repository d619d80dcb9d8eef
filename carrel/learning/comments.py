"""Predict ratings and tags from review comment text, in any language.

Both models train on labelled reviews submitted before a cutoff and score all remaining reviews.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from carrel.functions.literals import sql_literal
from carrel.operators.joins import join_dimension
from carrel.plans.reviews import HAS_RATING, RATINGS, current_reviews
from carrel.runtime.scratch import materialize

NUM_WORD_FEATURES = 2**15
PRIOR_REVIEWS = 10
"""Pseudo-count that smooths a word's confidence for a tag, so that rare words cannot dominate."""

_WORDS_SQL = r"array_distinct(regexp_extract_all(lower(comment), r'[\p{L}\p{M}\p{N}]+', 0)) AS words"


def _train_test_split(
    reviews: DataFrame, label_col: str, is_labelled: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Tokenize the current reviews that have a comment into ``words``, and split them into train and test sets."""
    tokenized_df = (
        current_reviews(reviews, "comment", "submitted_at", label_col)
        .filter("comment <> ''")
        .selectExpr(
            "review_id",
            _WORDS_SQL,
            f"IF({is_labelled}, {label_col}, NULL) AS {label_col}",
            f"({is_labelled} AND submitted_at < {sql_literal(cutoff)}) IS TRUE AS is_training",
        )
    )
    materialized_df = materialize(tokenized_df, "comments")
    return materialized_df.filter("is_training"), materialized_df.filter(
        "NOT is_training"
    )


def predict_ratings(reviews: DataFrame, cutoff: date) -> DataFrame:
    """Return ``predicted_rating`` from a ridge regression on comment words, with the actual ``rating`` if valid."""
    train_df, test_df = _train_test_split(reviews, "rating", HAS_RATING, cutoff)
    min_rating, max_rating = train_df.selectExpr("min(rating)", "max(rating)").first()
    if min_rating == max_rating:
        predictions = test_df.withColumn(
            "prediction", lit(float(min_rating or sum(RATINGS) / len(RATINGS)))
        )
    else:
        stages = [
            HashingTF(
                inputCol="words", outputCol="counts", numFeatures=NUM_WORD_FEATURES
            ),
            Normalizer(inputCol="counts", outputCol="features"),
            LinearRegression(
                labelCol="rating", regParam=0.05, maxIter=20, tol=1e-4, solver="l-bfgs"
            ),
        ]
        predictions = Pipeline(stages=stages).fit(train_df).transform(test_df)
    return predictions.selectExpr(
        "review_id",
        "rating",
        f"least(greatest(prediction, {RATINGS[0]}), {RATINGS[-1]}) AS predicted_rating",
    )


def suggest_tags(reviews: DataFrame, cutoff: date) -> DataFrame:
    """Return a ``suggested_tag`` for each review, based on its highest-confidence word.

    The model is a decision list. Each word maps to the tag it co-occurs with most often, so the model has one
    row per word regardless of the number of tags. Reviews with no known words get the most frequent tag.
    """
    train_df, test_df = _train_test_split(
        reviews, "tags", "array_size(array_compact(tags)) > 0", cutoff
    )
    # Append an empty token to every review; its rule acts as the fallback to the most frequent tag.
    explode_words_sql = "explode(array_append(words, '')) AS word"
    cooccurrences = (
        train_df.selectExpr(
            "words", "posexplode(array_distinct(array_compact(tags))) AS (place, tag)"
        )
        .selectExpr("place", "tag", explode_words_sql)
        .groupBy("word", "tag")
        .agg(expr("count(*) AS together"), expr("count_if(place = 0) AS reviews"))
    )
    rules = cooccurrences.groupBy("word").agg(
        expr("max(struct(together, tag)).tag AS tag"),
        expr(f"max(together) / (sum(reviews) + {PRIOR_REVIEWS}) AS confidence"),
    )
    words = test_df.selectExpr(
        "review_id", "tags IS NOT NULL AS has_tags", explode_words_sql
    )
    return (
        join_dimension(words, materialize(rules, "tag-rules"), "word", "left")
        .groupBy("review_id", "has_tags")
        .agg(expr("max(struct(confidence, tag)).tag AS suggested_tag"))
    )
