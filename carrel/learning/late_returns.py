"""Predict which loans will not be returned by their due date."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr

from carrel.functions.literals import sql_literal
from carrel.operators.joins import join_dimension
from carrel.plans.circulation import IS_LATE, IS_OPEN
from carrel.runtime.scratch import materialize, materialize_if_large

PRIOR_LOANS = 5
"""Pseudo-count of loans that smooths each user's late rate towards the overall rate."""


def _build_feature_exprs(overall_rate: float) -> list[str]:
    """Return a SQL expression per feature, discretized so that similar loans aggregate into weighted rows."""
    # Leave-one-out encoding: exclude each training loan from its user's history to avoid target leakage.
    late_count = f"coalesce(user_missed, 0) - IF(is_training, label, 0) + {PRIOR_LOANS * overall_rate}D"
    on_time_count = f"coalesce(user_kept, 0) - IF(is_training, 1 - label, 0) + {PRIOR_LOANS * (1 - overall_rate)}D"
    age = "coalesce(datediff(loan_date, birth_date) / 365, 40)"
    return [
        f"rint(8 * ln(({late_count}) / ({on_time_count})))",
        "rint(4 * ln(IF(page_count > 0, page_count, 300)))",
        f"rint(least(greatest({age}, 0), 100) / 10)",
        "rint(least(greatest(datediff(due_date, loan_date), 0), 60) / 7)",
        "IF(due_date < loan_date, 1D, 0D)",
    ]


def _fit_risk_model(train_df: DataFrame, feature_exprs: list[str]) -> str:
    """Fit the model and return its risk score as SQL. Loans are scanned once; the solver sees only grouped counts."""
    feature_counts = train_df.groupBy(
        "label", *(expr(f"{sql} AS f{i}") for i, sql in enumerate(feature_exprs))
    ).count()
    feature_vector = array_to_vector(array(*feature_counts.columns[1:-1])).alias(
        "features"
    )
    weighted_df = materialize(feature_counts, "loan-cases").select(
        "label", "count", feature_vector
    )
    model = LogisticRegression(
        weightCol="count", maxIter=25, regParam=1e-4, tol=1e-4
    ).fit(weighted_df)
    terms = [
        f"{weight}D * {sql}"
        for weight, sql in zip(model.coefficients.toArray(), feature_exprs)
    ]
    return f"1 / (1 + exp(-({model.intercept}D + {' + '.join(terms)})))"


def predict_late_return_risk(
    loans: DataFrame,
    users: DataFrame,
    copies: DataFrame,
    editions: DataFrame,
    cutoff: date,
    today: date,
) -> DataFrame:
    """Return the ``risk`` of each loan made on or after ``cutoff``, with its ``missed`` label if known by ``today``.

    Uses a logistic regression on the user's return history and age, the book's page count and the loan term,
    trained on loans that were both made and due before the cutoff.
    """
    labelled_df = loans.selectExpr(
        "* EXCEPT (librarian_id, returned_at)",
        f"IF({IS_OPEN} OR {IS_LATE}, 1, 0) AS label",
        f"greatest(loan_date, due_date) < {sql_literal(cutoff)} AS is_training",
    )
    train_df = labelled_df.filter("is_training")
    test_df = labelled_df.filter(col("loan_date") >= cutoff)
    total_count, late_count = train_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    overall_rate = (late_count + 1) / (total_count + 2)

    user_history = train_df.groupBy("user_id").agg(
        expr("sum(label) AS user_missed"), expr("sum(1 - label) AS user_kept")
    )
    user_features = user_history.join(
        users.selectExpr("id AS user_id", "birth_date"), "user_id", "full"
    )
    page_counts = join_dimension(
        copies.selectExpr("id AS copy_id", "edition_id"),
        editions.selectExpr("id AS edition_id", "page_count"),
        "edition_id",
    )
    user_features, page_counts = materialize_if_large(
        user_features, "borrowers"
    ), materialize_if_large(page_counts, "lengths")

    def join_features(df: DataFrame) -> DataFrame:
        return join_dimension(
            join_dimension(df, user_features, "user_id", "left"),
            page_counts,
            "copy_id",
            "left",
            keys_from=df,
        )

    risk_sql = (
        _fit_risk_model(join_features(train_df), _build_feature_exprs(overall_rate))
        if 0 < late_count < total_count
        else f"{overall_rate}D"
    )
    return join_features(test_df).selectExpr(
        "id AS loan_id",
        f"{risk_sql} AS risk",
        f"IF(due_date < {sql_literal(today)}, label = 1, NULL) AS missed",
    )
