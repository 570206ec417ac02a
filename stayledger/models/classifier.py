"""Logistic regression helpers shared by the risk models."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_REG_PARAM = 0.001
_MAX_ITERATIONS = 30
_TOLERANCE = 1e-4


def score_risk(train_df: DataFrame, scoring_df: DataFrame, label_col: str) -> DataFrame:
    """Fit a classifier on ``train_df`` and add the predicted probability to ``scoring_df`` as ``risk``.

    The model predicts the boolean ``label_col`` from ``features``. If the training data does not contain both classes,
    every row gets the Laplace-smoothed positive rate.
    """
    labelled = train_df.select(
        "features", F.col(label_col).cast("double").alias("label")
    )
    row_count, positive_count = _count_outcomes(train_df, label_col)
    if positive_count in (0, row_count):
        return scoring_df.withColumn(
            "risk", F.lit((positive_count + 1) / (row_count + 2))
        )
    model = LogisticRegression(
        regParam=_REG_PARAM, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
    ).fit(labelled)
    return model.transform(scoring_df).select(
        *scoring_df.columns, vector_to_array("probability")[1].alias("risk")
    )


def compute_roc_auc(scored_df: DataFrame, label_col: str) -> float | None:
    """Return the area under the ROC curve, or ``None`` unless both classes are present."""
    row_count, positive_count = _count_outcomes(scored_df, label_col)
    if positive_count in (0, row_count):
        return None
    labelled = scored_df.select("risk", F.col(label_col).cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled)


def _count_outcomes(df: DataFrame, label_col: str) -> tuple[int, int]:
    return tuple(df.agg(F.count("*"), F.count_if(label_col)).first())
