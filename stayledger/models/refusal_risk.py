"""Predict from a question's text the probability that the allowlist check refuses its generated SQL."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.months import timestamp_literal
from stayledger.models.classifier import score_risk
from stayledger.operators.guard import check_allowlist
from stayledger.workspace import materialize

# Feature hashing keeps the model size independent of the vocabulary size.
_NUM_FEATURES = 1 << 15


def predict_refusal_risk(completions: DataFrame, train_cutoff: datetime) -> DataFrame:
    """Train on completions asked before ``train_cutoff`` and score the rest. ``sql_text`` must already be extracted."""
    is_refused = F.when(F.col("sql_text").isNotNull(), F.col("verdict") != "ok")
    tokenized = check_allowlist(
        completions.filter(F.col("question").isNotNull())
    ).select(
        "completion_id",
        "asked_at",
        is_refused.alias("is_refused"),
        _words(F.col("question")).alias("words"),
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    examples = hashing_tf.transform(materialize(tokenized).dropna(subset="is_refused"))
    is_train = F.col("asked_at") < timestamp_literal(train_cutoff)
    scored = score_risk(
        examples.filter(is_train), examples.filter(~is_train), "is_refused"
    )
    return scored.select("completion_id", "is_refused", "risk")


def _words(question: Column) -> Column:
    """Extract the distinct lowercase words. Digits are dropped because specific IDs and months are not predictive."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(question), F.lit(r"([\p{L}\p{M}]++)"))
    )
