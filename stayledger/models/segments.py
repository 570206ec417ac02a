"""Segment properties with k-means clustering."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.concurrency import run_concurrently
from stayledger.workspace import materialize

FEATURE_COLUMNS = ["nightly_rate", "mean_days", "stay_length"]


def cluster_properties(
    properties: DataFrame, bookings: DataFrame, k: int = 4, n_init: int = 3
) -> DataFrame:
    """Cluster properties into ``k`` segments on their log-transformed, standardised features.

    k-means can converge to a poor local optimum, so the lowest-cost model of ``n_init`` seeded runs is kept. ``k`` is
    capped at the number of distinct profiles. Segments are numbered by ascending nightly rate, so their labels are
    comparable across runs.
    """
    profiles = materialize(
        _build_property_profiles(bookings).join(properties, "property_id", "left_semi")
    )
    k = profiles.select(*FEATURE_COLUMNS).distinct().limit(k).count()
    if k < 2:
        return profiles.withColumn("segment", F.lit(0))
    log_df = profiles.withColumn(
        "logs", array_to_vector(F.array(*map(F.log, FEATURE_COLUMNS)))
    )
    scaled_df = (
        StandardScaler(withMean=True, inputCol="logs", outputCol="features")
        .fit(log_df)
        .transform(log_df)
    )
    fit_tasks = (
        partial(KMeans(k=k, seed=seed, maxIter=50, tol=1e-3).fit, scaled_df)
        for seed in range(n_init)
    )
    best_model = min(
        run_concurrently(scaled_df.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    ranks = np.array(best_model.clusterCenters())[:, 0].argsort().argsort().tolist()
    return best_model.transform(scaled_df).select(
        *profiles.columns, F.get(F.lit(ranks), "prediction").alias("segment")
    )


def _build_property_profiles(bookings: DataFrame) -> DataFrame:
    active_bookings = bookings.filter(
        "num_reservations > 0 AND occupied_days > 0 AND gross_revenue > 0"
    )
    return active_bookings.groupBy("property_id").agg(
        (F.sum("gross_revenue").cast("double") / F.sum("occupied_days")).alias(
            "nightly_rate"
        ),
        F.avg("occupied_days").alias("mean_days"),
        (F.sum("occupied_days") / F.sum("num_reservations")).alias("stay_length"),
    )
