"""Behavioural user clustering, to complement the rule-based payment segments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.expressions import named_columns
from meterhouse.scratch import stage
from meterhouse.vocabulary import CALL, TOPUP

FEATURE_COLUMNS = ("call_count", "active_days", "model_count", "topup_count")
NUM_CLUSTERS = 4

# k-means occasionally produces an empty cluster; the fit is then retried with the next seed.
SEEDS = range(20)


def behavior_counts(logs: DataFrame) -> DataFrame:
    """Return each user's lifetime counts of calls, active days, distinct models called and top-ups."""
    is_call = f"log_type = {CALL}"
    return logs.groupBy("user_id").agg(
        *named_columns(
            call_count=f"count_if({is_call})",
            active_days=f"count(DISTINCT if({is_call}, log_date, NULL))",
            model_count=f"count(DISTINCT if({is_call}, model_name, NULL))",
            topup_count=f"count_if(log_type = {TOPUP})",
        )
    )


def cluster_by_behavior(
    counts: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Add a ``cluster_id`` by running k-means on the log-transformed, standardised counts.

    Clusters are numbered from 0 in ascending order of mean call count. Many users have identical
    counts, so the model is fitted on the distinct points, weighted by user count.
    """
    users = stage(counts)
    points = stage(
        users.groupBy(*FEATURE_COLUMNS)
        .agg(*named_columns(users="count(*)"))
        .sortWithinPartitions(*FEATURE_COLUMNS)
    )
    stat_exprs = {
        name: f"struct(avg(log1p({name})) AS mean, stddev_pop(log1p({name})) AS spread)"
        for name in FEATURE_COLUMNS
    }
    feature_stats = users.agg(*named_columns(**stat_exprs)).first()
    k = min(num_clusters, points.count())
    if k < 2:
        return users.withColumn("cluster_id", F.lit(0))

    standardised = [
        (F.log1p(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, feature_stats)
        if stddev > 0
    ]
    features = array_to_vector(F.array(*standardised))
    points = points.withColumn("features", features)
    for seed in SEEDS:
        model = KMeans(
            k=k, weightCol="users", initSteps=k, maxIter=100, tol=1e-3, seed=seed
        ).fit(points)
        cluster_means = (
            model.transform(points)
            .groupBy("prediction")
            .agg(*named_columns(calls="sum(call_count * users) / sum(users)"))
        )
        sorted_labels = [
            row.prediction
            for row in sorted(
                cluster_means.collect(), key=lambda row: (row.calls, row.prediction)
            )
        ]
        if len(sorted_labels) == k:
            cluster_id = (
                F.array_position(F.lit(sorted_labels), F.col("prediction")) - 1
            ).cast("int")
            predictions = model.transform(users.withColumn("features", features))
            return predictions.select(*users.columns, cluster_id.alias("cluster_id"))
    raise RuntimeError(f"k-means left a cluster empty from each of {len(SEEDS)} seeds")
