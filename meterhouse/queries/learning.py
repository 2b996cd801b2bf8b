"""Prediction, clustering and anomaly detection queries. Models train only on logs up to their ``cutoff`` date."""

from __future__ import annotations

import logging
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.times import day_bounds
from meterhouse.learning import anomalies, clusters, demand, propensity
from meterhouse.operators.detail import clean_logs
from meterhouse.operators.keyed import count_distinct_ids
from meterhouse.operators.users import aggregate_daily_activity
from meterhouse.queries.inputs import detail_logs, read_landing_table
from meterhouse.vocabulary import BUSINESS_TIMEZONE, CALL

log = logging.getLogger(__name__)


def churn_scores(spark: SparkSession, data_dir: str, cutoff: date) -> DataFrame:
    """Predict each recent caller's probability of making no calls in the next two weeks, with the actual label."""
    return _score_users(spark, data_dir, propensity.CHURN, cutoff)


def conversion_scores(spark: SparkSession, data_dir: str, cutoff: date) -> DataFrame:
    """Predict each non-paying caller's probability of topping up in the next 30 days, with the actual label."""
    return _score_users(spark, data_dir, propensity.CONVERSION, cutoff)


def behavior_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of four behavior clusters and return it with their lifetime counts."""
    return clusters.cluster_by_behavior(
        clusters.behavior_counts(detail_logs(spark, data_dir, "model_name"))
    )


def demand_forecast(spark: SparkSession, data_dir: str, cutoff: date) -> DataFrame:
    """Forecast each model's call counts for the next seven days, with the actual counts."""
    start, _ = day_bounds(
        cutoff - timedelta(days=demand.HISTORY_DAYS - 1), BUSINESS_TIMEZONE
    )
    _, end = day_bounds(
        cutoff + timedelta(days=demand.DAYS_PER_WEEK), BUSINESS_TIMEZONE
    )
    logs_df = clean_logs(
        read_landing_table(spark, data_dir).filter(
            F.col("created_at").between(start, end)
        )
    )
    calls_df = logs_df.filter(
        f"log_type = {CALL} AND model_name IS NOT NULL"
    ).selectExpr("*", "log_id AS id")
    call_counts_df = count_distinct_ids(calls_df, ["log_date", "model_name"]).toDF(
        "stat_date", "model_name", "call_count"
    )
    return demand.forecast_week(call_counts_df, cutoff)


def load_anomalies(
    spark: SparkSession, data_dir: str, until: datetime | None = None
) -> DataFrame:
    """Detect ranges of hours where calls or revenue are low enough to suggest a sync failure."""
    return anomalies.detect_load_anomalies(detail_logs(spark, data_dir), until)


def _score_users(
    spark: SparkSession, data_dir: str, task: propensity.PredictionTask, cutoff: date
) -> DataFrame:
    scored_df = propensity.score_users(
        aggregate_daily_activity(detail_logs(spark, data_dir)), task, cutoff
    )
    eval_metrics = propensity.evaluate_scores(scored_df, task).first()
    log.info(
        "%s on the outcomes after %s: %s", task.score, cutoff, eval_metrics.asDict()
    )
    return scored_df
