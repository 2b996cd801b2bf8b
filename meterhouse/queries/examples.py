"""Example invocations of the queries that take a date or range, using one gateway's winter 2024/25 data.

The raw tables were exported on 28 February 2025, API pages continued to land until 3 March, and the
sync had an outage on the afternoon of 18 February.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterhouse.days import Days
from meterhouse.queries import aggregates, builds, learning, raw
from meterhouse.sources.filters import LogFilter
from meterhouse.vocabulary import CALL, TOPUP

EXPORT_DATE = date(2025, 2, 28)
LAST_RUN_DATE = date(2025, 3, 3)
OUTAGE_DATE = date(2025, 2, 18)
REFETCH_WINDOW = ("2025-02-18 15:00:00", "2025-02-20 00:00:00")
SEARCH_FILTERS = {
    "model_window": LogFilter(
        start_time=1738339200, end_time=1739980800, model_name="velmora-3", type=CALL
    ),
    "topups": LogFilter(type=TOPUP, user_id=0, model_name=""),
}


def searched_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one model's calls for most of February, all top-ups and the logs of the most recently used token."""
    return raw.searched_logs(spark, data_dir, SEARCH_FILTERS)


def time_range_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the outage window and the following day."""
    return raw.time_range_reload(spark, data_dir, *REFETCH_WINDOW)


def id_range_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the ID range of the outage date."""
    return raw.id_range_reload(spark, data_dir, OUTAGE_DATE)


def outage_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every layer for the refetch window."""
    return builds.outage_recovery(spark, data_dir, *REFETCH_WINDOW, as_of=EXPORT_DATE)


def user_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user lifecycle table as of the export date."""
    return aggregates.user_lifecycle(spark, data_dir, EXPORT_DATE)


def aggregate_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the aggregate layer as of the export date."""
    return builds.aggregate_layer(spark, data_dir, EXPORT_DATE)


def first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load after all pages have landed."""
    return builds.first_load(spark, data_dir, LAST_RUN_DATE)


def nightly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly update for the last run date."""
    return builds.nightly_summary(spark, data_dir, LAST_RUN_DATE)


def nightly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three nightly batches after the export, plus a fourth with no new data."""
    return builds.nightly_series(
        spark, data_dir, Days(date(2025, 3, 1), date(2025, 3, 4))
    )


def stale_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the metrics left stale by the last nightly update."""
    return builds.stale_metrics(spark, data_dir, LAST_RUN_DATE)


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest churn predictions on the last two complete weeks."""
    return learning.churn_scores(spark, data_dir, date(2025, 2, 13))


def conversion_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest conversion predictions on the last 30 complete days."""
    return learning.conversion_scores(spark, data_dir, date(2025, 1, 28))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the demand forecast on the last complete week."""
    return learning.demand_forecast(spark, data_dir, date(2025, 2, 20))
