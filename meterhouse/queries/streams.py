"""Queries that run each stream in a new warehouse until all landed data has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterhouse import tables
from meterhouse.plans import reports, runs
from meterhouse.queries.inputs import (
    create_warehouse_from_landing,
    create_empty_warehouse,
    source,
)
from meterhouse.streaming import aggregates, layers, loads, progress


def ingested_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logs that the page stream adds to the raw table, as stored."""
    warehouse = create_warehouse_from_landing(spark, data_dir, tables.ODS_LOGS)
    loads.RAW_LOGS.drain(warehouse, source(spark, data_dir))
    added_ids = warehouse.read(tables.FETCH_TABLES[tables.ODS_LOGS]).select("id")
    return warehouse.read_around(tables.ODS_LOGS, added_ids).join(
        added_ids, "id", "left_semi"
    )


def ingest_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the progress, throughput and remaining time of each page stream run at five-second intervals."""
    warehouse = create_warehouse_from_landing(spark, data_dir, tables.ODS_LOGS)
    return progress.MEASURED_LOGS.drain(warehouse, source(spark, data_dir)).drop(
        "last_fetch"
    )


def user_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all user snapshots after upserting the streamed user pages."""
    warehouse = create_warehouse_from_landing(spark, data_dir, tables.ODS_USERS)
    return loads.USER_SNAPSHOTS.drain(warehouse, source(spark, data_dir))


def cleaned_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail table built from the raw log stream."""
    return loads.DETAIL_LOGS.drain(
        create_empty_warehouse(spark), source(spark, data_dir)
    )


def user_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily usage per user, updated incrementally from the raw log stream."""
    return aggregates.USER_DAILY.drain(
        create_empty_warehouse(spark), source(spark, data_dir)
    )


def model_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily usage per model, updated incrementally from the raw log stream."""
    return aggregates.MODEL_DAILY.drain(
        create_empty_warehouse(spark), source(spark, data_dir)
    )


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary metrics, recomputed as late logs arrive."""
    return aggregates.DAILY_SUMMARY.drain(
        create_empty_warehouse(spark), source(spark, data_dir)
    )


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first touch, lifetime totals and segment, updated incrementally from the raw log stream."""
    return aggregates.USER_PROFILES.drain(
        create_empty_warehouse(spark), source(spark, data_dir)
    )


def sync_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live metrics for a running sync: the count, id range and time range of landed logs per type."""
    return aggregates.SYNC_PROGRESS.drain(
        create_empty_warehouse(spark), source(spark, data_dir)
    )


def all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from the raw logs, stream the pages through it, and compare the layers by day."""
    warehouse = create_warehouse_from_landing(spark, data_dir, tables.ODS_LOGS)
    runs.build_all(warehouse)
    layers.ALL_LAYERS.drain(warehouse, source(spark, data_dir))
    return reports.compare_layers_by_day(warehouse)
