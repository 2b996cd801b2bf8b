"""Aggregate table queries. ``days`` limits the dates overwritten in ``warehouse`` (a new one by default)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterhouse import tables
from meterhouse.days import ALL_DAYS, Days
from meterhouse.functions.times import today_in
from meterhouse.operators import usage, users
from meterhouse.operators.detail import clean_logs
from meterhouse.queries.inputs import (
    detail_logs,
    build_first_call_profiles,
    read_landing_table,
    stored,
)
from meterhouse.vocabulary import BUSINESS_TIMEZONE, CALL
from meterhouse.warehouse import Warehouse


def user_daily(
    spark: SparkSession,
    data_dir: str,
    days: Days = ALL_DAYS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Aggregate calls, charges, tokens and response time per user and day."""
    logs_df = detail_logs(spark, data_dir, "model_name", days=days)
    call_stats_df = usage.aggregate_calls(logs_df, by=["model_name", "channel_id"])
    return stored(
        tables.DWS_USER_DAILY, usage.user_daily(call_stats_df), days, warehouse
    )


def model_daily(
    spark: SparkSession,
    data_dir: str,
    days: Days = ALL_DAYS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Aggregate calls, users, charges and averages per model and day."""
    logs_df = detail_logs(spark, data_dir, "model_name", days=days)
    call_stats_df = usage.aggregate_calls(logs_df, by=["model_name"])
    return stored(
        tables.DWS_MODEL_DAILY, usage.model_daily(call_stats_df), days, warehouse
    )


def channel_daily(
    spark: SparkSession,
    data_dir: str,
    days: Days = ALL_DAYS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Aggregate calls, users, charges and mean response time per upstream channel and day."""
    logs_df = detail_logs(spark, data_dir, "channel_name", days=days)
    call_stats_df = usage.aggregate_calls(logs_df, by=["channel_id", "channel_name"])
    return stored(
        tables.DWS_CHANNEL_DAILY, usage.channel_daily(call_stats_df), days, warehouse
    )


def user_lifecycle(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Compute each user's first touch, lifetime totals, payer segment and recency at ``as_of`` (default: today)."""
    profiles_df = build_first_call_profiles(detail_logs(spark, data_dir, "model_name"))
    lifecycle_df = users.lifecycle(profiles_df, as_of or today_in(BUSINESS_TIMEZONE))
    return stored(tables.DWS_USER_LIFECYCLE, lifecycle_df, warehouse=warehouse)


def first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date, model and channel of the first call for each user who has made one."""
    calls_df = clean_logs(read_landing_table(spark, data_dir)).filter(
        f"log_type = {CALL}"
    )
    return build_first_call_profiles(calls_df).select(
        "user_id", "first_use_date", "first_model", "first_channel_id"
    )


def daily_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's most used model and channel per day."""
    return usage.compute_daily_favorites(detail_logs(spark, data_dir, "model_name"))
