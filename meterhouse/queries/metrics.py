"""Metric table queries. ``days`` limits the dates overwritten in ``warehouse`` (a new one by default)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterhouse import tables
from meterhouse.days import ALL_DAYS, Days
from meterhouse.operators import metrics
from meterhouse.operators.users import aggregate_daily_activity
from meterhouse.plans.layers import store_analysis
from meterhouse.queries.inputs import (
    detail_logs,
    build_first_call_profiles,
    create_empty_warehouse,
    load_logs_with_deduplicated_topups,
    build_user_profiles,
    stored,
    build_daily_totals,
)
from meterhouse.vocabulary import TOPUP
from meterhouse.warehouse import Warehouse


def daily_summary(
    spark: SparkSession,
    data_dir: str,
    days: Days = ALL_DAYS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Compute daily user, usage, revenue and conversion metrics."""
    summary_df = metrics.daily_summary(build_daily_totals(detail_logs(spark, data_dir)))
    return stored(tables.ADS_DAILY_SUMMARY, summary_df, days, warehouse)


def funnel_daily(
    spark: SparkSession,
    data_dir: str,
    days: Days = ALL_DAYS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Compute the daily funnel: sign-up, activation, retention, payment and repurchase."""
    funnel_df = metrics.funnel_daily(
        build_daily_totals(load_logs_with_deduplicated_topups(spark, data_dir))
    )
    return stored(tables.ADS_FUNNEL_DAILY, funnel_df, days, warehouse)


def user_segment_daily(
    spark: SparkSession,
    data_dir: str,
    days: Days = ALL_DAYS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Aggregate the activity and same-day revenue of each day's callers by payer segment."""
    logs_df = detail_logs(spark, data_dir)
    segments_df = metrics.user_segment_daily(
        aggregate_daily_activity(logs_df),
        build_user_profiles(logs_df.filter(f"log_type = {TOPUP}")),
    )
    return stored(tables.ADS_USER_SEGMENT_DAILY, segments_df, days, warehouse)


def channel_attribution(
    spark: SparkSession,
    data_dir: str,
    days: Days = ALL_DAYS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Attribute new users and their lifetime revenue to the date and model of their first call."""
    attribution_df = metrics.channel_attribution(
        build_first_call_profiles(load_logs_with_deduplicated_topups(spark, data_dir))
    )
    return stored(tables.ADS_CHANNEL_ATTRIBUTION, attribution_df, days, warehouse)


def new_user_conversion(
    spark: SparkSession,
    data_dir: str,
    days: Days = ALL_DAYS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Compute the same-day, 3-day, 7-day and 30-day conversion rates of each first-call cohort."""
    conversion_df = metrics.new_user_conversion(
        build_daily_totals(load_logs_with_deduplicated_topups(spark, data_dir))
    )
    return stored(tables.ADS_NEW_USER_CONVERSION, conversion_df, days, warehouse)


def activation_analysis(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute conversion and revenue per user by lifetime call count bucket."""
    activation_df = metrics.activation_analysis(
        build_user_profiles(detail_logs(spark, data_dir))
    )
    return _materialize_analysis(
        tables.ADS_ACTIVATION_ANALYSIS,
        activation_df,
        warehouse or create_empty_warehouse(spark),
    )


def repurchase_analysis(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Group paying users by top-up frequency."""
    repurchase_df = metrics.repurchase_analysis(
        build_user_profiles(load_logs_with_deduplicated_topups(spark, data_dir))
    )
    return _materialize_analysis(
        tables.ADS_REPURCHASE_ANALYSIS,
        repurchase_df,
        warehouse or create_empty_warehouse(spark),
    )


def _materialize_analysis(
    table: tables.Table, df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    store_analysis(warehouse, table, df)
    return warehouse.read(table)
