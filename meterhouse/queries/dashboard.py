"""Queries for the individual dashboard sections and the full dashboard document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterhouse import tables
from meterhouse.operators import dashboard, metrics, usage, users
from meterhouse.operators.totals import compute_daily_totals
from meterhouse.plans.export import build_dashboard_layout
from meterhouse.plans.layers import compute_metric_tables
from meterhouse.queries.inputs import (
    detail_logs,
    build_first_call_profiles,
    load_logs_with_deduplicated_topups,
    build_user_profiles,
    build_daily_totals,
)
from meterhouse.scratch import new_scratch_path, stage
from meterhouse.session import run_in_parallel
from meterhouse.sinks.document import read_flattened_document, write_document


def core_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity, paying users, revenue and inactive sign-ups for the last two complete days."""
    return dashboard.build_health_cards(
        build_daily_totals(load_logs_with_deduplicated_topups(spark, data_dir))
    )


def core_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sign-ups and their activation, payment and retention for the last two complete days."""
    return dashboard.build_growth_cards(
        build_daily_totals(load_logs_with_deduplicated_topups(spark, data_dir))
    )


def daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active users, calls, cumulative revenue, revenue per user and conversion for the last 30 days."""
    return dashboard.daily_trends(
        metrics.daily_summary(build_daily_totals(detail_logs(spark, data_dir)))
    )


def user_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new, active and paying user counts for the last 30 days."""
    return dashboard.user_growth(
        metrics.daily_summary(
            build_daily_totals(load_logs_with_deduplicated_topups(spark, data_dir))
        )
    )


def retention_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 7-day retention, conversion and repurchase rates for the last 30 days."""
    return dashboard.retention_trends(
        metrics.funnel_daily(
            build_daily_totals(load_logs_with_deduplicated_topups(spark, data_dir))
        )
    )


def latest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funnel stages for the latest day."""
    return dashboard.get_latest_funnel(
        metrics.funnel_daily(
            build_daily_totals(load_logs_with_deduplicated_topups(spark, data_dir))
        )
    )


def registration_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative users and activated users (at least one call) for the last 30 days."""
    return dashboard.build_activation_trend(
        build_daily_totals(load_logs_with_deduplicated_topups(spark, data_dir))
    )


def recent_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion rates for the 30 most recent first-call cohorts."""
    return dashboard.get_recent_cohorts(
        metrics.new_user_conversion(
            build_daily_totals(load_logs_with_deduplicated_topups(spark, data_dir))
        )
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users, calls and revenue by payer segment."""
    return dashboard.user_segments(build_user_profiles(detail_logs(spark, data_dir)))


def model_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 models by call count."""
    return dashboard.model_usage(_compute_model_daily(spark, data_dir))


def latest_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion by lifetime call count bucket, in bucket order."""
    return dashboard.get_latest_activation(
        metrics.activation_analysis(build_user_profiles(detail_logs(spark, data_dir)))
    )


def latest_repurchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paying users by purchase frequency."""
    return dashboard.get_latest_repurchase(
        metrics.repurchase_analysis(
            build_user_profiles(load_logs_with_deduplicated_topups(spark, data_dir))
        )
    )


def top_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 first-touch models by users acquired."""
    return dashboard.get_top_channels(
        metrics.channel_attribution(
            build_first_call_profiles(
                load_logs_with_deduplicated_topups(spark, data_dir)
            )
        )
    )


def channel_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users, paying users, revenue and conversion for every first-touch model."""
    return dashboard.channel_details(
        metrics.channel_attribution(
            build_first_call_profiles(
                load_logs_with_deduplicated_topups(spark, data_dir)
            )
        )
    )


def document_values(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Build the dashboard document directly from the raw logs, write it to ``path`` and return its flattened values."""
    path = path or f"{new_scratch_path(spark, 'dashboard')}/dashboard.json"
    activity_df, model_daily_df = run_in_parallel(
        spark,
        lambda: stage(
            users.aggregate_full_activity(
                detail_logs(spark, data_dir, "model_name"), "stat_date", "user_id"
            )
        ),
        lambda: stage(
            _compute_model_daily(spark, data_dir).select(
                "model_name", "call_count", "user_count"
            )
        ),
    )
    totals_df, profiles_df = run_in_parallel(
        spark,
        lambda: stage(compute_daily_totals(activity_df)),
        lambda: stage(users.build_profiles(activity_df)),
    )
    dfs_by_table = {
        tables.DWS_DAILY_TOTALS: totals_df,
        tables.DWS_MODEL_DAILY: model_daily_df,
        tables.DWS_USER_LIFECYCLE: profiles_df,
        **compute_metric_tables(totals_df, activity_df, profiles_df),
    }
    write_document(spark, build_dashboard_layout(dfs_by_table.get), path)
    return read_flattened_document(spark, path)


def _compute_model_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.model_daily(
        usage.aggregate_calls(
            detail_logs(spark, data_dir, "model_name"), by=["model_name"]
        )
    )
