"""Analytical queries for retention, revenue, traffic, accounts and referrals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterhouse.analysis import (
    accounts,
    cohorts,
    estimates,
    referrals,
    revenue,
    traffic,
)
from meterhouse.operators.detail import clean_logs
from meterhouse.operators.users import aggregate_daily_activity
from meterhouse.queries.inputs import detail_logs, read_landing_table
from meterhouse.tables import ODS_CHANNELS, ODS_USERS


def retention_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate of each sign-up cohort on each subsequent day."""
    return cohorts.retention_triangle(
        aggregate_daily_activity(clean_logs(read_landing_table(spark, data_dir)))
    )


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all paying users by lifetime revenue, with cumulative shares."""
    return revenue.revenue_concentration(detail_logs(spark, data_dir))


def calls_before_first_topup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each paying user's usage before their first top-up."""
    return revenue.calls_before_first_topup(read_landing_table(spark, data_dir))


def cache_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly charges and prompt cache usage per model and billing source."""
    return revenue.cache_billing(
        detail_logs(spark, data_dir, "model_name", "billing_source")
    )


def hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by weekday and hour, including the peak minute."""
    return traffic.hourly_load(detail_logs(spark, data_dir))


def channel_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's daily error rate, with its name and status as of that day."""
    return traffic.channel_reliability(
        detail_logs(spark, data_dir), read_landing_table(spark, data_dir, ODS_CHANNELS)
    )


def quota_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the gateway's per-user counters with the calls logged between snapshots."""
    return accounts.quota_reconciliation(
        read_landing_table(spark, data_dir, ODS_USERS),
        read_landing_table(spark, data_dir),
    )


def attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each user's role, status and price group."""
    return accounts.attribute_history(read_landing_table(spark, data_dir, ODS_USERS))


def referral_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root account of each user's referral chain."""
    return referrals.find_referral_roots(
        referrals.get_referral_edges(read_landing_table(spark, data_dir, ODS_USERS))
    )


def referral_downlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate users, paying users and revenue over each inviter's direct and indirect referrals."""
    edges_df = referrals.get_referral_edges(
        read_landing_table(spark, data_dir, ODS_USERS)
    )
    return referrals.aggregate_downlines(
        edges_df, revenue.lifetime_revenue(detail_logs(spark, data_dir))
    )


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users for each day."""
    return estimates.active_users(clean_logs(read_landing_table(spark, data_dir)))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per model and channel."""
    return estimates.latency_percentiles(detail_logs(spark, data_dir, "model_name"))


def heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (user, model) pairs that account for at least 0.1% of all calls."""
    return estimates.heavy_users(read_landing_table(spark, data_dir))
