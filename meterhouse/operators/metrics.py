"""The seven business metric tables. Rates are percentages with two decimals.

``daily_totals`` is the output of :func:`meterhouse.operators.totals.compute_daily_totals`; ``profiles`` is the
lifecycle table or the output of :func:`meterhouse.operators.users.build_profiles`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterhouse.functions.expressions import (
    money_sum_sql,
    named_columns,
    percent_sql,
    ratio,
)
from meterhouse.functions.labels import call_range, paying_segment, purchase_tier
from meterhouse.operators.totals import (
    lag_days_expr,
    select_reported_days,
    running_sum_expr,
)
from meterhouse.vocabulary import CONVERSION_HORIZONS, PURCHASE_TIERS, UNKNOWN_MODEL

_PAYING_USERS_EXPR = "count_if(total_topup_amount > 0)"


def daily_summary(daily_totals: DataFrame) -> DataFrame:
    """Compute daily user, usage and revenue KPIs. New users are those whose first call was that day."""
    return select_reported_days(
        daily_totals,
        total_users="sum(signups) OVER ()",
        active_users="active_users",
        new_users="first_callers",
        paying_users="payers",
        total_calls="total_calls",
        total_quota="total_quota",
        total_tokens="total_tokens",
        total_revenue=money_sum_sql(running_sum_expr("revenue")),
        new_revenue="revenue",
        arpu=ratio("revenue", "active_users"),
        arppu=ratio("revenue", "payers"),
        conversion_rate=percent_sql("payers", "active_users"),
        activation_rate=percent_sql("active_users", "first_callers"),
    )


def funnel_daily(daily_totals: DataFrame) -> DataFrame:
    """Compute the daily growth funnel. New users are those who signed up that day, with or without a call."""
    windowed_totals = daily_totals.select(
        "*",
        *named_columns(
            callers_so_far=running_sum_expr("first_callers"),
            payers_so_far=running_sum_expr("first_payers"),
            repurchasers_so_far=running_sum_expr("first_callers_repurchasing"),
            active_a_week_ago=lag_days_expr("active_users", 7),
            signups_3_days_ago=lag_days_expr("signups", 3),
        ),
    )
    return select_reported_days(
        windowed_totals,
        registered_users="callers_so_far",
        active_users="active_users",
        retained_7d_users="retained_7d_users",
        paying_users="payers_so_far",
        repurchase_users="repurchasers_so_far",
        new_users="signups",
        activated_new_users="signups_active",
        activation_rate=percent_sql("signups_active", "signups"),
        retention_rate=percent_sql("retained_7d_users", "active_a_week_ago"),
        d3_retention_rate=percent_sql("signups_back_on_d3", "signups_3_days_ago"),
        conversion_rate=percent_sql("payers", "active_users"),
        repurchase_rate=percent_sql("repurchasers_so_far", "payers_so_far"),
    )


def new_user_conversion(daily_totals: DataFrame) -> DataFrame:
    """Compute each first-call cohort's paid conversion on the same day and within 3, 7 and 30 days."""
    payer_columns = {days: f"d{days}_paying_users" for days in CONVERSION_HORIZONS}
    rates = {
        f"d{days}_conversion_rate": percent_sql(column, "first_callers")
        for days, column in payer_columns.items()
    }
    cohorts = daily_totals.filter("first_callers > 0")
    return cohorts.select(
        *named_columns(cohort_date="stat_date", new_users="first_callers"),
        *payer_columns.values(),
        *named_columns(**rates),
    )


def user_segment_daily(activity: DataFrame, profiles: DataFrame) -> DataFrame:
    """Aggregate each day's active users and their same-day top-ups by the users' current segment.

    ``activity`` has one row per day and user. ``profiles`` may omit users who never paid.
    """
    return (
        activity.filter("call_count > 0")
        .join(
            profiles.filter("total_topup_amount > 0").select(
                "user_id", "total_topup_amount"
            ),
            "user_id",
            "left",
        )
        .groupBy(
            "stat_date", *named_columns(segment=paying_segment("total_topup_amount"))
        )
        .agg(
            *named_columns(
                user_count="count(*)",
                total_calls="sum(call_count)",
                avg_calls_per_user=ratio("sum(call_count)", "count(*)"),
                total_quota="sum(call_quota)",
                total_revenue=money_sum_sql("sum(topup_amount)"),
            )
        )
    )


def channel_attribution(profiles: DataFrame) -> DataFrame:
    """Attribute new users and their lifetime revenue to the day and model of their first call."""
    first_touch = named_columns(
        stat_date="first_use_date",
        first_model=f"coalesce(first_model, '{UNKNOWN_MODEL}')",
    )
    return (
        profiles.filter("first_use_date IS NOT NULL")
        .groupBy(*first_touch)
        .agg(
            *named_columns(
                new_user_count="count(*)",
                paying_user_count=_PAYING_USERS_EXPR,
                total_revenue=money_sum_sql("sum(total_topup_amount)"),
                conversion_rate=percent_sql(_PAYING_USERS_EXPR, "count(*)"),
                arppu=ratio("sum(total_topup_amount)", _PAYING_USERS_EXPR),
            )
        )
    )


def activation_analysis(profiles: DataFrame) -> DataFrame:
    """Compute conversion and revenue per user by lifetime call count range, as of the latest call date."""
    range_stats = profiles.groupBy(
        *named_columns(call_range=call_range("total_call_count"))
    ).agg(
        *named_columns(
            user_count="count(*)",
            paying_user_count=_PAYING_USERS_EXPR,
            conversion_rate=percent_sql(_PAYING_USERS_EXPR, "count(*)"),
            avg_revenue_per_user=ratio("sum(total_topup_amount)", "count(*)"),
            last_call="max(last_use_date)",
        )
    )
    return range_stats.selectExpr("max(last_call) OVER () AS stat_date", "*").drop(
        "last_call"
    )


def repurchase_analysis(profiles: DataFrame) -> DataFrame:
    """Return a one-row breakdown of paying users by top-up count, as of the latest call date."""
    counts = profiles.withColumn("tier", purchase_tier("topup_count")).agg(
        *named_columns(
            stat_date="max(last_use_date)", total_paying_users="count(tier)"
        ),
        *named_columns(
            **{
                f"{tier}_users": f"sum(CAST(tier = '{tier}' AS int))"
                for tier in PURCHASE_TIERS
            }
        ),
    )
    rates = {
        f"{tier}_rate": percent_sql(f"{tier}_users", "total_paying_users")
        for tier in PURCHASE_TIERS
    }
    overall_rate = percent_sql(
        "total_paying_users - single_purchase_users", "total_paying_users"
    )
    return counts.select(
        "*", *named_columns(**rates, overall_repurchase_rate=overall_rate)
    )
