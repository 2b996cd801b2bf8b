"""Base aggregates for all daily metrics, computed in one pass over daily user activity.

Retention, cohorts and cumulative user counts all depend on where a day falls in a user's history.
A single window partitioned by user provides that; a user has at most one row per day, regardless of
call volume. The output has one row per calendar day, so the metrics and the dashboard are cheap
to derive from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterhouse.functions.expressions import money_sum_sql, named_columns
from meterhouse.vocabulary import CONVERSION_HORIZONS

# Totals that depend only on the same day's activity.
SAME_DAY_TOTALS = {
    "log_count": "sum(log_count)",
    "total_calls": "sum(call_count)",
    "total_quota": "sum(call_quota)",
    "total_tokens": "sum(call_tokens)",
    "revenue": money_sum_sql("sum(topup_amount)"),
    "active_users": "count_if(call_count > 0)",
    "payers": "count_if(topup_count > 0)",
}


def compute_daily_totals(activity: DataFrame) -> DataFrame:
    """Aggregate ``activity``, which has one row per day and user, to one row per day that has logs.

    A user *signs up* on the day of their first log of any type, is a *first caller* on the day of
    their first call and a *first payer* on the day of their first top-up, regardless of amount.
    """
    user_window = "PARTITION BY user_id"
    user_history = activity.select(
        "*",
        *named_columns(
            called="call_count > 0",
            paid="topup_count > 0",
            age=f"datediff(stat_date, min(stat_date) OVER ({user_window}))",
            is_first_call=f"stat_date = min(if(call_count > 0, stat_date, NULL)) OVER ({user_window})",
            days_to_first_topup=f"datediff(min(if(topup_count > 0, stat_date, NULL)) OVER ({user_window}), stat_date)",
            repurchases=f"sum(topup_count) OVER ({user_window}) >= 2",
            calls_a_week_ago=f"sum(call_count) OVER ({user_window} {_lag_window_spec(7)})",
        ),
    )
    # Day 0 requires a top-up on the day of the first call; later horizons also count top-ups made before it.
    conversion_aggs = {
        f"d{days}_paying_users": f"count_if(is_first_call AND {f'days_to_first_topup <= {days}' if days else 'paid'})"
        for days in CONVERSION_HORIZONS
    }
    return user_history.groupBy("stat_date").agg(
        *named_columns(
            **SAME_DAY_TOTALS,
            retained_7d_users="count_if(called AND calls_a_week_ago > 0)",
            first_payers="count_if(days_to_first_topup = 0)",
            repeat_payers="count_if(paid AND repurchases)",
            signups="count_if(age = 0)",
            signups_active="count_if(age = 0 AND called)",
            signups_paying="count_if(age = 0 AND paid)",
            signups_back_on_d3="count_if(age = 3 AND called)",
            first_callers="count_if(is_first_call)",
            first_callers_repurchasing="count_if(is_first_call AND repurchases)",
            **conversion_aggs,
        )
    )


def running_sum_expr(column: str) -> str:
    """Return SQL for the running sum of a daily total. Apply it before filtering out days without calls."""
    return f"sum({column}) OVER (ORDER BY stat_date)"


def lag_days_expr(column: str, days: int) -> str:
    """Return SQL for a daily total exactly ``days`` calendar days earlier, which is null if that day had no logs."""
    return f"sum({column}) OVER ({_lag_window_spec(days)})"


def select_reported_days(daily_totals: DataFrame, **columns: str) -> DataFrame:
    """Compute ``columns`` over all days, then keep only the days with at least one call."""
    all_days = daily_totals.select(
        "stat_date", *named_columns(is_reported="total_calls > 0", **columns)
    )
    return all_days.filter("is_reported").drop("is_reported")


def _lag_window_spec(days: int) -> str:
    return f"ORDER BY stat_date RANGE BETWEEN {days} PRECEDING AND {days} PRECEDING"
