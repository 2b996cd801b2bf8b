"""Daily and lifetime activity aggregates per user.

An activity row is a partial aggregate over any subset of one user's logs. Activity rows are mergeable:
logs roll up into days, days into a lifetime, and a new batch into a running total.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from meterhouse.functions.expressions import money_sum_sql, named_columns
from meterhouse.functions.labels import paying_segment
from meterhouse.functions.times import seconds_since_1970
from meterhouse.tables import DWS_USER_LIFECYCLE
from meterhouse.vocabulary import CALL, TOPUP

# Maximum number of model names to dictionary-encode in an inline array expression.
LISTED_MODELS = 500

_FIXED_WIDTH_AGGS = {
    **{
        name: f"sum({name})"
        for name in (
            "log_count",
            "call_count",
            "call_quota",
            "call_tokens",
            "topup_count",
        )
    },
    "topup_amount": money_sum_sql("sum(topup_amount)"),
    "last_call_date": "max(last_call_date)",
}


def logs_to_activity(logs: DataFrame) -> DataFrame:
    """Convert each detail log to an activity row, without aggregating."""
    is_call = f"log_type = {CALL}"
    return logs.select(
        *named_columns(
            stat_date="log_date",
            user_id="user_id",
            log_count="1L",
            call_count=f"if({is_call}, 1L, 0L)",
            call_quota=f"if({is_call}, quota, NULL)",
            call_tokens=f"if({is_call}, total_tokens, 0L)",
            topup_count=f"if(log_type = {TOPUP}, 1L, 0L)",
            topup_amount="topup_amount",
            last_call_date=f"if({is_call}, log_date, NULL)",
            first_call=f"if({is_call}, struct(log_datetime, log_id, model_name, channel_id), NULL)",
        )
    )


def merge_activity(activity: DataFrame, *by: str) -> DataFrame:
    """Merge activity rows into one row per group of the ``by`` columns."""
    return activity.groupBy(*by).agg(
        *named_columns(**_FIXED_WIDTH_AGGS, first_call="min(first_call)")
    )


def aggregate_daily_activity(logs: DataFrame) -> DataFrame:
    """Aggregate logs of all types per day and user. Use :func:`aggregate_full_activity` if ``first_call`` is needed."""
    return merge_activity(logs_to_activity(logs), "stat_date", "user_id")


def build_model_array_expr(logs: DataFrame) -> str | None:
    """Build a SQL array of the distinct model names in call logs, or return None if their count exceeds ``LISTED_MODELS``."""
    model_names = (
        logs.filter(f"log_type = {CALL} AND model_name IS NOT NULL")
        .select("model_name")
        .distinct()
    )
    literals = [
        f"string(X'{hex_name}')"
        for (hex_name,) in model_names.selectExpr("hex(model_name)").take(
            LISTED_MODELS + 1
        )
    ]
    return (
        f"CAST(array({', '.join(literals)}) AS array<string>)"
        if len(literals) <= LISTED_MODELS
        else None
    )


def aggregate_full_activity(
    logs: DataFrame, *by: str, models: str | None = None
) -> DataFrame:
    """Aggregate logs into one activity row per group of the ``by`` columns, without sorting the logs.

    Spark uses sort aggregation for the min of a struct such as ``first_call``, but hash aggregation for numbers.
    Given ``models`` from :func:`build_model_array_expr`, model names are encoded as integers and each task shuffles
    one row per group. Otherwise the logs are first hash-aggregated with model and channel as extra grouping keys,
    and only those subtotals are sorted.
    """
    call_time = "first_call.log_datetime"
    log_id = "first_call.log_id"
    sort_key = (
        f"CAST({seconds_since_1970(call_time)} AS decimal(13,0)) * {2**64}BD + {log_id}"
    )
    aggs = named_columns(
        **_FIXED_WIDTH_AGGS,
        log_datetime=f"min({call_time})",
        log_id=f"min_by({log_id}, place)",
    )
    first_call_expr = (
        "if(call_count > 0, struct(log_datetime, log_id, model_name, channel_id), NULL)"
    )
    activity = logs_to_activity(logs).select("*", *named_columns(place=sort_key))
    if models is None:
        route_cols = named_columns(
            model_name="first_call.model_name", channel_id="first_call.channel_id"
        )
        subtotals = activity.groupBy(*by, *route_cols).agg(*aggs)
        return merge_activity(
            subtotals.select("*", *named_columns(first_call=first_call_expr)), *by
        )
    route_cols = named_columns(
        model_no=f"min_by(int(array_position({models}, first_call.model_name)), place)",
        channel_id="min_by(first_call.channel_id, place)",
    )
    aggregated = (
        activity.groupBy(*by)
        .agg(*aggs, *route_cols)
        .select("*", *named_columns(model_name=f"get({models}, model_no - 1)"))
    )
    return aggregated.select(
        *by, *_FIXED_WIDTH_AGGS, *named_columns(first_call=first_call_expr)
    )


def build_profiles(activity: DataFrame) -> DataFrame:
    """Build one profile per user with first-touch attributes, last use date, lifetime totals and paying segment."""
    return lifetimes_to_profiles(merge_activity(activity, "user_id"))


def lifetimes_to_profiles(lifetime_activity: DataFrame) -> DataFrame:
    """Like :func:`build_profiles`, but for activity that is already aggregated to one row per user."""
    return lifetime_activity.select(
        *named_columns(
            user_id="user_id",
            first_use_date="CAST(first_call.log_datetime AS date)",
            first_model="first_call.model_name",
            first_channel_id="first_call.channel_id",
            last_use_date="last_call_date",
            total_call_count="call_count",
            # Non-call logs count as 0 quota, so the total is null only if every log is a call with a null quota.
            total_quota="if(log_count > call_count, coalesce(call_quota, 0), call_quota)",
            total_topup_amount="topup_amount",
            topup_count="topup_count",
            user_segment=paying_segment("topup_amount"),
        )
    )


def lifecycle(user_profiles: DataFrame, as_of: date) -> DataFrame:
    """Add tenure and recency columns to user profiles, relative to the ``as_of`` date."""
    days_since_last_expr = f"datediff(DATE '{as_of}', last_use_date)"
    enriched_profiles = user_profiles.select(
        "*",
        *named_columns(
            days_since_first=f"datediff(DATE '{as_of}', first_use_date)",
            days_since_last=days_since_last_expr,
            is_active_7d=f"if({days_since_last_expr} <= 7, 1, 0)",
            is_active_30d=f"if({days_since_last_expr} <= 30, 1, 0)",
        ),
    )
    return enriched_profiles.selectExpr(*DWS_USER_LIFECYCLE.columns)
