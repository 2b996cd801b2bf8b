"""Daily usage aggregates per user, model and channel.

Calls are first pre-aggregated into additive subtotals per day, user, model and channel. A single
scan of the logs then feeds all three tables, and subtotals from separate batches can be unioned
while distinct counts stay exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from meterhouse.functions.expressions import named_columns, ratio
from meterhouse.vocabulary import CALL

SUBTOTAL_AGGS = {
    "calls": "count(*)",
    **{
        name: f"sum({name})"
        for name in ("quota", "prompt_tokens", "completion_tokens", "use_time")
    },
    "timed_calls": "count(use_time)",
}
_TOTAL_TOKENS_EXPR = "sum(prompt_tokens + completion_tokens)"
_MEAN_TIME_EXPR = ratio("sum(use_time)", "sum(timed_calls)")


def aggregate_calls(
    logs: DataFrame, by: Sequence[str] = ("model_name", "channel_id", "channel_name")
) -> DataFrame:
    """Aggregate call logs into subtotals grouped by day, user and the ``by`` columns."""
    calls = logs.filter(f"log_type = {CALL}")
    return calls.groupBy(*named_columns(stat_date="log_date"), "user_id", *by).agg(
        *named_columns(**SUBTOTAL_AGGS)
    )


def calls_to_subtotals(logs: DataFrame) -> DataFrame:
    """Convert each call log to a subtotal row, without aggregating."""
    calls = logs.filter(f"log_type = {CALL}").withColumnRenamed("log_date", "stat_date")
    token_exprs = {
        name: f"bigint({name})" for name in ("prompt_tokens", "completion_tokens")
    }
    subtotal_cols = named_columns(
        calls="1L", **token_exprs, timed_calls="bigint(use_time IS NOT NULL)"
    )
    return calls.select(
        "log_id",
        "stat_date",
        "user_id",
        "model_name",
        "channel_id",
        "quota",
        "use_time",
        *subtotal_cols,
    )


def merge_call_subtotals(tallies: DataFrame) -> DataFrame:
    """Sum the subtotal rows that share the same day, user and other grouping keys."""
    group_keys = tallies.drop(*SUBTOTAL_AGGS).columns
    return tallies.groupBy(*group_keys).agg(
        *named_columns(**{name: f"sum({name})" for name in SUBTOTAL_AGGS})
    )


def user_daily(tallies: DataFrame) -> DataFrame:
    """Aggregate daily usage per user, including distinct model and channel counts."""
    # A user has few models and channels per day, so collect_set avoids the extra shuffle of two distinct counts.
    return tallies.groupBy("stat_date", "user_id").agg(
        *named_columns(
            call_count="sum(calls)",
            total_quota="sum(quota)",
            total_prompt_tokens="sum(prompt_tokens)",
            total_completion_tokens="sum(completion_tokens)",
            total_tokens=_TOTAL_TOKENS_EXPR,
            total_use_time="sum(use_time)",
            model_count="bigint(size(collect_set(model_name)))",
            channel_count="bigint(size(collect_set(channel_id)))",
        )
    )


def model_daily(
    tallies: DataFrame, user_count: str = "count(DISTINCT user_id)"
) -> DataFrame:
    """Aggregate daily usage per model. Null model names are excluded; the empty string is a valid name.

    Pass a custom SQL expression as ``user_count`` if the subtotals are not grouped by user.
    """
    return (
        tallies.filter("model_name IS NOT NULL")
        .groupBy("stat_date", "model_name")
        .agg(
            *named_columns(
                call_count="sum(calls)",
                user_count=user_count,
                total_quota="sum(quota)",
                total_tokens=_TOTAL_TOKENS_EXPR,
                avg_tokens_per_call=ratio(_TOTAL_TOKENS_EXPR, "sum(calls)"),
                avg_use_time=_MEAN_TIME_EXPR,
            )
        )
    )


def channel_daily(
    tallies: DataFrame, user_count: str = "count(DISTINCT user_id)"
) -> DataFrame:
    """Aggregate daily usage per upstream channel. Null channel IDs are excluded; 0 is a valid ID.

    Pass a custom SQL expression as ``user_count`` if the subtotals are not grouped by user.
    """
    return (
        tallies.filter("channel_id IS NOT NULL")
        .groupBy("stat_date", "channel_id")
        .agg(
            *named_columns(
                channel_name="max(channel_name)",
                call_count="sum(calls)",
                user_count=user_count,
                total_quota="sum(quota)",
                avg_response_time=_MEAN_TIME_EXPR,
            )
        )
    )


def compute_daily_favorites(logs: DataFrame) -> DataFrame:
    """Return each user's most-called model and channel per day, breaking ties by the smallest value."""
    user_day_key = ["log_date", "user_id"]
    call_counts = (
        logs.filter(f"log_type = {CALL}")
        .groupingSets(
            [[*user_day_key, "model_name"], [*user_day_key, "channel_id"]],
            *user_day_key,
            "model_name",
            "channel_id",
        )
        .agg(*named_columns(calls="count(*)"))
    )

    def mode_expr(column: str) -> str:
        return f"min(struct(-calls, {column} AS value, calls)) FILTER (WHERE {column} IS NOT NULL)"

    modes = call_counts.groupBy(*user_day_key).agg(
        *named_columns(model=mode_expr("model_name"), channel=mode_expr("channel_id"))
    )
    return modes.select(
        *named_columns(
            stat_date="log_date",
            user_id="user_id",
            top_model="model.value",
            top_model_calls="coalesce(model.calls, 0)",
            top_channel_id="channel.value",
            top_channel_calls="coalesce(channel.calls, 0)",
        )
    )
