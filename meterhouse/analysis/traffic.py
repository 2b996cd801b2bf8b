"""Traffic analyses: hourly load, channel reliability and model name normalization."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterhouse.functions.expressions import named_columns, percent_sql
from meterhouse.functions.text import clean_model_name
from meterhouse.operators.detail import IS_CONVERTIBLE
from meterhouse.operators.keyed import count_distinct_ids
from meterhouse.vocabulary import CALL, ERROR


def hourly_load(logs: DataFrame) -> DataFrame:
    """Aggregate calls by weekday and hour across all weeks, including the peak calls per minute for each group."""
    group_keys = ["log_weekday", "log_hour"]
    minute_expr = "unix_date(log_date) * 60L + minute(log_datetime) AS minute"
    calls = logs.filter(f"log_type = {CALL}").selectExpr("*", minute_expr)
    partial_aggs = calls.groupingSets(
        [[*group_keys, "minute"], [*group_keys, "user_id"]],
        *group_keys,
        "minute",
        "user_id",
    ).agg(
        *named_columns(
            calls="count(*)", tokens="sum(total_tokens)", streamed="count_if(is_stream)"
        )
    )
    minute_filter = "FILTER (WHERE minute IS NOT NULL)"
    return partial_aggs.groupBy(*group_keys).agg(
        *named_columns(
            call_count=f"sum(calls) {minute_filter}",
            user_count="count(user_id)",
            total_tokens=f"sum(tokens) {minute_filter}",
            stream_calls=f"sum(streamed) {minute_filter}",
            peak_minute_calls=f"max(calls) {minute_filter}",
        )
    )


def channel_reliability(logs: DataFrame, channel_snapshots: DataFrame) -> DataFrame:
    """Compute each channel's daily error rate, with the name and status from its latest snapshot before that day.

    This is an as-of join: daily counts and snapshots are unioned into one timeline per channel
    (at most two rows per day), and the latest snapshot is forward-filled.
    """
    daily_counts = (
        logs.filter(f"log_type IN ({CALL}, {ERROR}) AND channel_id <> 0")
        .groupBy("channel_id", *named_columns(stat_date="log_date"))
        .agg(
            *named_columns(
                call_count=f"count_if(log_type = {CALL})",
                error_count=f"count_if(log_type = {ERROR})",
            )
        )
    )
    snapshots = channel_snapshots.selectExpr(
        "id AS channel_id",
        "sync_date AS stat_date",
        "struct(sync_date, name, status) AS snapshot",
    ).distinct()
    prior_days_window = "PARTITION BY channel_id ORDER BY stat_date RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    timeline = daily_counts.unionByName(snapshots, allowMissingColumns=True)
    return (
        timeline.selectExpr("*", f"max(snapshot) OVER ({prior_days_window}) AS known")
        .filter("snapshot IS NULL")
        .select(
            "stat_date",
            "channel_id",
            "call_count",
            "error_count",
            *named_columns(
                error_rate=percent_sql("error_count", "call_count + error_count"),
                snapshot_date="known.sync_date",
                channel_name="known.name",
                channel_status="known.status",
            ),
        )
    )


def model_name_merges(raw_logs: DataFrame) -> DataFrame:
    """Return the call count for each raw model name alongside the total for its normalized name."""
    calls = raw_logs.filter(f"{IS_CONVERTIBLE} AND type = {CALL}").fillna(
        {"model_name": ""}
    )
    raw_name_counts = count_distinct_ids(calls, ["model_name"]).select(
        "model_name",
        *named_columns(
            clean_name=clean_model_name("model_name"), call_count="id_count"
        ),
    )
    clean_name_counts = raw_name_counts.groupBy("clean_name").agg(
        *named_columns(clean_call_count="sum(call_count)")
    )
    return raw_name_counts.join(clean_name_counts, "clean_name").select(
        *raw_name_counts.columns, "clean_call_count"
    )
