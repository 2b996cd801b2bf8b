"""Streams that incrementally update aggregates and metrics from raw logs.

Spark's state store holds the ids seen so far and a running aggregate for each key. Each micro-batch emits
only the keys it changes, and only those are written. Late-arriving logs never require earlier logs of the
same day to be reread. Each distinct user is counted in the batch where that user first appears.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse import tables
from meterhouse.days import Days, collect_distinct_days
from meterhouse.functions.expressions import named_columns
from meterhouse.functions.labels import type_name_with_code
from meterhouse.operators import metrics, usage, users
from meterhouse.operators.detail import clean_logs
from meterhouse.operators.keyed import filter_by_keys, union_by_name
from meterhouse.operators.quality import LOG_RANGE_AGGS
from meterhouse.operators.totals import SAME_DAY_TOTALS
from meterhouse.session import run_in_parallel
from meterhouse.streaming.runner import Stream
from meterhouse.streaming.state import (
    BATCH_TIMESTAMP_EXPR,
    deduplicate_stream_keys,
    with_batch_timestamp,
)
from meterhouse.tables import (
    ODS_LOGS,
    STREAMED_DAYS,
    STREAMED_FIRST_CALLS,
    STREAMED_MODELS,
    Table,
)
from meterhouse.vocabulary import CALL, TOPUP
from meterhouse.warehouse import Warehouse

_MODEL_DAY_KEY = ["stat_date", "model_name"]
_USER_COUNT_COLUMNS = ("active_users", "payers", "signups", "first_callers")
_DAILY_SUM_EXPRS = {
    name: expr
    for name, expr in SAME_DAY_TOTALS.items()
    if name not in _USER_COUNT_COLUMNS
}


def _aggregate_user_daily(raw_logs: DataFrame, zone: str) -> DataFrame:
    return usage.user_daily(
        _deduplicate_logs(usage.calls_to_subtotals(clean_logs(raw_logs, zone)))
    )


def _aggregate_user_profiles(raw_logs: DataFrame, zone: str) -> DataFrame:
    return users.build_profiles(
        users.logs_to_activity(_deduplicate_logs(clean_logs(raw_logs, zone)))
    )


def _aggregate_log_types(raw_logs: DataFrame, _: str) -> DataFrame:
    agg_columns = named_columns(
        log_count="count(*)", **LOG_RANGE_AGGS, last_sync_time="max(sync_time)"
    )
    type_stats = raw_logs.dropDuplicates(["id"]).groupBy("type").agg(*agg_columns)
    return type_stats.select("*", *named_columns(type_name=type_name_with_code("type")))


def _aggregate_model_changes(raw_logs: DataFrame, zone: str) -> DataFrame:
    """Emit running subtotals for each changed (day, model) key, plus one row per user who is new to that key.

    Each call is grouped under both its user_id and a null user_id that represents all users, so one scan
    and one stateful aggregation produce both outputs.
    """
    calls = _deduplicate_logs(
        usage.calls_to_subtotals(clean_logs(raw_logs, zone)).drop("channel_id")
    )
    exploded_calls = calls.filter("model_name IS NOT NULL").withColumn(
        "user_id", F.expr("explode(array(user_id, NULL))")
    )
    sum_exprs = {
        name: f"sum({name}) FILTER (WHERE user_id IS NULL)"
        for name in usage.SUBTOTAL_AGGS
    }
    running_totals = (
        with_batch_timestamp(exploded_calls)
        .groupBy(*_MODEL_DAY_KEY, "user_id")
        .agg(*named_columns(**sum_exprs, batch="min(batch)"))
    )
    changes = running_totals.filter(
        f"user_id IS NULL OR batch = {BATCH_TIMESTAMP_EXPR}"
    )
    return changes.select(
        *_MODEL_DAY_KEY,
        *sum_exprs,
        *named_columns(user_count="bigint(user_id IS NOT NULL)"),
    )


def _update_model_daily(warehouse: Warehouse, changes: DataFrame) -> None:
    """Recompute usage per model for the days affected by the batch."""
    days = Days.of(collect_distinct_days(changes, "stat_date"))
    latest_exprs = {name: f"max_by({name}, calls)" for name in usage.SUBTOTAL_AGGS}
    combined = union_by_name(warehouse.read(STREAMED_MODELS, days), changes)
    model_totals = combined.groupBy(_MODEL_DAY_KEY).agg(
        *named_columns(**latest_exprs, user_count="sum(user_count)")
    )
    model_totals = warehouse.read_pieces(
        STREAMED_MODELS, warehouse.upsert(STREAMED_MODELS, model_totals)
    )
    warehouse.replace(
        tables.DWS_MODEL_DAILY,
        usage.model_daily(model_totals, user_count="sum(user_count)"),
        days,
    )


def _aggregate_summary_changes(raw_logs: DataFrame, zone: str) -> DataFrame:
    """Emit running sums for each changed day, plus one row per user newly counted on a day."""
    logs = clean_logs(raw_logs, zone)
    daily_sums = (
        users.logs_to_activity(_deduplicate_logs(logs))
        .groupBy("stat_date")
        .agg(*named_columns(**_DAILY_SUM_EXPRS))
    )
    daily_users = deduplicate_stream_keys(
        logs.filter(f"log_type IN ({CALL}, {TOPUP})"), "log_date", "user_id", "log_type"
    ).select(
        *named_columns(
            stat_date="log_date",
            active_users=f"bigint(log_type = {CALL})",
            payers=f"bigint(log_type = {TOPUP})",
        )
    )
    call_filter = f"FILTER (WHERE log_type = {CALL})"
    user_state = (
        with_batch_timestamp(logs)
        .groupBy("user_id")
        .agg(
            *named_columns(
                signup="min(log_date)",
                seen_in="min(batch)",
                called_in=f"min(batch) {call_filter}",
                first_call=f"min(struct(log_date, batch)) {call_filter}",
            )
        )
    )
    # Sign-ups are only ever summed across all days, so their date needs no correction when an earlier log arrives.
    user_changes = user_state.filter(
        f"{BATCH_TIMESTAMP_EXPR} IN (seen_in, first_call.batch)"
    ).select(
        "user_id",
        *named_columns(
            stat_date="nvl(first_call.log_date, signup)",
            signups=f"bigint(seen_in = {BATCH_TIMESTAMP_EXPR})",
            first_callers="bigint(first_call IS NOT NULL)",
            had_called=f"called_in <> {BATCH_TIMESTAMP_EXPR}",
        ),
    )
    return union_by_name(daily_sums, daily_users, user_changes)


def _update_daily_summary(warehouse: Warehouse, changes: DataFrame) -> None:
    """Recompute every day's summary, since a late log can change a user's first day and all later running totals."""
    backdated_first_calls = changes.filter("had_called")
    summary_inputs = [warehouse.read(STREAMED_DAYS), changes]
    if not backdated_first_calls.isEmpty():
        previous_first_calls = filter_by_keys(
            warehouse.read_around(STREAMED_FIRST_CALLS, backdated_first_calls),
            backdated_first_calls,
            ["user_id"],
        )
        summary_inputs.append(
            previous_first_calls.selectExpr("stat_date", "-1L AS first_callers")
        )

    def recompute_summary() -> None:
        latest_exprs = {name: f"max_by({name}, log_count)" for name in _DAILY_SUM_EXPRS}
        count_exprs = {name: f"nvl(sum({name}), 0)" for name in _USER_COUNT_COLUMNS}
        warehouse.replace(
            STREAMED_DAYS,
            union_by_name(*summary_inputs)
            .groupBy("stat_date")
            .agg(*named_columns(**latest_exprs, **count_exprs)),
        )
        warehouse.replace(
            tables.ADS_DAILY_SUMMARY,
            metrics.daily_summary(warehouse.read(STREAMED_DAYS)),
        )

    first_calls = changes.filter("first_callers = 1")
    run_in_parallel(
        warehouse.spark,
        recompute_summary,
        lambda: warehouse.upsert(STREAMED_FIRST_CALLS, first_calls),
    )


def _deduplicate_logs(logs: DataFrame) -> DataFrame:
    return logs.dropDuplicates(["log_id"])


def _build_aggregate_stream(
    target: Table, aggregate: Callable[[DataFrame, str], DataFrame]
) -> Stream:
    """Build a stream that upserts its running aggregates directly into ``target``."""
    return Stream(
        ODS_LOGS,
        target,
        lambda warehouse, changes: warehouse.upsert(target, changes),
        aggregate,
    )


USER_DAILY = _build_aggregate_stream(tables.DWS_USER_DAILY, _aggregate_user_daily)
USER_PROFILES = _build_aggregate_stream(
    tables.DWS_USER_PROFILE, _aggregate_user_profiles
)
SYNC_PROGRESS = _build_aggregate_stream(tables.SYNC_PROGRESS, _aggregate_log_types)
MODEL_DAILY = Stream(
    ODS_LOGS,
    tables.DWS_MODEL_DAILY,
    _update_model_daily,
    _aggregate_model_changes,
    working=(STREAMED_MODELS,),
)
DAILY_SUMMARY = Stream(
    ODS_LOGS,
    tables.ADS_DAILY_SUMMARY,
    _update_daily_summary,
    _aggregate_summary_changes,
    working=(STREAMED_DAYS, STREAMED_FIRST_CALLS),
)
