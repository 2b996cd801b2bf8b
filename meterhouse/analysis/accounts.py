"""Analyses of daily account snapshots. Each user has at most one row per snapshot date."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterhouse.functions.expressions import named_columns
from meterhouse.functions.times import SECONDS_PER_DAY, seconds_since_1970
from meterhouse.operators.detail import select_raw_calls
from meterhouse.operators.skew import find_skewed_keys, salted_join

_SNAPSHOT_WINDOW = "OVER (PARTITION BY user_id ORDER BY sync_date)"


def attribute_history(snapshots: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each user's role, status and price group. ``valid_to`` is exclusive."""
    tracked_cols = ("role", "status", "group_name")
    state_expr = f"struct({', '.join(tracked_cols)})"
    versions = (
        snapshots.selectExpr("id AS user_id", "sync_date", *tracked_cols)
        .distinct()
        .selectExpr(
            "*",
            f"NOT ({state_expr} <=> lag({state_expr}) {_SNAPSHOT_WINDOW}) AS changed",
        )
        .selectExpr("*", f"int(count_if(changed) {_SNAPSHOT_WINDOW}) AS version")
        .selectExpr("*", f"lead(sync_date) {_SNAPSHOT_WINDOW} AS next_date")
    )
    periods = versions.groupBy("user_id", "version", *tracked_cols).agg(
        *named_columns(
            valid_from="min(sync_date)",
            valid_to="max_by(next_date, sync_date)",
            last_seen="max(sync_date)",
        )
    )
    latest_sync_date = snapshots.selectExpr("max(sync_date)").scalar()
    return periods.withColumn("is_current", periods["last_seen"] == latest_sync_date)


def quota_reconciliation(snapshots: DataFrame, raw_logs: DataFrame) -> DataFrame:
    """Reconcile the gateway's counter deltas between snapshots against the logged calls.

    A mismatch suggests missing logs. Logged usage is accumulated as a running total per user,
    and each interval's usage is the difference between the totals at consecutive snapshots.
    """
    sync_second_expr = f"bigint(floor({seconds_since_1970('sync_time')})) AS second"
    counter_snapshots = snapshots.selectExpr(
        "id AS user_id", "sync_date", sync_second_expr, "used_quota", "request_count"
    ).distinct()
    running_window = "OVER (PARTITION BY user_id ORDER BY second)"
    running_totals = (
        _sum_calls_between_snapshots(raw_logs, counter_snapshots)
        .unionByName(counter_snapshots, allowMissingColumns=True)
        .selectExpr(
            "*",
            *(
                f"coalesce(sum({metric}) {running_window}, 0) AS {metric}_so_far"
                for metric in ("calls", "quota")
            ),
        )
        .filter("sync_date IS NOT NULL")
    )

    def delta_sql(column: str) -> str:
        return f"(bigint({column}) - lag({column}) {_SNAPSHOT_WINDOW})"

    intervals = running_totals.select(
        "user_id",
        "sync_date",
        *named_columns(
            previous_date=f"lag(sync_date) {_SNAPSHOT_WINDOW}",
            counter_quota=delta_sql("used_quota"),
            counter_calls=delta_sql("request_count"),
            logged_quota=f"if({delta_sql('second')} > 0, {delta_sql('quota_so_far')}, 0)",
            logged_calls=f"if({delta_sql('second')} > 0, {delta_sql('calls_so_far')}, 0)",
        ),
    )
    match_status_expr = """CASE WHEN counter_quota IS NULL OR counter_calls IS NULL THEN 'unknown'
        WHEN counter_quota = logged_quota AND counter_calls = logged_calls THEN 'match' ELSE 'mismatch' END"""
    return intervals.filter("previous_date IS NOT NULL").select(
        "*", *named_columns(verdict=match_status_expr)
    )


def _sum_calls_between_snapshots(
    raw_logs: DataFrame, counter_snapshots: DataFrame
) -> DataFrame:
    """Aggregate each user's calls per day, splitting the day at that user's snapshot times.

    Each aggregate is keyed by the ``second`` at which its interval ends, so even the busiest user
    has only a few rows per day, and no row spans a snapshot boundary.
    """
    day_expr = f"floor(second / {SECONDS_PER_DAY})"
    boundaries = counter_snapshots.groupBy("user_id", *named_columns(day=day_expr)).agg(
        *named_columns(cuts="collect_list(second)")
    )
    calls = select_raw_calls(raw_logs, "created_at", "quota").withColumnRenamed(
        "created_at", "second"
    )
    joined_df = salted_join(
        calls.select("*", *named_columns(day=day_expr)),
        boundaries,
        ["user_id", "day"],
        "left",
        heavy=find_skewed_keys(raw_logs, "user_id"),
        spread_by="id",
    )
    interval_end_expr = f"coalesce(array_min(filter(cuts, cut -> cut >= second)), (day + 1) * {SECONDS_PER_DAY} - 1)"
    return joined_df.groupBy("user_id", *named_columns(second=interval_end_expr)).agg(
        *named_columns(calls="count(*)", quota="sum(quota)")
    )
