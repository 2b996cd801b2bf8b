"""Approximate metrics from mergeable sketches, for large volumes where exact ones would shuffle every call."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.expressions import named_columns
from meterhouse.operators.detail import IS_CONVERTIBLE
from meterhouse.operators.keyed import count_distinct_ids
from meterhouse.vocabulary import CALL

# 2^14 HyperLogLog registers: 8 KB per day, with a standard error of 0.8%.
REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

HEAVY_USER_MIN_SHARE = 0.001
HEAVY_COUNTERS = 65_536


def active_users(logs: DataFrame) -> DataFrame:
    """Estimate daily active users and trailing 7- and 30-day active users. Duplicate logs have no effect.

    One HyperLogLog sketch is built per day, and the rolling windows are unions of the daily sketches.
    """
    calls = logs.filter(f"log_type = {CALL}")
    daily_sketches = calls.groupBy(*named_columns(stat_date="log_date")).agg(
        *named_columns(callers=f"hll_sketch_agg(user_id, {REGISTER_BITS})")
    )

    def rolling_users_sql(num_days: int) -> str:
        window_spec = (
            f"ORDER BY stat_date RANGE BETWEEN {num_days - 1} PRECEDING AND CURRENT ROW"
        )
        return f"hll_sketch_estimate(hll_union_agg(callers) OVER ({window_spec}))"

    estimates = daily_sketches.select(
        "stat_date",
        *named_columns(
            dau=rolling_users_sql(1),
            wau=rolling_users_sql(7),
            mau=rolling_users_sql(30),
        ),
    )
    return estimates.selectExpr(
        "stat_date",
        "dau",
        "greatest(dau, wau) AS wau",
        "greatest(dau, wau, mau) AS mau",
    )


def latency_percentiles(logs: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 latency per model and channel."""
    valid_calls = logs.filter(f"log_type = {CALL}").dropna(
        subset=["model_name", "channel_id", "use_time"]
    )
    latency_stats = valid_calls.groupBy("model_name", "channel_id").agg(
        *named_columns(
            call_count="count(*)",
            times=f"percentile_approx(use_time, array(0.5, 0.95, 0.99), {QUANTILE_ACCURACY})",
            max_use_time="max(use_time)",
        )
    )
    percentile_cols = named_columns(p50="times[0]", p95="times[1]", p99="times[2]")
    return latency_stats.select(
        "model_name", "channel_id", "call_count", *percentile_cols, "max_use_time"
    )


def heavy_users(
    raw_logs: DataFrame, min_share: float = HEAVY_USER_MIN_SHARE
) -> DataFrame:
    """Find the (user, model) pairs that account for at least ``min_share`` of all calls with a model name.

    The first pass hashes pairs into a fixed number of counters. A counter can only overestimate a
    pair's count, so pairs in counters below the threshold are pruned. The second pass counts only
    the remaining candidates.
    """
    calls = raw_logs.filter(
        f"{IS_CONVERTIBLE} AND type = {CALL} AND model_name IS NOT NULL"
    ).selectExpr(
        "id",
        "user_id",
        "model_name",
        f"pmod(xxhash64(user_id, model_name), {HEAVY_COUNTERS}) AS counter",
    )
    (total_calls,) = count_distinct_ids(calls).first()
    threshold_condition = f">= {min_share} * {total_calls}"
    heavy_counters = (
        calls.groupBy("counter").count().filter(f"count {threshold_condition}")
    )
    candidates = calls.join(F.broadcast(heavy_counters), "counter", "left_semi")
    heavy_hitters = count_distinct_ids(candidates, ["user_id", "model_name"]).filter(
        f"id_count {threshold_condition}"
    )
    return heavy_hitters.selectExpr(
        "user_id",
        "model_name",
        "id_count AS estimated_calls",
        f"{total_calls}L AS total_calls",
    )
