"""Additive daily subtotals per model and per upstream channel, updated incrementally as new calls arrive.

A *route* is a model or a channel: each row has one of the two and null for the other. The distinct user count
is both exact and additive, because a user is counted only in the first load that has them on that route and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterhouse.functions.expressions import named_columns
from meterhouse.operators.keyed import union_by_name
from meterhouse.operators.usage import SUBTOTAL_AGGS

# SQL for the daily user count of a model or channel, computed from its subtotals.
USER_COUNT_EXPR = "sum(user_count)"

_ROUTE_DAY_KEY = ("stat_date", "model_name", "channel_id")
_MERGE_AGGS = {
    "channel_name": "max(channel_name)",
    **{name: f"sum({name})" for name in SUBTOTAL_AGGS},
}


def compute_route_subtotals(
    call_subtotals: DataFrame, counted: DataFrame | None = None
) -> DataFrame:
    """Compute the deltas per route and day. ``counted`` has the earlier call subtotals for the same users and days.

    The sums do not depend on the user, so user ids are shuffled separately, packed into 64-bit bitmap words.
    """
    sums = call_subtotals.groupBy(*_ROUTE_DAY_KEY, "channel_name").agg(
        *named_columns(**{name: _MERGE_AGGS[name] for name in SUBTOTAL_AGGS})
    )
    user_routes = call_subtotals.selectExpr("*", "true AS is_new")
    if counted is not None:
        user_routes = union_by_name(
            user_routes,
            counted.selectExpr(*_ROUTE_DAY_KEY, "user_id", "false AS is_new"),
        )
    user_bit_expr = "shiftleft(1L, int(nvl(user_id, 0) & 63))"
    new_user_count_expr = f"bit_count(bit_or(if(is_new, {user_bit_expr}, 0L)) & ~bit_or(if(is_new, 0L, {user_bit_expr})))"
    bitmap_groups = _explode_by_route(user_routes, "user_id", "is_new").groupBy(
        *_ROUTE_DAY_KEY, *named_columns(word="shiftright(user_id, 6)")
    )
    user_counts = (
        bitmap_groups.agg(*named_columns(user_count=new_user_count_expr))
        .groupBy(*_ROUTE_DAY_KEY)
        .agg(*named_columns(user_count=USER_COUNT_EXPR))
    )
    return _summed(
        union_by_name(_explode_by_route(sums, *SUBTOTAL_AGGS), user_counts)
    ).filter("calls IS NOT NULL")


def grown(stored_subtotals: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add ``deltas`` to the stored subtotals, returning only the routes and days that have a delta."""
    combined = deltas.selectExpr("*", "true AS has_grown").unionByName(
        stored_subtotals, allowMissingColumns=True
    )
    return (
        _summed(combined, has_grown="any(has_grown)")
        .filter("has_grown")
        .drop("has_grown")
    )


def _explode_by_route(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Emit each row once for its model and once for its channel, skipping whichever is null."""
    stack_expr = "stack(2, model_name, NULL, NULL, NULL, channel_id, channel_name) AS (model_name, channel_id, channel_name)"
    return df.selectExpr("stat_date", stack_expr, *extra_columns).filter(
        "model_name IS NOT NULL OR channel_id IS NOT NULL"
    )


def _summed(df: DataFrame, **extra_aggs: str) -> DataFrame:
    return df.groupBy(*_ROUTE_DAY_KEY).agg(
        *named_columns(**_MERGE_AGGS, user_count=USER_COUNT_EXPR, **extra_aggs)
    )
