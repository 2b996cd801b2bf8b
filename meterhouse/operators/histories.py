"""Maintain lifetime metrics incrementally with signed deltas, avoiding a full recompute.

A user's *history* is their lifetime activity plus a ``days`` array with one entry per day with a log,
recording whether they called and how many top-ups they made. That is enough to derive their contribution to
retention, cohorts and repeat purchases. When user-days change, only the affected users' histories are
updated, and the daily totals are adjusted by subtracting their old contribution and adding the new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterhouse.days import Days
from meterhouse.functions.expressions import money_sum_sql, named_columns
from meterhouse.operators.keyed import prefilter_by_keys, union_by_name
from meterhouse.operators.totals import SAME_DAY_TOTALS, compute_daily_totals
from meterhouse.tables import DWS_DAILY_TOTALS

# A user-day's contribution to each sum. The lifetime quota is null unless at least one day's quota is non-null.
_ADDITIVE_MEASURES = {
    **{
        name: name
        for name in ("log_count", "call_count", "topup_count", "topup_amount")
    },
    "known_quota": "nvl(call_quota, 0)",
    "charged_days": "bigint(call_quota IS NOT NULL)",
}
_DAY_STRUCT_EXPR = "struct(stat_date, call_count > 0 AS called, topup_count)"
_CALL_DAYS_EXPR = "filter(days, day -> day.called).stat_date"
_HISTORY_TOTALS = [
    name for name in DWS_DAILY_TOTALS.columns[1:] if name not in SAME_DAY_TOTALS
]


def build_histories(activity: DataFrame) -> DataFrame:
    """Build each user's history from all their activity rows. Expects at most one row per user and day."""
    sums = {name: f"sum({expr})" for name, expr in _ADDITIVE_MEASURES.items()}
    days_expr = f"sort_array(collect_list({_DAY_STRUCT_EXPR}))"
    return activity.groupBy("user_id").agg(
        *named_columns(**sums, first_call="min(first_call)", days=days_expr)
    )


def to_lifetime_activity(histories: DataFrame) -> DataFrame:
    """Convert histories to lifetime activity rows by deriving ``call_quota`` and ``last_call_date``."""
    derived = named_columns(
        call_quota="if(charged_days > 0, known_quota, NULL)",
        last_call_date=f"array_max({_CALL_DAYS_EXPR})",
    )
    return histories.select("*", *derived)


def compute_net_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute the net delta for each user affected by replacing the activity rows ``before`` with ``after``."""
    signed = before.selectExpr("*", "-1 AS sign").unionByName(
        after.selectExpr("*", "1 AS sign")
    )
    changed = (
        signed.groupBy(*before.columns)
        .agg(*named_columns(sign="int(sum(sign))"))
        .filter("sign <> 0")
    )
    filters = {"lost": "FILTER (WHERE sign < 0)", "gained": "FILTER (WHERE sign > 0)"}
    return changed.groupBy("user_id").agg(
        *named_columns(
            **{
                name: f"sum(if(sign < 0, -{expr}, {expr}))"
                for name, expr in _ADDITIVE_MEASURES.items()
            }
        ),
        *named_columns(
            **{
                f"{prefix}_days": f"collect_list({_DAY_STRUCT_EXPR}) {clause}"
                for prefix, clause in filters.items()
            }
        ),
        *named_columns(
            **{
                f"{prefix}_call": f"min(first_call) {clause}"
                for prefix, clause in filters.items()
            }
        ),
    )


def apply_net_changes(histories: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each changed user's updated history, with the previous ``days`` array as ``old_days``.

    ``changes`` is the staged output of :func:`compute_net_changes`. If a user's first call was removed, the
    new one may fall on an unchanged day. ``sought_day`` then holds that date for :func:`resolve_first_calls`.
    """
    previous = prefilter_by_keys(histories, changes, ["user_id"]).selectExpr(
        "user_id", "struct(*) AS old"
    )
    sums = {name: f"nvl(old.{name}, 0) + {name}" for name in _ADDITIVE_MEASURES}
    updated = changes.join(previous, "user_id", "left").select(
        "user_id",
        *named_columns(**sums | {"topup_amount": money_sum_sql(sums["topup_amount"])}),
        *named_columns(
            first_call="least(if(old.first_call <=> lost_call, NULL, old.first_call), gained_call)",
            days="sort_array(concat(nvl(array_except(old.days, lost_days), array()), gained_days))",
            old_days="old.days",
        ),
    )
    return updated.select(
        "*",
        *named_columns(
            sought_day=f"nullif(array_min({_CALL_DAYS_EXPR}), date(first_call.log_datetime))"
        ),
    )


def resolve_first_calls(revisions: DataFrame, activity: DataFrame) -> DataFrame:
    """Look up ``first_call`` in ``activity`` for the revisions that have a ``sought_day``."""
    first_calls = activity.selectExpr(
        "user_id", "stat_date AS sought_day", "first_call AS found"
    )
    join_keys = ["user_id", "sought_day"]
    joined = revisions.join(
        prefilter_by_keys(first_calls, revisions, join_keys), join_keys, "left"
    )
    return joined.selectExpr(
        *revisions.drop("first_call").columns, "nvl(found, first_call) AS first_call"
    )


def recompute_daily_terms(
    totals: DataFrame, activity: DataFrame, days: Days
) -> DataFrame:
    """Return additive terms of the daily totals, recomputing same-day measures for ``days`` from their full ``activity``."""
    is_recomputed = days.cover("stat_date")
    return union_by_name(
        totals.filter(~is_recomputed),
        totals.filter(is_recomputed).select("stat_date", *_HISTORY_TOTALS),
        _compute_same_day_terms(activity, "+"),
    )


def increment_daily_terms(
    totals: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Like :func:`recompute_daily_terms` for append-only changes, so only the changed user-days need to be read."""
    return union_by_name(
        totals,
        _compute_same_day_terms(before, "-"),
        _compute_same_day_terms(after, "+"),
    )


def compute_revised_totals(terms: DataFrame, revisions: DataFrame) -> DataFrame:
    """Sum ``terms`` into daily totals, replacing the old contribution of each user in ``revisions`` with the new one."""

    def compute_contribution(days_column: str, sign: str) -> DataFrame:
        placeholders = (
            f"0L AS {name}"
            for name in ("log_count", "call_quota", "call_tokens", "topup_amount")
        )
        user_days = revisions.selectExpr(
            "user_id", f"inline({days_column})", *placeholders
        )
        daily_totals = compute_daily_totals(
            user_days.selectExpr("*", "bigint(called) AS call_count").drop("called")
        )
        return daily_totals.selectExpr(
            "stat_date", *(f"{sign}{name} AS {name}" for name in _HISTORY_TOTALS)
        )

    sums = {name: f"sum({name})" for name in DWS_DAILY_TOTALS.columns[1:]}
    all_terms = union_by_name(
        terms, compute_contribution("old_days", "-"), compute_contribution("days", "+")
    )
    return (
        all_terms.groupBy("stat_date")
        .agg(*named_columns(**sums))
        .filter("log_count > 0")
    )


def _compute_same_day_terms(activity: DataFrame, sign: str) -> DataFrame:
    totals = activity.groupBy("stat_date").agg(*named_columns(**SAME_DAY_TOTALS))
    return totals.selectExpr(
        "stat_date", *(f"{sign}{name} AS {name}" for name in SAME_DAY_TOTALS)
    )
