"""Lifetime retention of sign-up cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterhouse.functions.expressions import named_columns, percent_sql

_DAYS_PER_BUCKET = 1024


def retention_triangle(activity: DataFrame) -> DataFrame:
    """Compute each sign-up cohort's retention rate by day offset, including days with no calls.

    ``activity`` has one row per day and user. After the first aggregation, the row count is bounded
    by the date range rather than the number of users.
    """
    cohort_activity = activity.selectExpr(
        "stat_date",
        "call_count",
        "min(stat_date) OVER (PARTITION BY user_id) AS cohort_date",
    )
    daily_counts = cohort_activity.groupBy("cohort_date", "stat_date").agg(
        *named_columns(users="count(*)", callers="count_if(call_count > 0)")
    )
    cohorts = daily_counts.groupBy("cohort_date").agg(
        *named_columns(
            cohort_size="max(users)",
            callers="map_from_entries(collect_list(struct(datediff(stat_date, cohort_date), callers)))",
            last_day="max(max(stat_date)) OVER ()",
        )
    )
    # A single outlier timestamp can make a cohort span millions of days, so explode the offsets in buckets.
    cohort_age_expr = "datediff(last_day, cohort_date)"
    buckets = cohorts.selectExpr(
        "*", f"explode(sequence(0, {cohort_age_expr}, {_DAYS_PER_BUCKET})) AS first"
    )
    offsets_expr = (
        f"sequence(first, least(first + {_DAYS_PER_BUCKET - 1}, {cohort_age_expr}))"
    )
    cohort_days = buckets.repartition("cohort_date", "first").selectExpr(
        "*", f"explode({offsets_expr}) AS day_offset"
    )
    active_users_expr = "coalesce(callers[day_offset], 0)"
    return cohort_days.select(
        "cohort_date",
        "day_offset",
        "cohort_size",
        *named_columns(
            active_users=active_users_expr,
            retention_rate=percent_sql(active_users_expr, "cohort_size"),
        ),
    )
