"""Dashboard cards, trends and rankings, derived from the aggregate and metric tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.expressions import (
    money_sum_sql,
    named_columns,
    percent_sql,
    ratio,
)
from meterhouse.operators.ordered import with_row_number
from meterhouse.operators.totals import (
    lag_days_expr,
    select_reported_days,
    running_sum_expr,
)
from meterhouse.vocabulary import CALL_RANGES

TREND_DAYS = 30
RANKING_SIZE = 10

# The cards lag by a day, because the latest day is still incomplete when the nightly run ends.
CARD_LABELS = ("today", "yesterday")

_REGISTRATION_EXPRS = {
    "total_registered": running_sum_expr("signups"),
    "total_activated": running_sum_expr("first_callers"),
    "inactive_pool": running_sum_expr("signups - first_callers"),
}


def build_health_cards(totals: DataFrame) -> DataFrame:
    """Build the cards for activity, paying users, revenue and users who have not made a call yet."""
    return _build_cards(
        select_reported_days(
            totals,
            dau="active_users",
            paying_users="payers",
            daily_revenue="revenue",
            repurchase_users="repeat_payers",
            **_REGISTRATION_EXPRS,
        )
    )


def build_growth_cards(totals: DataFrame) -> DataFrame:
    """Build the cards for sign-ups, same-day activation and payment, and 3-day retention."""
    return _build_cards(
        select_reported_days(
            totals.select(
                "*", *named_columns(signups_3_days_ago=lag_days_expr("signups", 3))
            ),
            new_users="signups",
            activated_new_users="signups_active",
            d0_paying_users="signups_paying",
            d3_retention_rate=percent_sql("signups_back_on_d3", "signups_3_days_ago"),
        )
    )


def build_activation_trend(totals: DataFrame, days: int = TREND_DAYS) -> DataFrame:
    """Build the trend of cumulative registered, activated and not yet activated users."""
    trend = _get_latest_rows(select_reported_days(totals, **_REGISTRATION_EXPRS), days)
    return trend.select(
        "*",
        *named_columns(
            overall_activation_rate=percent_sql("total_activated", "total_registered")
        ),
    )


def daily_trends(summary: DataFrame, days: int = TREND_DAYS) -> DataFrame:
    """Return the trend of active users, calls, cumulative revenue, ARPU and conversion rate."""
    columns = (
        "stat_date",
        "active_users AS dau",
        "total_calls",
        "total_revenue",
        "arpu",
        "conversion_rate",
    )
    return _get_latest_rows(summary.selectExpr(*columns), days)


def user_growth(summary: DataFrame, days: int = TREND_DAYS) -> DataFrame:
    """Return the trend of first-time callers, active users and paying users."""
    return _get_latest_rows(
        summary.select("stat_date", "new_users", "active_users", "paying_users"), days
    )


def retention_trends(funnel: DataFrame, days: int = TREND_DAYS) -> DataFrame:
    """Return the trend of 7-day retention, conversion and repurchase rates."""
    return _get_latest_rows(
        funnel.select(
            "stat_date", "retention_rate", "conversion_rate", "repurchase_rate"
        ),
        days,
    )


def get_recent_cohorts(conversion: DataFrame, days: int = TREND_DAYS) -> DataFrame:
    """Return the most recent first-call cohorts. Immature cohorts include only their top-ups to date."""
    return _get_latest_rows(conversion, days, "cohort_date")


def get_latest_funnel(funnel: DataFrame) -> DataFrame:
    """Return the funnel stages for the latest day, even though that day is incomplete."""
    return _get_latest_rows(funnel, 1).select(
        "registered_users",
        "active_users",
        "paying_users",
        "new_users",
        "activated_new_users",
        "activation_rate",
        "conversion_rate",
    )


def get_latest_repurchase(repurchase: DataFrame) -> DataFrame:
    """Return the latest stored repurchase analysis."""
    return _get_latest_rows(repurchase, 1)


def get_latest_activation(activation: DataFrame) -> DataFrame:
    """Return the latest stored activation analysis, with a fixed position for each call range."""
    ranked = activation.selectExpr(
        "*", "rank() OVER (ORDER BY stat_date DESC) AS recency"
    )
    position = F.array_position(F.lit(list(CALL_RANGES)), F.col("call_range")).cast(
        "int"
    )
    return (
        ranked.filter("recency = 1")
        .select(position.alias("position"), "*")
        .drop("stat_date", "recency")
    )


def user_segments(profiles: DataFrame) -> DataFrame:
    """Aggregate user count, lifetime calls and lifetime revenue by payment segment."""
    return profiles.groupBy("user_segment").agg(
        *named_columns(
            user_count="count(*)",
            total_calls="sum(total_call_count)",
            total_revenue=money_sum_sql("sum(total_topup_amount)"),
        )
    )


def model_usage(model_daily: DataFrame, top_n: int = RANKING_SIZE) -> DataFrame:
    """Return the top models by call count. ``total_users`` sums daily user counts, so it measures user-days."""
    models = model_daily.groupBy("model_name").agg(
        *named_columns(total_calls="sum(call_count)", total_users="sum(user_count)")
    )
    return _rank_top_n(models, top_n, "total_calls", "model_name")


def get_top_channels(attribution: DataFrame, top_n: int = RANKING_SIZE) -> DataFrame:
    """Return the top first-touch models by new users, with the unweighted mean of their daily conversion rates."""
    mean_rate = ratio("sum(CAST(conversion_rate AS decimal(5,2)))", "count(*)")
    return _rank_top_n(
        _aggregate_by_first_touch(attribution, avg_conversion_rate=mean_rate),
        top_n,
        "new_users",
        "channel",
    )


def compute_channel_totals(attribution: DataFrame) -> DataFrame:
    """Compute totals for every first-touch model, with a user-weighted conversion rate."""
    return _aggregate_by_first_touch(
        attribution,
        conversion_rate=percent_sql("sum(paying_user_count)", "sum(new_user_count)"),
        arppu=ratio("sum(total_revenue)", "sum(paying_user_count)"),
    )


def channel_details(attribution: DataFrame) -> DataFrame:
    """Return :func:`compute_channel_totals` ranked by new users."""
    return with_row_number(
        compute_channel_totals(attribution), [F.desc("new_users"), "channel"]
    )


def _aggregate_by_first_touch(attribution: DataFrame, **measures: str) -> DataFrame:
    return attribution.groupBy(*named_columns(channel="first_model")).agg(
        *named_columns(
            new_users="sum(new_user_count)",
            paying_users="sum(paying_user_count)",
            revenue=money_sum_sql("sum(total_revenue)"),
            **measures,
        )
    )


def _get_latest_rows(
    df: DataFrame, num_rows: int, date_column: str = "stat_date"
) -> DataFrame:
    return (
        df.orderBy(F.desc(date_column))
        .limit(num_rows)
        .sortWithinPartitions(date_column)
    )


def _rank_top_n(df: DataFrame, top_n: int, measure: str, tiebreaker: str) -> DataFrame:
    order = [F.desc(measure), tiebreaker]
    position = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(top_n).select(position.alias("position"), "*")


def _build_cards(days: DataFrame) -> DataFrame:
    recency = F.row_number().over(Window.orderBy(F.desc("stat_date")))
    label = F.get(F.lit(list(CARD_LABELS)), recency - 2)
    return (
        _get_latest_rows(days, len(CARD_LABELS) + 1)
        .select(label.alias("label"), "*")
        .filter("label IS NOT NULL")
    )
