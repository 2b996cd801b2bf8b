"""Forecast each model's daily calls for upstream capacity planning.

A single model's daily calls are too noisy to estimate a trend or weekly seasonality. Both are
estimated from the total across all models, and that forecast is allocated by each model's recent share.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from itertools import combinations
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.expressions import named_columns
from meterhouse.scratch import stage

HISTORY_DAYS = 28
DAYS_PER_WEEK = 7

# Exponential decay of a day's weight in a model's share, with a half-life of one week.
DAILY_DECAY = 0.5 ** (1 / DAYS_PER_WEEK)

# Four weeks is a small sample, so the trend and weekday effects are shrunk by this factor.
TREND_WEIGHT = 0.5


def forecast_week(model_calls: DataFrame, cutoff: date) -> DataFrame:
    """Forecast the seven days after ``cutoff`` for every model called in the four weeks up to it.

    ``model_calls`` has a ``call_count`` per ``stat_date`` and ``model_name``. The result also includes
    the actual calls, where known, and a seasonal naive forecast (the same day of the previous week).
    """
    calls_by_offset = model_calls.selectExpr(
        "model_name", "call_count", f"datediff(stat_date, DATE '{cutoff}') AS day"
    )
    daily_calls = stage(
        calls_by_offset.filter(f"day > {-HISTORY_DAYS} AND day <= {DAYS_PER_WEEK}")
    )
    totals = dict(
        daily_calls.filter("day <= 0").groupBy("day").sum("call_count").collect()
    )
    weighted_total = sum(
        DAILY_DECAY**-day * calls for day, calls in sorted(totals.items())
    )
    scale_factors = (
        [total / weighted_total for total in forecast_daily_totals(totals)]
        if totals
        else [0.0]
    )

    model_stats = daily_calls.groupBy("model_name").agg(
        *named_columns(
            weighted_calls=f"sum(CAST(pow({DAILY_DECAY}, -day) * call_count AS decimal(28,9))) FILTER (WHERE day <= 0)",
            calls="map_from_entries(collect_list(struct(day, call_count)))",
        )
    )
    forecast_steps = model_stats.select(
        "*", F.posexplode(F.lit(scale_factors)).alias("step", "factor")
    )
    return forecast_steps.filter("weighted_calls > 0").select(
        "model_name",
        *named_columns(
            stat_date=f"date_add(DATE '{cutoff}', step + 1)",
            actual_calls="coalesce(calls[step + 1], 0)",
            last_week_calls=f"coalesce(calls[step + 1 - {DAYS_PER_WEEK}], 0)",
            forecast_calls="weighted_calls * factor",
        ),
    )


def forecast_daily_totals(
    totals: Mapping[int, int], trust: float = TREND_WEIGHT
) -> list[float]:
    """Forecast days 1 to 7 from daily totals keyed by day offset, where 0 is the cutoff.

    The trend is a Theil-Sen estimate, and the recent level and weekday effects are medians, so all
    are robust to an outage and the catch-up spike after it. Days with no calls must be omitted.
    """
    days = sorted(totals)
    slopes = [
        (totals[later_day] - totals[day]) / (later_day - day)
        for day, later_day in combinations(days, 2)
    ]
    slope = median(slopes) if len(days) >= DAYS_PER_WEEK else 0.0
    detrended = {day: totals[day] - slope * day for day in days}
    baseline = median(detrended.values())
    level = median(
        totals[day] - trust * slope * day for day in days[-2 * DAYS_PER_WEEK :]
    )

    def forecast(day: int) -> float:
        weekday_effect = (
            median(
                [
                    detrended[past_day]
                    for past_day in days
                    if (day - past_day) % DAYS_PER_WEEK == 0
                ]
                or [baseline]
            )
            - baseline
        )
        return max(0.0, level + trust * (slope * day + weekday_effect))

    return [forecast(day) for day in range(1, DAYS_PER_WEEK + 1)]
