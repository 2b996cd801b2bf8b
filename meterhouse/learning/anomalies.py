"""Detect hourly intervals in which logs appear to be missing.

An hour's expected count is the daily baseline times the typical share for that hour of the day.
The baseline is the median of the surrounding healthy days, which tracks growth, or the median of
the last seven healthy days if higher. Days far below it are marked unhealthy, so the baseline stays
stable through an outage of any length. The first day has no baseline and is not evaluated.

A broken sync appears as consecutive hours far below the expected count. A single low-traffic hour
at night is not significant, so each run of consecutive low hours is scored as a whole.
"""

from __future__ import annotations

import json
import math
from collections import deque
from datetime import datetime, timedelta
from statistics import median
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.expressions import named_columns
from meterhouse.functions.times import EPOCH
from meterhouse.scratch import stage
from meterhouse.vocabulary import CALL

METRICS = ("calls", "revenue")
NEIGHBOUR_DAYS = 7

# An hour is low when it has at most this fraction of its expected count.
LOW_SHARE = 0.25

# Days at or below this fraction of the baseline are excluded from it, unless the drop is not significant.
UNHEALTHY_SHARE = 0.5

# The score is a log-likelihood ratio: about 1 in 8,000 intervals reaches 9 by chance.
ANOMALY_SCORE_THRESHOLD = 9.0


class _DaySpan(NamedTuple):
    """A single day with logs, or a gap of ``days`` empty days between two days with logs."""

    day: int
    days: int
    events: int


def detect_load_anomalies(logs: DataFrame, until: datetime | None = None) -> DataFrame:
    """Return one row per anomalous interval and ``metric`` (calls or revenue); ``end_time`` is exclusive.

    ``observed`` and ``expected`` are call counts or monetary amounts. Revenue is scored on the
    number of paid top-ups, because individual amounts vary too much; this also catches top-ups
    whose amount can no longer be parsed from their text.

    ``until`` is the local time up to which logs should have arrived. If omitted, the check ends at
    the latest log that is not future-dated, and cannot detect an ongoing sync outage.
    """
    is_low = f"events <= {LOW_SHARE} * normal"
    interval_id = (
        f"count_if(({is_low}) IS NOT TRUE) OVER (PARTITION BY metric ORDER BY hour)"
    )
    low_hours = (
        _with_expected_events(_build_hourly_timeline(logs, until))
        .select("*", *named_columns(stretch=interval_id))
        .filter(is_low)
    )
    log_likelihood_ratio = "sum(normal - events) + coalesce(sum(events) * ln(try_divide(sum(events), sum(normal))), 0)"
    intervals = low_hours.groupBy("metric", "stretch").agg(
        *named_columns(
            start_time=f"{EPOCH} + CAST(min(hour) AS interval hour)",
            end_time=f"{EPOCH} + CAST(max(hour + length) AS interval hour)",
            hours="int(sum(length))",
            observed="round(sum(value), 2)",
            expected="round(sum(normal * value_per_event), 2)",
            score=f"round(({log_likelihood_ratio}) / max(burstiness), 2)",
        )
    )
    return intervals.filter(f"score >= {ANOMALY_SCORE_THRESHOLD}").drop("stretch")


def _build_hourly_timeline(logs: DataFrame, until: datetime | None) -> DataFrame:
    """Return the event count, value and daily baseline per metric and local ``hour`` since 1970.

    A gap of whole days is collapsed into one row with its ``length`` in hours. Only the first
    aggregation scans the logs; the baselines are computed from daily totals.
    """
    end_hour = (
        (until or datetime.now() + timedelta(days=2)) - datetime(1970, 1, 1)
    ) // timedelta(hours=1)
    hourly_totals = logs.groupBy(
        *named_columns(hour="unix_date(log_date) * 24L + log_hour")
    ).agg(
        *named_columns(
            calls=f"count_if(log_type = {CALL})",
            payments="count_if(topup_amount > 0)",
            revenue="sum(topup_amount)",
        )
    )
    unpivot_expr = "stack(2, 'calls', calls, double(calls), 'revenue', payments, double(revenue)) AS (metric, events, value)"
    hourly_metrics = stage(
        hourly_totals.filter(f"hour < {end_hour}").selectExpr("hour", unpivot_expr)
    )
    daily_totals = hourly_metrics.groupBy(
        "metric", *named_columns(day="floor(hour / 24)")
    ).agg(
        *named_columns(
            events="sum(events)", first_hour="min(hour)", last_hour="max(hour)"
        )
    )
    daily_totals = daily_totals.collect()
    first_hour = min((row.first_hour for row in daily_totals), default=end_hour - 1)
    last_hour = (
        end_hour - 1
        if until
        else max((row.last_hour for row in daily_totals), default=first_hour)
    )

    baselines = [
        {"metric": metric, **baseline}
        for metric in METRICS
        for baseline in _estimate_daily_baselines(
            {last_hour // 24: 0}
            | {row.day: row.events for row in daily_totals if row.metric == metric}
        )
    ]
    schema = "array<struct<metric: string, day: long, days: long, level: double, healthy: boolean>>"
    spans = logs.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(json.dumps(baselines)), schema))
    )
    hours_expr = f"sequence(greatest(day * 24, {first_hour}), least(day * 24 + if(days = 1, 23, 0), {last_hour}))"
    hour_grid = spans.selectExpr(
        "*", f"explode({hours_expr}) AS hour", "if(days = 1, 1, days * 24) AS length"
    )
    return hour_grid.join(hourly_metrics, ["metric", "hour"], "left").fillna(
        0, ["events", "value"]
    )


def _estimate_daily_baselines(events_per_day: dict[int, int]) -> list[dict]:
    """Return each span's baseline daily event count and whether the span is healthy."""
    spans: list[_DaySpan] = []
    for day, events in sorted(events_per_day.items()):
        if spans and (gap_days := day - spans[-1].day - 1):
            spans.append(_DaySpan(day - gap_days, gap_days, 0))
        spans.append(_DaySpan(day, 1, events))
    healthy_days, trailing_medians = _find_healthy_days(spans)

    def estimate_baseline(span: _DaySpan) -> float | None:
        window = range(span.day - NEIGHBOUR_DAYS, span.day + NEIGHBOUR_DAYS + 1)
        window_counts = [healthy_days[day] for day in window if day in healthy_days]
        return (
            None
            if span is spans[0]
            else max(trailing_medians[span], median(window_counts or [0]))
        )

    return [
        {
            **span._asdict(),
            "level": estimate_baseline(span),
            "healthy": span.day in healthy_days,
        }
        for span in spans
    ]


def _find_healthy_days(
    spans: list[_DaySpan],
) -> tuple[dict[int, int], dict[_DaySpan, float]]:
    """Return event counts by healthy day, and each span's median over the previous seven healthy days (0 if fewer)."""
    healthy_days: dict[int, int] = {}
    trailing_medians: dict[_DaySpan, float] = {}
    recent_counts: deque[int] = deque(maxlen=NEIGHBOUR_DAYS)
    low_spans: list[_DaySpan] = []
    for span in spans:
        trailing_medians[span] = (
            median(recent_counts) if len(recent_counts) == NEIGHBOUR_DAYS else 0
        )
        if (
            trailing_medians[span]
            and span.events <= UNHEALTHY_SHARE * trailing_medians[span]
        ):
            low_spans.append(span)
            continue
        observed = sum(low.events for low in low_spans)
        expected = trailing_medians[span] * sum(low.days for low in low_spans)
        is_noise = (
            expected
            - observed
            + (observed * math.log(observed / expected) if observed else 0)
            < ANOMALY_SCORE_THRESHOLD
        )
        for healthy_span in [*low_spans, span] if is_noise else [span]:
            days = range(healthy_span.day, healthy_span.day + healthy_span.days)
            recent_counts.extend([healthy_span.events] * len(days[:NEIGHBOUR_DAYS]))
            # Store only the ends of a long gap; its middle is outside every other span's window.
            healthy_days |= dict.fromkeys(
                [*days[: NEIGHBOUR_DAYS + 1], *days[-NEIGHBOUR_DAYS:]],
                healthy_span.events,
            )
        low_spans = []
    return healthy_days, trailing_medians


def _with_expected_events(timeline: DataFrame) -> DataFrame:
    """Add each row's expected event count (``normal``), and each metric's ``value_per_event`` and ``burstiness``.

    Calls arrive in sessions, so their counts are overdispersed relative to independent events.
    ``burstiness`` is the median dispersion on healthy days, and scales down the anomaly score.
    """
    metric_window = "OVER (PARTITION BY metric)"
    day_window = "OVER (PARTITION BY metric, day)"
    hourly_share = f"try_divide(sum(events) OVER (PARTITION BY metric, pmod(hour, 24)), sum(events) {metric_window})"
    value_per_event = (
        f"try_divide(sum(value) {metric_window}, sum(events) {metric_window})"
    )
    return (
        timeline.select(
            "*",
            *named_columns(
                normal=f"level * if(days = 1, {hourly_share}, days)",
                value_per_event=value_per_event,
            ),
        )
        .selectExpr(
            "*",
            f"try_divide(sum(pow(events - normal, 2)) {day_window}, sum(normal) {day_window}) AS scatter",
        )
        .selectExpr(
            "*",
            f"greatest(1, percentile(if(healthy, scatter, NULL), 0.5) {metric_window}) AS burstiness",
        )
    )
