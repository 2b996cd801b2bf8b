"""Test that approximate metrics stay within their stated error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from meterhouse.analysis import estimates
from meterhouse.queries import analysis
from meterhouse.queries.definitions import load_definition
from tests.support import connect_duckdb, collect_sorted

DATA_DIR_FIXTURES = ["data_dir", "awkward_dir", "empty_dir"]


def calls(input_dir, columns):
    return (
        connect_duckdb(input_dir)
        .execute(f"SELECT {columns} FROM ({load_definition('shared/calls')})")
        .fetchall()
    )


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_active_users_are_within_five_percent(spark, request, folder):
    folder = request.getfixturevalue(folder)
    user_days = set(calls(folder, "day, user_id"))
    estimated = collect_sorted(analysis.active_users(spark, folder))
    assert [row[0] for row in estimated] == sorted({day for day, _ in user_days})
    for window_end, *approx_counts in estimated:
        assert approx_counts == sorted(approx_counts)
        for window_days, approx_count in zip((1, 7, 30), approx_counts):
            exact_count = len(
                {
                    user
                    for day, user in user_days
                    if window_end - timedelta(days=window_days) < day <= window_end
                }
            )
            assert abs(approx_count - exact_count) <= max(2, 0.05 * exact_count)


def test_active_users_stay_accurate_with_saturated_sketches(spark):
    logs_df = spark.range(1_200_000).selectExpr(
        "2 AS log_type",
        "id % 900000 AS user_id",
        "date_add(DATE '2025-01-01', int(id div 400000) * 5) AS log_date",
    )
    *_, (_, dau, wau, mau) = collect_sorted(estimates.active_users(logs_df))
    assert (dau, wau, mau) == pytest.approx((400_000, 800_000, 900_000), rel=0.03)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_latency_percentile_rank_error_is_within_half_a_percent(spark, request, folder):
    folder = request.getfixturevalue(folder)
    latencies_by_route = defaultdict(list)
    for *key, seconds in (
        row for row in calls(folder, "model_name, channel, use_time") if None not in row
    ):
        latencies_by_route[tuple(key)].append(seconds)
    estimated = collect_sorted(analysis.latency_percentiles(spark, folder))
    assert [row[:2] for row in estimated] == sorted(latencies_by_route)
    for model, channel, count, *quantiles, max_latency in estimated:
        latencies = latencies_by_route[model, channel]
        assert (count, max_latency) == (len(latencies), max(latencies))
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            assert value in latencies
            assert (
                sum(latency <= value for latency in latencies)
                >= (probability - 0.005) * count
            )
            assert (
                sum(latency < value for latency in latencies)
                <= (probability + 0.005) * count
            )


def test_heavy_users_are_exact_even_when_counters_collide(spark, data_dir, monkeypatch):
    monkeypatch.setattr(estimates, "HEAVY_COUNTERS", 7)
    call_counts = Counter(
        pair for pair in calls(data_dir, "user_id, model_name") if None not in pair
    )
    expected = sorted(
        (*pair, count, call_counts.total())
        for pair, count in call_counts.items()
        if count * 1000 >= call_counts.total()
    )
    assert collect_sorted(analysis.heavy_users(spark, data_dir)) == expected
