"""Check that aggregations pre-aggregate rows before shuffling."""

from meterhouse.operators import routes, usage, users
from meterhouse.operators.detail import clean_logs
from meterhouse.scratch import stage
from meterhouse.tables import ODS_LOGS
from tests.support import call, frame, collect_sorted, count_shuffled_rows, make_topup


def test_each_task_shuffles_one_activity_row_per_user_day_with_many_routes(
    spark, monkeypatch
):
    model_names = [None, "", "it's", "墨\\", "m"]
    logs = [
        call(-i, i % 6, model_name=model_names[i % 5], channel=i % 7 or None)
        for i in range(212)
    ]
    logs = clean_logs(
        frame(spark, ODS_LOGS, [*logs, make_topup(1, 9, "2025-01-10", 5)])
    ).coalesce(2)
    activity_df = users.aggregate_full_activity(
        logs, "stat_date", "user_id", models=users.build_model_array_expr(logs)
    )
    assert 0 < count_shuffled_rows(spark, activity_df.collect) <= 2 * 7
    assert collect_sorted(activity_df) == collect_sorted(
        users.aggregate_daily_activity(logs)
    )

    monkeypatch.setattr(users, "LISTED_MODELS", 3)
    assert users.build_model_array_expr(logs) is None
    assert collect_sorted(
        users.aggregate_full_activity(logs, "stat_date", "user_id")
    ) == collect_sorted(activity_df)


def test_route_user_count_avoids_shuffling_one_row_per_user(spark):
    logs = [
        call(i, i, model_name="m", channel=1, channel_name=f"c{i % 2}")
        for i in range(-640, 640)
    ]
    logs.append(call(1000, 0, model_name="m", channel=1, channel_name="renamed"))
    call_stats_df = stage(
        usage.aggregate_calls(clean_logs(frame(spark, ODS_LOGS, logs))).repartition(2)
    )
    subtotals_df = routes.compute_route_subtotals(
        call_stats_df, counted=call_stats_df.filter("user_id IN (-1, 63, 64)")
    )
    assert count_shuffled_rows(spark, subtotals_df.collect) < 200
    actual = collect_sorted(
        subtotals_df, "model_name", "channel_id", "channel_name", "calls", "user_count"
    )
    assert actual == [(None, 1, "renamed", 1281, 1277), ("m", None, None, 1281, 1277)]
