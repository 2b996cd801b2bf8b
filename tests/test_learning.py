"""Evaluate the machine learning models on held-out outcomes."""

from datetime import date, datetime

import numpy as np
import pytest

from meterhouse import Landing, tables
from meterhouse.learning import anomalies, clusters, demand, propensity
from meterhouse.operators.detail import clean_logs, deduplicate_logs
from meterhouse.operators.users import aggregate_daily_activity
from meterhouse.queries import examples, learning
from tests.support import assert_matches_reference_sql, at, frame, collect_sorted

PREDICTION_TASKS = {
    "churn": (examples.churn_scores, propensity.CHURN, date(2025, 2, 13), 0.85),
    "conversion": (
        examples.conversion_scores,
        propensity.CONVERSION,
        date(2025, 1, 28),
        0.8,
    ),
}


@pytest.mark.parametrize("name", PREDICTION_TASKS)
def test_propensity_scores_meet_min_auc_without_data_leakage(spark, data_dir, name):
    query, task, cutoff, min_auc = PREDICTION_TASKS[name]
    scored_df = query(spark, data_dir)
    assert_matches_reference_sql(
        scored_df.drop(task.score), data_dir, f"learning/{name}_outcomes"
    )

    _, labels, scores = map(np.array, zip(*collect_sorted(scored_df)))
    auc = (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2
    assert auc >= min_auc and 0 <= scores.min() and scores.max() <= 1
    metrics = propensity.evaluate_scores(scored_df, task).first()
    assert (metrics.auc, metrics.brier_score) == pytest.approx(
        (auc, ((scores - labels) ** 2).mean())
    )

    history_df = clean_logs(Landing(spark, data_dir).read(tables.ODS_LOGS)).filter(
        f"log_date <= '{cutoff}'"
    )
    rescored_df = propensity.score_users(
        aggregate_daily_activity(deduplicate_logs(history_df)), task, cutoff
    )
    assert [row[-1] for row in collect_sorted(rescored_df)] == pytest.approx(
        scores, abs=2e-6
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_models_handle_insufficient_training_data(spark, request, folder):
    folder = request.getfixturevalue(folder)
    for query in (examples.churn_scores, examples.conversion_scores):
        assert all(
            0 <= score <= 1 for *_, score in collect_sorted(query(spark, folder))
        )
    assert all(
        0 <= calls < float("inf")
        for *_, calls in collect_sorted(examples.demand_forecast(spark, folder))
    )
    assert all(
        0 <= cluster_id < 4
        for *_, cluster_id in collect_sorted(learning.behavior_clusters(spark, folder))
    )
    assert learning.load_anomalies(spark, folder).isEmpty()


def test_clusters_are_compact_stable_and_ordered_by_call_count(spark, data_dir):
    clustered_df = learning.behavior_clusters(spark, data_dir)
    assert_matches_reference_sql(
        clustered_df.drop("cluster_id"), data_dir, "learning/behavior_counts"
    )

    rows = np.array(collect_sorted(clustered_df))
    features, cluster_ids = np.log1p(rows[:, 1:5]), rows[:, 5]
    features = (features - features.mean(0)) / features.std(0)
    centroids = np.array([features[cluster_ids == i].mean(0) for i in range(4)])
    assert (
        np.linalg.norm(features[:, None] - centroids, axis=2).argmin(1) == cluster_ids
    ).mean() >= 0.98
    assert ((features - centroids[cluster_ids]) ** 2).sum() <= 0.3 * (features**2).sum()
    assert np.all(np.diff([rows[cluster_ids == i, 1].mean() for i in range(4)]) > 0)


@pytest.mark.parametrize("calls", [[3], [0, 9], [0, 1000, 1001, 10**6]])
def test_few_distinct_feature_vectors_get_separate_clusters(spark, calls):
    users_df = spark.range(40).selectExpr(
        "id AS user_id",
        f"array({', '.join(map(str, calls))})[least(int(id), {len(calls) - 1})] AS call_count",
        *(f"3 AS {name}" for name in clusters.FEATURE_COLUMNS[1:]),
    )
    clusters_df = (
        clusters.cluster_by_behavior(users_df)
        .select("cluster_id", "call_count")
        .distinct()
    )
    assert collect_sorted(clusters_df) == list(enumerate(calls))


def test_forecast_beats_last_week_baseline_without_data_leakage(
    spark, data_dir, tmp_path
):
    forecast_df = examples.demand_forecast(spark, data_dir)
    assert_matches_reference_sql(
        forecast_df.drop("forecast_calls"), data_dir, "learning/actual_demand"
    )
    actual, last_week, predicted = np.array(
        [row[2:] for row in collect_sorted(forecast_df)]
    ).T
    assert np.abs(predicted - actual).sum() < 0.85 * np.abs(last_week - actual).sum()

    history_df = (
        Landing(spark, data_dir)
        .read(tables.ODS_LOGS)
        .filter(f"created_at < {at('2025-02-21 00:00')}")
    )
    history_df.write.parquet(f"{tmp_path}/ods_logs.parquet")
    assert [
        row[-1]
        for row in collect_sorted(examples.demand_forecast(spark, str(tmp_path)))
    ] == list(predicted)


def test_trend_is_robust_to_outage_and_recovery_spike():
    totals = {day: 1000 + 10 * day for day in range(-27, 1) if day != -3} | {-2: 2000}
    expected_trend = [1000 + 10 * day for day in range(1, 8)]
    assert demand.forecast_daily_totals(totals, trust=1) == pytest.approx(
        expected_trend
    )
    baseline_totals = {day: 1000 + 10 * day for day in range(-27, 1)}
    assert demand.forecast_daily_totals(totals) == pytest.approx(
        demand.forecast_daily_totals(baseline_totals), rel=0.01
    )


def test_only_injected_outages_are_flagged(spark):
    def time_range_sql(start, end):
        return f"(created_at >= {at(start)} AND created_at < {at(end)})"

    # Synthetic traffic: four weeks of steady growth, with nights at a fifth of the daytime rate.
    elapsed_sql = (
        "(sqrt(1 + 3 * pmod(xxhash64(id), 1000003) / 1000003) - 1) * 28 * 86400"
    )
    raw_logs_df = spark.range(90_000).selectExpr(
        "id",
        "1L AS user_id",
        f"{at('2025-01-01 00:00')} + bigint({elapsed_sql}) AS created_at",
        "if(id % 20 = 0, 1, 2) AS type",
    )
    raw_logs_df = raw_logs_df.filter(
        "pmod(created_at + 8 * 3600, 86400) >= 7 * 3600 OR pmod(hash(id), 5) = 0"
    )

    def collect_anomalies(df, content="'$2'"):
        df = df.selectExpr("*", f"{content} AS content")
        logs_df = clean_logs(
            df.unionByName(frame(spark, tables.ODS_LOGS, []), allowMissingColumns=True)
        )
        return collect_sorted(
            anomalies.detect_load_anomalies(logs_df), "metric", "start_time", "end_time"
        )

    assert collect_anomalies(raw_logs_df) == []
    calls_anomaly, revenue_anomaly = collect_anomalies(
        raw_logs_df.filter(
            f"type = 1 OR NOT {time_range_sql('2025-01-10 13:00', '2025-01-10 16:00')}"
        ),
        content=f"if({time_range_sql('2025-01-20 09:00', '2025-01-21 15:00')}, 'amount unreadable', '$2')",
    )
    assert calls_anomaly == (
        "calls",
        datetime(2025, 1, 10, 13),
        datetime(2025, 1, 10, 16),
    )
    assert revenue_anomaly == (
        "revenue",
        datetime(2025, 1, 20, 9),
        datetime(2025, 1, 21, 15),
    )
    long_outage_anomalies = collect_anomalies(
        raw_logs_df.filter(
            f"type = 1 OR NOT {time_range_sql('2025-01-10 00:00', '2025-01-20 00:00')}"
        )
    )
    assert long_outage_anomalies == [
        ("calls", datetime(2025, 1, 10), datetime(2025, 1, 20))
    ]


@pytest.mark.parametrize(("left", "observed"), [("false", 0), ("id % 10 = 0", 2880)])
def test_long_outage_end_and_volume_are_robust_to_outlier_timestamps(
    spark, left, observed
):
    # Synthetic traffic: one call per minute, plus one zero timestamp and one in milliseconds.
    traffic_df = spark.range(60 * 1440).selectExpr(
        "id", f"{at('2025-01-10 00:00')} + 60 * id AS created_at"
    )
    with_outage_df = traffic_df.filter(
        f"created_at < {at('2025-02-01 00:00')} OR created_at >= {at('2025-02-21 00:00')} OR {left}"
    )
    outliers_df = spark.range(2).selectExpr("-1 - id", "id * 1739980800000")
    calls_df = with_outage_df.union(outliers_df).selectExpr(
        "*", "1L AS user_id", "2 AS type"
    )
    logs_df = clean_logs(
        calls_df.unionByName(
            frame(spark, tables.ODS_LOGS, []), allowMissingColumns=True
        )
    )
    detected = collect_sorted(anomalies.detect_load_anomalies(logs_df).drop("score"))
    assert detected == [
        ("calls", datetime(2025, 2, 1), datetime(2025, 2, 21), 480, observed, 28_800)
    ]


def test_detects_known_data_gaps(spark, data_dir):
    detected = (
        learning.load_anomalies(spark, data_dir).filter("metric = 'calls'").collect()
    )
    known_gaps = [
        datetime(2024, 12, 2, 12),
        datetime(2025, 2, 5, 12),
        datetime(2025, 2, 18, 17),
    ]
    assert (
        sorted(
            gap
            for gap in known_gaps
            for row in detected
            if row.start_time <= gap < row.end_time
        )
        == known_gaps
    )
    assert len(detected) == len(known_gaps)


def test_detects_ongoing_sync_outage_given_current_time(spark, data_dir):
    now = datetime(2025, 2, 28, 14, 30)
    anomalies_df = learning.load_anomalies(spark, data_dir, until=now).filter(
        "metric = 'calls'"
    )
    assert collect_sorted(anomalies_df, "start_time", "end_time")[-1] == (
        datetime(2025, 2, 28, 2),
        datetime(2025, 2, 28, 14),
    )
