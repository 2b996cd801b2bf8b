"""Scalability tests: key salting, range-partitioned windows and scan pruning."""

import random
import re
from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterhouse import Days, tables
from meterhouse.analysis import referrals
from meterhouse.operators import layout, skew, users
from meterhouse.operators import quality as checks
from meterhouse.operators.detail import clean_logs
from meterhouse.operators.keyed import count_distinct_ids
from meterhouse.operators.ordered import with_preceding_aggregates
from meterhouse.queries import aggregates, analysis, dashboard, detail, quality, raw
from tests.support import make_account, at, call, list_data_files, frame, collect_sorted


@pytest.fixture
def tiny_tasks(monkeypatch):
    """Lower the per-task row limit so that small tables trigger salting."""
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 5)


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def uncoalesced(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("copies", [2, 500])
def test_large_partition_is_split_into_files_and_heavy_duplicates_are_removed_first(
    spark, warehouse, monkeypatch, copies
):
    monkeypatch.setattr(layout, "ROWS_PER_FILE", 20)
    monkeypatch.setattr(layout, "BLOCK_BITS", 2)
    logs = [
        call(log_id, synced="2025-01-10" if log_id < 200 else "2025-01-11")
        for log_id in range(210)
    ]
    logs_df = frame(spark, tables.ODS_LOGS, logs + logs[:1] * copies)
    assert layout.measure_load(tables.ODS_LOGS, logs_df).is_flooded == (copies == 500)

    warehouse.insert_missing(tables.ODS_LOGS, logs_df)
    assert collect_sorted(warehouse.read(tables.ODS_LOGS), "id") == [
        (log_id,) for log_id in range(210)
    ]
    file_counts = Counter(
        name.partition("/")[0] for name in list_data_files(warehouse, tables.ODS_LOGS)
    )
    assert (
        file_counts["sync_date=2025-01-10"] > 2
        and file_counts["sync_date=2025-01-11"] == 1
    )


def test_salted_join_spreads_skewed_key_across_partitions(
    spark, tiny_tasks, uncoalesced
):
    df = spark.range(600).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    skewed_keys_df = skew.find_skewed_keys(df, "key")
    lookup_df = spark.range(500).selectExpr("id AS key", "-id AS value").hint("merge")
    joined_df = skew.salted_join(
        df, lookup_df, ["key"], "left", heavy=skewed_keys_df, spread_by="id"
    )
    assert collect_sorted(skewed_keys_df) == [(0, 40)]
    assert (
        joined_df.filter("key = 0").select(F.spark_partition_id()).distinct().count()
        > 2
    )
    assert collect_sorted(joined_df) == collect_sorted(
        df.join(lookup_df, "key", "left")
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_all_skewed_keys_are_salted_regardless_of_broadcast_limit(
    spark, tiny_tasks, uncoalesced, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    df = spark.range(300 * 100).selectExpr("id", "id % 300 AS key")
    lookup_df = spark.range(300).selectExpr("id AS key", "-id AS value").hint("merge")
    joined_df = skew.salted_join(
        df,
        lookup_df,
        ["key"],
        "inner",
        heavy=skew.find_skewed_keys(df, "key"),
        spread_by="id",
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        partition_assignments = collect_sorted(
            joined_df.select("id", "key", "value", F.spark_partition_id())
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert [row[:3] for row in partition_assignments] == [
        (i, i % 300, -(i % 300)) for i in range(300 * 100)
    ]
    assert (
        min(
            Counter(
                key for key, _ in {(row[1], row[3]) for row in partition_assignments}
            ).values()
        )
        > 2
    )


def test_running_totals_span_range_partitions_and_reset_per_group(spark):
    df = spark.range(300).selectExpr(
        "if(id < 250, 'big', 'small') AS kind", "id", "id % 7 - 3 AS amount"
    )
    result_df = with_preceding_aggregates(
        df,
        [F.desc("id")],
        within=["kind"],
        sums={"sum": "amount"},
        maxima={"top": "amount"},
    )
    for kind, ids in {"big": range(249, -1, -1), "small": range(299, 249, -1)}.items():
        amounts = [i % 7 - 3 for i in ids]
        expected = zip(
            ids,
            [0, *accumulate(amounts)],
            [None, *accumulate(amounts, max)],
            [sum(amounts)] * len(ids),
        )
        group_df = result_df.filter(f"kind = '{kind}'")
        assert collect_sorted(
            group_df, "id", "sum_before", "top_before", "sum_total"
        ) == sorted(expected)


def test_id_bitmaps_are_exact_across_word_boundaries_signs_and_large_gaps(spark):
    ids = sorted(
        {-(2**61), -65, -64, -1, 0, 62, *range(63, 260), 319, 321, 2**61, 2**63 - 1}
    )
    df = spark.createDataFrame(pa.table({"id": ids * 3}))
    assert count_distinct_ids(df).first().id_count == len(ids)
    expected = [
        (low + 1, high - 1, high - low - 1)
        for low, high in zip(ids, ids[1:])
        if high > low + 1
    ]
    assert collect_sorted(checks.id_gaps(df)) == expected


def test_referrals_match_naive_traversal_on_long_chains_cycles_and_star_graph(
    spark, tiny_tasks
):
    rng = random.Random(3)
    inviters = {user: user - 1 for user in range(1, 70)}
    inviters |= {user: user + 1 for user in range(100, 123)} | {
        123: 110,
        130: 131,
        131: 130,
        132: 132,
    }
    inviters |= {140: 141, 141: 142, 142: 143, 143: 140, 90: 142}
    inviters |= dict.fromkeys(range(200, 260), 5) | {
        user: rng.randrange(100, 345) for user in range(300, 340)
    }
    revenue_by_user = {
        user: Decimal(rng.choice([0, 0, 3, 250])) / 100 for user in inviters
    }

    def trace_ancestors(user):
        path = [user]
        while (inviter := inviters[path[-1]]) in inviters and inviter not in path:
            path.append(inviter)
        return path, inviter in path[:-1]

    expected_roots, expected_downlines = [], []
    for user in sorted(inviters):
        path, has_cycle = trace_ancestors(user)
        expected_roots.append(
            (user, None, None, True)
            if has_cycle
            else (user, path[-1], len(path) - 1, False)
        )
        if descendants := [
            other for other in inviters if user in trace_ancestors(other)[0][1:]
        ]:
            amounts = [revenue_by_user[descendant] for descendant in descendants]
            direct_count = sum(
                inviters[descendant] == user for descendant in descendants
            )
            expected_downlines.append(
                (
                    user,
                    direct_count,
                    len(descendants),
                    sum(map(bool, amounts)),
                    sum(amounts),
                )
            )

    snapshot_df = frame(
        spark,
        tables.ODS_USERS,
        [make_account(user, inviter_id=inviter) for user, inviter in inviters.items()],
    )
    edges_df = referrals.get_referral_edges(snapshot_df)
    revenue_df = spark.createDataFrame(
        pa.table(
            {
                "user_id": list(revenue_by_user),
                "revenue": list(revenue_by_user.values()),
            }
        )
    )
    assert collect_sorted(referrals.find_referral_roots(edges_df)) == expected_roots
    assert (
        collect_sorted(referrals.aggregate_downlines(edges_df, revenue_df))
        == expected_downlines
    )


@pytest.mark.parametrize(
    ("query", "columns", "pushed"),
    [
        (
            dashboard.model_usage,
            {"id", "user_id", "created_at", "type", "model_name"},
            "EqualTo(type,2)",
        ),
        (
            dashboard.retention_trends,
            {"id", "user_id", "created_at", "type"},
            "EqualTo(type,1)",
        ),
        (
            dashboard.user_segments,
            {"id", "user_id", "created_at", "type", "content"},
            "IsNotNull(user_id)",
        ),
        (analysis.active_users, {"user_id", "created_at", "type"}, "EqualTo(type,2)"),
        (detail.topup_amounts, {"id", "user_id", "type", "content"}, "EqualTo(type,1)"),
        (quality.type_distribution, {"id", "type"}, ""),
    ],
)
def test_queries_prune_columns_push_down_filters_and_avoid_python_udfs(
    spark, data_dir, capsys, query, columns, pushed
):
    plan = get_query_plan(query(spark, data_dir), capsys)
    assert (
        set(
            re.findall(
                r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan))
            )
        )
        == columns
    )
    assert pushed in plan
    assert not re.search("Cartesian|NestedLoop|Python", plan)


@pytest.mark.parametrize(
    "query", [detail.billing_details, analysis.cache_billing, raw.fetched_logs]
)
def test_json_text_is_parsed_once(spark, data_dir, capsys, query):
    assert get_query_plan(query(spark, data_dir), capsys).count('"complete":true') == 1


@pytest.mark.parametrize(
    "query", [aggregates.user_daily, aggregates.model_daily, aggregates.channel_daily]
)
def test_date_range_is_pushed_down_to_raw_log_scan(
    spark, data_dir, warehouse, capsys, monkeypatch, query
):
    plans = []
    monkeypatch.setattr(
        warehouse,
        "replace",
        lambda table, df, days: plans.append(get_query_plan(df, capsys)),
    )
    query(spark, data_dir, Days(date(2025, 2, 10), date(2025, 2, 10)), warehouse)
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", plans[0])
    assert f"GreaterThanOrEqual(created_at,{at('2025-02-09 08:00')})" in pushed_filters
    assert f"LessThan(created_at,{at('2025-02-12 08:00')})" in pushed_filters
    assert "Window" not in plans[0]


def test_first_calls_are_found_without_sorting_the_logs(spark, capsys):
    logs = [
        call(log_id, model_name=name)
        for log_id, name in [(2**63 - 1, "a"), (-(2**63), "b"), (3, "b")]
    ]
    logs = clean_logs(
        frame(
            spark,
            tables.ODS_LOGS,
            [*logs, call(-9, when="2025-01-10 12:00:01", model_name="b")],
        )
    )
    activity_df = users.aggregate_full_activity(logs, "stat_date", "user_id")
    assert (
        re.search(r"\(\d+\) (\w+Aggregate)", get_query_plan(activity_df, capsys))[1]
        == "HashAggregate"
    )
    assert collect_sorted(activity_df) == collect_sorted(
        users.aggregate_daily_activity(logs)
    )
