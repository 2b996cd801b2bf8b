"""Test that incremental aggregates and statements match a full rebuild, at a cost proportional to the changes."""

import random
from pathlib import Path

from meterhouse import Days, Warehouse, tables
from meterhouse.operators import skew
from meterhouse.operators.detail import clean_logs
from meterhouse.operators.keyed import filter_by_keys, prefilter_by_keys
from meterhouse.plans import aggregates, layers, statements, upkeep
from meterhouse.tables import DWD_LOGS, DWS_USER_STATEMENT, ODS_LOGS
from tests.support import (
    assert_matches_reference_sql,
    at,
    call,
    collect_tables,
    corrupt_data_files,
    day,
    frame,
    count_parquet_rows,
    collect_sorted,
    count_shuffled_rows,
    make_topup,
    write_landing,
)

AS_OF = day("2025-01-20")
USER_LEVEL_TABLES = (
    tables.DWS_CALL_TALLIES,
    tables.DWS_USER_ACTIVITY,
    tables.DWS_USER_HISTORY,
)
INTERMEDIATE_TABLES = (
    *USER_LEVEL_TABLES,
    tables.DWS_ROUTE_TOTALS,
    tables.DWS_DAILY_TOTALS,
)


def generate_random_logs(seed, log_ids):
    """Yield logs for a few users, dated 3 and 7 days apart to vary first-seen dates, retention and repeat purchases."""
    rng = random.Random(seed)
    for log_id in log_ids:
        user_id = rng.randrange(25)
        event_time = (
            f"2025-01-{rng.choice([1, 4, 8, 11, 15]):02} 10:00:0{rng.randrange(3)}"
        )
        usage = {
            "quota": rng.choice([None, None, 5, -2]),
            "model_name": rng.choice([None, "a", "b"]),
        }
        topup = make_topup(log_id, user_id, event_time, rng.choice([0, 7]))
        yield rng.choice(
            [call(log_id, user_id, event_time, channel=log_id % 2, **usage)] * 2
            + [topup]
        )
        yield from [call(-log_id, user_id, event_time, type=4)] * (log_id % 9 == 1)


def add(warehouse, logs):
    layers.add_to_detail(warehouse, frame(warehouse.spark, ODS_LOGS, logs))


def assert_matches_full_rebuild(warehouse, rebuild_dir):
    rebuilt = Warehouse(warehouse.spark, rebuild_dir)
    rebuilt.append(DWD_LOGS, warehouse.read(DWD_LOGS))
    aggregates.build_aggregates(rebuilt, as_of=AS_OF)
    assert collect_tables(
        warehouse, tables.AGGREGATE_LAYER + INTERMEDIATE_TABLES
    ) == collect_tables(rebuilt, tables.AGGREGATE_LAYER + INTERMEDIATE_TABLES)


def test_aggregates_match_full_rebuild_after_inserts_updates_and_deletes(
    spark, warehouse, tmp_path
):
    for seed in range(2):
        add(warehouse, generate_random_logs(seed, range(seed * 50, seed * 50 + 50)))
        aggregates.refresh_aggregates(
            warehouse, AS_OF, republished=Days.of([day("2025-01-15")]).listed
        )
    assert_matches_full_rebuild(warehouse, tmp_path / "grown")

    warehouse.replace(
        DWD_LOGS, warehouse.read(DWD_LOGS).limit(0), Days(end=day("2025-01-01"))
    )
    warehouse.delete(
        DWD_LOGS,
        warehouse.read(DWD_LOGS, Days.of([day("2025-01-08")])).filter("log_id % 2 = 0"),
    )
    add(
        warehouse,
        (log for log in generate_random_logs(3, range(200, 230)) if log["user_id"] < 8),
    )
    aggregates.refresh_aggregates(warehouse, AS_OF)
    assert_matches_full_rebuild(warehouse, tmp_path / "shrunk")

    warehouse.upsert(
        DWD_LOGS,
        clean_logs(frame(spark, ODS_LOGS, generate_random_logs(4, range(0, 100, 9)))),
    )
    warehouse.delete(
        DWD_LOGS,
        warehouse.read(DWD_LOGS).filter("user_id < 5 OR log_date = '2025-01-11'"),
    )
    add(warehouse, generate_random_logs(5, range(300, 303)))
    upkeep.compact(warehouse)
    aggregates.refresh_aggregates(warehouse, AS_OF)
    assert_matches_full_rebuild(warehouse, tmp_path / "moved")


def test_late_arriving_log_updates_only_one_user_day(warehouse):
    add(
        warehouse,
        [
            call(i, i % 100, f"2025-01-0{1 + i // 100} 10:00")
            for i in range(900)
            if i != 7
        ],
    )
    aggregates.take_in_changes(warehouse)
    corrupt_data_files(warehouse, DWD_LOGS)
    for table in (
        tables.DWS_CALL_TALLIES,
        tables.DWS_USER_ACTIVITY,
        tables.DWS_USER_DAILY,
    ):
        corrupt_data_files(warehouse, table, *(f"2025-01-0{i}" for i in range(2, 10)))
    existing_paths = set(Path(warehouse.root).rglob("*"))

    add(warehouse, [call(1000, 7, "2025-01-01 10:00")])
    aggregates.take_in_changes(warehouse)
    for table in (*USER_LEVEL_TABLES, tables.DWS_USER_DAILY):
        assert (
            count_parquet_rows(
                set(Path(warehouse.path(table)).rglob("*")) - existing_paths
            )
            == 1
        )
    totals = collect_sorted(
        warehouse.read(tables.DWS_DAILY_TOTALS),
        "stat_date",
        "signups",
        "retained_7d_users",
    )
    assert [row[1:] for row in totals] == [(100, 0), *[(0, 0)] * 6, (0, 100), (0, 100)]


def test_users_are_counted_once_per_model_and_channel_across_loads(warehouse, tmp_path):
    def make_call(log_id, user_id, model, channel, channel_name=None, **fields):
        return call(
            log_id,
            user_id,
            model_name=model,
            channel=channel,
            channel_name=channel_name,
            **fields,
        )

    loads = [
        [
            make_call(1, 1, "a", 1, "east"),
            make_call(2, 2, None, 1),
            make_call(3, 3, None, None),
        ],
        [
            make_call(4, 1, "a", 2, quota=5),
            make_call(5, 1, "", 1, "west", use_time=3),
            make_call(6, 2, "a", None),
        ],
        [
            make_call(7, 1, "a", 1, "north"),
            make_call(8, 3, "", 0),
            make_call(9, 1, "a", 1, when="2025-01-02"),
        ],
    ]
    for load in loads:
        add(warehouse, load)
        aggregates.take_in_changes(warehouse)
    landing_dir = write_landing(tmp_path, ods_logs=sum(loads, []))
    assert_matches_reference_sql(
        warehouse.read(tables.DWS_MODEL_DAILY), landing_dir, "aggregates/model_daily"
    )
    assert_matches_reference_sql(
        warehouse.read(tables.DWS_CHANNEL_DAILY),
        landing_dir,
        "aggregates/channel_daily",
    )


def test_incremental_shuffle_size_is_independent_of_users_per_day(spark, tmp_path):
    def measure_shuffle(user_count):
        warehouse = Warehouse(spark, tmp_path / str(user_count))
        add(
            warehouse,
            [call(i, i, model_name="m", channel=1) for i in range(user_count)],
        )
        aggregates.refresh_aggregates(warehouse, AS_OF)
        add(warehouse, [call(-i, i, model_name="m", channel=2) for i in range(1, 51)])
        return count_shuffled_rows(
            spark, lambda: aggregates.refresh_aggregates(warehouse, AS_OF)
        )

    assert 50 < measure_shuffle(100) == measure_shuffle(20_000)


def test_prefilter_prunes_unchanged_keys_before_shuffle(spark, capsys):
    df = spark.range(200_000)
    keys_df = spark.range(0, 400_000, 100)
    prefiltered_df = prefilter_by_keys(df, keys_df, ["id"])
    prefiltered_df.explain()
    assert "Exchange" not in capsys.readouterr().out.partition("BroadcastExchange")[0]
    assert (
        2000
        == filter_by_keys(df, keys_df, ["id"]).count()
        <= prefiltered_df.count()
        < 2100
    )


def test_statements_reflect_late_and_deleted_logs_with_skewed_user(
    warehouse, tmp_path_factory, monkeypatch
):
    def update_and_count_written_rows(logs):
        existing_paths = set(Path(warehouse.path(DWS_USER_STATEMENT)).rglob("*"))
        statements.update_statements(warehouse)
        landing_dir = write_landing(tmp_path_factory.mktemp("logs"), ods_logs=logs)
        assert_matches_reference_sql(
            warehouse.read(DWS_USER_STATEMENT), landing_dir, "builds/user_statements"
        )
        return count_parquet_rows(
            set(Path(warehouse.path(DWS_USER_STATEMENT)).rglob("*")) - existing_paths
        )

    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)
    logs = [
        *generate_random_logs(1, range(80)),
        *(log | {"user_id": 99} for log in generate_random_logs(2, range(100, 180))),
    ]
    add(warehouse, logs)
    assert update_and_count_written_rows(logs) == len(logs)

    late_logs = [
        call(500, 99, "2025-01-08 10:00:01", quota=3),
        make_topup(501, 3, "2025-01-19", 2.5),
        call(502, 77),
    ]
    add(warehouse, late_logs)
    renumbered_count = sum(
        log["user_id"] == 99 and log["created_at"] >= late_logs[0]["created_at"]
        for log in logs
    )
    assert update_and_count_written_rows(logs + late_logs) == renumbered_count + 3

    warehouse.delete(
        DWD_LOGS,
        warehouse.read(DWD_LOGS, Days(day("2025-01-10"))).filter("log_id >= 150"),
    )
    remaining_logs = [
        log
        for log in logs + late_logs
        if log["id"] < 150 or log["created_at"] < at("2025-01-10")
    ]
    assert update_and_count_written_rows(remaining_logs) == sum(
        log["created_at"] >= at("2025-01-10") for log in logs + late_logs
    )
