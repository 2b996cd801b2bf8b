"""Tests for end-to-end runs and repairs: parity with the reference SQL, idempotency and failure recovery."""

import json
import shutil
from datetime import date
from pathlib import Path

import pytest

from meterhouse import Days, Landing, Warehouse, tables
from meterhouse.operators import dashboard
from meterhouse.plans import ingest, layers, repair, reports, runs
from meterhouse.plans.bookkeeping import book_new_loads
from meterhouse.queries.definitions import load_definition
from tests.support import (
    Stop,
    make_account,
    to_api_item,
    call,
    connect_duckdb,
    collect_tables,
    corrupt_data_files,
    list_data_files,
    day,
    frame,
    page,
    collect_sorted,
    inject_write_failure,
    make_topup,
    write_landing,
)

TODAY = date(2025, 3, 3)

REFERENCE_SQL_BY_TABLE = {
    tables.DWD_LOGS: "detail/cleaned_logs",
    tables.DWS_USER_DAILY: "aggregates/user_daily",
    tables.DWS_MODEL_DAILY: "aggregates/model_daily",
    tables.DWS_CHANNEL_DAILY: "aggregates/channel_daily",
    tables.DWS_USER_LIFECYCLE: "aggregates/user_lifecycle",
} | {
    table: f"metrics/{table.name.removeprefix('ads_')}" for table in tables.METRIC_LAYER
}

STORED_LOGS = [
    call(10, 1, "2025-01-05 10:00", model_name="m", channel=1),
    call(20, 2, "2025-01-06 10:00", model_name="m", channel=1),
    make_topup(30, 1, "2025-01-06 11:00", 5),
    call(40, 1, "2025-02-20 10:00", "2025-02-20", model_name="m", channel=1),
    call(45, None, "2025-02-20 10:00", "2025-02-20"),
]
FETCHED_LOGS = [
    call(50, 3, "2025-01-05 12:00", model_name="m", channel=1),
    make_topup(60, 2, "2025-03-01 09:00", 20),
    call(70, 2, "2025-03-02 10:00", model_name="n", channel=2),
]


@pytest.fixture(scope="module")
def template(spark, tmp_path_factory):
    """Return a landing zone and a warehouse built from its raw tables, with its API pages not yet ingested."""
    landing_dir = write_landing(
        tmp_path_factory.mktemp("landing"),
        ods_logs=STORED_LOGS,
        log_pages=[
            page(1, [to_api_item(log) for log in FETCHED_LOGS], "2025-03-02 18:00")
        ],
        ods_users=[make_account(1, "2025-02-20"), make_account(9, "2025-02-20")],
        user_pages=[page(1, [{"id": 1}, {"id": 2}], "2025-03-02 18:00")],
    )
    landing = Landing(spark, landing_dir)
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("built"))
    ingest.import_raw_tables(warehouse, landing)
    runs.build_all(warehouse, day("2025-02-21"))
    return landing, warehouse


@pytest.fixture
def landing(template):
    return template[0]


@pytest.fixture
def built(spark, template, tmp_path):
    return Warehouse(spark, shutil.copytree(template[1].root, tmp_path / "built"))


@pytest.fixture(scope="module")
def updated(spark, template, tmp_path_factory):
    warehouse = Warehouse(
        spark,
        shutil.copytree(
            template[1].root, tmp_path_factory.mktemp("updated") / "tables"
        ),
    )
    runs.daily_update(warehouse, template[0], TODAY)
    return warehouse


def test_daily_update_rewrites_only_partitions_with_new_or_late_logs(template, updated):
    assert collect_sorted(
        updated.read(tables.DWS_USER_DAILY, Days(end=day("2025-01-05"))), "user_id"
    ) == [(1,), (3,)]
    changed_files = list_data_files(
        template[1], tables.DWS_USER_DAILY
    ) ^ list_data_files(updated, tables.DWS_USER_DAILY)
    assert sorted(name.partition("/")[0] for name in changed_files) == [
        "stat_date=2025-01-05",
        "stat_date=2025-03-02",
    ]


def test_daily_update_retains_deleted_users_and_quarantines_rejected_logs(updated):
    assert collect_sorted(
        updated.read(tables.DWD_USERS), "user_id", "last_use_date", "source_sync_date"
    ) == [
        (1, day("2025-02-20"), day("2025-03-02")),
        (2, day("2025-03-02"), day("2025-03-02")),
        (9, None, day("2025-02-20")),
    ]
    assert collect_sorted(
        updated.read(tables.DWD_REJECTED_LOGS), "log_id", "lacks"
    ) == [(45, "user_id")]


def test_analysis_snapshots_accumulate_by_date_and_dashboard_shows_latest(updated):
    activation_df = updated.read(tables.ADS_ACTIVATION_ANALYSIS)
    assert collect_sorted(activation_df, "stat_date", "user_count") == [
        (day("2025-02-20"), 2),
        (day("2025-03-02"), 3),
    ]
    assert collect_sorted(
        dashboard.get_latest_activation(activation_df), "position", "user_count"
    ) == [(1, 3)]
    document = json.loads(
        Path(updated.root, "dashboard", "dashboard.json").read_bytes()
    )
    assert len(document) == 14 and document["update_time"]
    assert document["repurchase_analysis"]["total_paying_users"] == 2
    assert document["core_metrics"]["health"]["today"]["stat_date"] == "2025-02-20"


def test_daily_update_matches_uninterrupted_run_after_repeated_failures(
    built, landing, updated, monkeypatch
):
    for table in (
        tables.ODS_LOGS,
        tables.DWD_LOGS,
        tables.DWS_USER_ACTIVITY,
        tables.DWS_DAILY_TOTALS,
    ):
        inject_write_failure(monkeypatch, built, table, after=True)
        with pytest.raises(Stop):
            runs.daily_update(built, landing, TODAY)
    expected = collect_tables(updated)
    for _ in range(2):
        runs.daily_update(built, landing, TODAY)
        assert collect_tables(built) == expected


def test_initial_load_resumes_after_failure(warehouse, landing, monkeypatch, tmp_path):
    inject_write_failure(monkeypatch, warehouse, tables.DWD_LOGS, after=True)
    with pytest.raises(Stop):
        runs.full_load(warehouse, landing, TODAY)
    runs.full_load(warehouse, landing, TODAY, document=f"{tmp_path}/site/data.json")
    row_counts = dict(
        collect_sorted(reports.all_layers(warehouse), "table_name", "row_count")
    )
    assert (
        row_counts["ods_logs"],
        row_counts["dwd_logs"],
        row_counts["ads_daily_summary"],
        row_counts["ads_funnel_daily"],
    ) == (3, 3, 2, 2)
    assert (
        len(json.loads((tmp_path / "site" / "data.json").read_bytes())["daily_trends"])
        == 2
    )


LATE_LOGS = [
    call(11, 4, "2025-01-05 11:00", "2025-02-21"),
    make_topup(12, 4, "2025-01-05 23:59:59", 7, synced="2025-02-21"),
    call(35, 4, "2025-01-08 00:00", "2025-02-21"),
    call(36, 4, "2025-01-08 00:00", "2025-02-21", type=None),
]


def test_backfill_rebuilds_one_day_and_leaves_the_others_stale(spark, built):
    corrected_logs = [STORED_LOGS[0] | {"quota": 99}, *STORED_LOGS[1:], *LATE_LOGS]
    funnel_before = collect_sorted(built.read(tables.ADS_FUNNEL_DAILY))
    for _ in range(2):
        repair.backfill_day(
            built, frame(spark, tables.ODS_LOGS, corrected_logs), day("2025-01-05")
        )
        quotas = dict(collect_sorted(built.read(tables.DWD_LOGS), "log_id", "quota"))
        assert quotas == {10: 99, 11: None, 12: None, 20: None, 30: None, 40: None}
        funnel_df = built.read(tables.ADS_FUNNEL_DAILY)
        assert collect_sorted(funnel_df, "stat_date", "new_users", "paying_users")[
            0
        ] == (day("2025-01-05"), 2, 1)
        assert collect_sorted(funnel_df)[1:] == funnel_before[1:]


def test_backfill_reports_other_affected_dates_when_log_dates_change(spark, built):
    moved_logs = [call(10, 1, "2025-01-09 10:00"), call(20, 2, "2025-01-05 12:00")]
    raw_logs_df = frame(spark, tables.ODS_LOGS, moved_logs + STORED_LOGS[2:])
    assert repair.backfill_day(built, raw_logs_df, day("2025-01-05")) == [
        "2025-01-06",
        "2025-01-09",
    ]
    assert collect_sorted(built.read(tables.DWD_LOGS), "log_id") == [
        (20,),
        (30,),
        (40,),
    ]
    assert collect_sorted(
        built.read(tables.DWS_USER_DAILY).filter("user_id = 2"), "stat_date"
    ) == [(day("2025-01-05"),)]


def test_daily_update_does_not_read_old_logs_or_unaffected_partial_aggregates(
    built, landing, updated
):
    book_new_loads(built)
    corrupt_data_files(built, tables.ODS_LOGS)
    corrupt_data_files(built, tables.DWD_LOGS)
    for table in (tables.DWS_CALL_TALLIES, tables.DWS_USER_ACTIVITY):
        corrupt_data_files(built, table, "2025-01-06")
    result = runs.daily_update(built, landing, TODAY)
    assert result.sync.loaded_rows() == {
        "ods_logs": 3,
        "ods_users": 2,
        "ods_channels": 0,
    }
    compared_tables = (
        *tables.AGGREGATE_LAYER,
        *tables.METRIC_LAYER,
        tables.SYNC_RECORDS,
    )
    assert collect_tables(built, compared_tables) == collect_tables(
        updated, compared_tables
    )


def test_metrics_build_refreshes_stale_aggregates_first(spark, built):
    layers.convert_logs(built, frame(spark, tables.ODS_LOGS, LATE_LOGS))
    layers.build_current_metrics(built)
    assert (day("2025-01-08"), 3) in collect_sorted(
        built.read(tables.ADS_DAILY_SUMMARY), "stat_date", "total_users"
    )


def test_load_reports_inserted_and_late_arriving_row_counts(spark, warehouse):
    first_report = layers.convert_load(
        warehouse, frame(spark, tables.ODS_LOGS, STORED_LOGS[:3])
    )
    with_late_logs_df = frame(spark, tables.ODS_LOGS, STORED_LOGS[:3] + LATE_LOGS)
    second_report = layers.convert_load(warehouse, with_late_logs_df)
    third_report = layers.convert_load(warehouse, with_late_logs_df)
    assert collect_sorted(first_report) == [
        (day("2025-01-05"), 1, 0),
        (day("2025-01-06"), 2, 0),
    ]
    assert collect_sorted(second_report) == [
        (day("2025-01-05"), 2, 2),
        (day("2025-01-08"), 1, 0),
    ]
    assert collect_sorted(third_report) == []


def test_business_dates_use_warehouse_time_zone(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, zone="UTC")
    layers.convert_logs(
        warehouse, frame(spark, tables.ODS_LOGS, [call(1, when="2025-01-10 07:59")])
    )
    assert collect_sorted(warehouse.read(tables.DWD_LOGS), "log_date", "log_hour") == [
        (day("2025-01-09"), 23)
    ]
