"""Tests for daylight saving time (DST) transitions in the session time zone and for extreme timestamps."""

from datetime import datetime, timezone

import pytest

from meterhouse import Days, tables
from meterhouse.analysis.accounts import quota_reconciliation
from meterhouse.operators import quality
from meterhouse.plans import aggregates, ingest, layers, runs
from tests.support import (
    make_account,
    to_api_item,
    call,
    day,
    frame,
    page,
    collect_sorted,
)


@pytest.mark.parametrize("date", ["2025-03-09", "2025-11-02"])
def test_load_rate_is_unaffected_by_dst_transitions(spark, date):
    logs = [
        call(log_id, synced=f"{date} {time}")
        for log_id, time in enumerate(["01:50", "02:10", "02:50", "03:10:00.5"])
    ]
    rates = collect_sorted(
        quality.compute_load_rate(frame(spark, tables.ODS_LOGS, logs)),
        "sync_time",
        "rows_per_second",
    )
    assert [rate for _, rate in rates] == [None, 1 / 1200, 1 / 2400, 1 / 1200.5]


@pytest.mark.parametrize("date", ["2025-03-09", "2025-11-02"])
def test_reconciliation_includes_calls_up_to_snapshot_time_in_utc(spark, date):
    def to_epoch_seconds(time):
        return int(
            datetime.fromisoformat(f"{date} {time}")
            .replace(tzinfo=timezone.utc)
            .timestamp()
        )

    usage_by_sync_time = {
        "2025-01-01 00:00": 0,
        f"{date} 02:00": 2,
        "2025-12-01 00:00": 3,
    }
    snapshots = [
        make_account(1, synced_at, used_quota=count, request_count=count)
        for synced_at, count in usage_by_sync_time.items()
    ]
    calls = [
        call(log_id, created_at=to_epoch_seconds(time), quota=1)
        for log_id, time in enumerate(["01:30", "02:00", "02:30"])
    ]
    reconciliation_df = quota_reconciliation(
        frame(spark, tables.ODS_USERS, snapshots), frame(spark, tables.ODS_LOGS, calls)
    )
    assert collect_sorted(reconciliation_df, "logged_calls", "verdict") == [
        (1, "match"),
        (2, "match"),
    ]


def test_millisecond_timestamp_maps_to_separate_date_in_every_layer(warehouse, land):
    timestamps = {
        1: 1_739_980_800,
        2: 1_739_980_800_000,
        3: -(10**11),
        4: 1_739_980_800_000_000,
    }
    logs = [
        call(log_id, created_at=timestamp, model_name="m", channel=1)
        for log_id, timestamp in timestamps.items()
    ]
    landing = land(
        ods_logs=logs, log_pages=[page(1, [to_api_item(logs[1] | {"id": 5})])]
    )
    ingest.import_raw_tables(warehouse, landing)
    runs.build_all(warehouse)
    runs.daily_update(warehouse, landing, day("2025-02-21"))
    layers.build_current_metrics(warehouse)

    expected = [("+57107-10-20", 2), ("-1199-02-15", 1), ("2025-02-20", 1)]
    detail_dates_df = warehouse.read(tables.DWD_LOGS).selectExpr(
        "string(log_date) AS day"
    )
    assert collect_sorted(detail_dates_df.groupBy("day").count()) == expected
    for table in aggregates.DAILY_USAGE_TABLES:
        assert (
            collect_sorted(
                warehouse.read(table).selectExpr("string(stat_date)", "call_count")
            )
            == expected
        )
    assert (
        collect_sorted(
            warehouse.read(tables.ADS_DAILY_SUMMARY).selectExpr(
                "string(stat_date)", "total_calls"
            )
        )
        == expected
    )
    assert collect_sorted(
        warehouse.read(tables.DWD_LOGS, Days(start=day("2026-01-01"))), "log_id"
    ) == [(2,), (5,)]
    assert collect_sorted(
        warehouse.read(tables.DWD_REJECTED_LOGS), "log_id", "lacks"
    ) == [(4, "representable_time")]
    assert (
        quality.compute_daily_volume(warehouse.read(tables.ODS_LOGS))
        .filter("utc_date IS NULL")
        .first()
        .log_count
        == 1
    )
