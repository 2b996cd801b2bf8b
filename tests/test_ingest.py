"""Test raw layer ingestion, including idempotency and recovery from interrupted runs."""

import pytest

from meterhouse import Landing, scratch, tables
from meterhouse.plans import ingest, reload, reports
from meterhouse.plans.bookkeeping import book_loads
from meterhouse.tables import ODS_CHANNELS, ODS_LOGS, ODS_USERS
from tests.support import (
    Stop,
    make_account,
    add_landing_file,
    to_api_item,
    call,
    list_data_files,
    day,
    frame,
    page,
    collect_sorted,
)


@pytest.fixture
def landing(land, warehouse):
    """Seed the warehouse with log IDs 1 and 5 and return a landing zone whose pages contain IDs 3, 5, 6 and 7."""
    items = [{"id": log_id, "content": "fetched"} for log_id in (7, 6, 6, 5, 3, None)]
    landing = land(
        ods_logs=[
            call(1, content="stored"),
            call(5, content="stored"),
            call(5, content="stored"),
        ],
        log_pages=[
            page(1, items),
            page(2, body="<html>"),
            page(3, body='{"error":true}'),
            page(4),
        ],
        ods_users=[
            make_account(1, "2025-01-09"),
            make_account(1, "2025-01-11", role=1),
            make_account(2, "2025-01-11"),
        ],
        user_pages=[page(1, [{"id": 1}, {"id": 3}])],
        channel_pages=[page(1, [{"id": 8}])],
    )
    ingest.import_raw_tables(warehouse, landing)
    return landing


def test_full_sync_backfills_gaps_preserves_existing_rows_and_counts_all_items(
    warehouse, landing
):
    result = ingest.sync_full(warehouse, landing).logs
    assert (result.added, result.skipped, result.pages) == (
        3,
        2,
        ingest.PageCounts(6, 1, 2),
    )
    assert ingest.sync_full(warehouse, landing).logs.added == 0
    expected = [
        (1, "stored"),
        (3, "fetched"),
        (5, "stored"),
        (6, "fetched"),
        (7, "fetched"),
    ]
    assert collect_sorted(warehouse.read(ODS_LOGS), "id", "content") == expected


def test_incremental_sync_loads_only_logs_above_watermark(warehouse, landing):
    old_files = list_data_files(warehouse, ODS_USERS)
    result = ingest.sync_incremental(warehouse, landing)
    fetch_day = day("2025-01-11")
    assert collect_sorted(result.snapshot_changes) == [
        ("ods_channels", fetch_day, 1, 0),
        ("ods_users", fetch_day, 1, 1),
    ]
    assert ingest.sync_incremental(warehouse, landing).logs.added == 0
    assert collect_sorted(warehouse.read(ODS_LOGS), "id") == [(1,), (5,), (6,), (7,)]
    assert [
        name.partition("/")[0]
        for name in old_files ^ list_data_files(warehouse, ODS_USERS)
    ] == ["sync_date=2025-01-11"]


def test_incremental_sync_stages_full_records_only_above_watermark(
    warehouse, landing, monkeypatch
):
    original_copy, staged_ids = scratch._copy, []

    def spy_copy(*args):
        staged_df = original_copy(*args)
        if "content" in staged_df.columns:
            staged_ids.extend(collect_sorted(staged_df, "id"))
        return staged_df

    monkeypatch.setattr(scratch, "_copy", spy_copy)
    ingest.load_new_logs(warehouse, landing.read(tables.LOG_PAGES))
    assert staged_ids == [(6,), (7,)]


def test_watermark_is_unchanged_when_last_load_has_only_late_logs(
    spark, warehouse, landing
):
    warehouse.append(ODS_LOGS, frame(spark, ODS_LOGS, [call(2, synced="2025-01-20")]))
    assert ingest.load_new_logs(warehouse, landing.read(tables.LOG_PAGES)).mark == 5


def test_incremental_sync_recovers_from_partial_write_without_gaps(
    warehouse, landing, monkeypatch
):
    original_write = warehouse._write

    def write_max_id_then_fail(table, df, folder):
        original_write(table, df.filter("id = 7") if table == ODS_LOGS else df, folder)
        if table == ODS_LOGS:
            raise Stop

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(warehouse, "_write", write_max_id_then_fail)
        ingest.sync_incremental(warehouse, landing)
    assert ingest.sync_incremental(warehouse, landing).logs.mark == 5
    assert collect_sorted(warehouse.read(ODS_LOGS), "id") == [(1,), (5,), (6,), (7,)]


def test_snapshot_failure_does_not_block_logs_or_other_snapshot(
    spark, warehouse, tmp_path
):
    add_landing_file(tmp_path, tables.LOG_PAGES, [page(1, [{"id": 1}])])
    add_landing_file(tmp_path, tables.CHANNEL_PAGES, [page(1, [{"id": 8}])])
    with pytest.raises(Exception, match="user_pages"):
        ingest.sync_full(warehouse, Landing(spark, str(tmp_path)))
    assert (warehouse.read(ODS_LOGS).count(), warehouse.read(ODS_CHANNELS).count()) == (
        1,
        1,
    )


def test_reload_upserts_latest_fetch_within_inclusive_bounds(spark, warehouse):
    existing_logs = [call(1, quota=1, ip="10.0.0.1"), call(2, quota=1, ip="10.0.0.2")]
    warehouse.append(ODS_LOGS, frame(spark, ODS_LOGS, existing_logs))
    refetched = [
        call(1, when="2025-01-10 12:00", synced="2025-01-12", quota=2),
        call(1, when="2025-01-10 12:00", synced="2025-01-13", quota=None),
        call(2, when="2025-01-10 13:00:01", synced="2025-01-13", quota=9),
        call(3, when="2025-01-10 13:00", synced="2025-01-13", quota=3),
    ]
    refetched = frame(spark, tables.LOG_REFETCH, refetched)
    for expected_outcome in ("inserted", "replaced"):
        outcomes_df = reload.reload_time_range(
            warehouse, refetched, "2025-01-10 12:00:00", "2025-01-10 13:00:00"
        )
        assert collect_sorted(outcomes_df) == [(1, "replaced"), (3, expected_outcome)]
        stored_rows = collect_sorted(warehouse.read(ODS_LOGS), "id", "quota", "ip")
        assert stored_rows == [(1, None, None), (2, 1, "10.0.0.2"), (3, 3, None)]


def test_reload_rejects_reversed_bounds(spark, warehouse):
    refetched_df = frame(spark, tables.LOG_REFETCH, [])
    with pytest.raises(ValueError, match="after its end"):
        reload.reload_id_range(warehouse, refetched_df, 2, 1)
    with pytest.raises(ValueError, match="after its end"):
        reload.reload_time_range(
            warehouse, refetched_df, "2025-01-02 00:00:00", "2025-01-01 00:00:00"
        )


def test_sync_records_accumulate_totals_idempotently(spark, warehouse):
    first_load_df = frame(
        spark,
        ODS_LOGS,
        [call(1, created_at=50), call(2, created_at=70), call(2, created_at=70)],
    )
    second_load_df = frame(
        spark, ODS_LOGS, [call(3, synced="2025-01-11", created_at=None)]
    )
    book_loads(warehouse, {ODS_LOGS: first_load_df})
    for _ in range(2):
        book_loads(
            warehouse,
            {
                ODS_LOGS: second_load_df,
                ODS_USERS: frame(spark, ODS_USERS, [make_account(1)]),
            },
        )
    assert collect_sorted(
        warehouse.read(tables.SYNC_RECORDS).drop("last_sync_time")
    ) == [
        ("ods_logs", 70, 3, day("2025-01-11")),
        ("ods_users", 0, 1, day("2025-01-10")),
    ]


@pytest.mark.parametrize(
    ("stored", "verdict"),
    [
        ([1, 2, 3], (True, True, True)),
        ([1, 3], (False, True, False)),
        ([1, 2], (True, False, False)),
    ],
)
def test_verify_sync_requires_contiguous_ids_and_latest_logs(spark, stored, verdict):
    pages_df = frame(spark, tables.LOG_PAGES, [page(1, [to_api_item(call(3))])])
    checks = reports.verify_sync(frame(spark, ODS_LOGS, map(call, stored)), pages_df)
    assert collect_sorted(checks["verdict"], "ids_ok", "source_ok", "passed") == [
        verdict
    ]
    assert (
        checks["nulls"].first().total
        == checks["types"].first().log_count
        == len(stored)
    )
