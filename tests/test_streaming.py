"""Streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from meterhouse import LiveSource, Warehouse, tables
from meterhouse.plans import reload, runs, upkeep
from meterhouse.plans.ingest import import_raw_tables
from meterhouse.queries.definitions import load_definition
from meterhouse.streaming import aggregates, layers, loads, progress
from meterhouse.streaming.runner import Stream
from tests.support import (
    Stop,
    add_landing_file,
    to_api_item,
    assert_matches_sql,
    call,
    connect_duckdb,
    collect_tables,
    list_data_files,
    day,
    frame,
    page,
    count_parquet_rows,
    collect_sorted,
    make_topup,
)

STREAMS = {
    "raw/full_sync": loads.RAW_LOGS,
    "raw/user_snapshots": loads.USER_SNAPSHOTS,
    "detail/cleaned_logs": loads.DETAIL_LOGS,
    "aggregates/user_daily": aggregates.USER_DAILY,
    "aggregates/model_daily": aggregates.MODEL_DAILY,
    "metrics/daily_summary": aggregates.DAILY_SUMMARY,
    "streams/user_profiles": aggregates.USER_PROFILES,
    "streams/sync_progress": aggregates.SYNC_PROGRESS,
}


def inject_failure_after_commit(monkeypatch, stream, *drain_args, **drain_kwargs):
    """Fail a stream after a micro-batch is committed to its tables but before it is checkpointed."""
    original_commit = Stream._commit

    def commit_and_fail(*args):
        original_commit(*args)
        raise Stop

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        patch.setattr(Stream, "_commit", commit_and_fail)
        stream.drain(*drain_args, **drain_kwargs)


@pytest.mark.parametrize("stream", [aggregates.USER_DAILY, aggregates.MODEL_DAILY])
def test_micro_batch_rewrites_only_affected_partitions(warehouse, land, stream):
    event_times = ["2025-01-01 10:00", "2025-01-15 10:00", "2025-01-01 11:00"]
    calls = [
        call(log_id, when=event_time, model_name="m")
        for log_id, event_time in enumerate(event_times)
    ]
    landing = land(ods_logs=calls[:2])
    stream.drain(warehouse, landing)
    files_before = list_data_files(warehouse, stream.target)
    add_landing_file(landing.folder, tables.ODS_LOGS, calls[1:])
    add_landing_file(landing.folder, tables.ODS_LOGS, [])

    result_df = stream.drain(warehouse, landing, files_per_batch=1)
    assert collect_sorted(result_df, "stat_date", "call_count") == [
        (day("2025-01-01"), 2),
        (day("2025-01-15"), 1),
    ]
    changed_files = files_before ^ list_data_files(warehouse, stream.target)
    assert {name.partition("/")[0] for name in changed_files} == {
        "stat_date=2025-01-01"
    }


@pytest.mark.parametrize("stream", [aggregates.USER_PROFILES, aggregates.DAILY_SUMMARY])
def test_micro_batch_write_volume_is_independent_of_existing_user_count(
    spark, tmp_path, land, stream
):
    def measure_write_volume(user_count):
        warehouse = Warehouse(spark, tmp_path / str(user_count))
        landing = land(ods_logs=[call(i, i) for i in range(user_count)])
        stream.drain(warehouse, landing)
        paths_before = set(Path(warehouse.root).rglob("*"))
        add_landing_file(
            landing.folder,
            tables.ODS_LOGS,
            [call(-i, i, "2025-01-09 12:00") for i in range(1, 201)],
        )
        stream.drain(warehouse, landing)
        new_paths = set(Path(warehouse.root).rglob("*")) - paths_before
        return count_parquet_rows(new_paths), sum(
            path.stat().st_size for path in new_paths if path.suffix == ".changelog"
        )

    (small_rows, small_bytes), (large_rows, large_bytes) = measure_write_volume(
        1000
    ), measure_write_volume(100_000)
    assert (
        200 <= small_rows == large_rows < 210
        and small_bytes > 0
        and large_bytes == pytest.approx(small_bytes, rel=0.1)
    )


def test_stored_logs_are_streamed_exactly_once_across_reloads_compaction_and_failure(
    spark, warehouse, land, monkeypatch
):
    def append_logs(*ids):
        warehouse.append(
            tables.ODS_LOGS,
            frame(spark, tables.ODS_LOGS, [call(i, i, model_name="m") for i in ids]),
        )

    source = LiveSource(spark, land().folder, warehouse)
    append_logs(1, 2, 3)
    for i, synced_at in ((1, "2025-01-10"), (2, "2025-01-12")):
        upkeep.compact(warehouse)
        reload.reload_logs(
            warehouse,
            frame(
                spark,
                tables.LOG_REFETCH,
                [call(i, i, synced=synced_at, model_name="new")],
            ),
        )
    append_logs(4)
    inject_failure_after_commit(monkeypatch, aggregates.MODEL_DAILY, warehouse, source)
    append_logs(5)
    upkeep.compact(warehouse)
    usage_df = aggregates.MODEL_DAILY.drain(warehouse, source)
    assert collect_sorted(usage_df, "model_name", "call_count", "user_count") == [
        ("m", 3, 3),
        ("new", 2, 2),
    ]


def test_landed_page_propagates_to_aggregates_without_batch_jobs(
    spark, warehouse, land
):
    landing = land()
    source = LiveSource(spark, landing.folder, warehouse)
    query = aggregates.MODEL_DAILY.start(warehouse, source, poll_seconds=1)
    try:
        for page_no in (1, 2):
            items = [
                to_api_item(call(log_id, model_name="m"))
                for log_id in range(page_no * 2)
            ]
            add_landing_file(
                landing.folder,
                tables.LOG_PAGES,
                [page(page_no, items, f"2025-01-1{page_no} 02:00")],
            )
            loads.RAW_LOGS.drain(warehouse, source)
            query.processAllAvailable()
            assert collect_sorted(
                warehouse.read(tables.DWS_MODEL_DAILY), "model_name", "call_count"
            ) == [("m", page_no * 2)]
    finally:
        query.stop()


def test_all_layers_keep_earliest_fetch_of_log_even_if_it_arrives_last(
    spark, warehouse, land, tmp_path
):
    def make_page(page_no, fetched_at, *logs):
        return page(
            page_no,
            [
                to_api_item(log | {"model_name": "m", "channel": page_no})
                for log in logs
            ],
            fetched_at,
        )

    later_logs = [
        call(7, quota=999),
        call(8, 5, "2025-01-08"),
        call(9, None),
        call(10, 6),
        make_topup(11, 1, "2025-01-09", 3),
    ]
    earlier_logs = [
        call(7, quota=100),
        call(8, 2, "2025-01-07 10:00"),
        call(9, 3),
        call(10, None),
    ]
    landing = land(
        ods_logs=[call(1)], log_pages=[make_page(1, "2025-01-11 11:00", *later_logs)]
    )
    out_of_order_pages = [
        make_page(2, "2025-01-11 10:00", *earlier_logs),
        make_page(3, "2025-01-10", call(11)),
    ]
    add_landing_file(landing.folder, tables.LOG_PAGES, out_of_order_pages)
    import_raw_tables(warehouse, landing, tables.ODS_LOGS)
    layers.ALL_LAYERS.drain(warehouse, landing, files_per_batch=1)

    batch_warehouse = Warehouse(spark, tmp_path / "at once")
    import_raw_tables(batch_warehouse, landing, tables.ODS_LOGS)
    runs.full_load(batch_warehouse, landing)
    compared_tables = (
        tables.ODS_LOGS,
        tables.DWD_LOGS,
        tables.DWD_REJECTED_LOGS,
        *tables.AGGREGATE_LAYER[:3],
    )
    compared_tables += (
        tables.DWS_USER_HISTORY,
        tables.DWS_DAILY_TOTALS,
        tables.ADS_DAILY_SUMMARY,
    )
    assert collect_tables(warehouse, compared_tables) == collect_tables(
        batch_warehouse, compared_tables
    )
    assert collect_sorted(warehouse.read(tables.ADS_DAILY_SUMMARY), "total_quota") == [
        (0,),
        (100,),
    ]


def test_out_of_order_fetch_does_not_overwrite_reloaded_log(spark, warehouse, land):
    def make_page(page_no, fetched_at):
        return page(
            page_no,
            [to_api_item(call(log_id, quota=page_no)) for log_id in (7, 8)],
            fetched_at,
        )

    landing = land(log_pages=[make_page(1, "2025-01-11 11:00")])
    loads.RAW_LOGS.drain(warehouse, landing)
    reload.reload_logs(
        warehouse,
        frame(spark, tables.LOG_REFETCH, [call(7, synced="2025-01-12", quota=50)]),
    )
    add_landing_file(
        landing.folder, tables.LOG_PAGES, [make_page(2, "2025-01-11 10:00")]
    )
    assert collect_sorted(loads.RAW_LOGS.drain(warehouse, landing), "id", "quota") == [
        (7, 50),
        (8, 2),
    ]


def test_progress_is_independent_of_batching_arrival_order_and_restarts(
    warehouse, land, monkeypatch
):
    def make_page(page_no, fetch_time, *ids, **fields):
        return page(
            page_no,
            [{"id": log_id} for log_id in ids],
            f"2025-01-11 {fetch_time}",
            **fields,
        )

    def assert_progress_matches_sql():
        checks_df = warehouse.read(tables.SYNC_CHECKS).drop("last_fetch")
        assert_matches_sql(
            checks_df,
            connect_duckdb(landing.folder),
            load_definition("streams/ingest_progress"),
        )

    large_total_body = '{"data":{"total":50,"items":[{"id":4},{"id":2}]}}'
    initial_pages = [
        make_page(1, "10:00:00", 1, 2, 3),
        make_page(2, "10:00:06", body=large_total_body),
        make_page(3, "11:30:00", 3, 8),
    ]
    page_batches = [
        [make_page(4, "11:30:02", 9, None), make_page(5, "11:30:05", body="<html>")],
        [make_page(6, "11:30:21.5", 8, 10, 1)],
        # These late pages move the first run's start earlier, supersede a later fetch of a log, and merge the two runs.
        [make_page(7, "09:59:58", 4), make_page(8, "11:00:06", 11)],
    ]
    landing = land(ods_logs=[call(1), call(1)], log_pages=initial_pages)
    import_raw_tables(warehouse, landing, tables.ODS_LOGS)
    inject_failure_after_commit(monkeypatch, progress.MEASURED_LOGS, warehouse, landing)
    assert collect_sorted(
        warehouse.read(tables.SYNC_CHECKS), "stored_logs", "eta_seconds"
    ) == [(3, 0), (4, 230)]
    for pages in page_batches:
        add_landing_file(landing.folder, tables.LOG_PAGES, pages)
        progress.MEASURED_LOGS.drain(warehouse, landing)
        assert_progress_matches_sql()

    batches = warehouse.read(tables.SYNC_BATCHES).orderBy("finished_at").collect()
    assert [batch.rows_added for batch in batches] == [3, 1, 1, 1, 0, 1]
    assert all(
        batch.rows_per_second == batch.rows_added / batch.seconds for batch in batches
    )
    assert batches[0].eta_seconds == pytest.approx(46 / 4 * batches[0].seconds)


def test_running_stream_recomputes_all_dates_affected_by_late_logs(warehouse, land):
    def collect_summary():
        summary_df = warehouse.read(tables.ADS_DAILY_SUMMARY)
        return collect_sorted(
            summary_df, "stat_date", "total_users", "new_users", "total_revenue"
        )

    landing = land(ods_logs=[call(9, 1, "2025-02-20 10:00")])
    query = aggregates.DAILY_SUMMARY.start(warehouse, landing, poll_seconds=1)
    try:
        query.processAllAvailable()
        assert collect_summary() == [(day("2025-02-20"), 1, 1, 0)]
        add_landing_file(
            landing.folder,
            tables.ODS_LOGS,
            [call(1, 1, "2025-01-06 10:00"), make_topup(2, 2, "2025-01-07 10:00", 8)],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_summary() == [
        (day("2025-01-06"), 2, 1, 0),
        (day("2025-02-20"), 2, 0, 8),
    ]
