"""Test that landing pages are consumed exactly once and fully consumed files are not reopened."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from meterhouse import Landing, Warehouse, tables
from meterhouse.plans import ingest, runs
from meterhouse.plans.intake import consume_new_pages
from meterhouse.tables import LOG_PAGES, ODS_LOGS, ODS_USERS, USER_PAGES
from tests.support import (
    Stop,
    add_landing_file,
    to_arrow_table,
    to_api_item,
    call,
    list_data_files,
    day,
    page,
    collect_sorted,
    inject_write_failure,
)


@pytest.fixture
def opened(monkeypatch):
    """Return a list that records the name of each landing file as it is opened."""
    file_names = []
    original_read_files = Landing.read_files

    def spy_read_files(landing, table, paths, **kwargs):
        file_names.extend(f"{table.name}/{Path(path).name}" for path in paths)
        return original_read_files(landing, table, paths, **kwargs)

    monkeypatch.setattr(Landing, "read_files", spy_read_files)
    return file_names


def taken(warehouse, landing, until=None):
    def collect_page_ids(_, pages_df):
        return [page_id for (page_id,) in collect_sorted(pages_df, "page_id")]

    page_ids, count = consume_new_pages(
        warehouse,
        landing,
        LOG_PAGES,
        collect_page_ids,
        until and datetime.fromisoformat(until),
    )
    assert count == len(page_ids)
    return page_ids


def test_second_sync_skips_consumed_files_and_preserves_earlier_snapshots(
    warehouse, land, opened
):
    landing = land(log_pages=[page(1, [{"id": 1}])], user_pages=[page(1, [{"id": 1}])])
    ingest.sync_incremental(warehouse, landing)
    snapshot_files = list_data_files(warehouse, ODS_USERS)
    opened.clear()
    for source in (LOG_PAGES, USER_PAGES):
        add_landing_file(
            landing.folder, source, [page(2, [{"id": 2}], "2025-01-12 02:00")]
        )

    result = ingest.sync_incremental(warehouse, landing)
    assert (
        sorted(opened) == ["log_pages/001.parquet", "user_pages/001.parquet"]
        and result.new_pages == 2
    )
    assert result.loaded_rows() == {"ods_logs": 1, "ods_users": 1, "ods_channels": 0}
    assert [
        name.partition("/")[0]
        for name in snapshot_files ^ list_data_files(warehouse, ODS_USERS)
    ] == ["sync_date=2025-01-12"]


def test_multi_day_file_is_consumed_incrementally_then_skipped(warehouse, land, opened):
    landing = land(
        log_pages=[page(i, fetched=f"2025-01-1{i} 19:00") for i in (1, 2, 3)]
    )
    page_ids_per_run = [
        taken(warehouse, landing, f"2025-01-1{i} 19:00") for i in (1, 2, 2, 4)
    ]
    assert page_ids_per_run == [[], [1], [], [2, 3]]
    opened.clear()
    assert taken(warehouse, landing) == [] == opened


def test_consumed_files_can_be_corrupted_copied_rewritten_or_deleted(
    spark, warehouse, tmp_path
):
    pages_dir = tmp_path / "log_pages.parquet"
    pages_dir.mkdir()
    landing = Landing(spark, str(tmp_path))
    first_file = pages_dir / "night [1] 100%.parquet"
    pq.write_table(to_arrow_table(LOG_PAGES, [page(1)]), first_file)
    assert taken(warehouse, landing) == [1]

    # Deliberately corrupt the consumed file.
    first_file.write_bytes(b"not Parquet")
    add_landing_file(tmp_path, LOG_PAGES, [page(1), page(2)])
    assert taken(warehouse, landing) == [2]
    pq.write_table(
        to_arrow_table(LOG_PAGES, [page(1), page(3), page(1, fetched="2025-01-12")]),
        first_file,
    )
    assert taken(warehouse, landing) == [1, 3]
    assert taken(warehouse, Landing(spark, str(tmp_path / "emptied"))) == []


def test_duplicate_pages_are_consumed_once(warehouse, land):
    landing = land(log_pages=[page(1), page(2), page(2)])
    add_landing_file(landing.folder, LOG_PAGES, [page(1)])
    assert taken(warehouse, landing) == [1, 2]
    for _ in range(2):
        add_landing_file(landing.folder, LOG_PAGES, [page(2), page(3)])
    assert taken(warehouse, landing) == [3]
    assert collect_sorted(
        warehouse.read(tables.CONSUMED_PAGES[LOG_PAGES]), "page_id"
    ) == [(1,), (2,), (3,)]


def test_lookup_sync_reads_files_once_and_keeps_latest_fetch_regardless_of_order(
    warehouse, land, opened
):
    def make_lookup_page(page_id, fetched_at, endpoint, **ids_by_name):
        return page(
            page_id,
            [{"id": item_id, "name": name} for name, item_id in ids_by_name.items()],
            fetched_at,
            endpoint=endpoint,
        )

    landing = land(
        lookup_pages=[make_lookup_page(1, "2025-01-11", "token", current=1, former=2)]
    )
    assert ingest.sync_lookups(warehouse, landing) == 1
    late_pages = [
        make_lookup_page(2, "2025-01-05", "token", stale=1, unknown=3),
        make_lookup_page(3, "2025-01-05", "group", basic=1),
    ]
    add_landing_file(
        landing.folder,
        tables.LOOKUP_PAGES,
        [*late_pages, make_lookup_page(4, "2025-01-12", "token", renamed=2)],
    )
    assert [ingest.sync_lookups(warehouse, landing) for _ in range(2)] == [3, 0]
    assert opened == ["lookup_pages/000.parquet", "lookup_pages/001.parquet"]
    stored_rows = collect_sorted(
        warehouse.read(tables.ODS_LOOKUPS), "endpoint", "id", "name"
    )
    assert stored_rows == [
        ("group", 1, "basic"),
        ("token", 1, "current"),
        ("token", 2, "renamed"),
        ("token", 3, "unknown"),
    ]


def test_consumed_files_are_tracked_on_other_file_systems(
    spark, tmp_path, land, opened
):
    local_landing = land(log_pages=[page(1), page(2, fetched="2025-01-13")])
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.pages.link./in", f"file://{local_landing.folder}"
    )
    warehouse = Warehouse(spark, tmp_path)
    landing = Landing(spark, "viewfs://pages/in")
    assert [taken(warehouse, landing, f"2025-01-1{i}") for i in (2, 4, 6)] == [
        [1],
        [2],
        [],
    ] and len(opened) == 2


def test_truncated_new_file_fails_sync_and_is_ingested_once_restored(warehouse, land):
    landing = land(log_pages=[page(1, [{"id": 1}])])
    (file,) = Path(landing.path(LOG_PAGES)).iterdir()
    original_bytes = file.read_bytes()
    # Deliberately truncate the file.
    file.write_bytes(original_bytes[:100])
    with pytest.raises(Exception, match="000.parquet"):
        ingest.sync_incremental(warehouse, landing)
    file.write_bytes(original_bytes)
    assert ingest.sync_incremental(warehouse, landing).logs.added == 1


def test_late_arriving_older_fetch_does_not_overwrite_snapshot(warehouse, land):
    landing = land(user_pages=[page(5, [{"id": 1, "role": 10}], "2025-01-11 09:00")])
    ingest.refresh_snapshots(warehouse, landing)
    add_landing_file(
        landing.folder,
        USER_PAGES,
        [page(4, [{"id": 1, "role": 1}, {"id": 2, "role": 1}], "2025-01-11 09:00")],
    )
    ingest.refresh_snapshots(warehouse, landing)
    assert collect_sorted(warehouse.read(ODS_USERS), "id", "role") == [(1, 10), (2, 1)]


def test_interrupted_nightly_batch_loses_no_pages_and_is_recorded_once(
    warehouse, land, monkeypatch
):
    pages = [
        page(1, [to_api_item(call(1)), {}], "2025-01-10 18:59:59"),
        page(2, [to_api_item(call(2))], "2025-01-10 19:00"),
    ]
    landing = land(log_pages=pages)
    inject_write_failure(monkeypatch, warehouse, tables.DWS_USER_HISTORY, after=True)
    with pytest.raises(Stop):
        runs.run_nightly_batch(warehouse, landing, day("2025-01-11"))
    assert warehouse.version == 0

    with pytest.raises(IsADirectoryError):
        runs.run_nightly_batch(
            warehouse, landing, day("2025-01-11"), document=warehouse.root
        )
    runs.run_nightly_batch(warehouse, landing, day("2025-01-11"))
    (run_record,) = collect_sorted(
        warehouse.read(tables.SYNC_NIGHTS).drop("finished_at")
    )
    assert run_record == (day("2025-01-11"), 1, 0, 1, 1, 0, 0, 1, 1, 1, 0, 1, 1)
    assert collect_sorted(warehouse.read(ODS_LOGS), "id") == [(1,)]
    assert Path(warehouse.root, "dashboard/dashboard.json").exists()
