"""Tests for compaction, unreferenced folder detection, and backup and restore."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from meterhouse import Warehouse, tables
from meterhouse.plans import backups, ingest, layers, upkeep
from meterhouse.streaming.aggregates import MODEL_DAILY
from meterhouse.tables import DWD_LOGS, ODS_LOGS
from tests.support import (
    Stop,
    add_landing_file,
    to_api_item,
    call,
    collect_tables,
    corrupt_data_files,
    list_data_files,
    frame,
    page,
    collect_sorted,
    inject_write_failure,
)


def append_logs(warehouse, *logs):
    warehouse.append(ODS_LOGS, frame(warehouse.spark, ODS_LOGS, logs))


def test_compaction_preserves_rows_after_failure_and_skips_compacted_partitions(
    warehouse, monkeypatch
):
    # Use random content so compression does not make the files too small.
    logs = [
        call(i * 5000, content=random.Random(i).randbytes(500).hex())
        for i in range(200)
    ]
    for batch_index in range(5):
        append_logs(
            warehouse,
            *logs[batch_index::5],
            *[call(-1, synced="2025-01-11")] * (batch_index == 0),
        )
    layers.convert_pending_loads(warehouse)
    expected_rows = collect_sorted(warehouse.read(ODS_LOGS))
    files_before = list_data_files(warehouse, ODS_LOGS)
    partition_bytes = sum(
        path.stat().st_size
        for path in Path(warehouse.root).glob("ods_logs/*/*-10/*.parquet")
    )

    inject_write_failure(monkeypatch, warehouse, ODS_LOGS, after=True)
    with pytest.raises(Stop):
        upkeep.compact(warehouse, math.ceil(partition_bytes / 2))
    assert list_data_files(warehouse, ODS_LOGS) == files_before
    assert [
        upkeep.compact(warehouse, math.ceil(partition_bytes / 1.9))["ods_logs"]
        for _ in range(2)
    ] == [1, 0]
    assert collect_sorted(
        warehouse.read(ODS_LOGS)
    ) == expected_rows and not warehouse.ledger(ODS_LOGS).pending(layers.DETAIL)
    assert (
        len(list_data_files(warehouse, ODS_LOGS) - files_before),
        len(list_data_files(warehouse, ODS_LOGS) & files_before),
    ) == (2, 1)
    assert not warehouse.insert_missing(
        ODS_LOGS, frame(warehouse.spark, ODS_LOGS, logs)
    )


def test_unreferenced_folders_are_listed_after_grace_period_but_not_deleted(
    spark, warehouse
):
    append_logs(warehouse, call(1), call(2, synced="2025-01-11"))
    append_logs(warehouse, call(3))
    first, second = (
        entry
        for entry in warehouse.ledger(ODS_LOGS).pieces()
        if entry.partition.endswith("-10")
    )
    upkeep.compact(warehouse)
    assert not list(upkeep.find_unreferenced_folders(warehouse))
    with warehouse.transaction() as txn:
        append_logs(txn, call(4))
        unreferenced = sorted(upkeep.find_unreferenced_folders(warehouse, grace_days=0))
    assert unreferenced == [
        f"{warehouse.path(ODS_LOGS)}/{folder}"
        for folder in (first.folder, second.write)
    ]
    assert all(Path(folder).is_dir() for folder in unreferenced)


def test_restore_recovers_all_tables_into_new_or_corrupted_warehouse(
    spark, warehouse, land, tmp_path
):
    landing = land(log_pages=[page(1, [to_api_item(call(1))])])
    ingest.sync_incremental(warehouse, landing)
    layers.convert_pending_loads(warehouse)
    warehouse.upsert(
        ODS_LOGS,
        frame(spark, ODS_LOGS, [call(1, synced="2025-01-12", quota=5), call(2)]),
    )
    tables_to_check = [
        ODS_LOGS,
        DWD_LOGS,
        tables.ODS_USERS,
        tables.CONSUMED_PAGES[tables.LOG_PAGES],
    ]
    expected = collect_tables(warehouse, tables_to_check)
    backup = backups.create_backup(warehouse, f"{tmp_path}/backups")
    footers = map(pq.read_metadata, Path(backup.path).rglob("*.parquet"))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}

    add_landing_file(
        landing.folder, tables.LOG_PAGES, [page(2, [to_api_item(call(3))])]
    )
    add_landing_file(landing.folder, tables.USER_PAGES, [page(2, [{"id": 1}])])
    ingest.sync_incremental(warehouse, landing)
    layers.convert_pending_loads(warehouse)
    for table in tables_to_check:
        corrupt_data_files(warehouse, table)
    for target in (Warehouse(spark, tmp_path / "new"), warehouse):
        backups.restore(target, backup.path)
        assert collect_tables(target, tables_to_check) == expected
    assert ingest.sync_incremental(warehouse, landing).new_pages == 2
    layers.convert_pending_loads(warehouse)
    assert collect_sorted(warehouse.read(DWD_LOGS), "log_id") == [(1,), (2,), (3,)]


def test_stream_reprocesses_input_after_restore(warehouse, land, tmp_path):
    landing = land(ods_logs=[call(1, model_name="m")])
    MODEL_DAILY.drain(warehouse, landing)
    backup = backups.create_backup(warehouse, f"{tmp_path}/backups")
    add_landing_file(landing.folder, ODS_LOGS, [call(2, 2, model_name="m")])
    MODEL_DAILY.drain(warehouse, landing)
    backups.restore(warehouse, backup.path)
    assert collect_sorted(
        MODEL_DAILY.drain(warehouse, landing), "call_count", "user_count"
    ) == [(2, 2)]


def test_old_backups_expire_only_after_successful_backup(spark, warehouse, tmp_path):
    def list_backup_day_offsets(expired=False):
        return [
            (backup.taken_at - start).days
            for backup in backups.list_backups(spark, backup_dir, expired)
        ]

    start = datetime(2025, 1, 1, 4)
    backup_dir = f"{tmp_path}/backups"
    oldest_backup = backups.create_backup(warehouse, backup_dir, now=start)
    backups.create_backup(warehouse, backup_dir, now=start + timedelta(30))
    assert Path(
        oldest_backup.path
    ).name == "warehouse_20250101_040000" and list_backup_day_offsets() == [0, 30]
    with pytest.raises(FileExistsError):
        backups.create_backup(warehouse, backup_dir, now=start)

    corrupted_warehouse = Warehouse(spark, tmp_path / "damaged")
    append_logs(corrupted_warehouse, call(1))
    corrupt_data_files(corrupted_warehouse, ODS_LOGS)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        backups.create_backup(
            corrupted_warehouse, backup_dir, now=start + timedelta(31)
        )
    with pytest.raises(FileNotFoundError):
        backups.restore(warehouse, f"{backup_dir}/warehouse_20250201_040000")
    assert list_backup_day_offsets() == [0, 30]
    backups.create_backup(warehouse, backup_dir, now=start + timedelta(32))
    assert (list_backup_day_offsets(), list_backup_day_offsets(expired=True)) == (
        [30, 32],
        [0],
    ) and Path(oldest_backup.path).is_dir()
