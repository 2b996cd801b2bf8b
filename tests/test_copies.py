"""Check that backups copy files directly where possible and that upserts leave unaffected rows in place."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from meterhouse import Warehouse, copies
from meterhouse.plans import backups
from meterhouse.tables import ODS_LOGS
from tests.support import call, frame, collect_sorted


def append_logs(warehouse, *logs):
    warehouse.append(ODS_LOGS, frame(warehouse.spark, ODS_LOGS, logs))


def read_parquet_bytes(warehouse):
    return {
        (path.parent.name, path.name): path.read_bytes()
        for path in Path(warehouse.root).rglob("*.parquet")
    }


def test_append_only_partitions_are_copied_byte_for_byte(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(copies, "TASK_BYTES", 1)
    warehouse.append(
        ODS_LOGS,
        frame(spark, ODS_LOGS, map(call, range(9))).repartition(3),
        rebalance=False,
    )
    append_logs(warehouse, call(9), call(10, synced="2025-01-11"))
    backup = Warehouse(
        spark, backups.create_backup(warehouse, f"{tmp_path}/my backups").path
    )
    restored = Warehouse(spark, tmp_path / "new")
    restored.copy_from(backup, ODS_LOGS)
    assert (
        read_parquet_bytes(restored)
        == read_parquet_bytes(backup)
        == read_parquet_bytes(warehouse)
    )
    assert collect_sorted(restored.read(ODS_LOGS), "id") == [
        (log_id,) for log_id in range(11)
    ]


def test_partition_with_mixed_codecs_is_fully_rewritten(spark, warehouse, tmp_path):
    append_logs(warehouse, call(1), call(2, synced="2025-01-11"))
    append_logs(Warehouse(spark, warehouse.root, compression="snappy"), call(3))
    backup = Warehouse(
        spark, backups.create_backup(warehouse, f"{tmp_path}/backups").path
    )
    footers = map(pq.read_metadata, Path(backup.root).rglob("*.parquet"))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}
    assert collect_sorted(backup.read(ODS_LOGS), "id") == [(1,), (2,), (3,)]


def test_backup_fails_on_single_bit_corruption(warehouse, tmp_path):
    # Random content fills most of the file, so the deliberate bit flip lands in the column data.
    append_logs(warehouse, call(1, content=random.Random(1).randbytes(1_000_000).hex()))
    (path,) = Path(warehouse.root).rglob("*.parquet")
    file_bytes = bytearray(path.read_bytes())
    file_bytes[len(file_bytes) // 2] ^= 1
    path.write_bytes(file_bytes)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        backups.create_backup(warehouse, f"{tmp_path}/backups")


def test_upsert_supersedes_only_earlier_rows_with_matching_ids(spark, warehouse):
    ids = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 2**63 - 1]
    append_logs(warehouse, *(call(log_id, quota=0) for log_id in ids))
    for quota in (2, 3):
        warehouse.upsert(
            ODS_LOGS,
            frame(
                spark, ODS_LOGS, [call(log_id, quota=quota) for log_id in ids[::quota]]
            ),
        )
    assert collect_sorted(warehouse.read(ODS_LOGS), "id", "quota") == list(
        zip(ids, [3, 0, 2, 3, 2, 0, 3, 0, 2])
    )
