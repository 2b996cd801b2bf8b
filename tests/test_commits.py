"""Check that table commits are atomic, with a single writer at a time."""

from datetime import date
from pathlib import Path
from tempfile import TemporaryDirectory

import pytest

from meterhouse import Warehouse
from meterhouse.tables import Partitioning, Table
from tests.support import Stop, frame, collect_sorted

ONE, OTHER = (
    Table(name, "id bigint, day date", ("id",), "day", Partitioning.DAY)
    for name in ("one", "other")
)


def overwrite_with_ids(warehouse, table, *ids):
    warehouse.replace(
        table,
        frame(
            warehouse.spark,
            table,
            [{"id": row_id, "day": date(2025, 1, row_id)} for row_id in ids],
        ),
    )


def read_ids(warehouse, table):
    return [row_id for row_id, _ in collect_sorted(warehouse.read(table))]


def test_multi_table_commit_is_atomic_and_reads_are_snapshot_isolated(spark, warehouse):
    reader = Warehouse(spark, warehouse.root)
    overwrite_with_ids(warehouse, ONE, 1, 2)
    snapshot_df = reader.read(ONE)
    version = reader.version
    with warehouse.transaction() as txn:
        overwrite_with_ids(txn, ONE, 2, 3)
        overwrite_with_ids(txn, OTHER, 4)
        assert (read_ids(txn, ONE), read_ids(reader, ONE), read_ids(reader, OTHER)) == (
            [2, 3],
            [1, 2],
            [],
        )
    assert (read_ids(reader, ONE), read_ids(reader, OTHER), reader.version) == (
        [2, 3],
        [4],
        version + 1,
    )
    assert collect_sorted(snapshot_df, "id") == [(1,), (2,)] and read_ids(
        reader.as_of(version), ONE
    ) == [1, 2]
    with pytest.raises(RuntimeError, match="only open for reading"):
        overwrite_with_ids(reader.as_of(version), ONE, 5)


def test_failed_transaction_rolls_back_without_orphaned_files(warehouse):
    overwrite_with_ids(warehouse, ONE, 1)
    files_before = set(Path(warehouse.root).rglob("*.*"))
    with pytest.raises(Stop), warehouse.transaction() as txn:
        overwrite_with_ids(txn, ONE, 2)
        overwrite_with_ids(txn, OTHER, 2)
        raise Stop
    assert (read_ids(warehouse, ONE), read_ids(warehouse, OTHER)) == ([1], [])
    assert set(Path(warehouse.root).rglob("*.*")) == files_before


def test_warehouse_supports_other_hadoop_file_systems(spark, tmp_path):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.stores.link./all", tmp_path.as_uri()
    )
    warehouse = Warehouse(spark, "viewfs://stores/all/tables")
    overwrite_with_ids(warehouse, ONE, 1)
    overwrite_with_ids(warehouse, ONE, 2)
    assert (
        read_ids(warehouse, ONE)
        == read_ids(Warehouse(spark, tmp_path / "tables"), ONE)
        == [2]
    )
    assert not warehouse.files.create_note(
        f"{warehouse.root}/_commits/{2:010}.json", "{}"
    )


def test_warehouse_reinitializes_after_root_is_deleted(spark, tmp_path):
    with TemporaryDirectory(dir=tmp_path) as root_dir:
        warehouse = Warehouse(spark, root_dir)
        overwrite_with_ids(warehouse, ONE, 1)
    overwrite_with_ids(warehouse, OTHER, 2)
    reopened = Warehouse(spark, root_dir)
    assert (reopened.version, read_ids(reopened, ONE), read_ids(reopened, OTHER)) == (
        1,
        [],
        [2],
    )
