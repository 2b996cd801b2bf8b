"""Tests for table writes, scratch storage and parallel execution."""

import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from meterhouse import Days, scratch
from meterhouse.session import run_in_parallel
from meterhouse.tables import Partitioning, Table
from tests.support import list_data_files, frame, count_parquet_rows, collect_sorted

JAN_1 = date(2025, 1, 1)
JAN_2 = date(2025, 1, 2)
JAN_3 = date(2025, 1, 3)
FEB_1 = date(2025, 2, 1)
STORED_ROWS = [
    (1, JAN_1, "old"),
    (2, JAN_2, "old"),
    (3, JAN_3, "old"),
    (4, FEB_1, "old"),
]


@pytest.fixture(params=Partitioning)
def table(request):
    return Table(
        "things", "id bigint, day date, note string", ("id",), "day", request.param
    )


@pytest.fixture
def rows(spark, table, warehouse):
    """Seed the table with STORED_ROWS and return a factory for DataFrames with its schema."""

    def make_df(*records):
        return frame(spark, table, [dict(zip(table.columns, row)) for row in records])

    warehouse.append(table, make_df(*STORED_ROWS))
    return make_df


def test_new_table_is_empty_with_declared_schema(warehouse, table):
    warehouse.create(table)
    assert Path(warehouse.path(table), "_schema").read_text() == table.schema
    assert warehouse.read(table).dtypes == list(table.types.items())
    assert warehouse.read(table).isEmpty()


def test_insert_missing_skips_existing_keys(warehouse, table, rows):
    for _ in range(2):
        warehouse.insert_missing(table, rows((2, FEB_1, "new"), (0, JAN_1, "new")))
        assert collect_sorted(warehouse.read(table)) == [
            (0, JAN_1, "new"),
            *STORED_ROWS,
        ]


def test_upsert_replaces_whole_rows_even_across_days(warehouse, table, rows):
    for _ in range(2):
        warehouse.upsert(table, rows((4, JAN_1, None), (5, JAN_2, "new")))
        assert collect_sorted(warehouse.read(table)) == [
            *STORED_ROWS[:3],
            (4, JAN_1, None),
            (5, JAN_2, "new"),
        ]


def test_replace_overwrites_entire_date_range_and_preserves_other_dates(
    warehouse, table, rows
):
    warehouse.replace(
        table, rows((7, JAN_2, "new"), (8, JAN_1, "outside")), Days(JAN_2, FEB_1)
    )
    assert collect_sorted(warehouse.read(table)) == [STORED_ROWS[0], (7, JAN_2, "new")]
    warehouse.replace(table, rows(), Days.of([]))
    assert collect_sorted(warehouse.read(table, Days.of([JAN_1, FEB_1]))) == [
        STORED_ROWS[0]
    ]
    warehouse.replace(table, rows())
    assert warehouse.read(table).isEmpty()


def test_partitions_outside_the_range_are_not_rewritten(warehouse, table, rows):
    files_before = list_data_files(warehouse, table)
    warehouse.replace(table, rows((9, FEB_1, "new")), Days(start=FEB_1))
    assert (
        len(files_before & list_data_files(warehouse, table))
        == {Partitioning.DAY: 3, Partitioning.BUCKET: 0, Partitioning.NONE: 0}[
            table.split
        ]
    )


def test_upsert_writes_only_incoming_rows(warehouse, table, rows):
    paths_before = set(Path(warehouse.root).rglob("*"))
    warehouse.upsert(table, rows((4, FEB_1, "new")))
    paths_after = set(Path(warehouse.root).rglob("*"))
    assert (
        paths_before < paths_after
        and count_parquet_rows(paths_after - paths_before) == 1
    )


def test_failed_replace_preserves_existing_rows(warehouse, table, rows):
    failing_df = warehouse.read(table).withColumn(
        "note", F.when(F.col("id") == 3, F.raise_error("made to fail"))
    )
    with pytest.raises(Exception, match="made to fail"):
        warehouse.replace(table, failing_df)
    assert collect_sorted(warehouse.read(table)) == STORED_ROWS


def test_date_range_rejects_start_after_end():
    with pytest.raises(ValueError, match="after its end"):
        Days(JAN_2, JAN_1)


def test_staging_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    application_dir = Path(scratch.get_application_dir(spark))
    assert application_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    existing_df = scratch.stage(spark.range(3))
    paths_before = set(application_dir.iterdir())
    with scratch.leaving_nothing_behind(spark), scratch.staged(
        spark.range(2)
    ) as temp_df:
        assert str(application_dir) in scratch.stage(temp_df).inputFiles()[0]
    assert set(application_dir.iterdir()) == paths_before
    assert existing_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(mock_spark)


def test_failed_parallel_step_does_not_block_other_steps(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(2).count())
        )
    assert results == [2]
