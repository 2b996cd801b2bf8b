"""Test that jobs detect every change through the ledgers, regardless of row counts."""

import shutil

import pytest
from hypothesis import given
from hypothesis import strategies as st

from meterhouse import tables
from meterhouse.days import day_number
from meterhouse.operators.layout import coalesce_ranges, compute_id_ranges
from meterhouse.plans import aggregates, layers, reload, upkeep
from meterhouse.plans.bookkeeping import book_new_loads
from meterhouse.tables import DWD_LOGS, DWD_REJECTED_LOGS, ODS_LOGS
from tests.support import call, corrupt_data_files, day, frame, collect_sorted


def append_logs(warehouse, *logs):
    warehouse.append(ODS_LOGS, frame(warehouse.spark, ODS_LOGS, logs))


def reload_and_convert(warehouse, *logs):
    reload.reload_logs(warehouse, frame(warehouse.spark, tables.LOG_REFETCH, logs))
    layers.convert_pending_loads(warehouse)


def test_changed_load_with_same_row_count_is_reprocessed(warehouse):
    reload_and_convert(warehouse, call(1, synced="2025-01-12"))
    reload_and_convert(
        warehouse, call(1, synced="2025-01-13"), call(2, synced="2025-01-12")
    )
    assert collect_sorted(warehouse.read(DWD_LOGS), "log_id") == [(1,), (2,)]
    assert not warehouse.ledger(ODS_LOGS).pending(layers.DETAIL)


def test_every_raw_log_is_converted_or_rejected_after_reloads(warehouse):
    reload_and_convert(warehouse, call(1, None), call(2), call(3, None), call(4, None))
    later_sync = {"synced": "2025-01-13"}
    reload_and_convert(
        warehouse,
        call(1, **later_sync),
        call(2, None, **later_sync),
        call(3, type=None, **later_sync),
    )
    assert collect_sorted(warehouse.read(DWD_LOGS), "log_id") == [(1,), (2,)]
    assert collect_sorted(warehouse.read(DWD_REJECTED_LOGS), "log_id", "lacks") == [
        (3, "type"),
        (4, "user_id"),
    ]


def test_detail_partition_rewritten_with_same_row_count_is_pending_aggregation(
    warehouse,
):
    reload_and_convert(warehouse, call(1, quota=1))
    with warehouse.ledger(DWD_LOGS).following(aggregates.FOLLOWER) as pending_days:
        assert pending_days == {day_number("2025-01-10")}
    assert not aggregates.get_unaggregated_days(warehouse)
    warehouse.replace(DWD_LOGS, warehouse.read(DWD_LOGS).replace(1, 9, "quota"))
    assert aggregates.get_unaggregated_days(warehouse) == pending_days


def test_write_during_job_stays_pending(warehouse):
    append_logs(warehouse, call(1))
    with warehouse.ledger(ODS_LOGS).following("job") as pending_days:
        append_logs(warehouse, call(2))
    assert warehouse.ledger(ODS_LOGS).pending("job") == pending_days


def test_imported_partition_is_neither_skipped_nor_duplicated(spark, warehouse):
    append_logs(warehouse, call(7))
    table_path = warehouse.path(ODS_LOGS)
    (segment,) = warehouse.ledger(ODS_LOGS).pieces()
    shutil.copytree(
        f"{table_path}/{segment.folder}", f"{table_path}/sync_date=2025-01-02"
    )
    frame(spark, ODS_LOGS, [call(3)]).drop("sync_date").write.parquet(
        f"{table_path}/sync_date=2025-01-02", "append"
    )
    for _ in range(2):
        upkeep.import_partitions(warehouse)
    assert day_number("2025-01-02") in warehouse.ledger(ODS_LOGS).pending("job")
    warehouse.insert_missing(
        ODS_LOGS,
        frame(spark, ODS_LOGS, [call(3), call(7), call(99, synced="2025-01-11")]),
    )
    assert collect_sorted(warehouse.read(ODS_LOGS), "id") == [(3,), (7,), (99,)]


@pytest.mark.parametrize("base", [0, 10**15])
def test_id_lookup_prunes_partitions_despite_outlier_ids(spark, warehouse, base):
    sync_dates = {i: f"2025-01-0{i}" for i in range(1, 6)}
    outlier_logs = [
        call(log_id, synced=sync_dates[3])
        for log_id in (-(2**63), base + 7, base + 90_000)
    ]
    append_logs(warehouse, call(base, synced="2024-12-31"))
    append_logs(
        warehouse,
        *outlier_logs,
        *(
            call(base + i * 1000 + offset, synced=sync_dates[i])
            for i in sync_dates
            for offset in range(20)
        ),
    )
    corrupt_data_files(warehouse, ODS_LOGS, sync_dates[2], sync_dates[3], sync_dates[4])
    incoming_df = frame(
        spark,
        ODS_LOGS,
        [
            call(base + offset, synced="2025-01-06")
            for offset in (1005, 1500, 5019, 5020)
        ],
    )
    new_ids = [(base + 1500,), (base + 5020,)]
    assert collect_sorted(warehouse.missing(ODS_LOGS, incoming_df), "id") == new_ids
    assert (
        collect_sorted(
            warehouse.read_pieces(
                ODS_LOGS, warehouse.insert_missing(ODS_LOGS, incoming_df)
            ),
            "id",
        )
        == new_ids
    )


def test_id_ranges_exclude_largest_gaps(spark):
    ids = [
        -(2**63),
        -1025,
        -1024,
        *range(1000, 9000),
        10**6,
        10**9,
        10**9 + 5,
        10**12,
        10**15,
        10**16,
        2**63 - 1,
        None,
    ]
    (id_ranges,) = compute_id_ranges(
        frame(spark, ODS_LOGS, [{"id": log_id} for log_id in ids]), "id"
    ).values()
    singleton_ranges = [
        (log_id, log_id)
        for log_id in (-(2**63), 10**6, 10**12, 10**15, 10**16, 2**63 - 1)
    ]
    assert id_ranges == sorted([*singleton_ranges, (-1025, 8999), (10**9, 10**9 + 5)])


@given(st.lists(st.tuples(st.integers(-50, 50), st.integers(0, 9))), st.integers(1, 60))
def test_coalesced_ranges_cover_every_id(starts_and_lengths, max_ranges):
    def expand_ids(ranges):
        return [i for low, high in ranges for i in range(low, high + 1)]

    ranges = [(start, start + length) for start, length in starts_and_lengths]
    coalesced = coalesce_ranges(ranges, max_ranges)
    assert len(coalesced) <= max_ranges and expand_ids(coalesced) == sorted(
        {*expand_ids(coalesced), *expand_ids(ranges)}
    )
    assert len(ranges) > max_ranges or set(expand_ids(coalesced)) == set(
        expand_ids(ranges)
    )


def test_only_new_files_in_partition_are_converted(warehouse):
    append_logs(warehouse, call(1))
    layers.convert_pending_loads(warehouse)
    corrupt_data_files(warehouse, ODS_LOGS)
    append_logs(warehouse, call(2))
    layers.convert_pending_loads(warehouse)
    assert collect_sorted(warehouse.read(DWD_LOGS), "log_id") == [(1,), (2,)]


def test_load_emptied_by_reload_is_removed_from_sync_records(warehouse):
    append_logs(warehouse, call(1, synced="2025-01-12"))
    book_new_loads(warehouse)
    reload.reload_logs(
        warehouse,
        frame(warehouse.spark, tables.LOG_REFETCH, [call(1, synced="2025-01-11")]),
    )
    book_new_loads(warehouse)
    assert collect_sorted(
        warehouse.read(tables.SYNC_RECORDS), "total_records", "last_sync_date"
    ) == [(1, day("2025-01-11"))]
