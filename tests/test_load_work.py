"""Ingestion avoids redundant parsing and shuffling, and distributes work evenly across tasks."""

import pytest
from pyspark.sql import functions as F

from meterhouse.operators import layout, skew
from meterhouse.plans import ingest, layers
from meterhouse.sources import pages
from meterhouse.streaming import loads
from meterhouse.tables import DWD_LOGS, LOG_PAGES, ODS_LOGS
from tests.support import (
    to_api_item,
    call,
    frame,
    page,
    collect_sorted,
    count_shuffled_rows,
)


def test_load_parses_pages_once(spark, warehouse, monkeypatch):
    open_calls = []
    original_open_pages = pages.open_pages
    monkeypatch.setattr(
        pages,
        "open_pages",
        lambda *args: open_calls.append(1) or original_open_pages(*args),
    )
    warehouse.append(ODS_LOGS, frame(spark, ODS_LOGS, [call(1, quota=0)]))
    log_pages = [
        page(
            page_no,
            [
                to_api_item(call(log_id, quota=page_no))
                for log_id in (page_no, page_no + 1)
            ],
        )
        for page_no in (2, 1)
    ]
    assert ingest.load_logs(warehouse, frame(spark, LOG_PAGES, log_pages)).added == 2
    assert collect_sorted(warehouse.read(ODS_LOGS), "id", "quota") == [
        (1, 0),
        (2, 1),
        (3, 2),
    ]
    assert len(open_calls) == 1


def test_repartition_distributes_dates_evenly_in_one_shuffle(spark, capsys):
    logs_df = frame(
        spark, ODS_LOGS, [call(i, synced=f"2025-01-{i:02}") for i in range(1, 17)] * 2
    )
    repartitioned_df = layout.repartition_for_write(
        ODS_LOGS, logs_df, layout.measure_load(ODS_LOGS, logs_df)
    )
    repartitioned_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert (
        collect_sorted(
            repartitioned_df.groupBy(F.spark_partition_id()).count(), "count"
        )
        == [(2,)] * 8
    )


def test_stream_deduplicates_before_parsing_all_fields(spark, warehouse, monkeypatch):
    parsed_ids = []

    def with_fields_spy(items_df, spec):
        parsed_ids.append(collect_sorted(items_df, "id"))
        return pages.with_fields(items_df, spec)

    monkeypatch.setattr(loads, "with_fields", with_fields_spy)
    warehouse.append(ODS_LOGS, frame(spark, ODS_LOGS, [call(1, quota=0)]))
    for batch in ({5: [1, 2, 3], 6: [2, 3]}, {3: [1, 3], 4: [3, 4], 7: [2, 4]}):
        log_pages = [
            page(page_no, [to_api_item(call(log_id, quota=page_no)) for log_id in ids])
            for page_no, ids in batch.items()
        ]
        loads.ingest_log_pages(warehouse, frame(spark, LOG_PAGES, log_pages))
    assert parsed_ids == [[(2,), (3,)], [(3,), (4,)]]
    assert collect_sorted(warehouse.read(ODS_LOGS), "id", "quota") == [
        (1, 0),
        (2, 5),
        (3, 3),
        (4, 4),
    ]


def test_nightly_batch_in_one_split_of_large_input_is_parsed_on_all_cores(
    spark, monkeypatch
):
    monkeypatch.setattr(pages, "SMALL_INPUT_BYTES", 0)
    page_exprs = (
        "TIMESTAMP_NTZ '2025-01-11' AS fetched_at",
        "1 AS page_no",
        f"'{page(0, [{'id': 1}])['body']}' AS body",
    )
    nightly_df = (
        spark.range(0, 8000, 1, 4)
        .selectExpr("id AS page_id", *page_exprs)
        .filter("page_id < 2000")
    )
    partition_assignments = collect_sorted(
        pages.parse_page_items(nightly_df, pages.LOG_TIMESTAMP_SPEC).select(
            F.spark_partition_id(), "id"
        )
    )
    assert len(partition_assignments) == 2000 and set(partition_assignments) == {
        (i, 1) for i in range(spark.sparkContext.defaultParallelism)
    }


def test_existing_logs_are_not_reshuffled(spark, warehouse):
    logs_df = frame(
        spark, ODS_LOGS, map(call, [-(2**63), *range(-2500, 2500), 2**63 - 1])
    )
    layers.add_to_detail(warehouse, logs_df.filter("id NOT IN (-1025, -1, 63, 1024)"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert (
            count_shuffled_rows(spark, lambda: layers.add_to_detail(warehouse, logs_df))
            < 5000
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert collect_sorted(warehouse.read(DWD_LOGS), "log_id") == collect_sorted(
        logs_df, "id"
    )


@pytest.mark.parametrize("copies", [2, 50])
def test_existing_rows_are_preserved_when_ids_exceed_broadcast_limit(
    spark, warehouse, monkeypatch, copies
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(layout, "ROWS_PER_FILE", 40)
    warehouse.append(
        ODS_LOGS,
        frame(spark, ODS_LOGS, [call(log_id, quota=0) for log_id in (1, 2, 3)]),
    )
    incoming_logs = [
        call(1),
        call(2, None),
        call(3, 9, synced="2025-01-12"),
        call(4, None),
        call(5, synced="2025-01-12"),
    ]
    incoming_df = frame(spark, ODS_LOGS, incoming_logs * copies)
    assert collect_sorted(
        warehouse.missing(ODS_LOGS, incoming_df).distinct(), "id"
    ) == [(4,), (5,)]
    warehouse.insert_missing(ODS_LOGS, incoming_df)
    assert collect_sorted(warehouse.read(ODS_LOGS), "id", "quota") == [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, None),
        (5, None),
    ]
