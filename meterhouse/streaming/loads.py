"""Streams that load log pages and user pages into the raw layer, and raw logs into the detail layer."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from meterhouse import tables
from meterhouse.functions.expressions import named_columns
from meterhouse.operators.keyed import first_per_key, last_per_key, union_by_name
from meterhouse.plans.ingest import count_pages, upsert_snapshot
from meterhouse.plans.layers import convert_logs
from meterhouse.scratch import staged, workspace
from meterhouse.session import run_in_parallel
from meterhouse.sources.pages import (
    LOG_ITEM_SPEC,
    LOG_TEXT_SPEC,
    USER_ITEM_SPEC,
    deduplicate_keep_last,
    parse_page_items,
    with_fields,
)
from meterhouse.streaming.runner import Stream
from meterhouse.tables import FETCH_TABLES, ODS_LOGS, Table
from meterhouse.warehouse import Warehouse


@dataclass(frozen=True)
class IngestResult:
    """The number of logs a batch ``added``, and the upserted rows, if any, that ``superseded`` later fetches."""

    added: int
    superseded: DataFrame | None


def ingest_log_items(warehouse: Warehouse, items: DataFrame) -> IngestResult:
    """Deduplicate staged log items, given as JSON text, and add the new logs to the raw table.

    The earliest fetch of a log takes precedence even if it arrives last, so the stream records the fetch
    order of each row it writes. Rows from other writers are never updated. Only the items selected for
    writing are fully parsed.
    """
    count_pages(items)
    incoming = items.filter("id IS NOT NULL")
    fetch_table = FETCH_TABLES[ODS_LOGS]
    stored_fetches = warehouse.read_around(fetch_table, incoming).select(
        "id", *named_columns(standing="fetch_order")
    )
    update_keys = (
        incoming.join(stored_fetches, "id")
        .filter("fetch_order < standing")
        .select("id", "standing")
        .distinct()
    )
    with workspace(warehouse.spark, "zstd") as stager:
        candidates = union_by_name(
            incoming.join(stager(update_keys), "id"),
            warehouse.missing(ODS_LOGS, incoming),
        )
        parsed_logs = stager(
            with_fields(
                first_per_key(candidates, ["id", "standing"], "fetch_order"),
                LOG_ITEM_SPEC,
            )
        )
        insert_count, update_count = parsed_logs.selectExpr(
            "count_if(standing IS NULL)", "count(standing)"
        ).first()

        def write_changes(table: Table) -> DataFrame | None:
            if insert_count:
                warehouse.append(table, parsed_logs.filter("standing IS NULL"))
            if not update_count:
                return None
            return warehouse.read_pieces(
                table,
                warehouse.upsert(table, parsed_logs.filter("standing IS NOT NULL")),
            )

        superseded, _ = run_in_parallel(
            warehouse.spark,
            partial(write_changes, ODS_LOGS),
            partial(write_changes, fetch_table),
        )
    return IngestResult(insert_count, superseded)


def ingest_log_pages(warehouse: Warehouse, pages: DataFrame) -> IngestResult:
    with workspace(warehouse.spark, "zstd") as stager:
        return ingest_log_items(
            warehouse, stager(parse_page_items(pages, LOG_TEXT_SPEC))
        )


def upsert_user_pages(warehouse: Warehouse, pages: DataFrame) -> None:
    """Upsert users into their daily snapshot, unless a later fetch from the same day is already stored."""
    with staged(
        deduplicate_keep_last(parse_page_items(pages, USER_ITEM_SPEC), USER_ITEM_SPEC)
    ) as latest_users:
        upsert_snapshot(warehouse, tables.ODS_USERS, latest_users)


def convert_raw_logs(warehouse: Warehouse, raw_logs: DataFrame) -> None:
    """Clean raw logs and load them into the detail table, which also serves as the record of converted logs.

    A batch from the warehouse's own raw table may contain both a log and its replacement; the latest write wins.
    """
    convert_logs(
        warehouse,
        (
            last_per_key(raw_logs, ["id"], "write")
            if "write" in raw_logs.columns
            else raw_logs
        ),
    )


RAW_LOGS = Stream(tables.LOG_PAGES, ODS_LOGS, ingest_log_pages)
USER_SNAPSHOTS = Stream(tables.USER_PAGES, tables.ODS_USERS, upsert_user_pages)
DETAIL_LOGS = Stream(ODS_LOGS, tables.DWD_LOGS, convert_raw_logs)
