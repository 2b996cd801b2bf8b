"""Ingestion of fetched pages into the raw layer."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse import tables
from meterhouse.days import Days, collect_distinct_days
from meterhouse.functions.expressions import named_columns
from meterhouse.ledger import Piece
from meterhouse.operators.keyed import prefilter_by_keys
from meterhouse.plans.intake import PageLoader, consume_new_pages
from meterhouse.scratch import stage, staged, workspace
from meterhouse.session import run_in_parallel
from meterhouse.sources import pages as paged
from meterhouse.sources.landing import Landing
from meterhouse.tables import FETCH_TABLES, ODS_LOGS, Table
from meterhouse.warehouse import Warehouse, atomic

log = logging.getLogger(__name__)

SNAPSHOT_SOURCES = {
    tables.USER_PAGES: paged.USER_ITEM_SPEC,
    tables.CHANNEL_PAGES: paged.CHANNEL_ITEM_SPEC,
}


@dataclass(frozen=True)
class PageCounts:
    """Item and failure counts for a batch of pages."""

    items: int
    items_without_id: int
    failed_pages: int


@dataclass(frozen=True)
class LogLoadResult:
    """The result of a log load, including the appended ``ids``.

    Skipped items were duplicates, already stored, or at or below the high-water ``mark``.
    """

    ids: DataFrame
    added: int
    skipped: int
    mark: int | None
    pages: PageCounts


@dataclass(frozen=True)
class Sync:
    """The result of loading the logs and both snapshots, with the number of new pages across all three sources."""

    logs: LogLoadResult
    snapshot_changes: DataFrame
    new_pages: int

    def loaded_rows(self) -> dict[str, int]:
        """Return the number of rows appended or replaced in each raw table."""
        change_counts = self.snapshot_changes.groupBy("table_name").agg(
            F.expr("sum(inserted_count + replaced_count)")
        )
        row_counts = {ODS_LOGS.name: self.logs.added, **dict(change_counts.collect())}
        return {table.name: row_counts.get(table.name, 0) for table in tables.RAW_LAYER}


def import_raw_tables(
    warehouse: Warehouse, landing: Landing, *raw_tables: Table
) -> None:
    """Import raw tables exported from another store (all three by default), inserting only missing rows."""

    def import_table(table: Table) -> None:
        warehouse.insert_missing(table, landing.read(table))

    run_in_parallel(
        warehouse.spark,
        *(partial(import_table, table) for table in raw_tables or tables.RAW_LAYER),
    )


def sync_full(warehouse: Warehouse, landing: Landing) -> Sync:
    """Scan all log pages, including consumed ones, append any missing logs and refresh the snapshots."""
    return _sync_sources(
        warehouse,
        landing,
        lambda txn, _: load_logs(txn, landing.read(tables.LOG_PAGES)),
    )


def sync_incremental(
    warehouse: Warehouse, landing: Landing, until: datetime | None = None
) -> Sync:
    """Run the nightly sync: append logs above the highest stored ID and refresh the snapshots.

    Only unconsumed pages are read. If ``until`` is set, they are limited to those fetched before that UTC time.
    """
    return _sync_sources(warehouse, landing, load_new_logs, until)


def _sync_sources(
    warehouse: Warehouse,
    landing: Landing,
    log_loader: PageLoader,
    until: datetime | None = None,
) -> Sync:
    loaders = {tables.LOG_PAGES: log_loader, **_SNAPSHOT_LOADERS}
    (log_result, user_changes, channel_changes), new_page_count = _consume_new_pages(
        warehouse, landing, loaders, until
    )
    return Sync(log_result, user_changes.union(channel_changes), new_page_count)


def _consume_new_pages(
    warehouse: Warehouse,
    landing: Landing,
    loaders: Mapping[Table, PageLoader],
    until: datetime | None = None,
) -> tuple[tuple, int]:
    """Run each loader on its source's new pages and return the results and the total page count.

    Each source is committed independently, even if another fails.
    """
    tasks = (
        partial(consume_new_pages, warehouse, landing, source, loader, until)
        for source, loader in loaders.items()
    )
    results, page_counts = zip(*run_in_parallel(warehouse.spark, *tasks))
    return results, sum(page_counts)


@atomic
def load_logs(
    warehouse: Warehouse, pages: DataFrame, above: int | None = None
) -> LogLoadResult:
    """Append the first occurrence of each log not yet stored, optionally only for IDs ``above`` a high-water mark.

    Each page is read once. Filtering and deduplication use only the IDs, and only the remaining rows are fully parsed.
    """
    is_eligible = F.col("id").isNotNull() if above is None else F.col("id") > above
    with workspace(warehouse.spark, "zstd") as materialize:
        items = materialize(
            paged.parse_page_items(pages, paged.LOG_TEXT_SPEC).withColumn(
                "text", F.when(is_eligible, F.col("text"))
            )
        )
        counts = count_pages(items)
        deduplicated = paged.deduplicate_keep_first(
            warehouse.missing(ODS_LOGS, items.filter(is_eligible)), paged.LOG_TEXT_SPEC
        )
        new_logs = materialize(paged.with_fields(deduplicated, paged.LOG_ITEM_SPEC))
        new_ids = stage(new_logs.select("id"))
        if added_count := new_ids.count():
            warehouse.append(ODS_LOGS, new_logs)
    result = LogLoadResult(
        new_ids,
        added_count,
        counts.items - counts.items_without_id - added_count,
        above,
        counts,
    )
    log.info("logs: %d added, %d skipped", result.added, result.skipped)
    return result


@atomic
def load_new_logs(warehouse: Warehouse, pages: DataFrame) -> LogLoadResult:
    """Append logs above the high-water mark: the highest ID recorded in the ledger, or 0 if the table is empty."""
    return load_logs(warehouse, pages, above=warehouse.ledger(ODS_LOGS).highest_id)


def count_pages(items: DataFrame) -> PageCounts:
    """Count the output of :func:`meterhouse.sources.pages.parse_page_items`, warning about failed pages and missing IDs."""
    counts = PageCounts(
        *items.selectExpr(
            "count_if(page_status = 'ok')",
            "count_if(page_status = 'ok' AND id IS NULL)",
            "count_if(page_status IN ('malformed', 'error'))",
        ).first()
    )
    if counts.failed_pages or counts.items_without_id:
        log.warning(
            "ignoring %d failed pages, %d items without id",
            counts.failed_pages,
            counts.items_without_id,
        )
    return counts


def refresh_snapshots(warehouse: Warehouse, landing: Landing) -> DataFrame:
    """Load new user and channel pages. Each source is committed even if the other fails."""
    (user_changes, channel_changes), _ = _consume_new_pages(
        warehouse, landing, _SNAPSHOT_LOADERS
    )
    return user_changes.union(channel_changes)


@atomic
def load_snapshot(
    warehouse: Warehouse, pages: DataFrame, shape: paged.ItemSpec
) -> DataFrame:
    """Upsert each item's latest record per day into that day's snapshot, and return daily insert and replace counts."""
    table = shape.table
    previous_version = warehouse.frozen()
    with staged(
        paged.deduplicate_keep_last(paged.parse_page_items(pages, shape), shape)
    ) as rows:
        written_pieces = upsert_snapshot(warehouse, table, rows)
    existing_keys = previous_version.read(
        table, Days.of(piece.day for piece in written_pieces)
    ).selectExpr(*table.key, "true AS was_stored")
    return (
        warehouse.read_pieces(table, written_pieces)
        .join(existing_keys, list(table.key), "left")
        .groupBy(*named_columns(table_name=f"'{table.name}'"), "sync_date")
        .agg(
            *named_columns(
                inserted_count="count_if(was_stored IS NULL)",
                replaced_count="count(was_stored)",
            )
        )
    )


@atomic
def upsert_snapshot(warehouse: Warehouse, table: Table, rows: DataFrame) -> list[Piece]:
    """Upsert staged rows, skipping any whose key is already stored with a later ``fetch_order``."""
    if warehouse.is_written(FETCH_TABLES[table]):
        if "sync_date" in table.key:
            stored_fetches = warehouse.read(
                FETCH_TABLES[table], Days.of(collect_distinct_days(rows, "sync_date"))
            )
        else:
            stored_fetches = prefilter_by_keys(
                warehouse.read(FETCH_TABLES[table]).drop("sync_date"), rows, table.key
            )
        rows = rows.join(
            stored_fetches.withColumnRenamed("fetch_order", "standing"),
            list(table.key),
            "left",
        )
        rows = rows.filter("standing IS NULL OR standing <= fetch_order")
    return run_in_parallel(
        warehouse.spark,
        *(
            partial(warehouse.upsert, target, rows)
            for target in (table, FETCH_TABLES[table])
        ),
    )[0]


_SNAPSHOT_LOADERS = {
    source: partial(load_snapshot, shape=spec)
    for source, spec in SNAPSHOT_SOURCES.items()
}


def sync_lookups(warehouse: Warehouse, landing: Landing) -> int:
    """Load unconsumed token and price group pages and return the page count."""
    _, new_page_count = consume_new_pages(
        warehouse, landing, tables.LOOKUP_PAGES, load_lookups
    )
    return new_page_count


def load_lookups(warehouse: Warehouse, pages: DataFrame) -> None:
    """Upsert the latest record for each token and price group, unless the lookup table has a newer one."""
    with staged(
        paged.deduplicate_keep_last(
            paged.parse_page_items(pages, paged.LOOKUP_ITEM_SPEC),
            paged.LOOKUP_ITEM_SPEC,
        )
    ) as rows:
        upsert_snapshot(warehouse, tables.ODS_LOOKUPS, rows)
