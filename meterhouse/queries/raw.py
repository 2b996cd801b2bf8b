"""Queries that parse fetched API pages and load them into the raw layer."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse import tables
from meterhouse.functions.times import day_bounds
from meterhouse.operators.detail import get_latest_snapshot
from meterhouse.operators.keyed import build_id_range_predicate
from meterhouse.plans import ingest, reload, reports, runs
from meterhouse.plans.bookkeeping import book_loads
from meterhouse.queries.inputs import (
    create_warehouse_from_landing,
    read_landing_table,
    create_empty_warehouse,
    source,
)
from meterhouse.sources import pages
from meterhouse.sources.filters import (
    LogFilter,
    extract_logs,
    build_latest_token_filter,
)
from meterhouse.warehouse import Warehouse


def page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each fetched log page as usable, empty, refused or malformed, and summarize its contents."""
    return pages.audit_log_pages(read_landing_table(spark, data_dir, tables.LOG_PAGES))


def fetched_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fetched pages into deduplicated raw log rows, keeping the first fetch of each log."""
    items_df = pages.parse_page_items(
        read_landing_table(spark, data_dir, tables.LOG_PAGES), pages.LOG_ITEM_SPEC
    )
    return pages.deduplicate_keep_first(items_df, pages.LOG_ITEM_SPEC).drop(
        "fetch_order"
    )


def lookup_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current name of each access token and price group."""
    warehouse = create_empty_warehouse(spark)
    ingest.sync_lookups(warehouse, source(spark, data_dir))
    return warehouse.read(tables.ODS_LOOKUPS)


def searched_logs(
    spark: SparkSession, data_dir: str, filters: Mapping[str, LogFilter]
) -> DataFrame:
    """Return the logs matching the named ``filters``, plus the most recently used token's as ``latest_token``."""
    raw_logs_df = read_landing_table(spark, data_dir)
    token_filter = build_latest_token_filter(raw_logs_df)
    return extract_logs(
        raw_logs_df,
        {**filters, "latest_token": token_filter} if token_filter else filters,
    )


def latest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot of the user accounts."""
    return get_latest_snapshot(read_landing_table(spark, data_dir, tables.ODS_USERS))


def full_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync all pages and return the raw log table, with ``is_new`` flagging the inserted logs."""
    warehouse = create_warehouse_from_landing(spark, data_dir)
    new_ids_df = ingest.sync_full(warehouse, source(spark, data_dir)).logs.ids
    return _label_raw_logs(
        warehouse, new_ids_df.selectExpr("id", "true AS is_new"), is_new=False
    )


def incremental_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly incremental sync and read back the appended logs."""
    warehouse = create_warehouse_from_landing(spark, data_dir)
    load_result = ingest.sync_incremental(warehouse, source(spark, data_dir)).logs
    return warehouse.read(tables.ODS_LOGS).filter(F.col("id") > load_result.mark)


def nightly_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a nightly ingest and summarize the raw tables: total and loaded rows, logs by type and sync metadata."""
    warehouse = create_warehouse_from_landing(spark, data_dir)
    return reports.summarize_raw_layer(
        warehouse, runs.nightly_ingest(warehouse, source(spark, data_dir))
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user and channel pages and report each snapshot's row count and changes."""
    warehouse = create_warehouse_from_landing(
        spark, data_dir, tables.ODS_USERS, tables.ODS_CHANNELS
    )
    return reports.summarize_snapshots(
        warehouse, ingest.refresh_snapshots(warehouse, source(spark, data_dir))
    )


def user_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fetched user pages and return all user snapshots."""
    return _load_snapshots(spark, data_dir, tables.USER_PAGES)


def channel_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fetched channel pages and return all channel snapshots."""
    return _load_snapshots(spark, data_dir, tables.CHANNEL_PAGES)


def time_range_reload(
    spark: SparkSession, data_dir: str, start: str, end: str
) -> DataFrame:
    """Reload a local time range and return the raw log table with each log's ``outcome``."""
    warehouse = create_warehouse_from_landing(spark, data_dir, tables.ODS_LOGS)
    outcomes_df = reload.reload_time_range(
        warehouse, read_landing_table(spark, data_dir, tables.LOG_REFETCH), start, end
    )
    return _label_raw_logs(warehouse, outcomes_df, outcome="kept")


def id_range_reload(spark: SparkSession, data_dir: str, day: date) -> DataFrame:
    """Reload the ID range of the logs stored for ``day`` and return the raw log table with each log's ``outcome``."""
    warehouse = create_warehouse_from_landing(spark, data_dir, tables.ODS_LOGS)
    day_logs_df = read_landing_table(spark, data_dir).filter(
        F.col("created_at").between(*day_bounds(day, warehouse.zone))
    )
    min_id, max_id = day_logs_df.selectExpr("min(id)", "max(id)").first()
    if min_id is None:
        return warehouse.read(tables.ODS_LOGS).withColumn("outcome", F.lit("kept"))
    outcomes_df = reload.reload_id_range(
        warehouse,
        read_landing_table(spark, data_dir, tables.LOG_REFETCH),
        min_id,
        max_id,
    )
    return _label_raw_logs(warehouse, outcomes_df, outcome="kept")


def load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record all loads and return the sync metadata row for each raw table."""
    warehouse = create_empty_warehouse(spark)
    book_loads(
        warehouse,
        {
            table: read_landing_table(spark, data_dir, table)
            for table in tables.RAW_LAYER
        },
    )
    return warehouse.read(tables.SYNC_RECORDS)


def _load_snapshots(
    spark: SparkSession, data_dir: str, pages_table: tables.Table
) -> DataFrame:
    spec = ingest.SNAPSHOT_SOURCES[pages_table]
    warehouse = create_warehouse_from_landing(spark, data_dir, spec.table)
    ingest.load_snapshot(
        warehouse, read_landing_table(spark, data_dir, pages_table), spec
    )
    return warehouse.read(spec.table)


def _label_raw_logs(
    warehouse: Warehouse, labels_df: DataFrame, **defaults: bool | str
) -> DataFrame:
    """Left-join labels to the raw logs, filling nulls with ``defaults``. Only the labeled ID range is joined."""
    raw_logs_df = warehouse.read(tables.ODS_LOGS)
    in_id_range = build_id_range_predicate(labels_df, "id")
    labeled_df = raw_logs_df.filter(in_id_range).join(labels_df, "id", "left")
    return labeled_df.unionByName(
        raw_logs_df.filter(~in_id_range), allowMissingColumns=True
    ).fillna(defaults)
