"""Layer builds and end-to-end pipeline runs. Each uses a new warehouse and returns a final report.

The run date defaults to today.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse import tables
from meterhouse.days import Days
from meterhouse.operators import layout
from meterhouse.operators.detail import clean_logs
from meterhouse.operators.keyed import drop_exact_duplicates
from meterhouse.plans import (
    aggregates,
    layers,
    recovery,
    reports,
    runs,
    statements,
    upkeep,
)
from meterhouse.queries.inputs import (
    create_warehouse_from_landing,
    read_landing_table,
    create_empty_warehouse,
    source,
)
from meterhouse.warehouse import TARGET_FILE_BYTES, Warehouse


def detail_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the detail layer and summarize it by log type."""
    warehouse = create_empty_warehouse(spark)
    layers.build_detail(
        warehouse,
        read_landing_table(spark, data_dir),
        read_landing_table(spark, data_dir, tables.ODS_USERS),
    )
    return reports.summarize_detail_layer(warehouse)


def aggregate_layer(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Build the aggregate layer and report each table's row count, calls and date range."""
    return reports.summarize_aggregate_layer(
        _build_aggregated_warehouse(spark, data_dir, as_of)
    )


def metric_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the metric layer and report each table's row count, users and date range."""
    warehouse = _build_aggregated_warehouse(spark, data_dir)
    layers.build_current_metrics(warehouse)
    return reports.summarize_metric_layer(warehouse)


def first_load(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Run the initial load from API pages to dashboard and report each table's row count and date range."""
    warehouse = create_warehouse_from_landing(spark, data_dir)
    runs.full_load(warehouse, source(spark, data_dir), as_of)
    return reports.all_layers(warehouse)


def nightly_summary(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Build a warehouse from the raw tables, run one nightly update and return the daily summary.

    The ``refreshed`` column flags the rows that the update recomputed.
    """
    warehouse, nightly_result = _build_and_run_nightly(spark, data_dir, today)
    return warehouse.read(tables.ADS_DAILY_SUMMARY).withColumn(
        "refreshed", nightly_result.metric_days.cover("stat_date")
    )


def nightly_series(spark: SparkSession, data_dir: str, days: Days) -> DataFrame:
    """Build a warehouse from the raw tables, run the nightly batch for each of ``days`` and return per-run stats."""
    if not (days.start and days.end):
        raise ValueError("the range of nights needs both ends")
    warehouse = create_warehouse_from_landing(spark, data_dir)
    runs.build_all(warehouse, days.start)
    for day_offset in range((days.end - days.start).days + 1):
        runs.run_nightly_batch(
            warehouse, source(spark, data_dir), days.start + timedelta(days=day_offset)
        )
    return warehouse.read(tables.SYNC_NIGHTS).drop("finished_at")


def user_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's masked logs in order, with running totals of calls, charges and payments."""
    warehouse = create_empty_warehouse(spark)
    layers.add_to_detail(warehouse, read_landing_table(spark, data_dir))
    statements.update_statements(warehouse)
    return warehouse.read(tables.DWS_USER_STATEMENT)


def compacted_detail(
    spark: SparkSession, data_dir: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Write the detail logs with the file layout of daily loads, compact them and summarize each day."""
    warehouse = create_empty_warehouse(spark)
    table_by_sync_date = replace(tables.DWD_LOGS, date_column="sync_date")
    logs_df = clean_logs(
        read_landing_table(spark, data_dir), warehouse.zone, "sync_date"
    )
    if files_per_day := layout.measure_load(table_by_sync_date, logs_df).files_per_day:
        repartitioned_df = layout.into_files(
            table_by_sync_date,
            drop_exact_duplicates(logs_df, table_by_sync_date.key),
            files_per_day,
        )
        warehouse.append(tables.DWD_LOGS, repartitioned_df, rebalance=False)
    snapshot_before = warehouse.frozen()
    upkeep.compact(warehouse, file_bytes)

    summary_df = reports.summarize_compacted_days(snapshot_before, warehouse)
    load_counts_df = logs_df.groupBy("log_date").agg(
        F.count_distinct("sync_date").alias("load_count")
    )
    return summary_df.join(load_counts_df, "log_date").select(
        *summary_df.columns[:-2], "load_count", *summary_df.columns[-2:]
    )


def stale_metrics(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Recompute the metric dates left stale by a nightly update and count the discrepancies per day."""
    warehouse, _ = _build_and_run_nightly(spark, data_dir, today)
    return recovery.restate_stale_metrics(warehouse, today)


def outage_recovery(
    spark: SparkSession, data_dir: str, start: str, end: str, as_of: date | None = None
) -> DataFrame:
    """Build a warehouse from the raw logs, backfill a local time range and summarize each day after recovery."""
    warehouse = create_warehouse_from_landing(spark, data_dir, tables.ODS_LOGS)
    runs.build_all(warehouse, as_of)
    outcomes_df = recovery.recover_outage(
        warehouse,
        read_landing_table(spark, data_dir, tables.LOG_REFETCH),
        start,
        end,
        as_of,
    )
    return reports.summarize_recovered_days(warehouse, outcomes_df)


def _build_and_run_nightly(
    spark: SparkSession, data_dir: str, today: date | None
) -> tuple[Warehouse, runs.NightlyResult]:
    warehouse = create_warehouse_from_landing(spark, data_dir)
    runs.build_all(warehouse, today)
    return warehouse, runs.daily_update(warehouse, source(spark, data_dir), today)


def _build_aggregated_warehouse(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> Warehouse:
    warehouse = create_empty_warehouse(spark)
    layers.convert_logs(warehouse, read_landing_table(spark, data_dir))
    aggregates.build_aggregates(warehouse, as_of=as_of)
    return warehouse
