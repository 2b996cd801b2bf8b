"""Outage recovery: find missing logs, reload them through every layer, and restate stale metrics."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame

from meterhouse import tables
from meterhouse.days import Days, collect_distinct_days
from meterhouse.operators.gaps import compare_by_day
from meterhouse.operators.missing import build_recovery_plan
from meterhouse.plans import aggregates, layers, runs
from meterhouse.plans.export import export_dashboard
from meterhouse.plans.reload import reload_time_range
from meterhouse.scratch import stage
from meterhouse.session import run_in_parallel
from meterhouse.sources.pages import LOG_TIMESTAMP_SPEC, parse_page_items
from meterhouse.tables import Table
from meterhouse.warehouse import Warehouse, conform_to_schema


def plan_recovery(
    warehouse: Warehouse, log_pages: DataFrame, refetched: DataFrame
) -> DataFrame:
    """Return the id ranges missing from the raw log table, each with its recovery action. Modifies no tables."""
    source_logs = parse_page_items(log_pages, LOG_TIMESTAMP_SPEC).filter(
        "id IS NOT NULL"
    )
    return build_recovery_plan(warehouse.read(tables.ODS_LOGS), source_logs, refetched)


def recover_outage(
    warehouse: Warehouse,
    refetched: DataFrame,
    start: str,
    end: str,
    as_of: date | None = None,
    document: str | None = None,
) -> DataFrame:
    """Reload the logs from ``start`` through ``end`` (local times) and propagate them to the dashboard.

    Existing detail rows are left unchanged. Returns each reloaded ``id`` with its status in ``fate``:
    'restored' if it was missing from the raw table, 'corrected' if it had been rejected, and otherwise
    'kept'. An interrupted job can be rerun and produces the same tables.
    """
    outcomes = reload_time_range(warehouse, refetched, start, end)
    rejected = warehouse.read(tables.DWD_REJECTED_LOGS).selectExpr(
        "log_id AS id", "true AS was_rejected"
    )
    status_expr = "CASE WHEN outcome = 'inserted' THEN 'restored' WHEN was_rejected THEN 'corrected' ELSE 'kept' END AS fate"
    statuses = stage(
        outcomes.join(rejected, "id", "left").selectExpr("id", status_expr)
    )
    runs.catch_up(warehouse, as_of)
    export_dashboard(warehouse, document)
    return statuses


def restate_stale_metrics(
    warehouse: Warehouse, as_of: date | None = None, document: str | None = None
) -> DataFrame:
    """Check every day of the daily metric tables, overwrite the stale days, and export the dashboard.

    The nightly update leaves older days as published, even though late-arriving logs and new paying
    users affect them. Returns the comparison made before restating, per table and day.
    """
    layers.convert_pending_loads(warehouse)
    if aggregates.is_lagging(warehouse):
        aggregates.refresh_aggregates(warehouse, as_of)

    def restate_table(table: Table, expected: DataFrame) -> DataFrame:
        comparison = stage(
            compare_by_day(
                table, warehouse.read(table), conform_to_schema(table, expected)
            )
        )
        if stale_days := collect_distinct_days(
            comparison.filter("restated"), "stat_date"
        ):
            warehouse.replace(table, expected, Days.of(stale_days))
        return comparison

    daily_metrics = [
        pair
        for pair in layers.compute_current_metrics(warehouse).items()
        if pair[0] not in layers.DATED_ANALYSIS_TABLES
    ]
    comparisons = run_in_parallel(
        warehouse.spark, *(partial(restate_table, *pair) for pair in daily_metrics)
    )
    export_dashboard(warehouse, document)
    return reduce(DataFrame.union, comparisons)
