"""Repair inconsistencies between warehouse layers. Restored logs go through the standard cleaning."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse import tables
from meterhouse.days import Days
from meterhouse.functions.times import day_bounds
from meterhouse.operators import gaps
from meterhouse.operators.detail import clean_logs
from meterhouse.operators.keyed import filter_to_id_range, drop_exact_duplicates
from meterhouse.plans import aggregates, layers
from meterhouse.plans.export import export_dashboard
from meterhouse.scratch import stage, workspace
from meterhouse.session import run_in_parallel
from meterhouse.warehouse import Warehouse

log = logging.getLogger(__name__)

MAX_BROADCAST_IDS = 5_000_000


@dataclass(frozen=True)
class RepairResult:
    """Gaps found by a repair. Each field holds the output of the same-named function in ``operators.gaps``."""

    unconverted_logs: DataFrame
    days_without_funnel: DataFrame


def repair_warehouse(
    warehouse: Warehouse,
    raw_logs: DataFrame,
    as_of: date | None = None,
    document: str | None = None,
) -> RepairResult:
    """Convert every raw log missing from the detail table, and restate the aggregates and metrics.

    The layers are compared by id only. A single restored log can change cumulative values on all
    later days, so the metrics are restated in full.
    """
    unconverted, _ = run_in_parallel(
        warehouse.spark,
        lambda: stage(gaps.unconverted_logs(raw_logs, warehouse.read(tables.DWD_LOGS))),
        lambda: layers.set_aside(warehouse, raw_logs),
    )
    layers.add_to_detail(
        warehouse, _prune_to_ids(raw_logs, unconverted.filter("convertible"))
    )
    logs = warehouse.read(tables.DWD_LOGS)
    funnel = warehouse.read(tables.ADS_FUNNEL_DAILY)
    missing_funnel_days, _ = run_in_parallel(
        warehouse.spark,
        lambda: stage(gaps.days_without_funnel(logs, funnel)),
        lambda: aggregates.refresh_aggregates(warehouse, as_of),
    )
    layers.build_metrics(warehouse)
    export_dashboard(warehouse, document)
    return RepairResult(unconverted, missing_funnel_days)


def _prune_to_ids(raw_logs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Prune to the partitions containing ``target_ids``, and filter by id if there are few enough to broadcast."""
    counts_by_partition = dict(
        target_ids.groupBy(F.unix_date("sync_date")).count().collect()
    )
    pruned_logs = raw_logs.filter(Days.of(counts_by_partition).cover("sync_date"))
    if sum(counts_by_partition.values()) > MAX_BROADCAST_IDS:
        return pruned_logs
    return pruned_logs.join(F.broadcast(target_ids.select("id")), "id", "left_semi")


def backfill_day(
    warehouse: Warehouse,
    raw_logs: DataFrame,
    day: date,
    as_of: date | None = None,
    document: str | None = None,
) -> list[str]:
    """Atomically rebuild one day's detail rows, aggregates and funnel row from the raw logs.

    If a correction moved a log into this day, its row on the original day is deleted to avoid double counting.
    Other days are otherwise unchanged. Days that lost or should gain a log are returned and logged, since they
    also need a backfill.
    """
    logs = clean_logs(
        raw_logs.filter(F.col("created_at").between(*day_bounds(day, warehouse.zone))),
        warehouse.zone,
    )
    day_range = Days(day, day)
    with warehouse.transaction() as txn:
        affected_days = _reconcile_moved_logs(txn, raw_logs, logs, day_range)
        txn.replace(tables.DWD_LOGS, drop_exact_duplicates(logs, ["log_id"]), day_range)
        aggregates.refresh_aggregates(txn, as_of)
        layers.build_metrics(txn, day_range, only=(tables.ADS_FUNNEL_DAILY,))
    if affected_days:
        log.warning(
            "logs have moved between %s and other days; backfill these too: %s",
            day,
            ", ".join(affected_days),
        )
    export_dashboard(warehouse, document)
    return affected_days


def _reconcile_moved_logs(
    warehouse: Warehouse, raw_logs: DataFrame, rebuilt_logs: DataFrame, days: Days
) -> list[str]:
    """Delete the old rows of logs that moved into ``days``, and return the other dates logs moved from or to."""
    old_ids = warehouse.read(tables.DWD_LOGS, days).select("log_id")
    new_ids = rebuilt_logs.select("log_id")
    is_other_day = ~days.cover("log_date")
    with workspace(warehouse.spark) as materialize:
        added_ids = materialize(new_ids.subtract(old_ids))
        removed_ids = materialize(old_ids.subtract(new_ids))
        stored_logs = warehouse.read_around(tables.DWD_LOGS, added_ids).filter(
            is_other_day
        )
        stale_rows = materialize(stored_logs.join(added_ids, "log_id", "left_semi"))
        if not stale_rows.isEmpty():
            warehouse.delete(tables.DWD_LOGS, stale_rows)
        candidates = clean_logs(
            filter_to_id_range(raw_logs, removed_ids.toDF("id"), "id"), warehouse.zone
        ).filter(is_other_day)
        moved_logs = stale_rows.unionByName(
            candidates.join(removed_ids, "log_id", "left_semi")
        )
        return sorted(
            row[0]
            for row in moved_logs.selectExpr("string(log_date)").distinct().collect()
        )
