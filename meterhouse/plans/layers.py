"""Build the detail layer from the raw layer, and the metric layer from the aggregates."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse import tables
from meterhouse.days import ALL_DAYS, Days
from meterhouse.functions.expressions import named_columns
from meterhouse.ledger import Piece
from meterhouse.operators import dashboard, detail, metrics
from meterhouse.plans import aggregates
from meterhouse.scratch import staged
from meterhouse.session import run_in_parallel, log_rows
from meterhouse.tables import Table
from meterhouse.warehouse import Warehouse, atomic

log = logging.getLogger(__name__)

# Consumer name under which the detail layer tracks its progress in the raw log ledger.
DETAIL = "detail"

# Point-in-time analyses. Each run writes its results under the latest date and retains earlier dates.
DATED_ANALYSIS_TABLES = (tables.ADS_ACTIVATION_ANALYSIS, tables.ADS_REPURCHASE_ANALYSIS)


@atomic
def convert_logs(warehouse: Warehouse, raw_logs: DataFrame) -> list[Piece]:
    """Append logs missing from the detail table, regardless of id order, and quarantine invalid ones.

    Returns the pieces added to the detail table.
    """
    steps = (partial(step, warehouse, raw_logs) for step in (add_to_detail, set_aside))
    return run_in_parallel(warehouse.spark, *steps)[0]


def add_to_detail(warehouse: Warehouse, raw_logs: DataFrame) -> list[Piece]:
    """Clean and append the valid logs that are missing from the detail table."""
    return warehouse.insert_missing(
        tables.DWD_LOGS, detail.clean_logs(raw_logs, warehouse.zone)
    )


@atomic
def set_aside(warehouse: Warehouse, raw_logs: DataFrame) -> None:
    """Quarantine invalid logs, so that every raw log is in either the detail table or the rejected table.

    A log that has since been corrected is removed from the rejected table. A log that was converted
    before a reload made it invalid keeps its detail row and is not rejected.
    """
    table = tables.DWD_REJECTED_LOGS
    if warehouse.is_written(table):
        missing_fields = raw_logs.selectExpr(
            "id AS log_id", f"{detail.MISSING_FIELDS_EXPR} AS lacks_now"
        )
        changed = (
            warehouse.read_around(table, missing_fields)
            .join(missing_fields, "log_id")
            .filter("lacks <> lacks_now")
        )
        if not changed.isEmpty():
            warehouse.delete(table, changed)
    warehouse.insert_missing(
        table, warehouse.missing(tables.DWD_LOGS, detail.get_rejected_logs(raw_logs))
    )


@atomic
def take_back(warehouse: Warehouse, raw_logs: DataFrame) -> None:
    """Delete the detail and rejected rows for the given raw logs, so that they can be reprocessed."""
    ids = raw_logs.selectExpr("id AS log_id")
    for table in (tables.DWD_LOGS, tables.DWD_REJECTED_LOGS):
        warehouse.delete(
            table, warehouse.read_around(table, ids).join(ids, "log_id", "left_semi")
        )


def convert_load(warehouse: Warehouse, raw_logs: DataFrame) -> DataFrame:
    """Run :func:`convert_logs` and return daily counts of added rows and late rows (below the previous max id)."""
    (previous_max_id,) = warehouse.read(tables.DWD_LOGS).agg(F.max("log_id")).first()
    added = warehouse.read_pieces(tables.DWD_LOGS, convert_logs(warehouse, raw_logs))
    counts = named_columns(
        added_count="count(*)",
        late_count=F.count_if(F.col("log_id") < F.lit(previous_max_id)),
    )
    return added.groupBy("log_date").agg(*counts)


@atomic
def convert_pending_loads(warehouse: Warehouse) -> list[Piece]:
    """Run :func:`convert_logs` incrementally, reading only the raw logs written since the last run."""
    ledger = warehouse.ledger(tables.ODS_LOGS)
    with ledger.following(DETAIL):
        new_pieces = ledger.unseen(DETAIL)
        return (
            convert_logs(warehouse, warehouse.read_pieces(tables.ODS_LOGS, new_pieces))
            if new_pieces
            else []
        )


def convert_users(
    warehouse: Warehouse, snapshots: DataFrame, usage_dates: DataFrame
) -> None:
    """Mask the latest user snapshot, add each user's ``usage_dates`` and upsert the result.

    Accounts that have since been deleted keep their last known row.
    """
    warehouse.upsert(
        tables.DWD_USERS,
        detail.build_masked_users(detail.get_latest_snapshot(snapshots), usage_dates),
    )


@atomic
def replay_user_snapshots(
    warehouse: Warehouse, snapshots: DataFrame, raw_logs: DataFrame
) -> None:
    """Update the user table as if each snapshot had been processed on its sync date."""
    (latest_sync_date,) = snapshots.agg(F.max("sync_date")).first()
    is_latest = F.col("sync_date") == F.lit(latest_sync_date)
    with staged(
        detail.compute_usage_dates_by_load(raw_logs, warehouse.zone)
    ) as usage_dates_by_load:
        for batch in (snapshots.filter(~is_latest), snapshots.filter(is_latest)):
            warehouse.upsert(
                tables.DWD_USERS,
                detail.get_last_known_users(batch, usage_dates_by_load),
            )


def build_detail(
    warehouse: Warehouse, raw_logs: DataFrame, snapshots: DataFrame
) -> None:
    """Build the detail logs, then the detail users with usage dates derived from those logs."""
    warehouse.create(*tables.DETAIL_LAYER)
    convert_logs(warehouse, raw_logs)
    convert_users(
        warehouse,
        snapshots,
        detail.compute_usage_dates(warehouse.read(tables.DWD_LOGS)),
    )


def compute_metric_tables(
    totals: DataFrame, activity: DataFrame, profiles: DataFrame
) -> dict[Table, DataFrame]:
    """Return a DataFrame for each metric table, covering all days."""
    return {
        tables.ADS_DAILY_SUMMARY: metrics.daily_summary(totals),
        tables.ADS_FUNNEL_DAILY: metrics.funnel_daily(totals),
        tables.ADS_USER_SEGMENT_DAILY: metrics.user_segment_daily(activity, profiles),
        tables.ADS_ACTIVATION_ANALYSIS: metrics.activation_analysis(profiles),
        tables.ADS_CHANNEL_ATTRIBUTION: metrics.channel_attribution(profiles),
        tables.ADS_NEW_USER_CONVERSION: metrics.new_user_conversion(totals),
        tables.ADS_REPURCHASE_ANALYSIS: metrics.repurchase_analysis(profiles),
    }


def compute_current_metrics(
    warehouse: Warehouse, days: Days = ALL_DAYS
) -> dict[Table, DataFrame]:
    """Compute each metric table's expected rows for ``days`` from the stored aggregates."""
    totals, profiles = map(
        warehouse.read, (tables.DWS_DAILY_TOTALS, tables.DWS_USER_LIFECYCLE)
    )
    return compute_metric_tables(
        totals, warehouse.read(tables.DWS_USER_ACTIVITY, days), profiles
    )


@atomic
def build_metrics(
    warehouse: Warehouse,
    days: Days = ALL_DAYS,
    only: tuple[Table, ...] = tables.METRIC_LAYER,
) -> None:
    """Overwrite ``days`` in the daily metric tables, and add the current activation and repurchase rows."""
    warehouse.create(*tables.METRIC_LAYER)
    metric_dfs = compute_current_metrics(warehouse, days)

    def write_table(table: Table) -> None:
        if table in DATED_ANALYSIS_TABLES:
            store_analysis(warehouse, table, metric_dfs[table])
        else:
            warehouse.replace(table, metric_dfs[table], days)

    run_in_parallel(warehouse.spark, *(partial(write_table, table) for table in only))


def build_current_metrics(
    warehouse: Warehouse, days: Days = ALL_DAYS, as_of: date | None = None
) -> None:
    """Run :func:`build_metrics` as a standalone job, first refreshing any aggregates that lag the detail table."""
    if aggregates.is_lagging(warehouse):
        aggregates.refresh_aggregates(warehouse, as_of)
    build_metrics(warehouse, days)
    log_rows(
        log,
        "latest day",
        dashboard.daily_trends(warehouse.read(tables.ADS_DAILY_SUMMARY), days=1),
    )


def store_analysis(warehouse: Warehouse, table: Table, analysis: DataFrame) -> None:
    """Write an analysis, replacing all existing rows with the same ``stat_date`` so that no stale rows remain."""
    combined = analysis.selectExpr("*", "true AS is_new").unionByName(
        warehouse.read(table), allowMissingColumns=True
    )
    flagged = combined.selectExpr(
        "*", "max(is_new) OVER (PARTITION BY stat_date) AS has_new"
    )
    warehouse.replace(table, flagged.filter("is_new OR has_new IS NULL"))
