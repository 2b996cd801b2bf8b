"""Read-only summary and reconciliation reports produced when jobs finish."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame

from meterhouse import tables
from meterhouse.functions.expressions import money_sum_sql, named_columns
from meterhouse.functions.times import local_date
from meterhouse.operators import dashboard, quality
from meterhouse.operators.inventory import summarize_log_types, summarize_table
from meterhouse.operators.keyed import (
    count_distinct_ids,
    build_min_max_merge_exprs,
    merge_single_rows,
)
from meterhouse.operators.skew import broadcast_if_small
from meterhouse.plans.aggregates import DAILY_USAGE_TABLES
from meterhouse.plans.ingest import Sync
from meterhouse.plans.repair import RepairResult
from meterhouse.scratch import stage
from meterhouse.session import run_in_parallel
from meterhouse.sources.pages import LOG_TIMESTAMP_SPEC, parse_page_items
from meterhouse.tables import Table
from meterhouse.warehouse import Warehouse

# Control total column used to reconcile each table with the others in its layer.
CALL_COUNT_COLUMNS = {
    tables.DWS_USER_DAILY: "call_count",
    tables.DWS_MODEL_DAILY: "call_count",
    tables.DWS_CHANNEL_DAILY: "call_count",
    tables.DWS_USER_LIFECYCLE: "total_call_count",
}
USER_COUNT_COLUMNS = {
    tables.ADS_DAILY_SUMMARY: "active_users",
    tables.ADS_FUNNEL_DAILY: "new_users",
    tables.ADS_USER_SEGMENT_DAILY: "user_count",
    tables.ADS_ACTIVATION_ANALYSIS: "user_count",
    tables.ADS_CHANNEL_ATTRIBUTION: "new_user_count",
    tables.ADS_NEW_USER_CONVERSION: "new_users",
    tables.ADS_REPURCHASE_ANALYSIS: "total_paying_users",
}

_DAILY_TOTAL_AGGS = {
    "total_quota": "nvl(sum(quota), 0)",
    "revenue": money_sum_sql("sum(topup_amount)"),
}


def all_layers(warehouse: Warehouse) -> DataFrame:
    """Return the row count and date range of every table in the four layers."""
    return _summarize_tables(warehouse, tables.ALL_LAYERS)


def summarize_detail_layer(warehouse: Warehouse) -> DataFrame:
    """Summarize the detail logs by type, adding the detail user count to every row."""
    user_count = warehouse.read(tables.DWD_USERS).selectExpr("count(*)").scalar()
    return summarize_log_types(warehouse.read(tables.DWD_LOGS)).withColumn(
        "user_count", user_count
    )


def summarize_aggregate_layer(warehouse: Warehouse) -> DataFrame:
    """Return the row count, total calls and date range of each aggregate table."""
    return _summarize_tables(
        warehouse, tables.AGGREGATE_LAYER, total_calls=CALL_COUNT_COLUMNS
    )


def summarize_metric_layer(warehouse: Warehouse) -> DataFrame:
    """Return the row count, user total and date range of each metric table."""
    return _summarize_tables(
        warehouse, tables.METRIC_LAYER, user_total=USER_COUNT_COLUMNS
    )


def get_headline_metrics(warehouse: Warehouse) -> DataFrame:
    """Return the latest day's active users, calls, cumulative revenue and conversion rate."""
    return dashboard.daily_trends(warehouse.read(tables.ADS_DAILY_SUMMARY), days=1)


def summarize_snapshots(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Return the row count of every stored user and channel snapshot, joined with a load's ``changes``."""
    users, channels = (
        warehouse.read(table).selectExpr(f"'{table.name}' AS table_name", "sync_date")
        for table in (tables.ODS_USERS, tables.ODS_CHANNELS)
    )
    row_counts = (
        users.union(channels)
        .groupBy("table_name", "sync_date")
        .agg(*named_columns(row_count="count(*)"))
    )
    return row_counts.join(changes, ["table_name", "sync_date"], "left").fillna(0)


def summarize_raw_layer(warehouse: Warehouse, sync: Sync | None = None) -> DataFrame:
    """Return each raw table's row count, value ranges and sync record, plus a breakdown of the logs by type.

    ``loaded_count`` is the number of rows that ``sync`` appended or replaced, or 0 if ``sync`` is not given.
    """
    logs = warehouse.read(tables.ODS_LOGS).select(
        "id", "type", "created_at", *named_columns(is_loaded="false")
    )
    if sync:
        loaded_logs = warehouse.read_around(tables.ODS_LOGS, sync.logs.ids).join(
            sync.logs.ids, "id", "left_semi"
        )
        logs = logs.union(loaded_logs.selectExpr("id", "type", "created_at", "true"))
    count_aggs = {
        "row_count": "count_if(NOT is_loaded)",
        "loaded_count": "count_if(is_loaded)",
    }
    type_stats = stage(
        logs.groupBy("type").agg(*named_columns(**count_aggs, **quality.LOG_RANGE_AGGS))
    )
    sum_aggs = {name: f"nvl(sum({name}), 0)" for name in count_aggs}
    table_stats = type_stats.agg(
        *named_columns(**sum_aggs, **build_min_max_merge_exprs(quality.LOG_RANGE_AGGS))
    )
    summaries = [
        df.select(
            "*",
            *named_columns(
                table_name=f"'{tables.ODS_LOGS.name}'",
                scope=f"'{scope}'",
                id_count="row_count",
            ),
        )
        for scope, df in {"table": table_stats, "type": type_stats}.items()
    ]
    loaded_counts = sync.loaded_rows() if sync else {}
    for table in (tables.ODS_USERS, tables.ODS_CHANNELS):
        df = warehouse.read(table)
        id_stats = count_distinct_ids(df, min_id="min(id)", max_id="max(id)")
        stats = merge_single_rows(
            df.agg(*named_columns(row_count="count(*)")), id_stats
        )
        labels = named_columns(
            table_name=f"'{table.name}'",
            scope="'table'",
            loaded_count=f"{loaded_counts.get(table.name, 0)}L",
        )
        summaries.append(stats.select("*", *labels))

    sync_records = warehouse.read(tables.SYNC_RECORDS).select(
        "*", *named_columns(scope="'table'")
    )
    status = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), summaries
    )
    return status.join(sync_records, ["table_name", "scope"], "left").select(
        *(
            "table_name",
            "scope",
            "type",
            "row_count",
            "id_count",
            "loaded_count",
            *quality.LOG_RANGE_AGGS,
        ),
        *("total_records", "last_sync_time", "last_max_created_at"),
    )


def summarize_recovered_days(warehouse: Warehouse, statuses: DataFrame) -> DataFrame:
    """Count each day's detail logs by recovery status and join the daily summary. An extra row counts any rejected logs."""
    statuses = broadcast_if_small(statuses).withColumnRenamed("id", "log_id")
    reloaded = (
        warehouse.read_around(tables.DWD_LOGS, statuses)
        .join(statuses, "log_id")
        .select("log_date", "fate")
    )
    logs = warehouse.read(tables.DWD_LOGS).selectExpr(
        "log_date", "string(NULL) AS fate"
    )
    status_aggs = {
        f"{status}_count": f"count_if(fate = '{status}')"
        for status in ("restored", "corrected", "kept")
    }
    daily_counts = (
        logs.union(reloaded)
        .groupBy("log_date")
        .agg(*named_columns(log_count="count_if(fate IS NULL)", **status_aggs))
    )
    summary = (
        _read_summary_counts(warehouse)
        .drop("total_tokens")
        .withColumnRenamed("stat_date", "log_date")
    )
    rejected = (
        warehouse.read(tables.DWD_REJECTED_LOGS)
        .agg(*named_columns(log_count="count(*)"))
        .filter("log_count > 0")
    )
    return daily_counts.join(summary, "log_date", "left").unionByName(
        rejected, allowMissingColumns=True
    )


def compare_layers_by_day(warehouse: Warehouse) -> DataFrame:
    """Return each daily summary row with that day's row and call counts from the detail and usage tables."""
    daily_counts = (
        warehouse.read(tables.DWD_LOGS)
        .groupBy(*named_columns(stat_date="log_date"))
        .agg(*named_columns(detail_logs="count(*)"))
    )
    for dimension, table in zip(("user", "model", "channel"), DAILY_USAGE_TABLES):
        count_aggs = named_columns(
            **{f"{dimension}_rows": "count(*)", f"{dimension}_calls": "sum(call_count)"}
        )
        daily_counts = daily_counts.join(
            warehouse.read(table).groupBy("stat_date").agg(*count_aggs),
            "stat_date",
            "full",
        )
    return daily_counts.join(
        _read_summary_counts(warehouse), "stat_date", "right"
    ).fillna(0, daily_counts.columns[1:])


def compare_detail_and_funnel(warehouse: Warehouse, *funnel_columns: str) -> DataFrame:
    """Return daily detail log counts and revenue with ``funnel_columns``, which are null if there is no funnel row."""
    logs = warehouse.read(tables.DWD_LOGS)
    daily_totals = logs.groupBy("log_date").agg(
        *named_columns(log_count="count(*)", revenue=money_sum_sql("sum(topup_amount)"))
    )
    funnel = warehouse.read(tables.ADS_FUNNEL_DAILY).selectExpr(
        "stat_date AS log_date", *funnel_columns
    )
    return daily_totals.join(funnel, "log_date", "left")


def compare_raw_and_detail(warehouse: Warehouse) -> DataFrame:
    """Return daily raw and detail log counts, quota, revenue and funnel metrics. Undated raw logs get a null date."""
    raw_logs = warehouse.read(tables.ODS_LOGS).select(
        *named_columns(log_date=local_date("created_at", warehouse.zone)), "id"
    )
    detail_logs = warehouse.read(tables.DWD_LOGS).select(
        "log_date", "log_id", "quota", "topup_amount"
    )
    total_aggs = named_columns(
        raw_logs="count(id)", detail_logs="count(log_id)", **_DAILY_TOTAL_AGGS
    )
    daily_totals = (
        raw_logs.unionByName(detail_logs, allowMissingColumns=True)
        .groupBy("log_date")
        .agg(*total_aggs)
    )
    funnel = warehouse.read(tables.ADS_FUNNEL_DAILY).selectExpr(
        "stat_date AS log_date", "active_users", "new_users"
    )
    return daily_totals.join(funnel, "log_date", "left")


def summarize_compacted_days(before: Warehouse, after: Warehouse) -> DataFrame:
    """Return daily control totals of the detail logs after compaction, with file counts before and after."""

    def build_file_count_expr(warehouse: Warehouse) -> str:
        file_counts = Counter()
        for piece in warehouse.ledger(tables.DWD_LOGS).pieces():
            file_counts[piece.day] += piece.files
        map_entries = ", ".join(
            f"{day}, {count}L" for day, count in file_counts.items()
        )
        return f"map({map_entries})[unix_date(log_date)]" if map_entries else "0L"

    total_aggs = named_columns(
        log_count="count(*)",
        min_id="min(log_id)",
        max_id="max(log_id)",
        **_DAILY_TOTAL_AGGS,
    )
    daily_totals = after.read(tables.DWD_LOGS).groupBy("log_date").agg(*total_aggs)
    return daily_totals.select(
        "*",
        *named_columns(
            files_before=build_file_count_expr(before),
            files_after=build_file_count_expr(after),
        ),
    )


def summarize_repaired_days(warehouse: Warehouse, repair: RepairResult) -> DataFrame:
    """Return each day's detail log count before a repair, the number of logs added, and its funnel metrics."""
    funnel_columns = ("active_users", "new_users", "paying_users")
    restored = repair.unconverted_logs.filter("convertible")
    added_counts = restored.groupBy(
        local_date("created_at", warehouse.zone).alias("log_date")
    ).agg(*named_columns(added="count(*)"))
    missing_funnel_days = repair.days_without_funnel.selectExpr(
        "log_date", "true AS lacked_funnel"
    )
    daily_totals = compare_detail_and_funnel(warehouse, *funnel_columns)
    return (
        daily_totals.join(added_counts, "log_date", "left")
        .join(missing_funnel_days, "log_date", "left")
        .select(
            "log_date",
            *named_columns(
                logs_before="log_count - coalesce(added, 0)",
                logs_added="coalesce(added, 0)",
                revenue="revenue",
                funnel_was_missing="lacked_funnel IS NOT NULL",
            ),
            *funnel_columns,
        )
    )


def verify_sync(raw_logs: DataFrame, log_pages: DataFrame) -> dict[str, DataFrame]:
    """Return data quality reports for the raw logs: ``verdict`` (completeness), ``nulls``, ``recent_days`` and ``types``."""
    source = stage(
        parse_page_items(log_pages, LOG_TIMESTAMP_SPEC)
        .filter("id IS NOT NULL")
        .select("id", "created_at")
    )
    return {
        "verdict": quality.check_sync_completeness(source, raw_logs),
        "nulls": quality.audit_nulls(raw_logs),
        "recent_days": quality.compute_daily_volume(raw_logs),
        "types": quality.compute_type_distribution(raw_logs),
    }


def _read_summary_counts(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(tables.ADS_DAILY_SUMMARY).drop(
        "arpu", "arppu", "conversion_rate", "activation_rate"
    )


def _summarize_tables(
    warehouse: Warehouse, layer: Iterable[Table], **control_totals: dict[Table, str]
) -> DataFrame:
    def build_summary(table: Table) -> DataFrame:
        total_columns = {
            name: columns[table] for name, columns in control_totals.items()
        }
        return summarize_table(table, warehouse.read(table), **total_columns)

    return reduce(
        DataFrame.union,
        run_in_parallel(
            warehouse.spark, *(partial(build_summary, table) for table in layer)
        ),
    )
