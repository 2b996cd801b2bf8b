"""Table summary statistics for run reports and load tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterhouse.functions.expressions import named_columns, percent_sql
from meterhouse.functions.labels import type_name
from meterhouse.operators.keyed import count_distinct_ids
from meterhouse.tables import Table


def summarize_table(table: Table, rows: DataFrame, **control_totals: str) -> DataFrame:
    """Return one row with a table's row count, the sums of the ``control_totals`` columns, and its date range."""
    return rows.agg(
        *named_columns(table_name=f"'{table.name}'", row_count="count(*)"),
        *named_columns(
            **{
                name: f"coalesce(sum({column}), 0)"
                for name, column in control_totals.items()
            }
        ),
        *named_columns(
            min_date=f"min({table.date_column})", max_date=f"max({table.date_column})"
        ),
    )


def summarize_log_types(detail_logs: DataFrame) -> DataFrame:
    """Return the count, percentage and date range of each log type in the detail table."""
    type_stats = detail_logs.groupBy("log_type").agg(
        *named_columns(
            log_count="count(*)",
            total="sum(count(*)) OVER ()",
            min_date="min(log_date)",
            max_date="max(log_date)",
        )
    )
    return type_stats.select(
        "log_type",
        *named_columns(
            type_name=type_name("log_type"),
            log_count="log_count",
            pct=percent_sql("log_count", "total"),
        ),
        "min_date",
        "max_date",
    )


def summarize_loads(table: Table, raw_rows: DataFrame) -> DataFrame:
    """Return one row per load of a raw table, where a load is all rows with the same ``sync_date``."""
    event_time_expr = (
        "created_at" if "created_at" in table.columns else "CAST(NULL AS bigint)"
    )
    load_stats = count_distinct_ids(
        raw_rows,
        ["sync_date"],
        sync_time="max(sync_time)",
        max_created_at=f"max({event_time_expr})",
    )
    return load_stats.selectExpr(
        f"'{table.name}' AS table_name",
        "sync_date",
        "id_count AS records",
        "sync_time",
        "max_created_at",
    )


def compute_load_totals(recorded_loads: DataFrame) -> DataFrame:
    """Return one row per raw table with its total records loaded and its latest sync state."""
    last_event_expr = (
        "max_by(max_created_at, sync_date) FILTER (WHERE max_created_at IS NOT NULL)"
    )
    return recorded_loads.groupBy("table_name").agg(
        *named_columns(
            last_sync_time="max(sync_time)",
            last_max_created_at=f"coalesce({last_event_expr}, 0)",
            total_records="sum(records)",
            last_sync_date="max(sync_date)",
        )
    )
