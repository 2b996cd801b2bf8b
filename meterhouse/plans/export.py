"""Export of the JSON document that the dashboard loads."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame

from meterhouse import tables
from meterhouse.operators import dashboard
from meterhouse.session import run_in_parallel
from meterhouse.sinks.document import (
    Array,
    Layout,
    Object,
    BoundedArray,
    write_document,
)
from meterhouse.tables import Table
from meterhouse.vocabulary import BUSINESS_TIMEZONE
from meterhouse.warehouse import Warehouse


def export_dashboard(warehouse: Warehouse, path: str | None = None) -> str:
    """Write the dashboard JSON from the stored tables and return its path (by default under the warehouse root)."""
    path = path or f"{warehouse.root}/dashboard/dashboard.json"
    write_document(
        warehouse.spark,
        build_dashboard_layout(warehouse.frozen().read, warehouse.zone),
        path,
    )
    return path


def build_dashboard_layout(
    read_table: Callable[[Table], DataFrame], zone: str = BUSINESS_TIMEZONE
) -> Layout:
    """Build the document layout: a timestamp and thirteen sections. ``read_table`` supplies aggregate and metric tables."""
    # These tables have one row per calendar day. Coalescing to one partition avoids a shuffle in their window functions.
    daily_tables = (
        tables.DWS_DAILY_TOTALS,
        tables.ADS_DAILY_SUMMARY,
        tables.ADS_FUNNEL_DAILY,
    )
    totals, summary, funnel = (read_table(table).coalesce(1) for table in daily_tables)
    attribution = read_table(tables.ADS_CHANNEL_ATTRIBUTION)
    section_builders = {
        "health": lambda: _key_cards_by_label(dashboard.build_health_cards(totals)),
        "growth": lambda: _key_cards_by_label(dashboard.build_growth_cards(totals)),
        "daily_trends": lambda: BoundedArray(
            dashboard.daily_trends(summary), "stat_date"
        ),
        "user_growth": lambda: BoundedArray(
            dashboard.user_growth(summary), "stat_date"
        ),
        "retention_trends": lambda: BoundedArray(
            dashboard.retention_trends(funnel), "stat_date"
        ),
        "user_segments": lambda: BoundedArray(
            dashboard.user_segments(read_table(tables.DWS_USER_LIFECYCLE)),
            "user_segment",
        ),
        "model_usage": lambda: _to_ordered_array(
            dashboard.model_usage(read_table(tables.DWS_MODEL_DAILY))
        ),
        "activation_analysis": lambda: _to_ordered_array(
            dashboard.get_latest_activation(read_table(tables.ADS_ACTIVATION_ANALYSIS))
        ),
        "channel_attribution": lambda: _to_ordered_array(
            dashboard.get_top_channels(attribution)
        ),
        "channel_details": lambda: Array(
            dashboard.compute_channel_totals(attribution), "new_users DESC, channel"
        ),
        "funnel": lambda: Object(dashboard.get_latest_funnel(funnel)),
        "new_user_conversion": lambda: BoundedArray(
            dashboard.get_recent_cohorts(read_table(tables.ADS_NEW_USER_CONVERSION)),
            "cohort_date",
        ),
        "repurchase_analysis": lambda: Object(
            dashboard.get_latest_repurchase(read_table(tables.ADS_REPURCHASE_ANALYSIS))
        ),
        "registration_activation_analysis": lambda: BoundedArray(
            dashboard.build_activation_trend(totals), "stat_date"
        ),
    }
    # On tables this small, file listing and query planning take as long as execution, so plan the sections in parallel.
    sections = dict(
        zip(
            section_builders,
            run_in_parallel(totals.sparkSession, *section_builders.values()),
        )
    )
    cards = {name: sections.pop(name) for name in ("health", "growth")}
    return {
        "update_time": datetime.now(ZoneInfo(zone)).isoformat(timespec="seconds"),
        "core_metrics": cards,
        **sections,
    }


def _to_ordered_array(df: DataFrame) -> BoundedArray:
    return BoundedArray(df, "position", hidden=("position",))


def _key_cards_by_label(cards: DataFrame) -> Layout:
    return {
        label: Object(cards.filter(f"label = '{label}'"), hidden=("label",))
        for label in dashboard.CARD_LABELS
    }
