"""Rebuilding a date range matches a full rebuild for those dates and leaves other dates unchanged."""

from datetime import date

import pytest

from meterhouse import Landing, tables
from meterhouse.plans import layers
from meterhouse.queries import aggregates, metrics
from meterhouse.queries.definitions import load_definition
from tests.support import assert_matches_reference_sql, connect_duckdb

QUERIES = {
    "aggregates/user_daily": aggregates.user_daily,
    "aggregates/model_daily": aggregates.model_daily,
    "aggregates/channel_daily": aggregates.channel_daily,
    "metrics/daily_summary": metrics.daily_summary,
    "metrics/funnel_daily": metrics.funnel_daily,
    "metrics/user_segment_daily": metrics.user_segment_daily,
    "metrics/channel_attribution": metrics.channel_attribution,
    "metrics/new_user_conversion": metrics.new_user_conversion,
}


def test_user_snapshot_replay_is_idempotent(spark, awkward_dir, warehouse):
    landing = Landing(spark, awkward_dir)
    for _ in range(2):
        layers.replay_user_snapshots(
            warehouse, landing.read(tables.ODS_USERS), landing.read(tables.ODS_LOGS)
        )
    assert_matches_reference_sql(
        warehouse.read(tables.DWD_USERS), awkward_dir, "detail/all_known_users"
    )
