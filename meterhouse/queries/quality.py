"""Data quality checks on the raw landing tables. None of them modifies its input tables."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterhouse import tables
from meterhouse.operators import quality
from meterhouse.plans.ingest import load_new_logs
from meterhouse.plans.recovery import plan_recovery
from meterhouse.plans.reports import verify_sync
from meterhouse.queries.inputs import create_warehouse_from_landing, read_landing_table
from meterhouse.scratch import stage
from meterhouse.session import run_in_parallel, log_rows
from meterhouse.sources.pages import (
    LOG_TIMESTAMP_SPEC,
    deduplicate_keep_first,
    parse_page_items,
)

log = logging.getLogger(__name__)


def sync_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the raw log IDs are contiguous and up to date with the source.

    Also logs the null counts, recent daily volumes and log type distribution.
    """
    checks = verify_sync(
        read_landing_table(spark, data_dir),
        read_landing_table(spark, data_dir, tables.LOG_PAGES),
    )
    run_in_parallel(
        spark,
        *(
            partial(log_rows, log, name, checks[name])
            for name in ("nulls", "recent_days", "types")
        ),
    )
    return checks["verdict"]


def id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all ID ranges missing from the raw log table."""
    return quality.id_gaps(read_landing_table(spark, data_dir))


def recovery_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the IDs still missing after the nightly ingest, with the source and start time to recover them from."""
    warehouse = create_warehouse_from_landing(spark, data_dir, tables.ODS_LOGS)
    pages_df = read_landing_table(spark, data_dir, tables.LOG_PAGES)
    load_new_logs(warehouse, pages_df)
    return plan_recovery(
        warehouse, pages_df, read_landing_table(spark, data_dir, tables.LOG_REFETCH)
    )


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw logs that are missing a required field or have no content."""
    return quality.audit_nulls(read_landing_table(spark, data_dir))


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw logs for each of the 10 most recent UTC dates."""
    return quality.compute_daily_volume(read_landing_table(spark, data_dir))


def type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of raw logs by type."""
    return quality.compute_type_distribution(read_landing_table(spark, data_dir))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each day's source logs into stored, backlog and missing counts."""
    items_df = parse_page_items(
        read_landing_table(spark, data_dir, tables.LOG_PAGES), LOG_TIMESTAMP_SPEC
    )
    source_logs_df = stage(
        deduplicate_keep_first(items_df, LOG_TIMESTAMP_SPEC).select("id", "created_at")
    )
    return quality.check_source_freshness(
        source_logs_df, read_landing_table(spark, data_dir)
    )


def sync_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw layer in one row: log count, ID and time ranges, users and channels."""
    return quality.build_sync_overview(
        *(read_landing_table(spark, data_dir, table) for table in tables.RAW_LAYER)
    )


def load_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute progress, throughput and estimated time remaining at each commit of each sync run."""
    return quality.compute_load_rate(read_landing_table(spark, data_dir))
