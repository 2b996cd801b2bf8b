"""Shared input and warehouse helpers for the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterhouse.days import ALL_DAYS, Days
from meterhouse.operators import users
from meterhouse.operators.detail import clean_logs, deduplicate_logs
from meterhouse.operators.totals import compute_daily_totals
from meterhouse.plans.ingest import import_raw_tables
from meterhouse.scratch import new_scratch_path
from meterhouse.sources.landing import Landing
from meterhouse.tables import ODS_LOGS, Table
from meterhouse.vocabulary import TOPUP
from meterhouse.warehouse import Warehouse


def source(spark: SparkSession, data_dir: str | Landing) -> Landing:
    """Return a ``Landing`` for the path, or ``data_dir`` itself if it already is one."""
    return data_dir if isinstance(data_dir, Landing) else Landing(spark, data_dir)


def read_landing_table(
    spark: SparkSession, data_dir: str, table: Table = ODS_LOGS
) -> DataFrame:
    """Read a table from the landing directory (the raw logs by default)."""
    return source(spark, data_dir).read(table)


def detail_logs(
    spark: SparkSession, data_dir: str, *text_columns: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Clean and deduplicate the raw logs for ``days``. Pass the ``text_columns`` needed downstream."""
    raw_logs_df = read_landing_table(spark, data_dir).filter(
        days.cover_seconds("created_at")
    )
    return deduplicate_logs(clean_logs(raw_logs_df), *text_columns).filter(
        days.cover("log_date")
    )


def load_logs_with_deduplicated_topups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail logs with only the top-ups deduplicated.

    Use this for metrics that depend on whether and when a user made calls, but not on call counts.
    Duplicates cannot affect those metrics, and keeping them avoids shuffling every call.
    """
    logs_df = clean_logs(read_landing_table(spark, data_dir))
    return deduplicate_logs(logs_df.filter(f"log_type = {TOPUP}")).union(
        logs_df.filter(f"log_type <> {TOPUP}")
    )


def build_daily_totals(logs_df: DataFrame) -> DataFrame:
    """Compute the daily totals directly from detail logs."""
    return compute_daily_totals(users.aggregate_daily_activity(logs_df))


def build_user_profiles(logs_df: DataFrame) -> DataFrame:
    """Build lifetime user profiles directly from detail logs."""
    return users.build_profiles(users.logs_to_activity(logs_df))


def build_first_call_profiles(logs_df: DataFrame) -> DataFrame:
    """Build profiles like :func:`build_user_profiles`, for queries that need each user's first call."""
    return users.build_profiles(users.aggregate_full_activity(logs_df, "user_id"))


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared checkpoint directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def create_warehouse_from_landing(
    spark: SparkSession, data_dir: str, *raw_tables: Table
) -> Warehouse:
    """Create a warehouse and import ``raw_tables`` (all three by default) from the landing directory."""
    warehouse = create_empty_warehouse(spark)
    import_raw_tables(warehouse, source(spark, data_dir), *raw_tables)
    return warehouse


def stored(
    table: Table,
    df: DataFrame,
    days: Days = ALL_DAYS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Overwrite ``days`` of ``table`` with ``df`` and return the full table. Uses a new warehouse by default."""
    warehouse = warehouse or create_empty_warehouse(df.sparkSession)
    warehouse.replace(table, df, days)
    return warehouse.read(table)
