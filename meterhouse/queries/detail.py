"""Queries for the detail layer and its individual cleaning steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterhouse import tables
from meterhouse.analysis.traffic import model_name_merges
from meterhouse.functions import masking
from meterhouse.functions.expressions import named_columns
from meterhouse.functions.json_fields import BILLING_FIELDS, with_billing_fields
from meterhouse.functions.text import topup_amount
from meterhouse.functions.times import time_dimensions
from meterhouse.operators.detail import clean_logs, compute_usage_dates
from meterhouse.operators.inventory import summarize_log_types
from meterhouse.plans import layers
from meterhouse.queries.inputs import (
    detail_logs,
    read_landing_table,
    create_empty_warehouse,
)
from meterhouse.scratch import new_scratch_path
from meterhouse.sinks.csv_files import read_csv, write_csv
from meterhouse.vocabulary import BUSINESS_TIMEZONE, TOPUP

CSV_COLUMNS = (
    "log_id",
    "log_datetime",
    "log_type",
    "username_masked",
    "token_name",
    "model_name",
    "channel_name",
    "quota",
    "is_stream",
    "topup_amount",
)


def cleaned_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the detail log table and read it back."""
    warehouse = create_empty_warehouse(spark)
    layers.convert_logs(warehouse, read_landing_table(spark, data_dir))
    return warehouse.read(tables.DWD_LOGS)


def rejected_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the logs that cannot be converted and return the rejected log table."""
    warehouse = create_empty_warehouse(spark)
    layers.set_aside(warehouse, read_landing_table(spark, data_dir))
    return warehouse.read(tables.DWD_REJECTED_LOGS)


def current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the masked user table from the latest snapshot only."""
    warehouse = create_empty_warehouse(spark)
    usage_dates_df = compute_usage_dates(
        clean_logs(read_landing_table(spark, data_dir))
    )
    layers.convert_users(
        warehouse, read_landing_table(spark, data_dir, tables.ODS_USERS), usage_dates_df
    )
    return warehouse.read(tables.DWD_USERS)


def all_known_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all snapshots in order and return the masked user table, including deleted accounts."""
    warehouse = create_empty_warehouse(spark)
    layers.replay_user_snapshots(
        warehouse,
        read_landing_table(spark, data_dir, tables.ODS_USERS),
        read_landing_table(spark, data_dir),
    )
    return warehouse.read(tables.DWD_USERS)


def log_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, share and date range of the detail logs by type."""
    return summarize_log_types(detail_logs(spark, data_dir))


def csv_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the main detail log columns as CSV to a new ``folder`` and read them back."""
    folder = folder or new_scratch_path(spark, "csv")
    export_df = (
        clean_logs(read_landing_table(spark, data_dir)).select(*CSV_COLUMNS).distinct()
    )
    write_csv(export_df, folder)
    return read_csv(spark, folder, export_df.schema)


def topup_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the amount from the ``content`` text of each raw top-up log."""
    topups_df = read_landing_table(spark, data_dir).filter(f"type = {TOPUP}")
    return topups_df.select(
        *named_columns(
            log_id="id", user_id="user_id", topup_amount=topup_amount("content")
        )
    ).distinct()


def billing_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the billing and cache fields from the JSON payload of each raw log."""
    return (
        with_billing_fields(read_landing_table(spark, data_dir))
        .selectExpr("id AS log_id", *BILLING_FIELDS)
        .distinct()
    )


def hashed_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the username, IP address and request ID of each raw log by hashing."""
    hash_exprs = {
        f"{name}_hash": masking.short_hash(name)
        for name in ("username", "ip", "request_id")
    }
    return (
        read_landing_table(spark, data_dir)
        .select(*named_columns(log_id="id", **hash_exprs))
        .distinct()
    )


def masked_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the username, IP address and request ID of each raw log, including rejected logs."""
    masked_columns = named_columns(
        log_id="id",
        username_masked=masking.mask_name("user_id"),
        ip_masked=masking.mask_ip("ip"),
        request_id_masked=masking.mask_request_id("request_id"),
    )
    return read_landing_table(spark, data_dir).select(*masked_columns).distinct()


def local_times(
    spark: SparkSession, data_dir: str, zone: str = BUSINESS_TIMEZONE
) -> DataFrame:
    """Derive the time dimensions of each raw log in the given time zone."""
    timestamps_df = (
        read_landing_table(spark, data_dir).select("id", "created_at").distinct()
    )
    return timestamps_df.select(
        *named_columns(log_id="id", **time_dimensions("created_at", zone))
    )


def clean_model_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which raw model names normalize to the same model after stripping billing prefixes and padding."""
    return model_name_merges(read_landing_table(spark, data_dir))
