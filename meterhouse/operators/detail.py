"""Transform raw records into the detail layer: apply types, mask PII and add time dimensions."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions import masking
from meterhouse.functions.expressions import named_columns
from meterhouse.functions.json_fields import with_billing_fields
from meterhouse.functions.text import topup_amount
from meterhouse.functions.times import (
    MIN_EPOCH_SECOND,
    MAX_EPOCH_SECOND,
    local_date,
    time_dimensions,
)
from meterhouse.operators.keyed import last_per_key
from meterhouse.tables import DWD_LOGS, DWD_USERS
from meterhouse.vocabulary import BUSINESS_TIMEZONE, CALL, TOPUP

HAS_VALID_TIMESTAMP = f"created_at IS NOT NULL AND created_at BETWEEN {MIN_EPOCH_SECOND} AND {MAX_EPOCH_SECOND}"

# A raw log needs a user id, a type and a valid timestamp to enter the detail layer.
IS_CONVERTIBLE = f"(user_id IS NOT NULL AND type IS NOT NULL AND {HAS_VALID_TIMESTAMP})"

# Comma-separated list of a raw log's missing or invalid fields; '' if the log is convertible.
MISSING_FIELDS_EXPR = f"""concat_ws(',', if(user_id IS NULL, 'user_id', NULL), if(type IS NULL, 'type', NULL),
    CASE WHEN created_at IS NULL THEN 'created_at' WHEN NOT ({HAS_VALID_TIMESTAMP}) THEN 'representable_time' END)"""


def clean_logs(
    raw_logs: DataFrame, zone: str = BUSINESS_TIMEZONE, *extra_columns: str
) -> DataFrame:
    """Build a detail row for each convertible raw log, passing through ``extra_columns``. Does not deduplicate."""
    return with_billing_fields(raw_logs.filter(IS_CONVERTIBLE)).select(
        *_build_detail_columns(zone), *extra_columns
    )


def deduplicate_logs(logs: DataFrame, *text_columns: str) -> DataFrame:
    """Deduplicate detail rows for a query that reads only a few columns.

    Duplicates are identical in every column, so the id alone would be a sufficient key. Adding the type
    and date enables predicate pushdown, and listing the ``text_columns`` used downstream lets Spark
    use hash aggregation instead of sort aggregation. Unused columns are pruned from the scan.
    """
    return logs.dropDuplicates(["log_id", "log_type", "log_date", *text_columns])


@cache
def _build_detail_columns(zone: str) -> tuple[Column, ...]:
    derived = {
        "log_id": "id",
        "log_type": "type",
        "channel_id": "channel",
        "username_masked": masking.mask_name("user_id"),
        "ip_masked": masking.mask_ip("ip"),
        "request_id_masked": masking.mask_request_id("request_id"),
        "prompt_tokens": "coalesce(prompt_tokens, 0)",
        "completion_tokens": "coalesce(completion_tokens, 0)",
        "total_tokens": "coalesce(prompt_tokens, 0L) + coalesce(completion_tokens, 0L)",
        "topup_amount": F.when(F.col("type") == TOPUP, topup_amount("content")),
        **time_dimensions("created_at", zone),
    }
    return tuple(
        named_columns(**{name: derived.get(name, name) for name in DWD_LOGS.columns})
    )


def select_raw_calls(raw_logs: DataFrame, *columns: str) -> DataFrame:
    """Select the id, user id and ``columns`` of each convertible call, deduplicated."""
    return (
        raw_logs.filter(f"{IS_CONVERTIBLE} AND type = {CALL}")
        .select("id", "user_id", *columns)
        .distinct()
    )


def get_rejected_logs(raw_logs: DataFrame) -> DataFrame:
    """Return the logs that cannot be converted, listing their missing fields and excluding PII."""
    rejected = raw_logs.filter(f"NOT {IS_CONVERTIBLE}")
    return rejected.selectExpr(
        "id AS log_id",
        "user_id",
        "type AS log_type",
        "created_at",
        f"{MISSING_FIELDS_EXPR} AS lacks",
        "sync_date",
    )


def get_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the distinct rows of the latest snapshot. Its date is collected first to enable partition pruning."""
    (latest_date,) = snapshots.agg(F.max("sync_date")).first()
    return snapshots.filter(F.col("sync_date") == F.lit(latest_date)).distinct()


def compute_usage_dates(logs: DataFrame) -> DataFrame:
    """Compute the first and last usage date of each user who has made a call."""
    calls = logs.filter(f"log_type = {CALL}")
    return calls.groupBy("user_id").agg(
        *named_columns(first_use_date="min(log_date)", last_use_date="max(log_date)")
    )


def build_masked_users(accounts: DataFrame, usage_dates: DataFrame) -> DataFrame:
    """Build masked detail rows from raw ``accounts`` (one per id), joined with each user's ``usage_dates``."""
    masked = accounts.withColumns(
        {
            "user_id": F.col("id"),
            "username_masked": masking.mask_name("id"),
            "display_name_masked": masking.mask_name("id"),
            "email_masked": masking.mask_email("email", "id"),
            "source_sync_date": F.col("sync_date"),
        }
    )
    dates = usage_dates.select("user_id", "first_use_date", "last_use_date")
    return masked.join(dates, "user_id", "left").selectExpr(*DWD_USERS.columns)


def get_last_known_users(snapshots: DataFrame, usage_by_load: DataFrame) -> DataFrame:
    """Return each account as of its own latest snapshot, using only the calls loaded by that date.

    Equivalent to upserting the snapshots in order. ``usage_by_load`` comes from :func:`compute_usage_dates_by_load`.
    """
    accounts = last_per_key(snapshots, ["id"], "sync_date")
    last_seen = snapshots.groupBy(*named_columns(user_id="id")).agg(
        *named_columns(last_seen="max(sync_date)")
    )
    usage_as_of_snapshot = usage_by_load.join(last_seen, "user_id").filter(
        "sync_date <= last_seen"
    )
    usage_dates = usage_as_of_snapshot.groupBy("user_id").agg(
        *named_columns(
            first_use_date="min(first_use_date)", last_use_date="max(last_use_date)"
        )
    )
    return build_masked_users(accounts, usage_dates)


def compute_usage_dates_by_load(
    raw_logs: DataFrame, zone: str = BUSINESS_TIMEZONE
) -> DataFrame:
    """Compute the first and last call date per user and load."""
    calls = raw_logs.filter(f"{IS_CONVERTIBLE} AND type = {CALL}")
    return calls.groupBy("user_id", "sync_date").agg(
        *named_columns(
            first_use_date=local_date(F.min("created_at"), zone),
            last_use_date=local_date(F.max("created_at"), zone),
        )
    )
