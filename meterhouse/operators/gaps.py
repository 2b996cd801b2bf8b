"""Reconciliation checks that find data missing from downstream layers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterhouse.functions.expressions import named_columns
from meterhouse.functions.times import local_date
from meterhouse.operators.detail import IS_CONVERTIBLE
from meterhouse.tables import Table
from meterhouse.vocabulary import CALL


def unconverted_logs(raw_logs: DataFrame, detail_logs: DataFrame) -> DataFrame:
    """Return the id, timestamp, load date and ``convertible`` flag of each raw log missing from the detail table."""
    raw = raw_logs.selectExpr(
        "id", "created_at", "sync_date", f"{IS_CONVERTIBLE} AS convertible"
    ).dropDuplicates(["id"])
    return raw.join(detail_logs.selectExpr("log_id AS id"), "id", "left_anti")


def count_unconverted_by_day(unconverted: DataFrame) -> DataFrame:
    """Count unconverted logs per UTC day, and how many of them are repairable."""
    by_day = unconverted.groupBy(local_date("created_at", "UTC").alias("utc_date"))
    return by_day.agg(
        *named_columns(
            missing_count="count(*)", repairable_count="count_if(convertible)"
        )
    )


def days_without_funnel(detail_logs: DataFrame, funnel: DataFrame) -> DataFrame:
    """Return the dates that have detail logs but no funnel row. Only dates with a call are repairable."""
    daily_counts = detail_logs.groupBy("log_date").agg(
        *named_columns(log_count="count(*)", repairable=f"any(log_type = {CALL})")
    )
    return daily_counts.join(
        funnel.selectExpr("stat_date AS log_date"), "log_date", "left_anti"
    )


def compare_by_day(table: Table, stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Compare two versions of a table by key, and count the equal, changed, missing and surplus rows per day.

    A day is flagged as ``restated`` unless all its rows are equal. The comparison is null-safe.
    """
    combined = stored.selectExpr(
        *table.key, "struct(*) AS was", "NULL AS should_be"
    ).union(expected.selectExpr(*table.key, "NULL", "struct(*)"))
    matched = combined.groupBy(*table.key).agg(
        *named_columns(was="max(was)", should_be="max(should_be)")
    )
    return matched.groupBy(
        *named_columns(table_name=f"'{table.name}'", stat_date=table.date_column)
    ).agg(
        *named_columns(
            equal_rows="count_if(was = should_be)",
            changed_rows="count_if(was <> should_be)",
            missing_rows="count_if(was IS NULL)",
            surplus_rows="count_if(should_be IS NULL)",
            restated="NOT every(was <=> should_be)",
        )
    )
