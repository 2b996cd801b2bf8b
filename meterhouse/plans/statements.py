"""Maintain per-user account statements and look up a single user's records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.days import ALL_DAYS, Days
from meterhouse.functions.expressions import named_columns
from meterhouse.functions.times import local_date
from meterhouse.operators import statements
from meterhouse.operators.keyed import prefilter_by_keys
from meterhouse.operators.skew import look_up
from meterhouse.plans import aggregates
from meterhouse.scratch import workspace
from meterhouse.tables import DWD_LOGS, DWS_USER_HISTORY, DWS_USER_STATEMENT, ODS_LOGS
from meterhouse.warehouse import Warehouse, atomic

CONSUMER_NAME = "statements"

_ENTRY_DATE_EXPR = "date(log_datetime)"


@atomic
def update_statements(warehouse: Warehouse) -> None:
    """Incrementally update the statements from the detail logs.

    The first run builds all statements. Later runs rewrite a user's statement only from their earliest new
    log onward, or from their first entry on a day where logs were deleted or updated.
    """
    with warehouse.ledger(DWD_LOGS).following(CONSUMER_NAME) as changed_days:
        if changed_days and warehouse.is_written(DWS_USER_STATEMENT):
            _restate_closing_entries(warehouse, changed_days)
        elif changed_days:
            warehouse.replace(
                DWS_USER_STATEMENT, statements.entries(warehouse.read(DWD_LOGS))
            )


def statement_of(
    warehouse: Warehouse, user_id: int, days: Days = ALL_DAYS
) -> DataFrame:
    """Return one user's entries for ``days``, with entry numbers and running totals from their full statement.

    Only the user's bucket is read. Its files are sorted by user, so most of their data is skipped too.
    """
    return warehouse.read_bucket(DWS_USER_STATEMENT, user_id).filter(
        days.cover(_ENTRY_DATE_EXPR)
    )


def raw_logs_of(warehouse: Warehouse, user_id: int, days: Days = ALL_DAYS) -> DataFrame:
    """Return one user's raw logs created on ``days``. Files are sorted by user, so most other data is skipped."""
    logs = warehouse.read(ODS_LOGS).filter(
        (F.col("user_id") == user_id) & days.cover_seconds("created_at")
    )
    return (
        logs.withColumn("day", local_date("created_at", warehouse.zone))
        .filter(days.cover("day"))
        .drop("day")
    )


def _restate_closing_entries(warehouse: Warehouse, days: set[int]) -> None:
    if aggregates.get_unaggregated_days(warehouse):
        aggregates.take_in_changes(warehouse)
    ledger = warehouse.ledger(DWD_LOGS)
    stored_entries = warehouse.read(DWS_USER_STATEMENT)
    affected_rows = warehouse.read_pieces(
        DWD_LOGS, ledger.unseen(CONSUMER_NAME)
    ).select("user_id", "log_datetime")
    if rewritten_days := days - ledger.only_grown(CONSUMER_NAME):
        affected_rows = affected_rows.union(
            stored_entries.filter(
                Days.of(rewritten_days).cover(_ENTRY_DATE_EXPR)
            ).select(affected_rows.columns)
        )
    logs = warehouse.read(
        DWD_LOGS,
        Days.of(piece.day for piece in ledger.pieces() if piece.day >= min(days)),
    )

    with workspace(warehouse.spark) as materialize:
        start_times = materialize(
            affected_rows.groupBy("user_id").agg(
                *named_columns(since="min(log_datetime)")
            )
        )
        histories = prefilter_by_keys(
            warehouse.read(DWS_USER_HISTORY).drop("days", "first_call"),
            start_times,
            ["user_id"],
        )
        changed_users = materialize(
            start_times.join(histories, "user_id", "left").fillna(0)
        )
        bounds = changed_users.selectExpr(
            "user_id", "since", "log_count", "log_count AS last_entry"
        )
        join_bounds = partial(
            look_up,
            lookup=bounds,
            key="user_id",
            how="inner",
            uses="log_count",
            spread_by="log_id",
        )

        logs_to_restate = materialize(
            join_bounds(logs.select(statements.LOG_COLUMNS)).filter(
                "log_datetime >= since"
            )
        )
        entries = statements.build_closing_entries(logs_to_restate, changed_users)
        if rewritten_days:
            keys_to_delete = (
                join_bounds(stored_entries)
                .filter("entry_no > last_entry")
                .select(*DWS_USER_STATEMENT.key)
            )
            entries = entries.unionByName(keys_to_delete, allowMissingColumns=True)
        warehouse.upsert(DWS_USER_STATEMENT, entries, delete_where="log_id IS NULL")
