"""Account statements: each user's masked logs in time order, with running totals of usage and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterhouse.functions.expressions import money_sum_sql, named_columns
from meterhouse.operators.ordered import with_preceding_aggregates
from meterhouse.operators.skew import find_skewed_keys
from meterhouse.tables import DWS_USER_STATEMENT
from meterhouse.vocabulary import CALL

# Each log's contribution to each running total.
_RUNNING_TOTAL_INPUTS = {
    "entry_no": "1L",
    "calls_to_date": f"bigint(log_type = {CALL})",
    "quota_to_date": f"if(log_type = {CALL}, nvl(quota, 0), 0)",
    "paid_to_date": money_sum_sql("topup_amount"),
}
# The user history column that holds the closing balance of each running total.
_CLOSING_BALANCE_COLUMNS = dict(
    zip(
        _RUNNING_TOTAL_INPUTS,
        ("log_count", "call_count", "known_quota", "topup_amount"),
    )
)

LOG_COLUMNS = [
    name for name in DWS_USER_STATEMENT.columns if name not in _RUNNING_TOTAL_INPUTS
]
_SORT_COLUMNS = ["log_datetime", "log_id"]


def entries(logs: DataFrame) -> DataFrame:
    """Build every user's full statement from all of their detail logs."""
    return _with_running_totals(
        logs.select(*LOG_COLUMNS, *named_columns(**_RUNNING_TOTAL_INPUTS))
    )


def build_closing_entries(logs: DataFrame, histories: DataFrame) -> DataFrame:
    """Build the trailing statement entries for a set of users from their latest logs and their histories.

    The opening balance is the lifetime total minus those logs. It is added as a row with a null timestamp, which sorts first.
    """
    amounts = logs.select(*LOG_COLUMNS, *named_columns(**_RUNNING_TOTAL_INPUTS))
    negated_amounts = amounts.selectExpr(
        "user_id", *(f"-{name}" for name in _RUNNING_TOTAL_INPUTS)
    )
    balances = histories.select(
        "user_id", *named_columns(**_CLOSING_BALANCE_COLUMNS)
    ).union(negated_amounts)
    opening_balances = balances.groupBy("user_id").agg(
        *named_columns(**{name: f"sum({name})" for name in _RUNNING_TOTAL_INPUTS})
    )
    return _with_running_totals(
        amounts.unionByName(opening_balances, allowMissingColumns=True)
    ).filter("log_id IS NOT NULL")


def _with_running_totals(amounts: DataFrame) -> DataFrame:
    """Compute running totals, using range partitioning for users with too many logs for one task and a window for the rest."""
    amounts = amounts.withColumn(
        "paid_to_date", amounts["paid_to_date"].cast("decimal(28,6)")
    )
    window = f"OVER (PARTITION BY user_id ORDER BY {', '.join(_SORT_COLUMNS)} ROWS UNBOUNDED PRECEDING)"
    window_totals = named_columns(
        **{name: f"sum({name}) {window}" for name in _RUNNING_TOTAL_INPUTS}
    )
    skewed_users = find_skewed_keys(amounts, "user_id")
    if skewed_users is None:
        return amounts.select(*LOG_COLUMNS, *window_totals)
    skewed_amounts = amounts.join(skewed_users, "user_id", "left_semi")
    prefix_sums = with_preceding_aggregates(
        skewed_amounts,
        _SORT_COLUMNS,
        within=["user_id"],
        sums={name: name for name in _RUNNING_TOTAL_INPUTS},
    )
    skewed_totals = named_columns(
        **{name: f"{name}_before + {name}" for name in _RUNNING_TOTAL_INPUTS}
    )
    non_skewed_amounts = amounts.join(skewed_users, "user_id", "left_anti")
    return non_skewed_amounts.select(*LOG_COLUMNS, *window_totals).union(
        prefix_sums.select(*LOG_COLUMNS, *skewed_totals)
    )
