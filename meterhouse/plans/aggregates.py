"""Full builds and incremental refreshes of the aggregate layer.

Appended logs are reduced to subtotals and merged into the stored user, model and channel subtotals, so older
logs are not scanned and unaffected user-days are not shuffled. A day is recomputed only if its logs were
deleted or updated. In both cases the change is propagated to the user histories and daily totals as a signed
delta, in the same commit.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from meterhouse import tables
from meterhouse.days import ALL_DAYS, Days, collect_distinct_days
from meterhouse.functions.times import today_in
from meterhouse.operators import histories, routes, usage, users
from meterhouse.operators.keyed import filter_by_keys
from meterhouse.operators.totals import compute_daily_totals
from meterhouse.scratch import workspace
from meterhouse.session import run_in_parallel
from meterhouse.tables import (
    DWD_LOGS,
    DWS_CALL_TALLIES,
    DWS_DAILY_TOTALS,
    DWS_ROUTE_TOTALS,
    DWS_USER_ACTIVITY,
    DWS_USER_HISTORY,
)
from meterhouse.warehouse import Warehouse, atomic

_ROUTE_USAGE_BUILDERS = {
    tables.DWS_MODEL_DAILY: usage.model_daily,
    tables.DWS_CHANNEL_DAILY: usage.channel_daily,
}
DAILY_USAGE_TABLES = (tables.DWS_USER_DAILY, *_ROUTE_USAGE_BUILDERS)

# Ledger consumer names: this layer consumes the detail logs, and the lifecycle table consumes the daily activity.
FOLLOWER, _LIFECYCLE = "aggregates", "lifecycle"

_USER_DAY_KEY = ["stat_date", "user_id"]


def get_unaggregated_days(warehouse: Warehouse) -> set[int]:
    """Return the days whose detail logs were written since the aggregate layer last processed them."""
    return warehouse.ledger(DWD_LOGS).pending(FOLLOWER)


def is_lagging(warehouse: Warehouse) -> bool:
    """Return whether any aggregate table has unprocessed changes from the detail logs."""
    return bool(
        get_unaggregated_days(warehouse)
        or warehouse.ledger(DWS_USER_ACTIVITY).pending(_LIFECYCLE)
    )


@atomic
def build_aggregates(
    warehouse: Warehouse, days: Days = ALL_DAYS, as_of: date | None = None
) -> None:
    """Recompute ``days`` from the detail logs and rebuild the lifecycle table for ``as_of`` (default: today)."""
    warehouse.create(*tables.AGGREGATE_LAYER)
    _recompute_aggregates(warehouse, days)
    restate_lifecycle(warehouse, as_of)


@atomic
def refresh_aggregates(
    warehouse: Warehouse, as_of: date | None = None, republished: Iterable[int] = ()
) -> None:
    """Run :func:`take_in_changes`, then rebuild the lifecycle table for ``as_of`` (default: today)."""
    take_in_changes(warehouse, republished)
    restate_lifecycle(warehouse, as_of)


@atomic
def take_in_changes(warehouse: Warehouse, republished: Iterable[int] = ()) -> None:
    """Apply pending detail log changes to every aggregate table except the lifecycle table.

    Daily usage for the ``republished`` days is overwritten from the subtotals even if nothing changed.
    """
    ledger = warehouse.ledger(DWD_LOGS)
    if not warehouse.is_written(DWS_USER_HISTORY):
        _recompute_aggregates(warehouse, ALL_DAYS)
    elif modified_days := ledger.pending(FOLLOWER) - ledger.only_grown(FOLLOWER):
        _recompute_aggregates(warehouse, Days.of(modified_days))
    with ledger.following(FOLLOWER) as appended_days:
        new_logs = warehouse.read_pieces(DWD_LOGS, ledger.unseen(FOLLOWER))
        run_in_parallel(
            warehouse.spark,
            lambda: _add_usage(warehouse, new_logs, appended_days, set(republished)),
            lambda: _add_activity(warehouse, new_logs, appended_days),
        )


@atomic
def restate_lifecycle(warehouse: Warehouse, as_of: date | None = None) -> None:
    """Rebuild the lifecycle table from the user histories, since every user's tenure changes daily. Needs no shuffle."""
    profiles = users.lifetimes_to_profiles(
        histories.to_lifetime_activity(warehouse.read(DWS_USER_HISTORY))
    )
    lifecycle = users.lifecycle(profiles, as_of or today_in(warehouse.zone))
    with warehouse.ledger(DWS_USER_ACTIVITY).following(_LIFECYCLE):
        warehouse.replace(tables.DWS_USER_LIFECYCLE, lifecycle, rebalance=False)


def _recompute_aggregates(warehouse: Warehouse, days: Days) -> None:
    logs = warehouse.read(DWD_LOGS, days)

    def recompute_routes() -> None:
        warehouse.replace(
            DWS_ROUTE_TOTALS,
            routes.compute_route_subtotals(warehouse.read(DWS_CALL_TALLIES, days)),
            days,
        )
        _publish_routes(warehouse, days)

    def recompute_usage() -> None:
        warehouse.replace(DWS_CALL_TALLIES, usage.aggregate_calls(logs), days)
        run_in_parallel(
            warehouse.spark, recompute_routes, lambda: _publish_users(warehouse, days)
        )

    def recompute_activity() -> None:
        before = warehouse.read(DWS_USER_ACTIVITY, days)
        warehouse.replace(DWS_USER_ACTIVITY, _aggregate_user_activity(logs), days)
        after = warehouse.read(DWS_USER_ACTIVITY, days)
        if days == ALL_DAYS:
            run_in_parallel(
                warehouse.spark,
                lambda: warehouse.replace(
                    DWS_USER_HISTORY, histories.build_histories(after), rebalance=False
                ),
                lambda: warehouse.replace(
                    DWS_DAILY_TOTALS, compute_daily_totals(after)
                ),
            )
        else:
            daily_terms = histories.recompute_daily_terms(
                warehouse.read(DWS_DAILY_TOTALS), after, days
            )
            _apply_delta(warehouse, before, after, daily_terms)

    with warehouse.ledger(DWD_LOGS).following(FOLLOWER, days):
        run_in_parallel(warehouse.spark, recompute_usage, recompute_activity)


def _add_usage(
    warehouse: Warehouse, logs: DataFrame, days: set[int], republished: set[int]
) -> None:
    def upsert_users(incoming: DataFrame, existing: DataFrame) -> None:
        written_pieces = warehouse.upsert(
            DWS_CALL_TALLIES, usage.merge_call_subtotals(existing.unionByName(incoming))
        )
        if incremental_pieces := [
            piece for piece in written_pieces if piece.day not in republished
        ]:
            warehouse.upsert(
                tables.DWS_USER_DAILY,
                usage.user_daily(
                    warehouse.read_pieces(DWS_CALL_TALLIES, incremental_pieces)
                ),
            )

    def upsert_routes(incoming: DataFrame, existing: DataFrame) -> None:
        route_totals = warehouse.read(DWS_ROUTE_TOTALS, Days.of(days))
        warehouse.upsert(
            DWS_ROUTE_TOTALS,
            routes.grown(
                route_totals, routes.compute_route_subtotals(incoming, counted=existing)
            ),
        )

    if days:
        with workspace(warehouse.spark) as materialize:
            incoming = materialize(usage.aggregate_calls(logs))
            existing = materialize(
                filter_by_keys(
                    warehouse.read(DWS_CALL_TALLIES, Days.of(days)),
                    incoming,
                    _USER_DAY_KEY,
                )
            )
            run_in_parallel(
                warehouse.spark,
                *(
                    partial(upsert, incoming, existing)
                    for upsert in (upsert_users, upsert_routes)
                ),
            )
    publishers = ((_publish_users, republished), (_publish_routes, days | republished))
    run_in_parallel(
        warehouse.spark,
        *(
            partial(publish, warehouse, Days.of(day_set))
            for publish, day_set in publishers
            if day_set
        ),
    )


def _publish_users(warehouse: Warehouse, days: Days) -> None:
    warehouse.replace(
        tables.DWS_USER_DAILY,
        usage.user_daily(warehouse.read(DWS_CALL_TALLIES, days)),
        days,
    )


def _publish_routes(warehouse: Warehouse, days: Days) -> None:
    subtotals = warehouse.read(DWS_ROUTE_TOTALS, days)
    usage_by_table = {
        table: build(subtotals, routes.USER_COUNT_EXPR)
        for table, build in _ROUTE_USAGE_BUILDERS.items()
    }
    run_in_parallel(
        warehouse.spark,
        *(
            partial(warehouse.replace, table, df, days)
            for table, df in usage_by_table.items()
        ),
    )


def _aggregate_user_activity(logs: DataFrame) -> DataFrame:
    return users.aggregate_full_activity(
        logs, *_USER_DAY_KEY, models=users.build_model_array_expr(logs)
    )


def _add_activity(warehouse: Warehouse, logs: DataFrame, days: set[int]) -> None:
    if not days:
        return
    with workspace(warehouse.spark) as materialize:
        incoming = materialize(_aggregate_user_activity(logs))
        before = materialize(
            filter_by_keys(
                warehouse.read(DWS_USER_ACTIVITY, Days.of(days)),
                incoming,
                _USER_DAY_KEY,
            )
        )
        written_pieces = warehouse.upsert(
            DWS_USER_ACTIVITY,
            users.merge_activity(before.unionByName(incoming), *_USER_DAY_KEY),
        )
        after = warehouse.read_pieces(DWS_USER_ACTIVITY, written_pieces)
        daily_terms = histories.increment_daily_terms(
            warehouse.read(DWS_DAILY_TOTALS), before, after
        )
        _apply_delta(warehouse, before, after, daily_terms)


def _apply_delta(
    warehouse: Warehouse, before: DataFrame, after: DataFrame, daily_terms: DataFrame
) -> None:
    """Apply an activity change to the user histories, then combine it with ``daily_terms`` to update the daily totals."""
    with workspace(warehouse.spark) as materialize:
        net_changes = materialize(histories.compute_net_changes(before, after))
        revisions = materialize(
            histories.apply_net_changes(warehouse.read(DWS_USER_HISTORY), net_changes)
        )

        def update_histories() -> None:
            lookup_days = collect_distinct_days(revisions, "sought_day")
            activity = warehouse.read(DWS_USER_ACTIVITY, Days.of(lookup_days))
            updated_histories = (
                histories.resolve_first_calls(revisions, activity)
                if lookup_days
                else revisions
            )
            warehouse.upsert(
                DWS_USER_HISTORY, updated_histories, delete_where="log_count = 0"
            )

        def update_totals() -> None:
            warehouse.replace(
                DWS_DAILY_TOTALS,
                histories.compute_revised_totals(daily_terms, revisions),
            )

        run_in_parallel(warehouse.spark, update_histories, update_totals)
