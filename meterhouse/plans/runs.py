"""End-to-end pipelines: the initial full load and the nightly incremental update."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from meterhouse import tables
from meterhouse.days import ALL_DAYS, Days, get_lookback_days
from meterhouse.functions.expressions import money_sum_sql, named_columns
from meterhouse.functions.times import to_epoch_seconds, today_in
from meterhouse.ledger import Piece
from meterhouse.operators.keyed import merge_single_rows
from meterhouse.plans import aggregates, ingest, layers
from meterhouse.plans.bookkeeping import book_new_loads
from meterhouse.plans.export import export_dashboard
from meterhouse.plans.statements import update_statements
from meterhouse.session import run_in_parallel
from meterhouse.sources.landing import Landing
from meterhouse.warehouse import Warehouse

log = logging.getLogger(__name__)

# Number of days before today that the nightly update restates.
AGGREGATE_LOOKBACK_DAYS = 7
METRIC_LOOKBACK_DAYS = 30

# Local time by which all pages for a nightly batch have been fetched.
NIGHTLY_CUTOFF_TIME = "03:00:00"


@dataclass(frozen=True)
class NightlyResult:
    """Result of a nightly update: the sync result, the pieces added to the detail logs, and the restated metric days."""

    sync: ingest.Sync
    converted: list[Piece]
    metric_days: Days


def full_load(
    warehouse: Warehouse,
    landing: Landing,
    as_of: date | None = None,
    document: str | None = None,
) -> None:
    """Load every fetched page, build every table over all days and export the dashboard."""
    warehouse.create(*tables.ALL_LAYERS)
    with _log_step("raw layer"):
        ingest.sync_full(warehouse, landing)
    run_in_parallel(
        warehouse.spark,
        lambda: build_all(warehouse, as_of),
        lambda: book_new_loads(warehouse),
    )
    with _log_step("dashboard"):
        export_dashboard(warehouse, document)


def build_all(warehouse: Warehouse, as_of: date | None = None) -> None:
    """Build the detail, aggregate and metric layers from the stored raw tables, over all days."""
    with _log_step("detail logs"):
        layers.convert_pending_loads(warehouse)
    with _log_step("aggregates"):
        aggregates.build_aggregates(warehouse, ALL_DAYS, as_of)
    _build_downstream_tables(warehouse, ALL_DAYS)


def catch_up(warehouse: Warehouse, as_of: date | None = None) -> None:
    """Propagate pending raw log changes through the downstream layers, and restate all metrics."""
    with _log_step("detail logs"):
        layers.convert_pending_loads(warehouse)
    with _log_step("aggregates"):
        aggregates.refresh_aggregates(warehouse, as_of)
    _build_downstream_tables(warehouse, ALL_DAYS)


def nightly_ingest(warehouse: Warehouse, landing: Landing) -> ingest.Sync:
    """Run only the nightly ingestion step: load the new logs and both snapshots, and update the sync records."""
    sync = _load_new_pages(warehouse, landing)
    book_new_loads(warehouse)
    return sync


def daily_update(
    warehouse: Warehouse,
    landing: Landing,
    today: date | None = None,
    document: str | None = None,
) -> NightlyResult:
    """Load the new pages, restate recent days in place and export the dashboard.

    Aggregates are also restated for any older day that received new logs. Metrics for older days stay
    as published. Existing log files are read only if they could contain a new log's id. Each layer is
    committed as it completes, so an interrupted run resumes from the last commit.
    """
    result = _update_layers(warehouse, landing, today or today_in(warehouse.zone))
    with _log_step("dashboard"):
        export_dashboard(warehouse, document)
    return result


def run_nightly_batch(
    warehouse: Warehouse,
    landing: Landing,
    today: date | None = None,
    document: str | None = None,
) -> DataFrame:
    """Run the equivalent of :func:`daily_update` in one commit, for pages fetched before the cutoff on ``today``.

    Later pages are left for their own batch, so missed runs can be backfilled in order. Run statistics are appended
    to ``sync_nights`` in the same commit, unless this is a rerun with no new pages. Returns the statistics for ``today``.
    """
    today = today or today_in(warehouse.zone)
    cutoff = datetime(1970, 1, 1) + timedelta(
        seconds=to_epoch_seconds(f"{today} {NIGHTLY_CUTOFF_TIME}", warehouse.zone)
    )
    with warehouse.transaction() as txn:
        result = _update_layers(txn, landing, today, cutoff)
        if (
            result.sync.new_pages
            or txn.read(tables.SYNC_NIGHTS, Days(today, today)).isEmpty()
        ):
            txn.append(tables.SYNC_NIGHTS, _compute_run_stats(txn, result, today))
    with _log_step("dashboard"):
        export_dashboard(warehouse, document)
    return warehouse.read(tables.SYNC_NIGHTS, Days(today, today))


def _load_new_pages(
    warehouse: Warehouse, landing: Landing, cutoff: datetime | None = None
) -> ingest.Sync:
    with _log_step("raw layer"):
        sync = ingest.sync_incremental(warehouse, landing, cutoff)
    if log.isEnabledFor(logging.INFO):
        log.info(
            "loaded %d logs, %d users and %d channels", *sync.loaded_rows().values()
        )
    return sync


def _update_layers(
    warehouse: Warehouse, landing: Landing, today: date, cutoff: datetime | None = None
) -> NightlyResult:
    sync = _load_new_pages(warehouse, landing, cutoff)
    with _log_step("detail logs and bookkeeping"):
        converted, _ = run_in_parallel(
            warehouse.spark,
            lambda: layers.convert_pending_loads(warehouse),
            lambda: book_new_loads(warehouse),
        )
    with _log_step("aggregates"):
        aggregates.refresh_aggregates(
            warehouse,
            today,
            republished=get_lookback_days(today, AGGREGATE_LOOKBACK_DAYS),
        )
    result = NightlyResult(
        sync, converted, Days(today - timedelta(days=METRIC_LOOKBACK_DAYS), today)
    )
    _build_downstream_tables(warehouse, result.metric_days)
    return result


def _build_downstream_tables(warehouse: Warehouse, metric_days: Days) -> None:
    """Build the detail users and metrics. Statements are updated only if they have been built before."""
    # The lifecycle table already has each user's usage dates, which avoids a full scan of the logs.
    usage_dates = warehouse.read(tables.DWS_USER_LIFECYCLE)
    steps = [
        lambda: layers.convert_users(
            warehouse, warehouse.read_last_partition(tables.ODS_USERS), usage_dates
        ),
        lambda: layers.build_metrics(warehouse, metric_days),
    ]
    if warehouse.is_written(tables.DWS_USER_STATEMENT):
        steps.append(lambda: update_statements(warehouse))
    with _log_step("detail users and metrics"):
        run_in_parallel(warehouse.spark, *steps)


def _compute_run_stats(
    warehouse: Warehouse, result: NightlyResult, today: date
) -> DataFrame:
    """Return a nightly run's load counts and the control totals of the tables after the run."""
    log_sync = result.sync.logs
    counts = dict(
        zip(
            ("logs_added", "users_loaded", "channels_loaded"),
            result.sync.loaded_rows().values(),
        )
    )
    counts |= {
        "pages_read": result.sync.new_pages,
        "mark": log_sync.mark,
        "items_skipped": log_sync.pages.items - log_sync.added,
    }
    user_aggs = named_columns(
        total_users="count(*)",
        total_calls="nvl(sum(total_call_count), 0)",
        total_revenue=money_sum_sql("sum(total_topup_amount)"),
        active_7d_users="nvl(sum(is_active_7d), 0)",
    )
    totals = merge_single_rows(
        warehouse.read_pieces(tables.DWD_LOGS, result.converted).agg(
            *named_columns(changed_users="count(DISTINCT user_id)")
        ),
        warehouse.read(tables.DWS_USER_LIFECYCLE).agg(*user_aggs),
        warehouse.read(tables.ADS_DAILY_SUMMARY).agg(
            *named_columns(summary_user_days="nvl(sum(active_users), 0)")
        ),
    )
    count_literals = {name: str(count) for name, count in counts.items()}
    return totals.select(
        "*",
        *named_columns(
            **count_literals,
            run_date=f"DATE '{today}'",
            finished_at="current_timestamp()",
        ),
    )


@contextmanager
def _log_step(name: str) -> Iterator[None]:
    """Log a step's start and duration. Exceptions propagate and abort the run."""
    log.info("%s: started", name)
    start_time = time.monotonic()
    yield
    log.info("%s: done in %.1f s", name, time.monotonic() - start_time)
