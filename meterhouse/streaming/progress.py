"""Log page ingestion with live progress metrics.

``sync_checks`` is based on fetch times, so it is independent of batch boundaries and restarts. Each batch
recomputes only the checks from its earliest page onward; when pages arrive in order, these are its own checks.
``sync_batches`` records wall-clock throughput and ETA. Both are committed atomically with the batch's logs.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.days import Days
from meterhouse.functions.expressions import named_columns
from meterhouse.operators import progress
from meterhouse.scratch import Stager, workspace
from meterhouse.session import run_in_parallel, log_rows
from meterhouse.sources.pages import LOG_TEXT_SPEC, parse_page_items
from meterhouse.streaming.loads import ingest_log_items
from meterhouse.streaming.runner import Stream
from meterhouse.tables import (
    FETCH_TABLES,
    LOG_PAGES,
    ODS_LOGS,
    SYNC_BATCHES,
    SYNC_CHECKS,
    SYNC_SIGHTINGS,
)
from meterhouse.warehouse import Warehouse

log = logging.getLogger(__name__)


def by_run(pages: DataFrame) -> list[DataFrame]:
    """Split pages into one DataFrame per sync run, in chronological order."""
    timed_pages = progress.with_epoch_seconds(pages)
    run_bounds = sorted(
        progress.sessionize_fetches(timed_pages)
        .groupBy("start")
        .agg(F.max("latest"))
        .collect()
    )
    return [
        timed_pages.filter(F.col("at").between(start, end)).drop("at")
        for start, end in run_bounds
    ]


def ingest_and_measure(warehouse: Warehouse, pages: DataFrame) -> None:
    """Ingest log pages from a single sync run into the raw layer and update the progress metrics."""
    started_at = time.time()
    with workspace(warehouse.spark, "zstd") as stage:
        items = stage(parse_page_items(pages, LOG_TEXT_SPEC, "source_total"))
        ingest_result, _, (min_sync_time,) = run_in_parallel(
            warehouse.spark,
            lambda: ingest_log_items(warehouse, items),
            lambda: warehouse.append(
                SYNC_SIGHTINGS, items.select(SYNC_SIGHTINGS.columns).distinct()
            ),
            lambda: items.agg(F.min("sync_time")).first(),
        )
        unaffected_checks = warehouse.read(SYNC_CHECKS).filter(
            f"check_time <= TIMESTAMP_NTZ '{min_sync_time}'"
        )
        recomputed_checks = _recompute_checks(
            warehouse, stage(_get_latest_row(unaffected_checks, "check_time")), stage
        )
    _record_batch_timing(
        warehouse,
        _get_latest_row(recomputed_checks, "check_time"),
        ingest_result.added,
        started_at,
    )


def _recompute_checks(
    warehouse: Warehouse, last_check: DataFrame, stage: Stager
) -> DataFrame:
    """Recompute, upsert and return all checks after ``last_check``.

    An out-of-order page can move its run's start time earlier, so checks that become stale are deleted.
    """
    last_row = last_check.first()
    cutoff, days = (
        (f"TIMESTAMP_NTZ '{last_row.check_time}'", Days(last_row.check_time.date()))
        if last_row
        else ("NULL", Days())
    )
    sightings, added_logs = (
        progress.with_epoch_seconds(
            warehouse.read(table, days).filter(f"({time_col} < {cutoff}) IS NOT TRUE"),
            time_col,
        )
        for table, time_col in (
            (SYNC_SIGHTINGS, "sync_time"),
            (FETCH_TABLES[ODS_LOGS], "fetch_order.fetched_at"),
        )
    )
    prior_sightings = sightings.limit(0)
    if last_row:
        same_run_filter = f"sync_time >= TIMESTAMP_NTZ '{last_row.run_start}' AND sync_time < {cutoff}"
        prior_sightings = warehouse.read_around(SYNC_SIGHTINGS, sightings).filter(
            same_run_filter
        )

    deltas = stage(
        progress.compute_checkpoint_deltas(
            sightings, prior_sightings, added_logs, last_check
        )
    )
    # Other jobs may add logs between runs, so recount the raw table once at the start of each run.
    is_same_run = deltas.filter(
        f"due = start + {progress.CHECKPOINT_SECONDS}"
    ).isEmpty()
    baseline_count = (
        last_row.stored_logs
        if is_same_run
        else warehouse.read(ODS_LOGS).count() - added_logs.count()
    )
    new_checks = progress.compute_progress_metrics(deltas, last_check, baseline_count)
    existing_keys = (
        warehouse.read(SYNC_CHECKS)
        .filter(f"(check_time <= {cutoff}) IS NOT TRUE")
        .select(*SYNC_CHECKS.key)
    )
    changes = new_checks.join(existing_keys, list(SYNC_CHECKS.key), "full")
    return warehouse.read_pieces(
        SYNC_CHECKS,
        warehouse.upsert(SYNC_CHECKS, changes, delete_where="last_fetch IS NULL"),
    )


def _record_batch_timing(
    warehouse: Warehouse, latest_check: DataFrame, rows_added: int, started_at: float
) -> None:
    """Append the batch's duration, throughput and ETA to ``sync_batches``.

    Duration is measured from the end of the previous batch in the same run, so it includes idle time and restarts.
    """
    previous_exprs = (
        "run_start",
        "run_seen AS seen_before",
        "double(finished_at) AS ended",
    )
    previous_batch = _get_latest_row(
        warehouse.read(SYNC_BATCHES), "finished_at"
    ).selectExpr(*previous_exprs)
    now = time.time()
    batch_stats = latest_check.join(previous_batch, "run_start", "left").select(
        *("run_start", "stored_logs", "run_seen", "source_total"),
        *named_columns(
            finished_at=f"timestamp_seconds({now:.6f})",
            seconds=f"{now}D - nvl(ended, {started_at}D)",
        ),
        *named_columns(
            rows_added=str(rows_added), newly_seen="run_seen - nvl(seen_before, 0)"
        ),
    )
    written = warehouse.append(
        SYNC_BATCHES,
        batch_stats.select("*", *named_columns(**progress.PROGRESS_METRICS)),
    )
    if log.isEnabledFor(logging.INFO):
        log_rows(log, "ingest", warehouse.read_pieces(SYNC_BATCHES, written))


def _get_latest_row(df: DataFrame, order_col: str) -> DataFrame:
    return df.orderBy(F.desc(order_col)).limit(1)


MEASURED_LOGS = Stream(
    LOG_PAGES,
    SYNC_CHECKS,
    ingest_and_measure,
    split=by_run,
    working=(SYNC_SIGHTINGS, SYNC_CHECKS),
)
