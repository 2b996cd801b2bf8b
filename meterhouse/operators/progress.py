"""Progress metrics for ingestion runs, derived from page fetch times.

A *run* is a session of pages with no gap longer than an hour, with a checkpoint every five seconds from its start.
Times are exact epoch seconds in the column ``at``. Window functions see only one row per hour or checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterhouse.functions.expressions import named_columns
from meterhouse.functions.times import EPOCH, seconds_since_1970

MAX_GAP_SECONDS = 3600
CHECKPOINT_SECONDS = 5

# Throughput, percent complete and ETA, from rows_added and newly_seen ids over an interval of `seconds`.
PROGRESS_METRICS = {
    "rows_per_second": "try_divide(rows_added, seconds)",
    "progress_pct": "try_divide(100D * run_seen, source_total)",
    "eta_seconds": "try_divide(if(source_total < run_seen, 0, source_total - run_seen), newly_seen / seconds)",
}

# Pages in the same bucket are less than the maximum gap apart, so they always belong to the same run.
_HOUR_BUCKET_EXPR = f"bigint(floor(at / {MAX_GAP_SECONDS}))"


def with_epoch_seconds(
    df: DataFrame, timestamp_column: str = "fetched_at"
) -> DataFrame:
    return df.select("*", *named_columns(at=seconds_since_1970(timestamp_column)))


def sessionize_fetches(
    fetches: DataFrame, last_checkpoint: DataFrame | None = None
) -> DataFrame:
    """Return each ``hour`` with a fetch, its ``latest`` fetch and its run's ``start``. A run may continue from ``last_checkpoint``."""
    hourly = fetches.groupBy(*named_columns(hour=_HOUR_BUCKET_EXPR)).agg(
        *named_columns(earliest="min(at)", latest="max(at)")
    )
    if last_checkpoint is not None:
        hourly = hourly.union(
            last_checkpoint.selectExpr(
                "NULL", *map(seconds_since_1970, ("run_start", "last_fetch"))
            )
        )
    flagged = hourly.selectExpr(
        "*",
        f"earliest - lag(latest) OVER (ORDER BY hour) <= {MAX_GAP_SECONDS} AS goes_on",
    )
    return flagged.selectExpr(
        "hour",
        "latest",
        "max(if(goes_on, NULL, earliest)) OVER (ORDER BY hour) AS start",
    )


def compute_checkpoint_deltas(
    fetches: DataFrame,
    seen_ids: DataFrame,
    inserts: DataFrame,
    last_checkpoint: DataFrame,
) -> DataFrame:
    """Compute the deltas between consecutive checkpoints after ``last_checkpoint``, which has at most one row.

    ``fetches`` has the (id, at, source_total) of all pages since that checkpoint, ``seen_ids`` has the ids its run
    had already seen, and ``inserts`` has the time ``at`` which each log has been added since.
    """
    # Safe to broadcast: there is only one row per hour.
    runs = sessionize_fetches(fetches, last_checkpoint).drop("latest").hint("broadcast")
    run_fetches, inserts = (
        df.select("*", *named_columns(hour=_HOUR_BUCKET_EXPR)).join(runs, "hour")
        for df in (fetches, inserts)
    )
    previously_seen = seen_ids.select(
        "id",
        last_checkpoint.selectExpr(seconds_since_1970("run_start"))
        .scalar()
        .alias("start"),
    )
    first_seen = (
        run_fetches.filter("id IS NOT NULL")
        .groupBy("id", "start")
        .agg(*named_columns(at="min(at)"))
    )
    first_seen = first_seen.join(
        previously_seen.distinct(), ["id", "start"], "left_anti"
    )
    events = (
        run_fetches.selectExpr("start", "at", "source_total", "0 AS seen", "0 AS added")
        .union(first_seen.selectExpr("start", "at", "NULL", "1", "0"))
        .union(inserts.selectExpr("start", "at", "NULL", "0", "1"))
    )
    checkpoint_expr = f"CAST(start + ((at - start) div {CHECKPOINT_SECONDS} + 1) * {CHECKPOINT_SECONDS} AS decimal(19,6))"
    delta_aggs = named_columns(
        rows_added="sum(added)",
        newly_seen="sum(seen)",
        source_total="max(source_total)",
        latest="max(at)",
    )
    return events.groupBy("start", *named_columns(due=checkpoint_expr)).agg(*delta_aggs)


def compute_progress_metrics(
    deltas: DataFrame, last_checkpoint: DataFrame, initial_log_count: int
) -> DataFrame:
    """Compute running metrics from :func:`compute_checkpoint_deltas`, starting from ``initial_log_count`` stored logs."""
    start_expr, checkpoint_expr = map(seconds_since_1970, ("run_start", "check_time"))
    previous_state = last_checkpoint.select(
        "source_total",
        *named_columns(start=start_expr, due=checkpoint_expr, newly_seen="run_seen"),
    )
    run_window = "OVER (PARTITION BY start ORDER BY due)"
    running_totals = deltas.unionByName(
        previous_state, allowMissingColumns=True
    ).select(
        *("start", "due", "latest", "rows_added", "newly_seen"),
        *named_columns(
            stored_logs=f"{initial_log_count} + sum(rows_added) OVER (ORDER BY due)",
            run_seen=f"sum(newly_seen) {run_window}",
            source_total=f"max(source_total) {run_window}",
            seconds=f"double(due - nvl(lag(due) {run_window}, start))",
        ),
    )
    timestamp_columns = {
        "run_start": "start",
        "check_time": "due",
        "last_fetch": "latest",
    }
    return running_totals.filter("latest IS NOT NULL").select(
        *("rows_added", "stored_logs", "run_seen", "source_total"),
        *named_columns(
            **{
                name: f"{EPOCH} + CAST({epoch_column} AS INTERVAL SECOND)"
                for name, epoch_column in timestamp_columns.items()
            }
        ),
        *named_columns(**PROGRESS_METRICS),
    )
