"""Data quality checks on the raw layer. Duplicate logs are counted once, and nulls are kept."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.expressions import named_columns, percent_sql
from meterhouse.functions.labels import type_name_with_code
from meterhouse.functions.times import local_date, local_datetime, seconds_since_1970
from meterhouse.operators.keyed import (
    count_distinct_ids,
    build_id_bitmaps,
    merge_single_rows,
    filter_to_id_range,
)
from meterhouse.operators.ordered import with_preceding_aggregates
from meterhouse.vocabulary import BUSINESS_TIMEZONE

RECENT_DAYS = 10

# Number of logs in the source's newest page. The store has caught up once it contains all of them.
LATEST_LOG_COUNT = 100

LOG_RANGE_AGGS = {
    "min_id": "min(id)",
    "max_id": "max(id)",
    "min_created_at": "min(created_at)",
    "max_created_at": "max(created_at)",
}


def highest_id(raw_logs: DataFrame) -> int:
    """Return the high watermark above which the nightly sync looks for new logs, or 0 for an empty store."""
    return raw_logs.selectExpr("coalesce(max(id), 0)").first()[0]


def find_id_runs(df: DataFrame) -> DataFrame:
    """Return runs of consecutive ids, from ``first_id`` to ``last_id`` inclusive, split at multiples of 64."""

    def set_bit_offsets_expr(mask: str) -> str:
        return f"filter(sequence(0, 63), bit -> getbit({mask}, bit) = 1)"

    boundary_masks = build_id_bitmaps(df).select(
        *named_columns(
            base="word * 64",
            starts="bits & ~shiftleft(bits, 1)",
            ends="bits & ~shiftrightunsigned(bits, 1)",
        )
    )
    runs = boundary_masks.selectExpr(
        "base",
        f"inline(arrays_zip({set_bit_offsets_expr('starts')}, {set_bit_offsets_expr('ends')})) AS (low, high)",
    )
    return runs.selectExpr("base + low AS first_id", "base + high AS last_id")


def id_gaps(raw_logs: DataFrame) -> DataFrame:
    """Return every range of missing ids between the minimum and maximum id.

    The cost depends on the number of runs of existing ids, not on the width of the gaps.
    """
    return (
        with_preceding_aggregates(
            find_id_runs(raw_logs), ["first_id"], maxima={"id": "last_id"}
        )
        .filter("id_before + 1 < first_id")
        .select(
            *named_columns(
                gap_start="id_before + 1",
                gap_end="first_id - 1",
                missing_count="first_id - id_before - 1",
            )
        )
    )


def audit_nulls(raw_logs: DataFrame) -> DataFrame:
    """Return one row with counts of logs that are missing a user, timestamp, type or content."""
    null_checks = {
        "null_user_id": "user_id IS NULL",
        "null_created_at": "created_at IS NULL",
        "null_type": "type IS NULL",
        "empty_content": "content IS NULL OR content = ''",
    }
    counts = count_distinct_ids(
        raw_logs.select("id", *named_columns(**null_checks)), list(null_checks)
    ).agg(
        *named_columns(total="coalesce(sum(id_count), 0)"),
        *named_columns(
            **{
                name: f"coalesce(sum(id_count) FILTER (WHERE {name}), 0)"
                for name in null_checks
            }
        ),
    )
    percentages = {
        f"{name}_pct": percent_sql(name, "total")
        for name in ("null_user_id", "empty_content")
    }
    return counts.select("*", *named_columns(**percentages))


def compute_daily_volume(raw_logs: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Count logs for each of the most recent UTC days. A dip indicates an incomplete sync."""
    dated_logs = raw_logs.select(
        "id", local_date("created_at", "UTC").alias("utc_date")
    )
    volume = count_distinct_ids(dated_logs, ["utc_date"]).withColumnRenamed(
        "id_count", "log_count"
    )
    return volume.orderBy(F.desc_nulls_last("utc_date")).limit(days)


def compute_type_distribution(raw_logs: DataFrame) -> DataFrame:
    """Compute the count and percentage of each log type, including unknown and null types."""
    counts = count_distinct_ids(raw_logs, ["type"]).selectExpr(
        "*", "sum(id_count) OVER () AS total"
    )
    return counts.select(
        "type",
        *named_columns(
            type_name=type_name_with_code("type"),
            log_count="id_count",
            pct=percent_sql("id_count", "total"),
        ),
    )


def build_sync_overview(
    raw_logs: DataFrame,
    users: DataFrame,
    channels: DataFrame,
    timezone: str = BUSINESS_TIMEZONE,
) -> DataFrame:
    """Return one row with the log count, the id and time ranges, and the number of users and channels ever seen."""
    log_stats = count_distinct_ids(raw_logs, **LOG_RANGE_AGGS).select(
        *named_columns(
            log_count="id_count",
            min_id="min_id",
            max_id="max_id",
            min_time=local_datetime("min_created_at", timezone),
            max_time=local_datetime("max_created_at", timezone),
        )
    )
    return merge_single_rows(
        log_stats,
        count_distinct_ids(users).toDF("user_count"),
        count_distinct_ids(channels).toDF("channel_count"),
    )


def compute_load_rate(raw_logs: DataFrame) -> DataFrame:
    """Compute rows added, progress, throughput and ETA for each commit of each sync run."""
    commits = count_distinct_ids(
        raw_logs, ["sync_date", "sync_time"]
    ).withColumnRenamed("id_count", "rows_added")
    progress = with_preceding_aggregates(
        commits,
        ["sync_time"],
        within=["sync_date"],
        sums={"rows": "rows_added"},
        maxima={"time": "sync_time"},
    )
    rows_loaded_expr = "(rows_before + rows_added)"
    throughput_expr = f"(rows_added / double({seconds_since_1970('sync_time')} - {seconds_since_1970('time_before')}))"
    return progress.select(
        "sync_date",
        "sync_time",
        "rows_added",
        *named_columns(
            rows_loaded=rows_loaded_expr,
            progress_pct=f"100D * {rows_loaded_expr} / rows_total",
            rows_per_second=throughput_expr,
            eta_seconds=f"(rows_total - {rows_loaded_expr}) / {throughput_expr}",
        ),
    )


def check_source_freshness(
    source_logs: DataFrame, raw_logs: DataFrame, timezone: str = BUSINESS_TIMEZONE
) -> DataFrame:
    """Count each day's source logs as stored, backlog or holes. ``source_logs`` must have one row per id.

    The nightly sync will fetch the backlog. It never reads below its watermark, so holes require a sweep.
    """
    watermark = highest_id(raw_logs)
    stored_ids = (
        filter_to_id_range(raw_logs, source_logs, "id")
        .selectExpr("id", "true AS is_stored")
        .distinct()
    )
    return (
        source_logs.join(stored_ids, "id", "left")
        .groupBy(local_date("created_at", timezone).alias("log_date"))
        .agg(
            *named_columns(
                source_count="count(*)",
                source_max_id="max(id)",
                stored_count="count(is_stored)",
                backlog_count=f"count_if(id > {watermark})",
                hole_count=f"count_if(id <= {watermark} AND is_stored IS NULL)",
            )
        )
    )


def check_sync_completeness(source_logs: DataFrame, raw_logs: DataFrame) -> DataFrame:
    """Return one row reporting whether the stored ids are contiguous and have caught up with the source."""
    latest_ids = [
        row.id
        for row in source_logs.select("id")
        .distinct()
        .orderBy(F.desc("id"))
        .take(LATEST_LOG_COUNT)
    ]
    latest_stored_logs = raw_logs.filter(F.col("id").isin(latest_ids))
    stats = merge_single_rows(
        count_distinct_ids(raw_logs, **LOG_RANGE_AGGS),
        source_logs.agg(
            *named_columns(
                source_max_id="max(id)", source_max_created_at="max(created_at)"
            )
        ),
        latest_stored_logs.agg(
            *named_columns(newest_missing=f"{len(latest_ids)} - count(DISTINCT id)")
        ),
    )
    expected_count_expr = "coalesce(max_id - min_id + 1, 0)"
    checks = {
        "ids_ok": f"{expected_count_expr} = id_count",
        "source_ok": "source_max_id IS NOT NULL AND newest_missing = 0",
    }
    return stats.select(
        *named_columns(log_count="id_count"),
        *LOG_RANGE_AGGS,
        *named_columns(
            expected_count=expected_count_expr,
            missing_ids=f"{expected_count_expr} - id_count",
        ),
        "source_max_id",
        "source_max_created_at",
        "newest_missing",
        *named_columns(**checks, passed=" AND ".join(checks.values())),
    )
