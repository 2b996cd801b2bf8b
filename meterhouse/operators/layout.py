"""File assignment and sort order for writes, and the id ranges that a load covers.

Logs are the widest and longest tables. Deduplicating by id and then repartitioning by day would
shuffle them twice, but duplicates also share the same day, so a single shuffle does both.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from meterhouse.functions.expressions import named_columns
from meterhouse.operators.keyed import union_by_name
from meterhouse.tables import Partitioning, Table

IdRange = tuple[int, int]

# Target file size. A load too small to give every core a full file uses smaller files, down to a quarter of this.
ROWS_PER_FILE = 1_000_000

# Keep blocks of 2^12 consecutive ids in one file, so that its ids pack into dense bitmaps when probed.
BLOCK_BITS = 12

# Maximum ranges per set of ids. Using several stops a few outliers from extending one range over all history.
MAX_ID_RANGES = 8

# Parquet row group and page sizes, which set the granularity of data skipping in clustered tables.
ROWS_PER_GROUP = 100_000
ROWS_PER_PAGE = 2_000

# Use the fastest standard level, since every load pays the compression cost.
ZSTD_LEVEL = 1


@dataclass(frozen=True)
class LoadSize:
    """File counts and id ranges per day, and whether heavily duplicated rows would overfill a file."""

    files_per_day: dict[int, int]
    ids_per_day: dict[int, list[IdRange]]
    is_flooded: bool


def measure_load(table: Table, rows: DataFrame, reference_id: int = 0) -> LoadSize:
    """Measure a load using only its day and id columns. See :func:`compute_id_ranges` for ``reference_id``."""
    id_column = table.key[0]
    blocks = rows.groupBy(
        *named_columns(
            day=table.partition_number,
            stretch=_log_bucket_expr(id_column, reference_id),
            block=_block_expr(table),
        )
    )
    bucket_aggs = {"size": "sum(size)", "low": "min(low)", "high": "max(high)"}
    buckets = (
        blocks.agg(
            *named_columns(
                size="count(*)", low=f"min({id_column})", high=f"max({id_column})"
            )
        )
        .groupBy("day", "stretch")
        .agg(*named_columns(**bucket_aggs, fullest_block="max(size)"))
    )
    daily_stats = _collect_daily_id_stats(
        buckets, size="sum(size)", fullest_block="max(fullest_block)"
    )
    rows_per_core = (
        sum(row.size for row in daily_stats)
        / rows.sparkSession.sparkContext.defaultParallelism
    )
    rows_per_file = min(ROWS_PER_FILE, max(rows_per_core, ROWS_PER_FILE / 4))
    return LoadSize(
        {row.day: math.ceil(row.size / rows_per_file) for row in daily_stats},
        {
            row.day: _split_range_at_gaps(row.low, row.high, row.gaps)
            for row in daily_stats
        },
        is_flooded=any(row.fullest_block > rows_per_file / 2 for row in daily_stats),
    )


def compute_id_ranges(
    rows: DataFrame, ids: str, reference_id: int = 0, day: str = "0"
) -> dict[int, list[IdRange]]:
    """Return ranges covering the column ``ids``, split at its widest gaps, for each value of the expression ``day``.

    A gap is detected if it is wider than 1/700 of its distance from ``reference_id``.
    """
    buckets = rows.filter(f"{ids} IS NOT NULL").groupBy(
        *named_columns(day=day, stretch=_log_bucket_expr(ids, reference_id))
    )
    daily_stats = _collect_daily_id_stats(
        buckets.agg(*named_columns(low=f"min({ids})", high=f"max({ids})"))
    )
    return {
        row.day: _split_range_at_gaps(row.low, row.high, row.gaps)
        for row in daily_stats
    }


def coalesce_ranges(
    spans: Iterable[IdRange], max_ranges: int = MAX_ID_RANGES
) -> list[IdRange]:
    """Merge ``spans`` into at most ``max_ranges`` ranges by closing the narrowest gaps."""
    if not (spans := sorted(map(tuple, spans))):
        return []
    running_max = list(accumulate((high for _, high in spans), max))
    gaps = sorted(
        (low - prev_high, prev_high, low)
        for prev_high, (low, _) in zip(running_max, spans[1:])
    )
    return _split_range_at_gaps(
        spans[0][0], running_max[-1], gaps[::-1][: max_ranges - 1]
    )


def repartition_for_write(
    table: Table,
    rows: DataFrame,
    size: LoadSize,
    excluded_rows: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate, repartition and sort rows for writing. Large days are split evenly across files.

    Rows matching ``excluded_rows`` are dropped. Only its keys are shuffled, as tombstones that sort before the matching rows.
    """
    dedup_columns = list(
        dict.fromkeys((table.date_column, *table.cluster_by, *table.key))
    )
    combined = rows
    order_by = "file_no"
    keep_condition = "NOT is_copy"
    if excluded_rows is not None:
        tombstones = excluded_rows.selectExpr(*dedup_columns, "true AS is_mark")
        combined = union_by_name(
            rows, tombstones.distinct() if size.is_flooded else tombstones
        )
        order_by = "is_mark NULLS LAST"
        keep_condition = "NOT is_copy AND is_mark IS NULL"
    is_duplicate_expr = f"lag(true, 1, false) OVER (PARTITION BY {', '.join(dedup_columns)}, file_no ORDER BY {order_by}) AS is_copy"
    num_tasks = min(
        sum(size.files_per_day.values()),
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    repartitioned = _assign_file_numbers(
        table, combined, size.files_per_day, _block_expr(table)
    ).repartitionById(num_tasks, "file_no")
    return (
        repartitioned.selectExpr("*", is_duplicate_expr)
        .filter(keep_condition)
        .select(rows.columns)
    )


def into_files(table: Table, rows: DataFrame, files: Mapping[int, int]) -> DataFrame:
    """Repartition and sort rows for writing. ``files`` maps each partition number to its maximum file count."""
    spread_by = _block_expr(table) if table.tracks_ids else ", ".join(table.key)
    repartitioned = _assign_file_numbers(table, rows, files, spread_by).repartitionById(
        sum(files.values()), "file_no"
    )
    return in_file_order(table, repartitioned.drop("file_no"))


def rebalanced(table: Table, rows: DataFrame) -> DataFrame:
    """Rebalance and sort rows for writing, coalescing small partitions and splitting large ones."""
    if table.split == Partitioning.NONE:
        return in_file_order(table, rows.hint("rebalance"))
    rows = rows.withColumn(table.partition_column, F.expr(table.partition))
    return rows.hint("rebalance", table.partition_column).sortWithinPartitions(
        *_get_sort_columns(table)
    )


def get_parquet_options(table: Table) -> dict[str, object]:
    """Return Parquet write options. Sorting gives the first cluster column tight min/max stats; the rest get Bloom filters."""
    options = {"parquet.compression.codec.zstd.level": ZSTD_LEVEL}
    if table.cluster_by:
        options |= {
            "parquet.block.row.count.limit": ROWS_PER_GROUP,
            "parquet.page.row.count.limit": ROWS_PER_PAGE,
        }
    for column in table.cluster_by[1:]:
        options[f"parquet.bloom.filter.enabled#{column}"] = True
        options[f"parquet.bloom.filter.expected.ndv#{column}"] = ROWS_PER_GROUP
    return options


def in_file_order(table: Table, rows: DataFrame) -> DataFrame:
    """Add the table's partition column and sort within each Spark partition for writing."""
    return rows.withColumn(
        table.partition_column, F.expr(table.partition)
    ).sortWithinPartitions(*_get_sort_columns(table))


def _get_sort_columns(table: Table) -> list[str]:
    return list(dict.fromkeys((table.partition_column, *table.cluster_by, *table.key)))


def _assign_file_numbers(
    table: Table, rows: DataFrame, files: Mapping[int, int], spread_by: str
) -> DataFrame:
    """Add ``file_no``, numbered across all partitions so that files can be assigned to tasks round-robin."""
    multi_file_counts = {
        partition: file_count
        for partition, file_count in files.items()
        if file_count > 1
    }
    offsets = dict(zip(files, accumulate(files.values(), initial=0)))
    count_expr = _partition_lookup_expr(table, multi_file_counts, 1)
    offset_expr = _partition_lookup_expr(table, offsets, 0)
    return rows.selectExpr(
        "*", f"int({offset_expr} + pmod(hash({spread_by}), {count_expr})) AS file_no"
    )


def _partition_lookup_expr(
    table: Table, values: Mapping[int, int], default: int
) -> str:
    pairs = ", ".join(
        f"{partition}, {value}"
        for partition, value in values.items()
        if partition is not None
    )
    return (
        f"nvl(map({pairs})[{table.partition_number}], {default})"
        if pairs
        else str(default)
    )


def _block_expr(table: Table) -> str:
    return f"shiftright({table.key[0]}, {BLOCK_BITS})"


def _log_bucket_expr(ids: str, reference_id: int) -> str:
    """Return SQL that buckets ids, in order, by log distance from ``reference_id``. There are at most about 65,000 buckets."""
    distance = f"(double({ids}) - double({reference_id}L))"
    return f"floor(signum({distance}) * log2(abs({distance}) + 1) * 512)"


def _collect_daily_id_stats(buckets: DataFrame, **extra_aggs: str) -> list[Row]:
    """Collect each day's ``low`` and ``high`` id, and the widest ``gaps`` between its buckets."""
    range_aggs = named_columns(
        low="min(low)",
        high="max(high)",
        runs="sort_array(collect_list(struct(low, high)))",
    )
    gap_lambda = "(run, before) -> struct(double(run.low) - runs[before].high AS width, runs[before].high AS after, run.low)"
    widest_gaps_expr = f"slice(sort_array(transform(slice(runs, 2, size(runs)), {gap_lambda}), false), 1, {MAX_ID_RANGES - 1})"
    daily_stats = buckets.groupBy("day").agg(*range_aggs, *named_columns(**extra_aggs))
    return daily_stats.selectExpr(
        "day", "low", "high", *extra_aggs, f"{widest_gaps_expr} AS gaps"
    ).collect()


def _split_range_at_gaps(
    low: int, high: int, gaps: Iterable[tuple[float, int, int]]
) -> list[IdRange]:
    gap_bounds = (
        bound
        for _, prev_high, next_low in gaps
        if next_low > prev_high + 1
        for bound in (prev_high, next_low)
    )
    bounds = sorted([low, high, *gap_bounds])
    return list(zip(bounds[::2], bounds[1::2]))
