"""Exactly-once consumption of landed pages, however long they stay in the landing directory.

Each source has two checkpoint tables. The file checkpoint avoids reopening files whose pages have all been
consumed. The page checkpoint handles the remaining cases: files that span several nightly syncs, rewritten
files, and pages that are redelivered in another file.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.days import Days, collect_distinct_days
from meterhouse.operators.keyed import drop_exact_duplicates
from meterhouse.operators.skew import broadcast_if_small
from meterhouse.session import run_in_parallel
from meterhouse.sources.landing import Landing
from meterhouse.tables import CONSUMED_FILES, CONSUMED_PAGES, Table
from meterhouse.warehouse import Warehouse, atomic

PageLoader = Callable[[Warehouse, DataFrame], Any]


@atomic
def consume_new_pages(
    warehouse: Warehouse,
    landing: Landing,
    source: Table,
    load: PageLoader,
    until: datetime | None = None,
) -> tuple[Any, int]:
    """Call ``load`` on unconsumed pages fetched before ``until`` (UTC, optional) and return its result and the page count.

    Pages are checkpointed in the same commit as the loader's writes, so an interruption neither loses nor duplicates
    any. Corrupting or deleting a consumed file is harmless. A modified file is rescanned for new pages.
    """
    file_checkpoint = CONSUMED_FILES[source]
    page_checkpoint = CONSUMED_PAGES[source]
    was_consumed = {}
    if warehouse.files.exists(landing.path(source)) or not warehouse.is_written(
        file_checkpoint
    ):
        consumed_files = warehouse.read(file_checkpoint).selectExpr(
            "path", "struct(size, modified) AS recorded"
        )
        files = landing.list_files(source).join(consumed_files, "path", "left")
        files = files.filter("NOT recorded <=> struct(size, modified)")
        was_consumed = dict(files.selectExpr("path", "recorded IS NOT NULL").collect())
    if not was_consumed:
        return load(warehouse, warehouse.read_pieces(source, [])), 0

    pages = landing.read_files(
        source, [path for path in was_consumed if not was_consumed[path]]
    )
    if modified_paths := [path for path in was_consumed if was_consumed[path]]:
        pages = pages.union(
            landing.read_files(source, modified_paths, skip_damaged=True)
        )
    is_before_cutoff = F.expr(
        f"fetched_at < TIMESTAMP_NTZ '{until}'" if until else "true"
    )
    eligible_pages = pages.filter(is_before_cutoff).withColumn(
        "fetch_date", F.col("fetched_at").cast("date")
    )
    new_pages, new_page_count = _find_unconsumed_pages(
        warehouse, page_checkpoint, eligible_pages
    )
    result, *_ = run_in_parallel(
        warehouse.spark,
        lambda: load(warehouse, new_pages.select(source.columns)),
        lambda: warehouse.append(
            page_checkpoint, new_pages.select(*page_checkpoint.key)
        ),
        lambda: warehouse.upsert(
            file_checkpoint,
            (
                _find_completed_files(files, pages, is_before_cutoff)
                if until or modified_paths
                else files
            ),
        ),
    )
    return result, new_page_count


def _find_unconsumed_pages(
    warehouse: Warehouse, checkpoint: Table, pages: DataFrame
) -> tuple[DataFrame, int]:
    """Return the distinct pages missing from the checkpoint, and their count. Bodies are shuffled only to drop duplicates."""
    key_cols = list(checkpoint.key)
    days = (
        collect_distinct_days(pages, "fetch_date")
        if warehouse.is_written(checkpoint)
        else ()
    )
    consumed = warehouse.read(checkpoint, Days.of(days)).withColumn(
        "is_repeat", F.lit(True)
    )
    flagged_keys = pages.select(key_cols).join(consumed, key_cols, "left")
    new_filter = "FILTER (WHERE is_repeat IS NULL)"
    count_exprs = (
        "count(is_repeat)",
        f"count(*) {new_filter}",
        f"count(DISTINCT page_id, fetched_at) {new_filter}",
    )
    consumed_count, new_count, distinct_count, min_fetched_at = flagged_keys.selectExpr(
        *count_exprs, f"string(min(fetched_at) {new_filter})"
    ).first()
    if not distinct_count:
        return pages.limit(0), 0
    if consumed_count:
        consumed_keys = broadcast_if_small(
            flagged_keys.filter("is_repeat"), consumed_count
        )
        pages = pages.filter(f"fetched_at >= TIMESTAMP_NTZ '{min_fetched_at}'").join(
            consumed_keys, key_cols, "left_anti"
        )
    return (
        drop_exact_duplicates(pages, key_cols) if new_count > distinct_count else pages
    ), distinct_count


def _find_completed_files(
    files: DataFrame, pages: DataFrame, is_before_cutoff: Column
) -> DataFrame:
    """Return the files with no pages left to consume.

    A modified file that yields no pages may be temporarily unreadable, so it is excluded and retried later.
    """
    file_status = pages.groupBy("path").agg(
        F.every(is_before_cutoff).alias("is_finished")
    )
    return files.join(file_status, "path", "left").filter(
        "nvl(is_finished, recorded IS NULL)"
    )
