"""Load statistics for the raw tables."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame

from meterhouse.days import Days
from meterhouse.operators.inventory import compute_load_totals, summarize_loads
from meterhouse.tables import RAW_LAYER, SYNC_LOADS, SYNC_RECORDS, Table
from meterhouse.warehouse import Warehouse, atomic


@atomic
def book_loads(warehouse: Warehouse, loaded: Mapping[Table, DataFrame]) -> None:
    """Record statistics for complete daily loads of raw tables and update the stored totals.

    Each load is upserted by table and day, and the totals are recomputed from those rows,
    so recording a load again overwrites its row instead of double-counting it.
    """
    warehouse.upsert(
        SYNC_LOADS,
        reduce(
            DataFrame.union,
            (summarize_loads(table, df) for table, df in loaded.items()),
        ),
    )
    warehouse.replace(SYNC_RECORDS, compute_load_totals(warehouse.read(SYNC_LOADS)))


@atomic
def book_new_loads(warehouse: Warehouse) -> None:
    """Update statistics for loads written since they were last recorded, and delete the rows of loads that are now empty."""
    with ExitStack() as stack:
        pending_days = {
            table: stack.enter_context(warehouse.ledger(table).following("books"))
            for table in RAW_LAYER
        }
        if not any(pending_days.values()):
            return
        load_stats = warehouse.read(SYNC_LOADS)
        for table, days in zip(pending_days, map(Days.of, pending_days.values())):
            unchanged = load_stats.filter(
                (load_stats["table_name"] != table.name) | ~days.cover("sync_date")
            )
            load_stats = unchanged.union(
                summarize_loads(table, warehouse.read(table, days))
            )
        warehouse.replace(SYNC_LOADS, load_stats)
        warehouse.replace(SYNC_RECORDS, compute_load_totals(warehouse.read(SYNC_LOADS)))
