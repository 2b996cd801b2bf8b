"""An end-to-end stream that loads landed pages into the raw, detail, aggregate and summary tables.

Each batch runs all stages in a single commit, so the layers are always consistent. Each stage finds its
pending work in the ledger of its upstream table. The stream can run on a warehouse built by the batch jobs,
and those jobs can resume afterwards. The lifecycle and other metrics are not updated until their next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterhouse import tables
from meterhouse.days import Days, collect_distinct_days
from meterhouse.operators.metrics import daily_summary
from meterhouse.plans import aggregates, layers
from meterhouse.streaming.loads import ingest_log_pages
from meterhouse.streaming.runner import Stream
from meterhouse.warehouse import Warehouse

_FETCH_DATE_EXPR = "CAST(fetched_at AS date)"


def by_fetch_date(pages: DataFrame) -> list[DataFrame]:
    """Split pages into one DataFrame per UTC fetch date, in ascending order."""
    return [
        pages.filter(Days.of([day]).cover(_FETCH_DATE_EXPR))
        for day in sorted(collect_distinct_days(pages, _FETCH_DATE_EXPR))
    ]


def carry_through(warehouse: Warehouse, pages: DataFrame) -> None:
    """Ingest log pages and propagate the changes through every layer.

    A log superseded by an earlier fetch is reprocessed, and its old contribution is retracted from every aggregate.
    """
    superseded = ingest_log_pages(warehouse, pages).superseded
    if superseded is not None:
        layers.take_back(warehouse, superseded)
    layers.convert_pending_loads(warehouse)
    aggregates.take_in_changes(warehouse)
    warehouse.replace(
        tables.ADS_DAILY_SUMMARY, daily_summary(warehouse.read(tables.DWS_DAILY_TOTALS))
    )


ALL_LAYERS = Stream(
    tables.LOG_PAGES,
    tables.ADS_DAILY_SUMMARY,
    carry_through,
    split=by_fetch_date,
    name="all_layers",
)
