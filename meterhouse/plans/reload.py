"""Reload manually refetched logs to restore missing rows and correct existing ones.

A reload changes only the raw layer. The next nightly run picks up restored logs; corrected values
reach the downstream layers when their day is backfilled.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.times import to_epoch_seconds
from meterhouse.operators.keyed import last_per_key, prefilter_by_keys
from meterhouse.scratch import stage
from meterhouse.tables import FETCH_TABLES, ODS_LOGS
from meterhouse.warehouse import Warehouse, atomic

log = logging.getLogger(__name__)


def reload_time_range(
    warehouse: Warehouse, refetched: DataFrame, start: str, end: str
) -> DataFrame:
    """Reload the logs from ``start`` through ``end``, given as local times such as ``2025-02-18 15:00:00``."""
    start_epoch = to_epoch_seconds(start, warehouse.zone)
    end_epoch = to_epoch_seconds(end, warehouse.zone)
    if start_epoch > end_epoch:
        raise ValueError(f"the range starts at {start}, after its end at {end}")
    return reload_logs(
        warehouse, refetched.filter(F.col("created_at").between(start_epoch, end_epoch))
    )


def reload_id_range(
    warehouse: Warehouse, refetched: DataFrame, first_id: int, last_id: int
) -> DataFrame:
    """Reload the logs from ``first_id`` through ``last_id``, whether or not they are already stored."""
    if first_id > last_id:
        raise ValueError(f"the range starts at {first_id}, after its end at {last_id}")
    return reload_logs(
        warehouse, refetched.filter(F.col("id").between(first_id, last_id))
    )


@atomic
def reload_logs(warehouse: Warehouse, refetched: DataFrame) -> DataFrame:
    """Upsert the latest fetch of each log into the raw table, filling missing columns with null.

    The reloaded row takes precedence even if a stream later processes an earlier fetch of the same log.
    Returns each reloaded ``id`` with its ``outcome``, 'inserted' or 'replaced'.
    """
    latest = last_per_key(refetched, ["id"], "sync_time").withColumn(
        "sync_date", F.col("sync_time").cast("date")
    )
    ids = refetched.selectExpr("bigint(id) AS id")
    existing_ids = prefilter_by_keys(
        warehouse.read_around(ODS_LOGS, ids), ids, ["id"]
    ).selectExpr("id", "true AS was_stored")
    null_exprs = [
        f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in ODS_LOGS.types.items()
        if name not in latest.columns
    ]
    outcome_expr = "if(was_stored, 'replaced', 'inserted') AS outcome"
    updates = stage(
        latest.join(existing_ids, "id", "left").selectExpr(
            *latest.columns, *null_exprs, outcome_expr
        )
    )
    warehouse.upsert(ODS_LOGS, updates)
    if warehouse.is_written(fetch_table := FETCH_TABLES[ODS_LOGS]):
        warehouse.delete(
            fetch_table,
            warehouse.read_around(fetch_table, updates).join(
                updates, "id", "left_semi"
            ),
        )
    log.info("logs: %d reloaded", updates.count())
    return updates.select("id", "outcome")
