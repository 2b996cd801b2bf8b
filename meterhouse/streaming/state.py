"""Helpers for per-key streaming state in Spark's state store."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterhouse.functions.expressions import named_columns

# Identifies the current micro-batch. Spark records this timestamp in the checkpoint, so it is stable across retries.
BATCH_TIMESTAMP_EXPR = "current_timestamp()"


def with_batch_timestamp(df: DataFrame) -> DataFrame:
    """Add a ``batch`` column with the timestamp of the micro-batch in which each row arrived."""
    return df.select("*", *named_columns(batch=BATCH_TIMESTAMP_EXPR))


def deduplicate_stream_keys(df: DataFrame, *key: str) -> DataFrame:
    """Emit each distinct ``key`` once, in the micro-batch where it first appears.

    Unlike streaming ``dropDuplicates``, this uses partial aggregation before the shuffle, so hot keys
    do not cause task skew.
    """
    first_seen_df = (
        with_batch_timestamp(df).groupBy(*key).agg(*named_columns(batch="min(batch)"))
    )
    return first_seen_df.filter(f"batch = {BATCH_TIMESTAMP_EXPR}").drop("batch")
