"""Helpers for creating a Spark session and running independent jobs on it concurrently."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

log = logging.getLogger(__name__)

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

# These settings do not affect results; the jobs also run with Spark's defaults.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A small table can have many daily files, which a single task would otherwise write sequentially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # By default these pools start a new thread per stage, up to 1,024, even when existing threads are idle.
    "spark.sql.shuffleExchange.maxThreadThreshold": "64",
    "spark.sql.resultQueryStage.maxThreadThreshold": "96",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state grows with log volume. RocksDB keeps it off-heap and uploads only each batch's changes.
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("meterhouse").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def suppress_window_warnings(spark: SparkSession) -> None:
    """Suppress Spark's warning about unpartitioned windows, which is logged hundreds of times per run.

    These windows only cover one row per day, log type or range, so a single partition is appropriate.
    """
    log4j = spark._jvm.org.apache.logging.log4j
    log4j.core.config.Configurator.setLevel(
        "org.apache.spark.sql.execution.window.WindowExec", log4j.Level.ERROR
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame. For a scan, this is the total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def create_file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader, overriding Spark's default of skipping files a week older than the newest."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def log_rows(
    logger: logging.Logger, title: str, rows: DataFrame, most: int = 100
) -> None:
    """Log up to ``most`` rows of a report, one JSON line per row."""
    for (line,) in rows.selectExpr("to_json(struct(*))").take(most):
        logger.info("%s: %s", title, line)


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run steps concurrently and return their results in order. The steps must write to different tables.

    Every step runs to completion even if another fails; the first failure is then raised.
    """
    with ThreadPoolExecutor(max_workers=len(steps) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    failures = [future.exception() for future in futures if future.exception()]
    for failure in failures[1:]:
        log.error("another step failed as well", exc_info=failure)
    return [future.result() for future in futures]
