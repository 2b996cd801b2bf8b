"""Staging of intermediate results as Parquet in the cluster's shared checkpoint directory.

A staged result survives executor loss, has no lineage, and has accurate size statistics that Spark
uses to decide on broadcast joins. Each application stages its results in its own directory, which
is deleted when the application exits.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from meterhouse.files import HadoopFileSystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_RUN_DIR_KEY = "spark.meterhouse.runFolder"

# Keyed by SparkContext rather than SparkSession, because each micro-batch comes with its own session.
_APPLICATION_DIRS: dict[tuple[SparkContext, str], str] = {}

Stager = Callable[[DataFrame], DataFrame]


def get_application_dir(spark: SparkSession) -> str:
    """Return this application's subdirectory of the checkpoint directory, which must be set except in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    parent_dir = (checkpoint_dir or tempfile.gettempdir()).rstrip("/")
    if (spark.sparkContext, parent_dir) not in _APPLICATION_DIRS:
        _APPLICATION_DIRS[spark.sparkContext, parent_dir] = HadoopFileSystem(
            spark
        ).folder_until_exit(parent_dir)
    return _APPLICATION_DIRS[spark.sparkContext, parent_dir]


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the directory currently used for intermediate results."""
    return spark.conf.get(_RUN_DIR_KEY, None) or get_application_dir(spark)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{purpose}-{uuid4().hex}"


def stage(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``rows`` and return the staged copy, which lasts as long as the current scratch directory."""
    return _copy(rows, new_scratch_path(rows.sparkSession, "stage"), compression)


@contextmanager
def workspace(spark: SparkSession, compression: str | None = None) -> Iterator[Stager]:
    """Yield a function like :func:`stage` whose staged copies are deleted on exit."""
    with HadoopFileSystem(spark).temporary_folder(get_scratch_dir(spark)) as temp_dir:
        yield lambda rows: _copy(rows, f"{temp_dir}/{uuid4().hex}", compression)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` like :func:`stage`, and delete the staged copy on exit."""
    with workspace(rows.sparkSession) as stager:
        yield stager(rows)


@contextmanager
def leaving_nothing_behind(spark: SparkSession) -> Iterator[None]:
    """Redirect everything the session stages inside the block to a temporary directory that is deleted on exit."""
    previous_run_dir = spark.conf.get(_RUN_DIR_KEY, "")
    with HadoopFileSystem(spark).temporary_folder(get_scratch_dir(spark)) as temp_dir:
        spark.conf.set(_RUN_DIR_KEY, temp_dir)
        try:
            yield
        finally:
            spark.conf.set(_RUN_DIR_KEY, previous_run_dir)


def _copy(rows: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
