"""Cluster utilities for Python tasks: shipping this library, shared file I/O and shuffle file cleanup."""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sized
from contextlib import contextmanager
from functools import cache, partial
from pathlib import Path
from urllib.parse import unquote, urlparse
from uuid import uuid4

import pyarrow as pa
import pyarrow.fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from meterhouse.files import HadoopFileSystem
from meterhouse.scratch import get_application_dir

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@cache
def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, unless it was loaded from an archive that Spark already ships."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{get_application_dir(spark)}/{package_dir.name}-{uuid4().hex}.zip"
    HadoopFileSystem(spark).write_bytes(path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(HadoopFileSystem(spark).uri(path))


def map_batches(
    rows: DataFrame,
    func: Callable[..., Iterator[pa.RecordBatch]],
    schema: str,
    **kwargs,
) -> DataFrame:
    """Run ``func(batches, **kwargs)`` over the Arrow batches of each partition."""
    ship_library(rows.sparkSession)
    return rows.mapInArrow(partial(func, **kwargs), schema)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup within the block, so each job's shuffle files are deleted once its result is written."""
    was_enabled = spark.conf.get(_SHUFFLE_CLEANUP) == "true"
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if not was_enabled:
            spark.conf.set(_SHUFFLE_CLEANUP, "false")


def _locate(uri: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def open_file(uri: str) -> pa.NativeFile:
    fs, path = _locate(uri)
    return fs.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so a failed task leaves no partial file at ``uri``."""
    fs, path = _locate(uri)
    parent_dir = path.rpartition("/")[0]
    fs.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as sink:
        yield sink
    fs.move(temp_path, path)


def write_arrays(uri: str, arrays: Mapping[str, Sized]) -> None:
    """Write named arrays, which may differ in length, to a single Arrow IPC file."""
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )
    with create_file(uri) as sink, pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write(batch)


def read_arrays(uri: str) -> dict[str, pa.Array]:
    return _read_ipc_arrays(open_file(uri))


def memory_map_arrays(path: str) -> dict[str, pa.Array]:
    """Like :func:`read_arrays`, but memory-map a local file so that workers on the same host share its pages."""
    return _read_ipc_arrays(pa.memory_map(path))


def _read_ipc_arrays(file: pa.NativeFile) -> dict[str, pa.Array]:
    with file:
        batch = pa.ipc.open_file(file).get_batch(0)
    return {name: batch[name].values for name in batch.column_names}


def distribute_folder(spark: SparkSession, uri: str) -> None:
    """Copy a fully written folder to each executor's local disk. ``file:`` URIs are assumed to be mounted there."""
    if urlparse(uri).scheme != "file":
        spark.sparkContext.addFile(uri, recursive=True)


def get_distributed_path(uri: str) -> str:
    """Return the executor-local path of a folder passed to :func:`distribute_folder`. Its basename must be unique."""
    parsed_uri = urlparse(uri)
    return (
        unquote(parsed_uri.path)
        if parsed_uri.scheme == "file"
        else SparkFiles.get(uri.rpartition("/")[2])
    )
