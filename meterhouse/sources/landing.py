"""Readers for the landing directory, which receives fetched pages and raw table exports."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from meterhouse.session import create_file_stream_reader
from meterhouse.tables import RAW_LAYER, Table
from meterhouse.warehouse import Warehouse


@dataclass(frozen=True)
class Landing:
    """A read-only directory with one ``<table>.parquet`` file or subdirectory per table."""

    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self.path(table))

    def list_files(self, table: Table) -> DataFrame:
        """List the ``path`` (as a URI), ``size`` and ``modified`` time of the current files without opening them."""
        files = (
            self.spark.read.format("binaryFile")
            .option("ignoreMissingFiles", True)
            .load(self.path(table))
        )
        file_metadata = files.select(
            "_metadata.file_path",
            "_metadata.file_size",
            "_metadata.file_modification_time",
        )
        return file_metadata.toDF("path", "size", "modified")

    def read_files(
        self, table: Table, paths: Sequence[str], skip_damaged: bool = False
    ) -> DataFrame:
        """Read a subset of the files returned by :meth:`list_files`, adding each row's source ``path``."""
        escaped_paths = (
            re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(path)) for path in paths
        )
        df = (
            self.spark.read.schema(table.schema)
            .option("ignoreCorruptFiles", skip_damaged)
            .parquet(*escaped_paths)
        )
        return df.selectExpr(*table.columns, "_metadata.file_path AS path")

    def position(self) -> int:
        """Return the starting offset that a stream records on its first run and passes as ``origin`` from then on."""
        return 0

    def stream(
        self, table: Table, files_per_batch: int | None = None, origin: int = 0
    ) -> DataFrame:
        """Stream the table's files as they arrive, at most ``files_per_batch`` per micro-batch."""
        # The file stream source rejects a plain path to a single file, but accepts a glob that matches it.
        glob_pattern = f"{self.folder}/{{{table.name}.parquet}}"
        return create_file_stream_reader(
            self.spark, table.schema, files_per_batch
        ).parquet(glob_pattern)


@dataclass(frozen=True)
class LiveSource(Landing):
    """A landing source for queries and streams that reads raw-layer tables from a live ``warehouse``."""

    warehouse: Warehouse

    def read(self, table: Table) -> DataFrame:
        return self.warehouse.read(table) if table in RAW_LAYER else super().read(table)

    def position(self) -> int:
        return self.warehouse.version

    def stream(
        self, table: Table, files_per_batch: int | None = None, origin: int = 0
    ) -> DataFrame:
        source = self.warehouse.as_of(origin) if table in RAW_LAYER else super()
        return source.stream(table, files_per_batch)
