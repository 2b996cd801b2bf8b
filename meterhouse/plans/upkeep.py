"""Table maintenance: compact small files, import external partitions and find unreferenced folders."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator, Sequence
from functools import partial

from meterhouse.functions.times import SECONDS_PER_DAY
from meterhouse.ledger import Piece
from meterhouse.session import run_in_parallel
from meterhouse.tables import RAW_LAYER, STORED_TABLES, Table
from meterhouse.warehouse import (
    TARGET_FILE_BYTES,
    Warehouse,
    atomic,
    compute_target_file_count,
)

log = logging.getLogger(__name__)

# Retention period for superseded files, to protect readers and streams that are still on an earlier version.
GRACE_DAYS = 7


def compact(
    warehouse: Warehouse, file_bytes: int = TARGET_FILE_BYTES
) -> dict[str, int]:
    """Compact each table in a separate commit, and return the number of partitions rewritten per table."""
    written_tables = [table for table in STORED_TABLES if warehouse.is_written(table)]
    counts = run_in_parallel(
        warehouse.spark,
        *(
            partial(compact_table, warehouse, table, file_bytes)
            for table in written_tables
        ),
    )
    return {table.name: count for table, count in zip(written_tables, counts)}


@atomic
def compact_table(
    warehouse: Warehouse, table: Table, file_bytes: int = TARGET_FILE_BYTES
) -> int:
    """Rewrite partitions that have deltas, or more files than the target size ``file_bytes`` requires.

    Partitions are selected from ledger metadata, so the others are not read. No rows change, so
    compaction does not trigger reprocessing in the table's incremental consumers.
    """
    if file_bytes < 1:
        raise ValueError("file_bytes must be positive")
    partitions_to_compact = [
        pieces
        for pieces, *_ in warehouse.ledger(table).partitions().values()
        if _has_too_many_files(pieces, file_bytes)
        or any(piece.is_delta for piece in pieces)
    ]
    warehouse.merge(table, partitions_to_compact, file_bytes)
    log.info("%s: %d partitions compacted", table.name, len(partitions_to_compact))
    return len(partitions_to_compact)


def _has_too_many_files(pieces: Sequence[Piece], file_bytes: int) -> bool:
    """Return whether a partition exceeds its target file count.

    Compaction shrinks data, so already compacted files are exempt if they average at least a third of ``file_bytes``.
    """
    if (
        len(pieces) == 1
        and pieces[0].first < pieces[0].last
        and 3 * pieces[0].size >= pieces[0].files * file_bytes
    ):
        return False
    return sum(piece.files for piece in pieces) > compute_target_file_count(
        pieces, file_bytes
    )


def import_partitions(warehouse: Warehouse) -> None:
    """Insert rows missing from the raw tables from Hive-style ``<table>/sync_date=<day>`` folders, which are not modified.

    This covers partitions copied in externally and legacy warehouses that predate the commit log.
    """
    for table in RAW_LAYER:
        names = warehouse.files.names(warehouse.path(table))
        if folders := [
            f"{warehouse.path(table)}/{name}"
            for name in names
            if name.startswith(f"{table.date_column}=")
        ]:
            reader = warehouse.spark.read.schema(table.schema).option(
                "basePath", warehouse.path(table)
            )
            warehouse.insert_missing(table, reader.parquet(*folders))


def find_unreferenced_folders(
    warehouse: Warehouse, grace_days: float = GRACE_DAYS
) -> Iterator[str]:
    """Yield folders that no version from the last ``grace_days`` references and no future version can.

    They hold superseded rows or the output of aborted writes and are safe to delete. The library never deletes them.
    """
    cutoff_snapshot = warehouse.as_of(
        warehouse.commits.number_at(time.time() - grace_days * SECONDS_PER_DAY)
    )
    for table in STORED_TABLES:
        ledger, root = cutoff_snapshot.ledger(table), warehouse.path(table)
        referenced = {piece.folder for piece in ledger.pieces()}
        for write_dir in warehouse.files.names(root):
            if (
                write_dir.startswith("write=")
                and int(write_dir.removeprefix("write=").partition("-")[0])
                <= ledger.last_write
            ):
                folders = {
                    f"{write_dir}/{partition}"
                    for partition in warehouse.files.names(f"{root}/{write_dir}")
                }
                yield from (
                    f"{root}/{folder}"
                    for folder in (
                        sorted(folders - referenced)
                        if folders & referenced
                        else [write_dir]
                    )
                )
