"""Warehouse storage layer: Parquet files under one directory per declared table.

Every write goes to a new directory, ``<table>/write=<number>-<id>/<partition>``, and becomes visible
once a commit records it in the table's ledger. Committed files are never modified or removed. Readers
therefore get snapshot isolation, a job may read the data it overwrites, and a crash at any point
leaves the last commit intact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from functools import partial, wraps
from typing import Any, TypeVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.commits import CommitLog, Draft
from meterhouse.copies import copy_table_files
from meterhouse.days import ALL_DAYS, Days
from meterhouse.files import HadoopFileSystem
from meterhouse.ledger import Ledger, Piece
from meterhouse.operators import layout, skew
from meterhouse.operators.keyed import (
    join_id_blocks,
    build_id_bitmaps,
    build_id_blocks,
    drop_exact_duplicates,
)
from meterhouse.operators.layout import IdRange
from meterhouse.session import estimate_size_bytes, create_file_stream_reader
from meterhouse.tables import STORED_TABLES, Partitioning, Table
from meterhouse.vocabulary import BUSINESS_TIMEZONE

TARGET_FILE_BYTES = 128 << 20

# Maximum number of id ranges used to look up a load's existing keys. They are pushed down as a single filter.
_MAX_PROBED_RANGES = 32

_Job = TypeVar("_Job", bound=Callable)


def atomic(job: _Job) -> _Job:
    """Wrap a job whose first argument is a warehouse so that all of its writes commit atomically."""

    @wraps(job)
    def wrapper(warehouse: Warehouse, *args: Any, **kwargs: Any) -> Any:
        with warehouse.transaction() as txn:
            return job(txn, *args, **kwargs)

    return wrapper


class Warehouse:
    """The tables stored under ``root``, with business dates in the time zone ``zone``.

    Write methods may evaluate the key and date columns of ``df`` more than once, so materialize inputs whose
    keys are expensive to compute. Each returns the pieces it wrote, which can be passed to :meth:`read_pieces`.
    Files use the ``compression`` codec, or the session's codec if it is None.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        zone: str = BUSINESS_TIMEZONE,
        compression: str | None = "zstd",
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.zone = zone
        self.compression = compression
        self.files = HadoopFileSystem(spark)
        self.commits = CommitLog(self.files, f"{self.root}/_commits")
        self._view: CommitLog | Draft = self.commits

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    @property
    def version(self) -> int:
        """The number of the latest commit visible to this instance."""
        return self._view.current().number

    def as_of(self, version: int) -> Warehouse:
        """Return a snapshot of all tables at the given version, for time travel reads."""
        return self._seeing(Draft(self.commits.version(version)))

    def frozen(self) -> Warehouse:
        """Return a snapshot of the current version, for consistent reads across tables."""
        return self._seeing(Draft(self._view.current()))

    @contextmanager
    def transaction(self) -> Iterator[Warehouse]:
        """Yield a snapshot of the warehouse whose writes are committed atomically when the block exits.

        Raises ``ConcurrentWriteError`` if another writer has modified any of the same tables in the meantime.
        """
        with self._view.transaction() as draft:
            yield self._seeing(draft)

    def ledger(self, table: Table) -> Ledger:
        return Ledger(self._view, table.name)

    def notes(self, section: str) -> dict[str, Any]:
        """Return the job metadata stored under ``section``, such as a stream's last batch."""
        return self._view.current().sections.get(section, {})

    @atomic
    def note(self, section: str, **notes: Any) -> None:
        self._view.note(section, notes)

    def create(self, *tables: Table) -> None:
        """Create any missing tables as empty tables, recording each declared schema in ``_schema``."""
        for table in tables:
            schema_path = f"{self.path(table)}/_schema"
            if self.files.read_note(schema_path) != table.schema:
                self.files.write_note(schema_path, table.schema)

    def is_written(self, table: Table) -> bool:
        """Return whether the table has any data files."""
        return bool(self.ledger(table).pieces())

    def read(self, table: Table, days: Days = ALL_DAYS) -> DataFrame:
        """Read the table with its declared schema, listing only the partitions for ``days``."""
        return self.read_pieces(table, self._pieces(table, days)).filter(
            days.cover(table.date_column)
        )

    def read_last_partition(self, table: Table) -> DataFrame:
        """Read the latest partition of a date-partitioned table without listing the others."""
        return self.read(
            table, Days.of(sorted(piece.day for piece in self._pieces(table))[-1:])
        )

    def read_bucket(self, table: Table, key: int) -> DataFrame:
        """Read the rows of a bucketed table whose first key column equals ``key``, scanning only that bucket."""
        (bucket,) = self.spark.sql(
            f"SELECT {table.partition} FROM VALUES ({key:d}L) AS ids({table.key[0]})"
        ).first()
        pieces = [
            piece
            for piece in self._pieces(table)
            if _get_partition_number(table, piece) == bucket
        ]
        return self.read_pieces(table, pieces).filter(F.col(table.key[0]) == key)

    def read_ids(self, table: Table, id_ranges: Sequence[IdRange]) -> DataFrame:
        """Read the rows whose first key column is in ``id_ranges``, skipping pieces known to have no match."""
        pieces = [
            piece
            for piece in self._pieces(table)
            if not table.tracks_ids or piece.can_hold(id_ranges)
        ]
        range_filter = " OR ".join(
            f"{table.key[0]} BETWEEN {low}L AND {high}L" for low, high in id_ranges
        )
        return self.read_pieces(table, pieces).filter(range_filter or "false")

    def read_around(self, table: Table, df: DataFrame) -> DataFrame:
        """Read the stored rows that fall within the id ranges of ``df``."""
        id_ranges = (
            layout.compute_id_ranges(df, table.key[0], self.ledger(table).highest_id)
            if self.is_written(table)
            else {}
        )
        return self.read_ids(table, id_ranges.get(0, []))

    def read_pieces(self, table: Table, pieces: Sequence[Piece]) -> DataFrame:
        """Read the given pieces, excluding rows replaced or deleted by a later delta among them."""
        return (
            self._unsuperseded(table, pieces)
            .filter("is_deleted IS NOT TRUE")
            .selectExpr(*table.columns)
        )

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Stream a raw table's current rows and all later writes, with an added ``write`` column.

        Compacted or replaced rows are emitted again, so consumers must deduplicate by id.
        """
        self.create(table)
        ledger = self.ledger(table)
        reader = create_file_stream_reader(
            self.spark, _build_scan_schema(table), files_per_batch
        ).option("ignoreMissingFiles", True)
        df = reader.option("basePath", self.path(table)).parquet(
            f"{self.path(table)}/write=*"
        )
        folder = F.expr(
            f"concat('write=', write, '/{table.partition_column}=', {table.partition_column})"
        )
        is_new_write = F.expr(
            f"bigint(split_part(write, '-', 1)) > {ledger.last_write}"
        )
        df = df.filter(
            is_new_write | folder.isin([piece.folder for piece in ledger.pieces()])
        )
        if deltas := [
            delta
            for delta in _filter_deltas(ledger.pieces())
            if self.files.exists(f"{self.path(table)}/{delta.folder}")
        ]:
            df = _drop_superseded_rows(table, df, self._scan(table, deltas))
        return df.filter("is_deleted IS NOT TRUE").selectExpr(*table.columns, "write")

    def sql(self, statement: str) -> DataFrame:
        """Run Spark SQL against a single snapshot. Only tables named in the statement are listed and registered."""
        snapshot = self.frozen()
        for table in STORED_TABLES:
            if table.name in statement.lower():
                snapshot.read(table).createOrReplaceTempView(table.name)
        return self.spark.sql(statement)

    def missing(self, table: Table, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table. The first key column must be an id."""
        if not self.is_written(table):
            return df
        blocks = skew.broadcast_if_small(
            *_build_key_blocks(table, self.read_around(table, df))
        )
        return join_id_blocks(df, blocks, table.key[0], "left_anti")

    @atomic
    def append(
        self, table: Table, df: DataFrame, rebalance: bool = True
    ) -> list[Piece]:
        """Append ``df``. Without rebalancing, each task writes a separate file to each partition."""
        apply_layout = layout.rebalanced if rebalance else layout.in_file_order
        return self._add(table, apply_layout(table, conform_to_schema(table, df)))

    @atomic
    def insert_missing(self, table: Table, df: DataFrame) -> list[Piece]:
        """Deduplicate ``df`` and insert the rows not already in the table. Existing rows are never updated.

        For a date-partitioned table, full rows are shuffled once. Existing ids are broadcast as bitmaps
        or, if they are too numerous or too sparse to broadcast, joined against only the incoming keys.
        """
        df = conform_to_schema(table, df)
        if table.split != Partitioning.DAY:
            return self.append(
                table, self.missing(table, drop_exact_duplicates(df, table.key))
            )
        load_size = layout.measure_load(table, df, self.ledger(table).highest_id)
        if not load_size.ids_per_day:
            return []
        existing_df = None
        if self.is_written(table):
            blocks, block_count = _build_key_blocks(
                table, self._read_near(table, load_size)
            )
            if block_count <= skew.BROADCAST_ROWS:
                df = join_id_blocks(df, F.broadcast(blocks), table.key[0], "left_anti")
            else:
                existing_df = join_id_blocks(
                    df, blocks.hint("merge"), table.key[0], "left_semi"
                )
        if load_size.is_flooded:
            df = drop_exact_duplicates(df, table.key)
        return self._add(
            table,
            layout.repartition_for_write(table, df, load_size, existing_df),
            load_size.ids_per_day,
        )

    @atomic
    def replace(
        self, table: Table, df: DataFrame, days: Days = ALL_DAYS, rebalance: bool = True
    ) -> list[Piece]:
        """Overwrite ``days`` with ``df``, leaving other days unchanged. Files are laid out as in :meth:`append`."""
        apply_layout = layout.rebalanced if rebalance else layout.in_file_order
        date_filter = days.cover(table.date_column)
        old_pieces = self._pieces(table, days)
        df = conform_to_schema(table, df).filter(date_filter)
        if old_pieces and table.split != Partitioning.DAY and days != ALL_DAYS:
            df = df.union(
                self.read_pieces(table, old_pieces).filter(
                    ~date_filter.eqNullSafe(True)
                )
            )
        pieces = self._with_spans(table, self._store(table, apply_layout(table, df)))
        self.ledger(table).enter(pieces, instead_of=old_pieces)
        return pieces

    @atomic
    def upsert(
        self, table: Table, df: DataFrame, delete_where: str = "false"
    ) -> list[Piece]:
        """Upsert ``df``, which must have one row per key. Each row fully replaces any stored row with its key.

        Rows matching the SQL condition ``delete_where`` delete the stored row instead. Only the changes
        are written, as a merge-on-read delta. When a key moves to another date, a tombstone is written
        to its old partition.
        """
        changes = conform_to_schema(
            table, df, f"({delete_where}) IS TRUE AS is_deleted"
        )
        if (
            table.split == Partitioning.DAY
            and table.date_column not in table.key
            and self.is_written(table)
        ):
            new_dates = changes.selectExpr(
                *table.key, f"{table.date_column} AS new_day"
            )
            moved_df = (
                self.read_around(table, df)
                .join(new_dates, list(table.key))
                .filter(f"{table.date_column} <> new_day")
            )
            tombstones = moved_df.selectExpr(
                *table.key, table.date_column, "true AS is_deleted"
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        return self._add(table, layout.rebalanced(table, changes), is_delta=True)

    def delete(self, table: Table, df: DataFrame) -> list[Piece]:
        """Delete the given rows from the table."""
        return self.upsert(table, df, delete_where="true")

    @atomic
    def merge(
        self,
        table: Table,
        runs: Sequence[Sequence[Piece]],
        file_bytes: int = TARGET_FILE_BYTES,
    ) -> None:
        """Compact each run (the newest or all of a partition's pieces) into one piece without changing the data."""
        file_counts = {
            _get_partition_number(table, run[0]): compute_target_file_count(
                run, file_bytes
            )
            for run in runs
        }
        self._rewrite(table, runs, self, partial(layout.into_files, files=file_counts))

    @atomic
    def copy_from(self, source: Warehouse, table: Table) -> None:
        """Copy a table, along with its downstream consumers' progress, from another warehouse.

        Files are copied directly where possible. Other partitions, such as those with deltas, are rewritten.
        """
        ledger = self.ledger(table)
        ledger.take_over(source.ledger(table))
        runs = {
            name: partition.pieces
            for name, partition in ledger.partitions().items()
            if partition.pieces
        }
        if base_pieces := [
            piece for run in runs.values() if not _filter_deltas(run) for piece in run
        ]:
            source_uri = source.files.uri(source.path(table))
            codec = self.compression or self.spark.conf.get(
                "spark.sql.parquet.compression.codec"
            )
            copied = self._fill(
                table,
                lambda folder: copy_table_files(
                    self.spark, base_pieces, source_uri, self.files.uri(folder), codec
                ),
            )
            ledger.enter_merge([runs.pop(piece.partition) for piece in copied], copied)
        self._rewrite(table, list(runs.values()), source, layout.in_file_order)

    def _seeing(self, view: Draft) -> Warehouse:
        clone = copy(self)
        clone._view = view
        return clone

    def _pieces(self, table: Table, days: Days = ALL_DAYS) -> list[Piece]:
        return self.ledger(table).pieces(
            days if table.split == Partitioning.DAY else ALL_DAYS
        )

    def _read_near(self, table: Table, load_size: layout.LoadSize) -> DataFrame:
        """Read the stored rows whose keys could match those of an incoming load."""
        if table.date_column in table.key:
            return self.read(table, Days.of(load_size.ids_per_day))
        id_ranges = (
            id_range
            for day_ranges in load_size.ids_per_day.values()
            for id_range in day_ranges
        )
        return self.read_ids(
            table, layout.coalesce_ranges(id_ranges, _MAX_PROBED_RANGES)
        )

    def _scan(self, table: Table, pieces: Sequence[Piece]) -> DataFrame:
        if not pieces:
            columns = (
                column.split(" ") for column in _build_scan_schema(table).split(", ")
            )
            null_columns = (
                f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in columns
            )
            return self.spark.range(1).selectExpr(*null_columns).limit(0)
        reader = self.spark.read.schema(_build_scan_schema(table)).option(
            "basePath", self.path(table)
        )
        return reader.parquet(
            *(f"{self.path(table)}/{piece.folder}" for piece in pieces)
        )

    def _unsuperseded(self, table: Table, pieces: Sequence[Piece]) -> DataFrame:
        """Return the latest version of each key, including tombstones. Only partitions with deltas are joined."""
        if not (deltas := _filter_deltas(pieces)):
            return self._scan(table, pieces)
        delta_partitions = {piece.partition for piece in deltas}
        df = self._scan(
            table, [piece for piece in pieces if piece.partition in delta_partitions]
        )
        if len(delta_partitions) < sum(
            piece.partition in delta_partitions for piece in pieces
        ):
            df = _drop_superseded_rows(table, df, self._scan(table, deltas))
        unaffected_pieces = [
            piece for piece in pieces if piece.partition not in delta_partitions
        ]
        return (
            df.union(self._scan(table, unaffected_pieces)) if unaffected_pieces else df
        )

    def _add(
        self,
        table: Table,
        df: DataFrame,
        id_ranges: dict[int, list[IdRange]] | None = None,
        is_delta: bool = False,
    ) -> list[Piece]:
        """Write ``df`` as new pieces. Compaction runs first so that they stay separate for incremental consumers."""
        runs_to_compact = [
            run
            for partition in self.ledger(table).partitions().values()
            if (run := partition.due_for_merging())
        ]
        self.merge(table, runs_to_compact)
        pieces = [
            piece._replace(is_delta=is_delta)
            for piece in self._with_spans(table, self._store(table, df), id_ranges)
        ]
        self.ledger(table).enter(pieces)
        return pieces

    def _rewrite(
        self,
        table: Table,
        runs: Sequence[Sequence[Piece]],
        source: Warehouse,
        apply_layout: Callable[[Table, DataFrame], DataFrame],
    ) -> None:
        if not runs:
            return
        # Tombstones must be retained as long as the partition still has older pieces.
        oldest_folders = {
            partition.pieces[0].folder
            for partition in self.ledger(table).partitions().values()
            if partition.pieces
        }
        partially_compacted = [
            _get_partition_number(table, run[0])
            for run in runs
            if run[0].folder not in oldest_folders
        ]
        df = source._unsuperseded(table, [piece for run in runs for piece in run])
        df = df.filter(
            F.expr("is_deleted IS NOT TRUE")
            | F.expr(table.partition_number).isin(partially_compacted)
        )
        compacted = self._store(
            table, apply_layout(table, df.selectExpr(*table.columns, "is_deleted"))
        )
        self.ledger(table).enter_merge(runs, compacted)

    def _store(self, table: Table, df: DataFrame) -> list[Piece]:
        return self._fill(table, partial(self._write, table, df))

    def _fill(self, table: Table, write_files: Callable[[str], None]) -> list[Piece]:
        """Call ``write_files`` on a new directory, which is removed if it stays empty or the transaction fails."""
        write_number = self.ledger(table).next_write()
        write_name = f"write={write_number:010}-{uuid4().hex[:12]}"
        folder = f"{self.path(table)}/{write_name}"
        cleanup = self.files.make_own_folder(folder)
        self._view.on_failure(cleanup)
        write_files(folder)
        pieces = [
            Piece(write_name, name, write_number, write_number, *stats)
            for name, stats in self.files.extents(folder).items()
        ]
        if not pieces:
            cleanup()
        return pieces

    def _write(self, table: Table, df: DataFrame, folder: str) -> None:
        writer = df.write.options(**layout.get_parquet_options(table))
        writer.parquet(
            folder,
            "append",
            partitionBy=table.partition_column,
            compression=self.compression,
        )

    def _with_spans(
        self,
        table: Table,
        pieces: list[Piece],
        id_ranges: dict[int, list[IdRange]] | None = None,
    ) -> list[Piece]:
        if not (pieces and table.tracks_ids):
            return pieces
        highest_id = self.ledger(table).highest_id
        id_ranges = id_ranges or layout.compute_id_ranges(
            self._scan(table, pieces), table.key[0], highest_id, table.partition_number
        )
        return [piece._replace(spans=id_ranges.get(piece.day, ())) for piece in pieces]


def conform_to_schema(table: Table, df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select and cast the columns of ``df`` to match the table schema, then append the SQL ``extra_exprs``."""
    return df.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in table.types.items()
        ),
        *extra_exprs,
    )


def compute_target_file_count(pieces: Sequence[Piece], file_bytes: int) -> int:
    """Return the number of files to compact ``pieces`` into, based on size and capped at their current file count."""
    return min(
        math.ceil(sum(piece.size for piece in pieces) / file_bytes),
        sum(piece.files for piece in pieces),
    )


def _filter_deltas(pieces: Sequence[Piece]) -> list[Piece]:
    return [piece for piece in pieces if piece.is_delta]


def _build_scan_schema(table: Table) -> str:
    """Return the scan schema in Spark's column order: data columns first, then partition columns."""
    data_fields = [
        f"{name} {data_type}"
        for name, data_type in table.types.items()
        if name != table.partition_column
    ]
    partition_field = (
        f"{table.partition_column} {table.types.get(table.partition_column, 'string')}"
    )
    return ", ".join(
        [*data_fields, "is_deleted boolean", "write string", partition_field]
    )


def _get_partition_number(table: Table, piece: Piece) -> int:
    if table.split == Partitioning.DAY:
        return piece.day
    return (
        int(piece.partition.removeprefix("part="))
        if table.split == Partitioning.BUCKET
        else 0
    )


def _drop_superseded_rows(table: Table, df: DataFrame, deltas: DataFrame) -> DataFrame:
    """Drop rows superseded by a later delta.

    Only the delta keys are joined (as bitmaps for log tables), so Spark can broadcast them while they are small.
    """
    join_keys = list(dict.fromkeys((*table.key, table.partition_column)))
    conditions = ["write < later_write"]
    delta_keys = deltas.select(*join_keys, "write")
    if table.tracks_ids:
        id_column = join_keys.pop(0)
        delta_keys = build_id_bitmaps(
            delta_keys.withColumnRenamed(id_column, "id"), [*join_keys, "write"]
        )
        conditions += [
            f"shiftright({id_column}, 6) <=> later_word",
            f"nvl(getbit(later_bits, int({id_column} & 63)), 1) = 1",
        ]
    conditions += [f"{name} <=> later_{name}" for name in join_keys]
    return df.join(
        delta_keys.toDF(*(f"later_{name}" for name in delta_keys.columns)),
        F.expr(" AND ".join(conditions)),
        "left_anti",
    )


def _build_key_blocks(table: Table, existing_df: DataFrame) -> tuple[DataFrame, int]:
    """Encode the keys of ``existing_df`` with :func:`build_id_blocks` and return the blocks and their count."""
    id_column, *other_keys = table.key
    blocks = build_id_blocks(
        existing_df.selectExpr(f"{id_column} AS id", *other_keys), other_keys
    )
    return blocks, blocks.count() if estimate_size_bytes(existing_df) else 0
