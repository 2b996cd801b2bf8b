"""Run streaming queries that load the warehouse from the landing directory or from its own raw tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meterhouse.plans.backups import get_last_restore_id
from meterhouse.scratch import get_scratch_dir
from meterhouse.sources.landing import Landing
from meterhouse.tables import Table
from meterhouse.warehouse import Warehouse


@dataclass(frozen=True)
class Stream:
    """A streaming job that updates ``target`` by calling ``apply`` on each micro-batch of ``source``.

    If set, ``aggregate`` first transforms the source into a stream of changed keys, and ``split`` divides each
    micro-batch into sub-batches. Writes made by ``apply`` are committed atomically with the batch ID and
    sub-batch index, so replays are idempotent. The checkpoint is stored in the warehouse, and a restarted
    stream resumes from it. After a warehouse restore, the stream starts from a new checkpoint and truncates
    its ``working`` tables.
    """

    source: Table
    target: Table
    apply: Callable[[Warehouse, DataFrame], object]
    aggregate: Callable[[DataFrame, str], DataFrame] | None = None
    split: Callable[[DataFrame], Iterable[DataFrame]] | None = None
    working: tuple[Table, ...] = ()
    name: str | None = None

    def folder(self, warehouse: Warehouse) -> str:
        return f"{warehouse.root}/{self._section(warehouse)}"

    def start(
        self,
        warehouse: Warehouse,
        landing: Landing,
        files_per_batch: int | None = None,
        poll_seconds: int | None = None,
    ) -> StreamingQuery:
        """Start the query, polling every ``poll_seconds`` or, if unset, stopping after the currently available files."""
        metadata_key = self._section(warehouse)
        with warehouse.transaction() as txn:
            if not txn.notes(metadata_key):
                txn.note(metadata_key, origin=landing.position(), done=[-1, 0])
                for table in filter(txn.is_written, self.working):
                    txn.replace(table, txn.read_pieces(table, []))

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with (
                _materialize_batch(warehouse, batch)
                if self.aggregate
                else nullcontext(batch)
            ) as batch_df:
                for sub_batch_index, sub_batch in enumerate(
                    self.split(batch_df) if self.split else [batch_df]
                ):
                    self._commit(
                        warehouse, metadata_key, sub_batch, [batch_id, sub_batch_index]
                    )

        source_df = landing.stream(
            self.source, files_per_batch, warehouse.notes(metadata_key)["origin"]
        )
        writer = (
            self.aggregate(source_df, warehouse.zone) if self.aggregate else source_df
        ).writeStream.foreachBatch(process_batch)
        trigger = (
            {"processingTime": f"{poll_seconds} seconds"}
            if poll_seconds
            else {"availableNow": True}
        )
        return writer.trigger(**trigger).start(
            outputMode="update", checkpointLocation=self.folder(warehouse)
        )

    def drain(
        self, warehouse: Warehouse, landing: Landing, files_per_batch: int | None = None
    ) -> DataFrame:
        """Process all available input and return the target table."""
        self.start(warehouse, landing, files_per_batch).awaitTermination()
        return warehouse.read(self.target)

    def _section(self, warehouse: Warehouse) -> str:
        return (
            f"streams/{self.name or self.target.name}/{get_last_restore_id(warehouse)}"
        )

    def _commit(
        self,
        warehouse: Warehouse,
        metadata_key: str,
        df: DataFrame,
        commit_id: list[int],
    ) -> None:
        with warehouse.transaction() as txn:
            if self._section(txn) != metadata_key:
                raise RuntimeError(
                    "the warehouse has been restored; start the stream again"
                )
            if commit_id > txn.notes(metadata_key)["done"]:
                self.apply(txn, df)
                txn.note(metadata_key, done=commit_id)


@contextmanager
def _materialize_batch(warehouse: Warehouse, batch: DataFrame) -> Iterator[DataFrame]:
    """Yield a temporary Parquet copy of a micro-batch. Stateful batches must be fully evaluated exactly once."""
    with warehouse.files.temporary_folder(get_scratch_dir(warehouse.spark)) as temp_dir:
        batch.write.parquet(f"{temp_dir}/rows")
        yield warehouse.spark.read.schema(batch.schema).parquet(f"{temp_dir}/rows")
