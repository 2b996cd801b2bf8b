"""Copy Parquet files byte for byte in Spark tasks, to avoid re-sorting and re-encoding rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import SparkSession

from meterhouse.ledger import Piece

TASK_BYTES = 16 << 20


def copy_table_files(
    spark: SparkSession, pieces: Sequence[Piece], origin: str, target: str, codec: str
) -> None:
    """Copy the files of ``pieces`` from the table at URI ``origin`` to ``target``, one folder per partition.

    Every file is first scanned to verify its checksums. An entire partition is skipped if any of its
    files is corrupt or uses a different ``codec``, or if PyArrow is not installed or cannot access it.
    """

    # Nested so that they are serialized with the tasks, since executors may not have this package installed.
    def resolve_files(folder: str, file_slice: slice) -> tuple:
        from pyarrow import fs

        (src_fs, src_dir), (dst_fs, dst_dir) = map(
            fs.FileSystem.from_uri, (origin, target)
        )
        if dst_fs.get_file_info(dst_dir).type != fs.FileType.Directory:
            raise FileNotFoundError(target)
        paths = {
            entry.base_name: entry.path
            for entry in src_fs.get_file_info(fs.FileSelector(f"{src_dir}/{folder}"))
        }
        return (
            src_fs,
            dst_fs,
            dst_dir,
            paths,
            sorted(name for name in paths if not name.startswith(("_", ".")))[
                file_slice
            ],
        )

    def can_copy(folder: str, file_slice: slice) -> bool:
        try:
            from pyarrow import ArrowException, parquet
        except ImportError:
            return False
        try:
            src_fs, _, _, paths, names = resolve_files(folder, file_slice)
            for name in names:
                with parquet.ParquetFile(
                    paths[name], filesystem=src_fs, page_checksum_verification=True
                ) as file:
                    if (
                        file.num_row_groups
                        and file.metadata.row_group(0).column(0).compression
                        != codec.upper()
                    ):
                        return False
                    file.scan_contents()
        except (OSError, ArrowException):
            return False
        return True

    def copy_split(partition: str, folder: str, file_slice: slice) -> None:
        from pyarrow import fs

        src_fs, dst_fs, dst_dir, paths, names = resolve_files(folder, file_slice)
        dst_fs.create_dir(f"{dst_dir}/{partition}")
        for name in paths.keys() & {
            *names,
            *(f".{data_file}.crc" for data_file in names),
        }:
            # Copy to a temp file so that a task retry cannot truncate a file an earlier attempt completed.
            tmp_path = f"{dst_dir}/{partition}/.{uuid4().hex}"
            fs.copy_files(
                paths[name],
                tmp_path,
                source_filesystem=src_fs,
                destination_filesystem=dst_fs,
                use_threads=False,
            )
            dst_fs.move(tmp_path, f"{dst_dir}/{partition}/{name}")

    splits = []
    for piece in pieces:
        num_splits = min(piece.files, math.ceil(piece.size / TASK_BYTES))
        splits += [
            (piece.partition, piece.folder, slice(i, None, num_splits))
            for i in range(num_splits)
        ]
    num_tasks = min(
        len(splits), math.ceil(sum(piece.size for piece in pieces) / TASK_BYTES)
    )
    splits_rdd = spark.sparkContext.parallelize(splits, num_tasks)
    skipped_partitions = set(
        splits_rdd.flatMap(
            lambda split: [] if can_copy(*split[1:]) else split[:1]
        ).collect()
    )
    splits_rdd.filter(lambda split: split[0] not in skipped_partitions).foreach(
        lambda split: copy_split(*split)
    )
