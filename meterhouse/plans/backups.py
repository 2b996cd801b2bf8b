"""Full warehouse backup and restore.

A backup is itself a warehouse, compacted (no delta files) and compressed with Zstandard. It does not depend on
the source warehouse and can be queried in place.
"""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from functools import partial
from uuid import uuid4

from pyspark.sql import SparkSession

from meterhouse.files import HadoopFileSystem
from meterhouse.plans.export import export_dashboard
from meterhouse.session import run_in_parallel
from meterhouse.tables import STORED_TABLES
from meterhouse.warehouse import Warehouse

log = logging.getLogger(__name__)

RETENTION_DAYS = 30

_BACKUP_NAME_FORMAT = "warehouse_%Y%m%d_%H%M%S"
_BACKUP, _RESTORES = "backup", "restores"


@dataclass(frozen=True)
class Backup:
    """A completed backup; ``taken_at`` is in UTC. Expired backups are not listed by default and may be deleted."""

    path: str
    taken_at: datetime
    has_expired: bool = False


def create_backup(
    warehouse: Warehouse,
    backup_dir: str,
    retention_days: int = RETENTION_DAYS,
    now: datetime | None = None,
) -> Backup:
    """Copy all tables, as of the latest commit, to a new backup in ``backup_dir``. Concurrent writes are safe.

    On success, backups older than ``retention_days`` are marked as expired. Their files are not deleted:
    each one is logged and can be listed with :func:`list_backups`.
    """
    now = (now or datetime.now(timezone.utc)).replace(microsecond=0, tzinfo=None)
    backup = Backup(
        f"{backup_dir.rstrip('/')}/{now.strftime(_BACKUP_NAME_FORMAT)}", now
    )
    with Warehouse(
        warehouse.spark, backup.path, compression="zstd"
    ).transaction() as target:
        if target.version:
            raise FileExistsError(backup.path)
        _copy_tables(warehouse.frozen(), target)
        target.note(_BACKUP, of=warehouse.files.uri(warehouse.root))
    for existing_backup in list_backups(warehouse.spark, backup_dir):
        if now - existing_backup.taken_at > timedelta(days=retention_days):
            Warehouse(warehouse.spark, existing_backup.path).note(
                _BACKUP, has_expired=True
            )
            log.warning("%s has expired and may be removed", existing_backup.path)
    return backup


def list_backups(
    spark: SparkSession, backup_dir: str, expired: bool = False
) -> list[Backup]:
    """List the active backups in a directory, or the ``expired`` ones, oldest first. Incomplete backups are skipped."""
    backups = []
    for name in sorted(
        name
        for name in HadoopFileSystem(spark).names(backup_dir)
        if re.fullmatch(r"warehouse_\d{8}_\d{6}", name)
    ):
        path = f"{backup_dir.rstrip('/')}/{name}"
        if metadata := Warehouse(spark, path).notes(_BACKUP):
            backups.append(
                Backup(
                    path,
                    datetime.strptime(name, _BACKUP_NAME_FORMAT),
                    metadata.get("has_expired", False),
                )
            )
    return [backup for backup in backups if backup.has_expired == expired]


def restore(
    warehouse: Warehouse, backup_path: str, dashboard_path: str | None = None
) -> None:
    """Restore every table from ``backup_path`` in a single commit, then export the dashboard.

    The target warehouse may be a new, empty directory. The consumed-page checkpoints are restored too, so the next
    sync loads everything that has landed since the backup, and streaming queries restart from scratch.
    """
    source = Warehouse(warehouse.spark, backup_path)
    if not source.notes(_BACKUP):
        raise FileNotFoundError(f"{backup_path} is no finished backup")
    with warehouse.transaction() as target:
        _copy_tables(source.frozen(), target)
        target.note(_RESTORES, last=uuid4().hex)
    export_dashboard(warehouse, dashboard_path)


def get_last_restore_id(warehouse: Warehouse) -> str:
    """Return an ID that changes every time the warehouse is restored."""
    return warehouse.notes(_RESTORES).get("last", "original")


def _copy_tables(source: Warehouse, target: Warehouse) -> None:
    written_tables = [
        table
        for table in STORED_TABLES
        if source.ledger(table).last_write or target.ledger(table).last_write
    ]
    run_in_parallel(
        source.spark,
        *(partial(target.copy_from, source, table) for table in written_tables),
    )
