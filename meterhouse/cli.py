"""Command-line interface for the warehouse jobs. Exits with a non-zero status if a job or check fails."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module
from inspect import signature

from pyspark.sql import DataFrame

from meterhouse import tables
from meterhouse.days import Days
from meterhouse.operators import gaps, quality
from meterhouse.plans import (
    backups,
    ingest,
    layers,
    recovery,
    reload,
    repair,
    reports,
    runs,
    statements,
    upkeep,
)
from meterhouse.plans.aggregates import build_aggregates
from meterhouse.plans.bookkeeping import book_loads
from meterhouse.plans.export import export_dashboard
from meterhouse.scratch import leaving_nothing_behind
from meterhouse.session import build_session, suppress_window_warnings
from meterhouse.sinks.csv_files import write_csv
from meterhouse.sources.landing import Landing, LiveSource
from meterhouse.streaming import aggregates, loads
from meterhouse.streaming.layers import ALL_LAYERS
from meterhouse.streaming.progress import MEASURED_LOGS
from meterhouse.vocabulary import BUSINESS_TIMEZONE
from meterhouse.warehouse import TARGET_FILE_BYTES, Warehouse

MAX_DISPLAY_ROWS = 100

EXPORTABLE_TABLES = {
    table.name: table for table in (*tables.ALL_LAYERS, tables.DWS_USER_STATEMENT)
}

STREAMS = {
    "all-layers": ALL_LAYERS,
    "raw-logs": loads.RAW_LOGS,
    "measured-raw-logs": MEASURED_LOGS,
    "user-snapshots": loads.USER_SNAPSHOTS,
    "detail-logs": loads.DETAIL_LOGS,
    "user-daily": aggregates.USER_DAILY,
    "model-daily": aggregates.MODEL_DAILY,
    "user-profiles": aggregates.USER_PROFILES,
    "daily-summary": aggregates.DAILY_SUMMARY,
    "sync-progress": aggregates.SYNC_PROGRESS,
}

# Value parser for each parameter that a predefined query may accept.
QUERY_PARAMETERS = {
    **dict.fromkeys(("as_of", "today", "day", "cutoff"), date.fromisoformat),
    **dict.fromkeys(("start", "end"), str),
    "until": datetime.fromisoformat,
    "days": lambda text: Days(
        *(date.fromisoformat(bound) if bound else None for bound in text.split("..", 1))
    ),
}


def _query_parameter(assignment: str) -> tuple[str, object]:
    name, _, value = assignment.partition("=")
    if name not in QUERY_PARAMETERS:
        raise ArgumentTypeError(f"{name} is not one of {', '.join(QUERY_PARAMETERS)}")
    return name, QUERY_PARAMETERS[name](value)


def _ready_made_query(name: str) -> Callable[..., DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(
            import_module(f"meterhouse.queries.{module_name}"), function_name
        )
    except (ImportError, AttributeError):
        raise ArgumentTypeError(f"meterhouse.queries has no {name}") from None


OPTIONS = {
    "--warehouse": {"required": True, "help": "the folder that holds the tables"},
    "--landing": {
        "required": True,
        "help": "the folder with fetched pages and exported raw tables",
    },
    "--document": {
        "help": "the dashboard file; by default dashboard/dashboard.json in the warehouse"
    },
    "--today": {
        "type": date.fromisoformat,
        "help": "the day to run as, YYYY-MM-DD; by default today",
    },
    "--start": {
        "type": date.fromisoformat,
        "help": "the first day to process, YYYY-MM-DD",
    },
    "--end": {
        "type": date.fromisoformat,
        "help": "the last day to process, YYYY-MM-DD",
    },
    "--poll-seconds": {
        "type": int,
        "help": "keep running and look for new files this often",
    },
    "--files-per-batch": {"type": int, "help": "the most files to take in one batch"},
    "--output": {
        "help": "a new folder for the whole result as Parquet; by default its first rows are shown"
    },
    "--stored": {
        "action": "store_true",
        "help": "read raw logs from the warehouse, not from the landing folder",
    },
    "--backups": {"required": True, "help": "the folder that holds the backups"},
    "--keep-days": {
        "type": int,
        "default": backups.RETENTION_DAYS,
        "help": "let older backups expire (%(default)s)",
    },
    "--expired": {
        "action": "store_true",
        "help": "list the expired backups instead, which may be removed",
    },
    "--file-mb": {
        "type": int,
        "default": TARGET_FILE_BYTES >> 20,
        "help": "the size of file to aim for (%(default)s)",
    },
    "--grace-days": {
        "type": float,
        "default": upkeep.GRACE_DAYS,
        "help": "how long files stay in use (%(default)s)",
    },
    "--version": {
        "type": int,
        "help": "read the tables as this commit left them; by default as they are",
    },
    "--raw": {
        "action": "store_true",
        "help": "give the user's stored raw logs instead",
    },
    "--set": {
        "type": _query_parameter,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a parameter of the query, such as cutoff=2025-02-13 or days=2025-02-01..2025-02-07",
    },
    "day": {"type": date.fromisoformat, "help": "YYYY-MM-DD"},
    "start_time": {"help": "local time, 'YYYY-MM-DD HH:MM:SS', included"},
    "end_time": {"help": "local time, 'YYYY-MM-DD HH:MM:SS', included"},
    "first_id": {"type": int},
    "last_id": {"type": int},
    "user_id": {"type": int},
    "backup": {"help": "the path of a backup, as the command backups lists it"},
    "table": {
        "choices": EXPORTABLE_TABLES,
        "metavar": "table",
        "help": "one of: %(choices)s",
    },
    "folder": {"help": "a folder that does not exist yet"},
    "statement": {"help": "for example 'SELECT * FROM ads_daily_summary'"},
    "stream": {"choices": STREAMS},
    "query": {
        "type": _ready_made_query,
        "help": "module.function in meterhouse.queries, such as quality.id_gaps",
    },
}


def _import(args: Namespace) -> None:
    """import exported raw tables"""
    ingest.import_raw_tables(args.warehouse, args.landing)


def _sync_full(args: Namespace) -> None:
    """load all fetched logs missing from the raw layer, plus the user and channel snapshots"""
    _show_sync_result(ingest.sync_full(args.warehouse, args.landing))


def _sync_incremental(args: Namespace) -> None:
    """load logs above the raw layer's maximum id, plus the user and channel snapshots"""
    _show_sync_result(runs.nightly_ingest(args.warehouse, args.landing))


def _sync_snapshots(args: Namespace) -> None:
    """load only the user and channel snapshots"""
    _show(ingest.refresh_snapshots(args.warehouse, args.landing))


def _sync_lookups(args: Namespace) -> None:
    """load new pages of the token and price group lookups"""
    print(
        f"{tables.LOOKUP_PAGES.name}: {ingest.sync_lookups(args.warehouse, args.landing)} new"
    )


def _reload_time(args: Namespace) -> None:
    """reload refetched logs for a time range"""
    reload.reload_time_range(
        args.warehouse,
        args.landing.read(tables.LOG_REFETCH),
        args.start_time,
        args.end_time,
    )


def _reload_ids(args: Namespace) -> None:
    """reload refetched logs for an id range"""
    reload.reload_id_range(
        args.warehouse,
        args.landing.read(tables.LOG_REFETCH),
        args.first_id,
        args.last_id,
    )


def _book_loads(args: Namespace) -> None:
    """record raw table loads in the sync audit table"""
    days = Days(args.start, args.end)
    book_loads(
        args.warehouse,
        {table: args.warehouse.read(table, days) for table in tables.RAW_LAYER},
    )
    _show(args.warehouse.read(tables.SYNC_RECORDS))


def _status(args: Namespace) -> None:
    """show the sync status and log types of the raw tables, and the size of every table"""
    overview = quality.build_sync_overview(
        *map(args.warehouse.read, tables.RAW_LAYER), args.zone
    )
    raw_summary = (
        reports.summarize_raw_layer(args.warehouse)
        .drop("loaded_count")
        .orderBy("table_name", "scope", "type")
    )
    _show(overview, raw_summary, reports.all_layers(args.warehouse))
    print(f"version: {args.warehouse.version}")


def _verify(args: Namespace) -> int:
    """check that raw log ids are contiguous and up to date with the source, and list any gaps"""
    checks = reports.verify_sync(
        args.warehouse.read(tables.ODS_LOGS), args.landing.read(tables.LOG_PAGES)
    )
    result = checks.pop("verdict").first()
    _show(*checks.values())
    if result.missing_ids:
        _write_or_show(
            quality.id_gaps(args.warehouse.read(tables.ODS_LOGS)).orderBy("gap_start"),
            args.output,
        )
    print(*(f"{name}: {value}" for name, value in result.asDict().items()), sep="\n")
    return 0 if result.passed else 1


def _plan_recovery(args: Namespace) -> None:
    """list the ids missing from the raw layer, with the source and time range to recover them from"""
    pages, refetched = map(args.landing.read, (tables.LOG_PAGES, tables.LOG_REFETCH))
    _write_or_show(
        recovery.plan_recovery(args.warehouse, pages, refetched).orderBy("first_id"),
        args.output,
    )


def _recover(args: Namespace) -> None:
    """reload refetched logs for a time range, then refresh downstream tables and the dashboard"""
    refetched = args.landing.read(tables.LOG_REFETCH)
    time_range = (args.start_time, args.end_time)
    outcomes = recovery.recover_outage(
        args.warehouse, refetched, *time_range, args.today, args.document
    )
    daily_summary = reports.summarize_recovered_days(args.warehouse, outcomes)
    _show(
        daily_summary.filter(
            "restored_count + corrected_count + kept_count > 0"
        ).orderBy("log_date")
    )


def _restate(args: Namespace) -> None:
    """detect and restate stale daily metrics"""
    result = recovery.restate_stale_metrics(args.warehouse, args.today, args.document)
    _show(result.filter("restated").orderBy("table_name", "stat_date"))


def _gaps(args: Namespace) -> None:
    """show the gaps that a repair would fix (dry run)"""
    raw_logs, logs, funnel = map(
        args.warehouse.read, (tables.ODS_LOGS, tables.DWD_LOGS, tables.ADS_FUNNEL_DAILY)
    )
    unconverted = gaps.count_unconverted_by_day(gaps.unconverted_logs(raw_logs, logs))
    _show(
        unconverted.orderBy("utc_date"),
        gaps.days_without_funnel(logs, funnel).orderBy("log_date"),
    )


def _build_detail(args: Namespace) -> None:
    """build the masked detail layer"""
    layers.build_detail(
        args.warehouse, *map(args.warehouse.read, (tables.ODS_LOGS, tables.ODS_USERS))
    )
    _show(reports.summarize_detail_layer(args.warehouse).orderBy("log_type"))


def _convert(args: Namespace) -> None:
    """convert only the raw logs ingested within a date range"""
    raw_logs = args.warehouse.read(tables.ODS_LOGS, Days(args.start, args.end))
    _show(layers.convert_load(args.warehouse, raw_logs).orderBy("log_date"))


def _replay_users(args: Namespace) -> None:
    """build the masked user table from all snapshots, including deleted accounts"""
    layers.replay_user_snapshots(
        args.warehouse, *map(args.warehouse.read, (tables.ODS_USERS, tables.ODS_LOGS))
    )


def _build_aggregates(args: Namespace) -> None:
    """build the daily aggregates and the lifecycle table"""
    build_aggregates(args.warehouse, Days(args.start, args.end), args.today)
    _show(reports.summarize_aggregate_layer(args.warehouse))


def _build_metrics(args: Namespace) -> None:
    """build the business metric tables"""
    layers.build_current_metrics(args.warehouse, Days(args.start, args.end), args.today)
    _show(reports.summarize_metric_layer(args.warehouse))


def _full_load(args: Namespace) -> None:
    """run the initial load, from page ingestion to dashboard export"""
    runs.full_load(args.warehouse, args.landing, args.today, args.document)
    _show(reports.all_layers(args.warehouse))


def _daily(args: Namespace) -> None:
    """run the nightly update, from page ingestion to dashboard export"""
    _show_sync_result(
        runs.daily_update(args.warehouse, args.landing, args.today, args.document).sync
    )
    _show(reports.get_headline_metrics(args.warehouse))


def _night(args: Namespace) -> None:
    """run one nightly batch on pages fetched before 03:00 as a single commit, and record its metrics"""
    _show(
        runs.run_nightly_batch(args.warehouse, args.landing, args.today, args.document)
    )


def _build_statements(args: Namespace) -> None:
    """build or update all account statements; subsequent runs keep them up to date"""
    statements.update_statements(args.warehouse)


def _statement(args: Namespace) -> None:
    """look up one account's statement or raw logs"""
    lookup_fn = statements.raw_logs_of if args.raw else statements.statement_of
    df = lookup_fn(args.warehouse, args.user_id, Days(args.start, args.end))
    _write_or_show(
        df.orderBy(["created_at", "id"] if args.raw else "entry_no"), args.output
    )


def _progress(args: Namespace) -> None:
    """show the progress of the measured-raw-logs stream, by fetch time and by processing time"""
    checks, batches = map(
        args.warehouse.frozen().read, (tables.SYNC_CHECKS, tables.SYNC_BATCHES)
    )
    _show(
        checks.orderBy("check_time", ascending=False),
        batches.orderBy("finished_at", ascending=False),
    )


def _compact(args: Namespace) -> None:
    """compact small files and deltas in all tables"""
    for table, partition_count in upkeep.compact(
        args.warehouse, args.file_mb << 20
    ).items():
        print(f"{table}: {partition_count} partitions compacted")


def _unused(args: Namespace) -> None:
    """list unreferenced data folders that can be deleted"""
    for folder in upkeep.find_unreferenced_folders(args.warehouse, args.grace_days):
        print(folder)


def _adopt(args: Namespace) -> None:
    """register raw partitions that were copied into the warehouse's folders"""
    upkeep.import_partitions(args.warehouse)


def _backup(args: Namespace) -> None:
    """create a point-in-time backup of all tables"""
    print(backups.create_backup(args.warehouse, args.backups, args.keep_days).path)


def _backups(args: Namespace) -> None:
    """list the backups, oldest first"""
    for backup in backups.list_backups(build_session(), args.backups, args.expired):
        print(backup.path)


def _restore(args: Namespace) -> None:
    """restore all tables from a backup"""
    backups.restore(args.warehouse, args.backup, args.document)


def _repair(args: Namespace) -> None:
    """detect and repair gaps between layers"""
    result = repair.repair_warehouse(
        args.warehouse, args.warehouse.read(tables.ODS_LOGS), args.today, args.document
    )
    daily_summary = reports.summarize_repaired_days(args.warehouse, result)
    _show(
        daily_summary.filter("logs_added > 0 OR funnel_was_missing").orderBy("log_date")
    )


def _backfill(args: Namespace) -> None:
    """backfill one day from the raw layer"""
    repair.backfill_day(
        args.warehouse,
        args.warehouse.read(tables.ODS_LOGS),
        args.day,
        args.today,
        args.document,
    )


def _dashboard(args: Namespace) -> None:
    """export the dashboard document"""
    print(export_dashboard(args.warehouse, args.document))


def _export_csv(args: Namespace) -> None:
    """export a table as CSV"""
    write_csv(
        args.warehouse.read(EXPORTABLE_TABLES[args.table], Days(args.start, args.end)),
        args.folder,
    )


def _stream(args: Namespace) -> None:
    """update tables as new files arrive, resuming from the stream's last checkpoint"""
    source = (
        LiveSource(args.landing.spark, args.landing.folder, args.warehouse)
        if args.stored
        else args.landing
    )
    STREAMS[args.stream].start(
        args.warehouse, source, args.files_per_batch, args.poll_seconds
    ).awaitTermination()


def _query(args: Namespace) -> None:
    """run a predefined query on the landing folder, or on a warehouse's raw tables if one is given"""
    spark = args.landing.spark
    folder = args.landing.folder
    source = LiveSource(spark, folder, args.warehouse) if args.warehouse else folder
    _write_or_show(args.query(spark, source, **dict(args.set)), args.output)


def _sql(args: Namespace) -> None:
    """run Spark SQL on the warehouse's tables"""
    warehouse = (
        args.warehouse if args.version is None else args.warehouse.as_of(args.version)
    )
    _write_or_show(warehouse.sql(args.statement), args.output)


# Square brackets make a normally required option optional for that command.
COMMANDS = {
    "import": (_import, "--warehouse --landing"),
    "sync-full": (_sync_full, "--warehouse --landing"),
    "sync-incremental": (_sync_incremental, "--warehouse --landing"),
    "sync-snapshots": (_sync_snapshots, "--warehouse --landing"),
    "sync-lookups": (_sync_lookups, "--warehouse --landing"),
    "reload-time": (_reload_time, "--warehouse --landing start_time end_time"),
    "reload-ids": (_reload_ids, "--warehouse --landing first_id last_id"),
    "book-loads": (_book_loads, "--warehouse --start --end"),
    "status": (_status, "--warehouse"),
    "verify": (_verify, "--warehouse --landing --output"),
    "plan-recovery": (_plan_recovery, "--warehouse --landing --output"),
    "recover": (
        _recover,
        "--warehouse --landing --today --document start_time end_time",
    ),
    "restate": (_restate, "--warehouse --today --document"),
    "gaps": (_gaps, "--warehouse"),
    "build-detail": (_build_detail, "--warehouse"),
    "convert": (_convert, "--warehouse --start --end"),
    "replay-users": (_replay_users, "--warehouse"),
    "build-aggregates": (_build_aggregates, "--warehouse --start --end --today"),
    "build-metrics": (_build_metrics, "--warehouse --start --end --today"),
    "full-load": (_full_load, "--warehouse --landing --today --document"),
    "daily": (_daily, "--warehouse --landing --today --document"),
    "night": (_night, "--warehouse --landing --today --document"),
    "repair": (_repair, "--warehouse --today --document"),
    "backfill": (_backfill, "--warehouse --today --document day"),
    "dashboard": (_dashboard, "--warehouse --document"),
    "export-csv": (_export_csv, "--warehouse --start --end table folder"),
    "stream": (
        _stream,
        "--warehouse --landing --stored --poll-seconds --files-per-batch stream",
    ),
    "query": (_query, "[--warehouse] --landing --set --output query"),
    "sql": (_sql, "--warehouse --version --output statement"),
    "build-statements": (_build_statements, "--warehouse"),
    "statement": (_statement, "--warehouse --start --end --raw --output user_id"),
    "progress": (_progress, "--warehouse"),
    "compact": (_compact, "--warehouse --file-mb"),
    "unused": (_unused, "--warehouse --grace-days"),
    "adopt": (_adopt, "--warehouse"),
    "backup": (_backup, "--warehouse --backups --keep-days"),
    "backups": (_backups, "--backups --expired"),
    "restore": (_restore, "--warehouse --document backup"),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="meterhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for option in options.split():
            flag = option.strip("[]")
            command.add_argument(
                flag, **OPTIONS[flag] | ({} if flag == option else {"required": False})
            )
        if "--warehouse" in options:
            command.add_argument(
                "--zone",
                default=BUSINESS_TIMEZONE,
                help="the time zone of business days (%(default)s)",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = build_parser()
    args = parser.parse_args(argv)
    if "query" in args:
        try:
            signature(args.query).bind("spark", "data_dir", **dict(args.set))
        except TypeError as error:
            parser.error(
                f"{args.query.__name__}: {error}; parameters are given as --set NAME=VALUE"
            )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("meterhouse").setLevel(logging.INFO)
    spark = build_session()
    suppress_window_warnings(spark)
    if getattr(args, "warehouse", None):
        args.warehouse = Warehouse(spark, args.warehouse, args.zone)
    if "landing" in args:
        args.landing = Landing(spark, args.landing)
    with leaving_nothing_behind(spark):
        return args.run(args) or 0


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path, "errorifexists")
    else:
        _show(df)


def _show_sync_result(result: ingest.Sync) -> None:
    print(
        *(
            f"{table}: {row_count} loaded"
            for table, row_count in result.loaded_rows().items()
        ),
        sep="\n",
    )
    _show(result.snapshot_changes)


def _show(*dfs: DataFrame) -> None:
    for df in dfs:
        df.show(MAX_DISPLAY_ROWS, truncate=False)
