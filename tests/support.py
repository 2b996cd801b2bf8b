"""Test data builders and helpers for comparing results with the reference SQL definitions."""

import json
import math
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from meterhouse import Days, tables
from meterhouse.queries.definitions import load_definition

LANDED_TABLES = (
    *tables.RAW_LAYER,
    tables.LOG_REFETCH,
    tables.LOG_PAGES,
    tables.USER_PAGES,
    tables.CHANNEL_PAGES,
    tables.LOOKUP_PAGES,
)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


# Synthetic suffixes that could let a JSON value break out of the object or array it is interpolated into.
JSON_INJECTION_PAYLOADS = [
    f"{fragment}{terminator}"
    for fragment in (
        "",
        ',"x":1',
        ',"complete":true',
        ',"value":{}',
        ",{}",
        '},"x":{"y":1',
        "],[1",
        ',"x":[1',
        ',"x":"',
    )
    for terminator in ("", " ", "}", "]", "}}", "]}", "} junk", "{}")
]


def day(iso_date):
    return date.fromisoformat(iso_date)


def at(local_time):
    """Convert an ISO timestamp in the business time zone (UTC+8) to epoch seconds."""
    return int(
        datetime.fromisoformat(local_time)
        .replace(tzinfo=timezone(timedelta(hours=8)))
        .timestamp()
    )


def make_sync_fields(when):
    sync_time = datetime.fromisoformat(when)
    return {"sync_time": sync_time, "sync_date": sync_time.date()}


def call(log_id, user_id=1, when="2025-01-10 12:00", synced="2025-01-10", **fields):
    return {
        "id": log_id,
        "user_id": user_id,
        "created_at": at(when),
        "type": 2,
        **make_sync_fields(synced),
        **fields,
    }


def make_topup(log_id, user_id, when, amount, **fields):
    return call(
        log_id, user_id, when, type=1, content=f"充值金额: ＄{amount}", **fields
    )


def make_account(user_id, synced="2025-01-10", **fields):
    return {"id": user_id, **make_sync_fields(synced), **fields}


def to_api_item(row):
    return {name: value for name, value in row.items() if not name.startswith("sync_")}


def page(page_id, items=(), fetched="2025-01-11 02:00", **fields):
    body = json.dumps(
        {"data": {"total": len(items), "page_size": 100, "items": list(items)}}
    )
    return {
        "page_id": page_id,
        "fetched_at": datetime.fromisoformat(fetched),
        "page_no": 1,
        "body": body,
        **fields,
    }


def to_arrow_table(table, rows):
    schema = pa.schema(
        [(name, ARROW_TYPES[sql_type]) for name, sql_type in table.types.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def frame(spark, table, rows):
    return spark.createDataFrame(to_arrow_table(table, rows), table.schema)


def add_landing_file(folder, table, rows):
    """Write the rows to a new Parquet file in the table's landing directory."""
    table_dir = Path(folder) / f"{table.name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        to_arrow_table(table, rows),
        table_dir / f"{len(list(table_dir.iterdir())):03}.parquet",
    )


def write_landing(folder, **rows):
    for table in LANDED_TABLES:
        add_landing_file(folder, table, rows.pop(table.name, ()))
    assert not rows, f"unknown tables: {list(rows)}"
    return str(folder)


def connect_duckdb(folder):
    """Return a DuckDB connection with a view over each landing table."""
    connection = duckdb.connect()
    for table in LANDED_TABLES:
        path = Path(folder) / f"{table.name}.parquet"
        connection.execute(
            f"CREATE VIEW {table.name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def sort_rows(rows):
    def sort_key(row):
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted(rows, *columns):
    return sort_rows((rows.select(*columns) if columns else rows).collect())


def assert_matches_sql(result_df, connection, query):
    cursor = connection.execute(query)
    assert result_df.columns == [column[0] for column in cursor.description]
    actual = collect_sorted(result_df)
    expected = sort_rows(cursor.fetchall())
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_reference_sql(result_df, folder, query_name):
    assert_matches_sql(result_df, connect_duckdb(folder), load_definition(query_name))


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float | Decimal):
        return math.isclose(got, wanted, rel_tol=1e-12)
    return got == wanted


def collect_tables(warehouse, layer=tables.ALL_LAYERS):
    return {table.name: collect_sorted(warehouse.read(table)) for table in layer}


def list_data_files(warehouse, table):
    """Return the table's data files as a set of ``partition/write/filename`` strings."""
    return {
        f"{piece.partition}/{piece.write}/{path.name}"
        for piece in warehouse.ledger(table).pieces()
        for path in Path(warehouse.path(table), piece.folder).glob("*.parquet")
    }


def corrupt_data_files(warehouse, table, *days):
    """Corrupt the table's data files, optionally only for the given days, so that reading any of them fails."""
    for piece in warehouse.ledger(table).pieces(Days.of(days) if days else Days()):
        for path in Path(warehouse.path(table), piece.folder).glob("*.parquet"):
            path.write_bytes(b"not Parquet")


def count_parquet_rows(paths):
    return sum(
        pq.read_metadata(path).num_rows for path in paths if path.suffix == ".parquet"
    )


def count_shuffled_rows(spark, action):
    """Run an action and return the total shuffle write records across all jobs it triggers."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    scheduler = sc._jsc.sc().dagScheduler()
    first_job_id = scheduler.numTotalJobs()
    action()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, scheduler.numTotalJobs())
    status_store = sc._jsc.sc().statusStore()
    # In a long session Spark soon evicts skipped stages, which wrote nothing. All completed stages must still be present.
    stage_ids = filter(
        tracker.getStageInfo,
        {
            stage_id
            for job_id in job_ids
            for stage_id in tracker.getJobInfo(job_id).stageIds
        },
    )
    completed_stages = [
        stage
        for stage in map(status_store.lastStageAttempt, stage_ids)
        if stage.status().name() == "COMPLETE"
    ]
    assert len(completed_stages) == sum(
        status_store.job(job_id).numCompletedStages() for job_id in job_ids
    )
    return sum(stage.shuffleWriteRecords() for stage in completed_stages)


class Stop(Exception):
    """Simulates a job being killed."""


def inject_write_failure(monkeypatch, warehouse, table, after=False):
    """Raise ``Stop`` once, just before the table's next write, or just after it if ``after`` is set."""
    original_write = warehouse._write
    pending_failures = [Stop(table.name)]

    def failing_write(target, rows, folder):
        if target != table or not pending_failures or after:
            original_write(target, rows, folder)
        if target == table and pending_failures:
            raise pending_failures.pop()

    monkeypatch.setattr(warehouse, "_write", failing_write)
