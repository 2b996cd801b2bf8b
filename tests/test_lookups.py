"""Point lookups by user or token skip most unrelated rows."""

from datetime import date

import pytest

from meterhouse import Days, Warehouse
from meterhouse.plans import layers, statements
from meterhouse.sources.filters import LogFilter
from meterhouse.tables import ODS_LOGS
from tests.support import at, collect_sorted

LOGS, USERS = 600_000, 6000
JAN_2 = Days(date(2025, 1, 2), date(2025, 1, 2))


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Build a warehouse from a single load covering three days of synthetic calls.

    Calls are assigned to users round-robin. Token IDs are hashed so they do not follow user ID order.
    """
    column_exprs = {
        "id": "id",
        "user_id": f"id % {USERS}",
        "token_id": f"xxhash64(id % {USERS})",
        "created_at": f"{at('2025-01-01')} + id * 3 * 86400 div {LOGS}",
        "type": "2",
        "sync_date": "'2025-01-04'",
    }
    logs_df = spark.range(LOGS).selectExpr(
        *(f"{column_exprs.get(name, 'NULL')} AS {name}" for name in ODS_LOGS.columns)
    )
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("large"))
    warehouse.append(ODS_LOGS, logs_df.coalesce(1), rebalance=False)
    layers.add_to_detail(warehouse, warehouse.read(ODS_LOGS))
    statements.update_statements(warehouse)
    return warehouse


def collect_with_scan_count(df):
    """Run the query and return its row count and the scan's ``numOutputRows`` metric."""
    result_count = len(df.collect())
    scan_node = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return result_count, scan_node.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize("look_up", [statements.statement_of, statements.raw_logs_of])
def test_user_lookup_scans_under_one_percent_of_rows(stored, look_up):
    result_count, scanned_count = collect_with_scan_count(look_up(stored, 4321))
    assert result_count == LOGS // USERS and scanned_count < LOGS / 100
    assert look_up(stored, USERS).isEmpty()


def test_token_lookup_scans_one_row_group(stored):
    token_id = statements.raw_logs_of(stored, 4321).first().token_id
    result_count, scanned_count = collect_with_scan_count(
        stored.read(ODS_LOGS).filter(LogFilter(token_id=token_id).condition())
    )
    assert result_count == LOGS // USERS and scanned_count <= LOGS / 6


def test_date_filter_preserves_entry_numbers_and_running_totals(stored):
    entries = collect_sorted(
        statements.statement_of(stored, 0, JAN_2), "entry_no", "calls_to_date", "log_id"
    )
    assert entries == [(i + 1, i + 1, i * USERS) for i in range(34, 67)]
    assert collect_sorted(statements.raw_logs_of(stored, 0, JAN_2), "id") == [
        entry[2:] for entry in entries
    ]
