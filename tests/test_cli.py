"""End-to-end tests that run every CLI command in sequence, as an operator would."""

import json
import re

import pytest

from meterhouse import cli, tables
from tests.support import (
    make_account,
    to_api_item,
    call,
    page,
    collect_sorted,
    make_topup,
)


def test_all_commands_run_end_to_end(warehouse, land, tmp_path, capsys):
    landing = land(
        ods_logs=[call(1), make_topup(4, 1, "2025-01-10 13:00", 12)],
        log_pages=[
            page(1, [to_api_item(call(5, 2, "2025-01-11 09:00")), to_api_item(call(2))])
        ],
        log_refetch=[call(3, synced="2025-01-12")],
        ods_users=[make_account(1)],
        lookup_pages=[page(1, [{"id": 1, "name": "main"}], endpoint="token")],
    )
    executed_commands = set()

    def run(command, *arguments):
        executed_commands.add(command)
        path_options = {
            "--warehouse": warehouse.root,
            "--landing": landing.folder,
            "--backups": tmp_path / "backups",
        }
        path_args = [
            f"{option}={path}"
            for option, path in path_options.items()
            if option in cli.COMMANDS[command][1]
        ]
        return cli.main([command, *path_args, *arguments])

    assert [run("import"), run("sync-incremental"), run("verify")] == [0, 0, 1]
    assert re.search(
        r"gap_start.*\|2 +\|3 +\|2 +\|", capsys.readouterr().out, re.DOTALL
    )
    assert run("plan-recovery") == 0
    assert re.search(
        r"\|2 +\|2 +\|1 +\|sweep.*\|3 +\|3 +\|1 +\|reload",
        capsys.readouterr().out,
        re.DOTALL,
    )
    steps = [
        ["convert", "--end", "2025-01-10"],
        ["replay-users"],
        ["build-detail"],
        ["build-aggregates", "--today", "2025-01-12"],
        ["build-metrics", "--start", "2025-01-10"],
        ["sync-full"],
        ["sync-snapshots"],
        ["sync-lookups"],
        ["reload-ids", "3", "3"],
        ["reload-time", "2025-01-10 00:00:00", "2025-01-11 00:00:00"],
        ["verify"],
        ["gaps"],
        ["backfill", "2025-01-10"],
        ["repair"],
        ["full-load"],
        ["daily", "--today", "2025-01-12"],
        ["build-statements"],
        ["night", "--today", "2025-01-13"],
        ["statement", "1", "--end", "2025-01-10", "--output", f"{tmp_path}/statement"],
        ["statement", "2", "--raw"],
        ["adopt"],
        ["compact", "--file-mb", "64"],
        ["unused", "--grace-days", "0"],
        ["progress"],
        ["recover", "2025-01-10 00:00:00", "2025-01-11 00:00:00"],
        ["restate"],
        ["book-loads"],
        ["status"],
        ["dashboard", "--document", f"{tmp_path}/board.json"],
        ["export-csv", "ads_daily_summary", f"{tmp_path}/csv"],
        ["stream", "sync-progress", "--stored"],
        [
            "query",
            "aggregates.user_daily",
            "--set",
            "days=2025-01-11..",
            "--output",
            f"{tmp_path}/days",
        ],
        ["query", "quality.id_gaps"],
        [
            "sql",
            "SELECT sum(topup_amount) AS paid FROM DWD_LOGS",
            "--output",
            f"{tmp_path}/paid",
        ],
    ]
    assert [run(*step) for step in steps] == [0] * len(steps)
    assert [
        run("backup"),
        run("backups"),
        run("restore", *map(str, (tmp_path / "backups").iterdir())),
    ] == [0, 0, 0]
    assert executed_commands == set(cli.COMMANDS)
    assert collect_sorted(
        warehouse.spark.read.parquet(f"{tmp_path}/statement"),
        "entry_no",
        "paid_to_date",
    )[-1] == (4, 12)
    assert collect_sorted(warehouse.read(tables.DWD_LOGS), "log_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]
    assert [
        row["total_calls"]
        for row in json.loads((tmp_path / "board.json").read_bytes())["daily_trends"]
    ] == [3, 1]
    assert collect_sorted(warehouse.spark.read.parquet(f"{tmp_path}/paid")) == [(12,)]
    assert collect_sorted(
        warehouse.spark.read.parquet(f"{tmp_path}/days"), "user_id", "call_count"
    ) == [(2, 1)]
    assert collect_sorted(
        warehouse.read(tables.SYNC_PROGRESS), "type", "log_count"
    ) == [(1, 1), (2, 4)]
    stdout = capsys.readouterr().out
    assert all(
        text in stdout for text in ("gap_start", "ods_logs: 0 loaded", "total_records")
    )


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["daily"],
        ["backfill", "--warehouse=w", "someday"],
        ["query", "--landing=l", "quality.nothing"],
        ["query", "--landing=l", "learning.churn_scores"],
        ["query", "--landing=l", "quality.id_gaps", "--set", "cutoff=2025-01-01"],
    ],
)
def test_rejects_invalid_arguments_before_spark_starts(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments)
