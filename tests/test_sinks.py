"""Tests for the CSV and JSON export sinks."""

import json
from datetime import datetime
from itertools import product

import pytest
from pyspark.errors import AnalysisException

from meterhouse.files import HadoopFileSystem
from meterhouse.sinks.csv_files import read_csv, write_csv
from meterhouse.sinks.document import (
    Array,
    Object,
    BoundedArray,
    read_flattened_document,
    write_document,
)
from meterhouse.tables import Table
from tests.support import frame, collect_sorted

NOTES_TABLE = Table(
    "notes", "first string, id bigint, seen timestamp_ntz, last string", ("id",)
)


def test_csv_round_trips_special_character_combinations(spark, tmp_path):
    fragments = [
        "",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "\0",
        "﻿",
        "墨😀",
        "NULL",
    ]
    texts = [
        None,
        *sorted({"".join(combination) for combination in product(fragments, repeat=3)}),
        "long" * 300_000,
    ]
    seen_at = datetime(2025, 3, 9, 2, 30, 0, 123_456)
    df = frame(
        spark,
        NOTES_TABLE,
        [
            {"first": text, "id": i, "seen": seen_at, "last": text}
            for i, text in enumerate(texts)
        ],
    )
    write_csv(df, f"{tmp_path}/out")
    assert (
        set(collect_sorted(read_csv(spark, f"{tmp_path}/out", NOTES_TABLE.schema)))
        ^ set(collect_sorted(df))
        == set()
    )


def test_csv_has_a_header_and_standard_quoting(spark, tmp_path):
    write_csv(
        frame(
            spark, NOTES_TABLE, [{"first": 'a "b", c\\', "id": 1, "last": ""}]
        ).coalesce(1),
        f"{tmp_path}/out",
    )
    (file,) = tmp_path.glob("out/*.csv")
    assert file.read_text() == 'first,id,seen,last\n"a ""b"", c\\",1,,""\n'


def test_csv_export_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "precious").write_text("kept")
    with pytest.raises(AnalysisException):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious").exists()


@pytest.mark.parametrize("array", [Array, BoundedArray])
def test_document_is_single_ordered_utf8_file_that_overwrites_previous_version(
    spark, tmp_path, array
):
    df = (
        spark.range(12)
        .selectExpr("id", "if(id = 0, NULL, '重度') AS name", "-id AS place")
        .repartition(3)
    )
    path = tmp_path / "new folder" / "board.json"
    write_document(spark, {"earlier": "document"}, str(path))
    layout = {
        "stamp": "now",
        "list": array(df, "place", hidden=("place",)),
        "cards": {
            "one": Object(df.filter("id = 0"), hidden=("place",)),
            "none": Object(df.limit(0)),
        },
        "nothing": array(df.limit(0), "id"),
    }
    write_document(spark, layout, str(path))

    assert [file.name for file in path.parent.iterdir() if file.suffix != ".crc"] == [
        "board.json"
    ]
    assert "重度" in path.read_text(encoding="utf-8")
    assert json.loads(path.read_bytes()) == {
        "stamp": "now",
        "list": [{"id": i, "name": "重度" if i else None} for i in range(11, -1, -1)],
        "cards": {"one": {"id": 0, "name": None}, "none": {}},
        "nothing": [],
    }
    assert collect_sorted(
        read_flattened_document(spark, str(path)).filter("entry IN ('one', '1')")
    ) == [
        ("cards", "one", "id", None, 0.0),
        ("cards", "one", "name", None, None),
        ("list", "1", "id", None, 11.0),
        ("list", "1", "name", "重度", None),
    ]


def test_large_section_is_written_and_read_in_parallel(spark, tmp_path, monkeypatch):
    spark = spark.newSession()
    path = tmp_path / "board.json"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    part_files = []
    original_names = HadoopFileSystem.names

    def names_spy(fs, folder):
        part_files.extend(original_names(fs, folder))
        return original_names(fs, folder)

    monkeypatch.setattr(HadoopFileSystem, "names", names_spy)
    df = spark.range(3000).selectExpr("id", "id % 7 AS position")
    write_document(
        spark,
        {"outer": {"list": Array(df, "position DESC, id", hidden=("position",))}},
        str(path),
    )
    expected_ids = sorted(range(3000), key=lambda row_id: (-(row_id % 7), row_id))
    assert json.loads(path.read_bytes()) == {
        "outer": {"list": [{"id": row_id} for row_id in expected_ids]}
    }
    assert len(part_files) > 1

    flattened_rows = (
        read_flattened_document(spark, str(path))
        .selectExpr("entry", "number_value", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted(row[:2] for row in flattened_rows) == sorted(
        (f"list.{position}", row_id) for position, row_id in enumerate(expected_ids, 1)
    )
    assert len({row.task for row in flattened_rows}) > 1


def test_document_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "folder").mkdir()
    with pytest.raises(IsADirectoryError):
        write_document(spark, {"a": "b"}, str(tmp_path / "folder"))
    assert [entry.name for entry in tmp_path.iterdir()] == ["folder"]
