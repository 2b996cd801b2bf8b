"""Tests for parsing the gateway's paginated API responses. The malformed bodies are synthetic."""

import json
import random

from meterhouse import tables
from meterhouse.sources import pages
from meterhouse.sources.filters import LogFilter, extract_logs
from tests.support import JSON_INJECTION_PAYLOADS, call, frame, page, collect_sorted


def parse_log_items(spark, *log_pages):
    return pages.parse_page_items(
        frame(spark, tables.LOG_PAGES, log_pages), pages.LOG_ITEM_SPEC
    )


def test_missing_fields_use_defaults_while_null_and_mistyped_fields_become_null(spark):
    items = [
        {"id": 1},
        {"id": 2, "user_id": None, "content": None, "quota": None, "group": None},
        {
            "id": 3,
            "user_id": "7",
            "content": 7,
            "quota": 7.0,
            "group": ["g"],
            "use_time": 2**31,
        },
        {
            "id": 4,
            "user_id": 7,
            "content": "7",
            "quota": -7,
            "group": "g",
            "use_time": 7,
            "unknown": {"id": 9},
        },
    ]
    assert collect_sorted(
        parse_log_items(spark, page(1, items)),
        "id",
        "user_id",
        "content",
        "quota",
        "group_name",
        "use_time",
    ) == [
        (1, None, "", 0, "", 0),
        (2, None, None, None, None, 0),
        (3, None, None, None, None, None),
        (4, 7, "7", -7, "g", 7),
    ]


def test_is_stream_is_true_for_true_and_non_zero_numbers(spark):
    true_values = [True, 1, -2, 0.5, 1e30]
    false_values = [False, 0, 0.0, None, "true", "1", [1], {"a": 1}]
    items = [
        {"id": i, "is_stream": value}
        for i, value in enumerate(true_values + false_values)
    ] + [{"id": 99}]
    flags = [
        flag
        for _, flag in collect_sorted(
            parse_log_items(spark, page(1, items)), "id", "is_stream"
        )
    ]
    assert flags == [True] * len(true_values) + [False] * (len(false_values) + 1)


def test_duplicates_are_ordered_by_fetch_time_then_page_then_position(spark):
    def make_duplicates(*contents):
        return [{"id": 1, "content": content} for content in contents]

    items_df = parse_log_items(
        spark,
        page(1, make_duplicates("later fetch", "last"), fetched="2025-01-02"),
        page(3, make_duplicates("later page"), fetched="2025-01-01"),
        page(2, make_duplicates("first", "later position"), fetched="2025-01-01"),
    )
    assert collect_sorted(
        pages.deduplicate_keep_first(items_df, pages.LOG_ITEM_SPEC), "content"
    ) == [("first",)]
    assert collect_sorted(
        pages.deduplicate_keep_last(items_df, pages.LOG_ITEM_SPEC), "content"
    ) == [("last",)]


def test_model_lists_serialize_to_compact_json_preserving_order(spark):
    nested_values = [
        ["b", "墨😀", "tab\t", "\\uD83D\\uDE00"],
        {"z": {"y": 1.5, "b": None}, "a": True},
        [],
        {},
    ]
    items = [
        {"id": i, "models": models}
        for i, models in enumerate([*nested_values, ' ["kept" ] ', 5, None])
    ] + [{"id": 9}]
    channels_df = pages.parse_page_items(
        frame(spark, tables.CHANNEL_PAGES, [page(1, items)]), pages.CHANNEL_ITEM_SPEC
    )
    compact_json = [
        json.dumps(models, ensure_ascii=False, separators=(",", ":"))
        for models in nested_values
    ]
    assert [models for _, models in collect_sorted(channels_df, "id", "models")] == [
        *compact_json,
        ' ["kept" ] ',
        None,
        None,
        "",
    ]


def test_malformed_page_detection_matches_strict_json_parser(spark):
    def is_json_object(body):
        try:
            return isinstance(json.loads(body), dict)
        except ValueError:
            return False

    valid_bodies = [
        '{"data":{"total":2,"items":[{"id":1,"a":[{}]},{"id":2}]},"error":false}',
        '{"data":[{"id":1},{"id":2}],"logs":[{"id":3},{"id":4}],"status_code":200}',
        " { } ",
    ]
    rng, bodies = random.Random(0), list(valid_bodies)
    for body in valid_bodies:
        bodies += [body + suffix for suffix in JSON_INJECTION_PAYLOADS]
        for offset in range(len(body) + 1):
            bodies += [body[:offset], body[:offset] + body[offset + 1 :]]
            bodies += [
                body[:offset] + char + body[offset:]
                for char in rng.sample('{}[]",: 0x', 5)
            ]
    pages_df = frame(
        spark,
        tables.LOG_PAGES,
        [page(page_no, body=body) for page_no, body in enumerate(bodies)],
    )
    statuses = {
        bodies[row.page_id]: row.status
        for row in pages.audit_log_pages(pages_df).collect()
    }
    assert [
        body
        for body, status in statuses.items()
        if (status != "malformed") != is_json_object(body)
    ] == []


def test_string_encoded_objects_are_rejected_as_items(spark):
    items_json = (
        '["{\\"id\\": 2}", {"id": 1}, "\\u007b\\"id\\": 3}", [{"id": 4}], 5, null]'
    )
    bodies = [
        f'{{"data":{{"items":{items_json}}}}}',
        f'{{"data":{items_json}}}',
        f'{{"data":null,"logs":{items_json}}}',
    ]
    pages_df = frame(
        spark,
        tables.LOG_PAGES,
        [page(page_no, body=body) for page_no, body in enumerate(bodies)],
    )
    assert (
        collect_sorted(
            pages.audit_log_pages(pages_df), "item_count", "rejected_count", "max_id"
        )
        == [(6, 5, 1)] * 3
    )
    assert collect_sorted(
        pages.parse_page_items(pages_df, pages.USER_ITEM_SPEC).filter("id IS NOT NULL"),
        "id",
    ) == [(1,)]


def test_large_input_yields_same_items_without_shuffle(spark, monkeypatch, capsys):
    log_pages = [page(i, [{"id": i}, {"id": -i}]) for i in range(9)]
    expected = collect_sorted(parse_log_items(spark, *log_pages))
    monkeypatch.setattr(pages, "SMALL_INPUT_BYTES", 0)
    parse_log_items(spark, *log_pages).explain()
    assert "Exchange" not in capsys.readouterr().out
    assert collect_sorted(parse_log_items(spark, *log_pages)) == expected


def test_search_filters_are_disabled_when_falsy_and_never_match_null(spark):
    logs = [
        call(1, created_at=10, model_name="m"),
        *[call(2, created_at=20)] * 2,
        call(3, created_at=None),
    ]
    requests = {
        "all": LogFilter(user_id=0, model_name="", start_time=0),
        "span": LogFilter(start_time=10, end_time=20),
        "model": LogFilter(model_name="m", type=2),
    }
    assert collect_sorted(
        extract_logs(frame(spark, tables.ODS_LOGS, logs), requests), "request", "id"
    ) == [
        ("all", 1),
        ("all", 2),
        ("all", 3),
        ("model", 1),
        ("span", 1),
        ("span", 2),
    ]
