"""Generate small random tables that respect the table keys but are otherwise full of edge cases.

All names, addresses and malformed strings here are synthetic.
"""

import json
import random
from datetime import datetime, timedelta

from meterhouse import tables
from tests.support import at

INT_MAX = 2**31 - 1

# A few dates, spaced 3, 7 and 30 days apart and close to the default dates of the built-in queries.
DAYS = [
    "2024-12-30",
    "2025-01-26",
    "2025-01-29",
    "2025-02-10",
    "2025-02-11",
    "2025-02-18",
    "2025-02-21",
    "2025-02-25",
]
TIMES = [
    "00:00:00",
    "07:59:59",
    "08:00:00",
    "15:00:00",
    "15:00:00",
    "15:00:59",
    "23:59:59",
]
USER_IDS = [0, -4, *range(1, 30), 2**40]

TEXTS = [
    "",
    " ",
    "NULL",
    "a,b",
    'say "hi"',
    "back\\slash",
    "two\nlines",
    "cr\rlf\r\n",
    "#1",
    "密钥🔑",
    "￮",
    "z",
]
VALUES_BY_COLUMN = {
    "type": [1, 1, 2, 2, 2, 2, 2, 2, 3, 4, 5, 0, -7],
    "content": [
        "",
        " ",
        "充值金额: ＄9.9999995",
        "fee $1 then 充值金额:　¥100",
        "$3 充值金额：＄50",
        "$1,200",
        "¥5.",
        "$ 5",
        "$0.005",
        "$9999999999999",
    ],
    "model_name": [
        "",
        "Unknown",
        "m",
        "M",
        "m ",
        "(plan)m",
        " (plan)m",
        "()m",
        "(a)(b)m",
        "velmora-3",
        "😀",
        "￮",
    ],
    "quota": [0, 1, -50, 1005, 2**40],
    "prompt_tokens": [0, 1, 7, -3, INT_MAX],
    "completion_tokens": [0, 2, INT_MAX],
    "use_time": [0, 1, 2, -1, 600],
    "is_stream": [True, False],
    "channel": [0, 1, 2, 3, -1],
    "token_id": [0, 1, 2],
    "ip": [
        "",
        "10.0.0.1",
        "...",
        "1.2.3",
        "1.2.3.4.5",
        "::1",
        "::ffff:10.0.0.1",
        "10.0.0.1\n",
    ],
    "request_id": ["", "abc", "12345678", "123456789", "重试🔁编号-甲乙🔁丙丁戊"],
    "other": [
        "",
        "null",
        "[1]",
        '[{"cache_tokens":1}]',
        '{"cache_tokens":5',
        '{"cache_tokens":5} trailing',
        '{"billing_source":7,"cache_tokens":1.5,"cache_ratio":"0.5","model_ratio":2,"group_ratio":true}',
        '{"billing_source":"\\u8d60","cache_tokens":-2,"Cache_ratio":1,"group_ratio":1e-2}',
        '{"route":{"cache_tokens":9},"billing_source":"","cache_tokens":[4],"model_ratio":{"a":1},"cache_ratio":0.25}',
        '{"billing_source":"plan","cache_tokens":3}',
    ],
    "email": ["", "nobody", "a@example.com", "a@b@c", "@", " a@example.org "],
    "role": [1, 1, 1, 10],
    "status": [1, 1, 1, 2],
    "group_name": ["g", "g", "g", "G", ""],
    "used_quota": [0, 1, 1005],
    "request_count": [0, 1, 2, -INT_MAX, INT_MAX],
    "inviter_id": [*USER_IDS, 999],
    "models": ["", "a,b"],
}
FALLBACK_VALUES_BY_TYPE = {"string": TEXTS, "bigint": [0, 5, -(2**40)], "int": [0, 3]}
MALFORMED_BODIES = [
    None,
    "",
    "<html>bad gateway</html>",
    '{"data":{"items":[{"id":1}]}',
    '{"data":{"items":[{"id":1}]}} and more',
    '[{"data":{"items":[{"id":1}]}}]',
    '{"error":true,"status_code":429,"data":{"total":1,"items":[{"id":1}]}}',
    '{"error":false,"status_code":200,"data":{"total":0,"items":null}}',
    "{}",
]


def generate_edge_case_tables(seed):
    """Return rows for every landing table, keyed by table name."""
    rng = random.Random(seed)

    def random_datetime():
        return datetime.fromisoformat(f"{rng.choice(DAYS)} {rng.choice(TIMES)}")

    def make_row(table, **overrides):
        choices = {
            **VALUES_BY_COLUMN,
            "user_id": [1] * 15 + USER_IDS,
            "created_at": [at(str(random_datetime()))],
        }
        random_columns = {
            name: data_type
            for name, data_type in table.types.items()
            if name not in overrides and not name.startswith("sync_")
        }
        values = {
            name: rng.choice(choices.get(name) or FALLBACK_VALUES_BY_TYPE[data_type])
            for name, data_type in random_columns.items()
        }
        return {
            name: None if rng.random() < 0.08 else value
            for name, value in values.items()
        } | overrides

    def make_sync_fields():
        sync_time = (
            random_datetime()
            - timedelta(hours=8)
            + timedelta(microseconds=rng.choice([0, 0, 250_000]))
        )
        return {
            "sync_time": sync_time,
            "sync_date": (
                sync_time.date() if rng.random() < 0.9 else random_datetime().date()
            ),
        }

    def add_exact_duplicates(rows, key):
        unique_rows = list(
            {tuple(row[name] for name in key): row for row in rows}.values()
        )
        all_rows = (
            unique_rows
            + rng.choices(unique_rows, k=len(unique_rows) // 5)
            + unique_rows[:1] * (len(unique_rows) // 3)
        )
        return rng.sample(all_rows, len(all_rows))

    def make_snapshots(table, ids):
        return add_exact_duplicates(
            [make_row(table, id=row_id, **make_sync_fields()) for row_id in ids],
            table.key,
        )

    def make_api_item(table, ids):
        fields = make_row(table, id=rng.choice(ids))
        fields["group"] = fields.pop("group_name", None)
        if "models" in fields:
            fields["models"] = rng.choice(
                [
                    "a,b",
                    ["z", "墨😀", "\\uD83D"],
                    {"z": 1, "a": {"y": [], "b": None}},
                    [],
                ]
            )
        for name in rng.sample(sorted(fields), 2):
            fields[name] = rng.choice([None, "12", 0, True, [1], {"id": 1}])
        return {name: value for name, value in fields.items() if rng.random() < 0.93}

    def make_pages(table, ids, **extra_columns):
        def make_body():
            items = [
                make_api_item(table, ids) for _ in range(rng.randrange(9))
            ] + rng.choice([[], [], [None, 5]])
            payloads = [{"data": {"total": 77, "items": items}}] * 3 + [
                {"data": items},
                {"data": [], "logs": items},
            ]
            return json.dumps(
                rng.choice(payloads),
                ensure_ascii=rng.random() < 0.5,
                indent=rng.choice([None, 1]),
            )

        bodies = [make_body() for _ in range(40)] + MALFORMED_BODIES
        fetch_times = [
            datetime(2025, 2, 25, 1),
            datetime(2025, 2, 25, 23, 59, 59),
            datetime(2025, 3, 2),
        ]
        return [
            {
                "page_id": page_id,
                "fetched_at": rng.choice(fetch_times),
                "page_no": 1,
                "body": body,
            }
            | {name: rng.choice(values) for name, values in extra_columns.items()}
            for page_id, body in zip(rng.sample(range(999), len(bodies)), bodies)
        ]

    log_ids = [*rng.sample(range(-70, 450), 400), 2**40, 2**40 + 1]
    fetched_ids = [*range(400, 470), *range(2**40, 2**40 + 40)]
    refetched_rows = [
        make_row(
            tables.LOG_REFETCH,
            id=rng.randrange(480),
            sync_time=make_sync_fields()["sync_time"],
        )
        for _ in range(300)
    ]
    return {
        "ods_logs": add_exact_duplicates(
            [
                make_row(tables.ODS_LOGS, id=log_id, **make_sync_fields())
                for log_id in log_ids
            ],
            ["id"],
        ),
        "log_refetch": add_exact_duplicates(refetched_rows, tables.LOG_REFETCH.key),
        "ods_users": make_snapshots(tables.ODS_USERS, USER_IDS * 12),
        "ods_channels": make_snapshots(tables.ODS_CHANNELS, [1, 2] * 4),
        "log_pages": make_pages(tables.ODS_LOGS, fetched_ids),
        "user_pages": make_pages(tables.ODS_USERS, USER_IDS),
        "channel_pages": make_pages(tables.ODS_CHANNELS, list(range(20))),
        "lookup_pages": make_pages(
            tables.ODS_LOOKUPS, list(range(20)), endpoint=["token", "group"]
        ),
    }
