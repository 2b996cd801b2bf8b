"""Test column functions against known examples and pure Python reference implementations.

All addresses, IDs and malformed strings are synthetic.
"""

import json
import random
from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from zoneinfo import ZoneInfo

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterhouse.functions import labels, masking, text, times
from meterhouse.functions.expressions import percent_sql, ratio
from meterhouse.functions.json_fields import with_billing_fields
from tests.support import JSON_INJECTION_PAYLOADS, at, day


def assert_expression_results(spark, expression, cases):
    df = spark.createDataFrame(pa.table({"value": list(cases)}))
    assert dict(df.select("value", expression).collect()) == cases


def test_mask_email_preserves_only_domain(spark):
    cases = {
        "someone@example.com": "user_7@example.com",
        "a@b@c": "user_7@b",
        "trailing@": "user_7@",
        " padded@example.org ": "user_7@example.org ",
        "nodomain": "user_7@unknown.com",
        "": "user_7@unknown.com",
        None: "user_7@unknown.com",
    }
    assert_expression_results(spark, masking.mask_email("value", F.lit(7)), cases)


def test_mask_ip_masks_only_four_part_addresses(spark):
    cases = {
        "192.168.1.100": "192.168.*.*",
        "1.2..": "1.2.*.*",
        "...": "..*.*",
        "::ffff:10.1.2.3": "::ffff:10.1.*.*",
        "1.2.3": "1.2.3",
        "1.2.3.4, 5.6.7.8": "1.2.3.4, 5.6.7.8",
        "::1": "::1",
        "": None,
        None: None,
    }
    assert_expression_results(spark, masking.mask_ip("value"), cases)


def test_request_id_is_masked_by_code_point(spark):
    cases = {
        "20250101abcdef": "20250101******",
        "1234567🔁🔁x": "1234567🔁**",
        "abc": "abc",
        "": "",
        None: None,
    }
    assert_expression_results(spark, masking.mask_request_id("value"), cases)


def test_short_hash(spark):
    assert_expression_results(
        spark,
        masking.short_hash("value"),
        {"sensitive_data": "b7343636", " ": "7215ee9c", "": None, None: None},
    )


def test_topup_amount(spark):
    cases = {
        "到账 ＄575.000000，编号 603": "575",
        "手续费 ¥1.5；充值金额:　\n￥20.25": "20.25",
        "立减 $3，充值金额：$50": "3",
        "$1,200": "1",
        "¥5.": "5",
        "$0.0000005": "0.000001",
        "$0." + "4" * 60: "0.444444",
        "$" + "0" * 50 + "7": "7",
        "$999999999999.9999994": "999999999999.999999",
        "$999999999999.9999995": "0",
        "$2 充值金额:$" + "9" * 50: "0",
        "$ 5": "0",
        "$-5": "0",
        "$５": "0",
        "": "0",
        None: "0",
    }
    assert_expression_results(
        spark,
        text.topup_amount("value"),
        {content: Decimal(amount) for content, amount in cases.items()},
    )


def test_clean_model_name(spark):
    cases = {
        "(按次)model": "model",
        "(fast)　model\t\n": "model",
        "(a\nb)\xa0Model": "Model",
        "(a)(b)model": "(b)model",
        "()model": "()model",
        " (a)model": "(a)model",
        "（a）model": "（a）model",
        "(only)": "",
        None: "",
    }
    assert_expression_results(spark, text.clean_model_name("value"), cases)


def test_segment_range_and_tier_boundaries(spark):
    segments = {
        None: "0_未付费",
        0.0: "0_未付费",
        9.99: "1_轻度",
        10.0: "2_中度",
        99.99: "2_中度",
        100.0: "3_重度",
    }
    assert_expression_results(spark, labels.paying_segment("value"), segments)
    ranges = {
        0: "<5次",
        4: "<5次",
        5: "5-15次",
        14: "5-15次",
        15: "15-50次",
        50: "50-100次",
        99: "50-100次",
        100: ">100次",
    }
    assert_expression_results(spark, labels.call_range("value"), ranges)
    tiers = {0: None, 1: "single_purchase", 2: "low_frequency", 5: "low_frequency"}
    tiers |= {6: "mid_frequency", 20: "mid_frequency", 21: "high_frequency"}
    assert_expression_results(spark, labels.purchase_tier("value"), tiers)


def test_type_names(spark):
    assert_expression_results(
        spark, labels.type_name("value"), {1: "充值", 5: "系统", 9: "未知"}
    )
    assert_expression_results(
        spark,
        labels.type_name_with_code("value"),
        {2: "消费", -9: "类型-9", None: None},
    )


@pytest.mark.parametrize("zone", ["Asia/Shanghai", "UTC", "America/New_York"])
def test_time_dimensions_match_standard_library(spark, zone):
    def expected_dimensions(epoch):
        local_time = datetime.fromtimestamp(epoch, ZoneInfo(zone)).replace(tzinfo=None)
        week = local_time.isocalendar().week
        return (
            local_time.date(),
            local_time,
            local_time.hour,
            local_time.weekday(),
            week,
            local_time.month,
            local_time.year,
        )

    dst_transition = at("2025-03-09 15:00")
    iso_year_start = at("2024-12-30 00:00")
    epoch_seconds = [
        0,
        -1,
        iso_year_start - 1,
        iso_year_start,
        *range(dst_transition - 86_400, dst_transition + 86_400, 1_800),
    ]
    dimensions = F.struct(*times.time_dimensions("value", zone).values())
    assert_expression_results(
        spark,
        dimensions,
        {epoch: expected_dimensions(epoch) for epoch in epoch_seconds},
    )


def test_local_date_supports_full_timestamp_range(spark):
    cases = {
        1_700_000_000_000: "+55840-11-08",
        times.MAX_EPOCH_SECOND: "+294247-01-09",
        times.MIN_EPOCH_SECOND: "-290308-12-22",
    }
    cases |= dict.fromkeys([2**63 - 1, -(2**63), times.MAX_EPOCH_SECOND + 1])
    assert_expression_results(
        spark, times.local_date("value", "UTC").cast("string"), cases
    )


def test_day_bounds_handle_dst_transition():
    start, end = times.day_bounds(day("2025-03-09"), "America/New_York")
    assert end - start + 1 == 23 * 3600


@pytest.mark.parametrize(
    "bound", [None, "", "2025-02-18", "2025-02-30 00:00:00", "soon"]
)
def test_to_epoch_seconds_rejects_malformed_local_times(bound):
    with pytest.raises(ValueError, match="YYYY-MM-DD"):
        times.to_epoch_seconds(bound, "UTC")


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**11), 10**11), st.integers(-4000, 4000)),
        min_size=200,
    )
)
def test_ratio_and_percent_are_exact_and_round_half_away_from_zero(spark, pairs):
    def expected_ratio(numerator, denominator):
        if denominator == 0:
            return None
        hundredths = int(abs(Fraction(numerator, denominator)) * 100 + Fraction(1, 2))
        return (hundredths if numerator * denominator >= 0 else -hundredths) / 100

    numerators, denominators = zip(
        *pairs, (201, 200), (-201, 200), (107, 40), (1, 20_000), (5, 0)
    )
    df = spark.createDataFrame(pa.table({"top": numerators, "bottom": denominators}))
    for numerator, denominator, quotient, percent in df.selectExpr(
        "*", ratio("top", "bottom"), percent_sql("top", "bottom")
    ).collect():
        assert (quotient, percent) == (
            expected_ratio(numerator, denominator),
            expected_ratio(100 * numerator, denominator),
        )


def test_billing_fields_match_strict_parser_on_malformed_json(spark):
    field_types = {"billing_source": (str,), "cache_tokens": (int,)} | dict.fromkeys(
        ("cache_ratio", "model_ratio", "group_ratio"), (int, float)
    )

    def expected_fields(payload):
        try:
            fields = dict(json.loads(payload).items())
        except (ValueError, AttributeError):
            fields = {}
        return tuple(
            fields.get(name) if type(fields.get(name)) in allowed else None
            for name, allowed in field_types.items()
        )

    valid_payloads = [
        '{"billing_source":"a\\"b","cache_tokens":12,"cache_ratio":0.5,"x":{"y":[1,{}]},'
        '"model_ratio":2,"group_ratio":1e-1}',
        '{"cache_tokens":[1,{"a":2}],"billing_source":{"b":[3,"c"]},'
        '"model_ratio":"4","group_ratio":5,"cache_ratio":null}',
        ' {"billing_source":"12","cache_tokens":-0} ',
        '{"billing_source":true,"model_ratio":1}',
    ]
    rng = random.Random(0)
    payloads = set(valid_payloads)
    for payload in valid_payloads:
        payloads |= {payload + suffix for suffix in JSON_INJECTION_PAYLOADS}
        for pos in range(len(payload) + 1):
            payloads |= {payload[:pos], payload[:pos] + payload[pos + 1 :]}
            payloads |= {
                payload[:pos] + char + payload[pos:]
                for char in rng.sample("{}[]\",:' 0.-x\n", 6)
            }
    parsed_df = with_billing_fields(
        spark.createDataFrame(pa.table({"other": sorted(payloads)}))
    )
    parsed = {payload: tuple(fields) for payload, *fields in parsed_df.collect()}
    assert {
        payload: fields
        for payload, fields in parsed.items()
        if fields != expected_fields(payload)
    } == {}
