"""Business labels for codes, counts and amounts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterhouse import vocabulary


def _tier_case_sql(column: str, lower_bounds: Mapping[str, int]) -> str:
    cases = (
        f"WHEN {column} >= {bound} THEN '{label}'"
        for label, bound in reversed(lower_bounds.items())
    )
    return f"CASE {' '.join(cases)} END"


def paying_segment(lifetime_amount: str) -> Column:
    """Map a lifetime top-up amount to a segment. Null and 0 map to the unpaid segment."""
    paid_segment_sql = _tier_case_sql(lifetime_amount, vocabulary.PAID_SEGMENTS)
    return F.expr(
        f"if({lifetime_amount} > 0, {paid_segment_sql}, '{vocabulary.UNPAID_SEGMENT}')"
    )


def call_range(lifetime_calls: str) -> Column:
    """Bucket a lifetime call count. Lower bounds are inclusive and upper bounds are exclusive."""
    return F.expr(_tier_case_sql(lifetime_calls, vocabulary.CALL_RANGES))


def purchase_tier(lifetime_topups: str) -> Column:
    """Map a lifetime top-up count to a purchase tier, or null if the user never topped up."""
    return F.expr(_tier_case_sql(lifetime_topups, vocabulary.PURCHASE_TIERS))


def _type_name(code: str, fallback: str) -> Column:
    cases = (
        f"WHEN {type_code} THEN '{name}'"
        for type_code, name in vocabulary.LOG_TYPE_NAMES.items()
    )
    return F.expr(f"CASE {code} {' '.join(cases)} ELSE {fallback} END")


def type_name(code: str) -> Column:
    """Map a log type code to its name for business reports. All unknown codes share one label."""
    return _type_name(code, f"'{vocabulary.UNKNOWN_TYPE_NAME}'")


def type_name_with_code(code: str) -> Column:
    """Map a log type code to its name for data quality reports. Labels for unknown codes include the code."""
    return _type_name(
        code, f"concat('{vocabulary.NUMBERED_TYPE_PREFIX}', CAST({code} AS string))"
    )
