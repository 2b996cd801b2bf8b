"""Masking functions that keep PII out of all layers downstream of the raw layer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterhouse.functions.expressions import ColumnOrName, as_column
from meterhouse.vocabulary import UNKNOWN_EMAIL_DOMAIN

VISIBLE_REQUEST_CHARACTERS = 8
HASH_DIGITS = 8


def mask_name(user_id: ColumnOrName) -> Column:
    """Return ``user_<id>``, which replaces both the username and the display name."""
    return F.concat(F.lit("user_"), as_column(user_id).cast("string"))


def mask_email(email: ColumnOrName, user_id: ColumnOrName) -> Column:
    """Replace the local part of an email with the masked name, keeping the domain for analysis."""
    domain = F.get(F.split(email, "@", 3), 1)
    return F.concat(
        mask_name(user_id), F.lit("@"), F.coalesce(domain, F.lit(UNKNOWN_EMAIL_DOMAIN))
    )


def mask_ip(ip: ColumnOrName) -> Column:
    """Mask the last two octets of an IPv4 address. Other formats are unchanged; '' becomes null."""
    ip = as_column(ip)
    dot_count = F.octet_length(ip) - F.octet_length(F.replace(ip, F.lit(".")))
    return F.when(
        dot_count == 3, F.concat(F.substring_index(ip, ".", 2), F.lit(".*.*"))
    ).when(ip != "", ip)


def mask_request_id(request_id: ColumnOrName) -> Column:
    """Replace everything after a request id's date prefix with asterisks, preserving its length."""
    return F.rpad(
        F.substring(request_id, 1, VISIBLE_REQUEST_CHARACTERS),
        F.length(request_id),
        "*",
    )


def short_hash(value: ColumnOrName) -> Column:
    """Return a short deterministic hash for use as a pseudonymous grouping or join key. Null and '' return null."""
    value = as_column(value)
    return F.when(value != "", F.substring(F.md5(value), 1, HASH_DIGITS))
