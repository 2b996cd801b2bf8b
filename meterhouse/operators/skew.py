"""Joins that handle data skew, where a few keys, such as a reseller's account, hold most of the rows.

Adaptive query execution only splits a skewed join when both sides come directly from a shuffle, which is
not the case when joining to an aggregate. Skewed keys are therefore salted explicitly, however many there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.scratch import stage

ROWS_PER_TASK = 500_000

# With a few fixed-width columns, this many rows take tens of megabytes as a hash table.
BROADCAST_ROWS = 500_000


def broadcast_if_small(rows: DataFrame, count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it has few enough rows. Stage it first so that counting is cheap."""
    count = rows.count() if count is None else count
    return F.broadcast(rows) if count <= BROADCAST_ROWS else rows


def find_skewed_keys(
    rows: DataFrame, key: str, weight: str = "1", limit: int | None = None
) -> DataFrame | None:
    """Return each ``key`` with too many rows for one task and the ``splits`` it needs, or None if there are none.

    For pre-aggregated input, ``weight`` is the number of rows that each row represents.
    """
    limit = limit or ROWS_PER_TASK
    key_counts = (
        rows.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(F.expr(f"sum({weight}) AS size"))
    )
    skewed_keys = stage(
        key_counts.filter(f"size > {limit}").selectExpr(
            key, f"int(ceil(size / {limit})) AS splits"
        )
    )
    count = skewed_keys.count()
    return broadcast_if_small(skewed_keys, count) if count else None


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: list[str],
    how: str,
    *,
    heavy: DataFrame | None,
    spread_by: str,
) -> DataFrame:
    """Run an inner or left join, salting the skewed keys in ``heavy``, which are values of the first ``on`` column.

    Rows with a skewed key are salted by a hash of the ``spread_by`` columns, and only the lookup rows
    for those keys are replicated. The result matches a plain join regardless of which keys are in ``heavy``.
    """
    if heavy is None:
        return rows.join(lookup, on, how)

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return df.join(heavy, on[0], "left").selectExpr(
            *df.columns, f"{salt_expr} AS salt"
        )

    salted_rows = add_salt(rows, f"pmod(hash({spread_by}), coalesce(splits, 1))")
    replicated_lookup = add_salt(
        lookup, "explode(sequence(0, coalesce(splits, 1) - 1))"
    )
    return salted_rows.join(replicated_lookup, [*on, "salt"], how).drop("salt")


def look_up(
    rows: DataFrame, lookup: DataFrame, key: str, how: str, *, uses: str, spread_by: str
) -> DataFrame:
    """Join ``rows`` to a staged, narrow ``lookup`` whose column ``uses`` holds the row count for each key.

    A small lookup is broadcast. Otherwise both sides are shuffled, with skewed keys salted.
    """
    if lookup.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup.drop(uses)), key, how)
    skewed_keys = find_skewed_keys(lookup, key, weight=uses)
    return salted_join(
        rows, lookup.drop(uses), [key], how, heavy=skewed_keys, spread_by=spread_by
    )
