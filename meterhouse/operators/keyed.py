"""Deduplicate, count and filter rows by key.

All aggregations here run map-side before the shuffle, so a heavily skewed key costs one row
per task instead of overloading a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.expressions import named_columns

# The hash filter has 2^25 bits, so its bitmap is at most 524,288 rows of two longs.
_HASH_FILTER_BITS = 25


def first_per_key(rows: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the smallest value in the ``order_by`` column for each key."""
    return _select_one_per_key(rows, key, f"min_by({{row}}, {order_by})")


def last_per_key(rows: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the largest value in the ``order_by`` column for each key."""
    return _select_one_per_key(rows, key, f"max_by({{row}}, {order_by})")


def drop_exact_duplicates(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate identical rows by key. On wide rows this takes a third less time than ``dropDuplicates``."""
    return _select_one_per_key(rows, key, "first({row})")


def _select_one_per_key(
    rows: DataFrame, key: Sequence[str], agg_template: str
) -> DataFrame:
    columns = rows.columns
    row_struct = f"struct({', '.join(name for name in columns if name not in key)})"
    selected = rows.groupBy(*key).agg(
        *named_columns(chosen=agg_template.format(row=row_struct))
    )
    return selected.selectExpr(
        *(name if name in key else f"chosen.{name}" for name in columns)
    )


def build_id_bitmaps(
    rows: DataFrame, by: Sequence[str] = (), **measures: str
) -> DataFrame:
    """Pack each group's ids into bitmaps: ``word`` = id div 64, and ``bits`` has one bit set per id present.

    Duplicate ids set the same bit, and roughly sorted ids are compressed up to 64-fold
    before the shuffle.
    """
    bits = "bit_or(shiftleft(1L, CAST(id & 63 AS int)))"
    return rows.groupBy(*by, *named_columns(word="shiftright(id, 6)")).agg(
        *named_columns(bits=bits, **measures)
    )


def build_id_blocks(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Like :func:`build_id_bitmaps` with fewer rows, for broadcasting: ``block`` = id div 1,024, with 16 ``words`` each."""
    words = (
        f"bit_or(if((shiftright(id, 6) & 15) = {i}, shiftleft(1L, int(id & 63)), 0L))"
        for i in range(16)
    )
    return rows.groupBy(*by, *named_columns(block="shiftright(id, 10)")).agg(
        *named_columns(words=f"array({', '.join(words)})")
    )


def join_id_blocks(
    rows: DataFrame, blocks: DataFrame, id_column: str, how: str
) -> DataFrame:
    """Semi or anti join on whether ``id_column`` is set in :func:`build_id_blocks` output, matching any group columns."""
    word = f"known_words[int(shiftright({id_column}, 6) & 15)]"
    conditions = [
        f"shiftright({id_column}, 10) = known_block",
        f"getbit({word}, int({id_column} & 63)) = 1",
    ]
    conditions += [
        f"{name} = known_{name}" for name in blocks.drop("block", "words").columns
    ]
    return rows.join(
        blocks.toDF(*(f"known_{name}" for name in blocks.columns)),
        F.expr(" AND ".join(conditions)),
        how,
    )


def prefilter_by_keys(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows that match ``keys``, plus some false positives, without shuffling ``rows``.

    The key hashes are broadcast as a fixed-size bitmap (a single-hash Bloom filter), regardless of key count.
    The false positive rate is about 3% per million keys. ``keys`` should already be staged.
    """
    bit_index = (
        f"shiftrightunsigned(xxhash64({', '.join(on)}), {64 - _HASH_FILTER_BITS})"
    )
    hash_filter = F.broadcast(
        build_id_bitmaps(keys.selectExpr(f"{bit_index} AS id")).toDF(
            "sieve_word", "sieve_bits"
        )
    )
    is_set = f"shiftright({bit_index}, 6) = sieve_word AND getbit(sieve_bits, int({bit_index} & 63)) = 1"
    return rows.join(hash_filter, F.expr(is_set), "left_semi")


def filter_by_keys(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return exactly the rows that match ``keys``. Only rows that pass :func:`prefilter_by_keys` reach the join."""
    return prefilter_by_keys(rows, keys, on).join(
        keys.select(*on), list(on), "left_semi"
    )


def count_distinct_ids(
    rows: DataFrame, by: Sequence[str] = (), **min_max_exprs: str
) -> DataFrame:
    """Return the exact number of distinct ids per group as ``id_count``.

    ``min_max_exprs`` adds aggregates of the form ``min(...)`` or ``max(...)``, which are unaffected by duplicates.
    """
    bitmaps = build_id_bitmaps(rows, by, **min_max_exprs)
    return bitmaps.groupBy(*by).agg(
        *named_columns(
            id_count="coalesce(sum(bit_count(bits)), 0)",
            **build_min_max_merge_exprs(min_max_exprs),
        )
    )


def build_min_max_merge_exprs(min_max_exprs: Mapping[str, str]) -> dict[str, str]:
    """Build the expressions that merge partial results of ``min(...)`` and ``max(...)`` aggregates."""
    return {
        name: f"{expr.partition('(')[0]}({name})"
        for name, expr in min_max_exprs.items()
    }


def build_id_range_predicate(incoming: DataFrame, column: str) -> Column:
    """Build a range predicate on the incoming ids, with literal bounds so that a scan can skip most files."""
    min_id, max_id = incoming.selectExpr(f"min({column})", f"max({column})").first()
    return F.lit(False) if min_id is None else F.col(column).between(min_id, max_id)


def filter_to_id_range(
    stored: DataFrame, incoming: DataFrame, column: str
) -> DataFrame:
    """Return the stored rows that fall within the range of the incoming ids."""
    return stored.filter(build_id_range_predicate(incoming, column))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def merge_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    """Merge single-row DataFrames with different columns into one row."""
    rows = union_by_name(*single_row_dfs)
    return rows.selectExpr(*(f"max({name}) AS {name}" for name in rows.columns))
