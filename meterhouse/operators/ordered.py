"""Distributed running aggregates and row numbers for data too large to sort in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.expressions import named_columns
from meterhouse.scratch import stage


def with_preceding_aggregates(
    df: DataFrame,
    order_by: Sequence[Column | str],
    *,
    within: Sequence[str] = (),
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add aggregates over all rows that precede each row in ``order_by``, which must be a unique ordering.

    ``sums`` and ``maxima`` map a name to a SQL expression. Each adds the column ``<name>_before``,
    which on the first row is 0 for sums and null for maxima. Each sum also adds ``<name>_total``.
    ``within`` lists non-null grouping columns; each group is aggregated independently.

    The rows are range-partitioned evenly and each partition is sorted independently. Only one
    subtotal per partition passes through the window that spans all partitions.
    """
    sums, maxima = sums or {}, maxima or {}
    partitioned = df.repartitionByRange(*within, *order_by).withColumn(
        "range_no", F.spark_partition_id()
    )
    # Range boundaries are sampled, so stage the result to keep them stable across both uses below.
    partitioned = stage(partitioned)
    range_keys = [*within, "range_no"]

    subtotals = partitioned.groupBy(*range_keys).agg(
        *named_columns(
            **{f"{name}_part": f"sum({expr})" for name, expr in sums.items()}
        ),
        *named_columns(
            **{f"{name}_part": f"max({expr})" for name, expr in maxima.items()}
        ),
    )
    all_ranges_window = Window.partitionBy(*within)
    preceding_ranges_window = all_ranges_window.orderBy("range_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_offsets = subtotals.select(
        *range_keys,
        *(
            F.sum(f"{name}_part").over(all_ranges_window).alias(f"{name}_total")
            for name in sums
        ),
        *(
            F.sum(f"{name}_part").over(preceding_ranges_window).alias(f"{name}_carry")
            for name in sums
        ),
        *(
            F.max(f"{name}_part").over(preceding_ranges_window).alias(f"{name}_carry")
            for name in maxima
        ),
    )

    preceding_rows_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_aggs = {
        f"{name}_before": F.zeroifnull(f"{name}_carry")
        + F.zeroifnull(F.sum(F.expr(expr)).over(preceding_rows_window))
        for name, expr in sums.items()
    } | {
        f"{name}_before": F.greatest(
            f"{name}_carry", F.max(F.expr(expr)).over(preceding_rows_window)
        )
        for name, expr in maxima.items()
    }
    return partitioned.join(range_offsets, range_keys).select(
        *df.columns,
        *named_columns(**preceding_aggs),
        *(f"{name}_total" for name in sums),
    )


def with_row_number(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Prepend a ``position`` column with the 1-based row number in ``order_by`` order."""
    with_counts = with_preceding_aggregates(df, order_by, sums={"rows": "1"})
    return with_counts.selectExpr(
        "CAST(rows_before + 1 AS int) AS position", *df.columns
    )
