"""Helpers for writing projections and aggregations as SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def named_columns(**expressions: Column | str) -> list[Column]:
    """Alias each SQL expression or column with its keyword, e.g. ``named_columns(calls="count(*)")``."""
    return [
        F.expr(f"{value} AS {name}") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]


def ratio(numerator: str, denominator: str, factor: int = 1) -> str:
    """Return SQL for the exact quotient, rounded half-up to 2 decimals, or null if the denominator is 0.

    Uses integer division in hundredths, because a floating-point quotient such as 1.005 can round the
    wrong way at a tie. The denominator is a count or a sum and must be an integer.
    """
    dividend = f"CAST({numerator} AS decimal(28,6))"
    divisor = f"CAST({denominator} AS decimal(20,0))"
    hundredths = (
        f"(abs({dividend}) * {200 * factor} + abs({divisor})) div (abs({divisor}) * 2)"
    )
    return f"if({divisor} = 0, NULL, if(({dividend} < 0) = ({divisor} < 0), 1, -1) * ({hundredths}) / 100D)"


def percent_sql(part: str, total: str) -> str:
    """Return SQL for ``part`` as a percentage of ``total``, rounded as in :func:`ratio`."""
    return ratio(part, total, factor=100)


def money_sum_sql(amount: str) -> str:
    """Return SQL that casts a monetary total to decimal, with null as 0. Decimal sums do not depend on row order."""
    return f"CAST(coalesce({amount}, 0) AS decimal(28,6))"
