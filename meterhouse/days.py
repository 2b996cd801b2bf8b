"""Date ranges and date sets that select what a job reads or overwrites.

Spark supports dates far beyond Python's maximum year of 9999, and a millisecond timestamp read as seconds
produces one. Dates that come from the data are therefore handled as epoch days (days since 1970-01-01).
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DAYS_IN_400_YEARS = 146_097


def day_number(day: date | int | str) -> int:
    """The number of a date, or of one as Spark writes it, such as ``2025-02-20`` or ``+57107-10-20``."""
    if isinstance(day, str):
        year, month, day_of_month = map(int, day.rsplit("-", 2))
        cycles, year = divmod(year - 1, 400)
        return (
            day_number(date(year + 1, month, day_of_month))
            + cycles * _DAYS_IN_400_YEARS
        )
    return day if isinstance(day, int) else (day - date(1970, 1, 1)).days


@dataclass(frozen=True)
class Days:
    """An inclusive date range with optional bounds, or an explicit set of epoch days."""

    start: date | None = None
    end: date | None = None
    listed: frozenset[int] | None = None

    def __post_init__(self) -> None:
        if self.start and self.end and self.start > self.end:
            raise ValueError(
                f"the range starts on {self.start}, after its end on {self.end}"
            )

    @classmethod
    def of(cls, days: Iterable[date | int]) -> Days:
        return cls(listed=frozenset(map(day_number, days)))

    def __contains__(self, day: date | int) -> bool:
        day = day_number(day)
        in_range = day_number(self.start or day) <= day <= day_number(self.end or day)
        return in_range and (self.listed is None or day in self.listed)

    def cover(self, column: str) -> Column:
        """Build a predicate on a date column, using only constants so that Spark can prune partitions."""
        conditions = ["true"]
        if self.start:
            conditions.append(f"{column} >= DATE '{self.start}'")
        if self.end:
            conditions.append(f"{column} <= DATE '{self.end}'")
        if self.listed is not None:
            dates = ", ".join(
                f"date_from_unix_date({day})" for day in sorted(self.listed)
            )
            conditions.append(f"{column} IN ({dates})" if dates else "false")
        return F.expr(" AND ".join(conditions))

    def cover_seconds(self, column: str) -> Column:
        """Build a range predicate on epoch seconds, with constant bounds padded by a day to cover any time zone."""
        start_days = [day_number(self.start)] if self.start else self.listed
        end_days = [day_number(self.end)] if self.end else self.listed
        conditions = ["true"]
        if start_days:
            conditions.append(f"{column} >= {(min(start_days) - 1) * 86_400}")
        if end_days:
            conditions.append(f"{column} < {(max(end_days) + 2) * 86_400}")
        return F.expr(" AND ".join(conditions))


ALL_DAYS = Days()


def get_lookback_days(end_date: date, num_days: int) -> set[int]:
    """Return ``end_date`` and the ``num_days`` days before it, as epoch days."""
    return {day_number(end_date) - offset for offset in range(num_days + 1)}


def collect_distinct_days(df: DataFrame, column: str) -> set[int]:
    """Collect the distinct epoch days of a date column. Dates have low cardinality, so the result is small."""
    return {
        row[0]
        for row in df.selectExpr(f"unix_date({column}) AS day")
        .dropna()
        .distinct()
        .collect()
    }
