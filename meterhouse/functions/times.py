"""Convert between epoch seconds and business dates or local times, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterhouse.functions.expressions import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
LOCAL_TIME_FORMAT = "%Y-%m-%d %H:%M:%S"

# Range of epoch seconds that fits in a timestamp in any time zone: about 292,000 years before and after 1970.
MAX_EPOCH_SECOND = (2**63 - 1) // 1_000_000 - SECONDS_PER_DAY
MIN_EPOCH_SECOND = -MAX_EPOCH_SECOND


def _local_seconds(epoch: ColumnOrName, zone: str) -> Column:
    epoch = as_column(epoch)
    utc_timestamp = F.timestamp_seconds(
        F.when(epoch.between(MIN_EPOCH_SECOND, MAX_EPOCH_SECOND), epoch)
    )
    # Avoid convert_timezone, which resolves the time zone for every row and is eight times slower.
    return F.unix_seconds(F.from_utc_timestamp(utc_timestamp, zone))


def local_date(epoch: ColumnOrName, zone: str) -> Column:
    """Convert epoch seconds to a date in ``zone``, or null if the value is outside the timestamp range."""
    return F.date_from_unix_date(
        F.floor(_local_seconds(epoch, zone) / SECONDS_PER_DAY).cast("int")
    )


def local_datetime(epoch: ColumnOrName, zone: str) -> Column:
    """Convert epoch seconds to the local time in ``zone``, as a TIMESTAMP_NTZ."""
    return F.expr(EPOCH) + _local_seconds(epoch, zone).cast("interval second")


def time_dimensions(epoch: ColumnOrName, zone: str) -> dict[str, Column]:
    """Derive the local date, datetime, hour, weekday (Monday is 0), ISO week, month and calendar year."""
    log_date = local_date(epoch, zone)
    log_datetime = local_datetime(epoch, zone)
    return {
        "log_date": log_date,
        "log_datetime": log_datetime,
        "log_hour": F.hour(log_datetime),
        "log_weekday": F.weekday(log_date),
        "log_week": F.weekofyear(log_date),
        "log_month": F.month(log_date),
        "log_year": F.year(log_date),
    }


def seconds_since_1970(moment: str) -> str:
    """Return SQL for a TIMESTAMP_NTZ's exact seconds since 1970. ``timestampdiff`` would use the session time zone."""
    return f"CAST({moment} - {EPOCH} AS decimal(19,6))"


def to_epoch_seconds(local_time: str, zone: str) -> int:
    """Convert a local time string such as ``2025-02-18 15:00:00`` to epoch seconds."""
    try:
        parsed = datetime.strptime(local_time, LOCAL_TIME_FORMAT)
    except (TypeError, ValueError):
        raise ValueError(
            f"expected a time as YYYY-MM-DD HH:MM:SS, got {local_time!r}"
        ) from None
    return int(parsed.replace(tzinfo=ZoneInfo(zone)).timestamp())


def day_bounds(day: date, zone: str) -> tuple[int, int]:
    """Return the first and last epoch second of a local day, for predicate pushdown to the raw scan."""
    start, next_start = (
        to_epoch_seconds(f"{d} 00:00:00", zone) for d in (day, day + timedelta(days=1))
    )
    return start, next_start - 1


def today_in(zone: str) -> date:
    return datetime.now(ZoneInfo(zone)).date()
