"""Raw log extraction with the optional filters supported by the gateway's log search."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXTRACT_COLUMNS = (
    "id",
    "user_id",
    "token_id",
    "created_at",
    "type",
    "model_name",
    "quota",
)


@dataclass(frozen=True)
class LogFilter:
    """Log search criteria. As in the gateway, a filter that is unset, 0 or '' is ignored. Time bounds are inclusive."""

    start_time: int | None = None
    end_time: int | None = None
    user_id: int | None = None
    token_id: int | None = None
    model_name: str | None = None
    type: int | None = None

    def condition(self) -> Column:
        comparisons = [
            ("created_at", operator.ge, self.start_time),
            ("created_at", operator.le, self.end_time),
            ("user_id", operator.eq, self.user_id),
            ("token_id", operator.eq, self.token_id),
            ("model_name", operator.eq, self.model_name),
            ("type", operator.eq, self.type),
        ]
        predicates = (
            compare(F.col(column), value)
            for column, compare, value in comparisons
            if value
        )
        return reduce(operator.and_, predicates, F.lit(True))


def extract_logs(raw_logs: DataFrame, requests: Mapping[str, LogFilter]) -> DataFrame:
    """Apply several named filters in a single scan, returning one row per request and matching log."""
    conditions = {name: request.condition() for name, request in requests.items()}
    matching_logs = raw_logs.filter(
        reduce(operator.or_, conditions.values(), F.lit(False))
    )
    request_names = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    distinct_logs = matching_logs.select(*EXTRACT_COLUMNS).distinct()
    return distinct_logs.select(F.explode(request_names).alias("request"), "*").filter(
        "request IS NOT NULL"
    )


def build_latest_token_filter(raw_logs: DataFrame) -> LogFilter | None:
    """Build a filter on the user and token of the latest log that has both, or return None if there is no such log."""
    token_logs = raw_logs.filter("user_id > 0 AND token_id > 0").select(
        "id", "user_id", "token_id"
    )
    latest_log = token_logs.orderBy(F.desc("id")).first()
    return (
        LogFilter(user_id=latest_log.user_id, token_id=latest_log.token_id)
        if latest_log
        else None
    )
