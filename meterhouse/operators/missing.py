"""Find the log ids missing from the raw store and determine how to recover them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.expressions import named_columns
from meterhouse.operators.ordered import with_preceding_aggregates
from meterhouse.operators.quality import find_id_runs
from meterhouse.operators.skew import broadcast_if_small
from meterhouse.scratch import workspace


def build_recovery_plan(
    stored_logs: DataFrame, landed_logs: DataFrame, refetched_logs: DataFrame
) -> DataFrame:
    """Return each maximal run of missing ids with the same ``remedy``, between the min and max id of all inputs.

    The remedy is 'sweep' for ids in the landed pages, otherwise 'reload' for refetched ids, otherwise
    'fetch'. ``created_before`` and ``created_after`` come from the nearest stored logs with a non-null
    timestamp and bound the time range to fetch. Only the ids at run boundaries are sorted.
    """
    sources = {"stored": stored_logs, "sweep": landed_logs, "reload": refetched_logs}

    def remedy_expr(coverage_template: str) -> str:
        cases = " ".join(
            f"WHEN {coverage_template.format(name)} > 0 THEN '{name}'"
            for name in sources
        )
        return f"CASE {cases} ELSE 'fetch' END"

    with workspace(stored_logs.sparkSession) as materialize:
        timestamped = stored_logs.filter("created_at IS NOT NULL").select(
            "id", "created_at"
        )
        boundary_ids = materialize(
            _id_runs_to_deltas(timestamped, "step").selectExpr(
                "bigint(if(step > 0, at, at - 1)) AS id"
            )
        )
        boundary_times = timestamped.join(
            broadcast_if_small(boundary_ids), "id", "left_semi"
        ).selectExpr("id AS at", "created_at")
        deltas = (_id_runs_to_deltas(df, name) for name, df in sources.items())
        events = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            deltas,
            boundary_times,
        )
        event_aggs = named_columns(
            **{name: f"nvl(sum({name}), 0)" for name in sources},
            created_at="max(created_at)",
        )
        events = materialize(events.groupBy("at").agg(*event_aggs))
        forward_scan = with_preceding_aggregates(
            events,
            ["at"],
            sums={name: name for name in sources},
            maxima={"lower": _ordered_time_expr("at")},
        )

    states = forward_scan.select(
        *("at", "created_at", "lower_before"),
        *named_columns(
            remedy=remedy_expr("{0}_before + {0}"),
            changes=f"remedy <> {remedy_expr('{0}_before')}",
        ),
    )
    backward_scan = with_preceding_aggregates(
        states,
        [F.desc("at")],
        maxima={"end": "if(changes, -at, NULL)", "upper": _ordered_time_expr("-at")},
    )
    return backward_scan.filter(
        "changes AND remedy <> 'stored' AND end_before IS NOT NULL"
    ).select(
        *named_columns(
            first_id="bigint(at)",
            last_id="bigint(-end_before - 1)",
            missing_count="try_cast(-end_before - at AS bigint)",
            remedy="remedy",
            created_before="lower_before.created_at",
            created_after="upper_before.created_at",
        )
    )


def _id_runs_to_deltas(df: DataFrame, delta_column: str) -> DataFrame:
    """Emit +1 at the first id of each run and -1 after its last. ``at`` is a decimal to avoid bigint overflow."""
    deltas_expr = f"stack(2, CAST(first_id AS decimal(21,0)), 1, last_id + 1BD, -1) AS (at, {delta_column})"
    return (
        find_id_runs(df)
        .selectExpr(deltas_expr)
        .groupBy("at")
        .agg(*named_columns(**{delta_column: f"sum({delta_column})"}))
        .filter(f"{delta_column} <> 0")
    )


def _ordered_time_expr(sort_key: str) -> str:
    return f"if(created_at IS NULL, NULL, struct({sort_key} AS place, created_at))"
