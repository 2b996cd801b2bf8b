"""Referral graph analyses.

Referral chains can be any length and may contain cycles. Both analyses use pointer doubling: each
iteration replaces a user's ancestor with that ancestor's ancestor, so a chain of depth d takes about
log2(d) iterations, and no iteration produces more rows than there are users. Intermediate results
stay staged until the final result is staged, and a user is no longer updated once their root is reached.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row

from meterhouse.functions.expressions import money_sum_sql, named_columns
from meterhouse.operators import skew
from meterhouse.operators.detail import get_latest_snapshot
from meterhouse.scratch import Stager, stage, workspace

# Each user's contribution to their ancestors' totals, and the expressions that aggregate those contributions.
_USER_METRIC_EXPRS = {
    "users": "1L",
    "payers": "if(own_revenue > 0, 1L, 0L)",
    "revenue": "CAST(own_revenue AS decimal(38,6))",
}
_SUM_EXPRS = {name: f"sum({name})" for name in _USER_METRIC_EXPRS}


def get_referral_edges(snapshots: DataFrame) -> DataFrame:
    """Return each current ``user_id`` with its ``inviter_id``, which is null unless it refers to another current user."""
    users = get_latest_snapshot(snapshots.select("id", "inviter_id", "sync_date"))
    has_inviter = "(inviter_id <> 0 AND inviter_id <> id)"
    candidate_edges = users.filter(has_inviter).selectExpr(
        "id AS user_id", "inviter_id AS ancestor"
    )
    validated_edges = _join_ancestors(
        candidate_edges, users.selectExpr("id AS ancestor", "id AS inviter_id"), "left"
    )
    uninvited_users = users.filter(f"{has_inviter} IS NOT TRUE").selectExpr(
        "id", "NULL"
    )
    return stage(validated_edges.select("user_id", "inviter_id").union(uninvited_users))


def find_referral_roots(edges: DataFrame) -> DataFrame:
    """Return each user's root inviter and depth. Both are null if the chain contains a cycle."""
    with workspace(edges.sparkSession) as materialize:
        return stage(_resolve_roots(edges, materialize))


def _resolve_roots(edges: DataFrame, materialize: Stager) -> DataFrame:
    initial_df = edges.select(
        *named_columns(
            user_id="user_id",
            ancestor="coalesce(inviter_id, user_id)",
            depth="if(inviter_id IS NULL, 0L, 1L)",
            rooted="inviter_id IS NULL",
        )
    )
    resolved = initial_df.filter("rooted")
    unresolved = initial_df.filter("NOT rooted")
    unresolved_count = unresolved.count()
    prev_count = None
    # Every unresolved acyclic chain resolves at least one user per iteration, so no progress means only cycles remain.
    while unresolved_count not in (0, prev_count):
        ancestors = resolved.union(unresolved).toDF(
            "ancestor", "next_ancestor", "next_depth", "next_rooted"
        )
        updated_df = materialize(
            _join_ancestors(unresolved, ancestors, "inner", unresolved_count).select(
                "user_id",
                *named_columns(
                    ancestor="next_ancestor",
                    depth="depth + next_depth",
                    rooted="next_rooted",
                ),
            )
        )
        resolved = resolved.union(updated_df.filter("rooted"))
        unresolved = updated_df.filter("NOT rooted")
        unresolved_count, prev_count = unresolved.count(), unresolved_count
    return resolved.union(unresolved).select(
        "user_id",
        *named_columns(
            root_id="if(rooted, ancestor, NULL)",
            depth="int(if(rooted, depth, NULL))",
            is_looped="NOT rooted",
        ),
    )


def aggregate_downlines(edges: DataFrame, revenue: DataFrame) -> DataFrame:
    """Aggregate user count, payer count and revenue over each inviter's descendants at any depth.

    ``revenue`` has one row per paying user. The transitive closure of (inviter, descendant) pairs
    is never built.
    """
    with_revenue = edges.join(revenue, "user_id", "left")
    users = stage(
        with_revenue.select(
            *edges.columns, *named_columns(own_revenue=money_sum_sql("revenue"))
        )
    )
    grouped_by_inviter = users.filter("inviter_id IS NOT NULL").groupBy(
        *named_columns(user_id="inviter_id")
    )
    with workspace(edges.sparkSession) as materialize:
        subtree_totals = stage(_aggregate_subtrees(users, materialize))
    return (
        grouped_by_inviter.agg(*named_columns(direct_invitees="count(*)"))
        .join(subtree_totals, "user_id")
        .join(users, "user_id")
        .select(
            "user_id",
            "direct_invitees",
            *named_columns(
                downline_users="users - 1",
                downline_payers=f"payers - {_USER_METRIC_EXPRS['payers']}",
                downline_revenue=money_sum_sql("revenue - own_revenue"),
            ),
        )
    )


def _aggregate_subtrees(users: DataFrame, materialize: Stager) -> DataFrame:
    """Aggregate metrics over each user and all of their descendants.

    After k iterations, a user holds the totals for the first 2^k levels of their subtree and
    propagates them to the ancestor 2^k levels up, doubling the depth that ancestor covers.
    ``least_id`` is the minimum id seen along the path, which converges to an identifier for the cycle.
    """
    initial_df = users.select(
        "user_id",
        *named_columns(ancestor="inviter_id", least_id="user_id", **_USER_METRIC_EXPRS),
    )
    iteration_dfs = [initial_df]
    stats = _get_convergence_stats(initial_df)
    prev_stats = None
    while stats.climbers and stats != prev_stats:
        unresolved = iteration_dfs[-1].filter("ancestor IS NOT NULL")
        ancestors = unresolved.selectExpr(
            "user_id AS ancestor",
            "ancestor AS next_ancestor",
            "least_id AS next_least_id",
        )
        updated_df = _join_ancestors(
            unresolved, ancestors, "left", stats.climbers
        ).selectExpr(
            "user_id",
            "next_ancestor AS ancestor",
            "least(least_id, next_least_id) AS least_id",
            *_SUM_EXPRS,
        )
        propagated_totals = unresolved.selectExpr("ancestor AS user_id", *_SUM_EXPRS)
        grouped_by_user = updated_df.unionByName(
            propagated_totals, allowMissingColumns=True
        ).groupBy("user_id")
        iteration_dfs.append(
            materialize(
                grouped_by_user.agg(
                    *named_columns(
                        ancestor="max(ancestor)", least_id="min(least_id)", **_SUM_EXPRS
                    )
                )
            )
        )
        stats, prev_stats = _get_convergence_stats(iteration_dfs[-1]), stats

    partial_totals = [
        df.filter("ancestor IS NULL").select("user_id", *_SUM_EXPRS)
        for df in iteration_dfs
    ]
    if stats.climbers:
        partial_totals.append(
            _aggregate_cycle_totals(
                iteration_dfs[-1].filter("ancestor IS NOT NULL"), users, stats.climbers
            )
        )
    return (
        reduce(DataFrame.union, partial_totals)
        .groupBy("user_id")
        .agg(*named_columns(**_SUM_EXPRS))
    )


def _get_convergence_stats(df: DataFrame) -> Row:
    """Return statistics that stop changing once every ancestor is on a cycle and holds that cycle's minimum id."""
    unresolved = df.filter("ancestor IS NOT NULL")
    return unresolved.agg(
        *named_columns(
            climbers="count(*)",
            ancestors="count(DISTINCT ancestor)",
            ids="sum(CAST(least_id AS decimal(20,0)))",
        )
    ).first()


def _aggregate_cycle_totals(
    unresolved: DataFrame, users: DataFrame, row_count: int
) -> DataFrame:
    """Compute totals for users whose chain contains a cycle.

    Users who only lead into a cycle already have correct totals. Users on the cycle have counted
    others multiple times, so they get the totals of their whole connected component instead.
    """
    user_metrics = (
        unresolved.select("user_id", "ancestor")
        .join(users, "user_id")
        .select("ancestor", *named_columns(**_USER_METRIC_EXPRS))
    )
    ancestor_totals = user_metrics.groupBy(*named_columns(user_id="ancestor")).agg(
        *named_columns(**_SUM_EXPRS)
    )
    cycle_members = ancestor_totals.join(
        unresolved.selectExpr("user_id", "least_id AS ancestor"), "user_id"
    )
    component_totals = cycle_members.groupBy("ancestor").agg(
        *named_columns(**_SUM_EXPRS)
    )
    on_cycle_df = _join_ancestors(
        cycle_members.select("user_id", "ancestor"),
        component_totals,
        "inner",
        row_count,
    )
    off_cycle_df = unresolved.join(ancestor_totals, "user_id", "left_anti")
    return on_cycle_df.select("user_id", *_SUM_EXPRS).union(
        off_cycle_df.select("user_id", *_SUM_EXPRS)
    )


def _join_ancestors(
    users: DataFrame, ancestors: DataFrame, how: str, row_count: int | None = None
) -> DataFrame:
    """Join users to their ``ancestor``'s row, salting the join key because most users may share one ancestor."""
    fits_one_task = row_count is not None and row_count <= skew.ROWS_PER_TASK
    skewed_keys = None if fits_one_task else skew.find_skewed_keys(users, "ancestor")
    return skew.salted_join(
        users, ancestors, ["ancestor"], how, heavy=skewed_keys, spread_by="user_id"
    )
