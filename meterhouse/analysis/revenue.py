"""Revenue, payer conversion and billing analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.expressions import money_sum_sql, named_columns, percent_sql
from meterhouse.functions.text import clean_model_name
from meterhouse.operators.detail import IS_CONVERTIBLE, select_raw_calls
from meterhouse.operators.ordered import with_preceding_aggregates
from meterhouse.operators.skew import find_skewed_keys, salted_join
from meterhouse.scratch import stage
from meterhouse.vocabulary import CALL, TOPUP


def lifetime_revenue(logs: DataFrame) -> DataFrame:
    """Return the total ``revenue`` for each user with at least one top-up."""
    return (
        logs.filter(f"log_type = {TOPUP}")
        .groupBy("user_id")
        .agg(*named_columns(revenue=money_sum_sql("sum(topup_amount)")))
    )


def revenue_concentration(logs: DataFrame) -> DataFrame:
    """Rank payers by revenue and compute the cumulative share of payers and revenue at each rank."""
    payers = lifetime_revenue(logs).filter("revenue > 0")
    ranked = with_preceding_aggregates(
        payers,
        [F.desc("revenue"), "user_id"],
        sums={"payers": "1", "revenue": "revenue"},
    )
    return ranked.select(
        *named_columns(
            user_id="user_id",
            revenue_rank="payers_before + 1",
            revenue="revenue",
            cumulative_revenue=money_sum_sql("revenue_before + revenue"),
            user_share="(payers_before + 1) / payers_total",
            revenue_share="double(revenue_before + revenue) / double(revenue_total)",
        )
    )


def calls_before_first_topup(raw_logs: DataFrame) -> DataFrame:
    """Summarize each payer's usage before their first top-up.

    Lifetime call counts would overstate the conversion threshold, since they include calls made after paying.
    """
    first_events = (
        raw_logs.filter(f"{IS_CONVERTIBLE} AND type IN ({TOPUP}, {CALL})")
        .groupBy("user_id")
        .agg(
            *named_columns(
                first_topup=f"min(struct(created_at, id)) FILTER (WHERE type = {TOPUP})",
                first_call_at=f"min(created_at) FILTER (WHERE type = {CALL})",
                logs="count(*)",
            )
        )
    )
    payers = stage(first_events.filter("first_topup IS NOT NULL"))
    calls = salted_join(
        select_raw_calls(raw_logs, "created_at", "model_name", "quota"),
        payers.select("user_id", "first_topup"),
        ["user_id"],
        "inner",
        heavy=find_skewed_keys(payers, "user_id", weight="logs"),
        spread_by="id",
    )
    pre_topup_usage = (
        calls.filter("struct(created_at, id) < first_topup")
        .groupBy("user_id")
        .agg(
            *named_columns(
                calls="count(*)",
                quota="sum(quota)",
                models="count(DISTINCT model_name)",
            )
        )
    )
    return payers.join(pre_topup_usage, "user_id", "left").select(
        *named_columns(
            user_id="user_id",
            first_topup_id="first_topup.id",
            calls_before="coalesce(calls, 0)",
            quota_before="coalesce(quota, 0)",
            models_before="coalesce(models, 0)",
            seconds_to_topup="first_topup.created_at - first_call_at",
        )
    )


def cache_billing(logs: DataFrame) -> DataFrame:
    """Aggregate monthly charges and the share of prompt tokens served from cache, per model and billing source."""
    group_keys = named_columns(
        clean_name=clean_model_name("model_name"),
        billing_source="coalesce(billing_source, '')",
    )
    cache_tokens_expr = "coalesce(sum(cache_tokens), 0)"
    prompt_tokens_expr = "sum(prompt_tokens)"
    return (
        logs.filter(f"log_type = {CALL}")
        .groupBy("log_year", "log_month", *group_keys)
        .agg(
            *named_columns(
                call_count="count(*)",
                cached_calls="count_if(cache_tokens > 0)",
                total_quota="coalesce(sum(quota), 0)",
                total_prompt_tokens=prompt_tokens_expr,
                total_cache_tokens=cache_tokens_expr,
                cache_rate=percent_sql(cache_tokens_expr, prompt_tokens_expr),
            )
        )
    )
