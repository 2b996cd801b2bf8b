"""Table definitions: names, schemas, keys and partitioning.

The layers are ``ods`` (raw gateway records), ``dwd`` (cleaned and masked detail),
``dws`` (daily and per-user aggregates) and ``ads`` (business metrics).
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from enum import Enum, auto

# Number of hash buckets in tables that use Partitioning.BUCKET.
NUM_BUCKETS = 32


class Partitioning(Enum):
    """Partitioning strategy: by date column, by hash bucket of the first key column, or unpartitioned."""

    DAY = auto()
    BUCKET = auto()
    NONE = auto()


@dataclass(frozen=True)
class Table:
    """A table definition. ``schema`` is split on ", ", so commas inside a type must not be followed by a space.

    Tables with ``tracks_ids`` are partitioned by day, and their manifest records the ID range of each segment.
    Rows within a file are sorted by ``cluster_by`` to enable data skipping on those columns.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    date_column: str | None = None
    split: Partitioning = Partitioning.NONE
    tracks_ids: bool = False
    cluster_by: tuple[str, ...] = ()

    @property
    def partition_column(self) -> str:
        return self.date_column if self.split == Partitioning.DAY else "part"

    @property
    def partition(self) -> str:
        """SQL expression for a row's partition value."""
        bucket_expr = f"pmod(hash({self.key[0]}), {NUM_BUCKETS})"
        return {
            Partitioning.DAY: self.date_column,
            Partitioning.BUCKET: bucket_expr,
            Partitioning.NONE: "'all'",
        }[self.split]

    @property
    def partition_number(self) -> str:
        """SQL expression for a row's partition as an integer."""
        return {
            Partitioning.DAY: f"unix_date({self.date_column})",
            Partitioning.BUCKET: self.partition,
            Partitioning.NONE: "0",
        }[self.split]

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split(" ", 1) for column in self.schema.split(", "))

    @property
    def columns(self) -> list[str]:
        return list(self.types)


_LOG_CORE_FIELDS = (
    "id bigint, user_id bigint, created_at bigint, type int, content string, username string, "
    "token_name string, model_name string, quota bigint, prompt_tokens int, completion_tokens int, "
    "use_time int, is_stream boolean"
)
_PAGE_FIELDS = "fetched_at timestamp_ntz, page_no int, body string"
_SYNC_FIELDS = "sync_time timestamp_ntz, sync_date date"

# Landing data: fetched from the gateway but not yet loaded.
LOG_PAGES = Table("log_pages", f"page_id bigint, {_PAGE_FIELDS}", key=("page_id",))
USER_PAGES = Table("user_pages", f"page_id bigint, {_PAGE_FIELDS}", key=("page_id",))
CHANNEL_PAGES = Table(
    "channel_pages", f"page_id bigint, {_PAGE_FIELDS}", key=("page_id",)
)
LOOKUP_PAGES = Table(
    "lookup_pages", f"page_id bigint, endpoint string, {_PAGE_FIELDS}", key=("page_id",)
)
LOG_REFETCH = Table(
    "log_refetch",
    f"{_LOG_CORE_FIELDS}, sync_time timestamp_ntz",
    key=("id", "sync_time"),
)

# Raw layer.
ODS_LOGS = Table(
    "ods_logs",
    f"{_LOG_CORE_FIELDS}, channel bigint, channel_name string, token_id bigint, group_name string, "
    f"ip string, request_id string, other string, {_SYNC_FIELDS}",
    key=("id",),
    date_column="sync_date",
    split=Partitioning.DAY,
    tracks_ids=True,
    cluster_by=("user_id", "token_id"),
)
ODS_USERS = Table(
    "ods_users",
    "id bigint, username string, display_name string, role int, status int, email string, "
    "quota bigint, used_quota bigint, request_count int, group_name string, aff_code string, "
    f"aff_count int, inviter_id bigint, {_SYNC_FIELDS}",
    key=("id", "sync_date"),
    date_column="sync_date",
    split=Partitioning.DAY,
)
ODS_CHANNELS = Table(
    "ods_channels",
    "id bigint, name string, type int, status int, group_name string, weight int, priority int, "
    f"balance bigint, balance_updated_time bigint, models string, {_SYNC_FIELDS}",
    key=("id", "sync_date"),
    date_column="sync_date",
    split=Partitioning.DAY,
)
ODS_LOOKUPS = Table(
    "ods_lookups",
    "endpoint string, id bigint, name string, user_id bigint, sync_date date",
    key=("endpoint", "id"),
    date_column="sync_date",
)

# Detail layer.
DWD_LOGS = Table(
    "dwd_logs",
    "log_id bigint, user_id bigint, log_date date, log_datetime timestamp_ntz, log_type int, "
    "username_masked string, ip_masked string, request_id_masked string, token_id bigint, "
    "token_name string, model_name string, channel_id bigint, channel_name string, "
    "group_name string, quota bigint, prompt_tokens int, completion_tokens int, total_tokens bigint, "
    "use_time int, is_stream boolean, topup_amount decimal(18,6), billing_source string, "
    "cache_tokens bigint, cache_ratio double, model_ratio double, group_ratio double, "
    "log_hour int, log_weekday int, log_week int, log_month int, log_year int",
    key=("log_id",),
    date_column="log_date",
    split=Partitioning.DAY,
    tracks_ids=True,
)
DWD_REJECTED_LOGS = Table(
    "dwd_rejected_logs",
    "log_id bigint, user_id bigint, log_type int, created_at bigint, lacks string, sync_date date",
    key=("log_id",),
    date_column="sync_date",
)
DWD_USERS = Table(
    "dwd_users",
    "user_id bigint, username_masked string, email_masked string, display_name_masked string, "
    "role int, status int, group_name string, quota bigint, used_quota bigint, request_count int, "
    "aff_count int, inviter_id bigint, first_use_date date, last_use_date date, source_sync_date date",
    key=("user_id",),
    date_column="first_use_date",
)

# Aggregate layer.
DWS_USER_DAILY = Table(
    "dws_user_daily",
    "stat_date date, user_id bigint, call_count bigint, total_quota bigint, "
    "total_prompt_tokens bigint, total_completion_tokens bigint, total_tokens bigint, "
    "total_use_time bigint, model_count bigint, channel_count bigint",
    key=("stat_date", "user_id"),
    date_column="stat_date",
    split=Partitioning.DAY,
)
DWS_MODEL_DAILY = Table(
    "dws_model_daily",
    "stat_date date, model_name string, call_count bigint, user_count bigint, total_quota bigint, "
    "total_tokens bigint, avg_tokens_per_call double, avg_use_time double",
    key=("stat_date", "model_name"),
    date_column="stat_date",
    split=Partitioning.DAY,
)
DWS_CHANNEL_DAILY = Table(
    "dws_channel_daily",
    "stat_date date, channel_id bigint, channel_name string, call_count bigint, user_count bigint, "
    "total_quota bigint, avg_response_time double",
    key=("stat_date", "channel_id"),
    date_column="stat_date",
    split=Partitioning.DAY,
)
DWS_USER_LIFECYCLE = Table(
    "dws_user_lifecycle",
    "user_id bigint, first_use_date date, first_model string, first_channel_id bigint, "
    "last_use_date date, total_call_count bigint, total_quota bigint, "
    "total_topup_amount decimal(28,6), topup_count bigint, days_since_first int, "
    "days_since_last int, is_active_7d int, is_active_30d int, user_segment string",
    key=("user_id",),
    date_column="first_use_date",
)

# Streaming counterpart of the lifecycle table, without the columns that depend on the current date.
DWS_USER_PROFILE = Table(
    "dws_user_profile",
    "user_id bigint, first_use_date date, first_model string, first_channel_id bigint, "
    "last_use_date date, total_call_count bigint, topup_count bigint, "
    "total_topup_amount decimal(28,6), user_segment string",
    key=("user_id",),
    date_column="first_use_date",
)
DWS_USER_STATEMENT = Table(
    "dws_user_statement",
    "user_id bigint, entry_no bigint, log_id bigint, log_datetime timestamp_ntz, log_type int, "
    "token_id bigint, model_name string, ip_masked string, quota bigint, topup_amount decimal(18,6), "
    "calls_to_date bigint, quota_to_date bigint, paid_to_date decimal(28,6)",
    key=("user_id", "entry_no"),
    split=Partitioning.BUCKET,
    cluster_by=("user_id",),
)

# Intermediate aggregates, which allow every metric to be updated incrementally without rescanning old logs.
_FIRST_CALL_FIELD = "first_call struct<log_datetime:timestamp_ntz,log_id:bigint,model_name:string,channel_id:bigint>"
_SUBTOTAL_FIELDS = "calls bigint, quota bigint, prompt_tokens bigint, completion_tokens bigint, use_time bigint, timed_calls bigint"
DWS_CALL_TALLIES = Table(
    "dws_call_tallies",
    f"stat_date date, user_id bigint, model_name string, channel_id bigint, channel_name string, {_SUBTOTAL_FIELDS}",
    key=("stat_date", "user_id", "model_name", "channel_id", "channel_name"),
    date_column="stat_date",
    split=Partitioning.DAY,
)
DWS_ROUTE_TOTALS = Table(
    "dws_route_totals",
    f"stat_date date, model_name string, channel_id bigint, channel_name string, {_SUBTOTAL_FIELDS}, user_count bigint",
    key=("stat_date", "model_name", "channel_id"),
    date_column="stat_date",
)
DWS_USER_HISTORY = Table(
    "dws_user_history",
    "user_id bigint, log_count bigint, call_count bigint, topup_count bigint, topup_amount decimal(28,6), "
    f"known_quota bigint, charged_days bigint, {_FIRST_CALL_FIELD}, "
    "days array<struct<stat_date:date,called:boolean,topup_count:bigint>>",
    key=("user_id",),
)
DWS_USER_ACTIVITY = Table(
    "dws_user_activity",
    "stat_date date, user_id bigint, log_count bigint, call_count bigint, call_quota bigint, "
    f"call_tokens bigint, topup_count bigint, topup_amount decimal(28,6), last_call_date date, {_FIRST_CALL_FIELD}",
    key=("stat_date", "user_id"),
    date_column="stat_date",
    split=Partitioning.DAY,
)
DWS_DAILY_TOTALS = Table(
    "dws_daily_totals",
    "stat_date date, log_count bigint, total_calls bigint, total_quota bigint, total_tokens bigint, "
    "revenue decimal(28,6), active_users bigint, retained_7d_users bigint, payers bigint, "
    "first_payers bigint, repeat_payers bigint, signups bigint, signups_active bigint, "
    "signups_paying bigint, signups_back_on_d3 bigint, first_callers bigint, "
    "first_callers_repurchasing bigint, d0_paying_users bigint, d3_paying_users bigint, "
    "d7_paying_users bigint, d30_paying_users bigint",
    key=("stat_date",),
    date_column="stat_date",
)

# Metric layer. These tables have only a few rows per day, so they are too small to partition.
ADS_DAILY_SUMMARY = Table(
    "ads_daily_summary",
    "stat_date date, total_users bigint, active_users bigint, new_users bigint, paying_users bigint, "
    "total_calls bigint, total_quota bigint, total_tokens bigint, total_revenue decimal(28,6), "
    "new_revenue decimal(28,6), arpu double, arppu double, conversion_rate double, "
    "activation_rate double",
    key=("stat_date",),
    date_column="stat_date",
)
ADS_FUNNEL_DAILY = Table(
    "ads_funnel_daily",
    "stat_date date, registered_users bigint, active_users bigint, retained_7d_users bigint, "
    "paying_users bigint, repurchase_users bigint, new_users bigint, activated_new_users bigint, "
    "activation_rate double, retention_rate double, d3_retention_rate double, "
    "conversion_rate double, repurchase_rate double",
    key=("stat_date",),
    date_column="stat_date",
)
ADS_USER_SEGMENT_DAILY = Table(
    "ads_user_segment_daily",
    "stat_date date, segment string, user_count bigint, total_calls bigint, "
    "avg_calls_per_user double, total_quota bigint, total_revenue decimal(28,6)",
    key=("stat_date", "segment"),
    date_column="stat_date",
)
ADS_ACTIVATION_ANALYSIS = Table(
    "ads_activation_analysis",
    "stat_date date, call_range string, user_count bigint, paying_user_count bigint, "
    "conversion_rate double, avg_revenue_per_user double",
    key=("stat_date", "call_range"),
    date_column="stat_date",
)
ADS_CHANNEL_ATTRIBUTION = Table(
    "ads_channel_attribution",
    "stat_date date, first_model string, new_user_count bigint, paying_user_count bigint, "
    "total_revenue decimal(28,6), conversion_rate double, arppu double",
    key=("stat_date", "first_model"),
    date_column="stat_date",
)
ADS_NEW_USER_CONVERSION = Table(
    "ads_new_user_conversion",
    "cohort_date date, new_users bigint, d0_paying_users bigint, d3_paying_users bigint, "
    "d7_paying_users bigint, d30_paying_users bigint, d0_conversion_rate double, "
    "d3_conversion_rate double, d7_conversion_rate double, d30_conversion_rate double",
    key=("cohort_date",),
    date_column="cohort_date",
)
ADS_REPURCHASE_ANALYSIS = Table(
    "ads_repurchase_analysis",
    "stat_date date, total_paying_users bigint, single_purchase_users bigint, "
    "low_frequency_users bigint, mid_frequency_users bigint, high_frequency_users bigint, "
    "single_purchase_rate double, low_frequency_rate double, mid_frequency_rate double, "
    "high_frequency_rate double, overall_repurchase_rate double",
    key=("stat_date",),
    date_column="stat_date",
)

# Sync metadata.
SYNC_LOADS = Table(
    "sync_loads",
    "table_name string, sync_date date, records bigint, sync_time timestamp_ntz, max_created_at bigint",
    key=("table_name", "sync_date"),
    date_column="sync_date",
)
SYNC_RECORDS = Table(
    "sync_records",
    "table_name string, last_sync_time timestamp_ntz, last_max_created_at bigint, "
    "total_records bigint, last_sync_date date",
    key=("table_name",),
    date_column="last_sync_date",
)
SYNC_PROGRESS = Table(
    "sync_progress",
    "type int, type_name string, log_count bigint, min_id bigint, max_id bigint, "
    "min_created_at bigint, max_created_at bigint, last_sync_time timestamp_ntz",
    key=("type",),
)
SYNC_NIGHTS = Table(
    "sync_nights",
    "run_date date, pages_read bigint, mark bigint, logs_added bigint, items_skipped bigint, "
    "users_loaded bigint, channels_loaded bigint, changed_users bigint, total_users bigint, total_calls bigint, "
    "total_revenue decimal(28,6), active_7d_users bigint, summary_user_days bigint, finished_at timestamp",
    key=("run_date", "finished_at"),
    date_column="run_date",
)
_THROUGHPUT_FIELDS = (
    "rows_added bigint, stored_logs bigint, run_seen bigint, source_total bigint, "
    "rows_per_second double, progress_pct double, eta_seconds double"
)
SYNC_CHECKS = Table(
    "sync_checks",
    f"run_start timestamp_ntz, check_time timestamp_ntz, {_THROUGHPUT_FIELDS}, last_fetch timestamp_ntz",
    key=("run_start", "check_time"),
)
SYNC_BATCHES = Table(
    "sync_batches",
    f"finished_at timestamp, seconds double, run_start timestamp_ntz, {_THROUGHPUT_FIELDS}",
    key=("finished_at",),
)

# Log IDs seen at each fetch time, for progress tracking. A null ID represents a page or item with no ID.
SYNC_SIGHTINGS = Table(
    "sync_sightings",
    f"id bigint, source_total bigint, {_SYNC_FIELDS}",
    key=("id", "sync_time", "source_total"),
    date_column="sync_date",
    split=Partitioning.DAY,
    tracks_ids=True,
)

# Streaming aggregates maintained outside Spark's state store.
STREAMED_MODELS = Table(
    "streamed_models",
    f"stat_date date, model_name string, {_SUBTOTAL_FIELDS}, user_count bigint",
    key=("stat_date", "model_name"),
    date_column="stat_date",
)
STREAMED_DAYS = Table(
    "streamed_days",
    "stat_date date, log_count bigint, total_calls bigint, total_quota bigint, total_tokens bigint, "
    "revenue decimal(28,6), active_users bigint, payers bigint, signups bigint, first_callers bigint",
    key=("stat_date",),
)
STREAMED_FIRST_CALLS = Table(
    "streamed_first_calls", "user_id bigint, stat_date date", key=("user_id",)
)

RAW_LAYER = (ODS_LOGS, ODS_USERS, ODS_CHANNELS)

# Landing files and pages already processed by the batch jobs, tracked per page table.
CONSUMED_FILES = {
    page_table: Table(
        f"consumed_files_of_{page_table.name}",
        "path string, size bigint, modified timestamp",
        key=("path",),
    )
    for page_table in (LOG_PAGES, USER_PAGES, CHANNEL_PAGES, LOOKUP_PAGES)
}
CONSUMED_PAGES = {
    page_table: Table(
        f"consumed_{page_table.name}",
        "page_id bigint, fetched_at timestamp_ntz, fetch_date date",
        key=("page_id", "fetched_at", "fetch_date"),
        date_column="fetch_date",
        split=Partitioning.DAY,
    )
    for page_table in CONSUMED_FILES
}

# Lineage for each raw table: the fetch each row came from, used to resolve out-of-order arrivals.
_FETCH_FIELDS = "id bigint, fetch_order struct<fetched_at:timestamp_ntz,page_id:bigint,position:int>, sync_date date"
FETCH_TABLES = {
    raw_table: replace(
        raw_table, name=f"fetches_of_{raw_table.name}", schema=schema, cluster_by=()
    )
    for raw_table, schema in {
        **dict.fromkeys(RAW_LAYER, _FETCH_FIELDS),
        ODS_LOOKUPS: f"endpoint string, {_FETCH_FIELDS}",
    }.items()
}

DETAIL_LAYER = (DWD_LOGS, DWD_USERS)
AGGREGATE_LAYER = (
    DWS_USER_DAILY,
    DWS_MODEL_DAILY,
    DWS_CHANNEL_DAILY,
    DWS_USER_LIFECYCLE,
)
METRIC_LAYER = (
    ADS_DAILY_SUMMARY,
    ADS_FUNNEL_DAILY,
    ADS_USER_SEGMENT_DAILY,
    ADS_ACTIVATION_ANALYSIS,
    ADS_CHANNEL_ATTRIBUTION,
    ADS_NEW_USER_CONVERSION,
    ADS_REPURCHASE_ANALYSIS,
)
ALL_LAYERS = RAW_LAYER + DETAIL_LAYER + AGGREGATE_LAYER + METRIC_LAYER
STORED_TABLES = (
    *ALL_LAYERS,
    *(ODS_LOOKUPS, DWD_REJECTED_LOGS, DWS_USER_PROFILE, DWS_USER_STATEMENT),
    *(
        DWS_CALL_TALLIES,
        DWS_ROUTE_TOTALS,
        DWS_USER_ACTIVITY,
        DWS_USER_HISTORY,
        DWS_DAILY_TOTALS,
    ),
    *(
        SYNC_LOADS,
        SYNC_RECORDS,
        SYNC_PROGRESS,
        SYNC_NIGHTS,
        SYNC_CHECKS,
        SYNC_BATCHES,
        SYNC_SIGHTINGS,
    ),
    *(STREAMED_MODELS, STREAMED_DAYS, STREAMED_FIRST_CALLS),
    *(*CONSUMED_FILES.values(), *CONSUMED_PAGES.values(), *FETCH_TABLES.values()),
)
