"""Parsing of the gateway's paginated JSON responses into rows.

A page may be an HTML error, truncated, rejected or empty; none of these fails the job. Pages overlap
and are fetched repeatedly, so every item carries a ``fetch_order`` used for deduplication.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse import tables
from meterhouse.functions.expressions import named_columns
from meterhouse.functions.json_fields import (
    STRICT_JSON_OPTIONS,
    with_parsed_json,
    unescape_surrogate_pairs,
)
from meterhouse.operators.keyed import first_per_key, last_per_key
from meterhouse.session import estimate_size_bytes
from meterhouse.tables import Table

# Items are read as strings and parsed individually, so one malformed item cannot corrupt the rest of the page.
ENVELOPE_SCHEMA = "error boolean, status_code int, data struct<total: bigint, items: array<{item}>>, logs array<{item}>"
BARE_ENVELOPE_SCHEMA = "data array<{item}>"

# Matches a string array element whose content could be mistaken for a JSON object.
_QUOTED_OBJECT_PATTERN = r'[\[,]\s*"\s*[{\\]'

# Columns whose field name differs in the gateway's responses.
COLUMN_TO_JSON_FIELD = {"group_name": "group"}

# Inputs above this size are parsed without a shuffle, unless partition skew would leave cores idle.
SMALL_INPUT_BYTES = 128 * 2**20

# Partitions with at most this many pages parse too quickly to justify a shuffle.
SMALL_PAGE_COUNT = 100


@dataclass(frozen=True)
class ItemSpec:
    """Mapping from the items of one endpoint to the columns of a raw table.

    A missing field defaults to '' or 0, unless it is listed in ``null_if_absent``. A field that is null
    or has the wrong type becomes null. If ``keeps_text`` is set, each item's JSON is also returned as
    ``text``, so that :func:`with_fields` can parse the remaining fields after the items are filtered.
    """

    table: Table
    null_if_absent: tuple[str, ...]
    kept_as_json: tuple[str, ...] = ()
    bare_lists: bool = False
    only: tuple[str, ...] | None = None
    keeps_text: bool = False

    @property
    def fields(self) -> dict[str, str]:
        """The columns parsed from the item itself, mapped to their data types."""
        page_columns = ("endpoint", "sync_time", "sync_date")
        item_columns = self.only or [
            name for name in self.table.columns if name not in page_columns
        ]
        return {name: self.table.types[name] for name in item_columns}


LOG_ITEM_SPEC = ItemSpec(
    tables.ODS_LOGS, ("id", "user_id", "created_at", "type"), bare_lists=True
)
LOG_TIMESTAMP_SPEC = replace(LOG_ITEM_SPEC, only=("id", "created_at"))
LOG_TEXT_SPEC = replace(LOG_ITEM_SPEC, only=("id",), keeps_text=True)
USER_ITEM_SPEC = ItemSpec(tables.ODS_USERS, ("id", "role", "status", "inviter_id"))
CHANNEL_ITEM_SPEC = ItemSpec(
    tables.ODS_CHANNELS, ("id", "type", "status"), kept_as_json=("models",)
)
LOOKUP_ITEM_SPEC = ItemSpec(tables.ODS_LOOKUPS, ("id", "user_id"))


def open_pages(pages: DataFrame, shape: ItemSpec) -> DataFrame:
    """Parse each page's body into ``status``, ``status_code``, ``source_total`` and ``items``, and drop the body.

    The status is one of malformed, error, empty or ok.
    """
    is_valid = F.expr("answer IS NOT NULL AND answer.error IS NOT TRUE")
    items = F.transform(
        _extract_item_json(shape), lambda text: _parse_item(text, shape)
    )
    parsed_pages = with_parsed_json(
        _repartition_for_parsing(pages),
        "answer",
        "body",
        ENVELOPE_SCHEMA.format(item="string"),
    )
    parsed_pages = parsed_pages.withColumn("items", F.when(is_valid, items))
    return parsed_pages.select(
        *pages.drop("body").columns,
        "items",
        *named_columns(
            status="CASE WHEN answer IS NULL THEN 'malformed' WHEN answer.error THEN 'error' "
            "WHEN size(items) > 0 THEN 'ok' ELSE 'empty' END",
            status_code="if(answer.error, answer.status_code, NULL)",
            source_total="if(answer.error, NULL, answer.data.total)",
        ),
    )


def parse_page_items(
    pages: DataFrame, shape: ItemSpec, *page_columns: str
) -> DataFrame:
    """Return one typed row per item, with its ``fetch_order``, page status and any extra ``page_columns``.

    No rows are dropped: an item without an id has a null ``id``, and a page without items
    produces one placeholder row with a null ``id``.
    """
    parsed_pages = open_pages(pages, shape)
    items = parsed_pages.select(
        "*", F.posexplode_outer("items").alias("position", "item")
    )
    return items.select(
        *(name for name in pages.columns if name in shape.table.columns),
        *page_columns,
        *(["item.text"] if shape.keeps_text else []),
        *named_columns(
            **{
                name: _extract_field_value(name, kind, shape)
                for name, kind in shape.fields.items()
            }
        ),
        *named_columns(
            sync_time="fetched_at",
            sync_date="CAST(fetched_at AS date)",
            fetch_order="struct(fetched_at, page_id, position)",
            page_status="status",
        ),
    )


def with_fields(items: DataFrame, shape: ItemSpec) -> DataFrame:
    """Parse each item's ``text`` into the fields of ``shape`` that are not yet present, and drop ``text``."""
    existing_columns = items.drop("text").columns
    missing_fields = {
        name: _extract_field_value(name, kind, shape)
        for name, kind in shape.fields.items()
        if name not in existing_columns
    }
    return items.withColumn("item", _parse_item(F.col("text"), shape)).select(
        *existing_columns, *named_columns(**missing_fields)
    )


def deduplicate_keep_first(items: DataFrame, shape: ItemSpec) -> DataFrame:
    """Keep the earliest fetch of each item with a non-null id. Used for logs, which are immutable facts."""
    return first_per_key(_filter_items_with_id(items), shape.table.key, "fetch_order")


def deduplicate_keep_last(items: DataFrame, shape: ItemSpec) -> DataFrame:
    """Keep the latest fetch of each item with a non-null id. Used for lists, which describe current state."""
    return last_per_key(_filter_items_with_id(items), shape.table.key, "fetch_order")


def audit_log_pages(pages: DataFrame) -> DataFrame:
    """Return one audit row per log page, with its status, item counts, id range and time range."""
    parsed_pages = open_pages(pages, LOG_TIMESTAMP_SPEC).selectExpr(
        "*", "filter(items.value, item -> item.id IS NOT NULL) AS stamps"
    )
    return parsed_pages.select(
        "page_id",
        "status",
        "status_code",
        "source_total",
        *named_columns(
            item_count="coalesce(array_size(items), 0L)",
            rejected_count="coalesce(array_size(items) - array_size(stamps), 0L)",
            min_id="array_min(stamps.id)",
            max_id="array_max(stamps.id)",
            min_created_at="array_min(stamps.created_at)",
            max_created_at="array_max(stamps.created_at)",
        ),
    )


def _repartition_for_parsing(pages: DataFrame) -> DataFrame:
    """Repartition small or skewed inputs across all cores.

    Parsing is slow, and a nightly load can be a single small file or a few splits of a large one.
    """
    parallelism = pages.sparkSession.sparkContext.defaultParallelism
    if estimate_size_bytes(pages) > SMALL_INPUT_BYTES:
        partition_sizes = pages.groupBy(F.spark_partition_id()).agg(
            *named_columns(size="count(*)")
        )
        max_partition_size, total_pages = partition_sizes.selectExpr(
            "nvl(max(size), 0)", "nvl(sum(size), 0)"
        ).first()
        if max_partition_size <= max(1.5 * total_pages / parallelism, SMALL_PAGE_COUNT):
            return pages
    return pages.repartition(parallelism, "page_id")


def _extract_item_array(response: Column, item: str, shape: ItemSpec) -> Column:
    """Extract a response's item array, with element type ``item``, from whichever envelope format contains it."""
    if not shape.bare_lists:
        return response["data"]["items"]
    bare_items = F.from_json(
        "body", BARE_ENVELOPE_SCHEMA.format(item=item), STRICT_JSON_OPTIONS
    )["data"]
    return F.coalesce(
        response["data"]["items"],
        F.when(F.size(bare_items) > 0, bare_items),
        response["logs"],
    )


def _extract_item_json(shape: ItemSpec) -> Column:
    """Extract each item's JSON text, or null for string items, which lose their quotes when read as text.

    Only the rare pages where a string could be mistaken for an object are parsed again to check item types.
    """
    variant_response = F.from_json(
        "body", ENVELOPE_SCHEMA.format(item="variant"), STRICT_JSON_OPTIONS
    )
    variant_items = F.when(
        F.col("body").rlike(_QUOTED_OBJECT_PATTERN),
        _extract_item_array(variant_response, "variant", shape),
    )
    return F.zip_with(
        _extract_item_array(F.col("answer"), "string", shape),
        F.coalesce(variant_items, F.array()),
        lambda text, kind: F.when(
            ~F.schema_of_variant(kind).eqNullSafe("STRING"), text
        ),
    )


def _filter_items_with_id(items: DataFrame) -> DataFrame:
    return items.filter("id IS NOT NULL").drop("page_status")


def _parse_item(text: Column, shape: ItemSpec) -> Column:
    """Parse an item into a typed ``value`` struct and, for the fields that need it, a ``raw`` struct of variants.

    Only a variant can distinguish a missing field from a null one, or a string from other JSON read as text.
    """
    typed_fields = {
        name: "string" if kind == "boolean" else kind
        for name, kind in shape.fields.items()
    }
    variant_fields = {
        name: "variant" for name in shape.fields if name not in shape.null_if_absent
    }

    def parse_fields(fields: dict[str, str]) -> Column:
        return F.from_json(
            text,
            ", ".join(
                f"{_quote_json_field(name)} {kind}" for name, kind in fields.items()
            ),
            STRICT_JSON_OPTIONS,
        )

    text_field = {"text": text} if shape.keeps_text else {}
    return F.struct(
        *named_columns(
            value=parse_fields(typed_fields),
            raw=parse_fields(variant_fields) if variant_fields else "NULL",
            **text_field,
        )
    )


def _quote_json_field(column: str) -> str:
    return f"`{COLUMN_TO_JSON_FIELD.get(column, column)}`"


def _extract_field_value(name: str, kind: str, shape: ItemSpec) -> Column | str:
    value = f"item.value.{_quote_json_field(name)}"
    variant = f"item.raw.{_quote_json_field(name)}"
    is_string = f"schema_of_variant({variant}) = 'STRING'"
    if name in shape.null_if_absent:
        return value
    if kind == "boolean":
        is_truthy = f"CASE {value} WHEN 'true' THEN true WHEN 'false' THEN false ELSE try_cast({value} AS double) <> 0 END"
        return f"({is_truthy} AND NOT {is_string}) IS TRUE"
    if kind != "string":
        return f"if({variant} IS NULL, 0, {value})"
    string_expr = (
        f"CASE WHEN {variant} IS NULL THEN '' WHEN {is_string} THEN {value} END"
    )
    if name in shape.kept_as_json:
        is_nested = F.expr(f"schema_of_variant({variant}) RLIKE '^(ARRAY|OBJECT)'")
        return F.when(is_nested, unescape_surrogate_pairs(value)).otherwise(
            F.expr(string_expr)
        )
    return string_expr
