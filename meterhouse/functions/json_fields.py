"""Extract typed fields from JSON strings that may be truncated, wrongly typed or malformed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.expressions import ColumnOrName

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Billing and prompt-cache fields in the JSON of a log's ``other`` column.
BILLING_FIELDS = {
    "billing_source": "string",
    "cache_tokens": "bigint",
    "cache_ratio": "double",
    "model_ratio": "double",
    "group_ratio": "double",
}

_MAYBE_NON_STRING_PATTERN = r"^([-0-9{\[]|true$|false$)"
_SURROGATE_PAIR = r"\\uD[89AB]\p{XDigit}{2}\\uD[C-F]\p{XDigit}{2}"


def with_parsed_json(
    df: DataFrame, output_col: str, json_col: str, schema: str
) -> DataFrame:
    """Parse ``json_col`` with ``schema`` into ``output_col``, which is null unless the input is one complete object.

    Spark's parser ignores anything after the first JSON value and continues past fields it cannot
    parse. The input is therefore validated twice: wrapped in an object, a trailing sentinel field must
    be parsed; wrapped in an array, it must be the only element. Trailing content fails one of the checks.
    """
    wrapped_json = F.concat(F.lit('{"value":'), json_col, F.lit(',"complete":true}'))
    envelope = F.from_json(
        wrapped_json, f"value struct<{schema}>, complete boolean", STRICT_JSON_OPTIONS
    )
    is_single_value = (
        f"{output_col}.complete AND json_array_length('[' || {json_col} || ']') = 1"
    )
    # Use two projections, because in a single one Spark would re-parse the JSON for every reference.
    parsed = df.withColumn(output_col, envelope)
    return parsed.withColumn(
        output_col, F.expr(f"if({is_single_value}, {output_col}.value, NULL)")
    )


def with_billing_fields(raw_logs: DataFrame) -> DataFrame:
    """Add the :data:`BILLING_FIELDS` columns to each log. A type mismatch nulls only the affected field."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in BILLING_FIELDS.items()
    )
    parsed = with_parsed_json(raw_logs, "billing", "other", schema).selectExpr(
        "* EXCEPT (billing)", "billing.*"
    )
    # Spark coerces any JSON value into a string column, so check the JSON type of ambiguous values.
    billing_source = F.col("billing_source")
    json_type = F.expr(
        "schema_of_variant(from_json(other, 'billing_source variant').billing_source)"
    )
    is_string = F.when(
        billing_source.rlike(_MAYBE_NON_STRING_PATTERN), json_type == "STRING"
    ).otherwise(True)
    return parsed.withColumn("billing_source", F.when(is_string, billing_source))


def unescape_surrogate_pairs(json_text: ColumnOrName) -> Column:
    """Unescape characters above U+FFFF, which Spark escapes when it re-serializes JSON."""
    tokens = F.regexp_extract_all(json_text, F.lit(rf"{_SURROGATE_PAIR}|\\.|[^\\]+"), 0)

    def unescape_token(token: Column) -> Column:
        character = F.try_parse_json(F.concat(F.lit('"'), token, F.lit('"'))).cast(
            "string"
        )
        return F.when(token.rlike(_SURROGATE_PAIR), character).otherwise(token)

    return F.array_join(F.transform(tokens, unescape_token), "")
