"""Extract and clean values from free-text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterhouse.functions.expressions import ColumnOrName

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The gateway's top-up message format: a currency symbol and a number, often preceded by a label.
LABELED_AMOUNT_PATTERN = r"(?U)充值金额:\s*[＄$¥￥]([0-9]+\.?[0-9]*)"
ANY_AMOUNT_PATTERN = r"[＄$¥￥]([0-9]+\.?[0-9]*)"

# The parenthesized billing plan that the gateway prepends to some model names.
BILLING_PREFIX_PATTERN = r"^\([^)]+\)"


def topup_amount(content: ColumnOrName) -> Column:
    """Extract the amount from a top-up message, preferring the labeled amount over fees or bonuses.

    Returns 0 if the message has no amount or the amount overflows decimal(18,6).
    """
    labeled_amount = F.regexp_extract(content, LABELED_AMOUNT_PATTERN, 1)
    amount = F.when(labeled_amount != "", labeled_amount).otherwise(
        F.regexp_extract(content, ANY_AMOUNT_PATTERN, 1)
    )
    return F.coalesce(amount.try_cast("decimal(18,6)"), F.lit(0))


def clean_model_name(model_name: ColumnOrName) -> Column:
    """Strip the billing prefix and surrounding whitespace from a model name. Null becomes ''."""
    unprefixed = F.regexp_replace(model_name, BILLING_PREFIX_PATTERN, "")
    return F.coalesce(F.btrim(unprefixed, F.lit(WHITE_SPACE)), F.lit(""))
