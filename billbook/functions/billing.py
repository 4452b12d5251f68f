"""Column expressions for the billing rules.

Each rule is defined once here and reused by every operator, because the
obvious Spark function often gives a different answer from the service:

* calendar months roll surplus days over (Jan 31 + 1 month = Mar 2), where
  ``add_months`` clamps to the month's end;
* money is rounded half up from a binary double product (11.50 x 11% = 1.26),
  where exact decimal rounding gives 1.27;
* a feature flag is off only when its key is absent or boolean ``false``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
WIDE_MONEY = T.DecimalType(18, 2)
"""Amounts of invoices that are written: a credit for a long paid period can exceed ``MONEY``."""
QUOTE = T.DecimalType(18, 2)
SUM = T.DecimalType(20, 2)

# Rates and terms of the service, overridable per call.
TAX_RATE = 0.11
PAYMENT_TERM_DAYS = 7
REMINDER_DAYS = (3, 1)

# Status domains.
LIVE_STATUSES = ("active", "trial")
OUTSTANDING_STATUSES = ("sent", "overdue")
OPEN_PAYMENT_STATUSES = ("pending", "processing")
STAFF_ROLES = ("admin", "finance")
PAYMENT_METHODS = ("bank_transfer", "credit_card", "e_wallet", "qris")
INVOICE_STATUSES = ("draft", "sent", "paid", "overdue", "cancelled", "refunded")

# Email shape accepted at sign-up: non-space, non-@ text, '@', the same, '.', the same.
# White space covers ASCII space characters, Unicode separators and U+FEFF.
EMAIL_PATTERN = r"\A[^\s\p{Z}\x{FEFF}@]+@[^\s\p{Z}\x{FEFF}@]+\.[^\s\p{Z}\x{FEFF}@]+\z"


def col_or_lit(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def as_of_timestamp(as_of) -> Column:
    """The report clock as a UTC timestamp literal."""
    if isinstance(as_of, Column):
        return as_of.cast("timestamp")
    if isinstance(as_of, datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(as_of)).cast("timestamp")


def as_of_date(as_of) -> Column:
    return F.to_date(as_of_timestamp(as_of))


def add_months_rolling(start: Column, months) -> Column:
    """Add calendar months, rolling surplus days into the next month.

    2024-01-31 + 1 = 2024-03-02 and 2024-02-29 + 12 = 2025-03-01: the day of
    month is kept and any overflow spills forward, as a JavaScript Date does.
    """
    first = F.trunc(start, "MM")
    return F.date_add(F.add_months(first, col_or_lit(months)), F.dayofmonth(start) - 1)


def signup_cycle_months(cycle: Column) -> Column:
    """Months in a first or restarted period: 1 monthly, 12 yearly, 1200 otherwise."""
    return F.when(cycle == "monthly", 1).when(cycle == "yearly", 12).otherwise(1200)


def renewal_cycle_months(cycle: Column) -> Column:
    """Months a renewal advances: 1 monthly, 12 yearly, 0 for any other cycle."""
    return F.when(cycle == "monthly", 1).when(cycle == "yearly", 12).otherwise(0)


def cents_half_up(x: Column, dtype: T.DecimalType = MONEY) -> Column:
    """Round a double to cents half up, as ``Math.round(x * 100) / 100`` does."""
    cents = F.floor(x.cast("double") * F.lit(100.0) + F.lit(0.5))
    return (cents.cast(T.DecimalType(20, 0)) / F.lit(100)).cast(dtype)


def tax_of(price: Column, rate: float = TAX_RATE) -> Column:
    """Tax on a price: the binary double product rounded half up to cents."""
    return cents_half_up(price.cast("double") * F.lit(float(rate)))


def money_text(x: Column) -> Column:
    """Amount with Indonesian separators and no trailing zeros: 99666.67 -> 99.666,67."""
    return F.translate(
        F.call_function("format_number", x.cast("double"), F.lit("#,##0.###")), ",.", ".,"
    )


def is_valid_email(email: Column) -> Column:
    return F.coalesce(email.rlike(EMAIL_PATTERN), F.lit(False))


def parsed_json(text: Column) -> Column:
    """The document as a variant, NULL if the text is anything but one whole JSON document.

    The parser stops at the end of the first document. A text is whole only if it
    still parses as the one entry of a list and as the one value of an object.
    """
    in_list = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(in_list.isNotNull() & in_object.isNotNull(), F.try_parse_json(text))


def feature_enabled(features_json: Column, feature: Column | str) -> Column:
    """True unless the top-level key is absent or holds boolean ``false``.

    NULL or malformed documents count as ``{}``. JSON null, 0, "" and "false"
    all enable the feature.
    """
    doc = parsed_json(features_json)
    if isinstance(feature, Column):
        path = F.concat(F.lit("$['"), feature, F.lit("']"))
    else:
        path = f"$['{feature}']"
    value = F.try_variant_get(doc, path, "variant")
    return F.coalesce(F.to_json(value) != F.lit("false"), F.lit(False))


def json_integer(json_text: Column, key: str) -> Column:
    """Top-level ``key`` when it holds a JSON integer, else NULL (null, absent, other types)."""
    value = F.try_variant_get(parsed_json(json_text), f"$['{key}']", "variant")
    kind = F.schema_of_variant(value)
    return F.when(
        kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT"),
        F.try_variant_get(value, "$", "int"),
    )


def json_string(json_text: Column, key: str) -> Column:
    """Top-level ``key`` of a JSON document as text, NULL when unreadable or absent."""
    return F.try_variant_get(parsed_json(json_text), f"$['{key}']", "string")


def new_id(*parts) -> Column:
    """Deterministic UUID-shaped id from the md5 of the given parts.

    Ids derive from the operator, the output kind and the request, so a retried
    task or a rerun of the same job writes the same ids.
    """
    digest = F.md5(F.concat_ws("|", *[col_or_lit(p).cast("string") for p in parts]))
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.substring(digest, 13, 4),
        F.substring(digest, 17, 4),
        F.substring(digest, 21, 12),
    )


def invoice_number_text(month_yyyymm: Column, sequence: Column) -> Column:
    """``INV-YYYYMM-NNNN``, padded to at least four digits and never truncated; NULL without a month."""
    digits = sequence.cast("decimal(38,0)").cast("string")
    return F.concat(F.lit("INV-"), month_yyyymm, F.lit("-"), F.lpad(digits, F.greatest(F.length(digits), F.lit(4)), F.lit("0")))


def transaction_id(ts: Column, seed: Column) -> Column:
    """``TXN-<epoch millis in upper base 36>-<six upper-case characters>``."""
    millis = F.upper(F.conv(F.unix_millis(ts).cast("string"), 10, 36))
    suffix = F.upper(F.substring(F.md5(seed.cast("string")), 1, 6))
    return F.concat(F.lit("TXN-"), millis, F.lit("-"), suffix)


def is_live(status: Column) -> Column:
    return status.isin(*LIVE_STATUSES)
