"""Declared schemas of the billing tables and request logs.

Stored tables follow the service's database DDL: string ids, ``decimal(10,2)``
money in IDR, UTC timestamps, and JSON documents kept as text. Request logs are
one row per API call with ``request_id`` and ``ts``.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()
D = T.DateType()
B = T.BooleanType()
I = T.IntegerType()
MONEY = T.DecimalType(10, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


USERS = _struct(
    ("id", S), ("email", S), ("full_name", S), ("role", S), ("status", S),
    ("created_at", TS), ("updated_at", TS),
)

PLANS = _struct(
    ("id", S), ("name", S), ("slug", S), ("price", MONEY), ("billing_cycle", S),
    ("description", S), ("features", S), ("is_active", B), ("trial_days", I),
    ("created_at", TS), ("updated_at", TS),
)

SUBSCRIPTIONS = _struct(
    ("id", S), ("user_id", S), ("plan_id", S), ("status", S),
    ("current_period_start", D), ("current_period_end", D), ("trial_end", D),
    ("cancel_at_period_end", B), ("auto_renew", B), ("started_at", TS),
    ("cancelled_at", TS), ("expired_at", TS), ("suspended_at", TS),
)

INVOICES = _struct(
    ("id", S), ("user_id", S), ("subscription_id", S), ("invoice_number", S),
    ("subtotal", MONEY), ("tax", MONEY), ("discount", MONEY), ("total", MONEY),
    ("currency", S), ("period_start", D), ("period_end", D), ("status", S),
    ("due_date", D), ("paid_at", TS), ("notes", S), ("created_at", TS),
)

INVOICE_ITEMS = _struct(
    ("id", S), ("invoice_id", S), ("description", S), ("quantity", I),
    ("unit_price", MONEY), ("amount", MONEY), ("item_type", S), ("created_at", TS),
)

PAYMENTS = _struct(
    ("id", S), ("invoice_id", S), ("user_id", S), ("amount", MONEY),
    ("payment_method", S), ("payment_status", S), ("transaction_id", S),
    ("payment_details", S), ("paid_at", TS), ("created_at", TS), ("updated_at", TS),
)

SUBSCRIPTION_HISTORY = _struct(
    ("id", S), ("subscription_id", S), ("user_id", S), ("action", S),
    ("old_plan_id", S), ("new_plan_id", S), ("old_status", S), ("new_status", S),
    ("metadata", S), ("created_at", TS),
)

NOTIFICATIONS = _struct(
    ("id", S), ("user_id", S), ("title", S), ("message", S), ("type", S),
    ("category", S), ("is_read", B), ("metadata", S), ("created_at", TS),
)

REGISTRATIONS = _struct(("request_id", S), ("ts", TS), ("email", S), ("full_name", S))

PAYMENT_REQUESTS = _struct(
    ("request_id", S), ("ts", TS), ("user_id", S), ("invoice_id", S),
    ("payment_method", S), ("payment_details", S),
)

PAYMENT_DECISIONS = _struct(
    ("request_id", S), ("ts", TS), ("payment_id", S), ("action", S), ("actor_id", S),
)

SUBSCRIPTION_REQUESTS = _struct(
    ("request_id", S), ("ts", TS), ("kind", S), ("user_id", S), ("plan_id", S),
    ("subscription_id", S), ("actor_id", S), ("actor_role", S),
)

STORED_TABLES: dict[str, T.StructType] = {
    "users": USERS,
    "plans": PLANS,
    "subscriptions": SUBSCRIPTIONS,
    "invoices": INVOICES,
    "invoice_items": INVOICE_ITEMS,
    "payments": PAYMENTS,
    "subscription_history": SUBSCRIPTION_HISTORY,
    "notifications": NOTIFICATIONS,
}

REQUEST_LOGS: dict[str, T.StructType] = {
    "registrations": REGISTRATIONS,
    "payment_requests": PAYMENT_REQUESTS,
    "payment_decisions": PAYMENT_DECISIONS,
    "subscription_requests": SUBSCRIPTION_REQUESTS,
}

ALL_SCHEMAS: dict[str, T.StructType] = {**STORED_TABLES, **REQUEST_LOGS}
