"""Lifecycle events: audit history rows and in-app notifications.

Billing jobs describe what happened as events (``subscription_id, user_id,
action`` plus details). ``history_rows`` turns events into lifecycle log rows
and ``notification_rows`` into unread notifications; both derive ids from the
job and the event key, so a rerun writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billbook.functions.billing import json_string, new_id
from billbook.sources.schemas import NOTIFICATIONS, SUBSCRIPTION_HISTORY
from billbook.sources.tables import BillingTables

HISTORY_COLUMNS = [f.name for f in SUBSCRIPTION_HISTORY.fields]
NOTIFICATION_COLUMNS = [f.name for f in NOTIFICATIONS.fields]

# Notification type per lifecycle action; other actions send nothing.
NOTIFICATION_TYPE = {
    "created": "success",
    "cancelled": "warning",
    "upgraded": "success",
    "downgraded": "info",
    "activated": "success",
    "expired": "warning",
    "renewed": "success",
}

NOTIFICATION_TITLE = {
    "created": "Subscription started",
    "cancelled": "Subscription cancelled",
    "upgraded": "Plan upgraded",
    "downgraded": "Plan changed",
    "activated": "Payment received",
    "expired": "Subscription expired",
    "renewed": "Subscription renewed",
}


def json_object(*fields: Column) -> Column:
    """JSON text of a struct, keeping NULL fields as JSON null."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def history_rows(events: DataFrame, operator: str) -> DataFrame:
    """Lifecycle log rows from events.

    ``events``: ``event_key, subscription_id, user_id, action, old_plan_id,
    new_plan_id, old_status, new_status, metadata, created_at``.
    """
    return events.select(
        new_id(F.lit(operator), F.lit("subscription_history"), F.col("event_key")).alias("id"),
        *[c for c in HISTORY_COLUMNS if c != "id"],
    )


def notification_rows(
    events: DataFrame,
    operator: str,
    type_: Column,
    category: Column,
    title: Column,
    message: Column,
    metadata: Column,
) -> DataFrame:
    """Unread notifications from events (``event_key, user_id, created_at``)."""
    return events.select(
        new_id(F.lit(operator), F.lit("notifications"), F.col("event_key")).alias("id"),
        "user_id",
        title.alias("title"),
        message.alias("message"),
        type_.alias("type"),
        category.alias("category"),
        F.lit(False).alias("is_read"),
        metadata.alias("metadata"),
        F.col("created_at").cast("timestamp").alias("created_at"),
    )


def _mapping(column: Column, table: dict[str, str]) -> Column:
    expr = None
    for key, value in table.items():
        expr = F.when(column == key, value) if expr is None else expr.when(column == key, value)
    return expr


def render_notifications(history: DataFrame) -> DataFrame:
    """One unread notification per lifecycle event (distinct history id).

    Payment activations go to the ``payment`` category with the payment and
    invoice ids from the event's metadata (NULL when unreadable); every other
    event carries its subscription id.
    """
    events = history.distinct().where(F.col("action").isin(*NOTIFICATION_TYPE))
    action = F.col("action")
    activated = action == "activated"
    metadata = F.when(
        activated,
        json_object(
            json_string(F.col("metadata"), "payment_id").alias("payment_id"),
            json_string(F.col("metadata"), "invoice_id").alias("invoice_id"),
        ),
    ).otherwise(json_object(F.col("subscription_id").alias("subscription_id")))
    return events.select(
        F.col("id").alias("event_id"),
        "user_id",
        _mapping(action, NOTIFICATION_TYPE).alias("type"),
        F.when(activated, "payment").otherwise("subscription").alias("category"),
        F.lit(False).alias("is_read"),
        metadata.alias("metadata"),
        _mapping(action, NOTIFICATION_TITLE).alias("title"),
        F.concat(
            F.lit("Your subscription event: "), action, F.lit(" ("), F.col("subscription_id"), F.lit(").")
        ).alias("message"),
    )


def history_events(t: BillingTables) -> DataFrame:
    """Rebuild lifecycle log rows from the timestamps recorded on each subscription.

    Every subscription yields a ``created`` row at ``started_at`` and, when set,
    ``cancelled``, ``expired`` and ``suspended`` rows at those times. Row ids
    derive from the subscription and action, so the rebuild is repeatable.
    """
    s = t.subscriptions
    stamps = F.array(
        F.struct(F.lit("created").alias("action"), F.col("started_at").alias("at"),
                 F.lit(None).cast("string").alias("old_status")),
        F.struct(F.lit("cancelled").alias("action"), F.col("cancelled_at").alias("at"),
                 F.lit(None).cast("string").alias("old_status")),
        F.struct(F.lit("expired").alias("action"), F.col("expired_at").alias("at"),
                 F.lit(None).cast("string").alias("old_status")),
        F.struct(F.lit("suspended").alias("action"), F.col("suspended_at").alias("at"),
                 F.lit(None).cast("string").alias("old_status")),
    )
    events = s.select(
        F.col("id").alias("subscription_id"), "user_id", "plan_id",
        F.inline(F.filter(stamps, lambda x: x["at"].isNotNull())),
    )
    new_status = F.when(F.col("action") == "created", F.lit(None)).otherwise(F.col("action"))
    shaped = events.select(
        F.concat_ws("|", "subscription_id", "action").alias("event_key"),
        "subscription_id",
        "user_id",
        "action",
        F.lit(None).cast("string").alias("old_plan_id"),
        F.when(F.col("action") == "created", F.col("plan_id")).alias("new_plan_id"),
        "old_status",
        new_status.cast("string").alias("new_status"),
        json_object(F.col("subscription_id").alias("subscription_id")).alias("metadata"),
        F.col("at").alias("created_at"),
    )
    return history_rows(shaped, "history_events")
