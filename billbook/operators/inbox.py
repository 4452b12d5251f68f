"""Inbox: marking notifications read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billbook.operators.outcome import Outcome


def mark_read(notifications: DataFrame, requests: DataFrame) -> Outcome:
    """Mark ``(notification_id, user_id)`` pairs read; pairs matching nothing are rejected.

    A pair matches when a notification has that id and that owner; an already
    read notification succeeds too. The result has one row per request pair.
    """
    pairs = requests.select("notification_id", "user_id").distinct()
    owned = (
        notifications.select(F.col("id").alias("notification_id"), "user_id")
        .distinct()
        .withColumn("_match", F.lit(True))
    )
    j = pairs.join(owned, ["notification_id", "user_id"], "left")
    ok = F.col("_match").isNotNull()
    result = j.select(
        "notification_id", "user_id",
        F.when(ok, F.lit(None)).otherwise(F.lit("not_found")).cast("string").alias("reason"),
        F.when(ok, F.lit(True)).alias("is_read"),
    )
    matched = j.where(ok).select(F.col("notification_id").alias("id"), "user_id")
    updated = notifications.join(matched, ["id", "user_id"], "left_semi").withColumn("is_read", F.lit(True))
    return Outcome(result, {"notifications": updated.select(*notifications.columns)})


def mark_all_read(notifications: DataFrame, accounts: DataFrame) -> Outcome:
    """Mark every unread notification of the given accounts read. Never rejects."""
    users = accounts.select(F.col(accounts.columns[0]).alias("user_id")).distinct()
    unread = notifications.where(F.col("is_read") == F.lit(False)).join(users, "user_id", "left_semi")
    result = unread.select("id", "user_id").dropDuplicates(["id"]).withColumn("is_read", F.lit(True))
    updated = unread.withColumn("is_read", F.lit(True)).select(*notifications.columns)
    return Outcome(result, {"notifications": updated})
