"""Entitlements: feature access and message allowances from the current plan.

Staff (admin, finance) bypass every gate. An account without a live
subscription is denied. Otherwise the plan's ``features`` JSON decides: a
feature is off only when its top-level key is absent or boolean ``false``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billbook.functions.billing import STAFF_ROLES, feature_enabled, json_integer
from billbook.operators.ledgers import current_subscriptions
from billbook.sources.tables import BillingTables


def _with_current_plan(t: BillingTables, df: DataFrame) -> DataFrame:
    roles = t.users.select(F.col("id").alias("user_id"), "role").dropDuplicates(["user_id"])
    current = current_subscriptions(t).select("user_id", F.lit(True).alias("_live"), "features")
    return df.join(roles, "user_id", "left").join(current, "user_id", "left")


def feature_access(t: BillingTables, requests: DataFrame) -> DataFrame:
    """Allow or deny each ``(user_id, feature)`` request, with the reason.

    Reasons: ``staff``, ``no_subscription``, ``feature_not_in_plan``, ``plan``.
    Period dates and account status are ignored.
    """
    j = _with_current_plan(t, requests.select("user_id", "feature"))
    staff = F.coalesce(F.col("role").isin(*STAFF_ROLES), F.lit(False))
    live = F.col("_live").isNotNull()
    on = feature_enabled(F.col("features"), F.col("feature"))
    return j.select(
        "user_id",
        "feature",
        (staff | (live & on)).alias("allowed"),
        F.when(staff, "staff")
        .when(~live, "no_subscription")
        .when(on, "plan")
        .otherwise("feature_not_in_plan")
        .alias("reason"),
    )


def message_caps(t: BillingTables) -> DataFrame:
    """Each account's message allowance: NULL cap means unlimited, 0 is a real cap.

    Usage is not counted and account status is not checked.
    """
    users = t.users.select(F.col("id").alias("user_id")).dropDuplicates(["user_id"])
    j = _with_current_plan(t, users)
    staff = F.coalesce(F.col("role").isin(*STAFF_ROLES), F.lit(False))
    live = F.col("_live").isNotNull()
    return j.select(
        "user_id",
        (staff | live).alias("allowed"),
        F.when(~staff & live, json_integer(F.col("features"), "message_cap")).alias("message_cap"),
        F.when(staff, "staff").when(~live, "no_subscription").otherwise("plan").alias("reason"),
    )


MESSAGE_CAPS_SQL = """
WITH cur AS (
  SELECT user_id, features FROM (
    SELECT s.user_id, p.features,
           row_number() OVER (PARTITION BY s.user_id ORDER BY s.started_at DESC, s.id) AS rn
    FROM subscriptions s JOIN plans p ON p.id = s.plan_id
    WHERE s.status IN ('active', 'trial')
  ) WHERE rn = 1
), u AS (SELECT id, any_value(role) AS role FROM users GROUP BY id)
SELECT u.id AS user_id,
       (coalesce(u.role IN ('admin', 'finance'), false) OR cur.user_id IS NOT NULL) AS allowed,
       CASE WHEN u.role IN ('admin', 'finance') OR cur.user_id IS NULL THEN NULL
            WHEN NOT coalesce(json_valid(cur.features), false) THEN NULL
            WHEN json_type(CASE WHEN json_valid(cur.features) THEN cur.features END, '$.message_cap')
                 IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(CASE WHEN json_valid(cur.features) THEN cur.features END, '$.message_cap')
                          AS INTEGER) END AS message_cap,
       CASE WHEN u.role IN ('admin', 'finance') THEN 'staff'
            WHEN cur.user_id IS NULL THEN 'no_subscription' ELSE 'plan' END AS reason
FROM u LEFT JOIN cur ON cur.user_id = u.id
"""
