"""Revenue, receivables and subscription reports.

Revenue is the ``total`` of invoices whose status is exactly ``paid``, so it
includes tax and is dated by ``paid_at``. Zero-total invoices are born paid and
count as transactions. Date windows are half-open timestamp ranges computed
from the report clock, so Parquet can skip row groups on ``paid_at`` and
``created_at`` instead of evaluating ``month(paid_at)`` on every row.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billbook.functions.billing import (
    LIVE_STATUSES,
    OUTSTANDING_STATUSES,
    SUM,
)
from billbook.functions.clock import add_calendar_months, month_start, report_clock
from billbook.sources.tables import BillingTables


def _zero_sum(col: str) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(SUM)


def _ts(value: datetime) -> F.Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def active_user_count(t: BillingTables) -> DataFrame:
    """Accounts whose status is exactly ``active`` and role exactly ``user``."""
    u = t.users
    return u.agg(F.count_if((u.status == "active") & (u.role == "user")).alias("active_users"))


def live_subscription_count(t: BillingTables) -> DataFrame:
    """Live (active or trial) subscriptions; an account with two counts twice."""
    s = t.subscriptions
    return s.agg(F.count_if(s.status.isin(*LIVE_STATUSES)).alias("live_subscriptions"))


def total_revenue(t: BillingTables) -> DataFrame:
    """Sum of paid invoice totals, including paid rows with a NULL ``paid_at``."""
    return t.invoices.where(F.col("status") == "paid").agg(_zero_sum("total").alias("total_revenue"))


def current_month_revenue(t: BillingTables, as_of=None) -> DataFrame:
    """Revenue paid in the report day's calendar month (later that month counts too)."""
    start = month_start(report_clock(as_of))
    end = add_calendar_months(start, 1)
    inv = t.invoices
    paid = inv.where(
        (inv.status == "paid") & (inv.paid_at >= _ts(start)) & (inv.paid_at < _ts(end))
    )
    return paid.agg(_zero_sum("total").alias("revenue"))


def plan_distribution(t: BillingTables) -> DataFrame:
    """Live subscribers per active plan, 0 for unused plans, largest first.

    Subscriptions are counted per plan before the join, so only one row per
    plan id crosses the shuffle.
    """
    s = t.subscriptions
    counts = (
        s.where(s.status.isin(*LIVE_STATUSES))
        .groupBy("plan_id")
        .agg(F.count(F.lit(1)).alias("subscriber_count"))
    )
    plans = t.small("plans")
    active = plans.where(F.col("is_active") == F.lit(True)).select(
        F.col("id").alias("plan_id"), F.col("name").alias("plan_name"), "price"
    )
    return (
        active.join(counts, "plan_id", "left")
        .select(
            "plan_id",
            "plan_name",
            "price",
            F.coalesce("subscriber_count", F.lit(0)).cast("long").alias("subscriber_count"),
        )
        .orderBy(F.desc("subscriber_count"), "plan_id")
    )


def subscription_status_counts(t: BillingTables) -> DataFrame:
    """Subscriptions per stored status text; misspellings and NULL form their own groups."""
    return (
        t.subscriptions.groupBy("status")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), "status")
    )


def new_users_this_month(t: BillingTables, as_of=None) -> DataFrame:
    """Ordinary accounts created in the report day's calendar month, any status."""
    start = month_start(report_clock(as_of))
    end = add_calendar_months(start, 1)
    u = t.users
    return u.where(
        (u.role == "user") & (u.created_at >= _ts(start)) & (u.created_at < _ts(end))
    ).agg(F.count(F.lit(1)).alias("new_users"))


def monthly_revenue(t: BillingTables, as_of=None, months: int = 6) -> DataFrame:
    """Paid revenue per ``yyyy-MM`` month since midnight of today minus ``months``.

    The lower bound clamps to the month's end (Jul 31 for Jan 31) and there is
    no upper bound, so the window spans ``months + 1`` calendar months. Empty
    months give no row. The mean is ``sum / count`` in exact decimal, rounded
    half up to six places.
    """
    clock = report_clock(as_of)
    today = datetime(clock.year, clock.month, clock.day)
    lower = add_calendar_months(today, -months, clamp=True)
    inv = t.invoices
    paid = inv.where((inv.status == "paid") & (inv.paid_at >= _ts(lower)))
    per_month = paid.groupBy(F.date_format("paid_at", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("total").cast(SUM).alias("total_revenue"),
    )
    return per_month.select(
        "month",
        "total_transactions",
        "total_revenue",
        (F.col("total_revenue") / F.col("total_transactions").cast("decimal(20,0)"))
        .cast("decimal(14,6)")
        .alias("avg_transaction"),
    ).orderBy(F.desc("month"))


def payment_method_mix(t: BillingTables) -> DataFrame:
    """Completed payments per method: count and amount, largest amount first.

    Exact copies of a payment count once: rows are first reduced per
    ``(payment_method, id)`` (map-side), then per method.
    """
    p = t.payments
    distinct = (
        p.where(p.payment_status == "completed")
        .groupBy("payment_method", "id")
        .agg(F.first("amount").alias("amount"))
    )
    return (
        distinct.groupBy("payment_method")
        .agg(F.count(F.lit(1)).alias("count"), F.sum("amount").cast(SUM).alias("total_amount"))
        .orderBy(F.desc("total_amount"), "payment_method")
    )


def total_outstanding(t: BillingTables) -> DataFrame:
    """Sum of totals of invoices whose status is exactly sent or overdue."""
    inv = t.invoices
    return inv.where(inv.status.isin(*OUTSTANDING_STATUSES)).agg(
        _zero_sum("total").alias("total_outstanding")
    )


def today_revenue(t: BillingTables, as_of=None) -> DataFrame:
    """Revenue and count of invoices paid on the report day (UTC), any time that day."""
    clock = report_clock(as_of)
    start = datetime(clock.year, clock.month, clock.day)
    end = start + timedelta(days=1)
    inv = t.invoices
    paid = inv.where((inv.status == "paid") & (inv.paid_at >= _ts(start)) & (inv.paid_at < _ts(end)))
    return paid.agg(
        _zero_sum("total").alias("revenue"), F.count(F.lit(1)).alias("transactions")
    )


def overdue_count(t: BillingTables, as_of=None) -> DataFrame:
    """Invoices still exactly ``sent`` whose due date is before today.

    Invoices already marked ``overdue`` are not counted, so the figure drops to
    zero once the daily overdue step has run.
    """
    today = report_clock(as_of).date()
    inv = t.invoices
    return inv.where((inv.status == "sent") & (inv.due_date < F.lit(today))).agg(
        F.count(F.lit(1)).alias("overdue_invoices")
    )


def unread_counts(t: BillingTables, keys: DataFrame | None = None) -> DataFrame:
    """Unread notifications per account, zero included, never capped.

    Distinct ids are counted, so exact copies count once. Spark plans the
    distinct count as a shuffle on ``(user_id, id)`` followed by a partial count
    per account, so the account with the largest inbox is spread over tasks.
    """
    n = t.notifications
    counts = n.where(n.is_read == F.lit(False)).groupBy("user_id").agg(
        F.count_distinct("id").alias("unread_count")
    )
    users = t.users.select(F.col("id").alias("user_id"))
    if keys is not None:
        users = users.join(keys.select(F.col(keys.columns[0]).alias("user_id")), "user_id", "left_semi")
    return users.join(counts, "user_id", "left").select(
        "user_id", F.coalesce("unread_count", F.lit(0)).cast("long").alias("unread_count")
    )


AGING_BUCKETS = (("not_due", None, 0), ("1-30", 1, 30), ("31-60", 31, 60), ("61-90", 61, 90), ("90+", 91, None))


def receivables_aging(t: BillingTables, as_of=None) -> DataFrame:
    """Outstanding (sent or overdue) invoices by days past due: count and amount per bucket.

    Buckets: not yet due, 1-30, 31-60, 61-90 and over 90 days past the due
    date on the report day. Every bucket is listed, empty ones with zeros.
    """
    today = report_clock(as_of).date()
    inv = t.invoices.where(F.col("status").isin(*OUTSTANDING_STATUSES))
    late = F.datediff(F.lit(today), F.col("due_date"))
    bucket = None
    for name, low, high in AGING_BUCKETS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (late >= low)
        if high is not None:
            cond = cond & (late <= high)
        bucket = F.when(cond, name) if bucket is None else bucket.when(cond, name)
    counts = inv.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("total").cast(SUM).alias("amount")
    )
    spark = t.spark
    order = spark.createDataFrame(
        [(name, i) for i, (name, _, _) in enumerate(AGING_BUCKETS)], "bucket string, _order int"
    )
    return (
        order.join(counts, "bucket", "left")
        .select(
            "bucket",
            F.coalesce("invoices", F.lit(0)).cast("long").alias("invoices"),
            F.coalesce("amount", F.lit(0)).cast(SUM).alias("amount"),
            "_order",
        )
        .orderBy("_order")
        .drop("_order")
    )


def revenue_by_plan(t: BillingTables, as_of=None, months: int = 6) -> DataFrame:
    """Paid revenue per month and current plan of the invoice's subscription.

    Same window and revenue rule as ``monthly_revenue``; invoices without a
    subscription (or whose plan is gone) are grouped under a NULL plan.
    Revenue is summed per (month, subscription) first, so only one row per
    subscription and month reaches the plan lookup.
    """
    clock = report_clock(as_of)
    today = datetime(clock.year, clock.month, clock.day)
    lower = add_calendar_months(today, -months, clamp=True)
    inv = t.invoices
    paid = inv.where((inv.status == "paid") & (inv.paid_at >= _ts(lower)))
    per_sub = paid.groupBy(F.date_format("paid_at", "yyyy-MM").alias("month"), "subscription_id").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("total").alias("revenue")
    )
    plans = t.small("plans").select(F.col("id").alias("plan_id"), F.col("name").alias("plan_name"))
    sub_plans = (
        t.subscriptions.select(F.col("id").alias("subscription_id"), "plan_id")
        .join(plans, "plan_id", "inner")
    )
    joined = per_sub.join(sub_plans, "subscription_id", "left")
    return (
        joined.groupBy("month", "plan_id", "plan_name")
        .agg(
            F.sum("transactions").cast("long").alias("transactions"),
            F.sum("revenue").cast(SUM).alias("revenue"),
        )
        .orderBy(F.desc("month"), F.desc("revenue"), "plan_id")
    )


CHURN_ACTIONS = ("created", "renewed", "cancelled", "expired")


def payment_retry_outcomes(t: BillingTables) -> DataFrame:
    """Per invoice, the failed attempts before its first completed payment and how long it took to succeed.

    Copies of a payment count once and payments without a time are left out. An
    invoice that was never paid counts all of its failures; failures at or after
    the first success do not count.
    """
    attempts = (
        t.payments.select("id", "invoice_id", "payment_status", "created_at")
        .where(F.col("payment_status").isin("failed", "completed") & F.col("created_at").isNotNull())
        .distinct()
    )
    is_completed = F.col("payment_status") == "completed"
    paid = attempts.groupBy("invoice_id").agg(F.min(F.when(is_completed, F.col("created_at"))).alias("completed_at"))
    in_time = F.col("completed_at").isNull() | (F.col("created_at") < F.col("completed_at"))
    failed_at = F.when(~is_completed & in_time, F.col("created_at"))
    counted = attempts.join(paid, "invoice_id").groupBy("invoice_id", "completed_at").agg(
        F.count(failed_at).alias("failed_attempts"),
        F.min(failed_at).alias("first_failed_at"),
        F.max(failed_at).alias("last_failed_at"),
    )
    waited = F.timestamp_diff("SECOND", F.col("first_failed_at"), F.col("completed_at"))
    return counted.select(
        "invoice_id", "failed_attempts", "first_failed_at", "last_failed_at", "completed_at",
        waited.cast("long").alias("seconds_to_success"),
    )


def churn_by_month(t: BillingTables) -> DataFrame:
    """Subscription flow per calendar month from the lifecycle log.

    Per ``yyyy-MM`` of the event time: new subscriptions (``created``),
    renewals, cancellations, expiries and churned (cancelled plus expired).
    Copies of a history row count once. One aggregate with conditional counts,
    partial per task before the shuffle on the month.
    """
    h = t.subscription_history.select("id", "action", "created_at").where(
        F.col("action").isin(*CHURN_ACTIONS) & F.col("created_at").isNotNull()
    ).distinct()
    month = F.date_format("created_at", "yyyy-MM").alias("month")

    def n(action):
        return F.count_if(F.col("action") == action)

    return (
        h.groupBy(month)
        .agg(
            n("created").alias("created"), n("renewed").alias("renewed"),
            n("cancelled").alias("cancelled"), n("expired").alias("expired"),
        )
        .withColumn("churned", F.col("cancelled") + F.col("expired"))
        .orderBy(F.desc("month"))
    )


# Reference SQL (DuckDB) for the reports at the default report clock 2024-01-31 12:00:00 UTC.

ACTIVE_USER_COUNT_SQL = """
SELECT count(*) FILTER (WHERE status = 'active' AND role = 'user')::BIGINT AS active_users FROM users
"""

LIVE_SUBSCRIPTION_COUNT_SQL = """
SELECT count(*) FILTER (WHERE status IN ('active', 'trial'))::BIGINT AS live_subscriptions FROM subscriptions
"""

TOTAL_REVENUE_SQL = """
SELECT coalesce(sum(total), 0)::DECIMAL(20,2) AS total_revenue FROM invoices WHERE status = 'paid'
"""

CURRENT_MONTH_REVENUE_SQL = """
SELECT coalesce(sum(total), 0)::DECIMAL(20,2) AS revenue FROM invoices
WHERE status = 'paid'
  AND paid_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
  AND paid_at < TIMESTAMPTZ '2024-02-01 00:00:00+00'
"""

SUBSCRIPTION_STATUS_COUNTS_SQL = """
SELECT status, count(*)::BIGINT AS count FROM subscriptions GROUP BY status
"""

NEW_USERS_THIS_MONTH_SQL = """
SELECT count(*)::BIGINT AS new_users FROM users
WHERE role = 'user'
  AND created_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
  AND created_at < TIMESTAMPTZ '2024-02-01 00:00:00+00'
"""

MONTHLY_REVENUE_SQL = """
SELECT strftime(paid_at AT TIME ZONE 'UTC', '%Y-%m') AS month,
       count(*)::BIGINT AS total_transactions,
       sum(total)::DECIMAL(20,2) AS total_revenue,
       (((2 * sum(total * 100)::HUGEINT * 10000 + count(*)) // (2 * count(*)))::DECIMAL(38,0)
         * 0.000001)::DECIMAL(14,6) AS avg_transaction
FROM invoices
WHERE status = 'paid' AND paid_at >= TIMESTAMPTZ '2023-07-31 00:00:00+00'
GROUP BY 1
ORDER BY month DESC
"""

PAYMENT_METHOD_MIX_SQL = """
SELECT payment_method, count(*)::BIGINT AS count, sum(amount)::DECIMAL(20,2) AS total_amount
FROM (SELECT DISTINCT * FROM payments) p
WHERE payment_status = 'completed'
GROUP BY payment_method
ORDER BY total_amount DESC, payment_method
"""

TOTAL_OUTSTANDING_SQL = """
SELECT coalesce(sum(total), 0)::DECIMAL(20,2) AS total_outstanding
FROM invoices WHERE status IN ('sent', 'overdue')
"""

TODAY_REVENUE_SQL = """
SELECT coalesce(sum(total), 0)::DECIMAL(20,2) AS revenue, count(*)::BIGINT AS transactions
FROM invoices
WHERE status = 'paid'
  AND paid_at >= TIMESTAMPTZ '2024-01-31 00:00:00+00'
  AND paid_at < TIMESTAMPTZ '2024-02-01 00:00:00+00'
"""

OVERDUE_COUNT_SQL = """
SELECT count(*)::BIGINT AS overdue_invoices FROM invoices
WHERE status = 'sent' AND due_date < DATE '2024-01-31'
"""

UNREAD_COUNTS_SQL = """
SELECT u.id AS user_id, count(DISTINCT n.id)::BIGINT AS unread_count
FROM users u LEFT JOIN notifications n ON n.user_id = u.id AND n.is_read = false
GROUP BY u.id
"""

RECEIVABLES_AGING_SQL = """
WITH b AS (
  SELECT CASE WHEN DATE '2024-01-31' - due_date <= 0 THEN 'not_due'
              WHEN DATE '2024-01-31' - due_date <= 30 THEN '1-30'
              WHEN DATE '2024-01-31' - due_date <= 60 THEN '31-60'
              WHEN DATE '2024-01-31' - due_date <= 90 THEN '61-90'
              ELSE '90+' END AS bucket, total
  FROM invoices WHERE status IN ('sent', 'overdue')
), o AS (
  SELECT * FROM (VALUES ('not_due', 0), ('1-30', 1), ('31-60', 2), ('61-90', 3), ('90+', 4)) v(bucket, ord)
)
SELECT o.bucket, count(b.total)::BIGINT AS invoices, coalesce(sum(b.total), 0)::DECIMAL(20,2) AS amount
FROM o LEFT JOIN b ON b.bucket = o.bucket
GROUP BY o.bucket, o.ord ORDER BY o.ord
"""

REVENUE_BY_PLAN_SQL = """
SELECT strftime(i.paid_at AT TIME ZONE 'UTC', '%Y-%m') AS month, p.id AS plan_id, p.name AS plan_name,
       count(*)::BIGINT AS transactions, sum(i.total)::DECIMAL(20,2) AS revenue
FROM invoices i
LEFT JOIN (SELECT s.id, s.plan_id FROM subscriptions s JOIN plans pp ON pp.id = s.plan_id) s ON s.id = i.subscription_id
LEFT JOIN plans p ON p.id = s.plan_id
WHERE i.status = 'paid' AND i.paid_at >= TIMESTAMPTZ '2023-07-31 00:00:00+00'
GROUP BY 1, 2, 3
ORDER BY month DESC, revenue DESC, plan_id
"""

CHURN_BY_MONTH_SQL = """
SELECT strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS month,
       count(*) FILTER (WHERE action = 'created')::BIGINT AS created,
       count(*) FILTER (WHERE action = 'renewed')::BIGINT AS renewed,
       count(*) FILTER (WHERE action = 'cancelled')::BIGINT AS cancelled,
       count(*) FILTER (WHERE action = 'expired')::BIGINT AS expired,
       count(*) FILTER (WHERE action IN ('cancelled', 'expired'))::BIGINT AS churned
FROM (SELECT DISTINCT id, action, created_at FROM subscription_history
      WHERE action IN ('created', 'renewed', 'cancelled', 'expired') AND created_at IS NOT NULL)
GROUP BY 1
ORDER BY month DESC
"""
