"""Admin and finance dashboards: one document row each.

Summary figures that read the same table are computed in one conditional
aggregate, so each table is scanned once per summary. The nested lists are
bounded by construction (plans, statuses, months of the window, payment
methods, and the ten most recent rows), so collecting them into one row is
safe at any scale. The unbounded outstanding-invoice list is never nested: it
stays a separate DataFrame.

The one-row pieces are combined without joins: each piece fills its own
columns of a common schema, the pieces are unioned, and one aggregate keeps
the non-NULL value of every column.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billbook.functions.billing import LIVE_STATUSES, OUTSTANDING_STATUSES, SUM
from billbook.functions.clock import add_calendar_months, month_start, report_clock
from billbook.operators import ledgers, reports
from billbook.sources.tables import BillingTables


def _ts(value: datetime) -> Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def _zero(x: Column) -> Column:
    return F.coalesce(F.sum(x), F.lit(0)).cast(SUM)


def _nested(df: DataFrame, sort_keys: list[Column], fields: list[str], name: str) -> DataFrame:
    """Collect a small, bounded frame into one ordered array column."""
    packed = df.select(F.struct(*[k.alias(f"_k{i}") for i, k in enumerate(sort_keys)], *fields).alias("_r"))
    collected = packed.agg(F.sort_array(F.collect_list("_r")).alias("_a"))
    return collected.select(
        F.transform("_a", lambda r: F.struct(*[r[f].alias(f) for f in fields])).alias(name)
    )


def _combine(pieces: list[DataFrame], columns: list[str]) -> DataFrame:
    """Union one-row pieces that each fill some of ``columns`` and keep one row."""
    schema = {}
    for p in pieces:
        for f in p.schema.fields:
            schema[f.name] = f.dataType
    aligned = [
        p.select(*[F.col(c) if c in p.columns else F.lit(None).cast(schema[c]).alias(c) for c in columns])
        for p in pieces
    ]
    union = aligned[0]
    for p in aligned[1:]:
        union = union.unionByName(p)
    return union.agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns])


def admin_dashboard(t: BillingTables, as_of=None) -> DataFrame:
    """Account, subscription and revenue summary with plan mix, status counts and recent subscriptions."""
    clock = report_clock(as_of)
    start = month_start(clock)
    end = add_calendar_months(start, 1)
    u = t.users
    users_part = u.agg(
        F.count_if((u.status == "active") & (u.role == "user")).alias("total_active_users"),
        F.count_if(
            (u.role == "user") & (u.created_at >= _ts(start)) & (u.created_at < _ts(end))
        ).alias("new_users_this_month"),
    )
    subs_part = t.subscriptions.agg(
        F.count_if(F.col("status").isin(*LIVE_STATUSES)).alias("total_active_subscriptions")
    )
    inv = t.invoices.where(F.col("status") == "paid")
    in_month = (F.col("paid_at") >= _ts(start)) & (F.col("paid_at") < _ts(end))
    revenue_part = inv.agg(
        _zero(F.col("total")).alias("total_revenue"),
        _zero(F.when(in_month, F.col("total"))).alias("monthly_revenue"),
    )
    summary = _combine(
        [users_part, subs_part, revenue_part],
        ["total_active_users", "total_active_subscriptions", "total_revenue", "monthly_revenue",
         "new_users_this_month"],
    ).select(
        F.struct(
            F.coalesce("total_active_users", F.lit(0)).cast("long").alias("total_active_users"),
            F.coalesce("total_active_subscriptions", F.lit(0)).cast("long").alias("total_active_subscriptions"),
            F.col("total_revenue").cast(SUM).alias("total_revenue"),
            F.col("monthly_revenue").cast(SUM).alias("monthly_revenue"),
            F.coalesce("new_users_this_month", F.lit(0)).cast("long").alias("new_users_this_month"),
        ).alias("summary")
    )
    dist = _nested(
        reports.plan_distribution(t),
        [-F.col("subscriber_count"), F.col("plan_id")],
        ["plan_id", "plan_name", "price", "subscriber_count"],
        "plan_distribution",
    )
    status = _nested(
        reports.subscription_status_counts(t),
        [-F.col("count"), F.col("status")],
        ["status", "count"],
        "subscription_status",
    )
    recent = _nested(
        ledgers.recent_subscriptions(t, 10),
        [-F.col("started_at").cast("double"), F.col("id")],
        ["id", "status", "started_at", "current_period_end", "user_email", "full_name", "plan_name", "price"],
        "recent_subscriptions",
    )
    return _combine(
        [summary, dist, status, recent],
        ["summary", "plan_distribution", "subscription_status", "recent_subscriptions"],
    )


RECENT_PAYMENT_FIELDS = [
    "id", "invoice_number", "user_email", "full_name", "amount", "payment_method", "payment_status", "created_at",
]


def finance_dashboard(t: BillingTables, as_of=None) -> DataFrame:
    """Today's revenue, receivables, overdue count, six-month revenue, payment mix and recent payments.

    The full outstanding list is ``outstanding_invoices`` and is delivered
    separately because it is unbounded.
    """
    clock = report_clock(as_of)
    day = datetime(clock.year, clock.month, clock.day)
    next_day = day + timedelta(days=1)
    inv = t.invoices
    paid_today = (inv.status == "paid") & (inv.paid_at >= _ts(day)) & (inv.paid_at < _ts(next_day))
    summary = inv.agg(
        _zero(F.when(paid_today, inv.total)).alias("today_revenue"),
        F.count_if(paid_today).alias("today_transactions"),
        _zero(F.when(inv.status.isin(*OUTSTANDING_STATUSES), inv.total)).alias("total_outstanding"),
        F.count_if((inv.status == "sent") & (inv.due_date < F.lit(day.date()))).alias("overdue_invoices"),
    ).select(
        F.struct("today_revenue", "today_transactions", "total_outstanding", "overdue_invoices").alias("summary")
    )
    # Months sort newest first by comparing their negated numeric form.
    monthly = _nested(
        reports.monthly_revenue(t, as_of),
        [-F.regexp_replace("month", "-", "").cast("int")],
        ["month", "total_transactions", "total_revenue", "avg_transaction"],
        "monthly_revenue",
    )
    methods = _nested(
        reports.payment_method_mix(t),
        [-F.col("total_amount"), F.col("payment_method")],
        ["payment_method", "count", "total_amount"],
        "payment_methods",
    )
    recent = _nested(
        ledgers.recent_payments(t, 10),
        [-F.col("created_at").cast("double"), F.col("id")],
        RECENT_PAYMENT_FIELDS,
        "recent_payments",
    )
    return _combine(
        [summary, monthly, methods, recent],
        ["summary", "monthly_revenue", "payment_methods", "recent_payments"],
    )


def finance_outstanding(t: BillingTables) -> DataFrame:
    """The outstanding list that accompanies the finance dashboard."""
    return ledgers.outstanding_invoices(t)


def export_json(df: DataFrame, dest: str) -> str:
    """Write a report as JSON lines to a new folder ``dest`` and return it."""
    df.write.mode("errorifexists").json(dest)
    return dest


def export_finance_dashboard(t: BillingTables, dest: str, as_of=None) -> dict[str, str]:
    """Write the finance document and its outstanding list as JSON below ``dest``."""
    return {
        "document": export_json(finance_dashboard(t, as_of), os.path.join(dest, "finance_dashboard")),
        "outstanding_invoices": export_json(finance_outstanding(t), os.path.join(dest, "outstanding_invoices")),
    }


def export_admin_dashboard(t: BillingTables, dest: str, as_of=None) -> str:
    return export_json(admin_dashboard(t, as_of), os.path.join(dest, "admin_dashboard"))
