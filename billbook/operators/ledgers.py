"""Ledgers: account, plan, subscription, invoice and payment listings.

Each listing answers for every account at once (or for a table of keys), in
place of the service's one-id-per-request reads. ``plans`` is a catalogue
small enough to broadcast once its size is checked; ``users``,
``subscriptions``, ``invoices`` and ``payments`` are joined with shuffles on
their keys. Copies of stored rows (equal ids) are collapsed where a listing
promises one row per id.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billbook.functions.billing import LIVE_STATUSES, OUTSTANDING_STATUSES, STAFF_ROLES
from billbook.functions.distributed import top_k_per_key
from billbook.sources.schemas import INVOICES, PAYMENTS, SUBSCRIPTION_HISTORY, NOTIFICATIONS
from billbook.sources.tables import BillingTables

INVOICE_COLUMNS = [f.name for f in INVOICES.fields]
PAYMENT_COLUMNS = [f.name for f in PAYMENTS.fields]
HISTORY_COLUMNS = [f.name for f in SUBSCRIPTION_HISTORY.fields]
NOTIFICATION_COLUMNS = [f.name for f in NOTIFICATIONS.fields]
SPANS = (1, 8, 64, 512)
"""Days to look back for the newest rows, before all rows are read."""


def _key_column(keys: DataFrame, name: str) -> DataFrame:
    """First column of a key table renamed to ``name``."""
    return keys.select(F.col(keys.columns[0]).alias(name))


def scope_rows(df: DataFrame, actor_id: str | None, role: str | None, owner: str = "user_id") -> DataFrame:
    """Row visibility: staff (admin, finance) see every row, anyone else only their own."""
    if role in STAFF_ROLES:
        return df
    return df.where(F.col(owner) == F.lit(actor_id))


def list_users(t: BillingTables) -> DataFrame:
    """Public fields of every account, copied as stored; no credentials."""
    return t.users.select("id", "email", "full_name", "role", "status", "created_at")


def active_profiles(t: BillingTables, keys: DataFrame | None = None) -> DataFrame:
    """Profiles of accounts whose status is exactly ``active`` (optionally only ``keys``)."""
    u = t.users.where(F.col("status") == "active")
    if keys is not None:
        u = u.join(_key_column(keys, "id"), "id", "left_semi")
    return u.select("id", "email", "full_name", "role", "status")


def resolve_accounts(t: BillingTables, emails: DataFrame) -> DataFrame:
    """Label submitted addresses as unknown, inactive or active (the data half of login).

    An account matches when its email equals the input ignoring case only. The
    smallest matching account id decides; a partial ``min`` per input keeps a
    much-repeated address from landing whole in one task.
    """
    inputs = emails.select(F.col(emails.columns[0]).alias("email")).where(F.col("email").isNotNull()).distinct()
    accounts = t.users.select(
        F.lower("email").alias("_match"), F.struct(F.col("id"), F.col("status")).alias("_acct")
    )
    matched = inputs.withColumn("_match", F.lower("email")).join(accounts, "_match", "left")
    best = matched.groupBy("email").agg(F.min("_acct").alias("_acct"))
    return best.select(
        "email",
        F.col("_acct.id").alias("user_id"),
        F.when(F.col("_acct").isNull(), "unknown")
        .when(F.col("_acct.status") == "active", "active")
        .otherwise("inactive")
        .alias("result"),
    )


def active_plans(t: BillingTables) -> DataFrame:
    """Plans open for sale (``is_active`` true; NULL is not active), cheapest first."""
    return (
        t.plans.where(F.col("is_active") == F.lit(True))
        .select("id", "name", "slug", "price", "billing_cycle")
        .orderBy("price", "id")
    )


def plan_details(t: BillingTables, keys: DataFrame) -> DataFrame:
    """Whole plan rows for the requested ids, inactive plans included."""
    return t.plans.join(_key_column(keys, "id"), "id", "left_semi")


def _plan_attrs(t: BillingTables, *cols: str, prefix: str = "") -> DataFrame:
    names = {"name": "plan_name"}
    return t.small("plans").select(
        F.col("id").alias("plan_id"), *[F.col(c).alias(prefix + names.get(c, c)) for c in cols]
    )


def user_subscriptions(t: BillingTables, keys: DataFrame | None = None) -> DataFrame:
    """Live subscriptions with their plan's name, price, cycle and features, newest first."""
    s = t.subscriptions.where(F.col("status").isin(*LIVE_STATUSES))
    if keys is not None:
        s = s.join(_key_column(keys, "user_id"), "user_id", "left_semi")
    plans = _plan_attrs(t, "name", "price", "billing_cycle", "features")
    return (
        s.join(plans, "plan_id", "inner")
        .select(
            "id", "user_id", "plan_id", "status", "current_period_start", "current_period_end",
            "trial_end", "cancel_at_period_end", "auto_renew", "started_at",
            "plan_name", "price", "billing_cycle", "features",
        )
        .orderBy(F.desc("started_at"), "id")
    )


def _accounts(t: BillingTables) -> DataFrame:
    return t.users.select(
        F.col("id").alias("user_id"), F.col("email").alias("user_email"), "full_name"
    )


def all_subscriptions(t: BillingTables) -> DataFrame:
    """Every subscription with account email, name and plan name, newest first."""
    s = t.subscriptions
    return (
        s.join(_accounts(t), "user_id", "inner")
        .join(_plan_attrs(t, "name"), "plan_id", "inner")
        .select(
            "id", "user_id", "plan_id", "status", "current_period_start", "current_period_end",
            "auto_renew", "user_email", "full_name", "plan_name",
        )
        .orderBy(F.desc("started_at"), "id")
    )


def history_report(t: BillingTables, actor_id: str | None = None, role: str | None = None) -> DataFrame:
    """Lifecycle log with old and new plan names, newest first, scoped to an actor.

    With no actor every row is visible. Copies of a history row count once.
    """
    h = t.subscription_history
    if role is not None:
        h = scope_rows(h, actor_id, role)
    h = h.distinct()
    names = t.small("plans").select("id", "name")
    old = names.select(F.col("id").alias("old_plan_id"), F.col("name").alias("old_plan_name"))
    new = names.select(F.col("id").alias("new_plan_id"), F.col("name").alias("new_plan_name"))
    return (
        h.join(old, "old_plan_id", "left")
        .join(new, "new_plan_id", "left")
        .select(*HISTORY_COLUMNS, "old_plan_name", "new_plan_name")
        .orderBy(F.desc("created_at"), "id")
    )


def _invoice_plan_names(t: BillingTables) -> DataFrame:
    """Current plan name of each subscription: ``subscription_id -> plan_name``."""
    subs = t.subscriptions.select(F.col("id").alias("subscription_id"), "plan_id")
    return subs.join(_plan_attrs(t, "name"), "plan_id", "inner").select("subscription_id", "plan_name")


def user_invoices(t: BillingTables, keys: DataFrame | None = None) -> DataFrame:
    """Invoices with the name of the linked subscription's plan today, newest first."""
    inv = t.invoices
    if keys is not None:
        inv = inv.join(_key_column(keys, "user_id"), "user_id", "left_semi")
    return (
        inv.join(_invoice_plan_names(t), "subscription_id", "left")
        .select(*INVOICE_COLUMNS, "plan_name")
        .orderBy(F.desc("created_at"), "id")
    )


def _invoices_with_accounts(t: BillingTables, invoices: DataFrame | None = None) -> DataFrame:
    inv = t.invoices if invoices is None else invoices
    return (
        inv.join(_accounts(t), "user_id", "inner")
        .join(_invoice_plan_names(t), "subscription_id", "left")
        .select(*INVOICE_COLUMNS, "user_email", "full_name", "plan_name")
    )


def all_invoices(t: BillingTables) -> DataFrame:
    """Invoices of known accounts with email, name and current plan name, newest first."""
    return _invoices_with_accounts(t).orderBy(F.desc("created_at"), "id")


def outstanding_invoices(t: BillingTables) -> DataFrame:
    """Invoices exactly ``sent`` or ``overdue``, earliest due first, with no limit."""
    inv = t.invoices.where(F.col("status").isin(*OUTSTANDING_STATUSES))
    return _invoices_with_accounts(t, inv).orderBy("due_date", "id")


def _visible_invoices(
    t: BillingTables, keys: DataFrame | None, actor_id: str | None, role: str | None
) -> DataFrame:
    inv = t.invoices
    if keys is not None:
        inv = inv.join(_key_column(keys, "id"), "id", "left_semi")
    if role is not None:
        inv = scope_rows(inv, actor_id, role)
    return inv


ITEM_FIELDS = ["id", "description", "quantity", "unit_price", "amount", "item_type", "created_at"]


def invoice_details(
    t: BillingTables,
    keys: DataFrame | None = None,
    actor_id: str | None = None,
    role: str | None = None,
) -> DataFrame:
    """One document per invoice: ``all_invoices`` columns plus its lines nested.

    Lines are grouped per invoice (ordered by ``created_at`` then ``id``) and
    joined on the invoice id; an invoice with no lines gets ``[]``.
    """
    inv = _invoices_with_accounts(t, _visible_invoices(t, keys, actor_id, role))
    items = t.invoice_items
    nested = items.groupBy("invoice_id").agg(
        F.sort_array(F.collect_list(F.struct("created_at", "id", *ITEM_FIELDS[1:6]))).alias("_lines")
    )
    nested = nested.select(
        F.col("invoice_id").alias("id"),
        F.transform(
            "_lines", lambda x: F.struct(*[x[c].alias(c) for c in ITEM_FIELDS])
        ).alias("items"),
    )
    empty = F.array().cast(
        "array<struct<id:string,description:string,quantity:int,unit_price:decimal(10,2),"
        "amount:decimal(10,2),item_type:string,created_at:timestamp>>"
    )
    return inv.join(nested, "id", "left").withColumn("items", F.coalesce("items", empty))


def invoice_lines(
    t: BillingTables,
    keys: DataFrame | None = None,
    actor_id: str | None = None,
    role: str | None = None,
) -> DataFrame:
    """Flat lines of the invoices the actor may see, oldest first."""
    visible = _visible_invoices(t, keys, actor_id, role).select(F.col("id").alias("invoice_id"))
    items = t.invoice_items
    return items.join(visible, "invoice_id", "left_semi").select(*items.columns).orderBy("created_at", "id")


def _distinct_payments(t: BillingTables) -> DataFrame:
    return t.payments.distinct()


def _invoice_refs(t: BillingTables) -> DataFrame:
    return t.invoices.select(
        F.col("id").alias("invoice_id"), "invoice_number", F.col("total").alias("invoice_total")
    )


def user_payments(t: BillingTables, keys: DataFrame | None = None) -> DataFrame:
    """Payments of known invoices with invoice number and total, newest first."""
    p = t.payments
    if keys is not None:
        p = p.join(_key_column(keys, "user_id"), "user_id", "left_semi")
    return (
        p.distinct()
        .join(_invoice_refs(t), "invoice_id", "inner")
        .select(*PAYMENT_COLUMNS, "invoice_number", "invoice_total")
        .orderBy(F.desc("created_at"), "id")
    )


def search_payments(
    t: BillingTables,
    status: str | None = None,
    method: str | None = None,
    start_date: str | None = None,
    end_date: str | None = None,
) -> DataFrame:
    """Staff payment search; given filters are ANDed, and the whole end day counts."""
    p = t.payments
    if status is not None:
        p = p.where(F.col("payment_status") == status)
    if method is not None:
        p = p.where(F.col("payment_method") == method)
    if start_date is not None:
        p = p.where(F.col("created_at") >= F.lit(start_date).cast("date").cast("timestamp"))
    if end_date is not None:
        p = p.where(
            F.col("created_at") < F.date_add(F.lit(end_date).cast("date"), 1).cast("timestamp")
        )
    return (
        p.distinct()
        .join(_invoice_refs(t).drop("invoice_total"), "invoice_id", "inner")
        .join(_accounts(t), "user_id", "inner")
        .select(*PAYMENT_COLUMNS, "invoice_number", "user_email", "full_name")
        .orderBy(F.desc("created_at"), "id")
    )


def payment_details(
    t: BillingTables,
    keys: DataFrame | None = None,
    actor_id: str | None = None,
    role: str | None = None,
) -> DataFrame:
    """Payments with invoice number and total, account email and name, scoped."""
    p = t.payments
    if keys is not None:
        p = p.join(_key_column(keys, "id"), "id", "left_semi")
    if role is not None:
        p = scope_rows(p, actor_id, role)
    return (
        p.distinct()
        .join(_invoice_refs(t), "invoice_id", "inner")
        .join(_accounts(t), "user_id", "inner")
        .select(*PAYMENT_COLUMNS, "invoice_number", "invoice_total", "user_email", "full_name")
    )


def _newest(rows: DataFrame, time: str, k: int, valid: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The ``k`` newest rows that ``valid`` lets through, ties by id.

    Looks at the last day first and at ever longer spans until there are enough
    rows, so that files of older rows are skipped and not joined with anything.
    """
    newest = rows.agg(F.max(time)).first()[0]
    for days in SPANS if newest is not None else ():
        recent = rows.where(F.col(time) >= F.lit(newest - timedelta(days=days)))
        if valid(recent).select("id").distinct().limit(k).count() == k:
            rows = recent
            break
    return valid(rows).orderBy(F.desc(time), "id").limit(k)


def recent_subscriptions(t: BillingTables, k: int = 10) -> DataFrame:
    """The ``k`` latest-started subscriptions of any status with account and plan."""
    s = t.subscriptions.select("id", "user_id", "plan_id", "status", "started_at", "current_period_end")

    def described(rows: DataFrame) -> DataFrame:
        return rows.join(_accounts(t), "user_id", "inner").join(_plan_attrs(t, "name", "price"), "plan_id", "inner")

    return _newest(s, "started_at", k, described).select(
        "id", "status", "started_at", "current_period_end", "user_email", "full_name", "plan_name", "price"
    )


def recent_payments(t: BillingTables, k: int = 10) -> DataFrame:
    """The ``k`` latest payment attempts of any status, with invoice number and account. Copies count once."""

    def described(rows: DataFrame) -> DataFrame:
        invoices = _invoice_refs(t).drop("invoice_total")
        return rows.distinct().join(invoices, "invoice_id", "inner").join(_accounts(t), "user_id", "inner")

    return _newest(t.payments, "created_at", k, described).select(
        *PAYMENT_COLUMNS, "invoice_number", "user_email", "full_name"
    )


def notification_inbox(t: BillingTables, unread_only: bool = False, k: int = 50) -> DataFrame:
    """Each account's newest ``k`` notifications, ranked 1 = newest.

    The rank is ``dense_rank`` over ``(created_at desc, id)``, so exact copies
    tie and are dropped after the limit. Spark runs the ``rank <= k`` filter as
    a partial group limit before the shuffle, so even the largest inbox moves
    at most ``k`` rows per input task.
    """
    n = t.notifications
    if unread_only:
        n = n.where(F.col("is_read") == F.lit(False))
    ranked = top_k_per_key(
        n, ["user_id"], [F.desc("created_at"), F.asc("id")], k, ties_share_rank=True
    )
    # Copies share user_id, so de-duplicating on (user_id, id) reuses the
    # window's partitioning instead of shuffling again.
    return ranked.dropDuplicates(["user_id", "id"]).select(
        *NOTIFICATION_COLUMNS, F.col("rank").cast("int").alias("rank")
    )


def current_subscriptions(t: BillingTables, live_only: bool = True) -> DataFrame:
    """Each account's latest subscription by ``started_at`` (ties by id), with its plan.

    Subscriptions whose plan is missing are ignored. The per-account top-1 is a
    group limit, executed partially before the shuffle.
    """
    s = t.subscriptions
    if live_only:
        s = s.where(F.col("status").isin(*LIVE_STATUSES))
    plans = _plan_attrs(t, "name", "price", "billing_cycle", "features")
    with_plan = s.join(plans, "plan_id", "inner")
    latest = top_k_per_key(with_plan, ["user_id"], [F.desc("started_at"), F.asc("id")], 1)
    return latest.select(
        "user_id", "id", "plan_id", "status", "current_period_start", "current_period_end",
        "trial_end", "auto_renew", "started_at", "plan_name", "price", "billing_cycle", "features",
    )


# Reference SQL (DuckDB) for the listings.

LIST_USERS_SQL = "SELECT id, email, full_name, role, status, created_at FROM users"

ACTIVE_PROFILES_SQL = "SELECT id, email, full_name, role, status FROM users WHERE status = 'active'"

RESOLVE_ACCOUNTS_SQL = """
WITH inputs AS (SELECT DISTINCT email FROM registrations WHERE email IS NOT NULL),
m AS (
  SELECT i.email, min(u.id) AS user_id FROM inputs i
  LEFT JOIN users u ON lower(u.email) = lower(i.email) GROUP BY i.email
)
SELECT m.email, m.user_id,
       CASE WHEN m.user_id IS NULL THEN 'unknown'
            WHEN u.status = 'active' THEN 'active' ELSE 'inactive' END AS result
FROM m LEFT JOIN users u ON u.id = m.user_id
"""

ACTIVE_PLANS_SQL = """
SELECT id, name, slug, price, billing_cycle FROM plans WHERE is_active ORDER BY price, id
"""

PLAN_DETAILS_SQL = """
SELECT * FROM plans WHERE id IN (SELECT plan_id FROM subscriptions)
"""

INVOICE_LINES_SQL = """
SELECT * FROM invoice_items WHERE invoice_id IN (SELECT id FROM invoices) ORDER BY created_at, id
"""

NOTIFICATION_INBOX_SQL = """
SELECT * FROM (
  SELECT n.*, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id)::INTEGER AS rank
  FROM (SELECT DISTINCT * FROM notifications) n
) WHERE rank <= 50
"""

CURRENT_SUBSCRIPTIONS_SQL = """
SELECT user_id, id, plan_id, status, current_period_start, current_period_end, trial_end, auto_renew,
       started_at, plan_name, price, billing_cycle, features
FROM (
  SELECT s.*, p.name AS plan_name, p.price, p.billing_cycle, p.features,
         row_number() OVER (PARTITION BY s.user_id ORDER BY s.started_at DESC, s.id) AS rn
  FROM subscriptions s JOIN plans p ON p.id = s.plan_id
  WHERE s.status IN ('active', 'trial')
) WHERE rn = 1
"""
