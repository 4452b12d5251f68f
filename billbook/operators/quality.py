"""Data quality: declared-rule violations, key clashes, orphans and reconciliation.

The stored tables come from a database export and carry the database's rules
only by intent. These checks find the rows that break them so loading can
quarantine them and finance can chase them. Every check is a set of filters,
anti joins and aggregates over whole tables; nothing is collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billbook.functions.billing import SUM, parsed_json
from billbook.sources.schemas import STORED_TABLES
from billbook.sources.tables import BillingTables

# Declared rules of the stored tables, per table in column order.
# Required (NOT NULL) columns besides the primary key.
REQUIRED = {
    "users": ["email"],
    "plans": ["name", "slug", "price"],
    "subscriptions": ["user_id", "plan_id", "current_period_start", "current_period_end"],
    "invoices": ["user_id", "invoice_number", "subtotal", "total", "due_date"],
    "invoice_items": ["invoice_id", "description", "unit_price", "amount"],
    "payments": ["invoice_id", "user_id", "amount", "payment_method"],
    "subscription_history": ["subscription_id", "user_id", "action"],
    "notifications": ["user_id", "title", "message"],
}

# Enumerated columns and their allowed values (compared exactly).
ENUMS = {
    "users": {
        "role": ["user", "admin", "finance"],
        "status": ["active", "suspended"],
    },
    "plans": {"billing_cycle": ["monthly", "yearly", "forever"]},
    "subscriptions": {
        "status": ["active", "trial", "past_due", "cancelled", "expired", "suspended"],
    },
    "invoices": {"status": ["draft", "sent", "paid", "overdue", "cancelled", "refunded"]},
    "invoice_items": {
        "item_type": [
            "subscription", "proration_credit", "proration_charge", "tax", "discount", "addon",
        ],
    },
    "payments": {
        "payment_method": ["bank_transfer", "credit_card", "e_wallet", "qris"],
        "payment_status": ["pending", "processing", "completed", "failed", "refunded"],
    },
    "subscription_history": {
        "action": [
            "created", "activated", "upgraded", "downgraded", "renewed", "cancelled",
            "expired", "suspended", "reactivated",
        ],
    },
    "notifications": {
        "type": ["info", "warning", "success", "danger"],
        "category": ["subscription", "payment", "invoice", "system"],
    },
}

# Maximum lengths in characters.
MAX_LENGTH = {
    "users": {"email": 255, "full_name": 100},
    "plans": {"name": 50, "slug": 50},
    "invoices": {"invoice_number": 50, "currency": 3},
    "invoice_items": {"description": 255},
    "payments": {"transaction_id": 100},
    "subscription_history": {"old_status": 20, "new_status": 20},
    "notifications": {"title": 255},
}

# Columns holding JSON documents.
JSON_COLUMNS = {
    "plans": ["features"],
    "payments": ["payment_details"],
    "subscription_history": ["metadata"],
    "notifications": ["metadata"],
}

# Defaults the database fills for omitted columns.
DEFAULTS = {
    "users": {"role": "user", "status": "active"},
    "plans": {"billing_cycle": "monthly", "is_active": True, "trial_days": 0},
    "subscriptions": {"status": "trial"},
    "invoices": {"status": "draft", "currency": "IDR", "tax": 0, "discount": 0},
    "payments": {"payment_status": "pending"},
    "invoice_items": {"quantity": 1, "item_type": "subscription"},
    "notifications": {"type": "info", "category": "system", "is_read": False},
}


def _in_table_order(table: str, columns) -> list[str]:
    order = [f.name for f in STORED_TABLES[table].fields]
    return sorted(columns, key=order.index)


def violation_reason(table: str) -> Column:
    """First broken rule of a row: null, then enum, then length, then JSON checks.

    Within each kind of check the columns are tried in table order. NULL when
    the row conforms.
    """
    checks: list[tuple[Column, str]] = []
    for c in REQUIRED.get(table, []):
        checks.append((F.col(c).isNull(), f"null:{c}"))
    enums = ENUMS.get(table, {})
    for c in _in_table_order(table, enums):
        checks.append((F.col(c).isNotNull() & ~F.col(c).isin(*enums[c]), f"enum:{c}"))
    lengths = MAX_LENGTH.get(table, {})
    for c in _in_table_order(table, lengths):
        checks.append((F.length(F.col(c)) > lengths[c], f"length:{c}"))
    for c in JSON_COLUMNS.get(table, []):
        checks.append((F.col(c).isNotNull() & parsed_json(F.col(c)).isNull(), f"json:{c}"))
    expr = None
    for cond, reason in checks:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr if expr is not None else F.lit(None).cast("string")


def fill_defaults(df: DataFrame, table: str) -> DataFrame:
    """Replace NULLs in defaulted columns with the database's defaults."""
    defaults = DEFAULTS.get(table, {})
    return df.select(
        *[
            F.coalesce(F.col(f.name), F.lit(defaults[f.name]).cast(f.dataType)).alias(f.name)
            if f.name in defaults
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def conform_table(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Split one table's rows into conforming rows (defaults filled) and rejected rows.

    Rejected rows are ``id, reason`` with the first broken rule.
    """
    judged = df.withColumn("_reason", violation_reason(table))
    valid = fill_defaults(judged.where(F.col("_reason").isNull()).drop("_reason"), table)
    rejected = judged.where(F.col("_reason").isNotNull()).select("id", F.col("_reason").alias("reason"))
    return valid, rejected


def conform_rows(t: BillingTables) -> DataFrame:
    """Every stored row breaking its table's rules, with the first broken rule.

    Exact copies of a violating row give one output row.
    """
    parts = []
    for table in STORED_TABLES:
        df = t.table(table)
        flagged = df.select(
            F.lit(table).alias("table_name"), F.col("id"), violation_reason(table).alias("reason")
        ).where(F.col("reason").isNotNull())
        parts.append(flagged)
    return reduce(DataFrame.unionByName, parts).distinct()


UNIQUE_TEXT_KEYS = {"users": "email", "plans": "slug", "invoices": "invoice_number"}


def duplicate_keys(t: BillingTables) -> DataFrame:
    """Key values held by more than one stored row.

    Primary keys compare exactly; email, slug and invoice number compare after
    lower-casing. ``row_count`` counts copies separately and ``distinct_rows``
    counts distinct whole rows. NULL keys form no group.
    """
    parts = []
    for table in STORED_TABLES:
        df = t.table(table)
        whole = F.struct(*[F.col(c) for c in df.columns])
        keys = [("id", F.col("id"))]
        if table in UNIQUE_TEXT_KEYS:
            col = UNIQUE_TEXT_KEYS[table]
            keys.append((col, F.lower(F.col(col))))
        for key_column, key in keys:
            grouped = (
                df.where(key.isNotNull())
                .groupBy(key.alias("key_value"))
                .agg(
                    F.count(F.lit(1)).alias("row_count"),
                    F.count_distinct(whole).alias("distinct_rows"),
                )
                .where(F.col("row_count") > 1)
            )
            parts.append(
                grouped.select(
                    F.lit(table).alias("table_name"),
                    F.lit(key_column).alias("key_column"),
                    "key_value",
                    "row_count",
                    "distinct_rows",
                )
            )
    return reduce(DataFrame.unionByName, parts)


# The ten foreign keys: (child table, column, parent table).
FOREIGN_KEYS = [
    ("subscriptions", "user_id", "users"),
    ("subscriptions", "plan_id", "plans"),
    ("invoices", "user_id", "users"),
    ("invoices", "subscription_id", "subscriptions"),
    ("invoice_items", "invoice_id", "invoices"),
    ("payments", "invoice_id", "invoices"),
    ("payments", "user_id", "users"),
    ("subscription_history", "subscription_id", "subscriptions"),
    ("subscription_history", "user_id", "users"),
    ("notifications", "user_id", "users"),
]


def orphan_rows(t: BillingTables) -> DataFrame:
    """Rows whose non-NULL foreign key names no parent row (anti join per key)."""
    parts = []
    for child, column, parent in FOREIGN_KEYS:
        parent_ids = (t.small("plans") if parent == "plans" else t.table(parent)).select(
            F.col("id").alias("_parent_id")
        )
        rows = t.table(child).where(F.col(column).isNotNull())
        missing = rows.join(parent_ids, rows[column] == parent_ids["_parent_id"], "left_anti")
        parts.append(
            missing.select(
                F.lit(child).alias("table_name"),
                F.col("id"),
                F.lit(column).alias("fk_column"),
                F.col(column).alias("fk_value"),
            )
        )
    return reduce(DataFrame.unionByName, parts).distinct()


def invoice_item_mismatches(t: BillingTables) -> DataFrame:
    """Automatic invoices whose lines do not account for their total.

    Lines are summed per invoice first; an automatic invoice (one with a
    period) mismatches when it has no lines or ``max(0, sum)`` differs from its
    total.
    """
    sums = t.invoice_items.groupBy("invoice_id").agg(
        F.sum("amount").cast(SUM).alias("items_sum"), F.count(F.lit(1)).alias("item_count")
    )
    auto = t.invoices.where(F.col("period_start").isNotNull()).select(
        F.col("id").alias("invoice_id"), "total"
    )
    joined = auto.join(sums, "invoice_id", "left")
    bad = F.col("items_sum").isNull() | (F.greatest(F.lit(0), F.col("items_sum")) != F.col("total"))
    return joined.where(bad).select(
        "invoice_id", "total", "items_sum", F.coalesce("item_count", F.lit(0)).cast("long").alias("item_count")
    )


def payment_reconciliation(t: BillingTables) -> DataFrame:
    """Invoices whose completed payments disagree with their status or total.

    Payments count once per id. Issues, by precedence: paid without payment,
    payment on an unpaid invoice, several payments, amount mismatch.
    """
    completed = (
        t.payments.where(F.col("payment_status") == "completed")
        .groupBy("invoice_id", "id")
        .agg(F.first("amount").alias("amount"))
        .groupBy("invoice_id")
        .agg(
            F.count(F.lit(1)).alias("completed_count"),
            F.sum("amount").cast(SUM).alias("completed_amount"),
        )
    )
    inv = t.invoices.select(F.col("id").alias("invoice_id"), "status", "total")
    joined = inv.join(completed, "invoice_id", "left").select(
        "invoice_id",
        "status",
        "total",
        F.coalesce("completed_count", F.lit(0)).cast("long").alias("completed_count"),
        F.coalesce("completed_amount", F.lit(0)).cast(SUM).alias("completed_amount"),
    )
    n, status = F.col("completed_count"), F.col("status")
    issue = (
        F.when((status == "paid") & (F.col("total") > 0) & (n == 0), "paid_without_payment")
        .when((n > 0) & (~status.isin("paid", "refunded") | status.isNull()), "payment_on_unpaid")
        .when(n > 1, "multiple_payments")
        .when((n == 1) & (F.col("completed_amount") != F.col("total")), "amount_mismatch")
    )
    return joined.withColumn("issue", issue).where(F.col("issue").isNotNull())


# Reference SQL (DuckDB).

DUPLICATE_KEYS_SQL = """
WITH k AS (
  SELECT 'users' AS table_name, 'id' AS key_column, id AS key_value, md5(CAST(u AS VARCHAR)) AS h FROM users u
  UNION ALL SELECT 'users', 'email', lower(email), md5(CAST(u AS VARCHAR)) FROM users u
  UNION ALL SELECT 'plans', 'id', id, md5(CAST(p AS VARCHAR)) FROM plans p
  UNION ALL SELECT 'plans', 'slug', lower(slug), md5(CAST(p AS VARCHAR)) FROM plans p
  UNION ALL SELECT 'subscriptions', 'id', id, md5(CAST(s AS VARCHAR)) FROM subscriptions s
  UNION ALL SELECT 'invoices', 'id', id, md5(CAST(i AS VARCHAR)) FROM invoices i
  UNION ALL SELECT 'invoices', 'invoice_number', lower(invoice_number), md5(CAST(i AS VARCHAR)) FROM invoices i
  UNION ALL SELECT 'invoice_items', 'id', id, md5(CAST(x AS VARCHAR)) FROM invoice_items x
  UNION ALL SELECT 'payments', 'id', id, md5(CAST(p AS VARCHAR)) FROM payments p
  UNION ALL SELECT 'subscription_history', 'id', id, md5(CAST(h AS VARCHAR)) FROM subscription_history h
  UNION ALL SELECT 'notifications', 'id', id, md5(CAST(n AS VARCHAR)) FROM notifications n
)
SELECT table_name, key_column, key_value, count(*)::BIGINT AS row_count, count(DISTINCT h)::BIGINT AS distinct_rows
FROM k WHERE key_value IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

ORPHAN_ROWS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'subscriptions' AS table_name, id, 'user_id' AS fk_column, user_id AS fk_value FROM subscriptions
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'subscriptions', id, 'plan_id', plan_id FROM subscriptions
    WHERE plan_id IS NOT NULL AND plan_id NOT IN (SELECT id FROM plans WHERE id IS NOT NULL)
  UNION ALL SELECT 'invoices', id, 'user_id', user_id FROM invoices
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'invoices', id, 'subscription_id', subscription_id FROM invoices
    WHERE subscription_id IS NOT NULL AND subscription_id NOT IN (SELECT id FROM subscriptions WHERE id IS NOT NULL)
  UNION ALL SELECT 'invoice_items', id, 'invoice_id', invoice_id FROM invoice_items
    WHERE invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT id FROM invoices WHERE id IS NOT NULL)
  UNION ALL SELECT 'payments', id, 'invoice_id', invoice_id FROM payments
    WHERE invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT id FROM invoices WHERE id IS NOT NULL)
  UNION ALL SELECT 'payments', id, 'user_id', user_id FROM payments
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'subscription_history', id, 'subscription_id', subscription_id FROM subscription_history
    WHERE subscription_id IS NOT NULL AND subscription_id NOT IN (SELECT id FROM subscriptions WHERE id IS NOT NULL)
  UNION ALL SELECT 'subscription_history', id, 'user_id', user_id FROM subscription_history
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'notifications', id, 'user_id', user_id FROM notifications
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
)
"""

INVOICE_ITEM_MISMATCHES_SQL = """
SELECT i.id AS invoice_id, i.total, s.items_sum, coalesce(s.item_count, 0)::BIGINT AS item_count
FROM invoices i
LEFT JOIN (
  SELECT invoice_id, sum(amount)::DECIMAL(20,2) AS items_sum, count(*) AS item_count
  FROM invoice_items GROUP BY invoice_id
) s ON s.invoice_id = i.id
WHERE i.period_start IS NOT NULL
  AND (s.items_sum IS NULL OR greatest(0, s.items_sum) <> i.total)
"""

PAYMENT_RECONCILIATION_SQL = """
WITH c AS (
  SELECT invoice_id, count(*)::BIGINT AS completed_count, sum(amount)::DECIMAL(20,2) AS completed_amount
  FROM (SELECT DISTINCT * FROM payments) p WHERE payment_status = 'completed' GROUP BY invoice_id
), j AS (
  SELECT i.id AS invoice_id, i.status, i.total,
         coalesce(c.completed_count, 0)::BIGINT AS completed_count,
         coalesce(c.completed_amount, 0)::DECIMAL(20,2) AS completed_amount
  FROM invoices i LEFT JOIN c ON c.invoice_id = i.id
)
SELECT * FROM (
  SELECT *, CASE
    WHEN status = 'paid' AND total > 0 AND completed_count = 0 THEN 'paid_without_payment'
    WHEN completed_count > 0 AND (status IS NULL OR status NOT IN ('paid', 'refunded')) THEN 'payment_on_unpaid'
    WHEN completed_count > 1 THEN 'multiple_payments'
    WHEN completed_count = 1 AND completed_amount <> total THEN 'amount_mismatch'
  END AS issue FROM j
) WHERE issue IS NOT NULL
"""


def _conform_rows_sql() -> str:
    """DuckDB statement of the declared rules, built from the same rule tables."""

    def q(v: str) -> str:
        return "'" + v.replace("'", "''") + "'"

    parts = []
    for table in STORED_TABLES:
        cases = [f"WHEN {c} IS NULL THEN 'null:{c}'" for c in REQUIRED.get(table, [])]
        enums = ENUMS.get(table, {})
        for c in _in_table_order(table, enums):
            allowed = ", ".join(q(v) for v in enums[c])
            cases.append(f"WHEN {c} IS NOT NULL AND {c} NOT IN ({allowed}) THEN 'enum:{c}'")
        lengths = MAX_LENGTH.get(table, {})
        for c in _in_table_order(table, lengths):
            cases.append(f"WHEN length({c}) > {lengths[c]} THEN 'length:{c}'")
        for c in JSON_COLUMNS.get(table, []):
            cases.append(f"WHEN {c} IS NOT NULL AND NOT coalesce(json_valid({c}), false) THEN 'json:{c}'")
        body = " ".join(cases)
        parts.append(
            f"SELECT '{table}' AS table_name, id, CASE {body} END AS reason FROM {table}"
        )
    union = "\nUNION ALL ".join(parts)
    return f"SELECT DISTINCT * FROM ({union}) WHERE reason IS NOT NULL"


CONFORM_ROWS_SQL = _conform_rows_sql()
