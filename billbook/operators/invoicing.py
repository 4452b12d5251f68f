"""Invoicing: billing periods, invoice numbers, automatic and manual invoices, lines.

Invoice numbers are ``INV-YYYYMM-NNNN``: one sequence per calendar month shared
by all accounts, continuing from the month's largest existing number. A daily
run creates all its invoices in one month, so a window per month would put the
whole run in one task; numbering instead range-partitions the new invoices
over many tasks and adds each slice's offset (see ``ordinal_within``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billbook.functions.billing import (
    MONEY,
    WIDE_MONEY,
    PAYMENT_TERM_DAYS,
    TAX_RATE,
    add_months_rolling,
    invoice_number_text,
    new_id,
    signup_cycle_months,
    tax_of,
)
from billbook.functions.distributed import ordinal_within
from billbook.operators.outcome import Outcome
from billbook.sources.schemas import INVOICE_ITEMS, INVOICES
from billbook.sources.tables import BillingTables

INVOICE_COLUMNS = [f.name for f in INVOICES.fields]


def billing_periods(requests: DataFrame, plans: DataFrame) -> DataFrame:
    """First period, status and trial end of each subscribe request.

    The period starts on the request's UTC date and lasts one month, one year
    or otherwise a century, with surplus days rolling over. A plan with trial
    days starts a trial (which does not lengthen the period); otherwise the
    subscription is active at once, even unpaid.
    """
    r = requests.distinct()
    p = plans.select(
        F.col("id").alias("plan_id"), "billing_cycle", "trial_days"
    ).dropDuplicates(["plan_id"])
    joined = r.join(p, "plan_id", "inner")
    start = F.to_date("ts")
    trial = F.coalesce(F.col("trial_days"), F.lit(0)) > 0
    return joined.select(
        "request_id",
        "plan_id",
        F.when(trial, "trial").otherwise("active").alias("status"),
        start.alias("current_period_start"),
        add_months_rolling(start, signup_cycle_months(F.col("billing_cycle"))).alias("current_period_end"),
        F.when(trial, F.date_add(start, F.col("trial_days"))).alias("trial_end"),
    )


def invoice_month(created_at) -> F.Column:
    return F.date_format(created_at, "yyyyMM")


def number_invoices(new: DataFrame, existing: DataFrame) -> DataFrame:
    """Assign gap-free invoice numbers to ``new`` (``id``, ``created_at``).

    Per month, numbering continues from the largest numeric suffix among
    existing numbers with exactly that month's prefix (0 if none), in
    ``(created_at, id)`` order. Numbers are padded to four digits, never cut.
    Only the numbers of those months are taken apart. Running numbers may have up
    to 38 digits. Returns ``new`` plus ``invoice_number``.
    """
    with_month = new.withColumn("_month", invoice_month(F.col("created_at")))
    months = with_month.select("_month").distinct()
    number = F.col("invoice_number")
    suffix = F.regexp_extract(number, r"^INV-[0-9]{6}-([0-9]+)$", 1).try_cast("decimal(38,0)")
    bases = (
        existing.where(number.startswith("INV-"))
        .select(F.substring(number, 5, 6).alias("_month"), "invoice_number")
        .join(months, "_month", "left_semi")
        .groupBy("_month")
        .agg(F.max(suffix).alias("_base"))
    )
    numbered = ordinal_within(
        with_month, ["_month"], ["created_at", "id"], out="_seq", small_key_count=True
    )
    # One base per calendar month of the new invoices: bounded by the months
    # they span, never by the number of invoices.
    return (
        numbered.join(F.broadcast(bases), "_month", "left")
        .withColumn(
            "invoice_number",
            invoice_number_text(
                F.col("_month"), F.coalesce(F.col("_base"), F.lit(0)) + F.col("_seq")
            ),
        )
        .drop("_month", "_seq", "_base")
    )


def price_invoice(
    subtotal: F.Column,
    credit: F.Column,
    tax_rate: float = TAX_RATE,
) -> dict[str, F.Column]:
    """Amounts of an automatic invoice: tax on the subtotal before credit, total >= 0.

    Remaining days are not capped, so a credit can be larger than any price;
    all amounts have a type that holds it in full.
    """
    tax = tax_of(subtotal, tax_rate)
    full_credit = F.coalesce(credit, F.lit(0)).cast("decimal(20,2)")
    total = F.greatest(F.lit(0).cast("decimal(20,2)"), (subtotal + tax - full_credit))
    amounts = {"subtotal": subtotal, "tax": tax, "discount": full_credit, "total": total}
    return {name: amount.cast(WIDE_MONEY) for name, amount in amounts.items()}


def auto_invoices(
    t: BillingTables,
    requests: DataFrame,
    operator: str = "auto_invoices",
    tax_rate: float = TAX_RATE,
    term_days: int = PAYMENT_TERM_DAYS,
    numbered: bool = True,
) -> DataFrame:
    """Automatic invoice per billing request, numbered after the stored invoices unless ``numbered`` is false.

    ``requests``: ``request_id, ts, user_id, subscription_id, plan_id,
    period_start, period_end, proration_credit`` and optional ``description``.
    Subtotal is the plan's price, tax 11% of it (rounded half up from the
    binary product), discount the credit, total ``max(0, subtotal + tax -
    discount)``. A zero total is paid at once; otherwise the invoice is sent
    and due in seven days. Notes default to the plan's name and cycle.
    """
    plans = t.small("plans").select(
        F.col("id").alias("plan_id"), F.col("name").alias("_plan_name"), F.col("price").alias("_price"),
        F.col("billing_cycle").alias("_cycle"),
    )
    r = requests
    if "description" not in r.columns:
        r = r.withColumn("description", F.lit(None).cast("string"))
    priced = r.join(plans, "plan_id", "inner")
    amounts = price_invoice(F.col("_price"), F.col("proration_credit"), tax_rate)
    zero = amounts["total"] == F.lit(0)
    rows = priced.select(
        "request_id",
        new_id(F.lit(operator), F.lit("invoices"), F.col("request_id")).alias("id"),
        "user_id",
        "subscription_id",
        amounts["subtotal"].alias("subtotal"),
        amounts["tax"].alias("tax"),
        amounts["discount"].alias("discount"),
        amounts["total"].alias("total"),
        F.lit("IDR").alias("currency"),
        F.col("period_start").cast("date").alias("period_start"),
        F.col("period_end").cast("date").alias("period_end"),
        F.when(zero, "paid").otherwise("sent").alias("status"),
        F.date_add(F.to_date("ts"), term_days).alias("due_date"),
        F.when(zero, F.col("ts")).cast("timestamp").alias("paid_at"),
        F.coalesce(
            F.col("description"),
            F.concat(F.lit("Subscription "), F.col("_plan_name"), F.lit(" - "), F.col("_cycle")),
        ).alias("notes"),
        F.col("ts").cast("timestamp").alias("created_at"),
    )
    rows = number_invoices(rows, t.invoices) if numbered else rows.withColumn("invoice_number", F.lit(None).cast("string"))
    return rows.select("request_id", *INVOICE_COLUMNS)


def create_invoices(t: BillingTables, requests: DataFrame) -> Outcome:
    """The automatic invoices of billing requests together with their lines.

    The result shows each invoice with amounts as the price list has them; one
    too large for that type is NULL there and whole in the written rows.
    """
    invoices = t.keep(auto_invoices(t, requests), "invoices")
    shown = {name: F.col(name).try_cast(MONEY) for name in ("subtotal", "tax", "discount", "total")}
    items = expand_invoice_items(invoices).select(*[f.name for f in INVOICE_ITEMS.fields])
    changes = {"invoices": invoices.drop("request_id"), "invoice_items": items}
    return Outcome(invoices.withColumns(shown).drop("created_at"), changes, added=frozenset(changes))


ITEM_OUTPUT = ["invoice_id", "item_type", "quantity", "unit_price", "amount", "description", "id"]


def expand_invoice_items(invoices: DataFrame, operator: str = "invoice_items") -> DataFrame:
    """Lines of automatic invoices (those with a period), any status.

    Always a ``subscription`` line for the subtotal; a ``tax`` line when tax >
    0; a negative ``proration_credit`` line when discount > 0. Quantity 1 and
    unit price = amount. The credit is not clamped, so lines can sum below a
    zero total.
    """
    auto = invoices.where(F.col("period_start").isNotNull())
    lines = F.array(
        F.struct(
            F.lit("subscription").alias("item_type"),
            F.col("subtotal").alias("amount"),
            F.coalesce(F.col("notes"), F.lit("Subscription")).alias("description"),
            F.lit(True).alias("keep"),
        ),
        F.struct(
            F.lit("tax").alias("item_type"),
            F.col("tax").alias("amount"),
            F.lit("Tax 11%").alias("description"),
            (F.coalesce(F.col("tax"), F.lit(0)) > 0).alias("keep"),
        ),
        F.struct(
            F.lit("proration_credit").alias("item_type"),
            (-F.col("discount")).alias("amount"),
            F.lit("Proration credit from the previous plan").alias("description"),
            (F.coalesce(F.col("discount"), F.lit(0)) > 0).alias("keep"),
        ),
    )
    exploded = auto.select(
        F.col("id").alias("invoice_id"),
        F.col("created_at"),
        F.inline(F.filter(lines, lambda x: x["keep"])),
    )
    return exploded.select(
        "invoice_id",
        "item_type",
        F.lit(1).alias("quantity"),
        F.col("amount").alias("unit_price"),
        "amount",
        "description",
        new_id(F.lit(operator), F.col("invoice_id"), F.col("item_type")).alias("id"),
        "created_at",
    )


def manual_invoices(
    t: BillingTables, requests: DataFrame, term_days: int = PAYMENT_TERM_DAYS
) -> DataFrame:
    """Staff-entered draft invoices with validation and default due terms.

    ``requests``: ``request_id, ts, user_id, subscription_id, subtotal, tax,
    discount, due_days``. Rejections, first match: missing field (user,
    subscription or subtotal), unknown user, unknown subscription; ownership
    of the subscription is not checked. Created invoices are drafts with
    total = subtotal + tax - discount (may be negative), due after
    ``due_days`` or seven days when it is NULL or 0, with no period or lines.
    Amounts have a type that also holds the total of the largest ones.
    """
    r = requests.distinct()
    users = t.users.select(F.col("id").alias("user_id")).distinct().withColumn("_user_ok", F.lit(True))
    subs = (
        t.subscriptions.select(F.col("id").alias("subscription_id"))
        .distinct()
        .withColumn("_sub_ok", F.lit(True))
    )
    j = r.join(users, "user_id", "left").join(subs, "subscription_id", "left")
    reason = (
        F.when(
            F.col("user_id").isNull() | F.col("subscription_id").isNull() | F.col("subtotal").isNull(),
            "missing_field",
        )
        .when(F.col("_user_ok").isNull(), "unknown_user")
        .when(F.col("_sub_ok").isNull(), "unknown_subscription")
    )
    ok = reason.isNull()
    tax = F.coalesce(F.col("tax"), F.lit(0)).cast(WIDE_MONEY)
    discount = F.coalesce(F.col("discount"), F.lit(0)).cast(WIDE_MONEY)
    days = F.coalesce(F.nullif(F.col("due_days"), F.lit(0)), F.lit(term_days))

    def accepted(c):
        return F.when(ok, c)

    return j.select(
        "request_id",
        reason.alias("reason"),
        accepted(F.col("user_id")).alias("user_id"),
        accepted(F.col("subscription_id")).alias("subscription_id"),
        accepted(F.col("subtotal").cast(WIDE_MONEY)).alias("subtotal"),
        accepted(tax).alias("tax"),
        accepted(discount).alias("discount"),
        accepted((F.col("subtotal") + tax - discount).cast(WIDE_MONEY)).alias("total"),
        accepted(F.lit("draft")).alias("status"),
        accepted(F.date_add(F.to_date("ts"), days)).alias("due_date"),
    )


# Reference SQL (DuckDB): first billing period of every subscribe request in the log.
BILLING_PERIODS_SQL = """
WITH r AS (SELECT DISTINCT * FROM subscription_requests WHERE kind = 'subscribe'),
j AS (
  SELECT r.request_id, r.plan_id, CAST(r.ts AT TIME ZONE 'UTC' AS DATE) AS start, p.billing_cycle, p.trial_days
  FROM r JOIN plans p ON p.id = r.plan_id
)
SELECT request_id, plan_id,
       CASE WHEN coalesce(trial_days, 0) > 0 THEN 'trial' ELSE 'active' END AS status,
       start AS current_period_start,
       (date_trunc('month', start)
        + to_months(CASE billing_cycle WHEN 'monthly' THEN 1 WHEN 'yearly' THEN 12 ELSE 1200 END)
        + to_days(day(start) - 1))::DATE AS current_period_end,
       CASE WHEN coalesce(trial_days, 0) > 0 THEN (start + to_days(trial_days))::DATE END AS trial_end
FROM j
"""
