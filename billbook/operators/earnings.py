"""What invoices say over time: revenue earned and deferred, cohorts, statements, gaps in billing, and a forecast.

Invoices that behave alike are counted before anything is spread over months: even
a very large ledger has few different pairs of period and amount, and few
different days on which the subscriptions of one plan end.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billbook.functions.billing import OUTSTANDING_STATUSES, SUM, add_months_rolling, as_of_timestamp, renewal_cycle_months
from billbook.functions.clock import add_calendar_months, month_start, report_clock
from billbook.operators.invoicing import price_invoice
from billbook.sources.tables import BillingTables

ONE_MONTH = "interval 1 month"


def _month(day: str | Column) -> Column:
    return F.trunc(day, "MM")


def _month_text() -> Column:
    return F.date_format("month", "yyyy-MM")


def _rounded_share(passed: str) -> Column:
    """``cents`` times ``passed`` / ``days`` in whole cents, halves away from zero. The product is held in full."""
    return F.expr(f"if(cents < 0, -1, 1) * ((2 * abs(cents) * {passed} + days) div (2 * days))")


def revenue_recognition(t: BillingTables, as_of=None) -> DataFrame:
    """Revenue collected, earned and deferred per month, quiet months included.

    A paid invoice's total is earned evenly over the days of its period; without
    such days, on the day it was paid. What is earned by a month's end is rounded
    to cents, and a month earns what that grew by, so that an invoice's months add
    up to its total. ``deferred`` is all that was collected less all that was
    earned so far.
    """
    last_month = F.lit(month_start(report_clock(as_of)).date())
    paid_day = F.coalesce(F.to_date("paid_at"), F.col("due_date"))
    has_days = F.coalesce(F.col("period_end") > F.col("period_start"), F.lit(False))
    paid = t.invoices.where((F.col("status") == "paid") & paid_day.isNotNull()).select(
        _month(paid_day).alias("month"),
        F.when(has_days, F.col("period_start")).otherwise(paid_day).alias("start"),
        F.when(has_days, F.col("period_end")).otherwise(F.date_add(paid_day, 1)).alias("end"),
        (F.col("total") * 100).cast("decimal(20,0)").alias("cents"),
    )
    alike = paid.groupBy("month", "start", "end", "cents").agg(F.count(F.lit(1)).alias("invoices"))
    collected = alike.select("month", (F.col("cents") * F.col("invoices")).alias("collected"), F.lit(0).alias("earned"))

    periods = alike.groupBy("start", "end", "cents").agg(F.sum("invoices").alias("invoices"))
    first, last = _month("start"), F.least(_month(F.date_sub("end", 1)), last_month)
    months = F.explode(F.when(first <= last, F.sequence(first, last, F.expr(ONE_MONTH))))
    spread = periods.select("*", F.datediff("end", "start").alias("days"), months.alias("month"))

    def passed(day: Column) -> Column:
        return F.greatest(F.lit(0), F.least(F.col("days"), F.datediff(day, "start")))

    spread = spread.withColumns({"before": passed(F.col("month")), "after": passed(F.add_months("month", 1))})
    grown = _rounded_share("after") - _rounded_share("before")
    earned = spread.select("month", F.lit(0).alias("collected"), (grown * F.col("invoices")).alias("earned"))

    monthly = _with_quiet_months(collected.unionByName(earned), [], ["collected", "earned"], last_month)
    so_far = Window.orderBy("month")  # one row for each calendar month
    deferred = F.sum(F.col("collected") - F.col("earned")).over(so_far)
    amounts = {"collected": F.col("collected"), "earned": F.col("earned"), "deferred": deferred}
    return monthly.select(_month_text().alias("month"), *[(cents * F.expr("0.01BD")).cast(SUM).alias(name) for name, cents in amounts.items()])


def _with_quiet_months(rows: DataFrame, keys: list[str], values: list[str], last_month: Column) -> DataFrame:
    """Sums of ``values`` per key and month, from each key's first month to ``last_month``, with zeros for quiet ones."""
    sums = [F.sum(name).alias(name) for name in values]
    monthly = rows.groupBy(*keys, "month").agg(*sums)
    first = monthly.groupBy(*keys).agg(F.min("month").alias("first"))
    calendar = F.when(F.col("first") <= last_month, F.sequence("first", last_month, F.expr(ONE_MONTH)))
    quiet = first.select(*keys, F.explode(calendar).alias("month"), *[F.lit(0).alias(name) for name in values])
    return monthly.where(F.col("month") <= last_month).unionByName(quiet).groupBy(*keys, "month").agg(*sums)


def cohort_revenue(t: BillingTables, as_of=None) -> DataFrame:
    """What accounts that first paid in the same month have brought in, month after month.

    Counts paid invoices above zero with a payment time up to ``as_of``. Every
    cohort has a row for each month from its own on, also without payments.
    """
    clock = report_clock(as_of)
    last_month = F.lit(month_start(clock).date())
    paid = t.invoices.where((F.col("status") == "paid") & (F.col("total") > 0) & (F.col("paid_at") <= as_of_timestamp(clock)))
    accounts = paid.groupBy("user_id", _month("paid_at").alias("month")).agg(F.sum("total").alias("revenue"))
    # An account has one row for each month in which it paid.
    accounts = accounts.withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
    monthly = accounts.select("cohort", "month", F.lit(1).alias("paying_accounts"), "revenue")
    monthly = _with_quiet_months(monthly, ["cohort"], ["paying_accounts", "revenue"], last_month)
    so_far = Window.partitionBy("cohort").orderBy("month")
    size = F.first("paying_accounts").over(so_far)
    brought = F.sum("revenue").over(so_far)
    return monthly.select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
        F.round(F.months_between("month", "cohort")).cast("int").alias("months_since"),
        size.alias("cohort_size"),
        "paying_accounts",
        F.col("revenue").cast(SUM).alias("revenue"),
        brought.cast(SUM).alias("cumulative_revenue"),
        F.round(brought.cast(SUM) / size, 2).cast(SUM).alias("value_per_account"),
    )


def account_statements(t: BillingTables, as_of=None) -> DataFrame:
    """What each account owed at the start of a month, what was billed and paid in it, and what it owed at the end.

    Counts sent, overdue and paid invoices. An account has a row for each month in
    which something was billed or paid, and for quiet months while it owes or is
    owed something.
    """
    clock = report_clock(as_of)
    billed_on = F.coalesce(F.to_date("created_at"), F.col("due_date"))
    paid_on = F.when(F.col("status") == "paid", F.coalesce(F.to_date("paid_at"), billed_on))
    nothing = F.lit(0).cast("decimal(18,2)")
    total = F.col("total").cast("decimal(18,2)")

    def entry(day: Column, billed: Column, paid: Column) -> Column:
        return F.struct(day.alias("day"), billed.alias("billed"), paid.alias("paid"))

    entries = F.array(entry(billed_on, total, nothing), entry(paid_on, nothing, total))
    counted = t.invoices.where(F.col("status").isin("paid", *OUTSTANDING_STATUSES))
    days = counted.select("user_id", F.inline(entries)).where(F.col("day") <= F.lit(clock.date()))
    months = days.groupBy("user_id", _month("day").alias("month")).agg(F.sum("billed").alias("billed"), F.sum("paid").alias("paid"))
    in_order = Window.partitionBy("user_id").orderBy("month")
    following = F.add_months(F.lit(month_start(clock).date()), 1)
    months = months.withColumns({
        "closing": F.sum(F.col("billed") - F.col("paid")).over(in_order),
        "until": F.add_months(F.coalesce(F.lead("month").over(in_order), following), -1),
    })
    last = F.when(F.col("closing") != 0, F.col("until")).otherwise(F.col("month"))
    listed = months.select("*", F.posexplode(F.sequence("month", last, F.expr(ONE_MONTH))).alias("quiet", "day"))
    active = F.col("quiet") == 0

    def amount(value: Column) -> Column:
        return F.when(active, value).otherwise(0)

    return listed.select(
        "user_id",
        F.date_format("day", "yyyy-MM").alias("month"),
        (F.col("closing") - amount(F.col("billed") - F.col("paid"))).cast(SUM).alias("opening"),
        amount(F.col("billed")).cast(SUM).alias("billed"),
        amount(F.col("paid")).cast(SUM).alias("paid"),
        F.col("closing").cast(SUM).alias("closing"),
    )


def unbilled_service(t: BillingTables, as_of=None) -> DataFrame:
    """Unbroken stretches of service days that no invoice covers.

    Service runs from the start of a subscription to its end, or to the day of
    ``as_of`` while it lasts. Cancelled invoices cover nothing, and neither do those
    without both dates; overlaps don't matter.
    """
    today = F.lit(report_clock(as_of).date())
    ended = F.when(F.col("status").isin("cancelled", "expired", "suspended"), F.coalesce(
        F.when(F.col("status") == "cancelled", F.to_date("cancelled_at"))
        .when(F.col("status") == "expired", F.to_date("expired_at"))
        .otherwise(F.to_date("suspended_at")),
        F.col("current_period_end"),
    ))
    service = t.subscriptions.select(
        F.col("id").alias("subscription_id"),
        "user_id",
        F.coalesce(F.to_date("started_at"), F.col("current_period_start")).alias("begins"),
        F.least(F.coalesce(ended, today), today).alias("ends"),
    ).where("begins < ends")
    valid = F.coalesce(F.col("status") != "cancelled", F.lit(True)) & (F.col("period_start") < F.col("period_end"))
    # At most one row for each day, however many invoices a subscription has.
    billed = t.invoices.where(valid).groupBy("subscription_id", F.col("period_start").alias("day")).agg(F.max("period_end").alias("until"))
    within = service.join(billed, "subscription_id").where("until > begins and day < ends")
    service_ends = service.select("*", F.col("ends").alias("day"), F.col("ends").alias("until"))
    earlier = Window.partitionBy("subscription_id").orderBy("day", "until").rowsBetween(Window.unboundedPreceding, -1)
    gaps = within.unionByName(service_ends).withColumn("reached", F.greatest("begins", F.max("until").over(earlier)))
    return gaps.where("reached < day").select(
        "subscription_id",
        "user_id",
        F.col("reached").alias("unbilled_from"),
        F.col("day").alias("unbilled_until"),
        F.datediff("day", "reached").alias("days"),
    )


def billing_forecast(t: BillingTables, as_of=None, months: int = 12) -> DataFrame:
    """What the daily renewals will bill per month and plan if nobody joins, leaves or changes plan.

    Follows the daily run for every day after ``as_of`` to the end of the last of
    ``months`` calendar months: a subscription that is several periods behind renews
    on consecutive days, and one whose plan has no cycle is billed every day.
    Subscriptions of one plan that end on the same day are followed once.
    """
    clock = report_clock(as_of)
    first_day = clock.date() + timedelta(days=1)
    last_day = add_calendar_months(month_start(clock), months + 1).date() - timedelta(days=1)
    plans = t.small("plans").select(
        F.col("id").alias("plan_id"), F.col("name").alias("plan_name"), F.col("billing_cycle").alias("cycle"),
        price_invoice(F.col("price"), F.lit(0))["total"].alias("total"),
    ).dropDuplicates(["plan_id"])
    due = t.subscriptions.where("status = 'active' and auto_renew").join(t.users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    alike = due.groupBy("plan_id", F.col("current_period_end").alias("ends")).agg(F.count(F.lit(1)).alias("alike"))
    alike = alike.where(F.col("ends") <= F.lit(last_day)).join(plans, "plan_id")

    def run(state: Column, day: Column) -> Column:
        ends = state["ends"]
        return F.when(ends <= day, F.struct(
            add_months_rolling(ends, renewal_cycle_months(F.col("cycle"))).alias("ends"),
            F.concat(state["renewed"], F.array(_month(day))).alias("renewed"),
        )).otherwise(state)

    start = F.struct(F.col("ends"), F.array().cast("array<date>").alias("renewed"))
    days = F.sequence(F.lit(first_day), F.lit(last_day))
    renewed = alike.select("*", F.explode(F.aggregate(days, start, run, lambda state: state["renewed"])).alias("month"))
    monthly = renewed.groupBy("month", "plan_id", "plan_name", "total", "ends", "alike").agg(F.count(F.lit(1)).alias("times"))
    renewals = F.col("times") * F.col("alike")
    return monthly.groupBy("month", "plan_id", "plan_name").agg(
        F.sum(renewals).alias("renewals"),
        F.sum("alike").alias("subscriptions"),
        F.sum(renewals * F.col("total")).cast(SUM).alias("billed"),
    ).withColumn("month", _month_text())
