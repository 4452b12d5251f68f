"""What the lifecycle log tells about the past: subscription states over time, recurring revenue and churn.

The log holds events, not states. Monthly reports first reduce it to the last
status and plan that each subscription got in a month, a partial aggregate. A
subscription then has one row for each month in which something happened to it,
and none for quiet months: totals are carried over those by running sums.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billbook.functions.billing import LIVE_STATUSES, SUM, as_of_timestamp
from billbook.functions.clock import month_start, report_clock
from billbook.functions.distributed import last_before
from billbook.sources.tables import BillingTables

ENDING_ACTIONS = ("cancelled", "expired")


def monthly_states(t: BillingTables, as_of=None) -> DataFrame:
    """Each subscription's state before and after every month with log rows up to ``as_of``.

    Columns: ``subscription_id, month`` (its first day), ``status_before``,
    ``plan_before``, ``status``, ``plan_id`` and ``ended``, whether a cancellation
    or expiry was logged in the month. A state is the last status and the last plan
    logged so far; log rows without them leave the state as it is. Copies of a
    log row count once.
    """
    log = t.subscription_history.select("id", "subscription_id", "action", "new_status", "new_plan_id", "created_at")
    log = log.where(F.col("created_at") <= as_of_timestamp(report_clock(as_of))).distinct()
    at = F.struct("created_at", "id")

    def last_known(value: str) -> Column:
        return F.max_by(value, F.when(F.col(value).isNotNull(), at))

    changes = log.groupBy("subscription_id", F.trunc("created_at", "MM").alias("month")).agg(
        last_known("new_status").alias("new_status"),
        last_known("new_plan_id").alias("new_plan_id"),
        F.coalesce(F.bool_or(F.col("action").isin(*ENDING_ACTIONS)), F.lit(False)).alias("ended"),
    )
    months = Window.partitionBy("subscription_id").orderBy("month")
    earlier = months.rowsBetween(Window.unboundedPreceding, -1)
    return changes.select(
        "subscription_id",
        "month",
        F.last("new_status", ignorenulls=True).over(earlier).alias("status_before"),
        F.last("new_plan_id", ignorenulls=True).over(earlier).alias("plan_before"),
        F.last("new_status", ignorenulls=True).over(months).alias("status"),
        F.last("new_plan_id", ignorenulls=True).over(months).alias("plan_id"),
        "ended",
    )


def months_until(first_month: Column, clock: datetime) -> Column:
    """The first days of all months from ``first_month`` to the clock's; none if that is earlier."""
    last = F.lit(month_start(clock).date())
    return F.when(first_month <= last, F.sequence(first_month, last, F.expr("interval 1 month")))


def monthly_price(price: Column, cycle: Column) -> Column:
    """What a plan brings in per month: a yearly price counts by the twelfth part, other cycles do not recur."""
    return F.when(cycle == "monthly", price).when(cycle == "yearly", F.round(price / 12, 2)).otherwise(0).cast(SUM)


def mrr_movements(t: BillingTables, as_of=None) -> DataFrame:
    """Monthly recurring revenue from opening to closing, with what moved it, for every month of the log.

    A live subscription counts with its plan's monthly price. Its change over a
    month is new revenue if it opened at nothing, churn if it closed at nothing,
    and otherwise expansion or contraction.
    """
    clock = report_clock(as_of)
    prices = t.small("plans").select(
        F.col("id").alias("plan_id"), monthly_price(F.col("price"), F.col("billing_cycle")).alias("mrr")
    ).dropDuplicates(["plan_id"])
    states = monthly_states(t, as_of).join(prices, "plan_id", "left")
    closing = F.when(F.col("status").isin(*LIVE_STATUSES), F.col("mrr"))
    in_order = Window.partitionBy("subscription_id").orderBy("month")
    states = states.select("subscription_id", "month", F.coalesce(closing, F.lit(0)).cast(SUM).alias("closed"))
    moved = states.withColumn("opened", F.coalesce(F.lag("closed").over(in_order), F.lit(0)).cast(SUM))
    opened, closed = F.col("opened"), F.col("closed")

    def total(condition: Column, amount: Column, name: str) -> Column:
        return F.sum(F.when(condition, amount).otherwise(0)).alias(name)

    movements = moved.groupBy("month").agg(
        total(opened == 0, closed, "new_mrr"),
        total((opened != 0) & (closed > opened), closed - opened, "expansion"),
        total((closed != 0) & (closed < opened), opened - closed, "contraction"),
        total(closed == 0, opened, "churned"),
    )
    calendar = movements.agg(F.min("month").alias("first")).select(F.explode(months_until(F.col("first"), clock)).alias("month"))
    # From here on there is one row for each calendar month.
    all_months = calendar.join(movements, "month", "left").fillna(0)
    change = F.col("new_mrr") + F.col("expansion") - F.col("contraction") - F.col("churned")
    end = F.sum(change).over(Window.orderBy("month"))
    return all_months.select(
        F.date_format("month", "yyyy-MM").alias("month"),
        (end - change).cast(SUM).alias("opening"),
        *[F.col(name).cast(SUM).alias(name) for name in ("new_mrr", "expansion", "contraction", "churned")],
        end.cast(SUM).alias("closing"),
    )


def churn_rate_by_plan(t: BillingTables, as_of=None) -> DataFrame:
    """Per month and plan, how many subscriptions were live at its start and which share of them ended in it.

    A subscription counts once a month, under its plan at the start, also if it is
    revived later. Those without a known plan form a group of their own.
    """
    clock = report_clock(as_of)
    states = monthly_states(t, as_of)
    was_live = F.coalesce(F.col("status_before").isin(*LIVE_STATUSES), F.lit(False))
    is_live = F.coalesce(F.col("status").isin(*LIVE_STATUSES), F.lit(False))
    following = F.add_months("month", 1)

    def counted(month: Column, plan: str, live: Column, churned: Column) -> Column:
        return F.struct(
            month.alias("month"), F.col(plan).alias("plan_id"), live.cast("long").alias("live"), churned.cast("long").alias("churned")
        )

    parts = F.array(
        counted(following, "plan_id", is_live.cast("int"), F.lit(0)),
        counted(following, "plan_before", -was_live.cast("int"), F.lit(0)),
        counted(F.col("month"), "plan_before", F.lit(0), (was_live & F.col("ended")).cast("int")),
    )
    changes = states.select(F.inline(parts)).groupBy("month", "plan_id").agg(F.sum("live").alias("live"), F.sum("churned").alias("churned"))
    # Quiet months get a row that changes nothing.
    quiet = changes.groupBy("plan_id").agg(F.min("month").alias("first")).select(
        F.explode(months_until(F.col("first"), clock)).alias("month"), "plan_id", F.lit(0).alias("live"), F.lit(0).alias("churned")
    )
    monthly = changes.unionByName(quiet).groupBy("month", "plan_id").agg(F.sum("live").alias("live"), F.sum("churned").alias("churned"))
    live = F.sum("live").over(Window.partitionBy("plan_id").orderBy("month"))
    rates = monthly.withColumn("live_at_start", live).where(
        (F.col("live_at_start") > 0) & (F.col("month") <= F.lit(month_start(clock).date()))
    )
    names = t.small("plans").select(F.col("id").alias("plan_id"), F.col("name").alias("plan_name")).dropDuplicates(["plan_id"])
    return rates.join(names, "plan_id", "left").select(
        F.date_format("month", "yyyy-MM").alias("month"),
        "plan_id",
        "plan_name",
        "live_at_start",
        "churned",
        (F.col("churned") / F.col("live_at_start")).alias("churn_rate"),
    )


def subscription_timeline(t: BillingTables) -> DataFrame:
    """Unbroken periods of one status and plan per subscription, from its first log row on.

    ``valid_to`` is where the next period begins, NULL for the last one. Of several
    log rows at one moment the state after the last counts. A subscription with a
    very long log is spread over many tasks.
    """
    log = t.subscription_history.select("id", "subscription_id", "new_status", "new_plan_id", "created_at")
    log = log.where(F.col("created_at").isNotNull()).distinct()
    values = {"status": F.col("new_status"), "plan_id": F.col("new_plan_id")}
    known = last_before(log, ["subscription_id"], ["created_at", "id"], values)
    state = F.struct(
        F.coalesce("new_status", "status").alias("status"), F.coalesce("new_plan_id", "plan_id").alias("plan_id")
    )
    moments = known.groupBy("subscription_id", F.col("created_at").alias("valid_from")).agg(F.max_by(state, "id").alias("state"))
    changes = last_before(moments, ["subscription_id"], ["valid_from"], {"previous": F.col("state")})
    changes = changes.where(F.col("previous").isNull() | ~F.col("state").eqNullSafe(F.col("previous")))
    backwards = changes.withColumn("until_now", -F.unix_micros("valid_from"))
    periods = last_before(backwards, ["subscription_id"], ["until_now"], {"valid_to": F.col("valid_from")})
    return periods.select("subscription_id", "valid_from", "valid_to", "state.status", "state.plan_id")
