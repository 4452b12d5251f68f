"""The daily billing steps on small tables built here, odd rows included."""

import datetime as dt
from decimal import Decimal

import pytest

from billbook.operators import invoicing
from billbook.plans.changes import TableVersions, apply_changes, change_counts
from billbook.sources import schemas as S
from billbook.sources.tables import BillingTables

AS_OF = "2024-01-31 12:00:00"
D = dt.date
T0 = dt.datetime(2023, 1, 1)

PLANS = [
    # id, name, slug, price, cycle, trial days
    ("p-month", "Plus", "plus", Decimal("299000.00"), "monthly", 7),
    ("p-year", "Annual", "annual", Decimal("2990000.00"), "yearly", 0),
    ("p-free", "Free", "free", Decimal("0.00"), "forever", 0),
    ("p-life", "Lifetime", "lifetime", Decimal("11.50"), "forever", 0),
]


def row(schema, **values):
    return tuple(values.get(f.name) for f in schema.fields)


def tables(spark, subs, invoices=()):
    users = [row(S.USERS, id=f"u{i}", email=f"u{i}@example.com", role="user", status="active", created_at=T0)
             for i in range(1, 20)]
    plans = [row(S.PLANS, id=i, name=n, slug=s, price=p, billing_cycle=c, trial_days=d, is_active=True)
             for i, n, s, p, c, d in PLANS]
    sub_rows = [
        row(S.SUBSCRIPTIONS, id=sid, user_id=u, plan_id=p, status=st, current_period_start=D(2023, 1, 1),
            current_period_end=end, auto_renew=ar, started_at=T0)
        for sid, u, p, st, end, ar in subs
    ]
    inv_rows = [
        row(S.INVOICES, id=iid, user_id="u1", invoice_number=f"INV-202401-{n:04d}", subtotal=Decimal("10.00"),
            total=Decimal("11.10"), status=st, due_date=due, created_at=dt.datetime(2024, 1, 2))
        for n, (iid, st, due) in enumerate(invoices, start=1)
    ]
    frames = {
        "users": spark.createDataFrame(users, S.USERS),
        "plans": spark.createDataFrame(plans, S.PLANS),
        "subscriptions": spark.createDataFrame(sub_rows, S.SUBSCRIPTIONS),
        "invoices": spark.createDataFrame(inv_rows, S.INVOICES),
        "invoice_items": spark.createDataFrame([], S.INVOICE_ITEMS),
        "subscription_history": spark.createDataFrame([], S.SUBSCRIPTION_HISTORY),
        "notifications": spark.createDataFrame([], S.NOTIFICATIONS),
        "payments": spark.createDataFrame([], S.PAYMENTS),
    }
    return BillingTables(spark, None, "parquet", frames)


SUBS = [
    ("expire-active", "u1", "p-month", "active", D(2024, 1, 30), False),
    ("expire-trial", "u2", "p-month", "trial", D(2024, 1, 30), False),
    ("ends-today-no-renew", "u3", "p-month", "active", D(2024, 1, 31), False),
    ("renew-today", "u4", "p-month", "active", D(2024, 1, 31), True),
    ("renew-70-behind", "u5", "p-month", "active", D(2023, 11, 22), True),
    ("renew-30-behind", "u6", "p-month", "active", D(2024, 1, 1), True),
    ("trial-due", "u7", "p-month", "trial", D(2024, 1, 30), True),
    ("remind-1", "u8", "p-year", "active", D(2024, 2, 1), False),
    ("remind-3", "u9", "p-year", "trial", D(2024, 2, 3), True),
    ("two-days", "u10", "p-year", "active", D(2024, 2, 2), True),
    ("unknown-plan", "u11", "p-gone", "active", D(2024, 1, 1), True),
    ("misspelt-status", "u12", "p-month", "Active", D(2024, 1, 1), True),
    ("renew-null", "u13", "p-month", "active", D(2024, 1, 1), None),
    ("forever-due", "u14", "p-life", "active", D(2024, 1, 31), True),
    ("unknown-account", "nobody", "p-month", "active", D(2024, 1, 1), False),
]

INVOICES = [
    ("sent-past-due", "sent", D(2024, 1, 30)),
    ("upper-sent", "SENT", D(2024, 1, 1)),
    ("already-overdue", "overdue", D(2024, 1, 1)),
    ("sent-due-today", "sent", D(2024, 1, 31)),
]


@pytest.fixture()
def t(spark):
    return tables(spark, SUBS, INVOICES)


def ids(df, col="id"):
    return sorted(r[col] for r in df.collect())


def test_change_counts_replace_copies(spark):
    old = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), ("c", 3)], "id string, v int")
    up = spark.createDataFrame([("a", 9), ("d", 4)], "id string, v int")
    gone = spark.createDataFrame([("c",)], "id string")
    r = change_counts("t", old, up, gone).collect()[0]
    assert (r.rows_before, r.inserted, r.updated, r.deleted, r.rows_after) == (4, 1, 1, 1, 3)
    assert sorted(map(tuple, apply_changes(old, up, gone).collect())) == [("a", 9), ("b", 2), ("d", 4)]


def test_replay_rebuilds_a_subscribers_history(spark, t, scratch_dir):
    """Requests made up for the test: subscribe, start a payment, have it approved, and be renewed a month later."""
    from billbook import jobs
    from billbook.functions.billing import new_id

    def made_id(*parts):
        return spark.range(1).select(new_id(*parts)).first()[0]

    for name in S.STORED_TABLES:
        t.table(name).write.parquet(f"{scratch_dir}/source/{name}.parquet")
    at = dt.datetime(2024, 1, 10, 10)
    invoice, payment = made_id("subscribe", "invoices", "r1"), made_id("admit_payments", "payments", "r2")
    requests = {
        "registrations": dict(request_id="r0", ts=at, email="new@example.com", full_name="New"),
        "subscription_requests": dict(
            request_id="r1", ts=at, kind="subscribe", user_id="u18", plan_id="p-month", actor_id="u18", actor_role="user"),
        "payment_requests": dict(request_id="r2", ts=at + dt.timedelta(minutes=5), user_id="u18", invoice_id=invoice, payment_method="qris"),
        "payment_decisions": dict(request_id="r3", ts=at + dt.timedelta(minutes=9), payment_id=payment, actor_id="staff"),
    }
    for name, values in requests.items():
        schema = S.REQUEST_LOGS[name]
        spark.createDataFrame([row(schema, **values)], schema).write.parquet(f"{scratch_dir}/source/{name}.parquet")
    ends = ["2024-01-10 23:00:00", "2024-02-10 00:05:00"]
    changed = {r.table_name: r for r in jobs.run_replay_request_log(spark, f"{scratch_dir}/source", f"{scratch_dir}/new", ends).collect()}
    after = TableVersions.load(spark, f"{scratch_dir}/new").tables(spark)
    (subscription,) = after.subscriptions.where("user_id = 'u18'").collect()
    assert (subscription.status, subscription.current_period_end) == ("active", D(2024, 3, 10))
    bills = after.invoices.where("user_id = 'u18'").orderBy("created_at").collect()
    assert [(b.id == invoice, b.status, b.period_start) for b in bills] == [(True, "paid", D(2024, 1, 10)), (False, "sent", D(2024, 2, 10))]
    assert [(p.id, p.payment_status) for p in after.payments.collect()] == [(payment, "completed")]
    assert [r.action for r in after.subscription_history.where("user_id = 'u18'").orderBy("created_at").collect()] == ["created", "activated", "renewed"]
    assert (changed["users"].added, changed["users"].changed, changed["payments"].rows_after) == (1, 0, 1)


def test_manual_invoices_hold_totals_beyond_the_price_type(spark):
    t = tables(spark, [("s1", "u1", "p-month", "active", D(2024, 1, 31), True)])
    rows = [("r1", T0, "u1", "s1", Decimal("95000000.00"), Decimal("10450000.00"), None, 0)]
    kinds = "subtotal decimal(10,2), tax decimal(10,2), discount decimal(10,2), due_days int"
    requests = spark.createDataFrame(rows, f"request_id string, ts timestamp, user_id string, subscription_id string, {kinds}")
    made = invoicing.manual_invoices(t, requests).first()
    assert (made.reason, made.total, made.due_date) == (None, Decimal("105450000.00"), D(2023, 1, 8))
