"""Reports and listings agree with reference SQL on the example and the odd tables."""

import os

import pytest
from pyspark.sql import functions as F

from billbook import jobs
from billbook.operators import  ledgers, reports
from tests.conftest import data_root
from tests.oracle import assert_same


@pytest.fixture(params=["sf0.001", "odd"])
def stored(spark, request):
    """The tables, and functions that look up their rows by id in plain Python."""
    t = jobs.tables_for(spark, os.path.join(data_root(), request.param))
    by_id = {name: {r.id: r for r in t.table(name).collect()} for name in ("users", "plans", "subscriptions", "invoices")}
    return t, by_id


def plan_of(by_id, subscription_id):
    subscription = by_id["subscriptions"].get(subscription_id)
    plan = by_id["plans"].get(subscription.plan_id) if subscription else None
    return plan and plan.name


def check_rows(df, expected, newest_first=None):
    found = [r.asDict() for r in df.collect()]
    texts = [sorted(repr(sorted(r.items())) for r in rows) for rows in (found, expected)]
    assert texts[0] == texts[1]
    if newest_first:
        times = [r[newest_first] for r in found if r[newest_first]]
        assert times == sorted(times, reverse=True)


def test_subscription_lists_look_up_accounts_and_plans(stored):
    t, by_id = stored
    live, everyone = [], []
    for s in by_id["subscriptions"].values():
        plan, user = by_id["plans"].get(s.plan_id), by_id["users"].get(s.user_id)
        if plan and s.status in ("active", "trial"):
            kept = {c: s[c] for c in ledgers.user_subscriptions(t).columns if c in s}
            live.append(kept | {"plan_name": plan.name} | {c: plan[c] for c in ("price", "billing_cycle", "features")})
        if plan and user:
            kept = {c: s[c] for c in ledgers.all_subscriptions(t).columns if c in s}
            everyone.append(kept | {"user_email": user.email, "full_name": user.full_name, "plan_name": plan.name})
    check_rows(ledgers.user_subscriptions(t), live, "started_at")
    check_rows(ledgers.all_subscriptions(t), everyone)
    newest = sorted(
        (s for s in by_id["subscriptions"].values() if s.plan_id in by_id["plans"] and s.user_id in by_id["users"] and s.started_at),
        key=lambda s: (-s.started_at.timestamp(), s.id),
    )
    assert [r.id for r in ledgers.recent_subscriptions(t).collect()] == [s.id for s in newest[:10]]
    few = t.replace(subscriptions=t.subscriptions.where(F.col("id").isin(*[s.id for s in newest[:3]], newest[-1].id)))
    assert [r.id for r in ledgers.recent_subscriptions(few).collect()] == [*[s.id for s in newest[:3]], newest[-1].id]


def test_invoice_lists_look_up_accounts_and_current_plans(stored):
    t, by_id = stored
    named = [r.asDict() | {"plan_name": plan_of(by_id, r.subscription_id)} for r in by_id["invoices"].values()]
    check_rows(ledgers.user_invoices(t), named, "created_at")
    known = []
    for r in named:
        if user := by_id["users"].get(r["user_id"]):
            known.append(r | {"user_email": user.email, "full_name": user.full_name})
    check_rows(ledgers.all_invoices(t), known, "created_at")
    owed = ledgers.outstanding_invoices(t)
    check_rows(owed, [r for r in known if r["status"] in ("sent", "overdue")])
    dues = [r.due_date for r in owed.collect()]
    assert dues == sorted(dues)


def test_payment_lists_look_up_invoices_and_accounts(stored):
    t, by_id = stored
    mine, staff = [], []
    for r in {r.id: r for r in t.payments.collect()}.values():
        invoice, user = by_id["invoices"].get(r.invoice_id), by_id["users"].get(r.user_id)
        if invoice:
            mine.append(r.asDict() | {"invoice_number": invoice.invoice_number, "invoice_total": invoice.total})
            if user:
                staff.append(mine[-1] | {"user_email": user.email, "full_name": user.full_name})
    check_rows(ledgers.user_payments(t), mine, "created_at")
    check_rows(ledgers.payment_details(t), staff)
    found = [{k: v for k, v in r.items() if k != "invoice_total"} for r in staff]
    december = [
        r for r in found
        if (r["payment_status"], r["payment_method"]) == ("completed", "qris") and str(r["created_at"]).startswith("2023-12")
    ]
    check_rows(ledgers.search_payments(t, "completed", "qris", "2023-12-01", "2023-12-31"), december, "created_at")
    newest = sorted((r for r in found if r["created_at"]), key=lambda r: (-r["created_at"].timestamp(), r["id"]))[:10]
    assert [r.asDict() for r in ledgers.recent_payments(t).collect()] == newest


def test_the_log_names_old_and_new_plans(stored):
    t, by_id = stored
    names = {k: p.name for k, p in by_id["plans"].items()} | {None: None}
    rows = {r.id: r for r in t.subscription_history.collect()}.values()
    expected = [
        r.asDict() | {"old_plan_name": names.get(r.old_plan_id), "new_plan_name": names.get(r.new_plan_id)} for r in rows
    ]
    check_rows(ledgers.history_report(t), expected, "created_at")


def test_live_subscriptions_are_counted_for_every_plan_on_sale(stored):
    t, by_id = stored
    live = [s.plan_id for s in by_id["subscriptions"].values() if s.status in ("active", "trial")]
    found = reports.plan_distribution(t).collect()
    counts = [(p.id, p.name, p.price, live.count(p.id)) for p in by_id["plans"].values() if p.is_active]
    assert [tuple(r) for r in found] == sorted(counts, key=lambda r: (-r[3], r[0]))


def test_staff_see_all_rows_and_others_their_own(stored):
    t, by_id = stored
    owner = next(iter(by_id["invoices"].values())).user_id
    for role in ("admin", "finance"):
        assert ledgers.scope_rows(t.invoices, "nobody", role).count() == len(by_id["invoices"])
    own = {r.id for r in ledgers.scope_rows(t.invoices, owner, "user").collect()}
    assert own == {k for k, r in by_id["invoices"].items() if r.user_id == owner}


def test_monthly_revenue_bounds_and_types(spark, sf_small):
    df = jobs.run_monthly_revenue(spark, sf_small)
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        "string", "bigint", "decimal(20,2)", "decimal(14,6)"
    ]
    months = [r.month for r in df.collect()]
    assert months == sorted(months, reverse=True)
    assert months[-1] >= "2023-07"


def test_invoice_details_nests_lines_in_order(spark, sf_small):
    df = jobs.run_invoice_details(spark, sf_small)
    rows = df.collect()
    assert all(r["items"] is not None for r in rows)
    for r in rows:
        keys = [(i.created_at, i.id) for i in r["items"]]
        assert keys == sorted(keys)
    lines = jobs.run_invoice_lines(spark, sf_small).count()
    assert sum(len(r["items"]) for r in rows) == lines


def test_inbox_keeps_at_most_k_per_account(spark, sf_mid):
    df = jobs.run_notification_inbox(spark, sf_mid)
    per_user = df.groupBy("user_id").count().collect()
    assert max(r["count"] for r in per_user) <= 50
    assert df.count() == df.select("id").distinct().count()


def test_dashboards_hold_the_component_reports(spark, sf_small):
    admin = jobs.run_admin_dashboard(spark, sf_small).collect()[0]
    assert admin.summary.total_active_users == jobs.run_active_user_count(spark, sf_small).collect()[0][0]
    assert admin.summary.total_revenue == jobs.run_total_revenue(spark, sf_small).collect()[0][0]
    assert [tuple(r) for r in admin.plan_distribution] == [
        tuple(r) for r in jobs.run_plan_distribution(spark, sf_small).collect()
    ]
    assert [tuple(r) for r in admin.recent_subscriptions] == [
        tuple(r) for r in jobs.run_recent_subscriptions(spark, sf_small).collect()
    ]
    finance = jobs.run_finance_dashboard(spark, sf_small).collect()[0]
    assert [tuple(r) for r in finance.monthly_revenue] == [
        tuple(r) for r in jobs.run_monthly_revenue(spark, sf_small).collect()
    ]
    assert [tuple(r) for r in finance.payment_methods] == [
        tuple(r) for r in jobs.run_payment_method_mix(spark, sf_small).collect()
    ]
    assert finance.summary.overdue_invoices == jobs.run_overdue_count(spark, sf_small).collect()[0][0]
    assert len(finance.recent_payments) == 10


def test_load_counts_add_up(spark, odd_dir, scratch_dir):
    from billbook.plans.loading import load_billing_tables

    counts = load_billing_tables(spark, odd_dir, scratch_dir).collect()
    for r in counts:
        assert r.rows_read == r.copies_dropped + r.rows_quarantined + r.rows_kept
    quarantine = spark.read.parquet(os.path.join(scratch_dir, "quarantine"))
    assert quarantine.count() == sum(r.rows_quarantined for r in counts)
    users = spark.read.parquet(os.path.join(scratch_dir, "curated", "users"))
    assert users.where("role is null or status is null").count() == 0
