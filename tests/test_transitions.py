"""Bulk transitions equal applying their requests one by one in (ts, request_id) order.

Each set-based Spark operator is compared with a plain Python replay that
walks the requests in order and keeps the state in dictionaries.
"""

import os
import re

import pytest

from billbook import jobs
from tests.conftest import data_root

FOLDERS = ["sf0.001", "sf0.01", "odd"]

# White space as the sign-up pattern sees it: ASCII spaces, Unicode separators, U+FEFF.
WS = "\t\n\x0b\x0c\r \u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff"
EMAIL = re.compile(f"[^{WS}@]+@[^{WS}@]+\\.[^{WS}@]+")


def ordered(rows):
    seen, out = set(), []
    for r in sorted(rows, key=lambda r: (r["ts"], r["request_id"])):
        if r["request_id"] not in seen:
            seen.add(r["request_id"])
            out.append(r)
    return out


def replay_registrations(users, requests):
    taken = {u["email"].lower() for u in users if u["email"] is not None}
    out = {}
    for r in ordered(requests):
        e = r["email"]
        if e is None or e == "":
            reason = "missing_email"
        elif not EMAIL.fullmatch(e):
            reason = "invalid_email"
        elif e.lower() in taken:
            reason = "already_registered"
        else:
            reason = None
            taken.add(e.lower())
        out[r["request_id"]] = reason
    return out


def replay_admissions(invoices, stored_payments, requests):
    inv = {i["id"]: i for i in invoices}
    open_ = {p["invoice_id"] for p in stored_payments if p["payment_status"] in ("pending", "processing")}
    out = {}
    for r in ordered(requests):
        i = inv.get(r["invoice_id"])
        if r["user_id"] is None or r["invoice_id"] is None or r["payment_method"] is None:
            reason = "missing_field"
        elif r["payment_method"] not in ("bank_transfer", "credit_card", "e_wallet", "qris"):
            reason = "invalid_method"
        elif i is None or i["user_id"] != r["user_id"]:
            reason = "unknown_invoice"
        elif i["status"] == "paid":
            reason = "already_paid"
        elif i["status"] == "cancelled":
            reason = "invoice_cancelled"
        elif r["invoice_id"] in open_:
            reason = "open_payment"
        else:
            reason = None
            open_.add(r["invoice_id"])
        out[r["request_id"]] = (reason, i["total"] if reason is None else None)
    return out


def replay_decisions(stored_payments, decisions):
    status = {p["id"]: p["payment_status"] for p in stored_payments}
    out = {}
    for d in ordered(decisions):
        s = status.get(d["payment_id"]) if d["payment_id"] is not None else None
        action = d["action"]
        if d["payment_id"] not in status:
            reason = "unknown_payment"
        elif s not in ("pending", "processing"):
            reason = "not_open"
        elif action is not None and action not in ("approve", "reject"):
            reason = "unknown_action"
        else:
            reason = None
            status[d["payment_id"]] = "failed" if action == "reject" else "completed"
        out[d["request_id"]] = (reason, None if reason else ("failed" if action == "reject" else "completed"))
    return out


def rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_register_users_matches_replay(spark, folder):
    src = os.path.join(data_root(), folder)
    t = jobs.tables_for(spark, src)
    expected = replay_registrations(rows(t.users), rows(t.registrations))
    got = {r["request_id"]: r["reason"] for r in rows(jobs.run_register_users(spark, src))}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_admit_payments_matches_replay(spark, folder):
    src = os.path.join(data_root(), folder)
    t = jobs.tables_for(spark, src)
    expected = replay_admissions(rows(t.invoices), rows(t.payments), rows(t.payment_requests))
    got = {r["request_id"]: (r["reason"], r["amount"]) for r in rows(jobs.run_admit_payments(spark, src))}
    assert got == expected


def test_accepted_plus_rejected_equals_distinct_requests(spark, sf_mid):
    t = jobs.tables_for(spark, sf_mid)
    for run, log in [
        (jobs.run_register_users, t.registrations),
        (jobs.run_admit_payments, t.payment_requests),
    ]:
        out = run(spark, sf_mid)
        assert out.count() == log.select("request_id").distinct().count()


def test_replay_accounts_for_every_request(spark, sf_small, scratch_dir):
    t = jobs.tables_for(spark, sf_small)
    changed = {r.table_name: r for r in jobs.run_replay_request_log(spark, sf_small, scratch_dir).collect()}
    accepted = {}
    for log in ("registrations", "payment_requests", "payment_decisions", "subscription_requests"):
        results = spark.read.parquet(os.path.join(scratch_dir, "results", log))
        assert rows(results.select("request_id").orderBy("request_id")) == rows(
            t.table(log).select("request_id").distinct().orderBy("request_id")
        )
        accepted[log] = results.where("reason is null").count()
    assert accepted["registrations"] == jobs.run_register_users(spark, sf_small).where("reason is null").count()
    assert accepted["registrations"] == changed["users"].added
    assert accepted["payment_requests"] == changed["payments"].added
    for r in changed.values():
        assert r.rows_after >= r.added and r.rows_before <= r.rows_after + r.changed * 2
