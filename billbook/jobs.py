"""Runnable jobs: one function per report or billing job over a folder of tables.

Each ``run_*`` function takes a SparkSession and the folder holding the billing
tables (``<source>/<table>.parquet``), applies the session settings, and
returns the job's result as a lazy DataFrame. Jobs that depend on the date take
``as_of`` (a UTC timestamp); none reads the wall clock.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billbook.functions.clock import DEFAULT_AS_OF
from billbook.operators import (
    accounts,
    daily,
    earnings,
    entitlements,
    events,
    invoicing,
    ledgers,
    lifecycle,
    payments,
    proration,
    quality,
    reports,
    timeline,
)
from billbook.plans import daily_run, dashboards, loading, replay
from billbook.operators.outcome import Outcome
from billbook.plans.changes import TableVersions, apply_requests, stored_under
from billbook.session import configure_session, scratch_path
from billbook.streaming import requests as streaming
from billbook.sources.tables import BillingTables, load_tables


def tables_for(spark: SparkSession, source: str, fmt: str = "parquet") -> BillingTables:
    configure_session(spark)
    return load_tables(spark, source, fmt)


# Reports


def run_active_user_count(spark: SparkSession, source: str) -> DataFrame:
    return reports.active_user_count(tables_for(spark, source))


def run_live_subscription_count(spark: SparkSession, source: str) -> DataFrame:
    return reports.live_subscription_count(tables_for(spark, source))


def run_total_revenue(spark: SparkSession, source: str) -> DataFrame:
    return reports.total_revenue(tables_for(spark, source))


def run_current_month_revenue(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.current_month_revenue(tables_for(spark, source), as_of)


def run_plan_distribution(spark: SparkSession, source: str) -> DataFrame:
    return reports.plan_distribution(tables_for(spark, source))


def run_subscription_status_counts(spark: SparkSession, source: str) -> DataFrame:
    return reports.subscription_status_counts(tables_for(spark, source))


def run_new_users_this_month(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.new_users_this_month(tables_for(spark, source), as_of)


def run_monthly_revenue(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.monthly_revenue(tables_for(spark, source), as_of)


def run_payment_method_mix(spark: SparkSession, source: str) -> DataFrame:
    return reports.payment_method_mix(tables_for(spark, source))


def run_total_outstanding(spark: SparkSession, source: str) -> DataFrame:
    return reports.total_outstanding(tables_for(spark, source))


def run_today_revenue(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.today_revenue(tables_for(spark, source), as_of)


def run_overdue_count(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.overdue_count(tables_for(spark, source), as_of)


def run_receivables_aging(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.receivables_aging(tables_for(spark, source), as_of)


def run_revenue_by_plan(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.revenue_by_plan(tables_for(spark, source), as_of)


def run_churn_by_month(spark: SparkSession, source: str) -> DataFrame:
    return reports.churn_by_month(tables_for(spark, source))


def run_payment_retry_outcomes(spark: SparkSession, source: str) -> DataFrame:
    return reports.payment_retry_outcomes(tables_for(spark, source))


def run_unread_counts(spark: SparkSession, source: str) -> DataFrame:
    return reports.unread_counts(tables_for(spark, source))


# Reports over time


def run_mrr_movements(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return timeline.mrr_movements(tables_for(spark, source), as_of)


def run_churn_rate_by_plan(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return timeline.churn_rate_by_plan(tables_for(spark, source), as_of)


def run_subscription_timeline(spark: SparkSession, source: str) -> DataFrame:
    return timeline.subscription_timeline(tables_for(spark, source))


def run_revenue_recognition(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return earnings.revenue_recognition(tables_for(spark, source), as_of)


def run_cohort_revenue(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return earnings.cohort_revenue(tables_for(spark, source), as_of)


def run_account_statements(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return earnings.account_statements(tables_for(spark, source), as_of)


def run_unbilled_service(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return earnings.unbilled_service(tables_for(spark, source), as_of)


def run_billing_forecast(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return earnings.billing_forecast(tables_for(spark, source), as_of)


# Ledgers


def run_list_users(spark: SparkSession, source: str) -> DataFrame:
    return ledgers.list_users(tables_for(spark, source))


def run_active_profiles(spark: SparkSession, source: str) -> DataFrame:
    return ledgers.active_profiles(tables_for(spark, source))


def run_resolve_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Resolve every address submitted in the sign-up log against the accounts."""
    t = tables_for(spark, source)
    return ledgers.resolve_accounts(t, t.registrations.select("email"))


def run_active_plans(spark: SparkSession, source: str) -> DataFrame:
    return ledgers.active_plans(tables_for(spark, source))


def run_plan_details(spark: SparkSession, source: str) -> DataFrame:
    """Details of every plan some subscription refers to."""
    t = tables_for(spark, source)
    return ledgers.plan_details(t, t.subscriptions.select("plan_id"))


def run_user_subscriptions(spark: SparkSession, source: str) -> DataFrame:
    return ledgers.user_subscriptions(tables_for(spark, source))


def run_all_subscriptions(spark: SparkSession, source: str) -> DataFrame:
    return ledgers.all_subscriptions(tables_for(spark, source))


def run_history_report(spark: SparkSession, source: str) -> DataFrame:
    return ledgers.history_report(tables_for(spark, source))


def run_user_invoices(spark: SparkSession, source: str) -> DataFrame:
    return ledgers.user_invoices(tables_for(spark, source))


def run_all_invoices(spark: SparkSession, source: str) -> DataFrame:
    return ledgers.all_invoices(tables_for(spark, source))


def run_invoice_details(spark: SparkSession, source: str) -> DataFrame:
    return ledgers.invoice_details(tables_for(spark, source))


def run_invoice_lines(spark: SparkSession, source: str) -> DataFrame:
    return ledgers.invoice_lines(tables_for(spark, source))


def run_user_payments(spark: SparkSession, source: str) -> DataFrame:
    return ledgers.user_payments(tables_for(spark, source))


def run_search_payments(
    spark: SparkSession,
    source: str,
    status: str | None = "completed",
    method: str | None = "qris",
    start_date: str | None = "2023-12-01",
    end_date: str | None = "2023-12-31",
) -> DataFrame:
    """Payment search; by default completed QRIS payments made in December 2023."""
    return ledgers.search_payments(tables_for(spark, source), status, method, start_date, end_date)


def run_payment_details(spark: SparkSession, source: str) -> DataFrame:
    return ledgers.payment_details(tables_for(spark, source))


def run_outstanding_invoices(spark: SparkSession, source: str) -> DataFrame:
    return ledgers.outstanding_invoices(tables_for(spark, source))


def run_recent_subscriptions(spark: SparkSession, source: str) -> DataFrame:
    return ledgers.recent_subscriptions(tables_for(spark, source))


def run_recent_payments(spark: SparkSession, source: str) -> DataFrame:
    return ledgers.recent_payments(tables_for(spark, source))


def run_notification_inbox(spark: SparkSession, source: str) -> DataFrame:
    return ledgers.notification_inbox(tables_for(spark, source))


def run_current_subscriptions(spark: SparkSession, source: str) -> DataFrame:
    return ledgers.current_subscriptions(tables_for(spark, source))


# Data quality


def run_conform_rows(spark: SparkSession, source: str) -> DataFrame:
    return quality.conform_rows(tables_for(spark, source))


def run_duplicate_keys(spark: SparkSession, source: str) -> DataFrame:
    return quality.duplicate_keys(tables_for(spark, source))


def run_orphan_rows(spark: SparkSession, source: str) -> DataFrame:
    return quality.orphan_rows(tables_for(spark, source))


def run_invoice_item_mismatches(spark: SparkSession, source: str) -> DataFrame:
    return quality.invoice_item_mismatches(tables_for(spark, source))


def run_payment_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    return quality.payment_reconciliation(tables_for(spark, source))


# Dashboards


def run_admin_dashboard(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, dest: str | None = None) -> DataFrame:
    """The admin overview, also exported as JSON below ``dest`` (a new scratch folder by default)."""
    dest = dest or scratch_path(spark, "dashboard")
    document = stored_under(spark, dest)(dashboards.admin_dashboard(tables_for(spark, source), as_of), "document")
    dashboards.export_json(document, os.path.join(dest, "admin_dashboard"))
    return document


def run_finance_dashboard(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, dest: str | None = None) -> DataFrame:
    """The finance overview, also exported as JSON below ``dest`` together with all outstanding invoices."""
    t = tables_for(spark, source)
    dest = dest or scratch_path(spark, "dashboard")
    document = stored_under(spark, dest)(dashboards.finance_dashboard(t, as_of), "document")
    dashboards.export_json(document, os.path.join(dest, "finance_dashboard"))
    dashboards.export_json(dashboards.finance_outstanding(t), os.path.join(dest, "outstanding_invoices"))
    return document


# Billing rules


def subscription_requests_of(t: BillingTables, kind: str) -> DataFrame:
    return t.subscription_requests.where(F.col("kind") == kind)


def run_billing_periods(spark: SparkSession, source: str) -> DataFrame:
    """First billing period of every subscribe request in the request log."""
    t = tables_for(spark, source)
    return invoicing.billing_periods(subscription_requests_of(t, "subscribe"), t.plans)


def run_proration_quotes(spark: SparkSession, source: str) -> DataFrame:
    """Quote every plan-change preview in the request log."""
    t = tables_for(spark, source)
    return proration.proration_quotes(t, subscription_requests_of(t, "preview_change"))


def run_expand_invoice_items(spark: SparkSession, source: str) -> DataFrame:
    """Derive the lines every stored automatic invoice should have."""
    t = tables_for(spark, source)
    return invoicing.expand_invoice_items(t.invoices).select(*invoicing.ITEM_OUTPUT)


def run_message_caps(spark: SparkSession, source: str) -> DataFrame:
    return entitlements.message_caps(tables_for(spark, source))


def run_render_notifications(spark: SparkSession, source: str) -> DataFrame:
    """Notifications for every recorded lifecycle event."""
    t = tables_for(spark, source)
    return events.render_notifications(t.subscription_history)


def run_history_events(spark: SparkSession, source: str) -> DataFrame:
    return events.history_events(tables_for(spark, source))


# Daily billing run: each job writes the changed tables below ``dest`` (a new scratch folder by default)


def _run_step(spark: SparkSession, source: str, step: Callable[..., daily.Step], as_of, dest: str | None) -> DataFrame:
    def judge(t: BillingTables) -> Outcome:
        done = step(t, as_of)
        return Outcome(done.report, done.changes, added=frozenset({"invoice_items", "subscription_history", "notifications"}))

    return apply_requests(tables_for(spark, source), judge, dest)


def run_expire_subscriptions(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, dest: str | None = None) -> DataFrame:
    return _run_step(spark, source, daily.expire_subscriptions, as_of, dest)


def run_renew_subscriptions(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, dest: str | None = None) -> DataFrame:
    return _run_step(spark, source, daily.renew_subscriptions, as_of, dest)


def run_expiry_reminders(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, dest: str | None = None) -> DataFrame:
    return _run_step(spark, source, daily.expiry_reminders, as_of, dest)


def run_mark_overdue(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, dest: str | None = None) -> DataFrame:
    return _run_step(spark, source, daily.mark_overdue, as_of, dest)


def run_daily_billing_run(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, dest: str | None = None) -> DataFrame:
    """Run all four steps, write their changes, and return what was done to which subscription or invoice."""
    configure_session(spark)
    versions = run_write_daily_billing(spark, source, dest or scratch_path(spark, "daily"), as_of)
    return spark.read.parquet(os.path.join(versions.run, "report"))


# Bulk state transitions over the request logs: each writes the changed tables and all results below ``dest``


def run_register_users(spark: SparkSession, source: str, dest: str | None = None) -> DataFrame:
    return apply_requests(tables_for(spark, source), lambda t: accounts.register_users(t, t.registrations), dest)


def run_subscribe(spark: SparkSession, source: str, dest: str | None = None) -> DataFrame:
    return apply_requests(tables_for(spark, source), lambda t: lifecycle.subscribe(t, subscription_requests_of(t, "subscribe")), dest)


def run_cancel_subscriptions(spark: SparkSession, source: str, dest: str | None = None) -> DataFrame:
    return apply_requests(tables_for(spark, source), lambda t: lifecycle.cancel_subscriptions(t, subscription_requests_of(t, "cancel")), dest)


def run_change_plans(spark: SparkSession, source: str, dest: str | None = None) -> DataFrame:
    return apply_requests(tables_for(spark, source), lambda t: lifecycle.change_plans(t, subscription_requests_of(t, "change_plan")), dest)


def run_admit_payments(spark: SparkSession, source: str, dest: str | None = None) -> DataFrame:
    return apply_requests(tables_for(spark, source), lambda t: payments.admit_payments(t, t.payment_requests), dest)


def run_settle_payments(spark: SparkSession, source: str, dest: str | None = None) -> DataFrame:
    return apply_requests(tables_for(spark, source), lambda t: payments.settle_payments(t, t.payment_decisions), dest)


def run_fail_payments(spark: SparkSession, source: str, dest: str | None = None) -> DataFrame:
    return apply_requests(tables_for(spark, source), lambda t: payments.fail_payments(t, t.payment_decisions), dest)


# Loading and writing


def run_load_billing_tables(spark: SparkSession, source: str, dest: str | None = None) -> DataFrame:
    """Validate and curate the stored tables; writes below ``dest`` (a fresh scratch folder by default)."""
    configure_session(spark)
    dest = dest or scratch_path(spark, "load")
    return loading.load_billing_tables(spark, source, dest)


def run_daily_billing_backfill(
    spark: SparkSession,
    source: str,
    dest: str | None = None,
    first_day: str = "2024-01-01",
    last_day: str = "2024-01-31",
) -> DataFrame:
    """Run the daily job for every day of January 2024 (by default), each on the previous day's tables."""
    configure_session(spark)
    dest = dest or scratch_path(spark, "backfill")
    return daily_run.daily_billing_backfill(spark, source, dest, first_day, last_day)


def run_write_daily_billing(
    spark: SparkSession, source: str, dest: str, as_of=DEFAULT_AS_OF
) -> TableVersions:
    """Run the daily job at ``as_of`` and write its changed tables below ``dest``."""
    configure_session(spark)
    return daily_run.write_daily_run(spark, TableVersions.of_source(source), as_of, dest)


# Streaming intake

STREAM_COLUMNS = {
    "registrations": ["request_id", "reason", "email", "full_name", "role", "status", "created_at"],
    "payment_requests": [
        "request_id", "reason", "invoice_id", "user_id", "amount", "payment_method", "payment_status", "created_at",
    ],
    "payment_decisions": ["request_id", "payment_id", "reason", "payment_status"],
    "subscription_requests": ["request_id", "kind", "reason", "subscription_id", "status_after"],
}


def run_stream(
    spark: SparkSession,
    source: str,
    log: str,
    log_path: str | None = None,
    dest: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply a request log read as a stream until it is drained; return every request's final result.

    ``log_path`` (a folder or glob of request files) defaults to
    ``<log>.parquet`` in ``source``, a file or a folder of files; ``dest`` and ``checkpoint`` default
    to a fresh folder under the checkpoint folder. Calling again with the same
    ``dest`` and ``checkpoint`` resumes.
    """
    t = tables_for(spark, source)
    dest = dest or scratch_path(spark, f"stream-{log}")
    checkpoint = checkpoint or os.path.join(dest, "_checkpoint")
    # A pattern, as a stream cannot start from the path of a single file: it matches the log as a file or as a folder of files.
    path = log_path or os.path.join(source, f"{log}.{{parquet}}")
    streaming.stream_requests(spark, t, log, path, dest, checkpoint, max_files_per_trigger)
    return streaming.current_results(spark, dest).select(*STREAM_COLUMNS[log])


def run_stream_registrations(spark: SparkSession, source: str) -> DataFrame:
    return run_stream(spark, source, "registrations")


def run_stream_payment_admissions(spark: SparkSession, source: str) -> DataFrame:
    return run_stream(spark, source, "payment_requests")


def run_stream_payment_decisions(spark: SparkSession, source: str) -> DataFrame:
    return run_stream(spark, source, "payment_decisions")


def run_stream_subscription_requests(spark: SparkSession, source: str) -> DataFrame:
    return run_stream(spark, source, "subscription_requests")


def run_seed_plans(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The plan catalogue with the three default plans added unless a free plan exists."""
    from billbook.operators import catalog

    return catalog.seed_plans(tables_for(spark, source).plans, as_of)


def run_replay_request_log(
    spark: SparkSession, source: str, dest: str | None = None, window_ends: Sequence = (DEFAULT_AS_OF,)
) -> DataFrame:
    """Rebuild the billing tables below ``dest`` from all request logs and daily runs; return what changed per table."""
    logs, base = tables_for(spark, source), TableVersions.of_source(source)
    rebuilt = replay.replay_requests(spark, logs, base, dest or scratch_path(spark, "replay"), window_ends)
    return replay.compare_versions(spark, base, rebuilt)
