"""Writing outcomes as new table versions and exporting reports as JSON."""

import os

from billbook import jobs
from billbook.operators import catalog, invoicing
from billbook.plans import dashboards
from billbook.plans.changes import TableVersions, apply_requests
from pyspark.sql import functions as F


def test_finance_dashboard_exports_as_json(spark, sf_small, scratch_dir):
    t = jobs.tables_for(spark, sf_small)
    paths = dashboards.export_finance_dashboard(t, scratch_dir)
    doc = spark.read.json(paths["document"]).collect()
    assert len(doc) == 1 and len(doc[0]["recent_payments"]) == 10
    outstanding = spark.read.json(paths["outstanding_invoices"])
    assert outstanding.count() == jobs.run_outstanding_invoices(spark, sf_small).count()


def test_settling_payments_changes_the_tables(spark, odd_dir, scratch_dir):
    result = jobs.run_settle_payments(spark, odd_dir, scratch_dir)
    before, after = jobs.tables_for(spark, odd_dir), TableVersions.load(spark, scratch_dir).tables(spark)
    accepted = result.where("reason is null")
    n = accepted.count()
    assert n > 0 and result.where("reason is not null").count() > 0
    paid = accepted.select(F.col("payment_id").alias("id"), F.col("paid_at").alias("at"))
    stored = after.payments.join(paid, "id").where("payment_status = 'completed' and paid_at = at and updated_at = at")
    assert stored.count() == n
    settled = accepted.select(F.col("invoice_id").alias("id")).distinct()
    assert after.invoices.join(settled, "id").where("status = 'paid'").count() == settled.join(before.invoices, "id").count()
    revived = accepted.where("subscription_id is not null")
    subscriptions = revived.select(F.col("subscription_id").alias("id")).distinct()
    assert after.subscriptions.join(subscriptions, "id").where("status <> 'active' or status is null").count() == 0
    assert after.subscription_history.count() == before.subscription_history.count() + revived.count()
    assert after.notifications.count() == before.notifications.count() + n


def test_a_credit_of_any_size_is_kept_whole(spark, sf_small, scratch_dir):
    t = jobs.tables_for(spark, sf_small)
    request = t.plans.orderBy("price").limit(1).selectExpr(
        "'r' as request_id", "timestamp'2024-01-31 12:00:00' as ts", "'u' as user_id", "'s' as subscription_id",
        "id as plan_id", "date'2024-01-31' as period_start", "date'2024-02-29' as period_end",
        "cast(123456789012.34 as decimal(18,2)) as proration_credit",
    )
    apply_requests(t, lambda tables: invoicing.create_invoices(tables, request), scratch_dir)
    after = TableVersions.load(spark, scratch_dir).tables(spark)
    invoice = after.invoices.where("user_id = 'u'").first()
    assert (str(invoice.discount), invoice.total) == ("123456789012.34", 0)
    lines = after.invoice_items.where(F.col("invoice_id") == invoice.id)
    assert str(lines.agg(F.min("amount")).first()[0]) == "-123456789012.34"


def test_a_patch_of_the_wrong_type_changes_nothing(spark, sf_small):
    plans = jobs.tables_for(spark, sf_small).plans
    plan = plans.where("description is not null").first()
    patches = [("a", '{"price": "abc"}'), ("b", '{"price": "abc", "description": null}')]
    requests = spark.createDataFrame([(k, plan.id, patch) for k, patch in patches], "request_id string, plan_id string, patch string")
    out = catalog.patch_plans(plans, requests.withColumn("ts", F.lit("2024-01-01").cast("timestamp")))
    after = out.changes["plans"].where(F.col("id") == plan.id).first()
    assert (after.price, after.description) == (plan.price, None)
    assert [(r.request_id, r.reason) for r in out.changes["rejected"].collect()] == [("a", "no_patchable_field")]
