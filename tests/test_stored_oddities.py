"""Rows outside the clean path, made up for these tests."""

import pytest
from pyspark.sql import functions as F

from billbook import jobs
from billbook.functions.billing import feature_enabled, parsed_json
from billbook.operators import invoicing, reports
from billbook.session import configure_session


@pytest.mark.parametrize(
    ("text", "whole"),
    [('{"a":1}', True), ('{"a":1} x', False), ("1 2", False), ('{"a":1,"a":2}', True), ("", False), ("1],[2", False), ("null", True)],
)
def test_only_one_whole_document_is_json(spark, text, whole):
    configure_session(spark)
    row = spark.createDataFrame([(text,)], "t string").select(parsed_json(F.col("t")).isNotNull(), feature_enabled(F.col("t"), "a")).first()
    assert row[0] is whole
    assert row[1] is (whole and '"a"' in text)


def test_numbers_continue_after_any_that_has_up_to_38_digits(spark):
    stored = spark.createDataFrame([("INV-202401-0007",), ("INV-202401-" + "9" * 20,), ("INV-202401-" + "9" * 60,)], "invoice_number string")
    new = spark.sql("select 'a' id, timestamp'2024-01-05 00:00:00' created_at")
    assert invoicing.number_invoices(new, stored).first().invoice_number == "INV-202401-1" + "0" * 20


def test_failed_attempts_before_the_first_success(spark, sf_small):
    t = jobs.tables_for(spark, sf_small)
    rows = [
        ("1", "a", "failed", "10:00:00"), ("1", "a", "failed", "10:00:00"), ("2", "a", "failed", "10:00:30"),
        ("3", "a", "completed", "10:01:05"), ("4", "a", "failed", "10:01:05"), ("5", "b", "completed", "09:00:00"),
        ("6", "c", "failed", "08:00:00"), ("7", "c", "pending", "07:00:00"), ("8", "d", "pending", "07:00:00"),
        ("9", "d", "completed", None),
    ]
    made = spark.createDataFrame(rows, "id string, invoice_id string, payment_status string, at string")
    t.payments = made.withColumn("created_at", F.to_timestamp(F.concat(F.lit("2024-01-05 "), "at")))
    found = {r.invoice_id: (r.failed_attempts, r.seconds_to_success) for r in reports.payment_retry_outcomes(t).collect()}
    assert found == {"a": (2, 65), "b": (0, None), "c": (1, None)}
