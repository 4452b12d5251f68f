"""Billing expressions against hand-worked vectors, odd inputs included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from billbook.functions import billing as B
from billbook.functions.clock import add_calendar_months, report_clock


def one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_month_addition_rolls_surplus_days_over(spark):
    cases = [
        ("2024-01-15", 1, "2024-02-15"),
        ("2024-01-31", 1, "2024-03-02"),
        ("2023-01-31", 1, "2023-03-03"),
        ("2024-03-31", 1, "2024-05-01"),
        ("2024-02-29", 12, "2025-03-01"),
        ("2000-02-29", 1200, "2100-03-01"),
        ("2024-01-31", 0, "2024-01-31"),
    ]
    got = one(
        spark,
        B.add_months_rolling(F.to_date("d"), F.col("m")).cast("string"),
        "d string, m int",
        [(d, m) for d, m, _ in cases],
    )
    assert got == [e for _, _, e in cases]


def test_tax_rounds_half_up_from_binary_product(spark):
    prices = ["0.00", "11.50", "299000.00", "799000.00", "0.05", None]
    got = one(spark, B.tax_of(F.col("p").cast("decimal(10,2)")), "p string", [(p,) for p in prices])
    assert got == [Decimal("0.00"), Decimal("1.26"), Decimal("32890.00"), Decimal("87890.00"), Decimal("0.01"), None]


def test_money_text_uses_indonesian_separators(spark):
    got = one(spark, B.money_text(F.col("x")), "x double", [(0.0,), (299000.0,), (99666.67,), (149999.5,)])
    assert got == ["0", "299.000", "99.666,67", "149.999,5"]


def test_email_pattern(spark):
    # Made-up addresses for the test.
    cases = [
        ("a@b.co", True),
        ("a@b", False),
        ("a@@b.c", False),
        ("a@b.co\n", False),
        ("a b@c.de", False),
        ("a@b.c\u00a0", False),
        ("\ufeffa@b.co", False),
        (" a@b.co", False),
        ("Upper.Case@Example.COM", True),
        ("", False),
        (None, False),
    ]
    got = one(spark, B.is_valid_email(F.col("e")), "e string", [(e,) for e, _ in cases])
    assert got == [ok for _, ok in cases]


def test_feature_flags_off_only_for_absent_or_false(spark):
    doc = '{"on":true,"off":false,"nul":null,"zero":0,"empty":"","text":"false","list":[],"team":{"workspace":true}}'
    features = ["on", "off", "nul", "zero", "empty", "text", "list", "team", "workspace", "missing", "constructor"]
    rows = [(doc, f) for f in features] + [(None, "on"), ("{not json", "on"), ("{}", "on")]
    got = one(spark, B.feature_enabled(F.col("doc"), F.col("f")), "doc string, f string", rows)
    expected = [True, False, True, True, True, True, True, True, False, False, False, False, False, False]
    assert got == expected


def test_message_cap_only_from_json_integers(spark):
    docs = ['{"message_cap":40}', '{"message_cap":0}', '{"message_cap":null}', '{}', '{"message_cap":"5"}',
            '{"message_cap":5.0}', None, "bad"]
    got = one(spark, B.json_integer(F.col("d"), "message_cap"), "d string", [(d,) for d in docs])
    assert got == [40, 0, None, None, None, None, None, None]


def test_invoice_number_text_pads_and_never_truncates(spark):
    got = one(
        spark,
        B.invoice_number_text(F.col("m"), F.col("n")),
        "m string, n long",
        [("202401", 1), ("202401", 42), ("202401", 10000)],
    )
    assert got == ["INV-202401-0001", "INV-202401-0042", "INV-202401-10000"]


def test_transaction_id_shape(spark):
    got = one(
        spark,
        B.transaction_id(F.col("ts").cast("timestamp"), F.col("r")),
        "ts string, r string",
        [("2024-01-31 12:00:00", "req-1")],
    )[0]
    prefix, millis, suffix = got.split("-")
    assert prefix == "TXN" and int(millis, 36) == 1706702400000
    assert len(suffix) == 6 and suffix == suffix.upper()


def test_new_ids_are_deterministic(spark):
    got = one(spark, B.new_id(F.lit("op"), F.col("r")), "r string", [("a",), ("a",), ("b",)])
    assert got[0] == got[1] != got[2]
    assert len(got[0]) == 36


def test_report_clock_and_calendar_months():
    assert report_clock("2024-01-31 12:00:00") == dt.datetime(2024, 1, 31, 12)
    assert report_clock(dt.date(2024, 1, 31)) == dt.datetime(2024, 1, 31)
    assert add_calendar_months(dt.datetime(2024, 1, 31), -6, clamp=True) == dt.datetime(2023, 7, 31)
    assert add_calendar_months(dt.datetime(2024, 3, 31), -1, clamp=True) == dt.datetime(2024, 2, 29)
    with pytest.raises(ValueError):
        add_calendar_months(dt.datetime(2024, 3, 31), -1)
