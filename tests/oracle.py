"""Compare a Spark result with DuckDB's answer to the reference SQL.

Values are normalised before comparing: timestamps to naive UTC, decimals to
their exact text, nested rows to tuples, so that the two engines' Python
types compare equal. Rows are compared as multisets.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = [
    "users", "plans", "subscriptions", "invoices", "invoice_items", "payments",
    "subscription_history", "notifications", "registrations", "payment_requests",
    "payment_decisions", "subscription_requests",
]


def duckdb_rows(sf_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(sf_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("n", format(v.normalize(), "f") if v == v else "nan")
    if isinstance(v, float):
        return ("n", format(decimal.Decimal(repr(v)).normalize(), "f"))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", str(v))
    if isinstance(v, dict):
        return ("o", tuple((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return ("a", tuple(norm(x) for x in v))
    if hasattr(v, "asDict"):
        return ("o", tuple((k, norm(x)) for k, x in v.asDict().items()))
    if v is None:
        return ("null",)
    return ("s", str(v))


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, sf_dir: str, sql: str, ordered: bool = False):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sf_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    left = [tuple(norm(v) for v in r) for r in s_rows]
    right = [tuple(norm(v) for v in r) for r in d_rows]
    if not ordered:
        left, right = sorted(left, key=repr), sorted(right, key=repr)
    if left != right:
        only_s = [r for r in left if r not in right][:5]
        only_d = [r for r in right if r not in left][:5]
        raise AssertionError(
            f"{len(left)} spark rows vs {len(right)} duckdb rows\n"
            f"only in spark: {only_s}\nonly in duckdb: {only_d}"
        )
