"""Typed scans: every table reads with its declared schema from Parquet and from JSON."""

import os

import pytest

from billbook.sources.schemas import ALL_SCHEMAS, STORED_TABLES
from billbook.sources.tables import load_tables, read_table


@pytest.mark.parametrize("name", sorted(ALL_SCHEMAS))
def test_parquet_scan_has_declared_schema(spark, sf_small, name):
    df = read_table(spark, sf_small, name)
    assert df.schema == ALL_SCHEMAS[name]
    assert df.count() > 0


def test_json_round_trip_keeps_rows(spark, odd_dir, scratch_dir):
    t = load_tables(spark, odd_dir)
    for name in STORED_TABLES:
        t.table(name).write.json(os.path.join(scratch_dir, f"{name}.json"))
    back = load_tables(spark, scratch_dir, fmt="json")
    for name in STORED_TABLES:
        a = sorted(map(tuple, t.table(name).collect()), key=repr)
        b = sorted(map(tuple, back.table(name).collect()), key=repr)
        assert a == b, name


def test_small_tables_are_checked_before_broadcast(spark, sf_small):
    t = load_tables(spark, sf_small)
    assert t.is_small("plans")
    assert not t.is_small("notifications", limit=10)
    assert t.small("notifications", limit=10) is t.notifications
