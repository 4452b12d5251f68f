"""Plan catalogue, invoice status and inbox transitions on small tables built here."""

import datetime as dt
from decimal import Decimal

from billbook.operators import catalog, inbox
from billbook.sources import schemas as S

T0 = dt.datetime(2023, 1, 1)


def row(schema, **values):
    return tuple(values.get(f.name) for f in schema.fields)


def plans(spark):
    rows = [
        row(S.PLANS, id="p1", name="Free", slug="free", price=Decimal("0.00"), billing_cycle="forever",
            description="free tier", features='{"plugins":false}', is_active=True, trial_days=0,
            created_at=T0, updated_at=T0),
        row(S.PLANS, id="p2", name="Plus", slug="Plus", price=Decimal("299000.00"), billing_cycle="monthly",
            description="paid", features=None, is_active=True, trial_days=7, created_at=T0, updated_at=T0),
        row(S.PLANS, id="p3", name="Old", slug="old", price=Decimal("11.50"), billing_cycle="monthly",
            description=None, features="{bad", is_active=None, trial_days=None, created_at=T0, updated_at=T0),
    ]
    return spark.createDataFrame(rows, S.PLANS)


def ts(seconds):
    return dt.datetime(2024, 1, 1) + dt.timedelta(seconds=seconds)


def test_patch_plans_last_value_wins_and_null_overwrites(spark):
    p = plans(spark)
    reqs = spark.createDataFrame(
        [
            ("r1", ts(0), "p1", '{"price": 1000}'),
            ("r2", ts(1), "p1", '{"is_active": false, "description": null}'),
            ("r3", ts(2), "p1", '{"price": 2000}'),
            ("r4", ts(3), "p2", '{"price": 299000.00}'),
            ("r5", ts(4), "missing", '{"name": "X"}'),
            ("r6", ts(5), "p3", '{"slug": "y"}'),
            ("r7", ts(6), "p3", "not json"),
            ("r7", ts(6), "p3", "not json"),
        ],
        "request_id string, ts timestamp, plan_id string, patch string",
    )
    out = catalog.patch_plans(p, reqs)
    got = {r["id"]: r for r in out.result.collect()}
    assert got["p1"]["price"] == Decimal("2000.00")
    assert got["p1"]["is_active"] is False and got["p1"]["description"] is None
    assert got["p1"]["updated_at"] == ts(2)
    # Setting the same price again changes nothing, so updated_at stays.
    assert got["p2"]["price"] == Decimal("299000.00") and got["p2"]["updated_at"] == T0
    assert got["p3"]["slug"] == "old" and got["p3"]["updated_at"] == T0
    rejected = {r["request_id"]: r["reason"] for r in out.changes["rejected"].collect()}
    assert rejected == {"r5": "unknown_plan", "r6": "no_patchable_field", "r7": "no_patchable_field"}


def test_create_plans_validates_and_rejects_duplicate_slugs(spark):
    p = plans(spark)
    reqs = spark.createDataFrame(
        [
            ("a", ts(0), "Pro", "pro", Decimal("799000"), None, None, None, None),
            ("b", ts(1), "Pro again", "PRO", Decimal("1"), None, None, None, None),
            ("c", ts(2), "Plus copy", "plus", Decimal("5"), "yearly", None, None, 3),
            ("d", ts(3), None, "x", Decimal("5"), None, None, None, None),
            ("e", ts(4), "Neg", "neg", Decimal("-1"), None, None, None, None),
            ("f", ts(5), "Zero", "zero", Decimal("0"), None, None, None, None),
        ],
        "request_id string, ts timestamp, name string, slug string, price decimal(18,2), billing_cycle string, "
        "description string, features string, trial_days int",
    )
    got = {r["request_id"]: r for r in catalog.create_plans(p, reqs).result.collect()}
    assert {k: v["reason"] for k, v in got.items()} == {
        "a": None, "b": "duplicate_slug", "c": "duplicate_slug", "d": "missing_field", "e": "invalid_price", "f": None,
    }
    assert got["a"]["billing_cycle"] == "monthly" and got["a"]["trial_days"] == 0 and got["a"]["is_active"]


def test_delete_and_seed_plans(spark):
    p = plans(spark)
    subs = spark.createDataFrame([row(S.SUBSCRIPTIONS, id="s1", user_id="u1", plan_id="p2", status="expired")],
                                 S.SUBSCRIPTIONS)
    reqs = spark.createDataFrame([("p1",), ("p2",), ("nope",)], "plan_id string")
    got = {r["plan_id"]: r["reason"] for r in catalog.delete_plans(p, subs, reqs).result.collect()}
    assert got == {"p1": None, "p2": "in_use", "nope": "unknown_plan"}
    assert catalog.seed_plans(p).count() == 3
    without_free = p.where("slug <> 'free'")
    seeded = {r["slug"] for r in catalog.seed_plans(without_free).collect()}
    # "plus" is taken (ignoring case), so only free and pro are added.
    assert seeded == {"Plus", "old", "free", "pro"}


def test_mark_read_and_mark_all_read(spark):
    notes = spark.createDataFrame(
        [row(S.NOTIFICATIONS, id="n1", user_id="u1", title="t", message="m", is_read=False, created_at=T0),
         row(S.NOTIFICATIONS, id="n1", user_id="u1", title="t", message="m", is_read=False, created_at=T0),
         row(S.NOTIFICATIONS, id="n2", user_id="u1", title="t", message="m", is_read=True, created_at=T0),
         row(S.NOTIFICATIONS, id="n3", user_id="u2", title="t", message="m", is_read=None, created_at=T0)],
        S.NOTIFICATIONS,
    )
    reqs = spark.createDataFrame([("n1", "u1"), ("n2", "u1"), ("n3", "u1")], "notification_id string, user_id string")
    got = {r["notification_id"]: (r["reason"], r["is_read"]) for r in inbox.mark_read(notes, reqs).result.collect()}
    assert got == {"n1": (None, True), "n2": (None, True), "n3": ("not_found", None)}
    accounts = spark.createDataFrame([("u1",), ("u2",)], "user_id string")
    all_read = inbox.mark_all_read(notes, accounts)
    assert sorted(r["id"] for r in all_read.result.collect()) == ["n1"]


def test_conform_table_fills_defaults_and_rejects(spark):
    from billbook.operators.quality import conform_table

    # Made-up accounts for the test.
    users = spark.createDataFrame(
        [row(S.USERS, id="u1", email="a@example.com"),
         row(S.USERS, id="u2", email=None),
         row(S.USERS, id="u3", email="b@example.com", role="Admin"),
         row(S.USERS, id="u4", email="c@example.com", full_name="x" * 101)],
        S.USERS,
    )
    valid, rejected = conform_table(users, "users")
    assert [(r.id, r.role, r.status) for r in valid.collect()] == [("u1", "user", "active")]
    assert sorted(map(tuple, rejected.collect())) == [
        ("u2", "null:email"), ("u3", "enum:role"), ("u4", "length:full_name")
    ]
