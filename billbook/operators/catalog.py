"""Plan catalogue: seeding, bulk creation, partial updates and deletion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billbook.functions.billing import MONEY, new_id
from billbook.functions.distributed import first_per_key, last_before
from billbook.operators.outcome import Outcome, distinct_requests
from billbook.sources.schemas import PLANS

PLAN_COLUMNS = [f.name for f in PLANS.fields]

# The three default plans: (name, slug, price in IDR, billing cycle, trial days, features JSON).
DEFAULT_PLANS = [
    ("Free", "free", "0.00", "forever", 0,
     '{"model_access":["base-s","base-m"],"message_cap":40,"response_speed":"standard",'
     '"plugins":false,"custom_gpts":false,"api_access":false}'),
    ("Plus", "plus", "299000.00", "monthly", 7,
     '{"model_access":["base-s","base-m","large-1"],"message_cap":null,"response_speed":"priority",'
     '"plugins":true,"custom_gpts":true,"api_access":false}'),
    ("Pro", "pro", "799000.00", "monthly", 7,
     '{"model_access":["base-s","base-m","large-1","large-2","vision-1","code-1"],"message_cap":null,'
     '"response_speed":"priority","plugins":true,"custom_gpts":true,"api_access":true,'
     '"team_features":{"workspace":true,"admin_console":true,"user_management":true}}'),
]

PATCHABLE = {
    "name": T.StringType(),
    "price": MONEY,
    "description": T.StringType(),
    "features": None,
    "is_active": T.BooleanType(),
    "trial_days": T.IntegerType(),
}


def default_plans(spark: SparkSession, as_of: str) -> DataFrame:
    rows = [(n, s, p, c, d, f) for n, s, p, c, d, f in DEFAULT_PLANS]
    df = spark.createDataFrame(
        rows, "name string, slug string, price string, billing_cycle string, trial_days int, features string"
    )
    ts = F.lit(as_of).cast("timestamp")
    return df.select(
        new_id(F.lit("seed_plans"), F.lit("plans"), F.col("slug")).alias("id"),
        "name",
        "slug",
        F.col("price").cast(MONEY).alias("price"),
        "billing_cycle",
        F.concat(F.lit("Default "), F.col("name"), F.lit(" plan")).alias("description"),
        "features",
        F.lit(True).alias("is_active"),
        "trial_days",
        ts.alias("created_at"),
        ts.alias("updated_at"),
    )


def seed_plans(plans: DataFrame, as_of: str = "2024-01-01 00:00:00") -> DataFrame:
    """Add the default plans unless a plan with slug ``free`` (any case) exists.

    A default whose slug (ignoring case) is already taken is skipped.
    """
    defaults = default_plans(plans.sparkSession, as_of)
    has_free = plans.where(F.lower("slug") == "free").select(F.lit(1).alias("_free")).limit(1)
    missing = defaults.join(F.broadcast(has_free), F.lit(True), "left_anti")
    taken = plans.select(F.lower("slug").alias("_slug")).distinct()
    new = missing.join(taken, F.lower(missing["slug"]) == taken["_slug"], "left_anti")
    return plans.select(*PLAN_COLUMNS).unionByName(new.select(*PLAN_COLUMNS))


def create_plans(plans: DataFrame, requests: DataFrame, operator: str = "create_plans") -> Outcome:
    """Bulk plan creation with validation of name, slug and price.

    ``requests``: ``request_id, ts, name, slug, price, billing_cycle,
    description, features, trial_days``. Reasons: ``missing_field``,
    ``invalid_price`` (negative; 0 is valid), ``duplicate_slug`` (equal ignoring
    case to a stored or earlier accepted slug). Defaults: cycle ``monthly``,
    0 trial days, active.
    """
    r = distinct_requests(requests)
    taken = plans.select(F.lower("slug").alias("_key")).distinct().withColumn("_taken", F.lit(True))
    j = r.withColumn("_key", F.lower("slug")).join(taken, "_key", "left")
    pre = (
        F.when(F.col("name").isNull() | F.col("slug").isNull() | F.col("price").isNull(), "missing_field")
        .when(F.col("price") < 0, "invalid_price")
        .when(F.col("_taken").isNotNull(), "duplicate_slug")
    )
    j = j.withColumn("_pre", pre)
    ranked = first_per_key(j.where(F.col("_pre").isNull()), ["_key"], ["ts", "request_id"], "_first")
    rest = j.where(F.col("_pre").isNotNull()).withColumn("_first", F.lit(False))
    judged = ranked.unionByName(rest).withColumn(
        "reason", F.coalesce(F.col("_pre"), F.when(~F.col("_first"), F.lit("duplicate_slug")))
    )
    ok = F.col("reason").isNull()
    result = judged.select(
        "request_id",
        "reason",
        F.when(ok, F.col("name")).alias("name"),
        F.when(ok, F.col("slug")).alias("slug"),
        F.when(ok, F.col("price").cast(MONEY)).alias("price"),
        F.when(ok, F.coalesce(F.col("billing_cycle"), F.lit("monthly"))).alias("billing_cycle"),
        F.when(ok, F.coalesce(F.col("trial_days").cast("int"), F.lit(0))).alias("trial_days"),
        F.when(ok, F.lit(True)).alias("is_active"),
    )
    accepted = judged.where(ok)
    new_plans = accepted.select(
        new_id(F.lit(operator), F.lit("plans"), F.col("request_id")).alias("id"),
        "name",
        "slug",
        F.col("price").cast(MONEY).alias("price"),
        F.coalesce(F.col("billing_cycle"), F.lit("monthly")).alias("billing_cycle"),
        "description",
        "features",
        F.lit(True).alias("is_active"),
        F.coalesce(F.col("trial_days").cast("int"), F.lit(0)).alias("trial_days"),
        F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"),
    )
    return Outcome(result, {"plans": new_plans}, added=frozenset({"plans"}))


def _field_value(doc, field: str, dtype):
    raw = F.try_variant_get(doc, f"$['{field}']", "variant")
    present = raw.isNotNull()
    if dtype is None:
        value = F.when(F.to_json(raw) != "null", F.to_json(raw))
    else:
        value = F.try_variant_get(doc, f"$['{field}']", dtype.simpleString())
        # A value of the wrong type counts as not supplied; only an explicit null sets the field to NULL.
        present = present & (value.isNotNull() | F.is_variant_null(raw))
    return present, value


def patch_plans(plans: DataFrame, requests: DataFrame) -> Outcome:
    """Partial updates: only supplied fields change and an explicit null overwrites.

    ``requests``: ``request_id, ts, plan_id, patch`` (a JSON object). Reasons:
    ``unknown_plan``, ``no_patchable_field``. Slug and cycle never change and
    the price's sign is not checked. Per field the last supplied value in
    ``(ts, request_id)`` order wins; ``updated_at`` becomes the time of the last
    request that changed a value. The result lists every plan after patching.

    Supplied values are exploded to ``(plan, field, value)`` rows, so each
    field's history is ordered on its own; a value is encoded as the JSON of
    ``{"v": value}`` typed like the column, which makes "set to null"
    comparable with "was null".
    """
    r = distinct_requests(requests)
    ids = plans.select(F.col("id").alias("plan_id")).distinct().withColumn("_known", F.lit(True))
    doc = F.try_parse_json(F.col("patch"))
    fields = {name: _field_value(doc, name, dtype) for name, dtype in PATCHABLE.items()}
    any_field = None
    for present, _ in fields.values():
        any_field = present if any_field is None else any_field | present
    judged = r.join(ids, "plan_id", "left").withColumn(
        "reason",
        F.when(F.col("_known").isNull(), "unknown_plan").when(
            ~F.coalesce(any_field, F.lit(False)), "no_patchable_field"
        ),
    )
    rejected = judged.where(F.col("reason").isNotNull()).select("request_id", "plan_id", "reason")

    def encoded(value):
        return F.to_json(F.struct(value.alias("v")))

    entries = F.array(
        *[
            F.struct(F.lit(name).alias("field"), present.alias("present"), encoded(value).alias("value"))
            for name, (present, value) in fields.items()
        ]
    )
    supplied = judged.where(F.col("reason").isNull()).select(
        "plan_id", "ts", "request_id", F.inline(F.filter(entries, lambda e: e["present"]))
    ).drop("present")
    old_values = plans.select(
        F.col("id").alias("plan_id"),
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("field"), encoded(F.col(name)).alias("_old_value"))
                    for name in PATCHABLE
                ]
            )
        ),
    ).dropDuplicates(["plan_id", "field"])
    history = last_before(
        supplied.join(old_values, ["plan_id", "field"], "left"),
        ["plan_id", "field"],
        ["ts", "request_id"],
        {"_prev_value": F.col("value")},
    ).withColumn("_before", F.coalesce(F.col("_prev_value"), F.col("_old_value")))
    history = history.withColumn("_changed", ~F.col("value").eqNullSafe(F.col("_before")))
    last = history.groupBy("plan_id", "field").agg(
        F.max_by("value", F.struct("ts", "request_id")).alias("value")
    )
    changed_at = history.where("_changed").groupBy("plan_id").agg(F.max("ts").alias("_changed_at"))
    patched = (
        last.groupBy("plan_id")
        .pivot("field", list(PATCHABLE))
        .agg(F.first("value"))
        .select(F.col("plan_id").alias("id"), *[F.col(n).alias(f"_p_{n}") for n in PATCHABLE])
    )
    merged = plans.join(patched, "id", "left").join(
        changed_at.withColumnRenamed("plan_id", "id"), "id", "left"
    )
    cols = []
    for f in PLANS.fields:
        if f.name in PATCHABLE:
            typed = F.from_json(
                F.col(f"_p_{f.name}"), T.StructType([T.StructField("v", f.dataType)])
            )["v"]
            cols.append(F.when(F.col(f"_p_{f.name}").isNotNull(), typed).otherwise(F.col(f.name)).alias(f.name))
        elif f.name == "updated_at":
            cols.append(F.coalesce(F.col("_changed_at"), F.col("updated_at")).alias("updated_at"))
        else:
            cols.append(F.col(f.name))
    after = merged.select(*cols)
    result = after.select(
        "id", "name", "slug", "price", "billing_cycle", "description", "features",
        "is_active", "trial_days", "updated_at",
    )
    return Outcome(result, {"plans": after, "rejected": rejected})


def delete_plans(plans: DataFrame, subscriptions: DataFrame, requests: DataFrame) -> Outcome:
    """Delete plans no subscription of any status uses.

    ``requests``: ``plan_id``. Reasons: ``in_use``, then ``unknown_plan``;
    NULL means deleted.
    """
    r = requests.select("plan_id").distinct()
    used = subscriptions.select("plan_id").distinct().withColumn("_used", F.lit(True))
    known = plans.select(F.col("id").alias("plan_id")).distinct().withColumn("_known", F.lit(True))
    j = r.join(used, "plan_id", "left").join(known, "plan_id", "left")
    result = j.select(
        "plan_id",
        F.when(F.col("_used").isNotNull(), "in_use").when(F.col("_known").isNull(), "unknown_plan").alias("reason"),
    )
    deleted = result.where(F.col("reason").isNull()).select(F.col("plan_id").alias("id"))
    return Outcome(result, {}, {"plans": deleted})
