"""Distributed per-key helpers equal plain windows, also when one key holds most rows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from billbook.functions.distributed import first_per_key, last_before, ordinal_within, top_k_per_key


def skewed(spark, n=3000):
    # Two thirds of the rows belong to key "hot"; values are NULL on some rows; ts ties occur.
    rows = []
    for i in range(n):
        key = "hot" if i % 3 else f"k{i % 17}"
        rows.append((key, i // 4, f"r{i:05d}", None if i % 5 == 0 else i))
    rows.append((None, 1, "r-null", 7))
    return spark.createDataFrame(rows, "key string, ts long, rid string, v long")


def test_ordinal_within_matches_row_number(spark):
    df = skewed(spark)
    got = ordinal_within(df, ["key"], ["ts", "rid"], out="n", partitions=7)
    w = Window.partitionBy("key").orderBy("ts", "rid")
    want = df.withColumn("n", F.row_number().over(w).cast("long"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_last_before_matches_running_window(spark):
    df = skewed(spark)
    got = last_before(df, ["key"], ["ts", "rid"], {"prev": F.col("v")}, partitions=7)
    w = Window.partitionBy("key").orderBy("ts", "rid").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("prev", F.last("v", ignorenulls=True).over(w))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_first_per_key_and_top_k(spark):
    df = skewed(spark)
    firsts = first_per_key(df, ["key"], ["ts", "rid"], "first").where("first").select("key", "rid")
    w = Window.partitionBy("key").orderBy("ts", "rid")
    want = df.withColumn("n", F.row_number().over(w)).where("n = 1").select("key", "rid")
    assert sorted(map(tuple, firsts.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    top = top_k_per_key(df, ["key"], [F.desc("ts"), F.asc("rid")], 5)
    assert top.where(F.col("key") == "hot").count() == 5
    assert top.groupBy("key").count().where("count > 5").count() == 0
