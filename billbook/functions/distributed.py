"""Distributed building blocks for per-key ordering without hot single tasks.

A plain ``Window.partitionBy(key)`` puts every row of a key into one task. One
account or one calendar month may hold a large share of all rows, so the
helpers here keep per-key work bounded:

* ``first_per_key`` finds the first row of each key with a partial (map-side)
  aggregate and a join back, never a per-key sort;
* ``top_k_per_key`` ranks with a filter on ``rank <= k`` that Spark executes as
  a partial group limit before the shuffle, so a hot key ships at most ``k``
  rows per input partition;
* ``ordinal_within`` numbers rows 1..n per key in a total order by range
  partitioning the whole order, counting each range, and adding the counts of
  earlier ranges, so a hot key is split over many tasks;
* ``last_before`` carries state along each key's order ("the last value seen
  before this row") with the same range slicing: each slice is scanned by its
  own task and earlier slices' last values are carried in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billbook.session import checkpoint_dir


def _pinned(df: DataFrame) -> DataFrame:
    """Materialize range-partitioned rows once so every later use sees the same slices.

    Range boundaries come from a sample, so two evaluations of the same plan
    may cut the order at different rows. A reliable checkpoint (in the
    cluster's checkpoint folder) stores the slices once and cuts the lineage.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], flag: str = "is_first"
) -> DataFrame:
    """Add boolean ``flag``: the row is the smallest of its key in ``order``.

    ``order`` should end with a unique column so exactly one row per key wins.
    Rows with NULL keys form their own group, like ``GROUP BY`` does.
    """
    keys = list(keys)
    firsts = df.groupBy(*keys).agg(F.min(F.struct(*order)).alias("_first_order"))
    renamed = firsts.select(*[F.col(k).alias(f"_fk_{k}") for k in keys], "_first_order")
    cond = None
    for k in keys:
        term = df[k].eqNullSafe(renamed[f"_fk_{k}"])
        cond = term if cond is None else cond & term
    joined = df.join(renamed, cond, "left")
    return joined.withColumn(
        flag, F.coalesce(F.struct(*order) == F.col("_first_order"), F.lit(False))
    ).drop("_first_order", *[f"_fk_{k}" for k in keys])


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    ties_share_rank: bool = False,
) -> DataFrame:
    """Keep the first ``k`` rows of each key in ``order`` and number them 1..k.

    With ``ties_share_rank`` the rank is ``dense_rank``, so exact copies of a
    row share its rank and can be dropped after the limit instead of before.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    fn = F.dense_rank() if ties_share_rank else F.row_number()
    return df.withColumn(rank_col, fn.over(w)).where(F.col(rank_col) <= k)


def ordinal_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    out: str = "ordinal",
    partitions: int | None = None,
    small_key_count: bool = False,
) -> DataFrame:
    """Number the rows of each key 1, 2, ... in ``order`` (ascending, total).

    Rows are range partitioned on ``keys + order`` so each task holds one
    contiguous slice of the global order, sorted locally. Each slice's row
    count per key is a tiny table; a running sum over it gives the rows before
    each slice, and a row's number is that offset plus its place in the slice.
    ``small_key_count`` broadcasts the per-slice table when the key has few
    values (months, say); its size is then bounded by keys x partitions.
    """
    keys, order = list(keys), list(order)
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = keys + order
    ranged = _pinned(
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    slices = ranged.groupBy(*keys, "_slice").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_slice_start")
    )
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    slices = slices.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    slices = slices.select(
        *[F.col(k).alias(f"_sk_{k}") for k in keys],
        F.col("_slice").alias("_sk_slice"),
        "_before",
        "_slice_start",
    )
    if small_key_count:
        slices = F.broadcast(slices)
    cond = ranged["_slice"] == slices["_sk_slice"]
    for k in keys:
        cond = cond & ranged[k].eqNullSafe(slices[f"_sk_{k}"])
    numbered = ranged.join(slices, cond, "inner").withColumn(
        out, (F.col("_before") + (F.col("_pos") - F.col("_slice_start")) + 1).cast("long")
    )
    return numbered.drop(
        "_slice", "_pos", "_before", "_slice_start", "_sk_slice", *[f"_sk_{k}" for k in keys]
    )


def last_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: dict[str, Column],
    partitions: int | None = None,
) -> DataFrame:
    """For each row, the last non-NULL value of each expression among the earlier rows of its key.

    ``values`` maps an output column to an expression; the output holds, per
    row, the value of that expression on the latest earlier row of the same
    key (in ``order``, exclusive) where it was not NULL. This is a running
    "last non-null" computed as a segmented scan: rows are range partitioned
    on ``keys + order`` into contiguous slices, each slice is scanned by its
    own task, and the last value of every earlier slice is carried in from a
    small per-slice table. A key with a huge history is thus spread over many
    tasks instead of one window partition.
    """
    keys, order = list(keys), list(order)
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = keys + order
    staged = df.select("*", *[expr.alias(f"_v_{name}") for name, expr in values.items()])
    ranged = _pinned(staged.repartitionByRange(n, *sort_cols).withColumn("_slice", F.spark_partition_id()))
    inside = Window.partitionBy(*keys, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = ranged.select(
        "*",
        *[F.last(f"_v_{name}", ignorenulls=True).over(inside).alias(f"_in_{name}") for name in values],
    )
    tails = ranged.groupBy(*keys, "_slice").agg(
        *[
            F.max_by(f"_v_{name}", F.when(F.col(f"_v_{name}").isNotNull(), F.struct(*order))).alias(f"_tail_{name}")
            for name in values
        ]
    )
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select(
        *[F.col(k).alias(f"_ck_{k}") for k in keys],
        F.col("_slice").alias("_ck_slice"),
        *[F.last(f"_tail_{name}", ignorenulls=True).over(earlier).alias(f"_carry_{name}") for name in values],
    )
    cond = scanned["_slice"] == carry["_ck_slice"]
    for k in keys:
        cond = cond & scanned[k].eqNullSafe(carry[f"_ck_{k}"])
    joined = scanned.join(carry, cond, "left")
    out = joined.select(
        *df.columns,
        *[F.coalesce(F.col(f"_in_{name}"), F.col(f"_carry_{name}")).alias(name) for name in values],
    )
    return out
