"""Connected components of a graph of any size, found with joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billbook.session import checkpoint_dir


def _state(edges: DataFrame) -> tuple:
    """The number of edges and a sum over them; both stay the same only if the edges do."""
    return tuple(edges.select(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Map every linked node to the smallest node of its component: ``node``, ``root``.

    Alternates two steps until nothing changes. The first links each node's
    larger neighbours to its smallest one, the second its smaller neighbours.
    Long chains shrink by halves, so the number of rounds grows with the
    logarithm of the graph. Each round is written to the shared checkpoint
    folder. A node with very many neighbours is pre-aggregated before the
    shuffle and its join can be split. Links with a NULL end are ignored;
    nodes without links give no row, a component's root gives one.
    """
    checkpoint_dir(links.sparkSession)
    edges = (
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct()
        .checkpoint()
    )
    before = _state(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        larger = larger.distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = smaller.union(lowest).distinct().checkpoint()
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select("b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots.select("b", "b"))
