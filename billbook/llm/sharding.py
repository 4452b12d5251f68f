"""Shards of near-equal bytes from a k-d tree over the documents' metadata.

All documents start in one node. A node is cut at the weighted median of the
dimension in which it is widest, weights being bytes, until every leaf is one
shard. Documents with similar metadata so stay together, and shards are equal in
size. A median is found without collecting anything: the rows are sorted by range
over all tasks, and each slice's bytes tell where in the order it begins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billbook.functions.distributed import ordinal_within
from billbook.session import checkpoint_dir

TARGET_BYTES = 1 << 30


def category_place(value: str | Column) -> Column:
    """A place from 0 to 1 for a category: equal values share one. NULL is at 0."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(value.isNotNull(), F.pmod(F.xxhash64(value), F.lit(1 << 20)) / (1 << 20)).otherwise(0.0)


def _before_each(rows: DataFrame, keys: Sequence[str], order: Sequence[str], weight: str, out: str) -> DataFrame:
    """Add ``out``: the summed ``weight`` of the earlier rows with the same keys, in ``order``."""
    place = [*keys, *order]
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Cuts between slices come from a sample, so the slices are stored before they are used twice.
    sliced = rows.repartitionByRange(partitions, *place).withColumn("slice", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = sliced.groupBy(*keys, "slice").agg(F.sum(weight).alias("bytes_in_slice"))
    slices = slices.select(*keys, "slice", F.coalesce(F.sum("bytes_in_slice").over(earlier), F.lit(0)).alias("bytes_before"))
    inside = Window.partitionBy(*keys, "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = sliced.withColumn("bytes_inside", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
    return summed.join(slices, [*keys, "slice"]).withColumn(out, F.col("bytes_before") + F.col("bytes_inside"))


def shard_documents(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    dimensions: Sequence[Column] | None = None,
    shards: int | None = None,
    target_bytes: int = TARGET_BYTES,
) -> DataFrame:
    """One row for each document with its shard, numbered from 0, and its ``slot`` there, from 0 in the order of ids.

    ``size`` is the text's UTF-8 bytes plus 1 for a separator, ``text_crc32`` the
    CRC-32 of these bytes. The number of shards is the least that keeps their mean
    within ``target_bytes``, unless ``shards`` is given. Sizes of shards differ
    from the mean by a few documents at most, as a document is never cut.

    ``dimensions`` are numbers that place a document, by default the logarithm of
    its size and the ``source`` and ``lang`` columns where there are any; NULL and
    NaN count as 0. Documents at one place are cut in the order of ids and
    digests, so a place that holds most of the documents is split like others. A
    NULL text has no bytes; NULL ids come first. Repeated rows have slots of their
    own. A table without rows gives none.
    """
    checkpoint_dir(documents.sparkSession)
    content = F.coalesce(F.col(text_column).cast("string").cast("binary"), F.lit(b""))
    size = F.octet_length(content).cast("long") + 1
    if dimensions is None:
        kept = [name for name in ("source", "lang") if name in documents.columns]
        dimensions = [F.log2(size) / 32, *map(category_place, kept)]
    axes = range(len(dimensions))
    rows = documents.select(
        F.col(id_column).alias("doc_id"),
        size.alias("size"),
        F.crc32(content).alias("text_crc32"),
        *[F.nanvl(F.coalesce(d.cast("double"), F.lit(0.0)), F.lit(0.0)).alias(f"axis_{k}") for k, d in enumerate(dimensions)],
        F.lit(0).alias("shard"),
    ).checkpoint()
    if shards is None:
        total = rows.agg(F.sum("size")).first()[0] or 0
        shards = max(1, -(-total // target_bytes))
    extent = [F.max(f"axis_{k}") - F.min(f"axis_{k}") for k in axes]
    rows = rows.withColumn("leaves", F.lit(shards))
    for _ in range((shards - 1).bit_length()):
        nodes = rows.groupBy("shard").agg(
            F.sum("size").alias("node_bytes"), F.array_position(F.array(*extent), F.greatest(*extent, F.lit(0.0))).alias("widest")
        )
        # Of the node's leaves, this many go to the side with the lower values.
        lower = F.floor((F.col("leaves") + 1) / 2).cast("int")
        value = F.element_at(F.array(*[f"axis_{k}" for k in axes]), F.col("widest").cast("int"))
        placed = rows.join(nodes, "shard").withColumn("value", value)
        placed = _before_each(placed, ["shard"], ["value", "doc_id", "text_crc32", "size"], "size", "before")
        middle = (F.col("before") + F.col("size") / 2) * F.col("leaves")
        upper = (F.col("leaves") > 1) & (middle >= F.col("node_bytes") * lower)
        rows = placed.select(
            "doc_id",
            "size",
            "text_crc32",
            *[f"axis_{k}" for k in axes],
            F.when(upper, F.col("shard") + lower).otherwise(F.col("shard")).alias("shard"),
            F.when(upper, F.col("leaves") - lower).otherwise(lower).alias("leaves"),
        )
    numbered = ordinal_within(
        rows.select("doc_id", "size", "text_crc32", "shard"), ["shard"], ["doc_id", "text_crc32", "size"], "place"
    )
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("place") - 1).alias("slot"))
