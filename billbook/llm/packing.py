"""Packing of documents into padded training batches with the least padding.

A batch is a rectangle: all of its sequences are padded to one length. The
lengths to pad to are chosen for the whole corpus at once: a histogram of
sequence lengths is small, and dynamic programming over it finds the boundaries
that waste the fewest tokens. Inside each length bucket, sequences are dealt
into batches that fill a budget of tokens.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billbook.functions.distributed import ordinal_within

MAX_SEQUENCE_TOKENS = 8_192
"""Longer documents become several sequences. It also bounds the histogram that the driver reads."""
BUCKETS = 16
BATCH_TOKENS = 65_536


def word_tokens(text: Column) -> Column:
    """Runs of characters between ASCII white space, and one end mark; NULL has just the end mark."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)) + 1


def best_boundaries(counts: dict[int, int], buckets: int = BUCKETS) -> list[int]:
    """The at most ``buckets`` lengths to pad to that waste the fewest tokens, in ascending order.

    ``best[j]`` is the least number of padded tokens for the ``j`` shortest
    lengths. The best last boundary moves up with ``j``, so each round can halve
    the range to search and takes n log n steps.
    """
    lengths = sorted(counts)
    if not lengths:
        return []
    total = np.concatenate([[0], np.cumsum([counts[n] for n in lengths], dtype=np.float64)])
    best = np.full(len(lengths) + 1, np.inf)
    best[0] = 0
    cuts: list[np.ndarray] = []
    for _ in range(min(buckets, len(lengths))):
        longer, cut = np.full_like(best, np.inf), np.zeros(len(best), int)
        todo = [(1, len(lengths), 0, len(lengths) - 1)]
        while todo:
            low, high, first, last = todo.pop()
            if low > high:
                continue
            j = (low + high) // 2
            starts = np.arange(first, min(last, j - 1) + 1)
            costs = best[starts] + lengths[j - 1] * (total[j] - total[starts])
            at = int(costs.argmin())
            longer[j], cut[j] = costs[at], starts[at]
            todo += [(low, j - 1, first, int(starts[at])), (j + 1, high, int(starts[at]), last)]
        longer[0] = 0
        best = longer
        cuts.append(cut)
    boundaries, end = [], len(lengths)
    for cut in reversed(cuts):
        if end:
            boundaries.append(lengths[end - 1])
            end = int(cut[end])
    return boundaries[::-1]


def pack_documents(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokens: Column | None = None,
    buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
    max_sequence_tokens: int = MAX_SEQUENCE_TOKENS,
) -> DataFrame:
    """One row for each sequence of a document, with the batch it is packed in.

    Columns: ``doc_id``; ``part``, ``first_token`` and ``n_tokens``, which tell
    which tokens of the document the sequence holds; ``padded_tokens``, the length
    of its bucket; ``batch``, numbered from 0 in each bucket. A batch holds as many
    sequences as fit into ``batch_tokens``, one at least. Every token of every
    document is in exactly one sequence; an empty or NULL text is one end mark.
    ``tokens`` is an expression for a document's number of tokens, if it is not to
    be counted in words. Sequences are taken in the order of ids; repeated rows
    are packed like others.
    """
    measured = documents.select(
        F.col(id_column).alias("doc_id"), (word_tokens(F.col(text_column)) if tokens is None else tokens).alias("tokens")
    )
    parts = F.sequence(F.lit(0), F.greatest(F.ceil(F.col("tokens") / max_sequence_tokens), F.lit(1)).cast("int") - 1)
    sequences = measured.select("doc_id", "tokens", F.explode(parts).alias("part"))
    first = F.col("part").cast("long") * max_sequence_tokens
    sequences = sequences.select(
        "doc_id",
        "part",
        first.alias("first_token"),
        F.least(F.col("tokens") - first, F.lit(max_sequence_tokens)).cast("int").alias("n_tokens"),
    ).checkpoint()
    histogram = {row["n_tokens"]: row["count"] for row in sequences.groupBy("n_tokens").count().collect()}
    padded = F.lit(None).cast("int")
    for boundary in reversed(best_boundaries(histogram, buckets)):
        padded = F.when(F.col("n_tokens") <= boundary, boundary).otherwise(padded)
    bucketed = sequences.withColumn("padded_tokens", padded)
    numbered = ordinal_within(bucketed, ["padded_tokens"], ["doc_id", "part"], "place", small_key_count=True)
    size = F.greatest(F.floor(F.lit(batch_tokens) / F.col("padded_tokens")), F.lit(1))
    return numbered.select(
        "doc_id", "part", "first_token", "n_tokens", "padded_tokens", F.floor((F.col("place") - 1) / size).alias("batch")
    )
