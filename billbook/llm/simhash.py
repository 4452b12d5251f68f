"""Near-duplicate documents by SimHash, linked with BK-trees.

A fingerprint has 64 bits; documents are near-duplicates if theirs differ in a
few bits only. A BK-tree keeps each child under its Hamming distance to the
parent, so a search with radius r follows only the edges within r of the
distance at hand. One tree over a whole corpus would be too large for a task
and prune little, so the fingerprints are dealt into shards first. Bits are cut
into blocks: two fingerprints that differ in r bits agree on all but r blocks,
so both meet in a shard named by the blocks on which they agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billbook.llm.components import connected_components
from billbook.llm.texts import utf8, whitespace_words
from billbook.session import checkpoint_dir

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
BITS = 64
SHINGLES_AT_ONCE = 1 << 16
"""Shingles hashed at a time, so that very long texts need little memory."""
SHARD_SIZE = 20_000
"""Fingerprints in one tree; larger shards are split into trees for each pair of their parts."""


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text as an unsigned integer: a bit is 1 if over half of the shingle hashes have it."""
    words = whitespace_words(text)
    total = max(len(words) - shingle_words + 1, min(len(words), 1))
    ones = np.zeros(BITS, np.int64)
    for start in range(0, total, SHINGLES_AT_ONCE):
        part = words[start : start + SHINGLES_AT_ONCE + shingle_words - 1]
        if len(part) < shingle_words:
            shingles = [b" ".join(part)]
        else:
            shingles = list(map(b" ".join, zip(*(part[k:] for k in range(shingle_words)), strict=False)))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8", len(shingles))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > total).tobytes(), "big")


class BKTree:
    """Fingerprints by Hamming distance: each node's children are keyed by their distance to it."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> None:
        place = len(self.values)
        self.values.append(value)
        self.children.append({})
        node = 0
        while node != place:
            node = self.children[node].setdefault((self.values[node] ^ value).bit_count(), place)

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Places, in order of adding, of the values that differ from ``value`` in at most ``radius`` bits."""
        todo = [0] if self.values else []
        while todo:
            node = todo.pop()
            distance = (self.values[node] ^ value).bit_count()
            if distance <= radius:
                yield node
            todo += [child for edge, child in self.children[node].items() if abs(edge - distance) <= radius]


def linked_values(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join all values within ``radius`` bits of each other, at most one for each value."""
    tree, parent = BKTree(), list(range(len(values)))

    def root(place: int) -> int:
        while parent[place] != place:
            parent[place] = place = parent[parent[place]]
        return place

    for place, value in enumerate(values):
        for other in tree.within(value, radius):
            parent[root(other)] = root(place)
        tree.add(value)
    return ((value, values[root(place)]) for place, value in enumerate(values) if root(place) != place)


def _block_masks(radius: int, spare: int = 2) -> list[int]:
    """Bit masks of every choice of ``spare`` blocks out of ``radius`` + ``spare``."""
    cuts = [BITS * k // (radius + spare) for k in range(radius + spare + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(blocks, spare)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprint_links(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints (column ``bits``, long) within the distance.

    Not every close pair has a link of its own, but a path of links joins it.
    """
    masks = F.array(*[F.lit(_signed(mask)) for mask in _block_masks(max_distance)])
    members = fingerprints.select("bits", F.posexplode(masks).alias("cut", "mask")).select(
        "bits", "cut", F.col("bits").bitwiseAND(F.col("mask")).alias("shard")
    )
    # A shard with one member has no links. One with many is split into parts, and each pair of parts has its own tree.
    sizes = members.groupBy("cut", "shard").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = members.join(sizes, ["cut", "shard"]).withColumn("parts", F.ceil(F.col("size") / shard_size).cast("int"))
    own = F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int")
    trees = shared.withColumn("own", own).select(
        "cut", "shard", "bits", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"), "own"
    )
    trees = trees.select("cut", "shard", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"), "bits")
    key = ["cut", "shard", "p", "q"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[int] = []
        held_key = None
        links: list[tuple[int, int]] = []
        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in [*key, "bits"]]
            for *at, bits in zip(*columns, strict=True):
                if at != held_key:
                    links += linked_values(held, max_distance) if len(held) > 1 else ()
                    held, held_key = [], at
                held.append(bits % (1 << BITS))
            yield _pairs(links)
            links = []
        yield _pairs(list(linked_values(held, max_distance)))

    def _pairs(links: list[tuple[int, int]]) -> pa.RecordBatch:
        ends = [pa.array([_signed(link[k]) for link in links], pa.int64()) for k in (0, 1)]
        return pa.RecordBatch.from_arrays(ends, ["a", "b"])

    return trees.repartition(*key).sortWithinPartitions(*key).mapInArrow(search, "a long, b long")


def _marked(texts: DataFrame, shingle_words: int) -> DataFrame:
    """The rows with the fingerprint ``bits`` in place of ``text``."""
    checkpoint_dir(texts.sparkSession)

    @F.arrow_udf("long")
    def bits_of(texts: pa.Array) -> pa.Array:
        return pa.array((_signed(fingerprint(t.as_py(), shingle_words)) for t in texts), pa.int64())

    return texts.withColumn("bits", bits_of(utf8("text"))).drop("text").checkpoint()


def _with_roots(distinct: DataFrame, max_distance: int) -> DataFrame:
    """``bits, first, root`` of distinct fingerprints: those of one group have the same root."""
    links = fingerprint_links(distinct.select("bits"), max_distance)
    roots = connected_components(links, "a", "b")
    grouped = distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left")
    return grouped.select("bits", "first", F.coalesce("root", "bits").alias("root"))


def near_duplicate_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents whose fingerprints are joined by links of at most ``max_distance`` differing bits.

    Returns one row for each input row: ``doc_id``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest id of the group. Equal texts
    share a fingerprint, so a text copied any number of times is searched for
    once. NULL and empty texts have fingerprint zero and are linked like any
    other. Repeated rows are kept; a NULL id stays NULL and never names a group
    unless all of its ids are NULL. Other columns are ignored.
    """
    marked = _marked(documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")), shingle_words)
    grouped = _with_roots(marked.groupBy("bits").agg(F.min("doc_id").alias("first")), max_distance)
    names = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(names, "root").select("bits", "component_id")
    return marked.join(named, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Exactly one document, with all its columns, of each group of near-duplicates: the one with the smallest id.

    Ids may be repeated or NULL: a document is told by its id and the digest of
    its text together. Those with a NULL id stay only if their group has no other.
    """
    digest = F.sha2(documents[text_column].cast("string").cast("binary"), 256)
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), digest.alias("digest"), F.col(text_column).alias("text"))
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "digest")).alias("first")
    grouped = _with_roots(_marked(texts, shingle_words).groupBy("bits").agg(first), max_distance)
    kept = grouped.groupBy("root").agg(F.min("first").alias("first")).select(
        F.col("first.doc_id").alias("_kept_id"), F.col("first.digest").alias("_kept_digest")
    )
    same = documents[id_column].eqNullSafe(kept["_kept_id"]) & digest.eqNullSafe(kept["_kept_digest"])
    return documents.join(kept, same, "left_semi").dropDuplicates([id_column, text_column])
