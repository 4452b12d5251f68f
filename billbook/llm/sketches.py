"""Document fingerprints by one-permutation MinHash.

Every shingle of a text is hashed once. The hash's first byte names a bin, and
each bin keeps its smallest hash. A bin that stays empty takes the value of a
filled one, looked for in a fixed random order of its own, so that the bins of
two texts still agree as often as their shingles do. Only the low bits of each
bin are stored; the share of bins that agree by chance is taken off again when
two fingerprints are compared. All of it is made of Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billbook.functions.distributed import ordinal_within

SHINGLE_WORDS = 5
BINS = 256
"""One for each value of a hash's first byte."""
BITS = 4
"""Low-order bits stored for each bin."""
PER_WORD = 64 // BITS
PROBES = 16
"""Bins that an empty bin looks at one by one before it ranks all filled ones."""

WHITE_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
LARGEST_IN_BIN = (1 << 56) - 1
LOWEST_OF_EACH = sum(1 << (BITS * k) for k in range(PER_WORD))


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value worked out once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def shingle_hashes(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Hashes of a text's runs of ``shingle_words`` lower-case words; a shorter text is one run, no words are none."""
    words = F.split(F.lower(F.btrim(text, F.lit(WHITE_SPACE))), r"[\x20\x09-\x0D]+")

    def runs(hashed: Column) -> Column:
        starts = F.slice(hashed, 1, F.greatest(F.size(hashed) - (shingle_words - 1), F.lit(1)))
        return F.transform(starts, lambda w, i: F.xxhash64(w, *[F.get(hashed, i + k) for k in range(1, shingle_words)]))

    hashes = _bound(F.transform(words, lambda w: F.xxhash64(w)), runs)
    return F.when(F.btrim(text, F.lit(WHITE_SPACE)) != "", hashes)


def _smallest_in_bins(hashes: Column) -> Column:
    """The smallest hash of each bin in the order of bins, NULL for an empty one."""
    # With the largest value of every bin added, the first entry of each bin in a sorted list is its smallest.
    marks = F.array(*[F.lit(((b << 56) | LARGEST_IN_BIN)) for b in range(-BINS // 2, BINS // 2)])

    def first_of_bins(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda x, i: (i == 0) | (F.shiftright(x, 56) != F.shiftright(F.get(ordered, i - 1), 56)),
        )

    firsts = _bound(F.sort_array(F.concat(hashes, marks)), first_of_bins)
    return F.transform(firsts, lambda x: F.when(x.bitwiseAND(F.lit(LARGEST_IN_BIN)) != LARGEST_IN_BIN, x))


def _fill_empty(bins: Column) -> Column:
    """Give each empty bin the value of the first filled bin in a random order that depends on the empty one alone."""

    def donor(filled: Column, own: Column) -> Column:
        ranked = F.transform(filled, lambda f: F.struct(F.xxhash64(own, f["bin"]).alias("rank"), f["value"].alias("value")))
        return F.array_min(ranked)["value"]

    def fill(values: Column) -> Column:
        numbered = F.transform(values, lambda x, i: F.when(x.isNotNull(), F.struct(i.alias("bin"), x.alias("value"))))
        probes = [lambda i, k=k: F.get(values, F.pmod(F.hash(i, F.lit(k)), F.lit(BINS))) for k in range(PROBES)]
        return _bound(
            F.filter(numbered, lambda f: f.isNotNull()),
            lambda filled: F.transform(values, lambda x, i: F.coalesce(x, *[p(i) for p in probes], donor(filled, i))),
        )

    return _bound(bins, fill)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The low-order bits of all bins packed into longs, NULL for a text without words."""
    bins = _fill_empty(_smallest_in_bins(shingle_hashes(text, shingle_words)))

    def pack(values: Column) -> Column:
        words = F.transform(
            F.sequence(F.lit(0), F.lit(BINS // PER_WORD - 1)),
            lambda g: F.aggregate(
                F.slice(values, g * PER_WORD + 1, PER_WORD),
                F.lit(0).cast("long"),
                lambda word, x: F.shiftleft(word, BITS).bitwiseOR(x.bitwiseAND(F.lit((1 << BITS) - 1).cast("long"))),
            ),
        )
        return F.when(values.isNotNull(), words)

    return _bound(bins, pack)


def fingerprint_text(packed: Column) -> Column:
    """A packed fingerprint as hexadecimal digits, one for each bin; no words give no digits."""
    return F.coalesce(F.array_join(F.transform(packed, lambda w: F.lpad(F.lower(F.hex(w)), 16, "0")), ""), F.lit(""))


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of common shingles, 0 to 1, of two packed fingerprints; two texts without words are alike."""

    def unequal_bins(a: Column, b: Column) -> Column:
        # Fold each bin's differing bits into its lowest one and count these.
        half = _bound(a.bitwiseXOR(b), lambda x: x.bitwiseOR(F.shiftrightunsigned(x, 2)))
        return _bound(half, lambda x: F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(LOWEST_OF_EACH))))

    unequal = F.aggregate(F.zip_with(one, other, unequal_bins), F.lit(0), lambda total, n: total + n)
    chance = 2.0**-BITS
    share = F.greatest((1 - unequal / BINS - chance) / (1 - chance), F.lit(0.0))
    both = one.isNotNull() & other.isNotNull()
    return F.when(both, share).otherwise((one.isNull() & other.isNull()).cast("double"))


def _with_next(documents: DataFrame) -> DataFrame:
    """Rows ``doc_id, digest, text, next_id, next_digest, head``; ``head`` is what replaces the end of the text.

    Only ids and lengths are put in order. Then each text's beginning is sent to
    the document before it, and no more of it than that one needs.
    """
    order = documents.select("doc_id", "digest", F.floor(F.length("text") / 4).cast("int").alias("size")).distinct()
    placed = ordinal_within(order, [], ["doc_id", "digest"], "place", small_key_count=True).checkpoint()
    total = placed.count()
    after = placed.select(F.col("doc_id").alias("next_id"), F.col("digest").alias("next_digest"), F.col("place").alias("next_place"))
    pairs = placed.withColumn("next_place", F.col("place") % total + 1).join(after, "next_place")
    pairs = pairs.select(F.col("doc_id").alias("own_id"), F.col("digest").alias("own_digest"), "next_id", "next_digest", "size")
    heads = documents.join(pairs, documents["doc_id"].eqNullSafe(pairs["next_id"]) & (documents["digest"] == pairs["next_digest"]))
    heads = heads.select("own_id", "own_digest", "next_id", "next_digest", F.substring("text", F.lit(1), F.col("size")).alias("head"))
    heads = heads.dropDuplicates(["own_id", "own_digest"])
    return documents.join(heads, documents["doc_id"].eqNullSafe(heads["own_id"]) & (documents["digest"] == heads["own_digest"]))


def compare_with_edits(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every text and an edited copy of it, and compare them: a measure of how the fingerprints behave.

    The edited text has the last quarter of its characters replaced by the
    beginning of the next document, in the order of ids; after the last comes the
    first. Columns: ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``. NULL texts are empty. A NULL id
    comes first in the order. Repeated rows are kept and share one place; rows with
    one id and several texts follow each other.
    """
    texts = documents.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    paired = _with_next(texts.withColumn("digest", F.xxhash64("text")))
    kept = F.length("text") - F.floor(F.length("text") / 4).cast("int")
    edited = paired.withColumn("edited", F.concat(F.substring("text", F.lit(1), kept), F.col("head")))
    marked = edited.select(
        "doc_id",
        "digest",
        "next_id",
        "next_digest",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("text")).alias("own"),
        fingerprint(F.col("edited")).alias("changed"),
    ).checkpoint()
    others = marked.select(F.col("doc_id").alias("other_id"), F.col("digest").alias("other_digest"), F.col("own").alias("other"))
    others = others.dropDuplicates(["other_id", "other_digest"])
    joined = marked.join(others, marked["next_id"].eqNullSafe(others["other_id"]) & (marked["next_digest"] == others["other_digest"]))
    return joined.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint_text(F.col("own")).alias("fingerprint"),
        fingerprint_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("other")).alias("near_next"),
    )
