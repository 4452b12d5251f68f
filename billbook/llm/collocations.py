"""Phrases whose words occur together more often than chance would have it, mined with stripes.

A stripe belongs to a prefix and counts the words that follow it. Every word of a
text adds one element: to the stripe of the pair that begins with it, the third
word. Tasks build stripes of their own, and these are merged by adding their
elements. The merged stripes hold all there is to know: an element is the count of
a phrase of three words, the elements of a stripe add up to the count of its
pair, pairs add up to words, and a stripe's largest element is the most frequent
phrase that goes on from its pair.

Stripes are dealt into buckets by their prefix, and travel as compressed text. A
very common prefix adds no more to its bucket than the different words after it.
Only frequent phrases and the counts of words leave the merging tasks.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billbook.functions.distributed import ordinal_within
from billbook.llm.texts import ASCII_LOWER, utf8
from billbook.session import scratch_path

MIN_COUNT = 10
TOP_PHRASES = 2_000
SUBSUMED_PERCENT = 50
"""A phrase is dropped if a longer one covers this share of its occurrences."""
SCORE_UNIT = 1_000_000
END = b"."
"""Stands for the end of a piece. No word can hold it, as it separates pieces."""
PIECE_ENDS = b".,;:!?\x0a\x0b\x0c\x0d"
TO_END = bytes.maketrans(PIECE_ENDS, END * len(PIECE_ENDS))
WORDS_AT_ONCE = 500_000
"""A task passes its stripes on after this many words, so that they need little memory."""
BUCKET_BYTES = 4 << 20
"""Bytes of text whose stripes are merged at a time."""


def piece_words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text with A-Z in lower case, and two end marks after each piece."""
    return (text.translate(ASCII_LOWER).translate(TO_END) + END).replace(END, b" . . ").split()


def count_stripes(texts: DataFrame, buckets: int) -> DataFrame:
    """Stripes of the columns ``lang`` and ``text`` (binary), by ``lang`` and ``bucket``, not yet merged.

    ``stripes`` has compressed lines of two words, the word after them and their
    count. The end mark stands where a piece ends early.
    """

    def packed(stripes: dict[str, Counter[tuple[bytes, bytes, bytes]]]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=1)
        for lang, counts in stripes.items():
            lines: defaultdict[int, list[bytes]] = defaultdict(list)
            for (first, second, third), n in counts.items():
                if first != END:
                    prefix = first + b" " + second
                    lines[crc32(prefix) % buckets].append(b"%b %b %d" % (prefix, third, n))
            blobs = [compressor.compress(b"\n".join(sorted(part))) for part in lines.values()]
            columns = [pa.array([lang] * len(blobs), pa.string()), pa.array(list(lines), pa.int32()), pa.array(blobs, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "bucket", "stripes"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripes: defaultdict[str, Counter[tuple[bytes, bytes, bytes]]] = defaultdict(Counter)
        room = WORDS_AT_ONCE
        for batch in batches:
            for lang, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = piece_words(content.as_py())
                start = 0
                while start < len(words):
                    part = words[start : start + room + 2]
                    stripes[lang].update(islice(zip(part, part[1:] + [END], part[2:] + [END, END], strict=False), room))
                    start, room = start + room, room - len(part)
                    if room <= 0:
                        yield from packed(stripes)
                        stripes.clear()
                        room = WORDS_AT_ONCE
        yield from packed(stripes)

    return texts.mapInArrow(counted, "lang string, bucket int, stripes binary")


def merge_stripes(stripes: DataFrame, min_count: int) -> DataFrame:
    """Counts from all stripes: ``lang``, the words ``w1``, ``w2`` and ``w3``, ``n`` and ``longer``.

    Phrases of three words, and of two (``w3`` is NULL), are given if they occur
    ``min_count`` times; ``longer`` is the count of the most frequent such phrase
    that goes on from a pair. Single words (``w2`` is NULL) are all given, once for
    each bucket that holds some of their pairs.
    """

    def totals(lang: str, counts: Counter[bytes]) -> pa.RecordBatch:
        pairs: Counter[bytes] = Counter()
        longer: dict[bytes, int] = {}
        words: Counter[bytes] = Counter()
        rows = []
        for phrase, n in counts.items():
            pair, _, third = phrase.rpartition(b" ")
            pairs[pair] += n
            if n >= min_count and third != END:
                longer[pair] = max(n, longer.get(pair, 0))
                rows.append((*pair.split(b" "), third, n, None))
        for pair, n in pairs.items():
            first, _, second = pair.partition(b" ")
            words[first] += n
            if n >= min_count and second != END:
                rows.append((first, second, None, n, longer.get(pair)))
        rows += [(word, None, None, n, None) for word, n in words.items()]
        columns = list(zip(*rows, strict=True))
        texts = [pa.array(column, pa.binary()).view(pa.string()) for column in columns[:3]]
        numbers = [pa.array(column, pa.int64()) for column in columns[3:]]
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(rows), pa.string()), *texts, *numbers], ["lang", "w1", "w2", "w3", "n", "longer"]
        )

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, counts = None, Counter()
        for batch in batches:
            places = zip(batch.column("lang").to_pylist(), batch.column("bucket").to_pylist(), strict=True)
            for here, blob in zip(places, batch.column("stripes"), strict=True):
                if here != at:
                    if counts:
                        yield totals(at[0], counts)
                    at, counts = here, Counter()
                for line in zstandard.decompress(blob.as_py()).split(b"\n"):
                    phrase, _, n = line.rpartition(b" ")
                    counts[phrase] += int(n)
        if counts:
            yield totals(at[0], counts)

    tasks = int(stripes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = stripes.repartition(tasks, "lang", "bucket").sortWithinPartitions("lang", "bucket")
    return dealt.mapInArrow(merged, "lang string, w1 string, w2 string, w3 string, n long, longer long")


def mine_phrases(
    documents: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    min_count: int = MIN_COUNT,
    top: int | None = TOP_PHRASES,
    subsumed_percent: int = SUBSUMED_PERCENT,
) -> DataFrame:
    """The phrases of two and three words that hold together best, for each language.

    Texts are cut into pieces at punctuation and line ends; phrases lie within a
    piece. Columns: ``lang``; ``rank`` from 1; ``phrase``; ``a``, its count; ``l`` and
    ``r``, the counts of its two parts; ``n``, the number of words in the
    language; ``score``, a million times a * a / (l * r), rounded down. A phrase of
    three words is cut where the score is lowest, or at the first such place.
    Phrases that occur fewer than ``min_count`` times are left out, and pairs of
    which a phrase of three words covers ``subsumed_percent`` or more. The ``top``
    phrases of each language by score, count and text are returned (None: all).

    A NULL text has no words; a NULL language is ``und``. Repeated rows count each
    time. A table without frequent phrases gives no row.
    """
    spark = documents.sparkSession
    language = F.coalesce(F.col(language_column).cast("string"), F.lit("und")).alias("lang")
    texts = documents.select(language, utf8(text_column).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    path = scratch_path(spark, "phrases")
    merge_stripes(count_stripes(texts, max(1, -(-size // BUCKET_BYTES))), min_count).write.parquet(path)
    counts = spark.read.parquet(path)

    # Whatever is part of a frequent phrase is frequent itself.
    triples = counts.where("w3 is not null").select("lang", "w1", "w2", "w3", F.col("n").alias("a"))
    frequent = counts.where("w2 is not null and w3 is null").select("lang", "w1", "w2", F.col("n").alias("a"), "longer")
    words = counts.where("w2 is null").groupBy("lang", "w1").agg(F.sum("n").alias("n")).checkpoint()
    common = words.where(F.col("n") >= min_count)

    def count_of(word: str, out: str) -> DataFrame:
        return common.select("lang", F.col("w1").alias(word), F.col("n").alias(out))

    before = triples.groupBy("lang", F.col("w2").alias("w1"), F.col("w3").alias("w2")).agg(F.max("a").alias("longer_before"))
    longest = F.greatest("longer", "longer_before")
    kept = frequent.join(before, ["lang", "w1", "w2"], "left").where(
        longest.isNull() | (longest * 100 < F.col("a") * subsumed_percent)
    )
    two = kept.join(count_of("w1", "l"), ["lang", "w1"]).join(count_of("w2", "r"), ["lang", "w2"])
    two = two.select("lang", F.concat_ws(" ", "w1", "w2").alias("phrase"), "a", "l", "r")

    first = frequent.select("lang", "w1", "w2", F.col("a").alias("l2"))
    last = frequent.select("lang", F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("r1"))
    three = triples.join(first, ["lang", "w1", "w2"]).join(last, ["lang", "w2", "w3"])
    three = three.join(count_of("w1", "l1"), ["lang", "w1"]).join(count_of("w3", "r2"), ["lang", "w3"])
    cut_late = _score("a", "l2", "r2") < _score("a", "l1", "r1")
    three = three.select(
        "lang",
        F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"),
        "a",
        F.when(cut_late, F.col("l2")).otherwise(F.col("l1")).alias("l"),
        F.when(cut_late, F.col("r2")).otherwise(F.col("r1")).alias("r"),
    )
    scored = two.union(three).withColumn("score", _score("a", "l", "r"))
    order = {"less_score": -F.col("score"), "less_count": -F.col("a")}
    ranked = ordinal_within(scored.withColumns(order), ["lang"], [*order, "phrase"], "rank")
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _score(a: str, left: str, right: str) -> Column:
    """Exact whole-number arithmetic: the products may pass 64 bits."""
    a, left, right = (f"cast({name} as decimal(15, 0))" for name in (a, left, right))
    return F.expr(f"({SCORE_UNIT} * {a} * {a}) div ({left} * {right})")
