"""Toxicity of texts by compression distance.

Two Zstandard dictionaries are made from labelled texts: one of ordinary text,
and one of the same size that ends with the pieces of words that mark toxic
text. A short window of a toxic text compresses better with the second. The
bytes saved over a text's windows, weighed by a calibrated threshold, give its
score. Only the text is looked at, so the score works for any document.
"""

from __future__ import annotations

import math
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billbook.llm.texts import ASCII_LOWER, utf8

SAMPLE_DOCUMENTS = 6_000
"""Labelled documents that the dictionaries and the threshold are fitted on, chosen by a hash of their ids."""
SAMPLE_TEXT_BYTES = 64 << 10
"""Longer texts are scored like any other, but not used for fitting."""
WINDOW_BYTES = 32
DICTIONARY_BYTES = 32 << 10
PIECE_LENGTHS = range(5, 11)
MIN_LIFT = 4.0
MIN_EVIDENCE = 15.0
"""Log-likelihood ratio from which a piece counts as a mark of toxic text."""
TINY_WINDOWS = 5

LETTERS = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(128)) + bytes(range(128, 256))


class ToxicityModel(NamedTuple):
    """Both dictionaries as bytes, and the weights of a logistic curve over ``features``."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]


def normal_text(text: bytes) -> bytes:
    """Words in lower case (A-Z) between single spaces; other ASCII characters are left out."""
    return b" ".join(text.translate(ASCII_LOWER).translate(LETTERS).split())


def windows(text: bytes, size: int = WINDOW_BYTES) -> list[bytes]:
    """A normal text cut at the first space after every ``size`` bytes, each part between spaces."""
    parts, at = [], 0
    while at < len(text):
        end = text.find(b" ", at + size)
        end = len(text) if end < 0 else end
        parts.append(b" %b " % text[at:end])
        at = end + 1
    return parts


def _piece_counts(texts: list[bytes]) -> tuple[Counter, int]:
    """How often words begin with each piece. A word between the same neighbours counts once, so copies do not add up."""
    seen: set[tuple[bytes, bytes, bytes]] = set()
    for text in texts:
        words = text.split()
        seen.update(zip([b"", *words], words, [*words[1:], b""], strict=False))
    counts: Counter = Counter()
    for word, n in Counter(word for _, word, _ in seen).items():
        whole = b" %b " % word
        for piece in {whole[:length] for length in PIECE_LENGTHS}:
            counts[piece] += n
    return counts, len(seen)


def marking_pieces(toxic: list[bytes], ordinary: list[bytes]) -> list[bytes]:
    """Beginnings of words that are far more frequent in toxic than in ordinary texts, strongest first."""
    (marked, n1), (usual, n0) = _piece_counts(toxic), _piece_counts(ordinary)

    def evidence(piece: bytes) -> float:
        a, b = marked[piece], usual[piece]
        expected = (a + b) * n1 / (n1 + n0)
        if a * n0 < MIN_LIFT * b * n1 or a <= expected:
            return 0.0
        return 2 * (a * math.log(a / expected) + (b * math.log(b / (a + b - expected)) if b else 0))

    chosen: list[bytes] = []
    strong = sorted((-e, -len(p), p) for p in marked if (e := evidence(p)) >= MIN_EVIDENCE)
    for *_, piece in strong:
        if not any(piece.startswith(c[: PIECE_LENGTHS[0] + 1]) or c.startswith(piece) for c in chosen):
            chosen.append(piece)
        if sum(map(len, chosen)) > DICTIONARY_BYTES // 8:
            break
    return chosen


def _dictionaries(toxic: list[bytes], ordinary: list[bytes]) -> tuple[bytes, bytes]:
    parts = [part for text in ordinary for part in windows(text)]
    try:
        base = zstandard.train_dictionary(DICTIONARY_BYTES, parts).as_bytes()
    except zstandard.ZstdError:  # too few texts to choose from
        base = b"".join(parts)[-DICTIONARY_BYTES:]
    base = base or b" " * 64
    # Zstandard reaches the end of a dictionary at the least cost, so the strongest pieces come last.
    marks = b"".join(reversed(marking_pieces(toxic, ordinary))) + b" "
    filler = (base * (len(marks) // len(base) + 1))[: len(marks)]
    return base + filler, base + marks


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(
        3,
        strategy=zstandard.STRATEGY_FAST,
        min_match=PIECE_LENGTHS[0],
        hash_log=18,  # large enough for both dictionaries, so that pieces do not push each other out
        write_content_size=False,
        write_checksum=False,
        write_dict_id=False,
    )
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=settings)


def features(text: bytes, ordinary: zstandard.ZstdCompressor, toxic: zstandard.ZstdCompressor) -> list[float]:
    """1, and the most, the mean and the mean clear saving of the toxic dictionary over the text's windows."""
    most = total = clear = count = 0
    for part in windows(normal_text(text)):
        saved = len(ordinary.compress(part)) - len(toxic.compress(part))
        count += 1
        total += saved
        if saved > 2:
            clear += saved - 2
            most = max(most, saved)
    return [1.0, most / 4, total / (count + TINY_WINDOWS), clear / (count + TINY_WINDOWS)]


def _calibrate(x: np.ndarray, y: np.ndarray, ridge: float = 0.5, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression over ``x``, whose first column is 1, by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - ridge * weights
        weights = weights + np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(len(weights)), slope)
    if y.any():  # move the curve so that 0.5 is the threshold with the best balance of precision and recall
        sums = x @ weights
        order = np.argsort(-sums, kind="stable")
        found = np.cumsum(y[order])
        balance = 2 * found / (np.arange(1, len(y) + 1) + y.sum())
        last = int(balance.argmax())
        weights[0] -= sums[order[last : last + 2]].mean()
    return weights


def fit_toxicity(texts: list[tuple[bytes, int]]) -> ToxicityModel:
    """Fit on (text, label) pairs: dictionaries on two thirds of them, the threshold on the rest."""
    normal = [(normal_text(text), label) for k, (text, label) in enumerate(texts) if k % 3]
    ordinary, toxic = _dictionaries([t for t, y in normal if y], [t for t, y in normal if not y])
    tools = compressor(ordinary), compressor(toxic)
    rest = texts[::3]
    if not rest:
        return ToxicityModel(ordinary, toxic, (0.0,) * 4)
    x = np.array([features(text, *tools) for text, _ in rest])
    weights = _calibrate(x, np.array([float(label) for _, label in rest]))
    return ToxicityModel(ordinary, toxic, tuple(weights.tolist()))


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> ToxicityModel:
    """Fit a model on a bounded sample of labelled documents; rows with NULL labels or ids are not used."""
    chosen = (
        labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
        .groupBy(F.col(id_column).alias("_id"))
        .agg(F.max(F.col(label_column).cast("int")).alias("_label"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(sample_documents)
    )
    texts = documents.select(F.col(id_column).alias("_id"), utf8(text_column).alias("_text"))
    rows = texts.where(F.length("_text") <= SAMPLE_TEXT_BYTES).join(F.broadcast(chosen), "_id").collect()
    rows.sort(key=lambda row: (row["_id"], row["_text"]))
    return fit_toxicity([(bytes(row["_text"]), row["_label"]) for row in rows])


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document: its id, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    Whole texts are scored. NULL and empty texts get the score of a text without
    any sign of toxicity. Repeated rows are kept and other columns ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        ordinary, toxic, weights = shared.value
        tools = compressor(ordinary), compressor(toxic)
        sums = (sum(w * f for w, f in zip(weights, features(t.as_py(), *tools), strict=True)) for t in texts)
        return pa.array((1 / (1 + math.exp(-max(-30.0, min(30.0, s)))) for s in sums), pa.float64())

    scored = documents.select(F.col(id_column).alias("doc_id"), score(utf8(text_column)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
