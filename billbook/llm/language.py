"""Language identification with averaged embeddings of hashed subwords.

A text's letters are cut into all runs of two and three; each run's hash names
a row of an embedding table, and the mean of these rows goes through one linear
softmax layer. Both are trained together by stochastic gradient descent. As the
whole is linear, the layer is folded into the table afterwards, so a text of any
length needs one pass and a count of its runs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billbook.llm.texts import utf8

BUCKETS = 1 << 14
DIMENSIONS = 16
SPREAD = np.float32(16)
"""Means over many buckets are small numbers; this factor gives them gradient steps of useful size."""
SAMPLE_PER_LANGUAGE = 500
"""Documents of each language that the model is fitted on, chosen by a hash of their ids."""
SAMPLE_TEXT_BYTES = 64 << 10
"""Longer texts are classified like any other, but not used for fitting."""
EXCERPT_CHARACTERS = 40
MAX_WRONGLY_REJECTED = 0.001
SURE_ENOUGH = 0.4
"""A best score from which no text is rejected, however the calibration turns out."""
UNKNOWN = "und"
BLOCK_CHARACTERS = 1 << 20

_LETTER = np.array([chr(c).isalpha() for c in range(0x110000)])


class LanguageModel(NamedTuple):
    """Languages, the folded table (buckets x languages), its offset, and the score below which texts are rejected."""

    languages: tuple[str, ...]
    table: np.ndarray
    offset: np.ndarray
    threshold: float


def subword_counts(text: str) -> np.ndarray | None:
    """How often each bucket is hit by the text's runs of letters, or None for a text without letters."""
    counts, any_letter = np.zeros(BUCKETS), False
    for start in range(0, len(text), BLOCK_CHARACTERS):
        block = f" {text[start : start + BLOCK_CHARACTERS].lower()} "
        codes = np.frombuffer(block.encode("utf-32-le", "surrogatepass"), np.uint32)
        letters = _LETTER[codes]
        any_letter |= bool(letters.any())
        codes = np.where(letters, codes, np.uint32(0))
        pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
        triples = pairs[:-1] * np.uint32(0x85EBCA6B) + codes[2:]
        pairs = pairs[letters[:-1] | letters[1:]]
        triples = triples[letters[1:-1]]
        for runs in (pairs, triples):
            hashed = (runs ^ (runs >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            counts += np.bincount(hashed >> np.uint32(32 - 14), minlength=BUCKETS)
    return counts if any_letter else None


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fit_language(texts: list[tuple[str, str]], epochs: int = 20, batch: int = 64, rate: float = 0.5) -> LanguageModel:
    """Fit on (text, language) pairs. Each text also counts as a short excerpt, so that short texts are learnt too.

    A fifth of the pairs is kept back to calibrate the rejection: no more than a
    small share of them may score below the threshold.
    """
    languages = tuple(sorted({language for _, language in texts}))
    if not languages:
        return LanguageModel((UNKNOWN,), np.zeros((BUCKETS, 1)), np.zeros(1), 0.0)
    rows: list[np.ndarray] = []
    targets: list[int] = []
    kept_back: list[np.ndarray] = []
    for place, (text, language) in enumerate(texts):
        middle = len(text) // 2
        for part in (text, text[middle : middle + EXCERPT_CHARACTERS]):
            if (counts := subword_counts(part)) is not None:
                mean = (counts / counts.sum()).astype(np.float32)
                if place % 5 == 4:
                    kept_back.append(mean)
                else:
                    rows.append(mean)
                    targets.append(languages.index(language))
    rng = np.random.default_rng(7)
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    offset = np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        order = rng.permutation(len(rows))
        for start in range(0, len(order), batch):
            chosen = order[start : start + batch]
            x = np.stack([rows[k] for k in chosen]) * SPREAD
            hidden = x @ embeddings
            error = _softmax(hidden @ layer + offset)
            error[np.arange(len(chosen)), [targets[k] for k in chosen]] -= 1
            error /= len(chosen)
            used = error @ layer.T
            layer -= step * hidden.T @ error
            offset -= step * error.sum(axis=0)
            embeddings -= step * x.T @ used
    table = (embeddings @ layer * SPREAD).astype(np.float64)
    scores = np.sort([_softmax(mean @ table + offset).max() for mean in kept_back])
    threshold = min(float(scores[int(len(scores) * MAX_WRONGLY_REJECTED)]), SURE_ENOUGH) if len(scores) else 0.0
    return LanguageModel(languages, table, offset.astype(np.float64), threshold)


def train_language(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    per_language: int = SAMPLE_PER_LANGUAGE,
) -> LanguageModel:
    """Fit a model on a bounded sample of the documents that name their language."""
    known = documents.select(F.col(id_column).alias("_id"), F.col(language_column).alias("_language")).dropna()
    ranked = known.selectExpr(
        "*", "row_number() over (partition by _language order by xxhash64(_id), _id) as _rank"
    ).where(F.col("_rank") <= per_language)
    chosen = ranked.groupBy("_id").agg(F.min("_language").alias("_language"))
    texts = documents.select(F.col(id_column).alias("_id"), utf8(text_column).cast("string").alias("_text"))
    rows = texts.where(F.octet_length("_text") <= SAMPLE_TEXT_BYTES).join(F.broadcast(chosen), "_id").collect()
    rows.sort(key=lambda row: (row["_id"], row["_text"]))
    order = np.random.default_rng(3).permutation(len(rows))
    return fit_language([(rows[k]["_text"], rows[k]["_language"]) for k in order])


def language_of(model: LanguageModel, spark):
    """A function of a text column that gives a struct ``lang_pred, score, accepted``."""
    shared = spark.sparkContext.broadcast(tuple(model))
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())])

    @F.arrow_udf("struct<lang_pred: string, score: double, accepted: boolean>")
    def identify(texts: pa.Array) -> pa.Array:
        languages, table, offset, threshold = shared.value
        found = []
        for text in texts:
            counts = subword_counts(text.as_py())
            if counts is None:
                found.append({"lang_pred": UNKNOWN, "score": 0.0, "accepted": False})
                continue
            chances = _softmax(counts @ table / counts.sum() + offset)
            best = int(chances.argmax())
            score = float(chances[best])
            found.append({"lang_pred": languages[best], "score": score, "accepted": score >= threshold})
        return pa.array(found, kind)

    return lambda column: identify(utf8(column).cast("string"))


def identify_languages(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document: its id, ``lang_pred``, ``score`` (0 to 1) and ``accepted``.

    Whole texts are read. A text that is NULL or has no letter gets ``und`` with
    score 0 and is not accepted. A text whose best score lies below the model's
    threshold keeps its best guess but is not accepted. Repeated rows are kept.
    """
    found = language_of(model, documents.sparkSession)(text_column)
    return documents.select(F.col(id_column).alias("doc_id"), found.alias("_found")).select("doc_id", "_found.*")


def keep_identified(documents: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """The rows, with all their columns, whose language is accepted."""
    name = "_language_found"
    while name in documents.columns:
        name += "_"
    found = documents.withColumn(name, language_of(model, documents.sparkSession)(text_column))
    return found.where(F.col(f"{name}.accepted")).select(*documents.columns)
