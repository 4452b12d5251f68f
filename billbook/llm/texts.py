"""Small helpers shared by the operators on texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_UPPER = bytes(range(ord("A"), ord("Z") + 1))
ASCII_LOWER = bytes.maketrans(ASCII_UPPER, ASCII_UPPER.lower())


def whitespace_words(text: bytes) -> list[bytes]:
    """The runs of characters between ASCII white space, with A-Z in lower case."""
    return text.translate(ASCII_LOWER).split()


def bytes_of(values: pa.Array) -> list[bytes]:
    """Texts or bytes as a list. NumPy makes the objects in bulk, several times as fast as ``to_pylist``."""
    return values.view(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def numbered_words(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """All ``whitespace_words`` of binary texts: the different words, the number of each word in order, and how many each text has."""
    lines = pc.ascii_split_whitespace(pc.ascii_lower(texts.view(pa.string())))
    words, lengths = lines.flatten(), lines.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    filled = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0
    if not filled.all():  # white space at either end of a text leaves an empty word there
        lengths = np.bincount(np.repeat(np.arange(len(texts)), lengths)[filled], minlength=len(texts))
        words = words.filter(pa.array(filled))
    found = words.dictionary_encode()
    return bytes_of(found.dictionary), found.indices.to_numpy(zero_copy_only=False), lengths


def utf8(column: str | Column) -> Column:
    """A text column as UTF-8 bytes, NULL as no bytes."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("string").cast("binary"), F.lit(b""))


def fold_of(id_column: str | Column, folds: int) -> Column:
    """The fold, 0 to ``folds`` - 1, that a row belongs to by the CRC-32 of its id as text (NULL: fold 0)."""
    column = F.col(id_column) if isinstance(id_column, str) else id_column
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % folds, F.lit(0)).cast("int")


def each_value(function: Callable[[bytes], object], kind: pa.DataType) -> Callable[[pa.Array], pa.Array]:
    """Turn a function of one value into one of Arrow batches."""

    def apply(values: pa.Array) -> pa.Array:
        return pa.array((function(v.as_py()) for v in values), kind)

    return apply


def per_batch(function: Callable[[pa.RecordBatch], pa.RecordBatch | None]) -> Callable:
    """Turn a function of one record batch into one for ``mapInArrow``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = function(batch)
            if made is not None and made.num_rows:
                yield made

    return apply
