"""Benchmark passages in documents, found with a generalised suffix automaton.

The automaton holds every run of words that occurs in a benchmark item. A
document's words are streamed through it; the state reached stands for the
longest run, ending at the word at hand, that some item contains. Once that run
is as long as a window, the window and its items are known at once, so the time
grows with the documents and not with the benchmark.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billbook.llm.texts import ASCII_LOWER, utf8

WINDOW_WORDS = 10
MAX_COVERAGE = 0.5
"""Share of a document's words in benchmark passages above which nothing of it is kept."""
BYTES_PER_AUTOMATON = 8 << 20
"""Benchmark text in one automaton; a larger benchmark is dealt over several, applied one after the other."""

SEPARATORS = bytes(c for c in range(128) if not (48 <= c <= 57 or 65 <= c <= 90 or 97 <= c <= 122))
SPACED = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))
NORMALISE = SPACED.translate(ASCII_LOWER)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

FOUND = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("items", pa.list_(pa.string())),
        ("spans", pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))),
    ]
)
FOUND_SQL = "struct<n_words: long, n_hit: long, items: array<string>, spans: array<struct<first: long, end: long>>>"
CUT = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("text", pa.string())])
CUT_SQL = "struct<n_words: long, n_hit: long, text: string>"


def normal_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits and of any other non-ASCII characters, with A-Z in lower case."""
    return text.translate(NORMALISE).split()


class PassageAutomaton:
    """All runs of words of a set of items, with the items in which each occurs."""

    def __init__(self, items: Iterable[tuple[str, bytes]], window: int = WINDOW_WORDS) -> None:
        self.window = window
        self.numbers: dict[bytes, int] = {}
        self.moves: list[dict[int, int]] = [{}]
        self.longest, self.link = [0], [-1]
        texts = []
        for name, text in items:
            if words := [self.numbers.setdefault(w, len(self.numbers)) for w in normal_words(text)]:
                texts.append((name, words))
                last = 0
                for word in words:
                    last = self._extend(last, word)
        self.report_at, self.reports = self._reports(texts)

    def _state(self, longest: int, moves: dict[int, int], link: int) -> int:
        self.longest.append(longest)
        self.moves.append(moves)
        self.link.append(link)
        return len(self.link) - 1

    def _redirect(self, state: int, word: int, old: int | None, new: int) -> int:
        while state >= 0 and self.moves[state].get(word) == old:
            self.moves[state][word] = new
            state = self.link[state]
        return state

    def _split(self, state: int, word: int) -> int:
        """The state for the runs that end in ``word`` after ``state``, cut off from longer ones if need be."""
        target = self.moves[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        copy = self._state(self.longest[state] + 1, dict(self.moves[target]), self.link[target])
        self.link[target] = copy
        self._redirect(state, word, target, copy)
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.moves[last]:
            return self._split(last, word)
        new = self._state(self.longest[last] + 1, {}, 0)
        state = self._redirect(last, word, None, new)
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def _reports(self, texts: list[tuple[str, list[int]]]) -> tuple[list[int], list[tuple]]:
        """For each state, the shortest run worth a report, and (length, items) of the windows that end there."""
        own: list[dict[int, set[str]]] = [{} for _ in self.link]
        for name, words in texts:
            size, state = min(self.window, len(words)), 0
            for place, word in enumerate(words, 1):
                state = self.moves[state][word]
                if place >= size:
                    at = state
                    while self.longest[self.link[at]] >= size:
                        at = self.link[at]
                    own[at].setdefault(size, set()).add(name)
        reports: list[tuple] = [()] * len(own)
        for state in sorted(range(1, len(own)), key=self.longest.__getitem__):
            reports[state] = reports[self.link[state]] + tuple((n, frozenset(s)) for n, s in own[state].items())
        never = 1 << 60
        return [min((n for n, _ in found), default=never) for found in reports], reports

    def find(self, text: bytes) -> dict:
        """Number of words, words hit, items whose windows occur, and the hit spans as ranges of words."""
        moves, link, longest, report_at = self.moves, self.link, self.longest, self.report_at
        words = normal_words(text)
        spans: list[list[int]] = []
        items: set[str] = set()
        state = length = 0
        for place, word in enumerate(map(self.numbers.get, words), 1):
            if word is None:
                state = length = 0
                continue
            while word not in moves[state]:
                state = link[state]
                length = longest[state]
            state = moves[state][word]
            length += 1
            if length >= report_at[state]:
                first = place
                for size, names in self.reports[state]:
                    if size <= length:
                        items |= names
                        first = min(first, place - size)
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append([first, place])
        return {
            "n_words": len(words),
            "n_hit": sum(end - first for first, end in spans),
            "items": sorted(items),
            "spans": [{"first": first, "end": end} for first, end in spans],
        }


def _joined(one: dict, other: dict | None) -> dict:
    """What two automata found in the same text."""
    if not other:
        return one
    spans: list[dict] = []
    for span in sorted(one["spans"] + other["spans"], key=lambda s: s["first"]):
        if spans and span["first"] <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], span["end"])
        else:
            spans.append(dict(span))
    hit = sum(s["end"] - s["first"] for s in spans)
    return one | {"n_hit": hit, "spans": spans, "items": sorted({*one["items"], *other["items"]})}


def passages(
    text: Column,
    benchmark: DataFrame,
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = WINDOW_WORDS,
    bytes_per_automaton: int = BYTES_PER_AUTOMATON,
    cut: bool = False,
) -> Column:
    """What a text column shares with the benchmark, as a struct ``n_words, n_hit, items, spans``.

    With ``cut`` it is a struct ``n_words, n_hit, text``, in which ``text`` is
    what is left without the hit spans, or NULL if there are none.

    A window is ``window`` consecutive words of an item, or a whole item that
    has fewer. The benchmark is a stated set of items that passes through the
    driver in parts of ``bytes_per_automaton``. Items with NULL or wordless
    texts are ignored; a NULL item id counts as the text 'null'.
    """
    items = benchmark.select(
        F.coalesce(F.col(item_column).cast("string"), F.lit("null")).alias("name"), utf8(item_text_column).alias("words")
    )
    size = items.select(F.sum(F.length("words"))).first()[0] or 0
    parts = max(1, math.ceil(size / bytes_per_automaton))
    found = None
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("words"), F.lit(parts)) == part).collect()
        automaton = benchmark.sparkSession.sparkContext.broadcast(
            PassageAutomaton(((row["name"], bytes(row["words"])) for row in rows), window)
        )
        search = _search_and_cut if cut and part == parts - 1 else _search
        found = search(automaton)(utf8(text), found if found is not None else F.lit(None).cast(FOUND_SQL))
    return found


def _search(automaton):
    @F.arrow_udf(FOUND_SQL)
    def search(texts: pa.Array, before: pa.Array) -> pa.Array:
        find = automaton.value.find
        return pa.array((_joined(find(t.as_py()), b.as_py()) for t, b in zip(texts, before, strict=True)), FOUND)

    return search


def _search_and_cut(automaton):
    @F.arrow_udf(CUT_SQL)
    def search(texts: pa.Array, before: pa.Array) -> pa.Array:
        find = automaton.value.find

        def left(text: bytes, before: dict | None) -> dict:
            found = _joined(find(text), before)
            return found | {"text": cut_spans(text.decode(), found["spans"]) if found["spans"] else None}

        return pa.array((left(t.as_py(), b.as_py()) for t, b in zip(texts, before, strict=True)), CUT)

    # Spark would move a filter on the result before the column, and search every text twice.
    return search.asNondeterministic()


def find_passages(
    documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """One row for each document: its id and ``n_words``, ``n_hit``, ``items`` and ``spans``.

    A word is hit if it lies inside any occurrence of a window. Whole texts are
    searched; NULL and empty texts have no words; repeated rows are kept.
    """
    found = passages(F.col(text_column), benchmark, **options)
    return documents.select(F.col(id_column).alias("doc_id"), found.alias("found")).select("doc_id", "found.*")


def cut_spans(text: str, spans: list[dict]) -> str:
    """The text without the given ranges of words; the white space around a cut shrinks to one character."""
    words = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for span in spans:
        kept.append(text[at : words[span["first"]][0]].rstrip())
        at = words[span["end"] - 1][1]
    kept.append(text[at:].lstrip(" \t"))
    return " ".join(part for part in kept if part)


def remove_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    length_column: str | None = "n_chars",
    max_coverage: float = MAX_COVERAGE,
    **options,
) -> DataFrame:
    """The documents without benchmark passages.

    Hit spans are cut out of a text, and ``length_column``, if given, is set to
    its new number of characters. A document with more than ``max_coverage`` of
    its words in such spans is left out. All other rows and columns stay as they
    are, NULL texts included.
    """
    name = "_passages"
    while name in documents.columns:
        name += "_"
    found = documents.withColumn(name, passages(F.col(text_column), benchmark, cut=True, **options))
    kept = found.where(F.col(f"{name}.n_hit") <= F.col(f"{name}.n_words") * max_coverage)
    hit = F.col(f"{name}.n_hit") > 0
    cleaned = kept.withColumn(text_column, F.when(hit, F.col(f"{name}.text")).otherwise(F.col(text_column)))
    if length_column in documents.columns:
        cleaned = cleaned.withColumn(length_column, F.when(hit, F.length(text_column)).otherwise(F.col(length_column)))
    return cleaned.select(*documents.columns)
