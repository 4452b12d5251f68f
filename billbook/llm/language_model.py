"""Scores of texts by a language model that mixes hashed contexts.

Every word is predicted from the words before it, bit by bit, as
``word_contexts`` describes. These bits leave the few words whose hashes begin
alike; among them, the share of each known word follows its frequency, and a
share is kept for new words. New words are spelled out: for each bit of a letter,
several predictors look up how often it was 0 or 1 after the last one, two, three,
four or six letters of the word, and are mixed in the same way. Each different
word counts once there, as it is the new words that need spelling.

The result is refined for each text while it is read: a text's own words
may come again, and every block of words is scored with what the blocks before
it have shown of that. A score thus never depends on other documents or on the
order in which they are read.

All counts cover the whole training corpus. They are gathered as a table of
words with their frequencies, which also gives the plain unigram model that the
scores can be held against.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Collection, Iterator
from functools import cached_property, partial
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billbook.llm import word_contexts
from billbook.llm.texts import bytes_of, numbered_words, utf8
from billbook.session import checkpoint_dir, scratch_path

END = b"\n"
"""The token that ends a text. It cannot be a word, as words hold no white space."""
ORDERS = (1, 2, 3, 4, 6)
SLOTS = 1 << 20
"""Entries in the table of one order."""
GATES = 5 * 8
PRIOR = 0.4
HASH_SEED = 42
FREQUENT_WORDS = 1 << 20
"""Words whose exact counts are sent to all tasks; texts with rarer words are joined with the counts of these first."""
LEARNERS = 8
"""Tasks that learn weights for each one that counts: they send far less, and learning takes longer."""
WORDS_PER_TASK = 4_000_000
TOKENS_PER_TASK = 32_000_000
"""Each task that counts contexts sends a whole set of tables, so it takes this much text."""
BYTES_AT_ONCE = 2 << 20
BLOCK_COUNTS = 1 << 16
"""Counts that tasks send together."""
WORDS_AT_ONCE = 20_000
TEXTS_AT_ONCE = 500
REMEMBERED_WORDS = 300_000
"""Words whose probabilities a task keeps, so that each is spelled once and not at every use."""
BLOCK_TOKENS = 64
START_BALANCE = (0.95, 0.05)
"""Shares of the model and of the repetition of words at the start of a text."""
START_TOKENS = 64.0
"""Tokens that these shares count for when they are refined."""


class MixingModel(NamedTuple):
    """Log-odds and gate level of every slot of every order, and the weights of each gate."""

    odds: np.ndarray
    level: np.ndarray
    weights: np.ndarray


class Spelling(NamedTuple):
    """All bits of some words: the word, the slots in all tables, the bit's place in its letter, and its value."""

    word: np.ndarray
    slots: np.ndarray
    place: np.ndarray
    bit: np.ndarray


def spell(words: list[bytes]) -> Spelling:
    """Every bit of the words' bytes, each word followed by a space, with the slots that predict it."""
    letters = np.frombuffer(b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    word = np.repeat(np.arange(len(words)), lengths)
    at = np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    contexts, hashed = [], np.full(len(letters), 0x9E3779B1, np.uint32)
    for back in range(1, max(ORDERS) + 1):
        before = np.zeros_like(letters)
        before[back:] = letters[:-back]
        hashed = (hashed ^ (np.where(at >= back, before, 0) + np.uint32(1))) * np.uint32(0x01000193)
        hashed ^= hashed >> np.uint32(15)
        if back in ORDERS:
            contexts.append(hashed.copy())
    place = np.arange(8, dtype=np.uint32)
    known = (letters[:, None] | 256) >> (8 - place)  # the letter's earlier bits after a leading 1
    bit = (letters[:, None] >> (7 - place)) & 1
    slots = np.stack([((c[:, None] ^ (known * np.uint32(0x85EBCA6B))) * np.uint32(0xC2B2AE35)) >> np.uint32(32 - 20) for c in contexts])
    return Spelling(np.repeat(word, 8), slots.reshape(len(ORDERS), -1), np.tile(place, len(letters)), bit.reshape(-1))


def _levels(totals: np.ndarray) -> np.ndarray:
    """Five steps of how often a context was seen: never, up to 3, 15 and 255 times, more often."""
    return np.digitize(totals, (0.5, 3.5, 15.5, 255.5)).astype(np.uint8)


def _add_up(words: list[bytes], seen: np.ndarray) -> None:
    """Add the words' bits to ``seen``, which counts zeros and ones side by side for every slot of every order."""
    for start in range(0, len(words), WORDS_AT_ONCE):
        spelled = spell(words[start : start + WORDS_AT_ONCE])
        for counts, slots in zip(seen, spelled.slots, strict=True):
            np.add.at(counts, (slots * np.uint32(2) + spelled.bit).astype(np.intp), counts.dtype.type(1))


def _mixed(weights: np.ndarray, gate: np.ndarray, odds: np.ndarray) -> np.ndarray:
    return sum(known.take(gate) * votes for known, votes in zip(np.ascontiguousarray(weights.T), odds, strict=True))


def spelling_held_out(ones: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of every slot after a zero, and after a one, is taken off the counts, side by side, and the gate levels without it."""
    zeros, prior = np.maximum(totals - ones, 0), np.float32(PRIOR)
    without = np.empty((len(ORDERS), 2 * SLOTS), np.float32)
    without[:, 0::2] = np.log((ones + prior) / (np.maximum(zeros - 1, 0) + prior))
    without[:, 1::2] = np.log((np.maximum(ones - 1, 0) + prior) / (zeros + prior))
    return without, _levels(totals[-1] - 1)


def learn_weights(words: list[bytes], without: np.ndarray, level: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Learn each gate's weights online, and count its uses. A word is taken off the counts that predict it, as if it were new."""
    weights, uses = np.full((GATES, len(ORDERS)), 1 / len(ORDERS)), np.zeros(GATES)
    squares = np.full_like(weights, 1.0)
    for start in range(0, len(words), 500):
        spelled = spell(words[start : start + 500])
        odds = [without[k].take((s * np.uint32(2) + spelled.bit).astype(np.intp), mode="wrap") for k, s in enumerate(spelled.slots)]
        gate = level[spelled.slots[-1]] * np.intp(8) + spelled.place
        error = spelled.bit.astype(np.float32) - 1 / (1 + np.exp(-_mixed(weights.astype(np.float32), gate, odds)))
        uses += np.bincount(gate, minlength=GATES)
        for k in range(len(ORDERS)):
            slope = np.bincount(gate, error * odds[k], GATES)
            squares[:, k] += slope**2
            weights[:, k] += 0.1 * slope / np.sqrt(squares[:, k])
    return weights, uses


def word_log10(words: list[bytes], model: MixingModel) -> np.ndarray:
    """The log10 probability of each word, the space behind it included."""
    found = np.zeros(len(words))
    for start in range(0, len(words), WORDS_AT_ONCE):
        part = words[start : start + WORDS_AT_ONCE]
        spelled = spell(part)
        odds = [model.odds[k][s] for k, s in enumerate(spelled.slots)]
        gate = model.level[spelled.slots[-1]] * np.intp(8) + spelled.place
        mixed = _mixed(model.weights, gate, odds)
        against = np.exp(np.minimum(np.where(spelled.bit == 1, -mixed, mixed), 30)).reshape(-1, 8)
        inverse = np.prod(1 + against.astype(float), axis=1)  # of a letter's probability
        found[start : start + len(part)] = np.bincount(spelled.word[::8], -np.log10(inverse), len(part))
    return found


def text_log10(expected: np.ndarray, tokens: np.ndarray, lengths: np.ndarray | None = None) -> np.ndarray:
    """The log10 probability of each text.

    ``tokens`` numbers the words of all texts, one text of ``lengths`` after the
    other; without ``lengths``, all words are one text. ``expected`` is the log10
    probability that the model gives to each word.
    A word that has occurred in its text before may also be a repetition, so a long
    new word is paid for once.
    """
    lengths = np.array([len(tokens)]) if lengths is None else lengths
    text = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    word = text * (tokens.max(initial=0) + 1) + tokens
    order = np.argsort(word, kind="stable")
    new = np.flatnonzero(np.diff(word[order], prepend=-1))
    earlier = np.empty(len(tokens))
    earlier[order] = np.arange(len(tokens)) - np.repeat(new, np.diff(new, append=len(tokens)))
    repeated = np.full(len(tokens), -np.inf)
    np.log(earlier / (place + 1), out=repeated, where=earlier > 0)
    expected = expected * np.log(10)
    likelier = np.maximum(expected, repeated)
    # Each text fills rows of its own, one for a block. What is left of its last row has share 1 for the model, and is taken off.
    blocks = -(-lengths // BLOCK_TOKENS)
    first = np.cumsum(blocks) - blocks
    at = first[text] * BLOCK_TOKENS + place
    by_model, by_repetition = np.ones((blocks.sum(), BLOCK_TOKENS)), np.zeros((blocks.sum(), BLOCK_TOKENS))
    by_model.reshape(-1)[at], by_repetition.reshape(-1)[at] = np.exp(expected - likelier), np.exp(repeated - likelier)
    mixed = np.empty_like(by_model)
    longest = np.argsort(-blocks, kind="stable")
    still = np.searchsorted(-blocks[longest], -np.arange(blocks.max(initial=0)))  # texts that have a block of each number
    model, repetition = (np.full(len(lengths), share) for share in START_BALANCE)
    for block, count in enumerate(still):
        now = longest[:count]
        rows = first[now] + block
        part = model[now, None] * by_model[rows]
        both = part + repetition[now, None] * by_repetition[rows]
        mixed[rows] = both
        size = np.minimum(lengths[now] - block * BLOCK_TOKENS, BLOCK_TOKENS)
        share = (part / both).sum(axis=1) - (BLOCK_TOKENS - size)
        seen = START_TOKENS + block * BLOCK_TOKENS
        by_now = np.maximum((model[now] * seen + share) / (seen + size), 0.001)
        again = np.maximum((repetition[now] * seen + size - share) / (seen + size), 0.001)
        model[now], repetition[now] = by_now / (by_now + again), again / (by_now + again)
    return np.bincount(text, likelier + np.log(mixed.reshape(-1)[at]), len(lengths)) / np.log(10)


def tokens_of(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The different tokens, the last of them the end, the number of each token in order, and how many tokens each text has."""
    words, order, lengths = numbered_words(texts)
    return [*words, END], np.insert(order, np.cumsum(lengths), len(words)), lengths + 1


def count_words(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """How often each token occurs in the texts: ``word`` (bytes), ``n``. The end of each text counts as a token."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, order, _ = tokens_of(batch.column("text"))
            columns = [pa.array(words, pa.binary()), pa.array(np.bincount(order, minlength=len(words)), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["word", "n"])

    counted = documents.select(utf8(text_column).alias("text")).mapInArrow(count, "word binary, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


class Leaves(NamedTuple):
    """Tokens and different words of the training texts by the code of their hash, and what each known word leaves to new ones."""

    tokens: np.ndarray
    words: np.ndarray
    discount: float


class TrainedModel(NamedTuple):
    """The parts of a model, the counts of all words (``key``, ``n``) and their totals."""

    spelling: MixingModel
    following: word_contexts.WordMix
    leaves: Leaves
    counts: DataFrame
    tokens: int
    vocabulary: int


def _keys(words: Collection[bytes]) -> np.ndarray:
    """The hashes by which words are found in the table of counts."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(HASH_SEED)), np.uint64, len(words)).view(np.int64)


def _endings(words: Collection[bytes]) -> np.ndarray:
    """The last two letters of each word as one number."""
    letters = np.frombuffer(b"\0\0" + b"".join(words), np.uint8).astype(np.uint32)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    last = np.cumsum(lengths) + 1
    return letters[last] + np.where(lengths > 1, letters[last - 1] << np.uint32(8), np.uint32(0))


END_KEY = int(_keys([END])[0])


class MetWords:
    """The words that a task has met so far, by number, with their hashes and endings."""

    def __init__(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.facts: dict[str, np.ndarray] = {}

    def _facts(self, words: list[bytes]) -> dict[str, np.ndarray]:
        return {"key": _keys(words), "ending": _endings(words)}

    def read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all tokens of the texts, one text after the other, and how many tokens each text has."""
        if len(self.numbers) > REMEMBERED_WORDS:
            self.numbers, self.facts = {}, {}
        words, order, lengths = tokens_of(pa.array(texts, pa.binary()))
        new = [word for word in words if word not in self.numbers]
        if new:
            self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new)), strict=True))
            for name, values in self._facts(new).items():
                self.facts[name] = np.concatenate([self.facts[name], values]) if name in self.facts else values
        return np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))[order], lengths

    def line(self, places: np.ndarray) -> word_contexts.Line:
        return word_contexts.line_of(self.facts["key"][places], self.facts["ending"][places], END_KEY)


def _line(texts: list[bytes]) -> word_contexts.Line:
    words, order, _ = tokens_of(pa.array(texts, pa.binary()))
    return word_contexts.line_of(_keys(words)[order], _endings(words)[order], END_KEY)


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[word_contexts.Line]:
    """The codes and contexts of all texts, in groups of a few million letters."""
    group, size = [], 0
    for text in chain.from_iterable(batch.column("text") for batch in batches):
        group.append(text.as_py())
        size += len(group[-1])
        if size > BYTES_AT_ONCE:
            yield _line(group)
            group, size = [], 0
    if group:
        yield _line(group)


def _sent_weights(weights: np.ndarray, uses: np.ndarray) -> pa.RecordBatch:
    gates, predictors = np.indices(weights.shape).reshape(2, -1)
    columns = [gates, predictors, np.repeat(uses, weights.shape[1]), (weights * uses[:, None]).ravel()]
    return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["gate", "predictor", "uses", "weight"])


def _average(sent: DataFrame, weights: np.ndarray) -> np.ndarray:
    """The mean of the weights that all tasks have learnt, by how often each used a gate. Unused gates keep ``weights``."""
    means = sent.groupBy("gate", "predictor").agg(F.sum("uses").alias("uses"), F.sum("weight").alias("weight"))
    found = means.where("uses > 0").select("gate", "predictor", F.expr("weight / uses").alias("weight")).toArrow()
    weights[found["gate"].to_numpy(), found["predictor"].to_numpy()] = found["weight"].to_numpy()
    return weights


def _sent_tables(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A task's tables in compressed blocks, as most of their counts are small."""
    for block, start in enumerate(range(0, counts.size, BLOCK_COUNTS)):
        part = counts.reshape(-1)[start : start + BLOCK_COUNTS].astype(np.int64)
        if part.any():
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([zlib.compress(part, 1)])], ["block", "counts"])


def _summed(sent: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """The sum of the tables that all tasks have sent."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            sums[row["block"]] = np.frombuffer(zlib.decompress(row["counts"]), np.int64) + sums.get(row["block"], 0)
        columns = [pa.array(sums.keys(), pa.int32()), pa.array((zlib.compress(s, 1) for s in sums.values()), pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["block", "counts"])

    total = np.zeros(int(np.prod(shape)), np.float32)
    for row in sent.repartition("block").mapInArrow(add, TABLES).toArrow().to_pylist():
        part = np.frombuffer(zlib.decompress(row["counts"]), np.int64)
        total[row["block"] * BLOCK_COUNTS :][: len(part)] = part
    return total.reshape(shape)


class Prepared:
    """What ``prepare`` makes of counts. They are sent compressed, and each worker prepares them once for all its tasks."""

    def __init__(self, prepare: Callable[[np.ndarray], tuple[np.ndarray, ...]], counts: np.ndarray) -> None:
        self.prepare, self.shape, self.packed = prepare, counts.shape, zlib.compress(counts, 1)

    @cached_property
    def tables(self) -> tuple[np.ndarray, ...]:
        return self.prepare(np.frombuffer(zlib.decompress(self.packed), np.float32).reshape(self.shape))


def _spelling_tables(seen: np.ndarray) -> tuple[np.ndarray, ...]:
    return spelling_held_out(*seen)


def _context_tables(alone: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, ...]:
    held = word_contexts.held_out(alone, seen)
    return held.alone, held.votes()


TABLES = "block int, counts binary"
WEIGHTS = "gate long, predictor long, uses double, weight double"


def _learn_spelling(counts: DataFrame, vocabulary: int) -> MixingModel:
    """Count the letters' bits in all different words, and learn how to mix them."""

    shape = (2, len(ORDERS), SLOTS)

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((len(ORDERS), 2 * SLOTS), np.uint32)
        for batch in batches:
            _add_up(bytes_of(batch.column("word")), seen)
        ones = seen[:, 1::2]
        yield from _sent_tables(np.stack([ones, seen[:, 0::2] + ones]))

    tasks = -(-vocabulary // WORDS_PER_TASK) + 3
    seen = _summed(counts.select("word").coalesce(tasks).mapInArrow(tables, TABLES), shape)
    shared = counts.sparkSession.sparkContext.broadcast(Prepared(_spelling_tables, seen))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = [word for batch in batches for word in bytes_of(batch.column("word"))]
        yield _sent_weights(*learn_weights(words, *shared.value.tables))

    weights = _average(counts.select("word").coalesce(LEARNERS * tasks).mapInArrow(learn, WEIGHTS), np.full((GATES, len(ORDERS)), 1 / len(ORDERS)))
    shared.unpersist()
    ones, totals = seen
    odds = np.log((ones + PRIOR) / (np.maximum(totals - ones, 0) + PRIOR)).astype(np.float32)
    return MixingModel(odds, _levels(totals[-1]), weights.astype(np.float32))


def _learn_following(texts: DataFrame, leaves: Leaves) -> word_contexts.WordMix:
    """Count which words follow which in all texts, and learn how to mix what the contexts say."""
    shape = (word_contexts.TABLES, 2 << word_contexts.SLOT_BITS)

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(shape, np.uint32)
        for line in _lines(batches):
            word_contexts.add_up(line, seen)
        yield from _sent_tables(seen)

    tasks = int(leaves.tokens.sum()) // TOKENS_PER_TASK + 3
    seen = _summed(texts.coalesce(tasks).mapInArrow(tables, TABLES), shape)
    alone = word_contexts.alone_counts(leaves.tokens)
    shared = texts.sparkSession.sparkContext.broadcast(Prepared(partial(_context_tables, alone), seen))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = word_contexts.first_weights()
        squares, uses = np.ones_like(weights), np.zeros(len(weights))
        for line in _lines(batches):
            word_contexts.learn(line, *shared.value.tables, weights, squares, uses)
        yield _sent_weights(weights, uses)

    weights = _average(texts.coalesce(LEARNERS * tasks).mapInArrow(learn, WEIGHTS), word_contexts.first_weights())
    shared.unpersist()
    return word_contexts.mix_of(alone, seen, weights)


def _leaves(counts: DataFrame) -> Leaves:
    code = F.shiftrightunsigned("key", 64 - word_contexts.CODE_BITS).cast("int")
    once, twice = (F.count_if(F.col("n") == n) for n in (1, 2))
    found = counts.groupBy(code.alias("code")).agg(
        F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("words"), once.alias("once"), twice.alias("twice")
    ).toArrow()
    tokens, words = np.zeros((2, 1 << word_contexts.CODE_BITS))
    tokens[found["code"].to_numpy()], words[found["code"].to_numpy()] = found["tokens"].to_numpy(), found["words"].to_numpy()
    once, twice = found["once"].to_numpy().sum(), found["twice"].to_numpy().sum()
    return Leaves(tokens, words, float(np.clip(once / max(once + 2 * twice, 1), 0.1, 0.9)))


def train_language_model(documents: DataFrame, text_column: str = "text") -> TrainedModel:
    """Count words, their letters and their neighbours in all texts, and learn to mix the predictors made from these counts."""
    checkpoint_dir(documents.sparkSession)
    counts = count_words(documents, text_column).select(F.xxhash64("word").alias("key"), "word", "n").checkpoint()
    tokens, vocabulary = counts.select(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    leaves = _leaves(counts)
    following = _learn_following(documents.select(utf8(text_column).alias("text")), leaves)
    return TrainedModel(_learn_spelling(counts, vocabulary), following, leaves, counts.select("key", "n"), tokens, vocabulary)


def _counts_of(wanted: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The count of each wanted key, 0 for those that are not among the ascending ``keys``."""
    if not len(keys):
        return np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, counts[at], 0.0)


SCORES = pa.struct(
    [("n_tokens", pa.int64()), ("n_bytes", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())]
)
SUMMED = {"size": np.int64, "known": np.int64, "base": np.float64}
"""Facts of words that are added up for each text."""


class WordScores(MetWords):
    """Scores texts, and keeps what does not depend on their contexts for each word met."""

    def __init__(
        self,
        spelling: MixingModel,
        following: word_contexts.WordMix,
        leaves: Leaves,
        keys: np.ndarray,
        counts: np.ndarray,
        outcomes: int,
    ) -> None:
        super().__init__()
        self.spelling, self.following, self.leaves = spelling, following, leaves
        self.keys, self.counts, self.outcomes = keys, counts, outcomes
        self.rare = np.zeros(0, np.int64), np.zeros(0)

    def _facts(self, words: list[bytes]) -> dict[str, np.ndarray]:
        facts = super()._facts(words)
        count = np.maximum(_counts_of(facts["key"], self.keys, self.counts), _counts_of(facts["key"], *self.rare))
        code = facts["key"].view(np.uint64) >> np.uint64(64 - word_contexts.CODE_BITS)
        tokens, kinds, discount = self.leaves.tokens[code], self.leaves.words[code], self.leaves.discount
        share = np.log10(np.where(count > 0, count - discount, discount * (kinds + 1)) / (tokens + discount))
        new = np.flatnonzero(count == 0)
        # Spelled words have codes like any other, so a known code makes each of them that much likelier.
        spelled = word_log10([words[k] for k in new], self.spelling) + word_contexts.CODE_BITS * np.log10(2)
        share[new] += np.minimum(spelled, 0)
        size = np.fromiter(map(len, words), np.int64, len(words)) + 1
        return facts | {"size": size, "known": count > 0, "share": share, "base": np.log10((count + 1) / self.outcomes)}

    def score(self, texts: list[bytes], rare_keys: np.ndarray, rare_counts: np.ndarray) -> pa.StructArray:
        """The facts of each text, of which there is at least one.

        The ascending ``rare_keys`` and their counts are those of the texts' words that are known but not frequent.
        """
        self.rare = rare_keys, rare_counts
        places, lengths = self.read(texts)
        expected = word_contexts.code_log10(self.line(places), self.following) + self.facts["share"][places]
        starts = np.cumsum(lengths) - lengths
        size, known, base = (np.add.reduceat(self.facts[name][places], starts, dtype=kind) for name, kind in SUMMED.items())
        return pa.StructArray.from_arrays(
            [pa.array(values) for values in (lengths, size, known, base, text_log10(expected, places, lengths))], fields=list(SCORES)
        )


def _frequent(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys, in ascending order, and counts of all words above a frequency that at most ``most`` words reach."""
    sizes = counts.groupBy(F.floor(F.log2("n")).alias("power")).count().orderBy(F.desc("power")).collect()
    held, least = 0, None
    for row in sizes:
        held += row["count"]
        if held > most:
            break
        least = 2 ** row["power"]
    if least is None:
        return np.zeros(0, np.int64), np.zeros(0)
    found = counts.where(F.col("n") >= least).toArrow()
    keys = found["key"].to_numpy()
    order = np.argsort(keys)
    return keys[order], found["n"].to_numpy()[order].astype(float)


def _with_rare_counts(texts: DataFrame, counts: DataFrame, frequent: Broadcast) -> DataFrame:
    """The texts with ``rare``: keys and counts of all their known words that are not among the frequent ones."""

    @F.arrow_udf("array<long>")
    def rare_keys(texts: pa.Array) -> pa.Array:
        *_, keys, held = frequent.value
        found = []
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            words, order, lengths = tokens_of(texts[start : start + TEXTS_AT_ONCE])
            key = _keys(words)
            rare = np.flatnonzero((_counts_of(key, keys, held) == 0)[order])
            text = np.repeat(np.arange(len(lengths)), lengths)
            text, word = np.divmod(np.unique(text[rare] * len(words) + order[rare]), len(words))
            found.append(pa.ListArray.from_arrays(np.searchsorted(text, np.arange(len(lengths) + 1)).astype(np.int32), key[word]))
        return pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int64()))

    # Stored, as the number of a row must be the same on both sides of the join.
    path = scratch_path(texts.sparkSession, "rare-words")
    texts.select(F.monotonically_increasing_id().alias("row"), "*", rare_keys("text").alias("keys")).write.parquet(path)
    stored = texts.sparkSession.read.parquet(path)
    rare = stored.select("row", F.explode("keys").alias("key")).join(counts, "key")
    return stored.drop("keys").join(rare.groupBy("row").agg(F.collect_list(F.struct("key", "n")).alias("rare")), "row", "left")


def score_texts(
    documents: DataFrame,
    model: TrainedModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    frequent_words: int = FREQUENT_WORDS,
) -> DataFrame:
    """One row for each document: ``doc_id, n_tokens, n_known, base_score, score, bits_per_byte``.

    Tokens are the lower-case words and one end. ``n_known`` of them occur in the
    training texts. ``score`` is the model's log10 probability of the text,
    ``base_score`` that of an add-one unigram model, and ``bits_per_byte`` the
    length of the text's code under the model by bytes of its tokens. Whole texts
    are scored. NULL and empty texts consist of their end. Repeated rows are kept.
    """
    keys, counts = _frequent(model.counts, frequent_words)
    shared = documents.sparkSession.sparkContext.broadcast((*map(tuple, model[:3]), keys, counts))
    outcomes = model.tokens + model.vocabulary + 1

    @F.arrow_udf("struct<n_tokens: long, n_bytes: long, n_known: long, base_score: double, score: double>")
    def score(texts: pa.Array, rare: pa.Array) -> pa.Array:
        spelling, following, leaves, keys, counts = shared.value
        parts = MixingModel(*spelling), word_contexts.WordMix(*following), Leaves(*leaves)
        scores = WordScores(*parts, keys, counts, outcomes)
        found = []
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            part = [text.as_py() for text in texts[start : start + TEXTS_AT_ONCE]]
            known = rare[start : start + TEXTS_AT_ONCE].flatten()
            rare_keys, first = np.unique(known.field("key").to_numpy(), return_index=True)
            found.append(scores.score(part, rare_keys, known.field("n").to_numpy()[first]))
        return pa.concat_arrays(found) if found else pa.array([], SCORES)

    texts = documents.select(F.col(id_column).alias("doc_id"), utf8(text_column).alias("text"))
    if len(keys) < model.vocabulary:
        texts = _with_rare_counts(texts, model.counts, shared)
    else:
        texts = texts.withColumn("rare", F.lit(None).cast("array<struct<key: long, n: long>>"))
    return texts.select("doc_id", score("text", "rare").alias("found")).select(
        "doc_id",
        "found.n_tokens",
        "found.n_known",
        "found.base_score",
        "found.score",
        (-F.col("found.score") * float(np.log2(10)) / F.col("found.n_bytes")).alias("bits_per_byte"),
    )
