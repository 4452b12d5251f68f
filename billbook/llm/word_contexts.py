"""Predicts words from the words before them, bit by bit.

A word's code is the first bits of its hash. For each bit of the code, several
predictors look up how often it was 0 or 1 so far: among all words, after words
that end alike, and after the same word. The last two keep their counts in hashed
tables of a fixed size. All counts cover every training text. The predictors' votes are added up as
log-odds. A gate picks the weights: which bit is due, and how often the last two
contexts were seen. Weights are learnt online, one small step after each group
of words, with every word taken off the counts that predict it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

CODE_BITS = 16
SLOT_BITS = 21
"""Each hashed table has two to this power entries."""
TABLES = 2
PREDICTORS = 1 + TABLES
LEVELS = 6
GATES = CODE_BITS * LEVELS * LEVELS
PRIOR = 0.2
STEPS = 2048
"""Log-odds are kept as whole numbers of this part of one."""
WORDS_AT_ONCE = 1 << 13
WORDS_PER_STEP = 1 << 12
PLACES_AT_ONCE = 8
"""Bits of the codes that are looked up together: few enough that a step's arrays stay in the processor's cache."""


class WordMix(NamedTuple):
    """Log-odds by code alone, log-odds and gate level of every slot of both tables as one number, and the weights of each gate."""

    alone: np.ndarray
    votes: np.ndarray
    weights: np.ndarray


class HeldOut(NamedTuple):
    """What the counts say of a word that is taken off them: log-odds by code alone and by slot, for either value of the bit, and gate levels."""

    alone: np.ndarray
    odds: np.ndarray
    level: np.ndarray

    def votes(self) -> np.ndarray:
        """Log-odds and level by slot as one number, for either value of the bit."""
        return _with_levels(self.odds, np.repeat(self.level, 2, axis=1))


class Line(NamedTuple):
    """Words in the order of their texts: the code of each and, for both tables, a hash of its context."""

    codes: np.ndarray
    contexts: np.ndarray

    def parts(self, size: int) -> Iterator[Line]:
        for start in range(0, len(self.codes), size):
            yield Line(self.codes[start : start + size], self.contexts[:, start : start + size])


def _before(values: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The value of the word before each word, 0 at the start of a text."""
    found = np.zeros(len(values), np.uint32)
    found[1:] = np.where(last[:-1], 0, values[:-1])
    return found


def line_of(keys: np.ndarray, endings: np.ndarray, end_key: int) -> Line:
    """Codes and contexts of whole texts on end, each closed by the token of ``end_key``.

    ``keys`` are the words' 64-bit hashes, ``endings`` numbers of their last letters. No context reaches into another text.
    """
    keys = keys.view(np.uint64)
    folded = (keys ^ (keys >> np.uint64(29))).astype(np.uint32)
    end = np.uint64(end_key & 0xFFFFFFFFFFFFFFFF)
    last = keys == np.uint64(end_key & 0xFFFFFFFFFFFFFFFF)
    ending = (_before(endings, last) + np.uint32(1)) * np.uint32(0x9E3779B1)
    word = (_before(folded, last) + np.uint32(2)) * np.uint32(0x85EBCA6B)
    return Line((keys >> np.uint64(64 - CODE_BITS)).astype(np.uint32), np.stack([ending, word]))


def _slots(line: Line, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each of the places: the number that the code's bits before it make, the slots in both tables, and the value of the bit there."""
    places = places[:, None]
    node = (line.codes >> (np.uint32(CODE_BITS) - places)) | (np.uint32(1) << places)
    hashed = line.contexts[:, None] ^ (node * np.uint32(0xC2B2AE35))
    hashed *= np.uint32(0x2C1B3C6D)
    hashed ^= hashed >> np.uint32(15)
    hashed *= np.uint32(0x297A2D39)
    hashed >>= np.uint32(32 - SLOT_BITS)
    return node, hashed, (line.codes >> (np.uint32(CODE_BITS - 1) - places)) & np.uint32(1)


def _groups() -> Iterator[np.ndarray]:
    """All places of a code's bits, some at a time."""
    for first in range(0, CODE_BITS, PLACES_AT_ONCE):
        yield np.arange(first, first + PLACES_AT_ONCE, dtype=np.uint32)


def _look_up(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    return table.take(places.astype(np.intp, copy=False), mode="wrap")  # all places exist; this mode does not check them


def alone_counts(tokens: np.ndarray) -> np.ndarray:
    """Zeros and ones of every bit by the bits before it, from how many training tokens have each code."""
    found = np.zeros((2, 1 << CODE_BITS))
    for place in range(CODE_BITS):
        found[:, 1 << place : 2 << place] = tokens.reshape(1 << place, 2, -1).sum(axis=2).T
    return found


def add_up(line: Line, seen: np.ndarray) -> None:
    """Add the words to ``seen``, which counts zeros and ones side by side for every slot of both tables."""
    for part in line.parts(WORDS_PER_STEP):
        for places in _groups():
            _, slots, bit = _slots(part, places)
            for counts, pairs in zip(seen, (slots * np.uint32(2) + bit).astype(np.intp), strict=True):
                np.add.at(counts, pairs.reshape(-1), counts.dtype.type(1))


def _levels(totals: np.ndarray) -> np.ndarray:
    """Steps of how often a context was seen: never, once, up to 3, 15 and 255 times, more often."""
    return np.digitize(totals, (0.5, 1.5, 3.5, 15.5, 255.5)).astype(np.uint8)


def _with_levels(odds: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Log-odds with the level in their last three bits, as both are always looked up together."""
    filled = odds.astype(np.float32) + np.float32(1e-20)  # zero with these bits set would be a subnormal number, which is slow
    bits = filled.view(np.int32)
    bits &= np.int32(-8)
    bits |= levels
    return filled


def _gates(word: np.ndarray, pair: np.ndarray) -> np.ndarray:
    """The gates for what was looked up in both tables, counted from the first one of a group of places."""
    word, pair = (found.view(np.int32) & np.int32(7) for found in (word, pair))
    first = np.arange(len(word), dtype=np.int32)[:, None] * np.int32(LEVELS * LEVELS)
    return (word * np.int32(LEVELS) + pair + first).astype(np.intp)


def first_weights() -> np.ndarray:
    return np.full((GATES, PREDICTORS), 1 / PREDICTORS)


def _without_one(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-odds after one zero, and after one one, is taken off the counts, side by side."""
    fewer = [np.maximum(counts - 1, 0) + np.float32(PRIOR) for counts in (zeros, ones)]
    either = [np.log((ones + np.float32(PRIOR)) / fewer[0]), np.log(fewer[1] / (zeros + np.float32(PRIOR)))]
    return np.stack(either, axis=-1).reshape(*zeros.shape[:-1], -1)


def held_out(alone: np.ndarray, seen: np.ndarray) -> HeldOut:
    """Prepare the counts of all words for ``learn``, so that it only looks results up."""
    zeros, ones = seen[:, 0::2], seen[:, 1::2]
    return HeldOut(_without_one(*alone.astype(np.float32)), _without_one(zeros, ones), _levels(zeros + ones - 1))


def learn(line: Line, alone: np.ndarray, votes: np.ndarray, weights: np.ndarray, squares: np.ndarray, uses: np.ndarray) -> None:
    """Refine the weights on words that the counts hold, with what ``held_out`` says of them.

    ``squares`` and ``uses`` keep what each gate has gone through.
    """
    for part in line.parts(WORDS_PER_STEP):
        for places in _groups():
            node, slots, bit = _slots(part, places)
            found = [_look_up(table, pair) for table, pair in zip(votes, slots * np.uint32(2) + bit, strict=True)]
            odds = [_look_up(alone, node * np.uint32(2) + bit), *found]
            due = slice(places[0] * LEVELS * LEVELS, (places[-1] + 1) * LEVELS * LEVELS)  # the gates of these bits
            gate = _gates(*found)
            known = np.ascontiguousarray(weights[due].T, np.float32)
            mixed = sum(_look_up(known[k], gate) * odds[k] for k in range(PREDICTORS))
            error = bit.astype(np.float32) - 1 / (1 + np.exp(-mixed))
            gate = gate.reshape(-1)
            uses[due] += np.bincount(gate, minlength=due.stop - due.start)
            slope = np.stack([np.bincount(gate, (error * o).reshape(-1), due.stop - due.start) for o in odds], axis=1)
            squares[due] += slope**2
            weights[due] += 0.1 * slope / np.sqrt(squares[due])


def _odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(np.log((ones + PRIOR) / (zeros + PRIOR)) * STEPS), -32767, 32767).astype(np.int16)


def mix_of(alone: np.ndarray, seen: np.ndarray, weights: np.ndarray) -> WordMix:
    zeros, ones = seen[:, 0::2], seen[:, 1::2]
    votes = _with_levels(_odds(zeros, ones), _levels(zeros + ones))
    return WordMix(_odds(*alone), votes, np.ascontiguousarray(weights.T, np.float32))


def code_log10(line: Line, mix: WordMix) -> np.ndarray:
    """The log10 probability of each word's code after the words before it."""
    found = []
    weights = mix.weights / np.float32(STEPS)
    for part in line.parts(WORDS_AT_ONCE):
        inverse = np.ones(len(part.codes))  # of the probability; 16 factors of up to e to the 30th fit a double
        for places in _groups():
            node, slots, bit = _slots(part, places)
            votes = [_look_up(table, slot) for table, slot in zip(mix.votes, slots, strict=True)]
            gate = _gates(*votes)
            due = weights[:, places[0] * LEVELS * LEVELS :]
            mixed = _look_up(due[0], gate) * _look_up(mix.alone, node)
            for known, vote in zip(due[1:], votes, strict=True):
                mixed += _look_up(known, gate) * vote
            signs = mixed.view(np.uint32)
            signs ^= bit << np.uint32(31)  # turns the log-odds round where the bit is 1
            for against in np.exp(np.minimum(mixed, 30, out=mixed), out=mixed):
                inverse += inverse * against
        found.append(-np.log10(inverse))
    return np.concatenate(found) if found else np.zeros(0)
