"""Periodic runs of words: where a text repeats itself over and over.

A run is a stretch of words with some smallest period ``p`` (words ``p`` apart
are equal) that can't be extended; it counts from ``SHORTEST`` words and
``TIMES`` periods on.  All runs of a text are found in three steps.

1. Candidates.  Laid over the text, the grid of all multiples of ``p`` has
   ``TIMES`` neighbouring points inside any such run, and their words are equal.
   Over all periods the grids have n + n/2 + n/3 ... points, about n log n.
2. A grammar by recompression: blocks of one symbol become a new symbol, then
   pairs of neighbours do, in turns, until little is left.  Equal stretches of
   text get equal symbols at every level, except near their ends.
3. Extension.  How far the text goes on equal from two places is read off the
   grammar: up through its levels while both sides agree, then down to the exact
   word.  Forwards and backwards from a candidate this gives the exact run.

Many texts are laid end to end with a separator of its own between any two, so
numpy works on all of them at once and no run leaves its text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from mensa.llm.text import in_chunks

SHORTEST, TIMES = 6, 4
WORDS = re.compile("[^\x20\x09-\x0d]+")
CHARACTERS_AT_ONCE = 1_000_000
# Of the candidates of a period, one in so many is tried first; the run it finds may cover the others.
FIRST_TRIED = 64


@dataclass
class Level:
    """How the symbols of a grammar level stand for those of the level below.

    Both arrays have one more entry for the end of the text.
    """

    first: np.ndarray      # by symbol: the first one below that it stands for
    parent: np.ndarray     # by symbol below: the one above that it is part of
    repeats: bool          # whether all symbols under one parent are equal

    @staticmethod
    def of(begins: np.ndarray, repeats: bool) -> Level:
        """``begins`` tells for every symbol below whether a new one starts there."""
        starts = np.append(begins, True)
        return Level(np.flatnonzero(starts), np.cumsum(starts) - 1, repeats)


def number(symbols: np.ndarray) -> np.ndarray:
    return np.unique(symbols, return_inverse=True)[1].astype(np.int64)


def join_blocks(symbols: np.ndarray) -> tuple[Level, np.ndarray]:
    """Every stretch of one symbol becomes one new symbol, told by symbol and length."""
    level = Level.of(np.append(True, symbols[1:] != symbols[:-1]), repeats=True)
    lengths = np.diff(level.first)
    return level, number(symbols[level.first[:-1]] * (lengths.max() + 1) + lengths)


def join_pairs(symbols: np.ndarray, salt: int) -> tuple[Level, np.ndarray]:
    """A hash deals the symbols to two sides; each left one and a right one behind it become one new symbol.

    A symbol has the same side wherever it stands, so equal stretches are paired alike.
    """
    mixed = (symbols.astype(np.uint64) + np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15)
    right = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(63) == 1
    if np.count_nonzero(right[1:] & ~right[:-1]) < np.count_nonzero(~right[1:] & right[:-1]):
        right = ~right
    second = np.append(False, right[1:] & ~right[:-1])
    level = Level.of(~second, repeats=False)
    left = level.first[:-1]
    follower = np.where(np.append(second[1:], False), np.append(symbols[1:], 0) + 1, 0)[left]
    return level, number(symbols[left] * (symbols.max() + 2) + follower)


class Grammar:
    """Grammar of a sequence that tells how far it goes on equal from two places."""

    def __init__(self, symbols: np.ndarray, longest: int):
        """No equal stretches are longer than ``longest``, so levels that join more are left out."""
        self.symbols, self.levels = [symbols], []
        while longest > 1 and len(symbols) > 1:
            for join in (join_blocks, partial(join_pairs, salt=len(self.levels) + 1)):
                level, symbols = join(symbols)
                self.levels.append(level)
                self.symbols.append(symbols)
            longest = longest * 3 // 4

    def equal(self, k: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Whether level ``k`` has one symbol at ``x`` and ``y``; the end of the text equals nothing."""
        symbols, last = self.symbols[k], len(self.symbols[k]) - 1
        return (x <= last) & (y <= last) & (symbols[np.minimum(x, last)] == symbols[np.minimum(y, last)])

    def ahead(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Length of the longest stretch that begins at both ``x`` and ``y``, for many such pairs at once."""
        begin, x, y = x, x.copy(), y.copy()
        top = len(self.levels)
        stopped, open_ = np.full(len(x), top), np.arange(len(x))
        for k, level in enumerate(self.levels):
            a, b = x[open_], y[open_]
            equal = self.equal(k, a, b)
            # Where one side stands inside a symbol of the next level, finish that symbol.  Equal
            # symbols are paired alike, so then both sides begin a new one, or a block ends sooner.
            above_a, above_b = level.parent[a], level.parent[b]
            inside = equal & ((level.first[above_a] != a) | (level.first[above_b] != b))
            rest = np.minimum(level.first[above_a + inside] - a, level.first[above_b + inside] - b)
            a, b = a + inside * rest, b + inside * rest
            above_a, above_b = level.parent[a], level.parent[b]
            rises = equal & (level.first[above_a] == a) & (level.first[above_b] == b)
            x[open_], y[open_] = np.where(rises, above_a, a), np.where(rises, above_b, b)
            stopped[open_[~rises]] = k
            open_ = open_[rises]
        while len(open_):
            open_ = open_[self.equal(top, x[open_], y[open_])]
            x[open_] += 1
            y[open_] += 1
        # The symbols at x and y differ now.  Below them, the first ones may still be equal.
        for k in range(int(stopped.max(initial=0)) - 1, -1, -1):
            level, down = self.levels[k], np.flatnonzero(stopped > k)
            a, b = x[down], y[down]
            x[down], y[down] = level.first[a], level.first[b]
            equal = self.equal(k, x[down], y[down])
            more = 1
            if level.repeats:
                more = np.minimum(level.first[a + equal] - level.first[a], level.first[b + equal] - level.first[b])
            x[down] += equal * more
            y[down] += equal * more
        return x - begin


def grid_candidates(symbols: np.ndarray, shortest: int, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Periods from ``shortest`` to ``longest`` with the grid points at which ``TIMES`` words in a row are equal."""
    periods, places = [], []
    for period in range(shortest, longest + 1):
        grid = symbols[::period]
        equal = grid[1:] == grid[:-1]
        row = equal[:2 - TIMES].copy()
        for i in range(1, TIMES - 1):
            row &= equal[i:len(row) + i]
        found = np.flatnonzero(row)
        if len(found):
            periods.append(np.full(len(found), period))
            places.append(found * period)
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *periods]), np.concatenate([none, *places])


class RunFinder:
    """All runs of a sequence of symbols, found with one grammar for each direction."""

    def __init__(self, symbols: np.ndarray, longest: int):
        self.symbols, self.longest = symbols, longest
        self.forwards, self.backwards = Grammar(symbols, longest), Grammar(symbols[::-1].copy(), longest)
        self.runs = np.zeros((0, 3), np.int64)

    def uncovered(self, periods: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Which candidates don't lie in a known run whose period divides theirs; those would only find it again."""
        if not len(self.runs):
            return np.ones(len(places), bool)
        at = np.searchsorted(self.runs[:, 0], places, "right") - 1
        start, length, period = self.runs[at].T
        return (at < 0) | (periods % period != 0) | (start + length <= places + (TIMES - 1) * periods)

    def extend(self, periods: np.ndarray, places: np.ndarray) -> None:
        """Add the exact runs around some candidates."""
        n = len(self.symbols)
        back = self.backwards.ahead(n - places, n - places - periods)
        lengths = back + periods + self.forwards.ahead(places, places + periods)
        found = np.stack([places - back, lengths, periods], 1)[lengths >= np.maximum(SHORTEST, TIMES * periods)]
        runs = np.concatenate([self.runs, found])
        runs = runs[np.lexsort(runs.T[::-1])]
        # Of equal stretches, the one of the smallest period comes first.
        new = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))[:len(runs)]
        self.runs = runs[new]

    def find(self) -> np.ndarray:
        """Rows of start, length and period, in this order."""
        period = 1
        while period <= self.longest // TIMES:
            periods, places = grid_candidates(self.symbols, period, min(2 * period - 1, self.longest // TIMES))
            for step in (FIRST_TRIED, 1):
                left = self.uncovered(periods, places)
                periods, places = periods[left], places[left]
                if len(places):
                    self.extend(periods[::step], places[::step])
            period *= 2
        return self.runs


def laid_out(texts: list[np.ndarray], symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts end to end, each followed by a separator of its own, and where each begins."""
    parts = [part for i, text in enumerate(texts) for part in (text, [symbols + i])]
    begins = np.cumsum([0, *[len(text) + 1 for text in texts]])
    return np.concatenate([np.zeros(0, np.int64), *parts]), begins


def find_runs(texts: list[list[str]]) -> list[np.ndarray]:
    """The runs of each text, given as its words: rows of start, length and period, by start, then period."""
    sizes = [len(text) for text in texts]
    coded, words = pd.factorize(np.array([word for text in texts for word in text], object))
    coded = np.split(coded.astype(np.int64), np.cumsum(sizes)[:-1]) if texts else []
    found = [np.zeros((0, 3), np.int64)] * len(texts)
    line, begins = laid_out(coded, len(words))
    _, places = grid_candidates(line, 1, max(sizes, default=0) // TIMES)
    # Most texts repeat nothing; the grammar is made for the others only.
    chosen = np.unique(np.searchsorted(begins, places, "right") - 1)
    if len(chosen):
        line, begins = laid_out([coded[i] for i in chosen], len(words))
        runs = RunFinder(line, max(sizes[i] for i in chosen)).find()
        owner = np.searchsorted(begins, runs[:, 0], "right") - 1
        runs[:, 0] -= begins[owner]
        for k, i in enumerate(chosen):
            found[i] = runs[owner == k]
    return found


def without_repeats(words: list[str], runs: np.ndarray) -> str:
    """The words with one blank between them; of each run only the first period stays."""
    if not len(runs):
        return " ".join(words)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return " ".join([words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()])


def runs_column(text: Column) -> Column:
    """Struct of each text's ``runs`` (array of ``start``, ``length`` and ``period``, all in words,
    by start, then period) and its ``collapsed`` text, in which every run is cut to one period.

    Words lie between blanks.  Null and texts without words have no runs and collapse to nothing.
    """

    @F.pandas_udf("runs array<array<long>>, collapsed string")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, rows = batch.fillna("").tolist(), []
            for start, end in in_chunks(texts, CHARACTERS_AT_ONCE):
                split = [WORDS.findall(text) for text in texts[start:end]]
                rows += [(runs.tolist(), without_repeats(words, runs)) for words, runs in zip(split, find_runs(split))]
            yield pd.DataFrame(rows, columns=["runs", "collapsed"])

    found = find(text)
    named = F.transform(found["runs"], lambda r: F.struct(r[0].alias("start"), r[1].alias("length"), r[2].alias("period")))
    return F.struct(named.alias("runs"), found["collapsed"].alias("collapsed"))


def strongest(runs: Column) -> Column:
    """The run that repeats its period most often; of equal ones the first, then that of the smallest period."""

    def order(a: Column, b: Column) -> Column:
        # Fractions are compared exactly, by multiplying across.
        more = b["length"] * a["period"] - a["length"] * b["period"]
        later = F.coalesce(F.nullif(a["start"] - b["start"], F.lit(0)), a["period"] - b["period"])
        return F.signum(F.coalesce(F.nullif(more, F.lit(0)), later)).cast("int")

    return F.get(F.array_sort(runs, order), F.lit(0))
