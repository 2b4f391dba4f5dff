"""Finding benchmark items inside training documents.

All items go into one suffix automaton over words.  A document's words are
streamed through it, which gives at every word the longest run of words, ending
there, that also stands in some item.  Where the run reaches the window length,
its words are hits.  Shorter items count when they occur whole.

The automaton is built on the driver and broadcast.  It grows with the
benchmark, never with the documents; ``MOST_WORDS`` bounds it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mensa.llm.text import free_name

WINDOW = 13
# A document is contaminated if at least one word in so many is a hit.
COVERAGE = 20
# Words of all items together; about 200 bytes of memory each.
MOST_WORDS = 2_000_000

# Capital letters become small; every ASCII sign or blank parts words.
WORD_BYTES = bytes(c + 32 if 0x41 <= c <= 0x5A else c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


def runs_of(hit: np.ndarray) -> list[tuple[int, int]]:
    """First and one past the last word of each stretch of hits."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))).tolist()
    return list(zip(edges[::2], edges[1::2]))


@dataclass
class Automaton:
    """Suffix automaton of several word sequences.

    State 0 is the empty run.  ``length`` is a state's longest run, ``link``
    the state of its longest shorter ending that occurs in more places.
    """

    next: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])

    def state(self, following: dict[int, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def split(self, p: int, word: int) -> int:
        """State that holds exactly the runs of ``p`` with ``word`` behind them."""
        q = self.next[p][word]
        if self.length[q] == self.length[p] + 1:
            return q
        copy = self.state(dict(self.next[q]), self.link[q], self.length[p] + 1)
        self.link[q] = copy
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = copy
            p = self.link[p]
        return copy

    def extend(self, last: int, word: int) -> int:
        """Add ``word`` behind the runs that end at ``last``."""
        if word in self.next[last]:
            return self.split(last, word)
        new, p = self.state({}, 0, self.length[last] + 1), last
        while p >= 0 and word not in self.next[p]:
            self.next[p][word] = new
            p = self.link[p]
        if p >= 0:
            self.link[new] = self.split(p, word)
        return new

    def step(self, state: int, run: int, word: int) -> tuple[int, int]:
        """State and length of the longest known run after one more word."""
        while state and word not in self.next[state]:
            state = self.link[state]
            run = self.length[state]
        return (self.next[state][word], run + 1) if word in self.next[state] else (0, 0)


@dataclass
class Benchmark:
    """The automaton of all items, with their words numbered from 1."""

    names: list[str]
    numbers: dict[bytes, int]
    automaton: Automaton
    windows: dict[int, dict[int, set[int]]]    # by state: length of a window it holds, and the items that have it
    above: list[int]                           # by state: the nearest shorter ending that holds windows
    shortest: int
    pairs: np.ndarray                          # all pairs of neighbouring words, sorted

    def hits(self, words: list[bytes]) -> tuple[np.ndarray, set[int]]:
        """Which words lie in a window of an item, and the items that have one."""
        get = self.numbers.get
        known = np.fromiter([get(w, 0) for w in words], np.int64, len(words))
        edges, items = np.zeros(len(words) + 1, np.int64), set()
        for start, end in self.stretches(known):
            self.stream(known[start:end].tolist(), start, edges, items)
        return np.cumsum(edges[:-1]) > 0, items

    def stretches(self, known: np.ndarray) -> list[tuple[int, int]]:
        """Where a window could be: enough words in a row, each next to the other in some item."""
        joined = known > 0
        if self.shortest > 1:
            both = np.flatnonzero(joined[:-1] & joined[1:])
            pairs = known[both] << 32 | known[both + 1]
            joined = np.zeros(max(0, len(known) - 1), bool)
            joined[both] = self.pairs[np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)] == pairs
        more = int(self.shortest > 1)
        return [(a, b + more) for a, b in runs_of(joined) if b + more - a >= self.shortest]

    def stream(self, words: list[int], offset: int, edges: np.ndarray, items: set[int]) -> None:
        """Track the longest known run over ``words`` and note the windows at its end."""
        automaton, state, run = self.automaton, 0, 0
        for i, word in enumerate(words, offset):
            state, run = automaton.step(state, run, word)
            ending = state if state in self.windows else self.above[state]
            while ending > 0:
                for length, owners in self.windows[ending].items():
                    if length <= run:
                        edges[i - length + 1] += 1
                        edges[i + 1] -= 1
                        items |= owners
                ending = self.above[ending]


def build(items: Sequence[tuple[str | None, str | None]]) -> Benchmark:
    """Prepare items, given as name and text.  Items without words have no windows."""
    split = [("" if name is None else str(name), words_of(text)) for name, text in items]
    split = sorted((name, words) for name, words in split if words)
    if sum(len(words) for _, words in split) > MOST_WORDS:
        raise ValueError(f"the benchmark has more than {MOST_WORDS} words; check the documents against parts of it")
    vocabulary = sorted({w for _, words in split for w in words})
    numbers = {w: i for i, w in enumerate(vocabulary, 1)}
    coded = [[numbers[w] for w in words] for _, words in split]
    automaton = Automaton()
    for words in coded:
        last = 0
        for word in words:
            last = automaton.extend(last, word)
    windows: dict[int, dict[int, set[int]]] = {}
    for k, words in enumerate(coded):
        length, state, run = min(WINDOW, len(words)), 0, 0
        for i, word in enumerate(words, 1):
            state, run = automaton.step(state, run, word)
            if i >= length:
                holder = state
                while automaton.length[automaton.link[holder]] >= length:
                    holder = automaton.link[holder]
                windows.setdefault(holder, {}).setdefault(length, set()).add(k)
    above = [-1] * len(automaton.link)
    for state in sorted(range(1, len(above)), key=automaton.length.__getitem__):
        link = automaton.link[state]
        above[state] = link if link in windows else above[link]
    pairs = {a << 32 | b for words in coded for a, b in zip(words, words[1:])}
    return Benchmark([name for name, _ in split], numbers, automaton, windows, above,
                     min([WINDOW, *map(len, coded)]), np.array(sorted(pairs), np.int64))


def contamination_column(spark: SparkSession, benchmark: Benchmark, text: Column) -> Column:
    """Struct ``n_words``, ``n_hit``, ``items`` (names of the items found, sorted) and ``spans``
    (first and last hit word of each stretch, from 0) of each text; null has no words."""
    shared = spark.sparkContext.broadcast(benchmark)

    def check(text: str) -> tuple[int, int, list[str], list[list[int]]]:
        words = words_of(text)
        hit, items = shared.value.hits(words)
        spans = [[a, b - 1] for a, b in runs_of(hit)]
        return len(words), int(hit.sum()), sorted(shared.value.names[k] for k in items), spans

    @F.pandas_udf("n_words long, n_hit long, items array<string>, spans array<array<long>>")
    def contamination(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([check(t) for t in texts], columns=["n_words", "n_hit", "items", "spans"])

    return contamination(text)


def is_contaminated(found: Column) -> Column:
    return (found["n_hit"] > 0) & (COVERAGE * found["n_hit"] >= found["n_words"])


def read_items(items: DataFrame) -> Benchmark:
    """Bring the items (``item_id``, ``text``) to the driver, which ``MOST_WORDS`` bounds, and prepare them."""
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > 100 * MOST_WORDS:
        raise ValueError(f"the benchmark has {size} characters; check the documents against parts of it")
    return build([(r["item_id"], r["text"]) for r in items.select("item_id", "text").collect()])


def find_contamination(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id``, what was ``found`` in each document, and whether it is ``contaminated``.

    Repeated rows are checked each; an empty benchmark contaminates nothing.
    """
    found = documents.select("doc_id", contamination_column(documents.sparkSession, read_items(items), F.col("text")).alias("found"))
    return found.withColumn("contaminated", is_contaminated(F.col("found")))


def remove_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, unchanged and with the columns they came with."""
    name = free_name(documents, "found")
    found = documents.withColumn(name, contamination_column(documents.sparkSession, read_items(items), F.col("text")))
    return found.where(~is_contaminated(F.col(name))).drop(name)


def without_passages(text: str, benchmark: Benchmark, longest: int) -> str:
    """``text`` without the runs of hit words that are longer than ``longest``, or without any if it is contaminated."""
    raw = text.encode("utf-8", "surrogatepass")
    places = [word.span() for word in re.finditer(rb"[^ ]+", raw.translate(WORD_BYTES))]
    hit, _ = benchmark.hits(words_of(text))
    covered = COVERAGE * int(hit.sum()) >= len(places)
    kept, at = [], 0
    for first, end in runs_of(hit):
        if covered or end - first > longest:
            kept.append(raw[at:places[first][0]])
            at = places[end - 1][1]
    return b"".join([*kept, raw[at:]]).decode("utf-8", "surrogatepass")


def remove_passages(documents: DataFrame, items: DataFrame, longest: int = WINDOW) -> DataFrame:
    """All documents with the columns they came with, but without the passages that give benchmark items away.

    A passage goes if it has more than ``longest`` words; from a contaminated
    document all go.  Signs and blanks around a passage stay, and so do null texts.
    """
    shared = documents.sparkSession.sparkContext.broadcast(read_items(items))

    @F.pandas_udf("string")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([None if t is None else without_passages(t, shared.value, longest) for t in texts], dtype=object)

    return documents.withColumn("text", clean("text"))
