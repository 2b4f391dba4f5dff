"""Byte-pair encoding and decoding of whole documents.

Words are encoded by speculation.  A greedy longest match proposes tokens for
each distinct word; then one vectorised check looks at every pair of adjacent
tokens and asks whether byte-pair merging would ever have joined them across
their border.  A word whose borders all hold has its exact encoding already.
Only the other words go through the merges one by one.

The vocabulary file is read on the driver and broadcast; its size does not
depend on the documents.
"""

from __future__ import annotations

import json
import re
import struct
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from mensa.llm.text import in_chunks

WORD_END = "</w>"
SHORT_FORMS = "'s|'t|'re|'ve|'m|'ll|'d"
WORDS = regex.compile(SHORT_FORMS + r"|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
# The same for lower-cased Latin-1 texts, whose classes are short enough to write out.
LATIN_LETTERS, LATIN_NUMBERS, LATIN_BLANKS = "a-zªµºß-öø-ÿ", "0-9²³¹¼½¾", "\t-\r \x85\xa0"
LATIN_WORDS = re.compile(f"{SHORT_FORMS}|[{LATIN_LETTERS}]+|[{LATIN_NUMBERS}]|[^{LATIN_BLANKS}{LATIN_LETTERS}{LATIN_NUMBERS}]+")
# Words that a task remembers before it starts its memory afresh.
REMEMBERED_WORDS = 400_000
# Characters of texts whose new words are learnt together.
CHARACTERS_AT_ONCE = 500_000
# Letters up to which merging goes through all pairs each time.
SHORT_WORD = 60
# Letters by which the longest match looks up how far it has to try.
PREFIX = 3
NEVER = int(np.iinfo(np.int64).max)


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte:
    printable Latin-1 stands for itself, the others follow from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


@dataclass
class Vocabulary:
    """Tokens of a word-level BPE file and how its merges build them."""

    tokens: list[str]
    special: dict[str, int]
    ranks: dict[tuple[str, str], int]
    whole: dict[str, int]       # tokens that the merges really build from their letters
    left: np.ndarray            # the two parts of each token, -1 for single letters
    right: np.ndarray
    born: np.ndarray            # rank of the merge that builds a token, -1 for single letters
    pair_keys: np.ndarray       # left part << 32 | right part, sorted, with their ranks
    pair_ranks: np.ndarray


def merge(symbols: list[str], ranks: dict[tuple[str, str], int]) -> list[str]:
    """Exact merging: join the pair of lowest rank, leftmost first, until none is left."""
    return merge_short(symbols, ranks) if len(symbols) <= SHORT_WORD else merge_long(symbols, ranks)


def merge_short(symbols: list[str], ranks: dict[tuple[str, str], int]) -> list[str]:
    """Look through all pairs for each merge, which is fastest for a few letters."""
    rank_of = ranks.get
    waiting = [rank_of(pair, NEVER) for pair in zip(symbols, symbols[1:])]
    while waiting and (lowest := min(waiting)) < NEVER:
        i = waiting.index(lowest)
        symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]
        del waiting[i]
        if i:
            waiting[i - 1] = rank_of((symbols[i - 1], symbols[i]), NEVER)
        if i < len(waiting):
            waiting[i] = rank_of((symbols[i], symbols[i + 1]), NEVER)
    return symbols


def merge_long(symbols: list[str], ranks: dict[tuple[str, str], int]) -> list[str]:
    """Keep waiting pairs in a heap and let symbols know their neighbours, so
    time grows with the length of a word hardly more than in proportion."""
    n, rank_of = len(symbols), ranks.get
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    waiting = [(rank, i) for i, pair in enumerate(zip(symbols, symbols[1:])) if (rank := rank_of(pair)) is not None]
    heapify(waiting)
    while waiting:
        rank, i = heappop(waiting)
        j = after[i]
        if j >= n or rank_of((symbols[i], symbols[j])) != rank:     # one of the two has been joined since
            continue
        symbols[i], symbols[j] = symbols[i] + symbols[j], ""
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (rank := rank_of((symbols[i], symbols[k]))) is not None:
                heappush(waiting, (rank, i))
        if (h := before[i]) >= 0 and (rank := rank_of((symbols[h], symbols[i]))) is not None:
            heappush(waiting, (rank, h))
    return [symbol for symbol in symbols if symbol]


def letters(word: str) -> list[str]:
    """The symbols merging starts from; the last one carries the word end."""
    return [*word[:-1], word[-1] + WORD_END]


def load_vocabulary(path: str) -> Vocabulary:
    """Read a ``tokenizers`` JSON file with a BPE model that marks word ends."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    ids: dict[str, int] = dict(spec["model"]["vocab"])
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
    ranks = {pair: rank for rank, pair in enumerate(pairs)}
    size = max([*ids.values(), *special.values()]) + 1
    tokens = [""] * size
    for token, i in [*ids.items(), *special.items()]:
        tokens[i] = token
    left, right, born = (np.full(size, -1, np.int64) for _ in range(3))
    whole = {}
    for token, i in ids.items():
        ends = token.endswith(WORD_END) and token != WORD_END
        word = token.removesuffix(WORD_END) if ends else token
        if i in special.values():
            continue
        if len(word) == 1:
            whole[token] = i
    for rank, (a, b) in enumerate(pairs):
        i = ids[a + b]
        if born[i] < 0:
            left[i], right[i], born[i] = ids[a], ids[b], rank
            # A token counts as whole if merging its letters gives it back.
            start = letters(token_word(a + b)) if (a + b).endswith(WORD_END) else list(a + b)
            if merge(start, ranks) == [a + b]:
                whole[a + b] = i
    keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
    order = np.argsort(keys, kind="stable")
    return Vocabulary(tokens, special, ranks, whole, left, right, born, keys[order], order.astype(np.int64))


def token_word(token: str) -> str:
    return token.removesuffix(WORD_END)


def borders_hold(v: Vocabulary, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each pair of adjacent tokens, whether merging leaves their border alone.

    Both tokens are taken apart backwards in time.  At each step ``x`` is the
    part of ``a`` that touches the border and ``y`` that of ``b``; the border
    falls if the vocabulary has a merge of ``x`` and ``y`` that comes before
    the merges which take ``x`` and ``y`` into their own tokens.
    """
    x, y = a.copy(), b.copy()
    x_taken, y_taken = np.full(len(a), NEVER), np.full(len(a), NEVER)
    holds, open_ = np.ones(len(a), bool), np.arange(len(a))
    while len(open_):
        xo, yo = x[open_], y[open_]
        keys = xo << 32 | yo
        at = np.minimum(np.searchsorted(v.pair_keys, keys), len(v.pair_keys) - 1)
        rank = np.where(v.pair_keys[at] == keys, v.pair_ranks[at], NEVER)
        # Of equal merges the leftmost comes first: a's own one before this, this before b's.
        falls = (rank < NEVER) & (rank < x_taken[open_]) & (rank <= y_taken[open_])
        holds[open_[falls]] = False
        go_x = v.born[xo] > v.born[yo]
        go_y = ~go_x & (v.born[yo] >= 0)
        ix, iy = open_[go_x], open_[go_y]
        x_taken[ix], x[ix] = v.born[x[ix]], v.right[x[ix]]
        y_taken[iy], y[iy] = v.born[y[iy]], v.left[y[iy]]
        open_ = open_[(go_x | go_y) & ~falls]
    return holds


def plain_words(text: str) -> list[str]:
    if not text.isascii():
        # Letters are lowered one by one, so a final sigma is an ordinary one.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
    text = text.lower()
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return WORDS.findall(text)
    return LATIN_WORDS.findall(text)


def any_of(specials: Iterable[str]) -> regex.Pattern | None:
    """Pattern of special tokens, longest first."""
    found = sorted(specials, key=len, reverse=True)
    return regex.compile("(" + "|".join(map(regex.escape, found)) + ")") if found else None


def words_of(text: str, specials: regex.Pattern | None) -> list[str]:
    """The words of a text; special tokens come out behind a line break,
    which no word can hold."""
    if specials is None or "<" not in text:
        return plain_words(text)
    out = []
    for i, part in enumerate(specials.split(text)):
        out += ["\n" + part] if i % 2 else plain_words(part)
    return out


class WordEncoder:
    """Encodes distinct words and remembers their ids."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        # Length of the longest token that begins with given letters.
        self.reach: dict[str, int] = {}
        for token in vocabulary.whole:
            start = token_word(token)[:PREFIX]
            self.reach[start] = max(self.reach.get(start, 1), len(token_word(token)))
        self.byte_letters = byte_letters()
        self.packed: dict[str, bytes] = {}
        self.tokens = np.array(vocabulary.tokens, object)
        self.specials = any_of(vocabulary.special)
        self.remember_specials()

    def remember_specials(self) -> None:
        for text, i in self.v.special.items():
            self.packed["\n" + text] = np.array([i], "<u4").tobytes()

    def propose(self, word: str) -> list[int]:
        """Greedy longest match from the left."""
        whole, reach, n, i, out = self.v.whole, self.reach, len(word), 0, []
        while i < n:
            end = min(n, i + reach.get(word[i:i + PREFIX], PREFIX - 1))
            while (token := whole.get(word[i:end] if end < n else word[i:] + WORD_END)) is None:
                end -= 1
            out.append(token)
            i = end
        return out

    def learn(self, words: set[str]) -> None:
        """Encode words that are not yet remembered."""
        new = [w for w in words if w not in self.packed]
        if not new:
            return
        spelled = [w if w.isascii() and w.isprintable() else "".join([self.byte_letters[b] for b in w.encode("utf-8", "surrogatepass")])
                   for w in new]
        proposals = [self.propose(w) for w in spelled]
        lengths = np.array([len(p) for p in proposals])
        flat = np.array([t for p in proposals for t in p], np.int64)
        owner = np.repeat(np.arange(len(new)), lengths)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        failed = set(owner[inside[~borders_hold(self.v, flat[inside], flat[inside + 1])]].tolist())
        packed, ends = flat.astype("<u4").tobytes(), (4 * np.cumsum(lengths)).tolist()
        ids_of = self.v.whole
        for k, word in enumerate(new):
            if k in failed:
                parts = merge(letters(spelled[k]), self.v.ranks)
                self.packed[word] = struct.pack(f"<{len(parts)}I", *[ids_of[t] for t in parts])
            else:
                self.packed[word] = packed[ends[k] - 4 * len(proposals[k]):ends[k]]

    def decode(self, ids: bytes) -> str:
        """The texts of packed ids, with blanks between them."""
        return " ".join(self.tokens[np.frombuffer(ids, "<u4")].tolist())

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, str]]:
        """Packed ids and decoded text of each text."""
        split = [words_of(text, self.specials) for text in texts]
        if len(self.packed) > REMEMBERED_WORDS:
            self.packed.clear()
            self.remember_specials()
        self.learn(set().union(*split))
        for words in split:
            ids = b"".join([self.packed[w] for w in words])
            yield ids, self.decode(ids)


def encode_column(spark: SparkSession, text: Column, vocabulary_path: str) -> Column:
    """Struct ``token_ids`` (unsigned 32-bit little-endian ids, packed) and
    ``decoded`` (the token texts with blanks between them, which is how a
    vocabulary without a decoder reads back).  Null counts as empty text.
    """
    model = spark.sparkContext.broadcast(load_vocabulary(vocabulary_path))

    @F.pandas_udf("token_ids binary, decoded string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(model.value)
        for batch in batches:
            texts = batch.fillna("").tolist()
            # Results leave in small frames, since they are larger than the texts.
            for start, end in in_chunks(texts, CHARACTERS_AT_ONCE):
                yield pd.DataFrame(list(encoder.encode(texts[start:end])), columns=["token_ids", "decoded"])

    return encode(text)
