"""Language identification with character language models.

Each language gets an interpolated Kneser-Ney model over runs of four
characters.  Spark counts the runs over all labelled texts, what follows each
context, and the shorter runs, and writes them to the shared folder.  Tasks read
them from there into sorted arrays of hashes.  A text gets the language whose
model codes it in the fewest bits per character.

A prediction is rejected when even the best model needs far more bits than for
the middle one of the texts labelled with that language, which is what unknown
languages and noise look like.  Noise among the labelled texts hardly moves the
middle.  Texts without a letter have no language (``und``) and are rejected too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mensa.llm.text import free_name, in_chunks
from mensa.operators.stage import stage
from mensa.session import new_output_path

ORDER = 4
BITS = 16                      # a character takes 16 bits of a key; rarer ones share the last value
DISCOUNT = 0.75
UNKNOWN = "und"
# Bits per character that a text may take, as a multiple of the median of its language.
MOST_BITS = 1.75
CHARACTERS_AT_ONCE = 250_000


@lru_cache(maxsize=1)
def symbol_table() -> np.ndarray:
    """Value of every character in a key: letters stand for themselves, all else is 0."""
    table = np.zeros(0x110000, np.uint16)
    for code in range(0x110000):
        if chr(code).isalpha():
            table[code] = min(code, 0xFFFF)
    return table


def symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key of the run of characters that ends at each position of each text,
    the index of the text it belongs to, and letters per text.

    Texts are lower-cased, anything between letters counts as one blank, and
    every text begins after blanks.
    """
    joined = "\0".join(texts).lower()
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    values = symbol_table()[codes].astype(np.uint64)
    owner = np.cumsum(codes == 0)
    if len(texts) and owner[-1:].sum() != len(texts) - 1:   # a text holds the separator itself
        return symbols([t.replace("\0", " ") for t in texts])
    letters = np.bincount(owner[values > 0], minlength=len(texts))
    keep = np.ones(len(values), bool)
    keep[1:] = (values[1:] > 0) | (values[:-1] > 0)
    values, owner = values[keep], owner[keep]
    keys = values.copy()
    for back in range(1, ORDER):
        keys[back:] |= values[:-back] << np.uint64(BITS * back)
    return keys, owner, letters


def count_runs(documents: DataFrame) -> DataFrame:
    """``lang``, ``run`` (key as a signed number) and ``n`` over all labelled texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                texts = rows["text"].tolist()
                for start, end in in_chunks(texts, CHARACTERS_AT_ONCE):
                    runs, n = np.unique(symbols(texts[start:end])[0], return_counts=True)
                    yield pd.DataFrame({"lang": lang, "run": runs.view(np.int64), "n": n})

    labelled = documents.where("lang is not null and text is not null").select("lang", "text")
    return (labelled.mapInPandas(count, "lang string, run bigint, n bigint")
            .groupBy("lang", "run").agg(F.sum("n").alias("n")))


def count_orders(runs: DataFrame) -> DataFrame:
    """The counted runs of full length with all shorter ones, told apart by ``order``.

    A shorter run weighs as many different characters as it has been seen after.
    """
    orders = [runs.withColumn("order", F.lit(ORDER))]
    for order in range(ORDER - 1, 0, -1):
        end = F.col("run").bitwiseAND(F.lit((1 << BITS * order) - 1))
        runs = runs.groupBy("lang", end.alias("run")).agg(F.count("*").alias("n"))
        orders.append(runs.withColumn("order", F.lit(order)))
    return reduce(DataFrame.unionByName, orders)


def count_contexts(runs: DataFrame) -> DataFrame:
    """What follows each context: the ``n`` of its runs together and how many ``followers`` differ."""
    context = F.shiftrightunsigned("run", BITS)
    return runs.groupBy("lang", "order", context.alias("run")).agg(F.sum("n").alias("n"), F.count("*").alias("followers"))


class HashArray:
    """Row numbers of distinct keys, held as a sorted array of hashes.

    A small index over the leading bits says where in the array to look.
    """

    SPREAD = np.uint64(0x9E3779B97F4A7C15)   # odd, so different keys have different hashes

    def __init__(self, keys: np.ndarray):
        hashes = keys * self.SPREAD
        self.rows = np.argsort(hashes).astype(np.int32)
        self.hashes = np.append(hashes[self.rows], np.uint64(0))
        bits = max(1, int(len(keys)).bit_length() + 1)
        self.shift = np.uint64(64 - bits)
        self.first = np.searchsorted(hashes[self.rows] >> self.shift, np.arange(2 ** bits + 1, dtype=np.uint64)).astype(np.int32)
        self.most = int(np.diff(self.first).max(initial=0))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row of each key, -1 where it is absent."""
        hashes = keys * self.SPREAD
        at = self.first[hashes >> self.shift]
        found = np.where(self.hashes[at] == hashes, at, -1)
        missing = np.flatnonzero(found < 0)
        for step in range(1, self.most):
            if not len(missing):
                break
            near = np.minimum(at[missing] + step, len(self.hashes) - 1)
            hit = self.hashes[near] == hashes[missing]
            found[missing[hit]] = near[hit]
            missing = missing[~hit]
        rows = np.append(self.rows, np.int32(-1))
        found[found == len(self.rows)] = -1
        return rows[found]


class KneserNey:
    """Interpolated Kneser-Ney probabilities of one language, from its runs and contexts of each order."""

    def __init__(self, runs: list[pd.DataFrame], contexts: list[pd.DataFrame]):
        self.levels = []
        for own, before in zip(runs, contexts):
            keys, total = own["run"].to_numpy().view(np.uint64), before["n"].to_numpy()
            places = HashArray(before["run"].to_numpy().view(np.uint64))
            seen = np.maximum(own["n"].to_numpy() - DISCOUNT, 0) / total[places.find(keys >> np.uint64(BITS))]
            self.levels.append((HashArray(keys), seen, places, DISCOUNT * before["followers"].to_numpy() / total))
        self.floor = 1 / 2 ** BITS

    def probability(self, keys: np.ndarray) -> np.ndarray:
        p = np.full(len(keys), self.floor)
        for order, (runs, seen, contexts, rest) in enumerate(self.levels, 1):
            part = keys & np.uint64((1 << BITS * order) - 1)
            at, context = runs.find(part), contexts.find(part >> np.uint64(BITS))
            p = np.where(context < 0, p, np.where(at < 0, 0, seen[at]) + rest[context] * p)
        return p


@dataclass
class LanguageModels:
    """The models of all languages, with the bits of every counted run laid out for scoring."""

    languages: list[str]
    models: list[KneserNey]
    runs: HashArray
    bits: np.ndarray

    def score(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character of each text under each language, and letters per text."""
        keys, owner, letters = symbols(texts)
        at = self.runs.find(keys)
        bits = self.bits[at]
        unseen = np.flatnonzero(at < 0)
        for k, model in enumerate(self.models):
            bits[unseen, k] = -np.log2(model.probability(keys[unseen]))
        size = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
        total = np.stack([np.bincount(owner, weights=bits[:, k], minlength=len(texts)) for k in range(bits.shape[1])], 1)
        return total / size[:, None], letters


@dataclass(frozen=True)
class ModelTables:
    """Where the shared folder has the runs and contexts of all languages, and the bits of every run of full length."""

    runs: str
    contexts: str
    bits: str


def read_columns(path: str) -> pa.Table:
    filesystem, place = FileSystem.from_uri(path)
    return pq.read_table(place, filesystem=filesystem)


def read_models(runs: str, contexts: str) -> dict[str, KneserNey]:
    """The model of each language, by name.  Tasks drop them when they end, since their processes live on."""
    levels = []
    for path in (runs, contexts):
        table = read_columns(path)
        table = table.set_column(table.schema.get_field_index("lang"), "lang", table["lang"].dictionary_encode())
        levels.append(dict(list(table.to_pandas().groupby(["lang", "order"], observed=True))))
    orders = range(1, ORDER + 1)
    return {lang: KneserNey(*[[of[lang, order] for order in orders] for of in levels]) for lang in sorted({lang for lang, _ in levels[0]})}


def load(tables: ModelTables) -> LanguageModels:
    models = read_models(tables.runs, tables.contexts)
    known = read_columns(tables.bits)
    bits = np.concatenate([np.zeros(0, np.float32), *[part.flatten().to_numpy() for part in known["bits"].chunks]])
    return LanguageModels(list(models), list(models.values()), HashArray(known["run"].to_numpy().view(np.uint64)), bits.reshape(-1, max(1, len(models))))


def fit(documents: DataFrame) -> ModelTables:
    """Learn from the rows of ``documents`` that have a text and a ``lang``."""

    def written(table: DataFrame, name: str) -> str:
        path = new_output_path(table.sparkSession, name)
        table.write.mode("error").parquet(path)
        return path

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        models = read_models(runs, contexts).values()
        for batch in batches:
            keys = batch["run"].to_numpy().view(np.uint64)
            bits = np.stack([-np.log2(m.probability(keys)) for m in models], 1)
            yield pd.DataFrame({"run": batch["run"], "bits": list(bits.astype(np.float32))})

    counted = stage(count_runs(documents), "language-runs")
    orders = count_orders(counted)
    runs = written(orders, "language-orders")
    contexts = written(count_contexts(documents.sparkSession.read.schema(orders.schema).parquet(runs)), "language-contexts")
    bits = written(counted.select("run").distinct().mapInPandas(code, "run bigint, bits array<float>"), "language-bits")
    return ModelTables(runs, contexts, bits)


def identify_column(tables: ModelTables, text: Column) -> Column:
    """Struct ``lang``, ``score`` (how far the models prefer it, 0 to 1) and
    ``bits`` per character.  Null and texts without a letter are ``und`` with score 0."""

    @F.pandas_udf("lang string, score double, bits double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = load(tables)
        names = np.array([*m.languages, UNKNOWN], object)
        for batch in batches:
            texts, parts = batch.fillna("").tolist(), []
            for start, end in in_chunks(texts, CHARACTERS_AT_ONCE):
                some = texts[start:end]
                if not m.languages:
                    parts.append(pd.DataFrame({"lang": UNKNOWN, "score": 0.0, "bits": np.nan}, index=range(len(some))))
                    continue
                bits, letters = m.score(some)
                best = bits.argmin(1)
                least = bits.min(1)
                # Posterior of the best language if every character were worth one bit of evidence a text.
                share = 1 / np.exp2((least[:, None] - bits) * np.minimum(letters, 50)[:, None]).sum(1)
                known = letters > 0
                parts.append(pd.DataFrame({"lang": names[np.where(known, best, -1)], "score": np.where(known, share, 0.0),
                                           "bits": np.where(known, least, np.nan)}))
            yield pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({"lang": [], "score": [], "bits": []})

    return identify(text)


def bit_limits(tables: ModelTables, labelled: DataFrame) -> dict[str, float]:
    """Most bits per character that a text of each language may take, from the texts learnt from."""
    bits = labelled.where("lang is not null and text is not null").select("lang", identify_column(tables, F.col("text"))["bits"].alias("bits"))
    medians = bits.groupBy("lang").agg(F.percentile_approx("bits", 0.5, 10_000).alias("bits")).where("bits is not null")
    return {r.lang: MOST_BITS * r.bits for r in medians.collect()}


def rejected(lang: Column, bits: Column, limits: dict[str, float]) -> Column:
    """Whether a prediction is no better than noise; so is one without a limit."""
    allowed = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])[lang] if limits else F.lit(None)
    return F.coalesce(bits > allowed, F.lit(True))


def identify_languages(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score``, ``bits`` and ``rejected`` for every document.

    ``labelled`` holds the rows to learn from (``doc_id``, ``text``, ``lang``).
    Rows that repeat are scored each; an empty table gives an empty result.
    """
    tables = fit(labelled)
    found = documents.select("doc_id", identify_column(tables, F.col("text")).alias("found"))
    scored = stage(found.select("doc_id", F.col("found.lang").alias("lang_pred"), "found.score", "found.bits"), "language-scores")
    return scored.withColumn("rejected", rejected(F.col("lang_pred"), F.col("bits"), bit_limits(tables, labelled)))


def keep_identified(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """The documents whose language is identified, with the columns they came with.

    Null texts and those without a letter have no language and go; rows that repeat are judged each.
    """
    name, tables = free_name(documents, "found"), fit(labelled)
    scored = documents.withColumn(name, identify_column(tables, F.col("text")))
    return scored.where(~rejected(F.col(f"{name}.lang"), F.col(f"{name}.bits"), bit_limits(tables, labelled))).drop(name)
