"""Similarity join of documents by the word shingles they share.

A document is the set of its runs of five words, held as 64-bit hashes, and
two documents link if their sets have a Jaccard similarity of at least 0.8.
The join is exact.  It works in three steps:

1. Candidates.  Linked sets share one of their first shingles in any common
   order, "first" being a fifth of the set and one.  Shingles that many
   documents have come last in the order, so few documents meet in one.
2. Buckets.  A small bitmap of each set bounds how much two sets can share and
   rules out nearly all candidates that don't link.  What is left connects the
   documents into buckets.
3. Search.  Within a bucket, every document asks an inverted index for those
   that share enough shingles (T-occurrence search).  Short lists are merged
   and counted; long lists are only probed for the documents that can still
   reach the number, as in the DivideSkip algorithm.

Documents with equal sets count as one until the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mensa.llm.components import connected_components
from mensa.llm.text import broadcast_if_few, free_name, row_key
from mensa.operators.stage import only_last_stays, stage
from mensa.session import free_shuffles

SHINGLE_WORDS = 5
# Two sets of n and m shingles link if they share k with PART * k >= WHOLE * (n + m): similarity 0.8.
PART, WHOLE = 9, 4
# The order of shingles is learnt from one document in SAMPLE.  It decides how
# many candidates there are, never which documents link.
SAMPLE, COMMON_IN_SAMPLE, MOST_COMMON = 4, 3, 500_000
# Documents that meet in one shingle are paired up to this many; more share a bucket.
PAIRED = 16
# Bytes of sets that one search task indexes; larger buckets are searched block against block.
BLOCK_BYTES = 16 << 20
# Documents are filtered by a list of up to so many keys without moving their texts.
LISTED_KEYS = 2_000_000
REMEMBERED_WORDS = 400_000
LONG_LISTS = 0.01              # how readily lists count as long

# Capital letters become small; blanks part words.
WORD_BYTES = bytes(c + 32 if 0x41 <= c <= 0x5A else 0x20 if 0x09 <= c <= 0x0D else c for c in range(256))
SPREAD = np.uint64(0x9E3779B97F4A7C15)


class Shingler:
    """Turns texts into sorted arrays of shingle hashes and remembers the hashes of words."""

    def __init__(self) -> None:
        self.words: dict[bytes, int] = {}

    def shingles(self, text: str | None) -> np.ndarray:
        words = [w for w in (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split(b" ") if w]
        if not words:
            return np.zeros(0, np.uint64)
        known = self.words
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        for w in set(words).difference(known):
            known[w] = int.from_bytes(blake2b(w, digest_size=8).digest(), "little")
        hashes = np.array([known[w] for w in words], np.uint64)
        width = min(SHINGLE_WORDS, len(hashes))
        n = len(hashes) - width + 1
        runs = hashes[:n].copy()
        for k in range(1, width):
            runs = (runs ^ (runs >> np.uint64(29))) * SPREAD + hashes[k:n + k]
        return np.unique((runs ^ (runs >> np.uint64(32))) * SPREAD)


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """Bits at the low ends of the hashes; at least twice as many bits as shingles."""
    size = 1 << max(6, int(2 * len(shingles) - 1).bit_length())
    bits = np.zeros(size, bool)
    bits[(shingles & np.uint64(size - 1)).astype(np.int64)] = True
    return np.packbits(bits)


def may_link(bits_a: bytes, n: int, bits_b: bytes, m: int) -> bool:
    """Whether two sets can link: each bit that only one has is a shingle that the other lacks."""
    a, b = np.frombuffer(bits_a, np.uint8), np.frombuffer(bits_b, np.uint8)
    while len(a) > len(b):
        a = a[:len(a) // 2] | a[len(a) // 2:]
    while len(b) > len(a):
        b = b[:len(b) // 2] | b[len(b) // 2:]
    shared = min(n - int(np.bitwise_count(a & ~b).sum()), m - int(np.bitwise_count(b & ~a).sum()))
    return PART * shared >= WHOLE * (n + m)


def first_shingles(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The shingles of which two linked sets share one: the first in an order that has the ``common`` ones last."""
    n = len(shingles)
    least = -(-n * WHOLE // (PART - WHOLE))     # shared with any linked set
    if len(common):
        last = common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] == shingles
        shingles = np.concatenate([shingles[~last], shingles[last]])
    return shingles[:n - least + 1]


def linked(sets: list[np.ndarray], old: int = 0) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Pairs that connect the linked sets, found by T-occurrence search, and the number of links of each set.

    All links count, but pairs whose ends are connected already are left out.
    If ``old`` is given, the first so many sets are known to each other, and so
    are the others; only links between the two sides count.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    tokens = np.concatenate([sets[i] for i in order])
    holder = np.repeat(np.arange(len(order)), sizes)
    by_token = np.argsort(tokens, kind="stable")
    holder, (distinct, begins) = holder[by_token], np.unique(tokens[by_token], return_index=True)
    ends = np.append(begins[1:], len(tokens))
    parent = list(range(len(order)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    found, degree = [], np.zeros(len(order), np.int64)
    for x, i in enumerate(order):
        # Sets of the same size or larger share at least so many.
        need = -(-2 * WHOLE * int(sizes[x]) // PART)
        at = np.searchsorted(distinct, sets[i])
        lengths = ends[at] - begins[at]
        at = at[np.argsort(lengths, kind="stable")]
        long = min(need - 1, int(need / (LONG_LISTS * math.log(max(2, lengths.max())) + 1)))
        short, probed = at[:len(at) - long], at[len(at) - long:]
        merged = np.concatenate([holder[begins[t]:ends[t]] for t in short])
        others, shared = np.unique(merged[merged > x], return_counts=True)
        for k, t in enumerate(probed):
            enough = shared + (long - k) >= need
            others, shared = others[enough], shared[enough]
            if not len(others):
                break
            own = holder[begins[t]:ends[t]]
            shared = shared + (own[np.minimum(np.searchsorted(own, others), len(own) - 1)] == others)
        others = others[PART * shared >= WHOLE * (sizes[x] + sizes[others])]
        if old:
            others = others[(order[others] < old) != (i < old)]
        degree[i] += len(others)
        degree[order[others]] += 1
        for y in others.tolist():
            if root(x) != root(y):
                parent[root(y)] = root(x)
                found.append((int(i), int(order[y])))
    return found, degree


def common_shingles(documents: DataFrame) -> np.ndarray:
    """Shingles that many documents of a sample have; at most ``MOST_COMMON``."""

    def shingles(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler()
        for batch in batches:
            sets = [shingler.shingles(t) for t in batch["text"]]
            tokens, n = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_counts=True)
            yield pd.DataFrame({"token": tokens.view(np.int64), "n": n})

    sample = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE)) == 0).select("text")
    counts = sample.mapInPandas(shingles, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    common = counts.where(F.col("n") >= COMMON_IN_SAMPLE).orderBy(F.desc("n"), "token").limit(MOST_COMMON).select("token").toPandas()
    return np.sort(common["token"].to_numpy(np.int64).view(np.uint64))


def describe(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``row`` of every document with its number of shingles ``n``
    and the hash ``node`` of its set.  The first document of each set in a task
    also carries the ``first`` shingles and the ``bits``."""
    common = documents.sparkSession.sparkContext.broadcast(common_shingles(documents))

    def sets(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler, met = Shingler(), set()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                shingles = shingler.shingles(text)
                node = node_of(shingles)
                new = len(shingles) > 0 and node not in met
                met.add(node)
                rows.append((len(shingles), node, first_shingles(shingles, common.value).view(np.int64) if new else None, bitmap(shingles).tobytes() if new else None))
            yield pd.concat([batch[["doc_id", "row"]].reset_index(drop=True), pd.DataFrame(rows, columns=["n", "node", "first", "bits"])], axis=1)

    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", row_key(documents).alias("row"), "text")
    return stage(rows.mapInPandas(sets, f"doc_id {kind}, row long, n long, node long, first array<long>, bits binary"), "shingle-sets")


def node_of(shingles: np.ndarray) -> int:
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def candidates(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs of nodes that share one of their first shingles: those to check, and
    those that tie the nodes of a crowded shingle together."""
    entries = nodes.select(F.explode("first").alias("token"), "node")
    free_shuffles(nodes.sparkSession)
    shared = stage(entries.repartition("token").groupBy("token").agg(F.count("*").alias("met"), F.min("node").alias("a"), F.max("node").alias("b")).where("met > 1"), "shared-shingles")
    free_shuffles(nodes.sparkSession)
    crowded = shared.where("met > 2").select("token", "met", F.col("a").alias("hub"))
    members = stage(entries.join(broadcast_if_few(crowded, crowded.count()), "token"), "crowded-shingles")
    free_shuffles(nodes.sparkSession)
    few = members.where(F.col("met") <= PAIRED)
    pairs = few.select("token", F.col("node").alias("a")).join(few.select("token", F.col("node").alias("b")), "token").where("a < b").select("a", "b")
    ties = members.where((F.col("met") > PAIRED) & (F.col("node") != F.col("hub"))).select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    return shared.where("met = 2").select("a", "b").union(pairs).distinct(), ties


def buckets(nodes: DataFrame) -> DataFrame:
    """``node`` and ``component`` of the nodes that may link with another one."""

    @F.pandas_udf("boolean")
    def may(a: pd.Series, n: pd.Series, b: pd.Series, m: pd.Series) -> pd.Series:
        return pd.Series([may_link(*pair) for pair in zip(a, n, b, m)], dtype=bool)

    pairs, ties = candidates(nodes)
    for side in "ab":
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("bits").alias(f"bits_{side}"), F.col("n").alias(f"n_{side}")), side)
    close = F.col("n_a") * (PART - WHOLE) >= F.col("n_b") * WHOLE, F.col("n_b") * (PART - WHOLE) >= F.col("n_a") * WHOLE
    pairs = pairs.where(close[0] & close[1]).where(may("bits_a", "n_a", "bits_b", "n_b"))
    return connected_components(pairs.select("a", "b").union(ties))


def search(documents: DataFrame, nodes: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect the similar nodes, and rows with ``a`` = ``b`` that carry numbers of links ``n_links`` to add up."""
    placed = stage(buckets(nodes).join(nodes.select("node", "row", "n"), "node"), "buckets")
    sizes = placed.groupBy("component").agg(F.ceil(F.sum("n") * 8 / BLOCK_BYTES).cast("int").alias("blocks"))
    placed = placed.join(sizes, "component").select("row", "node", "component", "blocks", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"))

    def sets(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler()
        for batch in batches:
            yield batch.drop(columns="text").assign(shingles=[shingler.shingles(t).tobytes() for t in batch["text"]])

    count = placed.count()
    texts = documents.withColumn("row", row_key(documents)).select("row", "text")
    texts = texts.join(broadcast_if_few(placed.select("row"), count, LISTED_KEYS), "row", "left_semi").join(broadcast_if_few(placed, count), "row")
    members = texts.mapInPandas(sets, "row long, node long, component long, blocks int, block int, shingles binary")
    # Every two blocks of a bucket meet in one task.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    members = members.dropDuplicates(["node"]).withColumn("other", other).select(
        "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "shingles")

    def links(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["component", "low", "high"]):
            old = int((rows["block"] == rows["low"]).sum()) if rows["low"].iat[0] != rows["high"].iat[0] else 0
            ids = rows["node"].to_numpy()
            found, degree = linked([np.frombuffer(s, np.uint64) for s in rows["shingles"]], old)
            yield pd.DataFrame([(ids[i], ids[j], 0) for i, j in found] + [(ids[i], ids[i], degree[i]) for i in np.flatnonzero(degree)], columns=["a", "b", "n_links"])

    keys = ["component", "low", "high"]
    return members.repartition(*keys).sortWithinPartitions(*keys, "block", "node").mapInPandas(links, "a long, b long, n_links long")


def whole_groups(batches: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of sorted rows, also where a group goes over several batches."""
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        for _, rows in batch.groupby(keys, sort=False):
            if waiting and (waiting[-1][keys].iloc[-1] != rows[keys].iloc[0]).any():
                yield pd.concat(waiting)
                waiting = []
            waiting.append(rows)
    if waiting:
        yield pd.concat(waiting)


def group_similar(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``row``, ``n_shingles``, ``component_id`` and ``n_links`` of every document.

    ``component_id`` is the smallest ``doc_id`` that links lead to, and
    ``n_links`` the number of different other sets that link with its own.  Texts
    without words, and null ones, link with nothing.  Repeated rows are one
    document with the same result each.
    """
    with only_last_stays(documents.sparkSession):
        described = describe(documents)
        nodes = stage(described.where(F.col("first").isNotNull()).dropDuplicates(["node"]), "distinct-sets")
        links = stage(search(documents, nodes), "similar-sets")
        degrees = links.where("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("n_links"))
        joined = connected_components(links.select("a", "b")).join(degrees, "node")
        own = described.select("doc_id", "row", F.col("n").alias("n_shingles"), "node").join(joined, "node", "left")
        own = own.withColumn("component", F.coalesce("component", "node")).withColumn("n_links", F.coalesce("n_links", F.lit(0)))
        own = stage(own, "similar-documents")
    first = own.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("first_id"))
    return own.join(first, "component", "left").select("doc_id", "row", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("first_id")).otherwise(F.col("doc_id")).alias("component_id"), "n_links")


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """One document of each group of similar ones, the one with the smallest id, with the columns it came with."""
    name = free_name(documents, "row_key")
    with only_last_stays(documents.sparkSession):
        groups = group_similar(documents)
        copies = stage(groups.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("row").alias(name)).distinct(), "near-copies")
    return documents.withColumn(name, row_key(documents)).join(broadcast_if_few(copies, copies.count(), LISTED_KEYS), name, "left_anti").drop(name)
