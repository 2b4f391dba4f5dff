"""Periodic runs against brute force.  All texts are invented for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from mensa.llm import runs


def plain_runs(words):
    """Every run by walking along each period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            end = i
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - i + period >= max(6, 4 * period):
                found.setdefault((i, end - i + period), period)
            i = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def invented(seed):
    rng = random.Random(seed)
    words = rng.choices("abcdefgh"[:rng.choice([1, 2, 3, 5, 8])], k=rng.choice([0, 3, 10, 40, 150]))
    if rng.random() < 0.6 and words:
        at = rng.randrange(len(words))
        words[at:at] = words[:rng.randint(1, 12)] * rng.randint(1, 12)
    return words


@pytest.mark.parametrize("seed", range(10))
def test_runs_equal_brute_force(seed):
    texts = [invented(1000 * seed + i) for i in range(200)]
    assert [[tuple(r) for r in found.tolist()] for found in runs.find_runs(texts)] == [plain_runs(text) for text in texts]


def test_texts_are_cut_to_one_period_of_each_run(spark):
    texts = [None, "", " \n", "no run at all", "a " * 6, "x b c b c b c b c y", "a  b\ta\nb a b a b a b", "n " * 100_000]
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    found = rows.select("doc_id", runs.runs_column(F.col("text")).alias("f")).select("doc_id", "f.*", runs.strongest(F.col("f.runs")).alias("top"))
    got = {r.doc_id: r for r in found.collect()}
    assert [got[i].collapsed for i in range(8)] == ["", "", "", "no run at all", "a", "x b c y", "a b", "n"]
    assert tuple(got[5].top) == (1, 8, 2) and got[3].top is None and got[7].top.length == 100_000


def test_the_strongest_run_repeats_most_often(spark):
    # 9/2 is more than 13/3, equal strengths go by start, then by period.
    cases = [([(0, 13, 3), (20, 9, 2)], (20, 9, 2)), ([(9, 12, 3), (4, 8, 2)], (4, 8, 2)), ([(4, 12, 3), (4, 8, 2)], (4, 8, 2)), ([], None)]
    rows = spark.createDataFrame([(i, r) for i, (r, _) in enumerate(cases)], "i int, runs array<struct<start:long,length:long,period:long>>")
    got = dict(rows.select("i", runs.strongest(F.col("runs"))).collect())
    assert [got[i] and tuple(got[i]) for i in range(4)] == [want for _, want in cases]
