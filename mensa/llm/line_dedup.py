"""Removing lines that the corpus already has, up to one edited character.

A line goes when an earlier line is equal to it or one edit away (a character
changed, added or dropped).  Leave out the edited character, and the two lines
share a core; the edit lies in the front or the back half of it, so the other
half is in both lines.  Every line is therefore entered under its halves,
once as a core itself and once as a core with a character too many, and lines
that share an entry are compared with a banded edit distance.

A half that many different lines share is not expanded into pairs.  Its lines
are entered again, split inside the half where they may differ, until few are
left together or the place of the edit is pinned down.  Lines that agree
everywhere but in one place are one edit apart without a comparison.

All steps are column expressions, aggregations and joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mensa.llm.text import broadcast_if_few, free_name, row_key
from mensa.operators.stage import stage

# Shorter lines only go for being equal to an earlier one: one edit is much of a short line.
SHORTEST = 20
# Lines under one entry are compared in pairs up to this many.
PAIRED = 16


def lines_of(documents: DataFrame) -> DataFrame:
    """One row per line that holds more than blanks, with its numeric ``id``, text and place."""
    # The key is taken before the split: beside it, it would hash the whole text again for every line.
    keyed = documents.where(F.col("text").isNotNull()).select("doc_id", row_key(documents).alias("row"), "text")
    rows = keyed.select("doc_id", "row", F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"))
    return rows.where(F.col("line").rlike(r"\S")).select(
        F.xxhash64("line").alias("id"), F.struct(F.hash("line"), F.length("line")).alias("check"), F.struct("doc_id", "row", "line_no").alias("place"), "line")


def entry(line: Column, size: Column, head: Column, tail: Column) -> Column:
    """Entry of a line under the first ``head`` and last ``tail`` characters of a core of ``size`` characters."""
    start, end = F.substr(line, F.lit(1), head), F.substr(line, F.length(line) - tail + 1, tail)
    return F.struct(F.xxhash64(size, head, tail, start, end).alias("key"), size.alias("size"), head.alias("head"), tail.alias("tail"))


def split_entries(line: Column, size: Column, head: Column, tail: Column) -> list[Column]:
    """Two narrower entries, one of which every pair of lines keeps that is one edit apart."""
    front = F.ceil((size - head - tail) / 2).cast("int")
    return [entry(line, size, head + front, tail), entry(line, size, head, size - head - front + 1)]


def first_entries(line: Column) -> Column:
    none, n = F.lit(0), F.length(line)
    return F.when(n >= SHORTEST, F.array(*split_entries(line, n, none, none), *split_entries(line, n - 1, none, none)))


def near_copies(lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """``id`` of the lines that are one edit away from an earlier line.

    ``firsts`` has the ``id``, first ``place`` and ``entries`` of every distinct line.
    """
    entries = firsts.select("id", F.explode("entries").alias("entry")).select("id", "entry.*")
    pairs, pinned, texts = [], [], None
    while True:
        # Most entries hold one line, and two lines come out of the aggregation as a pair.
        shared = stage(entries.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("a"), F.max("id").alias("b")).where("n > 1"), "shared-entries")
        crowded = shared.where("n > 2").select("key", "n")
        members = stage(entries.join(broadcast_if_few(crowded, crowded.count()), "key"), "crowded-entries")
        few, many = members.where(F.col("n") <= PAIRED), members.where((F.col("n") > PAIRED) & (F.col("head") + F.col("tail") < F.col("size")))
        pairs += [shared.where("n = 2").select("a", "b"), few.select("key", F.col("id").alias("a")).join(few.select("key", F.col("id").alias("b")), "key").where("a < b").select("a", "b")]
        pinned.append(members.where((F.col("n") > PAIRED) & (F.col("head") + F.col("tail") >= F.col("size"))).select("key", "id"))
        if texts is None:
            wanted = reduce(DataFrame.union, [pairs[0].select("a"), pairs[0].select("b"), members.select("id")]).toDF("id").distinct()
            wanted = stage(wanted, "wanted-lines")
            texts = stage(lines.join(broadcast_if_few(wanted, wanted.count()), "id").groupBy("id").agg(F.min("line").alias("line")), "line-texts")
        if many.isEmpty():
            break
        split = F.array(*split_entries(F.col("line"), F.col("size"), F.col("head"), F.col("tail")))
        entries = stage(many.join(texts, "id").select("id", F.explode(split).alias("entry")).select("id", "entry.*").distinct(), "split-entries")
    found = reduce(DataFrame.unionByName, pairs).distinct()
    for side in "ab":
        found = found.join(texts.select(F.col("id").alias(side), F.col("line").alias(f"line_{side}")), side)
    found = found.where(F.levenshtein("line_a", "line_b", 1) >= 0).select("a", "b")
    places = firsts.select("id", "place")
    for side in "ab":
        found = found.join(places.select(F.col("id").alias(side), F.col("place").alias(f"place_{side}")), side)
    later = found.select(F.when(F.col("place_a") > F.col("place_b"), F.col("a")).otherwise(F.col("b")).alias("id"))
    alike = reduce(DataFrame.unionByName, pinned).join(places, "id")
    earliest = alike.groupBy("key").agg(F.min("place").alias("earliest"))
    return later.unionByName(alike.join(earliest, "key").where(F.col("place") > F.col("earliest")).select("id")).distinct()


def dedup_lines(documents: DataFrame) -> DataFrame:
    """The documents with two more columns, ``kept_text`` and ``lines_removed``.

    Earlier means a smaller ``doc_id``, then a smaller line number.  Blank
    lines stay, null texts stay null.  Rows that repeat both id and text count
    as one document and keep the same lines.  ``kept_text`` is null if a text
    had lines and lost all of them.
    """
    lines = lines_of(documents)
    firsts = stage(lines.groupBy("id", "check").agg(F.min("place").alias("place"), F.first(first_entries(F.col("line"))).alias("entries")), "distinct-lines")
    row, own = free_name(documents, "row_key"), free_name(documents, "kept_lines")
    kept = firsts.join(near_copies(lines, firsts), "id", "left_anti").groupBy(F.col("place.row").alias(row)).agg(F.collect_list("place.line_no").alias(own))
    rows = documents.withColumn(row, row_key(documents)).join(kept, row, "left")
    # The lambda gives the split text a name, so that it is split once.
    result = F.transform(F.array(F.split("text", "\n", -1)), lambda all_: F.struct(F.size(all_).alias("n"), left_over(all_, F.col(own)).alias("left")))[0]
    return (rows.withColumn(own, F.when(F.col("text").isNotNull(), result))
            .withColumn("lines_removed", F.coalesce(F.col(own)["n"] - F.size(F.col(own)["left"]), F.lit(0)))
            .withColumn("kept_text", F.when((F.col("lines_removed") == 0) | F.exists(F.col(own)["left"], lambda line: line.rlike(r"\S")), F.array_join(F.col(own)["left"], "\n")))
            .drop(row, own))


def left_over(lines: Column, kept: Column) -> Column:
    """The kept and the blank lines of a text, in order."""
    blank = F.filter(F.transform(lines, lambda line, i: F.when(~line.rlike(r"\S"), i)), lambda i: i.isNotNull())
    numbers = F.array_sort(F.concat(F.coalesce(kept, F.array().cast("array<int>")), blank))
    return F.transform(numbers, lambda i: F.get(lines, i))
