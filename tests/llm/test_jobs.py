"""Corpus jobs against plain versions of their columns.  All texts are invented for the test."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from mensa.llm import decontamination, fingerprints, jobs

PASSAGE = "the quick brown fox jumps over the lazy dog and then runs away from it at once"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def write(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_benchmark_hits_name_every_item(spark, tmp_path):
    items = [(0, PASSAGE), (10, PASSAGE.upper()), (2, "only three words"), (3, None), (None, "")]
    texts = [(0, f"A text: {PASSAGE}!"), (1, "only THREE words"), (2, None), (3, "nothing here"), (3, "nothing here"), (4, "long " * 400 + PASSAGE)]
    folder = write(spark, tmp_path, documents=(texts, "doc_id long, text string"), benchmark=(items, "item_id long, text string"))
    words = {i: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower()) for i, t in items}
    want = []
    for doc_id, text in texts:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        hit, found = set(), set()
        for item, w in words.items():
            n = min(13, len(w))
            for window in ([w[i:i + n] for i in range(len(w) - n + 1)] if n else []):
                for at in range(len(own) - n + 1):
                    if own[at:at + n] == window:
                        hit |= set(range(at, at + n))
                        found.add(str(item))
        want.append((doc_id, len(own), len(hit), len(found), sha(",".join(sorted(found))), bool(hit) and 20 * len(hit) >= len(own)))
    got = jobs.benchmark_hits(spark, folder).drop("spans").collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert want[0][3] == 2 and want[0][4] == sha("0,10")


def test_passages_are_cut_out(spark):
    items = spark.createDataFrame([(0, PASSAGE), (1, "Only three words")], "item_id long, text string")
    filler = "own words of the text " * 100
    texts = [None, "", "nothing here", f"Before: {PASSAGE.upper()}! After ünï.", "only THREE, words", f"{filler}({PASSAGE}) and only three words.", "only three"]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    got = decontamination.remove_passages(rows, items).orderBy("doc_id").collect()
    assert [r.text for r in got] == [None, "", "nothing here", "Before: ! After ünï.", "", f"{filler}() and only three words.", "only three"]
    assert {r.found for r in got} == {"x"} and decontamination.remove_passages(rows.limit(0), items).count() == 0


def test_words_before_a_find_raise_its_score(spark, tmp_path):
    # The address is made up for the test.
    texts = [(1, "write to jo@example.org"), (2, "my mail: jo@example.org"), (3, None)]
    got = {r.doc_id: r for r in jobs.personal_data_spans(spark, write(spark, tmp_path, documents=(texts, "doc_id long, text string"))).collect()}
    assert got[2].scores[0] > got[1].scores[0] and got[3].scores == [] and got[3].base_sha256 == sha("")
    assert got[1].n_email == 1 and got[1].spans == "email:9:23" and got[1].base_sha256 == sha("email:9:23")


def test_fingerprints_of_edited_documents(spark, tmp_path):
    texts = [(0, "one line\nand another\nand a third one"), (3, "漢字" * 200), (5, None), (9, "one line\nand another\nand a third one"), (9, "x")]
    folder = write(spark, tmp_path, documents=(texts, "doc_id long, text string"))
    rows = jobs.document_fingerprints(spark, folder).collect()
    whole = [t or "" for _, t in texts]
    # Rows that share an id follow each other by text.
    edited = [sha(a[:len(a) - len(a) // 2] + b[:len(a) // 2]) for a, b in zip(whole, whole[1:] + whole[:1])]
    got = {(r.doc_id, r.n_chars): r for r in rows}
    assert [got[i, len(t or "")].edited_sha256 for i, t in texts] == edited
    assert got[0, 36].fingerprint == got[9, 36].fingerprint != got[3, 400].fingerprint
    assert got[0, 36].edited_paragraphs == [1] and got[5, 0].edited_paragraphs == [] and got[5, 0].near_edited == 1


def test_a_change_in_a_text_without_blanks_leaves_it_alike(spark):
    text = "".join(chr(0x4E00 + i) for i in range(400))
    near = fingerprints.likeness(*[fingerprints.fingerprint(F.lit(t)) for t in (text, text[:-1] + "!")])
    assert spark.range(1).select(near.alias("near")).first().near == 0.95
