"""Token files: exact round trips, single documents, and odd tables.  All texts are invented for the test."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from mensa.llm import jobs, token_files
from mensa.session import new_output_path

ODD = [(3, "one two three"), (None, "no id"), (0, None), (7, ""), (7, ""), (5, "long " * 40_000), (-4, "Ünï 中文 🙂\x00"), (9, "one two three")]
MANY = [(i, " ".join(random.Random(i).choices(["water", "fire", "earth", "air", "stone", "42"], k=i % 40))) for i in range(3000)]


@pytest.fixture(scope="module")
def encoder():
    return token_files.Encoder.read(jobs.vocabulary_path(), jobs.DOCUMENT_END)


def wanted(rows):
    """Plain version: ids of each document by ascending id, with running totals."""
    library = Tokenizer.from_file(jobs.vocabulary_path())
    out, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        out.append((doc_id, start, len(ids) // 4, zlib.crc32(ids), ids))
        start += len(ids) // 4
    return out


@pytest.mark.parametrize("rows", [ODD, MANY, MANY[:1], []], ids=["odd", "many", "one", "empty"])
def test_reads_back_what_was_written(spark, encoder, rows):
    documents = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, part string")
    folder = new_output_path(spark, "tokens")
    parts = token_files.write_tokens(documents, encoder, folder)
    got = [tuple(r) for r in token_files.read_tokens(spark, folder).collect()]
    assert sorted(((i, n, c, bytes(b)) for i, _, n, c, b in got), key=str) == sorted(((i, n, c, b) for i, _, n, c, b in wanted(rows)), key=str)
    assert sorted((s, i) for i, s, *_ in got) == [(s, i) for i, s, *_ in wanted(rows)]
    assert sum(r.n_documents for r in parts.collect()) == len(rows)


def test_single_documents_and_a_changed_dictionary(spark, encoder):
    documents = spark.createDataFrame(MANY, "doc_id long, text string")
    folder = new_output_path(spark, "tokens")
    parts = token_files.write_tokens(documents, encoder, folder)
    ids = {i: b for i, _, _, _, b in wanted(MANY)}
    got = token_files.fetch_documents(spark, folder, [0, 39, 2999, -1]).collect()
    assert {r.doc_id: bytes(r.token_ids) for r in got} == {i: ids[i] for i in (0, 39, 2999)}
    # Short documents are smaller with the shared dictionary than their ids alone.
    assert sum(r.n_bytes for r in parts.collect()) < sum(map(len, ids.values())) / 2
    part = parts.first()
    with open(f"{folder}/{part.dictionary}.dictionary", "ab") as f:
        f.write(b"more")
    with pytest.raises(ValueError, match="dictionary"):
        token_files.TokenFile(folder, part.file)
