"""Token ids of a corpus in binary files that also serve single documents.

A corpus is one folder.  Spark deals the documents in ascending order into
parts, and every task writes its part as one file:

* one zstandard frame per document, holding its ids as little-endian unsigned
  numbers of 2 or 4 bytes, whichever the vocabulary needs;
* an index (an Arrow stream) with each document's id, where its frame begins
  and how many tokens it has;
* the position of the index and a closing mark, in the last 16 bytes.

Short documents hardly compress alone, so all frames share one dictionary,
trained on the id arrays of a bounded number of documents.  It lies in the same
folder under its hash, which every file repeats at its start: a reader
can't take another one by mistake.

A file counts only once it stands in the ``parts`` table, which Spark commits
as a whole.  A task that runs twice or is lost midway leaves at most a file that
no table names.  Files are read and written through ``pyarrow.fs``, so the folder
may lie on any file system that it opens.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from mensa.llm.bpe import any_of, byte_letters, words_of
from mensa.llm.text import in_chunks

MARK = b"tokens01"
LEVEL = 3
# Documents, tokens of each and bytes that the shared dictionary is made from and may take.
SAMPLE_DOCUMENTS = 2_000
SAMPLE_TOKENS = 2_000
DICTIONARY_BYTES = 64 * 1024
CHARACTERS_AT_ONCE = 1_000_000
# Words that a task remembers before it starts its memory afresh.
REMEMBERED_WORDS = 400_000
# Bytes of text that one file takes, about: few files, and words that repeat are encoded once in each.
PART_BYTES = 64 * 1024 * 1024
# Bytes that a reader fetches together.
READ_BYTES = 4 * 1024 * 1024
INDEX = pa.schema([("doc_id", pa.int64()), ("offset", pa.int64()), ("n_tokens", pa.int64())])
PART = "part int, file string, dictionary string, n_documents long, n_tokens long, n_bytes long"


class Encoder:
    """A ``tokenizers`` file over the words of ``mensa.llm.bpe``, and the id that ends each document.

    The library's model encodes each distinct word once, and its ids are
    remembered: texts repeat most words, and the library would take each one
    apart again.  Workers build the tokenizer from the file's text.
    """

    def __init__(self, spec: str, end: int):
        self.spec, self.end = spec, end
        self.packed: dict[str, bytes] = {}

    def __reduce__(self):
        return Encoder, (self.spec, self.end)

    @staticmethod
    def read(path: str, end: int) -> Encoder:
        with open(path, encoding="utf-8") as f:
            return Encoder(f.read(), end)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self.spec)

    @cached_property
    def width(self) -> int:
        return 2 if max(self.tokenizer.get_vocab_size(with_added_tokens=True) - 1, self.end) < 2 ** 16 else 4

    @cached_property
    def specials(self) -> dict[str, int]:
        return {token.content: i for i, token in self.tokenizer.get_added_tokens_decoder().items()}

    def pack(self, ids: list[int]) -> bytes:
        return np.array(ids, f"<u{self.width}").tobytes()

    def learn(self, words: set[str]) -> None:
        """Encode words that are not yet remembered."""
        if len(self.packed) > REMEMBERED_WORDS:
            self.packed.clear()
        if not self.packed:
            self.packed = {"\n" + text: self.pack([i]) for text, i in self.specials.items()}
        new = [word for word in words if word not in self.packed]
        tokenize, letters = self.tokenizer.model.tokenize, byte_letters()
        found = [tokenize(word if word.isascii() and word.isprintable() else "".join([letters[b] for b in word.encode("utf-8", "surrogatepass")]))
                 for word in new]
        packed = self.pack([token.id for tokens in found for token in tokens])
        ends = (self.width * np.cumsum([0, *map(len, found)])).tolist()
        self.packed.update(zip(new, [packed[a:b] for a, b in zip(ends, ends[1:])]))

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The serialized ids of each text with the end id behind them; null counts as empty."""
        texts, specials, last = [text or "" for text in texts], any_of(self.specials), self.pack([self.end])
        for start, end in in_chunks(texts, CHARACTERS_AT_ONCE):
            split = [words_of(text, specials) for text in texts[start:end]]
            self.learn(set().union(*split))
            for words in split:
                yield b"".join([*map(self.packed.__getitem__, words), last])


def train_dictionary(samples: list[bytes]) -> bytes:
    """A shared dictionary for ``samples``.  Too few of them for training are taken as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def learn_dictionary(documents: DataFrame, n: int, encoder: Encoder) -> bytes:
    """A dictionary from at most ``SAMPLE_DOCUMENTS`` of ``n`` documents, chosen by hash, and the start of each."""
    chance = min(1.0, 2 * SAMPLE_DOCUMENTS / max(1, n))
    chosen = documents.select(F.xxhash64("doc_id").alias("place"), F.substring("text", 1, 8 * SAMPLE_TOKENS).alias("text"))
    chosen = chosen.where(F.pmod("place", F.lit(2 ** 20)) < chance * 2 ** 20).orderBy("place", "text").limit(SAMPLE_DOCUMENTS)
    return train_dictionary([ids[:SAMPLE_TOKENS * encoder.width] for ids in encoder.encode([r.text for r in chosen.collect()])])


def place(folder: str, name: str = "") -> tuple[FileSystem, str]:
    filesystem, path = FileSystem.from_uri(folder)
    return filesystem, f"{path.rstrip('/')}/{name}" if name else path


def as_dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def write_part(folder: str, name: str, dictionary: bytes, width: int, documents: Iterator[tuple[int | None, bytes]]) -> tuple[int, int, int]:
    """Write one file and return how many documents, tokens and bytes it has."""
    # Frames carry neither checksum nor dictionary number; the file's start names the dictionary for all.
    press = zstandard.ZstdCompressor(level=LEVEL, dict_data=as_dictionary(dictionary), write_dict_id=False)
    ids, offsets, lengths = [], [], []
    filesystem, path = place(folder, name)
    with filesystem.open_output_stream(path) as out:
        at = out.write(MARK + struct.pack("<I", width) + hashlib.sha256(dictionary).digest())
        for doc_id, serialized in documents:
            ids.append(doc_id)
            offsets.append(at)
            lengths.append(len(serialized) // width)
            at += out.write(press.compress(serialized))
        index = pa.record_batch([pa.array(ids, pa.int64()), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())], schema=INDEX)
        with pa.ipc.new_stream(out, INDEX) as table:
            table.write_batch(index)
        out.write(struct.pack("<q", at) + MARK)
    return len(ids), sum(lengths), at


class TokenFile:
    """One written part, opened for reading."""

    def __init__(self, folder: str, name: str):
        filesystem, path = place(folder, name)
        self.file = filesystem.open_input_file(path)
        start = self.file.read_at(44, 0)
        size = self.file.size()
        self.end, mark = struct.unpack("<q8s", self.file.read_at(16, size - 16))
        if start[:8] != MARK or mark != MARK:
            raise ValueError(f"not a token file: {name}")
        self.width, = struct.unpack("<I", start[8:12])
        self.dictionary_hash = start[12:].hex()
        filesystem, path = place(folder, f"{self.dictionary_hash}.dictionary")
        with filesystem.open_input_stream(path) as f:
            dictionary = f.read()
        if hashlib.sha256(dictionary).hexdigest() != self.dictionary_hash:
            raise ValueError(f"the dictionary of {name} has changed")
        self.unpack = zstandard.ZstdDecompressor(dict_data=as_dictionary(dictionary)).decompress
        self.index = pa.ipc.open_stream(self.file.read_at(size - 16 - self.end, self.end)).read_all()
        self.offsets = np.append(self.index["offset"].to_numpy(), self.end)

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_) -> None:
        self.file.close()

    def ids(self, frame: bytes) -> np.ndarray:
        return np.frombuffer(self.unpack(frame), f"<u{self.width}").astype("<u4")

    def document(self, row: int) -> np.ndarray:
        """The ids of the document in one row of the index; reads nothing but its frame."""
        start, end = self.offsets[row:row + 2].tolist()
        return self.ids(self.file.read_at(end - start, start))

    def find(self, doc_id: int) -> list[int]:
        """Rows of the index that have an id."""
        return np.flatnonzero(self.index["doc_id"].to_pandas() == doc_id).tolist()

    def documents(self) -> Iterator[np.ndarray]:
        """The ids of all documents in order, read in stretches of about ``READ_BYTES``."""
        row, last = 0, len(self.offsets) - 1
        while row < last:
            until = max(row + 1, int(np.searchsorted(self.offsets, self.offsets[row] + READ_BYTES, "right")) - 1)
            start = int(self.offsets[row])
            data = memoryview(self.file.read_at(int(self.offsets[until]) - start, start))
            for k in range(row, until):
                yield self.ids(data[self.offsets[k] - start:self.offsets[k + 1] - start])
            row = until


def write_tokens(documents: DataFrame, encoder: Encoder, folder: str) -> DataFrame:
    """Encode ``documents`` (``doc_id``, ``text``) into the new folder ``folder`` and return its table of parts.

    Documents stand in ascending order of their id, null first; rows that
    repeat are written each.  An empty table gives no parts.
    """
    spark = documents.sparkSession
    n, size = documents.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    dictionary = learn_dictionary(documents, n, encoder)
    name = hashlib.sha256(dictionary).hexdigest()
    filesystem, path = place(folder)
    filesystem.create_dir(path)
    with filesystem.open_output_stream(f"{path}/{name}.dictionary") as f:
        f.write(dictionary)
    shared = spark.sparkContext.broadcast((encoder, dictionary))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, shared_dictionary = shared.value
        first = next((b for b in batches if len(b)), None)
        if first is None:
            return
        part, file = int(first["part"].iloc[0]), f"{uuid.uuid4().hex}.tokens"

        def serialized() -> Iterator[tuple[int | None, bytes]]:
            for batch in chain([first], batches):
                ids = [None if pd.isna(i) else int(i) for i in batch["doc_id"]]
                yield from zip(ids, model.encode(batch["text"].tolist()))

        counts = write_part(folder, file, shared_dictionary, model.width, serialized())
        yield pd.DataFrame([(part, file, name, *counts)], columns=["part", "file", "dictionary", "n_documents", "n_tokens", "n_bytes"])

    # Equal ids are told apart by their texts, so that no part has to take them all.
    order = [F.col("doc_id"), F.xxhash64("text")]
    sorted_rows = documents.select("doc_id", "text").repartitionByRange(1 + size // PART_BYTES, *order).sortWithinPartitions(*order)
    parts = sorted_rows.select("doc_id", "text", F.spark_partition_id().alias("part")).mapInPandas(write, PART)
    parts.write.mode("error").parquet(f"{folder}/parts")
    return spark.read.parquet(f"{folder}/parts")


def read_tokens(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """One row per document of a written folder: ``doc_id``, ``start`` (tokens of all documents before
    it), ``n_tokens``, ``ids_crc32`` and, if wanted, ``token_ids``, packed as unsigned 32-bit numbers."""
    parts = spark.read.parquet(f"{folder}/parts").select("part", "file", "n_tokens")
    # One row per file, so this window is small whatever the corpus holds.
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = parts.select("file", F.coalesce(before, F.lit(0)).alias("start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (part for batch in batches for part in batch.itertuples()):
            with TokenFile(folder, part.file) as tokens:
                yield from read_part(tokens, part.start, with_ids)

    columns = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return placed.repartition(max(1, parts.count()), "file").mapInPandas(read, columns + ", token_ids binary" * with_ids)


def read_part(tokens: TokenFile, start: int, with_ids: bool) -> Iterator[pd.DataFrame]:
    """The documents of one file, in frames of about ``READ_BYTES``; ``start`` is the number of tokens before it."""
    doc_ids = tokens.index["doc_id"].to_pandas(integer_object_nulls=True).astype("Int64")
    names = ["start", "n_tokens", "ids_crc32", "token_ids"][:3 + with_ids]
    rows, size, done = [], 0, 0

    def frame() -> pd.DataFrame:
        found = pd.DataFrame(rows, columns=names)
        found.insert(0, "doc_id", doc_ids[done:done + len(rows)].array)
        return found

    for ids in tokens.documents():
        packed = ids.tobytes()
        rows.append((start, len(ids), zlib.crc32(packed), packed)[:len(names)])
        start, size = start + len(ids), size + len(packed)
        if size > READ_BYTES:
            yield frame()
            rows, size, done = [], 0, done + len(rows)
    if rows:
        yield frame()


def fetch_documents(spark: SparkSession, folder: str, doc_ids: Sequence[int]) -> DataFrame:
    """The packed ids of some documents; every file is asked, but only their frames are read."""
    wanted = sorted(set(doc_ids))

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file in batch["file"]:
                with TokenFile(folder, file) as tokens:
                    yield pd.DataFrame([(i, tokens.document(row).tobytes()) for i in wanted for row in tokens.find(i)],
                                       columns=["doc_id", "token_ids"])

    return spark.read.parquet(f"{folder}/parts").select("file").mapInPandas(fetch, "doc_id long, token_ids binary")
