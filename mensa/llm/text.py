"""Small helpers that the text operators share.

Documents are a DataFrame with at least ``doc_id`` and ``text``; operators read
only the columns they name, so further columns never matter and may have any
name.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Python workers get the rows of long texts in batches of about this size, so that their memory stays bounded.
BATCH_BYTES = 16 * 1024 * 1024

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"


def in_chunks(texts: Sequence[str], most: int) -> Iterator[tuple[int, int]]:
    """Start and end of stretches of ``texts`` with about ``most`` characters each; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the corpus; Python workers of the session get its rows in batches of bounded size."""
    if int(spark.conf.get(BATCH_BYTES_CONF, str(2 ** 31 - 1)).rstrip("bB")) > BATCH_BYTES:
        spark.conf.set(BATCH_BYTES_CONF, str(BATCH_BYTES))
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold_remainder(doc_id: Column, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % F.lit(folds)


def row_key(df: DataFrame) -> Column:
    """A key for one document row, made of its id and its text.

    Rows that repeat both share a key and so get the same results; rows that
    share only the id stay apart.
    """
    return F.xxhash64(df["doc_id"], df["text"])


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def broadcast_if_few(df: DataFrame, rows: int, most: int = 200_000) -> DataFrame:
    """Mark a side of a join for broadcast if its counted ``rows`` are few;
    otherwise leave the join to a shuffle.  Meant for rows of a few numbers."""
    return F.broadcast(df) if rows <= most else df
