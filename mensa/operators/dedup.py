"""Keyed de-duplication and keyed merge.

All of them are hash aggregations with a map-side partial step, so a key that
repeats many times is collapsed before the shuffle and never lands whole in
one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(names: Sequence[str] | str) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


# Rows of a table that a task may get, about.  With several operators a stage, each row takes some 1.5 kB of its memory.
ROWS_PER_TASK = 400_000


def spread_by(df: DataFrame, key: str, rows: int, narrow: bool = False) -> DataFrame:
    """Cluster ``df`` by a key that few rows share, in as many partitions as its
    ``rows`` (or an upper bound) need.

    Spark never makes more than ``spark.sql.shuffle.partitions`` by itself, so
    tasks would grow with the table.  Up to that number it may choose fewer, by
    their bytes.  Of ``narrow`` rows a task would then get more than the steps
    after it have memory for, so these keep that number once one task is not enough."""
    wanted = math.ceil(rows / ROWS_PER_TASK)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(wanted, usual), key) if wanted > usual or (narrow and wanted > 1) else df.repartition(key)


def distinct_by(df: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """One row per key for tables whose rows with equal keys are copies
    (re-exports and double loads repeat a row exactly).

    Because such rows are whole copies, a distinct over the projected
    columns removes them: a hash aggregation with map-side combining, where
    keeping "one row per key" with arbitrary other columns would need a
    sort-based aggregation.  Project the columns a job needs first, so only
    they travel through the shuffle.  ``keys`` names the identifying key for
    the reader; it must be among the columns."""
    missing = [k for k in _cols(keys) if k not in df.columns]
    if missing:
        raise ValueError(f"key columns not in frame: {missing}")
    return df.distinct()


def one_per_key(df: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """One row per key where rows with equal keys need not be copies; which
    row is kept is arbitrary."""
    return df.dropDuplicates(_cols(keys))


def latest_by(df: DataFrame, keys: Sequence[str] | str,
              order: Sequence[str | Column] | str | Column) -> DataFrame:
    """Per key the row with the greatest ``order`` (compared as a struct, so
    later fields break ties of earlier ones).  Columns and order are kept."""
    keys = _cols(keys)
    order_cols = [order] if isinstance(order, (str, Column)) else list(order)
    order_struct = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order_cols])
    payload = [c for c in df.columns if c not in keys]
    if not payload:
        return df.select(*keys).distinct()
    picked = (df.groupBy(*keys)
              .agg(F.max_by(F.struct(*payload), order_struct).alias("_row")))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in payload]).select(*df.columns)


def keyed_merge(current: DataFrame | None, batch: DataFrame, keys: Sequence[str] | str,
                order: Sequence[str | Column] | str | Column) -> DataFrame:
    """Upsert ``batch`` into ``current``: per key the row with the greatest
    ``order`` wins, whichever side it came from.  Merging the same rows again,
    or in any split into batches, gives the same table."""
    union = batch if current is None else current.unionByName(batch.select(*current.columns))
    return latest_by(union, keys, order)


def insert_if_absent(current: DataFrame, batch: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """Rows of ``batch`` whose key is not yet in ``current``."""
    return batch.join(current.select(*_cols(keys)).distinct(), _cols(keys), "left_anti")


def replace_children(current: DataFrame, batch: DataFrame, parent_keys: Sequence[str] | str) -> DataFrame:
    """Replace all children of every parent present in ``batch`` (delete then
    re-insert); parents absent from the batch keep their children."""
    parents = batch.select(*_cols(parent_keys)).distinct()
    kept = current.join(parents, _cols(parent_keys), "left_anti")
    return kept.unionByName(batch.select(*current.columns))
