"""Ordered scans per key that stay distributed when one key is huge.

A running total over a key ordered by time is usually written as a window
partitioned by the key, which sends every row of the key to one task.  Here
each key's rows are cut into a hierarchy of blocks (for example calendar
days, each cut into minutes):

1. the running total inside a leaf block is a window over (key, blocks);
2. leaf block totals are an aggregation with a map-side partial step, and
   each coarser level sums the level below;
3. a block's offset is the sum of the totals of the earlier blocks under the
   same parent, one small window per level (a key's days, a day's minutes);
4. running total = the offsets of all levels + running total inside the leaf.

The same levels serve order-dependent folds that can be written as
composing affine maps ``v -> a*v + b``: maps are composed inside a leaf
block, then the results are composed in block order one level at a time.  A
task holds at most one leaf block of one key, or the block summaries under
one parent, so even a key with a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mensa.operators.stage import stage


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, "left").drop(*[f"_r_{k}" for k in keys])


def block_names(levels: int) -> list[str]:
    """Names of the block columns ``running_sum`` adds, coarsest first."""
    return [f"_b{i}" for i in range(levels)]


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                blocks: Column | Sequence[Column], out: str = "running", copies_of: str | None = None,
                stage_rows: bool = True) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the key's rows up to and including
    this one in ``order`` (a total order within the key), plus the block
    columns (``block_names``), ``_block_rank`` (position inside the leaf
    block) and ``_rows_before`` (rows of the key in earlier leaf blocks).
    ``blocks`` are coarsest first and each must refine the one before and
    follow ``order``.  Keys compare nulls as equal.

    ``copies_of`` names an id whose repeated rows are exact copies: they fall
    in the same leaf partition, so they are dropped there without a shuffle
    of their own.  With ``stage_rows`` the windowed rows are written once and
    read back, so the block totals and the final join do not recompute the
    scan."""
    keys = list(keys)
    levels = [blocks] if isinstance(blocks, Column) else list(blocks)
    names = block_names(len(levels))
    leaf = [*keys, *names]
    rows = df.withColumns(dict(zip(names, levels))).repartition(*leaf)
    if copies_of:
        first_copy = Window.partitionBy(*leaf, copies_of).orderBy(copies_of)
        rows = rows.withColumn("_copy", F.row_number().over(first_copy)).where(F.col("_copy") == 1).drop("_copy")
    in_block = Window.partitionBy(*leaf).orderBy(*order)
    rows = rows.withColumn("_within", F.sum(value).over(in_block.rowsBetween(Window.unboundedPreceding, 0))) \
               .withColumn("_block_rank", F.row_number().over(in_block))
    if stage_rows:
        rows = stage(rows, "scan_rows")
    per_level = [rows.groupBy(*leaf).agg(F.sum(value).alias("_t"), F.count(F.lit(1)).alias("_n"))]
    for i in range(len(names) - 1, 0, -1):
        per_level.insert(0, per_level[0].groupBy(*keys, *names[:i]).agg(F.sum("_t").alias("_t"),
                                                                         F.sum("_n").alias("_n")))
    offsets = None
    for i, level in enumerate(per_level):
        parent = [*keys, *names[:i]]
        before = Window.partitionBy(*parent).orderBy(names[i]).rowsBetween(Window.unboundedPreceding, -1)
        here = level.select(*parent, names[i], F.coalesce(F.sum("_t").over(before), F.lit(0)).alias(f"_o{i}"),
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(f"_r{i}"))
        offsets = here if offsets is None else join_null_safe(here, offsets, parent)
    offset = sum((F.col(f"_o{i}") for i in range(1, len(names))), F.col("_o0"))
    before_rows = sum((F.col(f"_r{i}") for i in range(1, len(names))), F.col("_r0"))
    offsets = offsets.select(*leaf, offset.alias("_offset"), before_rows.alias("_rows_before"))
    joined = join_null_safe(rows, offsets, leaf)
    return joined.withColumn(out, F.col("_offset") + F.col("_within")).drop("_within", "_offset")


_IDENTITY = "named_struct('a', CAST(1.0 AS DOUBLE), 'b', CAST(0.0 AS DOUBLE), 'n', false, 't', false)"


def affine_map(a: Column, b: Column, null_flag: Column, touches: Column) -> Column:
    """One row's map ``v -> a*v + b`` as a struct.  Rows whose ``touches`` is
    false are the identity; ``null_flag`` marks a result that is unknown (its
    value is kept as 0 so later maps still compose)."""
    return F.struct(a.cast("double").alias("a"), b.cast("double").alias("b"),
                    F.coalesce(null_flag, F.lit(False)).alias("n"), F.coalesce(touches, F.lit(False)).alias("t"))


def compose_array(maps: Column) -> Column:
    """The composition of an array of maps, the first one applied first."""

    def then(acc: Column, x: Column) -> Column:
        composed = F.struct((x["a"] * acc["a"]).alias("a"), (x["a"] * acc["b"] + x["b"]).alias("b"),
                            x["n"].alias("n"), F.lit(True).alias("t"))
        return F.when(x["t"], composed).otherwise(acc)

    return F.aggregate(maps, F.expr(_IDENTITY), then)


def compose_in_order(maps: Column, order: Column) -> Column:
    """Aggregate: the composition, in ``order``, of a group's maps.  Identity
    maps are left out before collecting; they change nothing."""
    items = F.array_sort(F.collect_list(F.when(maps["t"], F.struct(order.alias("o"), maps.alias("m")))))
    return compose_array(F.transform(items, lambda e: e["m"]))


def carry_forward(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str], block: Column) -> DataFrame:
    """Replace each of ``values`` by the last one that isn't null among the key's rows up to and including this one.

    ``order`` tells a key's rows apart; ``block`` must follow it.  What a block
    begins with is found from one row per block, and enters it as an extra row
    before all others.  So the rows are dealt once, by key and block, and a busy
    key spreads over as many tasks as it has blocks.  Keys compare nulls as equal."""
    keys = list(keys)
    rows = df.withColumn("_block", block)
    place = F.struct(*order)
    lasts = rows.groupBy(*keys, "_block").agg(*[F.max_by(v, F.when(F.col(v).isNotNull(), place)).alias(v) for v in values])
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    seeds = lasts.withColumns({v: F.last(v, ignorenulls=True).over(before) for v in values}).withColumn("_seed", F.lit(1))
    both = rows.withColumn("_seed", F.lit(0)).unionByName(seeds, allowMissingColumns=True)
    here = Window.partitionBy(*keys, "_block").orderBy(F.col("_seed").desc(), *order).rowsBetween(Window.unboundedPreceding, 0)
    carried = both.withColumns({v: F.last(v, ignorenulls=True).over(here) for v in values})
    return carried.where("_seed = 0").drop("_seed", "_block")
