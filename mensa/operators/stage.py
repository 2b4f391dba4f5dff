"""Materialising intermediate results.

Iterative jobs write each intermediate result as a table in the shared
output folder and read it back: one job per step, lineage cut, and a lost
executor costs only the step that was running.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mensa.session import free_shuffles, new_output_path, remove_own_folder

# Tables written within the innermost ``only_last_stays``.
_WRITTEN: ContextVar[list[str] | None] = ContextVar("written", default=None)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table under the output folder and read it back."""
    spark = df.sparkSession
    path = new_output_path(spark, name)
    df.write.mode("error").parquet(path)
    if (written := _WRITTEN.get()) is not None:
        written.append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def only_last_stays(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``stage`` writes within, except the last one, and let Spark free the shuffles behind them.

    So nothing that is used later may read the others."""
    outer, written = _WRITTEN.get(), []
    token = _WRITTEN.set(written)
    try:
        yield
    finally:
        _WRITTEN.reset(token)
    for path in written[:-1]:
        remove_own_folder(spark, path)
    if outer is not None:
        outer.extend(written[-1:])
    free_shuffles(spark)


def touched_partitions(rows: DataFrame) -> list:
    """The partitions that a micro-batch holds rows of; a batch spans few of them."""
    return [r["_part"] for r in rows.select("_part").distinct().collect()]


def read_partitions(spark: SparkSession, path: str, schema: StructType, partitions: list) -> DataFrame:
    """Only the named partitions of a table, so that the scan lists no others."""
    return spark.read.schema(schema).parquet(path).where(F.col("_part").isin(partitions))
