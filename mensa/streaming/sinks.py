"""Streaming sources and idempotent micro-batch sinks.

Micro-batches are written with ``foreachBatch``.  A batch that is replayed
after a failure (same epoch id) must leave the table as one clean run would.

``UpsertSink`` keeps one row per key: it reads only the partitions the batch
touches, merges the batch in (greatest order wins), stages the result and
overwrites exactly those partitions.  Merging is idempotent, so a replay or a
crash between stages converges to the same table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from mensa.operators.dedup import keyed_merge
from mensa.operators.stage import read_partitions, touched_partitions
from mensa.session import checkpoint_dir, exists, new_output_path, remove_own_folder


def stream_path(spark: SparkSession, path: str) -> str:
    """Path for the file stream source: folders as they are, a single file
    as a one-file glob (the source needs a folder or a pattern)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return path
    parent, name = path.rsplit("/", 1)
    return f"{parent}/{{{name}}}"


def read_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table read as a stream, files in order, with the table's schema."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def new_checkpoint(spark: SparkSession, name: str) -> str:
    """A fresh checkpoint location for one run of a stream."""
    return f"{checkpoint_dir(spark).rstrip('/')}/stream-{name}-{uuid.uuid4().hex}"


def _overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


class UpsertSink:
    """Keep one row per key in a partitioned table, the greatest ``order`` winning.

    ``partition`` must give every version of a key the same value (for
    example a hash bucket of the key, or an event date that never changes).
    """

    def __init__(self, path: str, keys: Sequence[str], order: Sequence[str], partition: Column):
        self.path = path
        self.keys = list(keys)
        self.order = list(order)
        self.partition = partition

    def merge(self, batch: DataFrame, epoch_id: int) -> DataFrame:
        """The merged rows of every partition the batch touches."""
        spark = batch.sparkSession
        rows = batch.withColumn("_part", self.partition)
        if not exists(spark, self.path):
            return keyed_merge(None, rows, self.keys, self.order)
        current = read_partitions(spark, self.path, rows.schema, touched_partitions(rows))
        return keyed_merge(current.select(*rows.columns), rows, self.keys, self.order)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        staged_path = new_output_path(spark, "upsert_stage")
        self.merge(batch, epoch_id).write.mode("error").parquet(staged_path)
        staged = spark.read.parquet(staged_path)
        self.before_commit(staged, epoch_id)
        _overwrite_partitions(staged, self.path, "_part")
        remove_own_folder(spark, staged_path)

    def before_commit(self, merged: DataFrame, epoch_id: int) -> None:
        """Called with the merged rows before they replace the partitions they come from."""

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path).drop("_part")


class ChangeSink(UpsertSink):
    """An ``UpsertSink`` that also keeps sums over the newest rows, by their changes.

    A changed row takes its old version's share off the sums and adds its new
    one, so a batch never reads the rows that it leaves alone.  Shares are
    summed by ``groups`` into a log with one part per batch; reading adds the
    parts up.  Each row remembers which batch changed it last and what it was
    before, so a batch that is replayed, whether its rows had been stored
    or not, writes the same part of the log again.
    """

    def __init__(self, path: str, log_path: str, keys: Sequence[str], order: Sequence[str], partition: Column,
                 groups: dict[str, Column], measures: dict[str, Column]):
        super().__init__(path, keys, order, partition)
        self.log_path, self.groups, self.measures = log_path, groups, measures

    def merge(self, batch: DataFrame, epoch_id: int) -> DataFrame:
        spark = batch.sparkSession
        version = F.struct(*batch.columns)
        new = batch.select(self.partition.alias("_part"), *self.keys, version.alias("_row"), F.lit(False).alias("_stored"))
        rows = new
        if exists(spark, self.path):
            kept = new.select("_part").schema
            schema = StructType([*batch.schema, *kept, StructField("_batch", LongType()), StructField("_before", batch.schema)])
            stored = read_partitions(spark, self.path, schema, touched_partitions(new))
            before = F.when(F.col("_batch") == epoch_id, F.col("_before")).otherwise(version)
            rows = new.unionByName(stored.select("_part", *self.keys, before.alias("_row"), F.lit(True).alias("_stored")).where("_row is not null"))
        place = F.struct(*[F.col("_row")[c] for c in self.order])
        merged = rows.groupBy("_part", *self.keys).agg(F.max_by("_row", place).alias("_new"), F.max_by("_row", F.when(F.col("_stored"), place)).alias("_before"))
        changed = ~F.col("_new").eqNullSafe(F.col("_before"))
        return merged.select("_new.*", "_part", F.when(changed, epoch_id).cast("long").alias("_batch"), F.when(changed, F.col("_before")).alias("_before"))

    def before_commit(self, merged: DataFrame, epoch_id: int) -> None:
        now = [c for c in merged.columns if not c.startswith("_")]
        changed = merged.where(F.col("_batch") == epoch_id)
        shares = changed.select(F.lit(1).alias("_sign"), *now).unionByName(
            changed.where("_before is not null").select(F.lit(-1).alias("_sign"), "_before.*"))
        sums = shares.groupBy(*[c.alias(name) for name, c in self.groups.items()]).agg(
            *[F.sum(F.col("_sign") * c).alias(name) for name, c in self.measures.items()])
        _overwrite_partitions(sums.withColumn("_logged", F.lit(epoch_id).cast("long")), self.log_path, "_logged")

    def read_sums(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.log_path).groupBy(*self.groups).agg(*[F.sum(m).alias(m) for m in self.measures])


def run_to_end(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from the checkpoint)."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
