"""Shared pieces of the streaming jobs.

Every job reads a file feed with a fixed schema, runs ``foreachBatch`` with a
checkpoint, and writes each micro-batch's rows to ``<table>/_batch=<id>``.  A
replayed batch (after a failure or restart) overwrites its own folder, so the
writes are idempotent; the checkpoint makes sure no batch is skipped.  Tables
that hold changing per-key results keep one version per batch, and readers
take the latest version of each key.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lampwatch.sources.files import path_exists, replay_feed

BATCH = "_batch"


def stage_feed(df: DataFrame, time_col: str, feed_dir: str, slices: int) -> list[str]:
    """Write ``df`` as time-ordered slices; returns the slice folders in order."""
    return replay_feed(df, time_col, feed_dir, slices)


def stream_of(spark: SparkSession, feed_glob: str, schema: T.StructType,
              files_per_batch: int | None = None) -> DataFrame:
    """A file stream over the feed with a fixed schema.

    A micro-batch takes all files that have come since the last one, or at most
    ``files_per_batch``.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(feed_glob)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_to_end(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
               mode: str = "append") -> None:
    """Process everything available now, batch by batch, then stop.

    Keyed state lies in RocksDB, beyond the memory of the executors, unless the
    session names another store.
    """
    conf = stream.sparkSession.conf
    own = conf.get(STATE_STORE, None)
    if mode == "update" and "HDFSBacked" in (own or "HDFSBacked"):
        conf.set(STATE_STORE, ROCKS_DB)
    try:
        query = (stream.writeStream.foreachBatch(handler).outputMode(mode)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        conf.set(STATE_STORE, own) if own else conf.unset(STATE_STORE)
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows; a replay of the batch overwrites them."""
    df.write.mode("overwrite").parquet(os.path.join(table, f"{BATCH}={batch_id}"))


def read_table(spark: SparkSession, table: str, schema: T.StructType,
               before: int | None = None) -> DataFrame:
    """All batches of a table (optionally only those before ``before``)."""
    full = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    if not path_exists(spark, table):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).parquet(table)
    return df.filter(F.col(BATCH) < before) if before is not None else df


def latest_versions(df: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the latest batch for every key."""
    last = df.groupBy(*keys).agg(F.max(BATCH).alias("_last"))
    return (df.join(last, keys).filter(F.col(BATCH) == F.col("_last")).drop("_last"))


def rows_for(df: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Rows of ``df`` whose ``on`` values occur in ``keys`` (a semi join)."""
    return df.join(keys.select(*on).distinct(), on, "left_semi")


def top_by(df: DataFrame, n: int, key: str, order: str, descending: bool = True,
           out: str = "_rank") -> DataFrame:
    o = F.col(order).desc() if descending else F.col(order).asc()
    return (df.withColumn(out, F.row_number().over(Window.partitionBy(key).orderBy(o)))
            .filter(F.col(out) <= n))
