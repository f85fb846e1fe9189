"""File sources and sinks: headed CSV, stage tables and stream replays."""

from __future__ import annotations

import os
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lampwatch.functions.times import naive_micros

CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def finished_tables(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a path pattern that Spark wrote to their end, by name."""
    fs, marks = _hadoop_fs(spark, os.path.join(pattern, "_SUCCESS"))
    return sorted(str(found.getPath().getParent()) for found in fs.globStatus(marks) or [])


def move_aside(spark: SparkSession, path: str) -> str | None:
    """Rename an existing folder to ``<path>.<epoch seconds>``; never delete it.

    Returns the new name, or None when nothing was there.
    """
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return None
    stamp = int(time.time())
    target = f"{path.rstrip('/')}.{stamp}"
    while path_exists(spark, target):
        stamp += 1
        target = f"{path.rstrip('/')}.{stamp}"
    _, jtarget = _hadoop_fs(spark, target)
    if not fs.rename(jpath, jtarget):
        raise OSError(f"could not move {path} aside to {target}")
    return target


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a headed CSV folder or file, with a schema or inferred types."""
    reader = spark.read.option("header", True).option("timestampNTZFormat",
                                                       CSV_TIMESTAMP_FORMAT)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def write_csv(df: DataFrame, path: str, backup: bool = True) -> str | None:
    """Write ``df`` as headed CSV without an index column.

    With ``backup`` an earlier folder at ``path`` is moved aside with an
    epoch-seconds suffix first, so no export is ever overwritten.  Returns the
    backup name, if one was made.
    """
    spark = df.sparkSession
    moved = move_aside(spark, path) if backup else None
    out = df
    for field in df.schema.fields:
        if field.dataType.typeName() in ("timestamp", "timestamp_ntz"):
            out = out.withColumn(field.name,
                                 F.substring(F.col(field.name).cast("string"), 1, 19))
    (out.write.mode("errorifexists").option("header", True)
        .option("nullValue", "").option("emptyValue", "\"\"").csv(path))
    return moved


def load_or_build(spark: SparkSession, paths: list[str] | str,
                  build: Callable[[], DataFrame] | None = None) -> DataFrame:
    """Read the first stage table of ``paths`` that was written to its end.

    Otherwise compute it with ``build``, store it as Parquet at the first path
    and return the stored copy, which also cuts the lineage.
    """
    if isinstance(paths, str):
        paths = [paths]
    for path in paths:
        if path_exists(spark, os.path.join(path, "_SUCCESS")):
            return spark.read.parquet(path)
    if build is None:
        raise FileNotFoundError(f"none of {paths} exists and nothing can build it")
    if path_exists(spark, paths[0]):
        move_aside(spark, paths[0])  # what a failed write left
    build().write.mode("errorifexists").parquet(paths[0])
    return spark.read.parquet(paths[0])


def replay_feed(df: DataFrame, time_col: str, out_dir: str, slices: int = 4) -> list[str]:
    """Lay a table out as a time-ordered feed of Parquet folders.

    Rows are cut into ``slices`` consecutive ranges of ``time_col`` (by
    approximate quantiles, computed by Spark).  One pass over the table writes each
    range to its own folder ``part-00000`` ... in time order.  A file stream source
    over the folders then replays the table in arrival order, several micro-batches
    at a time.  Rows without a time have no place in a feed of several slices.
    Returns the folder paths.
    """
    spark, micros = df.sparkSession, naive_micros(time_col)
    probs = [i / slices for i in range(1, slices)]
    cuts = df.select(micros.alias("_t")).approxQuantile("_t", probs, 1e-3) if probs else []
    number = F.lit(0)
    for cut in cuts:
        number = number + (micros > F.lit(int(cut))).cast("int")
    written = os.path.join(out_dir, "slices")
    (df.withColumn("_slice", number).filter("_slice is not null")
     .write.mode("errorifexists").partitionBy("_slice").parquet(written))
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(out_dir).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [os.path.join(out_dir, f"part-{i:05d}") for i in range(slices)]
    for i, folder in enumerate(folders):
        if not fs.exists(path(os.path.join(written, f"_slice={i}"))):
            fs.mkdirs(path(folder))  # no reading falls into this range
        elif not fs.rename(path(os.path.join(written, f"_slice={i}")), path(folder)):
            raise OSError(f"can't move a slice to {folder}")
    return folders
