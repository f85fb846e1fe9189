"""Per-device ordered series that stay parallel when one device is huge.

A plain ``Window.partitionBy("device_id").orderBy("seq")`` sends each device to
one task, so a device holding a third of all rows would be sorted by a single
core.  These helpers give the same row-based frames without that limit:

1. ``with_positions`` numbers each device's rows 1, 2, ... in ``seq`` order.
   Rows are grouped by (device, seq bucket); the per-bucket counts form a
   small table whose running sums give each bucket's offset, and a window over
   (device, bucket) ranks rows inside it.  A bucket holds at most
   ``bucket_width`` rows because ``seq`` never repeats within a device.
2. ``chunked`` cuts each series into chunks of ``chunk_rows`` positions and
   copies the few rows a frame needs across the cut (``behind`` rows from the
   previous chunk, ``ahead`` rows from the next), so windows partitioned by
   (device, chunk) give exactly the per-device answer.
3. ``prefix_over_chunks`` carries a running aggregate (such as the last
   lamp-off position) from all earlier chunks into each chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 16
DEFAULT_CHUNK_ROWS = 1 << 17


def with_positions(df: DataFrame, key: str = "device_id", order: str = "seq",
                   bucket_width: int = DEFAULT_BUCKET_WIDTH, pos: str = "pos") -> DataFrame:
    """Add ``pos``: the 1-based position of each row within its key in ``order``."""
    bucket = F.floor(F.col(order) / F.lit(bucket_width)).cast("long")
    tagged = df.withColumn("_bucket", bucket)
    counts = tagged.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(key, "_bucket",
                            F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(key, "_bucket").orderBy(order)
    return (tagged.join(offsets, [key, "_bucket"])
            .withColumn(pos, (F.col("_before") + F.row_number().over(inside)).cast("long"))
            .drop("_bucket", "_before"))


def chunked(df: DataFrame, behind: int, ahead: int, key: str = "device_id",
            pos: str = "pos", chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Assign chunks and add halo copies.

    Adds ``chunk`` and ``own`` (False on halo copies).  Every chunk also holds
    the ``behind`` rows before it and the ``ahead`` rows after it, so frames of
    up to that many rows computed per (key, chunk) are exact on own rows.
    """
    if behind > chunk_rows or ahead > chunk_rows:
        raise ValueError("halo wider than a chunk")
    p0 = F.col(pos) - 1
    chunk = F.floor(p0 / F.lit(chunk_rows)).cast("long")
    offset = F.pmod(p0, F.lit(chunk_rows))
    copies = F.array(
        F.struct(chunk.alias("chunk"), F.lit(True).alias("own")),
        F.when(offset >= chunk_rows - behind,
               F.struct((chunk + 1).alias("chunk"), F.lit(False).alias("own"))),
        F.when((offset < ahead) & (chunk > 0),
               F.struct((chunk - 1).alias("chunk"), F.lit(False).alias("own"))),
    )
    return (df.withColumn("_copy", F.explode(F.filter(copies, lambda c: c.isNotNull())))
            .withColumn("chunk", F.col("_copy.chunk")).withColumn("own", F.col("_copy.own"))
            .drop("_copy"))


def series_window(key: str = "device_id", pos: str = "pos") -> Window:
    """The row-ordered window of a chunked series."""
    return Window.partitionBy(key, "chunk").orderBy(pos)


def prefix_over_chunks(df: DataFrame, value: Column, agg: str, alias: str,
                       key: str = "device_id") -> DataFrame:
    """(key, chunk, alias): ``agg`` of ``value`` over own rows of all earlier chunks.

    Computed on one row per chunk, so it is cheap whatever the series length.
    """
    fn = {"max": F.max, "min": F.min, "sum": F.sum}[agg]
    per_chunk = (df.filter(F.col("own")).groupBy(key, "chunk")
                 .agg(fn(value).alias("_v")))
    earlier = Window.partitionBy(key).orderBy("chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    return per_chunk.select(key, "chunk", fn("_v").over(earlier).alias(alias))
