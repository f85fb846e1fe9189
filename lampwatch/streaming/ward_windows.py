"""Live view of the city: light and lamps per ward in windows of a quarter of an hour.

Each micro-batch stores its readings, then counts again only the windows of the
devices it touched, from the stored readings of that span of time.  A window
can therefore change however late a reading comes.  Wards are joined when the
view is read, so a device that moves needs no new count.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lampwatch.functions import rules as R
from lampwatch.operators.analytics import ward_key
from lampwatch.sources import tables
from lampwatch.streaming import common as C
from lampwatch.streaming import jobs as J

WINDOW_LENGTH = "15 minutes"
PLACE = ["device_id", "window_start"]

# Readings by window; ``counted`` is false where a reading has left the window.
READINGS = ("device_id long, seq long, window_start timestamp_ntz, light_intensity double, "
            "voltage double, counted boolean, day date")
WINDOWS = "device_id long, window_start timestamp_ntz, n long, known long, total double, lamp_on long"


def windows_batch(messages: DataFrame, batch_id: int, store: str) -> None:
    """Store the readings of a batch of messages and count their windows again.

    An earlier delivery of a known message replaces its reading, which may then
    leave its window for another one.  Readings are stored by day, and only the
    days of the windows in question are read.
    """
    spark = messages.sparkSession
    table = os.path.join(store, "readings")
    schema = StructType.fromDDL(READINGS)
    now = J.read_messages(messages).select(
        *J.KEYS, F.window("timestamp", WINDOW_LENGTH)["start"].alias("window_start"),
        "light_intensity", "voltage", F.lit(True).alias("counted"))
    revised = messages.filter("revised")
    if revised.isEmpty():
        rows = now
    else:
        known = C.rows_for(C.read_table(spark, table, schema, before=batch_id), revised, J.KEYS)
        left = (C.latest_versions(known, [*J.KEYS, "window_start"]).filter("counted").drop(C.BATCH)
                .join(now, [*J.KEYS, "window_start"], "left_anti").withColumn("counted", F.lit(False)))
        rows = now.unionByName(left.select(*now.columns))
    (rows.withColumn("day", F.to_date("window_start")).repartition("day").write.mode("overwrite")
     .partitionBy("day").parquet(os.path.join(table, f"{C.BATCH}={batch_id}")))

    touched = C.read_table(spark, table, schema).filter(F.col(C.BATCH) == batch_id).select(*PLACE).distinct()
    days = [r[0] for r in touched.select(F.to_date("window_start")).distinct().collect()]
    span = C.read_table(spark, table, schema, before=batch_id + 1).filter(F.col("day").isin(days))
    intensity = R.missing_nan("light_intensity")
    counts = (C.latest_versions(C.rows_for(span, touched, PLACE), [*J.KEYS, "window_start"])
              .groupBy(*PLACE)
              .agg(F.count_if("counted").alias("n"),
                   F.count(F.when(F.col("counted"), intensity)).alias("known"),
                   F.sum(F.when(F.col("counted"), intensity)).alias("total"),
                   F.count_if(F.col("counted") & R.lamp_on("voltage")).alias("lamp_on")))
    C.write_batch(counts, os.path.join(store, "windows"), batch_id)


def run_windows(spark: SparkSession, feed: str, store: str) -> None:
    """The live view's job over a payload feed folder."""
    J.run_messages(spark, feed, store, lambda m, i: windows_batch(m, i, store))


def ward_windows(spark: SparkSession, store: str, devices: DataFrame) -> DataFrame:
    """The view as it stands: one row per ward and window with readings."""
    stored = C.read_table(spark, os.path.join(store, "windows"),
                          StructType.fromDDL(WINDOWS))
    current = C.latest_versions(stored, PLACE).filter("n > 0")
    wards = devices.select("device_id", ward_key("ward").alias("ward_key"))
    return (current.join(wards, "device_id", "left")
            .groupBy(F.coalesce("ward_key", F.lit("unknown")).alias("ward_key"), "window_start")
            .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("devices"),
                 F.try_divide(F.sum("total"), F.sum("known")).alias("mean_intensity"),
                 (100 * F.sum("lamp_on") / F.sum("n")).alias("pct_on")))


def ward_live_windows_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The live view after the whole payload feed has arrived."""
    work = J.replay(spark, tables.payloads(spark, folder), "ingest_ts", "ward-windows",
                    lambda feed, store: run_windows(spark, feed, store))
    return ward_windows(spark, work, tables.devices(spark, folder))
