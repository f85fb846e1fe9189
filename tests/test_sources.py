"""CSV export with backup, CSV read-back and stage-table reuse."""

import os
import tempfile

from pyspark.sql import functions as F

from lampwatch.sources import files


def _frame(spark):
    rows = [(1, 1, "2026-03-02 10:00:00", 0.1, 220.0, "Malam"),
            (1, 2, "2026-03-02 10:00:05", None, 0.0, "Malam"),
            (2, 1, "2026-03-02 10:00:09", 1 / 3, 220.0, "Senja")]
    return (spark.createDataFrame(rows, "device_id long, seq long, ts string, light_intensity double, "
                                        "voltage double, class string")
            .withColumn("timestamp", F.to_timestamp_ntz("ts")).drop("ts")
            .select("device_id", "seq", "timestamp", "light_intensity", "voltage", "class"))


def test_csv_round_trip_and_backup(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "export")
    df = _frame(spark)
    assert files.write_csv(df, out) is None
    moved = files.write_csv(df, out)
    assert moved is not None and moved.startswith(out + ".") and os.path.isdir(moved)
    schema = ("device_id bigint, seq bigint, timestamp string, light_intensity double, "
              "voltage double, class string")
    back = {(r.device_id, r.seq): r for r in files.read_csv(spark, out, schema).collect()}
    assert back[(1, 1)].timestamp == "2026-03-02 10:00:00"
    assert back[(1, 2)].light_intensity is None
    assert back[(2, 1)].light_intensity == 1 / 3
    assert len(back) == 3


def test_load_or_build_reuses_the_stored_table(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="stage-"), "stage")
    calls = []

    def build():
        calls.append(1)
        return _frame(spark)

    first = files.load_or_build(spark, path, build)
    second = files.load_or_build(spark, [path], build)
    assert calls == [1]
    assert first.count() == second.count() == 3


def test_a_feed_is_written_in_one_pass_in_order_of_time(spark):
    start = F.to_timestamp_ntz(F.lit("2026-03-02 10:00:00"))
    rows = spark.range(100).select("id", (start + F.make_dt_interval(secs=F.col("id"))).alias("at"))
    jobs = {}
    for slices in (2, 10):
        out = tempfile.mkdtemp(prefix="feed-")
        spark.sparkContext.setJobGroup(out, "write a feed")
        folders = files.replay_feed(rows, "at", out, slices)
        jobs[slices] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(out))
        parts = [sorted(r.id for r in spark.read.schema(rows.schema).parquet(f).collect()) for f in folders]
        assert len(parts) == slices and sum(parts, []) == list(range(100))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[2] == jobs[10] > 0


def test_an_empty_table_is_a_feed_without_rows(spark):
    rows = _frame(spark).filter("false")
    folders = files.replay_feed(rows, "timestamp", tempfile.mkdtemp(prefix="feed-"), 3)
    assert [spark.read.schema(rows.schema).parquet(f).count() for f in folders] == [0, 0, 0]
