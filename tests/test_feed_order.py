"""The streams give the batch result however their feed is ordered and cut."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lampwatch.operators import features, ingest
from lampwatch.sources import tables
from lampwatch.streaming import jobs, ward_windows

NOON = dt.datetime(2026, 3, 2, 12)


def _replay(spark, parts, work, run):
    """Add one part at a time to the feed and restart the job after each."""
    for i, part in enumerate(parts):
        part.write.parquet(os.path.join(work, "feed", f"part-{i}"))
        run(os.path.join(work, "feed"), os.path.join(work, "store"))


@pytest.mark.parametrize("cuts", [1, 3])
def test_capture_ignores_the_order_of_arrival(spark, small, tmp_path, cuts):
    feed, devices = tables.payloads(spark, small), tables.devices(spark, small)
    part = F.pmod(F.xxhash64("payload", "ingest_ts", "seq"), F.lit(cuts))
    _replay(spark, [feed.filter(part == i) for i in range(cuts)], str(tmp_path),
            lambda f, store: jobs.run_capture(spark, f, store, devices))
    got = jobs.captured_readings(spark, str(tmp_path / "store"))
    live = ingest.live_readings(feed).withColumn("_rank", F.row_number().over(
        Window.partitionBy("device_id").orderBy("seq")))
    want = (live.join(ingest.capture_targets(devices), "device_id", "left")
            .filter(F.col("_rank") <= F.coalesce("target", F.lit(150))).select(*live.columns[:-1]))
    assert got.select(*want.columns).exceptAll(want).count() == 0
    assert got.count() == want.count()


def test_an_earlier_unreadable_delivery_makes_room(spark, tmp_path):
    """Made-up messages of a device that keeps two readings; seq 1 first came as 'abc'."""
    def part(*rows):
        return spark.createDataFrame([(1, s, NOON + dt.timedelta(seconds=t), "t", p) for s, t, p in rows],
                                     tables.PAYLOADS_SCHEMA)
    devices = spark.createDataFrame([(1, 2)], "device_id long, capture_target int")
    found = []
    def run(feed, store):
        jobs.run_capture(spark, feed, store, devices)
        found.append(sorted((r.seq, r.light_intensity) for r in jobs.captured_readings(spark, store).collect()))
    _replay(spark, [part((1, 9, "{x;1;0}"), (2, 9, "{x;2;0}"), (3, 9, "{x;3;0}")), part((1, 5, "abc")),
                    part((2, 10, "{x;7;0}"), (3, 1, "{x;8;0}")), part((2, 1, "abc"), (3, 0, "abc"))],
            str(tmp_path), run)
    assert found == [[(1, 1.0), (2, 2.0)], [(2, 2.0), (3, 3.0)], [(2, 2.0), (3, 8.0)], []]


def test_ward_windows_count_late_and_replaced_readings(spark, small, tmp_path):
    """The feed comes in random order, and each message's later deliveries may come first."""
    feed, devices = tables.payloads(spark, small), tables.devices(spark, small)
    moved = feed.limit(1).select("device_id", "seq", (F.col("ingest_ts") - F.expr("INTERVAL 9 DAYS")).alias("ingest_ts"),
                                 "topic", F.lit("{2026-01-01 00:15:00;50;220}").alias("payload")).cache()
    part = F.pmod(F.xxhash64("payload", "ingest_ts", "seq"), F.lit(2))
    _replay(spark, [feed.filter(part == 1), feed.filter(part == 0), moved], str(tmp_path),
            lambda f, store: ward_windows.run_windows(spark, f, store))
    got = ward_windows.ward_windows(spark, str(tmp_path / "store"), devices)
    ward = F.lower(F.trim("ward"))
    want = (ingest.live_readings(feed.unionByName(moved)).join(devices, "device_id", "left")
            .groupBy(F.when(ward != "", ward).otherwise("unknown").alias("ward_key"),
                     F.date_trunc("hour", "timestamp").cast("timestamp_ntz").alias("hour"),
                     F.floor(F.minute("timestamp") / 15).alias("quarter"))
            .agg(F.count("*").alias("n"), F.countDistinct("device_id").alias("devices"),
                 F.avg("light_intensity").alias("mean"), (100 * F.avg(F.coalesce(F.col("voltage") > 0, F.lit(False)).cast("int"))).alias("on")))
    expected = {(r.ward_key, r.hour + dt.timedelta(minutes=15 * r.quarter)): (r.n, r.devices, r["mean"], r["on"])
                for r in want.collect()}
    found = {(r.ward_key, r.window_start): (r.n, r.devices, r.mean_intensity, r.pct_on) for r in got.collect()}
    assert found.keys() == expected.keys()
    assert any(start == dt.datetime(2026, 1, 1, 0, 15) for _, start in found)
    for key, row in found.items():
        assert row == pytest.approx(expected[key], nan_ok=True)


@pytest.fixture(scope="module")
def shuffled(spark, small):
    """The payload feed in three parts at random, with some first deliveries made unreadable.

    A message's deliveries, also those of the same time, fall into different parts.
    """
    feed = tables.payloads(spark, small)
    broken = (feed.filter("pmod(xxhash64(seq, device_id), 40) = 0")
              .withColumn("ingest_ts", F.col("ingest_ts") - F.expr("INTERVAL 1 HOUR")).withColumn("payload", F.lit("abc")))
    same_time = feed.filter("pmod(xxhash64(seq, device_id), 40) = 1").withColumn("payload", F.lit("{x;10;0}"))
    feed = feed.unionByName(broken).unionByName(same_time).cache()
    part = F.pmod(F.xxhash64("payload", "ingest_ts", "seq"), F.lit(3))
    return feed, [feed.filter(part == i) for i in range(3)]


def same_rows(found, expected):
    expected = expected.select(*found.columns)
    return found.exceptAll(expected).count() == 0 and expected.exceptAll(found).count() == 0


@pytest.mark.parametrize("tail", [6, 128])
def test_features_ignore_the_order_of_arrival(spark, shuffled, tmp_path, monkeypatch, tail):
    """With few readings at hand, late ones send their device back to the stored messages."""
    monkeypatch.setattr(jobs, "TAIL", tail)
    feed, parts = shuffled
    _replay(spark, parts, str(tmp_path), lambda f, store: jobs.run_features(spark, f, store))
    assert same_rows(jobs.stream_history(spark, str(tmp_path / "store")), features.history_features(ingest.live_readings(feed)))


def test_recent_readings_ignore_the_order_of_arrival(spark, shuffled, tmp_path):
    feed, parts = shuffled
    _replay(spark, parts, str(tmp_path), lambda f, store: jobs.run_recent(spark, f, store, 20))
    want = jobs.C.top_by(ingest.with_lamp_status(ingest.live_readings(feed)), 20, "device_id", "seq")
    assert same_rows(jobs.kept_readings(spark, str(tmp_path / "store"), "recent"), want)


class OneModel:
    """A made-up model that answers with the run length that it is given."""

    def score(self, rows):
        return rows.select("device_id", "seq", F.lit("Only").alias("model"), F.col("lamp_on_duration").cast("string").alias("prediction"),
                           F.create_map(F.lit("Siang"), F.lit(1.0)).alias("probabilities"), F.lit(100.0).alias("confidence"))


def test_each_reading_is_scored_and_published_once(spark, shuffled, tmp_path):
    feed, parts = shuffled
    _replay(spark, parts, str(tmp_path), lambda f, store: jobs.run_serving(spark, f, store, OneModel()))
    store = str(tmp_path / "store")
    served = jobs.served_predictions(spark, store)
    assert same_rows(served.select("device_id", "seq"), ingest.live_readings(feed))
    published = spark.read.parquet(f"{store}/published")
    assert same_rows(served.select("device_id", "seq").distinct(), published.join(served, ["device_id", "seq"], "left_semi"))
    assert published.groupBy("device_id", "seq", "model").count().filter("count > 1").count() == 0


def test_a_late_reading_changes_features_but_not_scores(spark, tmp_path):
    """Made-up readings: seq 2 comes after seq 3 was scored as the second with the lamp on."""
    part = lambda *seqs: spark.createDataFrame([(1, s, NOON, "t", "{x;1;220}") for s in seqs], tables.PAYLOADS_SCHEMA)
    _replay(spark, [part(1, 3), part(2)], str(tmp_path), lambda f, store: jobs.run_serving(spark, f, store, OneModel()))
    store = str(tmp_path / "store")
    assert {r.seq: r.prediction for r in jobs.served_predictions(spark, store).collect()} == {1: "1", 2: "2", 3: "2"}
    assert {r.seq: r.lamp_on_duration for r in jobs.stream_history(spark, store).collect()} == {1: 1, 2: 2, 3: 3}
