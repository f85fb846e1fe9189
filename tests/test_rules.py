"""Edge cases of the labelling rules, repairs and flags on hand-built rows."""

import math

import pytest
from pyspark.sql import functions as F

from lampwatch.functions import rules as R
from lampwatch.operators import cleaning, features, labeling

NULL = None


def test_period_class_strict_label_and_category(spark):
    rows = [(0.0, 220.0, "Malam", "Malam", None), (10.0, 0.0, "Malam", "Senja", "Dark"),
            (30.0, 220.0, "Senja", "Senja", "Dark"), (30.0, 0.0, "Malam", "Senja", "Dark"),
            (50.0, 0.0, "Senja", "Senja", "Medium"), (50.0, 220.0, "Senja", "Senja", "Medium"),
            (70.0, 220.0, "Siang", "Senja", "Medium"), (70.0, 0.0, "Senja", "Siang", "Medium"),
            (90.0, 220.0, "Siang", "Senja", "Bright"), (100.0, 0.0, "Siang", "Siang", "Bright"),
            (NULL, 220.0, "Siang", "Senja", None), (NULL, 0.0, "Malam", "Senja", None),
            (float("nan"), 220.0, "Siang", "Senja", None)]
    df = spark.createDataFrame(rows, "i double, v double, cls string, strict string, cat string")
    out = df.select("cls", "strict", "cat",
                    R.classify_period("i", "v").alias("got_cls"),
                    R.label_strict("i", "v").alias("got_strict"),
                    R.light_category("i").alias("got_cat")).collect()
    for r in out:
        assert (r.got_cls, r.got_strict, r.got_cat) == (r.cls, r.strict, r.cat)


def test_clip_and_snap(spark):
    df = spark.createDataFrame([(-5.0, -10.0), (0.0, 109.9), (100.0, 110.0), (130.0, 500.0),
                                (NULL, NULL), (float("nan"), float("inf"))], "i double, v double")
    got = df.select(R.clip_range("i").alias("i"), R.snap_voltage("v").alias("v")).collect()
    assert [r.i for r in got] == [0.0, 0.0, 100.0, 100.0, None, None]
    assert [r.v for r in got] == [0.0, 0.0, 220.0, 220.0, 220.0, 220.0]


def test_night_flag_hours(spark):
    df = spark.createDataFrame([(6,), (7,), (17,), (18,)], "hour int")
    assert [r.f for r in df.select(R.night_flag("hour").alias("f")).collect()] == [1, 0, 0, 1]


def test_label_codes_and_unknown(spark):
    df = spark.createDataFrame([("Siang",), ("Senja",), ("Malam",), ("siang",), (NULL,)], "label string")
    got = [r.c for r in df.select(R.label_code("label").alias("c")).collect()]
    assert got == [0, 1, 2, None, None]


def _series(spark, volts, intens=None):
    intens = intens or [50.0] * len(volts)
    rows = [(1, k + 1, intens[k], volts[k]) for k in range(len(volts))]
    return spark.createDataFrame(rows, "device_id long, seq long, light_intensity double, voltage double")


def test_voltage_change_and_run_length(spark):
    out = features.history_features(_series(spark, [0.0, 0.0, 220.0, NULL, NULL])).orderBy("seq")
    assert [r.voltage_change for r in out.collect()] == [1, 0, 1, 1, 1]
    out = features.history_features(_series(spark, [220.0, 220.0, 0.0, 220.0, NULL])).orderBy("seq")
    assert [r.lamp_on_duration for r in out.collect()] == [1, 2, 0, 1, 0]


def test_rolling_deviation_example(spark):
    out = features.history_features(_series(spark, [0.0] * 5, [90.0, 90.0, 90.0, 90.0, 10.0]))
    last = out.orderBy(F.desc("seq")).first()
    assert last.intensity_rolling_std == pytest.approx(35.777088, abs=1e-6)
    first = out.orderBy("seq").first()
    assert first.intensity_rolling_std == 0.0 and first.intensity_rolling_mean == 90.0


def test_cleaning_keeps_first_copy_and_repairs(spark):
    # made-up dirty readings (repeats, out-of-range and missing values) for the test
    ts = "2026-03-02 10:00:00"
    rows = [(1, 5, ts, 130.0, 110.0), (1, 2, ts, 130.0, 110.0), (1, 7, ts, float("nan"), 0.0),
            (1, 8, ts, NULL, 0.0), (2, 1, ts, 130.0, 110.0), (1, 9, ts, 100.0, 220.0)]
    df = (spark.createDataFrame(rows, "device_id long, seq long, ts string, light_intensity double, voltage double")
          .withColumn("timestamp", F.to_timestamp_ntz("ts")).drop("ts"))
    out = {(r.device_id, r.seq): r for r in cleaning.clean_readings(df).collect()}
    # seq 5 repeats seq 2; NaN and NULL intensity are the same missing value
    assert set(out) == {(1, 2), (1, 7), (2, 1), (1, 9)}
    assert out[(1, 2)].light_intensity == 100.0 and out[(1, 2)].voltage == 220.0
    assert out[(1, 2)]["class"] == "Siang"
    assert out[(1, 7)].light_intensity is None and out[(1, 7)]["class"] == "Malam"
    # rows made equal by repair both stay
    assert out[(1, 9)].light_intensity == out[(1, 2)].light_intensity


def test_resolve_label_prefers_class(spark):
    df = spark.createDataFrame([("Siang", "Malam")], "class string, label string")
    assert labeling.resolve_label(df).first().label == "Siang"
    plain = spark.createDataFrame([(90.0, 0.0)], "light_intensity double, voltage double")
    assert labeling.resolve_label(plain).first().label == "Siang"


def test_noise_is_seeded_and_bounded(spark):
    rows = [(d, s, float(s % 101)) for d in range(3) for s in range(4000)]
    df = spark.createDataFrame(rows, "device_id long, seq long, light_intensity double")
    a = features.inject_noise(df, flag="noised")
    b = features.inject_noise(df.repartition(7), flag="noised")
    assert a.exceptAll(b).count() == 0
    n = df.count()
    share = a.filter("noised").count() / n
    assert abs(share - 0.1) <= 4 * math.sqrt(0.09 / n)
    assert a.agg(F.min("light_intensity"), F.max("light_intensity")).first() == (0.0, 100.0)
    diffs = (a.alias("a").join(df.alias("d"), ["device_id", "seq"])
             .filter("a.noised and d.light_intensity > 5 and d.light_intensity < 95")
             .select((F.col("a.light_intensity") - F.col("d.light_intensity")).alias("e")))
    stats = diffs.agg(F.count("e"), F.avg("e"), F.stddev_samp("e")).first()
    m, mean, sd = stats
    assert abs(mean) <= 4 * 5 / math.sqrt(m)
    assert abs(sd - 5) <= 0.5
