"""Forecast outcomes, calibration, silent devices and capture sessions on hand-made rows."""

import datetime as dt

from pyspark.sql import functions as F

from lampwatch.operators import monitoring
from lampwatch.sources.tables import PREDICTION_LOG_SCHEMA

MONDAY = dt.datetime(2026, 3, 2, 12)
DEVICE = "device_id long, ward string, status string"
PAYLOAD = "device_id long, seq long, ingest_ts timestamp_ntz, topic string, payload string"


def _log(spark, rows):
    """Made-up predictions: (device, seq, model, prediction, confidence, intensity, day)."""
    return spark.createDataFrame(
        [(d, s, MONDAY + dt.timedelta(days=day, seconds=s), MONDAY + dt.timedelta(days=day), "", m, "1",
          p, c, {} if c == 100.0 else {p: c / 100}, i, 0.0, 12) for d, s, m, p, c, i, day in rows],
        PREDICTION_LOG_SCHEMA)


def test_forecasts_meet_the_third_later_reading(spark):
    """Lamps off: 90 is day, 50 dusk, 10 night.  Series 1, 2, 4, 9, 11 has outcomes for 1 and 2."""
    light = {1: 90.0, 2: 90.0, 4: 50.0, 9: 10.0, 11: 50.0}
    log = _log(spark, [(1, s, "tree", "Malam", 80.0, i, 0) for s, i in light.items()]
               + [(1, 1, "knn", "malam", 100.0, 90.0, 0), (2, 3, "tree", "Siang", 50.0, 90.0, 0)])
    for chunk_rows in (3, 1000):
        out = monitoring.forecast_outcomes(log.unionByName(log), chunk_rows=chunk_rows).collect()
        assert {(r.seq, r.model, r.actual_seq, r.actual, r.correct) for r in out} == {
            (1, "tree", 9, "Malam", True), (2, "tree", 11, "Senja", False), (1, "knn", 9, "Malam", False)}
        assert len(out) == 3
    outcomes = monitoring.forecast_outcomes(log)
    bands = monitoring.forecast_calibration(outcomes, log).collect()
    assert [(r.model, r.band, r.n, r.mean_confidence, r.pct_correct) for r in bands] == [("tree", 8, 2, 80.0, 50.0)]


def test_drift_is_measured_from_the_first_week(spark):
    log = _log(spark, [(1, 1, "tree", "Siang", 80.0, 90.0, 0), (2, 1, "tree", "Siang", 80.0, 90.0, 6),
                       (1, 2, "tree", "Siang", 80.0, 90.0, 7), (2, 2, "tree", "Malam", 80.0, 90.0, 13),
                       (3, 1, "tree", "Malam", 80.0, 90.0, 7)])
    devices = spark.createDataFrame([(1, "Ward 07", "active"), (2, " WARD 07", "active"), (3, None, "active")], DEVICE)
    rows = monitoring.model_drift_by_ward(log, devices).collect()
    assert {(r.ward_key, r.week_start.day, r.n, r.accuracy, r.change) for r in rows} == {
        ("ward 07", 2, 2, 1.0, 0.0), ("ward 07", 9, 2, 0.5, -0.5), ("unknown", 9, 1, 0.0, 0.0)}


def test_silence_runs_from_the_last_usable_reading(spark):
    late = MONDAY + dt.timedelta(seconds=90.5)
    feed = spark.createDataFrame([(1, 1, MONDAY, "t", "{x;1;0}"), (1, 2, late, "t", "abc"), (2, 1, late, "t", "abc"),
                                  (9, 1, late, "t", "{x;1;0}")], PAYLOAD)
    devices = spark.createDataFrame([(i, None, "retired") for i in (1, 2, 3)], DEVICE)
    rows = {r.device_id: r[2:] for r in monitoring.silent_devices(devices, feed).collect()}
    assert rows == {1: (late, MONDAY, 90), 2: (late, None, None), 3: (None, None, None)}


def test_sessions_end_after_a_minute_without_messages(spark):
    """Messages around midnight; the pause of 60 s stays inside the session, 61 s ends it."""
    night = dt.datetime(2026, 3, 2, 23, 59, 30)
    sent = [(1, 0, True), (2, 60, True), (3, 121, False), (4, 125, True), (5, 1000, False)]
    feed = spark.createDataFrame(
        [(1, seq, night + dt.timedelta(days=9), "t", "{%s;%s;0}" % (night + dt.timedelta(seconds=s), 5 if ok else "bad"))
         for seq, s, ok in sent], PAYLOAD)
    rows = monitoring.capture_sessions(feed.unionByName(feed.filter(F.col("seq") < 3))).orderBy("session").collect()
    assert [(r.session, (r.started_at - night).seconds, r.duration_s, r.n_readings, r.n_rejected, r.pct_rejected)
            for r in rows] == [(1, 0, 60, 2, 0, 0.0), (2, 121, 4, 1, 1, 50.0), (3, 1000, 0, 0, 1, 100.0)]
