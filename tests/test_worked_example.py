"""A 150-reading session of one lamp (five runs of day and night readings)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lampwatch.operators import analytics, cleaning, features, labeling, splitting

RUNS = [(30, 90.0, 0.0), (50, 10.0, 220.0), (49, 90.0, 0.0), (16, 10.0, 220.0), (5, 90.0, 0.0)]


@pytest.fixture(scope="module")
def session_rows(spark):
    start = dt.datetime(2025, 12, 7, 19, 24, 55)
    rows, k = [], 0
    for count, i, v in RUNS:
        for _ in range(count):
            rows.append((1, k + 1, start + dt.timedelta(seconds=5 * k), i, v))
            k += 1
    return spark.createDataFrame(rows, "device_id long, seq long, timestamp timestamp_ntz, "
                                       "light_intensity double, voltage double")


def test_features_of_the_session(session_rows):
    cleaned = cleaning.clean_readings(session_rows)
    f = {r.seq: r for r in features.build_features(cleaned, noise=False).collect()}
    assert len(f) == 150
    assert all(r.hour == 19 and r.day_of_week == 6 and r.is_weekend == 1 for r in f.values())
    assert f[1].hour_sin == pytest.approx(-0.965926, abs=1e-6)
    assert f[1].hour_cos == pytest.approx(0.258819, abs=1e-6)
    expected = {1: (90, 0, 1, 0), 31: (63.333333, 35.777088, 1, 1), 32: (36.666667, 43.817805, 0, 2),
                33: (10, 43.817805, 0, 3), 34: (10, 35.777088, 0, 4), 35: (10, 0, 0, 5),
                80: (10, 0, 0, 50), 81: (36.666667, 35.777088, 1, 0), 145: (10, 0, 0, 16)}
    for seq, (mean, sd, change, run) in expected.items():
        r = f[seq]
        assert r.intensity_rolling_mean == pytest.approx(mean, abs=1e-6)
        assert r.intensity_rolling_std == pytest.approx(sd, abs=1e-6)
        assert (r.voltage_change, r.lamp_on_duration) == (change, run)
    siang = f[1]
    assert (siang.light_category, siang.hour_light_interaction, siang.energy_estimate) == ("Bright", pytest.approx(17.1), 0.0)
    malam = f[31]
    assert malam.light_category == "Dark"
    assert (malam.hour_light_interaction, malam.energy_estimate) == (pytest.approx(1.9), pytest.approx(1.98))


def test_labels_targets_and_splits(session_rows):
    cleaned = cleaning.clean_readings(session_rows)
    labelled = labeling.label_readings(cleaned)
    counts = {r.label: r.n for r in analytics.label_code_counts(labelled).collect()}
    assert counts == {"Siang": 84, "Senja": 0, "Malam": 66}
    target = features.future_class_target(cleaned)
    dist = {r.next_period_class: r["count"] for r in target.groupBy("next_period_class").count().collect()}
    assert dist == {"Siang": 81, "Malam": 66}
    first_malam = target.filter("next_period_class = 'Malam'").agg(F.min("seq")).first()[0]
    assert first_malam == 28
    split = splitting.stratified_split(labelled)
    sizes = {(r.split, r.label): r["count"] for r in split.groupBy("split", "label").count().collect()}
    assert sizes == {("train", "Siang"): 67, ("train", "Malam"): 53, ("test", "Siang"): 17, ("test", "Malam"): 13}
    three = splitting.three_way_split(target)
    sizes = {(r.split, r.next_period_class): r["count"] for r in three.groupBy("split", "next_period_class").count().collect()}
    assert sizes == {("train", "Siang"): 56, ("train", "Malam"): 46, ("validation", "Siang"): 12,
                     ("validation", "Malam"): 10, ("test", "Siang"): 13, ("test", "Malam"): 10}


def test_split_audits_of_the_session(session_rows):
    labelled = labeling.label_readings(cleaning.clean_readings(session_rows))
    s = splitting.stratified_split(labelled).cache()
    test = s.filter("split = 'test'")
    cols = ["light_intensity", "voltage", "label_numeric", "label"]
    counts = splitting.side_counts(s, cols)
    dup = splitting.split_duplicate_audit(counts).first()
    assert (dup.n_rows, dup.n_duplicates) == (150, 148)
    assert dup.pct == pytest.approx(98.666667, abs=1e-5)
    assert splitting.dedupe_test_split(test, cols).count() == 2
    assert splitting.split_overlap(counts).first().overlap_rows == 2
    assert splitting.remove_leaked_rows(counts).count() == 0
