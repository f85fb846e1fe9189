"""Burning times across midnight, silences, equal times and missing values."""

import datetime as dt

from lampwatch.operators.analytics import lamp_burning_hours

SCHEMA = "device_id long, seq long, timestamp timestamp_ntz, light_intensity double, voltage double"


def test_time_is_split_at_midnight_and_silence_is_not_counted(spark):
    at = lambda day, clock: dt.datetime.fromisoformat(f"2026-03-0{day} {clock}")
    rows = [
        (1, 1, at(2, "23:59:00"), 80.0, 220.0),       # holds for exactly 60 s, up to midnight
        (1, 2, at(3, "00:00:00"), 10.0, 220.0),
        (1, 3, at(3, "00:00:30.500000"), 75.0, 0.0),
        (1, 4, at(3, "00:01:31"), 75.0, 220.0),       # 60.5 s later: the time between is unknown
        (2, 1, at(2, "23:59:50"), None, 220.0),       # crosses midnight, intensity missing
        (2, 2, at(3, "00:00:20"), 90.0, 0.0),
        (2, 3, at(3, "00:00:20"), 90.0, 220.0),       # same time, later message: this one counts
        (2, 4, at(3, "00:00:25"), float("nan"), 0.0),
        (3, 1, at(2, "12:00:00"), 90.0, 220.0),       # never followed up
        (4, 1, None, 90.0, 220.0)]
    got = {(r.device_id, r.date.day): (r.observed_s, r.on_s, r.daylight_on_s)
           for r in lamp_burning_hours(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(1, 2): (60.0, 60.0, 60.0), (1, 3): (30.5, 30.5, 0.0),
                   (2, 2): (10.0, 10.0, 0.0), (2, 3): (25.0, 25.0, 5.0)}


def test_an_empty_table_gives_no_rows(spark):
    assert lamp_burning_hours(spark.createDataFrame([], SCHEMA)).count() == 0
