"""Ward models are fitted on their ward's rows alone and compared on the fleet's test rows."""

import glob
import os

import pytest
from lampwatch.plans.training import Bundle, fit_forecast_bundle, scaled_by_training


def test_a_single_class_is_always_predicted(spark, tmp_path):
    rows = spark.createDataFrame([(1, s, "Siang", float(s), "train" if s < 9 else "test") for s in range(12)],
                                 "device_id long, seq long, target string, light double, split string")
    fit_forecast_bundle(scaled_by_training(rows, ["light"], str(tmp_path))).save(str(tmp_path / "bundle"))
    scored = Bundle.load(spark, str(tmp_path / "bundle")).score(rows.filter("split = 'test'")).collect()
    assert len(scored) == 9 and len({r.model for r in scored}) == 3
    assert all(r.prediction == "Siang" and r.confidence == 100 and r.probabilities == {"Siang": 1.0} for r in scored)
