"""Retraining keeps one registry, reuses unchanged tables and serves the run just stored."""

import os

import pytest
from pyspark.sql import functions as F

from lampwatch.plans import model_queries, queries
from lampwatch.sources import tables


def test_a_second_export_keeps_the_first(spark, small):
    exports = os.path.join(model_queries.checkpoint_root(spark), "exports")
    before = sum(len(dirs) for at, dirs, _ in os.walk(exports) if at != exports)
    first = model_queries.export_readings_csv(spark, small).count()
    assert model_queries.export_readings_csv(spark, small).count() == first
    kept = [d for at, dirs, _ in os.walk(exports) if at != exports for d in dirs]
    assert len(kept) == before + 2 and "readings_csv" in kept


def test_side_by_side_scores_agree_with_each_model(spark, small):
    scores = model_queries.knn_forecast_scores(spark, small).cache()
    total = lambda c: F.abs(F.aggregate(F.map_values(c), F.lit(0.0), lambda a, x: a + x) - 1)
    for c in ("knn", "decision_tree", "logistic_regression"):
        assert scores.filter(total(c) > 1e-6).count() == 0
    complete = (queries.future_class_target(spark, small).filter("light_intensity IS NOT NULL AND intensity_rolling_mean IS NOT NULL")
                .join(queries.three_way_split(spark, small).filter("split = 'test'"), ["device_id", "seq"]))
    assert scores.count() == complete.count()
    assert scores.join(complete, ["device_id", "seq"], "left_anti").count() == 0
