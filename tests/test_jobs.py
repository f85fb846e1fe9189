"""Results of the storing jobs and of single model queries on the sample tables."""

import json
import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lampwatch.operators import features, splitting
from lampwatch.plans import jobs, model_queries, queries
from lampwatch.sources import tables

CLASSES = ["Malam", "Senja", "Siang"]


def test_cleaning_job_reports_what_it_saw(spark, small, tmp_path):
    raw = tables.readings(spark, small)
    cleaned = jobs.cleaning_job(raw, str(tmp_path))
    report = lambda name: spark.read.parquet(str(tmp_path / f"report_{name}"))
    rows = raw.collect()
    missing = lambda v: v is None or (isinstance(v, float) and math.isnan(v))
    assert {r.column_name: r.missing for r in report("missing").collect()} == {
        c: sum(missing(r[c]) for r in rows) for c in raw.columns}
    distinct = {tuple(None if missing(v) else v for v in (r.device_id, r.timestamp, r.light_intensity, r.voltage)) for r in rows}
    assert report("duplicates").first() == (len(rows), len(rows) - len(distinct))
    assert cleaned.count() == len(distinct)
    assert report("range_violations").count() == sum(
        not missing(r.light_intensity) and not 0 <= r.light_intensity <= 100 for r in rows)


def test_leakage_audit_equals_counting_by_hand(spark, small):
    sides = {"train": Counter(), "test": Counter()}
    for r in splitting.stratified_split(queries.labelled(spark, small)).collect():
        sides[r.split][tuple(r[c] for c in jobs.AUDIT_COLUMNS)] += 1
    train, test = sides.values()
    audit = queries.split_leakage_audit(spark, small).first()
    n = sum(train.values()) + sum(test.values())
    assert tuple(audit) == (
        sum(train.values()), sum(test.values()), n - len(train | test),
        pytest.approx(100 * (n - len(train | test)) / n), len(train & test), len(test.keys() - train.keys()), bool(train & test))


def test_three_way_split_ranks_its_rows_once(spark, small, tmp_path):
    """Rows are read to count them and to rank them, and not again for the second step."""
    queries.future_class_target(spark, small).write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    split = splitting.three_way_split(rows)
    split.collect()
    plan = split._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    reads_of_keys = re.findall(r"ReadSchema: struct<device_id:bigint,seq:bigint,light_intensity", plan)
    assert len(reads_of_keys) == 1
    assert len(re.findall(r"Window \[row_number\(\) windowspecdefinition\([^)]*_h#", plan)) == 1
    again = splitting.three_way_split(rows.repartition(7))
    assert split.select("seq", "device_id", "split").exceptAll(again.select("seq", "device_id", "split")).count() == 0


def test_stage_audit_lists_the_stored_sides(spark, small):
    stages = {r.stage: r for r in queries.stage_audit(spark, small).collect()}
    split = queries.prepare_split(spark, small)
    assert stages["raw"].n_rows == tables.readings(spark, small).count()
    for side in ("train", "test"):
        assert stages[side].columns == split.columns
        assert stages[side].types == [f.dataType.simpleString() for f in split.schema]
        assert stages[side].n_rows == split.filter(F.col("split") == side).count()
    n = queries.labelled(spark, small).count()
    assert stages["train"].n_rows == n - math.ceil(0.2 * n)
    assert split.filter("split = 'test'").select(*jobs.SPLIT_COLUMNS).distinct().count() == stages["test"].n_rows


def test_labels_and_scaling_come_from_training_rows(spark, small):
    assert [(r.label, r.code) for r in model_queries.index_labels(spark, small).orderBy("code").collect()] == [
        (c, i) for i, c in enumerate(CLASSES)]
    train = queries.three_way_split(spark, small).filter("split = 'train'").select("device_id", "seq")
    scaled = model_queries.standardize_features(spark, small).join(train, ["device_id", "seq"])
    found = scaled.groupBy("feature").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("deviation")).collect()
    assert {r.feature for r in found} == set(features.FORECAST_FEATURES)
    for r in found:
        assert r["mean"] == pytest.approx(0, abs=1e-6) and r.deviation == pytest.approx(1)


def test_models_predict_every_complete_test_row(spark, small):
    rows = queries.future_class_target(spark, small).join(
        queries.three_way_split(spark, small).filter("split = 'test'"), ["device_id", "seq"])
    for c in features.FORECAST_FEATURES:
        rows = rows.filter(F.col(c).isNotNull() & ~F.isnan(c))
    for query in (model_queries.fit_logistic, model_queries.knn_classify):
        found = query(spark, small).collect()
        assert {(r.device_id, r.seq) for r in found} == {(r.device_id, r.seq) for r in rows.collect()}
        for r in found:
            assert sum(r.probabilities.values()) == pytest.approx(1)
            assert r.probabilities[r.prediction] == max(r.probabilities.values())


def test_cross_validation_averages_its_folds(spark, small):
    for r in model_queries.cross_validate(spark, small).collect():
        assert len(r.fold_accuracy) == 5 and all(0.5 < a <= 1 for a in r.fold_accuracy)
        mean = sum(r.fold_accuracy) / 5
        assert r.crossval_mean == pytest.approx(mean)
        assert r.crossval_std == pytest.approx(math.sqrt(sum((a - mean) ** 2 for a in r.fold_accuracy) / 5))


def test_current_class_models_are_ranked(spark, small):
    found = sorted(model_queries.train_current_class(spark, small).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in found] == [1, 2, 3]
    assert found[0].accuracy >= found[1].accuracy >= found[2].accuracy > 0.5
    assert len({(r.n_train, r.n_test) for r in found}) == 1
    assert found[0].n_test == math.ceil(0.2 * (found[0].n_train + found[0].n_test))


def test_every_scenario_is_scored_by_every_model(spark, small):
    found = model_queries.score_scenarios(spark, small)
    assert found.count() == 101 * 2 * 24 * 3
    assert found.select("intensity", "voltage", "hour", "model").distinct().count() == 101 * 2 * 24 * 3
    assert found.filter("confidence < 100 / 3 - 0.01 or confidence > 100").count() == 0
