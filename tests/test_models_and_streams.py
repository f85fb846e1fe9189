"""Model laws (probabilities, save and load) and stream-equals-batch runs."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lampwatch.operators import features as FE
from lampwatch.plans import model_queries, queries
from lampwatch.plans.training import Bundle
from lampwatch.streaming import jobs


def test_live_messages_are_read_once_for_scoring(spark, small):
    scored = model_queries.score_models(spark, small)
    assert not [path for path in scored.inputFiles() if "lamp_payloads" in path]


def test_forecast_models_beat_majority_guess(spark, small):
    tree = model_queries.fit_decision_tree(spark, small).cache()
    acc = tree.agg(F.avg((F.col("actual") == F.col("prediction")).cast("double"))).first()[0]
    majority = (tree.groupBy("actual").count().agg(F.max("count")).first()[0]) / tree.count()
    assert acc > majority


def test_clean_stream_equals_batch(spark, small):
    stream = jobs.clean_readings_stream(spark, small)
    batch = queries.clean_readings(spark, small)
    assert stream.count() == batch.count()
    assert stream.exceptAll(batch.select(*stream.columns)).count() == 0


def test_capture_stream_equals_batch_rule(spark, small):
    from lampwatch.operators import ingest
    from lampwatch.sources import tables
    got = jobs.capture_readings_stream(spark, small)
    live = ingest.live_readings(tables.payloads(spark, small))
    targets = ingest.capture_targets(tables.devices(spark, small))
    rank = F.row_number().over(Window.partitionBy("device_id").orderBy("seq"))
    want = (live.withColumn("_rank", rank).join(targets, "device_id", "left")
            .filter(F.col("_rank") <= F.coalesce("target", F.lit(150))))
    cols = ["device_id", "seq", "timestamp", "light_intensity", "voltage"]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(got.select(*cols)).count() == 0


def test_recent_and_live_streams_equal_batch(spark, small):
    live = model_queries.live_readings(spark, small)
    recent = jobs.recent_history_stream(spark, small)
    want = jobs.recent_history_table(
        jobs.C.top_by(live, 100, "device_id", "seq"))
    assert recent.exceptAll(want.select(*recent.columns)).count() == 0
    assert recent.count() == want.count()
    stats = jobs.live_analytics_stream(spark, small)
    want = jobs.live_analytics_table(jobs.C.top_by(live, 20, "device_id", "seq"))
    assert stats.exceptAll(want.select(*stats.columns)).count() == 0
    assert stats.count() == want.count()


def test_prediction_log_stream_equals_sequential_replay(spark, small):
    from lampwatch.sources import tables
    got = jobs.prediction_log_stream(spark, small).toPandas()
    log = tables.prediction_log(spark, small).toPandas()
    log = log.sort_values(["logged_at", "model", "seq"], kind="stable")
    fields = jobs.HELD_FIELDS
    held = {}
    for rec in log.to_dict("records"):
        entries = held.setdefault(rec["device_id"], [])
        key = tuple(rec[f] for f in fields)
        if any(tuple(e[f] for f in fields) == key for e in entries):
            continue
        entries.append(rec)
        if len(entries) > 20:
            entries.pop(0)
    want = sorted((d, i + 1, e["seq"], e["model"], e["prediction"])
                  for d, es in held.items() for i, e in enumerate(es))
    have = sorted((r.device_id, r.position, r.seq, r.model, r.prediction)
                  for r in got.itertuples())
    assert have == want


def test_capture_progress_matches_its_rule(spark, small):
    prog = {r.device_id: r for r in jobs.capture_progress(spark, small).collect()}
    assert prog
    for r in prog.values():
        assert r.n <= r.target
        assert r.pct == pytest.approx(100.0 * r.n / r.target)
        assert r.s_per_reading == pytest.approx(r.elapsed_s / r.n)
        want_eta = 0.0 if r.n == r.target else (r.target - r.n) * r.s_per_reading
        assert r.eta_s == pytest.approx(want_eta)


def test_forecast_training_job(spark, small):
    import json
    import tempfile
    from lampwatch.plans import training
    out = tempfile.mkdtemp(prefix="forecast-")
    metrics = training.train_forecast(queries.cleaned(spark, small), out).collect()
    assert {m.model for m in metrics} == {"Decision Tree", "Logistic Regression", "K-Nearest Neighbors"}
    assert sum(m.is_best for m in metrics) == 1
    best = max(metrics, key=lambda m: m.weighted_score)
    assert best.is_best
    for m in metrics:
        want = 0.3 * m.accuracy + 0.3 * m.f1 + 0.2 * m.validation_acc + 0.2 * m.crossval_mean
        assert m.weighted_score == pytest.approx(want)
        assert 0 <= m.accuracy <= 1 and m.crossval_std >= 0
        assert m.auc_roc is None or 0 <= m.auc_roc <= 1
    registry = spark.read.parquet(os.path.join(out, "registry")).collect()
    assert len(registry) == 3
    params = {r.model: json.loads(r.params) for r in registry}
    assert params["K-Nearest Neighbors"]["n_neighbors"] == 7
    tree_row = [r for r in registry if r.model == "Decision Tree"][0]
    assert tree_row.feature_importances and set(tree_row.feature_importances) == set(FE.FORECAST_FEATURES)
    report = spark.read.parquet(os.path.join(out, "reports"))
    assert report.filter("row_label = 'weighted avg'").count() == 3
