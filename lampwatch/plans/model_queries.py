"""Named model queries: each takes ``(spark, folder)`` and returns a DataFrame.

Jobs that store results write into a fresh folder under the session's
``spark.checkpoint.dir`` and return the stored table, which also cuts the
lineage.  Forecast training and scoring share one lasting home per data folder
under ``<checkpoint dir>/models/``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lampwatch.operators import features as FE, ingest, knn, models, scoring, splitting
from lampwatch.plans import backtest, model_home, rescoring
from lampwatch.plans import queries as Q
from lampwatch.plans import training as TR
from lampwatch.session import checkpoint_root, new_work_dir
from lampwatch.sources import files, tables


def _forecast_split(spark: SparkSession, folder: str) -> DataFrame:
    rows = Q.future_class_target(spark, folder).withColumnRenamed("next_period_class", "target")
    return splitting.three_way_split(rows, "target")


def _forecast_data(spark: SparkSession, folder: str, purpose: str) -> TR.ForecastData:
    return TR.prepare_forecast(Q.cleaned(spark, folder), new_work_dir(spark, purpose),
                               split_incomplete=True)


def _folder_id(folder: str) -> str:
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:16]


def home_dir(spark: SparkSession, folder: str) -> str:
    """Where the forecast models and the registry of a data folder are kept."""
    return os.path.join(checkpoint_root(spark), "models", _folder_id(folder))


def forecast_bundle(spark: SparkSession, folder: str) -> TR.Bundle:
    return model_home.serving_bundle(tables.readings(spark, folder), home_dir(spark, folder))


def index_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Alphabetical codes of the forecast classes seen in training."""
    split = _forecast_split(spark, folder)
    return models.index_labels(split.filter(F.col("split") == "train"), "target")


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every forecast feature of every row, scaled with training statistics."""
    split = files.load_or_build(spark, os.path.join(new_work_dir(spark, "standardize"), "split"),
                                lambda: _forecast_split(spark, folder))
    scaler = models.Scaler.fit(split.filter(F.col("split") == "train"), list(FE.FORECAST_FEATURES))
    return models.standardize_long(split, scaler)


def _fit_one(spark: SparkSession, folder: str, which: str) -> DataFrame:
    data = _forecast_data(spark, folder, f"fit-{which}")
    train, n = models.fitting_rows(data.train_scaled, "target", data.classes, data.features)
    train = train.cache()
    if which == "tree":
        model, name = models.fit_decision_tree(train), TR.TREE
    else:
        model, name = models.fit_logistic(train, n_rows=n), TR.LOGISTIC
    train.unpersist()
    test = models.assemble(data.scaled.filter(F.col("split") == "test"), data.features)
    p = models.predict_with_probabilities(model, test, data.classes, name)
    return p.select("device_id", "seq", F.col("target").alias("actual"), "prediction",
                    "probabilities")


def fit_decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Depth-5 tree on the forecast training rows; test predictions with probabilities."""
    return _fit_one(spark, folder, "tree")


def fit_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Multinomial logistic regression (C 0.1) on the forecast training rows."""
    return _fit_one(spark, folder, "logistic")


def _knn(spark: SparkSession, folder: str, *labels: str) -> tuple[DataFrame, TR.ForecastData]:
    data = _forecast_data(spark, folder, "knn")
    test = data.scaled.filter(F.col("split") == "test")
    return knn.knn_join(test, data.train_scaled, data.features, 7, n_keys=(*TR.KEYS, *labels)), data


def knn_join(spark: SparkSession, folder: str) -> DataFrame:
    """The 7 nearest training rows of every forecast test row."""
    nb, _ = _knn(spark, folder)
    return nb


def knn_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Distance-weighted vote of the 7 nearest training rows."""
    nb, data = _knn(spark, folder, "target")
    votes = knn.knn_vote(nb, None, data.classes, weights="distance", label="target")
    return votes.select(F.col("q_device_id").alias("device_id"), F.col("q_seq").alias("seq"),
                        "prediction", "probabilities")


def cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold accuracy of each forecast model over the scaled training rows."""
    data = _forecast_data(spark, folder, "cross-validate")
    return TR.cross_validate(data.folded(), data.classes, data.features, 5, 2, 0.1, 2000, "multinomial",
                             7, "distance", TR.KNN_FORECAST)


def train_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The forecast training job; registers the run and returns its metrics table."""
    run = model_home.retrain(tables.readings(spark, folder), tables.training_runs(spark, folder),
                             home_dir(spark, folder))
    return spark.read.parquet(os.path.join(run, "metrics"))


def retrain_and_register(spark: SparkSession, folder: str) -> DataFrame:
    """The retraining job; returns the whole registry, the new run marked as serving."""
    start, home = tables.training_runs(spark, folder), home_dir(spark, folder)
    model_home.retrain(tables.readings(spark, folder), start, home)
    return model_home.registry(spark, home, start)


def train_ward_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """The ward training job: per ward and model, its accuracy next to the fleet model's."""
    run = model_home.train_wards(tables.readings(spark, folder), tables.devices(spark, folder),
                                 tables.training_runs(spark, folder), home_dir(spark, folder))
    return spark.read.parquet(os.path.join(run, "comparison"))


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """The backtest job: weekly accuracy of models fitted on the weeks before."""
    return backtest.forecast_backtest(Q.cleaned(spark, folder), new_work_dir(spark, "backtest"))


def knn_forecast_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per forecast test row, the class probabilities of the three models side by side."""
    data = _forecast_data(spark, folder, "forecast-scores")
    return TR.scores_side_by_side(data, TR.fit_forecast_bundle(data))


def train_current_class(spark: SparkSession, folder: str) -> DataFrame:
    """The current-class training job; returns its accuracy table."""
    feats = FE.build_features(Q.cleaned(spark, folder))
    return TR.train_current_class(feats, new_work_dir(spark, "train-current"))


def live_readings(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.live_readings(tables.payloads(spark, folder))


def serving_features(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast features from each live reading alone, with the serving placeholders."""
    return scoring.serving_features(live_readings(spark, folder)).select(
        "device_id", "seq", *FE.FORECAST_FEATURES)


def score_models(spark: SparkSession, folder: str) -> DataFrame:
    """Every live reading scored by every model of the forecast bundle."""
    bundle = forecast_bundle(spark, folder)
    return bundle.score_readings(scoring.serving_features(live_readings(spark, folder)))


def promotion_check(spark: SparkSession, folder: str) -> DataFrame:
    """The promotion job: new forecast models against the forecasts that were served."""
    log, path = tables.prediction_log(spark, folder), os.path.join(new_work_dir(spark, "promotion"), "comparison")
    return files.load_or_build(spark, path, lambda: rescoring.promotion_check(log, forecast_bundle(spark, folder)))


def backfill_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The backfill job: adds missing predictions to a stored copy of the log and returns them."""
    work = new_work_dir(spark, "backfill")
    log = os.path.join(work, "prediction_log")
    tables.prediction_log(spark, folder).write.parquet(log)
    return rescoring.backfill_log(spark, log, forecast_bundle(spark, folder), work)


def score_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """What-if scoring of intensity 0..100, voltage 0 or 220 and hour 0..23."""
    bundle = forecast_bundle(spark, folder)
    grid = scoring.serving_features(scoring.scenario_grid(spark), hour_col="hour")
    scored = bundle.score(grid, keys=("intensity", "voltage_s", "hour_s"))
    return scored.select(F.col("intensity").cast("double").alias("intensity"),
                         F.col("voltage_s").cast("double").alias("voltage"),
                         F.col("hour_s").cast("int").alias("hour"), "model", "prediction",
                         "confidence")


def export_readings_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned readings as headed CSV and read them back.

    The export of a data folder always has the same place; an earlier one is
    moved aside.
    """
    target = os.path.join(checkpoint_root(spark), "exports", _folder_id(folder), "readings_csv")
    files.write_csv(Q.cleaned(spark, folder), target)
    schema = ("device_id bigint, seq bigint, timestamp string, light_intensity double, "
              "voltage double, class string")
    return files.read_csv(spark, target, schema)
