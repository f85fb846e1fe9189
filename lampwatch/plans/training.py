"""Training jobs: current-class and forecast classifiers, their bundle and metrics.

A bundle is a folder:

* ``tree/`` and ``logistic/``: MLlib models (``save`` / ``load``), absent if the
  training rows hold a single class, which is then always predicted;
* ``neighbours/``: the index of scaled training rows that the neighbour search reads;
* ``scaler/``: per-feature mean and population deviation;
* ``labels/``: class names with their codes;
* ``metrics/``: one row per model.

Rows are split exactly and reproducibly, scaled with training statistics only
and fitted with distributed MLlib estimators or the exact neighbour join.
"""

from __future__ import annotations

import json
import logging
import os
import time
from contextlib import contextmanager
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassificationModel, LogisticRegressionModel
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from lampwatch.operators import evaluation, features as FE, knn, models, registry, scoring, splitting
from lampwatch.session import new_work_dir
from lampwatch.sources.files import load_or_build, path_exists

TREE, LOGISTIC, KNN_FORECAST, KNN_CURRENT = ("Decision Tree", "Logistic Regression",
                                             "K-Nearest Neighbors", "KNN")
KEYS = ("device_id", "seq")

log = logging.getLogger(__name__)


@contextmanager
def _phase(name: str):
    start = time.time()
    yield
    log.info("%s took %.1fs", name, time.time() - start)

#: Deviations from the mean that stand for an infinite feature.
FAR = 10.0


@dataclass
class Bundle:
    """Fitted models with the statistics needed to score new rows."""

    features: list[str]
    classes: list[str]
    scaler: models.Scaler
    tree: DecisionTreeClassificationModel | None
    logistic: LogisticRegressionModel | None
    neighbours: knn.NeighbourIndex
    knn_weights: str
    knn_name: str
    metrics: DataFrame | None = None

    def save(self, path: str) -> None:
        spark = self.neighbours.cells.sparkSession
        if self.tree is not None:
            self.tree.write().overwrite().save(os.path.join(path, "tree"))
            self.logistic.write().overwrite().save(os.path.join(path, "logistic"))
        self.neighbours.save(os.path.join(path, "neighbours"))
        self.scaler.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(path, "scaler"))
        spark.createDataFrame(list(enumerate(self.classes)), "code int, label string") \
            .coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "labels"))
        if self.metrics is not None:
            self.metrics.coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "metrics"))
        meta = {"features": self.features, "knn_k": self.neighbours.k, "knn_weights": self.knn_weights,
                "knn_name": self.knn_name}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1) \
            .write.mode("overwrite").text(os.path.join(path, "meta"))  # last: the bundle is whole

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Bundle":
        meta = json.loads(spark.read.text(os.path.join(path, "meta")).first()[0])
        labels = spark.read.parquet(os.path.join(path, "labels")).orderBy("code").collect()
        metrics_path = os.path.join(path, "metrics")
        fitted = path_exists(spark, os.path.join(path, "tree"))
        return Bundle(
            features=meta["features"], classes=[r.label for r in labels],
            scaler=models.Scaler.from_frame(spark.read.parquet(os.path.join(path, "scaler"))),
            tree=DecisionTreeClassificationModel.load(os.path.join(path, "tree")) if fitted else None,
            logistic=LogisticRegressionModel.load(os.path.join(path, "logistic")) if fitted else None,
            neighbours=knn.NeighbourIndex.load(spark, os.path.join(path, "neighbours"), meta["features"], meta["knn_k"]),
            knn_weights=meta["knn_weights"], knn_name=meta["knn_name"],
            metrics=spark.read.parquet(metrics_path) if path_exists(spark, metrics_path) else None)

    def score(self, rows: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
        """One row per input row and model: prediction, confidence and probabilities.

        ``rows`` hold the unscaled features; rows with a missing feature are
        skipped.  An infinite feature counts as ``FAR`` deviations from the mean.
        The features are stored first, so that the models don't each compute them.
        """
        return self._score_stored(_stored_features(rows.select(*keys, *self.features)), keys)

    def score_readings(self, readings: DataFrame) -> DataFrame:
        """``score`` with each reading's time and unscaled inputs.

        The readings are stored once, for the models and for what is echoed.
        """
        stored = _stored_features(readings.select(*KEYS, "timestamp", "timestamp_str", *self.features))
        return scoring.scored_output(self._score_stored(stored, KEYS), stored)

    def _score_stored(self, stored: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        if self.tree is None:
            only, names = F.lit(self.classes[0]), F.array(*[F.lit(n) for n in (TREE, LOGISTIC, self.knn_name)])
            return present(stored, self.features).select(
                *keys, F.explode(names).alias("model"), only.alias("prediction"), F.lit(100.0).alias("confidence"),
                F.create_map(only, F.lit(1.0)).alias("probabilities"))
        inputs = self.scaler.transform(present(stored, self.features)).withColumns(
            {c: F.when(F.abs(F.col(c)) == float("inf"), F.signum(c) * FAR).otherwise(F.col(c))
             for c in self.features})
        scaled = models.assemble(inputs, self.features)
        out = []
        for name, model in ((TREE, self.tree), (LOGISTIC, self.logistic)):
            p = models.predict_with_probabilities(model, scaled, self.classes, name)
            out.append(p.select(*keys, "model", "prediction", "confidence", "probabilities"))
        votes = knn.knn_vote(knn.find_neighbours(self.neighbours, inputs, keys), None, self.classes,
                             q_keys=keys, weights=self.knn_weights)
        out.append(votes.select(*[F.col(f"q_{k}").alias(k) for k in keys],
                                F.lit(self.knn_name).alias("model"), "prediction", "confidence",
                                "probabilities"))
        scored = out[0].unionByName(out[1]).unionByName(out[2])
        return scored


def _stored_features(rows: DataFrame) -> DataFrame:
    return load_or_build(rows.sparkSession, os.path.join(new_work_dir(rows.sparkSession, "score"), "features"),
                         lambda: rows)


def present(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows without a missing value in ``cols``."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return df.filter(cond)


def fit_models(train_scaled: DataFrame, classes: list[str], feats: list[str], tree_leaf: int,
             lr_c: float, lr_iter: int, lr_family: str):
    data, n = models.fitting_rows(train_scaled, "target", classes, feats)
    data = data.cache()
    tree = models.fit_decision_tree(data, min_per_leaf=tree_leaf)
    logistic = models.fit_logistic(data, c=lr_c, max_iter=lr_iter, family=lr_family, n_rows=n)
    data.unpersist()
    return tree, logistic


def predict_all(rows: DataFrame, train_scaled: DataFrame, classes: list[str], feats: list[str],
                 tree, logistic, k: int, weights: str, knn_name: str,
                 group: str | None = None, extra: tuple[str, ...] = (), others: bool = False,
                 index: knn.NeighbourIndex | None = None) -> DataFrame:
    """(model, actual, predicted, probabilities, keys, extra) for scaled ``rows``.

    ``group`` and ``others`` limit which training rows are neighbours; see ``knn_join``.
    ``index`` is the labelled index of the training rows if there is one already.
    """
    gcols = [group] if group else []
    out = []
    if tree is not None:
        assembled = models.assemble(rows, feats)
        for name, model in ((TREE, tree), (LOGISTIC, logistic)):
            p = models.predict_with_probabilities(model, assembled, classes, name)
            out.append(p.select(*gcols, *KEYS, *extra, "model", F.col("target").alias("actual"),
                                F.col("prediction").alias("predicted"), "probabilities"))
    index = index or labelled_index(train_scaled, feats, k, group, others)
    nb = knn.find_neighbours(index, rows, KEYS, group, others)
    votes = knn.knn_vote(nb, None, classes, weights=weights, group=group)
    actual = rows.select(*gcols, *[F.col(c).alias(f"q_{c}") for c in KEYS],
                         F.col("target").alias("actual"), *extra)
    kv = votes.join(actual, [*gcols, *[f"q_{c}" for c in KEYS]])
    out.append(kv.select(*gcols, *[F.col(f"q_{c}").alias(c) for c in KEYS], *extra,
                         F.lit(knn_name).alias("model"), "actual",
                         F.col("prediction").alias("predicted"), "probabilities"))
    res = out[0]
    for o in out[1:]:
        res = res.unionByName(o)
    return res


def cross_validate(folded: DataFrame, classes: list[str], feats: list[str], k_folds: int,
                   tree_leaf: int, lr_c: float, lr_iter: int, lr_family: str,
                   knn_k: int, knn_weights: str, knn_name: str, parallelism: int = 4
                   ) -> DataFrame:
    """(model, fold_accuracy, crossval_mean, crossval_std) over stratified folds.

    The tree and the logistic regression are refitted per fold, several folds
    at once (like MLlib's ``CrossValidator(parallelism=...)``); the neighbour
    search runs all folds in one job, each query fold meeting only the
    training rows of the other folds.  A fold is judged at once, while its rows are cached.
    """
    folded = folded.cache()

    def one_fold(f: int) -> list[Row]:
        fit_rows = folded.filter(F.col("fold") != f)
        held = folded.filter(F.col("fold") == f)
        tree, logistic = fit_models(fit_rows, classes, feats, tree_leaf, lr_c, lr_iter, lr_family)
        assembled = models.assemble(held, feats)
        out = []
        for name, model in ((TREE, tree), (LOGISTIC, logistic)):
            p = models.predict_with_probabilities(model, assembled, classes, name)
            out.append(p.select(F.lit(f).alias("fold"), F.col("model"),
                                F.col("target").alias("actual"),
                                F.col("prediction").alias("predicted")))
        return evaluation.accuracy(out[0].unionByName(out[1]), by=("model", "fold")).collect()

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, k_folds))) as pool:
        fitted = [row for rows in pool.map(one_fold, range(k_folds)) for row in rows]
    folded.unpersist()
    kv = predict_all(folded, folded, classes, feats, None, None, knn_k, knn_weights, knn_name, group="fold", others=True)
    acc = evaluation.accuracy(kv, by=("model", "fold")).unionByName(
        folded.sparkSession.createDataFrame(fitted, "model string, fold int, n long, accuracy double"))
    return (acc.groupBy("model")
            .agg(F.array_sort(F.collect_list(F.struct("fold", "accuracy"))).alias("_f"),
                 F.avg("accuracy").alias("crossval_mean"),
                 F.stddev_pop("accuracy").alias("crossval_std"))
            .select("model", F.transform("_f", lambda x: x["accuracy"]).alias("fold_accuracy"),
                    "crossval_mean", "crossval_std"))


@dataclass
class ForecastData:
    """The forecast table split, folded and scaled with training statistics."""

    split: DataFrame
    scaled: DataFrame
    train: DataFrame
    classes: list[str]
    scaler: models.Scaler
    features: list[str]
    folder: str
    seed: int

    @property
    def train_scaled(self) -> DataFrame:
        return self.scaled.filter(F.col("split") == "train")

    def folded(self) -> DataFrame:
        """The scaled training rows with their ``fold``, which is stored when first asked for."""
        rows = load_or_build(self.split.sparkSession, os.path.join(self.folder, "split"))
        folds = load_or_build(self.split.sparkSession, os.path.join(self.folder, "folds"),
                              lambda: splitting.stratified_folds(
                                  rows.filter(F.col("split") == "train").select(*KEYS, "target"),
                                  "target", 5, self.seed).select(*KEYS, "fold"))
        return self.train_scaled.join(folds, list(KEYS))


def prepare_forecast(cleaned: DataFrame, out_dir: str, horizon: int = 3, seed: int = 42,
                     split_incomplete: bool = False) -> ForecastData:
    """Build (or reuse) the stored forecast table and its split, and scale it.

    Rows with a missing feature are dropped before the split.  With
    ``split_incomplete`` they are dropped after it, so the sides are those of a
    split of the whole forecast table.  Labels are coded and features scaled on
    train only.
    """
    spark = cleaned.sparkSession
    feats = list(FE.FORECAST_FEATURES)
    with _phase("forecast table"):
        forecast = load_or_build(spark, os.path.join(out_dir, "forecast"),
                                 lambda: FE.future_class_target(cleaned, horizon))
    rows = forecast.withColumnRenamed("next_period_class", "target")
    if not split_incomplete:
        rows = present(rows, feats)
    with _phase("split"):
        split = load_or_build(spark, os.path.join(out_dir, "split"),
                              lambda: splitting.three_way_split(rows, "target", seed))
    return scaled_by_training(split, feats, out_dir, seed)


def scaled_by_training(split: DataFrame, feats: list[str], folder: str, seed: int = 42) -> ForecastData:
    """Code the labels and scale the features of split rows by what the training side holds."""
    train = split.filter(F.col("split") == "train")
    classes = [r.label for r in models.index_labels(train, "target").orderBy("code").collect()]
    scaler = models.Scaler.fit(train, feats)
    split, train = present(split, feats), present(train, feats)
    return ForecastData(split, scaler.transform(split), train, classes, scaler, feats, folder, seed)


def labelled_index(train_scaled: DataFrame, feats: list[str], k: int, group: str | None = None,
                   others: bool = False) -> knn.NeighbourIndex:
    """The neighbour index of some training rows, each with its class as ``label``."""
    return knn.build_index(train_scaled.withColumnRenamed("target", "label"), feats, k, (*KEYS, "label"),
                           group, others)


def fit_forecast_bundle(data: ForecastData) -> Bundle:
    """Fit the three forecast models on the scaled training rows."""
    with _phase("fit tree and logistic regression"):
        tree, logistic = (None, None) if len(data.classes) == 1 else fit_models(
            data.train_scaled, data.classes, data.features, 2, 0.1, 2000, "multinomial")
    return Bundle(data.features, data.classes, data.scaler, tree, logistic,
                  labelled_index(data.train_scaled, data.features, 7), "distance", KNN_FORECAST)


def scores_side_by_side(data: ForecastData, bundle: Bundle) -> DataFrame:
    """Per test row its class and one map of class probabilities per model."""
    test = data.scaled.filter(F.col("split") == "test")
    preds = predict_all(test, data.train_scaled, data.classes, data.features, bundle.tree,
                         bundle.logistic, bundle.neighbours.k, bundle.knn_weights, bundle.knn_name,
                         index=bundle.neighbours)
    columns = {"knn": KNN_FORECAST, "decision_tree": TREE, "logistic_regression": LOGISTIC}
    return preds.groupBy(*KEYS, "actual").agg(
        *[F.first(F.when(F.col("model") == name, F.col("probabilities")), ignorenulls=True)
          .alias(column) for column, name in columns.items()])


def forecast_bundle(cleaned: DataFrame, out_dir: str) -> Bundle:
    """The stored forecast bundle under ``out_dir/bundle``, fitted and stored if absent."""
    spark = cleaned.sparkSession
    path = os.path.join(out_dir, "bundle")
    if path_exists(spark, os.path.join(path, "meta", "_SUCCESS")):
        return Bundle.load(spark, path)
    data = prepare_forecast(cleaned, out_dir)
    fit_forecast_bundle(data).save(path)
    return Bundle.load(spark, path)


def train_forecast(cleaned: DataFrame, out_dir: str, horizon: int = 3, seed: int = 42,
                   table_dir: str | None = None, run_id: int | None = None) -> DataFrame:
    """Fit and evaluate the three forecast classifiers; store the bundle and reports.

    ``table_dir`` (default ``out_dir``) holds the forecast table, its split and
    folds, which are reused when present.  Writes under ``out_dir``:
    ``bundle/``, ``metrics``, ``reports``, ``confusion``, ``importances`` and,
    last of all, ``registry`` with one row per model.  Returns the stored
    metrics table.
    """
    spark = cleaned.sparkSession
    data = prepare_forecast(cleaned, table_dir or out_dir, horizon, seed)
    bundle = fit_forecast_bundle(data)
    feats, classes = data.features, data.classes
    train_s = data.train_scaled
    held = data.scaled.filter(F.col("split").isin("validation", "test"))
    with _phase("predict validation and test"):
        preds = predict_all(held, train_s, classes, feats, bundle.tree, bundle.logistic, 7,
                             "distance", KNN_FORECAST, extra=("split",), index=bundle.neighbours).cache()
        preds.count()
    test = preds.filter(F.col("split") == "test")
    val = preds.filter(F.col("split") == "validation")
    cm = evaluation.confusion_matrix(test).cache()
    with _phase("cross-validation"):
        cv = cross_validate(data.folded(), classes, feats, 5, 2, 0.1,
                            2000, "multinomial", 7, "distance", KNN_FORECAST)
        cv = cv.cache()
        cv.count()
    acc = evaluation.accuracy(test)
    val_acc = evaluation.accuracy(val).select("model", F.col("accuracy").alias("validation_acc"))
    metrics = (acc.join(evaluation.weighted_metrics(cm), "model")
               .join(evaluation.auc_ovr(test), "model")
               .join(evaluation.outcome_counts(cm), "model")
               .join(val_acc, "model", "left")
               .join(cv.select("model", "crossval_mean", "crossval_std"), "model", "left")
               .withColumn("weighted_score", registry.weighted_score()))
    best = F.row_number().over(Window.orderBy(F.desc("weighted_score"),
                                              registry.model_order("model")))
    metrics = (metrics.withColumn("is_best", best == 1)
               .select("model", "accuracy", "precision", "recall", "f1", "auc_roc", "tp", "tn",
                       "fp", "fn", "validation_acc", "crossval_mean", "crossval_std",
                       "weighted_score", "is_best"))
    with _phase("write metrics and reports"):
        metrics.write.mode("overwrite").parquet(os.path.join(out_dir, "metrics"))
        metrics = spark.read.parquet(os.path.join(out_dir, "metrics"))
        evaluation.classification_report(cm).write.mode("overwrite").parquet(
            os.path.join(out_dir, "reports"))
        cm.write.mode("overwrite").parquet(os.path.join(out_dir, "confusion"))
        imp = list(zip(feats, [float(x) for x in bundle.tree.featureImportances.toArray()]))
        spark.createDataFrame(imp, "feature string, importance double").write.mode(
            "overwrite").parquet(os.path.join(out_dir, "importances"))
        bundle.metrics = metrics
        bundle.save(os.path.join(out_dir, "bundle"))
        _write_registry_rows(spark, metrics, "forecast", "fleet", data.train, data.split, imp,
                         os.path.join(out_dir, "registry"), run_id or int(time.time() * 1000))
    preds.unpersist()
    cm.unpersist()
    cv.unpersist()
    return metrics


# Hyper-parameters of the forecast models, as stored in the registry.
FORECAST_PARAMS = {
    TREE: {"max_depth": 5, "min_samples_leaf": 2, "criterion": "gini"},
    LOGISTIC: {"C": 0.1, "max_iter": 2000, "penalty": "l2", "multi_class": "multinomial"},
    KNN_FORECAST: {"n_neighbors": 7, "weights": "distance"},
}


def _params() -> F.Column:
    expr = F.lit("{}")
    for name, params in FORECAST_PARAMS.items():
        expr = F.when(F.col("model") == name, F.lit(json.dumps(params))).otherwise(expr)
    return expr


def _write_registry_rows(spark: SparkSession, metrics: DataFrame, task: str, scope: str,
                     train: DataFrame, split: DataFrame, importances, path: str,
                     run_id: int) -> None:
    n_train = train.count()
    n_test = split.filter(F.col("split") == "test").count()
    imp_map = F.create_map(*[x for f, v in importances for x in (F.lit(f), F.lit(v))])
    registry_rows(metrics.withColumns({
        "run_id": F.lit(run_id), "scope": F.lit(scope), "n_train": F.lit(n_train), "n_test": F.lit(n_test),
        "importances": imp_map}), task).write.mode("overwrite").parquet(path)


def registry_rows(metrics: DataFrame, task: str) -> DataFrame:
    """Metrics per run, scope and model in the columns of the model registry."""
    return metrics.select(
        F.col("run_id").cast("long").alias("run_id"), F.lit(task).alias("task"), "scope",
        F.current_timestamp().cast("timestamp_ntz").alias("trained_at"), "model",
        "accuracy", "precision", "recall", "f1", "auc_roc", "tp", "tn", "fp", "fn",
        "validation_acc", "crossval_mean", "crossval_std",
        F.col("n_train").cast("int").alias("n_train"), F.col("n_test").cast("int").alias("n_test"),
        _params().alias("params"),
        F.when(F.col("model") == TREE, F.col("importances")).alias("feature_importances"))


def train_current_class(feature_table: DataFrame, out_dir: str, seed: int = 42) -> DataFrame:
    """Fit tree, kNN (k 5, equal votes) and logistic regression (C 1) on 14 features.

    Rows with a missing feature are dropped; classes are coded over all rows;
    80/20 exact split; train-only scaling.  Returns (model, accuracy, rank,
    n_train, n_test) and stores the bundle and the accuracy table.
    """
    spark = feature_table.sparkSession
    feats = list(FE.CURRENT_CLASS_FEATURES)
    rows = present(feature_table, feats).withColumnRenamed("class", "target")
    classes = [r.label for r in models.index_labels(rows, "target").orderBy("code").collect()]
    split = load_or_build(spark, os.path.join(out_dir, "split"),
                          lambda: splitting.stratified_assign(
                              rows.select(*KEYS, *feats, "target"), "target", 0.2, seed, "split"))
    train = split.filter(F.col("split") == "train")
    scaler = models.Scaler.fit(train, feats)
    scaled = scaler.transform(split).cache()
    train_s = scaled.filter(F.col("split") == "train")
    test_s = scaled.filter(F.col("split") == "test")
    tree, logistic = fit_models(train_s, classes, feats, 1, 1.0, 1000, "auto")
    index = labelled_index(train_s, feats, 5)
    preds = predict_all(test_s, train_s, classes, feats, tree, logistic, 5, "uniform",
                         KNN_CURRENT, index=index)
    acc = evaluation.accuracy(preds)
    n_train, n_test = train.count(), split.filter(F.col("split") == "test").count()
    order = {TREE: 0, KNN_CURRENT: 1, LOGISTIC: 2}
    tie = F.lit(3)
    for name, i in reversed(list(order.items())):
        tie = F.when(F.col("model") == name, F.lit(i)).otherwise(tie)
    w = Window.orderBy(F.desc("accuracy"), tie)
    table = acc.select("model", "accuracy", F.row_number().over(w).cast("int").alias("rank"),
                       F.lit(n_train).cast("long").alias("n_train"),
                       F.lit(n_test).cast("long").alias("n_test"))
    table.write.mode("overwrite").parquet(os.path.join(out_dir, "accuracy"))
    table = spark.read.parquet(os.path.join(out_dir, "accuracy"))
    Bundle(feats, classes, scaler, tree, logistic, index, "uniform", KNN_CURRENT,
           None).save(os.path.join(out_dir, "bundle"))
    verdict = (table.agg(F.max("accuracy").alias("best_accuracy"))
               .withColumn("verdict", F.when(F.col("best_accuracy") > 0.95, "too high")
                           .when(F.col("best_accuracy") < 0.7, "too low").otherwise("realistic")))
    verdict.write.mode("overwrite").parquet(os.path.join(out_dir, "verdict"))
    scaled.unpersist()
    return table
