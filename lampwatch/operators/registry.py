"""Model-registry reports: leaderboards, best models, verdicts and importances.

The registry has one row per (run_id, model); the windows here are
partitioned by run, and a run holds only a few models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Tie order of models with equal accuracy: tree, logistic regression, kNN.
MODEL_ORDER = ("Decision Tree", "Logistic Regression", "K-Nearest Neighbors")

# Weights of the combined score: accuracy, F1, validation accuracy, CV mean.
SCORE_WEIGHTS = {"accuracy": 0.3, "f1": 0.3, "validation_acc": 0.2, "crossval_mean": 0.2}


def model_order(model: str = "model", order: tuple[str, ...] = MODEL_ORDER) -> F.Column:
    expr = F.lit(len(order))
    for i, name in reversed(list(enumerate(order))):
        expr = F.when(F.col(model) == name, F.lit(i)).otherwise(expr)
    return expr


def model_leaderboard(runs: DataFrame, order: tuple[str, ...] = MODEL_ORDER) -> DataFrame:
    """Rank models within each run by descending accuracy (gapless, fixed tie order)."""
    w = Window.partitionBy("run_id").orderBy(F.desc("accuracy"), model_order("model", order),
                                             F.col("model"))
    return runs.withColumn("rank", F.row_number().over(w).cast("int"))


def weighted_score() -> F.Column:
    expr = None
    for name, weight in SCORE_WEIGHTS.items():
        term = F.lit(weight) * F.col(name)
        expr = term if expr is None else expr + term
    return expr


def best_model_weighted(runs: DataFrame) -> DataFrame:
    """Per run, the model with the highest weighted score (ties: better leaderboard rank)."""
    ranked = model_leaderboard(runs).withColumn("weighted_score", weighted_score())
    w = Window.partitionBy("run_id").orderBy(F.desc("weighted_score"), "rank")
    return (ranked.withColumn("_pick", F.row_number().over(w)).filter("_pick = 1")
            .select("run_id", "model", "weighted_score"))


def best_model_summary(runs: DataFrame) -> DataFrame:
    """Per run: rank-1 model and accuracy, mean F1 of all models, model count."""
    ranked = model_leaderboard(runs)
    best = F.min_by(F.struct("model", "accuracy"), F.col("rank"))
    return (ranked.groupBy("run_id")
            .agg(best.alias("_best"), F.avg("f1").alias("mean_f1"),
                 F.count(F.lit(1)).alias("n_models"), F.min("task").alias("task"))
            .select("run_id", F.col("_best.model").alias("best_model"),
                    F.col("_best.accuracy").alias("best_accuracy"), "mean_f1", "n_models", "task"))


def accuracy_verdict(runs: DataFrame, high: float = 0.95, low: float = 0.7,
                     excellent_below: float = 0.9) -> DataFrame:
    """Judge each run's best accuracy; forecast runs also get a realism rating."""
    s = best_model_summary(runs)
    acc = F.col("best_accuracy")
    return s.select(
        "run_id", "task", "best_accuracy",
        F.when(acc > high, "too high").when(acc < low, "too low").otherwise("realistic")
        .alias("verdict"),
        F.when(F.col("task") == "forecast",
               F.when(acc < excellent_below, "Excellent").otherwise("Good")).alias("realism"))


def top_feature_importances(runs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest importances of each model that has them (ties: feature name)."""
    exploded = (runs.filter(F.col("feature_importances").isNotNull())
                .select("run_id", "model",
                        F.explode("feature_importances").alias("feature", "importance")))
    w = Window.partitionBy("run_id", "model").orderBy(F.desc("importance"), "feature")
    return (exploded.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= n)
            .select("run_id", "model", "rank", "feature", "importance"))


def attach_model_metrics(preds: DataFrame, runs: DataFrame, task: str = "forecast",
                         scope: str = "fleet") -> DataFrame:
    """Prediction volume per served model next to its latest stored metrics.

    Models without a registry row for ``task`` and ``scope`` are skipped.
    """
    volume = preds.groupBy("model").agg(F.count(F.lit(1)).alias("n_predictions"))
    latest = (runs.filter((F.col("task") == task) & (F.col("scope") == scope))
              .groupBy("model")
              .agg(F.max(F.struct("trained_at", "run_id", "accuracy", "f1", "validation_acc"))
                   .alias("_m"))
              .select("model", "_m.run_id", "_m.accuracy", "_m.f1", "_m.validation_acc"))
    return volume.join(latest, "model", "inner").select(
        "model", "n_predictions", "run_id", "accuracy", "f1", "validation_acc")
