"""What the models read while they are fitted."""

from pyspark.sql import Observation
from pyspark.sql import functions as F

from lampwatch.operators import models
from lampwatch.plans import training


def _rows(spark, n):
    return spark.range(n).select(F.lit(1).cast("long").alias("device_id"), F.col("id").alias("seq"), F.col("id").cast("double").alias("a"),
                                 F.when(F.col("id") % 2 == 0, "Malam").otherwise("Siang").alias("target"), F.lit("train").alias("split"))


def test_partitions_do_not_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(models, "PARTITION_ROWS", 10)
    rows, n = models.fitting_rows(_rows(spark, 5000), "target", ["Malam", "Siang"], ["a"])
    assert rows.columns == ["features", "label_idx"] and n == 5000
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 5000 and max(sizes) <= 20


def test_folds_are_judged_before_the_result_is_read(spark):
    """Reading the result doesn't predict the held-out rows again, when they are no longer cached."""
    folded = _rows(spark, 60).withColumn("fold", (F.col("seq") % 3 % 2).cast("int"))
    result = training.cross_validate(folded, ["Malam", "Siang"], ["a"], 2, 2, 0.1, 20, "multinomial", 3, "distance", "kNN")
    assert "rawPrediction" not in result._jdf.queryExecution().analyzed().toString()
    assert {(r.model, len(r.fold_accuracy)) for r in result.collect()} == {
        (training.TREE, 2), (training.LOGISTIC, 2), ("kNN", 2)}


def test_a_model_of_two_classes_scores_after_an_observed_query(spark):
    rows = _rows(spark, 60)
    seen = Observation()
    rows.observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 60
    model = models.fit_logistic(models.fitting_rows(rows, "target", ["Malam", "Siang"], ["a"])[0], max_iter=20)
    scored = models.predict_with_probabilities(model, models.assemble(rows, ["a"]), ["Malam", "Siang"], training.LOGISTIC)
    assert {r.prediction for r in scored.collect()} <= {"Malam", "Siang"}
