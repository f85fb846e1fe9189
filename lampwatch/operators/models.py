"""Model operators: label codes, train-only scaling, MLlib tree and logistic regression.

Only statistics and model parameters reach the Spark driver: the scaler is
one aggregate row, and fitting is MLlib's distributed training.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.ml.classification import (DecisionTreeClassificationModel, DecisionTreeClassifier,
                                       LogisticRegression, LogisticRegressionModel)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lampwatch.session import new_work_dir

#: Rows of a partition that a fit reads, once there are more partitions than cores.
PARTITION_ROWS = 1 << 19


def index_labels(train: DataFrame, label: str) -> DataFrame:
    """(label, code): classes seen in ``train``, coded 0.. in ascending binary order."""
    classes = train.select(F.col(label).alias("label")).filter(F.col("label").isNotNull()).distinct()
    return classes.withColumn("code", (F.row_number().over(Window.orderBy("label")) - 1).cast("int"))


@dataclass
class Scaler:
    """Per-feature mean and population deviation (0 replaced by 1)."""

    features: list[str]
    means: list[float]
    stds: list[float]

    @staticmethod
    def fit(train: DataFrame, features: list[str]) -> "Scaler":
        aggs = []
        for c in features:
            aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
        row = train.agg(*aggs).first()
        means = [float(row[f"m_{c}"]) if row[f"m_{c}"] is not None else 0.0 for c in features]
        stds = []
        for c in features:
            s = row[f"s_{c}"]
            stds.append(1.0 if s is None or s == 0 else float(s))
        return Scaler(list(features), means, stds)

    def column(self, c: str) -> F.Column:
        i = self.features.index(c)
        return (F.col(c) - F.lit(self.means[i])) / F.lit(self.stds[i])

    def transform(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Replace (or add with ``prefix``) each feature by its scaled value."""
        out = df
        for c in self.features:
            out = out.withColumn(prefix + c, self.column(c))
        return out

    def to_frame(self, spark) -> DataFrame:
        rows = list(zip(self.features, self.means, self.stds))
        return spark.createDataFrame(rows, "feature string, mean double, std double")

    @staticmethod
    def from_frame(frame: DataFrame) -> "Scaler":
        rows = frame.collect()
        return Scaler([r.feature for r in rows], [r.mean for r in rows], [r.std for r in rows])


def standardize_long(df: DataFrame, scaler: Scaler, keys: tuple[str, ...] = ("device_id", "seq")
                     ) -> DataFrame:
    """(keys, feature, value) with every feature scaled; missing stays missing."""
    scaled = scaler.transform(df.select(*keys, *scaler.features))
    stack = ", ".join(f"'{c}', `{c}`" for c in scaler.features)
    return scaled.selectExpr(*keys, f"stack({len(scaler.features)}, {stack}) as (feature, value)")


def with_label_index(df: DataFrame, label: str, classes: list[str], out: str = "label_idx"
                     ) -> DataFrame:
    """Add the 0-based code of ``label`` among ``classes`` (NULL when unknown)."""
    expr = F.lit(None).cast("double")
    for i, name in reversed(list(enumerate(classes))):
        expr = F.when(F.col(label) == name, F.lit(float(i))).otherwise(expr)
    return df.withColumn(out, expr)


def assemble(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error").transform(df)


def fitting_rows(train: DataFrame, label: str, classes: list[str], features: list[str]) -> tuple[DataFrame, int]:
    """Only what a fit reads, ``features`` and ``label_idx``, and the number of rows.

    A fit passes over them again and again, so no partition may grow with the table.
    """
    n = train.count()
    rows = assemble(with_label_index(train, label, classes), features).select("features", "label_idx")
    parts = -(-n // PARTITION_ROWS)
    return (rows.repartition(parts) if parts > train.sparkSession.sparkContext.defaultParallelism else rows), n


def fit_decision_tree(train: DataFrame, max_depth: int = 5, min_per_leaf: int = 2,
                      max_bins: int = 128, seed: int = 42) -> DecisionTreeClassificationModel:
    """Gini tree of depth ``max_depth`` with at least ``min_per_leaf`` rows per leaf."""
    dt = DecisionTreeClassifier(featuresCol="features", labelCol="label_idx", maxDepth=max_depth,
                                minInstancesPerNode=min_per_leaf, maxBins=max_bins,
                                impurity="gini", seed=seed)
    return dt.fit(train)


def fit_logistic(train: DataFrame, c: float = 0.1, max_iter: int = 2000,
                 family: str = "multinomial", n_rows: int | None = None) -> LogisticRegressionModel:
    """L2 logistic regression with inverse strength ``c`` on the summed loss.

    MLlib averages the loss, so its ``regParam`` is ``1 / (c * n)``.  The training summary of
    a model with two classes holds the session, which can't be sent to tasks once a query was
    observed in it.  Such a model is stored and loaded, which leaves the summary behind.
    """
    n = n_rows if n_rows is not None else train.count()
    lr = LogisticRegression(featuresCol="features", labelCol="label_idx", family=family,
                            regParam=1.0 / (c * max(n, 1)), elasticNetParam=0.0,
                            maxIter=max_iter, standardization=False, tol=1e-5)
    model = lr.fit(train)
    if model.numClasses > 2:
        return model
    path = os.path.join(new_work_dir(train.sparkSession, "logistic"), "model")
    model.save(path)
    return LogisticRegressionModel.load(path)


def predict_with_probabilities(model, df: DataFrame, classes: list[str], name: str) -> DataFrame:
    """Rows of ``df`` with ``model``, ``prediction`` (class name), ``probabilities`` map
    and ``confidence`` = 100 x the largest probability."""
    labels = F.array(*[F.lit(c) for c in classes])
    out = model.transform(df)
    probs = vector_to_array("probability")
    return (out.withColumn("_p", probs)
            .withColumn("probabilities", F.map_from_arrays(labels, F.col("_p")))
            .withColumn("prediction_name", F.element_at(labels, F.col("prediction").cast("int") + 1))
            .withColumn("confidence", F.lit(100.0) * F.array_max("_p"))
            .withColumn("model", F.lit(name))
            .drop("_p", "rawPrediction", "probability", "prediction")
            .withColumnRenamed("prediction_name", "prediction"))
