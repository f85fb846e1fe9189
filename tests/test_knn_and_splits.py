"""Exact neighbour search against brute force, exact split sizes and chunked series."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lampwatch.operators import series, splitting, features

FEATS = ["a", "b", "c"]


def _points(spark, n, seed, dup_every=0):
    rng = np.random.default_rng(seed)
    x = np.round(rng.normal(size=(n, 3)), 2)
    if dup_every:
        x[::dup_every] = x[0]
    # odd rows: a missing feature takes no part
    rows = [(1 + i % 4, i, *map(float, x[i])) for i in range(n)]
    rows.append((9, 10_000, None, 0.0, 0.0))
    return spark.createDataFrame(rows, "device_id long, seq long, a double, b double, c double"), x


def _brute(q, t, k):
    out = {}
    for qi, qv in q.items():
        d = sorted((round(float(np.sqrt(((qv - tv) ** 2).sum())), 9), tk) for tk, tv in t.items())
        out[qi] = [tk for _, tk in d[:k]]
    return out


def test_split_sizes_hold_under_any_partitioning(spark):
    rows = [(d, s, ["Malam", "Senja", "Siang"][(s * 7 + d) % 3] if s % 11 else "Siang")
            for d in range(5) for s in range(1000)]
    df = spark.createDataFrame(rows, "device_id long, seq long, label string")
    a = splitting.stratified_split(df)
    b = splitting.stratified_split(df.repartition(13))
    assert a.exceptAll(b).count() == 0
    n = df.count()
    assert a.filter("split = 'test'").count() == int(np.ceil(0.2 * n))
    folds = splitting.stratified_folds(df, "label", 5)
    per = folds.groupBy("label", "fold").count().groupBy("label").agg(
        (F.max("count") - F.min("count")).alias("spread")).collect()
    assert all(r.spread <= 1 for r in per)


def test_chunked_series_equals_plain_window(spark):
    rng = np.random.default_rng(5)
    rows = []
    for d, n in ((1, 500), (2, 3), (3, 40)):
        seqs = sorted(rng.choice(100_000, size=n, replace=False))
        for s in seqs:
            v = float(rng.choice([0.0, 220.0, 220.0]))
            i = None if rng.random() < 0.05 else float(rng.integers(0, 100))
            rows.append((d, int(s), i, v, "Malam" if v else "Siang"))
    df = spark.createDataFrame(rows, "device_id long, seq long, light_intensity double, voltage double, class string")
    small = features.history_features(df, target="class", chunk_rows=7, bucket_width=1000)
    big = features.history_features(df, target="class")
    assert small.count() == df.count()
    assert small.exceptAll(big).count() == 0
    w = Window.partitionBy("device_id").orderBy("seq")
    plain = df.withColumn("m", F.avg("light_intensity").over(w.rowsBetween(-2, 0)))
    joined = small.join(plain.select("device_id", "seq", "m"), ["device_id", "seq"])
    assert joined.filter(~F.col("m").eqNullSafe(F.col("intensity_rolling_mean"))).count() == 0
    pos = series.with_positions(df, bucket_width=1000)
    plain_rank = df.withColumn("rn", F.row_number().over(w))
    assert pos.join(plain_rank, ["device_id", "seq"]).filter("pos != rn").count() == 0
