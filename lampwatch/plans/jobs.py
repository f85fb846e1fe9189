"""Batch jobs that store their tables and reports.

Each job writes into ``out_dir`` (a folder of Parquet tables) and returns the
stored main table, read back, so later steps start from the written copy
rather than recomputing the lineage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lampwatch.operators import (analytics, cleaning, features, labeling, monitoring, quality,
                                 splitting)


def _store(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    path = os.path.join(out_dir, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def cleaning_job(raw: DataFrame, out_dir: str) -> DataFrame:
    """Report missing values, duplicates, range and level violations; store the
    cleaned readings and the cleaning summary.

    Missing values are counted while the raw rows pass by on their way to the
    cleaned table, and duplicates are the rows that didn't arrive there.
    """
    spark = raw.sparkSession
    seen = Observation()
    counted = raw.observe(seen, F.count(F.lit(1)).alias("rows"), *quality.missing_values(raw))
    cleaned = _store(cleaning.clean_readings(counted), out_dir, "cleaned")
    rows = seen.get["rows"]
    _store(spark.createDataFrame([(c, seen.get[f"missing {c}"]) for c in raw.columns],
                                 "column_name string, missing bigint"), out_dir, "report_missing")
    _store(spark.createDataFrame([(rows, rows - cleaned.count())], "n_rows bigint, n_duplicates bigint"),
           out_dir, "report_duplicates")
    _store(quality.range_violations(raw), out_dir, "report_range_violations")
    _store(quality.voltage_level_audit(raw).filter(~F.col("allowed")), out_dir,
           "report_off_level_voltages")
    _store(analytics.cleaning_summary(raw, cleaned), out_dir, "report_summary")
    return cleaned


def labelling_job(cleaned: DataFrame, out_dir: str) -> DataFrame:
    """Store the labelled readings and the per-code counts, empty labels included."""
    labelled = _store(labeling.label_readings(cleaned), out_dir, "labelled")
    _store(analytics.label_code_counts(labelled), out_dir, "report_label_codes")
    return labelled


def feature_job(cleaned: DataFrame, out_dir: str, noise: bool = True) -> DataFrame:
    """Store the feature table."""
    return _store(features.build_features(cleaned, noise=noise), out_dir, "features")


SPLIT_COLUMNS = ["light_intensity", "voltage", "label_numeric", "hour", "is_night", "label"]


def split_job(labelled: DataFrame, out_dir: str, seed: int = 42) -> DataFrame:
    """Select model columns, split 80/20 by label, deduplicate the test side and
    store both sides with reports on duplicates, overlap and sizes."""
    base = features.night_flag(labelled.withColumn("hour", F.hour("timestamp"))).select(
        "device_id", "seq", *SPLIT_COLUMNS)
    assigned = _store(splitting.stratified_split(base, seed=seed), out_dir, "assigned")
    train = assigned.filter(F.col("split") == "train")
    test = (assigned.filter(F.col("split") == "test")
            .groupBy(*SPLIT_COLUMNS).agg(F.min(F.struct("device_id", "seq")).alias("_k"))
            .select("_k.device_id", "_k.seq", *SPLIT_COLUMNS, F.lit("test").alias("split")))
    train = _store(train.select("device_id", "seq", *SPLIT_COLUMNS, "split"), out_dir, "train")
    test = _store(test, out_dir, "test")
    both = train.unionByName(test)
    counts = _store(splitting.side_counts(both, SPLIT_COLUMNS), out_dir, "side_counts")
    _store(splitting.split_duplicate_audit(counts), out_dir, "report_duplicates")
    _store(splitting.split_overlap(counts), out_dir, "report_overlap")
    _store(both.groupBy("split", "label").agg(F.count(F.lit(1)).alias("n")), out_dir,
           "report_sizes")
    return both


AUDIT_COLUMNS = ["light_intensity", "voltage", "label_numeric", "label"]


def leakage_audit_job(assigned: DataFrame, out_dir: str) -> DataFrame:
    """Store the leak-free test rows and return the one-row audit.

    The split is read once, to count each combination of values on both sides.
    """
    counts = _store(splitting.side_counts(assigned, AUDIT_COLUMNS), out_dir, "side_counts")
    _store(splitting.remove_leaked_rows(counts), out_dir, "test_clean")
    return _store(splitting.split_leakage_audit(counts), out_dir, "audit")


def outcome_job(log: DataFrame, out_dir: str) -> DataFrame:
    """Store every forecast with its outcome, and the share correct per model."""
    outcomes = _store(monitoring.forecast_outcomes(log), out_dir, "outcomes")
    _store(monitoring.forecast_hit_rates(outcomes), out_dir, "report_hit_rates")
    return outcomes
