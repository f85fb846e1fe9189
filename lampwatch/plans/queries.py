"""Named queries over a data folder: each takes ``(spark, folder)`` and returns a DataFrame.

The folder holds the Parquet tables ``lamp_readings``, ``lamp_payloads``,
``lamp_devices``, ``prediction_log`` and ``training_runs``.  Queries are lazy
plans over whole tables; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lampwatch.operators import (analytics, cleaning, features, ingest, labeling,
                                 monitoring, quality, registry, splitting)
from lampwatch.plans import jobs
from lampwatch.session import new_work_dir
from lampwatch.sources import tables

SPLIT_COLUMNS = ["light_intensity", "voltage", "label_numeric", "hour", "is_night", "label"]
AUDIT_COLUMNS = ["light_intensity", "voltage", "label_numeric", "label"]


# ---------------------------------------------------------------- collection

def parse_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted deliveries with timestamp text, intensity and voltage."""
    return ingest.parse_payloads(tables.payloads(spark, folder))


def rejected_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of rejected deliveries with the reason."""
    return ingest.rejected_payloads(tables.payloads(spark, folder))


def parse_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted deliveries with their reading time, or the receive time as fallback."""
    parsed = ingest.parse_payloads(tables.payloads(spark, folder))
    return ingest.parse_event_time(parsed).select(
        "device_id", "seq", "ingest_ts", "timestamp_str", "timestamp", "used_fallback")


def lamp_status(spark: SparkSession, folder: str) -> DataFrame:
    """ON/OFF per captured reading from its raw voltage."""
    return ingest.with_lamp_status(tables.readings(spark, folder)).select(
        "device_id", "seq", "voltage", "lamp_status")


def dedupe_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """One message per (device_id, seq) with its delivery count."""
    return ingest.dedupe_deliveries(tables.payloads(spark, folder))


# ---------------------------------------------------------------- cleaning

def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_readings(tables.readings(spark, folder))


def clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning job: reports, then the stored cleaned readings."""
    return jobs.cleaning_job(tables.readings(spark, folder), new_work_dir(spark, "clean"))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_counts(tables.readings(spark, folder))


def duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_count(tables.readings(spark, folder))


def drop_duplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_duplicate_readings(tables.readings(spark, folder))


def range_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.range_violations(tables.readings(spark, folder))


def clip_intensity(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clip_intensity(tables.readings(spark, folder)).select(
        "device_id", "seq", "light_intensity")


def snap_voltage(spark: SparkSession, folder: str) -> DataFrame:
    r = tables.readings(spark, folder).withColumn("raw_voltage", F.col("voltage"))
    return cleaning.snap_voltage(r).select("device_id", "seq", "raw_voltage", "voltage")


def voltage_level_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.voltage_level_audit(tables.readings(spark, folder))


def classify_period(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.classify_period(tables.readings(spark, folder)).select(
        "device_id", "seq", "class")


def cleaning_summary(spark: SparkSession, folder: str) -> DataFrame:
    raw = tables.readings(spark, folder)
    return analytics.cleaning_summary(raw, cleaning.clean_readings(raw))


def device_data_quality(spark: SparkSession, folder: str) -> DataFrame:
    return quality.device_data_quality(tables.readings(spark, folder))


def out_of_order_readings(spark: SparkSession, folder: str) -> DataFrame:
    return quality.out_of_order_readings(tables.readings(spark, folder)).select(
        "device_id", "seq", "timestamp", "ingest_ts", "behind_s")


def first_readings_per_device(spark: SparkSession, folder: str) -> DataFrame:
    r = tables.readings(spark, folder)
    return analytics.first_rows_per_key(r, 5).select(
        "device_id", "seq", F.col("position").cast("int"), "timestamp", "light_intensity", "voltage")


def latest_reading(spark: SparkSession, folder: str) -> DataFrame:
    r = tables.readings(spark, folder).select("device_id", "seq", "timestamp", "light_intensity",
                                              "voltage")
    return analytics.latest_reading(r)


def recent_readings(spark: SparkSession, folder: str) -> DataFrame:
    r = tables.readings(spark, folder)
    return analytics.first_rows_per_key(r, 20, descending=True, rank_col="recency").select(
        "device_id", "seq", F.col("recency").cast("int"), "timestamp", "light_intensity", "voltage")


# ---------------------------------------------------------------- labelling

def labelled(spark: SparkSession, folder: str) -> DataFrame:
    return labeling.label_readings(cleaned(spark, folder))


def label_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The labelling job: stored labelled readings and label-code counts."""
    return jobs.labelling_job(cleaned(spark, folder), new_work_dir(spark, "label"))


def label_strict(spark: SparkSession, folder: str) -> DataFrame:
    return labeling.label_strict(cleaned(spark, folder)).select(
        "device_id", "seq", "light_intensity", "voltage", "label")


def encode_label(spark: SparkSession, folder: str) -> DataFrame:
    return labeling.encode_label(cleaned(spark, folder), label="class").select(
        "device_id", "seq", "class", "label_numeric")


def label_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.label_code_counts(labelled(spark, folder))


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.value_distribution(cleaned(spark, folder), "class")


def rule_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rule_disagreement(cleaned(spark, folder))


# ---------------------------------------------------------------- features

def build_features(spark: SparkSession, folder: str) -> DataFrame:
    """The feature job: the stored feature table (noise applied last)."""
    return jobs.feature_job(cleaned(spark, folder), new_work_dir(spark, "features"))


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.calendar_features(cleaned(spark, folder)).select(
        "device_id", "seq", "hour", "minute", "day_of_week", "is_weekend")


def night_flag(spark: SparkSession, folder: str) -> DataFrame:
    c = cleaned(spark, folder).withColumn("hour", F.hour("timestamp"))
    return features.night_flag(c).select("device_id", "seq", "hour", "is_night")


def cyclical_hour(spark: SparkSession, folder: str) -> DataFrame:
    c = cleaned(spark, folder).withColumn("hour", F.hour("timestamp"))
    return features.cyclical_hour(c).select("device_id", "seq", "hour_sin", "hour_cos")


def light_category(spark: SparkSession, folder: str) -> DataFrame:
    return features.light_category(cleaned(spark, folder)).select(
        "device_id", "seq", "light_intensity", "light_category")


def interaction_features(spark: SparkSession, folder: str) -> DataFrame:
    c = cleaned(spark, folder).withColumn("hour", F.hour("timestamp"))
    return features.interaction_features(c).select(
        "device_id", "seq", "hour_light_interaction", "energy_estimate")


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return features.history_features(cleaned(spark, folder))


def rolling_intensity_mean(spark: SparkSession, folder: str) -> DataFrame:
    return _history(spark, folder).select("device_id", "seq", "intensity_rolling_mean")


def rolling_intensity_std(spark: SparkSession, folder: str) -> DataFrame:
    return _history(spark, folder).select("device_id", "seq", "intensity_rolling_std")


def voltage_change_flag(spark: SparkSession, folder: str) -> DataFrame:
    return _history(spark, folder).select("device_id", "seq", "voltage_change")


def lamp_on_run_length(spark: SparkSession, folder: str) -> DataFrame:
    return _history(spark, folder).select("device_id", "seq", "lamp_on_duration")


def future_class_target(spark: SparkSession, folder: str) -> DataFrame:
    return features.future_class_target(cleaned(spark, folder))


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    """The noise-free feature table reduced to its numeric features and the class."""
    return labeling.select_features(features.build_features(cleaned(spark, folder), noise=False))


def inject_noise(spark: SparkSession, folder: str) -> DataFrame:
    return features.inject_noise(cleaned(spark, folder), flag="noised").select(
        "device_id", "seq", "light_intensity", "noised")


# ---------------------------------------------------------------- splits

def split_input(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled readings with the model columns, hour and night flag."""
    lab = labelled(spark, folder).withColumn("hour", F.hour("timestamp"))
    return features.night_flag(lab).select("device_id", "seq", *SPLIT_COLUMNS)


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    return splitting.stratified_split(labelled(spark, folder)).select(
        "device_id", "seq", "label", "split")


def _audit_counts(spark: SparkSession, folder: str) -> DataFrame:
    return splitting.side_counts(splitting.stratified_split(labelled(spark, folder)), AUDIT_COLUMNS)


def prepare_split(spark: SparkSession, folder: str) -> DataFrame:
    """The split job: 80/20 by label, test side deduplicated on the six model columns."""
    return jobs.split_job(labelled(spark, folder), new_work_dir(spark, "split"))


def split_duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    return splitting.split_duplicate_audit(_audit_counts(spark, folder))


def dedupe_test_split(spark: SparkSession, folder: str) -> DataFrame:
    assigned = splitting.stratified_split(split_input(spark, folder))
    return splitting.dedupe_test_split(assigned.filter(F.col("split") == "test"), SPLIT_COLUMNS)


def split_overlap(spark: SparkSession, folder: str) -> DataFrame:
    assigned = splitting.stratified_split(split_input(spark, folder))
    return splitting.split_overlap(splitting.side_counts(assigned, SPLIT_COLUMNS))


def remove_leaked_rows(spark: SparkSession, folder: str) -> DataFrame:
    return splitting.remove_leaked_rows(_audit_counts(spark, folder))


def split_leakage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit job: stores the leak-free test rows, returns the audit row."""
    assigned = splitting.stratified_split(labelled(spark, folder))
    return jobs.leakage_audit_job(assigned, new_work_dir(spark, "leakage"))


def three_way_split(spark: SparkSession, folder: str) -> DataFrame:
    return splitting.three_way_split(future_class_target(spark, folder)).select(
        "device_id", "seq", "next_period_class", "split")


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    s = splitting.three_way_split(future_class_target(spark, folder))
    return splitting.stratified_folds(s.filter(F.col("split") == "train")).select(
        "device_id", "seq", "next_period_class", "fold")


def stage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts, columns and types of every stage table."""
    raw = tables.readings(spark, folder)
    c = cleaning.clean_readings(raw)
    split = prepare_split(spark, folder)
    stages = {
        "raw": raw, "cleaned": c, "labelled": labeling.label_readings(c),
        "features": features.build_features(c), "forecast": features.future_class_target(c),
        "train": split.filter(F.col("split") == "train"), "test": split.filter(F.col("split") == "test"),
    }
    return quality.stage_audit(stages)


# ---------------------------------------------------------------- analytics

def hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.hourly_profile(cleaned(spark, folder))


def sensor_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.sensor_kpis(cleaned(spark, folder))


def intensity_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.intensity_histogram(cleaned(spark, folder))


def ward_hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.ward_hourly_profile(cleaned(spark, folder), tables.devices(spark, folder))


def approx_intensity_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_intensity_percentiles(cleaned(spark, folder))


def approx_daily_active_devices(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_daily_active_devices(tables.readings(spark, folder))


def stuck_lamp_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lamps on in daylight or off in the dark, per device."""
    return analytics.stuck_lamp_report(cleaned(spark, folder))


def device_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly intensity and lamp-on share per device against its first week."""
    return analytics.device_drift_report(cleaned(spark, folder))


def lamp_burning_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds per device and day that a lamp was watched, burned, and burned in daylight."""
    return analytics.lamp_burning_hours(cleaned(spark, folder))


# ---------------------------------------------------------------- prediction log


def attach_model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return registry.attach_model_metrics(tables.prediction_log(spark, folder),
                                         tables.training_runs(spark, folder))


# ---------------------------------------------------------------- monitoring

def forecast_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """The outcome job: stored forecasts with what came, and hit rates per model."""
    return jobs.outcome_job(tables.prediction_log(spark, folder), new_work_dir(spark, "outcomes"))


def forecast_calibration(spark: SparkSession, folder: str) -> DataFrame:
    log = tables.prediction_log(spark, folder)
    return monitoring.forecast_calibration(monitoring.forecast_outcomes(log), log)


def model_drift_by_ward(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.model_drift_by_ward(tables.prediction_log(spark, folder),
                                          tables.devices(spark, folder))


def silent_devices(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.silent_devices(tables.devices(spark, folder), tables.payloads(spark, folder))


def capture_session_summary(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.capture_sessions(tables.payloads(spark, folder))


# ---------------------------------------------------------------- model registry

def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return registry.model_leaderboard(tables.training_runs(spark, folder)).select(
        "run_id", "model", "accuracy", "rank")


def best_model_weighted(spark: SparkSession, folder: str) -> DataFrame:
    return registry.best_model_weighted(tables.training_runs(spark, folder))


def best_model_summary(spark: SparkSession, folder: str) -> DataFrame:
    return registry.best_model_summary(tables.training_runs(spark, folder)).drop("task")


def accuracy_verdict(spark: SparkSession, folder: str) -> DataFrame:
    return registry.accuracy_verdict(tables.training_runs(spark, folder))


def top_feature_importances(spark: SparkSession, folder: str) -> DataFrame:
    return registry.top_feature_importances(tables.training_runs(spark, folder))
