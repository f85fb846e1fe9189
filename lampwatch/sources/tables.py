"""Table schemas and readers for the lamp telemetry tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READINGS_SCHEMA = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("light_intensity", T.DoubleType()),
    T.StructField("voltage", T.DoubleType()),
    T.StructField("ingest_ts", T.TimestampNTZType()),
])

PAYLOADS_SCHEMA = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ingest_ts", T.TimestampNTZType()),
    T.StructField("topic", T.StringType()),
    T.StructField("payload", T.StringType()),
])

DEVICES_SCHEMA = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("serial", T.StringType()),
    T.StructField("ward", T.StringType()),
    T.StructField("installed_on", T.DateType()),
    T.StructField("firmware", T.StringType()),
    T.StructField("capture_target", T.IntegerType()),
    T.StructField("status", T.StringType()),
])

PREDICTION_LOG_SCHEMA = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("logged_at", T.TimestampNTZType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("timestamp_str", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("prediction", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("probabilities", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("input_intensity", T.DoubleType()),
    T.StructField("input_voltage", T.DoubleType()),
    T.StructField("input_hour", T.IntegerType()),
])

SCHEMAS = {
    "lamp_readings": READINGS_SCHEMA,
    "lamp_payloads": PAYLOADS_SCHEMA,
    "lamp_devices": DEVICES_SCHEMA,
    "prediction_log": PREDICTION_LOG_SCHEMA,
}

TABLE_NAMES = ("lamp_readings", "lamp_payloads", "lamp_devices", "prediction_log",
               "training_runs")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a data folder (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lamp_readings")


def payloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lamp_payloads")


def devices(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lamp_devices")


def prediction_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "prediction_log")


def training_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "training_runs")
