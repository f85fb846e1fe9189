"""Cleaning operators: duplicate removal, range and voltage repairs, the period class."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampwatch.functions import rules as R

READING_VALUES = ("timestamp", "light_intensity", "voltage")


def drop_duplicate_readings(df: DataFrame, key: str = "device_id", order: str = "seq",
                            values: tuple[str, ...] = READING_VALUES) -> DataFrame:
    """Keep the first copy (smallest ``order``) of readings repeated within a device.

    Rows are compared on ``values``; NULL equals NULL and NaN equals NaN, as in
    Spark's grouping.  The whole kept row is carried in a ``min`` of a struct
    led by ``order``, a partial aggregate that combines a hot group of copies
    map-side instead of sending it to one task.
    """
    rest = [c for c in df.columns if c not in (key, *values)]
    ordered = [order] + [c for c in rest if c != order]
    kept = (df.groupBy(key, *values)
            .agg(F.min(F.struct(*ordered)).alias("_first"))
            .select(key, *values, *[F.col(f"_first.{c}").alias(c) for c in ordered]))
    return kept.select(*df.columns)


def clip_intensity(df: DataFrame, column: str = "light_intensity",
                   lo: float = 0.0, hi: float = 100.0) -> DataFrame:
    """Clamp ``column`` into [lo, hi]; NULL and NaN become NULL."""
    return df.withColumn(column, R.clip_range(column, lo, hi))


def snap_voltage(df: DataFrame, column: str = "voltage") -> DataFrame:
    """Move ``column`` to the nearer of 0 and 220 (tie, NULL, NaN, infinities: 220)."""
    return df.withColumn(column, R.snap_voltage(column))


def classify_period(df: DataFrame, intensity: str = "light_intensity",
                    voltage: str = "voltage", out: str = "class") -> DataFrame:
    """Add the period class by the cleaning rule."""
    return df.withColumn(out, R.classify_period(intensity, voltage))


def clean_readings(df: DataFrame) -> DataFrame:
    """Deduplicate, clip, snap and classify, in that order.

    NaN intensity is read as missing first, so NaN and NULL compare equal in
    the duplicate step.  Rows made equal by the repairs both stay.
    """
    base = df.select("device_id", "seq", "timestamp",
                     R.missing_nan("light_intensity").alias("light_intensity"), "voltage")
    deduped = drop_duplicate_readings(base)
    return (deduped.transform(clip_intensity).transform(snap_voltage)
            .transform(classify_period)
            .select("device_id", "seq", "timestamp", "light_intensity", "voltage", "class"))
