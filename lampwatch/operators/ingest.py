"""Collector operators: deliveries, payload parsing, quarantine and reading time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampwatch.functions import payload as P
from lampwatch.functions import rules as R

DEFAULT_CAPTURE_TARGET = 150


def dedupe_deliveries(payloads: DataFrame) -> DataFrame:
    """One message per (device_id, seq) of an at-least-once feed.

    Keeps the delivery with the earliest ``ingest_ts`` (then the smallest
    payload text) and counts every delivery.  A ``min`` of a struct is a
    partial aggregate, so a hot key is combined map-side before the shuffle.
    """
    first = F.min(F.struct("ingest_ts", "payload", "topic")).alias("first")
    return (payloads.groupBy("device_id", "seq")
            .agg(first, F.count(F.lit(1)).alias("deliveries"))
            .select("device_id", "seq", "first.ingest_ts", "first.topic", "first.payload",
                    "deliveries"))


def _with_fields(payloads: DataFrame, payload_col: str = "payload") -> DataFrame:
    fields = P.payload_fields(payload_col)
    f1 = P.strip_ws(F.get(fields, 0))
    f2 = P.strip_ws(F.get(fields, 1))
    f3 = P.strip_ws(F.get(fields, 2))
    return (payloads
            .withColumn("_n_fields", F.coalesce(F.size(fields), F.lit(0)))
            .withColumn("_f1", f1).withColumn("_f2", f2).withColumn("_f3", f3)
            .withColumn("_ok2", P.is_number("_f2")).withColumn("_ok3", P.is_number("_f3")))


def _reject_reason() -> F.Column:
    return (F.when(F.col("_n_fields") < 3, F.lit("too_few_fields"))
            .when(~(F.col("_ok2") & F.col("_ok3")), F.lit("bad_number")))


def classify_payloads(payloads: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Every payload with its parsed fields and a ``reason`` (NULL when accepted)."""
    parsed = _with_fields(payloads, payload_col).withColumn("reason", _reject_reason())
    return (parsed
            .withColumn("timestamp_str", F.col("_f1"))
            .withColumn("light_intensity", P.parse_number("_f2"))
            .withColumn("voltage", P.parse_number("_f3"))
            .drop("_n_fields", "_f1", "_f2", "_f3", "_ok2", "_ok3"))


def parse_payloads(payloads: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Accepted payloads as (timestamp text, intensity, voltage).

    Braces are stripped from both ends, the text is split on ';' and each
    field is trimmed of Unicode white space.  Fields after the third are
    ignored and no range is checked; ``nan`` becomes NULL.
    """
    keep = [c for c in payloads.columns if c not in (payload_col, "topic")]
    return (classify_payloads(payloads, payload_col).filter(F.col("reason").isNull())
            .select(*keep, "timestamp_str", "light_intensity", "voltage"))


def rejected_payloads(payloads: DataFrame, payload_col: str = "payload") -> DataFrame:
    """The quarantine: payloads parsing rejects, with ``too_few_fields`` or ``bad_number``."""
    keep = [c for c in payloads.columns if c != "topic"]
    return (classify_payloads(payloads, payload_col).filter(F.col("reason").isNotNull())
            .select(*keep, "reason"))


def parse_event_time(parsed: DataFrame, text_col: str = "timestamp_str",
                     fallback_col: str | None = "ingest_ts") -> DataFrame:
    """Add ``timestamp`` from the text, falling back to the receive time cut to seconds.

    ``used_fallback`` marks rows whose text was not a valid time.
    """
    ts = P.parse_reading_time(text_col)
    fallback = (F.substring(F.col(fallback_col).cast("string"), 1, 19).cast("timestamp_ntz")
                if fallback_col else F.lit(None).cast("timestamp_ntz"))
    return (parsed.withColumn("_ts", ts)
            .withColumn("used_fallback", F.col("_ts").isNull())
            .withColumn("timestamp", F.coalesce(F.col("_ts"), fallback))
            .drop("_ts"))


def with_lamp_status(df: DataFrame, voltage_col: str = "voltage") -> DataFrame:
    """``lamp_status`` ON when voltage > 0, else OFF (missing voltage is OFF)."""
    return df.withColumn("lamp_status", R.lamp_status(voltage_col))


def live_readings(payloads: DataFrame) -> DataFrame:
    """Deduplicated, accepted and timed live readings, raw values, one per (device_id, seq)."""
    deduped = dedupe_deliveries(payloads).drop("deliveries")
    return (parse_event_time(parse_payloads(deduped))
            .select("device_id", "seq", "ingest_ts", "timestamp_str", "timestamp",
                    "light_intensity", "voltage"))


def capture_targets(devices: DataFrame) -> DataFrame:
    """(device_id, target): readings a capture session collects, 150 when unset."""
    return devices.select("device_id", F.coalesce(
        F.col("capture_target"), F.lit(DEFAULT_CAPTURE_TARGET)).cast("int").alias("target"))
