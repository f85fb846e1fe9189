"""Service monitoring: did live forecasts come true, and do sensors still report?

The prediction log and the payload feed may hold a device with a large share of
all rows, so series are cut into chunks or reduced to whole seconds before a
window orders them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lampwatch.functions import rules as R
from lampwatch.functions.times import seconds_between, week_start
from lampwatch.operators import ingest, series as S
from lampwatch.operators.analytics import ward_key
from lampwatch.operators.predictions import scored_rows


def forecast_outcomes(log: DataFrame, horizon: int = 3,
                      chunk_rows: int = S.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Each forecast with the class of the device's reading ``horizon`` places later.

    A device's readings are its distinct ``seq`` in the log, over all models.
    The last ``horizon`` of them have no outcome yet and give no row.
    """
    inputs = F.min(F.struct("logged_at", "input_intensity", "input_voltage")).alias("_i")
    readings = (log.groupBy("device_id", "seq").agg(inputs)
                .select("device_id", "seq", R.classify_period(
                    "_i.input_intensity", "_i.input_voltage").alias("period")))
    w = S.series_window()
    later = (S.chunked(S.with_positions(readings), 0, horizon, chunk_rows=chunk_rows)
             .withColumn("actual_seq", F.lead("seq", horizon).over(w))
             .withColumn("actual", F.lead("period", horizon).over(w))
             .filter(F.col("own") & F.col("actual_seq").isNotNull())
             .select("device_id", "seq", "actual_seq", "actual"))
    forecasts = scored_rows(log).select("device_id", "seq", "model", "prediction", "confidence")
    return (forecasts.join(later, ["device_id", "seq"])
            .withColumn("correct", F.col("prediction").eqNullSafe(F.col("actual"))))


def forecast_hit_rates(outcomes: DataFrame) -> DataFrame:
    """Forecasts and share correct per model."""
    return outcomes.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("correct").cast("int")).alias("share_correct"))


def forecast_calibration(outcomes: DataFrame, log: DataFrame) -> DataFrame:
    """Per model and band of ten percent confidence, how many forecasts came true.

    Forecasts ever logged without probabilities carry a stand-in confidence and
    are left out, as are confidences outside 0..100.
    """
    stand_in = log.filter(F.coalesce(F.size("probabilities"), F.lit(0)) <= 0).select(
        "device_id", "seq", "model")
    c = F.col("confidence")
    return (outcomes.filter(c.between(0, 100))
            .join(stand_in, ["device_id", "seq", "model"], "left_anti")
            .groupBy("model", F.least(F.floor(c / 10), F.lit(9)).cast("int").alias("band"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(c).alias("mean_confidence"),
                 (100 * F.avg(F.col("correct").cast("int"))).alias("pct_correct")))


def model_drift_by_ward(log: DataFrame, devices: DataFrame) -> DataFrame:
    """Weekly accuracy per ward and model, and its change since their first week."""
    right = F.count_if(F.col("prediction") == F.col("actual"))
    per_device = (scored_rows(log)
                  .groupBy("device_id", week_start("timestamp").alias("week_start"), "model")
                  .agg(F.count(F.lit(1)).alias("n"), right.alias("right")))
    wards = devices.select("device_id", ward_key("ward").alias("ward_key"))
    weekly = (per_device.join(wards, "device_id", "left")
              .groupBy(F.coalesce("ward_key", F.lit("unknown")).alias("ward_key"), "week_start",
                       "model")
              .agg(F.sum("n").alias("n"), (F.sum("right") / F.sum("n")).alias("accuracy")))
    weeks = Window.partitionBy("ward_key", "model").orderBy("week_start")
    return weekly.withColumn("change", F.col("accuracy") - F.first("accuracy").over(weeks))


def silent_devices(devices: DataFrame, payloads: DataFrame) -> DataFrame:
    """Each registered device's last message, last usable reading and silence since.

    ``silent_s`` runs from the last usable reading to the newest message of the
    whole feed.
    """
    usable = F.when(F.col("reason").isNull(), F.col("ingest_ts"))
    last = (ingest.classify_payloads(payloads).groupBy("device_id")
            .agg(F.max("ingest_ts").alias("last_message_at"),
                 F.max(usable).alias("last_reading_at")))
    newest = payloads.agg(F.max("ingest_ts")).scalar()
    return (devices.select("device_id", "status").join(last, "device_id", "left")
            .withColumn("silent_s", seconds_between("last_reading_at", newest)))


def capture_sessions(payloads: DataFrame, gap_s: int = 60) -> DataFrame:
    """Per device and run of messages without a gap over ``gap_s``: length and rejects.

    Messages are first counted per second, then joined into runs within each
    day, and only the runs of a device are put in order.  So a busy device is
    spread over its days, and its last window holds few rows.
    """
    messages = ingest.parse_event_time(
        ingest.classify_payloads(ingest.dedupe_deliveries(payloads)))
    accepted = F.col("reason").isNull()
    seconds = (messages.groupBy("device_id", F.col("timestamp").alias("started_at"))
               .agg(F.count_if(accepted).alias("n_readings"),
                    F.count_if(~accepted).alias("n_rejected"))
               .withColumn("ended_at", F.col("started_at"))
               .withColumn("day", F.to_date("started_at")))
    runs = _merge_runs(seconds, ["device_id", "day"], gap_s)
    return (_merge_runs(runs, ["device_id"], gap_s)
            .select("device_id", "session", "started_at", "ended_at",
                    seconds_between("started_at", "ended_at").alias("duration_s"),
                    "n_readings", "n_rejected",
                    (100 * F.col("n_rejected") / (F.col("n_readings") + F.col("n_rejected")))
                    .alias("pct_rejected")))


def _merge_runs(spans: DataFrame, partition: list[str], gap_s: int) -> DataFrame:
    """Join the spans of each partition that follow one another within ``gap_s``."""
    in_order = Window.partitionBy(*partition).orderBy("started_at")
    gap = seconds_between(F.lag("ended_at").over(in_order), F.col("started_at"))
    return (spans.withColumn("_new", F.coalesce(gap > gap_s, F.lit(True)).cast("int"))
            .withColumn("session", F.sum("_new").over(in_order).cast("int"))
            .groupBy(*partition, "session")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                 F.sum("n_readings").alias("n_readings"),
                 F.sum("n_rejected").alias("n_rejected")))
