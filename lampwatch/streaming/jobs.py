"""Structured Streaming jobs over the lamp feeds.

Each job reads its feed as a file stream with a fixed schema (a Kafka topic
in deployment), processes micro-batches with ``foreachBatch`` under a
checkpoint.  The earliest delivery of every message is keyed state of Spark's
own; results per device (kept capture rows, the last 100 or 20 readings, the
held prediction list) lie in the tables of :mod:`lampwatch.streaming.state`.
A micro-batch reads the state of its own devices, however long the stream has
run.  Only a reading that comes very late, or that a new delivery made
unreadable, sends its device back to the stored messages.

The per-batch logic reuses the batch operators, so a stream's final table is
the batch result, however the feed is cut into micro-batches and across a
stop and restart.  Feeds are replayed in arrival order (``ingest_ts`` or
``logged_at``), the order a live feed has by definition.

The ``(spark, folder)`` functions replay a table as such a feed in a fresh
folder under ``spark.checkpoint.dir``: they process the first half, stop, add
the second half and restart from the checkpoint, then return the final table.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lampwatch.functions.times import naive_micros
from lampwatch.functions import rules as R
from lampwatch.operators import cleaning, features as FE, ingest, predictions, scoring
from lampwatch.session import new_work_dir
from lampwatch.sources import tables
from lampwatch.streaming import common as C
from lampwatch.streaming import state as ST

KEYS = ["device_id", "seq"]
SLICES = 4

READING_SCHEMA = T.StructType([
    T.StructField("device_id", T.LongType()), T.StructField("seq", T.LongType()),
    T.StructField("ingest_ts", T.TimestampNTZType()),
    T.StructField("timestamp_str", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("light_intensity", T.DoubleType()), T.StructField("voltage", T.DoubleType())])

KEY_SCHEMA = T.StructType([T.StructField("device_id", T.LongType()),
                           T.StructField("seq", T.LongType())])

HISTORY_COLUMNS = ["intensity_rolling_mean", "intensity_rolling_std", "voltage_change",
                   "lamp_on_duration"]
HISTORY_SCHEMA = T.StructType([
    *KEY_SCHEMA.fields, T.StructField("intensity_rolling_mean", T.DoubleType()),
    T.StructField("intensity_rolling_std", T.DoubleType()),
    T.StructField("voltage_change", T.IntegerType()),
    T.StructField("lamp_on_duration", T.IntegerType())])
# As stored: the features with the values of their own reading.
HISTORY_VALUES = T.StructType([*HISTORY_SCHEMA.fields[2:], T.StructField("light_intensity", T.DoubleType()),
                               T.StructField("voltage", T.DoubleType())])
HISTORY_TABLE = T.StructType([*KEY_SCHEMA.fields, *HISTORY_VALUES.fields])


# ---------------------------------------------------------------- payload intake

MESSAGE_SCHEMA = T.StructType([*KEY_SCHEMA.fields, T.StructField("ingest_ts", T.TimestampNTZType()),
                               T.StructField("topic", T.StringType()),
                               T.StructField("payload", T.StringType()),
                               T.StructField("revised", T.BooleanType())])


def payload_stream(spark: SparkSession, feed: str) -> DataFrame:
    return C.stream_of(spark, os.path.join(feed, "part-*"), tables.PAYLOADS_SCHEMA)


def message_stream(payloads: DataFrame) -> DataFrame:
    """The messages of a payload stream, each as its earliest delivery so far.

    A micro-batch brings the messages that are new and those that are
    ``revised``: known, but now with an earlier delivery.  Whatever the order of
    arrival, the last version of a message is the one that
    ``ingest.dedupe_deliveries`` picks.
    """
    now = F.current_timestamp()  # one and the same time in a whole micro-batch
    best = F.min(F.struct("ingest_ts", "payload", "topic", "_at")).alias("best")
    return (payloads.withColumn("_at", now).groupBy(*KEYS)
            .agg(best, F.min("_at").alias("_first"), F.max("_at").alias("_last"))
            .filter(F.col("best._at") == now)
            .select(*KEYS, "best.ingest_ts", "best.topic", "best.payload",
                    ((F.col("_first") != now) | (F.col("_last") != now)).alias("revised")))


def run_messages(spark: SparkSession, feed: str, store: str, handler) -> None:
    """Run ``handler(messages, batch_id)`` over a payload feed folder.

    The messages of each batch are stored first, and the rejected ones go to
    ``store/quarantine`` with their reason.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        table = os.path.join(store, "messages")
        ST.write_buckets(batch, table, batch_id)
        messages = ST.read_buckets(spark, table, MESSAGE_SCHEMA, range(batch_id, batch_id + 1)).drop(C.BATCH)
        C.write_batch(ingest.rejected_payloads(messages), os.path.join(store, "quarantine"), batch_id)
        handler(messages, batch_id)
    C.run_to_end(message_stream(payload_stream(spark, feed)), os.path.join(store, "checkpoint"),
                 on_batch, "update")


def stored_messages(spark: SparkSession, store: str, devices: DataFrame, batch_id: int) -> DataFrame:
    """All messages of some devices as they stand after a micro-batch."""
    found = ST.read_buckets(spark, os.path.join(store, "messages"), MESSAGE_SCHEMA,
                            range(batch_id + 1), devices)
    return C.latest_versions(found, KEYS).drop(C.BATCH)


def read_messages(messages: DataFrame) -> DataFrame:
    """The accepted ones of some messages as readings with lamp status."""
    accepted = ingest.parse_event_time(ingest.parse_payloads(messages))
    return ingest.with_lamp_status(accepted).select(*CAPTURE_SCHEMA.fieldNames())


def replay(spark: SparkSession, source: DataFrame, time_col: str, purpose: str,
            run_one) -> str:
    """Replay ``source`` as a feed, one slice a micro-batch, with a restart after each."""
    work = new_work_dir(spark, purpose)
    feed = os.path.join(work, "feed")
    staged = os.path.join(work, "staged")
    folders = C.stage_feed(source, time_col, staged, SLICES)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    fs = jvm.org.apache.hadoop.fs.Path(staged).getFileSystem(conf)
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(feed))
    for folder in folders:
        fs.rename(jvm.org.apache.hadoop.fs.Path(folder),
                  jvm.org.apache.hadoop.fs.Path(os.path.join(feed, os.path.basename(folder))))
        run_one(feed, work)
    return work


# ---------------------------------------------------------------- capture

CAPTURE_SCHEMA = T.StructType([*READING_SCHEMA.fields, T.StructField("lamp_status", T.StringType())])


def keep_readings(messages: DataFrame, batch_id: int, store: str, name: str, limit: int,
                  targets: DataFrame | None = None, last: bool = False) -> None:
    """Keep the first readings of each device by ``seq``, or the ``last`` ones.

    A device keeps ``limit`` readings, or its ``target``.  A late message or an
    earlier delivery may take the place of a kept reading.  Should that delivery
    be unreadable, the device's readings are picked again from all its messages.
    """
    spark = messages.sparkSession
    state = ST.DeviceState(spark, os.path.join(store, name), CAPTURE_SCHEMA)
    old = state.before(batch_id, messages)
    unreadable = ingest.rejected_payloads(messages.filter("revised"))
    reopened = old.join(unreadable.select(*KEYS), KEYS, "left_semi").select("device_id").distinct()
    again = stored_messages(spark, store, reopened, batch_id)
    new = F.lit(True).alias("_new")
    candidates = (old.join(messages.select(*KEYS), KEYS, "left_anti")
                  .withColumn("_new", F.lit(False))
                  .unionByName(read_messages(messages).select("*", new))
                  .join(reopened, "device_id", "left_anti")
                  .unionByName(read_messages(again).select("*", new)))
    most = limit
    if targets is None:
        candidates = candidates.withColumn("target", F.lit(limit))
    else:
        most = max(targets.agg(F.max("target")).first()[0] or 0, limit)
        candidates = (candidates.join(targets, "device_id", "left")
                      .withColumn("target", F.coalesce("target", F.lit(limit))))
    order = F.col("seq").desc() if last else F.col("seq")
    kept = (candidates.withColumn("_rank", F.row_number().over(
                Window.partitionBy("device_id").orderBy(order)))
            # The fixed bound lets Spark cut a busy device's rows before the shuffle.
            .filter((F.col("_rank") <= most) & (F.col("_rank") <= F.col("target")))
            .withColumn("_changed", F.max("_new").over(Window.partitionBy("device_id")))
            .filter("_changed"))
    state.write(kept, batch_id, reopened)


def kept_readings(spark: SparkSession, store: str, name: str) -> DataFrame:
    return ST.DeviceState(spark, os.path.join(store, name), CAPTURE_SCHEMA).latest()


def captured_readings(spark: SparkSession, store: str) -> DataFrame:
    return kept_readings(spark, store, "captured")


def run_capture(spark: SparkSession, feed: str, store: str, devices: DataFrame) -> None:
    """The collector job over a payload feed folder."""
    targets = ingest.capture_targets(devices)
    run_messages(spark, feed, store, lambda m, i: keep_readings(
        m, i, store, "captured", ingest.DEFAULT_CAPTURE_TARGET, targets))


def capture_readings_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Collector: payload feed in, first target readings per device out."""
    devices = tables.devices(spark, folder)
    work = replay(spark, tables.payloads(spark, folder), "ingest_ts", "capture",
                   lambda feed, w: run_capture(spark, feed, w, devices))
    return captured_readings(spark, work)


def capture_progress_table(captured: DataFrame, devices: DataFrame) -> DataFrame:
    """Per-device count, percent of target, seconds per reading and time left."""
    targets = ingest.capture_targets(devices)
    secs = lambda c: naive_micros(c) / F.lit(1e6)
    per = (captured.groupBy("device_id")
           .agg(F.count(F.lit(1)).alias("n"), F.min("ingest_ts").alias("_first"),
                F.max("ingest_ts").alias("_last")))
    return (per.join(targets, "device_id", "left")
            .withColumn("target", F.coalesce("target", F.lit(ingest.DEFAULT_CAPTURE_TARGET)).cast("int"))
            .withColumn("pct", F.lit(100.0) * F.col("n") / F.col("target"))
            .withColumn("elapsed_s", secs("_last") - secs("_first"))
            .withColumn("s_per_reading", F.col("elapsed_s") / F.col("n"))
            .withColumn("eta_s", F.when(F.col("n") >= F.col("target"), F.lit(0.0))
                        .otherwise((F.col("target") - F.col("n")) * F.col("s_per_reading")))
            .select("device_id", "n", "target", "pct", "elapsed_s", "s_per_reading", "eta_s"))


def capture_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Capture progress per device over the collector's readings table."""
    return capture_progress_table(capture_readings_stream(spark, folder),
                                  tables.devices(spark, folder))


# ---------------------------------------------------------------- cleaning

READING_VALUES = ["device_id", "timestamp", "light_intensity", "voltage"]


def distinct_readings(readings: DataFrame) -> DataFrame:
    """The smallest ``seq`` so far of each distinct reading of a stream.

    Spark holds it as keyed state, so a resent reading is compared with all before
    it.  A row appears again when its ``seq`` has become smaller.
    """
    values = readings.withColumn("light_intensity", R.missing_nan("light_intensity"))
    return values.groupBy(*READING_VALUES).agg(F.min("seq").alias("seq"))


def cleaned_stream_table(spark: SparkSession, store: str) -> DataFrame:
    """The cleaned readings: the last version of each, repaired and classified."""
    kept = C.read_table(spark, os.path.join(store, "distinct"), DISTINCT_SCHEMA)
    return (kept.groupBy(*READING_VALUES).agg(F.min("seq").alias("seq"))
            .transform(cleaning.clip_intensity).transform(cleaning.snap_voltage)
            .transform(cleaning.classify_period)
            .select("device_id", "seq", "timestamp", "light_intensity", "voltage", "class"))


DISTINCT_SCHEMA = T.StructType([f for f in tables.READINGS_SCHEMA.fields if f.name != "ingest_ts"])


def run_cleaning(spark: SparkSession, feed: str, store: str) -> None:
    """The cleaning job over a feed folder of captured readings."""
    stream = C.stream_of(spark, os.path.join(feed, "part-*"), tables.READINGS_SCHEMA)
    C.run_to_end(distinct_readings(stream), os.path.join(store, "checkpoint"),
                 lambda b, i: C.write_batch(b, os.path.join(store, "distinct"), i), "update")


def clean_readings_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous cleaning of the captured readings feed."""
    work = replay(spark, tables.readings(spark, folder), "ingest_ts", "clean-stream",
                  lambda feed, store: run_cleaning(spark, feed, store))
    return cleaned_stream_table(spark, work)


# ---------------------------------------------------------------- history features

#: Readings of each device that the feature stream keeps at hand.
TAIL = 128
#: Readings that a feature looks back on.
LOOK_BACK = 4
TAIL_SCHEMA = T.StructType([*KEY_SCHEMA.fields, T.StructField("light_intensity", T.DoubleType()),
                            T.StructField("voltage", T.DoubleType()),
                            T.StructField("lamp_on_duration", T.IntegerType())])


def features_batch(messages: DataFrame, batch_id: int, store: str) -> DataFrame:
    """History features after a batch of messages, exact across batches.

    Per device, the readings from the smallest changed ``seq`` on are computed
    again, with the few before them as context and the lamp-on run of the last of
    these as carry.  All come from the device's last ``TAIL`` readings, unless the
    change lies further back: then its stored messages are read.  Returns this
    batch's versions; a reading that became unreadable has null features.
    """
    spark = messages.sparkSession
    state = ST.DeviceState(spark, os.path.join(store, "tail"), TAIL_SCHEMA)
    start = messages.groupBy("device_id").agg(F.min("seq").alias("_start"))
    tail = state.before(batch_id, messages).join(start, "device_id")
    before = F.col("seq") < F.col("_start")
    far = (tail.groupBy("device_id").agg(F.count("*").alias("n"), F.count_if(before).alias("_before"))
           .filter((F.col("n") >= TAIL) & (F.col("_before") < LOOK_BACK)).select("device_id"))
    columns = [*KEYS, "light_intensity", "voltage"]
    again = read_messages(stored_messages(spark, store, far, batch_id)).select(*columns)
    near = tail.join(far, "device_id", "left_anti")
    context = C.top_by(near.filter(before), LOOK_BACK, "device_id", "seq")
    own = (near.filter(~before).join(messages.select(*KEYS), KEYS, "left_anti").select(*columns)
           .unionByName(read_messages(messages).select(*columns).join(far, "device_id", "left_anti"))
           .unionByName(again))
    run = (context.groupBy("device_id").agg(F.max_by("lamp_on_duration", "seq").alias("run"), F.count("*").alias("n"))
           .select("device_id", (F.col("n") - F.col("run")).alias("_run_base")))
    rows = own.withColumn("_own", F.lit(True)).unionByName(
        context.select(*columns, F.lit(False).alias("_own")))
    computed = FE.history_features(rows, run_base=run).filter("_own")
    gone = messages.join(read_messages(messages), KEYS, "left_anti").filter("revised").select(
        *KEYS, *[F.lit(None).cast(f.dataType).alias(f.name) for f in HISTORY_VALUES.fields])
    table = os.path.join(store, "history")
    C.write_batch(computed.select(*HISTORY_VALUES.fieldNames(), *KEYS).unionByName(gone), table, batch_id)
    written = spark.read.schema(HISTORY_TABLE).parquet(os.path.join(table, f"{C.BATCH}={batch_id}"))
    kept = (near.filter(before).select(*TAIL_SCHEMA.fieldNames())
            .unionByName(written.filter("voltage_change is not null").select(*TAIL_SCHEMA.fieldNames())))
    state.write(C.top_by(kept, TAIL, "device_id", "seq"), batch_id, start)
    return written.select(*HISTORY_SCHEMA.fieldNames())


def stream_history(spark: SparkSession, store: str) -> DataFrame:
    """The features of every reading as they stand."""
    hist = C.read_table(spark, os.path.join(store, "history"), HISTORY_SCHEMA)
    return C.latest_versions(hist, KEYS).drop(C.BATCH).filter("voltage_change is not null")


def run_features(spark: SparkSession, feed: str, store: str) -> None:
    """The feature job over a payload feed folder."""
    run_messages(spark, feed, store, lambda m, i: features_batch(m, i, store))


def stream_features(spark: SparkSession, folder: str) -> DataFrame:
    """History features of the live readings, maintained on the payload stream."""
    work = replay(spark, tables.payloads(spark, folder), "ingest_ts", "stream-features",
                  lambda feed, store: run_features(spark, feed, store))
    return stream_history(spark, work)


# ---------------------------------------------------------------- recent history and analytics

def run_recent(spark: SparkSession, feed: str, store: str, n: int) -> None:
    """Keep each device's ``n`` readings with the largest ``seq`` over a payload feed folder."""
    run_messages(spark, feed, store, lambda m, i: keep_readings(m, i, store, "recent", n, last=True))


def _recent_job(spark: SparkSession, folder: str, n: int, purpose: str) -> DataFrame:
    work = replay(spark, tables.payloads(spark, folder), "ingest_ts", purpose,
                  lambda feed, store: run_recent(spark, feed, store, n))
    return kept_readings(spark, work, "recent")


def recent_history_table(recent: DataFrame) -> DataFrame:
    item = F.struct("seq", "timestamp", "light_intensity", "voltage")
    return (recent.groupBy("device_id")
            .agg(F.max("seq").alias("latest_seq"), F.array_sort(F.collect_list(item)).alias("history")))


def recent_history_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Latest reading and last 100 readings per device from the payload stream."""
    return recent_history_table(_recent_job(spark, folder, 100, "recent-history"))


def live_analytics_table(recent: DataFrame) -> DataFrame:
    i = R.missing_nan("light_intensity")
    on = R.lamp_on("voltage")
    return (recent.groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(i).alias("mean_intensity"),
                 F.max(i).alias("max_intensity"),
                 (F.lit(100.0) * F.count_if(on) / F.count(F.lit(1))).alias("pct_on"),
                 F.count_if(on).alias("n_on"), F.count_if(~on).alias("n_off")))


def live_analytics_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard numbers over each device's last 20 readings, refreshed per micro-batch."""
    return live_analytics_table(_recent_job(spark, folder, 20, "live-analytics"))


# ---------------------------------------------------------------- serving

PREDICTION_SCHEMA = T.StructType([
    T.StructField("device_id", T.LongType()), T.StructField("seq", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()), T.StructField("timestamp_str", T.StringType()),
    T.StructField("model", T.StringType()), T.StructField("prediction", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("probabilities", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("input_intensity", T.DoubleType()), T.StructField("input_voltage", T.DoubleType()),
    T.StructField("input_hour", T.IntegerType())])


def serve_batch(messages: DataFrame, batch_id: int, store: str, bundle) -> None:
    """Score each reading once with every model, log and publish the predictions.

    A reading is scored in the batch in which it is first readable, with the
    history features known then.  A later change of its values or of those
    features doesn't score it again: what was published stays.
    """
    spark = messages.sparkSession
    hist = features_batch(messages, batch_id, store)
    readings = read_messages(messages)
    revised = messages.filter("revised")
    C.write_batch(revised.select(*KEYS).join(readings.select(*KEYS, F.lit(True).alias("readable")), KEYS, "left"),
                  os.path.join(store, "revised"), batch_id)
    log = os.path.join(store, "predictions")
    known = ST.read_buckets(spark, log, PREDICTION_SCHEMA, range(batch_id), revised)
    due = readings.join(known.select(*KEYS), KEYS, "left_anti")
    feats = (scoring.serving_features(due).drop(*HISTORY_COLUMNS)
             .join(hist.drop("voltage_change"), KEYS))
    scored = scoring.scored_output(bundle.score(feats), feats).select(*PREDICTION_SCHEMA.fieldNames())
    ST.write_buckets(scored, log, batch_id)
    logged = ST.read_buckets(spark, log, PREDICTION_SCHEMA, range(batch_id, batch_id + 1))
    published = predictions.prediction_json(logged.withColumn("logged_at", F.lit(None)))
    C.write_batch(published.select("device_id", "seq", "model", "value"),
                  os.path.join(store, "published"), batch_id)


def run_serving(spark: SparkSession, feed: str, store: str, bundle) -> None:
    """The serving job over a payload feed folder."""
    run_messages(spark, feed, store, lambda m, i: serve_batch(m, i, store, bundle))


def served_predictions(spark: SparkSession, store: str) -> DataFrame:
    """The logged predictions of all readings that are still readable."""
    revised = C.read_table(spark, os.path.join(store, "revised"), REVISED_SCHEMA)
    gone = C.latest_versions(revised, KEYS).filter("readable is null")
    return (ST.read_buckets(spark, os.path.join(store, "predictions"), PREDICTION_SCHEMA).drop(C.BATCH)
            .join(gone.select(*KEYS), KEYS, "left_anti").select(*PREDICTION_SCHEMA.fieldNames()))


REVISED_SCHEMA = T.StructType([*KEY_SCHEMA.fields, T.StructField("readable", T.BooleanType())])


def serve_predictions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Serving job: payload stream in, one prediction per reading and model out."""
    from lampwatch.plans.model_queries import forecast_bundle
    bundle = forecast_bundle(spark, folder)
    work = replay(spark, tables.payloads(spark, folder), "ingest_ts", "serve",
                  lambda feed, store: run_serving(spark, feed, store, bundle))
    return served_predictions(spark, work)


# ---------------------------------------------------------------- prediction log

HELD = 20
HELD_FIELDS = ["seq", "timestamp", "model", "prediction", "confidence", "input_intensity",
               "input_voltage", "input_hour"]
HELD_SCHEMA = T.StructType([
    T.StructField("device_id", T.LongType()), T.StructField("position", T.IntegerType()),
    T.StructField("seq", T.LongType()), T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("model", T.StringType()), T.StructField("prediction", T.StringType()),
    T.StructField("confidence", T.DoubleType()), T.StructField("logged_at", T.TimestampNTZType()),
    T.StructField("input_intensity", T.DoubleType()), T.StructField("input_voltage", T.DoubleType()),
    T.StructField("input_hour", T.IntegerType())])


def _advance_held(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replay rows over the held list of their device.

    Devices follow each other, each with its held entries first.  Only the list of
    the current device is carried from one part to the next.
    """
    columns = [c for c in HELD_SCHEMA.fieldNames() if c not in ("device_id", "position")]
    compared = [columns.index(c) for c in HELD_FIELDS]
    device, held = None, {}

    def result() -> pd.DataFrame:
        out = pd.DataFrame(list(held.values()), columns=columns)
        out.insert(0, "device_id", device)
        out.insert(1, "position", range(1, len(out) + 1))
        return out

    for part in parts:
        for current, *row in part[["device_id", *columns]].itertuples(index=False, name=None):
            if current != device:
                if held:
                    yield result()
                device, held = current, {}
            held.setdefault(tuple(row[i] for i in compared), row)
            if len(held) > HELD:
                held.pop(next(iter(held)))
    if held:
        yield result()


def prediction_log_batch(batch: DataFrame, batch_id: int, store: str) -> None:
    """Advance every device's held list of distinct predictions by one micro-batch."""
    state = ST.DeviceState(batch.sparkSession, os.path.join(store, "held"), HELD_SCHEMA)
    new = batch.withColumn("position", F.lit(None).cast("int")).select(*HELD_SCHEMA.fieldNames())
    rows = (state.before(batch_id, batch).select(*HELD_SCHEMA.fieldNames()).unionByName(new)
            .repartition("device_id").sortWithinPartitions(
                "device_id", F.col("position").asc_nulls_last(), "logged_at", "model", "seq"))
    state.write(rows.mapInPandas(_advance_held, HELD_SCHEMA), batch_id)


def prediction_log_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's last 20 distinct predictions, from the prediction log as a stream."""
    def run(feed: str, work: str) -> None:
        stream = C.stream_of(spark, os.path.join(feed, "part-*"), tables.PREDICTION_LOG_SCHEMA)
        C.run_to_end(stream, os.path.join(work, "checkpoint"),
                     lambda b, i: prediction_log_batch(b, i, work))
    log = tables.prediction_log(spark, folder)
    work = replay(spark, log, "logged_at", "prediction-log", run)
    return ST.DeviceState(spark, os.path.join(work, "held"), HELD_SCHEMA).latest().select(
        "device_id", "position", "seq", "timestamp", "model", "prediction", "confidence",
        "logged_at")
