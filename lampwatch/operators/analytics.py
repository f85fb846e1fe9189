"""Dashboard analytics over readings: profiles, KPIs, histograms and recent rows.

Every grouping here is a hash aggregate with a partial (map-side) step, and
per-device top-k uses a ranked window that Spark turns into a group limit
before the shuffle, so a device with a third of all rows costs no more than
its share.  Joins to the device registry happen after pre-aggregation, when
the readings side is at most one row per device and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lampwatch.functions import rules as R
from lampwatch.functions.payload import strip_ws
from lampwatch.functions.times import naive_micros, week_start


def _on_pct(voltage: str = "voltage") -> F.Column:
    return (F.lit(100.0) * F.count_if(R.lamp_on(voltage)) / F.count(F.lit(1)))


def hourly_profile(df: DataFrame, ts: str = "timestamp", by: tuple[str, ...] = ()) -> DataFrame:
    """Per hour of day (pooled over dates): rows, mean intensity and lamp-on percentage."""
    return (df.groupBy(*by, F.hour(ts).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg(R.missing_nan("light_intensity")).alias("mean_intensity"),
                 _on_pct().alias("pct_on")))


def sensor_kpis(df: DataFrame, by: tuple[str, ...] = ("device_id",)) -> DataFrame:
    """Rows, mean and maximum intensity and lamp-on percentage per group."""
    i = R.missing_nan("light_intensity")
    return (df.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("n"), F.avg(i).alias("mean_intensity"),
                 F.max(i).alias("max_intensity"), _on_pct().alias("pct_on")))


def intensity_histogram(df: DataFrame, bins: int = 20, lo: float = 0.0, hi: float = 100.0
                        ) -> DataFrame:
    """Rows per equal-width bin over [lo, hi]; the last bin is closed.

    All ``bins`` rows are returned, empty bins with 0.  Values outside the
    range and missing values are skipped.
    """
    spark = df.sparkSession
    width = (hi - lo) / bins
    i = R.missing_nan("light_intensity")
    b = F.least(F.floor((i - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(bins - 1))
    counts = (df.filter(i.isNotNull() & (i >= lo) & (i <= hi))
              .groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n")))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(F.broadcast(counts), "bin", "left")
            .select("bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
                    (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def value_distribution(df: DataFrame, column: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Count and percentage per value, largest first.

    Missing values get no row but stay in the denominator.
    """
    counts = df.groupBy(*by, column).agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy(*by).agg(F.sum("n").alias("_total")) if by else \
        counts.agg(F.sum("n").alias("_total"))
    joined = (counts.join(totals, list(by)) if by else
              counts.withColumn("_k", F.lit(1)).join(totals.withColumn("_k", F.lit(1)), "_k"))
    return (joined.filter(F.col(column).isNotNull())
            .select(*by, column, "n", (F.lit(100.0) * F.col("n") / F.col("_total")).alias("pct"))
            .orderBy(*by, F.desc("n"), column))


def first_rows_per_key(df: DataFrame, n: int, key: str = "device_id", order: str = "seq",
                       descending: bool = False, rank_col: str = "position") -> DataFrame:
    """The ``n`` first (or last) rows of every key by ``order``, numbered 1..n."""
    o = F.col(order).desc() if descending else F.col(order).asc()
    w = Window.partitionBy(key).orderBy(o)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def latest_reading(df: DataFrame, key: str = "device_id", order: str = "seq") -> DataFrame:
    """The last row to arrive per key, with its lamp status."""
    others = [c for c in df.columns if c not in (key, order)]
    last = F.max_by(F.struct(order, *others), F.col(order)).alias("_last")
    return (df.groupBy(key).agg(last)
            .select(key, *[F.col(f"_last.{c}").alias(c) for c in (order, *others)])
            .withColumn("lamp_status", R.lamp_status("voltage")))


def ward_key(ward: str = "ward") -> F.Column:
    """Ward name trimmed of Unicode white space and lower-cased; 'unknown' when blank."""
    k = F.lower(strip_ws(F.col(ward)))
    return F.when(k.isNull() | (k == ""), F.lit("unknown")).otherwise(k)


def ward_hourly_profile(cleaned: DataFrame, devices: DataFrame) -> DataFrame:
    """Hourly intensity and lamp-on profile per ward.

    Readings are reduced to one row per (device, hour) before the registry
    join, so the join never sees a hot device's raw rows.
    """
    i = R.missing_nan("light_intensity")
    per_device = (cleaned.groupBy("device_id", F.hour("timestamp").alias("hour"))
                  .agg(F.count(F.lit(1)).alias("n"), F.sum(i).alias("_sum"),
                       F.count(i).alias("_cnt"), F.count_if(R.lamp_on("voltage")).alias("_on")))
    wards = devices.select("device_id", ward_key("ward").alias("ward_key"))
    joined = per_device.join(wards, "device_id", "left").withColumn(
        "ward_key", F.coalesce("ward_key", F.lit("unknown")))
    return (joined.groupBy("ward_key", "hour")
            .agg(F.sum("n").alias("n"), F.sum("_sum").alias("_sum"), F.sum("_cnt").alias("_cnt"),
                 F.sum("_on").alias("_on"))
            .select("ward_key", "hour", "n",
                    F.try_divide(F.col("_sum"), F.col("_cnt")).alias("mean_intensity"),
                    (F.lit(100.0) * F.col("_on") / F.col("n")).alias("pct_on")))


def approx_intensity_percentiles(cleaned: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of intensity per hour of day."""
    i = R.missing_nan("light_intensity")
    return (cleaned.filter(i.isNotNull()).groupBy(F.hour("timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx(i, [0.5, 0.9], accuracy).alias("_p"))
            .select("hour", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90")))


def approx_daily_active_devices(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct devices (HyperLogLog++) and exact readings per date."""
    return (df.groupBy(F.to_date("timestamp").alias("date"))
            .agg(F.approx_count_distinct("device_id", rsd).alias("devices"),
                 F.count(F.lit(1)).alias("readings")))


def cleaning_summary(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Rows before and after cleaning, time range and intensity statistics."""
    i = R.missing_nan("light_intensity")
    before = raw.agg(F.count(F.lit(1)).alias("rows_before")).withColumn("_k", F.lit(1))
    after = cleaned.agg(F.count(F.lit(1)).alias("rows_after"),
                        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
                        F.min(i).alias("min_intensity"), F.max(i).alias("max_intensity"),
                        F.avg(i).alias("mean_intensity")).withColumn("_k", F.lit(1))
    return before.join(after, "_k").drop("_k")


def label_code_counts(labelled: DataFrame, mapping: dict[str, int] | None = None) -> DataFrame:
    """Rows per mapped label, with 0 for labels that have none."""
    spark: SparkSession = labelled.sparkSession
    mapping = mapping or R.LABEL_CODES
    codes = spark.createDataFrame(list(mapping.items()), "label string, label_numeric int")
    counts = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    return (codes.join(counts, "label", "left")
            .select("label", "label_numeric", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def rule_disagreement(cleaned: DataFrame) -> DataFrame:
    """Per device: rows, and how many the cleaning class and the strict label disagree on."""
    strict = R.label_strict("light_intensity", "voltage")
    return (cleaned.groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(~F.col("class").eqNullSafe(strict)).alias("n_disagree"))
            .withColumn("pct", F.lit(100.0) * F.col("n_disagree") / F.col("n")))


def stuck_lamp_report(cleaned: DataFrame, bright: float = 70.0, dark: float = 30.0) -> DataFrame:
    """Per device: readings with the lamp on in daylight or off in the dark.

    ``on_by_day`` counts lamp-on readings with intensity >= ``bright``;
    ``off_by_night`` counts lamp-off readings with intensity < ``dark``.
    Shares are of the device's readings with a known intensity.
    """
    i = R.missing_nan("light_intensity")
    on = R.lamp_on("voltage")
    known = F.count(i)
    return (cleaned.groupBy("device_id")
            .agg(known.alias("n"), F.count_if(on & (i >= bright)).alias("on_by_day"),
                 F.count_if(~on & (i < dark)).alias("off_by_night"))
            .withColumn("pct_on_by_day", F.try_divide(F.lit(100.0) * F.col("on_by_day"), F.col("n")))
            .withColumn("pct_off_by_night",
                        F.try_divide(F.lit(100.0) * F.col("off_by_night"), F.col("n"))))


def device_drift_report(cleaned: DataFrame) -> DataFrame:
    """Per device and week: readings, mean intensity and lamp-on share, and their
    change against the device's first reporting week.

    Readings are first reduced to one row per (device, week), so the window
    that finds each device's first week sees a few rows per device.
    """
    i = R.missing_nan("light_intensity")
    weekly = (cleaned.groupBy("device_id", week_start("timestamp").alias("week_start"))
              .agg(F.count(F.lit(1)).alias("n"), F.avg(i).alias("mean_intensity"),
                   _on_pct().alias("pct_on")))
    first = Window.partitionBy("device_id").orderBy("week_start").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    return (weekly
            .withColumn("delta_mean_intensity",
                        F.col("mean_intensity") - F.first("mean_intensity").over(first))
            .withColumn("delta_pct_on", F.col("pct_on") - F.first("pct_on").over(first)))


def lamp_burning_hours(cleaned: DataFrame, keep_alive_s: int = 60, bright: float = 70.0) -> DataFrame:
    """Per device and date: seconds observed, with the lamp on, and on in daylight.

    A reading's state holds until the device's next reading, if that comes within
    ``keep_alive_s``; longer silence counts nowhere.  Of readings with equal times the
    one with the largest ``seq`` counts.  Daylight is an intensity of ``bright`` or more.

    Each device's day is put in order on its own, with a copy of the next day's first
    readings, as nothing later can end one of its spans.
    """
    day_length = 86_400_000_000
    keep_alive = keep_alive_s * 1_000_000
    on = R.lamp_on("voltage")
    state = F.struct(on.alias("on"), (on & F.coalesce(R.missing_nan("light_intensity") >= bright, F.lit(False))).alias("wasted"))
    readings = (cleaned.filter("timestamp IS NOT NULL").groupBy("device_id", naive_micros("timestamp").alias("at"))
                .agg(F.max_by(state, "seq").alias("state"))
                .withColumn("day", F.floor(F.col("at") / day_length)))
    days = F.when(F.pmod("at", F.lit(day_length)) <= keep_alive, F.array(F.col("day"), F.col("day") - 1)).otherwise(F.array("day"))
    in_order = Window.partitionBy("device_id", "in_day").orderBy("at")
    midnight = (F.col("day") + 1) * day_length
    spans = (readings.withColumn("in_day", F.explode(days)).withColumn("until", F.lead("at").over(in_order))
             .filter((F.col("day") == F.col("in_day")) & (F.col("until") - F.col("at") <= keep_alive))
             .withColumn("part", F.explode(F.array(
                 F.struct("day", (F.least("until", midnight) - F.col("at")).alias("micros")),
                 F.struct((F.col("day") + 1).alias("day"), (F.col("until") - midnight).alias("micros")))))
             .filter("part.micros > 0"))
    seconds = lambda counted: F.sum(F.when(counted, F.col("part.micros")).otherwise(0)) / 1_000_000
    return (spans.groupBy("device_id", F.date_add(F.lit("1970-01-01").cast("date"), F.col("part.day").cast("int")).alias("date"))
            .agg(seconds(F.lit(True)).alias("observed_s"), seconds(F.col("state.on")).alias("on_s"),
                 seconds(F.col("state.wasted")).alias("daylight_on_s")))
