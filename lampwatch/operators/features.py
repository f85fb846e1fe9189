"""Feature operators: calendar, cyclical, category, history and noise features.

History features are row-based frames over each device's series in ``seq``
order.  They are computed on the chunked series of
:mod:`lampwatch.operators.series`, so all of them share one exchange and one
sort, and a device far larger than the others is still cut into parallel
chunks.  Frames never cross devices and ignore time gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lampwatch.functions import rules as R
from lampwatch.operators import series as S

FORECAST_FEATURES = ("light_intensity", "voltage", "hour", "hour_sin", "hour_cos",
                     "intensity_rolling_mean", "intensity_rolling_std", "lamp_on_duration",
                     "energy_estimate")

CURRENT_CLASS_FEATURES = ("light_intensity", "voltage", "hour", "minute", "day_of_week",
                          "is_weekend", "hour_sin", "hour_cos", "intensity_rolling_mean",
                          "intensity_rolling_std", "voltage_change", "lamp_on_duration",
                          "hour_light_interaction", "energy_estimate")

FEATURE_COLUMNS = ("hour", "minute", "day_of_week", "is_weekend", "hour_sin", "hour_cos",
                   "light_category", "intensity_rolling_mean", "intensity_rolling_std",
                   "voltage_change", "lamp_on_duration", "hour_light_interaction",
                   "energy_estimate")


def calendar_features(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """``hour``, ``minute``, ``day_of_week`` (Monday 0) and ``is_weekend`` (5 or 6)."""
    dow = R.day_of_week(ts)
    return (df.withColumn("hour", F.hour(ts)).withColumn("minute", F.minute(ts))
            .withColumn("day_of_week", dow)
            .withColumn("is_weekend", dow.isin(5, 6).cast("int")))


def night_flag(df: DataFrame, hour: str = "hour", start: int = 18, end: int = 6) -> DataFrame:
    return df.withColumn("is_night", R.night_flag(hour, start, end))


def cyclical_hour(df: DataFrame, hour: str = "hour", period: int = 24) -> DataFrame:
    """``hour_sin`` and ``hour_cos`` of the whole hour on the unit circle."""
    return (df.withColumn("hour_sin", R.hour_sin(hour, period))
            .withColumn("hour_cos", R.hour_cos(hour, period)))


def light_category(df: DataFrame, intensity: str = "light_intensity") -> DataFrame:
    return df.withColumn("light_category", R.light_category(intensity))


def interaction_features(df: DataFrame, hour: str = "hour") -> DataFrame:
    return (df.withColumn("hour_light_interaction",
                          R.hour_light_interaction(hour, "light_intensity"))
            .withColumn("energy_estimate", R.energy_estimate("voltage", "light_intensity")))


def history_features(df: DataFrame, key: str = "device_id", order: str = "seq",
                     target: str | None = None, horizon: int = 3,
                     chunk_rows: int = S.DEFAULT_CHUNK_ROWS,
                     bucket_width: int = S.DEFAULT_BUCKET_WIDTH,
                     run_base: DataFrame | None = None) -> DataFrame:
    """Add the per-device history features.

    * ``intensity_rolling_mean``: mean of the non-missing intensities of this
      row and the 2 before it;
    * ``intensity_rolling_std``: sample deviation over this row and the 4
      before it, 0 when fewer than 2 values;
    * ``voltage_change``: 1 when the voltage differs from the previous row,
      on the first row and on any comparison with a missing value;
    * ``lamp_on_duration``: consecutive rows with voltage > 0 ending here, 0
      when off.  The last lamp-off position of earlier chunks is carried in.

    With ``target``, also adds ``next_<horizon>`` holding ``target`` of the
    row ``horizon`` positions later (NULL near the end of a series).

    ``run_base`` (``key``, ``_run_base``) continues lamp-on runs from rows
    that are not in ``df``: a run counts from position ``_run_base`` when no
    lamp-off row of ``df`` comes later.  Streams use it to extend a device's
    series batch by batch.
    """
    ahead = horizon if target else 0
    series = S.chunked(S.with_positions(df, key, order, bucket_width), 4, ahead, key,
                       chunk_rows=chunk_rows)
    off = ~R.lamp_on("voltage")
    off_pos = F.when(off, F.col("pos"))
    carry = S.prefix_over_chunks(series, off_pos, "max", "_off_before", key)
    w = S.series_window(key)
    i = R.missing_nan("light_intensity")
    v = F.col("voltage")
    last_off = F.greatest(F.max(off_pos).over(w.rowsBetween(Window.unboundedPreceding, 0)),
                          F.col("_off_before"))
    if run_base is not None:
        series = series.join(run_base.select(key, "_run_base"), key, "left")
        last_off = F.greatest(last_off, F.col("_run_base"))
    out = (series.join(carry, [key, "chunk"], "left")
           .withColumn("intensity_rolling_mean", F.avg(i).over(w.rowsBetween(-2, 0)))
           .withColumn("intensity_rolling_std",
                       F.coalesce(F.stddev_samp(i).over(w.rowsBetween(-4, 0)), F.lit(0.0)))
           .withColumn("voltage_change",
                       F.coalesce(v != F.lag(v, 1).over(w), F.lit(True)).cast("int"))
           .withColumn("lamp_on_duration",
                       F.when(off, F.lit(0))
                       .otherwise(F.col("pos") - F.coalesce(last_off, F.lit(0))).cast("int")))
    if target:
        out = out.withColumn(f"next_{horizon}", F.lead(target, horizon).over(w))
    return out.filter(F.col("own")).drop("pos", "chunk", "own", "_off_before", "_run_base")


def inject_noise(df: DataFrame, column: str = "light_intensity", rate: float = 0.1,
                 sigma: float = 5.0, seed: int = 42, keys: tuple[str, ...] = ("device_id", "seq"),
                 lo: float = 0.0, hi: float = 100.0, flag: str | None = None) -> DataFrame:
    """Add Normal(0, sigma) noise to about ``rate`` of the rows, then clip to [lo, hi].

    Rows are picked and noise drawn from hashes of the seed and the row key,
    independently of values, so the same rows change on every run and under
    any partitioning.  Missing values stay missing.
    """
    picked = R.unit_uniform(seed, "noise/pick", *keys) < F.lit(rate)
    noise = F.lit(sigma) * R.gaussian(seed, "noise/value", *keys)
    noisy = R.clip_range(F.col(column) + noise, lo, hi)
    out = df.withColumn(column, F.when(picked, noisy).otherwise(F.col(column)))
    return out.withColumn(flag, picked) if flag else out


def build_features(cleaned: DataFrame, noise: bool = True, seed: int = 42,
                   chunk_rows: int = S.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The 13 feature columns on top of the cleaned readings, then noise.

    Noise runs last: the class and every derived feature keep the values of
    the clean intensity.
    """
    out = (cleaned.transform(calendar_features).transform(cyclical_hour)
           .transform(light_category)
           .transform(lambda d: history_features(d, chunk_rows=chunk_rows))
           .transform(interaction_features))
    if noise:
        out = inject_noise(out, seed=seed)
    return out.select(*cleaned.columns, *FEATURE_COLUMNS)


def future_class_target(cleaned: DataFrame, horizon: int = 3,
                        chunk_rows: int = S.DEFAULT_CHUNK_ROWS,
                        with_times: bool = False) -> DataFrame:
    """The forecast table: nine features and the class ``horizon`` readings later.

    Built from the noise-free features; a device's last ``horizon`` rows have
    no target and are dropped.  ``with_times`` adds the row's own ``timestamp``
    and ``class``, and ``target_timestamp``.
    """
    later = F.struct("class", "timestamp")
    feats = (cleaned.withColumn("_later", later).transform(calendar_features)
             .transform(cyclical_hour)
             .transform(lambda d: history_features(d, target="_later", horizon=horizon,
                                                   chunk_rows=chunk_rows))
             .transform(interaction_features))
    target = F.col(f"next_{horizon}")
    times = ["timestamp", "class", target["timestamp"].alias("target_timestamp")]
    return (feats.filter(target["class"].isNotNull())
            .select("device_id", "seq", *FORECAST_FEATURES,
                    target["class"].alias("next_period_class"), *(times if with_times else [])))
