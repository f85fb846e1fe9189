"""Data-quality reports over captured readings and stage tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lampwatch.functions.times import naive_micros
from lampwatch.functions import rules as R
from lampwatch.operators import series as S
from lampwatch.operators.cleaning import READING_VALUES

ALLOWED_VOLTAGES = (0.0, 220.0)


def missing_values(df: DataFrame) -> list[Column]:
    """For each column the count of NULL, or of NaN in floating columns, as ``missing <column>``."""
    exprs = []
    for field in df.schema.fields:
        c = F.col(field.name)
        miss = c.isNull()
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            miss = miss | F.isnan(c)
        exprs.append(F.count_if(miss).alias(f"missing {field.name}"))
    return exprs


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column, in one scan."""
    stack = ", ".join(f"'{c}', `missing {c}`" for c in df.columns)
    return df.agg(*missing_values(df)).selectExpr(f"stack({len(df.columns)}, {stack}) as (column_name, missing)")


def duplicate_count(df: DataFrame, cols: tuple[str, ...] = ("device_id", *READING_VALUES)
                    ) -> DataFrame:
    """Rows that repeat an earlier row on ``cols``: total minus distinct combinations."""
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.sum("_n").cast("long").alias("n_rows"),
                      (F.sum("_n") - F.count(F.lit(1))).cast("long").alias("n_duplicates")
                      ).select(F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
                               F.coalesce("n_duplicates", F.lit(0)).alias("n_duplicates"))


def range_violations(df: DataFrame, column: str = "light_intensity",
                     lo: float = 0.0, hi: float = 100.0) -> DataFrame:
    """Rows strictly outside [lo, hi]; NULL and NaN are not violations."""
    c = R.missing_nan(column)
    return df.filter((c < lo) | (c > hi))


def voltage_level_audit(df: DataFrame, column: str = "voltage",
                        allowed: tuple[float, ...] = ALLOWED_VOLTAGES) -> DataFrame:
    """Each distinct value with its row count and whether it is an allowed level.

    NaN counts as missing and -0.0 as 0.0; missing is never allowed.
    """
    v = R.missing_nan(column)
    v = F.when(v == 0, F.lit(0.0)).otherwise(v)
    return (df.groupBy(v.alias(column)).agg(F.count(F.lit(1)).alias("n"))
            .withColumn("allowed", F.coalesce(F.col(column).isin(*allowed), F.lit(False))))


def out_of_order_readings(df: DataFrame, key: str = "device_id", order: str = "seq",
                          ts: str = "timestamp", chunk_rows: int = S.DEFAULT_CHUNK_ROWS
                          ) -> DataFrame:
    """Readings older than the latest timestamp of an earlier-arriving reading.

    ``behind_s`` is how many whole seconds behind that timestamp the reading
    is.  The running maximum is taken per chunk of the device series and the
    maxima of earlier chunks are carried in, so a huge device stays parallel.
    """
    series = S.chunked(S.with_positions(df, key, order), 0, 0, key, chunk_rows=chunk_rows)
    carry = S.prefix_over_chunks(series, F.col(ts), "max", "_carry", key)
    w = S.series_window(key).rowsBetween(Window.unboundedPreceding, -1)
    latest = F.greatest(F.max(ts).over(w), F.col("_carry"))
    return (series.join(carry, [key, "chunk"], "left")
            .withColumn("_latest_before", latest)
            .filter(F.col(ts) < F.col("_latest_before"))
            .withColumn("behind_s", F.floor((naive_micros("_latest_before") - naive_micros(ts))
                                            / F.lit(1_000_000)).cast("long"))
            .drop("_latest_before", "_carry", "pos", "chunk", "own"))


def device_data_quality(df: DataFrame) -> DataFrame:
    """Per-device counts of missing, out-of-range, off-level, repeated and out-of-order rows.

    One grouping by (device, timestamp, intensity, voltage) gives every count
    but the out-of-order one: each group's size feeds the per-device sums and
    the number of groups gives the distinct readings.  NaN intensity counts as
    missing.
    """
    i, v = R.missing_nan("light_intensity"), F.col("voltage")
    values = df.select("device_id", "timestamp", i.alias("light_intensity"), "voltage")
    groups = values.groupBy("device_id", *READING_VALUES).agg(F.count(F.lit(1)).alias("_c"))
    gi, gv, c = F.col("light_intensity"), F.col("voltage"), F.col("_c")
    base = groups.groupBy("device_id").agg(
        F.sum(c).alias("n"),
        F.sum(F.when(gi.isNull(), c).otherwise(0)).alias("missing_intensity"),
        F.sum(F.when(gv.isNull(), c).otherwise(0)).alias("missing_voltage"),
        F.sum(F.when((gi < 0) | (gi > 100), c).otherwise(0)).alias("out_of_range"),
        F.sum(F.when(gv.isNotNull() & ~gv.isin(*ALLOWED_VOLTAGES), c).otherwise(0)).alias("off_level"),
        (F.sum(c) - F.count(F.lit(1))).alias("duplicates"))
    late = (out_of_order_readings(df).groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("out_of_order")))
    return (base.join(late, "device_id", "left")
            .select("device_id", F.col("n").cast("long").alias("n"),
                    *[F.col(k).cast("long").alias(k) for k in
                      ("missing_intensity", "missing_voltage", "out_of_range", "off_level",
                       "duplicates")],
                    F.coalesce("out_of_order", F.lit(0)).cast("long").alias("out_of_order")))


def stage_audit(stages: dict[str, DataFrame]) -> DataFrame:
    """One row per stage: row count, column names and Spark type names in order.

    Each count is one aggregate job; the schema parts are literals.
    """
    rows = []
    for name, frame in stages.items():
        cols = F.array(*[F.lit(f.name) for f in frame.schema.fields])
        types = F.array(*[F.lit(f.dataType.simpleString()) for f in frame.schema.fields])
        rows.append(frame.agg(F.count(F.lit(1)).alias("n_rows"))
                    .select(F.lit(name).alias("stage"), "n_rows", cols.alias("columns"),
                            types.alias("types")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
