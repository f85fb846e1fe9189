"""Exact stratified splits, folds and split audits.

``sampleBy`` and ``randomSplit`` only hit sizes on average.  Here every row
gets a seeded hash of its key; rows are ranked inside each class by that hash
and a class's first ``quota`` ranks go to the first side.  A window
partitioned by class alone would send a whole class to one task, so the rank
is built from (class, hash bucket) groups: bucket counts form a small table
whose running sums give each bucket's offset, and rows are ranked only inside
their bucket (65,536 buckets per class).  The offset and quota tables are
small; adaptive execution broadcasts them from their measured size.  The
result depends on the seed and the keys, never on the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 16
#: Row counts as decimals: the product of two stays exact.
COUNT = "decimal(18,0)"
KEYS = ("device_id", "seq")


def _hash(seed: int, purpose: str, keys: tuple[str, ...]) -> F.Column:
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), *[F.col(k) for k in keys])


def rank_within_class(df: DataFrame, label: str, seed: int, purpose: str,
                      keys: tuple[str, ...] = KEYS) -> tuple[DataFrame, DataFrame]:
    """Each row with its 1-based ``_rank`` inside its class in seeded-hash order.

    Also returns the classes with their row counts ``n_label``, from the same scan.
    """
    h = _hash(seed, purpose, keys)
    tagged = (df.withColumn("_h", h)
              .withColumn("_b", F.shiftrightunsigned(F.col("_h"), 64 - BUCKET_BITS)))
    counts = tagged.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_c"))
    earlier = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(label, "_b", F.coalesce(F.sum("_c").over(earlier), F.lit(0))
                            .alias("_before"))
    inside = Window.partitionBy(label, "_b").orderBy("_h", *keys)
    ranked = (tagged.join(offsets, [label, "_b"])
              .withColumn("_rank", F.col("_before") + F.row_number().over(inside))
              .drop("_h", "_b", "_before"))
    return ranked, counts.groupBy(label).agg(F.sum("_c").alias("n_label"))


def quotas_of(per_class: DataFrame, label: str, second_frac: float) -> DataFrame:
    """(label, n_label, quota): seats of the first side per class.

    ``per_class`` has the classes with their row counts ``n_label``.  The first side
    gets ``n - ceil(second_frac * n)`` rows.  Each class gets
    ``floor(seats * n_label / n)`` and the leftover seats go one each to the
    classes with the largest fractional remainders (ties: label ascending).
    """
    total = per_class.agg(F.sum("n_label").alias("n"))
    seats = (F.col("n") - F.ceil(F.lit(float(second_frac)) * F.col("n"))).cast("long")
    with_total = (per_class.withColumn("_k", F.lit(1))
                  .join(total.withColumn("_k", F.lit(1)), "_k").drop("_k")
                  .withColumn("_seats", seats)
                  .withColumn("_share", F.col("_seats").cast(COUNT) * F.col("n_label").cast(COUNT))
                  .withColumn("_rem", F.pmod(F.col("_share"), F.col("n").cast(COUNT)))
                  .withColumn("_base", F.expr("_share div n")))
    order = Window.orderBy(F.desc("_rem"), F.col(label))
    left = F.col("_seats") - F.sum("_base").over(Window.partitionBy(F.lit(1)))
    return (with_total.withColumn("_extra", (F.row_number().over(order) <= left).cast("long"))
            .select(label, "n_label", (F.col("_base") + F.col("_extra")).alias("quota")))


def stratified_assign(df: DataFrame, label: str, second_frac: float, seed: int = 42,
                      purpose: str = "split", first: str = "train", second: str = "test",
                      keys: tuple[str, ...] = KEYS, out: str = "split") -> DataFrame:
    """Add ``out`` = ``first`` or ``second`` with exact per-class sizes."""
    ranked, per_class = rank_within_class(df, label, seed, purpose, keys)
    quotas = quotas_of(per_class, label, second_frac).select(label, "quota")
    return (ranked.join(quotas, label)
            .withColumn(out, F.when(F.col("_rank") <= F.col("quota"), F.lit(first))
                        .otherwise(F.lit(second)))
            .drop("_rank", "quota"))


def stratified_split(df: DataFrame, label: str = "label", test: float = 0.2, seed: int = 42,
                     keys: tuple[str, ...] = KEYS) -> DataFrame:
    """80/20 train/test split with exact per-class sizes."""
    return stratified_assign(df, label, test, seed, "split", keys=keys)


def three_way_split(df: DataFrame, label: str = "next_period_class", seed: int = 42,
                    held_out: float = 0.3, test_of_held_out: float = 0.5,
                    keys: tuple[str, ...] = KEYS) -> DataFrame:
    """70/15/15 train/validation/test, both steps stratified on ``label``.

    One ranking serves both steps: a class's first ranks are its training rows, and
    the quota of validation is counted from there.
    """
    ranked, per_class = rank_within_class(df, label, seed, "three_way", keys)
    train = quotas_of(per_class, label, held_out)
    left = train.select(label, (F.col("n_label") - F.col("quota")).alias("n_label"))
    validation = quotas_of(left, label, test_of_held_out).select(label, F.col("quota").alias("_validation"))
    quotas = train.join(validation, label).select(label, "quota", "_validation")
    split = (F.when(F.col("_rank") <= F.col("quota"), "train")
             .when(F.col("_rank") <= F.col("quota") + F.col("_validation"), "validation").otherwise("test"))
    return ranked.join(quotas, label).withColumn("split", split).drop("_rank", "quota", "_validation")


def stratified_folds(df: DataFrame, label: str = "next_period_class", k: int = 5,
                     seed: int = 42, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Add ``fold`` 0..k-1; within every class fold sizes differ by at most one."""
    ranked, _ = rank_within_class(df, label, seed, "folds", keys)
    return ranked.withColumn("fold", F.pmod(F.col("_rank") - 1, F.lit(k)).cast("int")).drop("_rank")


def side_counts(assigned: DataFrame, cols: list[str]) -> DataFrame:
    """Each distinct combination of ``cols`` with its rows in train and in test.

    All audits below follow from this one grouping (NULL equals NULL).
    """
    side = lambda name: F.count_if(F.col("split") == name)
    return assigned.groupBy(*cols).agg(side("train").alias("n_train"), side("test").alias("n_test"))


def split_duplicate_audit(counts: DataFrame) -> DataFrame:
    """Repeated rows across train plus test (repeats inside one side count too)."""
    return split_leakage_audit(counts).select(
        (F.col("train_rows") + F.col("test_rows")).alias("n_rows"), "n_duplicates", "pct")


def dedupe_test_split(test: DataFrame, cols: list[str]) -> DataFrame:
    """One row per distinct combination of ``cols`` in the test side."""
    return test.select(*cols).distinct()


def split_overlap(counts: DataFrame) -> DataFrame:
    """Distinct combinations present on both sides, and the leakage flag."""
    return split_leakage_audit(counts).select("overlap_rows", "leakage")


def remove_leaked_rows(counts: DataFrame) -> DataFrame:
    """Distinct test combinations that match no train row."""
    return counts.filter("n_test > 0 and n_train = 0").drop("n_train", "n_test")


def split_leakage_audit(counts: DataFrame) -> DataFrame:
    """Sizes, duplicates, overlap and leak-free test size in one row."""
    n = F.coalesce(F.sum(F.col("n_train") + F.col("n_test")), F.lit(0))
    in_train, in_test = F.col("n_train") > 0, F.col("n_test") > 0
    return (counts.agg(F.coalesce(F.sum("n_train"), F.lit(0)).alias("train_rows"),
                       F.coalesce(F.sum("n_test"), F.lit(0)).alias("test_rows"),
                       (n - F.count_if(in_train | in_test)).alias("n_duplicates"),
                       F.count_if(in_train & in_test).alias("overlap_rows"),
                       F.count_if(in_test & ~in_train).alias("clean_test_rows"))
            .select("train_rows", "test_rows", "n_duplicates",
                    F.try_divide(100.0 * F.col("n_duplicates"), F.col("train_rows") + F.col("test_rows")).alias("pct"),
                    "overlap_rows", "clean_test_rows", (F.col("overlap_rows") > 0).alias("leakage")))
