"""Mixing document sources to target weights by repeating and thinning documents.

The words of each source are summed, every source gets a share of all words by its
weight, and the ratio of share to size is its repetition rate.  A document comes
out floor(rate) times, plus once more with a probability equal to the fraction.

The draw for the extra copy is a hash of the document.  A source's documents fall into
hash buckets, and those with the most words draw first.  After each draw the chance of
the others rises or falls to make up for it, in such a way that it stays the same on
average.  So each document wins with a probability equal to the fraction, however long
it is, and short documents settle what long ones left open.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lampwatch.llm.storage import stored
from lampwatch.session import new_work_dir

WEIGHTS = (1, 2, 3)
MAX_RATE = 3
BUCKETS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_rate: int = MAX_RATE) -> DataFrame:
    """Add ``target`` to a table of one row per ``source`` with its ``source_size``.

    Sources in code-point order, null last, take the weights in turn.  They share
    the sum of all sizes by weight.  None gets more than ``max_rate`` times its
    size; what is left over is shared again among the others.

    With the sources in order of size per weight, those at their limit come first.
    Share per weight, after taking out the sources before, is highest exactly where
    the limits end, and that highest value is every other source's share per weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(max_rate))
    every = Window.partitionBy()
    onwards = Window.orderBy("ratio", F.col("source").asc_nulls_last()).rowsBetween(0, Window.unboundedFollowing)
    before = Window.orderBy("ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    return (sizes.withColumn("weight", weight).withColumn("limit", limit)
            .withColumn("ratio", F.col("limit") / F.col("weight"))
            .withColumn("level", left / F.sum("weight").over(onwards))
            .withColumn("target", F.least("limit", F.max("level").over(every) * F.col("weight")))
            .select("source", "source_size", "target"))


def _bucket(docs: DataFrame, seed: int) -> Column:
    """The hash bucket of each document."""
    return F.pmod(F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"].cast("string")), F.lit(BUCKETS))


def _measure(docs: DataFrame, seed: int) -> DataFrame:
    """The size and bucket of each document, stored without its text."""
    size = F.coalesce(F.regexp_count(docs["text"].cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    narrow = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["source"].cast("string").alias("source"),
                         size.alias("size"), _bucket(docs, seed).alias("bucket"))
    return stored(narrow, new_work_dir(docs.sparkSession, "mixing"), "sizes")


def _rates(sizes: DataFrame, weights: tuple[int, ...], max_rate: int, seed: int) -> DataFrame:
    """Per source: whole copies of each document, and the buckets that get one more."""
    buckets = sizes.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    totals = source_targets(buckets.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_rate)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    totals = (totals.withColumn("whole", F.floor(rate).cast("int"))
              .withColumn("extra", F.col("target") - F.col("whole") * F.col("source_size"))
              .withColumnRenamed("source", "of"))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.lit("draw"), "source", "bucket"), F.lit(1 << 30)) / (1 << 30)
    drawn = (buckets.join(totals.select("of", F.try_divide("extra", "source_size").alias("fraction")),
                          F.col("source").eqNullSafe(F.col("of")))
             .select("source", "bucket", "words", F.coalesce("fraction", F.lit(0.0)).alias("fraction"), draw.alias("draw"))
             .groupBy("source").applyInPandas(_winners, "source string, winners array<long>"))
    return (totals.join(drawn.withColumnRenamed("source", "winners_of"), F.col("of").eqNullSafe(F.col("winners_of")))
            .select("of", "source_size", "target", "whole", "winners"))


def draw_buckets(words: np.ndarray, fraction: float, draws: np.ndarray) -> np.ndarray:
    """Choose each bucket with the same chance, so that the chosen ones hold that share of all words.

    ``draws`` has a number from 0 to 1 for each bucket.
    """
    chosen, chance, left = np.zeros(len(words), bool), fraction, words.sum()
    for i in np.argsort(-words, kind="stable"):
        chosen[i] = draws[i] < chance
        rest = left - words[i]
        if 0 < chance < 1 and rest > 0:
            # What the others need on average after a loss and after a win, as far as a chance can go.
            after_loss = min(chance * left / rest, chance / (1 - chance), 1)
            after_win = 1 - (1 - chance) * after_loss / chance
            chance = after_win if chosen[i] else after_loss
        left = rest
    return chosen


def _winners(buckets: pd.DataFrame) -> pd.DataFrame:
    """The buckets of one source that get a copy more, as a bitmap; there are ``BUCKETS`` at most."""
    buckets = buckets.sort_values("bucket")
    chosen = draw_buckets(buckets["words"].to_numpy(float), float(buckets["fraction"].iloc[0]),
                          buckets["draw"].to_numpy())
    bits = np.zeros(BUCKETS, np.uint8)
    bits[buckets["bucket"].to_numpy()[chosen]] = 1
    bitmap = np.packbits(bits, bitorder="little").view(np.int64)
    return pd.DataFrame({"source": [buckets["source"].iloc[0]], "winners": [bitmap.tolist()]})


def _copies(bucket: Column) -> Column:
    word = F.get("winners", F.shiftright(bucket, 6).cast("int"))
    return F.col("whole") + F.getbit(word, (bucket % 64).cast("int")).cast("int")


def mixture(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_rate: int = MAX_RATE, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of ``docs``: ``doc_id``, ``size`` in words,
    ``source_size``, the source's ``target`` and ``copies``.  A null or empty text
    has no words.  A null source is a source of its own.  Rows that are equal in id
    and text share their draw, and reruns agree.
    """
    sizes = _measure(docs, seed)
    rates = _rates(sizes, weights, max_rate, seed)
    return (sizes.join(rates, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "size", "source_size", "target",
                    _copies(F.col("bucket")).alias("copies")))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_rate: int = MAX_RATE,
                seed: int = 0) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``mixture`` says."""
    rates = _rates(_measure(docs, seed), weights, max_rate, seed)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                       _bucket(docs, seed).alias("bucket"))
    taken = rows.join(rates, F.col("row.source").eqNullSafe(F.col("of")))
    copies = F.array_repeat(F.lit(0), _copies(F.col("bucket")))
    return taken.select("row", F.explode(copies)).select("row.*")
