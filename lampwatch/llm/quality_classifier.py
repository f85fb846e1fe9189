"""A quality score for documents: boosted trees over statistics of the text alone."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lampwatch.llm.boosting import Trees, train
from lampwatch.llm.words import chunks, mix, split_words, text_bytes

#: Labelled documents to learn from at most, chosen by a hash of their id.
MAX_LABELLED = 20_000
GOOD = 0.3

BYTE_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b"\n", b".", b",", b"!?",
                b"|", b"#*$%&<>", b"@/:_=", b"\"'()[]{};-+~^\\`", bytes(range(128, 256)))


def is_held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether the CRC-32 of the id as text has the remainder ``part`` by ``parts``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def text_statistics(column: pa.Array) -> np.ndarray:
    """A row of numbers for each text: sizes, shares of kinds of characters and repetition."""
    data, offsets = text_bytes(column)
    words = split_words(data, offsets)
    n_bytes, n_words = np.diff(offsets), words.counts
    per_byte, per_word = np.maximum(n_bytes, 1), np.maximum(n_words, 1)
    kind = np.full(256, len(BYTE_CLASSES))
    for i, members in enumerate(BYTE_CLASSES):
        kind[list(members)] = i
    rows = len(n_bytes)
    kinds = len(BYTE_CLASSES) + 1
    text = np.repeat(np.arange(rows), n_bytes)
    shares = np.bincount(text * kinds + kind[data], minlength=rows * kinds).reshape(rows, kinds) / per_byte[:, None]

    lengths = words.ends - words.starts
    of = words.row
    last = kind[data[np.maximum(words.ends - 1, 0)]] if len(data) else np.zeros(0, np.int64)
    first = kind[data[words.starts]] if len(data) else last
    per = lambda marks: np.bincount(of, marks, rows) / per_word
    mean = per(lengths)
    codes = mix(words.codes() + of.astype(np.uint64))
    _, at, count = np.unique(codes, return_index=True, return_counts=True)
    most = np.zeros(rows)
    np.maximum.at(most, of[at], count)
    again = np.zeros(len(codes))
    again[1:] = codes[1:] == codes[:-1]
    return np.column_stack((
        np.log1p(n_bytes), np.log1p(n_words), shares, mean, np.sqrt(np.maximum(per(lengths ** 2) - mean ** 2, 0)),
        np.bincount(of[at], minlength=rows) / per_word, most / per_word, per(again), per(first == 0),
        per(last == 6), per(last == 7), per(last == 8)))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.array(list(text_statistics(batch.column("text"))), pa.list_(pa.float64()))],
            ["label", "statistics"])


def learn_quality(docs: DataFrame, labels: DataFrame) -> Trees:
    """Fit trees on labelled documents, ``MAX_LABELLED`` at most.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); rows with a null in either are
    left out.  Without any label every text gets the score 0.5.
    """
    chosen = (labels.select(F.col("doc_id").cast("long").alias("labelled"), F.col("quality").cast("double").alias("label"))
              .dropna().orderBy(F.xxhash64("labelled"), "labelled").limit(MAX_LABELLED))
    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
            .select("label", "text").mapInArrow(_measure, "label double, statistics array<double>").toArrow())
    if not len(rows):
        return train(np.zeros((0, 1)), np.zeros(0))
    table = np.array(rows.column("statistics").to_pylist())
    order = np.lexsort(table.T)  # the same trees however the rows arrive
    return train(table[order], rows.column("label").to_numpy()[order])


def score_quality(docs: DataFrame, trees: Trees) -> DataFrame:
    """Score every whole text.

    Returns one row per row of ``docs``: ``doc_id``, ``score`` from 0 to 1 (higher for
    better texts) and ``predicted``, 1 from a score of ``GOOD`` on.  A null text counts
    as empty and is scored like one.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            scores = trees.predict(text_statistics(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= GOOD).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(score, "doc_id long, score double, predicted int")
