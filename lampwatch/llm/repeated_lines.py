"""Removal of lines that many documents share, decided without moving their text.

Each long line becomes a small row of line code, document and position.  These
rows are range-partitioned by code and document and sorted, so every task streams
through whole runs of equal lines and sees the document that keeps the line first.
Only the runs at a partition's edges can go on in a neighbouring one; their totals,
at most two a partition, are shared with all tasks.  The result is one compressed
keep bitmap per document, which is then applied to the texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampwatch.llm.storage import stored
from lampwatch.llm.words import chunks, range_codes, split_lines, split_words, text_bytes
from lampwatch.session import new_work_dir

MIN_CHARACTERS = 40
MIN_DOCUMENTS = 5

LINES = "code long, doc_id long, text_code long, line int"
DECIDED = f"{LINES}, documents long, open boolean"


def _long_lines(batches: Iterator[pa.RecordBatch], min_characters: int) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        data, offsets = text_bytes(batch.column("text"))
        words = split_words(data, offsets, lower=True)
        lines = split_lines(words, offsets, strip=True)
        characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        enough = characters[lines.ends] - characters[lines.starts] >= min_characters
        codes = range_codes(words.data, lines.starts[enough], lines.ends[enough])
        row = pa.array(lines.row[enough])
        yield pa.RecordBatch.from_arrays(
            [pa.array(codes.view(np.int64)), batch.column("doc_id").take(row),
             batch.column("text_code").take(row), pa.array(lines.number[enough], pa.int32())],
            ["code", "doc_id", "text_code", "line"])


def _decide(batches: Iterator[pa.RecordBatch], min_documents: int) -> Iterator[pa.RecordBatch]:
    """Stream sorted lines and pass on those to drop, and all of a run that may be cut off."""
    held: list[pa.RecordBatch] = []
    first = True

    def judge(rows: pa.Table, ends_here: bool) -> pa.RecordBatch | None:
        nonlocal first
        codes = rows.column("code").to_numpy()
        ids = rows.column("doc_id")
        doc = ids.fill_null(0).to_numpy()
        known = ids.is_valid().to_numpy()
        head = np.ones(len(codes), bool)
        head[1:] = codes[1:] != codes[:-1]
        new = head.copy()
        new[1:] |= (doc[1:] != doc[:-1]) | (known[1:] != known[:-1])
        heads = np.flatnonzero(head)
        run = np.cumsum(head) - 1
        documents = np.add.reduceat(new.astype(np.int64), heads)
        at_edge = np.zeros(len(heads), bool)
        at_edge[0] |= first  # one run can be at both edges
        at_edge[-1] |= ends_here
        first = False
        keeper = np.cumsum(new) == np.cumsum(new)[heads][run]
        passed = at_edge[run] | ((documents[run] >= min_documents) & ~keeper)
        if not passed.any():
            return None
        out = rows.filter(pa.array(passed)).combine_chunks()
        return pa.RecordBatch.from_arrays(
            [out.column(n).combine_chunks() for n in out.column_names]
            + [pa.array(np.where(head, documents[run], 0)[passed]), pa.array(at_edge[run][passed])],
            [*out.column_names, "documents", "open"])

    for batch in batches:
        if not batch.num_rows:
            continue
        codes = batch.column("code").to_numpy()
        cut = int(np.searchsorted(codes, codes[-1]))
        if cut or (held and held[-1].column("code")[0].as_py() != codes[0]):
            done = pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
            if (out := judge(done, False)) is not None:
                yield out
        held.append(batch.slice(cut))
    if held and (out := judge(pa.Table.from_batches(held), True)) is not None:
        yield out


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = []
        for lines in batch.column("lines").to_pylist():
            keep = np.ones((max(lines) + 8) // 8 * 8, bool)  # whole bytes
            keep[lines] = False
            bits.append(zlib.compress(np.packbits(keep).tobytes(), 1))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_code"),
             pa.array([len(set(x)) for x in batch.column("lines").to_pylist()], pa.int64()), pa.array(bits, pa.binary())],
            ["doc_id", "text_code", "n_dropped", "keep"])


def keep_bitmaps(docs: DataFrame, min_characters: int = MIN_CHARACTERS,
                 min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Decide which lines to drop.

    Lines are compared without outer white space and with A-Z lower-cased.  One of
    at least ``min_characters`` characters that at least ``min_documents`` documents
    hold stays only in the largest ``doc_id`` among them.

    Returns a row for each text that loses lines: ``doc_id``, ``text_code`` (the
    text's 64-bit hash), ``n_dropped`` and ``keep``, a zlib-compressed bit for each
    line up to the last dropped one; later lines stay.  Rows with the same
    ``doc_id`` are one document, and a null ``doc_id`` is one that ranks below all.
    """
    folder = new_work_dir(docs.sparkSession, "repeated-lines")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.withColumn("text_code", F.xxhash64("text"))
    lines = stored(texts.mapInArrow(partial(_long_lines, min_characters=min_characters), LINES), folder, "lines")
    order = [F.col("code"), F.col("doc_id").desc(), F.col("text_code"), F.col("line")]
    decided = stored(lines.repartitionByRange(*order[:2]).sortWithinPartitions(*order)
                     .mapInArrow(partial(_decide, min_documents=min_documents), DECIDED), folder, "decided")
    edges = decided.filter("open")
    totals = (edges.groupBy("code").agg(F.sum("documents").alias("total"), F.max("doc_id").alias("keeper"))
              .filter(F.col("total") >= min_documents))
    cut = edges.join(F.broadcast(totals), "code").filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    columns = ["doc_id", "text_code", "line"]
    dropped = decided.filter("not open").select(*columns).union(cut.select(*columns))
    return (dropped.groupBy("doc_id", "text_code").agg(F.collect_set("line").alias("lines"))
            .mapInArrow(_bitmaps, "doc_id long, text_code long, n_dropped long, keep binary"))


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        texts, dropped = batch.column("text").to_pylist(), batch.column("n_dropped").to_pylist()
        kept = [text if bits is None else "\n".join(_kept_lines(text, bits))
                for text, bits in zip(texts, batch.column("keep").to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(kept, pa.string()),
             pa.array([1 + (t or "").count("\n") for t in texts], pa.int64()),
             pa.array([n or 0 for n in dropped], pa.int64())],
            ["row", "kept_text", "n_lines", "n_dropped"])


def _kept_lines(text: str, bits: bytes) -> Iterator[str]:
    lines = text.split("\n")
    keep = np.unpackbits(np.frombuffer(zlib.decompress(bits), np.uint8))
    flags = np.ones(len(lines), bool)
    flags[:len(keep)] = keep[:len(lines)]
    return compress(lines, flags)


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Drop the lines that ``keep_bitmaps`` marked.

    Returns one row per row of ``docs``: ``row``, a struct of its columns,
    ``kept_text``, ``n_lines`` before dropping and ``n_dropped``.  A null text has
    one empty line and stays null.
    """
    rest = [c for c in docs.columns if c != "text"]
    packed = docs.select(F.struct(*[docs[c] for c in rest]).alias("row"), docs["text"].cast("string").alias("text"),
                         F.col("doc_id").cast("long").alias("own_id"))
    packed = packed.withColumn("own_code", F.xxhash64("text"))
    marked = packed.join(bitmaps, packed["own_id"].eqNullSafe(bitmaps["doc_id"])
                         & (packed["own_code"] == bitmaps["text_code"]), "left")
    kind = packed.schema["row"].dataType.simpleString()
    return (marked.select("row", "text", "n_dropped", "keep")
            .mapInArrow(_apply, f"row {kind}, kept_text string, n_lines long, n_dropped long"))


def drop_repeated_lines(docs: DataFrame, min_characters: int = MIN_CHARACTERS,
                        min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with the same columns and rows, and the shared lines gone from ``text``."""
    applied = apply_bitmaps(docs, keep_bitmaps(docs, min_characters, min_documents))
    return applied.select(*[F.col("kept_text").alias("text") if c == "text" else F.col(f"row.`{c}`").alias(c)
                            for c in docs.columns])
