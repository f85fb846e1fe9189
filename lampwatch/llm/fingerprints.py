"""Document fingerprints that stay similar when part of a text changes.

A fingerprint counts byte triplets in hash buckets and keeps, for each bucket, the
quarter of all buckets that its count falls in, plus the text's length on a
logarithmic scale.  Two fingerprints are compared by how far these quarters lie
apart, which is bounded.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampwatch.llm.storage import stored
from lampwatch.llm.words import chunks
from lampwatch.session import new_work_dir

BUCKETS = 256
#: A triplet takes a byte and those this far after it.  Gaps make triplets depend on
#: a text's own wording more than on its language.
GAPS = (3, 7)
#: Mean distance of the quarters of unrelated texts.
UNRELATED = 1.25
LENGTH_WEIGHT = 0.02
LENGTH_LIMIT = 5


def fingerprints(texts: list[bytes]) -> np.ndarray:
    """One row of ``BUCKETS`` quarters (0 to 3) and a length step for each text."""
    sizes = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint32)
    row = np.repeat(np.arange(len(texts)), np.maximum(sizes - GAPS[1], 0))
    first = np.cumsum(sizes) - sizes
    counted = np.maximum(sizes - GAPS[1], 0)
    at = np.arange(len(row)) + np.repeat(first - (np.cumsum(counted) - counted), counted)
    code = (data[at] << 16) | (data[at + GAPS[0]] << 8) | data[at + GAPS[1]]
    bucket = (code * np.uint32(0x9E3779B1)) >> np.uint32(24)
    counts = np.bincount(row * BUCKETS + bucket, minlength=len(texts) * BUCKETS).reshape(-1, BUCKETS)
    ordered = np.sort(counts, axis=1)
    quarters = sum((counts > ordered[:, k * BUCKETS // 4 - 1, None]).astype(np.uint8) for k in (1, 2, 3))
    steps = np.floor(np.log(sizes + 1.0) / np.log(1.5)).astype(np.uint8)
    return np.column_stack((quarters, steps)).astype(np.uint8)


def as_text(prints: np.ndarray) -> list[str]:
    """Fingerprints as hexadecimal strings, four buckets a byte, the length last."""
    packed = (prints[:, :-1].reshape(len(prints), -1, 4) << np.array([6, 4, 2, 0], np.uint8)).sum(2).astype(np.uint8)
    return [bytes(row).hex() for row in np.column_stack((packed, prints[:, -1]))]


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """1 for equal fingerprints, down to 0 for those of unrelated texts."""
    left, right = left.astype(np.int16), right.astype(np.int16)
    apart = np.abs(left[:, :-1] - right[:, :-1]).mean(1) / UNRELATED
    length = np.minimum(np.abs(left[:, -1] - right[:, -1]), LENGTH_LIMIT) * LENGTH_WEIGHT
    return 1 - np.minimum(apart + length, 1)


def spliced(text: str, following: str) -> str:
    """``text`` with its last third replaced by as much of the start of ``following``."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def _compare(ids: list[int | None], texts: list[str]) -> pa.RecordBatch:
    """Rows for all texts but the last, each with the one after it as the next document."""
    edited = [spliced(a, b).encode() for a, b in zip(texts, texts[1:])]
    own = fingerprints([t.encode() for t in texts])
    changed = fingerprints(edited)
    return pa.RecordBatch.from_arrays([
        pa.array(ids[:-1], pa.int64()), pa.array([len(t) for t in texts[:-1]], pa.int64()),
        pa.array([hashlib.sha256(t).hexdigest() for t in edited], pa.string()), pa.array(as_text(own[:-1]), pa.string()),
        pa.array(as_text(changed), pa.string()), pa.array(likeness(own[:-1], changed)),
        pa.array(likeness(own[:-1], own[1:]))],
        ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def _stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare neighbours in a sorted partition; its first and last text go along for its neighbours."""
    ids: list[int | None] = []
    texts: list[str] = []
    head = None
    for batch in chunks(batches):
        ids += batch.column("doc_id").to_pylist()
        texts += [t or "" for t in batch.column("text").to_pylist()]
        head = head or (ids[0], texts[0])
        if len(ids) > 1:
            yield _with_edge(_compare(ids, texts), [])
            ids, texts = ids[-1:], texts[-1:]
    if head:
        yield _with_edge(None, [(0, *head), (1, ids[0], texts[0])])


def _with_edge(rows: pa.RecordBatch | None, edges: list[tuple[int, int | None, str]]) -> pa.RecordBatch:
    if rows is None:
        rows = _compare([None] * 3, [""] * 3).slice(0, len(edges))
    edge = pa.array([{"last": a, "doc_id": b, "text": c} for a, b, c in edges] or [None] * rows.num_rows,
                    pa.struct([("last", pa.int32()), ("doc_id", pa.int64()), ("text", pa.string())]))
    return pa.RecordBatch.from_arrays([*rows.columns, edge], [*rows.schema.names, "edge"])


def _join_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The last text of each partition with the first of the one after, in a ring."""
    rows = [r for b in batches for r in b.to_pylist()]
    rows.sort(key=lambda r: r["part"])
    heads = [r for r in rows if not r["last"]]
    for i, row in enumerate(r for r in rows if r["last"]):
        following = heads[(i + 1) % len(heads)]
        yield _compare([row["doc_id"], None], [row["text"], following["text"]])


def document_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text, and compare it with an edited copy and its neighbour.

    The next document is the one with the next smaller ``doc_id``; after the last
    comes the first.  The edited copy has its last third replaced by the start of the
    next document.  Returns one row per row of ``docs``: ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, and the likeness of the
    fingerprint to the edited text's (``near_edited``) and to the next document's
    (``near_next``).  A null text counts as empty.  Null ids come last, and rows with
    the same id follow each other in order of their text.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    order = [F.col("doc_id").desc(), F.xxhash64("text")]
    streamed = (texts.repartitionByRange(*order).sortWithinPartitions(*order)
                .mapInArrow(_stream, f"{RESULT}, edge struct<last int, doc_id long, text string>")
                .withColumn("part", F.spark_partition_id()))
    streamed = stored(streamed, new_work_dir(docs.sparkSession, "fingerprints"), "neighbours")
    edges = streamed.filter("edge is not null").select("edge.*", "part").coalesce(1)  # two rows a partition
    return streamed.filter("edge is null").drop("edge", "part").union(edges.mapInArrow(_join_edges, RESULT))
