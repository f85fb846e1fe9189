"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

A document's set holds its distinct runs of ``width`` lower-cased words.  Two
documents are linked when the Jaccard similarity of their sets reaches
``percent`` / 100.  The steps:

1. Sketch every text: set size, a code of the whole set and a signature of
   ``COORDINATES`` minima.  Documents with equal sets become one node.
2. Post each node under the coordinate-value pairs of its signature.  Linked
   nodes agree in at least ``MATCHES`` coordinates, so they meet under one of
   the ``COORDINATES - MATCHES + 1`` pairs that are rarest in the corpus, and
   only these are posted.  Frequent passages are posted last and so hardly ever.
3. Each posting list counts matching coordinates.  Members that joined a
   neighbour are skipped from then on, so a list of n copies gives n - 1 links.
4. The links' connected components are clusters that no true link leaves.  The
   full sets of each cluster are compared exactly.

Long lists and clusters are cut into blocks and each pair of blocks is a unit of
its own, so no task holds an unbounded group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampwatch.llm.graph import components
from lampwatch.llm.storage import stored
from lampwatch.llm.words import chunks, mix, split_words, text_bytes, windows
from lampwatch.session import new_work_dir

COORDINATES = 64
#: At a similarity of 0.8 fewer matches than this have a probability of about 3 in 100,000.
MATCHES = 38
#: Coordinate-value pairs held by at least this share of the nodes count as frequent.
FREQUENT_SHARE = 0.001
#: Nodes of a posting list, and shingles of a cluster, that one block holds.
BLOCK_NODES = 4000
BLOCK_SHINGLES = 2_000_000

_SEEDS = np.random.default_rng(64).integers(1, 2**63, COORDINATES, dtype=np.uint64) | np.uint64(1)
SKETCH = "doc_id long, n_shingles long, set_code long, signature binary"
POSTING = "entry long, unit int, node long, bytes binary"


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct shingle codes of each text.

    A text of fewer than ``width`` words has its whole word sequence as its only
    shingle; a text without words, or a null, has none.
    """
    words = split_words(*text_bytes(column), lower=True)
    codes = words.codes()
    shingles, start = windows(codes, words.first, width)
    cut = np.searchsorted(start, words.first)
    sets = []
    for i, n in enumerate(words.counts):
        if n >= width:
            sets.append(np.unique(shingles[cut[i]:cut[i + 1]]))
        elif n:
            whole = np.uint64(n)
            for code in codes[words.first[i]:words.first[i + 1]]:
                whole = mix(np.array([whole]))[0] ^ code
            sets.append(mix(np.array([whole])))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def set_code(shingles: np.ndarray) -> int:
    """One code for a whole set of shingle codes."""
    return int(mix(np.bitwise_xor.reduce(mix(shingles + np.uint64(7))) + np.uint64(len(shingles)) + shingles.sum()[None])
               .view(np.int64)[0]) if len(shingles) else 0


def signature(shingles: np.ndarray) -> bytes:
    """The minimum of each hash function over the set, as 32-bit numbers."""
    lowest = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        part = shingles[at:at + 4096]
        np.minimum(lowest, (part[None, :] * _SEEDS[:, None]).min(1), out=lowest)
    return (mix(lowest) >> np.uint64(32)).astype(np.uint32).tobytes()


def _sketch(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        sets = shingle_sets(batch.column("text"), width)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id").cast(pa.int64()),
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([set_code(s) for s in sets], pa.int64()),
            pa.array([signature(s) if len(s) else b"" for s in sets], pa.binary()),
        ], ["doc_id", "n_shingles", "set_code", "signature"])


def _signatures(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(-1, COORDINATES)


def _entries(signatures: np.ndarray) -> np.ndarray:
    """A number for each coordinate-value pair."""
    return (signatures.astype(np.int64) << 6) | np.arange(COORDINATES)


def _frequent(batches: Iterator[pa.RecordBatch], share: float) -> Iterator[pa.RecordBatch]:
    """Entries that hold ``share`` of a task's nodes; one that does so overall does in some task."""
    parts = [_signatures(b) for b in batches if b.num_rows]
    if parts:
        entries = np.sort(_entries(np.concatenate(parts)), axis=None)
        heads = np.flatnonzero(np.concatenate(([True], entries[1:] != entries[:-1])))
        counts = np.diff(np.append(heads, len(entries)))
        often = counts >= max(3, share * len(entries) / COORDINATES)
        yield pa.RecordBatch.from_arrays([pa.array(entries[heads][often]), pa.array(counts[often])],
                                         ["entry", "nodes"])


def _post(batches: Iterator[pa.RecordBatch], frequent: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Post each node under its rarest entries, once for every pair of blocks it belongs to."""
    known, sizes = frequent
    for batch in batches:
        for at in range(0, batch.num_rows, 20_000):
            part = batch.slice(at, 20_000)
            signatures = _signatures(part)
            entries = _entries(signatures)
            nodes = part.column("set_code").to_numpy()
            size = np.zeros(entries.shape, np.int64)
            if len(known):
                found = np.minimum(np.searchsorted(known, entries), len(known) - 1)
                size = np.where(known[found] == entries, sizes[found], 0)
            order = np.lexsort((entries, size))[:, :COORDINATES - MATCHES + 1]
            entry = np.take_along_axis(entries, order, 1).ravel()
            size = np.take_along_axis(size, order, 1).ravel()
            who = np.repeat(np.arange(len(nodes)), order.shape[1])
            row, unit = block_pairs(nodes[who], -(-size // BLOCK_NODES))
            low = signatures.astype(np.uint8)
            yield pa.RecordBatch.from_arrays([
                pa.array(entry[row]), pa.array(unit, pa.int32()), pa.array(nodes[who][row]),
                pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(COORDINATES), len(row),
                    [None, pa.py_buffer(np.ascontiguousarray(low[who[row]]))]).cast(pa.binary())],
                ["entry", "unit", "node", "bytes"])


def block_pairs(nodes: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeat each row for every pair of blocks that its own block is in.

    A group of ``blocks`` blocks is dealt by node; any two of its members share
    at least one pair.  Returns the row numbers and the pairs' numbers.
    """
    blocks = np.maximum(blocks, 1)
    row = np.repeat(np.arange(len(nodes)), blocks)
    other = np.arange(len(row)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    total = blocks[row]
    own = (mix(nodes.view(np.uint64))[row] % total.astype(np.uint64)).astype(np.int64)
    return row, np.minimum(own, other) * total + np.maximum(own, other)


def spanning_links(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``n`` members the first member of its connected group.

    ``near(i, others)`` says which of ``others`` link with ``i``.  Members already
    in a group are not compared again as candidates.
    """
    leader = np.arange(n)
    left = np.arange(n)
    while len(left):
        head, left = left[0], left[1:]
        waiting = [head]
        while waiting and len(left):
            linked = near(waiting.pop(), left)
            joined, left = left[linked], left[~linked]
            leader[joined] = head
            waiting.extend(joined)
    return leader


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The groups of equal keys in batches sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.any([v[1:] != v[:-1] for v in values], axis=0)
        edges = np.concatenate(([0], np.flatnonzero(change) + 1, [batch.num_rows]))
        for start, end in zip(edges[:-1], edges[1:]):
            key = tuple(v[start] for v in values)
            if key != last and held:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links inside each posting list between nodes that agree in enough coordinates."""
    found = []
    for run in _runs(batches, ["entry", "unit"]):
        if len(run) < 2:
            continue
        nodes = run.column("node").to_numpy()
        sketches = np.frombuffer(b"".join(run.column("bytes").to_pylist()), np.uint8).reshape(-1, COORDINATES)
        leader = spanning_links(len(run), lambda i, others:
                                (sketches[others] == sketches[i]).sum(1) >= MATCHES)
        joined = np.flatnonzero(leader != np.arange(len(run)))
        found.append(np.stack((nodes[joined], nodes[leader[joined]]), 1))
        if sum(map(len, found)) > 50_000:
            yield _links(found)
            found = []
    if found:
        yield _links(found)


def _links(found: list[np.ndarray]) -> pa.RecordBatch:
    pairs = np.unique(np.sort(np.concatenate(found), axis=1), axis=0)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _confirm(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links between a cluster's members whose full sets are similar enough."""
    for run in _runs(batches, ["cluster", "unit"]):
        sets: dict[int, np.ndarray] = {}
        for part in chunks(iter(run.to_batches())):
            for node, shingles in zip(part.column("node").to_pylist(),
                                      shingle_sets(part.column("text"), width)):
                if node not in sets and set_code(shingles) == node:
                    sets[node] = shingles
        nodes, members = np.array(list(sets), np.int64), list(sets.values())
        if len(nodes) < 2:
            continue
        size = np.array([len(s) for s in members])
        ends = np.cumsum(size)
        distinct, place = np.unique(np.concatenate(members), return_inverse=True)

        def near(i: int, others: np.ndarray) -> np.ndarray:
            mark = np.zeros(len(distinct), bool)
            mark[place[ends[i] - size[i]:ends[i]]] = True
            if len(others) * 4 > len(members):
                shared = np.add.reduceat(mark[place], ends - size, dtype=np.int64)[others]
            else:
                shared = np.array([np.count_nonzero(mark[place[ends[j] - size[j]:ends[j]]]) for j in others])
            return 100 * shared >= percent * (size[others] + size[i] - shared)

        leader = spanning_links(len(nodes), near)
        joined = np.flatnonzero(leader != np.arange(len(nodes)))
        if len(joined):
            yield pa.RecordBatch.from_arrays([pa.array(nodes[joined]), pa.array(nodes[leader[joined]])], ["a", "b"])


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group near-duplicate documents.

    Returns one row per row of ``docs`` with ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` that links lead to, its own
    included) and ``kept`` (true for the row that has this ``doc_id``).  Null,
    empty and blank texts have no shingles and link with nothing.  Rows with
    equal texts belong together also when their ``doc_id`` repeats or is null; a
    null never becomes the smallest id.  Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(docs.mapInArrow(partial(_sketch, width=width), SKETCH), folder, "sketches")
    nodes = stored(sketches.filter("n_shingles > 0").groupBy("set_code")
                   .agg(F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("n_shingles"),
                        F.min("signature").alias("signature")), folder, "nodes")

    least = FREQUENT_SHARE * nodes.count()
    frequent = (nodes.select("signature").mapInArrow(partial(_frequent, share=FREQUENT_SHARE), "entry long, nodes long")
                .groupBy("entry").agg(F.sum("nodes").alias("nodes")).filter(F.col("nodes") >= least)
                .orderBy("entry").toPandas())  # at most COORDINATES / FREQUENT_SHARE rows
    frequent = frequent["entry"].to_numpy(np.int64), frequent["nodes"].to_numpy(np.int64)
    postings = nodes.select("set_code", "signature").mapInArrow(partial(_post, frequent=frequent), POSTING)
    candidates = (postings.repartition("entry", "unit").sortWithinPartitions("entry", "unit")
                  .mapInArrow(_candidates, "a long, b long"))
    clusters = components(candidates, f"{folder}/clusters")

    members = nodes.join(clusters.select(F.col("node").alias("set_code"), F.col("label").alias("cluster")), "set_code")
    blocks = members.groupBy("cluster").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("long").alias("blocks"))
    own = F.pmod(F.xxhash64("set_code"), F.col("blocks"))
    units = (members.join(blocks, "cluster")
             .select("cluster", F.col("set_code").alias("node"), F.col("first_id"), "blocks", own.alias("own"),
                     F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
             .select("cluster", "node", "first_id", (F.least("own", "other") * F.col("blocks")
                                                     + F.greatest("own", "other")).alias("unit")))
    texts = units.join(docs, units["first_id"].eqNullSafe(docs["doc_id"])).select("cluster", "unit", "node", "text")
    links = (texts.repartition("cluster", "unit").sortWithinPartitions("cluster", "unit")
             .mapInArrow(partial(_confirm, width=width, percent=percent), "a long, b long"))
    joined = components(links, f"{folder}/components")

    named = (nodes.select("set_code", "first_id")
             .join(joined.select(F.col("node").alias("set_code"), "label"), "set_code", "left")
             .withColumn("label", F.coalesce("label", "set_code")))
    smallest = named.groupBy("label").agg(F.min("first_id").alias("component_id"))
    named = stored(named.join(smallest, "label").select("set_code", "component_id"), folder, "named")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (sketches.select("doc_id", "n_shingles", "set_code").join(named, "set_code", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    component.eqNullSafe(F.col("doc_id")).alias("kept")))
