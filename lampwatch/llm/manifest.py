"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are the leaves of one hash tree per group, and the groups' roots those of a tree
on top.  Digests travel by time-forward processing: a node's label is its level and
number, each node sends its digest to its parent, and a priority queue ordered by label
hands every node the digests of its children.  A second sweep, in reverse order, hands
each child its siblings' digests and those that its parent was given: its proof.

The queue is external.  Spark's shuffle and sort deliver messages between blocks of
``2 ** LEVELS`` neighbouring nodes, and a task's heap holds those of one block only.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lampwatch.llm.storage import stored
from lampwatch.session import new_work_dir

#: Levels of a tree that one task handles at once.
LEVELS = 10
STEPS = "array<struct<left string, right string>>"
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, ``:`` and text, or ``-`` if null."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def fold_proof(leaf: Column, steps: Column) -> Column:
    """The root that a leaf leads to when joined with its siblings, level by level."""
    return F.aggregate(steps, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def sweep_up(first: int, digests: Sequence[str], levels: int) -> tuple[str, dict[tuple[int, int], list[tuple[int, str]]]]:
    """Hash a block of nodes, the first of which has the number ``first``, for some levels.

    Returns the digest at the top and, by label, the children that each node was sent.
    """
    queue = [(1, (first + i) // 2, first + i, digest) for i, digest in enumerate(digests)]
    children: dict[tuple[int, int], list[tuple[int, str]]] = {}
    while queue[0][0] <= levels:
        level, node = queue[0][:2]
        sent = []
        while queue and queue[0][:2] == (level, node):
            sent.append(heappop(queue)[2:])
        children[level, node] = sent
        digest = sha256("".join(d for _, d in sent).encode()).hexdigest()
        heappush(queue, (level + 1, node // 2, node, digest))
    return queue[0][3], children


def sweep_down(first: int, count: int, children: dict[tuple[int, int], list[tuple[int, str]]],
               above: tuple[tuple[str, str], ...]) -> list[tuple[tuple[str, str], ...]]:
    """For each node of a block its siblings to the left and right, from its own level up to the root."""
    proofs = {}
    for (level, node), sent in reversed(children.items()):
        onwards = proofs.pop((level, node), above)
        for place, (child, _) in enumerate(sent):
            siblings = "".join(d for _, d in sent[:place]), "".join(d for _, d in sent[place + 1:])
            proofs[level - 1, child] = (siblings, *onwards)
    return [proofs.get((0, first + i), above) for i in range(count)]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each block, from rows in order of ``tree`` and ``block``."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        labels = list(zip(batch.column("tree").to_pylist(), batch.column("block").to_pylist()))
        start = 0
        for i, label in enumerate(labels):
            if label != current:
                if i > start:
                    held.append(batch.slice(start, i - start))
                if held:
                    yield pa.Table.from_batches(held)
                held, start, current = [], i, label
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def _levels(size: int) -> int:
    """How many levels of a tree with ``size`` nodes left one block goes up."""
    return min(LEVELS, (size - 1).bit_length())


def _hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = []
    for block in _blocks(batches):
        size, first = block["size"][0].as_py(), block["node"][0].as_py()
        digest, _ = sweep_up(first, block["digest"].to_pylist(), _levels(size))
        rows.append((block["tree"][0].as_py(), first >> LEVELS, digest, -(-size >> LEVELS)))
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["tree", "node", "digest", "size"])


def _prove_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block begins with the message from above, and its nodes follow."""
    for block in _blocks(batches):
        above = tuple((s["left"], s["right"]) for s in block["steps"][0].as_py())
        nodes = block.slice(1)
        first = nodes["node"][0].as_py()
        digests = nodes["digest"].to_pylist()
        _, children = sweep_up(first, digests, _levels(nodes["size"][0].as_py()))
        proofs = sweep_down(first, len(digests), children, above)
        flat = [step for proof in proofs for step in proof]
        ends = [0]
        for proof in proofs:
            ends.append(ends[-1] + len(proof))
        steps = pa.StructArray.from_arrays([pa.array([s[k] for s in flat], pa.string()) for k in (0, 1)], ["left", "right"])
        top = pa.array([block["top"][0].as_py()] * len(digests), pa.string())
        columns = [nodes[c].combine_chunks() for c in ("tree", "node", "row", "digest")]
        yield pa.RecordBatch.from_arrays([*columns, top, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps)],
                                         ["tree", "node", "row", "digest", "top", "steps"])


def _number(leaves: DataFrame, order: list[str], folder: str, name: str) -> DataFrame:
    """Number the leaves of each ``tree`` from 0, and add the ``size`` of their tree.

    Sorted ranges are stored with their place; where a range begins in its tree follows
    from the counts of the ranges before.
    """
    ranged = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = stored(ranged.withColumn("at", F.monotonically_increasing_id()), folder, name)
    part = F.shiftright("at", 33)
    ranges = placed.groupBy("tree", part.alias("part")).agg(F.min("at").alias("start"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("start")).alias("shift"),
                           F.sum("n").over(tree).alias("size"))
    return (placed.withColumn("part", part).join(ranges, ["tree", "part"])
            .select("tree", (F.col("at") + F.col("shift")).alias("node"), "digest", "size", "row"))


def _grow(leaves: DataFrame, folder: str, name: str) -> list[DataFrame]:
    """The numbered leaves, the roots of their blocks, and so on until every tree is one node."""
    tables = [leaves]
    largest = leaves.agg(F.max("size")).first()[0] or 1
    while largest > 1:
        blocks = (tables[-1].select("tree", "node", "digest", "size", F.shiftright("node", LEVELS).alias("block"))
                  .repartition("tree", "block").sortWithinPartitions("tree", "block", "node"))
        roots = blocks.mapInArrow(_hash_blocks, "tree string, node long, digest string, size long")
        tables.append(stored(roots, folder, f"{name}-{len(tables)}"))
        largest = -(-largest >> LEVELS)
    return tables


def _prove(tables: list[DataFrame], tops: DataFrame, folder: str, name: str) -> DataFrame:
    """Hand the steps above each tree (``tops``) down to its leaves."""
    row = tables[0].schema["row"].dataType.simpleString()
    given = tops
    for number in reversed(range(max(len(tables) - 1, 1))):
        nodes = tables[number]
        if "row" not in nodes.columns:
            nodes = nodes.withColumn("row", F.lit(None).cast(row))
        nodes = nodes.select("tree", F.shiftright("node", LEVELS).alias("block"), "node", "digest", "size", "row",
                             F.lit(None).cast("string").alias("top"), F.lit(None).cast(STEPS).alias("steps"))
        messages = given.select("tree", F.col("node").alias("block"), F.lit(None).cast("long").alias("node"),
                                F.lit(None).cast("string").alias("digest"), F.lit(None).cast("long").alias("size"),
                                F.lit(None).cast(row).alias("row"), "top", "steps")
        given = (nodes.unionByName(messages).repartition("tree", "block")
                 .sortWithinPartitions("tree", "block", F.col("node").asc_nulls_first())
                 .mapInArrow(_prove_blocks, f"tree string, node long, row {row}, digest string, top string, steps {STEPS}"))
        if number:
            given = stored(given.select("tree", "node", "top", "steps"), folder, f"{name}-{number}")
    return given


def dataset_manifest(docs: DataFrame, claimed: Column | None = None) -> DataFrame:
    """Digest every row of ``docs`` and prove that it belongs to the whole.

    The documents of each ``lang``, in order of ``doc_id``, make one binary tree; a last
    node without a partner is hashed alone.  The languages' roots, null first, make the
    tree on top.  ``claimed`` is the digest that a receiver found for its copy of a row,
    checked against the proof; by default the row's own.

    Returns one row per row of ``docs``: ``doc_id``, ``leaf``, ``subroot`` (its language's
    root), ``root``, ``steps`` (siblings ``left`` and ``right`` of the path at each level,
    from the leaf up), ``folded_root`` (where the claimed digest leads) and ``verified``.
    Null ids come first, and rows with the same id follow each other in order of their
    digest.  An empty table has an empty manifest.
    """
    folder = new_work_dir(docs.sparkSession, "manifest")
    leaf = row_digest(*[docs[c] for c in COLUMNS])
    lang = docs["lang"].cast("string")
    leaves = stored(docs.select(
        F.coalesce(F.concat(F.lit("="), lang), F.lit("")).alias("tree"), docs["doc_id"].cast("long").alias("doc_id"),
        leaf.alias("digest"), F.coalesce(claimed, leaf).alias("claimed") if claimed is not None else F.lit(None).cast("string").alias("claimed")),
        folder, "leaves")
    numbered = _number(leaves.select("tree", "doc_id", "digest", F.struct("doc_id", "claimed").alias("row")),
                       ["doc_id", "digest"], folder, "numbered")
    trees = _grow(numbered, folder, "tree")
    roots = trees[-1].select(F.lit("").alias("tree"), "digest", F.struct(F.col("tree").alias("of")).alias("row"))
    top = _grow(_number(roots, ["row"], folder, "languages"), folder, "top")
    root = top[-1].select(F.col("digest").alias("root")).first()
    root = F.lit(root["root"] if root else None).cast("string")
    start = top[-1].select("tree", "node", root.alias("top"), F.from_json(F.lit("[]"), STEPS).alias("steps"))
    languages = stored(_prove(top, start, folder, "top-proof"), folder, "language-proofs")
    proofs = _prove(trees, languages.select(F.col("row.of").alias("tree"), F.lit(0).cast("long").alias("node"),
                                            F.col("digest").alias("top"), "steps"), folder, "proof")
    folded = fold_proof(F.coalesce("row.claimed", "digest"), F.col("steps"))
    return (proofs.select("row.doc_id", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), root.alias("root"),
                          "steps", folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
