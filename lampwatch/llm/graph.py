"""Connected components of large link tables by repeated random contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampwatch.llm.storage import stored


def components(links: DataFrame, folder: str) -> DataFrame:
    """Give every linked node the label of its component.

    ``links`` has the long columns ``a`` and ``b``.  Returns ``node`` and
    ``label``; two nodes have the same label exactly when links connect them.
    Nodes without a link to another node are absent.

    In each round every node takes the neighbour, or itself, that a hash of the
    round ranks first, and the links are carried over to these choices.  The
    expected number of nodes shrinks by a constant factor a round, whatever the
    shape of the graph.  Each round's tables are written to ``folder``.
    """
    links = stored(links.select("a", "b").filter("a <> b").distinct(), folder, "links-0")
    labels = None
    turn = 0
    while not links.isEmpty():
        turn += 1
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        ranked = lambda c: F.struct(F.xxhash64(F.lit(turn), F.col(c)).alias("rank"), F.col(c).alias("node"))
        choice = both.groupBy("a").agg(F.min(ranked("b")).alias("first"))
        choice = stored(choice.select(F.col("a").alias("node"),
                                      F.least("first", ranked("a"))["node"].alias("label")),
                        folder, f"choice-{turn}")
        if labels is None:
            labels = choice
        else:
            step = choice.select(F.col("node").alias("label"), F.col("label").alias("next"))
            labels = stored(labels.join(step, "label", "left")
                            .select("node", F.coalesce("next", "label").alias("label")),
                            folder, f"labels-{turn}")
        at_a = choice.select(F.col("node").alias("a"), F.col("label").alias("to_a"))
        at_b = choice.select(F.col("node").alias("b"), F.col("label").alias("to_b"))
        links = stored(links.join(at_a, "a").join(at_b, "b")
                       .select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
                       .filter("a <> b").distinct(), folder, f"links-{turn}")
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return labels
