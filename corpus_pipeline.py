"""Prepares a table of documents for language-model training, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the stage before
kept.  ``run`` writes every result to the shared work folder and reads it again, so a
lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lampwatch.llm.mixing import mix_sources
from lampwatch.llm.near_duplicates import near_duplicates
from lampwatch.llm.quality_rules import quality_rules
from lampwatch.llm.repeated_lines import drop_repeated_lines
from lampwatch.llm.storage import stored
from lampwatch.llm.subwords import decode_documents, encode_documents
from lampwatch.session import new_work_dir
from lampwatch.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject; equal texts share their verdict."""
    text = F.xxhash64(docs["text"])
    good = quality_rules(docs.select(text.alias("doc_id"), docs["text"])).filter("kept")
    good = good.select(F.col("doc_id").alias("good_text")).distinct()
    return docs.join(good, text == F.col("good_text"), "left_semi")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop long lines that many documents share, from all but one of these."""
    return drop_repeated_lines(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one of several equal rows.

    Rows are numbered for this, as their ids may be missing or repeated.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("number"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    numbered = stored(numbered, new_work_dir(spark, "corpus"), "numbered")
    groups = near_duplicates(numbered.select(F.col("number").alias("doc_id"), F.col("row.text").alias("text")))
    kept = groups.filter("kept").select(F.col("doc_id").alias("number"))
    return numbered.join(kept, "number", "left_semi").select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and thin out documents until the sources have their target shares."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document of the mix, and the text that they decode to."""
    return decode_documents(encode_documents(docs))


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("source mixing", mix_to_weights),
    ("subword encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder.

    A document counts by its text: it may lack an id or share it with others.  One
    without a text is too short for the quality rules and goes, and of equal rows one
    stays until the mix repeats it.  An empty table gives an empty result.
    """
    docs = read_table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), folder, f"stage-{number}")
    return docs
