"""Named queries ``(spark, folder) -> DataFrame`` over the text tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lampwatch.llm import (fingerprints, lexical_search, license_scan, manifest, mixing, near_duplicates,
                           quality_classifier, quality_rules, repeated_lines, subwords, url_filter)
from lampwatch.sources.tables import read_table


def _digest(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Lines before and dropped per document, and a digest of the text that is left."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    applied = repeated_lines.apply_bitmaps(docs, repeated_lines.keep_bitmaps(docs))
    return applied.select("row.doc_id", "n_lines", "n_dropped", _digest(F.col("kept_text")).alias("kept_sha256"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix of sources takes from each document."""
    mixed = mixing.mixture(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their runs of four words."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), width=4, percent=80)


def subword_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's tokens, and a digest of their decoded text."""
    encoded = subwords.encode_documents(read_table(spark, folder, "documents"))
    joined = F.array_join(F.col("ids").cast("array<string>"), " ")
    return subwords.decode_documents(encoded).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), _digest(joined).alias("ids_sha256"),
        _digest(F.col("decoded")).alias("decoded_sha256"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    return quality_rules.quality_rules(read_table(spark, folder, "documents"))


URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by the listed rules or by what they teach."""
    return url_filter.filter_urls(read_table(spark, folder, "pages"), URL_RULES)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learnt from four fifths of the labelled ones."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = quality_classifier.is_held_out(F.col("doc_id"), 5, 0)
    trees = quality_classifier.learn_quality(docs, labels.filter(~held_out))
    return quality_classifier.score_quality(docs, trees).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def fingerprint_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and an edited copy, and how alike they are."""
    return fingerprints.document_fingerprints(read_table(spark, folder, "documents"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document names, and where."""
    return license_scan.scan_licenses(read_table(spark, folder, "documents"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proof of each document, checked against a copy in which some rows were changed.

    The copy is a drill: in about one document of seven, chosen by a checksum of the id,
    ``n_chars`` is one too high, and verification must find exactly these.
    """
    docs = read_table(spark, folder, "documents")
    altered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    n_chars = F.col("n_chars") + altered.cast("long")
    claimed = manifest.row_digest(*[n_chars if c == "n_chars" else F.col(c) for c in manifest.COLUMNS])
    siblings = F.array_join(F.transform("steps", lambda s: F.concat(s["left"], s["right"])), "")
    return manifest.dataset_manifest(docs, claimed).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", "verified")


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that suit each benchmark item best by their shared terms."""
    index = lexical_search.build_index(read_table(spark, folder, "documents"))
    return lexical_search.search(index, read_table(spark, folder, "benchmark"), 10)
