"""Finds license notices in texts by diagonal voting, on DataFrame functions alone.

Every run of three words of a text is joined by its hash to the places where a template
has the same run.  Place in the text minus place in the template is the diagonal of a
match: a notice that stands in a text word for word puts all its votes on one diagonal,
and that diagonal is where the notice begins.  An added or missing word moves the rest
to a neighbouring diagonal, so close diagonals are merged before the span is judged.
"""

from __future__ import annotations

import json
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lampwatch.llm.url_filter import lower

#: What lies between words: every ASCII character that is neither a letter nor a digit.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
RUN = 3
#: One word may be added or missing for so many words of a template.
WORDS_PER_SHIFT = 8
#: A merged span may be so many times as long as its template.
STRETCH = 1.5


class Template(NamedTuple):
    """Words that point to a license, and the share of their runs that a text must hold."""

    label: str
    text: str
    share: float = 0.8


#: Short phrases that name a license; they count only word for word.
PHRASES = [
    Template("mit", "under the MIT license", 1.0),
    Template("apache-2", "Apache License, Version 2", 1.0),
    Template("cc-by-nc", "CC BY-NC", 1.0),
]

#: Opening words of common license notices.
NOTICES = [
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                    "associated documentation files, to deal in the Software without restriction"),
    Template("apache-2", "Licensed under the Apache License, Version 2.0; you may not use this file except in "
                         "compliance with the License"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                    "provided that the following conditions are met"),
    Template("bsd", "released under the BSD license"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                    "General Public License as published by the Free Software Foundation"),
    Template("gpl-2", "GNU General Public License, version 2"),
    Template("gpl-3", "GNU General Public License, version 3"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("agpl", "GNU Affero General Public License"),
    Template("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0"),
    Template("cc-by", "licensed under CC BY 4.0"),
    Template("cc-by-sa", "licensed under CC BY-SA"),
    Template("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial"),
    Template("cc0", "dedicated to the public domain under CC0"),
]


def _runs(rows: DataFrame, *keep: str) -> DataFrame:
    """One row per run of three words of ``text``: its words, their hash and ``at``, where it starts."""
    words = F.array_remove(F.split(lower(F.col("text")), BETWEEN), "")
    split = rows.select(*keep, words.alias("a"))
    from_word = lambda n, name: F.slice("a", n, F.size("a")).alias(name)
    runs = split.select(
        *keep, F.posexplode(F.arrays_zip("a", from_word(2, "b"), from_word(3, "c"))).alias("at", "run"))
    return (runs.filter("run.c is not null").select(*keep, "at", "run")
            .withColumn("code", F.xxhash64("run.a", "run.b", "run.c")))


def _template_runs(spark: SparkSession, templates: list[Template]) -> DataFrame:
    """The runs of all templates, with the number of runs and the shift that each template allows."""
    given = [{"template": i, **t._asdict()} for i, t in enumerate(templates)]
    rows = spark.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(given)), "array<struct<template int, label string, text string, share double>>")))
    n_words = F.regexp_count("text", F.lit(WORD))
    rows = rows.select("template", "label", "share", "text", n_words.alias("n"))
    return _runs(rows, "template", "label", "share", "n").select(
        "template", "label", "share", F.col("n").alias("template_words"), F.col("at").alias("place"),
        F.col("run").alias("same"), "code")


def license_spans(texts: DataFrame, templates: list[Template]) -> DataFrame:
    """Spans of ``texts`` (``text_key``, ``text``) that hold a good part of a template.

    Returns per span ``text_key``, ``template`` (its number), ``label``, ``first_word``
    and ``end_word`` (the word after the last), ``matched`` (the share of the template's
    runs found there), ``found`` (whether that is enough) and ``places``, the words at
    which the template stands word for word.  Texts with the same key count once.
    """
    if short := [t.text for t in templates if len(re.findall(WORD, t.text)) < RUN]:
        raise ValueError(f"templates need at least {RUN} words: {short}")
    known = _template_runs(texts.sparkSession, templates)
    votes = (_runs(texts, "text_key").join(known, "code").filter("run = same")
             .select("text_key", "template", "label", "share", "template_words", "at", "place").distinct())
    template = ["text_key", "template", "label", "share", "template_words"]
    diagonals = votes.groupBy(*template, (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.collect_set("place").alias("hits"), F.min("at").alias("low"), (F.max("at") + RUN).alias("high"))
    along = Window.partitionBy(*template).orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.floor(F.col("template_words") / WORDS_PER_SHIFT)
    runs = F.col("template_words") - (RUN - 1)
    whole = F.size("hits") == runs
    spans = (diagonals.withColumn("starts", F.coalesce(apart, F.lit(True)).cast("int"))
             .withColumn("span", F.sum("starts").over(along))
             .groupBy(*template, "span").agg(
                 F.size(F.array_distinct(F.flatten(F.collect_list("hits")))).alias("merged"),
                 F.max(F.size("hits")).alias("straight"), F.min("low").alias("first_word"), F.max("high").alias("end_word"),
                 F.sort_array(F.collect_list(F.when(whole, F.col("diagonal").cast("long")))).alias("places")))
    dense = F.col("end_word") - F.col("first_word") <= STRETCH * F.col("template_words")
    matched = F.when(dense, F.col("merged")).otherwise(F.col("straight")) / runs
    return spans.withColumn("matched", matched).select(
        "text_key", "template", "label", "first_word", "end_word", "matched",
        (F.col("matched") >= F.col("share")).alias("found"), "places")


def scan_licenses(docs: DataFrame, phrases: list[Template] = PHRASES, notices: list[Template] = NOTICES) -> DataFrame:
    """The licenses that each document names.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_base`` (places where
    a phrase stands word for word), ``first_word`` and ``last_word`` (the first and last
    of these, null without any), ``base_labels`` (labels of the phrases), ``labels`` (those
    of the notices too) and ``score``, the largest share of a template that the text
    holds.  Labels are sorted and joined by commas.  A null or empty text has no words,
    no labels and a score of 0.  Rows with equal texts get equal results.
    """
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("text_key", F.md5("text"))
    spans = license_spans(rows.select("text_key", "text"), phrases + notices)
    is_phrase = F.col("template") < len(phrases)
    places = F.when(is_phrase, F.col("places"))
    joined = lambda named: F.array_join(F.sort_array(F.collect_set(F.when(named, F.col("label")))), ",")
    found = spans.groupBy("text_key").agg(
        F.sum(F.size(places)).alias("n"), F.min(F.array_min(places)).alias("first_word"),
        F.max(F.array_max(places)).alias("last_word"), joined(is_phrase & F.col("found")).alias("base"),
        joined(F.col("found")).alias("all"), F.max("matched").alias("best"))
    or_none = lambda column, none: F.coalesce(F.col(column), F.lit(none))
    return (rows.select("doc_id", "text_key", F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words"))
            .join(found, "text_key", "left")
            .select("doc_id", "n_words", or_none("n", 0).cast("long").alias("n_base"), "first_word", "last_word",
                    or_none("base", "").alias("base_labels"), or_none("all", "").alias("labels"),
                    or_none("best", 0.0).alias("score")))
