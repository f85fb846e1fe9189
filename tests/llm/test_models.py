"""Subword encoding, learnt scores, URL rules, tool calls and the pipeline."""

import json
import math
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from lampwatch.llm import quality_classifier, subwords, tool_calls, url_filter

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def test_subwords_equal_the_tokenizer(spark, documents, odd_rows, medium):
    """Besides real texts, made-up ones with special tokens, contractions and accents in two forms."""
    library = Tokenizer.from_file(subwords.vocabulary_path())
    strange = [(50, "a<|endoftext|>b <|startoftext|> it's WE'LL 12345 ½ ΣΑΣ é </w> ..!?"), (51, "the" * 400), (52, " x y")]
    for docs in (documents(odd_rows + strange), spark.read.parquet(f"{medium}/documents.parquet")):
        texts = [(r.doc_id, r.text or "") for r in docs.collect()]
        expected = Counter()
        for (i, _), encoded in zip(texts, library.encode_batch([t for _, t in texts], add_special_tokens=False)):
            expected[i, tuple(encoded.ids), library.decode(encoded.ids, skip_special_tokens=False)] += 1
        found = subwords.decode_documents(subwords.encode_documents(docs)).collect()
        assert Counter((r.doc_id, tuple(r.ids), r.decoded) for r in found) == expected
    assert subwords.encode_documents(documents([])).count() == 0


def test_quality_classifier_on_held_out_documents(spark, data_root, documents, odd_rows):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held_out = quality_classifier.is_held_out(F.col("doc_id"), 5, 0)
    trees = quality_classifier.learn_quality(docs, labels.filter(~held_out))
    judged = quality_classifier.score_quality(docs, trees).join(labels.filter(held_out), "doc_id").collect()
    assert sum(r.predicted == r.quality for r in judged) > 0.97 * len(judged)
    odd = quality_classifier.score_quality(documents(odd_rows), trees).collect()
    assert len(odd) == len(odd_rows) and all(0 <= r.score <= 1 for r in odd)
    nothing = quality_classifier.learn_quality(docs, labels.limit(0))
    assert quality_classifier.score_quality(documents(odd_rows), nothing).filter("score != 0.5").count() == 0


def test_url_rules(spark):
    """Made-up URLs for each rule, its subdomains, and forms without a host or path."""
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    urls = {"HTTP://A.Example.NET/en/x?q=1": ("a.example.net", "/en/x", "example.net/en/"), "http://net/": ("net", "/", "net/"),
            "http://a.net?x=/": ("a.net", "", None), "http://myexample.com/de/": ("myexample.com", "/de/", None),
            "http://example.com/de/#a": ("example.com", "/de/", "example.com/de/"), "http://x.org/fr/": ("x.org", "/fr/", "org/fr/"),
            "no-host/en/": ("", "", None), "http://x.org/FR/": ("x.org", "/FR/", None), "": ("", "", None), None: ("", "", None)}
    pages = spark.createDataFrame([(i, u, "extra") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r.page_id: r for r in url_filter.filter_urls(pages, rules).collect()}
    for i, expected in enumerate(urls.values()):
        assert (found[i].host, found[i].path, found[i].rule) == expected
        assert found[i].verdict == (rules[expected[2]] if expected[2] else found[i].verdict)
        assert found[i].verdict in ("allow", "block")
    assert url_filter.filter_urls(pages.limit(0), rules).count() == 0
    assert url_filter.filter_urls(pages, {}).filter("verdict = 'block'").count() == 0


def test_tool_calls(spark):
    """A made-up conversation: a chain of calls, a cycle, a wrong and an unknown tool's arguments, a repeated result."""
    tools = {"find": {"q": tool_calls.Parameter("string"), "n": tool_calls.Parameter("integer", False)}}
    call = lambda turn, i, arguments, uses=None, tool="find": (1, turn, "assistant", None, i, tool, arguments, uses)
    rows = [call(5, "c", '{"q":"x","n":2}', "b"), call(3, "b", '{"n":"two","z":1}', "a"), call(1, "a", '{ "q" : "é\\"" }', "gone"),
            call(6, "d", "[1]", "e"), call(7, "e", None, "d"), call(8, "f", "{}", None, "other"),
            (1, 2, "tool", "first\nresult", "a", None, None, None), (1, 4, "tool", "late", "a", None, None, None),
            (None, 1, "assistant", None, "x", "find", "{}", None), (1, 0, "user", "hello", None, None, None, None)]
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, call_id string, tool string, arguments string, uses string")
    found = {r.call_id: r for r in tool_calls.format_tool_calls(messages, tools).collect()}
    assert {i: r.depth for i, r in found.items()} == {"a": 0, "b": 1, "c": 2, "d": None, "e": None, "f": 0}
    assert found["a"].errors == [] and found["c"].errors == []
    assert found["b"].errors == ["n is not of type integer", "q is missing", "z is unknown"]
    assert len(found["d"].errors) == 2 and found["f"].errors == ["the tool is unknown"]
    assert json.loads(found["a"].message) == {"arguments": {"q": 'é"'}, "id": "a", "name": "find", "result": "first\nresult"}
    assert found["c"].message == '{"arguments":{"n":2,"q":"x"},"id":"c","name":"find","result":null}'
    assert tool_calls.format_tool_calls(messages.limit(0), tools).count() == 0


def test_pipeline(spark, medium, documents, odd_rows):
    docs = documents(odd_rows)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, "")
        assert after.columns == docs.columns
        after.count()
    result = corpus_pipeline.run(spark, medium)
    empty = result.filter("size(ids) = 0").count()  # texts whose every line others keep
    assert result.count() > 500 and empty < 50


def test_pipeline_keeps_documents_without_ids_and_one_of_equal_rows(spark, documents, tmp_path):
    """Made-up documents: two without an id, one of them twice, two that share an id, and a bad one."""
    text = lambda name: " ".join(f"{name}{i}" for i in range(40))
    docs = documents([(None, text("a")), (None, text("b")), (None, text("b")), (1, text("c")), (1, text("d")), (2, "bad"), (3, None)])
    good = corpus_pipeline.keep_good_texts(spark, docs, "")
    assert Counter(r.text[:2] for r in good.collect()) == {"a0": 1, "b0": 2, "c0": 1, "d0": 1}
    single = corpus_pipeline.keep_one_of_each_group(spark, good, "")
    assert Counter((r.doc_id, r.text[:2]) for r in single.collect()) == {(None, "a0"): 1, (None, "b0"): 1, (1, "c0"): 1, (1, "d0"): 1}
    docs.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
