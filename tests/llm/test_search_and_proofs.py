"""License scan, dataset manifest and lexical search against plain Python versions."""

import math
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from lampwatch.llm import lexical_search, license_scan, manifest
from lampwatch.llm.queries import document_manifest

WORD = re.compile(license_scan.WORD)
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words_of(text):
    return WORD.findall((text or "").translate(LOWER))


def plain_phrases(text):
    words = words_of(text)
    phrases = {p.label: words_of(p.text) for p in license_scan.PHRASES}
    found = [(i, label) for label, p in phrases.items() for i in range(len(words)) if words[i:i + len(p)] == p]
    places = [i for i, _ in found]
    return (len(words), len(found), min(places, default=None), max(places, default=None),
            ",".join(sorted({label for _, label in found})))


def test_license_phrases(spark, documents, odd_rows, medium):
    odd = odd_rows + [(20, "Under the MIT License, under the mit-license"), (21, "CC BYé NC"), (22, "KCC BY NC"),
                      (23, "under the under the mit license")]
    for docs in (documents(odd), spark.read.parquet(f"{medium}/documents.parquet")):
        found = license_scan.scan_licenses(docs).collect()
        assert Counter((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found) == Counter(
            (r.doc_id, *plain_phrases(r.text)) for r in docs.collect())
        assert all(set(r.base_labels.split(",")) <= set(r.labels.split(",")) or not r.base_labels for r in found)
    assert license_scan.scan_licenses(documents([])).count() == 0


def test_license_notices_may_differ_a_little(documents):
    """A notice with a word added and one missing still counts; half of one doesn't."""
    notice = license_scan.NOTICES[0].text
    changed = notice.replace("hereby granted", "hereby now granted").replace("to deal in", "to deal")
    rows = [(1, f"before {changed} after"), (2, notice[:len(notice) // 2]), (3, "GNU General Public License, version 2"),
            (4, "a public license of the general sort, version 3")]
    found = {r.doc_id: r for r in license_scan.scan_licenses(documents(rows)).collect()}
    assert [found[i].labels for i in (1, 2, 3, 4)] == ["mit", "", "gpl-2", ""]
    assert 0.8 <= found[1].score < 1 and found[2].score < 0.8


def test_license_templates_need_three_words(documents):
    with pytest.raises(ValueError):
        license_scan.scan_licenses(documents([(1, "text")]), [license_scan.Template("mit", "MIT license")])


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root, and for each leaf its siblings to the left and right at each level."""
    below, paths = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        pairs = [nodes[i:i + 2] for i in range(0, len(nodes), 2)]
        for i, leaves in enumerate(below):
            pair = pairs[i // 2]
            for leaf in leaves:
                paths[leaf].append(("", "".join(pair[1:])) if i % 2 == 0 else (pair[0], ""))
        nodes, below = [digest(*p) for p in pairs], [sum(below[i:i + 2], []) for i in range(0, len(below), 2)]
    return nodes[0], paths


def plain_manifest(rows):
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = {}
    for r in rows:
        trees.setdefault(r.lang, []).append((r.doc_id is not None, r.doc_id or 0, digest(*[value(r[c]) for c in manifest.COLUMNS])))
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    own = [plain_tree([leaf for _, _, leaf in sorted(trees[lang])]) for lang in order]
    root, above = plain_tree([top for top, _ in own])
    return Counter((i if known else None, leaf, top, root, tuple(path + over)) for lang, (top, paths), over in zip(order, own, above)
                   for (known, i, leaf), path in zip(sorted(trees[lang]), paths))


def test_manifest(spark, documents, odd_rows, medium):
    lang = F.when(F.col("doc_id") == 5, "é").when(F.col("doc_id") == 4, "").when(F.col("doc_id") > 1, "en")
    tables = [documents(odd_rows).withColumn("lang", lang), documents([(1, "the only text")]),
              documents([(i, "same") for i in range(1025)]), spark.read.parquet(f"{medium}/documents.parquet")]
    for docs in tables:
        found = manifest.dataset_manifest(docs).collect()
        assert Counter((r.doc_id, r.leaf, r.subroot, r.root, tuple((s.left, s.right) for s in r.steps)) for r in found
                       ) == plain_manifest(docs.collect())
        assert all(r.verified and r.folded_root == r.root for r in found)
    assert manifest.dataset_manifest(documents([])).count() == 0


def test_manifest_finds_changed_rows(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    changed = {r.doc_id for r in docs.filter("crc32(cast(doc_id as string)) % 7 = 0 and n_chars is not null").collect()}
    found = document_manifest(spark, small).collect()
    assert {r.doc_id for r in found if not r.verified} == changed and changed


def plain_search(docs, items, k):
    held = [(i, Counter(words_of(text))) for i, text in docs if words_of(text)]
    n, total = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * f + 1))) for t, f in df.items()}
    result = []
    for item, text in items:
        scores = []
        for i, terms in held:
            m = 25 + 75 * sum(terms.values()) * n // total
            score = sum(weight[t] * (10**9 * terms[t] // (1000 * terms[t] + 8 * m)) for t in words_of(text) if t in terms)
            scores += [(-score, i)] if score > 0 else []
        result += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return Counter(result)


def test_search_equals_scoring_every_document(spark, medium, monkeypatch):
    docs, items = (spark.read.parquet(f"{medium}/{name}.parquet") for name in ("documents", "benchmark"))
    expected = plain_search([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()], 10)
    index = lexical_search.build_index(docs)
    assert Counter(map(tuple, lexical_search.search(index, items).collect())) == expected
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", 300)
    assert Counter(map(tuple, lexical_search.search(index, items).collect())) == expected


def test_search_odd_rows(spark, documents, odd_rows):
    """Ties, repeated documents and items, and texts without a term."""
    rows = [(-1 if i is None else i, *rest) for i, *rest in odd_rows] + [(30 + i, "tie tie Été") for i in range(15)]
    asked = [(1, "TIE lonely-text"), (1, "tie"), (2, None), (3, " .,"), (None, "word7 word7 word8"), (4, "absent")]
    items = spark.createDataFrame(asked, "item_id long, text string")
    found = lexical_search.search(lexical_search.build_index(documents(rows)), items, 4).collect()
    assert Counter(map(tuple, found)) == plain_search(rows, asked, 4)
    empty = lexical_search.build_index(documents([]))
    assert lexical_search.search(empty, items).count() == 0
    index = lexical_search.build_index(documents(rows))
    assert lexical_search.search(index, items.limit(0)).count() == 0
    none = np.zeros(0, np.int64)
    assert list(lexical_search._search(iter(index.strata.toArrow().to_batches()), [], none, none, none, 4)) == []
