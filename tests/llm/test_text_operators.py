"""Document operators against plain Python versions, on small made-up rows and sample tables."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lampwatch.llm import mixing, near_duplicates, quality_rules, repeated_lines
from lampwatch.llm.fingerprints import document_fingerprints, fingerprints, likeness, spliced

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_components(texts, width, percent):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").translate(LOWER))
        runs = [tuple(words[k:k + width]) for k in range(len(words) - width + 1)] or [tuple(words)]
        sets[i] = set(runs) if words else set()
    label = {i: i for i in sets}

    def find(i):
        while label[i] != i:
            i = label[i]
        return i

    by_run = {}
    for i, runs in sets.items():
        for run in runs:
            by_run.setdefault(run, []).append(i)
    pairs = {(a, b) for ids in by_run.values() for a in ids for b in ids if a < b}
    for a, b in pairs:
        shared = len(sets[a] & sets[b])
        if 100 * shared >= percent * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            label[high] = low
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("width", [4, 5])
def test_near_duplicates_equal_all_pairs(spark, medium, width):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    expected = plain_components({r.doc_id: r.text for r in docs.collect()}, width, 80)
    found = near_duplicates.near_duplicates(docs, width).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_near_duplicates_follow_chains_and_groups(documents):
    """Texts that each differ from the one before in one word form one group."""
    words = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(30):
        words[i * 6] = f"changed{i}"
        rows.append((100 - i, " ".join(words)))
    found = near_duplicates.near_duplicates(documents(rows + [(500, "nothing in common with these at all")])).collect()
    assert {r.component_id for r in found if r.doc_id != 500} == {71}
    assert [r.doc_id for r in found if r.kept] in ([71, 500], [500, 71])


def test_near_duplicates_odd_rows(documents, odd_rows):
    found = near_duplicates.near_duplicates(documents(odd_rows)).collect()
    assert len(found) == len(odd_rows)
    assert all(r.n_shingles == 0 for r in found if r.doc_id in (2, 3, 4))
    assert near_duplicates.near_duplicates(documents([])).count() == 0


def test_blocks_cover_every_pair():
    nodes = np.arange(50, dtype=np.int64)
    row, unit = near_duplicates.block_pairs(nodes, np.full(50, 4))
    together = {(a, b) for u in set(unit) for a in row[unit == u] for b in row[unit == u]}
    assert len(together) == 2500


def plain_quality(text):
    words = WORD.findall(text or "")
    places = {}
    for i in range(len(words) - 4):
        places.setdefault(tuple(words[i:i + 5]), []).append(i)
    repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 5)}
    lines = Counter(line for line in (text or "").split("\n") if WORD.search(line))
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(lines.values()) - len(lines), len(repeated), failed)


def test_quality_rules(spark, documents, odd_rows, medium):
    tables = [documents(odd_rows), spark.read.parquet(f"{medium}/documents.parquet")]
    for docs in tables:
        expected = Counter((r.doc_id, *plain_quality(r.text)) for r in docs.collect())
        found = quality_rules.quality_rules(docs).collect()
        assert expected == Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words,
                                    r.base_failed) for r in found)
        assert not any(r.kept and r.base_failed for r in found)
    assert quality_rules.quality_rules(documents([])).count() == 0


def test_longest_repeat_is_found(documents):
    """A passage of 60 words that comes twice among 500 others is too long; one of 12 is not."""
    filler = [f"f{i}" for i in range(500)]
    text = lambda n: " ".join([f"p{i}" for i in range(n)] + filler[:250] + [f"p{i}" for i in range(n)] + filler[250:])
    found = {r.doc_id: r for r in quality_rules.quality_rules(documents([(1, text(60)), (2, text(12))])).collect()}
    assert (found[1].longest_repeat, found[1].kept) == (60, False)
    assert (found[2].longest_repeat, found[2].kept) == (12, True)


def plain_lines(texts):
    key = lambda line: line.strip(" \t\n\r\x0b\x0c").translate(LOWER)
    holders = {}
    for i, text in texts:
        for k in {key(line) for line in (text or "").split("\n")}:
            if len(k) >= 40:
                holders.setdefault(k, set()).add(i)
    rank = lambda i: -1 if i is None else i
    drop = {k: max(ids, key=rank) for k, ids in holders.items() if len(ids) >= 5}
    return ["\n".join(line for line in (text or "").split("\n") if drop.get(key(line), i) == i) for i, text in texts]


def test_repeated_lines(spark, documents, odd_rows, medium):
    """One line is in documents 10 to 16 and one without an id, in different case and with outer blanks."""
    line = "This Line is Shared by Many Documents and long enough"
    shared = [(i, f"own {i}\n {line.upper() if (i or 0) % 2 else line}\t\nend") for i in [*range(10, 17), None]]
    for docs in (documents(odd_rows + shared + shared[:2]), spark.read.parquet(f"{medium}/documents.parquet")):
        rows = [(r.doc_id, r.text) for r in docs.collect()]
        applied = repeated_lines.drop_repeated_lines(docs)
        assert applied.columns == docs.columns
        found = Counter((r.doc_id, r.text or "") for r in applied.collect())
        assert found == Counter(zip([i for i, _ in rows], plain_lines(rows)))
    assert repeated_lines.drop_repeated_lines(documents([])).count() == 0


def test_frequent_lines_go_on_over_partitions(spark, documents):
    """Two made-up lines next to each other in code order, each in many partitions, read row by row."""
    lines = [f"made-up line {name} that is long enough to be compared" for name in "ab"]
    rows = [(i, f"own {i}\n{lines[i % 2]}") for i in range(86)] + [(i, lines[0]) for i in range(100, 107)]
    settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = repeated_lines.drop_repeated_lines(documents(rows)).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert Counter((r.doc_id, r.text) for r in found) == Counter(zip([i for i, _ in rows], plain_lines(rows)))


def test_mixture_targets(documents):
    """Sizes 100, 100 and 10 with weights 1, 2 and 3: the small source stops at three times its size."""
    text = lambda n: " ".join(["w"] * n)
    rows = [(i, text(10), "a") for i in range(10)] + [(20 + i, text(10), "b") for i in range(10)] + [(40, text(10), None), (41, None, None)]
    found = mixing.mixture(documents(rows)).collect()
    target = {r.doc_id: r.target for r in found}
    assert target[0] == pytest.approx(60) and target[20] == pytest.approx(120) and target[40] == pytest.approx(30)
    taken = lambda ids: sum(r["size"] * r["copies"] for r in found if r.doc_id in ids)
    assert taken(range(10)) == 60 and taken(range(20, 30)) == 120 and taken({40}) == 30
    mixed = mixing.mix_sources(documents(rows))
    assert mixed.columns == documents(rows).columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: r["copies"] for r in found if r["copies"]})


def test_mixture_odd_rows(documents, odd_rows):
    assert mixing.mixture(documents(odd_rows)).count() == len(odd_rows)
    assert mixing.mixture(documents([])).count() == 0
    assert mixing.mixture(documents([(1, ""), (2, None)])).agg(F.sum("target")).first()[0] == 0


def test_fingerprints_compare_neighbours(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    rows = sorted(((r.doc_id, r.text or "") for r in docs.collect()), reverse=True)
    expected = {a: (len(text), hashlib.sha256(spliced(text, following).encode()).hexdigest())
                for (a, text), (_, following) in zip(rows, rows[1:] + rows[:1])}
    found = document_fingerprints(docs).collect()
    assert {r.doc_id: (r.n_chars, r.edited_sha256) for r in found} == expected
    assert sum(r.near_edited > r.near_next for r in found) > 0.99 * len(found) - 5


def test_fingerprints_of_odd_texts(documents, odd_rows):
    found = document_fingerprints(documents(odd_rows)).collect()
    assert len(found) == len(odd_rows)
    assert len({r.fingerprint for r in found if r.doc_id == 1}) == 1
    assert all(0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1 for r in found)
    assert document_fingerprints(documents([])).count() == 0
    assert document_fingerprints(documents([(1, "the only text")])).count() == 1
    same = fingerprints([b"some text of a few words", b"some text of a few words", b""])
    assert likeness(same[:1], same[1:2])[0] == 1


def test_extra_copies_are_a_fair_draw(documents):
    """Of 600 equal sources each has one long document, which must not win or lose by its length."""
    rows = [(100 * s + i, " ".join(["w"] * (60 if i == 0 else 4)), f"s{s:03}") for s in range(600) for i in range(11)]
    found = mixing.mixture(documents(rows)).collect()
    assert max(r["copies"] for r in found) <= mixing.MAX_RATE
    for third in range(3):  # sources of equal weight share their rate
        mine = [r for r in found if r.doc_id // 100 % 3 == third]
        rate = mine[0].target / mine[0].source_size
        long = [r["copies"] for r in mine if r["size"] == 60]
        short = [r["copies"] for r in mine if r["size"] == 4]
        assert sum(long) / len(long) == pytest.approx(rate, abs=0.12)
        assert sum(short) / len(short) == pytest.approx(rate, abs=0.12)


def test_long_documents_win_as_often_as_short_ones():
    """300 words are missing of 1,000; one document has 600.  The words taken stay near, save for that one."""
    words = np.array([600.0, *[10.0] * 40, 0.0])
    rng = np.random.default_rng(0)
    runs = np.array([mixing.draw_buckets(words, 0.3, rng.random(42)) for _ in range(4000)])
    assert runs.mean(axis=0) == pytest.approx(0.3, abs=0.04)
    even = np.array([mixing.draw_buckets(words[1:], 0.3, rng.random(41)) @ words[1:] for _ in range(200)])
    assert (abs(even - 120) <= 10).all()
