"""Ranked lexical search over an index whose strata are documents of equal length normaliser.

Inside a stratum, a term's impact depends on how often a document holds it and on
nothing else.  So postings are kept by frequency, an impact is computed once per term
and frequency, and the highest frequencies give a bound on what any document of the
stratum can score.  Strata are visited from the highest bound down, until no bound
reaches the scores found so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lampwatch.llm.storage import stored
from lampwatch.llm.words import chunks, split_words, text_bytes
from lampwatch.session import new_work_dir

#: Terms that one row of the index covers, unless a single document has more.
BLOCK_TERMS = 1 << 18
#: Query terms that are sent to every task at once.  More are searched in turns.
QUERY_TERMS = 1 << 19
#: Percentage of the length normalisation.
LENGTH_SHARE = 75

#: A term is a run of letters, digits and characters beyond ASCII.  Here is every byte of
#: one, with A-Z lower-cased, and a space for all other bytes.
_TERM_BYTES = np.frombuffer(bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower(), np.uint8)

INDEX = ("m long, doc_ids array<long>, terms array<long>, holders array<int>, first_runs array<int>, "
         "frequencies array<int>, run_sizes array<int>, documents array<int>")


@dataclass(frozen=True)
class SearchIndex:
    """The stored strata, and the number of documents with a term."""

    strata: DataFrame
    documents: int


def _with_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``n``, the number of terms, and leave out texts without any."""
    for batch in chunks(batches):
        data, offsets = text_bytes(batch.column("text"))
        n = pa.array(split_words(_TERM_BYTES[data], offsets).counts, pa.int64())
        yield batch.append_column("n", n).filter(pa.compute.greater(n, 0))


def _count_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, term code and frequency of every distinct term of each text."""
    data, offsets = text_bytes(texts)
    words = split_words(_TERM_BYTES[data], offsets)
    codes, row = words.codes().view(np.int64), words.row
    order = np.lexsort((codes, row))
    codes, row = codes[order], row[order]
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (row[1:] != row[:-1])
    at = np.flatnonzero(new)
    return row[at], codes[at], np.diff(np.append(at, len(codes)))


def _index_row(m: int, ids: np.ndarray, document: np.ndarray, code: np.ndarray, frequency: np.ndarray) -> pa.RecordBatch:
    """Postings by term and frequency; a run is the documents that share both."""
    order = np.lexsort((document, frequency, code))
    document, code, frequency = document[order], code[order], frequency[order]
    other_term = np.append(True, code[1:] != code[:-1])
    runs = np.flatnonzero(other_term | np.append(True, frequency[1:] != frequency[:-1]))
    terms = np.flatnonzero(other_term)
    lists = [(ids, pa.int64()), (code[terms], pa.int64()), (np.diff(np.append(terms, len(code))), pa.int32()),
             (np.searchsorted(runs, terms), pa.int32()), (frequency[runs], pa.int32()),
             (np.diff(np.append(runs, len(code))), pa.int32()), (document, pa.int32())]
    arrays = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v, kind)) for v, kind in lists]
    return pa.RecordBatch.from_arrays([pa.array([m], pa.int64()), *arrays], [f.split()[0] for f in INDEX.split(", ")])


def _index_strata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index documents that come in order of ``m``, in blocks of bounded size."""
    held: list[tuple[np.ndarray, ...]] = []
    current, size = None, 0

    def index() -> pa.RecordBatch:
        before = np.cumsum([0] + [len(h[0]) for h in held[:-1]])
        return _index_row(current, np.concatenate([h[0] for h in held]),
                          np.concatenate([h[1] + b for h, b in zip(held, before)]),
                          np.concatenate([h[2] for h in held]), np.concatenate([h[3] for h in held]))

    for batch in chunks(batches):
        ids = batch.column("doc_id").fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        m = batch.column("m").to_numpy()
        row, code, frequency = _count_terms(batch.column("text"))
        starts = np.append(np.flatnonzero(np.append(True, m[1:] != m[:-1])), len(m))
        for start, end in zip(starts[:-1], starts[1:]):
            if held and (m[start] != current or size > BLOCK_TERMS):
                yield index()
                held, size = [], 0
            low, high = np.searchsorted(row, (start, end))
            held.append((ids[start:end], row[low:high] - start, code[low:high], frequency[low:high]))
            current, size = int(m[start]), size + high - low
    if held:
        yield index()


def build_index(docs: DataFrame) -> SearchIndex:
    """Index every term of every document.

    A document of ``n`` terms has the normaliser ``m = 100 - 75 + 75 * n / mean n``,
    rounded down.  A null or empty text holds no term and can't be found.  Rows with the
    same ``doc_id`` are documents of their own, and a null id counts as -1.
    """
    folder = new_work_dir(docs.sparkSession, "search-index")
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    texts = texts.mapInArrow(_with_lengths, "doc_id long, text string, n long")
    lengths = stored(texts.groupBy("n").count(), folder, "lengths")
    documents, terms = lengths.agg(F.sum("count"), F.sum(F.col("n") * F.col("count"))).first()
    m = F.expr(f"{100 - LENGTH_SHARE} + (({LENGTH_SHARE} * n * {documents or 0}L) div {terms or 1}L)")
    parts = F.ceil(F.sum(F.col("n") * F.col("count")) / BLOCK_TERMS)
    strata = lengths.groupBy(m.alias("m")).agg(parts.alias("parts"))
    placed = (texts.withColumn("m", m).join(strata, "m")
              .select("m", F.pmod(F.xxhash64("doc_id", "text"), "parts").alias("part"), "doc_id", "text"))
    rows = placed.repartition("m", "part").sortWithinPartitions("m", "part").select("m", "doc_id", "text")
    return SearchIndex(stored(rows.mapInArrow(_index_strata, INDEX), folder, "strata"), documents or 0)


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        row, code, count = _count_terms(batch.column("text"))
        query = batch.column("query").take(pa.array(row))
        item = batch.column("item_id").take(pa.array(row))
        yield pa.RecordBatch.from_arrays([query, item, pa.array(code, pa.int64()), pa.array(count, pa.int64())],
                                         ["query", "item_id", "term", "repeats"])


class _Stratum:
    """One row of the index as arrays."""

    def __init__(self, batch: pa.RecordBatch, row: int) -> None:
        values = lambda name: batch.column(name)[row].values.to_numpy()
        self.m = batch.column("m")[row].as_py()
        self.ids, self.terms, self.documents = values("doc_ids"), values("terms"), values("documents")
        self.first_run = np.append(values("first_runs"), len(values("run_sizes")))
        self.ends = np.cumsum(values("run_sizes"), dtype=np.int64)
        frequency = values("frequencies").astype(np.int64)
        self.impact = 1_000_000_000 * frequency // (1000 * frequency + 8 * self.m)

    def places(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``terms`` the stratum holds, and where."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        held = np.flatnonzero(self.terms[at] == terms)
        return held, at[held]

    def bounds(self, terms: np.ndarray, weights: np.ndarray, query: np.ndarray, n_queries: int) -> np.ndarray:
        """The most that any document here can score, for each query."""
        held, at = self.places(terms)
        bounds = np.zeros(n_queries, np.int64)
        np.add.at(bounds, query[held], weights[held] * self.impact[self.first_run[at + 1] - 1])
        return bounds

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The score of every document here for one query."""
        held, at = self.places(terms)
        low, high = self.first_run[at], self.first_run[at + 1]
        run = _ranges(low, high)
        impact = np.repeat(weights[held], high - low) * self.impact[run]
        start = np.where(run > 0, self.ends[run - 1], 0)
        scores = np.zeros(len(self.ids), np.int64)
        np.add.at(scores, self.documents[_ranges(start, self.ends[run])], np.repeat(impact, self.ends[run] - start))
        return scores


def _ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All numbers from each ``low`` up to its ``high``, end to end."""
    sizes = high - low
    return np.arange(int(sizes.sum())) + np.repeat(low - (np.cumsum(sizes) - sizes), sizes)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores; of equal ones those with the smallest id."""
    if len(scores) > k:
        enough = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        ids, scores = ids[enough], scores[enough]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _search(batches: Iterator[pa.RecordBatch], items: list[int], query: np.ndarray, terms: np.ndarray,
            weights: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """The best documents of one partition of the index for each query; ``query`` ascends."""
    if not items:
        return
    ends = np.searchsorted(query, np.arange(len(items) + 1))
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items)
    for batch in batches:
        strata = [_Stratum(batch, row) for row in range(batch.num_rows)]
        bounds = np.array([s.bounds(terms, weights, query, len(items)) for s in strata]).reshape(-1, len(items))
        for q in range(len(items)):
            own = slice(ends[q], ends[q + 1])
            for row in np.argsort(-bounds[:, q], kind="stable"):
                ids, scores = best[q]
                needed = max(int(scores[-1]), 1) if len(ids) == k else 1
                if bounds[row, q] < needed:
                    break
                found = strata[row].scores(terms[own], weights[own])
                enough = np.flatnonzero(found >= needed)
                best[q] = _best(np.append(ids, strata[row].ids[enough]), np.append(scores, found[enough]), k)
    sizes = [len(ids) for ids, _ in best]
    if sum(sizes):
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.array(items, np.int64), sizes)), pa.array(np.concatenate([ids for ids, _ in best])),
             pa.array(np.concatenate([scores for _, scores in best]))], ["query", "doc_id", "score"])


def search(index: SearchIndex, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents of the index that suit each row of ``items`` (``item_id``, ``text``) best.

    A term that ``df`` documents hold weighs ``floor(1000 * ln((2N + 2) / (2 df + 1)))``,
    and each occurrence in the item counts.  Returns ``item_id``, ``rank`` from 1,
    ``doc_id`` and ``score``, which is above 0; equal scores rank by ``doc_id``.  Every row
    of ``items`` is a query of its own, also if it repeats an id.  An item without terms
    finds nothing.
    """
    spark = items.sparkSession
    folder = new_work_dir(spark, "search")
    rows = stored(items.select(F.monotonically_increasing_id().alias("query"), items["item_id"].cast("long").alias("item_id"),
                               items["text"].cast("string").alias("text")), folder, "items")
    asked = stored(rows.mapInArrow(_query_terms, "query long, item_id long, term long, repeats long"), folder, "terms")
    holders = (index.strata.select(F.explode(F.arrays_zip("terms", "holders")).alias("t")).select("t.*")
               .join(asked.select(F.col("term").alias("terms")).distinct(), "terms")
               .groupBy(F.col("terms").alias("term")).agg(F.sum("holders").alias("df")))
    weight = F.floor(1000 * F.log((2.0 * index.documents + 2) / (2 * F.col("df") + 1)))
    weighted = stored(asked.join(holders, "term").select("query", "term", (weight * F.col("repeats")).alias("weight")),
                      folder, "weights")
    turns = max(-(-weighted.count() // QUERY_TERMS), 1)
    found = None
    for turn in range(turns):
        mine = weighted.filter(F.pmod(F.xxhash64("query"), F.lit(turns)) == turn).orderBy("query").toArrow()
        queries, number = np.unique(mine["query"].to_numpy(), return_inverse=True)
        terms, weights = mine["term"].to_numpy(), mine["weight"].to_numpy()
        task = lambda batches, given=(queries.tolist(), number, terms, weights, k): _search(batches, *given)
        part = index.strata.mapInArrow(task, "query long, doc_id long, score long")
        found = part if found is None else found.union(part)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    best = found.withColumn("rank", rank).filter(F.col("rank") <= k)
    return best.join(rows.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")
