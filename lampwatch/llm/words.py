"""Vectorised word handling for Arrow batches of texts, shared by the text operators.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  All of those are single bytes in UTF-8, so the
functions here work on the raw bytes of a whole batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
CHUNK_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column end to end, and each row's offsets in them.

    A null row counts as an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``limit`` text bytes, one whole row at least.

    Temporary arrays take several times the size of the text, so this bounds a
    task's memory by the longest single text.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        offsets = text_bytes(batch.column(column))[1]
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


@dataclass
class Words:
    """The words of several texts: byte range of each word, and each text's range of words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def codes(self) -> np.ndarray:
        """A 64-bit code for each word; equal words have equal codes."""
        return range_codes(self.data, self.starts, self.ends)


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Find the words of texts given as bytes and offsets; ``lower`` folds A-Z to a-z."""
    if lower:
        data = _LOWER[data]
    space = _IS_SPACE[data]
    edges = offsets[:-1][np.diff(offsets) > 0]
    before = np.ones(len(data), bool)
    before[1:] = space[:-1]
    before[edges] = True
    starts = np.flatnonzero(before & ~space)
    after = np.ones(len(data), bool)
    after[:-1] = space[1:]
    after[edges[1:] - 1] = True
    ends = np.flatnonzero(after & ~space) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def windows(codes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of every run of ``width`` words inside one text, and where each run starts."""
    n = len(codes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = codes[:n].copy()
    for k in range(1, width):
        out = mix(out) + codes[k:n + k]
    last = np.repeat(first[1:], np.diff(first))[:n]
    start = np.flatnonzero(np.arange(n) + width <= last)
    return mix(out[start]), start


@dataclass
class Lines:
    """The lines that hold a word: byte range without outer white space, text and number in it."""

    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    number: np.ndarray


def split_lines(words: Words, offsets: np.ndarray, strip: bool) -> Lines:
    """Cut texts at line feeds; ``strip`` leaves out white space around a line."""
    breaks = np.flatnonzero(words.data == 10)
    starts = np.unique(np.concatenate((offsets[:-1], breaks + 1)))
    ends = np.append(starts[1:], len(words.data))
    ends -= np.isin(ends, breaks + 1) & (ends > starts)
    low, high = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    holds = high > low
    starts, ends, low, high = starts[holds], ends[holds], low[holds], high[holds]
    row = np.searchsorted(offsets, starts, "right") - 1
    number = np.searchsorted(breaks, starts) - np.searchsorted(breaks, offsets[row])
    if strip:
        starts, ends = words.starts[low], words.ends[high - 1]
    return Lines(starts, ends, row, number)


def range_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit code for each non-empty byte range; equal contents have equal codes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    heads = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(heads, lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max()), _STEP | np.uint64(1)))
    inside = np.repeat(starts, lengths) + place
    return mix(np.add.reduceat(_BYTE_CODES[data[inside]] * powers[place], heads))
