"""Quality rules for documents: short texts and texts that repeat themselves.

Repetition is found with a suffix array over each text's words.  The longest
common prefixes of neighbouring suffixes are the maximal repeated substrings;
the rules limit the share of words that these cover and the longest one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampwatch.llm.words import (SPACES, Words, chunks, mix, range_codes, split_lines, split_words,
                                 text_bytes, windows)

MIN_WORDS = 10
WINDOW = 5
#: Most of a text's words, in percent, that repeated runs of ``WINDOW`` words may cover.
MAX_REPEATED_PERCENT = 20
#: A repeated substring of this many words rejects a text of which it is over a twentieth.
MAX_REPEAT_WORDS = 50
MAX_REPEAT_PERCENT = 5
SYMBOLS = b"#*$%&|<>"

RESULT = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, longest_repeat long, base_failed boolean, kept boolean")


def repeated_runs(codes: np.ndarray, first: np.ndarray, width: int) -> np.ndarray:
    """Mark the words that lie in a run of ``width`` words found twice in their text."""
    runs, start = windows(codes, first, width)
    text = np.searchsorted(first, start, "right").astype(np.uint64)
    runs = mix(runs + text)
    order = np.argsort(runs)
    same = runs[order[1:]] == runs[order[:-1]]
    twice = start[np.unique(np.concatenate((order[1:][same], order[:-1][same])))]
    depth = np.zeros(len(codes) + 1, np.int64)
    np.add.at(depth, twice, 1)
    np.add.at(depth, twice + width, -1)
    return np.cumsum(depth[:-1]) > 0


def longest_repeats(codes: np.ndarray, text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each word, how many words from there on also occur elsewhere in its text.

    Suffixes are ranked by their first 1, 2, 4, ... words until all differ.
    ``ends`` says where each word's stretch ends; suffixes stop there.
    """
    n = len(codes)
    at = np.arange(n)
    ranks = [np.unique(mix(codes + text.astype(np.uint64)), return_inverse=True)[1]]
    step = 1
    while ranks[-1].max() < n - 1 and step < (ends - at).max():
        rest = np.where(at + step < ends, ranks[-1][np.minimum(at + step, n - 1)] + 1, 0)
        ranks.append(np.unique(ranks[-1] * (n + 1) + rest, return_inverse=True)[1])
        step *= 2
    order = np.argsort(ranks[-1], kind="stable")
    i, j = order[:-1], order[1:]
    room = np.minimum(ends[i] - i, ends[j] - j)
    common = np.zeros(n - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        inside = common < room
        a, b = np.minimum(i + common, n - 1), np.minimum(j + common, n - 1)
        common += (inside & (ranks[level][a] == ranks[level][b])) * (1 << level)
    common = np.minimum(common, room)
    longest = np.zeros(n, np.int64)
    longest[i] = common
    longest[j] = np.maximum(longest[j], common)
    return longest


def _per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum marks over each text's range."""
    return np.diff(np.concatenate(([0], np.cumsum(marks, dtype=np.int64)))[offsets])


def _repeated_lines(words: Words, offsets: np.ndarray) -> np.ndarray:
    """Count each text's lines that hold a word and equal an earlier line of it."""
    lines = split_lines(words, offsets, strip=False)
    codes = mix(range_codes(words.data, lines.starts, lines.ends) + lines.row.astype(np.uint64))
    _, seen = np.unique(codes, return_index=True)
    later = np.ones(len(codes), bool)
    later[seen] = False
    return np.bincount(lines.row[later], minlength=len(offsets) - 1)


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    symbol, letter = np.zeros(256, bool), np.ones(256, bool)
    symbol[list(SYMBOLS)] = True
    letter[list(SPACES)] = False
    letter[0x80:0xC0] = False  # later bytes of a character
    for batch in chunks(batches):
        data, offsets = text_bytes(batch.column("text"))
        words = split_words(data, offsets)
        n_words, codes = words.counts, words.codes()
        repeated = repeated_runs(codes, words.first, WINDOW)
        longest = np.zeros(len(n_words), np.int64)
        at = np.flatnonzero(repeated)
        if len(at):
            text = words.row[at]
            cut = np.flatnonzero((np.diff(at) > 1) | (np.diff(text) > 0)) + 1
            edges = np.concatenate((cut, [len(at)]))
            ends = np.repeat(edges, np.diff(np.concatenate(([0], edges))))
            np.maximum.at(longest, text, longest_repeats(codes[at], text, ends))
        n_repeated = _per_text(repeated, words.first)
        failed = (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEATED_PERCENT * n_words)
        too_long = (longest >= MAX_REPEAT_WORDS) & (100 * longest > MAX_REPEAT_PERCENT * n_words)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64())]
            + [pa.array(x.astype(np.int64)) for x in (
                n_words, _per_text(letter[data], offsets), _per_text(symbol[data], offsets),
                _repeated_lines(words, offsets), n_repeated, longest)]
            + [pa.array(failed), pa.array(~failed & ~too_long)],
            ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             "longest_repeat", "base_failed", "kept"])


def quality_rules(docs: DataFrame) -> DataFrame:
    """Measure and judge every text.

    Returns one row per row of ``docs``: ``doc_id``; ``n_words``; ``word_chars``,
    the characters inside words; ``n_symbols``, the characters of ``SYMBOLS``;
    ``n_dup_lines``, the lines with a word that equal an earlier line;
    ``n_repeat_words``, the words in runs of five found twice or more;
    ``longest_repeat``, the words of the longest repeated substring;
    ``base_failed`` for texts that are too short or repeat too much; and
    ``kept``, which also needs the longest repeat to be within its limit.  A null
    text counts as empty, and an empty one fails.  Repeated rows are judged alike
    and a null ``doc_id`` stays null.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text")).mapInArrow(_judge, RESULT)
