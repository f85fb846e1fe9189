"""Byte-pair encoding and decoding of documents with a published vocabulary.

Encoding speculates and verifies.  A greedy longest match proposes the tokens of
each new word.  A split is right exactly when every token next to another is what
merging the two tokens' text gives, so all adjacent pairs are looked up at once in
a table of pairs already judged.  Only words with a failing pair are merged step by
step.  Words seen before come from a cache.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampwatch.llm.words import chunks, text_bytes

VOCABULARY_FILE = "word_bpe_49k.json"
#: Distinct words that a worker remembers before it starts afresh.
CACHED_WORDS = 500_000
#: Stands for the mark of a word's end; it never occurs inside a word.
END = b" "
#: Longer words are merged one by one, shorter ones together.
SHORT = 32
NEVER = np.iinfo(np.int32).max


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 characters stand for themselves and the other bytes, in order,
    for the characters from U+0100 on.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


class SubwordEncoder:
    """Encodes words with a vocabulary whose tokens end in a mark at a word's end."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        suffix = model["end_of_word_suffix"]
        byte = {c: b for b, c in enumerate(byte_characters())}

        def plain(token: str) -> bytes:
            ends = token.endswith(suffix) and token != suffix
            return bytes(map(byte.__getitem__, token[:-len(suffix)] if ends else token)) + END * ends

        self.ids = {plain(token): i for token, i in model["vocab"].items()}
        self.tokens = {i: t for t, i in self.ids.items()}
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.size = max([*self.tokens, *self.special.values()]) + 1
        self.strings = np.full(self.size, "", object)
        for token, i in (*model["vocab"].items(), *self.special.items()):
            self.strings[i] = token
        self.longest: dict[bytes, int] = {}
        for token in self.ids:
            if len(token) > 3:
                self.longest[token[:4]] = max(len(token), self.longest.get(token[:4], 4))
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.split_words = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])

        merges = [[plain(x) for x in (m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        pairs = np.array([self.ids[a] * self.size + self.ids[b] for a, b in merges])
        order = np.argsort(pairs)
        self.merge_pairs, self.merge_ranks = pairs[order], order
        self.merged = np.array([self.ids[a + b] for a, b in merges])
        self.single = np.array([[self.ids.get(bytes([b]) + end, -1) for b in range(256)] for end in (b"", END)])
        self.judged, self.fits = np.zeros(0, np.int64), np.zeros(0, bool)
        self.cache: dict[bytes, bytes] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How early two neighbours merge; ``NEVER`` if they don't, or if one is missing (-1)."""
        pairs = left * self.size + right
        at = np.minimum(np.searchsorted(self.merge_pairs, pairs), len(self.merge_pairs) - 1)
        known = (self.merge_pairs[at] == pairs) & (left >= 0) & (right >= 0)
        return np.where(known, self.merge_ranks[at], NEVER)

    def symbols(self, word: bytes) -> np.ndarray:
        """The tokens of a word's single bytes, the last one with the end mark."""
        codes = np.frombuffer(word, np.uint8)
        if word[-1:] != END or len(word) == 1:
            return self.single[0][codes]
        found = self.single[0][codes[:-1]]
        found[-1] = self.single[1][codes[-2]]
        return found

    def merge_long(self, word: bytes) -> list[int]:
        """The exact encoding of one word, with a queue of the pairs that may merge next."""
        parts = self.symbols(word)
        after = np.arange(1, len(parts) + 1)
        before = np.arange(-1, len(parts) - 1)
        ranks = self.rank(parts[:-1], parts[1:])
        queue = [(int(r), i) for i, r in enumerate(ranks) if r != NEVER]
        heapify(queue)
        while queue:
            rank, i = heappop(queue)
            j = after[i] if parts[i] >= 0 else len(parts)
            if j == len(parts) or self.rank(parts[i:i + 1], parts[j:j + 1])[0] != rank:
                continue
            parts[i], parts[j] = self.merged[rank], -1
            after[i] = after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(parts) and (r := self.rank(parts[a:a + 1], parts[b:b + 1])[0]) != NEVER:
                    heappush(queue, (int(r), int(a)))
        return parts[parts >= 0].tolist()

    def merge(self, words: list[bytes]) -> list[list[int]]:
        """The exact encoding: again and again, join each word's first pair of lowest rank."""
        out: list[list[int]] = [[]] * len(words)
        width = np.array([len(w) for w in words])
        for i in np.flatnonzero(width > SHORT):
            out[i] = self.merge_long(words[i])
        for low, high in ((0, 8), (8, 14), (14, SHORT)):
            rows = np.flatnonzero((width > low) & (width <= high))
            if not len(rows):
                continue
            parts = np.full((len(rows), high + 1), -1)
            sizes = width[rows]
            codes = np.frombuffer(b"".join([words[i] for i in rows]), np.uint8)
            row = np.repeat(np.arange(len(rows)), sizes)
            column = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            parts[row, column] = self.single[0][codes]
            ends = np.cumsum(sizes) - 1
            marked = np.flatnonzero((codes[ends] == END[0]) & (sizes > 1))
            parts[marked, sizes[marked] - 2] = self.single[1][codes[ends[marked] - 1]]
            parts[marked, sizes[marked] - 1] = -1
            ranks = self.rank(parts[:, :-1], parts[:, 1:])
            columns = np.arange(high + 1)
            while len(rows):
                at = ranks.argmin(1)
                lines = np.arange(len(rows))
                lowest = ranks[lines, at]
                done = lowest == NEVER
                for i, ids in zip(rows[done], parts[done].tolist()):
                    out[i] = ids[:ids.index(-1)]
                rows, parts, ranks, at, lowest = rows[~done], parts[~done], ranks[~done], at[~done], lowest[~done]
                lines = lines[:len(rows)]
                later = np.minimum(columns + (columns > at[:, None]), high)
                parts = np.take_along_axis(parts, later, 1)
                parts[lines, at] = self.merged[lowest]
                ranks = np.take_along_axis(ranks, np.minimum(later[:, :-1], high - 1), 1)
                ranks[lines, at] = self.rank(parts[lines, at], parts[lines, at + 1])
                inner = lines[at > 0]
                ranks[inner, at[inner] - 1] = self.rank(parts[inner, at[inner] - 1], parts[inner, at[inner]])
        return out

    def propose(self, word: bytes) -> list[int]:
        """The longest token at each place, or nothing if the end mark would stand alone."""
        found, at, end, ids = [], 0, len(word), self.ids
        while at < end:
            for to in range(min(end, at + self.longest.get(word[at:at + 4], 3)), at, -1):
                token = ids.get(word[at:to])
                if token is not None and to != end - 1:
                    break
            else:
                return []
            found.append(token)
            at = to
        return found

    def judge(self, pairs: np.ndarray) -> np.ndarray:
        """Whether merging the text of two tokens gives these two; new pairs are worked out once."""
        distinct, place = np.unique(pairs, return_inverse=True)
        at = np.minimum(np.searchsorted(self.judged, distinct), max(len(self.judged) - 1, 0))
        known = self.judged[at] == distinct if len(self.judged) else np.zeros(len(distinct), bool)
        new = distinct[~known]
        if len(new):
            both = [[b] if a < 0 else [a, b] for a, b in zip((new // self.size - 1).tolist(), (new % self.size).tolist())]
            exact = self.merge([b"".join([self.tokens[t] for t in ids]) for ids in both])
            judged = np.concatenate((self.judged, new))
            order = np.argsort(judged, kind="stable")
            fits = np.concatenate((self.fits, np.array([a == b for a, b in zip(exact, both)], bool)))
            self.judged, self.fits = judged[order], fits[order]
        return self.fits[np.searchsorted(self.judged, distinct)][place]

    def encode_words(self, words: list[bytes]) -> dict[bytes, list[int]]:
        """The tokens of distinct words, each with its end mark."""
        proposed = [self.propose(w) for w in words]
        lengths = np.array([len(p) for p in proposed], np.int64)
        right = np.fromiter((t for p in proposed for t in p), np.int64, int(lengths.sum()))
        left = np.concatenate(([-1], right[:-1]))
        left[(np.cumsum(lengths) - lengths)[lengths > 0]] = -1
        wrong = lengths == 0
        if len(right):
            fits = self.judge((left + 1) * self.size + right)
            wrong[np.repeat(np.arange(len(words)), lengths)[~fits]] = True
        failing = np.flatnonzero(wrong)
        for i, ids in zip(failing, self.merge([words[i] for i in failing])):
            proposed[i] = ids
        return dict(zip(words, proposed))

    def pieces(self, chunk: bytes) -> list[bytes | int]:
        """The words and special tokens in a run of characters without white space."""
        text = chunk.decode()
        if chunk.isascii():
            if text.isalpha():
                return [chunk.lower() + END]
        elif not unicodedata.is_normalized("NFC", text) or "Σ" in text:
            text = None
        if text is not None and "|>" not in text:
            return [w.encode() + END for w in self.split_words.findall(text.lower())]
        found: list[bytes | int] = []
        for part in self.split_special.split(chunk.decode()):
            if part in self.special:
                found.append(self.special[part])
            else:
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                found.extend(w.encode() + END for w in self.split_words.findall(plain))
        return found

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The token ids of each text as packed 32-bit numbers."""
        if len(self.cache) > CACHED_WORDS:
            self.cache = {}
        known = self.cache.get
        packed: list[bytes | None] = []
        waiting = []
        for i, text in enumerate(texts):
            words = text.split()
            found = list(map(known, words))
            try:
                packed.append(b"".join(found))
            except TypeError:  # a word without ids
                packed.append(None)
                waiting.append((i, words, found))
        self.learn({w for _, words, found in waiting for w, ids in zip(words, found) if ids is None})
        for i, words, found in waiting:
            packed[i] = b"".join([ids if ids is not None else self.cache[w] for w, ids in zip(words, found)])
        return packed

    def learn(self, new: set[bytes]) -> None:
        """Encode runs of characters that the cache lacks."""
        pieces = {c: self.pieces(c) for c in new}
        words = self.encode_words(list({p for ps in pieces.values() for p in ps if type(p) is bytes}))
        for chunk, parts in pieces.items():
            ids = words[parts[0]] if len(parts) == 1 and type(parts[0]) is bytes else [
                t for p in parts for t in (words[p] if type(p) is bytes else [p])]
            self.cache[chunk] = array("i", ids).tobytes()

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' strings, joined by a space; this vocabulary names no other decoder."""
        return " ".join(self.strings[ids].tolist())


@lru_cache(maxsize=1)
def encoder(definition: str) -> SubwordEncoder:
    """A worker's encoder, which keeps what it has learnt from one task to the next."""
    return SubwordEncoder(definition)


def _encode(batches: Iterator[pa.RecordBatch], definition: Broadcast) -> Iterator[pa.RecordBatch]:
    subwords = encoder(definition.value)
    for batch in chunks(batches):
        data, offsets = text_bytes(batch.column("text"))
        whole = data.tobytes()
        ids = subwords.encode([whole[a:b] for a, b in zip(offsets[:-1], offsets[1:])])
        ends = np.cumsum([0, *map(len, ids)]) // 4
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))],
            ["doc_id", "ids"])


def _decode(batches: Iterator[pa.RecordBatch], definition: Broadcast) -> Iterator[pa.RecordBatch]:
    subwords = encoder(definition.value)
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            texts = [subwords.decode(x.values.to_numpy(zero_copy_only=False)) for x in part.column("ids")]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), pa.array(texts, pa.string())],
                                             ["doc_id", "ids", "decoded"])


def _share(docs: DataFrame, vocabulary: str | None) -> Broadcast:
    with open(vocabulary or vocabulary_path(), encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encode every whole text.

    ``vocabulary`` is the path of a vocabulary file on the machine that calls this.
    Returns one row per row of ``docs`` with ``doc_id`` and ``ids``, an array of token
    numbers.  A special token's string in a text becomes that token.  Null, empty and
    blank texts have no tokens.
    """
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(partial(_encode, definition=_share(docs, vocabulary)), "doc_id long, ids array<int>"))


def decode_documents(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``decoded``, the text that each row's ``ids`` stand for; no tokens give an empty text."""
    ids = F.coalesce(F.col("ids"), F.array().cast("array<int>")).alias("ids")
    return (encoded.select("doc_id", ids)
            .mapInArrow(partial(_decode, definition=_share(encoded, vocabulary)),
                        "doc_id long, ids array<int>, decoded string"))
