"""Finds and removes benchmark passages: an FM-index of each training shard answers all phrases."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ddlkeeper.llm.common import free_name, slices

#: Words of a phrase; an item of fewer words is one phrase.
PHRASE = 10
#: Items that one pass over the documents searches for; more take further passes.
ITEMS = 50_000
#: Every so many positions of an indexed text have their place stored.
SAMPLED = 8

# ASCII letters in lower case, other ASCII bytes but digits as spaces, the rest as it is.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or b > 96 and b < 123 or b > 127
              else 32 for b in range(256))
_WORD = re.compile(rb"[^ ]+")


def folded_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case; null has none."""
    return (text or "").encode().translate(_FOLD).split()


class FmIndex:
    """An FM-index of integer words: a wavelet matrix over its Burrows-Wheeler transform.

    Words are numbered from 1; each run of them ends with a 0, which no phrase holds.
    """

    def __init__(self, text: np.ndarray):
        n = len(text)
        # Runs end alike; numbering their ends makes every suffix different within its run.
        ends = text == 0
        rank = np.where(ends, np.cumsum(ends) - 1, text + int(ends.sum()))
        step, ranks = 1, 0
        while ranks < n:  # doubling: suffixes by their first 2, 4, 8, ... words
            after = np.zeros(n, np.int64)
            after[:n - step] = rank[step:] + 1
            key = rank * (int(rank.max()) + 2) + after
            order = np.argsort(key, kind="stable")
            new = np.ones(n, np.int64)
            new[1:] = np.diff(key[order]) > 0
            rank[order] = np.cumsum(new) - 1
            step, ranks = min(2 * step, n), int(new.sum())
        # Runs begin at stored places, so that no walk leaves its run.
        bwt = self.bwt = text[order - 1]
        self.sampled = np.where((order % SAMPLED == 0) | (bwt == 0), order, -1)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.levels, self.zeros = [], []
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = (bwt >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)])))
            self.zeros.append(n - int(ones.sum()))
            bwt = np.concatenate([bwt[~ones], bwt[ones]])

    def rank(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each word occurs in the transform before each place."""
        start = np.zeros_like(at)
        for (bit, ones), zeros in zip(self.levels, self.zeros, strict=True):
            one = (word >> bit & 1).astype(bool)
            at = np.where(one, zeros + ones[at], at - ones[at])
            start = np.where(one, zeros + ones[start], start - ones[start])
        return at - start

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of phrases (rows of words, filled up with -1): phrase numbers and positions."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.bwt))
        for column in range(phrases.shape[1] - 1, -1, -1):
            word = phrases[:, column]
            high[word >= len(self.before) - 1] = 0  # a word that the text lacks
            live = np.flatnonzero((word >= 0) & (low < high))
            w = word[live]
            low[live] = self.before[w] + self.rank(w, low[live])
            high[live] = self.before[w] + self.rank(w, high[live])
        size = np.maximum(high - low, 0)
        which = np.repeat(np.arange(len(phrases)), size)
        row = np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size) + low[which]
        place, walked = self.sampled[row], np.zeros(len(row), np.int64)
        while len(open_ := np.flatnonzero(place < 0)):  # back through the text to a stored place
            word = self.bwt[row[open_]]
            row[open_] = self.before[word] + self.rank(word, row[open_])
            walked[open_] += 1
            place[open_] = self.sampled[row[open_]]
        return which, place + walked


class Phrases:
    """The distinct phrases of benchmark items, as word numbers, and the items each belongs to."""

    def __init__(self, items: list[tuple[str, str | None]], length: int = PHRASE):
        self.numbers: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in folded_words(text)]
            for i in range(max(1, len(words) - length + 1) if words else 0):
                found.setdefault(tuple(words[i:i + length]), set()).update([item] if item is not None else [])
        self.items = [sorted(x) for x in found.values()]
        self.sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.table = np.full((len(found), length), -1)
        for row, phrase in zip(self.table, found, strict=True):
            row[:len(phrase)] = phrase

    def search(self, texts: list[str | None]) -> list[tuple[int, np.ndarray, set[str]]]:
        """Of each text: its number of words, which words are hit, and the items found.

        Only runs of benchmark words that are long enough for a phrase are
        indexed; no occurrence can lie elsewhere.
        """
        numbers, shortest = self.numbers, int(self.sizes.min(initial=1 << 30))
        words = [folded_words(t) for t in texts]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(sizes + 1) - sizes - 1
        text = np.zeros(int(sizes.sum()) + len(words), np.int64)
        for start, found in zip(starts.tolist(), words, strict=True):
            text[start:start + len(found)] = [numbers.get(w, 0) for w in found]
        edge = np.flatnonzero(np.diff(np.concatenate([[0], text > 0, [0]])))
        begin, end = edge[::2], edge[1::2]
        long = end - begin >= shortest
        begin, end = begin[long], end[long]
        hit, items = np.zeros(len(text) + 1, np.int64), [set() for _ in texts]
        if len(begin):
            n = end - begin + 1  # with the word after the run, which is made a 0
            origin = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - begin, n)
            shard = text[np.minimum(origin, len(text) - 1)]
            shard[np.cumsum(n) - 1] = 0
            which, at = FmIndex(shard).find(self.table)
            at = origin[at]
            np.add.at(hit, at, 1)
            np.add.at(hit, at + self.sizes[which], -1)
            doc = np.searchsorted(starts, at, side="right") - 1
            for pair in np.unique(doc * len(self.items) + which).tolist():
                items[pair // len(self.items)].update(self.items[pair % len(self.items)])
        hit = np.cumsum(hit) > 0
        return [(n, hit[s:s + n], i)
                for s, n, i in zip(starts.tolist(), sizes.tolist(), items, strict=True)]


def _spans(text: str, hit: np.ndarray) -> list[tuple[int, int]]:
    """Byte spans from the first to the last word of each run of hit words."""
    words = [m.span() for m in _WORD.finditer(text.encode().translate(_FOLD))]
    edge = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]]))).tolist()
    return [(words[a][0], words[b - 1][1]) for a, b in zip(edge[::2], edge[1::2], strict=True)]


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def find_items(docs: DataFrame, items: DataFrame, item: str = "item_id", phrase: int = PHRASE,
               at_once: int = ITEMS, into: str = "contamination") -> DataFrame:
    """``docs`` with what each text shares with the benchmark ``items`` (columns ``item`` and ``text``).

    Adds the column ``into``: ``n_words``, ``items`` (found item ids as strings,
    sorted) and ``spans`` (merged byte spans of hit words).  The items are
    searched for ``at_once`` at a time, each time in one pass over the
    documents, so what a task holds of them stays bounded.  Null texts have no
    words; items without words are never found; those without an id hit words, but
    are not named.  Repeated rows stay, and a column that is called ``into`` is replaced.
    """
    marks = "struct<n_words: bigint, n_hit: bigint, items: array<string>, spans: array<struct<start: bigint, end: bigint>>>"
    out = docs.withColumn(into, F.lit(None).cast(marks))
    rows = items.select(F.col(item).cast("string"), "text").toLocalIterator()
    block: list[Row] = []
    blocks = 0
    for row in rows:
        block.append(tuple(row))
        if len(block) == at_once:
            out, block, blocks = _search(out, block, phrase, into), [], blocks + 1
    return _search(out, block, phrase, into) if block or not blocks else out


def _search(docs: DataFrame, items: list[tuple[str | None, str | None]], phrase: int,
            into: str) -> DataFrame:
    phrases = Phrases(items, phrase)
    place = docs.columns.index(into)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, marks = batch.column("text").to_pylist(), []
            before = batch.column(place).to_pylist()
            for text, old, (n, hit, found) in zip(texts, before, phrases.search(texts), strict=True):
                spans = _spans(text, hit) if hit.any() else []
                n_hit = int(hit.sum())
                if old and old["spans"]:
                    spans += [(s["start"], s["end"]) for s in old["spans"]]
                    found = found.union(old["items"])
                    n_hit = sum(len((text or "").encode()[a:b].translate(_FOLD).split())
                                for a, b in _merged(spans))
                marks.append({"n_words": n, "n_hit": n_hit, "items": sorted(found), "spans": [
                    {"start": a, "end": b} for a, b in _merged(spans)]})
            kind = batch.schema.field(place).type
            yield batch.set_column(place, batch.schema.field(place), pa.array(marks, kind))

    return docs.mapInArrow(search, docs.schema)


def remove_items(docs: DataFrame, items: DataFrame, item: str = "item_id") -> DataFrame:
    """The documents without the passages that benchmark items share with them; columns as they were.

    Null texts stay null.
    """
    into = free_name(docs, "contamination")
    found = find_items(docs, items, item, into=into)
    data = F.encode("text", "utf-8")
    ends = F.concat(F.array(F.lit(0).cast("long")), F.col(f"{into}.spans.end"))
    starts = F.concat(F.col(f"{into}.spans.start"), F.array(F.octet_length("text").cast("long")))
    kept = F.transform(F.arrays_zip(ends.alias("a"), starts.alias("b")), lambda s: F.decode(
        F.substring(data, (s["a"] + 1).cast("int"), (s["b"] - s["a"]).cast("int")), "utf-8"))
    return found.withColumn("text", F.when(F.size(f"{into}.spans") == 0, F.col("text"))
                            .otherwise(F.array_join(kept, ""))).select(*docs.columns)
