"""Finds phrases whose words occur together more often than apart, from a dictionary of repeated chunks.

The corpus is parsed prefix-free: two neighbouring words whose hashes say so
end a chunk and begin the next, so equal passages give equal chunks wherever
they stand.  Phrases are counted inside each distinct chunk, times the number
of its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ddlkeeper.llm import exchange
from ddlkeeper.llm.common import slices
from ddlkeeper.session import materialize

#: Words of the longest phrases.  Chunks overlap by one word less, so each phrase lies in one whole.
LONGEST = 3
#: One in so many pairs of neighbouring words ends a chunk.
CHUNK = 16
#: Cells (a power of two) that phrases are first counted in; one that shares its cell with others is
#: counted exactly later, so more cells only save time.  An eighth of this in bytes goes to each worker.
CELLS = 1 << 27
#: Occurrences that a task counts before it sends them on.
HELD = 16_000_000

#: Stands where a piece of text ends; no byte of UTF-8.  Spaces, tabs and piece ends separate words.
BREAK = b"\xff"
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r",
                         b"abcdefghijklmnopqrstuvwxyz " + 10 * BREAK)
#: Distinct words that a task remembers, so that three of their numbers fit into 63 bits.
WORDS = 1 << 21


class _Words(dict):
    """Numbers distinct words as they come and keeps their hashes; BREAK is 0."""

    def __init__(self):
        super().__init__({BREAK: 0})
        self.hashes = [0]

    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self)
        self.hashes.append(xxh3_64_intdigest(word))
        return code


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    out = (left ^ (left >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + right
    return out ^ (out >> np.uint64(29))


def _chunks(texts: list[str | None], words: _Words) -> list[list[bytes]]:
    """Each text's chunks; breaks at its end let the last one be counted like the others."""
    found = [(text or "").encode().translate(_PLAIN).replace(BREAK, b" \xff ").split()
             + [BREAK] * (LONGEST - 1) for text in texts]
    ends = np.cumsum([len(x) for x in found])
    codes = np.fromiter(map(words.__getitem__, chain.from_iterable(found)), np.int64, ends[-1])
    hashes = np.array(words.hashes, np.uint64)[codes]
    cuts = np.flatnonzero(_mixed(hashes[:-1], hashes[1:]) % np.uint64(CHUNK) == 0)
    place, out, start = np.searchsorted(cuts, ends), [], 0
    cuts, first = cuts.tolist(), 0
    for text, end, last in zip(found, ends.tolist(), place.tolist(), strict=True):
        begin, chunks = 0, []
        for cut in cuts[first:last]:
            at = cut - start
            if 0 < at < len(text) - LONGEST + 1:
                chunks.append(b" ".join(text[begin:at + LONGEST - 1]))
                begin = at
        chunks.append(b" ".join(text[begin:]))
        out.append(chunks)
        start, first = end, last
    return out


def chunk_dictionary(docs: DataFrame) -> DataFrame:
    """Distinct chunks of each ``lang`` (null: ``und``) and how often they occur: ``lang``, ``text``, ``n``."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words()
        for batch in slices(batches):
            if len(words) > WORDS:
                words = _Words()
            found = _chunks(batch.column("text").to_pylist(), words)
            row = np.repeat(np.arange(len(found)), [len(x) for x in found])
            yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(row)), pa.array(
                [chunk for x in found for chunk in x], pa.binary())], names=["lang", "text"])

    named = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").alias("text"))
    return named.mapInArrow(parse, "lang string, text binary").groupBy("lang", "text").agg(
        F.count(F.lit(1)).alias("n"))


class _Grams:
    """Every phrase of some chunks of one language: numbers of its words, weight and cell."""

    def __init__(self, lang: str, chunks: list[bytes], n: np.ndarray, words: _Words, cells: int):
        self.text = b" ".join(chunks).split(b" ")
        sizes = np.array([chunk.count(b" ") for chunk in chunks]) + 1
        self.codes = np.fromiter(map(words.__getitem__, self.text), np.int64, len(self.text))
        hashes = np.array(words.hashes, np.uint64)[self.codes]
        # The last words of a chunk are also the first of the next, which counts what begins there.
        begins = np.ones(len(self.codes), bool)
        for back in range(1, LONGEST):
            begins[np.cumsum(sizes) - back] = False
        self.weights = np.repeat(n, sizes)
        self.of_size = []
        key = np.zeros(len(hashes), np.uint64) + np.uint64(xxh3_64_intdigest(lang.encode()))
        for size in range(1, LONGEST + 1):
            begins[len(hashes) - size + 1:] = False
            after = np.roll(self.codes, 1 - size)
            begins = begins & (after != 0)
            key = _mixed(key, np.roll(hashes, 1 - size))
            at = np.flatnonzero(begins)
            self.of_size.append((at, (_mixed(key[at], key[at]) >> np.uint64(36)) % np.uint64(cells)))


def _grams(batches: Iterator[pa.RecordBatch], cells: int) -> Iterator[tuple[str, _Grams]]:
    words = _Words()
    for batch in slices(batches):
        if len(words) > WORDS // 2:
            words = _Words()
        langs = batch.column("lang").dictionary_encode()
        for i, lang in enumerate(langs.dictionary.to_pylist()):
            own = batch.filter(pc.equal(langs.indices, i))
            yield lang, _Grams(lang, own.column("text").to_pylist(), own.column("n").to_numpy(), words,
                               cells)


def _packed(records: np.ndarray) -> bytes:
    """Sorted cells as steps, and their counts, in few bytes."""
    planes = np.diff(records["cell"], prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T
    return np.int64(len(records)).tobytes() + pa.Codec("zstd", 1).compress(
        planes.tobytes() + records["n"].tobytes(), asbytes=True)


def frequent_cells(dictionary: DataFrame, least: int, cells: int = CELLS) -> np.ndarray:
    """One bit for each cell: whether all phrases in it occur ``least`` times or more together."""
    buckets = 1 << (exchange.buckets_for(dictionary) - 1).bit_length()
    width, cap = cells // buckets, min(least, 255)
    counted = np.dtype([("cell", "u4"), ("n", "u1")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0  # cells with the weights, at most 255, in their last byte: one sort adds up all

        def sent() -> pa.RecordBatch:
            both = np.concatenate(held)
            both.sort()
            firsts = np.flatnonzero(np.diff(both >> 8, prepend=-1))
            records = np.empty(len(firsts), counted)
            records["cell"] = both[firsts] >> 8
            records["n"] = np.minimum(np.add.reduceat(both & 255, firsts), cap)
            to = records["cell"] // width
            starts = np.flatnonzero(np.diff(to, prepend=-1))
            return pa.RecordBatch.from_arrays([
                pa.array(np.zeros(len(starts), np.int32)), pa.array(to[starts].astype(np.int32)),
                pa.array([_packed(x) for x in np.split(records, starts[1:])], pa.binary())],
                schema=exchange.SCHEMA)

        for _, grams in _grams(batches, cells):
            for at, own in grams.of_size:
                held.append(own.astype(np.int64) << 8 | np.minimum(grams.weights[at], cap))
                size += len(at)
            if size > HELD:
                yield sent()
                held, size = [], 0
        if size:
            yield sent()

    def add(groups: Iterator[tuple[int, list[bytes]]]) -> Iterator[pa.RecordBatch]:
        for bucket, rows in groups:
            total = np.zeros(width, np.uint32)
            for row in rows:
                size = int(np.frombuffer(row, np.int64, 1)[0])
                data = np.frombuffer(pa.Codec("zstd").decompress(row[8:], 5 * size), np.uint8)
                steps = data[:4 * size].reshape(4, size).T.copy().view(np.uint32)[:, 0]
                total[np.cumsum(steps, dtype=np.int64) - bucket * width] += data[4 * size:]
            yield pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), pa.array(
                [np.packbits(total >= cap).tobytes()], pa.binary())], names=["bucket", "bits"])

    bits = np.zeros((buckets, width // 8), np.uint8)
    for row in exchange.receive(dictionary.mapInArrow(count, exchange.DDL), add,
                                "bucket int, bits binary").toLocalIterator():
        bits[row.bucket] = np.frombuffer(row.bits, np.uint8)
    return bits.reshape(-1)


def phrase_counts(dictionary: DataFrame, least: int, cells: int = CELLS) -> DataFrame:
    """All phrases of up to LONGEST words that occur ``least`` times: ``lang``, ``size``, ``phrase``, ``f``.

    A row of size 0 for each language counts all its words.
    """
    frequent = dictionary.sparkSession.sparkContext.broadcast(
        frequent_cells(dictionary, least, cells))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, grams in _grams(batches, cells):
            phrases, sizes, n = [b""], [0], [int(grams.weights[grams.of_size[0][0]].sum())]
            for size, (at, own) in enumerate(grams.of_size, 1):
                bit = frequent.value[own >> np.uint64(3)] >> (7 - (own & np.uint64(7))).astype(np.uint8)
                at = at[(bit & 1).astype(bool)]
                key = grams.codes[at]
                for more in range(1, size):
                    key = key << 21 | grams.codes[at + more]
                _, first, place = np.unique(key, return_index=True, return_inverse=True)
                total = np.zeros(len(first), np.int64)
                np.add.at(total, place, grams.weights[at])
                phrases += [b" ".join(grams.text[i:i + size]) for i in at[first].tolist()]
                sizes += [size] * len(first)
                n += total.tolist()
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(n)), pa.array(sizes, pa.int32()), pa.array(phrases).cast(pa.string()),
                pa.array(n, pa.int64())], names=["lang", "size", "phrase", "n"])

    counted = dictionary.mapInArrow(count, "lang string, size int, phrase string, n long").groupBy(
        "lang", "size", "phrase").agg(F.sum("n").alias("f"))
    return counted.filter((F.col("f") >= least) | (F.col("size") == 0))


def collocations(docs: DataFrame, least: int = 10, top: int = 2000,
                 within_percent: int = 50, cells: int = CELLS) -> DataFrame:
    """Each language's phrases of 2 to LONGEST words that hold together best: ``rank``, ``phrase`` and counts.

    A-Z count as a-z; phrases do not cross punctuation or line ends.  Cut in
    two, a phrase that occurs ``a`` times has parts that occur ``l`` and ``r``
    times; its score is the least of 1000000 * a * a / (l * r) over all cuts,
    rounded down.  A phrase is left out if a longer one that holds it occurs at
    least ``within_percent`` per cent as often.  ``n`` counts the language's words.
    Null and empty texts have no words, a null ``lang`` counts as ``und``, and
    repeated rows count again.
    """
    dictionary = materialize(chunk_dictionary(docs), "chunks")
    counted = materialize(phrase_counts(dictionary, least, cells), "phrases")
    whole = counted.filter("size > 1").select("lang", "size", "phrase", F.col("f").alias("a"))
    words = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice(words, start, size), " ")
    known = lambda side, f: counted.filter(f"size between 1 and {LONGEST - 1}").select(
        "lang", F.col("phrase").alias(side), F.col("f").alias(f))

    wide = lambda c: F.col(c).cast("decimal(19,0)")
    parts = (whole.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
             .withColumns({"left": part(F.lit(1), F.col("k")),
                           "right": part(F.col("k") + 1, F.col("size") - F.col("k"))})
             .join(known("left", "l"), ["lang", "left"]).join(known("right", "r"), ["lang", "right"])
             .withColumns({"above": wide("a") * wide("a") * F.lit(1_000_000), "below": wide("l") * wide("r")})
             .withColumn("score", F.expr("above div below")))
    scored = parts.groupBy("lang", "size", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.expr(f"flatten(transform(sequence(2, size - 1), s -> transform(sequence(1, size - s + 1), "
                   "i -> array_join(slice(split(phrase, ' '), i, s), ' '))))")
    held = (whole.filter("size > 2").select("lang", F.explode(inner).alias("phrase"), "a")
            .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = scored.join(held, ["lang", "phrase"], "left").filter(
        F.coalesce(100 * F.col("longer") < within_percent * F.col("a"), F.lit(True)))

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    totals = counted.filter("size = 0").select("lang", F.col("f").alias("n"))
    return (kept.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
            .join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a",
                                         "cut.l", "cut.r", "n", "cut.score"))
