"""Tells a text's language by a string kernel: how many letter sequences it shares with landmark texts."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ddlkeeper.llm.common import slices
from ddlkeeper.session import materialize

#: Lengths of the letter sequences that two texts are compared by.
SPECTRUM = range(1, 5)
#: Letter sequences are told apart by hashes of so many bits.
BITS = 17
#: Texts handled at once; each takes 5 bytes for each hash.
ROWS = 64
#: At most so many distinct texts of each language are learnt from, and so many landmarks are chosen in all.
LEARNED, LANDMARKS = 1000, 200
#: How strongly large weights are held down.
RIDGE = 1.0
UNKNOWN = "und"


class Classifier(NamedTuple):
    """The languages learnt, and each letter sequence's weight for each of them."""

    languages: list[str]
    weights: np.ndarray


@lru_cache(1)
def _kinds() -> np.ndarray:
    """For each character: 2 for a letter, 1 for a mark that belongs to one, 0 for others."""
    return np.array([{"L": 2, "M": 1}.get(unicodedata.category(chr(c))[0], 0)
                     for c in range(sys.maxunicode + 1)], np.uint8)


def presence(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Which letter sequences each text has, a row each, and whether it has a letter at all.

    Case does not count, and whatever stands between letters counts as one space.
    """
    data = [np.frombuffer(f" {(t or '').lower()} ".encode("utf-32-le"), np.uint32) for t in texts]
    row = np.repeat(np.arange(len(data)), list(map(len, data)))
    chars = np.concatenate(data)
    kinds = _kinds()[chars]
    lettered = np.zeros(len(data), bool)
    lettered[row[kinds == 2]] = True
    keep = kinds > 0
    keep[1:] |= keep[:-1]
    keep[np.flatnonzero(np.diff(row, prepend=-1))] = True  # the space that each text begins with
    chars = np.where(kinds > 0, chars, np.uint32(32))[keep]
    row = row[keep]

    found = np.zeros((len(data), 1 << BITS), bool)
    flat, base = found.reshape(-1), row << BITS
    key = np.zeros(len(chars), np.uint32)
    for size in SPECTRUM:
        n = max(0, len(chars) - size + 1)
        key = key[:n] * np.uint32(0x01000193) + chars[size - 1:] + np.uint32(size)
        slot = (key * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
        at = base[:n] + slot
        flat[at if size == 1 else at[row[:n] == row[size - 1:]]] = True
    return found, lettered


def _times(found: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """The rows times ``columns``, scaled so that a text's kernel with itself is one."""
    length = np.sqrt(np.maximum(np.count_nonzero(found, axis=1), 1)).astype(np.float32)
    return found.astype(np.float32) @ columns / length[:, None]


def _landmarks(bits: np.ndarray) -> np.ndarray:
    """The landmarks' letter sequences, a column of length one each."""
    found = np.unpackbits(bits, axis=1)
    return found.T / np.sqrt(np.maximum(found.sum(1, dtype=np.float32), 1))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)


def _sample(docs: DataFrame, text: str, lang: str, learned: int) -> DataFrame:
    """Up to ``learned`` distinct texts of each language, chosen by hash and numbered."""
    known = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).withColumn("hash", F.xxhash64("text"))
    order = Window.partitionBy("lang").orderBy("hash")
    chosen = known.select("lang", "hash").distinct().withColumn(
        "number", F.row_number().over(order)).filter(F.col("number") <= learned)
    return known.join(chosen, ["lang", "hash"]).groupBy("lang", "number").agg(F.min("text").alias("text"))


def fit(docs: DataFrame, text: str = "text", lang: str = "lang", learned: int = LEARNED,
        landmarks: int = LANDMARKS) -> Classifier:
    """Learns to tell the languages named in ``lang``, by ridge regression for each against the rest.

    The kernel of two texts counts the letter sequences that both have.  Texts
    are described by their kernels with the landmarks (Nyström's method).  Rows
    without a language or a letter teach nothing; repeated texts count once.
    """
    sample = materialize(_sample(docs, text, lang, learned), "language_sample")
    languages = sorted(r.lang for r in sample.select("lang").distinct().collect())
    if not languages:
        return Classifier([], np.zeros((1 << BITS, 0), np.float32))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches):
            found, _ = presence(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array([np.packbits(x).tobytes() for x in found])],
                                             names=["bits"])

    each = max(1, landmarks // len(languages))
    bits = sample.filter(F.col("number") <= each).orderBy("lang", "number").select("text").mapInArrow(
        packed, "bits binary").collect()
    bits = np.array([np.frombuffer(r.bits, np.uint8) for r in bits])
    stored = sample.sparkSession.sparkContext.broadcast(bits)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = _landmarks(stored.value)
        total = np.zeros((len(stored.value), len(stored.value) + len(languages)))
        for batch in _blocks(batches):
            kernel = _times(presence(batch.column("text").to_pylist())[0], marks)
            own = np.array(batch.column("lang").to_pylist())[:, None] == np.array(languages)
            total += kernel.T @ np.hstack([kernel, own])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["total"])

    total = sum(np.frombuffer(r.total).reshape(len(bits), -1) for r in sample.select(
        "lang", "text").mapInArrow(sums, "total binary").toLocalIterator())
    marks = _landmarks(bits)
    values, vectors = np.linalg.eigh((marks.T @ marks).astype(np.float64))
    root = vectors[:, values > 1e-6] / np.sqrt(values[values > 1e-6])
    inner = root.T @ total[:, :len(bits)] @ root + RIDGE * np.eye(root.shape[1])
    weights = root @ np.linalg.solve(inner, root.T @ total[:, len(bits):])
    # Kernels with the landmarks are sums over letter sequences, so their weights can be taken in advance.
    return Classifier(languages, marks @ weights.astype(np.float32))


def predict(docs: DataFrame, model: Classifier, key: str | Column = "doc_id") -> DataFrame:
    """Each row's ``lang_pred`` and the ``score`` it got, from 0 to 1.

    Only the text is looked at, all of it.  Texts that are null or have no
    letter are ``und`` with score 0, and so is every text if no language was
    learnt.  Repeated rows stay.
    """
    named = docs.select(key, F.col("text").alias("text"))
    name = named.columns[0]
    stored = named.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights = stored.value
        for batch in _blocks(batches):
            best, score = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
            found, lettered = presence(batch.column("text").to_pylist())
            if languages:
                scores = _times(found, weights)
                first = scores.argmax(1)
                best = [languages[i] if has else UNKNOWN
                        for i, has in zip(first.tolist(), lettered.tolist(), strict=True)]
                score = np.where(lettered, np.clip(scores.max(1), 0, 1), 0).astype(np.float64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(best), pa.array(score)],
                                             names=[name, "lang_pred", "score"])

    return named.mapInArrow(
        run, f"{name} {named.schema[0].dataType.simpleString()}, lang_pred string, score double")
