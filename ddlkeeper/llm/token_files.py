"""Token-id files: interleaved range asymmetric numeral coding in independent, checked blocks."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ddlkeeper.llm.common import slices
from ddlkeeper.llm.tokens import encoder

#: Coders that take turns over a block's ids; each step moves all of them at once.
LANES = 2048
#: Steps between checkpoints, from which a block's decoding can also begin.
CHECKPOINT_STEPS = 64
#: Ids of one block at least, where documents suffice; a block holds whole documents.
BLOCK_IDS = 1 << 18
#: Ids that share one table of frequencies.
TABLE_IDS = 1 << 23
#: Frequencies add up to 2 to this power.
SCALE = 20
LOW = np.uint64(1 << 31)  # coder states stay at or above this; they move in 32-bit words
WORD = np.uint64(32)

BLOCK_SCHEMA = pa.schema([
    ("part", pa.int64()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_tokens", pa.list_(pa.int64())), ("n_ids", pa.int64()), ("crc32", pa.int64()),
    ("symbols", pa.binary()), ("frequencies", pa.binary()), ("states", pa.binary()),
    ("checkpoints", pa.binary()), ("words", pa.binary())])
BLOCK_DDL = ("part long, first long, doc_ids array<long>, doc_tokens array<long>, n_ids long, "
             "crc32 long, symbols binary, frequencies binary, states binary, "
             "checkpoints binary, words binary")


def frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols that occur and their frequencies, each at least 1, scaled to 2**SCALE."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    counts = counts[symbols]
    total = 1 << SCALE
    scaled = np.maximum(1, counts * (total - len(symbols)) // counts.sum()).astype(np.int64)
    order = np.argsort(-scaled, kind="stable")
    spare = total - int(scaled.sum())
    if spare >= 0:
        scaled[order[0]] += spare
    for k in order if spare < 0 else ():
        taken = min(-spare, int(scaled[k]) - 1)
        scaled[k] -= taken
        spare += taken
        if not spare:
            break
    return symbols.astype(np.uint32), scaled.astype(np.uint32)


def encode_block(ids: np.ndarray, symbols: np.ndarray, scaled: np.ndarray) -> dict[str, bytes]:
    """Codes a block's ids backwards, so that decoding runs forwards.

    Short blocks are filled up with their last id to whole steps.
    """
    steps = -(-len(ids) // LANES)
    place_of = np.zeros(int(symbols[-1]) + 1, np.uint32)
    place_of[symbols] = np.arange(len(symbols))
    filled = np.concatenate([ids, np.full(steps * LANES - len(ids), ids[-1], ids.dtype)])
    place = place_of[filled].reshape(steps, LANES)
    size = scaled.astype(np.uint64)
    start = np.cumsum(size) - size
    state = np.full(LANES, LOW, np.uint64)
    words, marks = [], []
    for step in range(steps - 1, -1, -1):
        if (step + 1) % CHECKPOINT_STEPS == 0 and step + 1 < steps:
            marks.append((state.copy(), sum(map(len, words))))
        f = size[place[step]]
        full = state >= (f << np.uint64(63 - SCALE))
        words.append(state[full].astype(np.uint32))
        state = np.where(full, state >> WORD, state)
        whole = state // f
        state = (whole << np.uint64(SCALE)) + (state - whole * f) + start[place[step]]
    n = sum(map(len, words))
    marked = b"".join(s.tobytes() + np.uint64(n - at).tobytes() for s, at in reversed(marks))
    return {"states": state.tobytes(), "checkpoints": marked,
            "words": np.concatenate(words[::-1]).tobytes()}


def decode_block(block: dict, checkpoint: int | None = None) -> np.ndarray:
    """A block's ids, or those from a checkpoint on (0 is the first); raises if the block is damaged."""
    symbols = np.frombuffer(block["symbols"], np.uint32)
    size = np.frombuffer(block["frequencies"], np.uint32).astype(np.uint64)
    start = np.cumsum(size) - size
    place_of = np.repeat(np.arange(len(size), dtype=np.uint32), size.astype(np.int64))
    words = np.frombuffer(block["words"], np.uint32).astype(np.uint64)
    state, at, begin = np.frombuffer(block["states"], np.uint64), 0, 0
    if checkpoint is not None:
        width = 8 * (LANES + 1)
        mark = np.frombuffer(block["checkpoints"][checkpoint * width:][:width], np.uint64)
        state, at, begin = mark[:-1], int(mark[-1]), (checkpoint + 1) * CHECKPOINT_STEPS
    steps = -(-block["n_ids"] // LANES)
    out = np.empty((steps - begin, LANES), np.uint32)
    low = np.uint64((1 << SCALE) - 1)
    for step in range(steps - begin):
        slot = state & low
        place = place_of[slot]
        out[step] = place
        state = size[place] * (state >> np.uint64(SCALE)) + slot - start[place]
        empty = np.flatnonzero(state < LOW)
        state[empty] = (state[empty] << WORD) | words[at:at + len(empty)]
        at += len(empty)
    ids = symbols[out.ravel()[:block["n_ids"] - begin * LANES]]
    if checkpoint is None and zlib.crc32(ids.astype("<u4").tobytes()) != block["crc32"]:
        raise ValueError(f"damaged block: part {block['part']}, id {block['first']}")
    return ids


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      key: str = "doc_id") -> None:
    """Writes the ids of all documents, in ascending order of ``key``, as a table of coded blocks.

    Documents are range-partitioned by key; each part becomes one file whose
    blocks share frequency tables and can be decoded on their own.  ``end_id``
    ends every document; null and empty texts have only that id.  Repeated keys
    stay side by side, ordered by text.  ``path`` must not exist.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first = None, 0
        keys, sizes, held, n_held = [], [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal first
            ids = np.concatenate(held)
            symbols, scaled = frequencies(ids)
            ends = np.cumsum(sizes)
            doc = begin = 0
            while doc < len(keys):
                last = min(int(np.searchsorted(ends, begin + BLOCK_IDS)), len(keys) - 1)
                block = ids[begin:ends[last]]
                coded = encode_block(block, symbols, scaled)
                row = {"part": part, "first": first, "doc_ids": keys[doc:last + 1],
                       "doc_tokens": sizes[doc:last + 1], "n_ids": len(block),
                       "crc32": zlib.crc32(block.astype("<u4").tobytes()),
                       "symbols": symbols.tobytes(), "frequencies": scaled.tobytes(), **coded}
                yield pa.RecordBatch.from_pylist([row], schema=BLOCK_SCHEMA)
                first += len(block)
                doc, begin = last + 1, int(ends[last])

        for batch in slices(batches):
            part = batch.column("part")[0].as_py() if part is None else part
            ids, ends = encoder(tokenizer).encode(batch.column("text").to_pylist(), end_id)
            keys += batch.column("key").to_pylist()
            sizes += np.diff(ends).tolist()
            held.append(ids)
            n_held += len(ids)
            if n_held >= TABLE_IDS:
                yield from flush()
                keys, sizes, held, n_held = [], [], [], 0
        if keys:
            yield from flush()

    (docs.select(F.col(key).cast("long").alias("key"), F.col("text").alias("text"))
     .repartitionByRange("key").sortWithinPartitions("key", "text")
     .withColumn("part", F.spark_partition_id().cast("long"))
     .mapInArrow(encode, BLOCK_DDL).write.parquet(path))


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id",
                     with_ids: bool = True) -> DataFrame:
    """One row per document, decoded from its block: ``key``, ``start``, ``n_tokens``, ``ids_crc32``, ``ids``.

    ``start`` counts the ids of all documents before it.  Without ``with_ids``,
    ``ids`` is null: the ids are decoded and checked, but not passed on.
    """
    blocks = spark.read.parquet(path)
    # One row a file; the files before a part are summed over that small table.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).withColumn(
        "before", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))).select("part", "before")
    schema = pa.schema([(key, pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                        ("ids_crc32", pa.int64()), ("ids", pa.binary())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1).to_pylist()[0]
                data = decode_block(block).astype("<u4").tobytes()
                ends = np.concatenate([[0], np.cumsum(block["doc_tokens"])]) * 4
                ids = [data[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(block["doc_ids"], pa.int64()),
                    pa.array(ends[:-1] // 4 + block["first"] + block["before"], pa.int64()),
                    pa.array(block["doc_tokens"], pa.int64()),
                    pa.array(map(zlib.crc32, ids), pa.int64()),
                    pa.array(ids, pa.binary()) if with_ids else pa.nulls(len(ids), pa.binary())],
                    schema=schema)

    return blocks.join(parts, "part").mapInArrow(
        decode, f"{key} long, start long, n_tokens long, ids_crc32 long, ids binary")
