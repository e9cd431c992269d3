"""Packs documents into training windows of several lengths with (almost) no padding."""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ddlkeeper.llm.common import slices
from ddlkeeper.llm.tokens import encoder

#: Window lengths; powers of two, so that a window is full or can be cut into full ones.
TIERS = (2048, 1024, 512, 256)
#: Tokens of one training step; every full step has exactly this many.
STEP_TOKENS = 32 * 2048
#: Tokens that a task packs together.
PACKED_TOGETHER = 4_000_000

#: A part of a document: its number, the first id and the number of ids.
Piece = tuple[int, int, int]


def pack(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> list[list[Piece]]:
    """Windows as lists of pieces; all ids of all documents lie in exactly one piece.

    A document fills whole windows of the longest tier; its rest goes to the
    shortest tier that holds it.  Each tier then packs its own rests, the longest
    first, and fills what a window lacks from the same and the shorter tiers:
    with the longest rest that fits, or, when none does, with a cut of the shortest.
    What is left at the end fills windows of smaller powers of two.
    """
    top = tiers[0]
    full, rests = [], []  # rests: (length, document, first id), ascending
    for doc, n in enumerate(lengths):
        full += [[(doc, at, top)] for at in range(0, n - top + 1, top)]
        if n % top:
            rests.append((n % top, doc, n - n % top))
    rests.sort()
    windows = []
    for tier, below in zip(tiers, (*tiers[1:], 0), strict=True):
        while rests and rests[-1][0] > below and _reaches(rests, tier):
            n, doc, at = rests.pop()
            window, gap = [(doc, at, n)], tier - n
            while gap:
                k = bisect_right(rests, gap, key=lambda r: r[0]) - 1
                n, doc, at = rests.pop(max(k, 0))
                used = min(n, gap)
                window.append((doc, at, used))
                gap -= used
                if used < n:
                    insort(rests, (n - used, doc, at + used))
            windows.append(window)
        if rests and rests[-1][0] > below:
            break
    return full + windows + _powers([(doc, at, n) for n, doc, at in rests], top)


def _reaches(rests: list[tuple[int, int, int]], enough: int) -> bool:
    """Whether the rests together have ``enough`` ids; counts no further than that."""
    total = 0
    for n, _, _ in reversed(rests):
        total += n
        if total >= enough:
            return True
    return False


def _powers(pieces: list[Piece], top: int) -> list[list[Piece]]:
    """Cuts a remainder into windows whose lengths are powers of two."""
    left, out = sum(n for _, _, n in pieces), []
    pieces = pieces[::-1]
    while left:
        size = min(top, 1 << (left.bit_length() - 1))
        left -= size
        window = []
        while size:
            doc, at, n = pieces.pop()
            used = min(n, size)
            window.append((doc, at, used))
            size -= used
            if used < n:
                pieces.append((doc, at + used, n - used))
        out.append(window)
    return out


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id",
                   tiers: tuple[int, ...] = TIERS) -> DataFrame:
    """One row per piece: where its ids lie in the document and in a training window.

    Columns: ``key``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id``, ``offset``, ``sequence_length``, ``step_id`` and ``ids``.
    ``end_id`` ends every document; a null or empty text has only that id.
    Each task packs its own documents, so nothing is shuffled.  ``step_id``
    groups windows into steps of equal token count, longer windows first.
    Repeated rows are packed as documents of their own.
    """
    schema = pa.schema([
        (key, pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
        ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
        ("offset", pa.int64()), ("sequence_length", pa.int64()), ("step_id", pa.int64()),
        ("ids", pa.list_(pa.int32()))])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        sequence, tokens, held, n_held = first, 0, [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal sequence, tokens
            keys = [k for ks, _, _ in held for k in ks]
            data = [ids[a:b] for _, ids, ends in held for a, b in zip(ends, ends[1:], strict=False)]
            rows = []
            for window in sorted(pack([len(x) for x in data], tiers),
                                 key=lambda w: -sum(p[2] for p in w)):
                size, offset = sum(p[2] for p in window), 0
                for doc, at, n in window:
                    part = data[doc][at:at + n]
                    rows.append((keys[doc], at, n, zlib.crc32(part.astype("<u4").tobytes()),
                                 len(data[doc]), sequence, offset, size,
                                 first + tokens // STEP_TOKENS, part.astype("int32")))
                    offset += n
                sequence, tokens = sequence + 1, tokens + size
                if len(rows) > 2000:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, f.type) for c, f in zip(zip(*rows), schema, strict=True)],
                        schema=schema)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), schema, strict=True)],
                    schema=schema)
            held.clear()

        for batch in slices(batches):
            ids, ends = encoder(tokenizer).encode(batch.column("text").to_pylist(), end_id)
            held.append((batch.column(key).to_pylist(), ids, ends.tolist()))
            n_held += len(ids)
            if n_held >= PACKED_TOGETHER:
                yield from flush()
                n_held = 0
        yield from flush()

    return docs.select(F.col(key).cast("long"), F.col("text").alias("text")).mapInArrow(
        pieces, f"{key} long, start long, length long, ids_crc32 long, doc_tokens long, "
        "sequence_id long, offset long, sequence_length long, step_id long, ids array<int>")
