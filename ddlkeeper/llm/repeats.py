"""Removes every passage that the corpus holds earlier, found by suffix sorting and interval expansion.

A passage is any string of ``MIN_BYTES`` bytes.  The corpus is too large for one
suffix array, so texts are first cut where equal passages are sure to be cut alike:
each passage belongs to its *anchor*, the string of ``ANCHOR_BYTES`` in it whose
hash is smallest.  Passages with different anchors differ, so each anchor's
segments can be indexed apart from all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ddlkeeper.llm import exchange
from ddlkeeper.llm.common import free_name, slices
from ddlkeeper.operators.sequence import dense_sequence
from ddlkeeper.session import materialize

MIN_BYTES, ANCHOR_BYTES = 100, 32
#: Bytes that one numpy pass works on.
CHUNK = 2_000_000
#: Bytes that are indexed together; the segments of one anchor always are.
INDEXED = 1_000_000

#: A run of passages with one anchor: where the first begins, and how many there are.
RUN = np.dtype([("key", "u8"), ("text", "u8"), ("doc", "i8"), ("start", "i8"), ("n", "i8")])
SPAN = np.dtype([("doc", "i8"), ("start", "i8"), ("end", "i8")])
SPANS, RUNS = 0, 1


def _anchor_runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of texts one after another: each run's first byte, number of passages and anchor hash."""
    n = len(data)
    hashes, factor, width = data.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15, 1
    while width < ANCHOR_BYTES:
        hashes[:n - width] = hashes[:n - width] * np.uint64(factor) + hashes[width:]
        factor, width = factor * factor % (1 << 64), 2 * width
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    # The first place of the smallest hash in a passage: low bits hold the place.
    low = np.uint64((1 << 24) - 1)
    least, width = (hashes & ~low) | np.arange(n, dtype=np.uint64), 1
    span = MIN_BYTES - ANCHOR_BYTES + 1
    while width < span:
        step = min(width, span - width)
        least[:n - step] = np.minimum(least[:n - step], least[step:])
        width += step
    whole = np.arange(n) + MIN_BYTES <= np.repeat(ends, np.diff(ends, prepend=0))
    first = whole.copy()
    first[1:] &= (least[1:] != least[:-1]) | ~whole[:-1]
    starts = np.flatnonzero(first)
    passed = np.concatenate([[0], np.cumsum(whole)])
    return (starts, passed[np.append(starts[1:], n)] - passed[starts],
            hashes[(least[starts] & low).astype(np.int64)])


def _chunks(docs: list[int], texts: list[bytes]) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Documents, places and bytes of about CHUNK at a time; longer texts are cut with an overlap."""
    held: tuple[list, list, list] = ([], [], [])
    size = 0
    for doc, text in zip(docs, texts, strict=True):
        for at in range(0, max(1, len(text) - MIN_BYTES + 1), CHUNK):
            part = text[at:at + CHUNK + MIN_BYTES - 1]
            if len(part) >= MIN_BYTES:
                for column, value in zip(held, (doc, at, part), strict=True):
                    column.append(value)
                size += len(part)
            if size >= CHUNK:
                yield held
                held, size = ([], [], []), 0
    if size:
        yield held


def _sorted_classes(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs in order of anchor, text and place, without repeats, and which are the first of their text."""
    runs = runs[np.lexsort((runs["start"], runs["doc"], runs["text"], runs["key"]))]
    if len(runs):
        runs = runs[np.concatenate([[True], runs[1:] != runs[:-1]])]
    first = np.ones(len(runs), bool)
    first[1:] = (runs["key"][1:] != runs["key"][:-1]) | (runs["text"][1:] != runs["text"][:-1])
    return runs, first


def _spans_of(runs: np.ndarray) -> np.ndarray:
    out = np.empty(len(runs), SPAN)
    out["doc"], out["start"] = runs["doc"], runs["start"]
    out["end"] = runs["start"] + runs["n"] + (MIN_BYTES - 1)
    return out


def _find_runs(buckets: int):
    """Sends every run to its anchor's bucket; of equal runs in a chunk only the first, the others are repeats."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
            for docs, places, parts in _chunks(batch.column("doc").to_pylist(), texts):
                data = b"".join(parts)
                ends = np.cumsum([len(p) for p in parts])
                starts, n, keys = _anchor_runs(np.frombuffer(data, np.uint8), ends)
                runs = np.empty(len(starts), RUN)
                part = np.searchsorted(ends, starts, side="right")
                shift = np.array(places) - np.concatenate([[0], ends[:-1]])
                runs["key"], runs["n"] = keys, n
                runs["doc"], runs["start"] = np.array(docs)[part], starts + shift[part]
                runs["text"] = [xxh3_64_intdigest(data[a:b]) for a, b in zip(
                    starts.tolist(), (starts + n + (MIN_BYTES - 1)).tolist(), strict=True)]
                runs, first = _sorted_classes(runs)
                yield exchange.send(runs[first], runs["key"][first], buckets, RUNS)
                if not first.all():
                    spans = _spans_of(runs[~first])
                    yield exchange.send(spans, spans["doc"], buckets, SPANS)
    return find


def _match_runs(buckets: int):
    """Of runs with equal text all but the first are repeats; anchors with several texts go on to the index.

    Repeats that were found before pass through.
    """
    def match(groups: Iterator[tuple[int, list[bytes]]]) -> Iterator[pa.RecordBatch]:
        for kind, data in groups:
            if kind == SPANS:
                spans = np.frombuffer(b"".join(data), SPAN)
                yield exchange.send(spans, spans["doc"], buckets, SPANS)
                continue
            runs, first = _sorted_classes(np.frombuffer(b"".join(data), RUN))
            if not first.all():
                spans = _spans_of(runs[~first])
                yield exchange.send(spans, spans["doc"], buckets, SPANS)
            runs = runs[first]
            same = np.zeros(len(runs) + 1, bool)
            same[1:-1] = runs["key"][1:] == runs["key"][:-1]
            runs = runs[same[1:] | same[:-1]]
            if len(runs):
                yield exchange.send(runs, runs["doc"], buckets, RUNS)
    return match


def suffix_order(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The suffix array of texts that each end with a mark (places ``ends``), all marks different."""
    n, marks = len(data), len(ends)
    left = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(n)  # bytes up to the mark
    key = np.zeros(n, np.int64)
    for i in range(7):
        key = (key << 9) | np.where(left > i, np.append(data[i:], np.zeros(i, data.dtype)).astype(
            np.int64) + 1, 0)
    width = 7
    key[ends] = np.arange(marks) - marks
    while True:
        order = np.argsort(key)
        new = np.diff(key[order], prepend=key[order[0]] - 1) != 0
        if new.all():
            return order
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new) - 1
        # Past its mark a suffix goes on with the mark's own rank, which settles all ties.
        key = rank * n + rank[np.arange(n) + np.minimum(width, left)]
        width *= 2


def common_prefix_groups(data: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array, and for each place in it whether a new group of ``least`` common bytes begins.

    Breadth-first backward extension on the Burrows-Wheeler transform: level by
    level, intervals of suffixes with ``length`` common bytes are extended by the
    byte before them.  An extension is cut exactly where an interval border lies
    between two neighbours with that byte, so all borders of common length
    ``length + 1`` follow from those of ``length``.  The expansion stops at
    ``least``; suffixes not yet parted have that many bytes in common.
    """
    order = suffix_order(data, ends)
    n = len(order)
    is_start = np.zeros(n, bool)
    is_start[0] = True
    is_start[ends[:-1] + 1] = True
    rows = np.flatnonzero(~is_start[order])
    before = data[order[rows] - 1]
    by_byte = np.argsort(before, kind="stable")
    rows, before = rows[by_byte].astype(np.int32), before[by_byte]
    # Extending keeps the order: suffixes that begin with a byte stand as the rows before which it stands.
    extended = (len(ends) + np.arange(len(rows))).astype(np.int32)
    border = np.zeros(n, bool)
    border[:len(ends)] = True
    fresh = np.flatnonzero(np.diff(before, prepend=-1, append=-1)[:-1] != 0) if len(rows) else rows
    border[extended[fresh]] = True
    open_ = np.ones(len(rows), bool)
    open_[fresh] = False
    above = np.concatenate([[0], rows[:-1]]).astype(np.int32)
    rows, above, extended = rows[open_], above[open_], extended[open_]
    for _ in range(least - 1):
        passed = np.cumsum(border, dtype=np.int32)
        cut = passed[rows] != passed[above]
        border[extended[cut]] = True
        stay = ~cut
        rows, above, extended = rows[stay], above[stay], extended[stay]
    return order, border


def _repeated(runs: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """Spans of the segments' passages that occur earlier in another place."""
    marked = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    order, border = common_prefix_groups(marked, ends, MIN_BYTES)
    starts = np.concatenate([[0], ends[:-1] + 1])
    run = np.repeat(np.arange(len(runs)), np.diff(ends, prepend=-1))
    place = np.arange(len(marked)) - starts[run]
    earlier = np.empty(len(marked), np.int64)  # ranks of all places in the corpus' order
    at = runs["start"][run] + place
    by_place = np.lexsort((at, runs["doc"][run]))
    new = np.ones(len(marked), bool)
    new[1:] = (np.diff(at[by_place]) != 0) | (np.diff(runs["doc"][run][by_place]) != 0)
    earlier[by_place] = np.cumsum(new)
    heads = np.flatnonzero(border)
    least = np.repeat(np.minimum.reduceat(earlier[order], heads), np.diff(heads, append=len(order)))
    repeat = np.zeros(len(marked) + 1, np.int8)
    repeat[order] = earlier[order] > least
    edge = np.flatnonzero(np.diff(repeat, prepend=0))
    first, last = edge[::2], edge[1::2]
    out = np.empty(len(first), SPAN)
    out["doc"], out["start"] = runs["doc"][run[first]], at[first]
    out["end"] = at[first] + (last - first) + (MIN_BYTES - 1)
    return out


def _pack_segments(buckets: int):
    """Cuts the runs of each document out of its text and sends them to their anchors' buckets."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            held, segments = [], []
            for text, data in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist(),
                                  strict=True):
                body = text.encode()
                runs = np.frombuffer(data, RUN)
                held.append(runs)
                segments += [body[a:b] for a, b in zip(
                    runs["start"].tolist(), (runs["start"] + runs["n"] + MIN_BYTES - 1).tolist(),
                    strict=True)]
            runs = np.concatenate(held)
            to = exchange.bucket_of(runs["key"], buckets)
            order = np.argsort(to, kind="stable")
            bounds = np.flatnonzero(np.diff(to[order], prepend=-1, append=-1))
            rows = []
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                own = order[a:b]
                rows.append(np.int64(b - a).tobytes() + runs[own].tobytes()
                            + b"".join(segments[i] for i in own.tolist()))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(rows), RUNS, np.int32)), pa.array(to[order[bounds[:-1]]]),
                pa.array(rows, pa.binary())], schema=exchange.SCHEMA)
    return cut


def _index_segments(buckets: int):
    """Indexes a bucket's segments, whole anchors at a time, and sends the repeats to their documents."""
    def index(groups: Iterator[tuple[int, list[bytes]]]) -> Iterator[pa.RecordBatch]:
        for _, data in groups:
            held, texts = [], []
            for row in data:
                n = int(np.frombuffer(row[:8], np.int64)[0])
                runs = np.frombuffer(row[8:8 + n * RUN.itemsize], RUN)
                held.append(runs)
                at = 8 + n * RUN.itemsize
                for size in (runs["n"] + MIN_BYTES - 1).tolist():
                    texts.append(row[at:at + size])
                    at += size
            runs = np.concatenate(held)
            order = np.argsort(runs["key"], kind="stable")
            runs, sizes = runs[order], np.array([len(texts[i]) for i in order.tolist()])
            heads = np.flatnonzero(np.diff(runs["key"], prepend=runs["key"][0] - np.uint64(1)))
            before = np.concatenate([[0], np.cumsum(sizes)])
            start = 0
            for head, end in zip(heads.tolist(), [*heads[1:].tolist(), len(runs)], strict=True):
                if before[end] - before[start] >= INDEXED or end == len(runs):
                    spans = _repeated(runs[start:end], [texts[i] for i in order[start:end].tolist()])
                    if len(spans):
                        yield exchange.send(spans, spans["doc"], buckets, SPANS)
                    start = end
    return index


def _by_document(column: str, kind: np.dtype):
    """One row per document with all records sent for it."""
    def gather(groups: Iterator[tuple[int, list[bytes]]]) -> Iterator[pa.RecordBatch]:
        for _, data in groups:
            records = np.frombuffer(b"".join(data), kind)
            records = records[np.lexsort((records["start"], records["doc"]))]
            edge = np.flatnonzero(np.diff(records["doc"], prepend=records["doc"][0] - 1))
            yield pa.RecordBatch.from_arrays([
                pa.array(records["doc"][edge]),
                pa.array([records[a:b].tobytes() for a, b in zip(
                    edge.tolist(), [*edge[1:].tolist(), len(records)], strict=True)], pa.binary())],
                names=["doc", column])
    return gather


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc`` and ``spans`` (packed) of every document with repeated passages; reads ``doc`` and ``text``."""
    buckets = exchange.buckets_for(docs)
    found = docs.mapInArrow(_find_runs(buckets), exchange.DDL)
    of = lambda df, kind: df.filter(F.col("kind") == kind)
    matched = materialize(exchange.receive(found, _match_runs(buckets), exchange.DDL, by="kind"),
                          "matched_runs")
    runs = exchange.receive(of(matched, RUNS), _by_document("runs", RUN), "doc long, runs binary")
    indexed = exchange.receive(
        docs.join(runs, "doc").select("text", "runs").mapInArrow(_pack_segments(buckets), exchange.DDL),
        _index_segments(buckets), exchange.DDL)
    spans = of(matched, SPANS).union(indexed)
    return exchange.receive(spans, _by_document("spans", SPAN), "doc long, spans binary")


def _merge(data: bytes | None) -> np.ndarray:
    """Maximal removed runs (start, end) from a document's spans, which come in order of start."""
    spans = np.frombuffer(data or b"", SPAN)
    if not len(spans):
        return np.zeros((0, 2), np.int64)
    reach = np.maximum.accumulate(spans["end"])
    heads = np.flatnonzero(np.concatenate([[True], spans["start"][1:] > reach[:-1]]))
    return np.stack([spans["start"][heads], reach[np.append(heads[1:], len(spans)) - 1]], axis=1)


def _kept(text: bytes, spans: np.ndarray) -> bytes:
    cuts = [0, *spans.ravel().tolist(), len(text)]
    return b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True))


def _numbered(docs: DataFrame, key: str, number: str) -> DataFrame:
    """``docs`` with ``number``, by which documents are told apart and come before one another.

    It is the key itself, unless rows share one; then they are numbered by key and text.
    """
    own = F.coalesce(F.col(key).cast("long"), F.lit(-1 << 63))
    keyed = docs.withColumn(number, own)
    if keyed.groupBy(number).count().filter("count > 1").isEmpty():
        return keyed
    rows = docs.select(F.struct("*").alias("row"), own.alias("key"), F.md5("text").alias("digest"))
    dealt = materialize(dense_sequence(rows, F.col("key"), ["digest"], number), "numbered_documents")
    return dealt.select("row.*", number)


def remove_repeats(docs: DataFrame, key: str = "doc_id", into: str = "removal") -> DataFrame:
    """``docs`` without the passages that stand earlier in the corpus, and with the column ``into``.

    Earlier means a smaller ``key``, or an earlier start in the same text.  Each
    byte covered by a repeated passage goes; what is repeated is judged on the
    texts as given.  ``into`` holds ``n_bytes``, ``n_removed``, ``n_spans`` and
    ``kept_sha256``, the digest of the bytes left.  In ``text``, characters that
    were cut apart are dropped.  Null texts count as empty and stay null.  Rows
    that share a key are documents of their own, in an order by their texts' digests; a null
    key counts as the smallest.  A column that is called ``into`` is replaced.
    """
    docs = docs.drop(into)
    place, number, found = docs.columns.index("text"), free_name(docs, "removal_key"), free_name(docs, "removal_spans")
    keyed = _numbered(docs, key, number)
    spans = repeated_spans(keyed.select(F.col(number).alias("doc"), "text"))
    joined = keyed.join(spans.withColumnsRenamed({"doc": number, "spans": found}),
                        number, "left").select(*docs.columns, found)
    kind = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                      ("kept_sha256", pa.string())])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, facts = [], []
            for text, data in zip(batch.column(place).to_pylist(), batch.column(-1).to_pylist(),
                                  strict=True):
                body, merged = (text or "").encode(), _merge(data)
                left = _kept(body, merged)
                texts.append(left.decode(errors="ignore") if len(merged) else text)
                facts.append({"n_bytes": len(body), "n_removed": len(body) - len(left),
                              "n_spans": len(merged), "kept_sha256": hashlib.sha256(left).hexdigest()})
            columns = [*batch.columns[:-1], pa.array(facts, kind)]
            columns[place] = pa.array(texts, batch.schema.field(place).type)
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], into])

    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return joined.mapInArrow(remove, f"{ddl}, `{into}` struct<n_bytes: bigint, n_removed: bigint, "
                                     "n_spans: bigint, kept_sha256: string>")
