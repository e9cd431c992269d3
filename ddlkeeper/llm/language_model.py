"""An interpolated modified Kneser-Ney trigram model: counted in Spark, stored as sorted word numbers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ddlkeeper.llm import exchange
from ddlkeeper.llm.common import SLICE_CHARS, SPACES, slices
from ddlkeeper.session import materialize, new_run_dir

#: Distinct long words whose hashes a task remembers, and the bytes from which a word is long.
WORDS, LONG = 500_000, 64
#: Words that make up this share of the corpus are frequent: what they stand in is spread over all buckets.
HOT_SHARE = 1 / 500

BEGIN, END = np.uint64(1), np.uint64(2)  # stand before and after each text; no word hashes to them
UNKNOWN = np.uint32(0xFFFFFFFF)  # the number of words never seen
COUNTED = np.dtype([("word", "u8"), ("count", "u4")])
PAIR = np.dtype([("left", "u4"), ("right", "u4"), ("count", "u4")])
TRIPLE = np.dtype([("left", "u4"), ("first", "u4"), ("right", "u4"), ("count", "u4")])
#: What follows a word or two: the sum of the counts, and how many different words with a count of one,
#: two, and more.
FOLLOW = ("follow", "once", "twice", "more")
FACTS = np.dtype([(name, "f8") for name in FOLLOW])
#: What buckets add up for the whole model: how many triples, pairs and words were counted 1, 2, 3 and 4
#: times and at all, and what follows frequent words and two of them in a row.
TRIPLES, PAIRS, AFTER, CONTEXTS, FREQUENT = range(5)
TOTALS = ("kind", "key", "n1", "n2", "n3", "n4", "n5")

_GAPS = np.isin(np.arange(256), list(SPACES.encode()))
_LOW_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


class Model(NamedTuple):
    """Where a model's arrays lie, and the few numbers that all scores need."""

    path: str
    buckets: int
    #: Numbers of the frequent words, in order, and what follows each.
    hot: np.ndarray
    hot_facts: np.ndarray
    #: Two frequent words in a row as one key, in order, and what follows them.
    contexts: np.ndarray
    context_facts: np.ndarray
    tokens: int
    words: int
    pairs: int
    #: Discounts of triples, and of pairs' and words' numbers of different words before them, for 1, 2
    #: and more.
    triple_discounts: tuple[float, float, float]
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    #: The share of probability that the words' discounts leave to words never seen.
    unseen: float


class _Hashes(dict):
    """Hashes of long words."""

    def __missing__(self, word: bytes) -> int:
        found = xxh3_64_intdigest(word)
        if len(self) < WORDS:
            self[word] = found
        return found


def _tokens(texts: list[str | None], hashes: _Hashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words between BEGIN and END, and where texts start."""
    # Bytes that UTF-8 never holds mark where texts begin and end.
    data = b"".join(b" \xfe " + (text or "").encode().lower() + b" \xff " for text in texts) + b" " * 8
    chars = np.frombuffer(data, np.uint8)
    gaps = _GAPS[chars]
    edges = np.flatnonzero(gaps[1:] != gaps[:-1]) + 1
    begins, sizes = edges[::2], edges[1::2] - edges[::2]
    eights = np.lib.stride_tricks.sliding_window_view(chars, 8)
    part = lambda at, done: eights[begins[at] + done].view(np.uint64)[:, 0] & _LOW_BYTES[
        np.minimum(sizes[at] - done, 8)]
    found = _mixed(sizes.astype(np.uint64), part(slice(None), 0))
    for done in range(8, LONG, 8):
        at = np.flatnonzero(sizes > done)
        found[at] = _mixed(found[at], part(at, done))
    for i in np.flatnonzero(sizes > LONG).tolist():
        found[i] = hashes[data[begins[i]:begins[i] + sizes[i]]]
    found |= np.uint64(4)
    marks = chars[begins]
    found[marks == 0xFE], found[marks == 0xFF] = BEGIN, END
    return found, np.append(np.flatnonzero(marks == 0xFE), len(found))


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    out = left * np.uint64(0xC2B2AE3D27D4EB4F) + right
    out ^= out >> np.uint64(29)
    out *= np.uint64(0x165667B19E3779F9)
    return out ^ (out >> np.uint64(32))


def _joined(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.uint64) << np.uint64(32) | low


def _among(words: np.ndarray, hot: np.ndarray) -> np.ndarray:
    """Whether words are frequent."""
    flags = np.zeros(int(hot[-1]) + 2 if len(hot) else 1, bool)
    flags[hot] = True
    return flags[np.minimum(words, len(flags) - 1)]


def _before(found: np.ndarray, words: np.ndarray) -> np.ndarray:
    """For each word but the first, the word two places before it; BEGIN's number where the text has none."""
    return np.where(found[:-1] == BEGIN, words[0], np.concatenate([words[:1], words[:-2]]))


def _keeper(first: np.ndarray, left: np.ndarray, right: np.ndarray, hot: np.ndarray) -> np.ndarray:
    """The word whose bucket keeps a triple: the middle one; if that is frequent, the first; or else the last."""
    return np.where(~_among(left, hot), left, np.where(~_among(first, hot), first, right))


def _heads(keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])


def _added(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of each one's counts."""
    order = np.argsort(keys)
    keys = keys[order]
    heads = _heads(keys)
    return keys[heads], _sums(counts[order], heads)


def _sums(counts: np.ndarray, heads: np.ndarray) -> np.ndarray:
    return np.add.reduceat(counts, heads, dtype=np.int64) if len(heads) else np.zeros(0, np.int64)


def _counted(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    out = np.empty(len(keys), COUNTED)
    out["word"], out["count"] = keys, counts
    return out


def _pairs(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    out = np.empty(len(keys), PAIR)
    out["left"], out["right"], out["count"] = keys >> np.uint64(32), keys, counts
    return out


def _added_triples(triples: np.ndarray) -> np.ndarray:
    """Each different triple once, ordered by its middle, first and last word."""
    keys = _joined(triples["left"], triples["first"])
    order = np.argsort(keys)
    keys = keys[order]
    heads = _heads(keys)
    numbers = np.repeat(np.arange(len(heads)), np.diff(heads, append=len(keys)))
    found, counts = _added(_joined(numbers, triples["right"][order]), triples["count"][order])
    keys = keys[heads][found >> np.uint64(32)]
    out = np.empty(len(found), TRIPLE)
    out["left"], out["first"], out["right"], out["count"] = keys >> np.uint64(32), keys, found, counts
    return out


def _pack(grams: np.ndarray) -> bytes:
    """Pairs or triples, ordered by their first column, in few bytes: frequent words have small numbers."""
    columns = grams.view(np.uint32).reshape(len(grams), -1).T.copy()
    columns[0] = np.diff(columns[0], prepend=np.uint32(0))
    planes = columns.view(np.uint8).reshape(len(columns), -1, 4).transpose(0, 2, 1)
    return np.int64(len(grams)).tobytes() + pa.Codec("zstd", 1).compress(planes.tobytes(), asbytes=True)


def _unpack(rows: list[bytes], kind: np.dtype) -> np.ndarray:
    held = []
    for row in rows:
        n = int(np.frombuffer(row, np.int64, 1)[0])
        planes = np.frombuffer(pa.Codec("zstd").decompress(row[8:], kind.itemsize * n), np.uint8)
        columns = planes.reshape(-1, 4, n).transpose(0, 2, 1).copy().view(np.uint32)[:, :, 0]
        columns[0] = np.cumsum(columns[0], dtype=np.uint32)
        held.append(columns.T.copy().view(kind)[:, 0])
    return np.concatenate(held)


def _count_words(buckets: int):
    """Counts words and sends them to their buckets."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held, size = _Hashes(), [], 0

        def packed() -> pa.RecordBatch:
            records = np.concatenate(held)
            records = _counted(*_added(records["word"], records["count"]))
            return exchange.send(records, records["word"], buckets)

        for batch in slices(batches):
            found, _ = _tokens(batch.column("text").to_pylist(), hashes)
            found.sort()
            heads = _heads(found)
            held.append(_counted(found[heads], np.diff(heads, append=len(found))))
            size += len(heads)
            if size > 3_000_000:
                yield packed()
                held, size = [], 0
        if held:
            yield packed()
    return count


def _merge_words(path: str, buckets: int):
    """Numbers each bucket's words by frequency, so that over all buckets frequent words have small numbers."""
    def merge(groups: Iterator[tuple[int, list[bytes]]]) -> Iterator[pa.RecordBatch]:
        for bucket, data in groups:
            records = np.frombuffer(b"".join(data), COUNTED)
            words, counts = _added(records["word"], records["count"])
            order = np.argsort(-counts, kind="stable")
            ranks = np.empty(len(words), np.uint32)
            ranks[order] = np.arange(len(words))
            _store(path, f"words-{bucket}", {"words": words, "ranks": ranks} | _small("count", counts[order]))
            real = words != BEGIN
            top = np.arange(min(len(words), int(1 / HOT_SHARE) + 1))
            yield pa.RecordBatch.from_arrays([
                pa.array([int(counts[real].sum())]), pa.array([int(real.sum())]),
                pa.array([(top * buckets + bucket).tolist()]), pa.array([counts[order[top]].tolist()])],
                names=["tokens", "words", "top", "counts"])
    return merge


def _numbers(words: np.ndarray, path: str, buckets: int) -> np.ndarray:
    """The numbers of words given by their hashes, which differ and come in order."""
    out = np.full(len(words), UNKNOWN)
    for bucket, at in _by_bucket(exchange.bucket_of(words, buckets)):
        if stored := _mapped(path, f"words-{bucket}"):
            wanted = words[at]
            place = np.minimum(np.searchsorted(stored["words"], wanted), len(stored["words"]) - 1)
            has = stored["words"][place] == wanted
            out[at[has]] = stored["ranks"][place[has]] * np.uint32(buckets) + np.uint32(bucket)
    return out


def _count_triples(path: str, buckets: int, hot: np.ndarray):
    """Counts triples and sends them to their buckets."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held, size = _Hashes(), [], 0

        def packed() -> pa.RecordBatch:
            triples = _added_triples(np.concatenate(held))
            keeper = _keeper(triples["first"], triples["left"], triples["right"], hot)
            return exchange.deal(triples, (keeper % np.uint32(buckets)).astype(np.int32), pack=_pack)

        for batch in slices(batches):
            found, _ = _tokens(batch.column("text").to_pylist(), hashes)
            distinct, place = np.unique(found, return_inverse=True)
            words = _numbers(distinct, path, buckets)[place]
            triples = np.empty(len(found) - 1, TRIPLE)
            triples["first"], triples["count"] = _before(found, words), 1
            triples["left"], triples["right"] = words[:-1], words[1:]
            held.append(triples[found[:-1] != END])
            size += len(triples)
            if size > 3_000_000:
                yield packed()
                held, size = [], 0
        if held:
            yield packed()
    return count


def _store(path: str, name: str, arrays: dict[str, np.ndarray]) -> None:
    """Writes arrays as one Arrow file, under a name of its own first, so that a file is whole or absent."""
    files, root = fs.FileSystem.from_uri(path)
    files.create_dir(root)
    own = f"{root}/.{name}-{uuid.uuid4().hex}"
    batch = pa.RecordBatch.from_arrays([pa.LargeListArray.from_arrays([0, len(x)], pa.array(x))
                                        for x in arrays.values()], names=list(arrays))
    with files.open_output_stream(own) as out, pa.ipc.new_file(out, batch.schema) as writer:
        writer.write_batch(batch)
    files.move(own, f"{root}/{name}.arrow")


@lru_cache(1 << 15)
def _mapped(path: str, name: str) -> dict[str, np.ndarray] | None:
    """Stored arrays mapped into memory; from a remote store they are copied to this worker's disk first."""
    files, root = fs.FileSystem.from_uri(path)
    file = f"{root}/{name}.arrow"
    if files.get_file_info(file).type == fs.FileType.NotFound:
        return None
    if not isinstance(files, fs.LocalFileSystem):
        with files.open_input_stream(file) as source, tempfile.NamedTemporaryFile(
                delete=False) as copy:
            while data := source.read(1 << 24):
                copy.write(data)
        file = copy.name
    batch = pa.ipc.open_file(pa.memory_map(file)).get_batch(0)
    return {x: batch.column(x).values.to_numpy() for x in batch.schema.names}


def _uri(path: str) -> str:
    return path if ":/" in path else f"file://{path}"


def _small(name: str, counts: np.ndarray) -> dict[str, np.ndarray]:
    """Counts in a byte each; those that need more are kept whole beside them."""
    large = np.flatnonzero(counts > 254)
    return {name: np.minimum(counts, 255).astype(np.uint8), f"{name}_at": large,
            f"{name}_whole": counts[large].astype(np.int64)}


def _read(stored: dict[str, np.ndarray], name: str, at: np.ndarray) -> np.ndarray:
    out = stored[name][at].astype(np.float64)
    large = np.flatnonzero(out == 255)
    out[large] = stored[f"{name}_whole"][np.searchsorted(stored[f"{name}_at"], at[large])]
    return out


def _rows(name: str, rows: np.ndarray, values: np.ndarray) -> dict[str, np.ndarray]:
    """Values by row, in order within each, and where the rows start."""
    n = int(rows[-1]) + 1 if len(rows) else 1
    return {name: values, f"{name}_starts": np.searchsorted(rows, np.arange(n + 1)).astype(np.uint32)}


def _find(stored: dict[str, np.ndarray], name: str, rows: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where the rows hold the wanted values; -1 where they don't."""
    starts = stored[f"{name}_starts"]
    known = rows < len(starts) - 1
    rows = np.where(known, rows, 0)
    return _search(stored[name], starts[rows], np.where(known, starts[rows + 1], 0), wanted)


def _search(values: np.ndarray, low: np.ndarray, end: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Binary search of each wanted value between two places of its own."""
    out = np.full(len(wanted), -1)
    at = np.flatnonzero(low < end)
    low, high, wanted = low[at].astype(np.int64), end[at].astype(np.int64), wanted[at]
    while len(at):
        middle = (low + high) >> 1
        here = values[middle]
        hit = here == wanted
        out[at[hit]] = middle[hit]
        less = here < wanted
        low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
        on = np.flatnonzero((low < high) & ~hit)
        at, low, high, wanted = at[on], low[on], high[on], wanted[on]
    return out


def _by_bucket(to: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket named, and where."""
    order = np.argsort(to, kind="stable")
    heads = _heads(to[order])
    for a, b in zip(heads.tolist(), np.append(heads, len(order))[1:].tolist(), strict=True):
        yield int(to[order[a]]), order[a:b]


def _followers(counts: np.ndarray, heads: np.ndarray) -> dict[str, np.ndarray]:
    """What follows each word or two, whose counts start at ``heads``."""
    return dict(zip(FOLLOW, (_sums(x, heads) for x in (counts, counts == 1, counts == 2, counts > 2)),
                    strict=True))


def _sizes(kind: int, counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4, and how many there are."""
    sizes = np.bincount(np.minimum(counts, 5), minlength=6)[1:5]
    return np.array([[kind, 0, *sizes, len(counts)]], np.int64)


def _totals(kind: int, keys: np.ndarray, facts: dict[str, np.ndarray]) -> np.ndarray:
    return np.stack([np.full(len(keys), kind), keys.astype(np.int64), *facts.values(),
                     np.zeros(len(keys), np.int64)], axis=1)


def _merge_triples(path: str, buckets: int, hot: np.ndarray):
    """Stores each bucket's triples and pairs and sends on what they say about their last words.

    A pair counts once for each different word before it, and at a text's begin,
    where no word can stand before it, as often as it occurs.
    """
    def merge(groups: Iterator[tuple[int, list[bytes]]]) -> Iterator[pa.RecordBatch]:
        begin = _numbers(np.array([BEGIN]), path, buckets)[0]
        for bucket, data in groups:
            triples = _added_triples(_unpack(data, TRIPLE))
            begins = triples["left"] == begin
            keys, counts = _added(_joined(triples["left"], triples["right"]),
                                  np.where(begins, triples["count"], 1))
            pairs = _pairs(keys, counts)
            often = _among(pairs["left"], hot)
            yield exchange.deal(pairs[often], (pairs["right"][often] % buckets).astype(np.int32), pack=_pack)
            pairs = pairs[~often]
            after = _pairs(*_added(_joined(np.full(len(pairs), UNKNOWN), pairs["right"]),
                                   np.ones(len(pairs), np.int64)))
            yield exchange.deal(after, (after["right"] % buckets).astype(np.int32), pack=_pack)
            heads = _heads(pairs["left"])
            facts = {name: np.zeros(int(pairs["left"][-1]) // buckets + 1 if len(pairs) else 0, np.int64)
                     for name in FOLLOW}
            for name, sums in _followers(pairs["count"], heads).items():
                facts[name][pairs["left"][heads] // buckets] = sums
            stored = _rows("pairs", pairs["left"] // buckets, pairs["right"]) | _small(
                "pair_counts", pairs["count"])
            for name in FOLLOW:
                stored |= _small(f"word_{name}", facts[name])

            triples = triples[~begins]
            totals = [_sizes(TRIPLES, triples["count"]), _sizes(PAIRS, pairs["count"])]
            middle = ~_among(triples["left"], hot)
            last = ~middle & _among(triples["first"], hot)
            shared = triples[last]
            keys = _joined(shared["first"], shared["left"])
            order = np.argsort(keys, kind="stable")
            heads = _heads(keys[order])
            totals.append(_totals(CONTEXTS, keys[order][heads], _followers(shared["count"][order], heads)))
            order = np.lexsort((keys, shared["right"]))
            stored |= _rows("shared", shared["right"][order] // buckets, keys[order]) | _small(
                "shared_counts", shared["count"][order])

            # A word's row of words before it, then its row of frequent words after it.
            triples, middle = triples[~last], middle[~last]
            rows = np.where(middle, triples["left"], triples["first"]) // buckets * 2 + ~middle
            keys = _joined(rows, np.where(middle, triples["first"], triples["left"]))
            order = np.argsort(keys, kind="stable")
            keys, triples = keys[order], triples[order]
            heads = _heads(keys)
            stored |= _rows("contexts", keys[heads] >> np.uint64(32), keys[heads].astype(np.uint32))
            stored |= {"thirds": triples["right"].copy(),
                       "thirds_starts": np.append(heads, len(keys)).astype(np.uint32)}
            stored |= _small("third_counts", triples["count"])
            for name, sums in _followers(triples["count"], heads).items():
                stored |= _small(name, sums)
            _store(path, f"triples-{bucket}", stored)
            yield pa.RecordBatch.from_arrays([
                pa.array([1], pa.int32()), pa.array([bucket], pa.int32()),
                pa.array([np.concatenate(totals).tobytes()], pa.binary())], schema=exchange.SCHEMA)
    return merge


def _merge_pairs(path: str, buckets: int):
    """Stores the pairs that frequent words begin, and after how many different words each word stands."""
    def merge(groups: Iterator[tuple[int, list[bytes]]]) -> Iterator[pa.RecordBatch]:
        for kind, data in groups:
            if kind == 1:
                totals = np.frombuffer(b"".join(data), np.int64).reshape(-1, len(TOTALS))
            else:
                pairs = _unpack(data, PAIR)
                bucket = int(pairs["right"][0]) % buckets
                keys, counts = _added(_joined(pairs["right"], pairs["left"]), pairs["count"])
                right, left = (keys >> np.uint64(32)).astype(np.uint32), keys.astype(np.uint32)
                heads, often = _heads(right), left != UNKNOWN
                after = np.zeros(int(right[-1]) // buckets + 1, np.int64)
                after[right[heads] // buckets] = _sums(np.where(often, 1, counts), heads)
                right, left, counts = right[often], left[often], counts[often]
                _store(path, f"after-{bucket}", _rows("pairs", right // buckets, left) | _small(
                    "pair_counts", counts) | _small("after", after))
                order = np.argsort(left, kind="stable")
                heads = _heads(left[order])
                totals = np.concatenate([
                    _sizes(PAIRS, counts), _sizes(AFTER, after[after > 0]),
                    _totals(FREQUENT, left[order][heads], _followers(counts[order], heads))])
            yield pa.RecordBatch.from_arrays(list(map(pa.array, totals.T.copy())), names=list(TOTALS))
    return merge


def _discounts(n: list[int]) -> tuple[float, float, float]:
    """Chen and Goodman's discounts from how many things were counted 1, 2, 3 and 4 times."""
    n1, n2, n3, n4 = (max(1, x) for x in n)
    y = n1 / (n1 + 2 * n2)
    found = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return tuple(min(max(d, 0.1), i + 0.9) for i, d in enumerate(found))


def train(docs: DataFrame) -> Model:
    """Learns from every text of ``docs``.

    Words are runs of non-spaces, A-Z in lower case; an end mark follows each
    text.  The arrays grow with the corpus and stay in the shared work folder;
    the driver sees only sums, the few most frequent words, and what follows two of them in a row.
    """
    spark, buckets = docs.sparkSession, exchange.buckets_for(docs)
    path = _uri(new_run_dir(spark, "language_model"))
    texts = docs.select(F.col("text").alias("text"))

    counted = materialize(exchange.receive(
        texts.mapInArrow(_count_words(buckets), exchange.DDL), _merge_words(path, buckets),
        "tokens long, words long, top array<long>, counts array<long>"), "word_counts")
    tokens, words = (x or 0 for x in counted.agg(F.sum("tokens"), F.sum("words")).first())
    hot = counted.select(F.explode(F.arrays_zip("top", "counts")).alias("x")).filter(
        F.col("x.counts") > tokens * HOT_SHARE).select("x.top").collect()
    hot = np.array(sorted(r[0] for r in hot), np.uint32)

    triples = exchange.receive(texts.mapInArrow(_count_triples(path, buckets, hot), exchange.DDL),
                               _merge_triples(path, buckets, hot), exchange.DDL)
    totals = exchange.receive(triples, _merge_pairs(path, buckets),
                              ", ".join(f"{name} long" for name in TOTALS), by="kind")
    found = {kind: {} for kind in range(5)}
    for kind, key, *n in totals.groupBy("kind", "key").agg(*map(F.sum, TOTALS[2:])).collect():
        found[kind][key] = n
    sizes = lambda kind: found[kind].get(0, [0] * 5)

    def facts(kind: int, keys: list[int]) -> np.ndarray:
        return np.array([tuple(found[kind].get(key, [0] * 5)[:4]) for key in keys], FACTS)

    contexts = sorted(found[CONTEXTS])
    pairs, n = sizes(PAIRS)[4], sizes(AFTER)
    word_discounts = _discounts(n[:4])
    many = max(0, words - n[0] - n[1])
    left = sum(d * c for d, c in zip(word_discounts, (n[0], n[1], many), strict=True))
    return Model(path, buckets, hot, facts(FREQUENT, hot.tolist()), np.array(contexts, np.uint64),
                 facts(CONTEXTS, contexts), tokens, words, pairs, _discounts(sizes(TRIPLES)[:4]),
                 _discounts(sizes(PAIRS)[:4]), word_discounts, left / pairs if pairs else 1.0)


def _known(keys: np.ndarray, facts: np.ndarray, wanted: np.ndarray, out: np.ndarray) -> None:
    """Sets ``out`` where the ordered keys hold what is wanted."""
    if len(keys):
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        has = keys[at] == wanted
        out[has] = facts[at[has]]


def _word_facts(model: Model, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often words occur, after how many different words, and what follows them."""
    count, after, facts = np.zeros(len(words)), np.zeros(len(words)), np.zeros(len(words), FACTS)
    for bucket, at in _by_bucket(words % np.uint32(model.buckets)):
        at = at[words[at] != UNKNOWN]
        rows = words[at] // np.uint32(model.buckets)
        for name, field, out in (("words", "count", count), ("after", "after", after),
                                 *(("triples", f"word_{x}", facts[x]) for x in FOLLOW)):
            if stored := _mapped(model.path, f"{name}-{bucket}"):
                has = rows < len(stored[field])
                out[at[has]] = _read(stored, field, rows[has])
    often = np.flatnonzero(_among(words, model.hot))
    facts[often] = model.hot_facts[np.searchsorted(model.hot, words[often])]
    return count, after, facts


def _gram_facts(model: Model, first: np.ndarray, left: np.ndarray,
                right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts of pairs and triples, and what follows the triples' first two words."""
    pairs, triples, facts = np.zeros(len(left)), np.zeros(len(left)), np.zeros(len(left), FACTS)
    buckets = np.uint32(model.buckets)
    often = _among(left, model.hot)
    both = often & _among(first, model.hot)
    contexts = facts[both]
    _known(model.contexts, model.context_facts, _joined(first[both], left[both]), contexts)
    facts[both] = contexts

    for name, keeper, value in (("triples", left, right), ("after", right, left)):
        wanted = np.flatnonzero(often == (name == "after"))
        for bucket, at in _by_bucket(keeper[wanted] % buckets):
            if stored := _mapped(model.path, f"{name}-{bucket}"):
                at = wanted[at]
                place = _find(stored, "pairs", keeper[at] // buckets, value[at])
                pairs[at[place >= 0]] = _read(stored, "pair_counts", place[place >= 0])

    keeper = _keeper(first, left, right, model.hot)
    for bucket, at in _by_bucket(keeper % buckets):
        if not (stored := _mapped(model.path, f"triples-{bucket}")):
            continue
        shared, at = at[both[at]], at[~both[at]]
        place = _find(stored, "shared", right[shared] // buckets, _joined(first[shared], left[shared]))
        triples[shared[place >= 0]] = _read(stored, "shared_counts", place[place >= 0])
        place = _find(stored, "contexts", keeper[at] // buckets * np.uint32(2) + often[at],
                      np.where(often[at], left[at], first[at]))
        at, place = at[place >= 0], place[place >= 0]
        for field in FOLLOW:
            facts[field][at] = _read(stored, field, place)
        starts = stored["thirds_starts"]
        place = _search(stored["thirds"], starts[place], starts[place + 1], right[at])
        triples[at[place >= 0]] = _read(stored, "third_counts", place[place >= 0])
    return pairs, triples, facts


def _interpolated(count: np.ndarray, context: np.ndarray, discounts: tuple[float, float, float],
                  lower: np.ndarray) -> np.ndarray:
    """Chances from discounted counts; what the discounts spare goes by the ``lower`` chances.

    After a context never seen, the lower chances hold.
    """
    follow = context["follow"].astype(np.float64)
    spare = sum(d * context[name] for d, name in zip(discounts, ("once", "twice", "more"), strict=True))
    seen = follow > 0
    return np.where(seen, (count - _discount(count, discounts) + spare * lower)
                    / np.where(seen, follow, 1), lower)


def _discount(count: np.ndarray, discounts: tuple[float, float, float]) -> np.ndarray:
    return np.array([0.0, *discounts])[np.minimum(count, 3).astype(np.int64)]


def _score(model: Model, texts: list[str | None], hashes: _Hashes) -> list[np.ndarray]:
    """Per text: tokens, known tokens, the add-half unigram score and the model's score."""
    found, starts = _tokens(texts, hashes)
    distinct, place = np.unique(found, return_inverse=True)
    numbers = _numbers(distinct, model.path, model.buckets)
    count, after, follow = _word_facts(model, numbers)
    words = numbers[place]
    pairs, triples, contexts = _gram_facts(model, _before(found, words), words[:-1], words[1:])

    word = (after - _discount(after, model.word_discounts)) / max(1, model.pairs)
    word += model.unseen / (model.words + 1)
    chance = _interpolated(pairs, follow[place[:-1]], model.pair_discounts, word[place[1:]])
    chance = _interpolated(triples, contexts, model.triple_discounts, chance)

    count = count[place[1:]]
    base = np.log10((count + 0.5) / (model.tokens + 0.5 * (model.words + 1)))
    real = found[1:] != BEGIN  # not the step from one text's end to the next one's begin
    total = lambda x: np.add.reduceat(np.where(real, x, 0), starts[:-1])
    return [total(np.ones(len(real), np.int64)), total((count > 0).astype(np.int64)),
            total(base), total(np.log10(np.where(real, chance, 1)))]


def score(docs: DataFrame, model: Model, key: str = "doc_id") -> DataFrame:
    """Per row: ``n_tokens``, ``n_known``, ``base_score``, ``score`` (log10) and ``perplexity``.

    Null and empty texts are scored as their end mark alone.  Workers map the
    model's arrays into memory and read only what their texts ask for.
    """
    names = [key, "n_tokens", "n_known", "base_score", "score", "perplexity"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Hashes()
        for batch in slices(batches, chars=2 * SLICE_CHARS):
            n, known, base, own = _score(model, batch.column("text").to_pylist(), hashes)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), *map(pa.array, (n, known, base, own, 10 ** (-own / n)))],
                names=names)

    named = docs.select(key, F.col("text").alias("text"))
    return named.mapInArrow(run, f"{key} {named.schema[key].dataType.simpleString()}, n_tokens long, "
                            "n_known long, base_score double, score double, perplexity double")
