"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ddlkeeper.llm.common import free_name, slices
from ddlkeeper.llm.graph import components
from ddlkeeper.session import materialize

SHINGLE, RADIUS = 3, 2
#: Fingerprints of one block value that go to one task at most, and those compared at once there.
TILE, SIDE = 2048, 256
PAIR_SCHEMA = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def text_fingerprints(texts: list[str | None], shingle: int = SHINGLE) -> np.ndarray:
    """64-bit fingerprints: a bit is set where it is in over half of the shingles' hashes.

    Words are runs of non-spaces, A-Z in lower case.  Fewer words than a shingle
    has are hashed together; a text without words has fingerprint 0.
    """
    hashes: list[int] = []
    starts = []
    for text in texts:
        starts.append(len(hashes))
        words = (text or "").encode().lower().split()
        if len(words) < shingle:
            words = [b" ".join(words)] if words else []
            hashes.extend(xxh64_intdigest(w, 42) for w in words)
        else:
            hashes.extend([xxh64_intdigest(w, 42) for w in map(
                b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))])
    counts = np.diff([*starts, len(hashes)])
    data = np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8)
    out = np.zeros(len(texts), np.uint64)
    for i, (start, n) in enumerate(zip(starts, counts.tolist(), strict=True)):
        if n:
            ones = np.zeros(64, np.int64)
            for at in range(start, start + n, 1 << 16):
                part = data[at:min(at + (1 << 16), start + n)]
                ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.uint32)
            out[i] = np.packbits(ones * 2 > n).view(">u8")[0]
    return out


def fingerprints(docs: DataFrame, key: str = "doc_id", shingle: int = SHINGLE) -> DataFrame:
    """``key`` and ``fingerprint`` (as a signed long) of every row."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = text_fingerprints(batch.column("text").to_pylist(), shingle)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(found.view(np.int64))], names=[key, "fingerprint"])

    named = docs.select(key, F.col("text").alias("text"))
    return named.mapInArrow(compute, f"{key} {named.schema[key].dataType.simpleString()}, "
                                     "fingerprint long")


def _tile_pairs(group: np.ndarray, prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of fingerprints of one group within ``radius`` bits, by exact comparison of tile with tile.

    Rows are ordered by group and by how many bits they have set, so small groups
    share tiles and large ones fill several.  Tiles without a common group, or
    whose counts of set bits lie further apart than the radius, are skipped.
    """
    ones = np.bitwise_count(prints).astype(np.int64)
    order = np.lexsort((ones, group))
    group, prints, ones = group[order], prints[order], ones[order]
    for i in range(0, len(prints), SIDE):
        last = min(i + SIDE, len(prints)) - 1
        for j in range(i, len(prints), SIDE):
            if group[j] != group[last] and j > last or (
                    group[j] == group[last] and ones[j] - ones[last] > radius):
                break
            own, other = slice(i, i + SIDE), slice(j, j + SIDE)
            near = np.bitwise_count(prints[own, None] ^ prints[None, other]) <= radius
            a, b = np.nonzero(near & (group[own, None] == group[None, other]))
            yield order[a + i], order[b + j]


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` places, the smallest one connected with it."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(radius: int):
    """Links within each group of rows that stand together, as a spanning forest, not as all pairs."""
    def compare(group: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        left, right = zip(*_tile_pairs(group, prints, radius), strict=True)
        label = _forest(np.concatenate(left), np.concatenate(right), len(group))
        linked = np.flatnonzero(label != np.arange(len(label)))
        return pa.RecordBatch.from_arrays([
            pa.array(prints[linked].view(np.int64)), pa.array(prints[label[linked]].view(np.int64))],
            schema=PAIR_SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            group = np.concatenate([group, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
            whole = int(np.searchsorted(-(group != group[-1]).astype(np.int8), 0))  # the last may go on
            if whole:
                yield compare(group[:whole], prints[:whole])
                group, prints = group[whole:], prints[whole:]
        if len(group):
            yield compare(group, prints)

    return run


def links(prints: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Edges (``a``, ``b``) that connect all distinct fingerprints within ``radius`` bits of each other.

    Cut into ``radius + 1`` blocks of bits, two such fingerprints agree in one
    block at least, so only those that share a block are compared.  A block value
    with more fingerprints than a tile holds is dealt out in tiles by the number of
    set bits and a hash; tile pairs too far apart in set bits are skipped, and the
    others go to different tasks.
    """
    width = -(-64 // (radius + 1))
    blocks = [F.struct(F.lit(i).alias("block"), F.shiftrightunsigned("fingerprint", i * width)
                       .bitwiseAND((1 << width) - 1).alias("value")) for i in range(radius + 1)]
    keyed = prints.select("fingerprint", F.bit_count("fingerprint").alias("ones"),
                          F.explode(F.array(*blocks)).alias("at")).select(
        "fingerprint", "ones", "at.block", "at.value")
    counts = materialize(keyed.groupBy("block", "value").agg(F.count("*").alias("n"))
                         .filter("n > 1"), "block_sizes")
    shared = keyed.join(counts, ["block", "value"])
    small = shared.filter(F.col("n") <= tile).select(
        F.xxhash64("block", "value").alias("group"), "fingerprint")

    large = shared.filter(F.col("n") > tile)
    by_ones = large.groupBy("block", "value", "ones").agg(
        F.ceil(F.count("*") / (tile // 2)).cast("int").alias("salts"))
    tiles = by_ones.select("block", "value", "ones", "salts",
                           F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"))
    other = tiles.select("block", "value", F.col("ones").alias("ones2"), F.col("salt").alias("salt2"))
    pairs = tiles.join(other, ["block", "value"]).filter(
        (F.col("ones2") - F.col("ones")).between(0, radius)
        & ((F.col("ones2") > F.col("ones")) | (F.col("salt2") >= F.col("salt"))))
    pairs = pairs.withColumn("group", F.xxhash64("block", "value", "ones", "salt", "ones2", "salt2"))
    sides = pairs.select("block", "value", "ones", "salt", "group").union(
        pairs.select("block", "value", "ones2", "salt2", "group")).distinct()
    salted = large.join(by_ones, ["block", "value", "ones"]).withColumn(
        "salt", F.pmod(F.xxhash64("fingerprint"), "salts").cast("int"))
    dealt = salted.join(sides, ["block", "value", "ones", "salt"]).select("group", "fingerprint")
    return small.union(dealt).repartition("group").sortWithinPartitions("group").mapInArrow(
        _compare(radius), "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", shingle: int = SHINGLE,
                    radius: int = RADIUS) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``fingerprint`` and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest key that links lead to.  Null, empty
    and blank texts all have fingerprint 0 and so belong together.
    """
    prints = materialize(fingerprints(docs, key, shingle), "fingerprints")
    first = materialize(prints.groupBy("fingerprint").agg(F.min(key).alias("first")), "distinct")
    labels = components(links(first, radius)).withColumnsRenamed({"node": "fingerprint"})
    classes = first.join(labels, "fingerprint", "left").withColumn(
        "label", F.coalesce("label", "fingerprint"))
    least = classes.groupBy("label").agg(F.min("first").alias("component_id"))
    return prints.join(classes.join(least, "label").select("fingerprint", "component_id"),
                       "fingerprint").select(key, "fingerprint", "component_id")


def keep_first(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest key; columns as they were.

    Rows without a key come after all others.  Rows that share a key are told
    apart by their texts, so each stays unless its text is a near copy.
    """
    own = F.struct(F.col(key).isNull().alias("no_key"), F.col(key).alias("key"),
                   F.md5(F.coalesce("text", F.lit(""))).alias("digest"))
    row = free_name(docs, "near_row")
    named = docs.withColumn(row, own)
    kept = near_duplicates(named, row).filter(F.col(row) == F.col("component_id")).select(row)
    return named.join(kept.distinct(), row, "left_semi").dropDuplicates([row]).select(
        *docs.columns)
