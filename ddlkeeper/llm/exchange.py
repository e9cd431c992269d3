"""Shuffling numpy records: tasks send packed arrays to buckets, and a bucket's arrays meet in one task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

DDL = "kind int, bucket int, data binary"
SCHEMA = pa.schema([("kind", pa.int32()), ("bucket", pa.int32()), ("data", pa.binary())])


def buckets_for(df: DataFrame) -> int:
    """As many buckets as the input has partitions, so that a bucket's size stays as the input grows."""
    return max(8, 2 * df.rdd.getNumPartitions())


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """An even bucket number for any 64-bit keys."""
    mixed = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)


def send(records: np.ndarray, keys: np.ndarray, buckets: int, kind: int = 0,
         pack: Callable[[np.ndarray], bytes] = np.ndarray.tobytes) -> pa.RecordBatch:
    """One row for each bucket that gets records; ``pack`` makes its data."""
    return deal(records, bucket_of(keys, buckets), kind, pack)


def deal(records: np.ndarray, to: np.ndarray, kind: int = 0,
         pack: Callable[[np.ndarray], bytes] = np.ndarray.tobytes) -> pa.RecordBatch:
    """The same for records whose buckets are known; they keep their order."""
    order = np.argsort(to, kind="stable")
    to, records = to[order], records[order]
    starts = np.flatnonzero(np.diff(to, prepend=-1))
    ends = np.append(starts, len(to))[1:]
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(len(starts), kind, np.int32)), pa.array(to[starts]),
        pa.array([pack(records[a:b]) for a, b in zip(starts, ends, strict=True)], pa.binary())],
        schema=SCHEMA)


def receive(sent: DataFrame, use: Callable[[Iterator[tuple[int, list[bytes]]]], Iterator[pa.RecordBatch]],
            ddl: str, by: str = "bucket") -> DataFrame:
    """Runs ``use`` on the buckets of a partition, each with all data sent to it.

    With ``by="kind"``, a bucket's data comes in one group for each kind, named by the kind.
    """
    order = ["bucket"] if by == "bucket" else ["bucket", by]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def groups() -> Iterator[tuple[int, list[bytes]]]:
            now, held = None, []
            for batch in batches:
                keys = zip(*(batch.column(i).to_pylist() for i in range(len(order))), strict=True)
                for key, data in zip(keys, batch.column(len(order)), strict=True):
                    if key != now and held:
                        yield now[-1], held
                        held = []
                    now = key
                    held.append(data.as_py())
            if held:
                yield now[-1], held
        yield from use(groups())

    return sent.select(*order, "data").repartition("bucket").sortWithinPartitions(
        *order).mapInArrow(run, ddl)
