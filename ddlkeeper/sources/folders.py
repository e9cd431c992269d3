"""Writing a table into very many partition folders on a local or mounted file system.

Without its native library, Hadoop starts several ``chmod`` processes for each
local file that it creates, which takes nearly all the time of a write into
thousands of small files.  Here each task writes its files with Arrow instead.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of one folder that a task gathers before it writes them as a row group.
GROUP_ROWS = 200_000
#: What Spark calls the folder of rows whose value is null or empty.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
_ESCAPED = re.compile("[\x01-\x1f\"#%'*/:=?\\\\\x7f{\\[\\]^]")


def is_local(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` lies on a file system that tasks can open as ordinary files."""
    if ":/" not in path:
        path = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///")
    return path.startswith("file:")


def _folder(names: list[str], values: tuple[str | None, ...]) -> str:
    escaped = (_ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", v) if v is not None else NO_VALUE for v in values)
    return "/".join(f"{name}={value}" for name, value in zip(names, escaped, strict=True))


def _runs(batch: pa.RecordBatch, keys: list[str]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """The parts of a sorted batch whose ``keys`` are equal, with these."""
    columns = [batch.column(k).dictionary_encode("encode") for k in keys]
    change = pa.array([False] * (batch.num_rows - 1), pa.bool_())
    for c in columns:
        change = pc.or_(change, pc.not_equal(c.indices[1:], c.indices[:-1]))
    starts = [0, *(i + 1 for i in pc.indices_nonzero(change).to_pylist())]
    for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
        yield tuple(c[start].as_py() for c in columns), batch.slice(start, end - start)


def write_folders(df: DataFrame, path: str, by: list[str]) -> None:
    """Writes what ``df.write.partitionBy(*by).parquet(path)`` would, to a new local ``path``.

    A task writes one file per folder, under a hidden name until it is whole.
    Its final name tells only the task's number, so a repeated task replaces its
    files and adds none.
    """
    root = re.sub("^file:/*", "/", path)
    fs.LocalFileSystem().create_dir(root)
    keys = [f"_folder_{i}" for i in range(len(by))]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, now, held, out, written = fs.LocalFileSystem(), None, [], None, 0
        name = f"part-{TaskContext.get().partitionId():05d}.parquet"
        hidden = f"{root}/.{name}-{uuid.uuid4().hex}"

        def flush() -> None:
            nonlocal out, held
            rows = pa.Table.from_batches(held)
            out = out or pq.ParquetWriter(hidden, rows.schema, filesystem=files)
            out.write_table(rows)
            held = []

        def finish() -> None:
            nonlocal out
            if held:
                flush()
            if out:
                out.close()
                folder = f"{root}/{_folder(by, now)}"
                files.create_dir(folder)
                files.move(hidden, f"{folder}/{name}")
                out = None

        for batch in batches:
            if not batch.num_rows:
                continue
            for values, rows in _runs(batch, keys):
                if values != now:
                    finish()
                    now = values
                held.append(rows.select(rows.schema.names[len(keys):]))
                written += rows.num_rows
                if sum(x.num_rows for x in held) >= GROUP_ROWS:
                    flush()
        finish()
        yield pa.RecordBatch.from_arrays([pa.array([written], pa.int64())], names=["written"])

    named = df.select(*(F.nullif(F.col(c).cast("string"), F.lit("")).alias(k)
                        for c, k in zip(by, keys, strict=True)),
                      *(c for c in df.columns if c not in by))
    named.sortWithinPartitions(*keys).mapInArrow(write, "written long").agg(F.sum("written")).first()
