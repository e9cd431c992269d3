"""Committed, versioned Parquet tables on any Hadoop-compatible file system.

Parquet offers no transactions, so a write is made visible by a commit
marker written after its data:

* each frame of a commit is written once, to a fresh folder
  ``<root>/<name>/attempt=<uuid>/`` that no reader looks at yet;
* then ``<root>/_commits/version=<N>/`` records the version, its attempt id,
  a tag and the names of the frames.  It is created with ``errorifexists``,
  so two writers can never both commit version N.

Readers only follow markers, so an interrupted commit (data written, no
marker) stays invisible and the previous version is still the current one.
Nothing is ever deleted or overwritten: a rerun writes a new attempt and a
new marker.  Spark does all I/O, so the same code runs on HDFS, object
stores or a local folder; only partition folders on a local file system are
written by :mod:`ddlkeeper.sources.folders`, which is much faster there.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ddlkeeper.sources import folders

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("attempt", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("frames", T.ArrayType(T.StringType())),
    T.StructField("meta", T.StringType()),
    T.StructField("committed_at", T.StringType()),
])


@dataclass(frozen=True)
class Commit:
    version: int
    attempt: str
    tag: str | None
    frames: list[str]
    meta: dict


def _commits_dir(root: str) -> str:
    return f"{root.rstrip('/')}/_commits"


def frame_path(root: str, name: str, attempt: str) -> str:
    return f"{root.rstrip('/')}/{name}/attempt={attempt}"


def list_commits(spark: SparkSession, root: str) -> list[Commit]:
    """All commits of the table in version order (metadata only: one row per commit)."""
    try:
        rows = spark.read.schema(COMMIT_SCHEMA).json(_commits_dir(root)).collect()
    except AnalysisException:
        return []
    commits = [Commit(int(r.version), r.attempt, r.tag, list(r.frames or []),
                      json.loads(r.meta) if r.meta else {}) for r in rows
               if r.version is not None]
    return sorted(commits, key=lambda c: c.version)


def latest_commit(spark: SparkSession, root: str, tag: str | None = None) -> Commit | None:
    commits = [c for c in list_commits(spark, root) if tag is None or c.tag == tag]
    return commits[-1] if commits else None


def commit(spark: SparkSession, root: str, frames: dict[str, DataFrame],
           tag: str | None = None, meta: dict | None = None,
           partition_by: dict[str, list[str]] | None = None,
           meta_from_written: Callable[[str], dict] | None = None) -> Commit:
    """Writes every frame to a fresh attempt folder, then publishes them as one version.

    ``meta_from_written`` may derive more metadata from the written frames
    (it gets the attempt id) before the marker is written.
    """
    attempt = uuid.uuid4().hex
    partition_by = partition_by or {}
    for name, df in frames.items():
        path, by = frame_path(root, name, attempt), partition_by.get(name, [])
        if by and folders.is_local(spark, path):
            folders.write_folders(df, path, by)
        else:
            df.write.mode("errorifexists").partitionBy(*by).parquet(path)
    meta = dict(meta or {})
    if meta_from_written is not None:
        meta.update(meta_from_written(attempt))
    previous = latest_commit(spark, root)
    version = 0 if previous is None else previous.version + 1
    marker = spark.createDataFrame(
        [(version, attempt, tag, sorted(frames), json.dumps(meta, default=str),
          dt.datetime.now(dt.timezone.utc).isoformat())], COMMIT_SCHEMA)
    marker.coalesce(1).write.mode("errorifexists").json(
        f"{_commits_dir(root)}/version={version}")
    return Commit(version, attempt, tag, sorted(frames), meta)


def read_frame(spark: SparkSession, root: str, name: str, schema: T.StructType,
               commits: list[Commit]) -> DataFrame:
    """The union of frame ``name`` over the given commits (typed and empty when none).

    Partition columns of a frame written with ``partition_by`` are part of
    ``schema``; filters on them prune folders.
    """
    paths = [frame_path(root, name, c.attempt) for c in commits if name in c.frames]
    if not paths:
        return spark.createDataFrame([], schema)
    # All attempts share one base folder, so ``attempt`` is one more partition
    # level and any number of attempts reads as a single scan.
    return (spark.read.schema(schema).option("basePath", f"{root.rstrip('/')}/{name}")
            .parquet(*paths).select(*schema.fieldNames()))


def overlapping(commits: list[Commit], name: str, low: int | None, high: int | None) -> list[Commit]:
    """Commits whose frame ``name`` can hold keys from ``low`` to ``high``.

    They note the range of their keys as ``low`` and ``high`` in their metadata,
    null when the frame is empty.
    """
    return [c for c in commits if name in c.frames and None not in (low, high, c.meta.get("low"))
            and c.meta["low"] <= high and c.meta["high"] >= low]


def latest_meta(commits: list[Commit], key: str):
    """The value of ``key`` in the newest commit whose metadata has it, or None."""
    for c in reversed(commits):
        if key in c.meta:
            return c.meta[key]
    return None


def read_latest(spark: SparkSession, root: str, name: str, schema: T.StructType,
                tag: str | None = None) -> DataFrame:
    """Frame ``name`` of the newest commit (with that tag) that holds it."""
    commits = [c for c in list_commits(spark, root)
               if name in c.frames and (tag is None or c.tag == tag)]
    return read_frame(spark, root, name, schema, commits[-1:])
