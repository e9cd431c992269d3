"""Delivering change sets and script exports as tables partitioned by source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ddlkeeper import schemas
from ddlkeeper.functions import text
from ddlkeeper.session import rebalanced
from ddlkeeper.sources import store

CHANGE_SET_FILES = T.StructType(
    list(schemas.CHANGE_SET.fields) + [T.StructField("file_name", T.StringType())])


def with_file_name(changes: DataFrame) -> DataFrame:
    """Adds the script file name ``[<type>]<name>.sql`` (not unique within a source)."""
    return changes.withColumn("file_name", text.file_name(F.col("object_type"),
                                                          F.col("obj_name")))


def balanced_by_source(df: DataFrame) -> DataFrame:
    """Rebalances rows by source before a partitioned write.

    AQE splits a source that holds a large share of the rows into several
    tasks and merges small ones, so file sizes stay even.
    """
    return rebalanced(df, "source_name")


def write_change_set(spark: SparkSession, changes: DataFrame, root: str,
                     poll_id: str) -> store.Commit:
    """Commits a poll's change set under ``root``, partitioned by ``source_name``.

    A rerun of the same ``poll_id`` commits a new attempt that replaces the
    earlier one for readers; nothing is duplicated or deleted.
    """
    out = balanced_by_source(with_file_name(changes).select(*CHANGE_SET_FILES.fieldNames()))
    return store.commit(spark, root, {"change_set": out}, tag=poll_id,
                        partition_by={"change_set": ["source_name"]})


WATERMARKS = T.StructType([
    T.StructField("source_name", T.StringType()),
    T.StructField("capture_enabled", T.IntegerType()),
    T.StructField("next_watermark", T.TimestampNTZType()),
])


def publish_change_set(spark: SparkSession, changes: DataFrame, watermarks: DataFrame,
                       root: str, poll_id: str) -> store.Commit:
    """Commits a poll's change set (partitioned by source) and its watermarks together."""
    out = balanced_by_source(with_file_name(changes).select(*CHANGE_SET_FILES.fieldNames()))
    return store.commit(spark, root, {"change_set": out,
                                      "watermarks": watermarks.select(*WATERMARKS.fieldNames())},
                        tag=poll_id, partition_by={"change_set": ["source_name"]})


def read_watermarks(spark: SparkSession, root: str, poll_id: str | None = None) -> DataFrame:
    return store.read_latest(spark, root, "watermarks", WATERMARKS, tag=poll_id)


SCRIPT_EXPORT = T.StructType([
    T.StructField("source_name", T.StringType()), T.StructField("object_id", T.IntegerType()),
    T.StructField("db_name", T.StringType()), T.StructField("name_key", T.StringType()),
    T.StructField("obj_name", T.StringType()), T.StructField("object_type", T.StringType()),
    T.StructField("source_code", T.StringType()), T.StructField("file_name", T.StringType()),
])


def write_script_export(spark: SparkSession, scripts: DataFrame, root: str) -> DataFrame:
    """Commits one script per object, partitioned by source, and returns what was stored."""
    out = balanced_by_source(with_file_name(scripts).select(*SCRIPT_EXPORT.fieldNames()))
    c = store.commit(spark, root, {"scripts": out}, partition_by={"scripts": ["source_name"]})
    return store.read_frame(spark, root, "scripts", SCRIPT_EXPORT, [c])


def read_committed_change_set(spark: SparkSession, root: str, c: store.Commit) -> DataFrame:
    """The change set of one known commit."""
    return store.read_frame(spark, root, "change_set", CHANGE_SET_FILES, [c])


def read_change_set(spark: SparkSession, root: str, poll_id: str | None = None) -> DataFrame:
    """The committed change set of a poll (the newest poll when ``poll_id`` is None)."""
    return store.read_latest(spark, root, "change_set", CHANGE_SET_FILES, tag=poll_id)
