"""The stored per-object script table, kept current by upserting each poll's change set.

Each merge commits only the rows of its change set (a segment) together with
the new per-source watermarks, so a merge costs the size of the change, not
of the store.  The current table is, per ``(source_name, name_key,
object_type)``, the row of the newest committed segment that holds the key:
rows are never deleted, dropped objects keep their last script, and merging
the same change set again changes nothing.  :func:`compact` folds all
segments into one base segment when their number grows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ddlkeeper.operators.events import GROUP_KEY
from ddlkeeper.sources import sinks, store

STORE_COLUMNS = [
    "source_name", "name_key", "object_type", "obj_name", "file_name", "object_id",
    "last_change_time", "last_operation", "operation_text", "source_code",
]
_FIELDS = {f.name: f for f in sinks.CHANGE_SET_FILES.fields}
STORE_SCHEMA = T.StructType([_FIELDS[c] for c in STORE_COLUMNS] + [_FIELDS["db_name"]])
WATERMARKS = T.StructType([
    T.StructField("source_name", T.StringType()), T.StructField("capture_enabled", T.IntegerType()),
    T.StructField("next_watermark", T.TimestampNTZType()),
])


def _segments(spark: SparkSession, root: str) -> DataFrame:
    """All committed segments since the newest base, each tagged with its version."""
    commits = [c for c in store.list_commits(spark, root) if "scripts" in c.frames]
    bases = [i for i, c in enumerate(commits) if c.meta.get("base")]
    live = commits[bases[-1]:] if bases else commits
    parts = [store.read_frame(spark, root, "scripts", STORE_SCHEMA, [c])
             .withColumn("_version", F.lit(c.version)) for c in live]
    if not parts:
        return spark.createDataFrame([], STORE_SCHEMA).withColumn("_version", F.lit(0))
    return reduce(DataFrame.unionByName, parts)


def _current_rows(spark: SparkSession, root: str) -> DataFrame:
    seg = _segments(spark, root)
    rest = [c for c in STORE_SCHEMA.fieldNames() if c not in GROUP_KEY]
    return (seg.groupBy(*GROUP_KEY)
            .agg(F.max_by(F.struct(*rest), F.col("_version")).alias("_row"))
            .select(*GROUP_KEY, *[F.col("_row." + c).alias(c) for c in rest]))


def current_scripts(spark: SparkSession, root: str) -> DataFrame:
    """The store as of its last commit: the newest row of every key."""
    return _current_rows(spark, root).select(*STORE_COLUMNS)


def current_watermarks(spark: SparkSession, root: str) -> DataFrame:
    return store.read_latest(spark, root, "watermarks", WATERMARKS)


def merge_changes(spark: SparkSession, root: str, changes: DataFrame, watermarks: DataFrame,
                  base: bool = False) -> store.Commit:
    """Upserts a change set and publishes it with the new watermarks as one commit."""
    rows = sinks.balanced_by_source(
        sinks.with_file_name(changes).select(*STORE_SCHEMA.fieldNames()))
    return store.commit(spark, root,
                        {"scripts": rows,
                         "watermarks": watermarks.select(*WATERMARKS.fieldNames())},
                        meta={"base": base}, partition_by={"scripts": ["source_name"]})


def compact(spark: SparkSession, root: str) -> store.Commit:
    """Rewrites the current table as one base segment; older segments are then skipped."""
    return merge_changes(spark, root, _current_rows(spark, root),
                         current_watermarks(spark, root), base=True)
