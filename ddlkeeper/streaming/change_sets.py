"""Change sets collected continuously from the trace export read as a file stream.

Each micro-batch is one poll with no time filter, so late files are never
missed: file offsets, not timestamps, decide what is new.  Per batch:

1. the accepted events that no batch before it held are committed to the
   event store, which is partitioned by day;
2. for each object and day that they touch, the audit lines are written anew
   from that day's events;
3. for each object that they touch, what is known of it is merged with what its
   last batch stored, and its script is made from the catalog as it is now.

So a batch reads the days it touches and one short row for each object, not
the history.  A replayed batch commits new attempts under the same tag, which
replace the earlier ones, and uses the catalog version that the first attempt
noted, so replays change nothing.  The change table puts together the newest
lines of each object and day and the newest row of each object.  Spark's own
checkpoint keeps the file offsets; no Spark state store is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ddlkeeper import schemas
from ddlkeeper.functions import text
from ddlkeeper.functions.times import epoch_micros
from ddlkeeper.operators import events as ev
from ddlkeeper.operators import scripts
from ddlkeeper.operators.events import GROUP_KEY
from ddlkeeper.plans import changes as ch
from ddlkeeper.session import materialize, rebalanced
from ddlkeeper.sources import ingest, store
from ddlkeeper.sources.tables import Catalog

SLICE_SECONDS = 86_400
# After so many batches, their segments are rewritten as one.
COMPACT_EVERY = 50

_TIME, _LONG, _STRING = T.TimestampNTZType(), T.LongType(), T.StringType()
ACCEPTED = T.StructType([
    T.StructField("source_name", _STRING), T.StructField("event_seq", _LONG),
    T.StructField("db_name", _STRING), T.StructField("obj_name", _STRING),
    T.StructField("object_type", _STRING), T.StructField("object_id", T.IntegerType()),
    T.StructField("change_time", _TIME), T.StructField("operation", _STRING),
    T.StructField("server_name", _STRING), T.StructField("login_name", _STRING),
    T.StructField("name_key", _STRING), T.StructField("slice", _LONG),
])
_KEY = [T.StructField("source_name", _STRING), T.StructField("name_key", _STRING),
        T.StructField("object_type", _STRING)]
# The audit lines of an object and day.
LINES = T.StructType([*_KEY, T.StructField("_slice", _LONG), T.StructField("_chunk", _STRING)])
# What is known of an object, and its script.
OBJECTS = T.StructType([
    *_KEY, T.StructField("db_name", _STRING), T.StructField("obj_name", _STRING),
    T.StructField("object_id", T.IntegerType()), T.StructField("last_change_time", _TIME),
    T.StructField("last_seq", _LONG), T.StructField("last_operation", _STRING),
    T.StructField("source_code", _STRING),
])


def events_dir(root: str) -> str:
    return f"{root.rstrip('/')}/events"


def changes_dir(root: str) -> str:
    return f"{root.rstrip('/')}/changes"


def _latest_per_tag(commits: list[store.Commit], but: str | None = None) -> list[store.Commit]:
    last = {c.tag: c for c in commits if c.tag != but}
    return sorted(last.values(), key=lambda c: c.version)


def _segments(spark: SparkSession, root: str, but: str | None = None) -> list[store.Commit]:
    """The change segments to read: the newest compacted one and those after it."""
    commits = _latest_per_tag(store.list_commits(spark, changes_dir(root)), but)
    bases = [i for i, c in enumerate(commits) if c.meta.get("base")]
    return commits[bases[-1]:] if bases else commits


def stored_events(spark: SparkSession, root: str, slices: list[int] | None = None,
                  but: str | None = None) -> DataFrame:
    """Accepted events stored so far (only those days when given), without those of the batch ``but``."""
    commits = _latest_per_tag(store.list_commits(spark, events_dir(root)), but)
    df = store.read_frame(spark, events_dir(root), "accepted", ACCEPTED, commits)
    return df if slices is None else df.where(F.col("slice").isin(slices))


def _versioned(spark: SparkSession, root: str, name: str, schema: T.StructType,
               commits: list[store.Commit]) -> DataFrame:
    """Rows of several segments with ``_version``, by which the newest of a key is found."""
    versions = spark.createDataFrame([(c.attempt, c.version) for c in commits],
                                     "attempt string, _version long")
    with_attempt = T.StructType([*schema.fields, T.StructField("attempt", _STRING)])
    return store.read_frame(spark, changes_dir(root), name, with_attempt, commits).join(
        F.broadcast(versions), "attempt").drop("attempt")


def _touching(df: DataFrame, touched: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of the touched keys; objects without a name form a group of their own."""
    return df.join(touched, [df[c].eqNullSafe(touched[c]) for c in columns], "left_semi")


def _merged_objects(fresh: DataFrame, known: DataFrame) -> DataFrame:
    """What new events and the stored rows say together about each object that the events touch."""
    latest = F.struct("last_change_time", "last_seq")
    facts = ["db_name", "obj_name", "last_operation"]
    new = (fresh.withColumnsRenamed({"change_time": "last_change_time", "event_seq": "last_seq",
                                     "operation": "last_operation"})
           .select(*GROUP_KEY, *facts, "object_id", "last_change_time", "last_seq"))
    old = _touching(known, new.select(*GROUP_KEY).distinct(), GROUP_KEY)
    return (new.unionByName(old.select(*new.columns)).groupBy(*GROUP_KEY)
            .agg(F.max("object_id").alias("object_id"), F.max(latest).alias("_latest"),
                 F.max_by(F.struct(*facts), latest).alias("_last"))
            .select(*GROUP_KEY, "_last.*", "object_id", "_latest.*"))


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, catalog: Catalog | str,
                  root: str, eol: str = text.LF) -> None:
    """Stores one micro-batch of raw events and commits the change rows it affects.

    ``catalog`` is a catalog, or the folder of a store whose newest one counts
    (:func:`ddlkeeper.sources.ingest.commit_catalog`).  Only events that no
    other batch held renew a script.
    """
    tag, version = f"batch-{batch_id}", None
    if isinstance(catalog, str):
        earlier = [c.meta["catalog"] for c in store.list_commits(spark, events_dir(root)) if c.tag == tag]
        version, catalog = ingest.stored_catalog(spark, catalog, *earlier[:1])
    accepted = materialize(
        ev.accepted_events(batch, catalog.databases, catalog.objects, keep=ev.GROUP_INPUTS)
        .withColumn("name_key", text.name_key(F.col("obj_name")))
        .withColumn("slice", F.floor(epoch_micros(F.col("change_time")) / (SLICE_SECONDS * 1_000_000)))
        .select(*ACCEPTED.fieldNames()), "accepted_batch")
    days = [r.slice for r in accepted.select("slice").distinct().collect()]
    before = stored_events(spark, root, days, but=tag)
    c = store.commit(spark, events_dir(root), {"accepted": rebalanced(
        accepted.join(before.select("slice", "event_seq"), ["slice", "event_seq"], "left_anti")
        .select(*ACCEPTED.fieldNames()), "slice")}, tag=tag, meta={"catalog": version},
        partition_by={"accepted": ["slice"]})
    fresh = store.read_frame(spark, events_dir(root), "accepted", ACCEPTED, [c])

    touched = fresh.select(*GROUP_KEY, "slice").distinct()
    lines = ev.slice_groups(_touching(before.unionByName(fresh), touched, touched.columns)
                            .drop("name_key", "slice"), SLICE_SECONDS)
    known = _versioned(spark, root, "objects", OBJECTS, _segments(spark, root, but=tag))
    objects = materialize(_merged_objects(fresh, known), "touched_objects")
    store.commit(spark, changes_dir(root), {
        "lines": lines.where("_chunk IS NOT NULL").select(*LINES.fieldNames()),
        "objects": scripts.with_source_code(objects, catalog, eol).select(*OBJECTS.fieldNames())}, tag=tag)
    if len(_segments(spark, root)) > COMPACT_EVERY:
        compact_change_table(spark, root)


def _newest(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The newest lines of each object and day, and the newest row of each object."""
    segments = _segments(spark, root)
    rest = [c for c in OBJECTS.fieldNames() if c not in GROUP_KEY]
    lines = (_versioned(spark, root, "lines", LINES, segments).groupBy(*GROUP_KEY, "_slice")
             .agg(F.max_by("_chunk", "_version").alias("_chunk")))
    objects = (_versioned(spark, root, "objects", OBJECTS, segments).groupBy(*GROUP_KEY)
               .agg(F.max_by(F.struct(*rest), "_version").alias("_row")).select(*GROUP_KEY, "_row.*"))
    return lines, objects


def current_change_table(spark: SparkSession, root: str) -> DataFrame:
    """The change table after every committed batch."""
    lines, objects = _newest(spark, root)
    row = F.struct(*[c for c in objects.columns if c not in GROUP_KEY])
    both = objects.select(*GROUP_KEY, row.alias("_row")).unionByName(
        lines.select(*GROUP_KEY, F.struct("_slice", "_chunk").alias("_line")), allowMissingColumns=True)
    table = (both.groupBy(*GROUP_KEY)
             .agg(F.max("_row").alias("_row"), F.collect_list("_line").alias("_lines"))
             .select(*GROUP_KEY, "_row.*", ev.joined_chunks(F.col("_lines")).alias("operation_text")))
    return ch.finalize_change_set(table).select(*ch.CHANGE_SET_COLUMNS)


def compact_change_table(spark: SparkSession, root: str) -> store.Commit:
    """Rewrites the newest lines and rows as one base segment, so reads stop growing."""
    lines, objects = _newest(spark, root)
    return store.commit(spark, changes_dir(root), {
        "lines": lines.select(*LINES.fieldNames()), "objects": objects.select(*OBJECTS.fieldNames())},
        tag="compacted", meta={"base": True})


def start(spark: SparkSession, events_path: str, catalog: Catalog | str, root: str,
          eol: str = text.LF, max_files_per_trigger: int | None = None,
          available_now: bool = True, fmt: str = "parquet",
          file_filter: str | None = None) -> StreamingQuery:
    """Starts the stream over the export folder; its checkpoint lives under ``root``.

    ``file_filter`` is an optional glob on file names inside the folder.
    """
    reader = spark.readStream.schema(schemas.DDL_EVENTS).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    stream = reader.load(events_path)
    writer = (stream.writeStream
              .foreachBatch(lambda df, i: process_batch(spark, df, i, catalog, root, eol))
              .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_to_end(spark: SparkSession, events_path: str, catalog: Catalog | str, root: str,
               eol: str = text.LF, max_files_per_trigger: int | None = None,
               fmt: str = "parquet", file_filter: str | None = None) -> DataFrame:
    """Processes every file available now (resuming from the checkpoint) and returns the table."""
    q = start(spark, events_path, catalog, root, eol, max_files_per_trigger, True, fmt,
              file_filter)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return current_change_table(spark, root)
