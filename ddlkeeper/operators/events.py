"""From raw DDL trace records to per-object change groups.

The plan is declarative end to end: the class, subclass and type filters and
the time filter reach the Parquet scan as pushed filters; repeated exports are
removed by a map-side combined ``distinct`` (its shuffle hashes whole rows,
so a hot object cannot skew it); the small per-source dimension joins are left to
Catalyst and AQE, which broadcast them when their measured size allows and
split skewed partitions otherwise; and every per-object result (latest id and
time, count, last operation, audit trail) comes from one two-level, partially
aggregated grouping on ``(source_name, name_key, object_type)``: first per
hour of change time, then per object.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ddlkeeper.functions import codes, text
from ddlkeeper.functions.times import epoch_micros, ts_lit

GROUP_KEY = ["source_name", "name_key", "object_type"]

ACCEPTED_COLUMNS = [
    "source_name", "event_seq", "db_name", "obj_name", "object_type", "object_id",
    "change_time", "operation", "server_name", "login_name", "application_name",
]


def gate_capture(databases: DataFrame) -> DataFrame:
    """Sources whose change capture is on (flag exactly 1); nothing else flows downstream."""
    return (databases.where(F.col("capture_enabled") == 1)
            .select("source_name", "database_id", "db_name"))


# Pass-through columns that the per-object change groups read.
GROUP_INPUTS = ["server_name", "login_name"]

# Raw columns an accepted event is built from, and the pass-through ones a caller may drop.
_CORE_COLUMNS = ["event_seq", "source_name", "database_id", "object_id", "object_name",
                 "object_type_code", "event_class", "event_subclass", "start_time"]
PASS_THROUGH = ["server_name", "login_name", "application_name"]


def keep_captured(df: DataFrame, databases: DataFrame) -> DataFrame:
    """Rows of any per-source frame whose source has change capture on."""
    return df.join(gate_capture(databases).select("source_name"), "source_name", "left_semi")


def _tracked_records(events: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Begin records of CREATE / DROP / ALTER on the tracked kinds, each event once.

    The predicates are on raw columns, so they are pushed to the scan; the
    de-duplication runs on what survives them.  Copies are identical rows, so
    ``distinct`` is exact and plans as a map-side combined hash aggregate.
    """
    keep = PASS_THROUGH if keep is None else keep
    return (events
            .where(F.col("event_class").isin(list(codes.EVENT_CLASSES))
                   & (F.col("event_subclass") == codes.BEGIN_SUBCLASS)
                   & F.col("object_type_code").isin(list(codes.OBJECT_TYPE_CODES)))
            .select(*_CORE_COLUMNS, *keep)
            .distinct())


def _own_database(records: DataFrame, databases: DataFrame) -> DataFrame:
    """Keeps events of each source's own database and adds its ``db_name``."""
    dbs = databases.select("source_name", "database_id", "db_name")
    return records.join(dbs, ["source_name", "database_id"], "inner")


def filter_ddl_events(events: DataFrame, databases: DataFrame) -> DataFrame:
    """Tracked DDL begin records in each source's own database; capture is not checked."""
    return (_own_database(_tracked_records(events), databases)
            .select("source_name", "event_seq", "db_name", "object_id", "object_name",
                    "object_type_code", "event_class", "start_time"))


def _object_facts(objects: DataFrame) -> DataFrame:
    """One row per catalog object: its schema and whether it is a system table."""
    return objects.select(
        "source_name", "object_id", "schema_name",
        (F.rtrim("type") == "S").alias("is_system"))


def _without_system_objects(df: DataFrame, objects: DataFrame) -> DataFrame:
    """Left join to the catalog by object id; drops system tables, keeps dropped objects."""
    facts = _object_facts(objects)
    return (df.join(facts, ["source_name", "object_id"], "left")
            .where(~F.coalesce(F.col("is_system"), F.lit(False))))


def exclude_system_objects(events: DataFrame, databases: DataFrame,
                           objects: DataFrame) -> DataFrame:
    """Events of ``filter_ddl_events`` not on system tables; ``is_dropped`` marks unknown ids."""
    facts = _object_facts(objects).withColumn("in_catalog", F.lit(True))
    return (filter_ddl_events(events, databases)
            .join(facts, ["source_name", "object_id"], "left")
            .where(~F.coalesce(F.col("is_system"), F.lit(False)))
            .select("source_name", "event_seq", "object_id",
                    F.col("in_catalog").isNull().alias("is_dropped")))


def decode_object_type(events: DataFrame) -> DataFrame:
    """Trace type code → catalog type letters; other codes give NULL."""
    return (events.select("event_seq", "source_name", "object_type_code").distinct()
            .withColumn("object_type", codes.decode_object_type_expr(F.col("object_type_code"))))


def decode_operation(events: DataFrame) -> DataFrame:
    """Trace event class → ``CREATE`` / ``DROP`` / ``ALTER``; other classes give NULL."""
    return (events.select("event_seq", "source_name", "event_class").distinct()
            .withColumn("operation", codes.decode_operation_expr(F.col("event_class"))))


def accepted_events(events: DataFrame, databases: DataFrame, objects: DataFrame,
                    prefilter: Column | None = None, keep: list[str] | None = None) -> DataFrame:
    """Decodes the raw trace into accepted change events, one row per event.

    ``prefilter`` is an optional predicate on raw event columns (for example a
    time bound) applied before anything else, so it reaches the scan.  ``keep``
    names the pass-through columns to carry (default: server, login and
    application name); the de-duplication cannot prune columns by itself, so
    callers that need fewer say so and the scan reads less.
    """
    keep = PASS_THROUGH if keep is None else keep
    raw = events if prefilter is None else events.where(prefilter)
    ev = _own_database(_tracked_records(raw, keep), gate_capture(databases))
    ev = _without_system_objects(ev, objects)
    return ev.select(
        "source_name", "event_seq", "db_name",
        text.qualified_name(F.col("schema_name"), F.col("object_name")).alias("obj_name"),
        codes.decode_object_type_expr(F.col("object_type_code")).alias("object_type"),
        "object_id",
        F.col("start_time").alias("change_time"),
        codes.decode_operation_expr(F.col("event_class")).alias("operation"),
        *keep,
    )


def qualify_names(accepted: DataFrame) -> DataFrame:
    """Schema-qualified name of each accepted event and its case-insensitive key."""
    return accepted.select("source_name", "event_seq", "obj_name",
                           text.name_key(F.col("obj_name")).alias("name_key"))


def changes_since(accepted: DataFrame, since: str | dt.datetime | DataFrame | None,
                  init: bool = False) -> DataFrame:
    """Accepted events strictly newer than the watermark, or all of them with ``init``.

    ``since`` is one time for every source, or a per-source frame with columns
    ``source_name, since, init`` (sources missing from it keep nothing).  A
    NULL watermark without ``init`` keeps nothing.
    """
    if isinstance(since, DataFrame):
        marks = since.select("source_name", F.col("since").alias("_since"),
                             F.col("init").alias("_init"))
        return (accepted.join(marks, "source_name", "inner")
                .where(F.coalesce(F.col("_init"), F.lit(False))
                       | (F.col("change_time") > F.col("_since")))
                .drop("_since", "_init"))
    if init:
        return accepted
    if since is None:
        return accepted.where(F.lit(False))
    return accepted.where(F.col("change_time") > ts_lit(since))


def format_audit_lines(accepted: DataFrame) -> DataFrame:
    """One audit line per accepted event (time, login, operation, server), unescaped."""
    return accepted.select(
        "source_name", "event_seq",
        text.audit_line(F.col("change_time"), F.col("login_name"), F.col("operation"),
                        F.col("server_name")).alias("audit_line"))


# Width of the time slices an object's audit lines are first gathered in.
TRAIL_SLICE_SECONDS = 3600


def slice_groups(accepted: DataFrame, slice_seconds: int = TRAIL_SLICE_SECONDS) -> DataFrame:
    """What each time slice adds to each changed object; :func:`change_groups` merges the slices.

    Slices are numbered in ``_slice``.  ``_chunk`` holds the slice's audit lines
    in order, NULL when every line is NULL.
    """
    line = text.audit_line(F.col("change_time"), F.col("login_name"), F.col("operation"),
                           F.col("server_name"))
    latest = F.struct("change_time", "event_seq")
    keyed = (accepted
             .withColumn("name_key", text.name_key(F.col("obj_name")))
             .withColumn("_slice", F.floor(epoch_micros(F.col("change_time"))
                                           / (slice_seconds * 1_000_000))))
    return (keyed.groupBy("source_name", "db_name", "name_key", "object_type", "_slice")
            .agg(F.max("object_id").alias("_id"),
                 F.max("change_time").alias("_time"),
                 F.count(F.lit(1)).alias("_n"),
                 F.max(latest).alias("_latest"),
                 F.max_by(F.struct("operation", "obj_name"), latest).alias("_last"),
                 F.collect_list(F.when(line.isNotNull(), F.struct(
                     F.col("change_time"), F.col("event_seq"),
                     text.xml_escape(line).alias("line")))).alias("_lines"))
            .withColumn("_chunk", F.when(F.size("_lines") > 0, F.concat(
                text.ordered_join(F.col("_lines"), "line", text.LF), F.lit(text.LF)))))


def joined_chunks(chunks: Column) -> Column:
    """An object's audit trail from its slices' chunks (structs of slice and chunk)."""
    return F.when(F.size(chunks) > 0, text.ordered_join(chunks, "_chunk", ""))


def change_groups(accepted: DataFrame, slice_seconds: int = TRAIL_SLICE_SECONDS) -> DataFrame:
    """Everything known per changed object, from the accepted events.

    Columns: ``source_name, db_name, name_key, object_type, object_id`` (highest
    id), ``last_change_time`` (latest time, independent of the id),
    ``event_count``, ``obj_name`` and ``last_operation`` of the latest event
    (by time, then ``event_seq``), and ``operation_text``, the XML-escaped audit
    lines in (time, ``event_seq``) order, each followed by LF; NULL when every
    line is NULL.  Unused outputs are pruned by Catalyst.

    Two partially aggregated levels: per object and time slice, lines are
    collected, sorted and joined into one chunk, and the other values are
    reduced; per object, the chunks are joined in slice order and the values
    merged.  Slices partition time, so chunk order is line order, and no task
    collects or sorts more than one slice of an object's lines; only the
    finished trail, which is one string by definition, meets in one row.
    """
    g = (slice_groups(accepted, slice_seconds)
         .groupBy("source_name", "db_name", "name_key", "object_type")
         .agg(F.max("_id").alias("object_id"),
              F.max("_time").alias("last_change_time"),
              F.sum("_n").alias("event_count"),
              F.max_by("_last", "_latest").alias("_last"),
              F.collect_list(F.when(F.col("_chunk").isNotNull(),
                                    F.struct("_slice", "_chunk"))).alias("_chunks")))
    return g.select(
        "source_name", "db_name", "name_key", "object_type", "object_id",
        "last_change_time", "event_count",
        F.col("_last.obj_name").alias("obj_name"),
        F.col("_last.operation").alias("last_operation"),
        joined_chunks(F.col("_chunks")).alias("operation_text"),
    )


def change_facts(accepted: DataFrame) -> DataFrame:
    """The columns of ``change_groups`` without the audit trail, from a single grouping."""
    latest = F.struct("change_time", "event_seq")
    return (accepted
            .groupBy("source_name", "db_name", text.name_key(F.col("obj_name")).alias("name_key"),
                     "object_type")
            .agg(F.max("object_id").alias("object_id"),
                 F.max("change_time").alias("last_change_time"),
                 F.count(F.lit(1)).alias("event_count"),
                 F.max_by(F.struct("operation", "obj_name"), latest).alias("_last"))
            .select("source_name", "db_name", "name_key", "object_type", "object_id",
                    "last_change_time", "event_count", F.col("_last.obj_name").alias("obj_name"),
                    F.col("_last.operation").alias("last_operation")))


def summarize_changes(groups: DataFrame) -> DataFrame:
    return groups.select("source_name", "db_name", "name_key", "object_type", "object_id",
                         "last_change_time", "event_count")


def audit_trail(groups: DataFrame) -> DataFrame:
    return groups.select(*GROUP_KEY, "operation_text")


def last_operation(groups: DataFrame) -> DataFrame:
    return groups.select(*GROUP_KEY, "obj_name", "last_operation")


CHANGE_SUMMARY_COLUMNS = [
    "source_name", "db_name", "name_key", "obj_name", "object_type", "object_id",
    "last_change_time", "last_operation", "operation_text",
]


def change_summary(groups: DataFrame) -> DataFrame:
    """Which objects changed, what happened last and who did it, without scripts."""
    return groups.select(*CHANGE_SUMMARY_COLUMNS)
