"""Reports over the accepted events, the change groups and the run log.

All are grouped aggregates that Spark combines map-side; the per-source
top-k uses a ranked window that Spark plans with a partial group limit, and
the "logged after a later event" scan is split into bounded ``event_seq``
segments so that a source with most of the log never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ddlkeeper.functions import codes, text
from ddlkeeper.functions.times import epoch_micros, micros_between
from ddlkeeper.operators.events import GROUP_KEY, TRAIL_SLICE_SECONDS
from ddlkeeper.operators.scripts import name_index

# Width of one event_seq segment of the out-of-order scan; bounds the rows a
# single window partition can hold.
SEQ_SEGMENT = 1 << 20


def _keyed(accepted: DataFrame) -> DataFrame:
    return accepted.withColumn("name_key", text.name_key(F.col("obj_name")))


def _object_pair():
    """The (name key, type) pair of an object; a pair with a NULL part still counts."""
    return F.struct("name_key", "object_type")


def changes_by_day(accepted: DataFrame) -> DataFrame:
    """Per source, calendar day and operation: events and distinct objects touched."""
    return (_keyed(accepted)
            .groupBy("source_name", F.to_date("change_time").alias("change_date"), "operation")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.count_distinct(_object_pair()).alias("n_objects")))


def approx_changed_objects(accepted: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per source and day: an HyperLogLog++ estimate of distinct objects, exact event count."""
    return (_keyed(accepted)
            .groupBy("source_name", F.to_date("change_time").alias("change_date"))
            .agg(F.approx_count_distinct(_object_pair(), rsd).cast("double")
                 .alias("approx_objects"),
                 F.count(F.lit(1)).alias("n_events")))


def login_activity(accepted: DataFrame) -> DataFrame:
    """Per source and login (NULL logins form one group): events, objects, drops, span."""
    return (_keyed(accepted)
            .groupBy("source_name", "login_name")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.count_distinct(_object_pair()).alias("n_objects"),
                 F.count(F.when(F.col("operation") == "DROP", F.lit(1))).alias("n_drops"),
                 F.min("change_time").alias("first_change"),
                 F.max("change_time").alias("last_change")))


def top_changed_objects(groups: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most changed objects of each source, ties by name key then type."""
    w = Window.partitionBy("source_name").orderBy(
        F.col("event_count").desc(), F.col("name_key").asc(), F.col("object_type").asc())
    return (groups.select("source_name", "name_key", "object_type", "event_count",
                          "last_change_time")
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("source_name", "rank", "name_key", "object_type", "event_count",
                    "last_change_time"))


def spelling_variants(accepted: DataFrame) -> DataFrame:
    """Changed objects whose events used two or more spellings of the name."""
    latest = F.struct("change_time", "event_seq")
    return (_keyed(accepted)
            .groupBy(*GROUP_KEY)
            .agg(F.array_sort(F.collect_set("obj_name")).alias("spellings"),
                 F.max_by("obj_name", latest).alias("shown_name"))
            .withColumn("n_spellings", F.size("spellings").cast("long"))
            .where(F.col("n_spellings") >= 2)
            .select(*GROUP_KEY, "n_spellings", "spellings", "shown_name"))


def recreated_objects(accepted: DataFrame, objects: DataFrame) -> DataFrame:
    """Changed objects whose events carry several ids: the reported id and the live one."""
    g = (_keyed(accepted)
         .groupBy(*GROUP_KEY)
         .agg(F.array_sort(F.collect_set(F.col("object_id").cast("long"))).alias("object_ids"),
              F.max("object_id").alias("reported_id"))
         .where(F.size("object_ids") >= 2))
    live = name_index(objects).withColumnRenamed("resolved_id", "live_id")
    return (g.join(live, ["source_name", "name_key"], "left")
            .select(*GROUP_KEY, "object_ids", "reported_id", "live_id"))


def dropped_objects(summary: DataFrame, objects: DataFrame) -> DataFrame:
    """Objects whose latest change was a DROP, and whether a same-named object is live."""
    live = name_index(objects).select("source_name", "name_key",
                                      F.lit(True).alias("in_catalog"))
    return (summary.where(F.col("last_operation") == "DROP")
            .join(live, ["source_name", "name_key"], "left")
            .select(*GROUP_KEY, "obj_name", "object_id", "last_change_time",
                    F.coalesce(F.col("in_catalog"), F.lit(False)).alias("in_catalog")))


def file_name_collisions(finalized: DataFrame) -> DataFrame:
    """Script file names that several change rows of one source would share.

    Rows without a name have no file name and never collide.
    """
    return (finalized.withColumn("file_name", text.file_name(F.col("object_type"),
                                                             F.col("obj_name")))
            .where(F.col("file_name").isNotNull())
            .groupBy("source_name", "file_name")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.array_sort(F.collect_set("name_key")).alias("name_keys"))
            .where(F.col("n_rows") >= 2))


def out_of_order_events(accepted: DataFrame, segment: int = SEQ_SEGMENT) -> DataFrame:
    """Events logged after a later-timestamped event of their source.

    ``prior_max`` is the running maximum of ``change_time`` over the source's
    earlier ``event_seq`` values.  It is computed as a segmented prefix scan:
    the maximum of each ``event_seq`` segment (a small aggregate), a running
    maximum over the segments of a source, and a running maximum inside each
    segment.  No window partition holds more than one segment.
    """
    ev = accepted.select("source_name", "event_seq", "change_time",
                         F.floor(F.col("event_seq") / segment).alias("_seg"))
    seg_max = ev.groupBy("source_name", "_seg").agg(F.max("change_time").alias("_seg_max"))
    before = Window.partitionBy("source_name").orderBy("_seg").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = seg_max.select("source_name", "_seg",
                             F.max("_seg_max").over(before).alias("_carry"))
    inside = Window.partitionBy("source_name", "_seg").orderBy("event_seq").rowsBetween(
        Window.unboundedPreceding, -1)
    scanned = (ev.withColumn("_inside", F.max("change_time").over(inside))
               .join(carried, ["source_name", "_seg"], "left")
               .withColumn("prior_max", F.greatest("_inside", "_carry")))
    return (scanned.where(F.col("change_time") < F.col("prior_max"))
            .select("source_name", "event_seq", "change_time", "prior_max",
                    F.floor(micros_between(F.col("change_time"), F.col("prior_max")) / 1000).cast("long")
                    .alias("lag_ms")))


# ---- run log and settings --------------------------------------------------------------

def run_stats(log: DataFrame) -> DataFrame:
    """Per source id: runs, successes, failures, time used and the latest outcome."""
    return (log.groupBy("source_id")
            .agg(F.count(F.lit(1)).alias("n_runs"),
                 F.count(F.when(F.col("is_success") == F.lit(True), F.lit(1))).alias("n_success"),
                 F.sum(F.col("time_use").cast("long")).alias("total_time_use"),
                 F.min("update_time").alias("first_update"),
                 F.max("update_time").alias("last_update"),
                 F.max_by("is_success", F.col("id")).alias("last_is_success"))
            .select("source_id", "n_runs", "n_success",
                    (F.col("n_runs") - F.col("n_success")).alias("n_failed"),
                    "total_time_use",
                    (F.col("total_time_use") / F.col("n_runs")).alias("avg_time_use"),
                    "first_update", "last_update", "last_is_success"))


def run_time_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per source id: approximate median and 95th percentile of ``time_use`` (GK sketch)."""
    q = F.percentile_approx(F.col("time_use"), [0.5, 0.95], accuracy)
    return (log.groupBy("source_id")
            .agg(F.count(F.lit(1)).alias("n_runs"), q.alias("_q"))
            .select("source_id", "n_runs", F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p95")))


def failing_sources(log: DataFrame, settings: DataFrame) -> DataFrame:
    """Source ids whose latest run failed: the failure streak and the last success.

    Two grouped passes instead of an ordered window per source: the first finds
    the latest run and the latest success id, the second counts the runs after it.
    """
    ok = F.col("is_success") == F.lit(True)
    heads = (log.groupBy("source_id")
             .agg(F.max_by("is_success", F.col("id")).alias("_last_ok"),
                  F.max(F.when(ok, F.col("id"))).alias("_ok_id"),
                  F.max_by("update_time", F.when(ok, F.col("id"))).alias("last_success_time"))
             .where(F.col("_last_ok") == F.lit(False)))
    streak = (log.select("source_id", "id")
              .join(heads.select("source_id", "_ok_id"), "source_id", "inner")
              .where(F.col("_ok_id").isNull() | (F.col("id") > F.col("_ok_id")))
              .groupBy("source_id").agg(F.count(F.lit(1)).alias("failure_streak")))
    names = (settings.where(F.col("id").isNotNull())
             .groupBy(F.col("id").alias("source_id"))
             .agg(F.array_sort(F.collect_list("source_name")).alias("_names")))
    return (heads.join(streak, "source_id", "inner")
            .join(names, "source_id", "left")
            .select("source_id", "failure_streak", "last_success_time",
                    F.coalesce(F.col("_names"), F.array().cast("array<string>"))
                    .alias("source_names")))


def orphan_run_log(log: DataFrame, settings: DataFrame) -> DataFrame:
    """Run-log source ids that match no configured source, summarized per id."""
    ids = settings.where(F.col("id").isNotNull()).select(F.col("id").alias("source_id"))
    return (log.join(ids, "source_id", "left_anti")
            .groupBy("source_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.min("update_time").alias("first_update"),
                 F.max("update_time").alias("last_update")))


def _event_counts(events: DataFrame) -> DataFrame:
    return (events.select("source_name", "event_seq").distinct()
            .groupBy("source_name").agg(F.count(F.lit(1)).alias("n_events")))


def untracked_sources(databases: DataFrame, events: DataFrame, settings: DataFrame) -> DataFrame:
    """Sources with snapshots or events but no settings row."""
    counts = _event_counts(events)
    snap = databases.select("source_name", F.lit(True).alias("has_snapshot")).distinct()
    names = snap.select("source_name").unionByName(counts.select("source_name")).distinct()
    return (names.join(settings.select("source_name"), "source_name", "left_anti")
            .join(snap, "source_name", "left")
            .join(counts, "source_name", "left")
            .select("source_name",
                    F.coalesce(F.col("has_snapshot"), F.lit(False)).alias("has_snapshot"),
                    F.coalesce(F.col("n_events"), F.lit(0)).cast("long").alias("n_events")))


def unsnapshotted_sources(settings: DataFrame, databases: DataFrame, events: DataFrame
                          ) -> DataFrame:
    """Enabled sources a round cannot serve: no snapshot, or capture off."""
    dbs = databases.select("source_name", F.col("capture_enabled").alias("_cap"),
                           F.lit(True).alias("_snap"))
    reason = (F.when(F.col("_snap").isNull(), F.lit("no_snapshot"))
              .when(~(F.col("_cap") == 1) | F.col("_cap").isNull(), F.lit("capture_off")))
    return (settings.where(F.col("is_enabled")).select("source_name")
            .join(dbs, "source_name", "left")
            .withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .join(_event_counts(events), "source_name", "left")
            .select("source_name", "reason",
                    F.coalesce(F.col("n_events"), F.lit(0)).cast("long").alias("n_events")))


def run_results_daily(results: DataFrame, settings: DataFrame) -> DataFrame:
    """Per calendar day of ``run_time``: calls, failures, unknown sources, updates."""
    known = settings.select("source_name", F.lit(True).alias("_known")).distinct()
    return (results.join(known, "source_name", "left")
            .groupBy(F.to_date("run_time").alias("run_date"))
            .agg(F.count(F.lit(1)).alias("n_runs"),
                 F.count(F.when(~F.coalesce(F.col("is_success"), F.lit(False)), F.lit(1)))
                 .alias("n_failed"),
                 F.count(F.when(F.col("_known").isNull(), F.lit(1))).alias("n_unknown"),
                 F.coalesce(F.sum(F.col("update_count").cast("long")), F.lit(0))
                 .alias("total_updates")))


def pending_changes(accepted: DataFrame, settings: DataFrame) -> DataFrame:
    """Per enabled source: the accepted events after its stored watermark.

    Shows how far collection lags: events, distinct objects, and the oldest
    and newest pending change.  A never-run source counts from 1900-01-01;
    sources with nothing pending report 0 and NULL times.
    """
    marks = settings.where(F.col("is_enabled")).select(
        "source_name", F.coalesce("last_change_time", codes.baseline_time()).alias("watermark"))
    pending = (_keyed(accepted).join(marks, "source_name", "inner")
               .where(F.col("change_time") > F.col("watermark"))
               .groupBy("source_name")
               .agg(F.count(F.lit(1)).alias("n_events"),
                    F.count_distinct(_object_pair()).alias("n_objects"),
                    F.min("change_time").alias("oldest_pending"),
                    F.max("change_time").alias("newest_pending")))
    return (marks.join(pending, "source_name", "left")
            .select("source_name", "watermark",
                    F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events"),
                    F.coalesce("n_objects", F.lit(0)).cast("long").alias("n_objects"),
                    "oldest_pending", "newest_pending"))


def contested_objects(accepted: DataFrame) -> DataFrame:
    """Changed objects that two or more logins changed, with those logins.

    ``logins`` lists the distinct non-NULL logins in ascending order;
    ``last_login`` is the login of the object's latest event (by time, then
    ``event_seq``), NULL when that event has none.
    """
    latest = F.struct("change_time", "event_seq")
    return (_keyed(accepted)
            .groupBy(*GROUP_KEY)
            .agg(F.array_sort(F.collect_set("login_name")).alias("logins"),
                 F.max_by("login_name", latest).alias("last_login"))
            .withColumn("n_logins", F.size("logins").cast("long"))
            .where(F.col("n_logins") >= 2)
            .select(*GROUP_KEY, "n_logins", "logins", "last_login"))


def object_timeline(accepted: DataFrame, slice_seconds: int = TRAIL_SLICE_SECONDS) -> DataFrame:
    """Every accepted event of every changed object, numbered in object order.

    ``step`` counts an object's events 1, 2, … in (time, ``event_seq``) order;
    ``prev_operation``, ``prev_login`` and ``gap_ms`` describe the object's
    event just before (NULL for its first event).

    An object's events are cut into time slices, as for the audit trail: the
    step and the preceding event are taken inside a slice, and the first row
    of a slice gets both from a small per-slice table (event count and last
    event per slice, prefix-summed over the object's slices).  So no window
    partition holds more than one slice of one object, however busy it is.
    """
    order = ["change_time", "event_seq"]
    tail = F.struct("change_time", "operation", "login_name")
    # One struct key: struct equality treats NULL parts as equal, so objects
    # with a NULL name keep their own group, and the final join reuses the
    # partitioning of the in-slice window instead of shuffling the events again.
    # Both join keys are non-NULL, so the optimizer infers no filter for one
    # side only, and the two branches share one scan and de-duplication.  A
    # NULL time goes to the lowest slice, as it sorts first.
    slice_no = F.coalesce(F.floor(epoch_micros(F.col("change_time"))
                                  / (slice_seconds * 1_000_000)),
                          F.lit(-(1 << 63)).cast("long"))
    ev = (_keyed(accepted)
          .select(F.struct(*GROUP_KEY).alias("_k"), "event_seq", "change_time", "operation",
                  "login_name", slice_no.alias("_slice")))
    inside = Window.partitionBy("_k", "_slice").orderBy(*order)
    local = (ev.withColumn("_pos", F.row_number().over(inside))
             .withColumn("_prev", F.lag(tail).over(inside)))
    slices = (local.groupBy("_k", "_slice")
              .agg(F.max("_pos").alias("_n"),
                   F.max_by(tail, F.struct(*order)).alias("_tail")))
    by_slice = Window.partitionBy("_k").orderBy("_slice")
    carried = slices.select(
        "_k", "_slice",
        F.coalesce(F.sum("_n").over(by_slice.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.lag("_tail").over(by_slice).alias("_before"))
    prev = F.when(F.col("_pos") == 1, F.col("_before")).otherwise(F.col("_prev"))
    return (local.join(carried, ["_k", "_slice"], "inner")
            .select(*[F.col(f"_k.{k}").alias(k) for k in GROUP_KEY],
                    (F.col("_offset") + F.col("_pos")).cast("long").alias("step"),
                    "event_seq", "change_time", "operation", "login_name",
                    prev.alias("_p"))
            .select(*GROUP_KEY, "step", "event_seq", "change_time", "operation", "login_name",
                    F.col("_p.operation").alias("prev_operation"),
                    F.col("_p.login_name").alias("prev_login"),
                    F.floor(micros_between(F.col("_p.change_time"), F.col("change_time")) / 1000).cast("long")
                    .alias("gap_ms")))
