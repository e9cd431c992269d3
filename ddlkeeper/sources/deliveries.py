"""One lasting event table that grows by trace exports, with a ledger of what each export added.

Per load, the store (see :mod:`ddlkeeper.sources.store`) holds:

* ``events``: the events that no load before it stored, by source and day;
* ``credits``: for each event, the first export that holds it, in order of
  delivery time and id.  An export that is loaded late may come before the one
  credited so far; then a later load has a new credit for a stored event;
* ``counts``: per export, how many events it holds and by how much its credits
  changed.  Added up, they do not depend on how exports were dealt to loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ddlkeeper import schemas
from ddlkeeper.operators.sequence import running_total
from ddlkeeper.session import materialize, rebalanced
from ddlkeeper.sources import store

_EXPORT = [T.StructField("exported_at", T.TimestampNTZType()), T.StructField("export_id", T.LongType())]
CREDITS = T.StructType([T.StructField("event_seq", T.LongType()), *_EXPORT])
COUNTS = T.StructType([*_EXPORT, T.StructField("n_events", T.LongType()),
                       T.StructField("n_new", T.LongType())])


def _credits(spark: SparkSession, root: str, commits: list[store.Commit], low: int | None,
             high: int | None) -> DataFrame:
    """Who is credited with the stored events from ``low`` to ``high``.

    Loads outside the range are not opened, and of the others Spark reads only
    the parts of files whose events lie in it.
    """
    near = store.overlapping(commits, "credits", low, high)
    return (store.read_frame(spark, root, "credits", CREDITS, near)
            .where(F.col("event_seq").between(F.lit(low), F.lit(high)))
            .groupBy("event_seq").agg(F.min(F.struct("exported_at", "export_id")).alias("_held")))


def append_exports(spark: SparkSession, events: DataFrame, exports: DataFrame, listings: DataFrame,
                   root: str) -> store.Commit | None:
    """Adds the events of ``exports`` to the store under ``root``; exports loaded before add nothing.

    ``listings`` says which events an export holds; those that ``events`` lacks
    do not count.  Returns None when every export is known already.
    """
    commits = store.list_commits(spark, root)
    known = store.read_frame(spark, root, "counts", COUNTS, commits).select("export_id")
    new = materialize(exports.select("exported_at", "export_id").distinct()
                      .join(known, "export_id", "left_anti"), "new_exports")
    if new.isEmpty():
        return None
    rows = (events.select(*schemas.DDL_EVENTS.fieldNames())
            .join(listings.join(new, "export_id", "left_semi"), "event_seq", "left_semi").distinct())
    listed = materialize(listings.select("event_seq", "export_id").distinct().join(new, "export_id")
                         .join(rows.select("event_seq"), "event_seq", "left_semi"), "listed_events")
    low, high = listed.agg(F.min("event_seq"), F.max("event_seq")).first()
    first = listed.groupBy("event_seq").agg(F.min(F.struct("exported_at", "export_id")).alias("_first"))
    first = first.join(_credits(spark, root, commits, low, high), "event_seq", "left")
    moved = materialize(first.where(F.col("_held").isNull() | (F.col("_first") < F.col("_held"))),
                        "moved_credits")

    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    changes = (new.select("*", none.alias("n_events"), none.alias("n_new"))
               .unionByName(listed.select("exported_at", "export_id", one.alias("n_events"), none.alias("n_new")))
               .unionByName(moved.select("_first.*", none.alias("n_events"), one.alias("n_new")))
               .unionByName(moved.where("_held IS NOT NULL").select(
                   "_held.*", none.alias("n_events"), (-one).alias("n_new"))))
    fresh = (rows.join(moved.where("_held IS NULL").select("event_seq"), "event_seq", "left_semi")
             .select(*schemas.DDL_EVENTS.fieldNames(), F.to_date("start_time").alias("event_date")))
    return store.commit(
        spark, root,
        {"events": rebalanced(fresh, "source_name", "event_date"),
         "credits": moved.select("event_seq", "_first.*").repartitionByRange("event_seq")
         .sortWithinPartitions("event_seq"),
         "counts": changes.groupBy("exported_at", "export_id").agg(
             F.sum("n_events").alias("n_events"), F.sum("n_new").alias("n_new"))},
        meta={"low": low, "high": high}, partition_by={"events": ["source_name", "event_date"]})


def export_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Per loaded export: the events it holds, those it was the first to hold, and the table's size by then."""
    counts = (store.read_frame(spark, root, "counts", COUNTS, store.list_commits(spark, root))
              .groupBy("exported_at", "export_id")
              .agg(F.sum("n_events").alias("n_events"), F.sum("n_new").alias("n_new")))
    return (running_total(counts, "n_new", F.to_date("exported_at"), ["exported_at", "export_id"], "n_stored")
            .select("export_id", "exported_at", "n_events", "n_new",
                    (F.col("n_events") - F.col("n_new")).alias("n_repeated"), "n_stored"))
