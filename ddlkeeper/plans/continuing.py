"""Collection that continues: events, change sets and watermarks stay in one store between calls."""

from __future__ import annotations

import datetime as dt
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ddlkeeper.functions import text
from ddlkeeper.plans import changes as ch
from ddlkeeper.sources import ingest, sinks, store
from ddlkeeper.sources.tables import Catalog


def _starting_points(spark: SparkSession, databases: DataFrame, root: str,
                     poll_id: str) -> DataFrame:
    """Each source's watermark before this poll; a source without one starts with a first run."""
    earlier = [c for c in takewhile(lambda c: c.tag != poll_id, store.list_commits(spark, root))
               if "watermarks" in c.frames]
    stored = store.read_frame(spark, root, "watermarks", sinks.WATERMARKS, earlier[-1:])
    return (databases.select("source_name").distinct()
            .join(stored.select("source_name", F.col("next_watermark").alias("since")),
                  "source_name", "left")
            .withColumn("init", F.col("since").isNull()))


def collect_next(spark: SparkSession, delivered: DataFrame, catalog: Catalog, root: str,
                 now: str | dt.datetime, eol: str = text.LF) -> DataFrame:
    """Adds ``delivered`` events to the store and collects what changed since the last call.

    The change set is written per source together with the next watermarks.
    Calls are told apart by ``now``: a repeated call starts from the watermarks
    that the first one found, and its output replaces the earlier one.  Returns
    the change rows with ``since``, the watermark they were collected from
    (null on a source's first run).
    """
    events_root, polls_root, poll_id = f"{root}/events", f"{root}/polls", f"poll@{now}"
    ingest.append_events(spark, delivered, events_root)
    since = _starting_points(spark, catalog.databases, polls_root, poll_id)
    oldest = since.agg(F.min("since").alias("oldest"), F.bool_or("init").alias("init")).first()
    # Collecting removes repeats itself, from the few columns and rows that it needs.
    changes = ch.collect_changes(ingest.read_event_table(spark, events_root, dedupe=False), catalog, since,
                                 eol=eol, min_since=None if oldest.init else oldest.oldest)
    done = sinks.publish_change_set(spark, changes, ch.next_watermark(
        changes, catalog.databases, now), polls_root, poll_id)
    return (sinks.read_committed_change_set(spark, polls_root, done)
            .join(since.select("source_name", "since"), "source_name")
            .select("source_name", "db_name", "name_key", "obj_name", "object_type", "object_id",
                    "since", "last_change_time", "last_operation", "operation_text",
                    "source_code"))
