"""What collection by watermark misses when trace files are delivered late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ddlkeeper.functions.times import epoch_micros
from ddlkeeper.session import materialize

# Width of the time slices in which events meet polls.
SLICE_SECONDS = 3600


def first_delivery(exports: DataFrame, listings: DataFrame) -> DataFrame:
    """When each event could first be read: the earliest of the exports that hold it."""
    return (listings.join(exports, "export_id").groupBy("event_seq")
            .agg(F.min("exported_at").alias("exported_at")))


def _slice(time: Column) -> Column:
    return F.floor(epoch_micros(time) / (SLICE_SECONDS * 1_000_000))


def _schedule(polls: DataFrame) -> DataFrame:
    """Each poll with the one before it and the next that takes all events.

    A source is polled once in many minutes however many events it has, so the
    polls of one source are few enough to be ordered in one task.
    """
    order = Window.partitionBy("source_name").orderBy("polled_at", "poll_id")
    later = order.rowsBetween(1, Window.unboundedFollowing)
    return polls.select(
        "source_name", "poll_id", "polled_at", "since", "is_first_run",
        F.lag("polled_at").over(order).alias("_after"),
        F.lag("since").over(order).alias("_since_before"),
        F.min(F.when(F.col("is_first_run"), F.col("polled_at"))).over(later).alias("_next_full"))


def skipped_events(accepted: DataFrame, delivered: DataFrame, schedule: DataFrame) -> DataFrame:
    """Events that the first poll after their delivery did not collect, with that poll.

    An as-of join: each poll serves the deliveries since the one before it.
    Both sides are cut into time slices, so a busy source is spread over tasks.
    Deliveries from before a source's first poll are put into that poll's slice.
    """
    starts = schedule.where(F.col("_after").isNull()).select(
        "source_name", _slice(F.col("polled_at")).alias("_start"))
    events = (accepted.select("source_name", "event_seq", "change_time").join(delivered, "event_seq")
              .join(starts, "source_name")
              .withColumn("_slice", F.greatest(_slice(F.col("exported_at")), F.col("_start"))))
    served = schedule.withColumn("_slice", F.explode(F.sequence(
        _slice(F.coalesce("_after", "polled_at")), _slice(F.col("polled_at")))))
    return (events.join(served, ["source_name", "_slice"])
            .where((F.col("exported_at") <= F.col("polled_at"))
                   & (F.col("_after").isNull() | (F.col("exported_at") > F.col("_after")))
                   & ~F.col("is_first_run") & (F.col("change_time") <= F.col("since")))
            .drop("_slice", "_start", "_after", "_since_before", "is_first_run"))


def watermark_loss(accepted: DataFrame, exports: DataFrame, listings: DataFrame,
                   polls: DataFrame) -> DataFrame:
    """Changes that polls skipped as older than the watermark, and when a later poll caught up.

    A later poll collects a skipped event when it takes all events, or when its
    watermark lies before the event.  The first one of the latter kind follows a
    poll whose watermark does not, so only polls whose watermark moved back over
    the event's time need to be looked at.
    """
    schedule = _schedule(polls)
    skipped = materialize(skipped_events(accepted, first_delivery(exports, listings), schedule),
                          "skipped_events")
    oldest = skipped.groupBy("source_name").agg(_slice(F.min("change_time")).alias("_oldest"))
    back = (schedule.where(F.col("since") < F.col("_since_before")).join(oldest, "source_name")
            .withColumn("_first", F.greatest(_slice(F.col("since")), F.col("_oldest")))
            .withColumn("_last", _slice(F.col("_since_before"))).where("_first <= _last")
            .select("source_name", F.col("poll_id").alias("_id"), F.col("polled_at").alias("_at"),
                    F.col("since").alias("_from"), F.col("_since_before").alias("_to"),
                    F.explode(F.sequence("_first", "_last")).alias("_slice")))
    caught = (skipped.withColumn("_slice", _slice(F.col("change_time")))
              .join(back, ["source_name", "_slice"])
              .where((F.col("change_time") > F.col("_from")) & (F.col("change_time") <= F.col("_to"))
                     & (F.struct("_at", "_id") > F.struct("polled_at", "poll_id")))
              .groupBy("source_name", "event_seq").agg(F.min("_at").alias("_caught")))
    return (skipped.join(caught, ["source_name", "event_seq"], "left")
            .select("source_name", "event_seq", "change_time", "exported_at", "poll_id",
                    F.col("since").alias("watermark"),
                    F.least("_next_full", "_caught").alias("recovered_at")))
