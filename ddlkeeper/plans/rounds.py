"""Collection rounds: read the work list, collect every source's changes, record the outcome.

One round serves all enabled sources in a single set of Spark jobs: each
source's stored watermark and first-run flag become a per-source filter and
baseline switch of one :func:`collect_changes` plan.  The change set is
committed first and read back (which also cuts the lineage before the
bookkeeping), then the round's run results are recorded in the run store,
which advances the watermarks of the sources that succeeded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ddlkeeper.functions import text
from ddlkeeper.functions.times import epoch_micros, minus_minutes, ts_lit
from ddlkeeper.operators import runs
from ddlkeeper.operators.sequence import dense_sequence
from ddlkeeper.plans import changes as ch
from ddlkeeper.plans import run_store
from ddlkeeper.sources import sinks
from ddlkeeper.sources.tables import Catalog

RESULT_COLUMNS = [
    "source_name", "is_success", "time_use", "update_count", "error_count", "error_desc",
    "last_change_time", "run_time",
]
NO_SNAPSHOT = "no catalog snapshot for this source"
CAPTURE_OFF = "change capture is off for this source"


def changes_dir(root: str) -> str:
    return f"{root.rstrip('/')}/changes"


def runs_dir(root: str) -> str:
    return f"{root.rstrip('/')}/runs"


def _scan_bound(marks: DataFrame):
    """The lowest watermark, when no source needs a full run; used only to prune the scan."""
    row = marks.agg(F.max(F.col("init").cast("int")).alias("any_init"),
                    F.min("since").alias("lo")).first()
    if row is None or row.any_init or row.lo is None:
        return None
    return row.lo


def round_results(work: DataFrame, databases: DataFrame, written: DataFrame,
                  now: str | dt.datetime) -> DataFrame:
    """One run result per work-list source.

    A source with a snapshot and capture on succeeds, reporting its change
    rows and its next watermark; any other fails and keeps its watermark.
    """
    stats = written.groupBy("source_name").agg(F.count(F.lit(1)).alias("_n"),
                                               F.max("last_change_time").alias("_latest"))
    dbs = databases.select("source_name", F.col("capture_enabled").alias("_cap"))
    ok = F.coalesce(F.col("_cap") == 1, F.lit(False))
    return (work.join(dbs, "source_name", "left").join(stats, "source_name", "left")
            .select("source_name",
                    ok.alias("is_success"),
                    F.lit(0).alias("time_use"),
                    F.when(ok, F.coalesce(F.col("_n"), F.lit(0))).otherwise(0).cast("int")
                    .alias("update_count"),
                    F.when(ok, 0).otherwise(1).alias("error_count"),
                    F.when(ok, F.lit("")).when(F.col("_cap").isNull(), F.lit(NO_SNAPSHOT))
                    .otherwise(F.lit(CAPTURE_OFF)).alias("error_desc"),
                    F.when(ok, F.coalesce(F.col("_latest"),
                                          minus_minutes(ts_lit(now),
                                                        ch.EMPTY_POLL_LOOKBACK_MINUTES)))
                    .otherwise(F.col("last_change_time")).alias("last_change_time"),
                    ts_lit(now).alias("run_time")))


def number_runs(results: DataFrame) -> DataFrame:
    """Gives a round's results ``run_seq`` values that no reported run and no other round has.

    They start at the round's second times 2**32, far above the call numbers of
    reported runs, so a store can hold both and a repeated round is recognised.
    """
    second = F.floor(epoch_micros(F.col("run_time")) / 1_000_000).cast("long")
    base = second * (1 << 32)
    numbered = dense_sequence(results, F.xxhash64("source_name"), ["source_name"], "_n")
    return numbered.withColumn("run_seq", base + F.col("_n")).drop("_n")


def poll_cycle(spark: SparkSession, events: DataFrame, catalog: Catalog, root: str,
               now: str | dt.datetime, eol: str = text.LF, tag: str | None = None) -> DataFrame:
    """One round for all enabled sources; returns the round's committed run results.

    ``root`` holds the run store (initialised by the caller with
    :func:`ddlkeeper.plans.run_store.init_store`) and the change sets.
    """
    tag = tag or f"round@{now}"
    settings = run_store.current_settings(spark, runs_dir(root))
    work = runs.get_settings(settings, now)
    marks = work.select("source_name", F.col("last_change_time").alias("since"),
                        (F.col("is_first_run") == 1).alias("init"))
    changes = ch.collect_changes(events, catalog, marks, eol=eol, min_since=_scan_bound(marks))
    c = sinks.write_change_set(spark, changes, changes_dir(root), tag)
    written = sinks.read_committed_change_set(spark, changes_dir(root), c)
    results = number_runs(round_results(work, catalog.databases, written, now))
    run_store.record_runs(spark, runs_dir(root), results, tag=tag)
    return results.select(*RESULT_COLUMNS)


def poll_rounds(spark: SparkSession, events: DataFrame, catalog: Catalog, root: str,
                nows: list[str | dt.datetime], eol: str = text.LF) -> DataFrame:
    """Successive rounds, each starting from the watermarks the previous one stored.

    A round sees the events up to its own time.
    """
    out = None
    for i, now in enumerate(nows):
        known = events.where(F.col("start_time") <= ts_lit(now))
        r = poll_cycle(spark, known, catalog, root, now, eol, tag=f"round-{i}@{now}")
        r = r.withColumn("round", F.lit(i))
        out = r if out is None else out.unionByName(r)
    return out
