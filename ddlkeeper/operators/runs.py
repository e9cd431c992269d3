"""The work list, run results, the run log and per-source state.

Settings hold one row per source and the run log one row per run; both are
joined to run results by source.  Per-source "latest run" state is a
``max_by`` over a struct keyed by ``run_seq``, which Spark combines map-side,
so a source that reports most of the runs does not load one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ddlkeeper.functions import codes
from ddlkeeper.functions.times import second_boundaries, ts_lit
from ddlkeeper.operators.sequence import dense_sequence

WORK_LIST_COLUMNS = [
    "source_name", "source_type", "connection_string", "local_path", "vcs_type", "vcs_exe",
    "vcs_path", "poll_interval", "last_update", "last_change_time", "last_success_time",
]
SETTINGS_COLUMNS = [
    "source_name", "id", "source_type", "connection_string", "local_path", "vcs_type",
    "vcs_exe", "vcs_path", "poll_interval", "is_enabled", "last_update", "last_change_time",
    "last_success_time", "is_last_success",
]
LOG_COLUMNS = [
    "id", "source_id", "is_success", "time_use", "update_count", "error_count", "error_desc",
    "last_change_time", "update_time",
]

# A source whose last success is younger than this needs no full first run.
FIRST_RUN_THRESHOLD_SECONDS = 3600


def _enabled(settings: DataFrame) -> DataFrame:
    return settings.where(F.col("is_enabled"))


def _work_list_columns():
    return [F.coalesce(F.col(c), codes.baseline_time()).alias(c) if c == "last_change_time"
            else F.col(c) for c in WORK_LIST_COLUMNS]


def active_sources(settings: DataFrame) -> DataFrame:
    """Enabled sources with their stored state; a never-run watermark becomes 1900-01-01."""
    return _enabled(settings).select(*_work_list_columns())


def first_run_flag(last_success: Column, now: str | dt.datetime) -> Column:
    """0 when the last success is under an hour before ``now`` (or after it), else 1."""
    d = second_boundaries(last_success, ts_lit(now))
    return (F.when(last_success.isNotNull() & (d < FIRST_RUN_THRESHOLD_SECONDS), F.lit(0))
            .otherwise(F.lit(1)))


def flag_first_run(settings: DataFrame, now: str | dt.datetime) -> DataFrame:
    return _enabled(settings).select(
        "source_name", "last_success_time",
        first_run_flag(F.col("last_success_time"), now).alias("is_first_run"))


def get_settings(settings: DataFrame, now: str | dt.datetime) -> DataFrame:
    """The work list: every enabled source, its connection details, watermark and flag.

    The connection string is passed through as an opaque value; nothing here
    logs or opens it.
    """
    return _enabled(settings).select(
        *_work_list_columns(),
        first_run_flag(F.col("last_success_time"), now).alias("is_first_run"))


def resolve_source_ids(results: DataFrame, settings: DataFrame) -> DataFrame:
    """Settings id of each run by exact source name, enabled or not; NULL when unknown."""
    ids = settings.select("source_name", F.col("id").alias("source_id"),
                          F.lit(True).alias("known"))
    return (results.join(ids, "source_name", "left")
            .withColumn("known", F.coalesce(F.col("known"), F.lit(False))))


def run_rejection_reason(known: Column, source_id: Column, is_success: Column,
                         error_desc: Column, last_change_time: Column) -> Column:
    """Why the run log cannot hold a run, or NULL when it can."""
    return (F.when(~known, F.lit("unknown_source"))
            .when(source_id.isNull(), F.lit("null_source_id"))
            .when(is_success.isNull() | error_desc.isNull() | last_change_time.isNull(),
                  F.lit("null_value")))


def with_rejection_reason(resolved: DataFrame) -> DataFrame:
    return resolved.withColumn("reason", run_rejection_reason(
        F.col("known"), F.col("source_id"), F.col("is_success"), F.col("error_desc"),
        F.col("last_change_time")))


def max_log_id(log: DataFrame) -> DataFrame:
    """One row: the greatest stored id, or 0 for an empty log."""
    return log.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long").alias("_base"))


def assign_log_ids(rows: DataFrame, log: DataFrame | None = None,
                   base_id: int | None = None) -> DataFrame:
    """Identity values for new log rows, continuing after the stored log.

    ``id = max(stored id) + n`` where ``n`` numbers the new rows 1, 2, … in
    ``run_seq`` (call) order across all sources, as an identity column would.
    The rows are numbered in even ranges of ``run_seq``, so no task holds them
    all, however far apart their numbers lie.  The stored maximum is ``base_id`` when the
    caller knows it (a store keeps it with each commit), else a scalar
    subquery over ``log``.  Running twice on the same inputs gives the same ids.
    """
    base = F.lit(base_id).cast("long") if base_id is not None else max_log_id(log).scalar()
    numbered = dense_sequence(rows, F.col("run_seq"), [], "_n")
    return numbered.withColumn("id", base + F.col("_n")).drop("_n")


def append_run_log(results: DataFrame, settings: DataFrame, log: DataFrame | None = None,
                   base_id: int | None = None) -> tuple[DataFrame, DataFrame]:
    """New run-log rows (failed runs included) and the runs the log rejects, with a reason."""
    resolved = with_rejection_reason(resolve_source_ids(results, settings))
    accepted = resolved.where(F.col("reason").isNull())
    rejected = resolved.where(F.col("reason").isNotNull())
    rows = assign_log_ids(accepted, log, base_id).select(
        "run_seq", "id", "source_id", "is_success", "time_use", "update_count", "error_count",
        "error_desc", "last_change_time", F.col("run_time").alias("update_time"))
    return rows, rejected


# Rounds number their runs from here on, reported runs stay below.
FIRST_ROUND_SEQ = 1 << 48


def run_state(results: DataFrame) -> DataFrame:
    """Per source name and origin: the last run and the last successful run, by ``run_seq``.

    Reported runs and collection rounds number their runs apart (see
    ``FIRST_ROUND_SEQ``), so each origin has a row of its own.

    A struct keeps a NULL watermark of a success distinct from "no success".
    The result can be merged with another batch's state by the same rule.
    """
    last = F.struct("run_seq", "run_time", "is_success")
    ok = F.col("is_success") == F.lit(True)
    succ = F.when(ok, F.struct("run_seq", "run_time", "last_change_time"))
    return results.groupBy("source_name", F.col("run_seq") >= FIRST_ROUND_SEQ).agg(
        F.max_by(last, F.col("run_seq")).alias("last_run"),
        F.max_by(succ, F.when(ok, F.col("run_seq"))).alias("last_success")).select(
        "source_name", "last_run", "last_success")


def merge_run_state(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combines two run states: of each origin, the run of higher ``run_seq`` wins."""
    u = a.unionByName(b)
    return u.groupBy("source_name", F.col("last_run.run_seq") >= FIRST_ROUND_SEQ).agg(
        F.max_by("last_run", F.col("last_run.run_seq")).alias("last_run"),
        F.max_by("last_success", F.col("last_success.run_seq")).alias("last_success")).select(
        "source_name", "last_run", "last_success")


def apply_run_state(settings: DataFrame, state: DataFrame) -> DataFrame:
    """Settings after applying run state; unknown names never add rows.

    Between a source's reported runs and its rounds, the later run time decides.
    """
    later = lambda c: F.max_by(c, F.when(F.col(c).isNotNull(), F.struct(
        F.col(c + ".run_time"), F.col(c + ".run_seq")))).alias(c)
    state = state.groupBy("source_name").agg(later("last_run"), later("last_success"))
    s = settings.join(state, "source_name", "left")
    has_run = F.col("last_run").isNotNull()
    has_ok = F.col("last_success").isNotNull()
    updates = {
        "last_update": F.when(has_run, F.col("last_run.run_time")).otherwise(F.col("last_update")),
        "is_last_success": F.when(has_run, F.col("last_run.is_success"))
        .otherwise(F.col("is_last_success")),
        "last_change_time": F.when(has_ok, F.col("last_success.last_change_time"))
        .otherwise(F.col("last_change_time")),
        "last_success_time": F.when(has_ok, F.col("last_success.run_time"))
        .otherwise(F.col("last_success_time")),
    }
    return s.select(*[updates[c].alias(c) if c in updates else F.col(c)
                      for c in SETTINGS_COLUMNS])


def apply_run_results(settings: DataFrame, results: DataFrame) -> DataFrame:
    """Source state after a batch of runs, as if applied one at a time in ``run_seq`` order.

    Every run sets ``last_update`` and ``is_last_success``; only the latest
    success sets ``last_change_time`` (even to an older or NULL value) and
    ``last_success_time``.  A NULL success flag counts as a failure.
    """
    return apply_run_state(settings, run_state(results))


def run_history(log: DataFrame, settings: DataFrame) -> DataFrame:
    """Log rows with their source name, joined on the nullable, non-unique settings id."""
    names = settings.where(F.col("id").isNotNull()).select(
        F.col("id").alias("source_id"), "source_name")
    return (log.join(names, "source_id", "left")
            .select("id", "source_name", "is_success", "time_use", "update_count",
                    "error_count", "error_desc", "update_time", "last_change_time"))
