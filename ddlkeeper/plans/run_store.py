"""Recording collector runs into a committed store of settings, run log and state.

The store (see :mod:`ddlkeeper.sources.store`) holds, per commit:

* ``log``: the run-log rows appended by that commit (all parts together are the log);
* ``seen``: the ``run_seq`` of every run the commit processed, so a batch
  that is recorded again logs nothing twice (sorted, and its range noted in the
  commit, so a batch reads only what it can overlap);
* ``rejected``: runs the log cannot hold, with a reason (quarantine);
* ``state``: per source, the last run and the last success so far, merged
  across commits by ``run_seq`` so runs that arrive late still apply in call
  order;
* ``settings``: the settings table after all runs so far.

``base``, written by :func:`init_store`, keeps the settings as first loaded;
current settings are always ``base`` with the merged state applied.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ddlkeeper import schemas
from ddlkeeper.operators import runs
from ddlkeeper.sources import store

RUN_STATE = T.StructType([
    T.StructField("source_name", T.StringType()),
    T.StructField("last_run", T.StructType([
        T.StructField("run_seq", T.LongType()), T.StructField("run_time", T.TimestampNTZType()),
        T.StructField("is_success", T.BooleanType())])),
    T.StructField("last_success", T.StructType([
        T.StructField("run_seq", T.LongType()), T.StructField("run_time", T.TimestampNTZType()),
        T.StructField("last_change_time", T.TimestampNTZType())])),
])
SEEN = T.StructType([T.StructField("run_seq", T.LongType())])
REJECTED = T.StructType(list(schemas.RUN_RESULTS.fields) + [
    T.StructField("reason", T.StringType())])
OUTCOME = T.StructType([
    T.StructField("run_seq", T.LongType()), T.StructField("source_name", T.StringType()),
    T.StructField("logged", T.BooleanType()), T.StructField("reason", T.StringType()),
    T.StructField("state_updated", T.BooleanType()),
])


def _max_id_of(spark: SparkSession, root: str):
    def meta(attempt: str) -> dict:
        part = spark.read.schema(schemas.RUN_LOG).parquet(store.frame_path(root, "log", attempt))
        return {"max_log_id": part.agg(F.max("id")).first()[0]}
    return meta


def init_store(spark: SparkSession, root: str, settings: DataFrame, log: DataFrame) -> None:
    """Loads the settings and the existing run log as the store's first version.

    The greatest log id is kept in the commit marker, so later batches number
    their rows without scanning the log.
    """
    if store.latest_commit(spark, root) is not None:
        return
    store.commit(spark, root, {
        "base": settings.select(*runs.SETTINGS_COLUMNS),
        "settings": settings.select(*runs.SETTINGS_COLUMNS),
        "log": log.select(*runs.LOG_COLUMNS),
    }, tag="init", meta_from_written=_max_id_of(spark, root))


def base_log_id(commits: list[store.Commit]) -> int:
    """The greatest log id recorded so far (0 for an empty log)."""
    ids = [c.meta.get("max_log_id") for c in commits if c.meta.get("max_log_id") is not None]
    return max(ids, default=0)


def _fresh_runs(spark: SparkSession, root: str, results: DataFrame,
                commits: list[store.Commit]) -> tuple[DataFrame, dict]:
    """The reported runs not recorded yet, and their range of ``run_seq``.

    Commits outside the range are not opened, and of the others Spark reads
    only the parts of files whose runs lie in it.  Every frame of a commit
    derives from the fresh runs, so they are kept until it is written (a lost
    block is recomputed from its lineage).
    """
    batch = results.select(*schemas.RUN_RESULTS.fieldNames()).distinct()
    low, high = batch.agg(F.min("run_seq"), F.max("run_seq")).first()
    seen = store.read_frame(spark, root, "seen", SEEN, store.overlapping(commits, "seen", low, high))
    fresh = batch.join(seen.where(F.col("run_seq").between(F.lit(low), F.lit(high))), "run_seq", "left_anti")
    return (fresh.select(*schemas.RUN_RESULTS.fieldNames()).persist(StorageLevel.MEMORY_AND_DISK),
            {"low": low, "high": high})


def _seen_frame(fresh: DataFrame) -> DataFrame:
    return fresh.select("run_seq").repartitionByRange("run_seq").sortWithinPartitions("run_seq")


def current_settings(spark: SparkSession, root: str) -> DataFrame:
    return store.read_latest(spark, root, "settings", schemas.SOURCE_SETTINGS)


def current_log(spark: SparkSession, root: str) -> DataFrame:
    """Every committed log part."""
    return store.read_frame(spark, root, "log", schemas.RUN_LOG, store.list_commits(spark, root))


def current_rejected(spark: SparkSession, root: str) -> DataFrame:
    """Every run the log rejected so far, with its reason (the quarantine)."""
    return store.read_frame(spark, root, "rejected", REJECTED, store.list_commits(spark, root))


def current_state(spark: SparkSession, root: str) -> DataFrame:
    return store.read_latest(spark, root, "state", RUN_STATE)


APPENDED = T.StructType([T.StructField("run_seq", T.LongType())] + list(schemas.RUN_LOG.fields))


def append_runs(spark: SparkSession, root: str, results: DataFrame,
                tag: str | None = None) -> DataFrame:
    """Appends a batch of runs to the stored log (no state update); rejects are quarantined.

    Runs already processed are skipped.  Returns the appended rows with their
    ``run_seq``, as stored.
    """
    commits = store.list_commits(spark, root)
    settings = store.read_frame(spark, root, "settings", schemas.SOURCE_SETTINGS,
                                [c for c in commits if "settings" in c.frames][-1:])
    fresh, span = _fresh_runs(spark, root, results, commits)
    rows, rejected = runs.append_run_log(fresh, settings, base_id=base_log_id(commits))
    c = store.commit(spark, root, {
        "log": rows.select(*runs.LOG_COLUMNS),
        "appended": rows.select(*APPENDED.fieldNames()),
        "seen": _seen_frame(fresh),
        "rejected": rejected.select(*REJECTED.fieldNames()),
    }, tag=tag, meta=span, meta_from_written=_max_id_of(spark, root))
    fresh.unpersist()
    return store.read_frame(spark, root, "appended", APPENDED, [c])


def record_runs(spark: SparkSession, root: str, results: DataFrame,
                tag: str | None = None, extra_meta: dict | None = None) -> DataFrame:
    """Logs a batch of runs, updates source state, and commits both as one version.

    Runs already processed by an earlier commit are skipped.  Returns, per
    run of the batch, whether it was logged, why not, and whether a source's
    state was updated.
    """
    commits = store.list_commits(spark, root)
    base = store.read_frame(spark, root, "base", schemas.SOURCE_SETTINGS,
                            [c for c in commits if "base" in c.frames][-1:])
    settings = store.read_frame(spark, root, "settings", schemas.SOURCE_SETTINGS,
                                [c for c in commits if "settings" in c.frames][-1:])
    state = store.read_frame(spark, root, "state", RUN_STATE,
                             [c for c in commits if "state" in c.frames][-1:])

    fresh, span = _fresh_runs(spark, root, results, commits)
    rows, rejected = runs.append_run_log(fresh, settings, base_id=base_log_id(commits))
    new_state = runs.merge_run_state(state, runs.run_state(fresh))
    new_settings = runs.apply_run_state(base, new_state)
    known = settings.select("source_name", F.lit(True).alias("_known"))
    outcome = (runs.with_rejection_reason(runs.resolve_source_ids(fresh, settings))
               .join(known, "source_name", "left")
               .select("run_seq", "source_name", F.col("reason").isNull().alias("logged"),
                       "reason", F.coalesce(F.col("_known"), F.lit(False))
                       .alias("state_updated")))
    c = store.commit(spark, root, {
        "log": rows.select(*runs.LOG_COLUMNS),
        "seen": _seen_frame(fresh),
        "rejected": rejected.select(*REJECTED.fieldNames()),
        "state": new_state,
        "settings": new_settings,
        "outcome": outcome,
    }, tag=tag, meta=span | (extra_meta or {}),
        meta_from_written=_max_id_of(spark, root))
    fresh.unpersist()
    return store.read_frame(spark, root, "outcome", OUTCOME, [c])


def logged_runs(spark: SparkSession, root: str) -> DataFrame:
    """Per source name: how many recorded runs entered the log."""
    outcomes = store.read_frame(spark, root, "outcome", OUTCOME, store.list_commits(spark, root))
    return outcomes.where("logged").groupBy("source_name").agg(F.count(F.lit(1)).alias("n_logged"))
