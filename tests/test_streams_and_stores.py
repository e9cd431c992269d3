"""Streams, committed stores and the script store keep exact results across
batching, late files, replays, restarts and interrupted commits."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from ddlkeeper import jobs
from ddlkeeper.operators import runs
from ddlkeeper.plans import changes as ch
from ddlkeeper.plans import run_store, script_store
from ddlkeeper.sources import store
from ddlkeeper.sources.tables import read_catalog, read_table
from ddlkeeper.streaming import change_sets, run_results
from tests import builders as b
from tests.compare import diff, rows_of_spark
from tests.conftest import data_root

SF = "sf0.01"


def _data():
    return f"{data_root()}/{SF}"


def _split(df, folder, n, key):
    """Writes ``df`` as ``n`` files cut by ``key`` modulo ``n`` into ``folder``."""
    paths = []
    for i in range(n):
        p = f"{folder}/part{i}"
        df.where(F.pmod(F.col(key), F.lit(n)) == i).coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _move_files(spark, src_dirs, dest):
    """Copies the parquet files of ``src_dirs`` into one flat folder, one file per dir."""
    for i, d in enumerate(src_dirs):
        spark.read.parquet(d).coalesce(1).write.mode("errorifexists").parquet(f"{dest}/f{i}")


def test_replaying_a_stream_batch_changes_nothing(spark, scratch):
    events = read_table(spark, _data(), "ddl_events", dedupe=False).where("event_seq % 3 = 0")
    cat = read_catalog(spark, _data())
    root = f"{scratch}/replay"
    change_sets.process_batch(spark, events, 0, cat, root)
    first = rows_of_spark(change_sets.current_change_table(spark, root))
    change_sets.process_batch(spark, events, 0, cat, root)
    assert rows_of_spark(change_sets.current_change_table(spark, root)) == first
    assert rows_of_spark(change_sets.stored_events(spark, root)) == rows_of_spark(
        change_sets.stored_events(spark, root).distinct())


def test_an_interrupted_commit_stays_invisible(spark, scratch):
    root = f"{scratch}/store"
    first = spark.range(3).withColumnRenamed("id", "x")
    store.commit(spark, root, {"t": first})
    # Data written for a second version, but no commit marker (the writer died).
    spark.range(10).withColumnRenamed("id", "x").write.parquet(
        store.frame_path(root, "t", "dead-attempt"))
    schema = first.schema
    assert sorted(r.x for r in store.read_latest(spark, root, "t", schema).collect()) == [0, 1, 2]


def test_recording_a_batch_twice_logs_nothing_twice(spark, scratch):
    settings = read_table(spark, _data(), "source_settings")
    log = read_table(spark, _data(), "run_log")
    results = read_table(spark, _data(), "run_results")
    root = f"{scratch}/runs"
    run_store.init_store(spark, root, settings, log)
    first = run_store.record_runs(spark, root, results)
    n_log = run_store.current_log(spark, root).count()
    settings_after = rows_of_spark(run_store.current_settings(spark, root))
    again = run_store.record_runs(spark, root, results)
    assert again.count() == 0
    assert run_store.current_log(spark, root).count() == n_log
    assert rows_of_spark(run_store.current_settings(spark, root)) == settings_after
    assert first.count() == results.count()


def test_script_store_upsert_keeps_absent_keys_and_is_idempotent(spark, scratch):
    data = _data()
    events = read_table(spark, data, "ddl_events", dedupe=False)
    cat = read_catalog(spark, data)
    cutoff = jobs.REPORT_SINCE
    root = f"{scratch}/scripts"
    prior = ch.collect_changes(events.where(F.col("start_time") <= F.lit(cutoff)
                                            .cast("timestamp_ntz")), cat, None, True)
    new = ch.collect_changes(events, cat, cutoff)
    script_store.merge_changes(spark, root, prior, ch.next_watermark(prior, cat.databases, cutoff))
    script_store.merge_changes(spark, root, new, ch.next_watermark(new, cat.databases,
                                                                   jobs.REPORT_NOW))
    key = ["source_name", "name_key", "object_type"]
    expected = new.unionByName(prior.join(new.select(*key), key, "left_anti"))
    cols = [c for c in script_store.STORE_COLUMNS if c != "file_name"]
    got = rows_of_spark(script_store.current_scripts(spark, root).select(*cols))
    assert got == rows_of_spark(expected.select(*cols))
    script_store.merge_changes(spark, root, new, ch.next_watermark(new, cat.databases,
                                                                   jobs.REPORT_NOW))
    assert rows_of_spark(script_store.current_scripts(spark, root).select(*cols)) == got
    script_store.compact(spark, root)
    assert rows_of_spark(script_store.current_scripts(spark, root).select(*cols)) == got


def test_compacting_the_stream_change_table_keeps_its_rows(spark, scratch):
    events = read_table(spark, _data(), "ddl_events", dedupe=False)
    cat = read_catalog(spark, _data())
    root = f"{scratch}/compact"
    change_sets.process_batch(spark, events.where("event_seq % 2 = 0"), 0, cat, root)
    change_sets.process_batch(spark, events.where("event_seq % 2 = 1"), 1, cat, root)
    before = rows_of_spark(change_sets.current_change_table(spark, root))
    change_sets.compact_change_table(spark, root)
    assert rows_of_spark(change_sets.current_change_table(spark, root)) == before
    change_sets.process_batch(spark, events.where("event_seq % 5 = 0"), 2, cat, root)
    assert rows_of_spark(change_sets.current_change_table(spark, root)) == before
