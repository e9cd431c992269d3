"""Collection that continues from a store."""

from __future__ import annotations

from pyspark.sql import functions as F

from ddlkeeper import jobs, schemas
from ddlkeeper.plans import changes as ch
from ddlkeeper.plans import continuing
from ddlkeeper.session import new_run_dir
from ddlkeeper.sources import sinks
from ddlkeeper.sources.tables import read_control_tables
from tests import builders as b
from tests.compare import diff, rows_of_spark
from tests.conftest import data_root


def _collected(df):
    return sorted((r.obj_name, r.last_operation, str(r.since)) for r in df.collect())


def test_calls_start_from_stored_watermarks_and_repeats_replace(spark):
    cat = b.catalog(spark, objects=[(1, "dbo", "p_old", "P ", None)], texts=[(1, "select 1")])
    first = [b.event(1, 7, "p_a", 8272, 46, "2026-05-01 10:00:00")]
    late = b.event(2, 8, "p_late", 8272, 46, "2026-05-01 09:00:00")
    second = [*first, late, b.event(3, 7, "p_a", 8272, 164, "2026-05-01 11:00:00")]
    root = new_run_dir(spark, "test_continuing")
    one = continuing.collect_next(spark, b.events(spark, first), cat, root, "2026-05-01 10:30:00")
    assert _collected(one) == [("p_a", "CREATE", "None"), ("p_old", "", "None")]
    want = [("p_a", "ALTER", "2026-05-01 10:00:00")]
    for _ in range(2):
        two = continuing.collect_next(spark, b.events(spark, second), cat, root,
                                      "2026-05-01 11:30:00")
        assert _collected(two) == want
    three = continuing.collect_next(spark, b.events(spark, second), cat, root,
                                    "2026-05-01 12:00:00")
    assert _collected(three) == []


def test_each_source_gets_its_own_incremental_change_set(spark):
    data_dir = f"{data_root()}/sf0.001"
    got = jobs.continue_collection(spark, data_dir)
    marks = [r for r in got.select("source_name", "since").distinct().collect()]
    assert marks
    cat, events = jobs.read_catalog(spark, data_dir), jobs._events(spark, data_dir)
    for r in marks[:1]:
        want = ch.collect_changes(events, cat, r.since).where(F.col("source_name") == r.source_name)
        mine = got.where(F.col("source_name") == r.source_name).drop("since")
        a, c = rows_of_spark(mine.select(*ch.CHANGE_SET_COLUMNS)), rows_of_spark(want)
        assert a == c, diff(a, c)


def test_control_tables_of_a_new_store_are_typed_and_empty(spark):
    settings, log = read_control_tables(spark, new_run_dir(spark, "no_tables"))
    assert (settings.schema, log.schema) == (schemas.SOURCE_SETTINGS, schemas.RUN_LOG)
    assert settings.isEmpty() and log.isEmpty()


def test_first_runs_scan_the_events_once(spark):
    rows = jobs.add_baseline(spark, f"{data_root()}/sf0.001")
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert sum("event_class" in line and "Relation" in line for line in plan.splitlines()) == 1


def test_jobs_on_a_lasting_store_replace_or_skip(spark):
    data_dir, root = f"{data_root()}/sf0.001", new_run_dir(spark, "test_lasting")
    first = rows_of_spark(jobs.write_change_set(spark, data_dir, root=f"{root}/changes"))
    assert rows_of_spark(jobs.write_change_set(spark, data_dir, root=f"{root}/changes")) == first
    assert rows_of_spark(sinks.read_change_set(spark, f"{root}/changes")) == first
    assert jobs.record_runs(spark, data_dir, root=f"{root}/runs").count() > 0
    assert jobs.record_runs(spark, data_dir, root=f"{root}/runs").count() == 0
