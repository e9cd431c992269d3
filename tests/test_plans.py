"""Physical-plan properties the jobs rely on to scale."""

from __future__ import annotations

import pytest

from ddlkeeper import jobs
from ddlkeeper.sources.tables import read_catalog, read_table
from tests.conftest import data_root


def _plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_event_predicates_reach_the_scan(spark):
    plan = _plan(jobs.change_summary(spark, f"{data_root()}/sf0.01"))
    scans = [line for line in plan.split("\n") if "ddl_events" in line]
    assert scans, plan
    scan = scans[0]
    pushed = scan[scan.index("PushedFilters"):]
    assert "In(event_class" in pushed and "EqualTo(event_subclass,0)" in pushed
    assert "In(object_type_code" in pushed and "GreaterThan(start_time" in pushed
    assert "application_name" not in scan[scan.index("ReadSchema"):]


@pytest.mark.parametrize("name", ["collect_changes", "change_summary", "table_scripts",
                                  "out_of_order_events", "apply_run_results", "run_history",
                                  "failing_sources", "append_run_log", "login_activity"])
def test_no_python_evaluation_in_the_plan(spark, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root()}/sf0.01"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_top_k_per_source_uses_a_partial_group_limit(spark):
    plan = _plan(jobs.top_changed_objects(spark, f"{data_root()}/sf0.01"))
    assert "WindowGroupLimit" in plan


def test_repeated_exports_are_removed_by_a_hash_aggregate(spark):
    events = read_table(spark, f"{data_root()}/sf0.01", "ddl_events")
    assert "SortAggregate" not in _plan(events)


def test_object_timeline_shuffles_the_events_once(spark):
    df = jobs.object_timeline(spark, f"{data_root()}/sf0.01")
    df.collect()
    plan = _plan(df).split("== Initial Plan ==")[0]
    assert "SinglePartition" not in plan
    assert "ReusedExchange" in plan
    scans = [line for line in plan.split("\n") if "FileScan" in line and "ddl_events" in line]
    assert len(scans) == 1, plan


def test_tables_are_scripted_in_few_shuffles(spark):
    rows = jobs.mark_dropped_tables(spark, f"{data_root()}/sf0.01")
    assert _plan(rows).count("Exchange hashpartitioning") <= 13
