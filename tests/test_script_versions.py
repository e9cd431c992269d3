"""Script versions from successive snapshots."""

from __future__ import annotations

from pyspark.sql import functions as F

from ddlkeeper.plans import script_versions as versions
from ddlkeeper.session import new_run_dir
from tests import builders as b


def test_versions_start_end_and_come_again(spark):
    root = new_run_dir(spark, "test_versions")
    p, q = (1, "dbo", "p", "P ", None), (2, "dbo", "q", "P ", None)
    snapshots = [("2026-01-01", [p, q], "a"), ("2026-01-02", [p], "a"), ("2026-01-03", [p, q], "b")]
    for _ in range(2):  # a snapshot that is loaded again adds nothing
        for day, objects, text in snapshots:
            cat = b.catalog(spark, capture=0, objects=objects, texts=[(1, "same"), (2, text)])
            versions.add_snapshot(spark, cat, f"{day} 00:00:00", root)
    rows = versions.script_versions(spark, root).collect()
    assert sorted((r.name_key, r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.source_code[-4:])
                  for r in rows) == [("p", 1, 1, None, "same"), ("q", 1, 1, 2, "GO\na"), ("q", 2, 3, None, "GO\nb")]
    events = b.events(spark, []).select(
        "source_name", F.col("object_name").alias("obj_name"), F.lit("P").alias("object_type"),
        F.col("start_time").alias("change_time"))
    logged = spark.createDataFrame([("s1", "Q ", "P", b.ts("2026-01-02 12:00:00"))], events.schema)
    left = versions.unlogged_changes(versions.stored_changes(spark, root), logged).collect()
    assert [(r.name_key, r.change, r.seen_at.day) for r in left] == [("q", "DROP", 2)]
