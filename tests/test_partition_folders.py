"""Partition folders written by tasks hold what Spark's own partitioned write would."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from ddlkeeper.session import rebalanced
from ddlkeeper.sources import folders, store
from tests import builders as b


def test_folders_match_a_partitioned_write(spark, scratch):
    names = ["plain", "a/b=c %41", "naïve 源", "", None, "[x]:{y}^'\"#*?\\"]
    rows = [(name, dt.date(2026, 5, 1 + i % 3), i, dt.datetime(2026, 5, 1, 12, i), None if i % 4 else "text")
            for i in range(24) for name in names]
    df = spark.createDataFrame(rows, "name string, day date, n int, at timestamp_ntz, body string")
    folders.write_folders(df.repartition(3, "name"), f"file:{scratch}/own", ["name", "day"])
    df.repartition(3, "name").write.partitionBy("name", "day").parquet(f"{scratch}/spark")
    own, expected = (spark.read.schema(df.schema).parquet(f"{scratch}/{x}") for x in ("own", "spark"))
    assert own.count() == len(rows)
    assert own.exceptAll(expected).isEmpty() and expected.exceptAll(own).isEmpty()
    found = [{str(p.parent.relative_to(f"{scratch}/{x}")) for p in Path(scratch, x).rglob("part-*.parquet")}
             for x in ("own", "spark")]
    assert found[0] == found[1]


def test_local_commit_starts_no_process_per_file(spark, scratch):
    """Hadoop leaves a checksum file beside each file whose permissions it sets."""
    df = spark.range(40).select((F.col("id") % 20).cast("string").alias("name"), "id")
    c = store.commit(spark, scratch, {"rows": df}, partition_by={"rows": ["name"]})
    assert store.read_frame(spark, scratch, "rows", df.schema, [c]).count() == 40
    assert not list(Path(scratch, "rows").rglob("*.crc"))


def test_empty_frame_is_readable(spark, scratch):
    df = spark.range(0).select(F.col("id").cast("string").alias("name"), "id")
    c = store.commit(spark, scratch, {"rows": df}, partition_by={"rows": ["name"]})
    assert store.read_frame(spark, scratch, "rows", df.schema, [c]).isEmpty()


def test_a_large_table_takes_few_files_a_folder(spark, scratch):
    """Only a folder with much of the data may be written by several tasks."""
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        df = spark.range(80_000).select((F.col("id") % 200).cast("string").alias("name"),
                                        F.sha2(F.col("id").cast("string"), 256).alias("body"))
        folders.write_folders(rebalanced(df, "name"), f"{scratch}/table", ["name"])
    finally:
        spark.conf.set(size, before)
    assert 200 <= len(list(Path(scratch, "table").rglob("part-*.parquet"))) <= 300
