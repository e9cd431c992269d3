"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: zone-less times stay in UTC, AQE re-plans joins
# and shuffle sizes from runtime statistics and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
}

#: Partitions for each core into which rows are dealt before a partitioned write.
PARTS_PER_CORE = 32


def configure(spark: SparkSession) -> SparkSession:
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables the jobs write: ``spark.checkpoint.dir``.

    On a cluster this names storage every executor can reach.  Falls back to
    the context's checkpoint directory and then to the SQL warehouse folder.
    """
    for key in ("spark.checkpoint.dir",):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work root for one run of ``job``."""
    return f"{work_root(spark)}/ddlkeeper/{job}/{uuid.uuid4().hex}"


def rebalanced(df: DataFrame, *cols: str) -> DataFrame:
    """Rebalances rows by ``cols`` before a partitioned write.

    Rows of one key value go to one partition, so each output folder gets few
    files.  AQE joins small partitions, but keeps every core busy, and splits
    any partition larger than its advisory size, so a key holding a large share
    of the rows is written by several tasks.  A split spreads all keys of its
    partition over several files each, so there are many partitions to begin
    with: then only such a large key is split.
    """
    return df.hint("rebalance", PARTS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism, *cols)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once to a fresh Parquet folder under the work root and reads it back.

    Cuts the lineage (a lost executor no longer recomputes the plan above)
    and computes the input exactly once, which a reliable RDD checkpoint
    does not guarantee.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
