"""Dense, reproducible sequence numbers and running totals without moving every row through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ddlkeeper.session import materialize


def dense_sequence(df: DataFrame, key: Column, tie_breakers: list[str], name: str = "seq",
                   partitions: int | None = None) -> DataFrame:
    """Adds ``name`` = 1, 2, … in order of (``key``, ``tie_breakers``).

    ``key`` is a non-NULL ``bigint`` that orders the rows; rows of equal key
    are ordered by ``tie_breakers``, which must make the order total.

    A global ``row_number()`` sorts the whole input in a single partition.  Here
    Spark deals the rows to partitions by ranges of the key that it takes from
    a sample, so they are even however far apart the keys lie.  Each row's
    number is its place inside its range plus the rows in the ranges before it.
    The dealt rows are written once, as another run could cut the ranges elsewhere.
    """
    keyed, order = df.withColumn("_key", key), ["_key", *tie_breakers]
    ranges = keyed.repartitionByRange(*([partitions] if partitions else []), *order)
    dealt = materialize(ranges.withColumn("_range", F.spark_partition_id()), "numbered_rows")
    # One row per partition: this ordered window is over the small count table.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_range").orderBy(*order)
    return (dealt.withColumn("_pos", F.row_number().over(inside))
            .join(offsets, "_range", "inner")
            .withColumn(name, (F.col("_offset") + F.col("_pos")).cast("long"))
            .drop("_key", "_range", "_pos", "_offset"))


def running_total(df: DataFrame, value: str, segment: Column, order: list[str], name: str) -> DataFrame:
    """Adds ``name``, the sum of ``value`` up to each row in the order given.

    ``segment`` must grow with the order (such as the day of a time); only one
    segment's rows and one row for each segment meet in a task.
    """
    cut = df.withColumn("_seg", segment)
    before = Window.orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    carried = (cut.groupBy("_seg").agg(F.sum(value).alias("_sum"))
               .select("_seg", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_carry")))
    inside = Window.partitionBy("_seg").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (cut.withColumn("_inside", F.sum(value).over(inside)).join(carried, "_seg")
            .withColumn(name, F.col("_carry") + F.col("_inside")).drop("_seg", "_inside", "_carry"))
