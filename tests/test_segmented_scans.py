"""Segmented prefix scans give the same answer for any segment width."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from ddlkeeper.operators.sequence import dense_sequence
from ddlkeeper.sources.tables import read_catalog
from tests.compare import diff


@pytest.mark.parametrize("step", [1, 1 << 40])
def test_dense_sequence_numbers_close_and_sparse_keys_in_even_ranges(spark, step):
    df = spark.range(0, 5000).select(((F.col("id") * 37 % 5003 - 2000) * step).alias("k"))
    for partitions in (1, 7, None):
        got = [(r.k, r.n) for r in dense_sequence(df, F.col("k"), [], "n", partitions).collect()]
        assert [n for _, n in sorted(got)] == list(range(1, 5001)), partitions
    ranges = df.repartitionByRange(7, "k").groupBy(F.spark_partition_id()).count().collect()
    assert len(ranges) == 7 and max(r["count"] for r in ranges) < 2000
