"""Results do not depend on how input rows are partitioned, and sources are independent."""

from __future__ import annotations

from pyspark.sql import functions as F

from ddlkeeper.plans import changes as ch
from ddlkeeper.sources.tables import Catalog, read_catalog, read_table
from tests.compare import diff, rows_of_spark
from tests.conftest import data_root

DATA = "sf0.01"


def _inputs(spark):
    data = f"{data_root()}/{DATA}"
    return read_table(spark, data, "ddl_events", dedupe=False), read_catalog(spark, data)


def test_change_set_ignores_input_partitioning_and_order(spark):
    events, cat = _inputs(spark)
    base = rows_of_spark(ch.collect_changes(events, cat, None, True))
    for n, seed in ((1, 0), (13, 7)):
        shuffled = events.orderBy(F.rand(seed)).repartition(n)
        got = rows_of_spark(ch.collect_changes(shuffled, cat, None, True))
        assert got == base, diff(got, base)


def test_sources_do_not_affect_each_other(spark):
    events, cat = _inputs(spark)
    full = ch.collect_changes(events, cat, "2026-05-01 00:00:00")
    sources = [r.source_name for r in cat.databases.collect()]
    drop = sources[0]
    keep = F.col("source_name") != drop
    without = ch.collect_changes(events.where(keep), Catalog(
        *[getattr(cat, f).where(keep) for f in Catalog.__dataclass_fields__]),
        "2026-05-01 00:00:00")
    got = rows_of_spark(without)
    want = rows_of_spark(full.where(keep))
    assert got == want, diff(got, want)
