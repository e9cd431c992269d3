"""Zone-less times do not depend on the session's zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ddlkeeper import schemas
from ddlkeeper.functions import times
from ddlkeeper.operators import runs
from tests import builders as b


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_differences_across_a_clock_change(spark, zone):
    # In New York, the hour after 02:00 on this day does not exist.
    rows = [("2026-03-08 02:30:00", "2026-03-08 03:30:00", 3_600_000_000),
            ("2026-03-08 01:59:59.999999", "2026-03-08 03:00:00.000001", 3_600_000_002),
            ("2026-11-01 00:30:00", "2026-11-01 02:30:00", 7_200_000_000),
            ("1969-12-31 23:59:59.5", "1970-01-01 00:00:00", 500_000)]
    df = spark.createDataFrame([(b.ts(x), b.ts(y), n) for x, y, n in rows], "a timestamp_ntz, b timestamp_ntz, n long")
    got = df.select(times.micros_between(F.col("a"), F.col("b")).alias("d"), "n").collect()
    assert [r.d for r in got] == [r.n for r in got]


def test_first_run_flag_counts_the_missing_hour(spark, zone):
    row = ("s", 1, "db", "c", "p", "v", None, None, 5, True, None, None, b.ts("2026-03-08 02:30:00"), True)
    settings = spark.createDataFrame([row], schemas.SOURCE_SETTINGS)
    flag = lambda now: runs.flag_first_run(settings, now).first().is_first_run
    assert (flag("2026-03-08 03:29:59"), flag("2026-03-08 03:30:00")) == (0, 1)
