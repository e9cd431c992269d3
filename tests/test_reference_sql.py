"""Every job with reference SQL returns exactly the rows DuckDB computes from it."""

from __future__ import annotations

import pytest

from ddlkeeper import jobs, oracle
from tests.compare import diff, duck, rows_of_spark, rows_of_sql
from tests.conftest import data_root

SQL = {k: v for k, v in oracle.all_sql().items() if hasattr(jobs, k)}
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, folder):
    data_dir = f"{data_root()}/{folder}"
    got = rows_of_spark(getattr(jobs, name)(spark, data_dir))
    want = rows_of_sql(duck(data_dir), SQL[name])
    assert got == want, diff(got, want)
