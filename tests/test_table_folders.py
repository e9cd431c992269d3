"""Streams and loads read whole tables, also those stored as folders of part files."""

from __future__ import annotations

import os

from ddlkeeper import jobs
from ddlkeeper.sources.tables import table_path
from tests.conftest import data_root


def _as_folders(spark, data: str, target: str, split: tuple[str, ...]) -> str:
    """A copy of the tables in which those of ``split`` are folders of several files."""
    for file in os.listdir(data):
        name = file.removesuffix(".parquet")
        if name in split:
            spark.read.parquet(f"{data}/{file}").repartition(3).write.parquet(table_path(target, name))
        else:
            os.symlink(f"{data}/{file}", f"{target}/{file}")
    return target


def test_streams_read_a_folder_like_a_file(spark, scratch):
    data = f"{data_root()}/sf0.001"
    folders = _as_folders(spark, data, scratch, ("ddl_events", "run_results"))
    for job in (jobs.stream_change_sets, jobs.stream_run_results):
        file, folder = (sorted(map(str, job(spark, d).collect())) for d in (data, folders))
        assert file and file == folder
