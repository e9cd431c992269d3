"""Run results applied to the run log and source state as they arrive in a stream.

Each micro-batch is recorded with :func:`ddlkeeper.plans.run_store.record_runs`:
runs already recorded are skipped (so a replayed batch or a run reported
twice logs nothing twice), rejected runs are quarantined, and per-source
state is merged by ``run_seq``, so runs that arrive out of order still apply
in call order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ddlkeeper import schemas
from ddlkeeper.plans import run_store


def start(spark: SparkSession, results_path: str, root: str,
          max_files_per_trigger: int | None = None, available_now: bool = True,
          fmt: str = "parquet", file_filter: str | None = None) -> StreamingQuery:
    """Starts the stream; ``root`` must hold a run store (see ``run_store.init_store``).

    ``file_filter`` is an optional glob on file names inside the folder.
    """
    reader = spark.readStream.schema(schemas.RUN_RESULTS).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    writer = (reader.load(results_path).writeStream
              .foreachBatch(lambda df, i: run_store.record_runs(spark, root, df,
                                                                tag=f"batch-{i}"))
              .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_to_end(spark: SparkSession, results_path: str, root: str,
               max_files_per_trigger: int | None = None, fmt: str = "parquet",
               file_filter: str | None = None) -> DataFrame:
    """Records every file available now (resuming from the checkpoint); returns the settings."""
    q = start(spark, results_path, root, max_files_per_trigger, True, fmt,
              file_filter)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return run_store.current_settings(spark, root)
