"""Typed scans of the trace export, the catalog snapshots and the control tables.

Every relation is read with its declared schema.  Relations whose export can
repeat a row are de-duplicated.  Repeats are identical copies, so a plain
``distinct`` removes them: a hash aggregate with no aggregate buffers, combined
map-side, through which Catalyst still pushes later filters to the scan.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ddlkeeper import schemas

# Relations whose export can repeat a row, and the key on which repeats are copies.
COPY_KEYS = {
    "ddl_events": ["event_seq"],
    "catalog_objects": ["source_name", "object_id"],
    "table_columns": ["source_name", "object_id", "column_id"],
    "run_results": ["run_seq"],
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """The table's path for a file stream, which takes a single file only when given as a pattern."""
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, data_dir: str, name: str, dedupe: bool = True) -> DataFrame:
    """Reads one stored relation with its declared schema."""
    df = spark.read.schema(schemas.ALL_TABLES[name]).parquet(table_path(data_dir, name))
    if dedupe and name in COPY_KEYS:
        df = df.distinct()
    return df


def read_change_events(spark: SparkSession, path: str | list[str], fmt: str = "parquet",
                       dedupe: bool = True) -> DataFrame:
    """Reads a set of rolled-over trace export files as one event table.

    ``path`` may be a directory, a glob or a list of files; ``fmt`` is any
    file format Spark reads (parquet, json, csv, orc).  The schema is always
    the declared one.
    """
    reader = spark.read.schema(schemas.DDL_EVENTS).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    paths = [path] if isinstance(path, str) else list(path)
    df = reader.load(paths)
    return df.distinct() if dedupe else df


@dataclass(frozen=True)
class Catalog:
    """The catalog snapshots of all monitored sources, keyed by ``source_name``."""

    databases: DataFrame
    objects: DataFrame
    table_types: DataFrame
    texts: DataFrame
    types: DataFrame
    columns: DataFrame
    indexes: DataFrame
    index_keys: DataFrame


def catalog_of(read: Callable[[str], DataFrame]) -> Catalog:
    """The catalog whose relations ``read`` gives by name."""
    return Catalog(
        databases=read("source_databases"),
        objects=read("catalog_objects"),
        table_types=read("table_types"),
        texts=read("object_texts"),
        types=read("type_names"),
        columns=read("table_columns"),
        indexes=read("index_defs"),
        index_keys=read("index_keys"),
    )


def read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Reads the eight snapshot relations; repeated object and column rows count once."""
    return catalog_of(lambda name: read_table(spark, data_dir, name))


def read_control_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The settings table and the run log; typed and empty where a store has none yet."""
    def read(name: str) -> DataFrame:
        try:
            return read_table(spark, data_dir, name)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], schemas.ALL_TABLES[name])

    return read("source_settings"), read("run_log")
