"""Small hand-built catalogs and event logs for exact tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ddlkeeper import schemas
from ddlkeeper.sources.tables import Catalog

# Type ids and names of the system types the tests use.
TYPES = [(56, "int"), (61, "datetime"), (104, "bit"), (127, "bigint"), (167, "varchar"),
         (231, "nvarchar"), (239, "nchar"), (165, "varbinary"), (106, "decimal")]


def frame(spark: SparkSession, schema, rows) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def catalog(spark: SparkSession, source="s1", db_name="Inventory", database_id=5, capture=1,
            objects=(), table_types=(), texts=(), columns=(), indexes=(), index_keys=(),
            types=None) -> Catalog:
    """A one-source catalog; rows are given without the ``source_name`` column."""
    def with_source(rows):
        return [(source, *r) for r in rows]
    types = TYPES if types is None else types
    return Catalog(
        databases=frame(spark, schemas.SOURCE_DATABASES, [(source, database_id, db_name, capture)]),
        objects=frame(spark, schemas.CATALOG_OBJECTS, with_source(objects)),
        table_types=frame(spark, schemas.TABLE_TYPES, with_source(table_types)),
        texts=frame(spark, schemas.OBJECT_TEXTS, with_source(texts)),
        types=frame(spark, schemas.TYPE_NAMES, with_source(types)),
        columns=frame(spark, schemas.TABLE_COLUMNS, with_source(columns)),
        indexes=frame(spark, schemas.INDEX_DEFS, with_source(indexes)),
        index_keys=frame(spark, schemas.INDEX_KEYS, with_source(index_keys)),
    )


def column(object_id, column_id, name, type_id, prec=0, nullable=False, identity=False,
           default_id=0, length=None, scale=0):
    """A column row; ``prec`` -1 also means ``length`` -1 (a max type)."""
    if length is None:
        length = -1 if prec == -1 else (prec * 2 if type_id in (231, 239) else prec or 4)
    return (object_id, column_id, name, type_id, length, prec, scale, nullable, identity,
            default_id)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def event(seq, object_id, name, code, cls, time, source="s1", database_id=5, subclass=0,
          login="dev", server="srv", app="app"):
    return (seq, source, database_id, object_id, name, code, cls, subclass, ts(time), server,
            login, app)


def events(spark: SparkSession, rows) -> DataFrame:
    return frame(spark, schemas.DDL_EVENTS, list(rows))
