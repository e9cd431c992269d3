"""Declared schemas of every relation the collector reads or writes.

Inputs are always read with these schemas, never an inferred one, so a
malformed export fails loudly (or is quarantined) instead of silently
changing a column's type.  Times are zone-less (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
B = T.BooleanType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# One raw trace record of a monitored database, exported from its DDL trace.
DDL_EVENTS = _struct(
    ("event_seq", L), ("source_name", S), ("database_id", I), ("object_id", I),
    ("object_name", S), ("object_type_code", I), ("event_class", I),
    ("event_subclass", I), ("start_time", TS), ("server_name", S),
    ("login_name", S), ("application_name", S),
)

# Catalog snapshots, one set per monitored source.
SOURCE_DATABASES = _struct(
    ("source_name", S), ("database_id", I), ("db_name", S), ("capture_enabled", I),
)
CATALOG_OBJECTS = _struct(
    ("source_name", S), ("object_id", I), ("schema_name", S), ("name", S),
    ("type", S), ("parent_object_id", I),
)
TABLE_TYPES = _struct(("source_name", S), ("type_table_object_id", I), ("name", S))
OBJECT_TEXTS = _struct(("source_name", S), ("object_id", I), ("definition", S))
TYPE_NAMES = _struct(("source_name", S), ("type_id", I), ("name", S))
TABLE_COLUMNS = _struct(
    ("source_name", S), ("object_id", I), ("column_id", I), ("name", S),
    ("type_id", I), ("length", I), ("prec", I), ("scale", I),
    ("is_nullable", B), ("is_identity", B), ("default_object_id", I),
)
INDEX_DEFS = _struct(("source_name", S), ("object_id", I), ("index_id", I), ("name", S))
INDEX_KEYS = _struct(
    ("source_name", S), ("object_id", I), ("index_id", I), ("column_id", I), ("key_no", I),
)

# Control tables of the collector.
SOURCE_SETTINGS = _struct(
    ("source_name", S), ("id", I), ("source_type", S), ("connection_string", S),
    ("local_path", S), ("vcs_type", S), ("vcs_exe", S), ("vcs_path", S),
    ("poll_interval", I), ("is_enabled", B), ("last_update", TS),
    ("last_change_time", TS), ("last_success_time", TS), ("is_last_success", B),
)
RUN_RESULTS = _struct(
    ("run_seq", L), ("source_name", S), ("is_success", B), ("time_use", I),
    ("update_count", I), ("error_count", I), ("error_desc", S),
    ("last_change_time", TS), ("run_time", TS),
)
RUN_LOG = _struct(
    ("id", L), ("source_id", I), ("is_success", B), ("time_use", I),
    ("update_count", I), ("error_count", I), ("error_desc", S),
    ("last_change_time", TS), ("update_time", TS),
)

# Delivery of trace files: when each could first be read, and the events it holds.
TRACE_EXPORTS = _struct(("export_id", L), ("exported_at", TS))
EXPORT_EVENTS = _struct(("event_seq", L), ("export_id", L))
# Completed collections: when, and from which watermark (or all events).
PAST_POLLS = _struct(("poll_id", L), ("source_name", S), ("polled_at", TS), ("since", TS),
                     ("is_first_run", B))

# The published change set: one row per changed object.
CHANGE_SET = _struct(
    ("source_name", S), ("db_name", S), ("name_key", S), ("obj_name", S),
    ("object_type", S), ("object_id", I), ("last_change_time", TS),
    ("last_operation", S), ("operation_text", S), ("source_code", S),
)

CATALOG_RELATIONS = {
    "source_databases": SOURCE_DATABASES,
    "catalog_objects": CATALOG_OBJECTS,
    "table_types": TABLE_TYPES,
    "object_texts": OBJECT_TEXTS,
    "type_names": TYPE_NAMES,
    "table_columns": TABLE_COLUMNS,
    "index_defs": INDEX_DEFS,
    "index_keys": INDEX_KEYS,
}

ALL_TABLES = {
    "ddl_events": DDL_EVENTS,
    **CATALOG_RELATIONS,
    "source_settings": SOURCE_SETTINGS,
    "run_results": RUN_RESULTS,
    "run_log": RUN_LOG,
    "trace_exports": TRACE_EXPORTS,
    "export_events": EXPORT_EVENTS,
    "past_polls": PAST_POLLS,
}
