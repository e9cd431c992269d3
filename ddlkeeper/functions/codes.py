"""Code tables of the DDL trace and the catalog, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trace object type codes of the tracked object kinds and their catalog type
# letters: inline table function, table function, scalar function, procedure,
# table, view, table type.
OBJECT_TYPE_CODES = {
    17993: "IF",
    18004: "TF",
    20038: "FN",
    8272: "P",
    8277: "U",
    8278: "V",
    22868: "TT",
}
TRACKED_TYPES = list(OBJECT_TYPE_CODES.values())

# Trace event classes of DDL statements and their operation names.
EVENT_CLASSES = {46: "CREATE", 47: "DROP", 164: "ALTER"}

# Event subclass of the begin record; every DDL is logged as a begin and a commit record.
BEGIN_SUBCLASS = 0

# Sentinels: the time of a baseline row, its audit text, and the script of a dropped table.
BASELINE_TIME = "1900-01-01 00:00:00"
BASELINE_TEXT = "初始化源代码"
DROPPED_TABLE_SCRIPT = "TABLE IS DROPPED"


def _lookup(col: Column, table: dict[int, str]) -> Column:
    """A ``CASE`` chain with no ``ELSE``: unknown and NULL codes give NULL."""
    out = None
    for code, text in table.items():
        out = (F.when(col == code, F.lit(text)) if out is None
               else out.when(col == code, F.lit(text)))
    return out


def decode_object_type_expr(code: Column) -> Column:
    return _lookup(code, OBJECT_TYPE_CODES)


def decode_operation_expr(event_class: Column) -> Column:
    return _lookup(event_class, EVENT_CLASSES)


def baseline_time() -> Column:
    return F.lit(BASELINE_TIME).cast("timestamp_ntz")
