"""String expressions used to key names and render audit lines and scripts.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  ``F.concat`` propagates NULL like the ``+`` operator of the
monitored databases; that is relied on where a NULL part must void a line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LF = "\n"
CRLF = "\r\n"

# Labels of an audit line: change time, login, operation, server.  The first
# colon is ASCII, the other three are the full-width colon U+FF1A.
AUDIT_TIME_LABEL = "变更时间:"
AUDIT_LOGIN_LABEL = " 操作账号："
AUDIT_OPERATION_LABEL = " 变更操作："
AUDIT_SERVER_LABEL = " 服务器名称："

# Type ids printed with a size, with a size unless stored as max, and with
# precision and scale.
SIZED_TYPE_IDS = [175, 62, 239, 59, 122, 165, 173]
NVARCHAR_TYPE_ID = 231
VARCHAR_TYPE_ID = 167
DECIMAL_TYPE_IDS = [106, 108]

COLUMN_INDENT = " " * 7
KEY_INDENT = " " * 4


def lit(s: str) -> Column:
    return F.lit(s)


def name_key(name: Column) -> Column:
    """Case-insensitive match key: trailing spaces removed, lower case."""
    return F.lower(F.rtrim(name))


def qualified_name(schema_name: Column, name: Column) -> Column:
    """``schema.name``, or the bare name in ``dbo`` or when the schema is unknown."""
    return (F.when(schema_name.isNotNull() & (schema_name != F.lit("dbo")),
                   F.concat(schema_name, F.lit("."), name))
            .otherwise(name))


def strip_spaces(name: Column) -> Column:
    """Removes every U+0020; other white space stays."""
    return F.replace(name, F.lit(" "), F.lit(""))


def xml_escape(text: Column) -> Column:
    """Escapes text as an XML text node does: ``&`` first, then ``<``, ``>`` and CR."""
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    out = F.replace(out, F.lit(">"), F.lit("&gt;"))
    return F.replace(out, F.lit("\r"), F.lit("&#x0D;"))


def audit_line(change_time: Column, login: Column, operation: Column, server: Column) -> Column:
    """One audit line; NULL when any part is NULL.  The time drops its fraction."""
    return F.concat(
        F.lit(AUDIT_TIME_LABEL), F.substring(change_time.cast("string"), 1, 19),
        F.lit(AUDIT_LOGIN_LABEL), login,
        F.lit(AUDIT_OPERATION_LABEL), operation,
        F.lit(AUDIT_SERVER_LABEL), server,
    )


def module_header(db_name: Column, eol: str) -> Column:
    return F.concat(F.lit("USE "), db_name, F.lit(eol + "GO" + eol))


def type_text(type_id: Column, type_name: Column, length: Column, prec: Column,
              scale: Column) -> Column:
    """The printed data type of a column, size included where the type has one."""
    t = F.concat(F.lit("["), type_name, F.lit("]"))
    p = F.coalesce(prec.cast("string"), F.lit(""))
    s = F.coalesce(scale.cast("string"), F.lit(""))
    sized = F.concat(t, F.lit(" ("), p, F.lit(")"))
    return (F.when(type_id.isin(SIZED_TYPE_IDS), sized)
            .when((type_id == NVARCHAR_TYPE_ID) & (length == -1), F.lit("[ntext]"))
            .when(type_id == NVARCHAR_TYPE_ID, sized)
            .when((type_id == VARCHAR_TYPE_ID) & (length == -1), F.lit("[text]"))
            .when(type_id == VARCHAR_TYPE_ID, sized)
            .when(type_id.isin(DECIMAL_TYPE_IDS),
                  F.concat(t, F.lit(" ("), p, F.lit(","), s, F.lit(")")))
            .otherwise(t))


def column_line(column_name: Column, type_txt: Column, is_nullable: Column,
                is_identity: Column) -> Column:
    """``       [name] type null`` or ``... not null `` (trailing space), then `` identity``."""
    return F.concat(
        F.lit(COLUMN_INDENT + "["), column_name, F.lit("] "), type_txt,
        F.when(is_nullable, F.lit(" null")).otherwise(F.lit(" not null ")),
        F.when(is_identity, F.lit(" identity")).otherwise(F.lit("")),
    )


def ordered_join(items: Column, field: str, sep: str) -> Column:
    """Joins the ``field`` of an array of structs after sorting the structs.

    The structs' leading fields are the sort key, so callers put the ordering
    columns first.  NULL elements are skipped.
    """
    return F.array_join(F.transform(F.array_sort(items), lambda x: x[field]), sep)


def file_name(object_type: Column, obj_name: Column) -> Column:
    """Script file name of an object: ``[<type>]<name>.sql``."""
    return F.concat(F.lit("["), object_type, F.lit("]"), obj_name, F.lit(".sql"))
