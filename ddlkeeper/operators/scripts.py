"""Definition scripts of catalog objects, rendered set-wise for all tables at once.

A table script puts together column lines, index blocks and default
constraints.  All of a table's parts are gathered in one grouping, as lists of
small structs: they are bounded by the database's own limits, so no group
grows with the data.  When only some tables are wanted (an incremental poll), every catalog input
is semi-joined to them first, so the work follows the change set, not the
catalog.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ddlkeeper.functions import codes, text
from ddlkeeper.session import materialize
from ddlkeeper.sources.tables import Catalog

TABLE_KEY = ["source_name", "object_id"]


def column_types(columns: DataFrame, types: DataFrame) -> DataFrame:
    """User-table columns with their type name; columns of unlisted types are left out."""
    tn = types.select("source_name", "type_id", F.col("name").alias("type_name"))
    return (columns.join(tn, ["source_name", "type_id"], "inner")
            .select("source_name", "object_id", "column_id",
                    F.col("name").alias("column_name"), "type_id", "type_name", "length",
                    "prec", "scale", "is_nullable", "is_identity"))


def render_columns(typed_columns: DataFrame) -> DataFrame:
    """One script line per column: bracketed name, printed type, nullability, identity."""
    tt = text.type_text(F.col("type_id"), F.col("type_name"), F.col("length"), F.col("prec"),
                        F.col("scale"))
    return typed_columns.select(
        "source_name", "object_id", "column_id",
        text.column_line(F.col("column_name"), tt, F.col("is_nullable"),
                         F.col("is_identity")).alias("column_line"))


def _column_lists(catalog: Catalog, eol: str) -> DataFrame:
    lines = render_columns(column_types(catalog.columns, catalog.types))
    return (lines.groupBy(*TABLE_KEY)
            .agg(F.collect_list(F.struct("column_id", "column_line")).alias("_lines"))
            .select(*TABLE_KEY,
                    text.ordered_join(F.col("_lines"), "column_line", "," + eol).alias("col_list")))


def _create_table(name: Column, col_list: Column, eol: str) -> Column:
    return F.concat(F.lit("CREATE TABLE "), name, F.lit(eol + "(" + eol),
                    F.coalesce(col_list, F.lit("")),
                    F.lit(eol + ")" + eol + "GO" + eol + eol))


def _user_tables(objects: DataFrame) -> DataFrame:
    return (objects.where(F.rtrim("type") == "U")
            .select(*TABLE_KEY, text.qualified_name(F.col("schema_name"), F.col("name"))
                    .alias("qualified_name")))


def create_table_ddl(catalog: Catalog, eol: str = text.LF) -> DataFrame:
    """``CREATE TABLE`` of every live user table, columns in column-id order."""
    tables = _user_tables(catalog.objects)
    return (tables.join(_column_lists(catalog, eol), TABLE_KEY, "left")
            .select(*TABLE_KEY, "qualified_name",
                    _create_table(F.col("qualified_name"), F.col("col_list"), eol)
                    .alias("table_ddl")))


def index_key_columns(catalog: Catalog) -> DataFrame:
    """Every key column of every non-heap index, with its table and column names."""
    keys = catalog.index_keys.where(F.col("index_id") != 0)
    idx = catalog.indexes.where(F.col("index_id") != 0).select(
        "source_name", "object_id", "index_id", F.col("name").alias("index_name"))
    tables = catalog.objects.select(
        *TABLE_KEY, F.col("name").alias("table_name"))
    cols = catalog.columns.select(
        *TABLE_KEY, "column_id", F.col("name").alias("column_name"))
    return (keys.join(idx, ["source_name", "object_id", "index_id"], "inner")
            .join(tables, TABLE_KEY, "left")
            .join(cols, ["source_name", "object_id", "column_id"], "left")
            .select("source_name", "object_id", "index_id", "column_id", "key_no",
                    "index_name", "table_name", "column_name"))


def classify_indexes(catalog: Catalog) -> DataFrame:
    """Primary key, unique constraint or plain index; clustered for index id 1.

    Constraints are matched by name across the whole source.  The constraint
    names are first reduced to one row per name with ``bool_or`` flags, so
    repeated names cannot multiply index rows.
    """
    flags = (catalog.objects.where(F.rtrim("type").isin("UQ", "PK"))
             .groupBy("source_name", text.name_key(F.col("name")).alias("_nk"))
             .agg(F.bool_or(F.rtrim("type") == "UQ").alias("_uq"),
                  F.bool_or(F.rtrim("type") == "PK").alias("_pk")))
    idx = catalog.indexes.where(F.col("index_id") > 0)
    return (idx.withColumn("_nk", text.name_key(F.col("name")))
            .join(flags, ["source_name", "_nk"], "left")
            .select("source_name", "object_id", "index_id", F.col("name").alias("index_name"),
                    F.when(F.col("_uq"), F.lit("UNIQUE"))
                    .when(F.col("_pk"), F.lit("PRIMARY KEY"))
                    .otherwise(F.lit("INDEX")).alias("kind"),
                    F.when(F.col("index_id") == 1, F.lit("CLUSTERED"))
                    .otherwise(F.lit("NONCLUSTERED")).alias("clustering")))


def _index_head(kind: Column, table: Column, index: Column, clustering: Column) -> Column:
    constraint = F.concat(F.lit("ALTER TABLE "), table, F.lit(" ADD CONSTRAINT "), index,
                          F.lit(" "), kind, F.lit(" "), clustering)
    plain = F.concat(F.lit("CREATE "), clustering, F.lit(" INDEX "), index, F.lit(" ON "), table)
    return F.when(kind == "INDEX", plain).otherwise(constraint)


def index_ddl(catalog: Catalog, eol: str = text.LF) -> DataFrame:
    """All index blocks of each table in index-id order, then one ``eol``.

    Keys print in ``key_no`` order, ties by ``column_id``; the first key is
    indented, later ones are prefixed ``,``.
    """
    keys = index_key_columns(catalog).where(F.col("column_name").isNotNull())
    per_index = (keys.groupBy("source_name", "object_id", "index_id")
                 .agg(F.collect_list(F.struct("key_no", "column_id", "column_name")).alias("_k"),
                      F.max("table_name").alias("table_name"),
                      F.max("index_name").alias("index_name")))
    kinds = classify_indexes(catalog).select("source_name", "object_id", "index_id",
                                                     "kind", "clustering")
    key_text = F.array_join(F.transform(
        F.array_sort("_k"),
        lambda k, i: F.concat(F.when(i == 0, F.lit(text.KEY_INDENT))
                              .otherwise(F.lit(text.KEY_INDENT + ",")),
                              k["column_name"], F.lit(eol))), "")
    block = F.concat(_index_head(F.col("kind"), F.col("table_name"), F.col("index_name"),
                                 F.col("clustering")),
                     F.lit(eol + "(" + eol), key_text, F.lit(")" + eol + "GO" + eol))
    blocks = (per_index.join(kinds, ["source_name", "object_id", "index_id"], "inner")
              .select(*TABLE_KEY, "index_id", block.alias("block")))
    return (blocks.groupBy(*TABLE_KEY)
            .agg(F.collect_list(F.struct("index_id", "block")).alias("_b"))
            .select(*TABLE_KEY, F.concat(text.ordered_join(F.col("_b"), "block", ""),
                                         F.lit(eol)).alias("index_ddl")))


def default_constraints(catalog: Catalog) -> DataFrame:
    """Each default constraint with its expression and the parent-table column using it."""
    d = catalog.objects.where(F.rtrim("type") == "D").select(
        "source_name", F.col("object_id").alias("constraint_id"),
        F.col("name").alias("constraint_name"), F.col("parent_object_id").alias("table_id"))
    t = catalog.texts.select("source_name", F.col("object_id").alias("constraint_id"),
                             F.col("definition").alias("default_text"))
    c = catalog.columns.select(
        "source_name", F.col("object_id").alias("table_id"),
        F.col("default_object_id").alias("constraint_id"), "column_id",
        F.col("name").alias("column_name"))
    tn = catalog.objects.select(
        "source_name", F.col("object_id").alias("table_id"), F.col("name").alias("table_name"))
    return (d.join(t, ["source_name", "constraint_id"], "inner")
            .join(c, ["source_name", "table_id", "constraint_id"], "inner")
            .join(tn, ["source_name", "table_id"], "left")
            .select("source_name", "table_id", "constraint_id", "constraint_name", "column_id",
                    "column_name", "table_name", "default_text"))


def _default_statement(table: Column, constraint: Column, definition: Column, column: Column,
                       eol: str) -> Column:
    return F.concat(F.lit("ALTER TABLE "), table, F.lit(" ADD CONSTRAINT "), constraint,
                    F.lit(" default "), definition, F.lit(" for "), column, F.lit(eol + "GO" + eol))


def default_ddl(catalog: Catalog, eol: str = text.LF) -> DataFrame:
    """``ALTER TABLE … default … for …`` per default, in column-id order; NULL ones skipped."""
    stmt = _default_statement(F.col("table_name"), F.col("constraint_name"), F.col("default_text"),
                              F.col("column_name"), eol)
    return (default_constraints(catalog)
            .groupBy("source_name", "table_id")
            .agg(F.collect_list(F.struct("column_id", "constraint_id", stmt.alias("stmt")))
                 .alias("_s"))
            .select("source_name", "table_id",
                    text.ordered_join(F.col("_s"), "stmt", "").alias("default_ddl")))


def _table_parts(catalog: Catalog) -> DataFrame:
    """Columns, indexes, index keys, defaults and names of all tables, one part a row."""
    types = catalog.types.select("source_name", "type_id", F.col("name").alias("type_name"))
    kind = text.type_text(F.col("type_id"), F.col("type_name"), F.col("length"), F.col("prec"), F.col("scale"))
    line = text.column_line(F.col("name"), kind, F.col("is_nullable"), F.col("is_identity"))
    defaults = catalog.objects.where(F.rtrim("type") == "D").select(
        "source_name", F.col("parent_object_id").alias("object_id"), F.col("object_id").alias("constraint_id"), "name")
    texts = catalog.texts.select("source_name", F.col("object_id").alias("constraint_id"), "definition")
    parts = [
        catalog.columns.join(types, ["source_name", "type_id"], "left").select(*TABLE_KEY, F.struct(
            "column_id", "name", "default_object_id",
            F.when(F.col("type_name").isNotNull(), line).alias("line")).alias("column")),
        classify_indexes(catalog).select(*TABLE_KEY, F.struct(
            "index_id", "index_name", "kind", "clustering").alias("index")),
        catalog.index_keys.select(*TABLE_KEY, F.struct("index_id", "key_no", "column_id").alias("key")),
        defaults.join(texts, ["source_name", "constraint_id"]).select(*TABLE_KEY, F.struct(
            "constraint_id", "name", "definition").alias("default")),
        catalog.objects.select(*TABLE_KEY, F.col("name").alias("table_name")),
    ]
    return reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), parts)


def _index_blocks(eol: str) -> Column:
    """The index text of a table from its gathered parts, by the rules of :func:`index_ddl`."""
    name_of = lambda k: F.get(F.filter("columns", lambda c: c["column_id"] == k["column_id"]), 0)["name"]
    keys = F.array_sort(F.transform("keys", lambda k: F.struct(
        k["index_id"].alias("index_id"), k["key_no"].alias("key_no"), k["column_id"].alias("column_id"),
        name_of(k).alias("name"))))
    own = lambda i: F.filter(keys, lambda k: (k["index_id"] == i["index_id"]) & k["name"].isNotNull())
    listed = lambda i: F.array_join(F.transform(own(i), lambda k, n: F.concat(
        F.when(n == 0, F.lit(text.KEY_INDENT)).otherwise(F.lit(text.KEY_INDENT + ",")), k["name"], F.lit(eol))), "")
    blocks = F.transform(F.array_sort("indexes"), lambda i: F.struct(listed(i).alias("keys"), _index_head(
        i["kind"], F.col("table_name"), i["index_name"], i["clustering"]).alias("head")))
    filled = F.filter(blocks, lambda x: x["keys"] != "")
    joined = F.array_join(F.transform(filled, lambda x: F.concat(
        x["head"], F.lit(eol + "(" + eol), x["keys"], F.lit(")" + eol + "GO" + eol))), "")
    return F.when(F.size(filled) > 0, F.concat(joined, F.lit(eol)))


def _default_statements(eol: str) -> Column:
    """The defaults of a table from its gathered parts, by the rules of :func:`default_ddl`."""
    users = lambda d: F.filter("columns", lambda c: c["default_object_id"] == d["constraint_id"])
    found = F.flatten(F.transform("defaults", lambda d: F.transform(users(d), lambda c: F.struct(
        c["column_id"].alias("column_id"), d["constraint_id"].alias("constraint_id"),
        _default_statement(F.col("table_name"), d["name"], d["definition"], c["name"], eol).alias("stmt")))))
    return text.ordered_join(found, "stmt", "")


def table_bodies(catalog: Catalog, wanted: DataFrame, eol: str = text.LF) -> DataFrame:
    """Column list, index block and default block of each wanted ``(source_name, object_id)``.

    All parts of a table meet in one grouping, and its text is put together
    there; a table's parts are bounded by the database's own limits.  The wanted
    ids are written once, since each kind of part is restricted to them where it
    is scanned.  Absent parts are NULL or empty.  The wanted ids need not be user tables: a name can
    resolve to any object, whose parts are then empty.
    """
    ids = materialize(wanted.select(*TABLE_KEY).distinct(), "wanted_tables")
    gathered = (_table_parts(catalog).join(ids, TABLE_KEY, "left_semi")
                .groupBy(*TABLE_KEY)
                .agg(F.collect_list("column").alias("columns"), F.collect_list("index").alias("indexes"),
                     F.collect_list("key").alias("keys"), F.collect_list("default").alias("defaults"),
                     F.max("table_name").alias("table_name")))
    return gathered.select(
        *TABLE_KEY, text.ordered_join(F.col("columns"), "line", "," + eol).alias("col_list"),
        _index_blocks(eol).alias("index_ddl"), _default_statements(eol).alias("default_ddl"))


def table_script(db_name: Column, table_name: Column, col_list: Column, idx: Column,
                 defaults: Column, eol: str) -> Column:
    """Header, ``CREATE TABLE``, index blocks, defaults and a closing ``eol``."""
    return F.concat(text.module_header(db_name, eol), F.lit(eol),
                    _create_table(table_name, col_list, eol),
                    F.coalesce(idx, F.lit("")), F.coalesce(defaults, F.lit("")), F.lit(eol))


def table_scripts(catalog: Catalog, eol: str = text.LF) -> DataFrame:
    """Full script of every live user table of every source that has a snapshot."""
    tables = _user_tables(catalog.objects)
    dbs = catalog.databases.select("source_name", "db_name")
    return (tables.join(dbs, "source_name", "inner")
            .join(table_bodies(catalog, tables, eol), TABLE_KEY, "left")
            .select(*TABLE_KEY,
                    table_script(F.col("db_name"), F.col("qualified_name"), F.col("col_list"),
                                 F.col("index_ddl"), F.col("default_ddl"), eol)
                    .alias("source_code")))


def module_script(db_name: Column, definition: Column, eol: str) -> Column:
    """``USE <db>``, ``GO``, then the stored definition untouched (or nothing)."""
    return F.concat(text.module_header(db_name, eol), F.coalesce(definition, F.lit("")))


def _definitions_of(texts: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Stored definitions of the wanted ids only.

    The semi-join builds on the small set of wanted ids (broadcast when its
    measured size allows), so the definitions are filtered where they are
    scanned instead of being shuffled whole for a left join.
    """
    defs = texts.select("source_name", F.col("object_id").alias(id_col), "definition")
    return defs.join(ids.select("source_name", id_col).distinct(), ["source_name", id_col],
                     "left_semi")


def module_scripts(changes: DataFrame, texts: DataFrame, eol: str = text.LF) -> DataFrame:
    """Script of each changed non-table object from the definition of its reported id."""
    modules = changes.where(F.col("object_type") != "U")
    defs = _definitions_of(texts, modules, "object_id")
    return (modules.join(defs, ["source_name", "object_id"], "left")
            .select("source_name", "name_key", "object_type",
                    module_script(F.col("db_name"), F.col("definition"), eol)
                    .alias("source_code")))


def name_index(objects: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Highest object id per source and qualified-name key, over objects of any type.

    With ``keys`` (``source_name, name_key``) only those names are indexed:
    the catalog is semi-joined to the (small) wanted names before grouping.
    """
    qn = text.qualified_name(F.col("schema_name"), F.col("name"))
    named = objects.select("source_name", text.name_key(qn).alias("name_key"), "object_id")
    if keys is not None:
        named = named.join(keys.select("source_name", "name_key").distinct(),
                           ["source_name", "name_key"], "left_semi")
    return named.groupBy("source_name", "name_key").agg(F.max("object_id").alias("resolved_id"))


def mark_dropped_tables(changes: DataFrame, catalog: Catalog, eol: str = text.LF) -> DataFrame:
    """Changed tables resolved by name to a live object and scripted, or marked dropped."""
    changed = changes.where(F.col("object_type") == "U")
    tables = changed.join(name_index(catalog.objects, changed), ["source_name", "name_key"],
                          "left")
    wanted = (tables.where(F.col("resolved_id").isNotNull())
              .select("source_name", F.col("resolved_id").alias("object_id")))
    bodies = table_bodies(catalog, wanted, eol).withColumnRenamed("object_id", "resolved_id")
    script = table_script(F.col("db_name"), F.col("obj_name"), F.col("col_list"),
                          F.col("index_ddl"), F.col("default_ddl"), eol)
    return (tables.join(bodies, ["source_name", "resolved_id"], "left")
            .select("source_name", "name_key", "object_type", "resolved_id",
                    F.when(F.col("resolved_id").isNull(), F.lit(codes.DROPPED_TABLE_SCRIPT))
                    .otherwise(script).alias("source_code")))


def with_source_code(rows: DataFrame, catalog: Catalog, eol: str = text.LF) -> DataFrame:
    """Adds ``source_code`` to change rows: module rules for non-tables, table rules for ``U``.

    Left joins on the (materialized) rows: the definition is looked up only
    for non-table rows, the name only for table rows (the other key is NULL
    and never matches).  Definitions, names and table parts are first
    semi-joined to what the rows need.
    """
    keyed = (rows
             .withColumn("_text_id", F.when(F.col("object_type") != "U", F.col("object_id")))
             .withColumn("_table_key", F.when(F.col("object_type") == "U", F.col("name_key"))))
    defs = _definitions_of(catalog.texts, keyed.where(F.col("_text_id").isNotNull()),
                           "_text_id")
    wanted_names = keyed.where(F.col("_table_key").isNotNull()).select(
        "source_name", F.col("_table_key").alias("name_key"))
    names = (name_index(catalog.objects, wanted_names)
             .withColumnRenamed("name_key", "_table_key"))
    keyed = (keyed.join(defs, ["source_name", "_text_id"], "left")
             .join(names, ["source_name", "_table_key"], "left"))
    wanted = (keyed.where(F.col("resolved_id").isNotNull())
              .select("source_name", F.col("resolved_id").alias("object_id")))
    bodies = table_bodies(catalog, wanted, eol).withColumnRenamed("object_id", "resolved_id")
    out = keyed.join(bodies, ["source_name", "resolved_id"], "left")
    code = (F.when(F.col("object_type") != "U",
                   module_script(F.col("db_name"), F.col("definition"), eol))
            .when(F.col("resolved_id").isNull(), F.lit(codes.DROPPED_TABLE_SCRIPT))
            .otherwise(table_script(F.col("db_name"), F.col("obj_name"), F.col("col_list"),
                                    F.col("index_ddl"), F.col("default_ddl"), eol)))
    return out.select(*rows.columns, code.alias("source_code"))
