"""Baseline rows for a first run: every tracked catalog object, and those no event touched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ddlkeeper.functions import codes, text
from ddlkeeper.operators.events import CHANGE_SUMMARY_COLUMNS, GROUP_KEY, gate_capture


def resolve_table_type_names(objects: DataFrame, table_types: DataFrame) -> DataFrame:
    """Catalog objects with user table types shown under their declared names."""
    tt = table_types.select("source_name", F.col("type_table_object_id").alias("object_id"),
                            F.col("name").alias("_declared"))
    return (objects.join(tt, ["source_name", "object_id"], "left")
            .select("source_name", "object_id", "schema_name", "type",
                    F.coalesce("_declared", "name").alias("resolved_name")))


def catalog_inventory(objects: DataFrame, table_types: DataFrame,
                      databases: DataFrame) -> DataFrame:
    """Every tracked object of every captured source as a baseline change row."""
    resolved = resolve_table_type_names(objects, table_types)
    obj_name = text.qualified_name(F.col("schema_name"), F.col("resolved_name"))
    return (resolved
            .where(F.rtrim("type").isin(codes.TRACKED_TYPES))
            .join(gate_capture(databases).select("source_name", "db_name"), "source_name")
            .select("source_name", "db_name",
                    text.name_key(obj_name).alias("name_key"),
                    obj_name.alias("obj_name"),
                    F.rtrim("type").alias("object_type"),
                    "object_id",
                    codes.baseline_time().alias("last_change_time"),
                    F.lit("").alias("last_operation"),
                    F.lit(codes.BASELINE_TEXT).alias("operation_text")))


def unchanged_objects(inventory: DataFrame, changes: DataFrame) -> DataFrame:
    """Inventory rows with no change group of the same name key and type; ids are not compared."""
    return (inventory.join(changes.select(*GROUP_KEY), GROUP_KEY, "left_anti")
            .select(*inventory.columns))


def add_baseline(changes: DataFrame, inventory: DataFrame) -> DataFrame:
    """Changed rows plus unchanged baseline rows; a changed row always wins.

    Baseline rows that share a key keep the one of highest ``object_id``.  Both
    kinds meet in one grouping, so the changes are computed once.  A null name
    matches nothing: there, changed and baseline rows form groups of their own.
    """
    rest = [c for c in CHANGE_SUMMARY_COLUMNS if c not in GROUP_KEY]
    changed, row = F.col("_changed"), F.struct(*rest)
    both = changes.select(*CHANGE_SUMMARY_COLUMNS, F.lit(True).alias("_changed")).unionByName(
        inventory.select(*CHANGE_SUMMARY_COLUMNS, F.lit(False).alias("_changed")))
    merged = (both
              .groupBy(*GROUP_KEY, F.when(F.col("name_key").isNull(), changed).alias("_own"))
              .agg(F.collect_list(F.when(changed, row)).alias("_rows"),
                   F.max_by(row, F.when(~changed, F.col("object_id"))).alias("_baseline")))
    rows = F.when(F.size("_rows") > 0, F.col("_rows")).otherwise(F.array("_baseline"))
    return merged.select(*GROUP_KEY, F.inline(rows)).select(*CHANGE_SUMMARY_COLUMNS)
