"""Reports for people who read, release or restore from the collected schema history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ddlkeeper.functions import text
from ddlkeeper.functions.times import epoch_micros
from ddlkeeper.operators import inventory as inv
from ddlkeeper.operators import scripts
from ddlkeeper.sources.tables import Catalog

COLUMN_KEY = [*scripts.TABLE_KEY, "column_id"]


def deployments(accepted: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """One login's uninterrupted runs of changes to one source.

    A pause longer than ``gap_seconds`` starts the next deployment.  Events of
    one time slice as wide as the gap always belong together, so they are
    aggregated first; only slices, not events, are put in order per login.
    """
    gap = gap_seconds * 1_000_000
    name = F.concat(F.lit("["), F.col("object_type"), F.lit("]"), text.name_key(F.col("obj_name")))
    slices = (accepted
              .groupBy("source_name", "login_name",
                       F.floor(epoch_micros(F.col("change_time")) / gap).alias("_slice"))
              .agg(F.min("change_time").alias("started"), F.max("change_time").alias("ended"),
                   F.count(F.lit(1)).alias("n_events"),
                   F.count_if(F.col("operation") == "DROP").alias("n_drops"),
                   F.collect_set(name).alias("_objects")))
    in_order = Window.partitionBy("source_name", "login_name").orderBy("_slice")
    pause = epoch_micros(F.col("started")) - epoch_micros(F.lag("ended").over(in_order))
    return (slices
            .withColumn("_first", F.coalesce(pause > gap, F.lit(True)).cast("int"))
            .withColumn("_run", F.sum("_first").over(in_order))
            .groupBy("source_name", "login_name", "_run")
            .agg(F.min("started").alias("started"), F.max("ended").alias("ended"),
                 F.sum("n_events").alias("n_events"), F.sum("n_drops").alias("n_drops"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("_objects"))))
                 .alias("objects"))
            .drop("_run"))


def _inventory(catalog: Catalog) -> DataFrame:
    return inv.catalog_inventory(catalog.objects, catalog.table_types, catalog.databases)


def incomplete_scripts(catalog: Catalog) -> DataFrame:
    """Objects whose script lacks something the database has, with the reason and how many parts.

    ``definition``: no stored text; ``column``: columns of unlisted types;
    ``index_key``: index keys whose column is unknown; ``default``: columns
    whose default has no stored expression.
    """
    objects = _inventory(catalog).select(*scripts.TABLE_KEY, "obj_name", "object_type").distinct()
    tables = objects.where(F.col("object_type") == "U")
    columns = catalog.columns.distinct()
    stored = catalog.texts.where(F.col("definition").isNotNull())
    hidden = (objects.where(F.col("object_type") != "U")
              .join(stored, scripts.TABLE_KEY, "left_anti")
              .withColumn("reason", F.lit("definition")).withColumn("n_lost", F.lit(1).cast("long")))
    known = (scripts.default_constraints(catalog).where(F.col("default_text").isNotNull())
             .select("source_name", F.col("table_id").alias("object_id"), "column_id",
                     F.col("constraint_id").alias("default_object_id")))
    lost = {
        "column": columns.join(catalog.types, ["source_name", "type_id"], "left_anti"),
        "index_key": scripts.index_key_columns(catalog).where(F.col("column_name").isNull())
                            .distinct(),
        "default": columns.where(F.col("default_object_id") != 0)
                          .join(known, [*COLUMN_KEY, "default_object_id"], "left_anti"),
    }
    out = hidden
    for reason, parts in lost.items():
        counts = parts.groupBy(*scripts.TABLE_KEY).agg(F.count(F.lit(1)).alias("n_lost"))
        out = out.unionByName(tables.join(counts, scripts.TABLE_KEY)
                              .withColumn("reason", F.lit(reason)))
    return out.select(*scripts.TABLE_KEY, "obj_name", "object_type", "reason", "n_lost")


def data_dictionary(catalog: Catalog) -> DataFrame:
    """Every column of every captured table with its type, default, primary-key place and index use."""
    tables = _inventory(catalog).where(F.col("object_type") == "U").select(
        *scripts.TABLE_KEY, "db_name", F.col("obj_name").alias("table_name")).distinct()
    types = catalog.types.select("source_name", "type_id", F.col("name").alias("type_name"))
    defaults = scripts.default_constraints(catalog).select(
        "source_name", F.col("table_id").alias("object_id"), "column_id",
        F.col("constraint_id").alias("default_object_id"), "default_text").distinct()
    keys = (scripts.index_key_columns(catalog).where(F.col("column_name").isNotNull())
            .select(*COLUMN_KEY, "index_id", "key_no").distinct())
    primary = (scripts.classify_indexes(catalog).where(F.col("kind") == "PRIMARY KEY")
               .groupBy(*scripts.TABLE_KEY).agg(F.min("index_id").alias("_primary")))
    place = Window.partitionBy(*scripts.TABLE_KEY, "index_id").orderBy("key_no", "column_id")
    use = (keys.withColumn("_place", F.row_number().over(place))
           .join(primary, scripts.TABLE_KEY, "left")
           .groupBy(*COLUMN_KEY)
           .agg(F.min(F.when(F.col("index_id") == F.col("_primary"), F.col("_place")))
                .alias("pk_position"),
                F.count_distinct("index_id").alias("n_indexes")))
    return (catalog.columns.distinct().join(tables, scripts.TABLE_KEY)
            .join(types, ["source_name", "type_id"], "left")
            .join(defaults, [*COLUMN_KEY, "default_object_id"], "left")
            .join(use, COLUMN_KEY, "left")
            .select(*COLUMN_KEY, "db_name", "table_name", F.col("name").alias("column_name"),
                    "type_name", "length", "prec", "scale", "is_nullable", "is_identity",
                    "default_text", "pk_position",
                    F.coalesce("n_indexes", F.lit(0)).cast("long").alias("n_indexes")))
