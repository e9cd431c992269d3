"""Which modules mention which schema-qualified objects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ddlkeeper.functions import text

MODULE_TYPES = ["P", "V", "FN", "IF", "TF"]

# A name part is bracketed text or a run of letters, digits and underscores.
_PART = r"(?:\[[^\[\]]+\]|[\p{L}\p{Nd}_]+)"
# Names are read from left to right.  Those after a dot, and those of three or
# more parts, are passed over; only the group catches a name of two parts.
_NAMES = (rf"\.{_PART}(?:\.{_PART})*|{_PART}(?:\.{_PART}){{2,}}"
          rf"|({_PART}\.{_PART})|{_PART}")


def mentioned_names(definition: Column) -> Column:
    """Every two-part name in a definition, as written, comments and strings included."""
    return F.filter(F.regexp_extract_all(definition, F.lit(_NAMES), F.lit(1)), lambda x: x != "")


def reference_key(schema_name: Column, name: Column) -> Column:
    """The match key of a name whose schema may be spelled in any case."""
    return text.name_key(text.qualified_name(F.lower(schema_name), name))


def _part(name: Column, n: int) -> Column:
    found = F.regexp_extract(name, rf"^({_PART})\.({_PART})$", n)
    return F.regexp_replace(found, r"[\[\]]", "")


def module_references(inventory: DataFrame, texts: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per module and object it mentions: how often, and whether the catalog has the object.

    ``inventory`` lists the modules, ``resolved`` names every catalog object
    (:func:`~ddlkeeper.operators.inventory.resolve_table_type_names`).  A first
    part that is no schema of the source (a table alias, say) is no mention,
    and a module's mentions of itself are left out.
    Mentions are counted per module before they meet the catalog, so an object
    that every module mentions gives one row a module, which AQE can split.
    """
    modules = inventory.where(F.col("object_type").isin(MODULE_TYPES)).select(
        "source_name", "object_id", "name_key", "object_type")
    mentions = (modules.join(texts.select("source_name", "object_id", "definition"),
                             ["source_name", "object_id"])
                .select("source_name", "object_id", "name_key", "object_type",
                        F.explode(mentioned_names(F.col("definition"))).alias("_name"))
                .groupBy("source_name", "object_id", "name_key", "object_type", "_name")
                .agg(F.count(F.lit(1)).alias("_n"))
                .withColumns({"_schema": F.lower(_part(F.col("_name"), 1)),
                              "_object": _part(F.col("_name"), 2)}))
    schemas = resolved.select("source_name", F.lower("schema_name").alias("_schema")).distinct()
    counted = (mentions.join(schemas, ["source_name", "_schema"], "left_semi")
               .withColumn("ref_key", reference_key(F.col("_schema"), F.col("_object")))
               .where(~F.col("ref_key").eqNullSafe(F.col("name_key")))
               .groupBy("source_name", "object_id", "name_key", "object_type", "ref_key")
               .agg(F.sum("_n").alias("n_mentions")))
    known = resolved.select(
        "source_name", reference_key(F.col("schema_name"), F.col("resolved_name")).alias("ref_key"),
        F.lit(True).alias("_known")).distinct()
    return (counted.join(known, ["source_name", "ref_key"], "left")
            .select("source_name", "object_id", "name_key", "object_type", "ref_key", "n_mentions",
                    F.coalesce("_known", F.lit(False)).alias("in_catalog")))
