"""Every version of each object's script, kept from successive catalog snapshots.

The store holds one row for each change between a snapshot and the one before
it: a new script, another script, or the object's disappearance.  A script that
stays the same is stored once, however many snapshots show it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ddlkeeper.functions import text
from ddlkeeper.functions.times import ts_lit
from ddlkeeper.operators.events import GROUP_KEY
from ddlkeeper.plans import changes as ch
from ddlkeeper.session import rebalanced
from ddlkeeper.sources import store
from ddlkeeper.sources.tables import Catalog

CHANGES = T.StructType([
    T.StructField("source_name", T.StringType()), T.StructField("name_key", T.StringType()),
    T.StructField("object_type", T.StringType()),
    # The snapshot that shows the change, and the one before it (null for the first).
    T.StructField("seen_at", T.TimestampNTZType()), T.StructField("after", T.TimestampNTZType()),
    T.StructField("change", T.StringType()), T.StructField("digest", T.StringType()),
    T.StructField("source_code", T.StringType()),
])


def snapshot_scripts(catalog: Catalog, eol: str = text.LF) -> DataFrame:
    """The script of every tracked object of every source, also where capture is off.

    Of objects that share a name and type, the one of highest id counts.
    """
    databases = catalog.databases.withColumn("capture_enabled", F.lit(1))
    return (ch.script_all_objects(replace(catalog, databases=databases), eol).groupBy(*GROUP_KEY)
            .agg(F.max_by("source_code", "object_id").alias("source_code")))


def stored_changes(spark: SparkSession, root: str) -> DataFrame:
    return store.read_frame(spark, root, "changes", CHANGES, store.list_commits(spark, root))


def add_snapshot(spark: SparkSession, catalog: Catalog, taken_at: str | dt.datetime, root: str,
                 eol: str = text.LF) -> None:
    """Adds what a snapshot changes to the store; snapshots come in order of time, each counts once."""
    commits = store.list_commits(spark, root)
    if any(c.tag == str(taken_at) for c in commits):
        return
    # Only digests are compared, so the stored scripts are not read again.
    held = (stored_changes(spark, root).groupBy(*GROUP_KEY)
            .agg(F.max_by(F.struct("change", "digest"), "seen_at").alias("_held"))
            .where("_held.change <> 'DROP'").select(*GROUP_KEY, F.col("_held.digest").alias("_before")))
    now = snapshot_scripts(catalog, eol).withColumn("digest", F.sha2(F.coalesce("source_code", F.lit("")), 256))
    change = (F.when(F.col("_before").isNull(), F.lit("CREATE")).when(F.col("digest").isNull(), F.lit("DROP"))
              .otherwise(F.lit("ALTER")))
    changed = (now.join(held, GROUP_KEY, "full").where(~F.col("digest").eqNullSafe(F.col("_before")))
               .withColumns({"seen_at": ts_lit(taken_at), "change": change,
                             "after": ts_lit(commits[-1].tag if commits else None)}))
    store.commit(spark, root, {"changes": rebalanced(changed.select(*CHANGES.fieldNames()), "source_name")},
                 tag=str(taken_at))


def script_versions(spark: SparkSession, root: str) -> DataFrame:
    """Each object's versions, numbered, with the times between which each was current."""
    order = Window.partitionBy(*GROUP_KEY).orderBy("seen_at")
    shown = (F.col("change") != "DROP").cast("int")
    return (stored_changes(spark, root)
            .withColumns({"valid_to": F.lead("seen_at").over(order),
                          "version": F.sum(shown).over(order).cast("int")})
            .where("change <> 'DROP'")
            .select(*GROUP_KEY, "version", F.col("seen_at").alias("valid_from"), "valid_to", "source_code"))


def unlogged_changes(changes: DataFrame, accepted: DataFrame) -> DataFrame:
    """Changes between snapshots that no accepted event of the object explains."""
    events = accepted.select("source_name", text.name_key(F.col("obj_name")).alias("name_key"),
                             "object_type", "change_time")
    compared = changes.where(F.col("after").isNotNull()).select(*GROUP_KEY, "seen_at", "after", "change")
    same = [compared[c] == events[c] for c in GROUP_KEY]
    within = (events["change_time"] > compared["after"]) & (events["change_time"] <= compared["seen_at"])
    return compared.join(events, [*same, within], "left_anti").drop("after")
