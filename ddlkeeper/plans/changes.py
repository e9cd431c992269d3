"""The change set of all sources, its watermarks, and the full script export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ddlkeeper.functions import text
from ddlkeeper.functions.times import minus_minutes, ts_lit
from ddlkeeper.operators import events as ev
from ddlkeeper.operators import inventory as inv
from ddlkeeper.operators import scripts
from ddlkeeper.session import materialize
from ddlkeeper.sources.tables import Catalog

CHANGE_SET_COLUMNS = [
    "source_name", "db_name", "name_key", "obj_name", "object_type", "object_id",
    "last_change_time", "last_operation", "operation_text", "source_code",
]

# The watermark of an empty poll is this far before ``now``.
EMPTY_POLL_LOOKBACK_MINUTES = 1


def finalize_change_set(rows: DataFrame) -> DataFrame:
    """Publishes change rows: every space removed from the name, type padding removed."""
    return (rows.withColumn("obj_name", text.strip_spaces(F.col("obj_name")))
            .withColumn("object_type", F.rtrim("object_type")))


def _time_prefilter(events: DataFrame, bound: str | dt.datetime | None):
    """A scan-level bound implied by a watermark: rows after it, and, on an event
    table partitioned by ``event_date``, only the date folders that can hold them."""
    if bound is None:
        return None
    pred = F.col("start_time") > ts_lit(bound)
    if "event_date" in events.columns:
        pred = pred & (F.col("event_date") >= F.to_date(ts_lit(bound)))
    return pred


def changed_rows(events: DataFrame, catalog: Catalog,
                 since: str | dt.datetime | DataFrame | None = None,
                 init: bool = False, min_since: str | dt.datetime | None = None) -> DataFrame:
    """Change-summary rows (names with spaces) of the events after the watermark(s).

    With ``init`` (or per-source ``init`` in a ``since`` frame) the unchanged
    catalog objects of those sources are added as baseline rows.
    ``min_since`` is an optional lower bound on every source's watermark,
    used only to prune the scan.
    """
    scalar = not isinstance(since, DataFrame) and not init and since is not None
    pre = _time_prefilter(events, since if scalar else min_since)
    accepted = ev.accepted_events(events, catalog.databases, catalog.objects, pre,
                                  keep=ev.GROUP_INPUTS)
    groups = ev.change_summary(ev.change_groups(ev.changes_since(accepted, since, init)))
    if isinstance(since, DataFrame):
        init_sources = since.where(F.coalesce(F.col("init"), F.lit(False))).select("source_name")
        inventory = inv.catalog_inventory(catalog.objects, catalog.table_types, catalog.databases)
        return inv.add_baseline(groups, inventory.join(init_sources, "source_name", "left_semi"))
    if init:
        inventory = inv.catalog_inventory(catalog.objects, catalog.table_types, catalog.databases)
        return inv.add_baseline(groups, inventory)
    return groups


def collect_changes(events: DataFrame, catalog: Catalog,
                    since: str | dt.datetime | DataFrame | None = None, init: bool = False,
                    eol: str = text.LF, min_since: str | dt.datetime | None = None) -> DataFrame:
    """The change set: one row per changed object with its script.

    Columns: ``source_name, db_name, name_key, obj_name, object_type,
    object_id, last_change_time, last_operation, operation_text,
    source_code``.  Rows of one source never depend on another source.

    The grouped change rows (one per object, far fewer than the events) are
    written once to the shared work folder and read back: scripting uses
    them several times (to pick the tables to script and to join the
    scripts back), and the written table also cuts the lineage to the scan.
    """
    rows = materialize(changed_rows(events, catalog, since, init, min_since), "change_rows")
    return finalize_change_set(scripts.with_source_code(rows, catalog, eol)).select(
        *CHANGE_SET_COLUMNS)


def collect_changes_and_watermarks(events: DataFrame, catalog: Catalog,
                                   since: str | dt.datetime | DataFrame | None = None,
                                   init: bool = False, now: str | dt.datetime | None = None,
                                   eol: str = text.LF) -> tuple[DataFrame, DataFrame]:
    """The change set and, per source, the capture flag and the next watermark.

    ``now`` defaults to the session's current local time.
    """
    changes = collect_changes(events, catalog, since, init, eol)
    now = now if now is not None else dt.datetime.now()
    return changes, next_watermark(changes, catalog.databases, now)


def next_watermark(changes: DataFrame, databases: DataFrame,
                   now: str | dt.datetime) -> DataFrame:
    """Per source: the capture flag and where the next poll starts.

    The latest change time of the source's change rows, or ``now`` minus one
    minute when it has none; NULL when capture is off.
    """
    latest = changes.groupBy("source_name").agg(F.max("last_change_time").alias("_latest"))
    mark = F.coalesce(F.col("_latest"), minus_minutes(ts_lit(now), EMPTY_POLL_LOOKBACK_MINUTES))
    return (databases.select("source_name", "capture_enabled")
            .join(latest, "source_name", "left")
            .select("source_name", "capture_enabled",
                    F.when(F.col("capture_enabled") == 1, mark)
                    .otherwise(ts_lit(None)).alias("next_watermark")))


def script_all_objects(catalog: Catalog, eol: str = text.LF) -> DataFrame:
    """Current script of every tracked object of every captured source, ignoring events.

    Tables are scripted from their own id (not resolved by name).
    """
    inventory = inv.catalog_inventory(catalog.objects, catalog.table_types, catalog.databases)
    defs = catalog.texts.select("source_name", F.col("object_id").alias("_text_id"),
                                "definition")
    tables = scripts.table_scripts(catalog, eol).select(
        "source_name", F.col("object_id").alias("_table_id"),
        F.col("source_code").alias("_table_code"))
    out = (inventory
           .withColumn("_text_id", F.when(F.col("object_type") != "U", F.col("object_id")))
           .withColumn("_table_id", F.when(F.col("object_type") == "U", F.col("object_id")))
           .join(defs, ["source_name", "_text_id"], "left")
           .join(tables, ["source_name", "_table_id"], "left"))
    code = F.when(F.col("object_type") != "U",
                  scripts.module_script(F.col("db_name"), F.col("definition"), eol)
                  ).otherwise(F.col("_table_code"))
    return out.select("source_name", "object_id", "db_name", "name_key",
                      text.strip_spaces(F.col("obj_name")).alias("obj_name"),
                      "object_type", code.alias("source_code"))
