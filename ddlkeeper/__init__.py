"""ddlkeeper: schema-change collection for many databases at once, on Spark.

From DDL trace exports and catalog snapshots it derives per-object change
sets with audit trails and definition scripts, and keeps the collector's
watermarks, run log and source state.  Runnable jobs are in
:mod:`ddlkeeper.jobs`.
"""
