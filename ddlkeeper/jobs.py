"""Runnable jobs: each reads the stored tables under ``data_dir`` and returns a DataFrame.

Every job takes ``(spark, data_dir)`` and optional keyword parameters, reads
the relations it needs with their declared schemas, and composes the
operators of :mod:`ddlkeeper.operators` and :mod:`ddlkeeper.plans`.  Jobs
that write (sinks, stores, streams) put their output under the session's
shared work root (see :func:`ddlkeeper.session.work_root`) and return what
they read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ddlkeeper.functions import text
from ddlkeeper.functions.times import ts_lit
from ddlkeeper.operators import activity, checks, deliveries, publication, references, runs
from ddlkeeper.operators import events as ev
from ddlkeeper.operators import inventory as inv
from ddlkeeper.operators import scripts
from ddlkeeper.plans import changes as ch
from ddlkeeper.plans import continuing, rounds, run_store, script_store
from ddlkeeper.session import materialize, new_run_dir
from ddlkeeper.sources import deliveries as exports_store
from ddlkeeper.sources import ingest, sinks, store
from ddlkeeper.sources.tables import read_catalog, read_table, stream_path, table_path
from ddlkeeper.streaming import change_sets as stream_changes
from ddlkeeper.streaming import run_results as stream_runs

# Default reporting window of the bundled jobs: changes after REPORT_SINCE,
# evaluated at REPORT_NOW.  Every job accepts its own values instead.
REPORT_SINCE = "2026-05-01 00:00:00"
REPORT_NOW = "2026-06-01 00:00:00"


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    # Repeated exports are removed after the scan filters, inside the operators.
    return read_table(spark, data_dir, "ddl_events", dedupe=False)


def _accepted(spark, data_dir, prefilter=None, keep=None):
    cat = read_catalog(spark, data_dir)
    return ev.accepted_events(_events(spark, data_dir), cat.databases, cat.objects, prefilter,
                              keep)


def _groups(spark, data_dir, since=REPORT_SINCE, init=False):
    accepted = _accepted(spark, data_dir, keep=ev.GROUP_INPUTS)
    return ev.change_groups(ev.changes_since(accepted, since, init))


def _facts(spark, data_dir, since=REPORT_SINCE, init=False):
    """Change groups without their audit trails."""
    accepted = _accepted(spark, data_dir, keep=[])
    return ev.change_facts(ev.changes_since(accepted, since, init))


# ---- decoding and change detection -------------------------------------------------------

def gate_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources whose change capture is on."""
    return ev.gate_capture(read_table(spark, data_dir, "source_databases"))


def filter_ddl_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked DDL begin records in each source's own database."""
    return ev.filter_ddl_events(_events(spark, data_dir),
                                read_table(spark, data_dir, "source_databases"))


def decode_object_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's trace type code with its catalog type letters."""
    return ev.decode_object_type(_events(spark, data_dir))


def decode_operation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's class with its DDL operation name."""
    return ev.decode_operation(_events(spark, data_dir))


def exclude_system_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked events not on system tables, flagging ids missing from the catalog."""
    return ev.exclude_system_objects(_events(spark, data_dir),
                                     read_table(spark, data_dir, "source_databases"),
                                     read_table(spark, data_dir, "catalog_objects"))


def decoded_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted change events with database, qualified name, type and operation."""
    return _accepted(spark, data_dir)


def qualify_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted event's qualified name and case-insensitive match key."""
    return ev.qualify_names(_accepted(spark, data_dir, keep=[]))


def changes_since(spark: SparkSession, data_dir: str, since=REPORT_SINCE,
                  init: bool = False) -> DataFrame:
    """Accepted events after the watermark (all of them with ``init``)."""
    return ev.changes_since(_accepted(spark, data_dir), since, init)


def format_audit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit line per accepted event."""
    return ev.format_audit_lines(_accepted(spark, data_dir, keep=ev.GROUP_INPUTS))


def summarize_changes(spark: SparkSession, data_dir: str, since=REPORT_SINCE,
                      init: bool = False) -> DataFrame:
    """Per changed object: highest id, latest time and event count."""
    return ev.summarize_changes(_facts(spark, data_dir, since, init))


def audit_trail(spark: SparkSession, data_dir: str, since=REPORT_SINCE,
                init: bool = False) -> DataFrame:
    """Per changed object: the ordered, escaped audit trail."""
    return ev.audit_trail(_groups(spark, data_dir, since, init))


def last_operation(spark: SparkSession, data_dir: str, since=REPORT_SINCE,
                   init: bool = False) -> DataFrame:
    """Per changed object: the operation and spelling of its latest event."""
    return ev.last_operation(_facts(spark, data_dir, since, init))


def change_summary(spark: SparkSession, data_dir: str, since=REPORT_SINCE,
                   init: bool = False) -> DataFrame:
    """Per changed object: what happened last, when and who did it (no scripts)."""
    return ev.change_summary(_groups(spark, data_dir, since, init))


def finalize_change_set(spark: SparkSession, data_dir: str, since=REPORT_SINCE,
                        init: bool = False) -> DataFrame:
    """Change rows with the published name and type spelling."""
    return ch.finalize_change_set(change_summary(spark, data_dir, since, init))


# ---- baseline --------------------------------------------------------------------------

def resolve_table_type_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog objects with table types under their declared names."""
    cat = read_catalog(spark, data_dir)
    return inv.resolve_table_type_names(cat.objects, cat.table_types)


def catalog_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tracked object of every captured source as a baseline row."""
    cat = read_catalog(spark, data_dir)
    return inv.catalog_inventory(cat.objects, cat.table_types, cat.databases)


def unchanged_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline objects no accepted event touched (matched by name and type)."""
    return inv.unchanged_objects(catalog_inventory(spark, data_dir),
                                 change_summary(spark, data_dir, None, True))


def add_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-run rows: every change plus every unchanged baseline object."""
    return inv.add_baseline(change_summary(spark, data_dir, None, True),
                            catalog_inventory(spark, data_dir))


# ---- scripts ---------------------------------------------------------------------------

def column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-table columns with their type names."""
    cat = read_catalog(spark, data_dir)
    return scripts.column_types(cat.columns, cat.types)


def render_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One script line per user-table column."""
    return scripts.render_columns(column_types(spark, data_dir))


def create_table_ddl(spark: SparkSession, data_dir: str, eol: str = text.LF) -> DataFrame:
    """``CREATE TABLE`` of every live user table."""
    return scripts.create_table_ddl(read_catalog(spark, data_dir), eol)


def index_key_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key columns of every non-heap index with table and column names."""
    return scripts.index_key_columns(read_catalog(spark, data_dir))


def classify_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each index as primary key, unique constraint or plain index."""
    return scripts.classify_indexes(read_catalog(spark, data_dir))


def index_ddl(spark: SparkSession, data_dir: str, eol: str = text.LF) -> DataFrame:
    """The index and key-constraint block of each table."""
    return scripts.index_ddl(read_catalog(spark, data_dir), eol)


def default_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each default constraint with its expression and column."""
    return scripts.default_constraints(read_catalog(spark, data_dir))


def default_ddl(spark: SparkSession, data_dir: str, eol: str = text.LF) -> DataFrame:
    """The default-constraint statements of each table."""
    return scripts.default_ddl(read_catalog(spark, data_dir), eol)


def table_scripts(spark: SparkSession, data_dir: str, eol: str = text.LF) -> DataFrame:
    """Full script of every live user table."""
    return scripts.table_scripts(read_catalog(spark, data_dir), eol)


def module_scripts(spark: SparkSession, data_dir: str, since=REPORT_SINCE,
                   eol: str = text.LF) -> DataFrame:
    """Scripts of changed procedures, functions, views and table types."""
    cat = read_catalog(spark, data_dir)
    changed = materialize(change_summary(spark, data_dir, since), "change_rows")
    return scripts.module_scripts(changed, cat.texts, eol)


def mark_dropped_tables(spark: SparkSession, data_dir: str, since=REPORT_SINCE,
                        eol: str = text.LF) -> DataFrame:
    """Changed tables scripted from their live namesake, or marked dropped."""
    changed = materialize(change_summary(spark, data_dir, since), "change_rows")
    return scripts.mark_dropped_tables(changed, read_catalog(spark, data_dir), eol)


def script_all_objects(spark: SparkSession, data_dir: str, eol: str = text.LF) -> DataFrame:
    """Exports one script per tracked object, partitioned by source, and reads it back."""
    scripts_df = ch.script_all_objects(read_catalog(spark, data_dir), eol)
    out = sinks.write_script_export(spark, scripts_df, new_run_dir(spark, "script_all_objects"))
    return out.select(*scripts_df.columns)


# ---- the change set --------------------------------------------------------------------

def _published(spark, data_dir, since, init, eol, now, job):
    """Collects, commits the change set per source with its watermarks, and reads it back."""
    cat = read_catalog(spark, data_dir)
    changes = ch.collect_changes(_events(spark, data_dir), cat, since, init, eol)
    root = new_run_dir(spark, job)
    poll_id = f"{job}@{since}"
    c = sinks.publish_change_set(spark, changes, ch.next_watermark(changes, cat.databases, now),
                                 root, poll_id)
    return sinks.read_committed_change_set(spark, root, c).select(*ch.CHANGE_SET_COLUMNS)


def collect_changes(spark: SparkSession, data_dir: str, since=REPORT_SINCE,
                    eol: str = text.LF, now=REPORT_NOW) -> DataFrame:
    """The incremental change set, committed per source with the next watermarks."""
    return _published(spark, data_dir, since, False, eol, now, "collect_changes")


def collect_changes_init(spark: SparkSession, data_dir: str, eol: str = text.LF,
                         now=REPORT_NOW) -> DataFrame:
    """The first-run change set (every event plus the baseline), committed the same way."""
    return _published(spark, data_dir, None, True, eol, now, "collect_changes_init")


def next_watermark(spark: SparkSession, data_dir: str, since=REPORT_SINCE, init: bool = False,
                   now=REPORT_NOW) -> DataFrame:
    """Per source: the capture flag and where the next poll starts."""
    cat = read_catalog(spark, data_dir)
    rows = ch.changed_rows(_events(spark, data_dir), cat, since, init)
    return ch.next_watermark(rows, cat.databases, now)


# ---- reports over events ---------------------------------------------------------------

def changes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily accepted events and distinct objects per source and operation."""
    return activity.changes_by_day(_accepted(spark, data_dir, keep=[]))


def approx_changed_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct objects changed per source and day."""
    return activity.approx_changed_objects(_accepted(spark, data_dir, keep=[]))


def login_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and login: events, objects, drops and active span."""
    return activity.login_activity(_accepted(spark, data_dir, keep=["login_name"]))


def top_changed_objects(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The most changed objects of each source."""
    return activity.top_changed_objects(_facts(spark, data_dir, None, True), k)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changed objects whose events spelled the name several ways."""
    return activity.spelling_variants(_accepted(spark, data_dir, keep=[]))


def recreated_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changed objects whose events carry several object ids."""
    return activity.recreated_objects(_accepted(spark, data_dir, keep=[]),
                                      read_table(spark, data_dir, "catalog_objects"))


def dropped_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects last dropped, and whether a namesake is live."""
    return activity.dropped_objects(change_summary(spark, data_dir, None, True),
                                    read_table(spark, data_dir, "catalog_objects"))


def file_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Script file names several change rows of a source would share."""
    return activity.file_name_collisions(finalize_change_set(spark, data_dir, None, True))


def out_of_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted events logged after a later-timestamped event of their source."""
    return activity.out_of_order_events(_accepted(spark, data_dir, keep=[]))


def untracked_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources with snapshots or events but no settings row."""
    return activity.untracked_sources(read_table(spark, data_dir, "source_databases"),
                                      _events(spark, data_dir),
                                      read_table(spark, data_dir, "source_settings"))


def unsnapshotted_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enabled sources a round cannot serve."""
    return activity.unsnapshotted_sources(read_table(spark, data_dir, "source_settings"),
                                          read_table(spark, data_dir, "source_databases"),
                                          _events(spark, data_dir))


# ---- control tables --------------------------------------------------------------------

def _settings(spark, data_dir):
    return read_table(spark, data_dir, "source_settings")


def _results(spark, data_dir):
    return read_table(spark, data_dir, "run_results")


def _log(spark, data_dir):
    return read_table(spark, data_dir, "run_log")


def active_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enabled sources with their stored state."""
    return runs.active_sources(_settings(spark, data_dir))


def flag_first_run(spark: SparkSession, data_dir: str, now=REPORT_NOW) -> DataFrame:
    """Per enabled source: whether the next poll must be a full first run."""
    return runs.flag_first_run(_settings(spark, data_dir), now)


def get_settings(spark: SparkSession, data_dir: str, now=REPORT_NOW) -> DataFrame:
    """The collector's work list."""
    return runs.get_settings(_settings(spark, data_dir), now)


def resolve_source_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The settings id of each reported run."""
    return runs.resolve_source_ids(_results(spark, data_dir), _settings(spark, data_dir)).select(
        "run_seq", "source_name", "source_id", "known")


def append_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends the reported runs to a stored copy of the log; rejects go to quarantine."""
    root = new_run_dir(spark, "append_run_log")
    run_store.init_store(spark, root, _settings(spark, data_dir), _log(spark, data_dir))
    out = run_store.append_runs(spark, root, _results(spark, data_dir), tag="batch")
    return out.select("run_seq", *runs.LOG_COLUMNS)


def assign_log_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log ids the reported runs receive."""
    return append_run_log(spark, data_dir).select("run_seq", "id")


def apply_run_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source state after applying the reported runs in call order."""
    return runs.apply_run_results(_settings(spark, data_dir), _results(spark, data_dir))


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run log with source names."""
    return runs.run_history(_log(spark, data_dir), _settings(spark, data_dir))


def run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source id: run counts, time used and the latest outcome."""
    return activity.run_stats(_log(spark, data_dir))


def run_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source id: approximate median and 95th percentile of run time."""
    return activity.run_time_quantiles(_log(spark, data_dir))


def failing_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source ids whose latest run failed, with the failure streak."""
    return activity.failing_sources(_log(spark, data_dir), _settings(spark, data_dir))


def orphan_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-log source ids that match no configured source."""
    return activity.orphan_run_log(_log(spark, data_dir), _settings(spark, data_dir))


def run_results_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals of reported runs."""
    return activity.run_results_daily(_results(spark, data_dir), _settings(spark, data_dir))


def check_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejections of the settings table; valid rows go to a committed table."""
    valid, rejected = checks.check_settings(_settings(spark, data_dir))
    root = new_run_dir(spark, "check_settings")
    store.commit(spark, root, {"valid": valid, "rejected": rejected})
    return store.read_latest(spark, root, "rejected", checks.REJECTION_SCHEMAS["settings"])


def check_change_set(spark: SparkSession, data_dir: str, since=REPORT_SINCE) -> DataFrame:
    """Rejections of the change set; valid rows and rejections go to a committed table."""
    changes = ch.collect_changes(_events(spark, data_dir), read_catalog(spark, data_dir), since)
    valid, rejected = checks.check_change_set(changes)
    root = new_run_dir(spark, "check_change_set")
    store.commit(spark, root, {"valid": valid, "rejected": rejected})
    return store.read_latest(spark, root, "rejected", checks.REJECTION_SCHEMAS["change_set"])


# ---- storage, rounds and streams -------------------------------------------------------

def ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the trace export into the event table partitioned by source and day."""
    root = new_run_dir(spark, "ingest_events")
    ingest.ingest_events(spark, [table_path(data_dir, "ddl_events")], root)
    return ingest.read_event_table(spark, root)


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the snapshots into tables sorted by source and reports their row counts."""
    root = new_run_dir(spark, "load_catalog")
    return ingest.load_catalog(spark, data_dir, root)


def write_change_set(spark: SparkSession, data_dir: str, since=REPORT_SINCE,
                     eol: str = text.LF, root: str | None = None) -> DataFrame:
    """Commits the change set with script file names and reads it back.

    In a lasting store ``root``, a rerun for the same ``since`` replaces what the
    one before it delivered.
    """
    root = root or new_run_dir(spark, "write_change_set")
    poll_id = f"since@{since}"
    changes = ch.collect_changes(_events(spark, data_dir), read_catalog(spark, data_dir), since,
                                 False, eol)
    c = sinks.write_change_set(spark, changes, root, poll_id)
    return sinks.read_committed_change_set(spark, root, c)


def merge_script_store(spark: SparkSession, data_dir: str, cutoff=REPORT_SINCE,
                       now=REPORT_NOW, eol: str = text.LF) -> DataFrame:
    """Builds a store from events up to ``cutoff``, then upserts the changes after it."""
    root = new_run_dir(spark, "merge_script_store")
    cat = read_catalog(spark, data_dir)
    prior = _events(spark, data_dir).where(F.col("start_time") <= ts_lit(cutoff))
    first = ch.collect_changes(prior, cat, None, True, eol)
    script_store.merge_changes(spark, root, first, ch.next_watermark(first, cat.databases, cutoff),
                               base=True)
    new = ch.collect_changes(_events(spark, data_dir), cat, cutoff, False, eol)
    script_store.merge_changes(spark, root, new, ch.next_watermark(new, cat.databases, now))
    return script_store.current_scripts(spark, root)


def _round_store(spark, data_dir):
    root = new_run_dir(spark, "rounds")
    run_store.init_store(spark, rounds.runs_dir(root), _settings(spark, data_dir),
                         _log(spark, data_dir))
    return root


def poll_cycle(spark: SparkSession, data_dir: str, now=REPORT_NOW,
               eol: str = text.LF) -> DataFrame:
    """One collection round for all enabled sources; returns its run results."""
    root = _round_store(spark, data_dir)
    return rounds.poll_cycle(spark, _events(spark, data_dir), read_catalog(spark, data_dir),
                             root, now, eol)


def poll_rounds(spark: SparkSession, data_dir: str,
                nows=("2026-05-31 23:20:00", REPORT_NOW), eol: str = text.LF) -> DataFrame:
    """Successive rounds, each from the watermarks the last one stored.

    The default rounds lie under an hour apart, so the second one continues
    where the first succeeded instead of starting over.
    """
    root = _round_store(spark, data_dir)
    return rounds.poll_rounds(spark, _events(spark, data_dir), read_catalog(spark, data_dir),
                              root, list(nows), eol)


def stream_change_sets(spark: SparkSession, data_dir: str, eol: str = text.LF,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The change table after streaming the whole trace export."""
    root = new_run_dir(spark, "stream_change_sets")
    return stream_changes.run_to_end(spark, stream_path(data_dir, "ddl_events"),
                                     read_catalog(spark, data_dir), root, eol,
                                     max_files_per_trigger)


def stream_run_results(spark: SparkSession, data_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Source state after streaming every reported run."""
    root = new_run_dir(spark, "stream_run_results")
    run_store.init_store(spark, root, _settings(spark, data_dir), _log(spark, data_dir))
    return stream_runs.run_to_end(spark, stream_path(data_dir, "run_results"), root,
                                  max_files_per_trigger)


def record_runs(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Records the reported runs in a run store; returns the outcome of each one not recorded before.

    ``root`` is a lasting store; a new one by default.
    """
    root = root or new_run_dir(spark, "record_runs")
    run_store.init_store(spark, root, _settings(spark, data_dir), _log(spark, data_dir))
    return run_store.record_runs(spark, root, _results(spark, data_dir), tag="batch")


def pending_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per enabled source: accepted events after its stored watermark."""
    return activity.pending_changes(_accepted(spark, data_dir, keep=[]), _settings(spark, data_dir))


def contested_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changed objects that two or more logins changed."""
    return activity.contested_objects(_accepted(spark, data_dir, keep=["login_name"]))


def object_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted event per changed object, in order, with the event before it."""
    return activity.object_timeline(_accepted(spark, data_dir, keep=["login_name"]))


def deployments(spark: SparkSession, data_dir: str, gap_seconds: int = 600) -> DataFrame:
    """Each login's uninterrupted runs of changes, as units for commits and release notes."""
    return publication.deployments(_accepted(spark, data_dir, keep=["login_name"]), gap_seconds)


def incomplete_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects whose script lacks parts, so that nobody restores from it unawares."""
    return publication.incomplete_scripts(read_catalog(spark, data_dir))


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of every captured table, described."""
    return publication.data_dictionary(read_catalog(spark, data_dir))


def continue_collection(spark: SparkSession, data_dir: str, first_now="2026-05-15 00:00:00",
                        now=REPORT_NOW, eol: str = text.LF, root: str | None = None) -> DataFrame:
    """Collects what was delivered by ``first_now``, then continues with all events.

    ``root`` is the store that both calls share; a new one by default.
    """
    root = root or new_run_dir(spark, "continue_collection")
    cat, events = read_catalog(spark, data_dir), read_table(spark, data_dir, "ddl_events", dedupe=False)
    exports = read_table(spark, data_dir, "trace_exports").where(
        F.col("exported_at") <= ts_lit(first_now))
    delivered = read_table(spark, data_dir, "export_events").join(exports, "export_id", "left_semi")
    continuing.collect_next(spark, events.join(delivered, "event_seq", "left_semi"), cat, root,
                            first_now, eol)
    return continuing.collect_next(spark, events, cat, root, now, eol)


def module_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which modules mention which objects, for impact analysis and to find dangling references."""
    return references.module_references(
        catalog_inventory(spark, data_dir), read_table(spark, data_dir, "object_texts"),
        resolve_table_type_names(spark, data_dir))


def watermark_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that past polls skipped, and when a later poll collected them after all."""
    return deliveries.watermark_loss(
        _accepted(spark, data_dir, keep=[]), read_table(spark, data_dir, "trace_exports"),
        read_table(spark, data_dir, "export_events"), read_table(spark, data_dir, "past_polls"))


def append_exports(spark: SparkSession, data_dir: str, cuts=(REPORT_SINCE,),
                   root: str | None = None) -> DataFrame:
    """Loads the trace exports into one lasting event table and reports what each export added.

    ``cuts`` are the times at which what was delivered so far is loaded; a last
    load takes the rest.  ``root`` is the store that the loads add to; a new one
    by default.
    """
    root = root or new_run_dir(spark, "append_exports")
    events, exports = _events(spark, data_dir), read_table(spark, data_dir, "trace_exports")
    listings = read_table(spark, data_dir, "export_events")
    for cut in [*cuts, None]:
        delivered = exports if cut is None else exports.where(F.col("exported_at") <= ts_lit(cut))
        exports_store.append_exports(spark, events, delivered, listings, root)
    return exports_store.export_ledger(spark, root)


def continue_run_log(spark: SparkSession, data_dir: str, cuts=("2026-05-17 00:00:00", "2026-05-24 00:00:00"),
                     root: str | None = None) -> DataFrame:
    """Source state after each of several calls that report runs, earlier ones again and again.

    Each call is handed all runs before one of ``cuts``, a last one all runs.
    ``root`` is the store that the calls share; a new one by default.
    """
    root, calls = root or new_run_dir(spark, "continue_run_log"), []
    run_store.init_store(spark, root, _settings(spark, data_dir), _log(spark, data_dir))
    for call_no, cut in enumerate([*cuts, None], 1):
        reported = _results(spark, data_dir)
        run_store.record_runs(spark, root, reported if cut is None else reported.where(
            F.col("run_time") < ts_lit(cut)), tag=f"call-{call_no}")
        calls.append(run_store.current_settings(spark, root)
                     .join(run_store.logged_runs(spark, root), "source_name", "left")
                     .select(F.lit(call_no).alias("call_no"), "source_name", "last_update", "last_change_time",
                             "last_success_time", "is_last_success",
                             F.coalesce("n_logged", F.lit(0)).alias("n_logged")))
    return reduce(DataFrame.unionByName, calls)
