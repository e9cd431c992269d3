"""A collection round equals collecting each source on its own (brute force)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ddlkeeper.operators import runs
from ddlkeeper.plans import changes as ch
from ddlkeeper.plans import rounds, run_store
from ddlkeeper.sources.tables import Catalog, read_catalog, read_table
from tests.conftest import data_root

NOW = "2026-06-01 00:00:00"


def _one_source(cat: Catalog, name: str) -> Catalog:
    return Catalog(*[getattr(cat, f).where(F.col("source_name") == name)
                     for f in Catalog.__dataclass_fields__])


def _expected(spark, events, cat, settings, now):
    out = {}
    dbs = {r.source_name: r.capture_enabled for r in cat.databases.collect()}
    for w in runs.get_settings(settings, now).collect():
        if dbs.get(w.source_name) != 1:
            out[w.source_name] = (False, 0, 1, w.last_change_time)
            continue
        one = _one_source(cat, w.source_name)
        rows = ch.collect_changes(events.where(F.col("source_name") == w.source_name), one,
                                  w.last_change_time, w.is_first_run == 1).collect()
        latest = max((r.last_change_time for r in rows),
                     default=dt.datetime.fromisoformat(now) - dt.timedelta(minutes=1))
        out[w.source_name] = (True, len(rows), 0, latest)
    return out


def test_round_matches_sources_collected_one_by_one(spark, scratch):
    data = f"{data_root()}/sf0.01"
    events = read_table(spark, data, "ddl_events", dedupe=False)
    cat = read_catalog(spark, data)
    settings = read_table(spark, data, "source_settings")
    run_store.init_store(spark, rounds.runs_dir(scratch), settings,
                         read_table(spark, data, "run_log"))
    want = _expected(spark, events, cat, settings, NOW)
    got = {r.source_name: (r.is_success, r.update_count, r.error_count, r.last_change_time)
           for r in rounds.poll_cycle(spark, events, cat, scratch, NOW).collect()}
    assert got == want
    # Successful sources advance to their new watermark; failed ones keep theirs.
    after = {r.source_name: r for r in
             run_store.current_settings(spark, rounds.runs_dir(scratch)).collect()}
    before = {r.source_name: r for r in settings.collect()}
    for name, (ok, _, _, mark) in want.items():
        if ok:
            assert after[name].last_change_time == mark and after[name].is_last_success
        else:
            assert after[name].last_change_time == before[name].last_change_time
            assert after[name].is_last_success is False


def test_second_round_starts_from_the_stored_watermarks(spark, scratch):
    data = f"{data_root()}/sf0.01"
    events = read_table(spark, data, "ddl_events", dedupe=False)
    cat = read_catalog(spark, data)
    settings = read_table(spark, data, "source_settings")
    run_store.init_store(spark, rounds.runs_dir(scratch), settings,
                         read_table(spark, data, "run_log"))
    first_now = "2026-05-31 23:20:00"  # under an hour before: no new first run
    early = events.where(F.col("start_time") <= F.lit(first_now).cast("timestamp_ntz"))
    rounds.poll_cycle(spark, early, cat, scratch, first_now).collect()
    stored = run_store.current_settings(spark, rounds.runs_dir(scratch))
    work = runs.get_settings(stored, NOW)
    going_on = {r.source_name for r in work.where("is_first_run = 0").collect()}
    want = _expected(spark, events, cat, stored, NOW)
    got = {r.source_name: (r.is_success, r.update_count, r.error_count, r.last_change_time)
           for r in rounds.poll_cycle(spark, events, cat, scratch, NOW).collect()}
    assert got == want
    # Without the stored watermarks these sources would report their whole history again.
    whole = _expected(spark, events, cat, settings, NOW)
    assert any(got[s][0] and got[s][1] < whole[s][1] for s in going_on)


def test_reported_runs_and_rounds_share_a_store_in_either_order(spark, scratch):
    data = f"{data_root()}/sf0.001"
    events = read_table(spark, data, "ddl_events", dedupe=False)
    cat = read_catalog(spark, data)
    logs = []
    for i, rounds_first in enumerate((True, False)):
        root = f"{scratch}/{i}"
        run_store.init_store(spark, rounds.runs_dir(root), read_table(spark, data, "source_settings"),
                             read_table(spark, data, "run_log"))
        steps = [lambda: rounds.poll_cycle(spark, events, cat, root, NOW).count(),
                 lambda: run_store.record_runs(spark, rounds.runs_dir(root),
                                               read_table(spark, data, "run_results")).count()]
        for step in steps if rounds_first else steps[::-1]:
            assert step() > 0
        log = run_store.current_log(spark, rounds.runs_dir(root))
        logs.append(log.count())  # the rounds' watermarks depend on the order, their number does not
        at = F.lit(NOW).cast("timestamp_ntz")
        assert run_store.current_settings(spark, rounds.runs_dir(root)).where(
            F.col("last_update") == at).count() > 0
    assert logs[0] == logs[1]
