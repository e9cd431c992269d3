"""Late trace files: what polls miss, and what each delivery adds to the stored events."""

from __future__ import annotations

import datetime as dt
import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from ddlkeeper import schemas
from ddlkeeper.operators import deliveries
from ddlkeeper.session import new_run_dir
from ddlkeeper.sources import deliveries as exports_store
from ddlkeeper.sources import store
from tests import builders as b


def _time(minute: int):
    return b.ts("2026-04-01 00:00:00") + dt.timedelta(minutes=minute)


def test_losses_equal_a_search_through_all_polls(spark):
    rng = random.Random(4)
    events, exports, listings, polls = [], [], [], []
    for source in ("busy", "quiet", "never polled"):
        for _ in range(400 if source == "busy" else 40):
            seq, minute = len(events), rng.randint(0, 3000)
            events.append((source, seq, _time(minute)))
            for _ in range(rng.choice([0, 1, 1, 1, 2])):
                exports.append((len(exports), _time(minute + rng.choice([0, 5, 9, 700]))))
                listings.append((seq, len(exports) - 1))
    for source in ("busy", "quiet"):
        now = 100
        for _ in range(50):
            now += rng.choice([0, 40, 45, 300])  # two polls may share one instant
            since, full = _time(now - rng.choice([30, 60])), False
            if source == "busy":  # its watermark moves back at times, also to the beginning
                since = rng.choice([since] * 9 + [_time(now - 2000), b.ts("1900-01-01")])
                full = rng.random() < .05
            polls.append((len(polls), source, _time(now), since, full))
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    got = deliveries.watermark_loss(
        frame(events, "source_name string, event_seq long, change_time timestamp_ntz"),
        frame(exports, schemas.TRACE_EXPORTS), frame(listings, schemas.EXPORT_EVENTS),
        frame(polls, schemas.PAST_POLLS))
    want, at = [], dict(exports)
    for source, seq, time in events:
        delivered = min((at[x] for s, x in listings if s == seq), default=None)
        after = sorted((p for p in polls if p[1] == source and delivered and p[2] >= delivered),
                       key=lambda p: (p[2], p[0]))
        takes = [p for p in after if p[4] or p[3] < time]
        if after and after[0] not in takes:
            want.append((source, seq, time, delivered, after[0][0], after[0][3], takes[0][2] if takes else None))
    assert any(r[-1] for r in want) and any(r[-1] is None for r in want)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[1]) == want


@pytest.fixture()
def delivered(spark):
    """Ten events in four exports; export 3 is the oldest, and event 99 is listed but not exported."""
    events = b.events(spark, [b.event(i, i, "t", 8277, 46, f"2026-04-0{1 + i % 3} 10:00:00",
                                      source=f"s{i % 2}") for i in range(10)])
    exports = spark.createDataFrame([(3, _time(0)), (1, _time(10)), (2, _time(20)), (4, _time(20))],
                                    schemas.TRACE_EXPORTS)
    held = {1: [0, 1, 2, 3], 2: [3, 4, 5, 99], 3: [2, 6], 4: [0, 5, 7, 8, 9]}
    listings = spark.createDataFrame([(e, x) for x, es in held.items() for e in es] + [(0, 1), (1, 77)],
                                     schemas.EXPORT_EVENTS)
    return events.union(events), exports, listings


LEDGER = [(3, 2, 2, 0, 2), (1, 4, 3, 1, 5), (2, 3, 2, 1, 7), (4, 5, 3, 2, 10)]


def test_a_load_opens_only_loads_whose_events_it_can_overlap(spark, delivered):
    events, exports, _ = delivered
    listings = spark.createDataFrame([(i, 1 + i // 3) for i in range(9)], schemas.EXPORT_EVENTS)
    root = new_run_dir(spark, "test_exports")
    for i in (1, 2, 3):
        exports_store.append_exports(spark, events, exports.where(F.col("export_id") == i), listings, root)
    commits = store.list_commits(spark, root)
    assert all(a.meta["high"] < c.meta["low"] for a, c in pairwise(commits))
    near = exports_store._credits(spark, root, commits, 3, 4)
    assert len(near.inputFiles()) == len(
        store.read_frame(spark, root, "credits", exports_store.CREDITS, commits[1:2]).inputFiles())
    assert {r.event_seq for r in near.collect()} == {3, 4}
