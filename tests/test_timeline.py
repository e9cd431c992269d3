"""Object timelines: the sliced numbering equals a plain per-object ordering."""

from __future__ import annotations

import datetime as dt
import random

from ddlkeeper.operators import activity
from ddlkeeper.operators import events as ev
from tests.builders import catalog, event, events

_MS = dt.timedelta(milliseconds=1)

P, V = 8272, 8278
CREATE, DROP, ALTER = 46, 47, 164


def brute_force(rows):
    """Steps, preceding events and gaps from a sort of each object's events."""
    by_object = {}
    for r in rows:
        by_object.setdefault((r[0], r[1], r[2]), []).append(r)
    out = set()
    for key, evs in by_object.items():
        evs.sort(key=lambda r: (r[4], r[3]))
        prev = None
        for step, r in enumerate(evs, 1):
            gap = None if prev is None else (r[4] - prev[4]) // _MS
            out.add((*key, step, r[3], r[4], r[5], r[6],
                     None if prev is None else prev[5], None if prev is None else prev[6], gap))
            prev = r
    return out


def test_timeline_matches_a_plain_sort_for_any_slice_width(spark):
    rng = random.Random(7)
    cat = catalog(spark, objects=[(1, "dbo", "hot_proc", "P ", None),
                                  (2, "sales", "v_orders", "V ", None)])
    rows = []
    for seq in range(1, 301):
        obj = 1 if seq % 3 else 2
        name = "hot_proc" if obj == 1 else "v_orders"
        # Made-up trace rows: many share an instant, some lack a login, some are
        # logged before earlier-timestamped ones.
        second = rng.randrange(0, 40)
        time = f"2026-05-02 10:00:{second:02d}.{rng.choice([0, 0, 250]):03d}"
        login = rng.choice(["ana", "bo", None])
        rows.append(event(seq, obj, name, P if obj == 1 else V,
                          rng.choice([CREATE, ALTER, ALTER, DROP]), time, login=login))
    rows.append(event(301, 3, None, P, ALTER, "2026-05-02 10:00:05"))
    rows.append(event(302, 3, None, P, ALTER, "2026-05-02 10:00:05"))
    rows.append(rows[10])
    acc = ev.accepted_events(events(spark, rows), cat.databases, cat.objects,
                             keep=["login_name"])
    want = brute_force([
        (r.source_name, None if r.obj_name is None else r.obj_name.rstrip().lower(),
         r.object_type, r.event_seq, r.change_time, r.operation, r.login_name)
        for r in acc.collect()])
    assert len(want) == 302
    for width in (1, 7, 3600):
        got = {tuple(r) for r in activity.object_timeline(acc, slice_seconds=width).collect()}
        assert got == want, width
