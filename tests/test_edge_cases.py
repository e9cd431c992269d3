"""Hand-built cases for the decisions the change collector pins down."""

from __future__ import annotations

from ddlkeeper import schemas
from ddlkeeper.operators import runs, scripts
from ddlkeeper.plans import changes as ch
from tests.builders import catalog, column, event, events, frame, ts

P, U, TT, V = 8272, 8277, 22868, 8278
CREATE, DROP, ALTER = 46, 47, 164
SINCE = "2026-05-01 00:00:00"
NOW = "2026-06-01 00:00:00"


def changes(spark, evs, cat, since=SINCE, init=False, eol="\n"):
    return {(r.name_key, r.object_type): r
            for r in ch.collect_changes(events(spark, evs), cat, since, init, eol).collect()}


def test_capture_off_gives_nothing_even_on_first_run(spark):
    cat = catalog(spark, capture=0, objects=[(1, "dbo", "p1", "P ", None)])
    evs = [event(1, 1, "p1", P, CREATE, "2026-05-02 00:00:00")]
    assert changes(spark, evs, cat, None, True) == {}
    wm = ch.next_watermark(ch.changed_rows(events(spark, evs), cat, None, True),
                           cat.databases, NOW).first()
    assert wm.capture_enabled == 0 and wm.next_watermark is None


def test_commit_records_are_not_read_and_copies_count_once(spark):
    cat = catalog(spark, objects=[(1, "dbo", "p1", "P ", None)])
    e = event(1, 1, "p1", P, CREATE, "2026-05-02 00:00:00")
    evs = [e, e, event(2, 1, "p1", P, CREATE, "2026-05-02 00:00:00", subclass=1)]
    row = changes(spark, evs, cat)[("p1", "P")]
    assert row.operation_text.count("\n") == 1


def test_watermark_is_strict_and_init_keeps_everything(spark):
    cat = catalog(spark, objects=[(1, "dbo", "p1", "P ", None)])
    evs = [event(1, 1, "p1", P, ALTER, SINCE)]
    assert changes(spark, evs, cat) == {}
    assert ("p1", "P") in changes(spark, evs, cat, None, True)


def test_schema_is_looked_up_by_id_and_dropped_ids_keep_bare_names(spark):
    cat = catalog(spark, objects=[(7, "sales", "live", "P ", None)])
    evs = [event(1, 9, "t", P, DROP, "2026-05-02 00:00:00"),
           event(2, 7, "live", P, ALTER, "2026-05-02 00:00:00")]
    got = changes(spark, evs, cat)
    assert got[("t", "P")].obj_name == "t"
    assert got[("sales.live", "P")].obj_name == "sales.live"


def test_null_login_drops_the_line_but_not_the_event(spark):
    cat = catalog(spark, objects=[(1, "dbo", "p1", "P ", None), (2, "dbo", "p2", "P ", None)])
    evs = [event(1, 1, "p1", P, CREATE, "2026-05-02 00:00:00"),
           event(2, 1, "p1", P, DROP, "2026-05-03 00:00:00", login=None),
           event(3, 2, "p2", P, ALTER, "2026-05-03 00:00:00", login=None)]
    got = changes(spark, evs, cat)
    p1 = got[("p1", "P")]
    assert p1.operation_text.count("\n") == 1 and "CREATE" in p1.operation_text
    assert p1.last_operation == "DROP" and p1.last_change_time == ts("2026-05-03 00:00:00")
    assert got[("p2", "P")].operation_text is None


def test_audit_lines_are_escaped_ordered_and_each_followed_by_lf(spark):
    cat = catalog(spark, objects=[(1, "dbo", "p1", "P ", None)])
    # Made-up server and login names for the test.
    evs = [event(5, 1, "p1", P, ALTER, "2026-05-04 10:00:00.900", server="R&D<1>"),
           event(3, 1, "p1", P, CREATE, "2026-05-02 00:00:00", login="a\rb")]
    text = changes(spark, evs, cat)[("p1", "P")].operation_text
    lines = text.split("\n")
    assert lines[-1] == "" and len(lines) == 3
    assert lines[0] == "变更时间:2026-05-02 00:00:00 操作账号：a&#x0D;b 变更操作：CREATE 服务器名称：srv"
    assert lines[1] == "变更时间:2026-05-04 10:00:00 操作账号：dev 变更操作：ALTER 服务器名称：R&amp;D&lt;1&gt;"


def test_recreated_module_reports_highest_id_and_may_lose_its_body(spark):
    cat = catalog(spark, objects=[(4, "dbo", "p", "P ", None)], texts=[(4, "CREATE PROC p")])
    evs = [event(1, 9, "p", P, DROP, "2026-05-02 00:00:00"),
           event(2, 4, "p", P, CREATE, "2026-05-02 00:00:01")]
    row = changes(spark, evs, cat)[("p", "P")]
    assert row.object_id == 9 and row.last_operation == "CREATE"
    assert row.source_code == "USE Inventory\nGO\n"


def test_ties_at_the_latest_instant_go_to_the_later_logged_event(spark):
    cat = catalog(spark, objects=[(1, "dbo", "p", "P ", None)])
    evs = [event(1, 1, "p", P, DROP, "2026-05-02 00:00:00"),
           event(2, 1, "p", P, CREATE, "2026-05-02 00:00:00")]
    assert changes(spark, evs, cat)[("p", "P")].last_operation == "CREATE"


def test_table_types_and_null_definitions_get_the_header_alone(spark):
    cat = catalog(spark, objects=[(1, "dbo", "TT_t_01", "TT", None), (2, "dbo", "v", "V ", None)],
                  table_types=[(1, "t")], texts=[(2, None)])
    evs = [event(1, 1, "t", TT, CREATE, "2026-05-02 00:00:00"),
           event(2, 2, "v", V, ALTER, "2026-05-02 00:00:00")]
    got = changes(spark, evs, cat)
    assert got[("t", "TT")].source_code == "USE Inventory\nGO\n"
    assert got[("v", "V")].source_code == "USE Inventory\nGO\n"


def test_tables_resolve_by_name_or_are_marked_dropped(spark):
    cat = catalog(spark, objects=[(4, "dbo", "t", "U ", None)],
                  columns=[column(4, 1, "a", 56), column(9, 1, "old", 56)])
    evs = [event(1, 9, "t", U, DROP, "2026-05-02 00:00:00"),
           event(2, 4, "t", U, CREATE, "2026-05-02 00:00:01"),
           event(3, 8, "gone", U, DROP, "2026-05-02 00:00:00")]
    got = changes(spark, evs, cat)
    t = got[("t", "U")]
    assert t.object_id == 9
    assert "[a] [int]" in t.source_code and "[old]" not in t.source_code
    assert got[("gone", "U")].source_code == "TABLE IS DROPPED"


def test_names_match_ignoring_case_and_the_event_row_wins(spark):
    cat = catalog(spark, objects=[(1, "dbo", "foo", "P ", None), (2, "dbo", "tr", "TR", 1)])
    evs = [event(1, 1, "Foo", P, ALTER, "2026-05-02 00:00:00")]
    got = changes(spark, evs, cat, None, True)
    assert list(got) == [("foo", "P")]
    assert got[("foo", "P")].obj_name == "Foo" and got[("foo", "P")].last_operation == "ALTER"


def test_type_printing_of_max_and_decimal_columns(spark):
    cat = catalog(spark, columns=[column(1, 1, "a", 167, -1), column(1, 2, "b", 165, -1),
                                  column(1, 3, "c", 106, 18, scale=2),
                                  column(1, 4, "列 名", 56, identity=True)])
    lines = [r.column_line for r in scripts.render_columns(
        scripts.column_types(cat.columns, cat.types)).orderBy("column_id").collect()]
    assert lines == ["       [a] [text] not null ",
                     "       [b] [varbinary] (-1) not null ",
                     "       [c] [decimal] (18,2) not null ",
                     "       [列 名] [int] not null  identity"]


def test_plain_index_keys_follow_key_order(spark):
    cat = catalog(spark, objects=[(1, "sales", "t", "U ", None)],
                  columns=[column(1, 1, "a", 56), column(1, 2, "b", 56)],
                  indexes=[(1, 2, "ix")], index_keys=[(1, 2, 1, 2), (1, 2, 2, 1)])
    row = scripts.index_ddl(cat).first()
    assert row.index_ddl == "CREATE NONCLUSTERED INDEX ix ON t\n(\n    b\n    ,a\n)\nGO\n\n"


def test_spaces_are_removed_after_keying(spark):
    cat = catalog(spark, objects=[(1, "dbo", "a b", "P ", None), (2, "dbo", "ab", "P ", None)])
    evs = [event(1, 1, "a b", P, ALTER, "2026-05-02 00:00:00"),
           event(2, 2, "ab", P, ALTER, "2026-05-02 00:00:00")]
    got = changes(spark, evs, cat)
    assert sorted(k for k, _ in got) == ["a b", "ab"]
    assert {r.obj_name for r in got.values()} == {"ab"}


def test_long_quoted_table_names_are_scripted(spark):
    name = "t'" + "x" * 118
    cat = catalog(spark, objects=[(1, "dbo", name, "U ", None)], columns=[column(1, 1, "a", 56)])
    evs = [event(1, 1, name, U, CREATE, "2026-05-02 00:00:00")]
    code = changes(spark, evs, cat)[(name, "U")].source_code
    assert code.startswith(f"USE Inventory\nGO\n\nCREATE TABLE {name}\n(\n       [a] [int]")


def test_watermark_of_an_empty_poll_and_of_a_baseline_only_run(spark):
    cat = catalog(spark, objects=[(1, "dbo", "p", "P ", None)])
    evs = events(spark, [])
    empty = ch.next_watermark(ch.changed_rows(evs, cat, "2026-05-31 23:59:50"), cat.databases,
                              NOW).first()
    assert empty.next_watermark == ts("2026-05-31 23:59:00")
    base = ch.next_watermark(ch.changed_rows(evs, cat, None, True), cat.databases, NOW).first()
    assert base.next_watermark == ts("1900-01-01 00:00:00")


def _settings(spark, rows):
    full = []
    for name, sid, last_success in rows:
        full.append((name, sid, "database", "dsn", "work", "vcs", "vcs.exe", None, 60, True,
                     None, None, last_success, None))
    return frame(spark, schemas.SOURCE_SETTINGS, full)


def test_first_run_flag_counts_second_boundaries(spark):
    s = _settings(spark, [("a", 1, ts("2026-05-31 23:00:00.900")),
                          ("b", 2, ts("2026-05-31 23:00:01")),
                          ("c", 3, ts("2026-06-02 00:00:00")), ("d", 4, None)])
    got = {r.source_name: r.is_first_run for r in
           runs.flag_first_run(s, "2026-06-01 00:00:00.100").collect()}
    assert got == {"a": 1, "b": 0, "c": 0, "d": 1}


def _results(spark, rows):
    return frame(spark, schemas.RUN_RESULTS, [
        (seq, name, ok, 1, 2, 0 if ok else 1, desc, ts(lct) if lct else None, ts(rt))
        for seq, name, ok, desc, lct, rt in rows])


def test_run_results_update_state_in_call_order(spark):
    s = _settings(spark, [("a", 1, None), ("b", 2, None)])
    r = _results(spark, [
        (2, "a", False, "boom", "2026-05-20 00:00:00", "2026-05-21 00:00:00"),
        (1, "a", True, "", "2026-05-10 00:00:00", "2026-05-11 00:00:00"),
        (3, "b", True, "", "2026-05-10 00:00:00", "2026-05-11 00:00:00"),
        (4, "b", True, None, None, "2026-05-12 00:00:00"),
        (5, "zzz", True, "", "2026-05-10 00:00:00", "2026-05-11 00:00:00")])
    got = {x.source_name: x for x in runs.apply_run_results(s, r).collect()}
    assert set(got) == {"a", "b"}
    a, b = got["a"], got["b"]
    assert a.last_change_time == ts("2026-05-10 00:00:00") and a.is_last_success is False
    assert a.last_update == ts("2026-05-21 00:00:00")
    assert a.last_success_time == ts("2026-05-11 00:00:00")
    assert b.last_change_time is None and b.last_success_time == ts("2026-05-12 00:00:00")
    rows, rejected = runs.append_run_log(r, s, frame(spark, schemas.RUN_LOG, []))
    assert sorted(x.run_seq for x in rows.collect()) == [1, 2, 3]
    assert {x.run_seq: x.reason for x in rejected.collect()} == {4: "null_value",
                                                                 5: "unknown_source"}


def test_log_ids_continue_after_the_log_in_call_order(spark):
    s = _settings(spark, [("a", 1, None), ("b", 2, None)])
    r = _results(spark, [(seq, "a" if seq % 2 else "b", True, "", "2026-05-10 00:00:00",
                          "2026-05-11 00:00:00") for seq in (10, 3, 7, 1 << 22, 5)])
    log = frame(spark, schemas.RUN_LOG, [(41, 1, True, 0, 0, 0, "", ts("2026-05-01 00:00:00"),
                                         ts("2026-05-01 00:00:00"))])
    got = sorted((x.run_seq, x.id) for x in runs.assign_log_ids(r, log).collect())
    assert got == [(3, 42), (5, 43), (7, 44), (10, 45), (1 << 22, 46)]


def test_history_fans_out_over_shared_ids(spark):
    s = _settings(spark, [("a", 1, None), ("b", 1, None), ("c", None, None)])
    log = frame(spark, schemas.RUN_LOG, [
        (1, 1, True, 0, 0, 0, "", ts("2026-05-01 00:00:00"), ts("2026-05-01 00:00:00")),
        (2, 9, True, 0, 0, 0, "", ts("2026-05-01 00:00:00"), ts("2026-05-01 00:00:00"))])
    got = sorted((x.id, x.source_name) for x in runs.run_history(log, s).collect())
    assert got == [(1, "a"), (1, "b"), (2, None)]


def test_change_set_and_watermarks_together(spark):
    cat = catalog(spark, objects=[(1, "dbo", "p1", "P ", None)])
    evs = [event(1, 1, "p1", P, CREATE, "2026-05-02 00:00:00")]
    changes, marks = ch.collect_changes_and_watermarks(events(spark, evs), cat, SINCE, now=NOW)
    assert changes.count() == 1
    assert marks.first().next_watermark == ts("2026-05-02 00:00:00")
