"""Shared and missing keys, clashing column names, and the pipeline on rows made up for the tests."""

from __future__ import annotations

import hashlib

import corpus_pipeline
from ddlkeeper.llm import decontaminate, repeats, simhash

PASSAGE = "".join(f"passage {i} " for i in range(30))


def test_rows_that_share_a_key_are_documents_of_their_own(spark):
    rows = [(1, None, "a"), (1, PASSAGE + "x", "b"), (1, "short", "c"), (None, PASSAGE + "y", "d"), (None, None, "e"),
            (2, PASSAGE + "z", "f"), (2, PASSAGE + "z", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, removal string")
    got = [r.asDict() for r in repeats.remove_repeats(docs, into="facts").collect()]
    assert sorted((r["removal"], r["text"], r["facts"]["n_removed"]) for r in got if r["text"] is not None) == [
        ("b", "x", len(PASSAGE)), ("c", "short", 0), ("d", PASSAGE + "y", 0),
        ("f", "", len(PASSAGE) + 1), ("f", "z", len(PASSAGE))]
    assert all(r["facts"]["kept_sha256"] == hashlib.sha256((r["text"] or "").encode()).hexdigest() for r in got)
    assert repeats.remove_repeats(docs).columns == ["doc_id", "text", "removal"]


def test_items_without_an_id_hit_words_but_are_not_named(spark):
    phrase = "one two three four five six seven eight nine ten"
    items = spark.createDataFrame([(None, phrase), ("i", phrase), (None, "red green")], "item_id string, text string")
    docs = spark.createDataFrame([(1, f"so {phrase} end", "own"), (2, "a red green b", "own"), (3, None, "own")],
                                 "doc_id long, text string, contamination string")
    for at_once in (1, 100):
        found = decontaminate.find_items(docs, items, at_once=at_once, into="marks").collect()
        assert {r.doc_id: (r.marks.n_hit, r.marks["items"]) for r in found} == {1: (10, ["i"]), 2: (2, []), 3: (0, [])}
    left = {r.doc_id: (" ".join((r.text or "").split()), r.contamination)
            for r in decontaminate.remove_items(docs, items).collect()}
    assert left == {1: ("so end", "own"), 2: ("a b", "own"), 3: ("", "own")}


def test_keeping_first_documents_leaves_a_clashing_column_alone(spark):
    docs = spark.createDataFrame([(1, "one two three", "own"), (2, "one two  three", "own")],
                                 "doc_id long, text string, near_row string")
    assert [tuple(r) for r in simhash.keep_first(docs).collect()] == [(1, "one two three", "own")]


def test_pipeline_keeps_clean_documents_and_drops_copies_and_passages(spark, tmp_path):
    words = "the of and to in is it that was for".split()
    prose = lambda seed: " ".join(f"{words[(i * seed) % 10]} w{seed}x{i}" for i in range(60)) + "."
    item = "what is the answer to the question that was put here in this made up benchmark item"
    rows = [(1, prose(3), "en"), (2, prose(3), "en"), (3, prose(7) + " " + item, "en"), (4, "too short", "en"),
            (5, None, "en"), (6, prose(9), None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang"]
        kept.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    assert kept == [[1, 2, 3, 6], [1, 3, 6], [1, 3, 6], [1, 3, 6]]
    assert not any("made up benchmark" in r.text for r in docs.collect())
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {1, 3, 6}
