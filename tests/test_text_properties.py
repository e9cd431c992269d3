"""Escaping and type printing agree with small pure-Python models on random input."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ddlkeeper.functions import text

ALPHABET = st.sampled_from(list("ab &<>\r\n\t'\"变更时间：") + ["\\"])
TYPE_IDS = st.sampled_from([175, 62, 239, 59, 122, 165, 173, 231, 167, 106, 108, 56, 61])


def py_escape(s: str) -> str:
    return (s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")
            .replace("\r", "&#x0D;"))


def py_type_text(type_id, name, length, prec, scale):
    sized = f"[{name}] ({prec})"
    if type_id in (175, 62, 239, 59, 122, 165, 173):
        return sized
    if type_id == 231:
        return "[ntext]" if length == -1 else sized
    if type_id == 167:
        return "[text]" if length == -1 else sized
    if type_id in (106, 108):
        return f"[{name}] ({prec},{scale})"
    return f"[{name}]"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(ALPHABET, max_size=30), min_size=1, max_size=60))
def test_xml_escape_matches_model(spark, strings):
    df = spark.createDataFrame([(s,) for s in strings], "s string")
    got = [r.e for r in df.select(text.xml_escape(F.col("s")).alias("e")).collect()]
    assert got == [py_escape(s) for s in strings]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(TYPE_IDS, st.sampled_from([-1, 10, 400]),
                          st.integers(-1, 38), st.integers(0, 10)), min_size=1, max_size=60))
def test_type_text_matches_model(spark, rows):
    schema = T.StructType([T.StructField(n, T.IntegerType()) for n in
                           ("type_id", "length", "prec", "scale")])
    df = spark.createDataFrame(rows, schema).withColumn("name", F.lit("t"))
    got = [r.t for r in df.select(text.type_text(F.col("type_id"), F.col("name"), F.col("length"),
                                                 F.col("prec"), F.col("scale")).alias("t"))
           .collect()]
    assert got == [py_type_text(tid, "t", ln, p, sc) for tid, ln, p, sc in rows]
