"""Turns messages that quote each other into reply-ordered conversations without the quotes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ddlkeeper.session import materialize

#: The marks before a quoted line, one for each level: ``>``, ``> >`` or ``>>``.
MARKS = "^((?:> ?)+)"


def _marks(line: Column) -> Column:
    return F.regexp_extract(line, MARKS, 1)


def _body(line: Column) -> Column:
    """A line without quote marks, in lower case and with single spaces."""
    return F.btrim(F.regexp_replace(F.lower(F.substring(
        line, F.length(_marks(line)) + 1, F.length(line))), "\\s+", " "))


def _passage(body: Column) -> Column:
    return F.xxhash64(body, F.length(body))


def quoted_lines(messages: DataFrame, thread: str, order: str) -> DataFrame:
    """One row per line with a word: ``level`` of quotation (0: the message's own) and ``passage``.

    ``passage`` hashes the line without quote marks, in lower case and with single spaces.
    """
    lines = messages.select(thread, order, F.explode(F.split("text", "\n")).alias("line"))
    return lines.select(thread, order, F.length(F.translate(_marks(F.col("line")), " ", "")).alias("level"),
                        _body(F.col("line")).alias("body")).filter("body <> ''").select(
        thread, order, "level", _passage(F.col("body")).alias("passage"))


def reply_links(messages: DataFrame, thread: str, order: str) -> DataFrame:
    """``reply_to`` and the passages ``quoted`` of every message that quotes an earlier one of its thread.

    Each quoted passage belongs to the first message that has it as its own text,
    so a phrase that many messages share links to one of them only.  A message
    replies to the one that its outermost linked quotes come from most.
    """
    lines = materialize(quoted_lines(messages, thread, order), "quoted_lines")
    origins = lines.filter("level = 0").groupBy(thread, "passage").agg(F.min(order).alias("origin"))
    votes = lines.filter("level > 0").join(origins, [thread, "passage"]).filter(
        F.col("origin") < F.col(order)).groupBy(thread, order, "level", "origin").agg(
        F.count("*").alias("n"), F.collect_set("passage").alias("passages"))
    return votes.groupBy(thread, order).agg(
        F.min(F.struct("level", -F.col("n"), -F.col("origin"), "origin"))["origin"].alias("reply_to"),
        F.array_distinct(F.flatten(F.collect_list("passages"))).alias("quoted"))


def _roots(links: DataFrame, thread: str, order: str) -> DataFrame:
    """First message and number of steps to it along ``reply_to``, found by doubling the steps."""
    up = materialize(links.select(thread, order, F.col("reply_to").alias("root"),
                                  F.lit(1).alias("depth")), "reply_roots")
    while True:
        on = up.select(F.col(thread), F.col(order).alias("root"), F.col("root").alias("above"),
                       F.col("depth").alias("more"))
        joined = materialize(up.join(on, [thread, "root"], "left"), "reply_roots")
        up = joined.select(thread, order, F.coalesce("above", "root").alias("root"),
                           (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))
        if joined.filter("above is not null").isEmpty():
            return up


def own_text(text: Column, quoted: Column) -> Column:
    """A message's text without the lines that quote the passages ``quoted``.

    Other lines with quote marks stay, as their content stands nowhere else; blank
    ones go with the quotes around them.  With null for ``quoted``, all lines stay.
    """
    def stays(line: Column) -> Column:
        body = _body(line)
        return ~line.startswith(">") | ~((body == "") | F.array_contains(quoted, _passage(body)))

    own = F.when(quoted.isNull(), text).otherwise(
        F.array_join(F.filter(F.split(text, "\n"), stays), "\n"))
    return F.btrim(own, F.lit(" \n\r"))


def conversations(messages: DataFrame, thread: str = "conv_id", order: str = "turn",
                  role: str = "role") -> DataFrame:
    """Every message without its quotes of earlier ones, and its place among the replies.

    Columns: ``thread``, ``root`` (the message that the exchange began with),
    ``depth``, ``order``, ``reply_to``, ``role`` and ``text``.  Sorted by ``thread``,
    ``root`` and ``order``, each reply stands after what it answers.  Messages that
    quote nothing known, also those with a null text or key, are roots; null texts
    stay null.  Rows that repeat a message are all returned.
    """
    named = messages.select(thread, order, role, F.col("text").alias("text"))
    links = materialize(reply_links(named, thread, order), "reply_links")
    placed = links.join(_roots(links, thread, order), [thread, order])
    return named.join(placed, [thread, order], "left").select(
        thread, F.coalesce("root", order).alias("root"),
        F.coalesce("depth", F.lit(0)).cast("int").alias("depth"), order, "reply_to", role,
        own_text(F.col("text"), F.col("quoted")).alias("text"))
