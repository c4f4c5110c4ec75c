"""Conversations in reply order, rebuilt from the passages that messages quote.

Quoted lines start with one ``>`` for each level. Lines of equal level in a row form a passage; its
text, with case and white space evened out, is hashed, and so is each of its paragraphs and lines, as
many replies quote only part of a message. Each quoted piece is linked to the latest earlier message
of its conversation that wrote it, and a message replies to the one that it quotes at the lowest
level, and most of there. What remains of a message is its text without quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skerry.operators.positions import position_within_groups, prefix_aggregates
from skerry.session import cut_lineage

_MARKS = r"^(?:\s?>)+"


def passages(text: Column) -> Column:
    """An array of (level, text), in order; level 0 is the author's own text."""
    def level(line: Column) -> Column:
        return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), r"[^>]", ""))

    lines = F.transform(F.split(F.coalesce(text, F.lit("")), "\r?\n"), lambda x: F.struct(
        level(x).alias("level"), F.regexp_replace(x, _MARKS + " ?", "").alias("text")))

    def grouped(line: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(line) - 1), lambda i: (i == 0) | (
            F.get(line, i)["level"] != F.get(line, i - 1)["level"]))

        def joined(start: Column) -> Column:
            return F.transform(start, lambda at, k: F.struct(
                F.get(line, at)["level"].alias("level"),
                F.array_join(F.transform(
                    F.slice(line, at + 1, F.coalesce(F.get(start, k + 1), F.size(line)) - at),
                    lambda x: x["text"]), "\n").alias("text")))

        return F.get(F.transform(F.array(starts), joined), F.lit(0))

    return F.get(F.transform(F.array(lines), grouped), F.lit(0))


def _pieces(text: Column) -> Column:
    """A passage as a whole (size 0), its paragraphs (1) and its lines (2), where they differ."""
    def cut(size: int, pattern: str) -> Column:
        parts = F.transform(F.split(text, pattern), lambda x: F.struct(F.lit(size).alias("size"), x.alias("text")))
        return F.when(text.rlike(pattern), parts).otherwise(F.array().cast(
            "array<struct<size:int,text:string>>"))

    return F.concat(F.array(F.struct(F.lit(0).alias("size"), text.alias("text"))),
                    cut(1, r"\n\s*\n"), cut(2, r"\n"))


def order_replies(messages: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                  role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row a message: its thread, its place there and its text without quotes.

    Columns: conversation, turn, role, ``text``, ``parent`` (the turn replied to, null if none),
    ``thread`` (the turn that the chain of replies starts from), ``depth`` (replies since then)
    and ``position`` (from 0 within the thread, by depth, then turn).

    Repeated rows count once. Messages that share a turn share a parent; a null turn, a null text or
    a quote that nobody wrote leaves a message a thread of its own. Blank passages are never linked,
    nor are quotes of less than a line.
    Conversations of any size are spread over tasks by conversation and passage or turn.
    """
    rows = messages.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
                           F.col(role_col).alias("role"), F.col(text_col).alias("raw")).distinct()
    parsed = cut_lineage(rows.select("conv", "turn", "role", F.xxhash64("raw").alias("digest"),
                                     passages(F.col("raw")).alias("parts")))
    part = parsed.where("turn IS NOT NULL").select("conv", "turn", F.posexplode("parts").alias("at", "part"))
    piece = part.select("conv", "turn", "at", F.col("part.level").alias("level"),
                        F.explode(_pieces(F.col("part.text"))).alias("piece"))
    plain = F.trim(F.regexp_replace(F.lower("piece.text"), r"\s+", " "))
    quoted = F.col("level") > 0
    piece = piece.select("conv", "turn", "level", F.when(quoted, F.col("at")).alias("at"),
                         F.when(quoted, F.col("piece.size")).alias("size"), plain.alias("plain")).where(
        "plain != ''").select("conv", "turn", "level", "at", "size", F.xxhash64("plain").alias("passage"),
                              F.length("plain").alias("chars")).distinct()
    # At equal turns own pieces come last, so a quote only sees earlier turns.
    own = F.when(F.col("level") == 0, F.col("turn"))
    linked = prefix_aggregates(piece, ["conv", "passage"], ["turn", F.desc("level")],
                               [("origin", "max", own, False)])
    quotes = linked.where("level > 0 AND origin IS NOT NULL AND origin < turn")
    # The pieces of one size don't overlap, so a passage counts with the size that matches most.
    matched = quotes.groupBy("conv", "turn", "level", "origin", "at").agg(F.greatest(*[
        F.coalesce(F.sum(F.when(F.col("size") == size, F.col("chars"))), F.lit(0)) for size in range(3)
    ]).alias("chars")).groupBy("conv", "turn", "level", "origin").agg(F.sum("chars").alias("chars"))
    parents = matched.groupBy("conv", "turn").agg(
        F.max_by("origin", F.struct(-F.col("level"), F.col("chars"), F.col("origin"))).alias("parent"))

    chains = _chains(parsed.where("turn IS NOT NULL").select("conv", "turn").distinct(), parents)
    found = parsed.join(chains.withColumnRenamed("conv", "c").withColumnRenamed("turn", "t"),
                        F.col("conv").eqNullSafe(F.col("c")) & (F.col("turn") == F.col("t")), "left")
    text = F.trim(F.array_join(F.transform(F.filter("parts", lambda p: p["level"] == 0),
                                           lambda p: p["text"]), "\n"), F.lit(" \r\n\t"))
    found = found.select("conv", "turn", "role", "digest", text.alias("text"), "parent",
                         F.coalesce("thread", "turn").alias("thread"),
                         F.coalesce("depth", F.lit(0)).alias("depth"))
    placed = position_within_groups(found, ["conv", "thread"],
                                    ["depth", "turn", "role", "digest"], "position")
    return placed.select(F.col("conv").alias(conv_col), F.col("turn").alias(turn_col),
                         F.col("role").alias(role_col), F.col("text").alias(text_col), "parent",
                         "thread", "depth", "position")


def _chains(turns: DataFrame, parents: DataFrame) -> DataFrame:
    """(conv, turn, parent, thread, depth): each pass doubles the length of the chains followed."""
    same = F.col("conv").eqNullSafe(F.col("c"))
    links = turns.join(parents.select(F.col("conv").alias("c"), F.col("turn").alias("t"), "parent"),
                       same & (F.col("turn") == F.col("t")), "left")
    now = cut_lineage(links.select("conv", "turn", "parent", F.coalesce("parent", "turn").alias("thread"),
                                   F.col("parent").isNotNull().cast("long").alias("depth")))
    while True:
        ahead = now.where("depth > 0").select(F.col("conv").alias("c"), F.col("turn").alias("t"),
                                             F.col("thread").alias("up"), F.col("depth").alias("more"))
        if now.join(ahead, same & (F.col("thread") == F.col("t")), "left_semi").isEmpty():
            return now
        now = cut_lineage(now.join(ahead, same & (F.col("thread") == F.col("t")), "left").select(
            "conv", "turn", "parent", F.coalesce("up", "thread").alias("thread"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")))
