"""Quotation linking: from messages that quote each other to reply-ordered threads.

Lines that start with ``>`` are quoted, one level per mark.  What a message quotes at one
level is a passage.  It is normalised, hashed and brought together with the messages of
the conversation that wrote exactly that; the reply hangs below the newest of them that
came earlier.  If there is none, the quote is partial, and the reply hangs below the
message that wrote most of its lines.  Quotes are then left out of the text.

A conversation may hold any share of all messages: passages are keyed by conversation and
hash, and turns are numbered in blocks of BLOCK turns with running offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turns that one task puts in order at once.
BLOCK = 4096
QUOTED = r"^[ \t]*(?:>[ \t]*)+"


def normal(text: Column) -> Column:
    """Letters and digits in lower case, everything else as one blank."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def quote_levels(messages: DataFrame) -> DataFrame:
    """``messages`` with ``own_text`` (unquoted lines) and ``lines``: each line's number, level and normal form."""
    lines = F.transform(
        F.split(F.coalesce("text", F.lit("")), "\r?\n"),
        lambda line, i: F.struct(
            i.alias("at"),
            F.length(F.regexp_replace(F.regexp_extract(line, QUOTED, 0), "[^>]", "")).alias("level"),
            F.regexp_replace(line, QUOTED, "").alias("line"),
        ),
    )
    own = F.filter(F.col("lines"), lambda x: x["level"] == 0)
    return messages.withColumn("lines", lines).withColumn(
        "own_text", F.trim(F.array_join(F.transform(own, lambda x: x["line"]), "\n")))


def passages(levels: DataFrame) -> DataFrame:
    """(conv_id, turn, level, written, passage): the normal lines of each level of a message, and their hash."""
    lines = F.transform("lines", lambda x: F.struct(x["level"].alias("level"), normal(x["line"]).alias("line")))
    filled = levels.select("conv_id", "turn", F.filter(lines, lambda x: x["line"] != "").alias("filled"))
    each = filled.select("conv_id", "turn", "filled", F.explode(F.array_distinct(F.transform("filled", lambda x: x["level"]))).alias("level"))
    written = F.transform(F.filter("filled", lambda x: x["level"] == F.col("level")), lambda x: x["line"])
    return each.select("conv_id", "turn", "level", written.alias("written")).withColumn("passage", F.md5(F.array_join("written", "\n")))


def link_replies(levels: DataFrame) -> DataFrame:
    """(conv_id, turn, quoted): the earlier turn that wrote what is quoted at the lowest level.

    For each passage, one pass in turn order carries the last turn that wrote it, which
    takes no pairs of equal messages.  Only the lines of partial quotes meet every
    earlier message that wrote them: the one with the most lines counts, then the newest.
    """
    found = passages(levels)
    earlier = Window.partitionBy("conv_id", "passage").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    wrote = F.last(F.when(F.col("level") == 0, F.col("turn")), ignorenulls=True).over(earlier)
    met = found.withColumn("quoted", wrote).where("level > 0")
    lowest = F.min(F.when(F.col("quoted").isNotNull(), F.col("level"))).over(Window.partitionBy("conv_id", "turn"))
    met = met.withColumn("lowest", lowest)
    whole = met.where("level = lowest").select("conv_id", "turn", "level", F.size("written").cast("long").alias("n"), "quoted")
    lines = met.where("lowest is null or level < lowest").select("conv_id", "turn", "level", F.explode("written").alias("line"))
    writers = found.where("level = 0").select("conv_id", F.col("turn").alias("quoted"), F.explode(F.array_distinct("written")).alias("line"))
    partial = lines.join(writers, ["conv_id", "line"]).where("quoted < turn").groupBy("conv_id", "turn", "level", "quoted").agg(
        F.count("*").alias("n")).select("conv_id", "turn", "level", "n", "quoted")
    return whole.union(partial).groupBy("conv_id", "turn").agg(
        F.max_by("quoted", F.struct(-F.col("level"), "n", "quoted")).alias("quoted"))


def previous_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, before): the turn before each turn of its conversation, null for the first."""
    blocked = turns.select("conv_id", "turn", F.floor(F.col("turn") / BLOCK).alias("block"))
    last = blocked.groupBy("conv_id", "block").agg(F.max("turn").alias("last"))
    carried = last.select("conv_id", "block", F.lag("last").over(
        Window.partitionBy("conv_id").orderBy("block")).alias("carried"))
    inside = F.lag("turn").over(Window.partitionBy("conv_id", "block").orderBy("turn"))
    return blocked.withColumn("inside", inside).join(carried, ["conv_id", "block"]).select(
        "conv_id", "turn", F.coalesce("inside", "carried").alias("before"))


def reply_positions(linked: DataFrame) -> DataFrame:
    """``linked`` with ``reply_order``: from 0, by parent and then turn.

    A parent is earlier than its replies, so each message stands after its parent, and
    all replies to one message stand together.
    """
    blocked = linked.withColumn("block", F.floor(F.coalesce("parent", F.col("turn") - 1) / BLOCK))
    sizes = blocked.groupBy("conv_id", "block").agg(F.count("*").alias("size"))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("conv_id", "block", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    inside = F.row_number().over(Window.partitionBy("conv_id", "block").orderBy(F.col("parent").asc_nulls_first(), "turn"))
    return blocked.withColumn("inside", inside).join(offsets, ["conv_id", "block"]).withColumn(
        "reply_order", F.col("offset") + F.col("inside") - 1)


def thread_messages(messages: DataFrame) -> DataFrame:
    """One row per message: conv_id, turn, role, parent, reply_order, n_quoted, text.

    ``parent`` is the turn that the message quotes, else the turn before it (null for
    the first).  ``reply_order`` counts a conversation's messages from 0 in reply order.
    ``n_quoted`` counts quoted lines; ``text`` leaves them out, and is empty for a null
    text.  Rows without conv_id or turn are left out; of several rows for one turn, the
    one with the greatest text stays.
    """
    own = messages.where("conv_id is not null and turn is not null").groupBy("conv_id", "turn").agg(
        F.max(F.struct("text", "role")).alias("m")).select("conv_id", "turn", "m.role", "m.text")
    levels = quote_levels(own)
    linked = levels.join(link_replies(levels), ["conv_id", "turn"], "left").join(
        previous_turns(own), ["conv_id", "turn"]).withColumn("parent", F.coalesce("quoted", "before"))
    return reply_positions(linked).select(
        "conv_id", "turn", "role", "parent", "reply_order",
        F.size(F.filter("lines", lambda x: x["level"] > 0)).alias("n_quoted"),
        F.col("own_text").alias("text"))
