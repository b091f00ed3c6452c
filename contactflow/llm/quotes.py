"""Conversations in reply order, rebuilt from messages that quote each other.

Lines that start with ``>`` are quotes; the number of ``>`` is their level. Each quoted line is
normalised and hashed, and traced to the latest earlier message of the same conversation that wrote
it itself. The outermost quotes name the message replied to. Messages are returned without quotes,
with the start of their thread and their depth in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contactflow.llm.storage import stored

_MARKS = r"^(?:[\x20\t]*>)+"


def quote_level(line: Column) -> Column:
    """How many times a line is quoted; 0 for the writer's own words."""
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), "[^>]", ""))


def _normalised(line: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, _MARKS, "")), r"[^\p{L}\p{N}]+", " "))


def without_quotes(text: Column) -> Column:
    """The writer's own words: quoted lines go, and with them the blank lines around them."""
    gap = "\0"
    marked = F.array_join(F.transform(F.split(text, "\n"), lambda line: F.when(quote_level(line) > 0, gap).otherwise(line)), "\n")
    # Behind a gap and, read backwards, before it.
    for _ in range(2):
        marked = F.reverse(F.regexp_replace(marked, r"\x00[\x00\x20\t\n]*\n", gap))
    own = F.translate(F.regexp_replace(marked, r"\A\x00+|\x00+\z", ""), gap, "\n")
    return F.when(F.exists(F.split(text, "\n"), lambda line: quote_level(line) > 0), own).otherwise(text)


def _with_sources(passages: DataFrame) -> DataFrame:
    """``passages`` with ``source``, the latest earlier position that wrote the same passage.

    Rows are unique in ``(c, passage, p)``. They are split into chunks of that order, so a line that
    is written over and over spreads over tasks. Each chunk goes on from the last writer before it.
    """
    order = ["c", "passage", "p"]
    chunks = stored(passages.repartitionByRange(*order).withColumn("chunk", F.spark_partition_id()), "quote-passages")
    last = chunks.groupBy("chunk").agg(F.max(F.when(F.col("wrote"), F.struct(*order))).alias("last"))
    # One row for each chunk.
    before = last.select("chunk", F.max("last").over(Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    within = Window.partitionBy("c", "passage", "chunk").orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    same = (F.col("before.c") == F.col("c")) & (F.col("before.passage") == F.col("passage"))
    found = chunks.withColumn("source", F.max(F.when(F.col("wrote"), F.col("p"))).over(within)).join(F.broadcast(before), "chunk")
    return found.select(*passages.columns, F.coalesce("source", F.when(same, F.col("before.p"))).alias("source"))


def reply_order(messages: DataFrame, conversation: str = "conv_id", position: str = "turn", text: str = "text") -> DataFrame:
    """``messages`` with the text freed of quotes, and ``reply_to``, ``thread`` and ``depth``.

    ``reply_to`` is the position of the earlier message that most of the outermost quoted lines
    come from (the latest one, if equal), where a line comes from the latest message that wrote it
    before; ``thread`` the position where the chain of replies
    starts, ``depth`` the number of replies up to it. Ordering by conversation, thread, depth and
    position gives the exchange in reply order. Messages without a known quote start a thread. A
    null text stays null. Messages that repeat a position are answered as one. All other columns
    stay, but those already bearing one of the new names give way.
    """
    others = [name for name in messages.columns if name not in (conversation, position, text, "reply_to", "thread", "depth")]
    rest = F.struct(F.lit(0).alias("-"), *[F.col(f"`{name}`") for name in others]).alias("rest")
    rows = stored(messages.select(F.col(conversation).alias("c"), F.col(position).alias("p"), F.col(text).alias("t"), rest), "quote-messages")
    lines = rows.select("c", "p", F.explode(F.split("t", "\n")).alias("line")).select(
        "c", "p", quote_level(F.col("line")).alias("level"), _normalised(F.col("line")).alias("plain")
    ).where("plain != ''").select("c", "p", "level", F.xxhash64("plain").alias("passage"))
    # The outermost quotes of a message are those of the lowest level that it has.
    level = F.min(F.when(F.col("level") > 0, F.col("level"))).alias("level")
    passages = lines.where("c is not null and p is not null").groupBy("c", "passage", "p").agg(level, F.max(F.col("level") == 0).alias("wrote"))
    quoted = _with_sources(passages).where("level is not null and source is not null")
    votes = quoted.groupBy("c", "p", "level", "source").agg(F.count("*").alias("lines"))
    parents = votes.groupBy("c", "p").agg(F.max(F.struct(-F.col("level"), "lines", "source")).alias("best")).select("c", "p", F.col("best.source").alias("reply_to"))

    # Each step doubles the stretch of the reply chain that a message has been followed along.
    # Messages that have reached the start of their thread are only looked up from then on.
    heads = rows.select("c", "p").distinct().join(parents, ["c", "p"], "left")
    starts = F.col("reply_to").isNull()
    depth = F.when(starts, 0).otherwise(1).cast("long").alias("depth")
    step = stored(heads.select("c", "p", "reply_to", F.coalesce("reply_to", "p").alias("thread"), depth, starts.alias("done")), "quote-chains")
    state, following = step.where("done"), step.where("not done")
    while not following.isEmpty():
        ahead = state.union(following).select("c", F.col("p").alias("thread"), F.col("thread").alias("next"), F.col("depth").alias("more"), F.col("done").alias("ended"))
        moved = following.join(ahead, ["c", "thread"]).select(
            "c", "p", "reply_to", F.col("next").alias("thread"), (F.col("depth") + F.col("more")).alias("depth"), F.col("ended").alias("done")
        )
        step = stored(moved, "quote-chains")
        state, following = state.union(step.where("done")), step.where("not done")
    same = [rows["c"].eqNullSafe(state["c"]), rows["p"].eqNullSafe(state["p"])]
    return rows.join(state, same, "left").select(
        rows["c"].alias(conversation), rows["p"].alias(position), "reply_to", F.coalesce("thread", rows["p"]).alias("thread"),
        F.coalesce("depth", F.lit(0)).alias("depth"), without_quotes(F.col("t")).alias(text),
        *[F.col("rest").getField(name).alias(name) for name in others],
    )
