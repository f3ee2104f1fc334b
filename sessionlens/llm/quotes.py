"""Conversations in reply order, rebuilt from the passages that messages quote.

Lines that start with ``>`` are quotes, nested as deep as they have such marks.
Every quoted line is normalised, hashed and joined to the latest earlier message
of its conversation that wrote the line itself; the message that most quotes of the
outermost level with a known source come from is the one replied to. Quotes are
then left out of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlens.llm.tables import load, stored

TURNS = 4096
QUOTE_MARKS = r"^((?:[ \t]*>)+)[ \t]?"


def quote_level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, QUOTE_MARKS, 1), r"[^>]", ""))


def passage_hash(line: Column) -> Column:
    """Hash of a line's letters and digits in lower case; null for a line without any."""
    plain = F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, QUOTE_MARKS, "")), r"[^\p{L}\p{N}]+", " "))
    return F.when(plain != "", F.xxhash64(plain))


def own_text(text: Column) -> Column:
    """The text without its quoted lines."""
    return F.trim(F.array_join(F.filter(F.split(text, "\n"), lambda line: quote_level(line) == 0), "\n"))


def with_sources(lines: DataFrame) -> DataFrame:
    """Quoted ``lines`` with ``reply_to``, the latest earlier turn of the conversation that wrote the passage itself.

    A passage's turns are looked through in blocks of ``TURNS`` numbers, and each
    block is handed the last writer before it, so that a line which fills a very
    long conversation is spread over many tasks.
    """
    wrote = F.max(F.when(F.col("level") == 0, F.col("turn")))
    passage = ("conv_id", "passage")
    blocks = lines.withColumn("block", F.floor(F.col("turn") / TURNS))
    writers = blocks.groupBy(*passage, "block").agg(wrote.alias("last"))
    earlier = F.max("last").over(Window.partitionBy(*passage).orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    handed = writers.withColumn("handed", earlier).select(*passage, "block", "handed")
    before = Window.partitionBy(*passage, "block").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    found = blocks.withColumn("near", wrote.over(before)).where("level > 0").join(handed, [*passage, "block"])
    return found.withColumn("reply_to", F.coalesce("near", "handed")).where("reply_to is not null")


def quote_links(messages: DataFrame) -> DataFrame:
    """``(conv_id, turn, reply_to, matched_lines)`` for messages that quote an earlier one of their conversation."""
    lines = messages.select("conv_id", "turn", F.explode(F.split("text", "\n")).alias("line"))
    hashed = lines.select("conv_id", "turn", quote_level(F.col("line")).alias("level"), passage_hash(F.col("line")).alias("passage"))
    counted = hashed.where("passage is not null and turn is not null").groupBy("conv_id", "turn", "level", "passage").agg(F.count("*").alias("lines"))
    matched = with_sources(counted).groupBy("conv_id", "turn", "level", "reply_to").agg(F.sum("lines").alias("matched_lines"))
    best = matched.groupBy("conv_id", "turn").agg(F.max(F.struct((-F.col("level")).alias("nearness"), "matched_lines", "reply_to")).alias("best"))
    return best.select("conv_id", "turn", "best.reply_to", "best.matched_lines")


def thread_starts(links: DataFrame) -> DataFrame:
    """``(conv_id, turn, thread, depth)``: the message that each reply goes back to, and over how many replies.

    Every round doubles the distance that is covered, until nobody's start is a reply itself.
    """
    reached = stored(links.select("conv_id", "turn", F.col("reply_to").alias("thread"), F.lit(1).cast("long").alias("depth")), "replies")
    while True:
        further = reached.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("earlier"), F.col("depth").alias("more"))
        if reached.join(further, ["conv_id", "thread"], "left_semi").isEmpty():
            return reached
        reached = stored(
            reached.join(further, ["conv_id", "thread"], "left").select(
                "conv_id", "turn", F.coalesce("earlier", "thread").alias("thread"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")
            ),
            "replies",
        )


def reply_ordered(messages: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text, reply_to, thread, depth)``, one row per message, without quotes.

    Sorted by ``conv_id``, ``thread`` and ``turn``, a conversation reads in reply
    order: a thread is named by its first message, and every reply follows what it
    answers. A message that quotes nothing known starts a thread (``depth`` 0,
    ``reply_to`` null). Of several sources with as many quoted lines the latest is
    answered. A null text stays null, a message without a turn starts a thread
    named null, and repeated rows stay repeated. Other columns are not read.
    """
    messages = messages.select("conv_id", "turn", "role", "text")
    links = stored(quote_links(messages), "quote-links")
    threads = links.join(thread_starts(links), ["conv_id", "turn"])
    return messages.join(threads, ["conv_id", "turn"], "left").select(
        "conv_id", "turn", "role", own_text(F.col("text")).alias("text"), "reply_to",
        F.coalesce("thread", "turn").alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth"),
    )


def conversation_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations in reply order."""
    return reply_ordered(load(spark, data_dir, "conversations"))
