"""Link quoted passages to the messages they come from, and build conversations without quotes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridewise.operators.scan import BUCKET, Scan, plan_seq_buckets, prefix_scan, split_args
from stridewise.session import materialize

#: Quote marks at the start of a line, with spaces between them.
MARKS = r"^((?:[ \t]*>)*)[ \t]?"


def passages(messages: DataFrame) -> DataFrame:
    """Every passage of every message: message_id, place, level (0: not quoted), text, hash.

    A passage is a run of lines of one quote level without an empty line. Its hash
    disregards case, white space and how the lines are broken.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), "\r\n?", "\n")
    lines = messages.select("message_id", F.posexplode(F.split(text, "\n")).alias("line", "full"))
    marks = F.regexp_extract("full", MARKS, 1)
    lines = lines.select("message_id", "line", F.length(F.translate(marks, " \t", "")).alias("level"), F.regexp_replace("full", MARKS, "").alias("text"))
    # A passage starts where the level changes or an empty line ended the one before.
    in_order = Window.partitionBy("message_id").orderBy("line")
    goes_on = (F.lag("level").over(in_order) == F.col("level")) & (F.lag(F.trim("text")).over(in_order) != "")
    start = F.when(~F.coalesce(goes_on, F.lit(False)), F.col("line"))
    lines = lines.withColumn("start", start).withColumn("place", F.last("start", True).over(in_order)).where(F.trim("text") != "")
    parts = lines.groupBy("message_id", "place", "level").agg(F.array_sort(F.collect_list(F.struct("line", "text"))).alias("lines"))
    parts = parts.select("message_id", "place", "level", F.array_join("lines.text", "\n").alias("text"))
    plain = F.trim(F.regexp_replace(F.lower("text"), r"\s+", " "))
    return parts.withColumn("hash", F.xxhash64(plain))


def _sources(parts: DataFrame) -> DataFrame:
    """message_id, level, source, uses for every quoted passage that an earlier message has as its own words.

    source is the latest such message, uses how many there are. An ordered scan finds both, so
    that a passage in very many messages is spread over tasks and still gives one row per quote.
    """
    level = F.min(F.when(F.col("level") > 0, F.col("level"))).alias("level")
    held = materialize(parts.groupBy("hash", "message_id").agg(level, F.max(F.col("level") == 0).alias("own")))
    buckets = plan_seq_buckets(held, 2_000_000, "message_id", int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    source = Scan("source", "last", F.when(F.col("own"), F.col("message_id")), inclusive=False)
    uses = Scan("uses", "sum", F.col("own").cast("long"), inclusive=False)
    found = prefix_scan(held.withColumn(BUCKET, buckets.of("message_id")), ["hash"], [source, uses], "message_id", **split_args(buckets))
    return found.where("level is not null and source is not null").select("message_id", "level", "source", "uses")


def thread_starts(replies: DataFrame) -> DataFrame:
    """message_id, start for every reply: the message that began its thread.

    replies: message_id (unique), reply_to (a smaller id). Each round looks up where the message
    reached so far leads, which doubles the distance. A round makes one row for each reply that
    has not arrived, and threads of n messages take about log2(n) rounds.
    """
    moving = materialize(replies.select("message_id", F.col("reply_to").alias("start"), F.lit(True).alias("moving")))
    arrived: list[DataFrame] = []
    while not moving.isEmpty():
        reached = reduce(DataFrame.unionByName, arrived, moving).toDF("at", "next", "goes_on")
        step = moving.join(reached, F.col("start") == F.col("at"), "left")
        moved = materialize(step.select("message_id", F.coalesce("next", "start").alias("start"), F.coalesce("goes_on", F.lit(False)).alias("moving")))
        arrived.append(moved.where("not moving"))
        moving = moved.where("moving")
    return reduce(DataFrame.unionByName, arrived, moving).select("message_id", "start")


def link_quotes(messages: DataFrame) -> DataFrame:
    """Conversations: conversation_id, message_id, reply_to, text (without quotes), for every message.

    messages: message_id (in the order in which they were sent), text. A quoted passage
    belongs to the latest message sent before that has it as its own words. A message replies
    to the source of its least deeply quoted passage; among several the passage that fewest
    earlier messages have decides, then the latest source. conversation_id is the first message
    of all that replies connect; in order of message_id every reply follows what it answers.
    Null texts are empty, and rows that repeat an id are read as one message, the first text by order.
    """
    messages = messages.where("message_id is not null").groupBy("message_id").agg(F.min("text").alias("text"))
    parts = materialize(passages(messages))
    replies = materialize(_sources(parts).groupBy("message_id").agg(F.min_by("source", F.struct("level", "uses", -F.col("source"))).alias("reply_to")))
    starts = thread_starts(replies).withColumnRenamed("message_id", "c")
    words = parts.where("level = 0").groupBy("message_id").agg(F.array_sort(F.collect_list(F.struct("place", "text"))).alias("own"))
    joined = messages.select("message_id").join(words.withColumnRenamed("message_id", "a"), F.col("message_id") == F.col("a"), "left")
    joined = joined.join(replies.withColumnRenamed("message_id", "b"), F.col("message_id") == F.col("b"), "left").join(starts, F.col("message_id") == F.col("c"), "left")
    return joined.select(F.coalesce("start", "message_id").alias("conversation_id"), "message_id", "reply_to", F.coalesce(F.array_join("own.text", "\n\n"), F.lit("")).alias("text"))
