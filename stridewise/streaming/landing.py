"""Land live topics as typed logs in one arrival order, at whatever pace each topic runs.

Every topic is read by a stream of its own into an inbox. Records leave the inboxes for the
logs as soon as no topic partition can still bring an earlier one, and get their seq then.
A topic that lags holds the others back but never changes the order, so the logs depend
neither on the pace of the topics nor on stops and restarts.

A record has arrived at the greatest time in its partition up to its own offset; times of a
partition thus never fall, and the place reached in each bounds all that is still to come.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewise.config import DEFAULT_CONFIG, JobConfig
from stridewise.operators.numbering import number_rows
from stridewise.operators.scan import BUCKET, Scan, plan_seq_buckets, prefix_scan
from stridewise.session import materialize
from stridewise.sources import topics
from stridewise.sources.versions import VersionedTables

_TYPED = ", ".join(f"{name} {kind}" for name, kind in topics.DECODED_COLUMNS.items())
RECORDS = f"topic string, partition int, offset long, arrived timestamp, key string, error string, {_TYPED}, value string, received long"
REACHED = "topic string, partition int, offset long, arrived timestamp"
LANDED = "topic string, partition int, last_landed long"
UNREAD = "topic string, received long"

ORDER = ["arrived", "__rank", "partition", "offset"]


def receive(inbox: VersionedTables, raw: DataFrame, config: JobConfig = DEFAULT_CONFIG) -> bool:
    """Write the new records of a topic as the next version of its inbox; False if there are none.

    A stream brings each partition in the order of its offsets. One that does not exceed
    the last offset of its partition is a record read again, and is left out.
    """
    reached = inbox.state("reached", REACHED, last_only=True)
    last = reached.select("topic", "partition", F.col("offset").alias("__last"), F.col("arrived").alias("__reached"))
    decoded = topics.decode_json_records(raw).join(last, ["topic", "partition"], "left")
    fresh = materialize(decoded.where(F.col("__last").isNull() | (F.col("offset") > F.col("__last"))))
    if fresh.isEmpty():
        return False

    cores = raw.sparkSession.sparkContext.defaultParallelism
    buckets = plan_seq_buckets(fresh, config.rows_per_bucket, "offset", config.min_buckets or 2 * cores)
    latest_so_far = Scan("__time", "max", F.col("timestamp"))
    timed = prefix_scan(fresh.withColumn(BUCKET, buckets.of("offset")), ["topic", "partition"], [latest_so_far], order="offset")
    version = inbox.latest["version"] + 1 if inbox.latest else 1
    inbox.write(
        "records",
        timed.select(
            "topic", "partition", "offset", F.greatest("__reached", "__time").alias("arrived"), "key", "error",
            *topics.DECODED_COLUMNS, F.when(F.col("error").isNotNull(), F.col("value")).alias("value"), F.lit(version).cast("long").alias("received"),
        ),
    )
    places = reached.unionByName(fresh.select("topic", "partition", "offset", F.col("timestamp").alias("arrived")))
    inbox.write("reached", places.groupBy("topic", "partition").agg(F.max("offset").alias("offset"), F.max("arrived").alias("arrived")))
    return True


def _place(arrived: Column, rank: Column, partition: Column, offset: Column) -> Column:
    return F.struct(F.unix_micros(arrived).alias("at"), rank.cast("long").alias("rank"), partition.alias("partition"), offset.alias("offset"))


def _frontier(inboxes: Mapping[str, VersionedTables], partitions: Mapping[str, Collection[int]], ended: Collection[str]) -> Column | None:
    """Whether a record comes before all that can still be received; None while a partition has brought nothing.

    One row per topic partition reaches the driver.
    """
    here = _place(F.col("arrived"), topics.topic_rank(), F.col("partition"), F.col("offset"))
    reached = {}
    for topic in partitions.keys() - set(ended):
        rows = inboxes[topic].state("reached", REACHED, last_only=True).select("partition", here.alias("place")).collect()
        reached.update({(topic, r["partition"]): tuple(r["place"]) for r in rows})
        if any((topic, p) not in reached for p in partitions[topic]):
            return None
    if not reached:
        return F.lit(True)
    at, rank, partition, offset = min(reached.values())
    bound = F.struct(
        F.lit(at).cast("long").alias("at"), F.lit(rank).cast("long").alias("rank"),
        F.lit(partition).cast("int").alias("partition"), F.lit(offset).cast("long").alias("offset"),
    )
    return here <= bound


def land(
    inboxes: Mapping[str, VersionedTables], landed: VersionedTables, partitions: Mapping[str, Collection[int]], ended: Collection[str] = ()
) -> None:
    """Move all records that nothing can precede any more from the inboxes to the logs, in arrival order.

    partitions: the partitions of each topic; the first record of each is awaited.
    ended: topics that bring no more records, so nobody waits for them. Should one go on
    nevertheless, its records follow those that have landed; a seq never changes.
    """
    safe = _frontier(inboxes, partitions, ended)
    if safe is None:
        return
    unread = {r["topic"]: r["received"] for r in landed.state("unread", UNREAD, last_only=True).collect()}
    received = reduce(DataFrame.unionByName, [box.added("records", RECORDS, unread.get(topic, 1)) for topic, box in inboxes.items()])
    before = landed.state("landed", LANDED, last_only=True)
    waiting = received.join(before, ["topic", "partition"], "left").where(F.col("last_landed").isNull() | (F.col("offset") > F.col("last_landed")))
    ready = waiting.where(safe).drop("last_landed").withColumn("__rank", topics.topic_rank())
    if ready.isEmpty():
        return

    start = landed.latest["position"] if landed.latest else 0
    numbered = number_rows(ready, ORDER).withColumn("seq", F.col("place") + F.lit(start + 1))
    landed.write("arrivals", numbered.select("seq", "topic", "partition", "offset", "arrived", "key", "error"))
    landed.write("quarantine", numbered.where("error is not null").select("seq", "topic", "partition", "offset", "key", "error", "value"))
    for name, log in topics.topic_logs(numbered).items():
        landed.write(name, log)

    new = landed.written("arrivals")
    ends = before.unionByName(new.select("topic", "partition", F.col("offset").alias("last_landed")))
    landed.write("landed", ends.groupBy("topic", "partition").agg(F.max("last_landed").alias("last_landed")))
    # The next run reads each inbox from the first version that still has a waiting record.
    first = {r["topic"]: r["received"] for r in waiting.where(~safe).groupBy("topic").agg(F.min("received").alias("received")).collect()}
    after = {topic: box.latest["version"] + 1 for topic, box in inboxes.items() if box.latest}
    landed.write("unread", landed.spark.createDataFrame(list({**after, **first}.items()), UNREAD))
    landed.commit(position=new.agg(F.max("seq")).first()[0])


def land_topics(
    spark: SparkSession,
    streams: Mapping[str, DataFrame],
    partitions: Mapping[str, Collection[int]],
    checkpoint_dir: str,
    folder: str,
    ended: Collection[str] = (),
    trigger: Mapping[str, object] | None = None,
    config: JobConfig = DEFAULT_CONFIG,
) -> VersionedTables:
    """Read each topic as a stream of its own and land the records while the streams run; return the logs.

    The tables are ``step_log``, ``entity_log``, ``policy_log``, ``point_bands``, ``quarantine``
    and ``arrivals``, which lists every record. By default the run ends with the input available;
    a trigger such as ``{"processingTime": "1 minute"}`` goes on. ``ended`` names topics that end with this run.
    """
    # Versions of one folder have one writer at a time; decoding and writing the records need no lock.
    turn = Lock()

    def inbox(topic: str) -> VersionedTables:
        return VersionedTables(spark, f"{folder}/inbox/{topic}")

    def land_ready(over: Collection[str] = ()) -> None:
        land({topic: inbox(topic) for topic in partitions}, VersionedTables(spark, f"{folder}/logs"), partitions, over)

    def processor(topic: str):
        def process(batch: DataFrame, _: int) -> None:
            with turn:
                box = inbox(topic)
            new = receive(box, batch, config)
            with turn:
                if new:
                    box.commit()
                land_ready()

        return process

    queries = [
        stream.writeStream.foreachBatch(processor(topic))
        .option("checkpointLocation", f"{checkpoint_dir}/{topic}")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
        for topic, stream in streams.items()
    ]
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    if ended:
        land_ready(ended)
    return VersionedTables(spark, f"{folder}/logs")
