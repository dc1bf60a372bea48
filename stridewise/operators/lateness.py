"""The grace rule: a UTC day accepts readings until ``grace_days`` after it ends.

Stream time is the greatest reading time among enriched steps of the same
source partition up to and including the current step. Unmatched and invalid
steps never advance it, so one reading dated far ahead closes earlier days for
every later step of its partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridewise.functions.time import day_start, utc_day
from stridewise.operators.scan import Scan, prefix_scan


def closing_seqs(enriched: DataFrame, grace_days: int = 30) -> DataFrame:
    """Each source partition's dates with the seq whose reading closed them; null where they are still open.

    A date closes with the first reading of a day that lies more than ``grace_days`` after it.
    """
    days = enriched.groupBy("part", utc_day("dateOfRecording").alias("date")).agg(F.min("seq").alias("first_seq"))
    past_grace = Window.partitionBy("part").orderBy(F.unix_date("date")).rangeBetween(1 + grace_days, Window.unboundedFollowing)
    return days.select("part", "date", F.min("first_seq").over(past_grace).alias("closed_by"))


def drop_late_steps(enriched: DataFrame, grace_days: int = 30, stream_time: bool = True) -> DataFrame:
    """Enriched steps with their date, stream time and whether their day was open.

    The running maximum per source partition is a bucketed prefix scan, so a
    single partition never runs in one task. Source partitions are few and
    large, so every one keeps its arrival buckets.

    Without ``stream_time`` the decision is the same, but follows from the seqs that
    closed each date. They number one per source partition and day, so they are
    broadcast, and the steps are neither sorted nor shuffled. ``enriched`` is read twice.
    """
    if not stream_time:
        closed = F.broadcast(closing_seqs(enriched, grace_days))
        dated = enriched.withColumn("date", utc_day("dateOfRecording")).join(closed, ["part", "date"])
        is_open = F.col("closed_by").isNull() | (F.col("seq") < F.col("closed_by"))
        return dated.select(*enriched.columns, "date", is_open.alias("kept"))
    scanned = prefix_scan(
        enriched, ["part"], [Scan("stream_time", "max", F.col("dateOfRecording"))]
    )
    date = utc_day("dateOfRecording")
    return scanned.withColumn("date", date).withColumn(
        "kept", day_start("date", 1 + grace_days) > F.col("stream_time")
    )


def late_steps_report(gated: DataFrame) -> DataFrame:
    """Per source partition and date: enriched steps, those dropped as late, their steps."""
    late = ~F.col("kept")
    return gated.groupBy("part", "date").agg(
        F.count("*").alias("enriched"),
        F.count(F.when(late, 1)).alias("dropped_late"),
        F.coalesce(F.sum(F.when(late, F.col("stepsCount").cast("bigint"))), F.lit(0)).cast("bigint").alias(
            "dropped_steps"
        ),
    )


def stream_time_by_part(gated: DataFrame, grace_days: int = 30) -> DataFrame:
    """Final stream time of each partition and the earliest date it still accepts."""
    return (
        gated.groupBy("part")
        .agg(
            F.max("dateOfRecording").alias("stream_time"),
            F.count("*").alias("enriched"),
            F.count(F.when(~F.col("kept"), 1)).alias("late"),
        )
        .withColumn("first_open_date", F.date_sub(utc_day("stream_time"), grace_days))
    )
