"""As-of enrichment of step readings with the customer they saw on arrival.

A step sees the person record and the policy membership of its key with the
highest seq below its own; records arriving later never change an earlier
step, and policy dates are not checked. Steps without both sides are lost.

The lookup is a range join against the versioned customers
(:func:`customer_history`). To keep a person who logs a third of all readings
from landing in one task, the join key is (key, arrival bucket): the few
customer versions of a key are first matched to the buckets its steps fall in,
a small join, and steps then join on both columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridewise.operators.customers import explode_policy_members, filter_persons
from stridewise.operators.scan import BUCKET, SeqBuckets

ENRICHED_COLS = [
    "seq",
    "key",
    "part",
    "dateOfRecording",
    "stepsCount",
    "entity",
    "policy",
    "entity_seq",
    "policy_seq",
]


def bucketed_steps(ok_steps: DataFrame, buckets: SeqBuckets) -> DataFrame:
    """Valid steps, one per seq, hash-partitioned by (key, bucket).

    Copies of one record share key and seq, so removing them inside the
    (key, bucket) partitioning needs no shuffle of its own.
    """
    s = ok_steps.select(
        "seq", "key", "part", "dateOfRecording", "stepsCount", buckets.of("seq").alias(BUCKET)
    )
    return s.repartition("key", BUCKET).dropDuplicates(["key", BUCKET, "seq"])


def attach_per_key(steps: DataFrame, per_key: DataFrame, how: str = "left") -> DataFrame:
    """Join one-row-per-key attributes onto bucketed steps without key skew.

    The attributes are joined to the distinct (key, bucket) pairs first, then
    steps join on (key, bucket), so no task receives all steps of one key.
    """
    pairs = steps.select("key", BUCKET).distinct()
    keyed = pairs.join(per_key, on="key", how=how)
    return steps.join(keyed, on=["key", BUCKET], how="inner" if how == "inner" else "left")


def enrich_steps_asof(steps: DataFrame, history: DataFrame) -> DataFrame:
    """Each valid step with the person and policy as they stood at its arrival.

    ``steps`` comes from :func:`bucketed_steps`; ``history`` from
    :func:`customer_history`. Policies come without their list of people, as
    the history has them. The bucket column is kept for later scans.
    """
    pairs = steps.groupBy("key", BUCKET).agg(F.min("seq").alias("__first"), F.max("seq").alias("__last"))
    versions = (
        pairs.join(history, on="key", how="inner")
        .where(F.col("valid_from_seq") < F.col("__last"))
        .where(F.col("valid_to_seq").isNull() | (F.col("valid_to_seq") >= F.col("__first")))
        .drop("__first", "__last")
    )
    matched = steps.join(versions, on=["key", BUCKET], how="inner").where(
        (F.col("valid_from_seq") < F.col("seq"))
        & (F.col("valid_to_seq").isNull() | (F.col("seq") <= F.col("valid_to_seq")))
    )
    return matched.select(*ENRICHED_COLS, BUCKET)


def customer_steps(enriched: DataFrame) -> DataFrame:
    """The customer (person and policy) attached to each step, its UTC day and its count."""
    return enriched.select(
        "seq",
        "key",
        F.struct("entity", "policy").alias("customer"),
        F.col("dateOfRecording").cast("date").alias("dateOfRecording"),
        F.col("stepsCount").cast("bigint").alias("stepsCount"),
    )


def first_sides(entities: DataFrame, policies: DataFrame) -> DataFrame:
    """Per key, the seq of its first person record and of its first member row."""
    persons = (
        filter_persons(entities)
        .where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.min("seq").alias("first_person_seq"))
    )
    members = (
        explode_policy_members(policies)
        .groupBy(F.col("member").alias("key"))
        .agg(F.min("seq").alias("first_policy_seq"))
    )
    return persons.join(members, on="key", how="full_outer")


def unmatched_steps(steps: DataFrame, entities: DataFrame, policies: DataFrame) -> DataFrame:
    """Valid steps lost because no customer existed for their key on arrival.

    reason: 'no_person' when no person record of the key is older, else
    'no_policy'. arrives_later: every missing side does arrive later.
    """
    with_firsts = attach_per_key(steps, first_sides(entities, policies))
    fp, fm, seq = F.col("first_person_seq"), F.col("first_policy_seq"), F.col("seq")
    person_missing = fp.isNull() | (fp > seq)
    policy_missing = fm.isNull() | (fm > seq)
    later = (~person_missing | fp.isNotNull()) & (~policy_missing | fm.isNotNull())
    return with_firsts.where(person_missing | policy_missing).select(
        "seq",
        "key",
        F.when(person_missing, F.lit("no_person")).otherwise(F.lit("no_policy")).alias("reason"),
        later.alias("arrives_later"),
    )
