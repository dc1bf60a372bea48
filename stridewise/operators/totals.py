"""Daily step totals per person, final and running.

Days are UTC days. The customer of a day is pinned by its first kept reading,
so a policy change shows only in days opened after it. Sums are BIGINT and do
not wrap; negative counts subtract; re-sent readings all count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridewise.operators.scan import Scan, SeqBuckets, prefix_scan, split_args as _split_args


def running_daily_totals(kept: DataFrame, split: SeqBuckets | None = None) -> DataFrame:
    """The running day total after every kept step, with the day's pinned customer.

    A bucketed prefix scan over (key, date): a person's busy day is split over
    arrival buckets instead of running in one task. Each column of the pinned
    customer has a scan of its own, so a job shuffles only those that it returns.
    """
    pinned = ["entity", "policy", "entity_seq", "policy_seq"]
    scanned = prefix_scan(
        kept,
        ["key", "date"],
        [
            Scan("run_steps", "sum", F.col("stepsCount").cast("bigint")),
            *[Scan(f"pinned_{c}", "first", F.col(c)) for c in pinned],
        ],
        **_split_args(split),
    )
    return scanned.select(
        "seq",
        "key",
        "date",
        F.col("run_steps").cast("bigint").alias("steps"),
        F.col("pinned_entity").alias("entity"),
        F.col("pinned_policy").alias("policy"),
        "part",
        "sb",
        F.col("entity_seq").alias("own_entity_seq"),
        F.col("policy_seq").alias("own_policy_seq"),
        F.col("policy.policyId").alias("own_policy_id"),
        "pinned_entity_seq",
        "pinned_policy_seq",
    )


def single_readings(kept: DataFrame) -> DataFrame:
    """Each kept step as a day of its own with one reading, to be folded by :func:`fold_days`."""
    return kept.select(
        "key",
        "date",
        F.col("stepsCount").cast("bigint").alias("steps"),
        F.lit(1).cast("bigint").alias("readings"),
        F.col("seq").alias("first_seq"),
        "entity",
        "policy",
        "entity_seq",
        "policy_seq",
        F.col("seq").alias("last_seq"),
    )


def fold_days(days: DataFrame) -> DataFrame:
    """Add up partial totals of each person and day; the customer is that of the earliest part.

    A grouped aggregate: partial sums combine map-side, so a busy person's day
    never ships its rows to one task.
    """
    customer = F.struct("entity", "policy", "entity_seq", "policy_seq")
    return days.groupBy("key", "date").agg(
        F.sum("steps").cast("bigint").alias("steps"),
        F.sum("readings").alias("readings"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
        F.min_by(customer, F.col("first_seq")).alias("__first"),
    ).select("key", "date", "steps", "readings", "first_seq", "last_seq", "__first.*")


def daily_step_totals(kept: DataFrame) -> DataFrame:
    """Final total per person and UTC day, with the seqs of the person and policy that its first step saw.

    Only numbers are aggregated, which Spark does by hashing, without a sort of all steps.
    """
    return kept.groupBy("key", "date").agg(
        F.sum(F.col("stepsCount").cast("bigint")).alias("steps"),
        F.count(F.lit(1)).alias("readings"),
        F.min("seq").alias("first_seq"),
        F.min_by("entity_seq", "seq").alias("entity_seq"),
        F.min_by("policy_seq", "seq").alias("policy_seq"),
    )


def pinned_customer_drift(running: DataFrame) -> DataFrame:
    """Updates whose pinned day customer differs from the one the step itself saw."""
    return running.where(
        ~F.col("own_entity_seq").eqNullSafe(F.col("pinned_entity_seq"))
        | ~F.col("own_policy_seq").eqNullSafe(F.col("pinned_policy_seq"))
    ).select(
        "seq",
        "key",
        "date",
        F.col("policy.policyId").alias("pinned_policy_id"),
        "own_policy_id",
        "pinned_entity_seq",
        "own_entity_seq",
        "pinned_policy_seq",
        "own_policy_seq",
    )
