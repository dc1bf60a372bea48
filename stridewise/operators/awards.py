"""Award records, the zero filter and the daily points cap.

Every scored update becomes an award. Awards of exactly 0 points are dropped;
-1 (no matching band) is kept and emitted. The daily cap groups awards by
policy id, person id and date, in arrival order, and has three modes:

- 'as_written' keeps every award (the standard behaviour: no cap applies);
- 'capped' keeps awards up to and including the first one of exactly ``cap``
  points in the group;
- 'on_change' keeps the 'capped' awards whose points differ from the previous
  kept award of the group.

The scan is a bucketed prefix scan, so a busy person's day is never one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridewise.operators.scan import Scan, SeqBuckets, prefix_scan, split_args as _split_args

MODES = ["as_written", "capped", "on_change"]
CAP_GROUP = "__cap_group"


def project_awards(scored: DataFrame, activity_type: str = "steps") -> DataFrame:
    """The award record of every scored update, zero points included."""
    return scored.select(
        "key",
        "seq",
        "policy",
        F.col("entity").alias("customer"),
        F.lit(activity_type).alias("activityType"),
        "date",
        "steps",
        "points",
        "reason",
        F.col("pinned_policy_seq").alias("policy_seq"),
        "sb",
    )


def drop_zero_points(awards: DataFrame) -> DataFrame:
    """Awards whose points are not exactly 0."""
    return awards.where(F.col("points") != 0)


def cap_group() -> Column:
    """What the daily cap applies to. A struct compares its fields null-safely, so null ids form their own group."""
    return F.struct("policy.policyId", "customer.entityId", "date")


def with_cap_flags(awards: DataFrame, cap: int = 8, split: SeqBuckets | None = None) -> DataFrame:
    """Add whether each cap mode emits an award: ``emitted_`` and the name of the mode.

    Capped awards are the first ones of their group, so the award before a
    capped one is capped too, and one ordered scan decides both modes. Awards
    of zero points take no part. Pass the awards materialized; the scan reads them twice.
    """
    points = F.when(F.col("points") != 0, F.col("points"))
    scanned = prefix_scan(
        awards.withColumn(CAP_GROUP, cap_group()),
        [CAP_GROUP],
        [
            Scan("__caps_before", "sum", (points == F.lit(cap)).cast("int"), inclusive=False),
            Scan("__prev_points", "last", points, inclusive=False),
        ],
        **_split_args(split),
    )
    as_written = F.col("points") != 0
    capped = as_written & (F.col("__caps_before") == 0)
    changed = F.col("__prev_points").isNull() | (F.col("__prev_points") != F.col("points"))
    return scanned.select(
        *awards.columns,
        as_written.alias("emitted_as_written"),
        capped.alias("emitted_capped"),
        (capped & changed).alias("emitted_on_change"),
    )


def cap_daily_points(
    awards: DataFrame, modes: list[str] | None = None, cap: int = 8, split: SeqBuckets | None = None
) -> DataFrame:
    """Awards kept under each cap mode: a ``mode`` column, then the columns of the awards."""
    modes = modes or MODES
    for mode in modes:
        if mode not in MODES:
            raise ValueError(f"unknown cap mode {mode}")
    emitted = F.array_compact(F.array(*[F.when(F.col(f"emitted_{m}"), F.lit(m)) for m in modes]))
    return with_cap_flags(awards, cap, split).select(F.explode(emitted).alias("mode"), *awards.columns)


def audit_awards(awards: DataFrame, cap: int = 8, split: SeqBuckets | None = None) -> DataFrame:
    """Every award with whether each cap mode emits it and, if not, why.

    ``awards`` is :func:`project_awards` output (zero points included).
    drop_reason is the first of 'zero_points', 'after_cap', 'unchanged'.
    """
    reason = (
        F.when(~F.col("emitted_as_written"), F.lit("zero_points"))
        .when(~F.col("emitted_capped"), F.lit("after_cap"))
        .when(~F.col("emitted_on_change"), F.lit("unchanged"))
    )
    flags = [f"emitted_{m}" for m in MODES]
    return with_cap_flags(awards, cap, split).select(
        "seq", "key", "date", "steps", "points", *flags, reason.alias("drop_reason")
    )


def observe_point_checks(audit: DataFrame) -> DataFrame:
    """Attach counts before and after the point checks, gathered while the audit is read.

    The counts are collected from the tasks as a side result of whatever
    action reads the audit (``DataFrame.observe``), with no extra pass.
    """
    return audit.observe(
        "point_checks",
        F.count(F.lit(1)).alias("updates"),
        F.count(F.when(F.col("emitted_as_written"), 1)).alias("as_written"),
        F.count(F.when(F.col("emitted_capped"), 1)).alias("capped"),
        F.count(F.when(F.col("emitted_on_change"), 1)).alias("on_change"),
    )
