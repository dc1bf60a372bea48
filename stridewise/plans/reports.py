"""Reports over the award pipeline: daily, monthly, per policy and per tier."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridewise.functions.text import cap_state_key
from stridewise.functions.time import day_basic, event_millis, noon_epoch_millis, utc_day


def awards_outside_policy_dates(awards: DataFrame) -> DataFrame:
    """Awards dated before the pinned policy starts or after it ends."""
    start, end = F.col("policy.effectiveFrom"), F.col("policy.effectiveTo")
    outside = (start.isNotNull() & (F.col("date") < start)) | (end.isNotNull() & (F.col("date") > end))
    return awards.where(outside).select(
        "seq",
        "key",
        F.col("policy.policyId").alias("policyId"),
        "date",
        start.alias("effectiveFrom"),
        end.alias("effectiveTo"),
        "points",
    )


def daily_active_persons(kept: DataFrame) -> DataFrame:
    """Per day: insured persons with accepted steps, readings and steps.

    The distinct count is planned as a two-level aggregate (per day and person,
    then per day), so it combines map-side.
    """
    return kept.groupBy("date").agg(
        F.countDistinct("key").alias("persons"),
        F.count("*").alias("readings"),
        F.sum(F.col("stepsCount").cast("bigint")).cast("bigint").alias("steps"),
    )


def policy_daily_points(daily_points: DataFrame) -> DataFrame:
    """Points per policy and day from the final daily awards; null policy ids group together."""
    pos = F.col("points") > 0
    return daily_points.groupBy(F.col("policy.policyId").alias("policyId"), "date").agg(
        F.count("*").alias("persons"),
        F.coalesce(F.sum(F.when(pos, F.col("points").cast("bigint"))), F.lit(0)).cast("bigint").alias("award_points"),
        F.count(F.when(F.col("points") == -1, 1)).alias("no_match"),
    )


def person_monthly_points(daily_points: DataFrame) -> DataFrame:
    """Each person's awarded days, points and steps per calendar month."""
    pos = F.col("points") > 0
    return daily_points.groupBy("key", F.trunc("date", "month").alias("month")).agg(
        F.count(F.when(pos, 1)).alias("days_awarded"),
        F.coalesce(F.sum(F.when(pos, F.col("points").cast("bigint"))), F.lit(0)).cast("bigint").alias("points"),
        F.sum("steps").cast("bigint").alias("steps"),
    )


def points_tier_distribution(daily_points: DataFrame) -> DataFrame:
    """Number of persons per day and points value."""
    return daily_points.groupBy("date", "points").agg(F.count("*").alias("persons"))


def top_daily_steppers(daily_totals: DataFrame, k: int = 10, spread: int = 64) -> DataFrame:
    """The k highest final totals each day, ties at the k-th place kept.

    Two phases so that a day's persons never sit in one task: each day is
    split into ``spread`` hash groups of persons, each keeps its own top k by
    rank (a superset of the day's top k), and only those candidates are ranked
    per day. A row ranks within its hash group no worse than within its day,
    so no true member of the top k is lost, and every row above a candidate is
    itself a candidate, so the final ranks are exact.
    """
    sub = F.pmod(F.xxhash64("key"), F.lit(spread))
    local = Window.partitionBy("date", "__sub").orderBy(F.col("steps").desc())
    candidates = (
        daily_totals.select("date", "key", "steps", sub.alias("__sub"))
        .withColumn("__r", F.rank().over(local))
        .where(F.col("__r") <= k)
    )
    day = Window.partitionBy("date").orderBy(F.col("steps").desc())
    return (
        candidates.withColumn("rank", F.rank().over(day).cast("int"))
        .where(F.col("rank") <= k)
        .select("date", "key", "steps", "rank")
    )


def award_overcount(awards: DataFrame, daily_points: DataFrame) -> DataFrame:
    """Per person and day: award rows, their summed points, and the day's final points."""
    per_day = awards.groupBy("key", "date").agg(
        F.count("*").alias("update_rows"),
        F.sum(F.col("points").cast("bigint")).cast("bigint").alias("update_points"),
    )
    final = daily_points.select("key", "date", F.col("points").alias("final_points"))
    return per_day.join(final, ["key", "date"], "left").select(
        "key", "date", "update_rows", "update_points", F.coalesce("final_points", F.lit(0)).cast("int").alias("final_points")
    )


def cap_state_keys(awards: DataFrame) -> DataFrame:
    """Distinct daily cap states of the awards with their display key."""
    return (
        awards.select(
            F.col("policy.policyId").alias("policyId"), F.col("customer.entityId").alias("entityId"), "date"
        )
        .distinct()
        .withColumn("state_key", cap_state_key("policyId", "entityId", "date"))
    )


def noon_millis_by_day(awards: DataFrame, zone: str = "UTC") -> DataFrame:
    """Epoch milliseconds of local noon in ``zone`` on each award day."""
    return awards.select("date").distinct().withColumn("noon_millis", noon_epoch_millis("date", zone))


def scalar_expressions(enriched: DataFrame) -> DataFrame:
    """The job's scalar conversions evaluated on every enriched step."""
    day = utc_day("dateOfRecording")
    return enriched.select(
        "seq",
        event_millis("dateOfRecording").alias("event_millis"),
        day.alias("day"),
        day_basic(day).alias("day_basic"),
        cap_state_key(F.col("policy.policyId"), F.col("entity.entityId"), day).alias("cap_state_key"),
        F.col("stepsCount").cast("bigint").alias("steps_long"),
    )
