"""Points as amounts: the ledger of changes, the recount of each day, and what a rule change does.

Negative points mean "no award" and are worth 0 here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridewise.functions.time import utc_day
from stridewise.operators.scan import Scan, SeqBuckets, prefix_scan, split_args
from stridewise.operators.scoring import BandTable, rule_changes, score_by_band
from stridewise.session import materialize


def worth(points: Column) -> Column:
    """What points are worth: never below 0, and 0 for none."""
    return F.greatest(F.coalesce(points, F.lit(0)), F.lit(0)).cast("int")


def points_ledger(scored: DataFrame, split: SeqBuckets | None = None) -> DataFrame:
    """One entry for every update that changes what its day is worth, with the person's balance.

    ``scored`` holds the scored running totals. Entries of a day add up to its
    final worth, so the ledger can be summed over any set of persons and days.
    """
    updates = materialize(
        scored.select("seq", "key", "date", "steps", worth(F.col("points")).alias("points_after"), "sb")
    )
    before = Scan("__before", "last", F.col("points_after"), inclusive=False)
    known = prefix_scan(updates, ["key", "date"], [before], **split_args(split))
    entries = materialize(
        known.withColumn("points_before", F.coalesce("__before", F.lit(0)))
        .withColumn("change", F.col("points_after") - F.col("points_before"))
        .where(F.col("change") != 0)
        .drop("__before")
    )
    balance = Scan("balance", "sum", F.col("change").cast("bigint"))
    return prefix_scan(entries, ["key"], [balance], **split_args(split)).select(
        "seq", "key", "date", "steps", "points_before", "points_after", "change", "balance"
    )


def _worth_of(totals: DataFrame, steps: str, name: str, rules: BandTable) -> DataFrame:
    """Add what the total in column ``steps`` is worth on the given bands; a missing total is worth 0."""
    scored = score_by_band(totals.withColumnRenamed(steps, "steps"), rules)
    return scored.withColumn(name, worth(F.when(F.col("steps").isNotNull(), F.col("points")))).drop(
        "points", "reason"
    ).withColumnRenamed("steps", steps)


def recount_daily_points(
    valid: DataFrame, gated: DataFrame, customers: DataFrame, rules: BandTable
) -> DataFrame:
    """Days whose awarded points differ from those of a full recount, with the steps that explain it.

    ``valid`` holds the valid steps, one per seq, and ``gated`` the enriched
    ones with their grace decision. The recount takes every valid step of a
    present customer however late it came, and counts a re-sent reading once.
    All three inputs are reduced to persons and days before they are joined.
    """
    readings = valid.groupBy("key", "entityId", "dateOfRecording", "stepsCount").agg(F.count("*").alias("copies"))
    recount = readings.groupBy("key", utc_day("dateOfRecording").alias("date")).agg(
        F.sum(F.col("stepsCount").cast("bigint")).alias("recount_steps"),
        F.sum("copies").alias("__valid"),
        F.sum(F.col("copies") - 1).alias("resent"),
    )
    awarded = gated.groupBy("key", "date").agg(
        F.sum(F.when(F.col("kept"), F.col("stepsCount").cast("bigint"))).alias("awarded_steps"),
        F.count("*").alias("__enriched"),
        F.count(F.when(~F.col("kept"), 1)).alias("late"),
    )
    days = recount.join(customers.select("key"), "key", "left_semi").join(awarded, ["key", "date"], "left")
    both = _worth_of(
        _worth_of(days, "awarded_steps", "awarded_points", rules), "recount_steps", "recount_points", rules
    )
    return both.where(F.col("awarded_points") != F.col("recount_points")).select(
        "key",
        "date",
        "awarded_steps",
        "recount_steps",
        "awarded_points",
        "recount_points",
        (F.col("__valid") - F.coalesce("__enriched", F.lit(0))).alias("unmatched"),
        F.coalesce("late", F.lit(0)).cast("bigint").alias("late"),
        "resent",
    )


def grace_period_impact(gated: DataFrame, rules: BandTable) -> DataFrame:
    """What each length of the grace period costs in late steps and wrong points.

    ``gated`` holds all enriched steps with their stream time. A step needs as many days of
    grace as stream time was past its day. Each person and day is reduced to one total per
    need; what a longer period adds then follows from sums over the needs, one row for each.
    """
    need = F.greatest(F.date_diff(utc_day("stream_time"), F.col("date")), F.lit(0))
    parts = gated.groupBy("key", "date", need.alias("grace_days")).agg(
        F.sum(F.col("stepsCount").cast("bigint")).alias("steps"), F.count("*").alias("readings")
    )
    day = Window.partitionBy("key", "date")
    so_far = day.orderBy("grace_days")
    scored = _worth_of(parts.withColumn("steps", F.sum("steps").over(so_far)), "steps", "worth", rules)
    before = F.coalesce(F.lag("worth").over(so_far), F.lit(0))
    compared = scored.withColumn("before", before).withColumn("full", F.max_by("worth", "grace_days").over(day))

    def mended(wrong_before: Column, wrong_now: Column) -> Column:
        return F.sum(wrong_before.cast("bigint") - wrong_now.cast("bigint"))

    per_need = compared.groupBy("grace_days").agg(
        F.sum("readings").alias("readings"),
        F.sum((F.col("worth") - F.col("before")).cast("bigint")).alias("gained"),
        mended(F.col("before") < F.col("full"), F.col("worth") < F.col("full")).alias("short"),
        mended(F.col("before") > F.col("full"), F.col("worth") > F.col("full")).alias("over"),
    )
    none = gated.sparkSession.range(1).select(F.lit(0).alias("grace_days"), *[F.lit(0).cast("bigint").alias(c) for c in per_need.columns[1:]])
    needs = per_need.unionByName(none).groupBy("grace_days").agg(*[F.sum(c).alias(c) for c in per_need.columns[1:]])
    # One row per number of days from here on.
    by_length = Window.orderBy("grace_days")
    longer = by_length.rowsBetween(1, Window.unboundedFollowing)

    def still(name: str) -> Column:
        return F.coalesce(F.sum(name).over(longer), F.lit(0))

    return needs.select(
        "grace_days",
        still("readings").alias("late"),
        F.sum("gained").over(by_length).alias("points"),
        still("short").alias("days_short"),
        still("over").alias("days_over"),
    )


def rule_change_impact(daily_totals: DataFrame, point_bands: DataFrame) -> DataFrame:
    """What every change of a band does to the points of all persons and days.

    Totals between two neighbouring upper or lower edges of any band ever
    recorded always score alike, so they are counted once per such range. A
    change then touches only the ranges its band covers, and the sums before
    and after it follow from adding up the differences in order.
    """
    changes = materialize(rule_changes(point_bands).withColumnRenamed("key", "rule_key"))
    edges = changes.select(F.explode(F.array("stepsFrom", "stepsTo")).alias("edge")).where("edge IS NOT NULL").distinct()
    known = F.array(*[F.lit(r["edge"]) for r in edges.orderBy("edge").collect()]).cast("array<int>")

    # A range is named by its upper edge; totals above every edge match no band.
    edge = F.array_min(F.filter(known, lambda e: e >= F.col("steps")))
    days = materialize(
        daily_totals.select("key", edge.alias("edge"))
        .where("edge IS NOT NULL")
        .groupBy("key", "edge")
        .agg(F.count("*").alias("days"))
    )

    covering = edges.join(changes, (F.col("stepsFrom") < F.col("edge")) & (F.col("edge") <= F.col("stepsTo")))
    moments = covering.select("edge", F.explode(F.array("seq", "next_seq")).alias("at")).where("at IS NOT NULL").distinct()
    in_force = (F.col("seq") <= F.col("at")) & (F.col("next_seq").isNull() | (F.col("next_seq") > F.col("at")))
    first_award = F.min_by(F.when(in_force, F.col("points")), F.when(in_force & (F.col("points") >= 0), F.col("rule_key")))
    by_time = Window.partitionBy("edge").orderBy("at")
    effects = (
        moments.join(covering, "edge")
        .groupBy("edge", "at")
        .agg(worth(first_award).alias("after"))
        .withColumn("change", F.col("after") - F.coalesce(F.lag("after").over(by_time), F.lit(0)))
        .where(F.col("change") != 0)
        .select("edge", F.col("at").alias("seq"), "change")
    )

    per_edge = days.groupBy("edge").agg(F.sum("days").alias("days"))
    sums = (
        effects.join(per_edge, "edge")
        .groupBy("seq")
        .agg(
            F.sum(F.when(F.col("change") > 0, F.col("days"))).alias("days_raised"),
            F.sum(F.when(F.col("change") < 0, F.col("days"))).alias("days_lowered"),
            F.sum(F.col("change") * F.col("days")).alias("change"),
        )
    )
    persons = effects.join(days, "edge").groupBy("seq").agg(F.countDistinct("key").alias("persons"))

    def or_zero(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("bigint")

    after = F.sum(or_zero("change")).over(Window.orderBy("seq"))
    return (
        changes.select("seq", "rule_key")
        .join(sums, "seq", "left")
        .join(persons, "seq", "left")
        .select(
            "seq",
            "rule_key",
            or_zero("days_raised").alias("days_raised"),
            or_zero("days_lowered").alias("days_lowered"),
            or_zero("persons").alias("persons"),
            (after - or_zero("change")).alias("points_before"),
            after.alias("points_after"),
        )
    )
