"""Scoring daily totals against the steps-to-points bands.

A band (stepsFrom, stepsTo] matches a total T when stepsFrom < T <= stepsTo:
the lower edge is excluded, the upper included. Matching bands are walked in
ascending rule-key order (keys compared as UTF-8 bytes); the first with
points >= 0 wins, else the last match, else no match gives ``no_match_points``
and a lower bound of -1.

The band table is configuration: it grows with edits, not with the readings.
Records that repeat a band unchanged are folded together where the log is
read. A few bands are written into the query plan as a chain of comparisons,
so scoring is a projection with no join and no shuffle of the facts. More than
that are looked up in an index (see :mod:`band_index`) that Spark brings to
every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridewise.functions.text import award_reason
from stridewise.operators.band_index import score_with_index
from stridewise.operators.customers import latest_by_key

#: Bands that are written into a plan at most.
FEW = 100

RULE_STRUCT = "struct<key:string,stepsFrom:int,stepsTo:int,points:int>"


def current_rules(point_bands: DataFrame) -> DataFrame:
    """The current band table: the latest record per non-null rule key."""
    return latest_by_key(point_bands.select("key", "seq", "stepsFrom", "stepsTo", "points")).select(
        "key", "seq", "stepsFrom", "stepsTo", "points"
    )


def rule_versions(point_bands: DataFrame) -> DataFrame:
    """Every rule record with the seq of the next record of its key, and whether it changed."""
    w = Window.partitionBy("key").orderBy("seq")
    prev = [F.lag(c).over(w) for c in ("stepsFrom", "stepsTo", "points")]
    first = F.lag("seq").over(w).isNull()
    changed = first
    for c, p in zip(("stepsFrom", "stepsTo", "points"), prev):
        changed = changed | ~F.col(c).eqNullSafe(p)
    return point_bands.where(F.col("key").isNotNull()).select(
        "key",
        "seq",
        "stepsFrom",
        "stepsTo",
        "points",
        F.lead("seq").over(w).alias("valid_to_seq"),
        changed.alias("changed"),
    )


def _key_order(rows: list) -> list:
    """Rows sorted by rule key as UTF-8 bytes, then by seq."""
    return sorted(rows, key=lambda r: (r["key"].encode("utf-8"), r["seq"]))


class BandTable:
    """The distinct band records. A few are held in key-byte order as expressions over readings."""

    def __init__(self, bands: DataFrame, with_validity: bool = False):
        self.bands, self.with_validity = bands, with_validity
        rows = bands.limit(FEW + 1).collect()
        self.rows = _key_order(rows) if len(rows) <= FEW else None

    def attach(self, totals: DataFrame) -> DataFrame:
        """Add the chosen band (stepsFrom, points) as ``__band``; null where none matches."""
        if self.rows is None:
            return score_with_index(totals, self.bands, self.with_validity)
        return totals.withColumn("__band", self.choose())

    def literal(self) -> Column:
        """The bands as an array column."""
        items = [
            F.struct(
                F.lit(r["key"]).cast("string").alias("key"),
                F.lit(r["stepsFrom"]).cast("int").alias("stepsFrom"),
                F.lit(r["stepsTo"]).cast("int").alias("stepsTo"),
                F.lit(r["points"]).cast("int").alias("points"),
            )
            for r in self.rows
        ]
        return F.array(*items).cast(f"array<{RULE_STRUCT}>")

    def _branch(self, r) -> str:
        cond = f"steps > {r['stepsFrom']} AND steps <= {r['stepsTo']}"
        if self.with_validity:
            cond += f" AND seq > {r['seq']}L"
            if r["next_seq"] is not None:
                cond += f" AND seq <= {r['next_seq']}L"
        points = "NULL" if r["points"] is None else r["points"]
        return f"WHEN {cond} THEN named_struct('stepsFrom', {r['stepsFrom']}, 'points', CAST({points} AS INT))"

    def choose(self) -> Column:
        """The chosen band (stepsFrom, points) of a row's ``steps`` (and ``seq``), or null when none matches."""
        bounded = [r for r in self.rows if r["stepsFrom"] is not None and r["stepsTo"] is not None]
        first = [r for r in bounded if r["points"] is not None and r["points"] >= 0]
        last = [r for r in reversed(bounded) if r["points"] is None or r["points"] < 0]
        if not bounded:
            return F.lit(None).cast("struct<stepsFrom:int,points:int>")
        return F.expr(f"CASE {' '.join(self._branch(r) for r in first + last)} END")


def load_current_rules(point_bands: DataFrame) -> BandTable:
    """The current bands, ready for scoring."""
    return BandTable(current_rules(point_bands))


def rule_changes(point_bands: DataFrame) -> DataFrame:
    """Every change of a band with the seq of its next change; repeats of an unchanged band count as one."""
    until = F.lead("seq").over(Window.partitionBy("key").orderBy("seq"))
    changes = rule_versions(point_bands).where("changed").withColumn("next_seq", until)
    return changes.select("key", "seq", "next_seq", "stepsFrom", "stepsTo", "points")


def load_rule_history(point_bands: DataFrame) -> BandTable:
    """Every change of a band with the seq range in which it held, ready for scoring."""
    return BandTable(rule_changes(point_bands), with_validity=True)


def matching(total: Column, rules: Column) -> Column:
    """Bands whose half-open range (stepsFrom, stepsTo] holds the total, in key order."""
    return F.filter(rules, lambda r: (r["stepsFrom"] < total) & (total <= r["stepsTo"]))


def score_columns(band: Column, no_match_points: int = -1) -> list[Column]:
    """points and reason of a total given its chosen band."""
    points = F.coalesce(band["points"], F.lit(no_match_points)).cast("int")
    lower = F.coalesce(band["stepsFrom"], F.lit(-1))
    return [points.alias("points"), award_reason(lower).alias("reason")]


def score_by_band(totals: DataFrame, rules: BandTable, no_match_points: int = -1) -> DataFrame:
    """Add points and reason to each running total, scored on the given bands."""
    with_band = rules.attach(totals)
    return with_band.select(*totals.columns, *score_columns(F.col("__band"), no_match_points))


def score_with_rule_history(totals: DataFrame, history: BandTable, no_match_points: int = -1) -> DataFrame:
    """Score each total on the bands in force when its step arrived."""
    with_band = history.attach(totals)
    return with_band.select(*totals.columns, *score_columns(F.col("__band"), no_match_points))


def band_membership(totals: DataFrame, rules: BandTable) -> DataFrame:
    """One row per running total and current band it falls in."""
    if rules.rows is None:
        inside = (F.col("stepsFrom") < F.col("steps")) & (F.col("steps") <= F.col("stepsTo"))
        bands = rules.bands.select(F.col("key").alias("rule_key"), "stepsFrom", "stepsTo", "points")
        return totals.select("seq", "steps").join(bands, inside).drop("steps")
    return totals.select("seq", F.explode(matching(F.col("steps"), rules.literal())).alias("r")).select(
        "seq",
        F.col("r.key").alias("rule_key"),
        F.col("r.stepsFrom").alias("stepsFrom"),
        F.col("r.stepsTo").alias("stepsTo"),
        F.col("r.points").alias("points"),
    )


def check_band_rules(rules: DataFrame) -> DataFrame:
    """Overlapping, empty and negative bands in the current table.

    The bands are compared with each other; they never grow with the facts.
    """
    a = rules.alias("a")
    b = rules.alias("b")
    overlap = (
        a.join(
            b,
            (F.col("a.key") < F.col("b.key"))
            & F.col("a.stepsFrom").isNotNull() & F.col("a.stepsTo").isNotNull()
            & F.col("b.stepsFrom").isNotNull() & F.col("b.stepsTo").isNotNull()
            & (F.greatest(F.col("a.stepsFrom"), F.col("b.stepsFrom")) < F.least(F.col("a.stepsTo"), F.col("b.stepsTo"))),
            "inner",
        )
        .select(F.lit("overlap").alias("kind"), F.col("a.key").alias("rule_key"), F.col("b.key").alias("other_key"))
    )
    empty = rules.where(F.col("stepsTo") <= F.col("stepsFrom")).select(
        F.lit("empty").alias("kind"), F.col("key").alias("rule_key"), F.lit(None).cast("string").alias("other_key")
    )
    negative = rules.where(F.col("points") < 0).select(
        F.lit("negative").alias("kind"), F.col("key").alias("rule_key"), F.lit(None).cast("string").alias("other_key")
    )
    return overlap.unionByName(empty).unionByName(negative)
