"""The bucketed prefix scan against a brute-force computation in plain Python."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stridewise.operators import lateness as la
from stridewise.operators.scan import BUCKET, Scan, SeqBuckets, kth_smallest, plan_seq_buckets, prefix_scan


def brute(rows, inclusive):
    """Per row: running sum, max, first and last value of its group in seq order."""
    out = {}
    by_group = {}
    for r in sorted(rows, key=lambda r: r[1]):
        by_group.setdefault(r[0], []).append(r)
    for group_rows in by_group.values():
        for i, r in enumerate(group_rows):
            upto = group_rows[: i + 1] if inclusive else group_rows[:i]
            vals = [x[2] for x in upto if x[2] is not None]
            out[r[1]] = (
                sum(vals) if vals else 0,
                max(vals) if vals else None,
                vals[0] if vals else None,
                vals[-1] if vals else None,
            )
    return out


@pytest.mark.parametrize("split_above", [None, 70])
@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("inclusive", [True, False])
def test_prefix_scan_matches_brute_force(spark, seed, inclusive, split_above):
    rnd = random.Random(seed)
    groups = [("a", None), ("a", "x"), (None, None), ("b", "y")]
    seqs = rnd.sample(range(10_000), 300)
    rows = [
        (rnd.choice(groups), s, rnd.choice([None, rnd.randint(-50, 50), rnd.randint(-50, 50)]))
        for s in seqs
    ]
    df = spark.createDataFrame(
        [(g[0], g[1], s, v) for g, s, v in rows], "g1 string, g2 string, seq bigint, v int"
    ).withColumn("grp", F.struct("g1", "g2"))
    buckets = SeqBuckets(starts=tuple(range(0, 10_000, rnd.choice([1, 37, 500, 20_000]))))
    df = df.withColumn(BUCKET, buckets.of("seq"))
    v = F.col("v")
    scanned = prefix_scan(
        df,
        ["grp"],
        [
            Scan("s", "sum", v.cast("bigint"), inclusive),
            Scan("mx", "max", v, inclusive),
            Scan("f", "first", v, inclusive),
            Scan("l", "last", v, inclusive),
        ],
        split_above=split_above,
    )
    got = {r["seq"]: (r["s"], r["mx"], r["f"], r["l"]) for r in scanned.collect()}
    assert got == brute([((g[0], g[1]), s, val) for g, s, val in rows], inclusive)


def test_buckets_are_monotone_and_exact(spark):
    lo, width = 1_767_000_000_000_000_000, 13_581_581_659_001_001
    b = SeqBuckets(starts=tuple(lo + i * width for i in range(10)) + tuple(lo + 10 * width + 2 * i for i in range(10)))
    seqs = [lo, lo + width - 1, lo + width, lo + 5 * width + 7, lo - 1, lo + 10 * width + 3, lo + 12 * width]
    df = spark.createDataFrame([(s,) for s in seqs], "seq bigint").withColumn("b", b.of("seq"))
    assert [r["b"] for r in df.collect()] == [0, 0, 1, 5, 0, 11, 19]


def bucket_sizes(df, plan) -> list[int]:
    return [r["count"] for r in df.groupBy(plan.of("seq").alias("b")).count().orderBy("b").collect()]


def test_bucket_plan_spreads_small_inputs(spark):
    df = spark.range(0, 50_000).withColumnRenamed("id", "seq")
    sizes = bucket_sizes(df, plan_seq_buckets(df, rows_per_bucket=2_000_000, min_buckets=16))
    assert len(sizes) == 16 and max(sizes) < 1.1 * 50_000 / 16
    assert len(bucket_sizes(df, plan_seq_buckets(df, rows_per_bucket=2_000_000, min_buckets=16, min_rows=10_000))) == 5


@pytest.mark.parametrize("rows_per_bucket", [5_000, 200, 30])
def test_no_seqs_fill_a_bucket_with_twice_the_planned_rows(spark, rows_per_bucket):
    seq = F.when(F.col("id") < 40_000, F.col("id") + 10**15).otherwise(F.col("id") * 10**9 + 10**17)
    uneven = spark.range(0, 80_000).select(seq.alias("seq")).union(spark.sql("SELECT 1L UNION ALL SELECT 4000000000000000000L"))
    # Each row lies twice as far out as the one before, as far as 64 bits go, with a cluster at every such place.
    growing = spark.range(0, 80_000).select((F.pow(F.lit(2.0), F.col("id") % 62).cast("bigint") + F.col("id")).alias("seq"))
    for df in (uneven, growing):
        sizes = bucket_sizes(df, plan_seq_buckets(df, rows_per_bucket=rows_per_bucket))
        assert sum(sizes) == df.count() and max(sizes) <= 2 * rows_per_bucket


def test_kth_smallest_is_exact(spark):
    values = list(range(0, 3000, 3)) * 2
    df = spark.createDataFrame([(v,) for v in values], "seq bigint")
    buckets = SeqBuckets(starts=tuple(range(0, 9700, 97)))
    distinct = sorted(set(values))
    for k in (0, 1, 499, len(distinct) - 1):
        assert kth_smallest(df, "seq", k, buckets) == distinct[k]


@pytest.mark.parametrize("values", [[], [7], [1, 2], [9, 9, 9, 1, 4], list(range(0, 400, 4)) * 2])
def test_lower_median_counts_each_value_once(spark, values):
    df = spark.createDataFrame([(v,) for v in [*values, None]], "seq bigint")
    distinct = sorted(set(values))
    expected = distinct[(len(distinct) - 1) // 2] if distinct else None
    assert kth_smallest(df, "seq", None, SeqBuckets(starts=(0, 5, 100))) == expected


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_rows_are_shuffled_once(spark):
    """Only the windows need the rows themselves; carry-ins come from groups that are split."""
    rows = spark.range(100).select(F.col("id").alias("seq"), (F.col("id") % 3).alias("g"), F.lit(0).cast("long").alias(BUCKET))
    scanned = prefix_scan(rows, ["g"], [Scan("s", "sum", F.col("seq"))], split_above=10)
    assert optimized(scanned).count("RepartitionByExpression") == 1
    assert {r["seq"]: r["s"] for r in scanned.collect()} == {i: sum(range(i % 3, i + 1, 3)) for i in range(100)}


@pytest.mark.parametrize("grace_days", [0, 2, 30])
def test_grace_decision_without_stream_time_is_the_same_and_shuffles_no_steps(spark, grace_days):
    rng = random.Random(grace_days)
    first = dt.datetime(2026, 1, 1)
    rows = [(seq, rng.randrange(3), first + dt.timedelta(hours=seq // 2 - rng.choice([0, 1, 30, 800]))) for seq in range(2000)]
    steps = spark.createDataFrame(rows, "seq long, part int, dateOfRecording timestamp_ntz").withColumn(BUCKET, F.floor(F.col("seq") / 300))
    short = la.drop_late_steps(steps, grace_days, stream_time=False)
    assert "RepartitionByExpression" not in optimized(short)
    expected = la.drop_late_steps(steps, grace_days).drop("stream_time")
    assert short.columns == expected.columns
    assert sorted(short.collect()) == sorted(expected.collect())
    assert {r["kept"] for r in short.select("kept").distinct().collect()} == {True, False}
