"""Skew-safe ordered scans over arrival order.

Many results of the job are prefix aggregates in arrival (seq) order: the
stream time of a source partition, the running total of a person's day, the
first customer of a day, whether a cap was already reached. A plain window
``partitionBy(group).orderBy(seq)`` puts each group into one task, and here a
group can be a whole source partition or a person holding a third of all rows.

Instead, rows are cut into buckets of consecutive seq values. A scan then runs
in three steps, none of which holds a whole group in one task:

1. aggregate each (group, bucket) -- a normal grouped aggregate with map-side
   combine;
2. turn those per-bucket figures into a carry-in from all earlier buckets, with
   a window over the small per-bucket table;
3. join the carry-in back on (group, bucket) to the prefixes computed with a
   window inside each bucket, which holds at most about ``rows_per_bucket``
   rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "sb"
#: The scan bucket of groups that are not split. They need no carry-in.
WHOLE = -1


#: At most so many buckets are cut by quantiles of all rows; beyond it each of these is cut by its own.
FIRST_CUT = 1024


@dataclass(frozen=True)
class SeqBuckets:
    """Arrival-order buckets: numbers that never fall as seq grows.

    ``starts`` are the first seqs of the buckets in ascending order; lower seqs
    belong to bucket 0. ``rows`` is the planned number of step rows per bucket;
    a group with more rows than that is "hot".
    """

    starts: tuple[int, ...]
    rows: int = 0

    def of(self, seq: str = "seq") -> Column:
        """Bucket number of a seq column, found by halving."""
        n = len(self.starts)
        halves = [str(2**i) for i in reversed(range((n - 1).bit_length()))]
        if not halves:
            return F.lit(0).cast("bigint")
        # One text literal, which the optimizer turns into an array once.
        starts = f"CAST(split('{','.join(map(str, self.starts))}', ',') AS ARRAY<BIGINT>)"
        further = f"at + half < {n} AND {starts}[at + half] <= `{seq}`"
        return F.expr(f"aggregate(array({','.join(halves)}), 0, (at, half) -> IF({further}, at + half, at))").cast("bigint")


def plan_seq_buckets(
    df: DataFrame, rows_per_bucket: int, seq: str = "seq", min_buckets: int = 1, min_rows: int = 1000
) -> SeqBuckets:
    """Cut arrivals into buckets of about ``rows_per_bucket`` rows.

    There are at least about ``min_buckets`` buckets (so an ordered scan over
    one group still uses every core) unless that would leave fewer than
    ``min_rows`` rows in a bucket. Buckets begin at quantiles of seq, so gaps,
    clusters and outlying seqs leave them even: none holds twice the planned
    rows, unless one seq alone does.
    """
    shares = [k / FIRST_CUT for k in range(FIRST_CUT)]
    row = df.agg(F.percentile_approx(seq, shares, 20 * FIRST_CUT).alias("q"), F.count(seq).alias("n")).first()
    if row is None or not row["n"]:
        return SeqBuckets(starts=(0,))
    n, quantiles = row["n"], row["q"]
    buckets = max(1, -(-n // max(1, rows_per_bucket)), min(min_buckets, n // max(1, min_rows)))
    # Every k-th quantile, or all of them: a choice between would leave a few buckets twice as large as others.
    first = buckets if 2 * buckets <= FIRST_CUT else FIRST_CUT
    starts = {quantiles[round(k * FIRST_CUT / first)] for k in range(first)}
    if buckets > first:
        # Quantiles within each of the first buckets; one number per bucket reaches the driver.
        pieces = -(-buckets // first)
        inner = F.percentile_approx(seq, [k / pieces for k in range(1, pieces)], 20 * pieces)
        coarse = SeqBuckets(tuple(sorted(starts))).of(seq)
        for part in df.where(F.col(seq).isNotNull()).groupBy(coarse.alias("b")).agg(inner.alias("q")).collect():
            starts.update(part["q"])
    return SeqBuckets(tuple(sorted(starts)), max(1, n // buckets))


@dataclass(frozen=True)
class Scan:
    """One prefix aggregate.

    kind: 'sum', 'max', 'min', 'first' (value of the lowest order among non-null
    values) or 'last' (value of the highest order among non-null values).
    inclusive: whether the current row takes part in its own prefix.
    """

    name: str
    kind: str
    value: Column
    inclusive: bool = True


def _bucket_agg(s: Scan, v: Column, order: Column) -> Column:
    if s.kind == "sum":
        return F.sum(v)
    if s.kind == "max":
        return F.max(v)
    if s.kind == "min":
        return F.min(v)
    if s.kind == "first":
        return F.min_by(v, F.when(v.isNotNull(), order))
    if s.kind == "last":
        return F.max_by(v, F.when(v.isNotNull(), order))
    raise ValueError(f"unknown scan kind {s.kind}")


def _carry(s: Scan, b: Column, w) -> Column:
    if s.kind == "sum":
        return F.sum(b).over(w)
    if s.kind == "max":
        return F.max(b).over(w)
    if s.kind == "min":
        return F.min(b).over(w)
    if s.kind == "first":
        return F.first(b, ignorenulls=True).over(w)
    return F.last(b, ignorenulls=True).over(w)


def _within(s: Scan, v: Column, w) -> Column:
    if s.kind == "sum":
        return F.sum(v).over(w)
    if s.kind == "max":
        return F.max(v).over(w)
    if s.kind == "min":
        return F.min(v).over(w)
    if s.kind == "first":
        return F.first(v, ignorenulls=True).over(w)
    return F.last(v, ignorenulls=True).over(w)


def _combine(s: Scan, carry: Column, within: Column) -> Column:
    if s.kind == "sum":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(within, F.lit(0))
    if s.kind == "max":
        return F.greatest(carry, within)
    if s.kind == "min":
        return F.least(carry, within)
    if s.kind == "first":
        return F.coalesce(carry, within)
    return F.coalesce(within, carry)


def split_args(buckets: SeqBuckets | None) -> dict:
    """Arguments of :func:`prefix_scan` that split only the hot groups of a bucket plan."""
    return {} if buckets is None else {"split_above": buckets.rows}


def _split_hot_groups(df: DataFrame, group: list[str], bucket: str, split_above: int) -> tuple[DataFrame, str]:
    """Keep arrival buckets only for groups larger than ``split_above`` rows.

    Other groups scan as a single bucket, so a normal person-day does not
    fragment into many tiny buckets. The hot groups number at most
    rows / ``split_above``, the planned number of buckets, so their list is broadcast.
    """
    counts = df.groupBy(*group).agg(F.count(F.lit(1)).alias("__n"))
    hot = counts.where(F.col("__n") > split_above).select(*group, F.lit(True).alias("__hot"))
    marked = df.join(F.broadcast(hot), on=group, how="left")
    effective = F.when(F.col("__hot"), F.col(bucket)).otherwise(F.lit(WHOLE).cast("bigint"))
    return marked.withColumn("__scan_bucket", effective).drop("__hot"), "__scan_bucket"


def prefix_scan(
    df: DataFrame,
    group: list[str],
    scans: list[Scan],
    order: str = "seq",
    bucket: str = BUCKET,
    split_above: int | None = None,
) -> DataFrame:
    """Add prefix aggregates over ``order`` within each group, skew-safely.

    ``df`` must carry the bucket column, derived from ``order`` with a
    monotone :class:`SeqBuckets`. Group columns must be non-null (wrap nullable
    ones into a struct, whose fields compare null-safely). With
    ``split_above``, only groups with more rows than that are split by bucket.

    No task holds more than one bucket of a group. The within-bucket windows
    and the per-bucket aggregates each read the input, so materialize an
    expensive one first. Only the windows shuffle the rows themselves.
    """
    columns, split = df.columns, df
    if split_above is not None:
        df, bucket = _split_hot_groups(df, group, bucket, split_above)
        split = df.where(F.col(bucket) != WHOLE)
    vals = {s.name: f"__v_{s.name}" for s in scans}
    values = [s.value.alias(vals[s.name]) for s in scans]
    # The values follow from the rows, so they are derived after the shuffle and do not widen it.
    base = df.repartition(*group, bucket).select("*", *values)
    order_col = F.col(order)

    inside = Window.partitionBy(*group, bucket).orderBy(order)
    incl = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    excl = inside.rowsBetween(Window.unboundedPreceding, -1)
    within = base.select(
        *columns,
        *([bucket] if bucket not in columns else []),
        *[
            _within(s, F.col(vals[s.name]), incl if s.inclusive else excl).alias(f"__w_{s.name}")
            for s in scans
        ],
    )

    per_bucket = split.select("*", *values).groupBy(*group, bucket).agg(
        *[_bucket_agg(s, F.col(vals[s.name]), order_col).alias(f"__b_{s.name}") for s in scans]
    )
    before = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carries = per_bucket.select(
        *group,
        bucket,
        *[_carry(s, F.col(f"__b_{s.name}"), before).alias(f"__c_{s.name}") for s in scans],
    )

    joined = within.join(carries, on=[*group, bucket], how="inner" if split_above is None else "left")
    return joined.select(
        *columns,
        *[_combine(s, F.col(f"__c_{s.name}"), F.col(f"__w_{s.name}")).alias(s.name) for s in scans],
    )


def kth_smallest(values: DataFrame, column: str, k: int | None, buckets: SeqBuckets) -> int | None:
    """The k-th smallest (0-based) distinct value of an integer column, exactly; the lower median if k is None.

    Counts per bucket locate the bucket holding position k; only that bucket
    (about ``rows_per_bucket`` values) is ranked. Nothing else reaches the driver.
    """
    distinct = values.select(F.col(column).alias("v")).where(F.col("v").isNotNull()).distinct()
    with_b = distinct.withColumn(BUCKET, buckets.of("v"))
    counts = sorted(with_b.groupBy(BUCKET).count().collect())
    place = (sum(n for _, n in counts) - 1) // 2 if k is None else k
    for bucket, n in counts:
        if place < n:
            break
        place -= n
    else:
        return None
    ranked = with_b.where(F.col(BUCKET) == bucket).withColumn("r", F.row_number().over(Window.orderBy("v")) - 1)
    row = ranked.where(F.col("r") == place).first()
    return None if row is None else int(row["v"])
