"""Mix sources to target weights by thresholds on a hash of the document.

Every document has a fixed random position (a hash of its id). A source takes
whole rounds of all its documents, then those below a threshold. The threshold
comes from sums of words by source and hash bucket: the bucket in which the
budget runs out is refined by the next bits of the hash until one document
remains. Nothing is sorted, and a larger budget takes all that a smaller one does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridewise.llm.frames import broadcast_if_small
from stridewise.session import materialize

#: Bits of the hash that one level of the histogram resolves, and all bits.
LEVEL_BITS, HASH_BITS = 12, 60

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def alternating_weights(sources: DataFrame, weights: tuple[float, ...] = (3, 1, 2)) -> DataFrame:
    """Give the distinct sources, in code point order with null last, the weights in turn.

    The window runs over one row per source, not over documents.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source", F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1).cast("double").alias("weight"))


def share_budget(sources: DataFrame, budget_ratio: float = 1.5, max_repeats: float = 2.0) -> DataFrame:
    """Targets per source: the budget by weight, none above max_repeats times its size.

    sources: source, source_size, weight (above 0). What a full source cannot take
    is shared again among the others by weight, until none is above its limit. The
    budget is budget_ratio times all sizes, or what the limits allow if that is less.
    Adds target.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    budget, level, full = min(budget_ratio, max_repeats) * total, 0.0, -1
    while True:
        is_full = F.col("weight") * level >= limit
        row = sources.agg(
            F.count_if(is_full).alias("full"),
            F.sum(F.when(is_full, limit).otherwise(0.0)).alias("taken"),
            F.sum(F.when(is_full, 0.0).otherwise(F.col("weight"))).alias("weight"),
        ).first()
        if row["full"] == full or not row["weight"]:
            return sources.withColumn("target", F.when(is_full, limit).otherwise(F.col("weight") * level))
        full, level = row["full"], max(level, (budget - row["taken"]) / row["weight"])


def _thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source with a rest beyond its whole rounds: below, the hash under which a document is taken once more.

    sized: source, size, hash. Each pass sums words by source and bucket, and keeps
    only the bucket in which the rest of the budget ends.
    """
    rest = F.col("target") - F.col("rounds") * F.col("source_size")
    state = targets.select("source", rest.alias("rest"), F.lit(0).cast("long").alias("prefix")).where("rest > 0")
    in_order = Window.partitionBy("source").orderBy("bucket")
    for shift in range(HASH_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        state = broadcast_if_small(materialize(state), "source")
        inside = sized.join(state.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("hash", shift + LEVEL_BITS) == F.col("prefix")))
        sums = inside.groupBy("source", F.shiftright("hash", shift).alias("bucket")).agg(F.sum("size").alias("words"), F.min("hash").alias("low"), F.max("hash").alias("high"), F.first("rest").alias("rest"))
        upto = sums.withColumn("upto", F.sum("words").over(in_order)).withColumn("before", F.col("upto") - F.col("words"))
        # The bucket in which the budget ends; where all fit, the last one.
        ends = upto.withColumn("last", F.max("bucket").over(Window.partitionBy("source"))).where(
            (F.col("before") <= F.col("rest")) & ((F.col("upto") > F.col("rest")) | (F.col("bucket") == F.col("last")))
        )
        state = materialize(ends.select("source", (F.col("rest") - F.col("before")).alias("rest"), F.col("bucket").alias("prefix"), "words", "low", "high"))
        if not state.where("low < high").limit(1).count():
            break
    # One document is left: it is taken if that comes nearer to the target.
    take = F.col("rest") * 2 > F.col("words")
    return state.select(F.col("source").alias("of"), F.when(take, F.col("high") + 1).otherwise(F.col("low")).alias("below"))


def _position(seed: int) -> Column:
    """The fixed random place of a document, of HASH_BITS bits."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 64 - HASH_BITS)


def plan_mix(sized: DataFrame, weights: DataFrame | None, budget_ratio: float, max_repeats: float) -> DataFrame:
    """Per source: of (the source), source_size, target, rounds, below. sized: source, size, hash."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = alternating_weights(sources) if weights is None else weights
    weighted = weighted.select(F.col("source").alias("of"), "weight")
    shared = share_budget(materialize(sources.join(weighted, F.col("source").eqNullSafe(F.col("of"))).drop("of")), budget_ratio, max_repeats)
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    targets = materialize(shared.withColumn("rounds", rounds))
    cuts = _thresholds(sized, targets)
    plan = targets.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left")
    plan = materialize(plan.select(F.col("source").alias("of"), "source_size", "target", "rounds", F.coalesce("below", F.lit(0)).alias("below")))
    return broadcast_if_small(plan, "of")


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, budget_ratio: float = 1.5, max_repeats: float = 2.0, seed: int = 11) -> DataFrame:
    """How often the mix takes each document.

    docs: doc_id, source, text. weights: source, weight (above 0) for every source;
    without it the sources weigh 3, 1, 2 in turn. Returns, for every row of docs:
    doc_id, source, size (words), source_size, target (words, its source's), copies.

    A null or empty text has size 0, a null source is a source of its own. Rows with
    the same doc_id share one position, so that they are taken together. An empty
    table gives an empty result.
    """
    sized = _sized(docs, seed)
    plan = plan_mix(sized, weights, budget_ratio, max_repeats)
    copies = plan["rounds"] + (F.col("hash") < plan["below"]).cast("int")
    return sized.join(plan, F.col("source").eqNullSafe(plan["of"])).select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))


def apply_mix(docs: DataFrame, weights: DataFrame | None = None, budget_ratio: float = 1.5, max_repeats: float = 2.0, seed: int = 11) -> DataFrame:
    """The mixed corpus: each row of docs as often as the mix takes it, with the columns of docs.

    Null texts, null sources, repeated ids and empty tables are treated as in mix_sources.
    """
    plan = plan_mix(_sized(docs, seed), weights, budget_ratio, max_repeats)
    copies = plan["rounds"] + (_position(seed) < plan["below"]).cast("int")
    row = F.struct(*(docs[c] for c in docs.columns))
    taken = docs.join(plan, docs["source"].eqNullSafe(plan["of"]))
    return taken.select(F.explode(F.array_repeat(row, copies)).alias("row")).select("row.*")


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    return materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _position(seed).alias("hash")))
