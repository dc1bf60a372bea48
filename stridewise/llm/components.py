"""Connected groups of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridewise.session import materialize


def _hang_on_least(links: DataFrame, keep_larger: bool) -> DataFrame:
    """Link the neighbours of each node to the least node of its neighbourhood.

    links: high, low (high > low). keep_larger: all larger neighbours are moved, else
    the smaller ones and the node itself.
    """
    if keep_larger:
        both = links.select(F.col("low").alias("node"), F.col("high").alias("near")).union(links.select(F.col("high").alias("node"), F.col("low").alias("near")))
    else:
        both = links.select(F.col("high").alias("node"), F.col("low").alias("near"))
    least = both.groupBy("node").agg(F.min("near").alias("least")).select(F.col("node").alias("of"), F.least("node", "least").alias("least"))
    moved = both.join(least, F.col("node") == F.col("of"))
    if keep_larger:
        moved = moved.where("near > node").select(F.col("near").alias("high"), F.col("least").alias("low"))
    else:
        moved = moved.select(F.col("near").alias("high"), F.col("least").alias("low")).union(least.select(F.col("of"), "least"))
    return moved.where("high > low").distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """node, component (its least node) for every node that has a link to another.

    Stars are built by turns around the least node of each neighbourhood, until nothing
    moves; the number of turns grows with the logarithm of the longest path. Minima are
    formed before each shuffle, and joins may split a node with very many links.
    """
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct()
    links, before = materialize(links), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        links = materialize(_hang_on_least(_hang_on_least(links, True), False))
    ends = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return ends.union(links.select("low", "low").distinct())
