"""Number rows in order without gaps, without bringing them into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridewise.session import materialize


def number_rows(df: DataFrame, order: list[str], group: list[str] | None = None, name: str = "place") -> DataFrame:
    """Add the place of each row in its group, from 0, and the group's number of rows as ``<name>_of``.

    Rows are sorted in ranges of group and order, so that a large group spreads over
    many tasks; a small table of the ranges then tells how many rows of the group lie
    before each. Nulls come first. The result is a lineage cut, which pins the numbers.
    """
    keys = [F.struct(*group).alias("__group")] if group else [F.lit(0).alias("__group")]
    ranged = df.select("*", *keys).repartitionByRange("__group", *order).sortWithinPartitions("__group", *order)
    pinned = materialize(ranged.select("*", F.spark_partition_id().alias("__range"), F.monotonically_increasing_id().alias("__at")))
    ranges = pinned.groupBy("__group", "__range").agg(F.min("__at").alias("__first"), F.count("*").alias("__rows"))
    whole = Window.partitionBy("__group")
    before = F.sum("__rows").over(whole.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.select(
        "__group", "__range", (F.coalesce(before, F.lit(0)) - F.col("__first")).alias("__shift"), F.sum("__rows").over(whole).alias(f"{name}_of")
    )
    numbered = pinned.join(starts, ["__group", "__range"])
    return numbered.select(*df.columns, (F.col("__at") + F.col("__shift")).alias(name), f"{name}_of")
