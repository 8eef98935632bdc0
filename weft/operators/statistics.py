"""Exact order statistics of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def median_per_group(rows: DataFrame, keys: Sequence[str], value: str, width: int) -> DataFrame:
    """The exact median of the whole-number column ``value`` per group, as
    ``median``: the middle value, or the mean of the two in the middle. NULL
    values are left out, and with them a group that has no others.

    Equal values are counted first. The counts of stretches of ``width`` then
    tell in which stretch a group's middle lies, and only that stretch is put
    in order, so no task ever holds a whole group.
    """
    keys = list(keys)
    counts = (rows.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).cast("bigint").alias("_value"))
              .agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_part", F.floor(F.col("_value") / width)))
    parts = counts.groupBy(*keys, "_part").agg(F.sum("_n").alias("_held"))
    upto = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (parts.withColumn("_below", F.sum("_held").over(upto) - F.col("_held"))
              .withColumn("_all", F.sum("_held").over(Window.partitionBy(*keys))))
    low, high = F.expr("(_all + 1) div 2"), F.expr("_all div 2 + 1")
    middle = placed.where((F.col("_below") < high) & (F.col("_below") + F.col("_held") >= low))
    inside = Window.partitionBy(*keys, "_part").orderBy("_value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = (counts.join(middle.drop("_held"), [*keys, "_part"])
              .withColumn("_last", F.col("_below") + F.sum("_n").over(inside))
              .withColumn("_first", F.col("_last") - F.col("_n") + 1))
    holds = lambda rank: (F.col("_first") <= rank) & (F.col("_last") >= rank)
    return ranked.groupBy(*keys).agg(
        ((F.max(F.when(holds(low), F.col("_value"))) + F.max(F.when(holds(high), F.col("_value")))) / 2)
        .alias("median"))
