"""Reproducible random grouping of rows into small comma-joined groups.

Each entry gets a 64-bit hash of ``(seed, value, copy number)``. The top
bits pick a bucket, the hash orders entries inside the bucket, a run starts
at every entry whose low three bits are zero (one in eight), and runs are cut
every ``max_size`` entries. Everything depends only on the seed and the
multiset of values, never on partitioning or task order.

Repeated values are first counted, so a value held by a third of all rows is
one aggregated row; its copies are re-created in chunks spread over tasks,
each copy with its own number and therefore its own hash. Buckets are sized
from the row count so that each ordered bucket stays around one million rows
whatever the data volume.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TARGET_BUCKET_ROWS = 1 << 20
COPY_CHUNK = 100_000


def _copies(counts: DataFrame, chunk: int) -> DataFrame:
    """``(value, copy)`` for copy = 0..n-1 of every counted value."""
    small = counts.where(F.col("n") <= chunk).select(
        "value", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1)).alias("copy"))
    large = counts.where(F.col("n") > chunk).select(
        "value", "n", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("n") - 1) / chunk))).alias("c"))
    large = large.repartition("value", "c").select(
        "value", F.explode(F.sequence(F.col("c") * chunk,
                                      F.least(F.col("n"), (F.col("c") + 1) * chunk) - 1)).alias("copy"))
    return small.unionByName(large)


def bucket_bits_for(rows: int, target: int = TARGET_BUCKET_ROWS) -> int:
    """Hash bits for buckets of about ``target`` rows."""
    return max(0, math.ceil(math.log2(max(rows, 1) / target)))


def random_groups(values: DataFrame, value_col: str = "value", seed: int = 42, max_size: int = 5,
                  bucket_bits: int | None = None, sep: str = ",") -> DataFrame:
    """Groups of 1 to ``max_size`` values joined by ``sep``, column ``ids``.

    Every input row appears in exactly one group. ``bucket_bits`` fixes the
    number of buckets (2**bits); by default it follows the row count.
    """
    counts = values.groupBy(F.col(value_col).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    if bucket_bits is None:
        total = counts.agg(F.sum("n")).first()[0] or 0
        bucket_bits = bucket_bits_for(total)
    entries = _copies(counts, COPY_CHUNK)
    h = F.xxhash64(F.lit(seed), F.col("value"), F.col("copy"))
    bucket = F.shiftrightunsigned(h, 64 - bucket_bits) if bucket_bits > 0 else F.lit(0).cast("bigint")
    entries = entries.select("value", "copy", h.alias("h"), bucket.alias("bucket"))
    order = [F.col("h"), F.col("value"), F.col("copy")]
    in_bucket = Window.partitionBy("bucket").orderBy(*order)
    starts = ((F.col("h").bitwiseAND(F.lit(7))) == 0).cast("int")
    entries = entries.withColumn("run", F.sum(starts).over(
        in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    in_run = Window.partitionBy("bucket", "run").orderBy(*order)
    entries = entries.withColumn("group", F.floor((F.row_number().over(in_run) - 1) / max_size))
    grouped = entries.groupBy("bucket", "run", "group").agg(
        F.array_sort(F.collect_list(F.struct("h", "value", "copy"))).alias("_members"))
    return grouped.select(F.array_join(F.transform("_members", lambda m: m["value"]), sep).alias("ids"))
