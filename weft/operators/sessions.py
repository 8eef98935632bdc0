"""Sessions: runs of times per key with no pause longer than a gap.

The times of one key are never sorted in one place. They are cut inside
buckets of time first, and the resulting pieces, of which a key has at most a
few per bucket whatever its traffic, are then chained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cut_pieces(rows: DataFrame, key: str, time: str, gap: int, bucket_size: int = 3600) -> DataFrame:
    """Add ``bucket`` and ``piece``: rows of one key and bucket with the same
    ``piece`` follow each other with no pause longer than ``gap``."""
    rows = rows.withColumn("bucket", F.floor(F.col(time) / bucket_size))
    order = Window.partitionBy(key, "bucket").orderBy(time)
    starts = F.coalesce(F.col(time) - F.lag(time).over(order) > gap, F.lit(True))
    return rows.withColumn("_new", starts.cast("int")).withColumn("piece", F.sum("_new").over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow))).drop("_new")


def chain_pieces(pieces: DataFrame, key: str, first: str, last: str, gap: int) -> DataFrame:
    """Number the ``session`` of each piece, given one row per piece with its
    ``first`` and ``last`` time."""
    order = Window.partitionBy(key).orderBy(first)
    starts = F.coalesce(F.col(first) - F.lag(last).over(order) > gap, F.lit(True))
    return pieces.withColumn("_new", starts.cast("int")).withColumn("session", F.sum("_new").over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow))).drop("_new")
