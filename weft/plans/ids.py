"""Shuffle record ids into random comma-joined groups of one to five."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.scalar import strip_all
from weft.operators.grouping import random_groups
from weft.session import run_dir
from weft.sources.files import read_table


def shuffle_ids(ids: DataFrame, seed: int = 42, max_size: int = 5, id_col: str = "id",
                bucket_bits: int | None = None) -> DataFrame:
    """Trimmed, non-empty ids (repeats kept, case and '_' kept) in random
    groups of 1 to ``max_size``; the same seed gives the same groups."""
    entries = ids.select(strip_all(F.col(id_col)).alias("value")).where(F.length("value") > 0)
    return random_groups(entries, "value", seed=seed, max_size=max_size, bucket_bits=bucket_bits)


def run_shuffle_ids(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Write the groups as text lines and read them back."""
    out = run_dir(spark, "id-groups")
    shuffle_ids(read_table(spark, data_dir, "hex_ids", spread=True), seed=seed).write.mode("overwrite").text(out)
    return spark.read.text(out).withColumnRenamed("value", "ids")
