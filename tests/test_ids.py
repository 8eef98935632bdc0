"""Laws of the random id grouping."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from weft.operators import grouping
from weft.plans import ids


def _groups(df):
    return [r.ids for r in df.collect()]


def _entries(groups):
    return collections.Counter(x for g in groups for x in g.split(","))


def test_every_entry_once_and_sizes(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/hex_ids.parquet")
    groups = _groups(ids.run_shuffle_ids(spark, sf001))
    want = collections.Counter(v.strip(" \t\r\n\f\v") for (v,) in raw.collect())
    want.pop("", None)
    assert _entries(groups) == want
    sizes = collections.Counter(len(g.split(",")) for g in groups)
    assert set(sizes) <= {1, 2, 3, 4, 5} and len(sizes) > 1


def test_same_seed_same_groups_any_partitioning(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/hex_ids.parquet")
    a = sorted(_groups(ids.shuffle_ids(raw.repartition(1), seed=7)))
    b = sorted(_groups(ids.shuffle_ids(raw.repartition(7), seed=7)))
    c = sorted(_groups(ids.shuffle_ids(raw, seed=8)))
    assert a == b
    assert a != c


def test_odd_ids(spark):
    # made-up ids: repeats, '_' inside, upper case, padding, blanks
    values = ["ab_cd", "ab_cd", "AB01", " x1 ", "", "   ", "x1", "q"]
    df = spark.createDataFrame([(v,) for v in values], "id string")
    got = _entries(_groups(ids.shuffle_ids(df, seed=1)))
    assert got == collections.Counter(["ab_cd", "ab_cd", "AB01", "x1", "x1", "q"])
    assert _groups(ids.shuffle_ids(spark.createDataFrame([], "id string"))) == []


def test_hot_value_is_spread_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(grouping, "COPY_CHUNK", 3)
    df = spark.range(50).select(F.when(F.col("id") < 40, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("id"))
    groups = _groups(ids.shuffle_ids(df, seed=3, bucket_bits=2))
    counts = _entries(groups)
    assert counts["hot"] == 40 and sum(counts.values()) == 50
    assert all(1 <= len(g.split(",")) <= 5 for g in groups)
