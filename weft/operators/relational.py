"""Relational building blocks over DataFrames.

Rankings always carry a full tie-break, so a limit never depends on the order
in which tasks finish.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """The first ``k`` rows in ``order_by`` order. Spark plans it as a bounded
    top-k (each task keeps k rows) instead of a full sort."""
    return df.orderBy(*_cols(order_by)).limit(k)


def top_k_per_group(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str],
                    k: int, rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows of each group; ties are cut by ``order_by``.

    ``row_number() <= k`` lets Spark insert a group limit before the shuffle,
    so each task forwards at most k rows per group.
    """
    w = Window.partitionBy(*keys).orderBy(*_cols(order_by))
    name = rank_col or "_rank"
    ranked = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
    return ranked if rank_col else ranked.drop(name)


def with_share(df: DataFrame, count_col: str, total: DataFrame, total_col: str,
               name: str = "share") -> DataFrame:
    """Add ``count_col / total`` where ``total`` is a one-row aggregate. The
    total is a scalar subquery: it is computed once, and an exchange it
    shares with ``df`` is reused rather than run twice."""
    value = total.select(F.col(total_col)).scalar()
    return df.withColumn(name, F.try_divide(F.col(count_col).cast("double"), value))


def numbered(df: DataFrame, name: str) -> DataFrame:
    """Add the column ``name``: a whole number for every row, from 0 without
    gaps. The rows are checkpointed first, so the numbers never change. Only
    the row counts of the partitions are put in order, never the rows."""
    within = F.lit((1 << 33) - 1)
    rows = df.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_row", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
              .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    return (rows.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn(name, F.col("_start") + F.col("_row").bitwiseAND(within))
            .drop("_part", "_row", "_start"))


def remove_listed(tokens: Column, listed: Column) -> Column:
    """Drop the tokens that appear in the array ``listed``, keeping order and
    repeats (``array_except`` would also de-duplicate)."""
    return F.filter(tokens, lambda t: ~F.array_contains(listed, t))


def assert_present(df: DataFrame, cols: Sequence[str], what: str = "key") -> DataFrame:
    """Fail the job when a row has a NULL in any of ``cols``."""
    if not cols:
        return df
    missing = F.lit(False)
    for c in cols:
        missing = missing | F.col(c).isNull()
    check = F.when(missing, F.raise_error(F.lit(f"NULL {what} part in {', '.join(cols)}")))
    return df.where(F.coalesce(check.cast("boolean"), F.lit(True)))


def upsert_by_key(existing: DataFrame | None, incoming: DataFrame, key: Sequence[str],
                  order_by: Sequence[str] = ()) -> DataFrame:
    """One row per key after loading ``incoming`` over ``existing``.

    An incoming row replaces a stored row with an equal key. Among incoming
    rows sharing a key, the largest ``order_by`` value wins, then the largest
    remaining columns, so the result does not depend on task order. A NULL
    key part fails the load. The pick is a grouped ``max`` over a struct:
    it combines partially before the shuffle, so a key repeated a billion
    times costs no more memory than any other key.
    """
    key = list(key)
    cols = incoming.columns
    payload = [c for c in cols if c not in key]
    order_by = [c for c in order_by if c in payload]
    rest = [c for c in payload if c not in order_by]
    incoming = assert_present(incoming, key).withColumn("_version", F.lit(1))
    if existing is not None:
        stored = assert_present(existing.select(*cols), key).withColumn("_version", F.lit(0))
        incoming = stored.unionByName(incoming)
    if not payload:
        return incoming.select(*key).distinct()
    best = F.max(F.struct(F.col("_version"), *[F.col(c) for c in order_by + rest])).alias("_best")
    return (incoming.groupBy(*key).agg(best)
            .select(*[F.col(c) for c in key], *[F.col(f"_best.{c}").alias(c) for c in payload])
            .select(*cols))
