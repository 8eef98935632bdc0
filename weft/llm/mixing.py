"""Mixing the sources of a corpus to target weights.

Each source gets a budget of words. Whole passes over a source come first;
what is left of the budget takes a weighted random sample without replacement
(Efraimidis and Spirakis, 2006): every document draws an exponential key, slower
for better documents, and the smallest keys are taken until the budget is full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.llm.quality import SYMBOLS, count_of, word_count
from weft.session import ensure_checkpoint_dir, run_dir

#: ranges of the sampling key in which words are summed before any are ordered
KEY_RANGES = 4096


def text_quality(text: Column) -> Column:
    """A sampling weight in (0, 1]: lower the more symbols stand beside words."""
    symbols = F.coalesce(count_of(text, SYMBOLS), F.lit(0))
    return 1 / (1 + symbols / F.greatest(word_count(text), F.lit(1)))


def _keys(docs: DataFrame, quality: Column, seed: int) -> dict[str, Column]:
    """``_size``, the sampling key ``_key`` and its range ``_range``. The key is
    drawn from the id and the text, so a rerun draws the same."""
    draw = F.call_function("shiftrightunsigned", F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(11))
    uniform = (draw + 0.5) / F.lit(float(1 << 53))
    key = -F.log(uniform) / quality
    return {"_size": word_count(F.col("text")), "_key": key,
            "_range": F.floor((1 - F.exp(-key)) * KEY_RANGES).cast("int")}


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float,
                   most_epochs: float) -> DataFrame:
    """Add ``target`` to ``(source, source_size)``: ``share`` of all words split
    by weight, no source above ``most_epochs`` times its size.

    ``weights`` go to the sources in code-point order (NULL last) and start
    again after the last. The excess of full sources goes to the others by
    weight, which fills all of them to one common level per unit of weight:
    the highest level reached when sources fill up in order.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cap = F.col("source_size") * most_epochs
    filling = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("_cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    return (sizes.withColumn("_weight", F.get(F.array(*map(F.lit, map(float, weights))), place % len(weights)))
            .withColumn("_cap", cap)
            .withColumn("_level", (F.sum("source_size").over(everything) * share - before) / open_weight)
            .withColumn("target", F.least("_cap", F.col("_weight") * F.max("_level").over(everything)))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                most_epochs: float = 2, quality: Column | None = None, seed: int = 17) -> DataFrame:
    """Choose how often the mix takes each row of ``docs`` (``doc_id``,
    ``text``, ``source``).

    Adds the column ``mix``: a struct of ``size`` (words), ``source_size``,
    ``target`` (of the source) and ``copies``. The words taken from a source come
    as near to its target as whole documents allow. A NULL text has no words; a
    NULL source is a source; rows equal in id and text are taken together. An
    empty table gives no rows; other columns stay, an old ``mix`` is replaced.

    No source is ever sorted as a whole: words are summed per key range, and
    only the range in which the budget ends is put in order.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    quality = text_quality(F.col("text")) if quality is None else quality
    keys = _keys(docs, quality, seed)
    drawn = docs.select("source", *(c.alias(n) for n, c in keys.items())).checkpoint()
    ranges = drawn.groupBy("source", "_range").agg(F.sum("_size").alias("_words"))
    sizes = ranges.groupBy("source").agg(F.sum("_words").alias("source_size"))
    budgets = source_targets(sizes, weights, share, most_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = (budgets.withColumn("_epochs", epochs.cast("int"))
               .withColumn("_rest", F.col("target") - F.col("_epochs") * F.col("source_size")))

    upto = F.sum("_words").over(Window.partitionBy("source").orderBy("_range"))
    last = (ranges.withColumn("_upto", upto).withColumnRenamed("source", "_source")
            .join(budgets, F.col("source").eqNullSafe(F.col("_source")))
            .where("_upto >= _rest").groupBy("source")
            .agg(F.min(F.struct("_range", (F.col("_upto") - F.col("_words")).alias("before"), "_rest")).alias("_end")))
    edge = (drawn.withColumnRenamed("source", "_source")
            .join(last, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_end._range"))))
    taken = F.col("_end.before") + F.sum("_size").over(Window.partitionBy("source").orderBy("_key"))
    cuts = (edge.withColumn("_miss", F.abs(taken - F.col("_end._rest")))
            .groupBy(F.col("source").alias("_source")).agg(
                F.min(F.struct("_miss", "_key")).alias("_best"), F.first("_end").alias("_end"))
            .select("_source", F.col("_end._range").alias("_last_range"),
                    F.when(F.col("_best._miss") < F.abs(F.col("_end.before") - F.col("_end._rest")),
                           F.col("_best._key")).otherwise(-1.0).alias("_last_key")))
    path = run_dir(spark, "mix")
    (budgets.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left")
     .select(F.col("source").alias("_source"), "source_size", "target", "_epochs", "_last_range", "_last_key")
     .write.parquet(path))
    plan = spark.read.parquet(path)  # its size is now known, so a small plan is broadcast

    whole = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("_row"), F.col("source").alias("_from"),
                        *(c.alias(n) for n, c in keys.items()))
    chosen = ((F.col("_range") < F.col("_last_range"))
              | ((F.col("_range") == F.col("_last_range")) & (F.col("_key") <= F.col("_last_key"))))
    copies = F.col("_epochs") + F.coalesce(chosen, F.lit(False)).cast("int")
    mix = F.struct(F.col("_size").alias("size"), "source_size", "target", copies.alias("copies"))
    return (whole.join(plan, F.col("_from").eqNullSafe(F.col("_source")))
            .select(*[F.col("_row")[c].alias(c) for c in docs.columns if c != "mix"], mix.alias("mix")))


def repeat_as_mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every row as often as it is taken, in the columns of ``docs``."""
    mixed = mix_sources(docs, **options).where("mix.copies > 0")
    return (mixed.withColumn("mix", F.explode(F.sequence(F.lit(1), F.col("mix.copies"))))
            .select(*docs.columns))


def run_source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the mix takes of every document."""
    mixed = mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.size") * F.col("mix.copies")).alias("taken"))
