"""Benchmark passages in a corpus, found by a set join on their rarest words.

Every item of the benchmark is cut into windows, and a window occurs in a
document when all its word shingles do, in order. Shingles are put in order of
rarity in the corpus; as all of them must be there, the rarest one alone has
to be joined. It fixes where the window would start, the document's length
tells whether it fits, and the words themselves decide.

The documents are read twice: once for the shingles that the benchmark has
too, once for the words of the documents that have a candidate. Everything is
done with Spark's own functions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.session import run_dir

#: ASCII characters that are neither letters nor digits
NOT_IN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: str | Column) -> Column:
    """The words of a text, A-Z read as a-z: runs of ASCII letters and digits
    and of any characters beyond ASCII. A NULL text has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, NOT_IN_WORDS), "")


def _shingle(words: str, start: Column, size: int) -> Column:
    """A hash of ``size`` neighbouring words."""
    return F.xxhash64(F.lit(size), *[F.get(words, start + k) for k in range(size)])


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """``item_id, phrase, length``: the distinct runs of ``window`` words of each
    item, space-joined. An item of fewer words, but some, is one window."""
    cut = items.select("item_id", words_of("text").alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window))
    return (cut.select("item_id", "words", length.alias("length"),
                       F.explode(F.sequence(F.lit(1), F.size("words") - length + 1)).alias("_at"))
            .select("item_id", F.array_join(F.slice("words", F.col("_at"), F.col("length")), " ").alias("phrase"),
                    "length").distinct())


def _rarest(windows: DataFrame, shingles: DataFrame, seen: DataFrame) -> DataFrame:
    """``shingle, offset, phrase, length``: each window under its rarest
    shingle. Windows with a shingle that no document has are left out."""
    counts = seen.groupBy("shingle").agg(F.count(F.lit(1)).alias("_n"))
    rarest = (shingles.join(counts, "shingle", "left").groupBy("phrase")
              .agg(F.min(F.struct(F.coalesce("_n", F.lit(0)).alias("n"), "offset", "shingle")).alias("_key"))
              .where("_key.n > 0"))
    return rarest.join(windows, "phrase").select("_key.shingle", "_key.offset", "phrase", "length")


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = 10, shingle: int = 5) -> DataFrame:
    """What each row of ``docs`` (``doc_id``, ``text``) shares with the
    benchmark ``items`` (``item_id``, ``text``).

    A window is ``window`` neighbouring words of an item, or all of a shorter
    one. Returns ``doc_id, n_words, n_hit`` (words inside any occurrence of a
    window), ``n_items`` and ``items`` (the items with an occurring window, as
    sorted text; an item whose id is NULL marks words but is not listed).

    A NULL text has no words. Rows that repeat a ``doc_id``, also a NULL one,
    are judged apart, and equal rows alike. Other columns are ignored. Without
    items nothing is hit; without documents there are no rows.
    """
    spark = docs.sparkSession
    base = run_dir(spark, "benchmark-hits")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.schema(df.schema).parquet(f"{base}/{name}")

    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("digest"))
    row = F.struct("doc_id", "digest").alias("row")
    windows = stored(item_windows(items, window), "windows")
    phrases = windows.select("phrase", "length").distinct()
    cut = phrases.select("phrase", F.split("phrase", " ").alias("words"),
                         F.least("length", F.lit(shingle)).alias("size"))
    # at most ``shingle`` different sizes; windows of full length have one
    sizes = sorted(r["size"] for r in cut.select("size").distinct().collect())
    shingles = None
    for size in sizes:
        places = cut.where(F.col("size") == size).select(
            "phrase", "words", F.explode(F.sequence(F.lit(0), F.size("words") - size)).alias("offset"))
        places = places.select("phrase", "offset", _shingle("words", F.col("offset"), size).alias("shingle"))
        shingles = places if shingles is None else shingles.unionByName(places)
    counted = docs.select("doc_id", "digest", F.size(words_of("text")).cast("long").alias("n_words"))
    if shingles is None:
        return counted.select("doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"),
                              F.lit(0).cast("long").alias("n_items"), F.array().cast("array<string>").alias("items"))
    shingles = stored(shingles, "shingles")

    positions = (docs.select("doc_id", "digest", words_of("text").alias("words"))
                 .select("doc_id", "digest", "words", F.size("words").alias("n"), F.posexplode("words").alias("at", "_w")))
    fits = [F.when(F.col("at") + size <= F.col("n"), _shingle("words", F.col("at"), size)) for size in sizes]
    found = fits[0] if len(fits) == 1 else F.explode(F.array(*fits))
    seen = stored(positions.select("doc_id", "digest", "n", "at", found.alias("shingle"))
                  .join(shingles.select("shingle").distinct(), "shingle", "left_semi"), "seen")

    start = F.col("at") - F.col("offset")
    candidates = (seen.join(_rarest(phrases, shingles, seen), "shingle")
                  .where((start >= 0) & (start + F.col("length") <= F.col("n")))
                  .groupBy(row).agg(F.sort_array(F.collect_list(F.struct(
                      start.alias("start"), (start + F.col("length")).alias("end"), "phrase"))).alias("places")))
    same = lambda p: F.array_join(F.slice("words", p["start"] + 1, p["end"] - p["start"]), " ") == p["phrase"]
    more = lambda done, p: F.struct(
        (done["hit"] + F.greatest(F.lit(0), p["end"] - F.greatest(done["end"], p["start"]))).alias("hit"),
        F.greatest(done["end"], p["end"]).alias("end"))
    hits = stored(docs.select(row, "text").join(candidates, "row").dropDuplicates(["row"])
                  .select("row", words_of("text").alias("words"), "places")
                  .select("row", F.filter("places", same).alias("places")).where(F.size("places") > 0)
                  .select("row", F.aggregate("places", F.struct(F.lit(0).alias("hit"), F.lit(0).alias("end")), more)["hit"]
                          .cast("long").alias("n_hit"),
                          F.array_distinct(F.col("places.phrase")).alias("phrases")), "hits")
    listed = (hits.select("row", F.explode("phrases").alias("phrase")).join(windows, "phrase")
              .groupBy("row").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    marked = hits.select("row", "n_hit").join(listed, "row")
    return (counted.withColumn("row", row).join(marked, "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                    F.coalesce("items", F.array()).alias("items")))


def run_benchmark_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much of them."""
    hits = benchmark_hits(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                          spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return hits.select("doc_id", "n_words", "n_hit", "n_items",
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))
