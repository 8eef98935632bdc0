"""Groups of near-identical documents from bottom-k sketches.

One hash function orders all word shingles, and a document keeps its smallest
hashes. Inverted lists over the kept hashes say which documents overlap, the
sketch of two documents' union estimates their similarity, and the full
shingle sets of the pairs that remain decide.

Documents with equal sets are one entry. The entries of a list are first
compared with a few of its members only, which joins most of a large group.
After that, only entries still in different groups are compared with each
other. Short lists give their pairs as rows; a long list is dealt over blocks
that bring their shingle sets along, and only links come out of a block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.llm.hashing import shingle_sets
from weft.llm.tokens import text_slices
from weft.operators.graph import weak_components
from weft.session import ensure_checkpoint_dir, run_dir

#: hashes kept for each document
SKETCH = 64
#: an estimate passes from this many hashes in common among the SKETCH smallest
#: of the union; a pair of similarity 0.75 has fewer once in 10^8 cases
LEAST_COMMON = 26
#: sets of this size or more are listed under each run of three neighbouring
#: hashes among their so many smallest, which keeps chance overlaps out; with k
#: hashes, a pair of similarity 0.75 has no run in common with a chance of
#: about 0.75^k
LEAST_FOR_RUNS = 49
#: orders in which lists choose the member that the others are compared with
CENTRE_ORDERS = 8
#: lists with more members are compared in blocks of about so many members, or
#: so many hashes in all their sets
LONG_LIST, LIST_BLOCK, BLOCK_HASHES = 32, 1024, 2_000_000
#: different hashes that are counted at once when two blocks are compared
COUNTED_HASHES = 4096


def _sketcher(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                sets = shingle_sets(part.column("text"), size)
                kept = [s[:SKETCH] for s in sets]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]),
                    _lists(kept)], names=["doc_id", "n_shingles", "digest", "sketch"])
    return sketch


def _set_writer(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), _lists(shingle_sets(part.column("text"), size))],
                    names=["doc_id", "shingles"])
    return sets


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                    pa.array(np.concatenate([*arrays, np.empty(0, np.int64)])))


def _listed(entries: DataFrame, percent: int) -> DataFrame:
    """``(key, single, doc_id, n_shingles)``: the lists each entry is on.

    Sets of up to ``SKETCH`` hashes that may have a partner below
    ``LEAST_FOR_RUNS`` are listed under single hashes.
    """
    runs = (entries.where(F.col("n_shingles") >= LEAST_FOR_RUNS)
            .select(F.explode(F.transform(
                F.sequence(F.lit(0), F.lit(LEAST_FOR_RUNS - 3)),
                lambda k: F.xxhash64(F.get("sketch", k), F.get("sketch", k + 1), F.get("sketch", k + 2))
            )).alias("key"), F.lit(False).alias("single"), "doc_id", "n_shingles"))
    singles = (entries.where(F.col("n_shingles") * percent < LEAST_FOR_RUNS * 100)
               .select(F.explode("sketch").alias("key"), F.lit(True).alias("single"),
                       "doc_id", "n_shingles"))
    return runs.unionByName(singles)


def _rarest_singles(members: DataFrame, percent: int) -> DataFrame:
    """Keep an entry only on its shortest single-hash lists: two sets that
    share ``percent`` of their hashes share one of the first n - needed + 1 of
    either, in any common order. Hashes on no other entry come first."""
    of_entry = Window.partitionBy("doc_id")
    needed = F.ceil(F.col("n_shingles") * percent / 100)
    singles = (members.where("single").withColumn("_shared", F.count("*").over(of_entry))
               .withColumn("_rank", F.row_number().over(of_entry.orderBy("members", "key")))
               .where(F.col("_rank") <= F.col("_shared") - needed + 1)
               .drop("_shared", "_rank"))
    return members.where(~F.col("single")).unionByName(singles)


def _similar_size(a: str, b: str, percent: int) -> Column:
    return ((100 * F.col(a) >= percent * F.col(b)) & (100 * F.col(b) >= percent * F.col(a)))


def _common_estimate(a: str, b: str) -> Column:
    """Of the smallest hashes of the union of two sketches, how many are in
    both. Sketches that hold their whole sets give the exact number."""
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, SKETCH)
    return F.size(F.array_intersect(union, F.array_intersect(a, b)))


def _promising(a: str, b: str, percent: int) -> Column:
    """True when two sketches leave the similarity possible. The kept hashes in
    common are never fewer than the estimate, and quicker to count."""
    enough = F.least(F.lit(LEAST_COMMON), F.ceil(F.least(F.size(a), F.size(b)) * (percent / 100)))
    return F.when(F.size(F.array_intersect(a, b)) >= enough, _common_estimate(a, b) >= enough).otherwise(False)


def _similar_sets(a: str, b: str, percent: int) -> Column:
    common = F.size(F.array_intersect(a, b))
    return common * (100 + percent) >= percent * (F.size(a) + F.size(b))


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(src, dst)`` whose full shingle sets are similar enough."""
    a = sets.select(F.col("doc_id").alias("src"), F.col("shingles").alias("_a"))
    b = sets.select(F.col("doc_id").alias("dst"), F.col("shingles").alias("_b"))
    return pairs.join(a, "src").join(b, "dst").where(_similar_sets("_a", "_b", percent)).select("src", "dst")


def _flat(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All hashes of some sets, and the position of the set of each."""
    return (np.concatenate([*sets, np.empty(0, np.int64)]),
            np.repeat(np.arange(len(sets)), [len(s) for s in sets]))


def _common_counts(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many hashes each set of ``a`` has in common with each of ``b``."""
    (hashes_a, rows_a), (hashes_b, rows_b) = _flat(a), _flat(b)
    shared = np.intersect1d(hashes_a, hashes_b)
    counts = np.zeros((len(a), len(b)), np.float32)
    for start in range(0, len(shared), COUNTED_HASHES):
        part = shared[start:start + COUNTED_HASHES]
        held = []
        for hashes, rows, size in ((hashes_a, rows_a, len(a)), (hashes_b, rows_b, len(b))):
            at = np.minimum(np.searchsorted(part, hashes), len(part) - 1)
            there = part[at] == hashes
            table = np.zeros((size, len(part)), np.float32)
            table[rows[there], at[there]] = 1
            held.append(table)
        counts += held[0] @ held[1].T
    return counts.astype(np.int64)


def _likely_by_sketch(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Which pairs the sketches of their unions leave possible. Up to the lower
    of two sketches' ends, both hold all hashes of their sets."""
    kept_a, kept_b = [s[:SKETCH] for s in a], [s[:SKETCH] for s in b]
    whole = np.iinfo(np.int64).max
    ends_a = np.array([s[SKETCH - 1] if len(s) > SKETCH else whole for s in a])
    ends_b = np.array([s[SKETCH - 1] if len(s) > SKETCH else whole for s in b])
    known = (np.array([np.searchsorted(s, ends_b, "right") for s in kept_a]).reshape(len(a), len(b))
             + np.array([np.searchsorted(s, ends_a, "right") for s in kept_b]).reshape(len(b), len(a)).T)
    common = _common_counts(kept_a, kept_b)
    return common * SKETCH >= LEAST_COMMON * (known - common)


def _block_links(percent: int):
    """Links between the members of two blocks of a list (or inside one) that
    are in different groups so far."""
    def links(table: pa.Table) -> pa.Table:
        doc_ids, group, block = (table.column(c).to_numpy() for c in ("doc_id", "component", "_block"))
        column = table.column("shingles").combine_chunks()
        ends, hashes = column.offsets.to_numpy(), column.values.to_numpy()
        first = np.flatnonzero(block == table.column("_i")[0].as_py())
        second = np.flatnonzero(block == table.column("_j")[0].as_py())
        a, b = ([hashes[ends[k]:ends[k + 1]] for k in rows] for rows in (first, second))
        likely = _likely_by_sketch(a, b) & (group[first][:, None] != group[second][None, :])
        left, right = np.flatnonzero(likely.any(axis=1)), np.flatnonzero(likely.any(axis=0))
        common = _common_counts([a[k] for k in left], [b[k] for k in right])
        sizes = (np.array([len(a[k]) for k in left], np.int64)[:, None]
                 + np.array([len(b[k]) for k in right], np.int64)[None, :])
        x, y = np.nonzero(likely[np.ix_(left, right)] & (common * (100 + percent) >= percent * sizes))
        src, dst = doc_ids[first[left[x]]], doc_ids[second[right[y]]]
        return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})
    return links


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 75) -> DataFrame:
    """The group of near duplicates of every row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked when their sets of lower-cased ``shingle_words``-
    word shingles have a Jaccard similarity of at least ``percent`` / 100; a
    group is all that links connect. Returns ``doc_id``, ``n_shingles`` (the
    set's size) and ``component_id``, the smallest ``doc_id`` of the group.

    A text with fewer words is one shingle. A NULL or wordless text has an
    empty set and is linked with nothing. Rows with the same ``doc_id`` count as
    one document that has the links of each; a row with a NULL ``doc_id`` is
    linked with nothing and gets a NULL group. Other columns are ignored; an
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select("doc_id", "text")
    base = run_dir(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.schema(df.schema).parquet(f"{base}/{name}")

    sketches = stored(docs.mapInArrow(
        _sketcher(shingle_words),
        "doc_id long, n_shingles long, digest binary, sketch array<long>"), "sketches")
    linkable = sketches.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    copies = linkable.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    entries = stored(linkable.join(copies, ["digest", "doc_id"], "left_semi").dropDuplicates(["digest", "doc_id"])
                     .select("doc_id", F.col("n_shingles").cast("int").alias("n_shingles"), "sketch"), "entries")

    keyed = _listed(entries, percent)
    order = F.hash(F.pmod("key", F.lit(CENTRE_ORDERS)), "doc_id")
    heads = (keyed.groupBy("key", "single")
             .agg(F.count("*").alias("members"), F.min(F.struct(order, "doc_id", "n_shingles")).alias("centre"))
             .where("members > 1"))
    members = stored(_rarest_singles(keyed.join(heads, ["key", "single"]), percent), "members")
    first = (members.where((F.col("doc_id") != F.col("centre.doc_id"))
                           & _similar_size("n_shingles", "centre.n_shingles", percent))
             .select(F.least("centre.doc_id", "doc_id").alias("src"),
                     F.greatest("centre.doc_id", "doc_id").alias("dst")).distinct())
    kept = entries.select("doc_id", "sketch")

    def promising(pairs: DataFrame) -> DataFrame:
        a = kept.select(F.col("doc_id").alias("src"), F.col("sketch").alias("_a"))
        b = kept.select(F.col("doc_id").alias("dst"), F.col("sketch").alias("_b"))
        return pairs.join(a, "src").join(b, "dst").where(_promising("_a", "_b", percent)).select("src", "dst")

    def shingles_of(wanted: DataFrame, name: str) -> DataFrame:
        # stored first, so that Spark knows the size of the ids when it plans the
        # join, and leaves the texts where they are if the ids are few
        return docs.join(stored(wanted.distinct(), f"{name}-ids"), "doc_id").mapInArrow(
            _set_writer(shingle_words), "doc_id long, shingles array<long>")

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        pairs = stored(pairs, f"{name}-pairs")
        sets = shingles_of(pairs.select(F.explode(F.array("src", "dst")).alias("doc_id")), name)
        return stored(_links(pairs, sets, percent), f"{name}-links")

    links = confirmed(promising(first), "first")
    groups = weak_components(links).withColumnRenamed("vertex", "doc_id")
    placed = members.drop("centre", "members").join(groups, "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    split = (placed.groupBy("key", "single")
             .agg(F.min("component").alias("_a"), F.max("component").alias("_b"), F.count("*").alias("members"),
                  F.sum("n_shingles").alias("hashes"))
             .where("_a < _b").drop("_a", "_b"))
    placed = stored(placed.join(split, ["key", "single"]), "placed")

    side_a, side_b = (placed.where(F.col("members") <= LONG_LIST).select(
        "key", "single", *(F.col(c).alias(f"{c}_{side}") for c in ("doc_id", "n_shingles", "component")))
        for side in "ab")
    short = (side_a.join(side_b, ["key", "single"])
             .where((F.col("component_a") < F.col("component_b"))
                    & _similar_size("n_shingles_a", "n_shingles_b", percent))
             .select(F.col("doc_id_a").alias("src"), F.col("doc_id_b").alias("dst")).distinct())
    rest = confirmed(promising(short), "rest")

    crowded = placed.where(F.col("members") > LONG_LIST)
    blocks = F.ceil(F.greatest(F.col("members") / LIST_BLOCK, F.col("hashes") / BLOCK_HASHES)).cast("int")
    dealt = (crowded.withColumn("_blocks", blocks)
             .withColumn("_block", F.pmod(F.xxhash64("doc_id"), F.col("_blocks")).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
             .select("key", "single", F.least("_block", "_other").alias("_i"),
                     F.greatest("_block", "_other").alias("_j"), "_block", "doc_id", "component"))
    in_blocks = stored(dealt.join(shingles_of(crowded.select("doc_id"), "crowded"), "doc_id")
                       .groupBy("key", "single", "_i", "_j")
                       .applyInArrow(_block_links(percent), "src long, dst long"), "block-links")

    same_text = linkable.join(copies.withColumnRenamed("doc_id", "src"), "digest").select(
        "src", F.col("doc_id").alias("dst"))
    final = weak_components(links.unionByName(rest).unionByName(in_blocks).unionByName(same_text))
    return (sketches.select("doc_id", "n_shingles")
            .join(final.withColumnRenamed("vertex", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def run_near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one
    that stays."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return near_duplicate_groups(docs).withColumn("kept", F.col("doc_id") == F.col("component_id"))
