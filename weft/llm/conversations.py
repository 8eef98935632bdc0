"""A prefix trie of conversations: which openings many of them share.

Each conversation is the row of its turn ids. Spark deals the rows out by
range, so the conversations that share an opening lie next to each other. A
task numbers the turns of its range, pads the rows to matrices and puts them in
order; where a column differs from the row above, or any column before it does,
a node starts. Sums between these starts then give every node of every depth.

Only the openings of a range's first and last row can go on in other ranges.
Their sums are added up by Spark, less what two neighbouring ranges both
counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.session import run_dir

#: bytes of a turn's id, from the SHA-256 of its role and text
ID_BYTES = 16
#: turns in one range, about; a task holds some 100 bytes for each
RANGE_TURNS = 1_000_000
#: columns of a padded matrix; longer conversations take several
MATRIX_COLUMNS = 32
#: characters by which turns of one number, conversation and role are ordered
#: before their ids are
TIE_CHARACTERS = 32

WORD = r"[^\x20\x09-\x0D]+"
NO_ENDS = hashlib.sha256().hexdigest()


def conversation_rows(turns: DataFrame) -> DataFrame:
    """``conv_id, turns``: each conversation's turns in order, as ``id`` and
    number of ``words``. Only ids and counts are shuffled, never whole texts."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn_id = F.unhex(F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256),
                                  1, 2 * ID_BYTES))
    listed = F.struct("turn", role.alias("role"), F.substring(text, 1, TIE_CHARACTERS).alias("head"),
                      turn_id.alias("id"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    return (turns.where(F.col("conv_id").isNotNull()).groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(listed)).alias("turns"))
            .select("conv_id", F.arrays_zip(F.col("turns.id").alias("id"), F.col("turns.words").alias("words"))
                    .alias("turns")))


class _Range:
    """The conversations of one range in order: by their turns, then by id."""

    def __init__(self, table: pa.Table):
        paths = table.column("path").combine_chunks().cast(pa.large_binary())
        self.raw = b"".join(paths.to_pylist())
        lengths = np.array([len(p) for p in paths.to_pylist()], np.int64) // ID_BYTES
        first = np.cumsum(lengths) - lengths
        convs = table.column("conv_id").to_numpy()
        self.word_sums = np.concatenate([[0], np.cumsum(table.column("words").combine_chunks().flatten().to_numpy())])
        # number the turns in the order of their ids, from 1; 0 pads
        halves = np.frombuffer(self.raw, ">u8").reshape(-1, 2)
        by_id = np.lexsort((halves[:, 1], halves[:, 0]))
        new = np.ones(len(by_id), np.int64)
        new[1:] = (halves[by_id[1:]] != halves[by_id[:-1]]).any(axis=1)
        numbers = np.empty(len(by_id) + 1, np.int64)
        numbers[by_id], numbers[-1] = np.cumsum(new), 0

        def matrix(rows: np.ndarray, column: int) -> np.ndarray:
            at = np.arange(column, column + MATRIX_COLUMNS)
            return numbers[np.where(at < lengths[rows, None], first[rows, None] + at, -1)]

        order = np.argsort(convs, kind="stable")
        windows = range(0, int(lengths.max(initial=0)), MATRIX_COLUMNS)
        for column in reversed(windows):
            # conversations that have ended keep their order and come first
            longer = lengths[order] > column
            rows = order[longer]
            order = np.concatenate([order[~longer], rows[np.lexsort(matrix(rows, column).T[::-1])]])
        self.lengths, self.first, self.convs = lengths[order], first[order], convs[order]
        #: turns that each conversation shares with the one above it
        self.shared = np.zeros(len(order), np.int64)
        going = np.arange(1, len(order))
        for column in windows:
            going = going[self.lengths[going] > column]
            changed = matrix(order[going], column) != matrix(order[going - 1], column)
            same = (~np.logical_or.accumulate(changed, axis=1)).sum(axis=1)
            self.shared[going] += same
            going = going[same == MATRIX_COLUMNS]
        self.shared = np.minimum(self.shared, self.lengths)
        self.shared[:1] = -1

    def path(self, row: int) -> bytes:
        start = self.first[row] * ID_BYTES
        return self.raw[start:start + self.lengths[row] * ID_BYTES]

    def words(self, row: int) -> list[int]:
        start = self.first[row]
        return np.diff(self.word_sums[start:start + self.lengths[row] + 1]).tolist()


def opening_keys(path: bytes) -> list[bytes]:
    """A digest of each opening of a conversation, from no turn to all."""
    digest = hashlib.blake2b(digest_size=16)
    keys = [digest.digest()]
    for at in range(0, len(path), ID_BYTES):
        digest.update(path[at:at + ID_BYTES])
        keys.append(digest.copy().digest())
    return keys


#: nodes inside a range are complete but for ``parent_conv_id`` where
#: ``parent_key`` is set; those with a ``key`` may go on in other ranges
NODES = pa.schema([
    ("part", pa.int32()), ("depth", pa.int64()), ("key", pa.binary()), ("parent_key", pa.binary()),
    ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
    ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()), ("ends", pa.string()),
    ("first_path", pa.binary()), ("first_words", pa.list_(pa.int64())), ("last_path", pa.binary())])
NODES_DDL = ("part int, depth long, key binary, parent_key binary, conv_id long, parent_conv_id long, n_convs long, "
             "n_children long, n_leaves long, saved_tokens long, ends_sha256 string, ends string, "
             "first_path binary, first_words array<long>, last_path binary")


def _range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of one range, and a row with its first and last conversation."""
    held = [batch for batch in batches if batch.num_rows]
    if not held:
        return
    part = TaskContext.get().partitionId()
    rows = _Range(pa.Table.from_batches(held))
    last = len(rows.convs) - 1
    first_keys, last_keys = opening_keys(rows.path(0)), opening_keys(rows.path(last))
    is_leaf = np.append(rows.shared[1:] < rows.lengths[:-1], True)
    names = [str(c) for c in rows.convs.tolist()]
    here = np.arange(last + 1)
    above, above_open = np.empty(0, np.int64), np.empty(0, bool)
    above_convs = np.empty(0, np.int64)
    out: list[pa.RecordBatch] = []
    for depth in range(int(rows.lengths.max()) + 1):
        here = here[rows.lengths[here] >= depth]
        shared = rows.shared[here]
        at = np.flatnonzero(shared < depth)
        starts = here[at]
        total = lambda values: np.add.reduceat(values.astype(np.int64), at)
        base = rows.first[here]
        saved = np.where(shared >= depth, rows.word_sums[base + np.maximum(shared, 0)]
                         - rows.word_sums[base + max(depth - 1, 0)], 0)
        convs = np.minimum.reduceat(rows.convs[here], at)
        is_open = (starts == 0) | ((np.arange(len(at)) == len(at) - 1) & (here[-1] == last))
        keys = lambda begins, level: [first_keys[level] if b == 0 else last_keys[level] for b in begins]
        ended = total(rows.lengths[here] == depth).tolist()
        ends = [",".join(names[s:s + n]) if n else "" for s, n in zip(starts.tolist(), ended)]
        parents = np.searchsorted(above, starts, "right") - 1 if depth else None
        parent_convs = pa.nulls(len(at), pa.int64())
        parent_keys: list[bytes | None] = [None] * len(at)
        if depth:
            unknown = above_open[parents]
            parent_convs = pa.array(above_convs[parents], mask=unknown)
            for k, begin in zip(np.flatnonzero(unknown).tolist(), above[parents[unknown]].tolist()):
                parent_keys[k] = first_keys[depth - 1] if begin == 0 else last_keys[depth - 1]
        node_keys: list[bytes | None] = [None] * len(at)
        for k, key in zip(np.flatnonzero(is_open).tolist(), keys(starts[is_open].tolist(), depth)):
            node_keys[k] = key
        out.append(pa.RecordBatch.from_arrays([
            pa.array([part] * len(at), pa.int32()), pa.array([depth] * len(at), pa.int64()),
            pa.array(node_keys, pa.binary()), pa.array(parent_keys, pa.binary()), pa.array(convs), parent_convs,
            pa.array(np.diff(at, append=len(here))), pa.array(total((shared <= depth) & (rows.lengths[here] > depth))),
            pa.array(total(is_leaf[here])), pa.array(total(saved)),
            pa.array([None if o else hashlib.sha256(e.encode()).hexdigest() if e else NO_ENDS
                      for o, e in zip(is_open.tolist(), ends)], pa.string()),
            pa.array([e if o else None for o, e in zip(is_open.tolist(), ends)], pa.string()),
            pa.nulls(len(at), pa.binary()), pa.nulls(len(at), pa.list_(pa.int64())), pa.nulls(len(at), pa.binary())],
            schema=NODES))
        above, above_open, above_convs = starts, is_open, convs
    border = {"part": part, "first_path": rows.path(0), "first_words": rows.words(0), "last_path": rows.path(last)}
    out.append(pa.RecordBatch.from_pylist([border], schema=NODES))
    yield from pa.Table.from_batches(out).combine_chunks().to_batches(max_chunksize=100_000)


def _counted_twice(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For two neighbouring ranges, what the openings that they share have too
    much or too little when each range is counted alone."""
    for frame in frames:
        for last, first, words in zip(frame["last_path"], frame["next_path"], frame["next_words"]):
            most = min(len(last), len(first)) // ID_BYTES
            shared = next((k for k in range(most) if last[k * ID_BYTES:(k + 1) * ID_BYTES]
                           != first[k * ID_BYTES:(k + 1) * ID_BYTES]), most)
            sums = np.concatenate([[0], np.cumsum(words)]).astype(np.int64)
            depth = np.arange(shared + 1)
            yield pd.DataFrame({
                "key": opening_keys(first[:shared * ID_BYTES]), "n_children": -(depth < shared).astype(np.int64),
                "n_leaves": -int(shared * ID_BYTES == len(last)),
                "saved_tokens": sums[shared] - sums[np.maximum(depth - 1, 0)]})


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each key over its texts, which come in order."""
    key, digest = None, hashlib.sha256()

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])],
                                          names=["key", "ends_sha256"])

    for batch in batches:
        for new_key, text in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if new_key != key:
                if key is not None:
                    yield done()
                key, digest = new_key, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(text.encode())
    if key is not None:
        yield done()


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for every distinct opening of ``conversations`` (``conv_id``
    and ``turns``, an array of structs with the 16-byte ``id`` and the number
    of ``words`` of each turn), from the empty one down.

    Returns ``conv_id`` (the smallest with this opening), ``depth`` (turns),
    ``parent_conv_id`` (that of the opening without its last turn; NULL at the
    root), ``n_convs``, ``n_children``, ``n_leaves`` (openings below or here
    that none continues), ``saved_tokens`` (words that need not be read again
    when each opening below or here is read once) and ``ends_sha256`` (of the
    ascending, comma-joined ids that end here).

    A conversation without turns ends at the root. Repeated rows count each
    time. An empty table gives no rows. A task holds the ids of one range of
    conversations, never their texts.
    """
    spark = conversations.sparkSession
    base = run_dir(spark, "trie")
    rows = conversations.select("conv_id", F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["id"])), ""))
                                .alias("path"), F.col("turns.words").cast("array<long>").alias("words"))
    rows.write.parquet(f"{base}/rows")
    rows = spark.read.schema(rows.schema).parquet(f"{base}/rows")
    turns = rows.agg(F.sum(F.size("words"))).first()[0] or 0
    ranges = max(turns // RANGE_TURNS + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    (rows.repartitionByRange(ranges, "path", "conv_id").mapInArrow(_range_nodes, NODES_DDL)
     .write.parquet(f"{base}/nodes"))
    nodes = spark.read.schema(NODES_DDL).parquet(f"{base}/nodes")

    inside = nodes.where(F.col("key").isNull() & F.col("depth").isNotNull())
    across = nodes.where(F.col("key").isNotNull())
    in_order = Window.orderBy("part")  # one row for each range
    borders = (nodes.where(F.col("last_path").isNotNull())
               .select("last_path", F.lead("first_path").over(in_order).alias("next_path"),
                       F.lead("first_words").over(in_order).alias("next_words")).where(F.col("next_path").isNotNull()))
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    twice = borders.mapInPandas(_counted_twice, "key binary, n_children long, n_leaves long, saved_tokens long")
    added = (across.select("key", "depth", "parent_key", "conv_id", *sums)
             .unionByName(twice, allowMissingColumns=True).groupBy("key")
             .agg(F.max("depth").alias("depth"), F.max("parent_key").alias("parent_key"),
                  F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in sums]))
    ends = (across.where("ends != ''").select("key", "part", "ends").repartition("key")
            .sortWithinPartitions("key", "part").mapInArrow(_hash_ends, "key binary, ends_sha256 string"))
    added.join(ends, "key", "left").write.parquet(f"{base}/across")
    whole = spark.read.schema("key binary, depth long, parent_key binary, conv_id long, n_convs long, "
                              "n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
                              ).parquet(f"{base}/across")

    parents = whole.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    # joined by range as well, so that an opening with very many continuations is spread
    of_range = across.select("part", F.col("key").alias("parent_key")).distinct().join(parents, "parent_key")
    columns = ["conv_id", "depth", "parent_conv_id", *sums, "ends_sha256"]
    below = (inside.join(of_range, ["part", "parent_key"], "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_parent")).select(*columns))
    top = (whole.join(parents, "parent_key", "left").withColumnRenamed("_parent", "parent_conv_id")
           .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS))).select(*columns))
    return below.unionByName(top)


def branched(conversations: DataFrame, family: int = 20, most: int = 4) -> DataFrame:
    """Let conversations start alike, as branches of one session do.

    The first ``h`` turns of conversation c are replaced by those of the first
    of its ``family`` ids, c - c % family, with h = crc32(c) % ``most``. If
    that one is shorter, all its turns are taken; if it is not there, none.
    """
    heads = (conversations.where(F.col("conv_id") % family == 0)
             .select(F.col("conv_id").alias("_first"), F.slice("turns", 1, most - 1).alias("_head")))
    own = conversations.withColumn("_first", F.col("conv_id") - F.col("conv_id") % family)
    taken = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % most).cast("int")
    head = F.slice(F.coalesce("_head", F.slice("turns", 1, 0)), F.lit(1), taken)
    rest = F.slice("turns", taken + 1, F.greatest(F.size("turns") - taken, F.lit(0)))
    return own.join(heads, "_first", "left").select("conv_id", F.concat(head, rest).alias("turns"))


def run_conversation_trie(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shared openings of the conversations, branched by families of ids."""
    turns = spark.read.parquet(f"{sf_dir}/conversations.parquet")
    return prefix_trie(branched(conversation_rows(turns)))
