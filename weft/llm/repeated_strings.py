"""Removal of byte strings that already start in an earlier document.

Comparing every suffix of a corpus would shuffle many times its size, so a sample
of suffixes chosen by content stands for the rest, as synchronising sets do in
suffix sorting (Kempa and Kociumaka, 2019). Each string of ``LENGTH`` bytes has an
anchor, the smallest hash among the ``ANCHOR``-byte strings in it, so equal
strings have equal anchors. Neighbouring strings with the same anchor form a
piece, about one for every fifteen bytes.

Pieces decide in three steps, each on far fewer of them than the one before: anchors
of one document only are dropped; a piece equal to one of an earlier document is
repeated as a whole; and only where different pieces share an anchor, as at the
edges of a shared passage, are single strings compared.

Pieces, and then strings, travel as arrays: each few megabytes of text send one row
to every group of anchors, and leave out what already repeats an earlier document
among themselves. A passage that very many documents share is thus compared once
for each such row, not once for each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.hashing import BYTE_CODES, Spans, text_bytes
from weft.llm.tokens import text_slices
from weft.operators.overlaps import flat, list_sizes
from weft.session import run_dir, write_freeing_shuffles

#: bytes in the strings that are compared, and in those that anchor them
LENGTH, ANCHOR = 50, 20

#: a place packs the text's code, the first string's start and the number of
#: further strings into one number, from these bits on
CODE_BIT, START_BIT = 37, 6

#: pieces or strings that are compared in one group
GROUP_ITEMS = 2_000_000

DEALT = "group long, anchors array<int>, items array<long>, doc_ids array<long>, places array<long>"
JUDGED = "doc_id long, place long, repeated boolean"
SPANS = "doc_id long, code long, removed array<struct<start:long,end:long>>"


def cut_pieces(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """The pieces of the texts in ``data``, which end at ``ends`` (with a leading
    0): the anchor, the hash, the first start and the number of strings of each."""
    none = np.empty(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none
    spans = Spans(BYTE_CODES[data])
    index = np.arange(len(data) - ANCHOR + 1)
    grams = spans.hashes(index, index + ANCHOR)
    least, reach, wanted = grams, 1, LENGTH - ANCHOR + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    inside = np.repeat(ends[1:], np.diff(ends))[:len(least)] >= np.arange(len(least)) + LENGTH
    # the anchor moves when its hash changes or the leftmost of equal ones drops out
    new = inside.copy()
    new[1:] &= (least[1:] != least[:-1]) | (grams[:len(least) - 1] == least[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new)
    count = np.add.reduceat(inside, first, dtype=np.int64) if len(first) else none
    return (least[first].view(np.int64), spans.hashes(first, first + count + LENGTH - 1).view(np.int64),
            first, count)


def _deal(doc_ids: np.ndarray, anchors: np.ndarray, items: np.ndarray, places: np.ndarray,
          groups: int) -> pa.RecordBatch:
    """One row for each group of anchors, with the items (hashes of pieces or
    strings) to compare there. Items that an earlier document among these has go
    into one more row, without hashes: they are known to be repeated."""
    order = np.lexsort((doc_ids, items))
    same = np.append(False, items[order[1:]] == items[order[:-1]])[:len(order)]
    least = doc_ids[order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]]
    known = np.zeros(len(order), bool)
    known[order] = doc_ids[order] > least
    new = np.flatnonzero(~known)
    mixed = anchors[new].view(np.uint64)
    group = (mixed >> np.uint64(32)) % np.uint64(groups)
    by_group = np.argsort(group, kind="stable")
    group, new, mixed = group[by_group], new[by_group], mixed[by_group]
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1])[:len(group)])
    rest = np.flatnonzero(known)
    to = group[starts].astype(np.int64)
    ends, hashed = np.append(starts, len(new)), np.append(starts, len(new))
    if len(rest):
        to = np.append(to, int(items[rest[0]]) % groups)
        ends, hashed = np.append(ends, len(order)), np.append(hashed, len(new))
    sent = np.concatenate([new, rest])

    def lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))

    return pa.RecordBatch.from_arrays(
        [pa.array(to), lists(mixed.astype(np.uint32).view(np.int32), hashed), lists(items[new], hashed),
         lists(doc_ids[sent], ends), lists(places[sent], ends)],
        names=["group", "anchors", "items", "doc_ids", "places"])


def _judge(table: pa.Table) -> pa.Table:
    """Compare the items of one group. Those that an earlier document has are
    repeated. Of the others, only those are returned whose anchor also has
    different items and other documents."""
    compared = np.repeat(list_sizes(table, "items") > 0, list_sizes(table, "doc_ids"))
    doc_ids, places = flat(table, "doc_ids"), flat(table, "places")
    known_ids, known_places = doc_ids[~compared], places[~compared]
    doc_ids, places = doc_ids[compared], places[compared]
    anchors, items = flat(table, "anchors"), flat(table, "items")

    def firsts(*keys: np.ndarray) -> np.ndarray:
        new = np.zeros(len(keys[0]), bool)
        new[:1] = True
        for key in keys:
            new[1:] |= key[1:] != key[:-1]
        return np.flatnonzero(new)

    def keep(chosen: np.ndarray) -> None:
        nonlocal anchors, items, doc_ids, places
        anchors, items, doc_ids, places = anchors[chosen], items[chosen], doc_ids[chosen], places[chosen]

    def spread(values: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.repeat(values, np.diff(np.append(at, len(anchors))))

    repeated = np.empty(0, bool)
    if len(anchors):
        keep(np.argsort(anchors, kind="stable"))
        at = firsts(anchors)
        keep(spread(np.minimum.reduceat(doc_ids, at) < np.maximum.reduceat(doc_ids, at), at))
    if len(anchors):
        keep(np.lexsort((doc_ids, items, anchors)))
        at = firsts(anchors, items)
        repeated = doc_ids > spread(doc_ids[at], at)
        of_anchor = firsts(anchors)
        several = spread(np.diff(np.append(np.searchsorted(at, of_anchor), len(at))) > 1, of_anchor)
        keep(repeated | several)
        repeated = repeated[repeated | several]
    return pa.table({"doc_id": np.concatenate([doc_ids, known_ids]), "place": np.concatenate([places, known_places]),
                     "repeated": np.concatenate([repeated, np.ones(len(known_ids), bool)])})


def _find_pieces(groups: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 4 << 20):
                data, ends = text_bytes(part.column("text"))
                anchor, piece, first, count = cut_pieces(data, ends)
                doc = np.searchsorted(ends, first, "right") - 1
                code = part.column("code").to_numpy()[doc]
                place = (code << CODE_BIT) | ((first - ends[doc]) << START_BIT) | (count - 1)
                yield _deal(part.column("doc_id").to_numpy()[doc], anchor, piece, place, groups)
    return find


def _starts_and_counts(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return ((places & ((1 << CODE_BIT) - 1)) >> START_BIT, (places & ((1 << START_BIT) - 1)) + 1)


def _find_strings(groups: int):
    """Every single string of the pieces at ``places``."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 4 << 20):
                data, ends = text_bytes(part.column("text"))
                lists = part.column("places")
                places = lists.flatten().to_numpy()
                doc = np.repeat(np.arange(part.num_rows), np.diff(lists.offsets.to_numpy()))
                start, count = _starts_and_counts(places)
                row = np.repeat(np.arange(len(places)), count)
                start = start[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                at = start + ends[doc[row]]
                strings = Spans(BYTE_CODES[data]).hashes(at, at + LENGTH).view(np.int64)
                place = (places[row] >> CODE_BIT << CODE_BIT) | (start << START_BIT)
                yield _deal(part.column("doc_id").to_numpy()[doc[row]], strings, strings, place, groups)
    return find


def _merge_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From the places in each document to the stretches of bytes they cover."""
    kind = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    for batch in batches:
        lists = batch.column("places")
        offsets, places = lists.offsets.to_numpy(), lists.values.to_numpy()
        starts, stops, ends = [], [], [0]
        for a, b in zip(offsets[:-1], offsets[1:]):
            start, count = _starts_and_counts(np.sort(places[a:b]))
            stop = np.maximum.accumulate(start + count + LENGTH - 1)
            new = np.append(True, start[1:] > stop[:-1])
            starts.append(start[new])
            stops.append(stop[np.append(new[1:], True)])
            ends.append(ends[-1] + len(starts[-1]))
        none = np.empty(0, np.int64)
        covered = pa.StructArray.from_arrays(
            [pa.array(np.concatenate([*starts, none])), pa.array(np.concatenate([*stops, none]))], fields=list(kind))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("code"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), covered)],
            names=["doc_id", "code", "removed"])


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """The stretches of each text (``doc_id``, ``code``, ``text``) that strings of
    earlier documents cover, as ``removed``: an ascending array of the first byte
    and the byte after the last. Texts without any are left out."""
    spark = docs.sparkSession
    base = run_dir(spark, "strings")

    def judged(dealt: DataFrame, name: str) -> DataFrame:
        write_freeing_shuffles(dealt.groupBy("group").applyInArrow(_judge, JUDGED), f"{base}/{name}")
        return spark.read.schema(JUDGED).parquet(f"{base}/{name}")

    def by_text(places: DataFrame) -> DataFrame:
        return (places.groupBy("doc_id", F.shiftright("place", CODE_BIT).alias("code"))
                .agg(F.collect_list("place").alias("places")))

    def groups(items: int | None) -> int:
        return -(-(items or 1) // GROUP_ITEMS)

    docs = docs.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= LENGTH))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    pieces = judged(docs.mapInArrow(_find_pieces(groups(size // 15)), DEALT), "pieces")

    unsure = pieces.where("not repeated").select("doc_id", "place")
    count = unsure.agg(F.sum(F.col("place").bitwiseAND((1 << START_BIT) - 1) + 1)).first()[0]
    strings = judged(docs.join(by_text(unsure), ["doc_id", "code"]).select("doc_id", "text", "places")
                     .mapInArrow(_find_strings(groups(count)), DEALT), "strings")
    return by_text(pieces.unionByName(strings).where("repeated")).mapInArrow(_merge_places, SPANS)


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """Cut from every row of ``docs`` (``doc_id``, ``text``) the bytes covered by a
    string of ``LENGTH`` bytes that also starts in a document with a smaller
    ``doc_id``.

    Adds ``removed``, the stretches of the UTF-8 text that go (ascending, apart from
    each other), and ``kept``, the remaining bytes in a row; a cut may fall inside
    a character. Strings are judged on the texts as given. A NULL text counts as
    empty. Rows with the same ``doc_id`` are not earlier than each other, and a row
    with a NULL one is neither earlier nor later than any. Other columns stay, old
    ones named ``removed`` or ``kept`` are replaced; an empty table gives no rows.
    """
    code = F.call_function("shiftrightunsigned", F.xxhash64("text"), F.lit(CODE_BIT + 1))
    found = (repeated_stretches(docs.select("doc_id", code.alias("code"), "text"))
             .select(F.struct("doc_id", "code").alias("_found"), F.col("removed").alias("_removed")))
    own = [c for c in docs.columns if c not in ("removed", "kept")]
    rows = docs.select(F.struct(*own).alias("_row"), F.struct("doc_id", code.alias("code")).alias("_own"))
    rows = rows.join(found, F.col("_own") == F.col("_found"), "left").select(
        "_row", F.encode(F.coalesce("_row.text", F.lit("")), "UTF-8").alias("_bytes"),
        F.coalesce("_removed", F.array().cast("array<struct<start:long,end:long>>")).alias("removed"))
    # what lies between one removed stretch and the next
    begins = F.concat(F.array(F.lit(0).cast("long")), F.col("removed.end"))
    stops = F.concat(F.col("removed.start"), F.array(F.octet_length("_bytes").cast("long")))
    between = F.transform(F.arrays_zip(begins.alias("a"), stops.alias("b")), lambda gap: F.hex(F.substring(
        F.col("_bytes"), (gap["a"] + 1).cast("int"), (gap["b"] - gap["a"]).cast("int"))))
    kept = F.when(F.size("removed") == 0, F.col("_bytes")).otherwise(F.unhex(F.array_join(between, "")))
    return rows.select(*[F.col("_row")[c].alias(c) for c in own], "removed", kept.alias("kept"))


def run_repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats strings of earlier ones, and a digest of
    the rest."""
    cut = remove_repeated_strings(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
