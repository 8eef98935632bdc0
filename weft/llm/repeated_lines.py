"""Removal of runs of lines that repeat an earlier document.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) over lines: every stretch of
lines with ``RUN_WORDS`` words or more selects the smallest hash among the
line groups inside it. Documents that share such a stretch select the same
group, so joining the selected hashes finds every shared stretch while few
hashes are shuffled. Each later occurrence is matched with the first one and
grown line by line in both directions; the later run goes.

The first occurrence may hold only part of what two later documents share. Groups
that occur three times or more are therefore also looked up together with the
lines around them, each such wider group by its own first occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from weft.llm.hashing import BYTE_CODES, Spans, mix, text_bytes, word_spans
from weft.llm.tokens import text_slices
from weft.session import run_dir

#: words in the shortest run that is sure to be found, and in a hashed group
RUN_WORDS, GROUP_WORDS = 50, 25
#: bytes of text that a worker holds hashes of, or cuts, at a time: they take some 50 times the memory
SLICE_BYTES = 1 << 20

LINES = ("doc_id long, code long, lines array<long>, places array<int>, "
         "marks array<long>, mark_lines array<int>, wider array<array<long>>")


def _lists(values: np.ndarray | pa.Array, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def selected_groups(lines: np.ndarray, words: np.ndarray, ends: np.ndarray,
                    run_words: int = RUN_WORDS, group_words: int = GROUP_WORDS
                    ) -> tuple[np.ndarray, np.ndarray]:
    """Winnow documents given as line hashes, word counts per line and the ends
    of the documents. Returns the first line of each selected group and the
    group's hash."""
    total = np.concatenate([[0], np.cumsum(words)])
    stop = np.repeat(ends[1:], np.diff(ends))
    index = np.arange(len(lines))
    group_end = np.searchsorted(total, total[:-1] + group_words)
    run_end = np.searchsorted(total, total[:-1] + run_words)
    starts = index[run_end <= stop]
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    hashes = Spans(lines).hashes(index, np.minimum(group_end, stop))
    # the groups that begin at the start of a run and end inside it
    last = np.searchsorted(group_end, run_end[starts], "right") - 1
    level = np.frexp(last - starts + 1)[1] - 1
    best, choice = index, np.empty(len(starts), np.int64)
    for k in range(int(level.max()) + 1):
        if k:
            other = best[np.minimum(index + (1 << (k - 1)), len(index) - 1)]
            best = np.where(hashes[other] < hashes[best], other, best)
        at = level == k
        a, b = best[starts[at]], best[last[at] - (1 << k) + 1]
        choice[at] = np.where(hashes[b] < hashes[a], b, a)
    choice = np.unique(choice)
    return choice, hashes[choice]


def wider_groups(lines: np.ndarray, words: np.ndarray, ends: np.ndarray, marks: np.ndarray,
                 run_words: int = RUN_WORDS, group_words: int = GROUP_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the groups at ``marks`` with one, two and more lines before or
    after them, as far as a run of ``run_words`` can need, and how many each has.

    A run around a selected group, cut short at either end, has fewer words than
    ``run_words`` without its outermost lines. This bounds how far to go.
    """
    total = np.concatenate([[0], np.cumsum(words)])
    doc = np.searchsorted(ends, marks, "right")
    after = np.searchsorted(total, total[marks] + group_words)
    lowest = np.maximum(np.searchsorted(total, total[after - 1] - run_words, "right"), ends[doc - 1])
    highest = np.minimum(np.searchsorted(total, total[marks + 1] + run_words), ends[doc])
    before_count, after_count = np.maximum(marks - lowest, 0), np.maximum(highest - after, 0)
    counts = before_count + after_count
    step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) - np.repeat(before_count, counts)
    # steps below 0 add lines before the group, the others after it
    starts = np.repeat(marks, counts) + np.minimum(step, 0)
    stops = np.repeat(after, counts) + np.maximum(step + 1, 0)
    return mix(Spans(lines).hashes(starts, stops) + step.astype(np.uint64)), counts


def _read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text", SLICE_BYTES):
            data, ends = text_bytes(part.column("text"))
            breaks = np.union1d(np.flatnonzero(data == 10) + 1, ends)
            line_starts = breaks[:-1]
            line_ends = breaks[1:] - (data[breaks[1:] - 1] == 10) if len(data) else breaks[1:]
            word_starts, _ = word_spans(data, ends)
            words = np.diff(np.searchsorted(word_starts, breaks))
            place = np.arange(len(line_starts)) - np.repeat(
                np.searchsorted(line_starts, ends[:-1]), np.diff(np.searchsorted(line_starts, ends)))
            full = words > 0
            doc_ends = np.searchsorted(line_starts[full], ends)
            hashes = Spans(BYTE_CODES[data]).hashes(line_starts[full], line_ends[full])
            marks, codes = selected_groups(hashes, words[full], doc_ends)
            wider, counts = wider_groups(hashes, words[full], doc_ends, marks)
            mark_ends = np.searchsorted(marks, doc_ends)
            offset = np.repeat(doc_ends[:-1], np.diff(mark_ends))
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), part.column("code"), _lists(hashes.view(np.int64), doc_ends),
                _lists(place[full].astype(np.int32), doc_ends), _lists(codes.view(np.int64), mark_ends),
                _lists((marks - offset).astype(np.int32), mark_ends),
                _lists(_lists(wider.view(np.int64), np.concatenate([[0], np.cumsum(counts)])), mark_ends)],
                names=["doc_id", "code", "lines", "places", "marks", "mark_lines", "wider"])


def _grow_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From documents aligned with an earlier one (``shift`` lines apart, with
    marks at ``at``) to the runs of equal lines around the marks."""
    for batch in batches:
        docs, codes, first, last = [], [], [], []
        for n in range(batch.num_rows):
            row = {name: batch.column(name)[n] for name in batch.schema.names}
            later, earlier = row["lines"].values.to_numpy(), row["first_lines"].values.to_numpy()
            places, shift = row["places"].values, row["shift"].as_py()
            low, high = max(0, shift), min(len(later), len(earlier) + shift)
            equal = np.zeros(high - low + 2, bool)
            equal[1:-1] = later[low:high] == earlier[low - shift:high - shift]
            edges = np.flatnonzero(equal[1:] != equal[:-1]) + low
            marks = np.sort(row["at"].values.to_numpy())
            for a, b in zip(edges[::2], edges[1::2]):
                if np.searchsorted(marks, a) < np.searchsorted(marks, b):
                    docs.append(row["doc_id"].as_py())
                    codes.append(row["code"].as_py())
                    first.append(places[a].as_py())
                    last.append(places[b - 1].as_py())
        yield pa.RecordBatch.from_arrays(
            [pa.array(docs, pa.int64()), pa.array(codes, pa.int64()),
             pa.array(first, pa.int32()), pa.array(last, pa.int32())],
            names=["doc_id", "code", "first", "last"])


def _cut_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` and ``runs`` by what is left, and count lines."""
    for batch in batches:
        for part in text_slices(batch, "text", SLICE_BYTES):
            left, total, removed = [], [], []
            for text, runs in zip(part.column("text").to_pylist(), part.column("runs").to_pylist()):
                lines = (text or "").split("\n")
                gone = np.zeros(len(lines) + 1, np.int64)
                for run in runs or ():
                    gone[run["first"]] += 1
                    gone[run["last"] + 1] -= 1
                gone = np.cumsum(gone)[:-1] > 0
                left.append("\n".join(x for x, g in zip(lines, gone) if not g) if runs else text)
                total.append(len(lines) if text else 0)
                removed.append(int(gone.sum()))
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), pa.array(left, pa.string()), pa.array(total, pa.int64()),
                 pa.array(removed, pa.int64())], names=["row", "text", "n_lines", "n_removed"])


def _first_places(marks: DataFrame) -> DataFrame:
    """``mark, first, n``: the first place and the number of places of every
    hash that has more than one."""
    return marks.groupBy("mark").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """The runs of lines that repeat an earlier document: ``doc_id``, ``code``
    (the text's hash) and ``runs``, an array of the first and last line."""
    path = run_dir(docs.sparkSession, "lines")
    (docs.select("doc_id", F.xxhash64("text").alias("code"), "text").where("text IS NOT NULL")
     .mapInArrow(_read_lines, LINES).where(F.size("marks") > 0).write.parquet(path))
    read = docs.sparkSession.read.schema(LINES).parquet(path).dropDuplicates(["doc_id", "code"])
    marks = read.select("doc_id", "code", F.explode(F.arrays_zip("marks", "mark_lines", "wider")).alias("_m")).select(
        F.col("_m.marks").alias("mark"), F.struct("doc_id", "code", F.col("_m.mark_lines").alias("line")).alias("at"),
        F.col("_m.wider").alias("wider"))
    shared = run_dir(docs.sparkSession, "shared-lines")
    (marks.join(_first_places(marks), "mark").select("at", "first", F.when(F.col("n") > 2, F.col("wider")).alias("wider"))
     .write.parquet(shared))
    found = docs.sparkSession.read.parquet(shared)
    wider = found.select(F.explode("wider").alias("mark"), "at")
    matches = found.select("at", "first").union(wider.join(_first_places(wider), "mark").select("at", "first"))
    aligned = (matches.where("at > first")
               .groupBy("at.doc_id", "at.code", F.col("first.doc_id").alias("first_id"),
                        F.col("first.code").alias("first_code"), (F.col("at.line") - F.col("first.line")).alias("shift"))
               .agg(F.collect_set("at.line").alias("at")))
    later = read.select(F.struct("doc_id", "code").alias("_doc"), "lines", "places")
    earlier = read.select(F.struct(F.col("doc_id").alias("first_id"), F.col("code").alias("first_code")).alias("_first"),
                          F.col("lines").alias("first_lines"))
    pairs = (aligned.join(earlier, F.struct("first_id", "first_code").eqNullSafe(F.col("_first")))
             .join(later, F.struct("doc_id", "code").eqNullSafe(F.col("_doc")))
             .select("doc_id", "code", "shift", "at", "lines", "places", "first_lines"))
    runs = pairs.mapInArrow(_grow_matches, "doc_id long, code long, first int, last int")
    return runs.groupBy("doc_id", "code").agg(F.collect_set(F.struct("first", "last")).alias("runs"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Cut from every row of ``docs`` (``doc_id``, ``text``) the runs of lines
    that repeat an earlier place, and add ``n_lines`` and ``n_removed``.

    Earlier means a smaller ``doc_id`` (NULL first; the text's hash decides
    between equal ids) or a line further up. A shared run of whole lines with
    ``RUN_WORDS`` words or more always goes in full, whichever earlier document
    has it, and shorter ones from ``GROUP_WORDS`` words on may go; lines without a word neither count nor
    break a run. Rows equal in id and text count as one document and
    are cut alike. A NULL text stays NULL, a fully repeated one becomes empty.
    Other columns stay, old counts of the same names are replaced; an empty
    table gives no rows.
    """
    runs = repeated_runs(docs).select(F.struct("doc_id", "code").alias("_doc"), "runs")
    own = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    rest = [c for c in own if c != "text"]
    rows = (docs.select(F.struct(*rest).alias("row"), "text",
                        F.struct("doc_id", F.xxhash64("text").alias("code")).alias("_own"))
            .join(runs, F.col("_own").eqNullSafe(F.col("_doc")), "left").select("row", "text", "runs"))
    schema = StructType([rows.schema["row"], rows.schema["text"],
                         StructField("n_lines", LongType()), StructField("n_removed", LongType())])
    return (rows.mapInArrow(_cut_lines, schema)
            .select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in own],
                    "n_lines", "n_removed"))


def run_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs)
