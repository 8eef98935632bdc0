"""Document fingerprints that tell how much of two versions is the same.

A fingerprint is an invertible Bloom lookup table (Eppstein, Goodrich, Uyeda and
Varghese, 2011) of a document's paragraph digests. Subtracting two tables
cancels what both documents hold; peeling the rest recovers the digests that
differ. If a table is too small for the difference, both are built anew at twice
the size.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.llm.hashing import BYTE_CODES, Spans, mix, text_bytes, word_spans
from weft.llm.tokens import text_slices

#: cells of a table, in three equal parts; each digest is in one cell of each
CELLS = 24
#: words in a paragraph on average: long lines are divided after words chosen by
#: their hash, so an edit changes only the paragraphs around it
PARAGRAPH_WORDS = 8

_U = np.uint64


def paragraph_digests(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct paragraph digests of each text in a row, and the number of
    the text each belongs to. A text without words has none."""
    data, ends = text_bytes(texts)
    starts, stops = word_spans(data, ends)
    if not len(starts):
        return np.empty(0, _U), np.empty(0, np.int64)
    spans = Spans(BYTE_CODES[data])
    doc = np.searchsorted(ends, starts, "right") - 1
    last = spans.hashes(starts, stops) % _U(PARAGRAPH_WORDS) == 0
    line = np.searchsorted(np.flatnonzero(data == 10), starts)
    last[:-1] |= (doc[1:] != doc[:-1]) | (line[1:] != line[:-1])
    last[-1] = True
    close = np.flatnonzero(last)
    begin = np.concatenate([[0], close[:-1] + 1])
    digests, doc = spans.hashes(starts[begin], stops[close]), doc[begin]
    order = np.lexsort([digests, doc])
    digests, doc = digests[order], doc[order]
    new = np.ones(len(doc), bool)
    new[1:] = (digests[1:] != digests[:-1]) | (doc[1:] != doc[:-1])
    return digests[new], doc[new]


def _places(digests: np.ndarray, doc: np.ndarray, cells: int) -> np.ndarray:
    """The three cells of each digest, among all cells of all documents."""
    third = cells // 3
    return np.stack([doc * cells + k * third + (mix(digests + _U(k * cells)) % _U(third)).astype(np.int64)
                     for k in range(3)])


def lookup_tables(digests: np.ndarray, doc: np.ndarray, n_docs: int, cells: int = CELLS) -> np.ndarray:
    """One table per document: for each cell the number of its digests, their
    sum and the sum of their check codes (n_docs x cells x 3, modulo 2^64)."""
    tables = np.zeros((n_docs * cells, 3), _U)
    places = _places(digests, doc, cells)
    for column, values in enumerate((np.ones(len(digests), _U), digests, mix(digests ^ _U(0x5BD1E995)))):
        for k in range(3):
            np.add.at(tables[:, column], places[k], values)
    return tables.reshape(n_docs, cells, 3)


def peel(difference: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Recover from subtracted tables how many digests only the first and only
    the second document hold, and which tables could be emptied."""
    n_docs, cells, _ = difference.shape
    rest = difference.reshape(-1, 3).copy()
    only = np.zeros((2, n_docs), np.int64)
    one, minus = _U(1), _U(2 ** 64 - 1)
    for _ in range(3 * cells):
        count = rest[:, 0]
        at = np.flatnonzero((count == one) | (count == minus))
        sign = rest[at, 0]
        digest = rest[at, 1] * sign
        single = mix(digest ^ _U(0x5BD1E995)) == rest[at, 2] * sign
        at, sign, digest = at[single], sign[single], digest[single]
        if not len(at):
            break
        found = np.unique(np.stack([(at // cells).astype(_U), digest, sign]), axis=1)
        doc, digest, sign = found[0].astype(np.int64), found[1], found[2]
        np.add.at(only[0], doc[sign == one], 1)
        np.add.at(only[1], doc[sign == minus], 1)
        places = _places(digest, doc, cells)
        for column, values in enumerate((sign, digest * sign, mix(digest ^ _U(0x5BD1E995)) * sign)):
            for k in range(3):
                np.subtract.at(rest[:, column], places[k], values)
    return only[0], only[1], ~rest.reshape(n_docs, -1).any(axis=1)


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], n_docs: int) -> np.ndarray:
    """Shared paragraphs over all paragraphs of two versions of each document,
    given as digests and document numbers; two texts without any are alike."""
    sizes = [np.bincount(doc, minlength=n_docs) for _, doc in (a, b)]
    out = np.zeros(n_docs)
    open_docs, cells = np.arange(n_docs), CELLS
    while len(open_docs):
        number = np.full(n_docs, -1)
        number[open_docs] = np.arange(len(open_docs))
        tables = []
        for digests, doc in (a, b):
            own = number[doc] >= 0
            tables.append(lookup_tables(digests[own], number[doc[own]], len(open_docs), cells))
        only_a, only_b, done = peel(tables[0] - tables[1])
        of = open_docs[done]
        shared = sizes[0][of] - only_a[done]
        everything = shared + only_a[done] + only_b[done]
        out[of] = np.where(everything > 0, shared / np.maximum(everything, 1), 1.0)
        open_docs, cells = open_docs[~done], cells * 2
    return out


def _printed(tables: np.ndarray) -> list[str]:
    return [base64.b64encode(np.concatenate(
        [t[:, 0].astype("<u4").view(np.uint8), t[:, 1:].astype("<u8").ravel().view(np.uint8)]).tobytes()).decode()
        for t in tables]


def edited_text(text: str, following: str) -> str:
    """``text`` with its last third replaced by the start of ``following``."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint rows ordered by part and falling place; a row that is only
    there for its predecessor (``own`` false) gives no result."""
    before: pa.RecordBatch | None = None
    for batch in batches:
        for part in text_slices(batch, "text", 2 << 20):
            rows = part if before is None else pa.concat_batches([before, part])
            before = rows.slice(rows.num_rows - 1)
            if rows.num_rows > 1:
                yield _compared(rows)


def _compared(rows: pa.RecordBatch) -> pa.RecordBatch:
    texts = [t or "" for t in rows.column("text").to_pylist()]
    own = np.flatnonzero(rows.column("own").to_numpy(zero_copy_only=False)[:-1])
    n = len(own)
    now = [texts[k] for k in own]
    following = [texts[k + 1] for k in own]
    edited = [edited_text(a, b) for a, b in zip(now, following)]
    digests = [paragraph_digests(pa.array(t, pa.string())) for t in (now, edited, following)]
    return pa.RecordBatch.from_arrays([
        rows.column("doc_id").take(pa.array(own)), pa.array([len(t) for t in now], pa.int64()),
        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
        pa.array(_printed(lookup_tables(*digests[0], n)), pa.string()),
        pa.array(_printed(lookup_tables(*digests[1], n)), pa.string()),
        pa.array(likeness(digests[0], digests[1], n)), pa.array(likeness(digests[0], digests[2], n))],
        names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
               "near_edited", "near_next"])


def with_followers(docs: DataFrame, place: list[Column], parts: int) -> DataFrame:
    """Deal ``docs`` (``doc_id``, ``text``) into ``parts`` in the order ``place``,
    and add to each part the first row of the next one, marked ``own`` = false;
    the first row of all follows the last. Columns: ``part``, ``own``, ``place``
    (a struct to order by), ``doc_id``, ``text``."""
    placed = docs.select("doc_id", "text", F.struct(*place).alias("place"))
    cuts = (docs.select("doc_id").where("doc_id IS NOT NULL")
            .agg(F.percentile_approx("doc_id", [k / parts for k in range(1, parts)], 10000)).first()[0] or [])
    bounds = F.array(*[F.lit(int(c)) for c in sorted(set(cuts), reverse=True)]).cast("array<long>")
    part = F.size(F.filter(bounds, lambda b: F.coalesce(F.col("doc_id") < b, F.lit(True))))
    placed = placed.withColumn("part", part)
    heads = placed.groupBy("part").agg(F.min("place").alias("place"))
    of_parts = Window.orderBy("part")  # one row for each part
    followed = heads.select("place", F.coalesce(
        F.lag("part").over(of_parts), F.max("part").over(Window.partitionBy())).alias("_before"))
    extra = (placed.drop("part").join(F.broadcast(followed), "place").dropDuplicates(["_before"])
             .select("doc_id", "text", "place", F.col("_before").alias("part"), F.lit(False).alias("own")))
    return placed.withColumn("own", F.lit(True)).unionByName(extra)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every row of ``docs`` (``doc_id``, ``text``) and an edited
    version of it, whose last third is the start of the document with the next
    smaller ``doc_id`` (for the smallest, the largest).

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints, and how
    like the fingerprint is to that of the edited text (``near_edited``) and of the
    next document (``near_next``): 1 for the same paragraphs, 0 for none in
    common. A NULL text counts as empty; NULL ids come last; rows with equal ids
    follow each other in the order of their texts' hashes. Other columns are
    ignored; an empty table gives no rows.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = [F.col("doc_id").isNull().alias("last"), (-F.col("doc_id")).alias("down"), F.xxhash64("text").alias("code")]
    rows = with_followers(docs, place, parts)
    return (rows.repartition(parts, "part")
            .sortWithinPartitions("part", F.col("own").desc(), "place")
            .select("doc_id", "text", "own")
            .mapInArrow(_compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                  "edited_fingerprint string, near_edited double, near_next double"))


def run_document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fingerprints of all documents."""
    return fingerprint_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
