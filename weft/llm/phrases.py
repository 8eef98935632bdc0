"""Phrases whose words occur together far more often than their parts would.

Words get a polynomial hash from one pass over the bytes, and prefix sums over
the word hashes then give the fingerprint of any run of words at once. Tasks
count fingerprints, the shuffle adds the counts up, and each keeps the place of
one occurrence. Only phrases that turn out frequent are ever written as text:
they are looked up at their place, where a second fingerprint must agree too.

A phrase is at most as frequent as its parts. Words are counted first, then
pairs of frequent words, then runs of frequent pairs. Which parts are frequent
reaches the tasks as a bit map of fixed size. Two parts may share a bit, which
only lets more runs be counted; nothing frequent is ever left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.llm.hashing import LOWER_CODES, Spans, mix, text_bytes, word_spans
from weft.llm.tokens import text_slices
from weft.operators.relational import top_k_per_group
from weft.session import run_dir

#: characters that end a piece of text; no phrase goes across them
PIECE_ENDS = b".,;:!?\n\v\f\r"
#: bits of the map of frequent parts: 8 MB, whatever the corpus
MAP_BITS = 1 << 26
#: bits in each row of the map, as Spark's bitmap functions build them
_ROW_BITS = 1 << 15

_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[list(PIECE_ENDS)] = True
_GAPS = _ENDS_PIECE.copy()
_GAPS[[9, 32]] = True


class _Words:
    """The words of some texts, ready to fingerprint any run of them."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        self.data, ends = text_bytes(texts)
        self.starts, self.stops = word_spans(self.data, ends, _GAPS)
        self.text = np.searchsorted(ends, self.starts, "right") - 1
        named = langs.dictionary_encode()
        codes = [int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest())
                 for name in named.dictionary.to_pylist()]
        self.lang_codes = np.array([*codes, 0], np.uint64)[named.indices.to_numpy()]
        # a language's code enters each word, and with it every phrase
        words = Spans(LOWER_CODES[self.data]).hashes(self.starts, self.stops) ^ self.lang_codes[self.text]
        self.piece = np.cumsum(_ENDS_PIECE[self.data])[self.starts] + self.text
        self.prints, self.checks = Spans(words), Spans(mix(words))

    def runs(self, size: int) -> np.ndarray:
        """The first word of every run of ``size`` words inside a piece."""
        first = np.arange(max(0, len(self.starts) - size + 1))
        return first[self.piece[first] == self.piece[first + size - 1]]

    def key(self, first: int, end: int) -> dict[str, int]:
        """Both fingerprints of one run, as stored in the counts."""
        run = np.array([first]), np.array([end])
        return {"print": int(self.prints.hashes(*run).view(np.int64)[0]),
                "check": int(self.checks.hashes(*run).view(np.int64)[0])}

    def phrase(self, first: int, size: int) -> str:
        words = (self.data[a:b].tobytes() for a, b in zip(self.starts[first:first + size],
                                                          self.stops[first:first + size]))
        return b" ".join(words).lower().decode()


COUNTS = "print long, check long, n long, place long"


def _counter(sizes: list[int], part_size: int, frequent: np.ndarray | None):
    """Counts the runs of each of ``sizes`` words whose parts of ``part_size``
    words are all marked in the bit map ``frequent``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 4 << 20):
                words = _Words(part.column("text"), part.column("lang"))
                place = part.column("place").to_numpy()
                if frequent is not None:
                    first = words.runs(part_size)
                    at = words.prints.hashes(first, first + part_size) & np.uint64(MAP_BITS - 1)
                    marked = np.zeros(len(words.starts) + 1, np.int64)
                    marked[first + 1] = (frequent[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1
                    marked = np.cumsum(marked)
                else:
                    # the empty phrase of a language occurs once for every word of it
                    codes, owner = np.unique(words.lang_codes[words.text], return_index=True)
                    held = np.bincount(np.searchsorted(codes, words.lang_codes[words.text]), minlength=len(codes))
                    yield _counted(codes, np.zeros(len(codes), np.uint64), held, place[words.text[owner]])
                for size in sizes:
                    first = words.runs(size)
                    if frequent is not None:
                        parts = size - part_size + 1
                        first = first[marked[first + parts] - marked[first] == parts]
                    found, where, n = np.unique(words.prints.hashes(first, first + size),
                                                return_index=True, return_counts=True)
                    first = first[where]
                    yield _counted(found, words.checks.hashes(first, first + size), n, place[words.text[first]])
    return count


def _counted(prints: np.ndarray, checks: np.ndarray, n: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(prints.view(np.int64)), pa.array(checks.view(np.int64)), pa.array(n, pa.int64()), pa.array(places)],
        names=["print", "check", "n", "place"])


def _bit_map(found: DataFrame) -> np.ndarray:
    """The fixed-size bit map of the phrases in ``found``."""
    bit = F.col("print").bitwiseAND(F.lit(MAP_BITS - 1))
    rows = (found.select(F.shiftright(bit, 15).alias("row"), bit.bitwiseAND(F.lit(_ROW_BITS - 1)).alias("bit"))
            .groupBy("row").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    marks = np.zeros((MAP_BITS // _ROW_BITS, _ROW_BITS // 8), np.uint8)
    for row in rows:
        marks[row["row"]] = np.frombuffer(row["bits"], np.uint8)
    return marks.reshape(-1)


KEY = "struct<print: long, check: long>"
PHRASES = (f"key {KEY}, lang string, phrase string, total {KEY}, "
           f"cuts array<struct<k: int, head: {KEY}, tail: {KEY}>>, inner array<{KEY}>")
_KEY = pa.struct([("print", pa.int64()), ("check", pa.int64())])


def _phrase_reader(most_words: int):
    """Finds the ``wanted`` fingerprints of each text and writes them out, with
    the fingerprints of their parts."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in range(batch.num_rows):
                part = batch.slice(row, 1)
                words = _Words(part.column("text"), part.column("lang"))
                wanted = part.column("wanted").flatten().to_numpy().view(np.uint64)
                lang = part.column("lang")[0].as_py()
                total = {"print": int(words.lang_codes.view(np.int64)[0]), "check": 0}
                for size in range(2, most_words + 1):
                    first = words.runs(size)
                    found, where = np.unique(words.prints.hashes(first, first + size), return_index=True)
                    for a in first[where[np.isin(found, wanted)]].tolist():
                        b = a + size
                        cuts = [{"k": k, "head": words.key(a, a + k), "tail": words.key(a + k, b)}
                                for k in range(1, size)]
                        inner = [words.key(i, i + n) for n in range(2, size) for i in range(a, b - n + 1)]
                        rows.append((words.key(a, b), lang, words.phrase(a, size), total, cuts, inner))
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, (
                    _KEY, pa.string(), pa.string(), _KEY,
                    pa.list_(pa.struct([("k", pa.int32()), ("head", _KEY), ("tail", _KEY)])), pa.list_(_KEY)))],
                names=["key", "lang", "phrase", "total", "cuts", "inner"])
    return read


def phrase_collocations(docs: DataFrame, min_count: int = 100, most_words: int = 5, k: int = 2000,
                        percent: int = 100) -> DataFrame:
    """The ``k`` best-scoring phrases of 2 to ``most_words`` words per language
    of ``docs`` (``text``, ``lang``; a ``doc_id`` column is used if there).

    Words are runs without spaces and tabs, A-Z read as a-z, inside pieces that
    end at punctuation, line breaks and the ends of texts. A phrase occurs ``a``
    times, at least ``min_count``. Cut in two, its parts occur ``l`` and ``r``
    times among the ``n`` words of the language; the cut with the lowest
    ``floor(1000 * a * n / (l * r))``, or the first of equals, gives the score.
    A phrase inside a longer one that is at least ``percent`` % as frequent is
    dropped. Returns ``lang, rank, phrase, a, l, r, n, score``; ties go to the
    more frequent, then to the smaller phrase.

    A NULL text has no words, and a NULL language is ``und``. Repeated rows
    count each time. Other columns are ignored; an empty table gives no rows.
    Phrases that share a fingerprint are counted apart by the second one.
    """
    spark = docs.sparkSession
    base = run_dir(spark, "phrases")
    row_id = [F.col("doc_id")] if "doc_id" in docs.columns else []
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"),
                       F.xxhash64(*row_id, "text").alias("place"))
    frequent, part_size = None, 0
    for level, sizes in enumerate(([1], [2], list(range(3, most_words + 1)))):
        (docs.mapInArrow(_counter(sizes, part_size, frequent), COUNTS)
         .groupBy("print", "check").agg(F.sum("n").alias("n"), F.min("place").alias("place"))
         .where(F.col("n") >= min_count).write.parquet(f"{base}/counts/level={level}"))
        counts = spark.read.schema(f"{COUNTS}, level int").parquet(f"{base}/counts")
        frequent, part_size = _bit_map(counts.where(F.col("level") == level)), level + 1

    wanted = (counts.where("level > 0").groupBy("place").agg(F.collect_set("print").alias("wanted")))
    texts = docs.join(wanted, "place").select("text", "lang", "wanted").mapInArrow(
        _phrase_reader(most_words), PHRASES)

    def counted(key: str, name: str) -> DataFrame:
        return counts.select(F.struct("print", "check").alias(key), F.col("n").alias(name))

    candidates = texts.dropDuplicates(["key"]).join(counted("key", "a"), "key")
    candidates.write.parquet(f"{base}/candidates")
    candidates = spark.read.schema(candidates.schema).parquet(f"{base}/candidates")
    within = candidates.select(F.explode("inner").alias("key"), "a").groupBy("key").agg(F.max("a").alias("_longer"))
    kept = (candidates.join(within, "key", "left")
            .where(F.col("_longer").isNull() | (100 * F.col("_longer") < percent * F.col("a"))))
    score = F.expr("cast(1000 as decimal(38, 0)) * a * n div (cast(l as decimal(38, 0)) * r)")
    best = Window.partitionBy("lang", "phrase").orderBy("score", "k")
    scored = (kept.select("lang", "phrase", "a", "total", F.inline("cuts"))
              .join(counted("head", "l"), "head").join(counted("tail", "r"), "tail").join(counted("total", "n"), "total")
              .withColumn("score", score)
              .withColumn("_cut", F.row_number().over(best)).where("_cut = 1"))
    ranked = top_k_per_group(scored, ["lang"], [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()], k,
                             "rank")
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def run_phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases that stand out in each language of the documents."""
    return phrase_collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
