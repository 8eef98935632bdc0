"""Rule-based cleaning of documents, line by line.

Lines that fail a rule (navigation bars, boilerplate, symbol noise, shouting,
short scraps without punctuation) are removed first. A document is then
rejected if the removed lines held too much of its text. A few whole-document
counts guard against texts that are too short or repeat themselves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
#: a sentence mark at the end of a line, closing quotes and brackets aside
SENTENCE_END = r"""[.!?…。！？]["'”’»)\]\x20\x09-\x0D]*\z"""
BOILERPLATE = (r"(?i)\b(?:cookie|javascript|privacy policy|terms of (use|service)|all rights reserved|"
               "click here|sign in|log in|subscribe|share (on|this)|read more|lorem ipsum)")

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: a document goes when its failed lines hold more than this share of its characters
MOST_LOST_PERCENT = 50


def count_of(text: Column, characters: str) -> Column:
    """How many of ``characters`` a text holds."""
    rest = reduce(lambda left, c: F.replace(left, F.lit(c), F.lit("")), characters, text)
    return F.char_length(text) - F.char_length(rest)


def word_count(text: Column) -> Column:
    """Words between white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def word_characters(text: Column) -> Column:
    """Characters that are not white space."""
    return F.char_length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""))


def clean_lines(lines: Column) -> Column:
    """The lines of an array that pass every rule; lines without a word pass."""
    # each measure is taken once, however many rules use it
    measured = F.transform(lines, lambda x: F.struct(
        x.alias("line"), word_count(x).alias("words"), word_characters(x).alias("length")))
    return F.filter(measured, _is_clean)["line"]


def _is_clean(measured: Column) -> Column:
    line, words, length = (measured[c] for c in ("line", "words", "length"))
    return (length == 0) | (
        ((words >= 8) | line.rlike(SENTENCE_END))
        & (count_of(line, "|»•›") * 8 <= words)
        & (count_of(line, SYMBOLS) * 3 <= words)
        & (F.char_length(F.regexp_replace(line, r"\P{Lu}+", "")) * 2 <= length)
        & ~((words < 25) & line.rlike(BOILERPLATE)))


def _with_repeats(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: the words of ``_words`` that lie in a 3-word
    window found twice or more.

    Every window becomes one number, its hash above its position. Sorting puts
    equal windows side by side; the positions of those are sorted in turn, and
    each covers three words less its overlap with the next.
    """
    df = df.withColumn("_bits", F.ceil(F.log2(F.size("_words") + 2)).cast("int"))

    def window(k: Column) -> Column:
        code = F.xxhash64(F.get("_words", k), F.get("_words", k + 1), F.get("_words", k + 2))
        return F.call_function("shiftleft", F.call_function("shiftright", code, F.col("_bits")), F.col("_bits")) + k

    def code_at(k: Column) -> Column:
        return F.call_function("shiftright", F.get("_windows", k), F.col("_bits"))

    def repeated(value: Column, k: Column) -> Column:
        own = F.call_function("shiftright", value, F.col("_bits"))
        return F.coalesce(own == code_at(k - 1), F.lit(False)) | F.coalesce(own == code_at(k + 1), F.lit(False))

    mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bits")) - 1
    df = df.withColumn("_windows", F.when(F.size("_words") >= 4, F.sort_array(F.transform(
        F.sequence(F.lit(0), F.size("_words") - 3), window))).otherwise(F.array().cast("array<long>")))
    df = df.withColumn("_mask", mask).withColumn("_places", F.sort_array(F.transform(
        F.filter("_windows", repeated), lambda v: v.bitwiseAND(F.col("_mask")))))
    gaps = F.transform("_places", lambda v, k: F.least(
        F.lit(3).cast("long"), F.coalesce(F.get("_places", k + 1) - v, F.lit(3).cast("long"))))
    return df.withColumn("n_repeat_words", F.aggregate(gaps, F.lit(0).cast("long"), lambda a, b: a + b))


def assess_documents(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Count, clean and judge every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``; ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one) and ``n_repeat_words`` of
    the whole text; ``base_failed`` for texts that are too short or repeat
    themselves; ``clean_text``, the lines that pass; and ``kept``. A NULL text
    counts as empty, so it is not kept. Repeated rows and NULL ids are judged
    like any other; other columns are ignored; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    df = docs.select("doc_id", text.alias("_text")).select(
        "doc_id", "_text", F.split("_text", "\n").alias("_lines"),
        F.filter(F.split("_text", r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("_words"))
    with_word = F.filter("_lines", lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    df = df.withColumns({"_full": with_word, "_passed": clean_lines(F.col("_lines"))})
    df = _with_repeats(df).select(
        "doc_id", F.size("_words").cast("long").alias("n_words"),
        word_characters(F.col("_text")).cast("long").alias("word_chars"),
        count_of(F.col("_text"), SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("_full") - F.size(F.array_distinct("_full"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", F.array_join("_passed", "\n").alias("clean_text"))
    base_failed = ((F.col("n_words") < least_words)
                   | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    left = word_characters(F.col("clean_text"))
    enough = 100 * (F.col("word_chars") - left) <= MOST_LOST_PERCENT * F.col("word_chars")
    return df.withColumns({"base_failed": base_failed, "kept": ~base_failed & enough})


def keep_clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with only their clean lines as ``text`` and
    ``n_chars`` to match, in the columns of ``docs``. Other columns stay."""
    whole = F.struct(*[F.col(c) for c in docs.columns]).alias("doc_id")
    # a filter on the task number is not pushed below the counts, where Spark would
    # write out every step of the verdict again for each use of it
    judged = (assess_documents(docs.select(whole, "text")).withColumn("_task", F.spark_partition_id())
              .where(F.col("kept") & (F.col("_task") >= 0)))
    changed = {"text": F.col("clean_text"), "n_chars": F.char_length("clean_text").cast("long")}
    return judged.select(*[changed.get(c, F.col("doc_id")[c]).alias(c) for c in docs.columns])


def run_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The counts and the verdict for every document."""
    return assess_documents(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("clean_text")
