"""The pipeline from a crawl of documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, sf_dir)``, works on
everything the step before it kept, and returns a DataFrame that is written and
read again before the next step. All but the last return the columns of the
``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.mixing import repeat_as_mixed
from weft.llm.near_duplicates import near_duplicate_groups
from weft.llm.packing import pack_documents
from weft.llm.quality import keep_clean_documents
from weft.llm.repeated_lines import remove_repeated_lines
from weft.llm.tokens import tokenizer_file
from weft.session import run_dir


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules."""
    return keep_clean_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of lines that repeat an earlier document; documents of which
    nothing is left go."""
    cut = remove_repeated_lines(docs)
    left = F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return (cut.where((F.col("n_removed") == 0) | (F.trim("text") != ""))
            .withColumn("n_chars", left.cast("long")).select(*docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id."""
    kept = (near_duplicate_groups(docs).where("doc_id = component_id OR doc_id IS NULL")
            .select(F.col("doc_id").alias("_kept")).distinct())
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents from each source up to its target, some repeatedly."""
    return repeat_as_mixed(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the mix and pack it into sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", clean),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    base = run_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{base}/{number}")
        docs = spark.read.schema(result.schema).parquet(f"{base}/{number}")
    return docs
