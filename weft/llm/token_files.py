"""Token ids of documents as Parquet files for selective reading.

Each row holds a document's ids as a list column beside small metadata
columns. Ids are dictionary-encoded where few differ, the ascending metadata
columns delta-encoded; row groups and pages have fixed sizes and carry page
indexes. A reader can fetch the metadata alone, or the ids of a range of
documents, without reading the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.llm.tokens import add_ids_crc32, text_slices, tokenizer_file, worker_encoder
from weft.session import run_dir

#: bits of ``row_id`` that number the rows inside one file
ROW_BITS = 33
#: bytes of text encoded at a time; a worker needs several times as much memory
SLICE_BYTES = 6 << 20

LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(1 << 20),
    "parquet.page.row.count.limit": "2000",
}


def _tokeniser(tokenizer_path: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_path)
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                ids, sizes = encoder.encode(part.column("text"))
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                ends = np.concatenate([[0], np.cumsum(sizes + 1)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes + 1),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.view(np.int32)))],
                    names=["doc_id", "n_tokens", "ids"])
    return encode


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2) -> None:
    """Write the ids of ``docs`` (``doc_id``, ``text``), each document followed
    by ``end_id``, in ascending order of ``doc_id`` (NULL first; rows with the
    same id in the order of their texts).

    Columns: ``row_id`` (ascending over all files), ``doc_id``, ``n_tokens``
    and ``ids``. A NULL text counts as empty and holds the end token alone; an
    empty table gives files without rows; other columns are ignored. Files hold
    ranges of ``doc_id`` of about equal size.
    """
    order = [F.col("doc_id").asc_nulls_first(), F.col("text").asc_nulls_first()]
    width = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select("doc_id", "text")
     .repartitionByRange(width, F.col("doc_id").asc_nulls_first())
     .sortWithinPartitions(*order)
     .mapInArrow(_tokeniser(tokenizer_path, end_id), "doc_id long, n_tokens long, ids array<int>")
     .select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "n_tokens", "ids")
     .write.options(**LAYOUT).parquet(path))


def token_starts(rows: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Add ``start``, the number of tokens in all rows before, to metadata rows
    (``row_id``, ``n_tokens``, others). Rows are summed inside each file and
    the totals of the files are summed in turn. Where ``rows`` come from a costly
    plan, give the ``stored`` files for the totals: only two columns are read."""
    in_file = F.shiftright("row_id", ROW_BITS).alias("_file")
    files = ((stored or rows).select(in_file, "n_tokens").groupBy("_file").agg(F.sum("n_tokens").alias("_tokens"))
             .select("_file", F.coalesce(F.sum("_tokens").over(
                 Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)),
                 F.lit(0)).alias("_before")))
    inside = F.coalesce(F.sum("n_tokens").over(
        Window.partitionBy("_file").orderBy("row_id")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (rows.select("*", in_file).withColumn("_inside", inside).join(files, "_file")
            .withColumn("start", F.col("_before") + F.col("_inside"))
            .drop("_file", "_before", "_inside"))


def run_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token files of ``documents`` and read back each document's
    place in the run of all tokens and a checksum of its ids."""
    path = run_dir(spark, "tokens")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), path,
                      tokenizer_file("byte_bpe_50k.json"))
    files = spark.read.parquet(path)
    sums = files.mapInArrow(add_ids_crc32, "row_id long, doc_id long, n_tokens long, ids_crc32 long")
    return token_starts(sums, files).select("doc_id", "start", "n_tokens", "ids_crc32")
