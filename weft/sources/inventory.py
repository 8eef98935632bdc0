"""Profiles of a stored dataset's data files, computed by Spark itself.

Each row of the dataset carries its file's path and size in the hidden
``_metadata`` column, so grouping on it counts rows per file in parallel;
nothing is listed or summed on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def file_inventory(spark: SparkSession, path: str, fmt: str = "parquet",
                   schema: StructType | str | None = None,
                   partition_col: str | None = None) -> DataFrame:
    """One row per data file under ``path``: ``file, <partition_col>, bytes, rows``.

    Marker and metadata files are not data files and do not appear. With
    ``partition_col`` the partition value of the file's folder is included.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    keys = [F.col("_metadata.file_path").alias("file")]
    if partition_col:
        keys.append(F.col(partition_col))
    grouped = (df.select(*keys, F.col("_metadata.file_size").alias("_size"))
               .groupBy(*(["file"] + ([partition_col] if partition_col else [])))
               .agg(F.max("_size").alias("bytes"), F.count(F.lit(1)).alias("rows")))
    return grouped


def dataset_size(inventory: DataFrame, partition_col: str | None = None) -> DataFrame:
    """Totals of files, bytes and rows, per partition when ``partition_col``
    is given, else for the whole dataset."""
    aggs = [F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"),
            F.sum("rows").alias("rows")]
    if partition_col:
        return inventory.groupBy(partition_col).agg(*aggs)
    return inventory.agg(*aggs)
