"""Table writers.

Partitioned writes go through a ``rebalance`` hint on the partition column:
adaptive execution then gives each task rows of few partitions (so a task
does not open one file per day it happens to hold) and splits a heavy
partition over several tasks (so one busy day is not written by one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The ORC writer settings of the tuned log layout: ZLIB compression, a
# 4000-byte compression buffer, a 67-byte stripe target and the
# compression-first strategy.
ORC_TUNING = {
    "orc.compress": "ZLIB",
    "orc.compress.size": "4000",
    "orc.stripe.size": "67",
    "orc.compression.strategy": "COMPRESSION",
}


def write_delimited(df: DataFrame, path: str, sep: str = "\t", single_file: bool = False) -> None:
    """Replace the folder ``path`` with delimited text, no header, no quoting."""
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").option("sep", sep).option("header", False)
     .option("quote", "").option("emptyValue", "").csv(path))


def overwrite_partitions(df: DataFrame, path: str, by: list[str] | str,
                         fmt: str = "parquet", rebalance: bool = True) -> None:
    """Write ``df`` partitioned by ``by``, replacing only the partitions that
    receive rows and keeping every other partition already at ``path``."""
    by = [by] if isinstance(by, str) else list(by)
    out = df.hint("rebalance", *by) if rebalance else df
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).format(fmt).save(path))


def append_rows(df: DataFrame, path: str, by: list[str] | str | None = None,
                fmt: str = "parquet", rebalance: bool = True) -> None:
    """Add rows to the dataset at ``path`` without touching stored files."""
    writer_df = df
    if by:
        by = [by] if isinstance(by, str) else list(by)
        writer_df = df.hint("rebalance", *by) if rebalance else df
    writer = writer_df.write.mode("append").format(fmt)
    if by:
        writer = writer.partitionBy(*by)
    writer.save(path)


def write_orc(df: DataFrame, path: str, codec: str = "ZLIB", buffer_size: int | None = None,
              stripe_size: int | None = None, strategy: str | None = None,
              sort_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write ORC with explicit writer tuning.

    ``buffer_size`` (bytes per compression chunk), ``stripe_size`` (bytes)
    and ``strategy`` (SPEED or COMPRESSION) default to ORC's own values.
    ``sort_by`` orders rows inside each file so that stripe and row-group
    statistics can skip data for range filters on those columns.
    """
    options = {"orc.compress": codec.upper(), "compression": codec.lower()}
    if buffer_size is not None:
        options["orc.compress.size"] = str(buffer_size)
    if stripe_size is not None:
        options["orc.stripe.size"] = str(stripe_size)
    if strategy is not None:
        options["orc.compression.strategy"] = strategy.upper()
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    out.write.mode(mode).options(**options).orc(path)


def write_clustered(df: DataFrame, path: str, partition_by: list[str] | None = None,
                    cluster_by: list[str] | None = None, fmt: str = "parquet",
                    mode: str = "overwrite") -> None:
    """A layout for equality-plus-range reads.

    ``partition_by`` (low-cardinality equality keys) become folders, so an
    equality filter prunes whole folders; ``cluster_by`` orders rows inside
    files, so min/max statistics skip row groups for range filters. Never
    pass a high-cardinality key as ``partition_by``: sort by it instead.
    """
    partition_by = list(partition_by or [])
    cluster_by = list(cluster_by or [])
    out = df
    if partition_by:
        out = out.hint("rebalance", *partition_by)
    if partition_by or cluster_by:
        out = out.sortWithinPartitions(*(partition_by + cluster_by))
    writer = out.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_key_ranges(df: DataFrame, path: str, partition_by: str, key: str, files: int = 4,
                     fmt: str = "parquet", mode: str = "overwrite") -> None:
    """One folder per ``partition_by`` value with up to ``files`` files, each
    with its own range of ``key``, so that a range filter opens few files.

    ``key`` has few values per folder, such as a year: their counts place each
    value in one of ``files`` ranges of about equal size, by the middle of its
    rows. A folder with two values or more gets two files or more. Rows of a
    folder that is a large part of the table are still written by ``files``
    tasks.
    """
    counts = df.groupBy(partition_by, key).agg(F.count(F.lit(1)).alias("_n"))
    folder = Window.partitionBy(partition_by)
    upto = folder.orderBy(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = (F.sum("_n").over(upto) - F.col("_n") / 2) / F.sum("_n").over(folder)
    ranges = counts.select(F.col(partition_by).alias("_folder"), F.col(key).alias("_key"),
                           F.floor(middle * files).cast("int").alias("_range"))
    # a write task closes its file when the folder changes, so the tasks that
    # write the ranges of one folder must differ: they follow each other
    tasks = max(files, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    task = F.pmod(F.xxhash64(partition_by) % tasks + F.col("_range"), F.lit(tasks)).cast("int")
    placed = df.join(ranges, df[partition_by].eqNullSafe(F.col("_folder")) & df[key].eqNullSafe(F.col("_key")))
    (placed.repartitionById(tasks, task).sortWithinPartitions(partition_by, key).select(*df.columns)
     .write.mode(mode).format(fmt).partitionBy(partition_by).save(path))


def write_bucketed(df: DataFrame, name: str, path: str, by: list[str], buckets: int,
                   mode: str = "overwrite") -> None:
    """Store ``df`` as the catalogue table ``name`` at ``path``, hashed into
    ``buckets`` files by ``by``. Joins and groupings on ``by`` then read the
    table in place instead of shuffling it, which pays off for a table that
    is joined many times, as in an iterative job. ``mode="append"`` adds
    files to the same buckets. Rows are first hashed the same way, so each
    task writes one file per bucket it holds."""
    (df.repartition(buckets, *by).write.mode(mode).format("parquet")
     .bucketBy(buckets, *by).option("path", path).saveAsTable(name))


def compact_files(df: DataFrame, path: str, partition_by: list[str] | str,
                  max_files: int = 1, fmt: str = "parquet",
                  files_per_partition: DataFrame | None = None) -> None:
    """Rewrite ``df`` at a new ``path`` with at most ``max_files`` data files
    per partition.

    Rows are hash-distributed on the partition columns plus a bucket number
    computed from the row's content, so each (partition, bucket) lands in
    exactly one task. The bucket is a pure function of the row, so a
    retried task writes the same rows. ``files_per_partition`` (the
    partition columns plus ``files``) sets the count per partition instead,
    for example from each partition's size, so that a large partition is
    written by several tasks; partitions it does not list get ``max_files``.
    """
    partition_by = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    data_cols = df.columns
    files = F.lit(max_files)
    if files_per_partition is not None:
        counts = files_per_partition.select(*[F.col(c).alias(f"_p_{c}") for c in partition_by],
                                            F.col("files").alias("_files"))
        same = [df[c].eqNullSafe(counts[f"_p_{c}"]) for c in partition_by]
        cond = same[0]
        for extra in same[1:]:
            cond = cond & extra
        df = df.join(counts, cond, "left")
        files = F.coalesce(F.col("_files"), F.lit(max_files))
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in data_cols]), files)
    out = df.repartition(*[F.col(c) for c in partition_by], bucket).select(*data_cols)
    out.write.mode("overwrite").partitionBy(*partition_by).format(fmt).save(path)


def register_table(spark: SparkSession, name: str, path: str, schema: StructType | str,
                   fmt: str = "parquet", partition_by: list[str] | None = None,
                   replace: bool = True) -> DataFrame:
    """Register the files at ``path`` as catalogue table ``name``.

    With ``replace`` an earlier definition is dropped first (the files of an
    external table stay). Partitions already on disk are discovered, so the
    table is readable at once.
    """
    if isinstance(schema, StructType):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    else:
        columns = schema
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING {fmt}{parts} "
              f"LOCATION '{path}'")
    if partition_by:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return spark.table(name)


def write_cassandra(df: DataFrame, keyspace: str, table: str, mode: str = "append") -> None:
    """Append rows to a Cassandra table through the Spark Cassandra connector,
    which must be on the classpath. Rows with an equal primary key replace
    each other on the server."""
    (df.write.format("org.apache.spark.sql.cassandra").mode(mode)
     .options(keyspace=keyspace, table=table).save())


def sql_over(spark: SparkSession, df: DataFrame, query: str, name: str = "t") -> DataFrame:
    """Run SQL over a batch or streaming DataFrame bound to the name ``name``
    (``{t}`` in the query text) without leaving a view behind."""
    return spark.sql(query, **{name: df})
