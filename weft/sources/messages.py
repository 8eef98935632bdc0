"""Message-topic sources for the page-view stream.

Production reads a Kafka topic; the same column layout can be replayed from
Parquet files of captured messages, which is how the jobs run without a
broker. Both give ``kafka_partition, kafka_offset, broker_ts, topic, value``.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_SCHEMA = ("kafka_partition int, kafka_offset bigint, broker_ts timestamp, "
                  "topic string, value binary")


def read_kafka(spark: SparkSession, brokers: str, topic: str,
               starting_offsets: str | dict = "latest",
               options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to a Kafka topic as a stream with weft's message columns.

    ``starting_offsets`` is ``"earliest"``, ``"latest"`` or a mapping of
    partition number to offset, which must then name every partition (-2 for
    its earliest offset). Needs the Kafka connector on the classpath.
    """
    if isinstance(starting_offsets, dict):
        starting_offsets = json.dumps({topic: {str(k): int(v) for k, v in starting_offsets.items()}})
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("topic"),
        F.col("value"))


def read_message_files(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                       starting_offsets: str | dict = "earliest",
                       max_files_per_trigger: int | None = None,
                       stream: bool = True) -> DataFrame:
    """Replay captured messages stored as Parquet files in ``folder``.

    ``file_glob`` selects the files (a stream source needs a folder, not a
    single file). ``starting_offsets`` is ``"earliest"`` or a mapping of
    partition to first offset to read; partitions not named start at 0.
    ``stream=False`` gives the same rows as a batch DataFrame.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.schema(MESSAGE_SCHEMA).option("pathGlobFilter", file_glob)
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(folder)
    if isinstance(starting_offsets, dict) and starting_offsets:
        first = F.lit(0).cast("bigint")
        for partition, offset in starting_offsets.items():
            first = F.when(F.col("kafka_partition") == int(partition), F.lit(int(offset))).otherwise(first)
        df = df.where(F.col("kafka_offset") >= first)
    elif starting_offsets not in ("earliest", None, {}):
        raise ValueError("captured messages support 'earliest' or a partition->offset mapping")
    return df
