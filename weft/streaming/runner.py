"""Start, trigger and sink streaming queries so that they survive restarts.

Every query has a checkpoint location in the shared folder, so a restarted
query resumes from its last committed offsets and state: nothing is lost and
nothing is counted twice. Append outputs go to the file sink, which commits
files transactionally; complete outputs (a whole ranked table per trigger)
are written by ``foreachBatch`` beside the last one, and a row in ``switches``
then names the folder to read. A replayed batch writes the same folder again.
Results are written by the executors, never gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def with_trigger(writer: DataStreamWriter, once: bool = True,
                 processing_time: str | None = None) -> DataStreamWriter:
    """Run over the data available now and stop (``once``), or every
    ``processing_time`` (for example ``"5 seconds"``); not both."""
    if once and processing_time:
        raise ValueError("choose either a one-off run or a processing-time interval")
    if once:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time or "0 seconds")


def start_complete(result: DataFrame, out_path: str, checkpoint: str, once: bool = True,
                   processing_time: str | None = None, single_file: bool = False,
                   name: str | None = None, show: bool = False) -> StreamingQuery:
    """Emit the whole (possibly sorted and limited) result on each trigger as
    the new content of ``out_path``; :func:`read_result` reads it. Until a new
    result is complete, the last one stays in place. ``show`` also prints every
    row, values uncut, so keep it to results of a known small size."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        out = batch.coalesce(1) if single_file else batch
        folder = f"{out_path}/version-{batch_id % 2}"
        out.write.mode("overwrite").parquet(folder)
        batch.sparkSession.range(batch_id, batch_id + 1, 1, 1).write.mode("append").parquet(f"{out_path}/switches")
        if show:
            written = batch.sparkSession.read.schema(batch.schema).parquet(folder)
            print(f"Batch {batch_id}")
            written.show(max(written.count(), 1), truncate=False)

    writer = (result.writeStream.outputMode("complete").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, once, processing_time).start()


def start_append(rows: DataFrame, out_path: str, checkpoint: str, once: bool = True,
                 processing_time: str | None = None, partition_by: list[str] | None = None,
                 name: str | None = None) -> StreamingQuery:
    """Append new rows to the Parquet folder ``out_path`` with exactly-once
    file commits."""
    writer = (rows.writeStream.outputMode("append").format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, once, processing_time).start()


def start_console(result: DataFrame, mode: str = "complete", once: bool = False,
                  processing_time: str | None = None) -> StreamingQuery:
    """Print every row of every batch untruncated, for interactive use."""
    writer = (result.writeStream.outputMode(mode).format("console")
              .option("truncate", False).option("numRows", 2 ** 31 - 1))
    return with_trigger(writer, once, processing_time).start()


def finish(*queries: StreamingQuery) -> None:
    """Wait for one-off queries to drain their input; re-raise failures."""
    for q in queries:
        q.awaitTermination()
        error = q.exception()
        if error is not None:
            raise RuntimeError(f"streaming query failed: {error}")


def read_result(spark: SparkSession, out_path: str, schema: str) -> DataFrame:
    """The last complete result that :func:`start_complete` left at
    ``out_path``, as a batch table."""
    switches = spark.read.schema("id bigint").parquet(f"{out_path}/switches")
    latest = switches.agg({"id": "max"}).first()[0]
    return spark.read.schema(schema).parquet(f"{out_path}/version-{latest % 2}")
