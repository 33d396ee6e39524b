"""Streaming sync jobs: the change extract and the ledger read as streams of files.

Progress lives in Structured Streaming checkpoints, so a stopped job resumes
where it left off.  Writes go through ``foreachBatch`` into warehouse tables
whose commit records the micro-batch id: a batch replayed after a restart finds
its id already committed and is skipped, which makes every sink exactly-once.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowbridge.functions.timeutil import utc_hour_start
from rowbridge.operators.versioned import upsert_newest, with_version_columns
from rowbridge.session import is_folder, read_text
from rowbridge.sinks.filetable import FileTable
from rowbridge.sources.tables import table_path


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, pattern: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Files arriving in ``folder`` (optionally only names matching ``pattern``) as a stream."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of a data folder as a stream, whether it is one file or a folder of part files."""
    path = table_path(data_dir, table)
    schema = spark.read.parquet(path).schema
    if is_folder(spark, path):
        return read_stream(spark, path, schema, max_files_per_trigger=max_files_per_trigger)
    return read_stream(spark, data_dir.rstrip("/"), schema, pattern=f"{table}.parquet", max_files_per_trigger=max_files_per_trigger)


def _query_id(spark: SparkSession, checkpoint: str, name: str) -> str:
    """``name`` with the id that Spark gave the query when it created the checkpoint.

    A second stream, or one with a new checkpoint, starts again at batch 0 and must not
    be taken for the one before.
    """
    return f"{name}:{json.loads(read_text(spark, f'{checkpoint}/metadata'))['id']}"


def _already_committed(spark: SparkSession, table: FileTable, query_id: str, batch_id: int) -> bool:
    """Micro-batches commit in order, so a replayed batch is one at or below the last committed."""
    return batch_id <= table.last_stream_batch(spark, query_id)


def _run(stream: DataFrame, checkpoint: str, handler, trigger_once: bool = True):
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    query = writer.trigger(availableNow=True).start() if trigger_once else writer.start()
    if trigger_once:
        query.awaitTermination()
    return query


def archive_stream(stream: DataFrame, archive: FileTable, checkpoint: str, *, name: str = "archive",
                   trigger_once: bool = True):
    """Append every streamed row to ``archive`` exactly once across stops and restarts."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        query = _query_id(spark, checkpoint, name)
        if _already_committed(spark, archive, query, batch_id):
            return
        archive.append(spark, batch, extra={"stream_query": query, "stream_batch": batch_id})

    return _run(stream, checkpoint, handle, trigger_once)


def dedupe_stream(stream: DataFrame, key: str, out: FileTable, checkpoint: str, *, name: str = "dedupe",
                  trigger_once: bool = True, event_time: str | None = None, max_delay: str | None = None):
    """Pass each ``key`` on once, however late a redelivered copy arrives.

    Delivered keys are remembered in the streaming state store (partitioned by
    key across the shuffle partitions, best kept in the RocksDB provider at
    scale), so redeliveries are dropped after any number of restarts.  When
    copies are known to arrive within ``max_delay`` of ``event_time``, state is
    bounded instead: keys are forgotten once the watermark passes them.
    """
    if event_time and max_delay:
        deduped = stream.withWatermark(event_time, max_delay).dropDuplicatesWithinWatermark([key])
    else:
        deduped = stream.dropDuplicates([key])

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        query = _query_id(spark, checkpoint, name)
        if _already_committed(spark, out, query, batch_id):
            return
        out.append(spark, batch, extra={"stream_query": query, "stream_batch": batch_id})

    return _run(deduped, checkpoint, handle, trigger_once)


def upsert_stream(stream: DataFrame, target: FileTable, key: str, checkpoint: str, *, name: str = "upsert",
                  stamp_column: str | None = None, trigger_once: bool = True):
    """Upsert each micro-batch into ``target`` by ``key``; a change older than one applied is ignored.

    The merge and the batch id commit together.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        query = _query_id(spark, checkpoint, name)
        if _already_committed(spark, target, query, batch_id):
            return
        upsert_newest(spark, batch, target, key, stamp_column=stamp_column,
                      extra={"stream_query": query, "stream_batch": batch_id})

    return _run(stream, checkpoint, handle, trigger_once)


def hourly_branch_totals(stream: DataFrame, out_path: str, checkpoint: str, *, lateness: str = "2 hours",
                         trigger_once: bool = True):
    """Hourly entry count and amount per branch, with a watermark on posting time.

    Entries later than ``lateness`` behind the newest posting seen are dropped;
    each hour's row is emitted once, when the watermark passes its end.  Results
    go to a file sink whose own log makes them exactly-once.
    """
    totals = (stream.withWatermark("posted_at", lateness)
              .groupBy(F.window("posted_at", "1 hour").alias("w"), "branch_id")
              .agg(F.count(F.lit(1)).alias("n_entries"), F.sum("amount").cast("decimal(24,2)").alias("amount"))
              .select(F.col("w.start").alias("hour_start"), "branch_id", "n_entries", "amount"))
    writer = (totals.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out_path))
    query = writer.trigger(availableNow=True).start() if trigger_once else writer.start()
    if trigger_once:
        query.awaitTermination()
    return query


__all__ = ["archive_stream", "dedupe_stream", "hourly_branch_totals", "read_stream", "table_stream",
           "upsert_stream", "utc_hour_start", "with_version_columns"]
