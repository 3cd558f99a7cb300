"""Continuous harvest: landed payload files are read as a stream and each
micro-batch is loaded with the same plan as the batch job.

Progress is kept in a checkpoint folder, so a stopped stream restarts where
it left off. Each micro-batch is loaded against the store's keys including
everything appended by earlier micro-batches. It is a run of the store, named
by checkpoint and number: one that is repeated after a failure is skipped if it was
done, and loaded anew if it was not, so the sink is exactly-once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from metrosense.operators.store import LoadPlan, ObservationStore, load_run

def payload_stream(spark: SparkSession, source_dir: str, schema: str, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def start_batches(stream: DataFrame, load: Callable[[DataFrame, int], None], checkpoint: str,
                  available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start a stream that hands each micro-batch and its number to ``load``;
    ``available_now`` drains the input and stops."""
    writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_harvest(stream: DataFrame, plan: LoadPlan, store: ObservationStore,
                  date_of: Callable[[DataFrame], Column], rejects_path: str, checkpoint: str,
                  available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the stream that loads payloads into a store."""
    load = lambda batch, number: load_run(batch, plan, store, date_of, rejects_path, f"{checkpoint} {number}")
    return start_batches(stream, load, checkpoint, available_now, processing_time)
