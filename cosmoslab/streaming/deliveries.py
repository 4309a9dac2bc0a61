"""Structured Streaming of particle deliveries into a log or into a current table.

Deliveries arrive as new Parquet files in any order and batching. A log stream
appends their rows to a log and keeps no state, so its memory does not grow with
the particles. The log's own metadata names the files of each finished batch:
a batch that is repeated after a stop counts once. Current rows are found when
the log is read, by delivery time, so the order of arrival does not matter.

A table stream merges each batch into the buckets of a table that it touches. Merging
a batch again, after a stop, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from cosmoslab.sources.buckets import upsert


def stream_source(spark: SparkSession, location: str, schema: StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``location`` (a folder or a glob) read as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(location)


def append_to_log(stream: DataFrame, log_dir: str, checkpoint: str) -> DataFrame:
    """Append everything present that ``checkpoint`` has not seen to ``log_dir``; returns the whole log."""
    (stream.writeStream.format("parquet").outputMode("append").option("path", log_dir)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    return stream.sparkSession.read.schema(stream.schema).parquet(log_dir)


def upsert_stream(stream: DataFrame, out_dir: str, checkpoint: str, key: str, bucket: Column) -> None:
    """Merge everything present that ``checkpoint`` has not seen into the table in ``out_dir``.

    ``bucket`` depends on ``key`` alone; see :func:`cosmoslab.sources.buckets.upsert`.
    """
    (stream.writeStream.foreachBatch(lambda batch, _: upsert(batch, out_dir, key, bucket, moves=False))
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
