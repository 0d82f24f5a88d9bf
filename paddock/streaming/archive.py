"""Structured Streaming: raw packet archive and per-window packet counts.

* :func:`start_archive` appends every raw record, unchanged, to a JSON-lines
  archive partitioned by capture and the 60-second publish-time window that
  holds it.  The file sink commits each micro-batch exactly once through its
  checkpoint, so a restart neither loses nor repeats rows; late rows land in
  their own (older) window because no aggregation is involved.
* :func:`start_window_counts` counts records per capture and window with a
  watermark.  It runs in update mode and writes every micro-batch's updated
  counts under the batch id (rewriting the same batch after a restart is
  harmless); the final count of a window is the one of its latest batch, so
  windows are complete without waiting for the watermark to pass them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from paddock.schemas import RAW_PACKETS
from paddock.sources.storage import exists, is_directory

WINDOW = "60 seconds"
ARCHIVE_SCHEMA = T.StructType([
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("packet_encoded", T.StringType()),
    T.StructField("capture_id", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
])
COUNTS_SCHEMA = "capture_id string, window_start timestamp, window_end timestamp, packets bigint"


def read_packet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                       schema: T.StructType = RAW_PACKETS) -> DataFrame:
    """Raw records, or rows of another ``schema``, as a stream from Parquet files at ``path`` (a folder or one file)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, name = os.path.split(path)
    return reader.option("pathGlobFilter", name).parquet(folder)


def records_of_messages(messages: DataFrame) -> DataFrame:
    """Raw records from a message broker's stream of ``key, value, offset, timestamp``.

    Keys name the capture and values hold the packet, both as UTF-8 bytes; the
    offset identifies the record, and the time is cut to the whole second.
    """
    return messages.select(
        F.col("offset").cast("bigint").alias("ingest_seq"), F.col("key").cast("string").alias("capture_id"),
        F.date_trunc("second", "timestamp").alias("publish_time"), F.col("value").cast("string").alias("packet_encoded"))


def with_window_start(stream: DataFrame, size: str = WINDOW) -> DataFrame:
    """Add ``window_start``: start of the epoch-aligned fixed window of ``publish_time``."""
    return stream.withColumn("window_start", F.window("publish_time", size)["start"])


def start_archive(stream: DataFrame, archive: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Start archiving ``stream`` as JSON lines partitioned by capture and window."""
    out = with_window_start(stream).select(
        "ingest_seq", "publish_time", "packet_encoded", "capture_id", "window_start")
    writer = (out.writeStream.format("json").outputMode("append")
              .option("checkpointLocation", checkpoint)
              .partitionBy("capture_id", "window_start"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(archive)


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The archive read back through its commit log, one row per archived record."""
    return spark.read.schema(ARCHIVE_SCHEMA).json(archive).select(
        "ingest_seq", "capture_id", "publish_time", "window_start", "packet_encoded")


def window_counts(stream: DataFrame, delay: str = "10 minutes", size: str = WINDOW) -> DataFrame:
    """Watermarked count of records per capture and fixed publish-time window."""
    return (stream.withWatermark("publish_time", delay)
            .groupBy("capture_id", F.window("publish_time", size).alias("w"))
            .agg(F.count(F.lit(1)).alias("packets"))
            .select("capture_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "packets"))


def start_window_counts(stream: DataFrame, output: str, checkpoint: str,
                        delay: str = "10 minutes", available_now: bool = True) -> StreamingQuery:
    """Start the windowed count; each batch's updates go to ``output/batch_id=<n>``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(output))

    writer = (window_counts(stream, delay).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_window_counts(spark: SparkSession, output: str) -> DataFrame:
    """Final count per capture and window: the value of the latest batch that updated it."""
    if not exists(spark, output):
        return spark.createDataFrame([], COUNTS_SCHEMA)
    df = spark.read.schema(COUNTS_SCHEMA + ", batch_id bigint").parquet(output)
    return df.groupBy("capture_id", "window_start").agg(
        F.max_by(F.struct("window_end", "packets"), "batch_id").alias("_l")
    ).select("capture_id", "window_start", F.col("_l.window_end").alias("window_end"),
             F.col("_l.packets").alias("packets"))
