"""Streaming jobs over the raw packet table, run to completion (available-now).

Both keep their checkpoint and output below the shared folder, so calling a
job again resumes from its checkpoint: already archived or counted input is
not processed twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from paddock.sources.storage import job_folder
from paddock.sources.tables import table_path
from paddock.streaming import archive as arch


def archive_packet_stream(spark: SparkSession, root: str) -> DataFrame:
    """Archive the raw stream by capture and 60-second window; return the archive read back."""
    folder = job_folder(spark, root, "archive")
    stream = arch.read_packet_stream(spark, table_path(root, "raw_packets"))
    q = arch.start_archive(stream, os.path.join(folder, "data"), os.path.join(folder, "checkpoint"))
    q.awaitTermination()
    return arch.read_archive(spark, os.path.join(folder, "data"))


def archive_messages(messages: DataFrame, folder: str) -> DataFrame:
    """Archive a broker's message stream below ``folder``; return all records archived there so far."""
    archive = os.path.join(folder, "data")
    arch.start_archive(arch.records_of_messages(messages), archive, os.path.join(folder, "checkpoint")).awaitTermination()
    return arch.read_archive(messages.sparkSession, archive).drop("window_start").select(
        "ingest_seq", "capture_id", "publish_time", "packet_encoded")


def window_packet_counts(spark: SparkSession, root: str) -> DataFrame:
    """Watermarked stream count of raw packets per capture and 60-second window."""
    folder = job_folder(spark, root, "window_counts")
    stream = arch.read_packet_stream(spark, table_path(root, "raw_packets"))
    q = arch.start_window_counts(stream, os.path.join(folder, "data"),
                                 os.path.join(folder, "checkpoint"))
    q.awaitTermination()
    return arch.read_window_counts(spark, os.path.join(folder, "data"))
