"""Contact records as a stream: drop repeated deliveries, keep late rows, append to a table.

Repeated deliveries of a contact_id are dropped by Structured Streaming's
de-duplication, whose state (one key per contact_id) is versioned with the
checkpoint; the Parquet file sink commits each micro-batch through its own
log.  Together they make a restart from the checkpoint lose and repeat
nothing.  There is no watermark, so rows loaded long after their call are
kept however late they are; the price is that the key state grows with the
number of distinct contacts, which the RocksDB state store keeps on disk,
spread over the shuffle partitions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def stream_reader(spark: SparkSession, source: str, schema, files_per_trigger: int | None = None):
    """A Parquet stream reader for a folder, a glob or a single file, with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader


def stream_path(source: str) -> str:
    """A file source path for ``source``: a single stored file becomes a glob matching only it.

    The file source lists folders or globs; a one-character class turns the
    file's own name into a glob without matching anything else.
    """
    path = source.rstrip("/")
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return source


def contact_stream(spark: SparkSession, source: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``source`` (a folder, a glob or one file) with a fixed schema."""
    return stream_reader(spark, source, schema, files_per_trigger).parquet(stream_path(source))


def start_contact_ingest(spark: SparkSession, source: str, sink: str, checkpoint: str, schema,
                         key: str = "contact_id", files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start the de-duplicating append of contact records from ``source`` to ``sink``."""
    stream = contact_stream(spark, source, schema, files_per_trigger).dropDuplicates([key])
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
