"""Helpers for streaming Parquet files and starting resumable, checkpointed queries."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallybank.sources import filesystem


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single file, or the files that arrive in a folder, oldest first."""
    path = str(path)
    if filesystem.is_file(spark, path):
        # The file source requires a folder or a glob, so use a glob that matches only this file.
        folder, file_name = posixpath.split(path)
        path = posixpath.join(folder, f"{{{file_name}}}")
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start(
    sink: DataStreamWriter, output_dir: str, checkpoint_name: str, interval: str | None
) -> StreamingQuery:
    """Start a checkpointed query that triggers every ``interval``, such as "1 minute".

    Without an interval, process all available data and stop.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        sink.option(
            "checkpointLocation", f"{output_dir}/_checkpoints/{checkpoint_name}"
        )
        .trigger(**trigger)
        .start()
    )
