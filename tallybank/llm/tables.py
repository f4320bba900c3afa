"""Read corpus tables.

A corpus directory contains any of the following, each stored as ``NAME.parquet``:

- ``documents``: doc_id, text, lang, source, n_chars
- ``benchmark``: item_id, text
- ``pages``: page_id, url, html
- ``conversations``: conv_id, turn, role, text
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybank.sources import filesystem

# A single file in this size range benefits from multiple cores but is usually too small for Spark to split.
SMALLEST_SPREAD = 2 << 20
LARGEST_SPREAD = 32 << 20


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning mid-sized single files because text processing is expensive."""
    path = f"{input_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    file_size = (
        filesystem.size_in_bytes(spark, path) if filesystem.is_file(spark, path) else 0
    )
    if SMALLEST_SPREAD < file_size < LARGEST_SPREAD:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df
