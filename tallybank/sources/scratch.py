"""Intermediate tables materialized in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates lineage in iterative jobs, and gives the
planner an accurate size, so a small batch of commands is broadcast and a large one is not.
"""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallybank.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors.

    It must be configured except in local mode, which falls back to a temporary folder that is
    deleted at interpreter exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="tallybank-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new path in the shared folder for a trial run."""
    return (
        str(output_dir)
        if output_dir
        else filesystem.make_unique_path(get_shared_folder(spark), "output")
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the tables materialized in this block in a temporary folder, deleted on exit.

    Some jobs return a DataFrame backed by a scratch table. Run them and consume their result inside
    the block so that all scratch files are cleaned up.
    """
    with filesystem.temporary_folder(spark, get_shared_folder(spark)) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def make_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for an intermediate table."""
    return filesystem.make_unique_path(
        _scope.get() or get_shared_folder(spark), "table"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once, write them to a scratch table and read it back."""
    return _write_and_reload(make_scratch_path(rows.sparkSession), rows)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of an iterative computation and delete its intermediate tables."""
    path = make_scratch_path(spark)
    with scratch_scope(spark):
        return _write_and_reload(path, compute())


def repartition_into_buckets(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition ``rows`` by ``keys``, one partition per bucket of ``materialize_buckets``."""
    return rows.repartition(_bucket_count(rows.sparkSession), *keys)


def materialize_buckets(
    spark: SparkSession, compute: Callable[[], DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Like ``materialize_result``, but bucket the table so joins on ``keys`` do not shuffle it.

    ``compute`` should return rows partitioned by ``repartition_into_buckets``. Spark supports
    bucketing only for named tables, so the table is registered in the catalog during the write.
    """
    path = make_scratch_path(spark)
    table_name = f"scratch_{uuid.uuid4().hex}"
    with scratch_scope(spark):
        rows = compute()
        empty_table_writer = rows.limit(0).write.bucketBy(_bucket_count(spark), *keys)
        empty_table_writer.saveAsTable(table_name, format="parquet", path=path)
        try:
            # Insert in a separate query so that Spark can clean up its shuffle files.
            with _eager_shuffle_cleanup(spark):
                rows.write.insertInto(table_name)
            return spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")


def _bucket_count(spark: SparkSession) -> int:
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files when each query finishes instead of waiting for garbage collection."""
    if spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "true":
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "false")


def _write_and_reload(path: str, rows: DataFrame) -> DataFrame:
    with _eager_shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
