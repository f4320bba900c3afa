"""Single-pass writes for tables in which some rows must be excluded.

The output is partitioned by ``reason``, so readers scan only the partitions they need. The
partition with a null reason is renamed to become the new table.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tallybank.session import overriding
from tallybank.sources import filesystem
from tallybank.sources.snapshots import SnapshotWriter, StoredTable

# A task with fewer distinct reasons than this keeps one file writer per reason and avoids a sort.
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = "5"

# Spark's partition directory name for a null reason.
_RETAINED_PARTITION = "reason=__HIVE_DEFAULT_PARTITION__"


class DraftTables:
    """Drafts of a writer's next table versions, which still contain the rows to be excluded."""

    def __init__(self, writer: SnapshotWriter, folder: str):
        self._writer, self._folder = writer, folder
        self._last_ids: dict[str, int] = {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a full table partitioned by ``reason`` and read it back."""
        spark = self._writer.spark
        table = self._writer.latest.tables[name]
        path = f"{self._folder}/{name}"
        observation = Observation()
        max_id = coalesce(lit(table.last_id), F.max(table.key[0]), lit(0)).alias(
            "last_id"
        )
        with overriding(spark, OPEN_FILES_SETTING, OPEN_FILES):
            df.observe(observation, max_id).write.partitionBy("reason").parquet(path)
        self._last_ids[name] = observation.get["last_id"]
        return spark.read.schema(df.schema).parquet(path)

    def stage_kept(self, name: str) -> StoredTable:
        """Stage the rows with a null reason as the full table. Excluded ids are not reused."""
        spark = self._writer.spark
        latest = self._writer.latest
        table = latest.tables[name]
        retained_path = f"{self._folder}/{name}/{_RETAINED_PARTITION}"
        folder = filesystem.make_unique_path(
            f"{self._writer.folder}/{name}", f"v{latest.version + 1}"
        )
        if filesystem.exists(spark, retained_path):
            filesystem.move_into_place(spark, retained_path, folder)
        else:
            table.read_folders(spark, []).write.parquet(folder)
        return replace(
            table, folders=[folder], patch=None, last_id=self._last_ids[name]
        )


@contextmanager
def drafts_for(writer: SnapshotWriter) -> Iterator[DraftTables]:
    """Yield draft tables in a temporary subfolder of the writer's folder, deleted on exit."""
    with filesystem.temporary_folder(writer.spark, writer.folder) as folder:
        yield DraftTables(writer, folder)
