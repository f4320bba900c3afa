"""Read snapshots of the bank's tables and publish multi-table changes atomically.

The input is either an *unversioned folder* with one ``NAME.parquet`` per table, or the *output
folder* of a previous job. Jobs never modify or delete files. They write new Parquet folders and
then a small manifest, ``_versions/N.json``, that lists each table's folders. Readers use the latest
manifest, so they see all of a job's changes or none. Unchanged tables, and the existing rows of
tables that are only appended to, are referenced in place instead of being copied.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.types import StructType

from tallybank.bank import Bank
from tallybank.edits import TableEdit, upsert_rows
from tallybank.functions.dates import month_start
from tallybank.operators.common.frames import skew_join
from tallybank.schema import TABLES
from tallybank.session import map_concurrently
from tallybank.sources import filesystem
from tallybank.sources.journal import OUTCOME_SCHEMA

OUTCOMES = "command_outcomes"
CLUSTERED = "transactions_by_card"

# A table is compacted once its patch reaches this fraction of the base data size.
MAX_PATCH_FRACTION = 0.1


class SchemaMismatch(ValueError):
    """A declared column is missing from a stored table or has a different type."""


def to_ddl(schema: StructType) -> str:
    """Convert a schema to the DDL string stored in manifests."""
    return ", ".join(
        f"{column.name} {column.dataType.simpleString()}" for column in schema
    )


@dataclass(frozen=True)
class StoredTable:
    """A table's manifest entry. Rows in ``patch`` replace rows in ``folders`` by ``key``.

    ``last_id`` is the highest id ever assigned, if known. For the outcome log, ``last_seqs`` holds
    the last processed sequence number per command kind. For a derived table, ``covers`` lists the
    source folders it was built from.
    """

    schema: str
    key: Sequence[str] = ()
    folders: Sequence[str] = ()
    patch: str | None = None
    last_id: int | None = None
    last_seqs: Mapping[str, int] = field(default_factory=dict)
    covers: Sequence[str] = ()

    def read(self, spark: SparkSession, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally filtered by a semi join on the columns of ``keys_df``.

        Patches must not change the join key columns. If Spark knows that ``keys_df`` is small,
        unmatched rows are dropped during the scan.
        """

        def read_filtered(folders: Iterable[str]) -> DataFrame:
            df = self.read_folders(spark, folders)
            if keys_df is None:
                return df
            return skew_join(df, keys_df.distinct(), keys_df.columns, "left_semi")

        if self.patch is None:
            return read_filtered(self.folders)
        return upsert_rows(
            read_filtered(self.folders), read_filtered([self.patch]), self.key
        )

    def read_folders(self, spark: SparkSession, folders: Iterable[str]) -> DataFrame:
        return spark.read.schema(self.schema).parquet(*folders)


@dataclass(frozen=True)
class Snapshot:
    """A consistent, point-in-time view of a set of tables.

    ``batch_id`` is the last streaming micro-batch included in the tables, for sinks that track it.
    """

    spark: SparkSession
    tables: Mapping[str, StoredTable] = field(default_factory=dict)
    version: int = 0
    batch_id: int | None = None

    def read(self, name: str, keys_df: DataFrame | None = None) -> DataFrame:
        return self.tables[name].read(self.spark, keys_df)

    @cached_property
    def bank(self) -> Bank:
        last_ids = {
            name: t.last_id for name, t in self.tables.items() if t.last_id is not None
        }
        return Bank(self.read, last_ids, open_arranged=self._arranged_transactions)

    def _arranged_transactions(self) -> DataFrame | None:
        """Return the clustered copy plus any transactions appended since it was built.

        Return None if there is no copy or the transactions table has since been rewritten.
        """
        base = self.tables["card_transactions"]
        clustered = self.tables.get(CLUSTERED)
        if clustered is None or not set(clustered.covers) <= set(base.folders):
            return None
        if not (
            new_folders := [
                folder for folder in base.folders if folder not in clustered.covers
            ]
        ):
            return self.read(CLUSTERED)
        new_df = base.read_folders(self.spark, new_folders).select(
            "*", month_start("transaction_date")
        )
        return self.read(CLUSTERED).unionByName(new_df)

    def outcomes(self, since: Snapshot | None = None) -> DataFrame:
        """Return all command outcomes, or only those recorded after the ``since`` snapshot."""
        return self.added_since(since, OUTCOMES)

    def added_since(self, since: Snapshot | None, name: str) -> DataFrame:
        """Return the rows added to an append-only table after the ``since`` snapshot."""
        table = self.tables[name]
        old_folders = set(since.tables[name].folders if since else ())
        return table.read_folders(
            self.spark, [path for path in table.folders if path not in old_folders]
        )

    def refused_commands(self) -> DataFrame:
        """Return the rejected (quarantined) commands with their arguments and rejection reason."""
        return self.outcomes().where(~col("accepted"))

    def verify_schemas(self, names: Iterable[str] = TABLES) -> None:
        """Validate files against the declared schemas, as Spark reads missing columns as null."""

        def find_schema_errors(name: str) -> list[str]:
            df = self.spark.read.option("mergeSchema", True).parquet(
                *self.tables[name].folders
            )
            actual = dict(df.dtypes)
            declared = {
                column.name: column.type.simpleString()
                for column in TABLES[name].fields
            }
            return [
                f"{name}.{column} is declared as {expected} but is {actual.get(column, 'missing')}"
                for column, expected in declared.items()
                if actual.get(column) != expected
            ]

        table_errors = map_concurrently(self.spark, find_schema_errors, names).values()
        if any(table_errors):
            raise SchemaMismatch(
                "; ".join(error for errors in table_errors for error in errors)
            )


def create_empty_snapshot(spark: SparkSession) -> Snapshot:
    """Create a snapshot in which the declared tables and the outcome log are empty."""
    tables = {
        name: StoredTable(to_ddl(t.schema), [t.key]) for name, t in TABLES.items()
    }
    return Snapshot(
        spark, tables | {OUTCOMES: StoredTable(to_ddl(OUTCOME_SCHEMA), ["seq"])}
    )


def _get_latest_version(spark: SparkSession, folder: str) -> int:
    names = filesystem.list_names(spark, f"{folder}/_versions")
    stems = (name.removesuffix(".json") for name in names)
    return max((int(stem) for stem in stems if stem.isdigit()), default=0)


def _load_published_snapshot(
    spark: SparkSession, folder: str, version: int
) -> Snapshot:
    manifest = filesystem.read_json(spark, f"{folder}/_versions/{version}.json")
    tables = {name: StoredTable(**entry) for name, entry in manifest["tables"].items()}
    return Snapshot(spark, tables, version, manifest["batch_id"])


def open_snapshot(
    spark: SparkSession, folder: str, version: int | None = None
) -> Snapshot:
    """Open an unversioned folder, or an output folder at ``version`` (the latest by default).

    The snapshot is isolated from versions published later.
    """
    folder = filesystem.qualify_path(spark, folder)
    version = _get_latest_version(spark, folder) if version is None else version
    if version:
        return _load_published_snapshot(spark, folder, version)
    tables = dict(create_empty_snapshot(spark).tables)
    for name in TABLES:
        tables[name] = replace(tables[name], folders=[f"{folder}/{name}.parquet"])
    return Snapshot(spark, tables)


def open_bank(spark: SparkSession, folder: str) -> Bank:
    """Open the bank's tables with their declared schemas."""
    return open_snapshot(spark, folder).bank


class SnapshotWriter:
    """Publishes versioned snapshots to an output folder. Concurrent writers are not supported.

    Resumes from the folder's latest snapshot, or starts from ``base_snapshot`` if there is none.
    Files written by the ``stage`` methods become visible once the result is passed to ``publish``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, base_snapshot: Snapshot | None = None
    ):
        self.spark = spark
        self.folder = filesystem.qualify_path(spark, folder)
        if version := _get_latest_version(spark, self.folder):
            self.latest = _load_published_snapshot(spark, self.folder, version)
        else:
            self.latest = Snapshot(spark, base_snapshot.tables if base_snapshot else {})

    def stage_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> StoredTable:
        """Stage ``df`` as the full contents of a table."""
        key = self.latest.tables[name].key if name in self.latest.tables else ()
        return StoredTable(
            to_ddl(df.schema), key, [self._write(name, df, partition_by)]
        )

    def stage_copy(self, name: str, table: StoredTable) -> StoredTable:
        """Compact a table's folders and patch into a single staged folder."""
        return replace(
            table, folders=[self._write(name, table.read(self.spark))], patch=None
        )

    def stage_edit(self, name: str, edit: TableEdit) -> StoredTable:
        """Stage a table edit. Insert-only edits append a folder; others rewrite the table."""
        table = self.latest.tables[name]
        if edit.revised is None:
            folder, last_id = self._write_noting_ids(
                name, edit.inserted, edit.fresh_ids
            )
            return replace(table, folders=[*table.folders, folder], last_id=last_id)
        updated_df = edit.apply(table.read(self.spark))
        folder, last_id = self._write_noting_ids(name, updated_df, edit.fresh_ids)
        return replace(table, folders=[folder], patch=None, last_id=last_id)

    def stage_patch(self, name: str, df: DataFrame) -> StoredTable:
        """Stage an upsert of ``df`` on the table's key.

        Upserts accumulate in a merge-on-read patch until it reaches the size limit, so a stream
        does not rewrite the table in every micro-batch.
        """
        table = self.latest.tables[name]
        if not self._has_room(table):
            return self.stage_edit(
                name, TableEdit(upsert_rows(table.read(self.spark), df, table.key))
            )
        patch_df = table.read_folders(self.spark, [table.patch] if table.patch else [])
        return replace(
            table, patch=self._write(name, upsert_rows(patch_df, df, table.key))
        )

    def publish(
        self, staged: Mapping[str, StoredTable], batch_id: int | None = None
    ) -> Snapshot:
        """Atomically publish the staged tables as a new snapshot version."""
        version = self.latest.version + 1
        tables = {**self.latest.tables, **staged}
        batch_id = self.latest.batch_id if batch_id is None else batch_id
        manifest = {
            "batch_id": batch_id,
            "tables": {n: asdict(t) for n, t in tables.items()},
        }
        filesystem.write_json(
            self.spark, f"{self.folder}/_versions/{version}.json", manifest
        )
        self.latest = Snapshot(self.spark, tables, version, batch_id)
        return self.latest

    def _write_noting_ids(
        self, name: str, df: DataFrame, has_new_ids: bool
    ) -> tuple[str, int | None]:
        """Write ``df`` and return its folder and, if known, the max id to avoid a later scan."""
        table = self.latest.tables[name]
        if table.last_id is None and not has_new_ids:
            return self._write(name, df), None
        observation = Observation()
        max_id = greatest(F.max(table.key[0]), lit(table.last_id)).alias("last_id")
        folder = self._write(name, df.observe(observation, max_id))
        return folder, observation.get["last_id"]

    def _has_room(self, table: StoredTable) -> bool:
        if table.patch is None:
            return bool(table.folders)
        base_size = sum(
            filesystem.size_in_bytes(self.spark, folder) for folder in table.folders
        )
        return (
            filesystem.size_in_bytes(self.spark, table.patch)
            < MAX_PATCH_FRACTION * base_size
        )

    def _write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        folder = filesystem.make_unique_path(
            f"{self.folder}/{name}", f"v{self.latest.version + 1}"
        )
        df.write.partitionBy(*partition_by).parquet(folder)
        return folder
