"""Insert, update and delete operations on immutable tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame


def append_rows(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    return target_df.unionByName(source_df.select(*target_df.columns))


def delete_rows(target_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Remove rows that match ``keys_df``, using all of its columns as the join key."""
    return target_df.join(keys_df, keys_df.columns, "left_anti").select(
        *target_df.columns
    )


def upsert_rows(
    target_df: DataFrame, source_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Upsert ``source_df`` on ``key_cols``, replacing matching rows and inserting the rest."""
    return append_rows(delete_rows(target_df, source_df.select(*key_cols)), source_df)


@dataclass(frozen=True)
class TableEdit:
    """The changes a batch makes to one table.

    ``revised`` is the full table after updates and deletes, so it can be rewritten in one pass.
    If nothing was deleted, ``changed`` is a predicate that selects the updated rows of ``revised``.
    ``inserted`` rows are appended, and ``fresh_ids`` means their ids exceed every stored id.
    """

    revised: DataFrame | None = None
    changed: Column | None = None
    inserted: DataFrame | None = None
    fresh_ids: bool = False

    def apply(self, df: DataFrame) -> DataFrame:
        if self.revised is not None:
            df = self.revised.select(*df.columns)
        return df if self.inserted is None else append_rows(df, self.inserted)
