"""A point-in-time view of the bank's eleven tables as DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tallybank.functions.dates import month_start
from tallybank.schema import TABLES


class Bank:
    """An immutable collection of tables, each loaded lazily on first access.

    Access tables as attributes (``bank.accounts``) or by name (``bank["accounts"]``).
    ``open_table`` is any function that maps a table name to a DataFrame, such as ``spark.table``.
    ``last_ids`` maps table names to their maximum id where already known, and ``whole`` is the
    unfiltered bank if this one is a subset. ``open_arranged`` returns a copy of the transactions
    partitioned by ``month_start``, if one exists.
    """

    cities: DataFrame
    branches: DataFrame
    employees: DataFrame
    transaction_types: DataFrame
    customers: DataFrame
    accounts: DataFrame
    bank_cards: DataFrame
    transaction_counterparts: DataFrame
    card_transactions: DataFrame
    service_requests: DataFrame
    feedback: DataFrame

    def __init__(
        self,
        open_table: Callable[[str], DataFrame],
        last_ids: Mapping[str, int] | None = None,
        whole: Bank | None = None,
        open_arranged: Callable[[], DataFrame | None] = lambda: None,
    ):
        self._open_table = cache(open_table)
        self._last_ids = dict(last_ids or {})
        self._whole = whole
        self._open_arranged = open_arranged

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(TABLES[name].name)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(f"the bank has no table {name!r}")
        return self[name]

    def transactions_by_month(self) -> DataFrame:
        """Return the transactions with ``month_start``, using the partitioned copy if available."""
        partitioned_df = self._open_arranged()
        return partitioned_df or self.card_transactions.select(
            "*", month_start("transaction_date")
        )

    def with_tables(self, **tables: DataFrame) -> Bank:
        """Return a copy of this bank with the given tables replaced."""
        last_ids = {
            name: max_id
            for name, max_id in self._last_ids.items()
            if name not in tables
        }
        return Bank(
            lambda name: tables[name] if name in tables else self[name], last_ids
        )

    def narrowed_to(self, **tables: DataFrame) -> Bank:
        """Return a view that uses the given table subsets but keeps the original maximum ids."""
        return Bank(
            lambda name: tables[name] if name in tables else self[name], whole=self
        )

    def last_id(self, name: str) -> Column:
        """Return a table's maximum id, or 0 if it is empty. Scans only if the id is not known."""
        if self._whole is not None:
            return self._whole.last_id(name)
        if name in self._last_ids:
            return lit(self._last_ids[name]).cast("bigint")
        return coalesce(self[name].agg(F.max(TABLES[name].key)).scalar(), lit(0))
